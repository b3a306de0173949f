"""Mixing sources to target weights: temperature, token quotas and block permutations."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.quality_rules import words
from roadpulse.llm.tables import saved

_CUTS = 16


def _exponent(sources: DataFrame, max_repeats: float | None, entropy: float | None) -> float:
    """The exponent in [0, 1] nearest to 1 that meets the target.

    Both targets change in one direction with the exponent, so the interval
    that holds it is cut in sixteen by one aggregate over the sources' shares,
    again and again.
    """
    share, low, high = F.col("tokens") / F.col("all_tokens"), 0.0, 1.0
    while high - low > 1e-9:
        tries = [low + (high - low) * i / _CUTS for i in range(_CUTS + 1)]
        total = [F.sum(F.pow(share, F.lit(t))).alias(f"z{i}") for i, t in enumerate(tries)]
        slope = [F.sum(F.pow(share, F.lit(t)) * F.ln(share)).alias(f"s{i}") for i, t in enumerate(tries)]
        row = sources.agg(*total, *slope, F.min("tokens").alias("least"), F.max("tokens").alias("most")).first()
        if entropy is None:
            fits = [(row.most / row.least) ** (1 - t) <= max_repeats for t in tries]
        else:
            fits = [math.log(row[f"z{i}"]) - t * row[f"s{i}"] / row[f"z{i}"] < entropy for i, t in enumerate(tries)]
        if fits[0] or not fits[-1]:
            return low if fits[0] else high
        i = fits.index(True)
        low, high = tries[i - 1], tries[i]
    return high


def source_weights(docs: DataFrame, source_col: str = "source", text_col: str = "text", max_repeats: float | None = 2.0,
                   entropy: float | None = None, budget_tokens: int | None = None) -> DataFrame:
    """``(source, tokens, weight, quota)``: what each source has and what it gives to the mix.

    Weights are the sources' token shares raised to one exponent between 0
    (equal weights) and 1 (as they are).  It is the smallest one at which no
    document is used more than ``max_repeats`` times, or, if ``entropy`` is
    given, the one at which the weights have that entropy in nats.  ``quota`` is
    the weight times ``budget_tokens``; without a budget, the smallest total
    that uses every document at least once.

    Tokens are words, plus one for each text's end.  Null is a source like any
    other.  An empty table gives no rows.
    """
    rows = docs.select(F.col(source_col).alias("source"), _tokens(F.col(text_col)).alias("tokens"))
    return _weights(rows, max_repeats, entropy, budget_tokens)


def _weights(rows: DataFrame, max_repeats: float | None, entropy: float | None, budget_tokens: int | None) -> DataFrame:
    """:func:`source_weights` of ``rows(source, tokens)``."""
    sources = saved(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")), "sources")
    total = sources.agg(F.sum("tokens")).first()[0]
    if total is None:
        return sources.select("source", "tokens", F.lit(0.0).alias("weight"), F.lit(0.0).alias("quota"))
    t = _exponent(sources.withColumn("all_tokens", F.lit(total)), max_repeats, entropy)
    raised = F.pow(F.col("tokens") / total, F.lit(t))
    z, most = sources.agg(F.sum(raised), F.max(F.col("tokens") / raised)).first()
    return sources.select("source", "tokens", (raised / z).alias("weight"),
                          (raised / z * (budget_tokens if budget_tokens is not None else most * z)).alias("quota"))


def _tokens(text: Column) -> Column:
    return F.size(words(text)).cast("long") + 1


def _deal(rows: DataFrame, epochs: DataFrame) -> DataFrame:
    """``rows(source, key, ...)`` once for each epoch of their source, with their block and their place in its order."""
    order = F.xxhash64("key", "epoch")
    return (rows.join(epochs, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("order", order).withColumn("block", F.pmod("order", "blocks")))


def _uses(docs: DataFrame, id_col: str, source_col: str, text_col: str, max_repeats: float | None, entropy: float | None,
          budget_tokens: int | None, block_tokens: int) -> tuple[DataFrame, DataFrame]:
    """Every use of a document, with its position in the mix but without its text; and the epochs of each source."""
    # Texts are split into words once; all later steps read this narrow table.
    rows = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(id_col, text_col).alias("key"),
                             _tokens(F.col(text_col)).alias("tokens")), "document-tokens")
    count = F.greatest(F.ceil(F.round(F.col("quota") / F.col("tokens"), 9)).cast("int"), F.lit(1))
    epochs = saved(_weights(rows, max_repeats, entropy, budget_tokens).filter("quota > 0").select(
        F.col("source").alias("of"), F.monotonically_increasing_id().alias("number"), F.col("tokens").alias("all_tokens"), "quota",
        F.ceil(F.col("tokens") / block_tokens).alias("blocks"), F.explode(F.sequence(F.lit(0), count - 1)).alias("epoch")), "epochs")

    before = lambda w: F.coalesce(F.sum("tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    dealt = _deal(rows, epochs)
    sizes = dealt.groupBy("number", "epoch", "block").agg(F.sum("tokens").alias("tokens"))
    first = sizes.select("number", "epoch", "block", before(Window.partitionBy("number", "epoch").orderBy("block")).alias("first"))
    own = before(Window.partitionBy("number", "epoch", "block").orderBy("order", "id"))
    return (dealt.withColumn("own", own).join(first, ["number", "epoch", "block"])
            .withColumn("position", (F.col("epoch") * F.col("all_tokens") + F.col("first") + F.col("own")) / F.col("quota"))
            .filter("position < 1")), epochs


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                max_repeats: float | None = 2.0, entropy: float | None = None, budget_tokens: int | None = None,
                block_tokens: int = 10_000_000) -> DataFrame:
    """The order of the mixed corpus: ``(id, source, tokens, epoch, position)``, one row for each use of a document.

    See :func:`source_weights` for the weights.  In every epoch a source's
    documents are dealt into blocks of about ``block_tokens`` by a hash, and
    used block after block until the source's quota is spent.  ``position`` says
    where in the mix a document belongs, from 0 to 1: any stretch of the mix in
    that order has the target weights.  Whole epochs use every document once;
    only the last one can end within a block.

    Texts that are null or empty count as one token.  Repeated rows are mixed as
    separate documents.  Other columns are ignored.
    """
    uses, _ = _uses(docs, id_col, source_col, text_col, max_repeats, entropy, budget_tokens, block_tokens)
    return uses.select(F.col("id").alias(id_col), "source", "tokens", "epoch", "position")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                    max_repeats: float | None = 2.0, entropy: float | None = None, budget_tokens: int | None = None,
                    block_tokens: int = 10_000_000) -> DataFrame:
    """The documents of the mix of :func:`mix_sources`, all columns as they are, once for each use.

    The mix says at which document each epoch of a source ends.  That is one
    small row an epoch, so each document tells by itself whether it is used, and
    no text is shuffled.  Rows that repeat both id and text are used together.
    """
    uses, epochs = _uses(docs, id_col, source_col, text_col, max_repeats, entropy, budget_tokens, block_tokens)
    ends = uses.groupBy("number", "epoch").agg(F.max(F.struct("block", "order")).alias("last"))
    ends = saved(epochs.join(ends, ["number", "epoch"]).select("of", "epoch", "blocks", "last"), "epoch-ends")
    rows = docs.select(F.struct(*docs.columns).alias("record"), F.col(source_col).alias("source"), F.xxhash64(id_col, text_col).alias("key"))
    return _deal(rows, ends).filter(F.struct("block", "order") <= F.col("last")).select("record.*")
