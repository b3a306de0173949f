"""URL filters: hand-written host and path rules, and a classifier for the URLs that no rule covers."""

from __future__ import annotations

import string

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_GRAMS = (3, 4, 5)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without a host's ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _first_rule(rules: dict[str, str], value: dict[str, str]) -> Column:
    """``value`` of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):  # the last one is asked first
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(value[rule])).otherwise(found)
    return found


def _marked(grams: str, mark: str) -> Column:
    return F.transform(grams, lambda x: F.concat(F.lit(f"{mark} "), x))


def _grams(df: DataFrame) -> DataFrame:
    """Adds ``grams``: runs of 3 to 5 characters of the host and of the path, marked by which of them they are from."""
    made = []
    for part in ("host", "path"):
        letters = F.split(F.concat(F.lit("<"), part, F.lit(">")), "")
        df = df.withColumn(f"{part}_letters", letters)
        for n in _GRAMS:
            df = NGram(n=n, inputCol=f"{part}_letters", outputCol=f"{part}_{n}").transform(df)
            made.append(_marked(f"{part}_{n}", part))
    return df.withColumn("grams", F.concat(*made)).drop(*(f"{p}_{x}" for p in ("host", "path") for x in ("letters", *_GRAMS)))


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame, id_col: str = "page_id", url_col: str = "url",
               features: int = 1 << 16, max_labelled: int = 10_000) -> DataFrame:
    """Allow or block every URL: ``(id, host, path, rule, verdict, block_chance)``, one row per input row.

    ``rules`` maps rules such as ``example.org/shop/`` to ``allow`` or
    ``block``.  A rule covers its host and all subdomains, where the path starts
    with the rule's; the longest one decides.  The rules become part of the
    plan, so they should be a hand-written list, not a crawled one.

    Other URLs are judged by a logistic regression on hashed character runs of
    host and path, which is fitted on at most ``max_labelled`` rows of
    ``labelled(url, blocked)`` and blocks from a chance of one half.  Null, empty
    and odd URLs have an empty host and path and are judged like all others.
    Other columns are ignored.  Without labelled URLs there is no classifier, which
    raises a ``ValueError``.
    """
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    known = (labelled.dropna(subset=["url", "blocked"]).orderBy(F.xxhash64("url"), "url").limit(max_labelled)
             .select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), F.col("blocked").cast("double").alias("label")))
    if known.isEmpty():
        raise ValueError("the classifier needs labelled URLs")
    model = Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True),
        LogisticRegression(regParam=0.01, maxIter=50, standardization=False)]).fit(_grams(known).coalesce(1))
    parts = pages.select("id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    scored = model.transform(_grams(parts)).withColumn("block_chance", vector_to_array("probability")[1])
    return scored.select(
        F.col("id").alias(id_col), "host", "path", _first_rule(rules, {r: r for r in rules}).alias("rule"),
        F.coalesce(_first_rule(rules, rules), F.when(F.col("block_chance") >= 0.5, "block").otherwise("allow")).alias("verdict"),
        "block_chance")
