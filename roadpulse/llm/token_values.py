"""Values per distinct token, summed over every document's tokens.

Pieces of a pre-token or the probability of a word depend on the token alone.
They are worked out once for each distinct token and joined to the documents'
token frequencies.  The most frequent tokens, a bounded number, are looked up
where the text is read; only the others are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import saved

_MEMORY = 500_000  # distinct tokens a task holds before it passes them on or forgets them


class Splitter(Protocol):
    """Cuts a text into chunks quickly, and a chunk into the tokens that count."""

    def chunks(self, text: str) -> list[bytes]: ...

    def tokens(self, chunk: bytes) -> list[bytes]: ...


def token_counts(docs: DataFrame, splitter: Splitter) -> DataFrame:
    """``(token, n, n_learned)`` over all texts of ``docs(text, learn)``; ``n_learned`` counts where ``learn`` holds."""

    def emit(seen: dict[bool, Counter]) -> pa.RecordBatch:
        n = {x: Counter() for x in seen}
        for x, chunks in seen.items():
            for chunk, k in chunks.items():
                for token in splitter.tokens(chunk):
                    n[x][token] += k
            chunks.clear()
        keys = list(n[True].keys() | n[False].keys())
        return pa.RecordBatch.from_arrays([
            pa.array(keys, pa.binary()), pa.array([n[True][k] + n[False][k] for k in keys], pa.int64()),
            pa.array([n[True][k] for k in keys], pa.int64())], names=["token", "n", "n_learned"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {True: Counter(), False: Counter()}
        for batch in batches:
            for text, learn in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                seen[bool(learn)].update(splitter.chunks(text.as_py() or ""))
                if sum(map(len, seen.values())) > _MEMORY:
                    yield emit(seen)
        yield emit(seen)

    return (docs.select("text", "learn").mapInArrow(run, "token binary, n long, n_learned long")
            .groupBy("token").agg(F.sum("n").alias("n"), F.sum("n_learned").alias("n_learned")))


def sum_values(docs: DataFrame, splitter: Splitter, values: DataFrame, names: list[str], frequent: int = 200_000) -> DataFrame:
    """``(id, n_bytes, *names)``: for each row of ``docs(id, text)`` the sums of its tokens' values.

    ``values(token, n, *names)`` has every token of the texts once, with its
    frequency ``n``; the ``frequent`` most frequent are sent to all tasks.
    """
    top = values.orderBy(F.desc("n"), "token").limit(frequent).select("token", *names).toArrow()
    sizes = np.column_stack([top.column(c).to_numpy() for c in names]).astype(float)
    known = docs.sparkSession.sparkContext.broadcast(({token: i for i, token in enumerate(top.column(0).to_pylist())}, sizes))
    kinds = [values.schema[c].dataType.simpleString() for c in names]
    arrow = [pa.int64() if k == "bigint" else pa.float64() for k in kinds]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, value = known.value
        place: dict[bytes, int] = {}  # of a chunk: the row of its known tokens' sums
        table = np.zeros((_MEMORY, len(names)))
        unknown: dict[int, list[bytes]] = {}  # its other tokens
        partial = np.zeros(len(table), bool)  # whether it has any
        for batch in batches:
            sizes, sums, rest = [], [], []
            for text in batch.column(2):
                text = text.as_py() or ""
                chunks = Counter(splitter.chunks(text))
                if len(place) + len(chunks) > len(table):
                    place.clear()
                    unknown.clear()
                    table = np.zeros((max(_MEMORY, len(chunks)), len(names)))
                    partial = np.zeros(len(table), bool)
                to, of = [], []  # rows of new chunks, and the known tokens to add there
                for chunk in [c for c in chunks if c not in place]:
                    i = place[chunk] = len(place)
                    for token in splitter.tokens(chunk):
                        if (found := number.get(token)) is None:
                            unknown.setdefault(i, []).append(token)
                            partial[i] = True
                        else:
                            to.append(i)
                            of.append(found)
                if to:
                    np.add.at(table, to, value[of])
                at = np.fromiter(map(place.__getitem__, chunks), np.int64, len(chunks))
                k = np.fromiter(chunks.values(), np.int64, len(chunks))
                other = Counter()
                rare = np.flatnonzero(partial[at])
                for i, n in zip(at[rare].tolist(), k[rare].tolist(), strict=True):
                    for token in unknown[i]:
                        other[token] += n
                sizes.append(len(text.encode()))
                sums.append(k @ table[at])
                rest.append([{"token": t, "k": n} for t, n in other.items()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                 *(pa.array([x[i] for x in sums], pa.float64()).cast(kind) for i, kind in enumerate(arrow)),
                 pa.array(rest, pa.list_(pa.struct([("token", pa.binary()), ("k", pa.int64())])))],
                names=["row", "id", "n_bytes", *names, "rest"])

    schema = ", ".join([f"row long, id {docs.schema['id'].dataType.simpleString()}, n_bytes long",
                        *(f"{c} {k}" for c, k in zip(names, kinds, strict=True)), "rest array<struct<token:binary,k:long>>"])
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), "id", "text").mapInArrow(run, schema), "token-sums")
    more = (rows.select("row", F.explode("rest").alias("r")).select("row", "r.token", "r.k")
            .join(values.select("token", *names), "token")
            .groupBy("row").agg(*[F.sum(F.col(c) * F.col("k")).alias(f"more_{c}") for c in names]))
    return rows.join(more, "row", "left").select(
        "id", "n_bytes", *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in names])
