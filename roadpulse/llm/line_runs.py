"""Line dedup: delete later copies of line runs that repeat within or across documents.

The documents' lines become numbers, and distributed prefix doubling ranks all
positions by the 1, 2, 4, ... lines that start there: the suffix array over line
ids, as deep as needed.  Positions that share their rank lie side by side in that
array and have a common prefix at least that long; unique ones drop out of the
next round, which leaves few after the first.

Two overlapping ranks of a power of two name a run of any length.  Every
position is asked for the shortest run from there, and the shortest one up to
there, with ``min_words`` words: those that occur twice cover exactly the maximal
repeated runs of that size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.tables import saved


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """``(id, doc, at, line, start, length)`` per line with a word; ``start``, ``length``: of the runs to look for, null if too short."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [[] for _ in range(4)]
            for i, text in enumerate(batch.column(2)):
                lines = [x for x in (line.split() for line in (text.as_py() or "").split("\n")) if x]
                if not lines:
                    continue
                ends = np.cumsum([len(x) for x in lines])
                starts = np.concatenate(([0], ends[:-1]))
                last = np.searchsorted(ends, starts + min_words)  # of the shortest run from each line
                first = np.searchsorted(starts, ends - min_words, side="right") - 1  # of the shortest run up to each line
                made[0] += [i] * len(lines)
                made[1] += range(len(lines))
                made[2] += [xxhash.xxh3_64_intdigest(" ".join(x)) - (1 << 63) for x in lines]
                made[3] += [[{"start": a, "length": b - a + 1} for a, b in {(k, int(last[k])), (int(first[k]), k)} if a >= 0 and b < len(lines)]
                            for k in range(len(lines))]
            rows = pa.array(made[0], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(made[1], pa.int32()), pa.array(made[2], pa.int64()),
                 pa.array(made[3], pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())])))],
                names=["id", "doc", "at", "line", "runs"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, doc long, at int, line long, "
                                "runs array<struct<start:int,length:int>>")


def _ranked(positions: DataFrame, keys: list[str]) -> DataFrame:
    """``(doc, at, rank)``: equal ranks for equal ``keys``, in their order; positions with unique keys are left out.

    The distinct keys are written once in sorted ranges, numbered within each
    range, and shifted by the number of keys in earlier ranges.
    """
    n = int(positions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = saved(positions.groupBy(*keys).agg(F.count("at").alias("n")).filter("n > 1").select(*keys)
                   .repartitionByRange(n, *keys).withColumn("range", F.spark_partition_id()), "ranks")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    first = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("n")).select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    ranks = (ranges.withColumn("own", F.row_number().over(Window.partitionBy("range").orderBy(*keys)))
             .join(first, "range").select(*keys, (F.col("first") + F.col("own")).alias("new")))
    return saved(positions.join(ranks, keys).select("doc", "at", F.col("new").alias("rank")), "suffix-ranks")


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """``(doc, start, length)``: line runs with ``min_words`` words or more that repeat an earlier place.

    ``doc`` is ``xxhash64`` of id and text; ``start`` counts lines with a word.
    The earliest place is that of the smallest id.
    """
    rows = (docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("doc"), F.col(text_col).alias("text")))
    lines = saved(_lines(rows, min_words).dropDuplicates(["doc", "at"]), "lines")
    runs = lines.select("id", "doc", F.explode("runs").alias("r")).select("id", "doc", "r.*").distinct()
    deepest = runs.agg(F.max("length")).first()[0] or 0
    power = F.floor(F.log2("length")).cast("int")
    ranks, found, k = _ranked(lines.select("doc", "at", "line"), ["line"]), [], 0
    while 2**k <= deepest:
        start, end = (ranks.select("doc", F.col("at").alias(at), F.col("rank").alias(f"{at}_rank")) for at in ("start", "tail"))
        found.append(runs.filter(power == k).withColumn("tail", F.col("start") + F.col("length") - 2**k)
                     .join(start, ["doc", "start"]).join(end, ["doc", "tail"]))
        k += 1
        if 2**k <= deepest:
            later = ranks.select("doc", (F.col("at") - 2 ** (k - 1)).alias("at"), F.col("rank").alias("next"))
            ranks = _ranked(ranks.join(later, ["doc", "at"]), ["rank", "next"])
    if not found:
        return runs.select("doc", "start", "length")
    places = found[0]
    for more in found[1:]:
        places = places.unionByName(more)
    places = saved(places, "runs")
    same = ["length", "start_rank", "tail_rank"]
    first = places.groupBy(*same).agg(F.min(F.struct("id", "doc", "start")).alias("first"), F.count("start").alias("n")).filter("n > 1")
    return (places.join(first, same)
            .filter(~F.struct("id", "doc", "start").eqNullSafe(F.col("first"))).select("doc", "start", "length"))


def delete_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """Texts without the later copies of repeated line runs: ``(id, text, n_lines, n_deleted, deleted)``, one row per input row.

    A run is a sequence of lines that occurs at two places or more and has at
    least ``min_words`` words; its first place, in the order of ids and lines,
    keeps it.  Lines are equal if their words are; lines without words are
    passed over and go with the run around them.  ``deleted`` has the numbers of
    the deleted lines, from 0.  A null text stays null and has no lines.  Rows
    that repeat both id and text are one document, and all get its result.
    Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs = repeated_runs(docs, "id", "text", min_words).groupBy("doc").agg(F.collect_list(F.struct("start", "length")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, gone = [], [], []
            for text, own in zip(batch.column(1), batch.column(2), strict=True):
                text, own = text.as_py(), own.as_py()
                lines = (text or "").split("\n") if text else []
                out = np.zeros(len(lines) + 1, np.int64)
                if own:
                    at = np.array([i for i, x in enumerate(lines) if x.split()])
                    start = np.array([x["start"] for x in own])
                    np.add.at(out, at[start], 1)
                    np.add.at(out, at[start + [x["length"] - 1 for x in own]] + 1, -1)
                cut = np.flatnonzero(np.cumsum(out[:-1]) > 0)
                if len(cut):
                    left = np.ones(len(lines), bool)
                    left[cut] = False
                    text = "\n".join(lines[i] for i in np.flatnonzero(left))
                texts.append(text)
                counts.append(len(lines))
                gone.append(cut)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array([len(x) for x in gone], pa.int64()),
                 pa.array(gone, pa.list_(pa.int32()))], names=["id", "text", "n_lines", "n_deleted", "deleted"])

    return (docs.withColumn("doc", F.xxhash64("id", "text")).join(runs, "doc", "left").select("id", "text", "runs")
            .mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, text string, n_lines long, n_deleted long, deleted array<int>")
            .withColumnRenamed("id", id_col))
