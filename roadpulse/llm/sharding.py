"""Sharding by rendezvous hashing: a record's key and the shards' weights decide where it goes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _wait(key: Column, shard: Column, weight: Column) -> Column:
    """A shard's waiting time for a key: exponential with the weight as rate, so that the shortest wins in proportion."""
    unit = (F.shiftrightunsigned(F.xxhash64(key, shard), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.ln(unit) / weight


def shard_of(key: Column, weights: list[float]) -> Column:
    """The shard number of a key, 0 to ``len(weights) - 1``.

    Every shard draws a waiting time from the key's hash and the shortest wins.
    A new shard at the end of ``weights`` thus takes rows only into itself, in
    proportion to its weight; a weight of 0 takes none.  Keys are compared as
    strings; null is a key like any other.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must not be negative, and one must be above 0")
    draws = F.transform(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(w)).alias("w")) for i, w in enumerate(weights) if w > 0]),
                        lambda s: F.struct(_wait(key.cast("string"), s["i"], s["w"]).alias("t"), s["i"].alias("i")))
    return F.array_min(draws)["i"]


def assign_shards(records: DataFrame, key_col: str, weights: list[float], keep: dict[str, Column] | None = None,
                  rows_per_block: int = 1_000_000) -> DataFrame:
    """Shard and slot of every record: ``(key, *keep, shard, slot)``; slots count each shard's rows from 0 without gaps.

    Rows are numbered within blocks of a shard, and a small table of block sizes
    gives each block its first slot, so that no task holds a whole shard.
    Repeated rows are counted first and numbered together, so that one key may
    hold most of the rows.  Rows with one key stand side by side, in the order
    of the columns in ``keep``.  Other columns are ignored; an empty table gives
    no rows.
    """
    keep = keep or {}
    blocks = max(1, -(-records.count() // (len(weights) * rows_per_block)), 16)
    kept = list(keep)
    rows = (records.select(F.col(key_col), *[c.alias(k) for k, c in keep.items()])
            .groupBy(key_col, *kept).agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("shard", shard_of(F.col(key_col), weights))
            .withColumn("_block", F.pmod(F.xxhash64(F.lit("block"), F.col(key_col).cast("string")), F.lit(blocks))))
    before = lambda w: F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = (rows.groupBy("shard", "_block").agg(F.sum("_n").alias("_n"))
             .select("shard", "_block", before(Window.partitionBy("shard").orderBy("_block")).alias("_first")))
    own = before(Window.partitionBy("shard", "_block").orderBy(key_col, *kept))
    return (rows.withColumn("_own", own).join(first, ["shard", "_block"])
            .withColumn("slot", F.explode(F.sequence(F.col("_first") + F.col("_own"), F.col("_first") + F.col("_own") + F.col("_n") - 1)))
            .select(key_col, *kept, "shard", "slot"))
