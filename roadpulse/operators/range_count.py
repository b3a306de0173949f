"""Exact counts of keyed points inside time ranges, without emitting pairs.

A probe asks: how many points with key k have time t < x (exclusive probe) or
t <= x (inclusive probe)?  A count over a closed range [lo, hi] is then
``incl(hi) - excl(lo)``.

Time is cut into fixed buckets.  A probe's answer is (points of the key in
earlier buckets) + (points of the key in its own bucket up to x).  The first
term comes from a per-(key, bucket) count table with a running sum, the second
from a running sum over the probe's own (key, bucket) partition.  So:

* no pair of points is ever materialised, whatever the density;
* a hot key (one corridor holding a third of all rows) is spread over its
  time buckets instead of landing in one task, as a plain
  ``Window.partitionBy(key)`` range frame would;
* everything is native window/aggregate code inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.columns import MICROS_PER_HOUR
from roadpulse.operators.frames import task_count

DEFAULT_BUCKET_MICROS = MICROS_PER_HOUR


def range_probe_counts(points: DataFrame, probes: DataFrame,
                       bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Answer every probe.

    points: columns ``key`` and ``t`` (BIGINT micros); NULL t is ignored.
    probes: columns ``key``, ``x`` (BIGINT micros), ``inclusive`` (BOOLEAN)
    and any payload columns, which are passed through.
    Returns the probes with a BIGINT column ``c``.
    """
    w = F.lit(bucket_micros)
    pts = (points.filter(F.col("t").isNotNull() & F.col("key").isNotNull())
           .select("key", "t", F.floor(F.col("t") / w).alias("b")))
    payload = [c for c in probes.columns if c not in ("key", "x", "inclusive")]
    prb = (probes.filter(F.col("x").isNotNull())
           .withColumn("b", F.floor(F.col("x") / w)))

    # Points per (key, bucket), with empty buckets that probes land in, and the
    # number of the key's points in all earlier buckets.
    per_bucket = (pts.select("key", "b", F.lit(1).alias("w"))
                  .unionByName(prb.select("key", "b", F.lit(0).alias("w")))
                  .groupBy("key", "b").agg(F.sum("w").alias("cnt")))
    before = per_bucket.select(
        "key", "b",
        F.coalesce(F.sum("cnt").over(Window.partitionBy("key").orderBy("b")
                                     .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("before"))

    # Inside one (key, bucket): points sort between exclusive and inclusive
    # probes of the same time, so a running sum of point weights is the answer.
    # Probe payloads ride along in a struct, so no join back is needed.
    pay_t = prb.select(F.struct(*payload, "x", "inclusive").alias("p")).schema["p"].dataType
    mixed = (pts.select("key", "b", "t", F.lit(1).alias("ord"), F.lit(1).alias("is_pt"),
                        F.lit(None).cast(pay_t).alias("p"))
             .unionByName(prb.select("key", "b", F.col("x").alias("t"),
                                     F.when(F.col("inclusive"), 2).otherwise(0).alias("ord"),
                                     F.lit(0).alias("is_pt"),
                                     F.struct(*payload, "x", "inclusive").alias("p"))))
    run = mixed.repartition(task_count(points), "key", "b").select(
        "key", "b", "p", "is_pt",
        F.sum("is_pt").over(Window.partitionBy("key", "b").orderBy("t", "ord")
                            .rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("within"))
    run = run.filter(F.col("is_pt") == 0)
    return (run.join(before, ["key", "b"])
            .select(*[F.col("p." + c) for c in payload], "key", "p.x", "p.inclusive",
                    (F.col("within") + F.col("before")).cast("long").alias("c")))
