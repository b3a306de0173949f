"""Impact measurement: window counts, splits, corridor baselines, impact labels.

window_count(e)  = other incidents on e's corridor starting in [t - pre, t + post]
baseline(c,b,d)  = mean window_count of train rows in (corridor, hour band, weekday),
                   with zone and global fallbacks for thin cells
impact_score     = window_count - baseline
severity         = LOW / MEDIUM / HIGH by train tertiles of impact_score

Functions take an optional list of extra grouping columns (``by``) so that
several parameter settings (the post-window sweep) run as one job over a
long table instead of one job per setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.columns import MICROS_PER_HOUR, md5_bucket, md5_hex, micros
from roadpulse.operators.frames import attach_group_scalars, exact_quantiles, modal_value, positions
from roadpulse.operators.range_count import range_probe_counts

HOUR_BANDS = ["night", "morning", "afternoon", "evening"]
SEVERITIES = ["LOW", "MEDIUM", "HIGH"]


def window_counts(incidents: DataFrame, pre_h: float = 1.0, post_hs=(1.5,),
                  keep: tuple[str, ...] = ("corridor", "start_ts"),
                  bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Per incident, the other incidents of the same corridor in [t - pre, t + post].

    One output column ``window_count`` for a single post window, or a long
    table with ``post_h`` when several are asked for (all answered by one
    probe pass).  Both ends are inclusive at microsecond precision.
    """
    base = incidents.select("incident_id", F.col("corridor").alias("key"),
                            micros("start_ts").alias("t"), *[F.col(c) for c in keep
                                                             if c != "corridor"],
                            F.col("corridor").alias("_corr"))
    keep_cols = [("_corr" if c == "corridor" else c) for c in keep]
    pts = base.select("key", "t")
    pre = int(round(pre_h * MICROS_PER_HOUR))
    probes = base.select("incident_id", *keep_cols, "key", (F.col("t") - F.lit(pre)).alias("x"),
                         F.lit(False).alias("inclusive"), F.lit(-1.0).alias("post_h"))
    for p in post_hs:
        probes = probes.unionByName(base.select(
            "incident_id", *keep_cols, "key", (F.col("t") + F.lit(int(round(p * MICROS_PER_HOUR)))).alias("x"),
            F.lit(True).alias("inclusive"), F.lit(float(p)).alias("post_h")))
    ans = range_probe_counts(pts, probes, bucket_micros)
    lo = F.max(F.when(~F.col("inclusive"), F.col("c")))
    aggs = [(F.max(F.when(F.col("post_h") == float(p), F.col("c"))) - lo - 1).alias(f"wc{i}")
            for i, p in enumerate(post_hs)]
    out = ans.groupBy("incident_id", *keep_cols).agg(*aggs).withColumnRenamed("_corr", "corridor")
    keep_out = [c for c in keep]
    if len(post_hs) == 1:
        return out.select("incident_id", *keep_out, F.col("wc0").cast("long").alias("window_count"))
    stacked = F.explode(F.array(*[F.struct(F.lit(float(p)).alias("post_h"),
                                           F.col(f"wc{i}").cast("long").alias("window_count"))
                                  for i, p in enumerate(post_hs)])).alias("s")
    return out.select("incident_id", *keep_out, stacked).select("incident_id", *keep_out, "s.*")


def split_column(id_col: str = "incident_id") -> tuple[Column, Column]:
    """(bucket, split): md5 bucket of the id text, train < 70 <= val < 85 <= test."""
    b = md5_bucket(F.col(id_col))
    return b, F.when(b < 70, "train").when(b < 85, "val").otherwise("test")


def assign_split(df: DataFrame) -> DataFrame:
    b, s = split_column()
    return df.withColumn("bucket", b).withColumn("split", s)


def corridor_baselines(train: DataFrame, by: list[str] | None = None, min_obs: int = 10) -> DataFrame:
    """Dense baseline table over corridor x hour band present x weekday 0-6.

    ``train`` needs corridor, zone, hour_band, day_of_week, window_count (and
    the ``by`` columns).  Thin cells (n_obs < min_obs) fall back to the mean of
    the corridor's modal zone in the same band and weekday, else the global mean.
    """
    by = by or []
    glob = train.groupBy(*by).agg(F.avg("window_count").alias("_global"))
    cell = (train.groupBy(*by, "corridor", "hour_band", "day_of_week")
            .agg(F.count(F.lit(1)).alias("n_obs"), F.avg("window_count").alias("_cmean")))
    zone_of = modal_value(train, [*by, "corridor"], "zone", "_zone")
    zone_cell = (train.groupBy(*by, "zone", "hour_band", "day_of_week")
                 .agg(F.avg("window_count").alias("_zmean")).withColumnRenamed("zone", "_zone"))
    bands = train.select(*by, "hour_band").distinct()
    grid = (train.select(*by, "corridor").distinct()
            .withColumn("hour_band", F.explode(F.array(*[F.lit(b) for b in HOUR_BANDS])))
            .join(bands, [*by, "hour_band"], "left_semi")
            .withColumn("day_of_week", F.explode(F.sequence(F.lit(0), F.lit(6)))))
    g = (grid.join(cell, [*by, "corridor", "hour_band", "day_of_week"], "left")
         .join(zone_of, [*by, "corridor"], "left")
         .join(zone_cell, [*by, "_zone", "hour_band", "day_of_week"], "left"))
    g = attach_group_scalars(g, glob, by)
    n = F.coalesce(F.col("n_obs"), F.lit(0)).cast("long")
    src = F.when(n >= min_obs, "corridor").when(F.col("_zmean").isNotNull(), "zone").otherwise("global")
    val = (F.when(n >= min_obs, F.col("_cmean")).when(F.col("_zmean").isNotNull(), F.col("_zmean"))
           .otherwise(F.col("_global")))
    return g.select(*by, "corridor", "hour_band", "day_of_week", n.alias("n_obs"),
                    src.alias("source"), val.cast("double").alias("baseline"))


def tertiles(df: DataFrame, col: str, by: list[str] | None = None,
             names=("low", "high")) -> DataFrame:
    """1/3 and 2/3 quantiles with linear interpolation (exact, sort-based)."""
    return exact_quantiles(df, col, by or [], {names[0]: 1 / 3, names[1]: 2 / 3}).drop("n")


def severity_from(score: Column, low: Column, high: Column) -> Column:
    return F.when(score <= low, "LOW").when(score <= high, "MEDIUM").otherwise("HIGH")


def impact_labels(rows: DataFrame, baselines: DataFrame, by: list[str] | None = None,
                  fallback_by: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Score rows against baselines and label severity by train tertiles.

    rows: incident_id, corridor, hour_band, day_of_week, split, window_count.
    A row without a baseline cell gets the mean window_count of the rows that
    share its ``fallback_by`` columns (default: its split).
    Returns (labelled rows, thresholds per ``by``).
    """
    by = by or []
    fallback_by = fallback_by if fallback_by is not None else ["split"]
    fb = rows.groupBy(*by, *fallback_by).agg(F.avg("window_count").alias("_fallback"))
    scored = (rows.join(baselines.select(*by, "corridor", "hour_band", "day_of_week", "baseline"),
                        [*by, "corridor", "hour_band", "day_of_week"], "left"))
    scored = attach_group_scalars(scored, fb, [*by, *fallback_by])
    scored = (scored.withColumn("baseline", F.coalesce(F.col("baseline"), F.col("_fallback")))
              .drop("_fallback")
              .withColumn("impact_score", F.col("window_count") - F.col("baseline")))
    thr = tertiles(scored.filter(F.col("split") == "train"), "impact_score", by)
    labelled = attach_group_scalars(scored, thr, by)
    labelled = (labelled.withColumn("severity", severity_from(F.col("impact_score"), F.col("low"), F.col("high")))
                .drop("low", "high"))
    return labelled, thr


def stratified_folds(train: DataFrame, k: int = 5) -> DataFrame:
    """Fold = position within the severity class, ordered by md5(id) then id, mod k."""
    ordered = train.select("incident_id", "severity", md5_hex(F.col("incident_id")).alias("_h"))
    pos = positions(ordered, ["severity"], ["_h", "incident_id"])
    return pos.select("incident_id", "severity", (F.col("pos") % k).cast("int").alias("fold"))
