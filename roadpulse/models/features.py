"""Model feature tables for labelled incidents and for upcoming events.

Both produce the same 20 raw features; the four corridor statistics are added
by :class:`CorridorStats`, an Estimator fitted on the training rows only, so
cross-validation refits them inside each fold.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.columns import hour_band, utc_date, utc_hour, utc_month, utc_weekday
from roadpulse.operators import calendar
from roadpulse.operators.frames import attach_scalars, exact_quantiles

CATEGORICAL = ["event_cause", "event_type", "corridor", "zone", "police_station", "hour_band", "priority",
               "junction"]
NUMERIC = ["hour_of_day", "day_of_week", "requires_road_closure", "month", "is_weekend", "desc_traffic_slow",
           "desc_breakdown", "is_holiday", "holiday_risk_tier", "estimated_attendance", "has_vip",
           "is_route_event"]
STATS = ["corridor_high_rate", "corridor_event_count", "corridor_auth_rate", "corridor_closure_rate"]
ALL_FEATURES = CATEGORICAL + NUMERIC + STATS
SEVERITY_INDEX = {"LOW": 0, "MEDIUM": 1, "HIGH": 2}


def severity_label(col: str = "severity"):
    m = F.create_map(*[x for k, v in SEVERITY_INDEX.items() for x in (F.lit(k), F.lit(float(v)))])
    return m[F.col(col)]


def incident_inputs(current: DataFrame, text_flags: DataFrame, holiday_dim: DataFrame) -> DataFrame:
    """Raw features of incidents, which need no labels, with ``authenticated`` and ``duration_h``."""
    base = current.select("incident_id", *[c for c in CATEGORICAL], "hour_of_day", "day_of_week",
                          F.col("requires_road_closure").cast("int").alias("requires_road_closure"),
                          "month", "is_weekend", "authenticated", utc_date("start_ts").alias("_date"), "duration_h")
    base = base.join(text_flags.select("incident_id", "desc_traffic_slow", "desc_breakdown"), "incident_id")
    base = calendar.holiday_lookup(base, "_date", holiday_dim)
    return base.select(
        "incident_id", "authenticated", "duration_h", *CATEGORICAL, "hour_of_day", "day_of_week", "requires_road_closure", "month", "is_weekend",
        "desc_traffic_slow", "desc_breakdown",
        (F.col("holiday_type") != "none").cast("int").alias("is_holiday"), "holiday_risk_tier",
        F.lit(0).cast("long").alias("estimated_attendance"), F.lit(0).alias("has_vip"),
        F.lit(0).alias("is_route_event"))


def incident_features(current: DataFrame, labels: DataFrame, text_flags: DataFrame,
                      holiday_dim: DataFrame) -> DataFrame:
    """Raw features of every labelled incident, with split, severity and label."""
    labels = labels.select("incident_id", "split", "severity", severity_label().alias("label"), "window_count")
    return labels.join(incident_inputs(current, text_flags, holiday_dim), "incident_id")


def event_features(events: DataFrame, metadata: DataFrame, holiday_dim: DataFrame) -> DataFrame:
    """Raw features of upcoming events (zone and station from the corridor profile)."""
    ev = events.select(
        "plan_id", "event_cause", "event_type", "corridor", "priority",
        hour_band(utc_hour("event_start")).alias("hour_band"), utc_hour("event_start").alias("hour_of_day"),
        utc_weekday("event_start").alias("day_of_week"), utc_month("event_start").alias("month"),
        F.col("requires_road_closure").cast("int").alias("requires_road_closure"),
        utc_date("event_start").alias("_date"), "holiday_type_override", "holiday_name_override",
        "estimated_attendance", F.col("has_vip").cast("int").alias("has_vip"),
        F.col("is_route_event").cast("int").alias("is_route_event"))
    ev = ev.join(metadata.select("corridor", "zone", "police_station"), "corridor", "left")
    ev = calendar.holiday_lookup(ev, "_date", holiday_dim)
    ov = calendar.apply_override(F.col("holiday_type_override"), F.col("holiday_name_override"))
    ev = ev.withColumns(ov)
    return ev.select(
        "plan_id", "event_cause", "event_type", "corridor", F.coalesce("zone", F.lit("unknown")).alias("zone"),
        F.coalesce("police_station", F.lit("unknown")).alias("police_station"), "hour_band", "priority",
        F.lit("unknown").alias("junction"), "hour_of_day", "day_of_week", "requires_road_closure", "month",
        (F.col("day_of_week") >= 5).cast("int").alias("is_weekend"), F.lit(0).alias("desc_traffic_slow"),
        (F.col("event_cause") == "vehicle_breakdown").cast("int").alias("desc_breakdown"),
        (F.col("holiday_type") != "none").cast("int").alias("is_holiday"), "holiday_risk_tier",
        "estimated_attendance", "has_vip", "is_route_event", "holiday_name")


class CorridorStats(Estimator):
    """Estimator of per-corridor HIGH rate, volume, authentication and closure rates.

    Fitted on labelled training rows (needs ``severity``, ``authenticated`` and
    ``requires_road_closure``); unseen corridors get overall rates and the
    median per-corridor volume.
    """

    def _fit(self, dataset: DataFrame) -> "CorridorStatsModel":
        hi = (F.col("severity") == "HIGH").cast("double")
        per = dataset.groupBy("corridor").agg(
            F.avg(hi).alias("corridor_high_rate"), F.count(F.lit(1)).cast("double").alias("corridor_event_count"),
            F.avg(F.col("authenticated").cast("double")).alias("corridor_auth_rate"),
            F.avg(F.col("requires_road_closure").cast("double")).alias("corridor_closure_rate"))
        overall = dataset.agg(F.avg(hi).alias("f_high"), F.avg(F.col("authenticated").cast("double")).alias("f_auth"),
                              F.avg(F.col("requires_road_closure").cast("double")).alias("f_closure"))
        med = exact_quantiles(per, "corridor_event_count", [], {"f_count": 0.5}).drop("n")
        return CorridorStatsModel(per.cache(), attach_scalars(overall, med).cache())


class CorridorStatsModel(Model, MLWritable, MLReadable):
    """Adds the four corridor statistics to any row with a corridor; saved with its table and fallback values."""

    def __init__(self, table: DataFrame, fallback: DataFrame):
        super().__init__()
        self.table = table
        self.fallback = fallback

    def _transform(self, dataset: DataFrame) -> DataFrame:
        j = attach_scalars(dataset.join(self.table, "corridor", "left"), self.fallback)
        return (j.withColumn("corridor_high_rate", F.coalesce("corridor_high_rate", "f_high"))
                .withColumn("corridor_event_count", F.coalesce("corridor_event_count", "f_count"))
                .withColumn("corridor_auth_rate", F.coalesce("corridor_auth_rate", "f_auth"))
                .withColumn("corridor_closure_rate", F.coalesce("corridor_closure_rate", "f_closure"))
                .drop("f_high", "f_count", "f_auth", "f_closure"))


    def write(self) -> MLWriter:
        return _StatsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StatsReader()


class _StatsWriter(MLWriter):
    def __init__(self, model: CorridorStatsModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.table.write.parquet(f"{path}/corridors")
        self.model.fallback.write.parquet(f"{path}/fallback")


class _StatsReader(MLReader):
    def load(self, path: str) -> CorridorStatsModel:
        model = CorridorStatsModel(*(self.sparkSession.read.parquet(f"{path}/{name}") for name in ("corridors", "fallback")))
        model._resetUid(DefaultParamsReader.loadMetadata(path, self.sparkSession)["uid"])
        return model
