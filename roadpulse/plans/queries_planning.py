"""Planning jobs: similar past incidents, model fitting, event plans and their export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from roadpulse.models import training as T
from roadpulse.models.features import CATEGORICAL, NUMERIC, incident_inputs
from roadpulse.operators import recommend
from roadpulse.operators.frames import attach_scalars, positions
from roadpulse.plans import queries_core as core
from roadpulse.plans import queries_models as qm
from roadpulse.plans.catalog import catalog

# The 22 features compared when looking for similar past incidents.
KNN_FEATURES = ["event_cause", "event_type", "corridor", "zone", "police_station", "hour_band", "priority",
                "junction", "hour_of_day", "day_of_week", "requires_road_closure", "month", "is_weekend",
                "desc_traffic_slow", "desc_breakdown", "is_holiday", "holiday_risk_tier", "estimated_attendance",
                "has_vip", "is_route_event", "corridor_high_rate", "corridor_event_count"]


def _knn_inputs(cat):
    stats = cat.corridor_stats().select("corridor", F.col("high_rate").alias("corridor_high_rate"),
                                        F.col("event_count").alias("corridor_event_count"))
    train = cat.model_features().filter(F.col("split") == "train").join(stats, "corridor", "left")
    events = cat.event_features().join(stats, "corridor", "left")
    return train, events


def _risk_label(p):
    return F.when(p.isNull(), F.lit(None)).when(p < 0.33, "LOW").when(p < 0.66, "MEDIUM").otherwise("HIGH")


def _listed(c: str):
    return F.when(F.size(c) > 0, F.array_join(c, "; ")).otherwise("None")


def _percent(p):
    return F.concat(F.round(p * 100).cast("int").cast("string"), F.lit("%"))


def _yes(c: str):
    return F.when(F.col(c), "True").otherwise("False")
