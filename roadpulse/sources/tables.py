"""Declared schemas of every input table and a reader that enforces them.

Schemas are declared, never inferred: a scan of a 100 TB export must not
sample files to guess types, and a drifting column must fail loudly at read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L, _I, _B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, n not in _NOT_NULL) for n, t in cols])


_NOT_NULL: set[str] = set()

# Raw incident export: one row per exported version of an incident.
INCIDENT_LOG_SCHEMA = _schema(
    ("incident_id", _L), ("event_type", _S), ("event_cause", _S),
    ("latitude", _D), ("longitude", _D), ("corridor", _S), ("zone", _S),
    ("police_station", _S), ("junction", _S), ("start_datetime", _S),
    ("created_date", _S), ("modified_datetime", _S), ("closed_datetime", _S),
    ("resolved_datetime", _S), ("end_datetime", _S), ("requires_road_closure", _S),
    ("priority", _S), ("status", _S), ("authenticated", _S), ("veh_type", _S),
    ("description", _S), ("reason_breakdown", _S), ("cargo_material", _S),
    ("endlatitude", _D), ("endlongitude", _D),
)

# Post-event report history: the fixed 19 columns of the report form.
REPORT_SCHEMA = _schema(
    ("report_datetime", _S), ("event_name", _S), ("corridor", _S),
    ("predicted_severity", _S), ("predicted_congestion_prob", _D),
    ("predicted_law_order_prob", _D), ("predicted_duration", _S),
    ("actual_attendance", _L), ("officers_deployed", _I), ("vehicles_used", _I),
    ("actual_congestion", _S), ("law_order_incidents", _I),
    ("actual_duration_h", _D), ("avg_response_time_min", _D),
    ("deployment_accuracy", _S), ("deployment_effectiveness", _I),
    ("public_safety_score", _I), ("challenges", _S), ("recommendations", _S),
)

UPCOMING_SCHEMA = _schema(
    ("plan_id", _L), ("event_name", _S), ("event_type", _S), ("event_cause", _S),
    ("corridor", _S), ("priority", _S), ("event_start", T.TimestampType()),
    ("requires_road_closure", _B), ("holiday_type_override", _S),
    ("holiday_name_override", _S), ("estimated_attendance", _L),
    ("has_vip", _B), ("is_route_event", _B), ("submitted_at", T.TimestampType()),
)

ROAD_NODE_SCHEMA = _schema(("node_id", _L), ("lat", _D), ("lng", _D))

ROAD_EDGE_SCHEMA = _schema(
    ("src", _L), ("dst", _L), ("edge_key", _I), ("length_m", _D),
    ("road_name", _S), ("oneway", _B),
)

HOLIDAY_SCHEMA = _schema(
    ("holiday_date", T.DateType()), ("holiday_type", _S), ("holiday_name", _S),
    ("risk_tier", _I), ("source", _S),
)

# Incidents of the former recording system, one row each.
ARCHIVE_SCHEMA = _schema(("incident_id", _L), ("corridor", _S), ("event_cause", _S), ("start_ts", T.TimestampType()))

SCHEMAS = {
    "incident_log": INCIDENT_LOG_SCHEMA,
    "incident_archive": ARCHIVE_SCHEMA,
    "post_event_reports": REPORT_SCHEMA,
    "upcoming_events": UPCOMING_SCHEMA,
    "road_nodes": ROAD_NODE_SCHEMA,
    "road_edges": ROAD_EDGE_SCHEMA,
    "holiday_calendar": HOLIDAY_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
