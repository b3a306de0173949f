"""Current-version resolution of the incident export: ingest, quarantine and merge.

The export carries one row per exported version of an incident (plus repeats).
Picking the winning version is a keyed ``max`` over a struct whose leading
fields encode the version order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.columns import (
    closure_flag, duration_hours, hour_band, null_if_zero_or_nan, parse_ts,
    truthy_int, utc_hour, utc_month, utc_weekday,
)
from roadpulse.operators.frames import task_count
from roadpulse.sources.tables import INCIDENT_LOG_SCHEMA

RAW_COLUMNS = [f.name for f in INCIDENT_LOG_SCHEMA.fields]

CURRENT_COLUMNS = [
    "incident_id", "event_type", "event_cause", "corridor", "zone", "police_station",
    "junction", "priority", "status", "veh_type", "description", "latitude", "longitude",
    "start_ts", "created_ts", "closed_ts", "resolved_ts", "requires_road_closure",
    "authenticated", "hour_of_day", "day_of_week", "month", "is_weekend", "hour_band",
    "duration_h",
]

# Categorical columns whose NULL is replaced by the text 'unknown'.
UNKNOWN_DEFAULTS = ["event_type", "event_cause", "zone", "police_station", "junction",
                    "priority", "veh_type"]

# Status order used to break ties between versions with the same modified time.
STATUS_RANK = {"closed": 3, "resolved": 2, "active": 1}


def version_order_key(df: DataFrame, columns: list[str] = RAW_COLUMNS) -> Column:
    """Struct that sorts versions of one incident; the greatest is the winner.

    Fields: modified time (unparseable lowest), status rank, closed text, then
    the other raw ``columns`` in table order.  NULL is lowest in each.
    """
    st = F.lower(F.trim(F.col("status")))
    rank = F.coalesce(F.create_map(*[x for k, v in STATUS_RANK.items()
                                     for x in (F.lit(k), F.lit(v))])[st], F.lit(0))
    return F.struct(parse_ts(F.col("modified_datetime")).alias("k_mod"), rank.alias("k_status"), "closed_datetime",
                    *[c for c in columns if c not in ("incident_id", "closed_datetime")])


def latest_versions(raw: DataFrame, columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """One raw row per incident_id: its winning version.

    The order key holds all ``columns``, so the greatest key alone gives the row.
    Rows are dealt out by incident first: few incidents have several versions, and
    sorting whole input tasks to merge those early costs more than it saves.  Their
    tasks are as many as the rows need to be sorted in memory.
    """
    best = raw.repartition(task_count(raw), "incident_id").groupBy("incident_id").agg(F.max(version_order_key(raw, columns)).alias("v"))
    return best.select(*[c if c == "incident_id" else F.col(f"v.{c}") for c in columns])


def quarantine_reason(df: DataFrame) -> Column:
    start = parse_ts(F.col("start_datetime"))
    no_corr = F.col("corridor").isNull() | (F.col("corridor") == "")
    return F.concat_ws("; ", F.when(start.isNull(), F.lit("no start")),
                       F.when(no_corr, F.lit("no corridor")))


def split_winners(winners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current incidents, quarantine) from the winning raw versions."""
    flagged = winners.withColumn("_reason", quarantine_reason(winners))
    good = flagged.filter(F.col("_reason") == "").drop("_reason")
    bad = (flagged.filter(F.col("_reason") != "")
           .select(F.col("_reason").alias("reason"), *[F.col(c) for c in RAW_COLUMNS]))
    return normalize_incidents(good), bad


def normalize_incidents(raw: DataFrame) -> DataFrame:
    """Typed, defaulted current-incident columns from winning raw rows."""
    start = parse_ts(F.col("start_datetime"))
    closed = parse_ts(F.col("closed_datetime"))
    cols = {c: F.coalesce(F.col(c), F.lit("unknown")) for c in UNKNOWN_DEFAULTS}
    df = raw.select(
        F.col("incident_id"),
        *[cols[c].alias(c) if c in cols else F.col(c)
          for c in ["event_type", "event_cause", "corridor", "zone", "police_station",
                    "junction", "priority", "status", "veh_type", "description"]],
        null_if_zero_or_nan(F.col("latitude")).alias("latitude"),
        null_if_zero_or_nan(F.col("longitude")).alias("longitude"),
        start.alias("start_ts"),
        parse_ts(F.col("created_date")).alias("created_ts"),
        closed.alias("closed_ts"),
        parse_ts(F.col("resolved_datetime")).alias("resolved_ts"),
        closure_flag(F.col("requires_road_closure")).alias("requires_road_closure"),
        truthy_int(F.col("authenticated")).alias("authenticated"),
    )
    dur = duration_hours(F.col("start_ts"), F.col("closed_ts"))
    df = (df.withColumn("hour_of_day", utc_hour("start_ts"))
          .withColumn("day_of_week", utc_weekday("start_ts"))
          .withColumn("month", utc_month("start_ts"))
          .withColumn("is_weekend", (F.col("day_of_week") >= 5).cast("int"))
          .withColumn("hour_band", hour_band(F.col("hour_of_day")))
          .withColumn("duration_h", F.when((dur > 0) & (dur <= 24), dur)))
    return df.select(*CURRENT_COLUMNS)


def current_incidents(raw: DataFrame) -> DataFrame:
    """Current incidents (valid winners only) straight from the raw export.

    The raw columns after the description are left out: they only decide between
    versions that give the same current incident.
    """
    winners = latest_versions(raw, RAW_COLUMNS[:RAW_COLUMNS.index("description") + 1])
    return normalize_incidents(winners.filter(quarantine_reason(winners) == ""))
