"""Analysis enrichment of current incidents: resolution time, calendar, description features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.columns import clip
from roadpulse.functions.text import (
    HIGH_SEVERITY_CAUSES, PROBLEM_WORDS_PATTERN, THEME_PATTERNS, ascii_word_regex,
    keyword_flag_columns, normalize_description, normalized_word_count, theme_flag,
    whitespace_word_count,
)
from roadpulse.operators.versions import CURRENT_COLUMNS

DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]


def _minutes(a, b):
    return (F.unix_micros(F.col(b)) - F.unix_micros(F.col(a))) / F.lit(60_000_000.0)


def time_bin(hour) -> F.Column:
    h = F.col(hour) if isinstance(hour, str) else hour
    return (F.when(h.between(7, 10), "Morning peak (7-10)")
            .when(h.between(17, 20), "Evening peak (17-20)")
            .when(h.between(11, 16), "Midday (11-16)").otherwise("Off-peak"))


def normalized_text(df: DataFrame) -> DataFrame:
    """incident_id, desc_normalized, desc_word_count."""
    norm = normalize_description(F.col("description"))
    return (df.select("incident_id", norm.alias("desc_normalized"))
            .withColumn("desc_word_count", normalized_word_count("desc_normalized")))


def enrich(current: DataFrame) -> DataFrame:
    """Current incidents plus resolution, calendar and description columns (description dropped)."""
    res = F.when(F.col("closed_ts").isNotNull(), _minutes("start_ts", "closed_ts")).otherwise(
        _minutes("start_ts", "resolved_ts"))
    lag = F.when(F.col("created_ts").isNotNull(), clip(_minutes("start_ts", "created_ts"), 0.0, 120.0))
    norm = normalize_description(F.col("description"))
    df = current.select(
        *[c for c in CURRENT_COLUMNS if c != "description"],
        clip(res, 0.0, 1440.0).cast("double").alias("resolution_minutes"),
        F.col("hour_of_day").alias("hour"),
        F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), F.col("day_of_week") + 1).alias("day_name"),
        F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.col("month")).alias("month_name"),
        (F.col("day_of_week") >= 5).alias("weekend"),
        ((F.col("hour_of_day") >= 22) | (F.col("hour_of_day") <= 5)).alias("is_night"),
        time_bin("hour_of_day").alias("time_bin"),
        F.coalesce(F.col("status").isin("closed", "resolved"), F.lit(False)).alias("was_resolved"),
        lag.cast("double").alias("log_lag_minutes"),
        norm.alias("desc_normalized"),
        F.coalesce(F.length("description"), F.lit(0)).cast("int").alias("desc_char_count"),
        F.coalesce(F.col("description").contains("[PHONE]"), F.lit(False)).alias("desc_has_phone"),
        F.coalesce(F.col("description").contains("[LOCATION]"), F.lit(False)).alias("desc_has_location"),
    )
    df = df.withColumn("desc_word_count", normalized_word_count("desc_normalized"))
    df = df.select("*", *keyword_flag_columns("desc_normalized"))
    order = [c for c in CURRENT_COLUMNS if c != "description"] + [
        "resolution_minutes", "hour", "day_name", "month_name", "weekend", "is_night", "time_bin",
        "was_resolved", "log_lag_minutes", "desc_normalized", "desc_word_count", "desc_char_count",
        "desc_has_phone", "desc_has_location", "desc_breakdown", "desc_accident", "desc_waterlogging",
        "desc_tree_fall", "desc_road_block", "desc_construction", "desc_traffic_slow", "desc_event",
        "desc_vehicle_type", "desc_location_ref", "desc_severity_high"]
    return df.select(*order)


def text_flags(current: DataFrame) -> DataFrame:
    """Six whole-word theme flags, raw word count and the rebuilt high-severity flag."""
    d = F.lower(F.coalesce(F.col("description"), F.lit("")))
    flags = {name: theme_flag(d, name) for name in THEME_PATTERNS}
    problem = d.rlike(ascii_word_regex(PROBLEM_WORDS_PATTERN))
    high = (F.col("event_cause").isin(*HIGH_SEVERITY_CAUSES)
            | (F.col("requires_road_closure")
               & ((flags["desc_traffic_slow"] == 1) | (flags["desc_accident"] == 1) | problem)))
    return current.select(
        "incident_id",
        *[flags[n].alias(n) for n in ["desc_traffic_slow", "desc_breakdown", "desc_waterlogging",
                                      "desc_accident", "desc_construction", "desc_road_block"]],
        whitespace_word_count(d).alias("desc_word_count"),
        F.coalesce(high, F.lit(False)).cast("int").alias("new_severity_high"))
