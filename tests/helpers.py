"""Builders of small made-up inputs for unit tests."""

from roadpulse.sources.tables import INCIDENT_LOG_SCHEMA

RAW_COLS = [f.name for f in INCIDENT_LOG_SCHEMA.fields]


def raw_rows(spark, rows):
    """Raw incident-log rows from dicts; missing columns are NULL."""
    data = [tuple(r.get(c) for c in RAW_COLS) for r in rows]
    return spark.createDataFrame(data, INCIDENT_LOG_SCHEMA)
