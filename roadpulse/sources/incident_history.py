"""The history of exported incident versions: an ordinary table that batches are appended to.

The current incidents and the quarantine are what a keyed ``max`` over the version
order makes of the history.  A batch that is appended twice therefore changes
nothing, and neither does the order in which batches come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators.versions import RAW_COLUMNS
from roadpulse.sources.tables import INCIDENT_LOG_SCHEMA


def append_versions(batch: DataFrame, path: str) -> None:
    """Add raw incident versions to the history at ``path``, which the first batch creates."""
    batch.select(*RAW_COLUMNS).write.mode("append").parquet(path)


def stored_versions(spark: SparkSession, path: str) -> DataFrame:
    """All versions of the history at ``path``, for :func:`roadpulse.operators.versions.current_incidents` and the quarantine."""
    return spark.read.schema(INCIDENT_LOG_SCHEMA).parquet(path)
