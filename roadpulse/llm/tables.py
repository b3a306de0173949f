"""Written intermediate tables and small helpers that several text jobs share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from roadpulse.session import work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    This cuts the lineage: an executor that is lost later costs a read of this
    table, not the work that made it.
    """
    path = work_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
