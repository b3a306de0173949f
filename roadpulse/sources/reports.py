"""Append-only post-event report history with a fixed 19-column schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.sources.tables import REPORT_SCHEMA


class SchemaMismatch(ValueError):
    """A batch whose columns or types differ from the report schema."""


def check_report_batch(batch: DataFrame) -> DataFrame:
    """Reject a batch whose column names, order or types differ from the schema."""
    got = [(f.name, f.dataType) for f in batch.schema.fields]
    want = [(f.name, f.dataType) for f in REPORT_SCHEMA.fields]
    if got != want:
        raise SchemaMismatch(f"report batch columns {got} do not match {want}")
    return batch


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def append_reports(spark: SparkSession, batch: DataFrame, history_path: str) -> DataFrame:
    """Append a batch to the history, creating it (empty, with the schema) when absent.

    Earlier files are never rewritten: the write is a parquet append, so a
    failed append leaves the history as it was (Spark commits files only on
    job success).
    """
    check_report_batch(batch)
    if not _exists(spark, history_path):
        spark.createDataFrame([], REPORT_SCHEMA).write.mode("append").parquet(history_path)
    batch.write.mode("append").parquet(history_path)
    return read_history(spark, history_path)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).parquet(history_path)


def history_view(history: DataFrame) -> DataFrame:
    """Display columns, newest filing first."""
    return history.select(
        F.col("report_datetime").alias("filed"), F.col("event_name").alias("event"), "corridor",
        F.col("predicted_severity").alias("pred_severity"), "actual_congestion",
        F.col("actual_attendance").alias("attendance"), F.col("officers_deployed").alias("officers"),
        F.col("deployment_effectiveness").alias("effectiveness"),
        F.col("public_safety_score").alias("safety_score")).orderBy(F.desc("filed"))
