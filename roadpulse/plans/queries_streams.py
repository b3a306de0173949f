"""Queries that run the streaming jobs to completion over an input folder and return the result."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.columns import parse_ts
from roadpulse.plans.catalog import catalog
from roadpulse.operators import versions
from roadpulse.sources import incident_history
from roadpulse.sources.tables import REPORT_SCHEMA, table_path
from roadpulse.streaming import jobs

# Versions modified before this instant form the stored table; later ones arrive as a batch.
UPSERT_CUTOFF = "2025-01-01 00:00:00"


def _run_dir(cat, name: str) -> str:
    return cat.path(f"{name}-{uuid.uuid4().hex}")


def upsert_incident_versions(spark: SparkSession, base: str) -> DataFrame:
    """Current incidents after a batch of later versions was added to the history of early ones."""
    cat = catalog(spark, base)
    raw = cat.read("incident_log")
    mod = parse_ts(F.col("modified_datetime"))
    early = mod.isNull() | (mod < F.to_timestamp(F.lit(UPSERT_CUTOFF)))
    history = _run_dir(cat, "incident_history")
    incident_history.append_versions(raw.filter(early), history)
    incident_history.append_versions(raw.filter(~early), history)
    return versions.current_incidents(incident_history.stored_versions(spark, history))


def _source(base: str, name: str) -> str:
    """A glob matching exactly the table's parquet file(s): file streams watch globs or folders."""
    return table_path(base, name)[:-len("parquet")] + "parq[u]et"


def stream_incident_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Incident export ingested as a file stream; each incident keeps its newest version."""
    cat = catalog(spark, base)
    d = _run_dir(cat, "incident_stream")
    jobs.ingest_stream(spark, _source(base, "incident_log"), f"{d}/history", f"{d}/checkpoint")
    return versions.current_incidents(incident_history.stored_versions(spark, f"{d}/history"))


def _all_windows(spark: SparkSession, folder: str, run: Callable[[str, str], None]) -> DataFrame:
    """What ``run(sink, checkpoint)`` writes until its input has ended and every window is closed."""
    sink, checkpoint = f"{folder}/sink", f"{folder}/checkpoint"
    run(sink, checkpoint)
    jobs.advance_clock(spark, checkpoint)
    run(sink, checkpoint)
    return spark.read.parquet(sink)


def stream_hourly_corridor_volumes(spark: SparkSession, base: str) -> DataFrame:
    """Distinct incidents per corridor and hour from the incident stream."""
    return _all_windows(spark, _run_dir(catalog(spark, base), "hourly_volumes"), lambda sink, checkpoint: jobs.hourly_volumes_stream(
        spark, _source(base, "incident_log"), sink, checkpoint))


def stream_live_excess(spark: SparkSession, base: str) -> DataFrame:
    """Sliding-window incident counts minus the static corridor baseline."""
    cat = catalog(spark, base)
    baselines = cat.baselines()
    return _all_windows(spark, _run_dir(cat, "live_excess"), lambda sink, checkpoint: jobs.live_excess_stream(
        spark, _source(base, "incident_log"), baselines, sink, checkpoint))


def stream_report_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Filed reports ingested as a stream without double submissions."""
    cat = catalog(spark, base)
    d = _run_dir(cat, "report_stream")
    jobs.report_stream_ingest(spark, _source(base, "post_event_reports"), f"{d}/history", f"{d}/checkpoint")
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{d}/history")
