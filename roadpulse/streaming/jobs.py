"""Streaming jobs: incident upserts, corridor volumes, live excess and report ingest.

All streams read files with a declared schema, keep their progress in a
checkpoint folder (so a restart resumes without loss or repeats) and use
event-time watermarks to bound state.  ``available_now`` runs process what
is present and stop, which is how the jobs are scheduled and tested.
Windowed streams also read a clock (:func:`advance_clock`), which closes their
windows when no later incident comes to do so.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.columns import hour_band, parse_ts, utc_hour, utc_weekday
from roadpulse.sources.tables import INCIDENT_LOG_SCHEMA, REPORT_SCHEMA

#: Later than any incident's start.
END = datetime(9000, 1, 1, tzinfo=UTC)


def _run(writer, available_now: bool = True):
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    q.awaitTermination()
    return q


def incident_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    r = spark.readStream.schema(INCIDENT_LOG_SCHEMA)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(path)


def ingest_stream(spark: SparkSession, source: str, history: str, checkpoint: str) -> None:
    """Append raw incident versions to the history, each batch once; see :mod:`roadpulse.sources.incident_history`."""
    _run(incident_stream(spark, source).writeStream.outputMode("append").format("parquet").option("path", history)
         .option("checkpointLocation", checkpoint))


def _valid_starts(raw: DataFrame) -> DataFrame:
    return (raw.select("incident_id", "corridor", parse_ts(F.col("start_datetime")).alias("start_ts"))
            .filter(F.col("start_ts").isNotNull() & F.col("corridor").isNotNull()))


def _clock(spark: SparkSession, checkpoint: str) -> str:
    """The folder of notes on how far time has come, beside the stream's checkpoint; made if it isn't there."""
    folder = f"{checkpoint.rstrip('/')}-clock"
    spark.createDataFrame([], "until timestamp").write.mode("ignore").parquet(folder)
    return folder


def advance_clock(spark: SparkSession, checkpoint: str, until: datetime = END) -> None:
    """Tell the windowed stream of ``checkpoint`` that all incidents that start before ``until`` have arrived.

    Its next run closes the windows that end by then, though no later incident
    has come; earlier starts then count as late.  Without ``until`` the input is
    taken to have ended, and all windows close.
    """
    spark.createDataFrame([(until,)], "until timestamp").coalesce(1).write.mode("append").parquet(_clock(spark, checkpoint))


def hourly_volumes_batch(raw: DataFrame) -> DataFrame:
    # Windows are aligned to the epoch, so they are UTC hours in every session time zone.
    return (_valid_starts(raw).groupBy("corridor", F.window("start_ts", "1 hour").alias("w"))
            .agg(F.count_distinct("incident_id").alias("n")).select("corridor", *_limits(), "n"))


def _limits() -> list:
    return [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")]


def _window_counts(spark: SparkSession, source: str, checkpoint: str, watermark: str, length: str, slide: str | None = None) -> DataFrame:
    """Distinct incidents per corridor and window of the incident stream.

    The watermark follows the incidents' start times and the stream's clock, so a
    row counts as long as its window is open.
    """
    notes = (spark.readStream.schema("until timestamp").parquet(_clock(spark, checkpoint))
             .select((F.col("until") + F.expr(f"INTERVAL {watermark}")).alias("start_ts")))
    # Notes go once the watermark has seen them: a condition on the time isn't moved ahead of it.
    incident = F.when(F.col("corridor").isNull(), F.col("start_ts").isNull()).otherwise(True)
    return (_valid_starts(incident_stream(spark, source)).unionByName(notes, allowMissingColumns=True)
            .withWatermark("start_ts", watermark).filter(incident)
            .select("corridor", "incident_id", F.window("start_ts", length, slide).alias("w"))
            .dropDuplicates(["corridor", "incident_id", "w"])
            .groupBy("corridor", "w").agg(F.count(F.lit(1)).alias("n")).select("corridor", *_limits(), "n"))


def hourly_volumes_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, watermark: str = "48 hours") -> None:
    """Distinct incidents per corridor and UTC hour; windows appended once closed."""
    agg = _window_counts(spark, source, checkpoint, watermark, "1 hour")
    _run(agg.writeStream.outputMode("append").format("parquet").option("path", sink).option("checkpointLocation", checkpoint))


def live_windows(rows: DataFrame, length: str = "150 minutes", slide: str = "30 minutes") -> DataFrame:
    w = F.window("start_ts", length, slide)
    return rows.select("corridor", "incident_id", w.start.alias("window_start"), w.end.alias("window_end"))


def live_excess_batch(raw: DataFrame, baselines: DataFrame) -> DataFrame:
    win = live_windows(_valid_starts(raw))
    counts = win.groupBy("corridor", "window_start", "window_end").agg(F.count_distinct("incident_id").alias("n"))
    return with_baseline(counts, baselines)


def with_baseline(counts: DataFrame, baselines: DataFrame) -> DataFrame:
    keyed = counts.withColumn("hour_band", hour_band(utc_hour("window_start"))).withColumn(
        "day_of_week", utc_weekday("window_start"))
    j = keyed.join(baselines.select("corridor", "hour_band", "day_of_week", "baseline"),
                   ["corridor", "hour_band", "day_of_week"], "left")
    return j.select("corridor", "window_start", "window_end", "n", "baseline",
                    (F.col("n") - F.col("baseline")).alias("excess"))


def live_excess_stream(spark: SparkSession, source: str, baselines: DataFrame, sink: str, checkpoint: str,
                       watermark: str = "48 hours") -> None:
    """Sliding 2.5 h incident counts every 30 min, less the static baseline.

    The file sink lists each batch once, so a batch that is repeated after a stop adds no rows.
    """
    agg = _window_counts(spark, source, checkpoint, watermark, "150 minutes", "30 minutes")
    _run(with_baseline(agg, baselines).writeStream.outputMode("append").format("parquet").option("path", sink)
         .option("checkpointLocation", checkpoint))


def report_stream_ingest(spark: SparkSession, source: str, history: str, checkpoint: str,
                         watermark: str = "1 day") -> None:
    """Append filed reports to the history, dropping double submissions within the watermark."""
    cols = [f.name for f in REPORT_SCHEMA.fields]
    s = (spark.readStream.schema(REPORT_SCHEMA).parquet(source)
         .withColumn("_event_time", F.to_timestamp("report_datetime"))
         .withWatermark("_event_time", watermark)
         .dropDuplicatesWithinWatermark(cols))
    _run(s.select(*cols).writeStream.outputMode("append").format("parquet").option("path", history)
         .option("checkpointLocation", checkpoint))
