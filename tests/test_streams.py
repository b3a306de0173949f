"""Streaming jobs give the batch answers and survive a restart on the same checkpoint."""

from datetime import UTC, datetime

from pyspark.sql import functions as F

from roadpulse.operators import versions
from roadpulse.plans import queries_streams
from roadpulse.sources.incident_history import stored_versions
from roadpulse.sources.tables import INCIDENT_LOG_SCHEMA, read_table
from roadpulse.streaming import jobs


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_stream_matches_batch_and_restarts(spark, sf001, tmp_path):
    src, history = queries_streams._source(sf001, "incident_log"), str(tmp_path / "history")
    batch = versions.current_incidents(read_table(spark, sf001, "incident_log"))
    sizes = []
    for _ in range(2):
        jobs.ingest_stream(spark, src, history, str(tmp_path / "ckpt"))
        stored = stored_versions(spark, history)
        assert _same(versions.current_incidents(stored), batch)
        sizes.append(stored.count())
    assert sizes[0] == sizes[1] == read_table(spark, sf001, "incident_log").count()


def test_hourly_volumes_stream_matches_batch(spark, sf001):
    out = queries_streams.stream_hourly_corridor_volumes(spark, sf001)
    want = jobs.hourly_volumes_batch(read_table(spark, sf001, "incident_log"))
    assert _same(out.select(*want.columns), want)


def test_report_stream_drops_double_submissions(spark, sf001):
    out = queries_streams.stream_report_ingest(spark, sf001)
    assert _same(out, read_table(spark, sf001, "post_event_reports").distinct())


def test_live_excess_stream_matches_batch(spark, sf001):
    from roadpulse.plans.catalog import catalog
    out = queries_streams.stream_live_excess(spark, sf001)
    want = jobs.live_excess_batch(read_table(spark, sf001, "incident_log"), catalog(spark, sf001).baselines())
    cols = ["corridor", "window_start", "window_end", "n"]
    assert _same(out.select(*cols), want.select(*cols))
    assert out.filter(F.col("baseline").isNotNull() & (F.abs(F.col("excess") - (F.col("n") - F.col("baseline"))) > 1e-9)).count() == 0


def test_a_batch_repeated_after_a_stop_adds_no_rows(spark, sf001, tmp_path):
    from roadpulse.plans.catalog import catalog
    baselines = catalog(spark, sf001).baselines()
    job = (spark, queries_streams._source(sf001, "incident_log"), baselines, str(tmp_path / "sink"), str(tmp_path / "ckpt"))
    jobs.live_excess_stream(*job, watermark="1 hour")
    once = spark.read.parquet(job[3]).collect()
    # As if the run had stopped after it wrote its last batch and before it noted that.
    last = max((p for p in (tmp_path / "ckpt" / "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    for noted in (last, last.with_name(f".{last.name}.crc")):
        noted.unlink(missing_ok=True)
    jobs.live_excess_stream(*job, watermark="1 hour")
    assert once and sorted(spark.read.parquet(job[3]).collect(), key=str) == sorted(once, key=str)


def test_the_clock_closes_windows_and_later_rows_of_them_are_late(spark, tmp_path):
    """Made-up incidents arrive in three runs; the clock moves before the second and the third."""
    source, sink, checkpoint = (str(tmp_path / x) for x in ("source", "sink", "checkpoint"))

    def run(*starts):
        rows = [(int(start.replace(":", "")), "Ring Road", f"2024-05-01 {start}:00Z") for start in starts]
        given = spark.createDataFrame(rows, "incident_id long, corridor string, start_datetime string")
        given.select(*[F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in INCIDENT_LOG_SCHEMA.fields]).write.mode("append").parquet(source)
        jobs.hourly_volumes_stream(spark, source, sink, checkpoint)
        closed = spark.read.schema("corridor string, window_start timestamp, n long").parquet(sink)
        return sorted((r.hour, r.n) for r in closed.select(F.hour("window_start").alias("hour"), "n").collect())

    assert run("08:10", "08:50", "09:05") == []
    jobs.advance_clock(spark, checkpoint, datetime(2024, 5, 1, 9, tzinfo=UTC))
    assert run() == [(8, 2)]
    assert run("08:20", "09:40") == [(8, 2)]
    jobs.advance_clock(spark, checkpoint)
    assert run() == [(8, 2), (9, 2)]
    assert run() == [(8, 2), (9, 2)]
