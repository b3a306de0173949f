"""Steps that many jobs share: they join incidents once, and their tasks grow in number with the input, not in size."""

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import frames, recommend
from roadpulse.operators.impact import window_counts
from roadpulse.operators.versions import latest_versions
from roadpulse.plans import queries_models
from roadpulse.plans.catalog import Catalog, catalog
from roadpulse.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _incidents(spark, n):
    return spark.range(n).select(F.col("id").alias("incident_id"), F.lit("CBD 2").alias("corridor"),
                                 F.timestamp_seconds(1_700_000_000 + F.col("id") * 3600).alias("start_ts"))


def test_more_versions_are_sorted_in_more_tasks(spark, sf001, monkeypatch):
    raw = read_table(spark, sf001, "incident_log")
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 50)
    assert latest_versions(raw).rdd.getNumPartitions() == -(-raw.count() // 50)


def test_more_incidents_are_counted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 10)
    counts = window_counts(_incidents(spark, 230))
    assert ", 23" in next(line for line in _plan(counts).splitlines() if "RepartitionByExpression" in line)
    assert {r.window_count for r in counts.collect()} == {1, 2}  # an hour before, and an hour after


def test_more_values_are_ranked_in_more_ranges(spark, monkeypatch):
    """Groups of uneven sizes, one of them null, spread over many small ranges."""
    monkeypatch.setattr(frames, "ROWS_PER_RANGE", 10)
    values = spark.range(400).select(F.when(F.col("id") % 7 > 0, F.floor(F.sqrt("id"))).alias("g"), (F.col("id") * 37 % 101).alias("v"))
    assert frames._stored_ranges(values, [F.col("v")], None).select("_rng").distinct().count() > 20
    found = frames.exact_quantiles(values, "v", ["g"], {"low": 0.0, "mid": 0.4, "high": 1.0})
    want = values.filter("g IS NOT NULL").groupBy("g").agg(F.count("v"), *[F.expr(f"percentile(v, {q})") for q in (0.0, 0.4, 1.0)])
    assert {r[0]: pytest.approx(r[1:]) for r in want.collect()} == {r[0]: tuple(r[1:]) for r in found.collect()}


def test_corridor_profiles_read_incidents_without_joining_them(spark):
    rows = [("A", "south", None, 1.0, 5.0), ("A", "north", "p2", 3.0, None), ("A", None, "p2", None, 7.0), ("B", None, None, None, None)]
    train = spark.createDataFrame(rows, "corridor string, zone string, police_station string, latitude double, longitude double")
    found = recommend.corridor_metadata(train, spark.createDataFrame([("A",), ("C",)], "corridor string"))
    assert _plan(found).count("Join") == 1  # only requested corridors are looked up
    assert sorted(map(tuple, found.collect())) == [
        ("A", "north", "p2", 2.0, 6.0, True), ("B", None, None, None, None, True), ("C", "unknown", "unknown", 12.97, 77.59, False)]


@pytest.mark.parametrize("name", ["train_rows", "train_val_rows", "train_incidents", "scored_base"])
def test_incident_tables_are_read_without_a_join(spark, sf001, name):
    assert "Join" not in _plan(getattr(catalog(spark, sf001), name)())


def test_train_tables_hold_the_same_incidents(spark, sf001):
    cat = catalog(spark, sf001)
    ids = [{r[0] for r in df.select("incident_id").collect()} for df in (
        cat.train_rows(), cat.train_incidents(), cat.train_val_rows().filter(F.col("split") == "train"))]
    assert ids[0] and ids[0] == ids[1] == ids[2]


def test_risk_scores_are_not_joined(spark, sf001):
    scores = queries_models.risk_models(spark, sf001)
    assert scores.columns == ["incident_id", "congested", "law_order", "p_congestion", "p_law_order"]
    assert "Join" not in _plan(scores)
    assert scores.count() == scores.select("incident_id").distinct().count() > 0


def test_tables_outlive_a_new_catalog(spark, sf001):
    first = Catalog(spark, sf001).holiday_dimension()
    Catalog(spark, sf001).holiday_dimension()
    assert first.collect()
