from pyspark.sql import functions as F

from roadpulse.operators import versions
from roadpulse.sources.incident_history import append_versions, stored_versions
from tests.helpers import raw_rows


def _base(**kw):
    row = {"incident_id": 1, "corridor": "C1", "start_datetime": "2024-01-01 10:00:00+00:00",
           "status": "active", "modified_datetime": "2024-01-01 10:05:00+00:00"}
    row.update(kw)
    return row


def test_latest_version_wins_and_ties(spark):
    rows = [
        _base(status="active", modified_datetime="2024-01-01 10:05:00+00:00", description="old"),
        _base(status="closed", modified_datetime="2024-01-01 11:00:00+00:00", description="new"),
        _base(status="active", modified_datetime="garbage", description="junk"),
        # same instant written two ways: status rank decides
        _base(incident_id=2, status="active", modified_datetime="2024-01-02T10:00:00.000Z", description="a"),
        _base(incident_id=2, status=" Closed ", modified_datetime="2024-01-02 10:00:00+00:00", description="c"),
        # exact repeats
        _base(incident_id=3, description="x"), _base(incident_id=3, description="x"),
    ]
    cur = versions.current_incidents(raw_rows(spark, rows))
    got = {r.incident_id: r.description for r in cur.collect()}
    assert got == {1: "new", 2: "c", 3: "x"}


def test_quarantine_and_defaults(spark):
    rows = [
        _base(incident_id=10, start_datetime="not a date"),
        _base(incident_id=11, corridor=""),
        _base(incident_id=12, corridor=None),
        _base(incident_id=13, latitude=0.0, longitude=77.5, requires_road_closure=" 1 ", authenticated="t",
              closed_datetime="2024-01-01 12:30:00+00:00"),
    ]
    cur, quar = versions.split_winners(versions.latest_versions(raw_rows(spark, rows)))
    q = {r.incident_id: r.reason for r in quar.collect()}
    assert q == {10: "no start", 11: "no corridor", 12: "no corridor"}
    r = cur.first()
    assert r.incident_id == 13 and r.latitude is None and r.longitude == 77.5
    assert r.requires_road_closure is True and r.authenticated == 1
    assert r.event_type == "unknown" and r.junction == "unknown"
    assert abs(r.duration_h - 2.5) < 1e-12 and r.hour_band == "morning" and r.day_of_week == 0


def test_odd_table_one_row_per_incident(spark, data_dir):
    from roadpulse.sources.tables import read_table
    raw = read_table(spark, f"{data_dir}/odd", "incident_log")
    cur, quar = versions.split_winners(versions.latest_versions(raw))
    n_ids = raw.select("incident_id").distinct().count()
    assert cur.count() + quar.count() == n_ids
    assert cur.groupBy("incident_id").count().filter("count > 1").count() == 0
    assert cur.filter(F.col("start_ts").isNull() | F.col("corridor").isNull()).count() == 0


def test_appending_a_batch_twice_changes_nothing(spark, data_dir, tmp_path):
    from roadpulse.functions.columns import parse_ts
    from roadpulse.sources.tables import read_table
    raw = read_table(spark, f"{data_dir}/sf0.001", "incident_log")
    mod = parse_ts(F.col("modified_datetime"))
    early = mod.isNull() | (mod < F.to_timestamp(F.lit("2025-01-01 00:00:00")))
    history = str(tmp_path / "history")
    full, rejected = versions.split_winners(versions.latest_versions(raw))
    for batch in (~early, early, ~early):
        append_versions(raw.filter(batch), history)
        current, quarantine = versions.split_winners(versions.latest_versions(stored_versions(spark, history)))
    for found, expected in ((current, full), (quarantine, rejected)):
        assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0


def test_versions_are_sorted_once(spark):
    rows = [_base(description="b", cargo_material="x"), _base(description="b", cargo_material="y"), _base(description=None, cargo_material="z")]
    raw = raw_rows(spark, rows)
    assert [r.cargo_material for r in versions.latest_versions(raw).collect()] == ["y"]
    current = versions.current_incidents(raw)
    assert [r.description for r in current.collect()] == ["b"]
    # Whole rows are sorted once, after the shuffle.
    plan = current._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Sort [") == 1
