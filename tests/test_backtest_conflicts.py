"""The monthly backtest against refitted baselines, and event conflicts against all pairs."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import backtest, conflicts, impact
from roadpulse.plans import queries_plan as plan
from roadpulse.plans.catalog import catalog


def _incidents(spark, sf001):
    cat = catalog(spark, sf001)
    return cat.current().select("incident_id", "start_ts", "corridor", "zone", "hour_band", "day_of_week").join(
        cat.window_counts().select("incident_id", "window_count"), "incident_id")


def test_backtest_equals_refitting_every_month(spark, sf001):
    rows = _incidents(spark, sf001).toPandas()
    rows["month"] = rows.start_ts.dt.to_period("M").dt.to_timestamp()
    months = sorted(rows.month.unique())
    facts = spark.createDataFrame(rows.drop(columns=["month"]))
    starts = spark.createDataFrame([(m.to_pydatetime(),) for m in months], "m timestamp")
    fitted = impact.corridor_baselines(facts.join(F.broadcast(starts), F.col("start_ts") < F.col("m")), by=["m"]).toPandas()
    cells = {(r.m, r.corridor, r.hour_band, r.day_of_week): r.baseline for r in fitted.itertuples()}
    got = {r.month: r for r in plan.baseline_backtest(spark, sf001).collect()}
    assert sorted(got) == [m.date() for m in months[1:]]
    for m in months[1:]:
        past, now, r = rows[rows.start_ts < m], rows[rows.month == m], got[m.date()]
        naive = past.window_count.mean()
        forecast = [cells.get((m, x.corridor, x.hour_band, x.day_of_week), naive) for x in now.itertuples()]
        assert (r.n, r.n_history) == (len(now), len(past))
        assert r.mae == pytest.approx(abs(now.window_count - forecast).mean())
        assert r.naive_mae == pytest.approx(abs(now.window_count - naive).mean())
        assert r.bias == pytest.approx((forecast - now.window_count).mean())


def test_later_incidents_leave_earlier_months_alone(spark, sf001):
    rows = _incidents(spark, sf001)
    limit = datetime(2024, 7, 1)
    both = [{r.month: (r.n, r.n_history, pytest.approx(r.mae)) for r in backtest.forecast_errors(x).collect() if r.month < limit.date()}
            for x in (rows, rows.filter(F.col("start_ts") < limit))]
    assert both[0] == both[1] and both[0]


@pytest.mark.parametrize("part_rows", [2000, 3])
def test_conflicts_match_all_pairs(spark, part_rows, monkeypatch):
    """Made-up events; half of them on one corridor, some exactly 2.5 hours apart."""
    monkeypatch.setattr(conflicts.close_pairs, "__defaults__", (conflicts.CLOSE_SECONDS, part_rows))
    rng, names = random.Random(2), ["A", "a", "B", "C "]
    events = [(i, names[0] if i % 2 else rng.choice(names), datetime(2026, 1, 1) + timedelta(minutes=15 * rng.randrange(200))) for i in range(90)]
    lists = {i: (rng.sample(names, rng.randint(0, 2)), rng.sample("wxyz", rng.randint(0, 3))) for i, *_ in events}
    lists = {i: ([d for d in div if d != events[i][1]], bar) for i, (div, bar) in lists.items()}
    expected = []
    for a, ca, ta in events:
        for b, cb, tb in events:
            gap = abs((ta - tb).total_seconds()) / 60
            if a >= b or gap > 150:
                continue
            expected += [(a, b, "same_corridor", ca, gap)] * (ca == cb)
            expected += [(a, b, "diversion", cb, gap)] * (cb in lists[a][0]) + [(a, b, "diversion", ca, gap)] * (ca in lists[b][0])
            expected += [(a, b, "junction", j, gap) for j in set(lists[a][1]) & set(lists[b][1])]
    found = conflicts.plan_conflicts(
        spark.createDataFrame(events, "plan_id long, corridor string, event_start timestamp"),
        spark.createDataFrame([(i, x[0]) for i, x in lists.items()], "plan_id long, diversions array<string>"),
        spark.createDataFrame([(i, x[1]) for i, x in lists.items()], "plan_id long, barricades array<string>"))
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected


def test_conflicts_of_upcoming_events_are_unique(spark, sf001):
    found = plan.event_plan_conflicts(spark, sf001)
    assert found.columns == ["plan_a", "plan_b", "conflict", "item", "gap_minutes"]
    assert found.count() == found.select("plan_a", "plan_b", "conflict", "item").distinct().count()
