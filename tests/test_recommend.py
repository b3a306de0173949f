from pyspark.sql import functions as F

from roadpulse.operators import recommend


def test_officers_golden(spark):
    bar = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", "b", "c", "d"])], "plan_id bigint, barricades array<string>")
    got = {(r.plan_id, r.severity): r for r in recommend.officer_requirements(bar).collect()}
    h = got[(1, "HIGH")]
    assert (h.primary_min, h.primary_max, h.adjacent_total, h.total_min, h.total_max) == (8, 12, 4, 12, 16)
    low = got[(2, "LOW")]
    assert (low.primary_min, low.primary_max, low.adjacent_total, low.n_adj) == (2, 4, 0, 3)


def _events(spark):
    return spark.createDataFrame([(1, "CBD 2"), (2, "Empty")], "plan_id bigint, corridor string")


def _meta(spark):
    return spark.createDataFrame([("CBD 2", 12.97, 77.59), ("Empty", 12.97, 77.59)],
                                 "corridor string, mean_lat double, mean_lng double")


def test_barricades_near_junctions_only(spark):
    rows = [("CBD 2", "NearA", 12.97, 77.59), ("CBD 2", "NearA", 12.97, 77.59),
            ("CBD 2", "NearB", 12.98, 77.60), ("CBD 2", "NearB", 12.98, 77.60),
            ("CBD 2", "FarJunc", 10.0, 76.0), ("CBD 2", "FarJunc", 10.0, 76.0), ("CBD 2", "FarJunc", 10.0, 76.0)]
    closures = spark.createDataFrame(rows, "corridor string, junction string, latitude double, longitude double")
    got = {r.plan_id: (r.barricades, r.radius_used) for r in
           recommend.barricade_positions(_events(spark), _meta(spark), closures).collect()}
    assert got[1] == (["NearA", "NearB"], 2.0)
    assert got[2] == ([], None)


def test_barricades_fallback_to_all_junctions(spark):
    rows = [("CBD 2", "OnlyNear", 12.97, 77.59), ("CBD 2", "Far1", 10.0, 76.0), ("CBD 2", "Far1", 10.0, 76.0),
            ("CBD 2", "NoCoords", None, None)]
    closures = spark.createDataFrame(rows, "corridor string, junction string, latitude double, longitude double")
    r = recommend.barricade_positions(_events(spark), _meta(spark), closures).filter("plan_id = 1").first()
    assert r.barricades == ["Far1", "NoCoords", "OnlyNear"] and r.radius_used is None


def test_cooccurrence_matches_brute_force(spark):
    import random
    rng = random.Random(11)
    base = 1_700_000_000
    rows = [(i, rng.choice("ABCD"), "morning", base + rng.randrange(0, 20_000)) for i in range(300)]
    df = spark.createDataFrame(rows, "incident_id bigint, corridor string, hour_band string, t bigint").select(
        "incident_id", "corridor", "hour_band", F.timestamp_seconds("t").alias("start_ts"))
    got = {(r.incident_id, r.other_corridor): r.n for r in recommend.forward_cooccurrence(df).collect()}
    want = {}
    for i, c, _, t in rows:
        for j, d, _, t2 in rows:
            if d != c and t <= t2 <= t + 3600:
                want[(i, d)] = want.get((i, d), 0) + 1
    assert got == want


def test_cooccurrence_shuffles_incidents_not_pairs(spark):
    df = spark.range(4000).select(
        F.col("id").alias("incident_id"), (F.col("id") % 40).cast("string").alias("corridor"), F.lit("night").alias("hour_band"),
        F.timestamp_seconds(1_700_000_000 + F.col("id") % 600).alias("start_ts"))
    out = recommend.forward_cooccurrence(df)
    assert out.count() > 30 * 4000
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 1 and "Join" not in plan


def test_diversion_lookup_fallback(spark):
    graph = spark.createDataFrame([("A", "evening", 1, "X"), ("A", "evening", 2, "Y"), ("A", "night", 1, "Z")],
                                  "corridor string, hour_band string, rank int, diversion string")
    ev = spark.createDataFrame([(1, "A", "2026-01-01 20:00:00"), (2, "A", "2026-01-01 09:00:00"),
                                (3, "B", "2026-01-01 09:00:00")], "plan_id bigint, corridor string, s string").select(
        "plan_id", "corridor", F.to_timestamp("s").alias("event_start"))
    got = {r.plan_id: (r.diversions, r.source) for r in recommend.diversion_lookup(ev, graph).collect()}
    assert got == {1: (["X", "Y"], "exact"), 2: (["X", "Y"], "other_band"), 3: ([], "none")}
