import random

import pytest
from pyspark.sql import functions as F

from roadpulse.functions.columns import hour_band, parse_ts, utc_hour, utc_weekday
from roadpulse.operators import impact
from roadpulse.operators.frames import exact_quantiles, positions
from roadpulse.operators.range_count import range_probe_counts


def _incidents(spark, rows):
    df = spark.createDataFrame(rows, "incident_id bigint, corridor string, s string")
    return df.select("incident_id", "corridor", parse_ts("s").alias("start_ts"))


def test_window_counts_golden(spark):
    rows = [(1, "CBD 2", "2024-02-12 18:00:00+00:00"), (2, "ORR East 1", "2024-01-30 09:00:00+00:00"),
            (3, "CBD 2", "2024-02-12 17:30:00+00:00"), (4, "Tumkur Road", "2024-03-07 08:00:00+00:00"),
            (5, "ORR East 1", "2024-01-30 09:30:00+00:00"), (6, "CBD 2", "2024-02-12 19:00:00+00:00")]
    got = {r.incident_id: r.window_count for r in impact.window_counts(_incidents(spark, rows)).collect()}
    assert got[1] == 2 and got[2] == 1 and got[5] == 1


def test_window_counts_edges_inclusive(spark):
    rows = [(1, "A", "2024-01-01 10:00:00+00:00"), (2, "A", "2024-01-01 11:00:00+00:00"),
            (3, "A", "2024-01-01 11:30:00+00:00"), (4, "A", "2024-01-01 11:30:00.000001+00:00"),
            (5, "A", "2024-01-01 10:00:00+00:00"), (6, "a", "2024-01-01 10:00:00+00:00")]
    got = {r.incident_id: r.window_count for r in impact.window_counts(_incidents(spark, rows)).collect()}
    # 1: others in [09:00, 11:30] on 'A': 2, 3, 5 (4 is one microsecond late); 6 is another corridor.
    assert got == {1: 3, 2: 4, 3: 2, 4: 2, 5: 3, 6: 0}


def test_window_counts_match_brute_force(spark):
    rng = random.Random(7)
    base = 1_700_000_000
    rows = []
    for i in range(400):
        t = base + rng.randrange(0, 3 * 86400)
        rows.append((i, rng.choice(["A", "B", "C"]), t))
    df = spark.createDataFrame(rows, "incident_id bigint, corridor string, t bigint").select(
        "incident_id", "corridor", F.timestamp_seconds("t").alias("start_ts"))
    sweep = impact.window_counts(df, post_hs=(1.0, 2.5), keep=("corridor",))
    got = {(r.post_h, r.incident_id): r.window_count for r in sweep.collect()}
    for post in (1.0, 2.5):
        for i, c, t in rows:
            want = sum(1 for j, c2, t2 in rows if j != i and c2 == c and t - 3600 <= t2 <= t + post * 3600)
            assert got[(post, i)] == want


def test_range_probe_counts_random(spark):
    rng = random.Random(3)
    pts = [(rng.choice("xy"), rng.randrange(0, 50_000)) for _ in range(300)]
    probes = [(k, rng.choice("xyz"), rng.randrange(-100, 50_100), rng.random() < 0.5) for k in range(200)]
    p = spark.createDataFrame(pts, "key string, t bigint")
    q = spark.createDataFrame(probes, "pid int, key string, x bigint, inclusive boolean")
    got = {r.pid: r.c for r in range_probe_counts(p, q, bucket_micros=997).collect()}
    for pid, k, x, inc in probes:
        want = sum(1 for kk, t in pts if kk == k and (t <= x if inc else t < x))
        assert got[pid] == want


def test_exact_quantiles_match_numpy(spark):
    np = pytest.importorskip("numpy")
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", "c"]), float(rng.randrange(0, 40))) for _ in range(333)] + [("d", 1.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.q1, r.med, r.q9) for r in
           exact_quantiles(df, "v", ["g"], {"q1": 1 / 3, "med": 0.5, "q9": 0.9}).collect()}
    for g in "abcd":
        vals = np.array([v for gg, v in rows if gg == g])
        n, q1, med, q9 = got[g]
        assert n == len(vals)
        assert np.allclose([q1, med, q9], np.percentile(vals, [100 / 3, 50, 90]))


def test_positions_are_dense_per_group(spark):
    df = spark.range(0, 1000).select(F.col("id"), (F.col("id") % 3).alias("g"), (-F.col("id")).alias("o"))
    pos = positions(df, ["g"], ["o"], n_ranges=7)
    for g in range(3):
        got = sorted((r.pos, r.id) for r in pos.filter(F.col("g") == g).collect())
        ids = sorted((i for i in range(1000) if i % 3 == g), reverse=True)
        assert [p for p, _ in got] == list(range(len(ids)))
        assert [i for _, i in got] == ids


def test_labels_invariants(spark, sf001):
    from roadpulse.plans.catalog import catalog
    cat = catalog(spark, sf001)
    lab = cat.labels()
    thr = cat.thresholds().first()
    assert thr.low <= thr.high
    assert set(r[0] for r in lab.select("severity").distinct().collect()) <= {"LOW", "MEDIUM", "HIGH"}
    bad = lab.filter(((F.col("impact_score") <= thr.low) & (F.col("severity") != "LOW"))
                     | ((F.col("impact_score") > thr.high) & (F.col("severity") != "HIGH")))
    assert bad.count() == 0
    base = cat.baselines()
    n_corr = cat.labels().filter("split = 'train'").select("corridor").distinct().count()
    n_band = cat.labels().filter("split = 'train'").select("hour_band").distinct().count()
    assert base.count() == n_corr * n_band * 7
    assert base.filter(F.col("baseline").isNull()).count() == 0


def test_folds_balanced(spark, sf001):
    from roadpulse.plans.catalog import catalog
    train = catalog(spark, sf001).labels().filter("split = 'train'")
    folds = impact.stratified_folds(train)
    sizes = folds.groupBy("severity", "fold").count().groupBy("severity").agg(
        (F.max("count") - F.min("count")).alias("spread")).collect()
    assert all(r.spread <= 1 for r in sizes)


def test_hour_band_and_weekday_helpers(spark):
    df = spark.createDataFrame([("2024-06-09 23:59:59+00:00",)], "s string").select(parse_ts("s").alias("t"))
    r = df.select(hour_band(utc_hour("t")).alias("b"), utc_weekday("t").alias("d")).first()
    assert (r.b, r.d) == ("evening", 6)
