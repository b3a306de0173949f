import math
import random

import pytest
from pyspark.sql import functions as F

from roadpulse.functions.distributions import chi2_sf, normal_cdf
from roadpulse.operators import metrics, profile, stats


def _scored(spark, rows):
    return spark.createDataFrame(rows, "series string, score double, label int")


def _auc_brute(rows):
    pos = [s for _, s, l in rows if l == 1]
    neg = [s for _, s, l in rows if l == 0]
    tot = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return tot / (len(pos) * len(neg))


def test_auc_ap_youden_against_brute_force(spark):
    rng = random.Random(1)
    rows = [("s", round(rng.random(), 1), int(rng.random() < 0.4)) for _ in range(200)]
    df = _scored(spark, rows)
    auc = metrics.auc(df).first()
    assert abs(auc.auc - _auc_brute(rows)) < 1e-12
    thresholds = sorted({s for _, s, _ in rows}, reverse=True)
    P = sum(l for _, _, l in rows)
    N = len(rows) - P
    ap, prev_r, best = 0.0, 0.0, None
    for t in thresholds:
        tp = sum(1 for _, s, l in rows if s >= t and l == 1)
        fp = sum(1 for _, s, l in rows if s >= t and l == 0)
        r = tp / P
        ap += (r - prev_r) * tp / (tp + fp)
        prev_r = r
        j = tp / P - fp / N
        if best is None or j > best[0]:
            best = (j, t)
    assert abs(metrics.average_precision(df).first().ap - ap) < 1e-12
    y = metrics.youden(df).first()
    assert abs(y.j - best[0]) < 1e-12 and y.threshold == best[1]
    pts = metrics.roc_points(df).collect()
    assert len(pts) == len(thresholds) + 1


def test_classification_report_zero_division(spark):
    df = spark.createDataFrame([("A", "A"), ("A", "B"), ("B", "B"), ("C", "B")], "actual string, predicted string")
    rep = {r.class_name: r for r in metrics.classification_report(df, ["A", "B", "C", "D"]).collect()}
    assert rep["A"].precision == 1.0 and rep["A"].recall == 0.5
    assert rep["D"].f1 == 0.0 and rep["D"].support == 0
    assert abs(rep["accuracy"].f1 - 0.5) < 1e-12
    assert abs(rep["macro"].f1 - (2 / 3 + 0.5 + 0 + 0) / 4) < 1e-12


def test_mann_whitney_against_brute_force(spark):
    rng = random.Random(2)
    rows = [(float(rng.randrange(0, 15)), rng.randrange(0, 2)) for _ in range(120)]
    df = spark.createDataFrame(rows, "v double, g int")
    r = stats.rank_sum_table(df, "v", "g").first()
    x0 = [v for v, g in rows if g == 0]
    x1 = [v for v, g in rows if g == 1]
    u = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in x0 for b in x1)
    mw = stats.mann_whitney_columns(F.lit(r.n0), F.lit(r.n1), F.lit(r.r0), F.lit(r.ties))
    got = spark.range(1).select(mw["u"].alias("u")).first().u
    assert abs(got - u) < 1e-9


def test_distribution_helpers():
    assert abs(normal_cdf(1.959963984540054) - 0.975) < 1e-12
    assert abs(chi2_sf(3.841458820694124, 1) - 0.05) < 1e-10
    assert abs(chi2_sf(18.307038053275146, 10) - 0.05) < 1e-10
    assert normal_cdf(None) is None


def test_ols_against_closed_form(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(0, 2), rng.randrange(0, 6)) for _ in range(100)]
    data = [(1.0 + 0.7 * a - 0.2 * b + rng.gauss(0, 0.1), a, b) for a, b in rows]
    df = spark.createDataFrame(data, "y double, a int, b int")
    fit = stats.ols3(df, "y", "a", "b").first()
    import numpy as np
    X = np.array([[1, a, b] for _, a, b in data], dtype=float)
    y = np.array([d[0] for d in data])
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    assert np.allclose([fit.intercept, fit.b1, fit.b2], beta, atol=1e-8)
    resid = y - X @ beta
    assert math.isclose(fit.r2, 1 - (resid ** 2).sum() / ((y - y.mean()) ** 2).sum(), rel_tol=1e-8)


def test_pairwise_pearson_needs_no_aggregate_for_each_pair(spark):
    rows = [(1.0, 2.5, None, 7.1), (2.0, 1.5, 4.0, 7.1), (4.0, 0.1, 5.0, 7.1), (None, 3.0, 9.0, 7.1)]
    out = profile.pairwise_pearson(spark.createDataFrame(rows, "a double, b double, c double, d double"), ["a", "b", "c", "d"])
    got = {(r.col_a, r.col_b): (r.n, r.r) for r in out.collect()}
    assert len(got) == 6 and got["a", "c"] == (2, pytest.approx(1.0)) and got["a", "d"] == (3, None)
    assert got["a", "b"] == (3, pytest.approx(-0.9955668))
    assert "corr(" not in out._jdf.queryExecution().executedPlan().toString()
