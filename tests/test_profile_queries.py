"""Profile and statistics queries, compared with pandas over the same enriched incidents."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from roadpulse.functions.text import FAMILIES, STOP_WORDS
from roadpulse.plans import queries_plan as plan
from roadpulse.plans import queries_profile as prof


@pytest.fixture(scope="module")
def incidents(spark, sf001) -> pd.DataFrame:
    return prof.enrich_incidents_for_analysis(spark, sf001).toPandas()


@pytest.fixture(scope="module")
def resolved(incidents) -> pd.DataFrame:
    return incidents[incidents.resolution_minutes.notna()]


def plain(value):
    return None if value is None or value is pd.NA or value != value else value


def groups(df: pd.DataFrame, *columns: str):
    """``(key, rows)`` of each group, with None for a missing key."""
    for key, rows in df.groupby(list(columns), dropna=False):
        yield tuple(plain(k) for k in key), rows


def keyed(result, n_keys: int) -> dict:
    rows = result.collect()
    out = {tuple(r[:n_keys]): tuple(r[n_keys:]) for r in rows}
    assert len(out) == len(rows)
    return out


def assert_same(got: dict, want: dict, tolerance: float = 1e-9):
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(tuple(plain(v) for v in values), rel=tolerance, abs=tolerance), key


def most_frequent(values, k: int) -> list:
    return sorted(Counter(v for v in values if plain(v) is not None).items(), key=lambda x: (-x[1], x[0]))[:k]


def rank_test(low: np.ndarray, high: np.ndarray) -> tuple[float, float]:
    """U of the first sample by comparing all pairs, and its tie-corrected standard deviation."""
    u = (low[:, None] > high).sum() + (low[:, None] == high).sum() / 2
    n0, n1 = len(low), len(high)
    n = n0 + n1
    ties = np.unique(np.concatenate([low, high]), return_counts=True)[1].astype(float)
    return u, math.sqrt(n0 * n1 / 12 * (n + 1 - (ties**3 - ties).sum() / (n * (n - 1))))


def normal_cdf(z: float) -> float:
    return math.erfc(-z / math.sqrt(2)) / 2


def words_of(incidents: pd.DataFrame) -> list[list[str]]:
    return [text.split(" ") for text in incidents.desc_normalized if plain(text) is not None]


def test_resolution_medians_by_group(spark, sf001, resolved):
    want = {(d, *key): (len(x), x.resolution_minutes.median())
            for d in ("event_cause", "time_bin", "veh_type") for key, x in groups(resolved, d)}
    assert_same(keyed(prof.resolution_medians_by_group(spark, sf001), 2), want)


def test_cause_crosstab_lists_empty_cells(spark, sf001, incidents):
    causes = [key[0] for key, _ in groups(incidents, "event_cause")]
    corridors = [c for c, _ in most_frequent(incidents.corridor, 15)]
    want = {}
    for dimension, keys in (("time_bin", incidents.time_bin.unique()), ("corridor", corridors)):
        n = Counter(zip(incidents[dimension], incidents.event_cause, strict=True))
        want |= {(dimension, k, c): (n[k, c],) for k in keys for c in causes}
    assert 0 in {v[0] for v in want.values()}
    assert_same(keyed(prof.cause_crosstab(spark, sf001), 3), want)


def test_keyword_rates_and_totals(spark, sf001, incidents):
    want = {(*key, f): (len(x), x[f"desc_{f}"].mean()) for key, x in groups(incidents, "event_cause") for f in FAMILIES}
    assert_same(keyed(prof.keyword_rate_by_cause(spark, sf001), 2), want)
    want = {(f,): (incidents[f"desc_{f}"].sum(), incidents[f"desc_{f}"].mean()) for f in FAMILIES}
    assert_same(keyed(prof.keyword_hit_totals(spark, sf001), 1), want)


def test_keyword_resolution_effect(spark, sf001, resolved):
    want = {}
    for f in FAMILIES:
        hit = resolved[f"desc_{f}"] == 1
        if hit.sum() >= 5:
            with_it, without = (resolved.resolution_minutes[x].median() for x in (hit, ~hit))
            want[f,] = (with_it, without, with_it - without, hit.sum())
    assert want
    assert_same(keyed(prof.keyword_resolution_effect(spark, sf001), 1), want)


def test_histograms_count_every_value_once(spark, sf001, incidents):
    want = {}
    for series, bins, x in (("resolution_minutes", 40, incidents.resolution_minutes.dropna()),
                            ("word_count", 30, incidents.desc_word_count[incidents.desc_word_count > 0])):
        lo, width = x.min(), (x.max() - x.min()) / bins
        n = Counter(min(int((v - lo) // width), bins - 1) for v in x)
        want |= {(series, i): (lo + i * width, lo + (i + 1) * width, n[i]) for i in range(bins)}
    got = keyed(prof.resolution_histogram(spark, sf001), 2)
    assert_same(got, want)
    assert sum(v[2] for k, v in got.items() if k[0] == "resolution_minutes") == incidents.resolution_minutes.notna().sum()


def test_box_stats(spark, sf001, resolved):
    want = {}
    for d in ("event_cause", "time_bin"):
        for key, rows in groups(resolved, d):
            x = rows.resolution_minutes
            q1, median, q3 = x.quantile([0.25, 0.5, 0.75])
            low, high = x[x >= q1 - 1.5 * (q3 - q1)].min(), x[x <= q3 + 1.5 * (q3 - q1)].max()
            want[d, *key] = (len(x), q1, median, q3, low, high, ((x < low) | (x > high)).sum())
    assert_same(keyed(prof.resolution_box_stats(spark, sf001), 2), want)


def test_trend_and_lognormal_fit(spark, sf001, resolved):
    x = resolved[resolved.desc_word_count > 0]
    slope, intercept = np.polyfit(x.desc_word_count.astype(float), x.resolution_minutes.astype(float), 1)
    assert prof.resolution_wordcount_trend(spark, sf001).first() == pytest.approx((len(x), slope, intercept), rel=1e-6)
    logs = np.log(resolved.resolution_minutes[resolved.resolution_minutes > 0].astype(float))
    assert prof.lognormal_fit(spark, sf001).first() == pytest.approx((len(resolved), len(logs), logs.mean(), logs.std()))


def test_correlations_use_pairwise_complete_rows(spark, sf001, incidents):
    wide = incidents[["resolution_minutes", "hour", "day_of_week", "month", "requires_road_closure", "weekend", "latitude",
                      "longitude", "log_lag_minutes", "desc_word_count", *[f"desc_{f}" for f in FAMILIES]]].copy()
    wide["priority_num"] = incidents.priority.map({"High": 3, "Medium": 2, "Low": 1})
    for cause in incidents.event_cause.unique():
        wide[f"cause_{cause}"] = incidents.event_cause == cause
    wide = wide.astype(float)
    wide = wide[wide.notna().sum(axis=1) >= int(0.3 * wide.shape[1])]
    got = keyed(prof.numeric_correlation_matrix(spark, sf001), 2)
    names = sorted(wide.columns)
    assert got.keys() == {(a, b) for i, a in enumerate(names) for b in names[i + 1:]}
    for (a, b), (n, r) in got.items():
        both = wide[[a, b]].dropna()
        assert n == len(both)
        if len(both) < 2 or both.nunique().min() < 2:
            assert r is None, (a, b)
        else:
            assert r == pytest.approx(np.corrcoef(both[a], both[b])[0, 1], abs=1e-8), (a, b)


def test_word_frequencies(spark, sf001, incidents):
    words = words_of(incidents)
    top = most_frequent((w for text in words for w in text if len(w) > 2 and w not in STOP_WORDS), 20)
    assert [tuple(r) for r in prof.top_words(spark, sf001).orderBy("rank").collect()] == [(i, w, n) for i, (w, n) in enumerate(top, 1)]

    kept = [[w for w in text if len(w) > 1 and w not in STOP_WORDS] for text in words]
    single = Counter((w, False) for text in kept for w in text)
    pairs = Counter((" ".join(p), True) for text in kept for p in zip(text, text[1:]))
    top = most_frequent((single + pairs).elements(), 150)
    assert [tuple(r) for r in prof.word_bigram_frequencies(spark, sf001).orderBy("rank").collect()] == [
        (i, term, pair, n) for i, ((term, pair), n) in enumerate(top, 1)]


def test_word_count_stats(spark, sf001, incidents):
    n = incidents.desc_word_count[incidents.desc_word_count > 0]
    assert prof.word_count_stats(spark, sf001).first() == pytest.approx((len(n), n.mean(), n.median(), n.max()))


def test_readiness_grades(spark, sf001, incidents):
    got = prof.ml_readiness_grades(spark, sf001).orderBy("position").collect()
    assert [r.feature for r in got] == prof.READINESS_FEATURES
    for r in got:
        if r.feature not in incidents.columns:
            assert (r.fill_pct, r.grade) == (None, "NOT FOUND")
            continue
        share = 100 * incidents[r.feature].notna().mean()
        assert r.fill_pct == pytest.approx(share)
        assert r.grade == ("✓" if share > 70 else "△" if share > 30 else "✗")


def test_cause_sample_takes_the_smallest_hashes(spark, sf001, incidents):
    pool = incidents[incidents.requires_road_closure.eq(True) & incidents.priority.eq("High") & incidents.status.eq("closed")
                     & incidents.resolution_minutes.notna()]
    order = sorted((cause, hashlib.md5(str(i).encode()).hexdigest(), i) for cause, i in zip(pool.event_cause, pool.incident_id, strict=True))
    taken, want = Counter(), []
    for cause, _, i in order:
        taken[cause] += 1
        if taken[cause] <= 3:
            want.append((i, cause))
    got = prof.cause_sample(spark, sf001).orderBy("position").collect()
    assert [(r.incident_id, r.event_cause) for r in got] == want[:15]


def test_authentication_effect(spark, sf001, resolved):
    x = {k: resolved.resolution_minutes[resolved.authenticated == k].to_numpy(float) for k in (0, 1)}
    u, sigma = rank_test(x[0], x[1])
    got = {r.authenticated: r for r in prof.auth_resolution_effect(spark, sf001).collect()}
    assert got.keys() == {0, 1}
    for k, r in got.items():
        assert (r.n, r.median_minutes, r.mean_minutes, r.u) == pytest.approx((len(x[k]), np.median(x[k]), x[k].mean(), u))
        assert 0 <= r.p_two_sided <= 1
        assert abs(r.z) == pytest.approx(abs(u - len(x[0]) * len(x[1]) / 2) / sigma, abs=0.5 / sigma + 1e-9)

    want = {}
    for key, rows in groups(resolved, "event_cause"):
        unknown, known = (rows.resolution_minutes[rows.authenticated == k] for k in (0, 1))
        if len(unknown) and len(known):
            want[key] = (unknown.median(), known.median(), len(unknown), len(known), known.median() - unknown.median())
    assert_same(keyed(prof.auth_cause_median_pivot(spark, sf001), 1), want)


def test_severity_rule_audit(spark, sf001, incidents):
    marked = incidents.desc_normalized.fillna("").map(lambda t: bool(re.search(prof.AUDIT_WORDS_PATTERN, t, re.ASCII)))
    high = incidents.event_cause.isin(prof.AUDIT_HIGH_CAUSES) | (
        incidents.requires_road_closure.eq(True) & (incidents.desc_traffic_slow.eq(1) | marked))
    got = {(r.metric, r.key): r.value for r in prof.severity_rule_audit(spark, sf001).collect()}
    want = {("hit_rate", ""): high.mean()}
    for cause, n in most_frequent(incidents.event_cause[high], 10):
        want |= {("cause_count", cause): n, ("cause_share", cause): n / high.sum()}
    known = incidents.resolution_minutes.notna()
    other, own = (incidents.resolution_minutes[known & x].to_numpy(float) for x in (~high, high))
    u, sigma = rank_test(other, own)
    want |= {("u", ""): u, ("n_high", ""): len(own), ("n_other", ""): len(other),
             ("p_less", ""): normal_cdf((u - len(own) * len(other) / 2 + 0.5) / sigma)}
    assert got == pytest.approx(want, abs=1e-7)


def test_missingness_analysis(spark, sf001, incidents):
    filled = incidents.resolution_minutes.notna()
    got = {(r.dimension, r.key): (r.n, r.value) for r in prof.missingness_analysis(spark, sf001).collect()}
    rows = incidents.assign(filled=filled, hour_bucket=incidents.hour.map(lambda h: prof.HOUR_BUCKETS[int(h) // 6], na_action="ignore"))
    want = {("overall", ""): (len(rows), filled.mean())}
    for d in ("status", "event_cause", "hour_bucket", "corridor"):
        some = rows[rows.corridor.isin([c for c, _ in most_frequent(rows.corridor, 10)])] if d == "corridor" else rows
        want |= {(d, *key): (len(x), x.filled.mean()) for key, x in groups(some, d)}
    assert_same({k: v for k, v in got.items() if k[0] != "test"}, want)

    table = pd.crosstab(incidents.event_cause, filled).to_numpy(float)
    expected = table.sum(axis=1, keepdims=True) * table.sum(axis=0) / table.sum()
    chi2, dof = ((table - expected) ** 2 / expected).sum(), len(table) - 1
    x = np.linspace(1e-12, chi2, 200_001)
    density = np.exp((dof / 2 - 1) * np.log(x) - x / 2 - dof / 2 * math.log(2) - math.lgamma(dof / 2))
    tests = {k[1]: v[1] for k, v in got.items() if k[0] == "test"}
    assert (tests["chi2"], tests["dof"]) == pytest.approx((chi2, dof))
    assert tests["p"] == pytest.approx(1 - np.trapezoid(density, x), abs=1e-6)
    assert tests["associated"] == (tests["p"] < 0.05)


def test_approximate_quantiles_are_near_the_exact_ones(spark, sf001, resolved):
    got = {(r.event_cause,): r for r in plan.approx_resolution_quantiles(spark, sf001).collect()}
    want = dict(groups(resolved, "event_cause"))
    assert got.keys() == want.keys()
    for cause, rows in want.items():
        x = np.sort(rows.resolution_minutes.to_numpy(float))
        assert got[cause].n == len(x)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)):
            at = q * (len(x) - 1)
            assert x[max(0, math.floor(at) - 1)] <= got[cause][name] <= x[min(len(x) - 1, math.ceil(at) + 1)]


def test_summary_repeats_the_single_profiles(spark, sf001, incidents):
    got = {(r.section, r.metric, r.key): r.value for r in prof.analysis_summary_metrics(spark, sf001).collect()}
    assert got["resolution", "n", ""] == incidents.resolution_minutes.notna().sum()
    assert got["text", "max_words", ""] == incidents.desc_word_count.max()
    for status, n in incidents.status.value_counts().items():
        assert got["distribution", "n", f"status={status}"] == n
    assert {s for s, _, _ in got} >= {"quality", "volume", "top_values", "top_words", "keywords", "keyword_effect", "readiness", "language"}
