"""Models, event plans and what is derived from them: laws that hold for every fit, and brute-force scores."""

import numpy as np
import pandas as pd
import pytest

from roadpulse.models.features import CATEGORICAL, NUMERIC, STATS
from roadpulse.plans import queries_core as core
from roadpulse.plans import queries_models as models
from roadpulse.plans import queries_plan as plan
from roadpulse.plans import queries_profile as prof

CLASSES = ["LOW", "MEDIUM", "HIGH"]


@pytest.fixture(scope="module")
def labels(spark, sf001) -> pd.DataFrame:
    return core.prepare_impact_labels(spark, sf001).toPandas().set_index("incident_id")


@pytest.fixture(scope="module")
def predicted(spark, sf001) -> pd.DataFrame:
    return models.severity_classifier(spark, sf001).toPandas()


def area(scores: np.ndarray, label: np.ndarray) -> float:
    """The share of positive-negative pairs in the right order, ties counted half."""
    pos, neg = scores[label == 1][:, None], scores[label == 0]
    return ((pos > neg).sum() + (pos == neg).sum() / 2) / (pos.size * neg.size)


def precision(scores: np.ndarray, label: np.ndarray) -> float:
    total, before = 0.0, 0
    for s in np.unique(scores)[::-1]:
        found = label[scores >= s]
        total += (found.sum() - before) / label.sum() * found.mean()
        before = found.sum()
    return total


def test_severity_classifier_scores_val_and_test(predicted, labels):
    assert set(predicted.incident_id) == set(labels.index[labels.split != "train"])
    p = predicted[["p_low", "p_medium", "p_high"]].to_numpy()
    assert np.allclose(p.sum(axis=1), 1)
    chosen = p[np.arange(len(p)), predicted.predicted.map(CLASSES.index)]
    assert (chosen == p.max(axis=1)).all()


def test_severity_average_precision(spark, sf001, predicted, labels):
    rows = predicted[predicted.split == "test"]
    truth = labels.severity[rows.incident_id].to_numpy()
    got = {r["class"]: r for r in models.severity_average_precision(spark, sf001).collect()}
    assert got.keys() == {*CLASSES, "macro"}
    for c in CLASSES:
        hit = (truth == c).astype(int)
        assert (got[c].n_pos, got[c].prevalence) == pytest.approx((hit.sum(), hit.mean()))
        assert got[c].ap == pytest.approx(precision(rows[f"p_{c.lower()}"].to_numpy(), hit))
    assert got["macro"].n_pos is None
    assert got["macro"].ap == pytest.approx(np.mean([got[c].ap for c in CLASSES]))


def test_importances_cover_all_inputs(spark, sf001):
    got = models.feature_importances(spark, sf001).collect()
    assert sorted(r.feature for r in got) == sorted(CATEGORICAL + NUMERIC + STATS)
    assert sum(r.importance for r in got) == pytest.approx(1)
    assert [r.importance for r in got] == sorted((r.importance for r in got), reverse=True)


def test_constant_features_explain_nothing(spark, sf001, predicted):
    got = models.severity_explanations(spark, sf001).toPandas()
    assert set(got.incident_id) == set(predicted.incident_id)
    assert got.groupby("incident_id")["rank"].apply(lambda r: sorted(r) == [1, 2, 3, 4, 5]).all()
    # Recorded incidents have none of these, so they are zero in all training rows.
    assert not set(got.feature[got.contribution != 0]) & {"estimated_attendance", "has_vip", "is_route_event"}


def test_law_order_leakage_check(spark, sf001):
    rows = models.risk_models(spark, sf001).toPandas()
    got = {r.feature_set: r for r in models.law_order_leakage_check(spark, sf001).collect()}
    assert got.keys() == {"with_cause", "without_cause"}
    for r in got.values():
        assert (r.n_pos, r.n_neg) == ((rows.law_order == 1).sum(), (rows.law_order == 0).sum())
        assert 0 <= r.auc <= 1
    assert got["with_cause"].auc == pytest.approx(area(rows.p_law_order.to_numpy(), rows.law_order.to_numpy()))
    assert got["with_cause"].auc > 0.5


def test_worst_calibration_misses(spark, sf001):
    pool = plan.resolution_interval_calibration(spark, sf001).toPandas().sort_values(["ratio", "incident_id"], ascending=[False, True])
    text = {r.incident_id: r.description for r in core.ingest_incident_export(spark, sf001).select("incident_id", "description").collect()}
    got = plan.calibration_worst_misses(spark, sf001).orderBy("rank").collect()
    assert [(r.rank, r.incident_id, r.ratio) for r in got] == [
        (i, x.incident_id, x.ratio) for i, x in enumerate(pool.head(3).itertuples(), 1)]
    assert [r.description for r in got] == [(text[r.incident_id] or "")[:80] for r in got]


def test_rule_sources_sum_to_the_flagged_incidents(spark, sf001):
    rows = prof.enrich_incidents_for_analysis(spark, sf001)
    got = {r.source: r.n for r in prof.severity_rule_sources(spark, sf001).collect()}
    assert got.keys() == {"cause_only", "closure_only", "both"}
    assert got["cause_only"] + got["both"] == rows.filter(rows.event_cause.isin(*prof.AUDIT_HIGH_CAUSES)).count()
    share = {r.metric: r.value for r in prof.severity_rule_audit(spark, sf001).collect()}["hit_rate"]
    assert sum(got.values()) == round(share * rows.count())
