"""Isotonic calibration against plain pooling of neighbours."""

import random

import pytest

from roadpulse.operators.calibration import isotonic
from roadpulse.plans import queries_reports as reports


def _pooled(rows):
    """``(series, score, n, n_pos, calibrated)``: neighbours are joined for as long as a later mean isn't higher."""
    out = []
    for series in sorted({r[0] for r in rows}):
        counts = {}
        for s, score, label in rows:
            if s == series and score is not None:
                n, pos = counts.get(score, (0, 0))
                counts[score] = (n + 1, pos + (label or 0))
        blocks = []
        for score in sorted(counts):
            blocks.append([*counts[score], [score]])
            while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
                n, pos, scores = blocks.pop()
                blocks[-1] = [blocks[-1][0] + n, blocks[-1][1] + pos, blocks[-1][2] + scores]
        out += [(series, s, *counts[s], pytest.approx(pos / n)) for n, pos, scores in blocks for s in scores]
    return out


@pytest.mark.parametrize("stretch_rows", [200_000, 7, 1])
def test_curve_equals_pooled_neighbours(spark, stretch_rows):
    """Made-up scores with ties; one series always comes true, one never, and one has a single score."""
    rng = random.Random(3)
    rows = [("a", round(rng.random(), 2), int(rng.random() < 0.5)) for _ in range(300)]
    rows += [("b", rng.random() ** 2, int(rng.random() < i / 200)) for i in range(200)]
    rows += [("yes", i / 10, 1) for i in range(10)] + [("no", i / 10, 0) for i in range(10)] + [("one", 0.5, 1), ("one", 0.5, None), ("one", None, 1)]
    found = isotonic(spark.createDataFrame(rows, "series string, score double, label int"), stretch_rows)
    assert sorted(map(tuple, found.collect())) == _pooled(rows)


def test_reported_outcomes(spark, sf001):
    rows = [tuple(r) for r in reports._scored(spark, sf001).select("series", "score", "label").collect()]
    assert sorted(map(tuple, reports.recalibrate_event_probabilities(spark, sf001).collect())) == _pooled(rows)
