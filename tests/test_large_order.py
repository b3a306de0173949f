"""Row numbering, ranks and histories on inputs that outgrow Spark's range sample, or fail to be read."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.operators import metrics, stats
from roadpulse.operators.frames import positions
from roadpulse.sources.incident_history import stored_versions

N = 200_000


@pytest.fixture(scope="module")
def scores(spark):
    """Made-up distinct scores in no order, with a wide column that most steps don't need."""
    return spark.range(N).select("id", (F.pmod(F.col("id") * 7919, F.lit(N)) / N).alias("score"), (F.pmod(F.xxhash64("id"), F.lit(3)) == 0).cast("int").alias("label"),
                                 F.repeat(F.lit("x"), 50).alias("more"), F.lit("a").alias("series")).repartition(8)


def test_positions_are_exact_with_further_columns(scores):
    found = positions(scores, ["series"], ["score"], n_ranges=8)
    assert found.filter(F.col("pos") != F.round(F.col("score") * N)).count() == 0
    assert found.agg(F.count_distinct("pos")).first()[0] == N


def test_rank_sums_and_auc_equal_a_plain_calculation(scores):
    rows = scores.select("score", "label").toPandas()
    ranks = np.argsort(np.argsort(rows.score.to_numpy())) + 1.0
    n0, n1 = (rows.label == 0).sum(), (rows.label == 1).sum()
    table = stats.rank_sum_table(scores, "score", "label").first()
    assert table.r0 == ranks[rows.label == 0].sum()
    auc = (ranks[rows.label == 1].sum() - n1 * (n1 + 1) / 2) / (n0 * n1)
    assert metrics.auc(scores).first()["auc"] == pytest.approx(auc, abs=1e-9)


def test_unreadable_history_is_not_taken_for_an_empty_one(spark, tmp_path):
    (tmp_path / "part-0.parquet").write_text("damaged on purpose for this test")
    with pytest.raises(Exception, match="(?i)parquet|read"):
        stored_versions(spark, str(tmp_path)).count()
    with pytest.raises(Exception, match="(?i)path"):
        stored_versions(spark, str(tmp_path / "missing")).count()
