"""Post-event report queries: history sink and view, prediction-vs-outcome evaluation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import calibration, metrics
from roadpulse.plans.catalog import catalog
from roadpulse.sources import reports

PRED_RANK = {"LOW": 1, "MEDIUM": 2, "HIGH": 3}
ACTUAL_RANK = {"none": 0, "low": 1, "medium": 2, "high": 3}
REPORT_CLASSES = ["NONE", "LOW", "MEDIUM", "HIGH"]


def append_post_event_reports(spark: SparkSession, base: str) -> DataFrame:
    """Append the filed reports to a new history and return the history."""
    cat = catalog(spark, base)
    history = cat.path(f"report_history-{uuid.uuid4().hex}")
    return reports.append_reports(spark, cat.read("post_event_reports"), history)


def post_event_report_history(spark: SparkSession, base: str) -> DataFrame:
    """The report history for display, newest first."""
    return reports.history_view(catalog(spark, base).read("post_event_reports"))


def _ranked_reports(spark, base) -> DataFrame:
    rep = catalog(spark, base).read("post_event_reports")
    pr = F.create_map(*[x for k, v in PRED_RANK.items() for x in (F.lit(k), F.lit(v))])
    ar = F.create_map(*[x for k, v in ACTUAL_RANK.items() for x in (F.lit(k), F.lit(v))])
    return (rep.select("corridor", "predicted_severity", "actual_congestion",
                       pr[F.col("predicted_severity")].alias("pred_rank"),
                       ar[F.col("actual_congestion")].alias("actual_rank"))
            .filter(F.col("pred_rank").isNotNull() & F.col("actual_rank").isNotNull()))


def prediction_vs_outcome(spark: SparkSession, base: str) -> DataFrame:
    """Per corridor: reports compared, mean rank gap, match and under-prediction shares."""
    r = _ranked_reports(spark, base)
    return r.groupBy("corridor").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("pred_rank") - F.col("actual_rank")).alias("mean_gap"),
        F.avg((F.col("pred_rank") == F.col("actual_rank")).cast("double")).alias("match_share"),
        F.avg((F.col("pred_rank") < F.col("actual_rank")).cast("double")).alias("under_share"))


def report_classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Predicted severity vs reported congestion: per-class and averaged scores."""
    r = _ranked_reports(spark, base)
    names = F.array(*[F.lit(c) for c in REPORT_CLASSES])
    df = r.select(F.element_at(names, F.col("actual_rank") + 1).alias("actual"),
                  F.element_at(names, F.col("pred_rank") + 1).alias("predicted"))
    return metrics.classification_report(df, REPORT_CLASSES)


def _scored(spark, base) -> DataFrame:
    rep = catalog(spark, base).read("post_event_reports")
    cong = rep.select(F.lit("congestion").alias("series"), F.col("predicted_congestion_prob").alias("score"),
                      F.col("actual_congestion").isin("medium", "high").cast("int").alias("label"))
    law = rep.select(F.lit("law_order").alias("series"), F.col("predicted_law_order_prob").alias("score"),
                     (F.coalesce(F.col("law_order_incidents"), F.lit(0)) > 0).cast("int").alias("label"))
    return cong.unionByName(law).filter(F.col("score").isNotNull())


def report_roc_points(spark: SparkSession, base: str) -> DataFrame:
    """ROC points of the report prediction series."""
    return metrics.roc_points(_scored(spark, base))


def report_auc(spark: SparkSession, base: str) -> DataFrame:
    """Area under the ROC curve of the report prediction series."""
    return metrics.auc(_scored(spark, base))


def report_youden_threshold(spark: SparkSession, base: str) -> DataFrame:
    """Youden-optimal threshold per report prediction series."""
    return metrics.youden(_scored(spark, base))


def report_average_precision(spark: SparkSession, base: str) -> DataFrame:
    """Average precision and prevalence per report prediction series."""
    return metrics.average_precision(_scored(spark, base))


def recalibrate_event_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """How often each predicted probability came true, as a rising curve that corrects later forecasts."""
    return calibration.isotonic(_scored(spark, base))


# -- reference SQL (DuckDB dialect) ---------------------------------------------

# Per corridor: reports compared, mean rank gap, match and under-prediction shares.
PREDICTION_VS_OUTCOME_SQL = """WITH r AS (
  SELECT corridor,
    CASE predicted_severity WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3 END AS p,
    CASE actual_congestion WHEN 'none' THEN 0 WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 END AS a
  FROM post_event_reports)
SELECT corridor, COUNT(*) AS n, AVG(p - a) AS mean_gap, AVG(CASE WHEN p = a THEN 1.0 ELSE 0.0 END) AS match_share,
       AVG(CASE WHEN p < a THEN 1.0 ELSE 0.0 END) AS under_share
FROM r WHERE p IS NOT NULL AND a IS NOT NULL GROUP BY corridor"""

_SCORED_SQL = """scored AS (
  SELECT 'congestion' AS series, predicted_congestion_prob AS score,
         CASE WHEN actual_congestion IN ('medium', 'high') THEN 1 ELSE 0 END AS label
  FROM post_event_reports WHERE predicted_congestion_prob IS NOT NULL
  UNION ALL
  SELECT 'law_order', predicted_law_order_prob, CASE WHEN coalesce(law_order_incidents, 0) > 0 THEN 1 ELSE 0 END
  FROM post_event_reports WHERE predicted_law_order_prob IS NOT NULL)"""

# Rank-sum AUC with average ranks per report prediction series.
REPORT_AUC_SQL = f"""WITH {_SCORED_SQL},
rk AS (SELECT series, label, RANK() OVER (PARTITION BY series ORDER BY score)
            + (COUNT(*) OVER (PARTITION BY series, score) - 1) / 2.0 AS r FROM scored),
agg AS (SELECT series, SUM(label) AS n_pos, SUM(1 - label) AS n_neg, SUM(CASE WHEN label = 1 THEN r END) AS rs
        FROM rk GROUP BY series)
SELECT series, CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN (rs - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS auc
FROM agg"""

# ROC points (one per distinct score, plus the origin) per report prediction series.
REPORT_ROC_POINTS_SQL = f"""WITH {_SCORED_SQL},
per AS (SELECT series, score, SUM(label) AS pos, SUM(1 - label) AS neg FROM scored GROUP BY series, score),
tot AS (SELECT series, SUM(pos) AS P, SUM(neg) AS N FROM per GROUP BY series),
cum AS (SELECT series, score, SUM(pos) OVER (PARTITION BY series ORDER BY score DESC) AS tp,
               SUM(neg) OVER (PARTITION BY series ORDER BY score DESC) AS fp FROM per)
SELECT c.series, c.score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CASE WHEN P > 0 THEN tp / P END AS tpr, CASE WHEN N > 0 THEN fp / N END AS fpr
FROM cum c JOIN tot USING (series)
UNION ALL
SELECT series, NULL, 0, 0, CASE WHEN P > 0 THEN 0.0 END, CASE WHEN N > 0 THEN 0.0 END FROM tot"""

# The history after appending the filed reports to an absent history: every row as filed.
APPEND_POST_EVENT_REPORTS_SQL = "SELECT * FROM post_event_reports"

# The history ingested as a stream without double submissions: the distinct rows.
STREAM_REPORT_INGEST_SQL = "SELECT DISTINCT * FROM post_event_reports"

# The history for display (row order aside).
POST_EVENT_REPORT_HISTORY_SQL = """SELECT report_datetime AS filed, event_name AS event, corridor,
  predicted_severity AS pred_severity, actual_congestion, actual_attendance AS attendance,
  officers_deployed AS officers, deployment_effectiveness AS effectiveness, public_safety_score AS safety_score
FROM post_event_reports"""

# Youden-optimal threshold per series (ties: highest threshold), series with both classes only.
REPORT_YOUDEN_THRESHOLD_SQL = f"""WITH {_SCORED_SQL},
per AS (SELECT series, score, SUM(label) AS pos, SUM(1 - label) AS neg FROM scored GROUP BY series, score),
tot AS (SELECT series, SUM(pos) AS P, SUM(neg) AS N FROM per GROUP BY series),
cum AS (SELECT series, score, SUM(pos) OVER (PARTITION BY series ORDER BY score DESC) / P AS tpr,
               SUM(neg) OVER (PARTITION BY series ORDER BY score DESC) / N AS fpr
        FROM per JOIN tot USING (series) WHERE P > 0 AND N > 0)
SELECT series, score AS threshold, tpr AS sensitivity, 1 - fpr AS specificity, tpr - fpr AS j
FROM cum QUALIFY ROW_NUMBER() OVER (PARTITION BY series ORDER BY tpr - fpr DESC, score DESC) = 1"""

# Average precision over distinct scores in descending order, and prevalence.
REPORT_AVERAGE_PRECISION_SQL = f"""WITH {_SCORED_SQL},
per AS (SELECT series, score, SUM(label) AS pos, SUM(1 - label) AS neg FROM scored GROUP BY series, score),
tot AS (SELECT series, SUM(pos) AS P, SUM(neg) AS N FROM per GROUP BY series),
cum AS (SELECT series, pos, SUM(pos) OVER (PARTITION BY series ORDER BY score DESC) AS tp,
               SUM(neg) OVER (PARTITION BY series ORDER BY score DESC) AS fp FROM per)
SELECT t.series, CASE WHEN t.P > 0 THEN SUM(c.pos / t.P * c.tp / (c.tp + c.fp)) END AS ap,
       t.P / (t.P + t.N) AS prevalence
FROM tot t JOIN cum c USING (series) GROUP BY t.series, t.P, t.N"""
