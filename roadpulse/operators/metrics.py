"""Classifier evaluation as aggregate queries over (series, score, label) tables.

Curves are computed from per-distinct-score counts with distributed running
totals, so scores are never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.frames import running_totals


def _per_score(df: DataFrame) -> DataFrame:
    return df.groupBy("series", "score").agg(
        F.count_if(F.col("label") == 1).cast("long").alias("pos"),
        F.count_if(F.col("label") == 0).cast("long").alias("neg"))


def _totals(df: DataFrame) -> DataFrame:
    return df.groupBy("series").agg(F.count_if(F.col("label") == 1).cast("long").alias("P"),
                                    F.count_if(F.col("label") == 0).cast("long").alias("N"))


def roc_points(df: DataFrame, with_origin: bool = True) -> DataFrame:
    """One point per distinct score s: tp/fp = positives/negatives scored >= s."""
    cum = running_totals(_per_score(df), ["series"], [F.desc("score")], ["pos", "neg"])
    tot = _totals(df)
    pts = cum.join(tot, "series").select(
        "series", F.col("score").alias("threshold"), F.col("cum_pos").cast("long").alias("tp"),
        F.col("cum_neg").cast("long").alias("fp"), "P", "N")
    if with_origin:
        origin = tot.select("series", F.lit(None).cast("double").alias("threshold"), F.lit(0).cast("long").alias("tp"),
                            F.lit(0).cast("long").alias("fp"), "P", "N")
        pts = pts.unionByName(origin)
    return pts.select("series", "threshold", "tp", "fp",
                      F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"),
                      F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"))


def auc(df: DataFrame) -> DataFrame:
    """Rank-sum AUC with average ranks for ties."""
    cum = running_totals(_per_score(df).withColumn("t", F.col("pos") + F.col("neg")),
                         ["series"], ["score"], ["t"])
    avg_rank = (F.col("cum_t") - F.col("t")) + (F.col("t") + 1) / 2
    rs = cum.groupBy("series").agg(F.sum(F.col("pos") * avg_rank).alias("R"))
    out = _totals(df).join(rs, "series", "left")
    p, n = F.col("P"), F.col("N")
    val = (F.col("R") - p * (p + 1) / 2) / (p * n)
    return out.select("series", p.alias("n_pos"), n.alias("n_neg"), F.when((p > 0) & (n > 0), val).alias("auc"))


def youden(df: DataFrame) -> DataFrame:
    """Threshold maximising tpr - fpr (ties: highest threshold), per series with both classes."""
    pts = roc_points(df, with_origin=False).filter(F.col("tpr").isNotNull() & F.col("fpr").isNotNull())
    best = pts.groupBy("series").agg(F.max(F.struct((F.col("tpr") - F.col("fpr")).alias("j"),
                                                    F.col("threshold").alias("t"), "tpr", "fpr")).alias("b"))
    return best.select("series", F.col("b.t").alias("threshold"), F.col("b.tpr").alias("sensitivity"),
                       (1 - F.col("b.fpr")).alias("specificity"), F.col("b.j").alias("j"))


def average_precision(df: DataFrame) -> DataFrame:
    """Σ (R_k - R_{k-1}) P_k over distinct scores in descending order; prevalence."""
    cum = running_totals(_per_score(df), ["series"], [F.desc("score")], ["pos", "neg"])
    tot = _totals(df)
    j = cum.join(tot, "series")
    term = (F.col("pos") / F.col("P")) * (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")))
    ap = j.groupBy("series").agg(F.sum(term).alias("ap_sum"))
    out = tot.join(ap, "series", "left")
    return out.select("series", F.when(F.col("P") > 0, F.col("ap_sum")).alias("ap"),
                      (F.col("P") / (F.col("P") + F.col("N"))).alias("prevalence"))


def classification_report(df: DataFrame, classes: list[str]) -> DataFrame:
    """Per-class precision/recall/F1/support, macro and weighted means, and accuracy.

    df: columns ``actual`` and ``predicted`` (class names); 0/0 gives 0.
    """
    per = df.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("c"))
    aggs = []
    for i, k in enumerate(classes):
        aggs += [F.sum(F.when((F.col("actual") == k) & (F.col("predicted") == k), F.col("c"))).alias(f"tp{i}"),
                 F.sum(F.when(F.col("actual") == k, F.col("c"))).alias(f"s{i}"),
                 F.sum(F.when(F.col("predicted") == k, F.col("c"))).alias(f"p{i}")]
    aggs += [F.sum("c").alias("tot"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("c"))).alias("ok")]
    one = per.agg(*aggs)

    def z(c):
        return F.coalesce(c, F.lit(0)).cast("double")

    rows = []
    for i, k in enumerate(classes):
        tp, s, p = z(F.col(f"tp{i}")), z(F.col(f"s{i}")), z(F.col(f"p{i}"))
        prec = F.when(p > 0, tp / p).otherwise(0.0)
        rec = F.when(s > 0, tp / s).otherwise(0.0)
        f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(0.0)
        rows.append(F.struct(F.lit(k).alias("class_name"), prec.alias("precision"), rec.alias("recall"),
                             f1.alias("f1"), s.cast("long").alias("support")))
    per_class = one.select("tot", "ok", F.explode(F.array(*rows)).alias("r")).select("tot", "ok", "r.*")
    summary = per_class.groupBy("tot", "ok").agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    tot = z(F.col("tot"))
    means = summary.select(F.explode(F.array(
        F.struct(F.lit("macro").alias("class_name"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), tot.cast("long").alias("support")),
        F.struct(F.lit("weighted").alias("class_name"), F.when(tot > 0, F.col("wp") / tot).otherwise(0.0).alias("precision"),
                 F.when(tot > 0, F.col("wr") / tot).otherwise(0.0).alias("recall"),
                 F.when(tot > 0, F.col("wf") / tot).otherwise(0.0).alias("f1"), tot.cast("long").alias("support")),
        F.struct(F.lit("accuracy").alias("class_name"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"),
                 F.when(tot > 0, z(F.col("ok")) / tot).otherwise(0.0).alias("f1"),
                 F.lit(None).cast("long").alias("support")))).alias("r")).select("r.*")
    return per_class.select("class_name", "precision", "recall", "f1", "support").unionByName(means)


def macro_f1(df: DataFrame, classes: list[str]) -> DataFrame:
    """One row: macro-F1 of ``actual`` vs ``predicted`` over the given classes."""
    rep = classification_report(df, classes)
    return rep.filter(F.col("class_name") == "macro").select(F.col("f1").alias("macro_f1"))
