"""Pipelines, evaluation and cross-validation for the planning models (MLlib).

Tree ensembles stand in for gradient-boosted trees: a random forest trains
its trees in parallel across the cluster, and MLlib's GBT is binary-only.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.models.features import CATEGORICAL, NUMERIC, STATS, CorridorStats
from roadpulse.operators.frames import attach_scalars
from roadpulse.operators.metrics import classification_report

SEVERITY_CLASSES = ["LOW", "MEDIUM", "HIGH"]

# Default forest for the severity classifier.
SEVERITY_PARAMS = {"numTrees": 40, "maxDepth": 8, "minInstancesPerNode": 2, "subsamplingRate": 0.8,
                   "featureSubsetStrategy": "sqrt", "impurity": "gini"}


def balanced_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Adds ``weight`` = n / (k * n_class) from the class counts of ``df``."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    k = counts.agg(F.count(F.lit(1)).alias("_k"), F.sum("_nc").alias("_n"))
    w = attach_scalars(counts, k).select(label, (F.col("_n") / (F.col("_k") * F.col("_nc"))).alias("weight"))
    return df.join(F.broadcast(w), label)


# Features with many values, and bins for all others: memory and time of a tree level don't grow with the data.
WIDE = ["corridor", "zone", "police_station", "junction"]
MAX_BINS = 64


def feature_stages(cat_cols=CATEGORICAL, num_cols=NUMERIC, with_stats: bool = True):
    """Corridor statistics, category indexers and the feature assembler.

    Wide categories enter as numbers, their values ordered by frequency.
    """
    stages = [CorridorStats()] if with_stats else []
    wide = [c for c in cat_cols if c in WIDE]
    for group, order in (([c for c in cat_cols if c not in WIDE], "alphabetAsc"), (wide, "frequencyDesc")):
        if group:
            stages.append(StringIndexer(inputCols=group, outputCols=[f"{c}_idx" for c in group],
                                        handleInvalid="keep", stringOrderType=order))
    if wide:  # the sum has no list of categories attached
        stages.append(SQLTransformer(statement="SELECT *, " + ", ".join(f"{c}_idx + 0D AS {c}_order" for c in wide) + " FROM __THIS__"))
    cols = [f"{c}_order" if c in WIDE else f"{c}_idx" for c in cat_cols] + list(num_cols) + (STATS if with_stats else [])
    stages.append(VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep"))
    return stages


def forest(params: dict | None = None, max_bins: int = MAX_BINS, weighted: bool = True, label: str = "label"):
    p = dict(SEVERITY_PARAMS)
    p.update(params or {})
    rf = RandomForestClassifier(labelCol=label, featuresCol="features", maxBins=max_bins, seed=42, **p)
    if weighted:
        rf.setWeightCol("weight")
    return rf


def severity_pipeline(params=None, max_bins=MAX_BINS, cat_cols=CATEGORICAL, num_cols=NUMERIC, with_stats=True) -> Pipeline:
    return Pipeline(stages=feature_stages(cat_cols, num_cols, with_stats) + [forest(params, max_bins)])


def class_probabilities(pred: DataFrame, classes=SEVERITY_CLASSES) -> DataFrame:
    """Adds p_<class> columns and ``predicted`` (class of the highest probability)."""
    arr = vector_to_array("probability")
    out = pred.withColumn("_p", arr)
    for i, c in enumerate(classes):
        out = out.withColumn(f"p_{c.lower()}", F.col("_p")[i])
    names = F.array(*[F.lit(c) for c in classes])
    return out.withColumn("predicted", F.element_at(names, F.col("prediction").cast("int") + 1)).drop("_p")


class MacroF1(Evaluator):
    """Macro-F1 over the given classes (mean of per-class F1, 0/0 = 0)."""

    def __init__(self, n_classes: int = 3, label: str = "label", prediction: str = "prediction"):
        super().__init__()
        self.n_classes, self.label, self.prediction = n_classes, label, prediction

    def _evaluate(self, dataset: DataFrame) -> float:
        classes = [str(i) for i in range(self.n_classes)]
        df = dataset.select(F.col(self.label).cast("int").cast("string").alias("actual"),
                            F.col(self.prediction).cast("int").cast("string").alias("predicted"))
        row = classification_report(df, classes).filter(F.col("class_name") == "macro").first()
        return float(row["f1"])

    def isLargerBetter(self) -> bool:
        return True


def macro_f1_from_counts(pred: DataFrame, n_classes: int = 3) -> float:
    """Macro-F1 from the collected confusion counts (at most n_classes² rows)."""
    cells = {(int(r[0]), int(r[1])): r[2] for r in
             pred.groupBy("label", "prediction").count().collect()}
    f1s = []
    for k in range(n_classes):
        tp = cells.get((k, k), 0)
        sup = sum(v for (a, _), v in cells.items() if a == k)
        prd = sum(v for (_, b), v in cells.items() if b == k)
        p = tp / prd if prd else 0.0
        r = tp / sup if sup else 0.0
        f1s.append(2 * p * r / (p + r) if p + r else 0.0)
    return sum(f1s) / n_classes


def macro_f1_of(pred: DataFrame, n_classes: int = 3) -> float:
    return MacroF1(n_classes).evaluate(pred)


def cross_validated_f1(data: DataFrame, pipeline: Pipeline, folds: DataFrame, k: int = 5,
                       parallel: int = 5) -> float:
    """Mean macro-F1 over k folds (``folds``: incident_id, fold); stats refit per fold.

    Folds are fitted concurrently from driver threads over one cached input.
    """
    d = data.join(folds.select("incident_id", "fold"), "incident_id").cache()
    d.count()

    def one(f: int) -> float:
        model = pipeline.fit(d.filter(F.col("fold") != f))
        return macro_f1_from_counts(model.transform(d.filter(F.col("fold") == f)))

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        scores = list(pool.map(one, range(k)))
    d.unpersist()
    return sum(scores) / len(scores)
