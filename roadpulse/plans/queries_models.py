"""Model queries: severity, risk and duration models, their evaluation and explanation."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.columns import md5_bucket
from roadpulse.models import training as T
from roadpulse.models.features import (
    CATEGORICAL, NUMERIC, STATS, CorridorStats, severity_label,
)
from roadpulse.operators import impact, metrics
from roadpulse.plans.catalog import catalog
from roadpulse.plans.queries_core import duration_labels_of, with_risk_labels


def _train(cat) -> DataFrame:
    return cat.model_features().filter(F.col("split") == "train")


def severity_model(cat):
    """The fitted severity pipeline (corridor stats, indexers, assembler, forest)."""
    def build():
        train = T.balanced_weights(_train(cat))
        return T.severity_pipeline(max_bins=T.MAX_BINS).fit(train)
    return cat.memo("severity_model", build)


def severity_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Severity class and probabilities for validation and test incidents."""
    cat = catalog(spark, base)
    model = severity_model(cat)
    rows = cat.model_features().filter(F.col("split").isin("val", "test"))
    pred = T.class_probabilities(model.transform(rows))
    return pred.select("incident_id", "split", "predicted", "p_low", "p_medium", "p_high")


def feature_importances(spark: SparkSession, base: str) -> DataFrame:
    """Importances of the 24 severity-model inputs, descending."""
    model = severity_model(catalog(spark, base))
    imp = model.stages[-1].featureImportances.toArray().tolist()
    names = CATEGORICAL + NUMERIC + STATS
    rows = sorted(zip(names, imp), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(i + 1, n, float(v)) for i, (n, v) in enumerate(rows)],
                                 "rank int, feature string, importance double")


# Companion model description carried on every explanation row.
EXPLAINED_MODEL = ("companion multinomial logistic regression over the severity-classifier inputs "
                   "(additive surrogate; contributions are coef x (value - training mean))")


def severity_explanations(spark: SparkSession, base: str, top: int = 5) -> DataFrame:
    """Five strongest feature contributions behind each predicted severity (val and test)."""
    cat = catalog(spark, base)
    train = _train(cat)
    stats = CorridorStats().fit(train)
    onehot_in = [f"{c}_idx" for c in CATEGORICAL]
    stages = [StringIndexer(inputCols=CATEGORICAL, outputCols=onehot_in, handleInvalid="keep",
                            stringOrderType="alphabetAsc"),
              OneHotEncoder(inputCols=onehot_in, outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep", dropLast=False),
              VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC + STATS, outputCol="lr_features",
                              handleInvalid="keep")]
    prep = Pipeline(stages=stages).fit(stats.transform(train))
    tr = prep.transform(stats.transform(train))
    lr = LogisticRegression(featuresCol="lr_features", labelCol="label", family="multinomial",
                            regParam=0.01, elasticNetParam=0.0, maxIter=100, standardization=True).fit(tr)
    # Each feature's slots in the assembled vector, as the encoder declares them.
    names = CATEGORICAL + NUMERIC + STATS
    sizes = [tr.schema[f"{c}_oh"].metadata["ml_attr"]["num_attrs"] for c in CATEGORICAL] + [1] * len(NUMERIC + STATS)
    means = tr.agg(Summarizer.mean(F.col("lr_features")).alias("m")).first()["m"].toArray()
    coef = lr.coefficientMatrix.toArray()
    rows = cat.model_features().filter(F.col("split").isin("val", "test"))
    pred = T.class_probabilities(severity_model(cat).transform(rows)).select(
        "incident_id", "severity", *CATEGORICAL, *NUMERIC, "authenticated", "label", F.col("prediction").alias("k"))
    x = prep.transform(stats.transform(pred))
    for k, row in enumerate(coef):
        x = ElementwiseProduct(scalingVec=Vectors.dense(row), inputCol="lr_features", outputCol=f"c{k}").transform(x)
    of_class = F.when(F.col("k") == 0, vector_to_array("c0")).when(F.col("k") == 1, vector_to_array("c1")).otherwise(vector_to_array("c2"))
    x = x.select("incident_id", "k", of_class.alias("cv"))
    # contribution of a feature = sum of coef[predicted class] * (x - mean) over its slots
    contribs, start = [], 0
    for name, size in zip(names, sizes, strict=True):
        usual = [float(row[start:start + size] @ means[start:start + size]) for row in coef]
        total = F.aggregate(F.slice("cv", start + 1, size), F.lit(0.0), lambda acc, y: acc + y)
        contribs.append(F.struct(F.lit(name).alias("feature"), (
            total - F.when(F.col("k") == 0, usual[0]).when(F.col("k") == 1, usual[1]).otherwise(usual[-1])).alias("contribution")))
        start += size
    long = x.select("incident_id", F.explode(F.array(*contribs)).alias("c")).select("incident_id", "c.*")
    tot = long.groupBy("incident_id").agg(F.sum(F.abs("contribution")).alias("_tot"))
    display = F.initcap(F.regexp_replace("feature", "_", " "))
    w = Window.partitionBy("incident_id").orderBy(F.desc(F.abs("contribution")), "feature")
    out = long.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top).join(tot, "incident_id")
    return out.select("incident_id", "rank", "feature", display.alias("display"),
                      "contribution", F.when(F.col("contribution") > 0, "up").otherwise("down").alias("direction"),
                      F.when(F.col("_tot") > 0, F.round(100 * F.abs("contribution") / F.col("_tot"), 1))
                      .otherwise(0.0).alias("pct"),
                      F.lit(EXPLAINED_MODEL).alias("explained_model"))


def _holdout(salt: str):
    return md5_bucket(F.col("incident_id"), salt) < 20


def _risk_rows(cat) -> tuple[DataFrame, DataFrame]:
    """Rows to fit the risk classifiers on, and the hold-out; written once, as each fit reads them many times."""
    data = cat._materialize("risk_rows", lambda: with_risk_labels(_train(cat).drop("label")).drop("corridor_p75"))
    return data.filter(~_holdout("risk")), data.filter(_holdout("risk"))


def _fit_risk(fit: DataFrame, target: str, categories: list[str] = CATEGORICAL):
    rows = T.balanced_weights(fit.withColumn("label", F.col(target).cast("double")))
    return Pipeline(stages=T.feature_stages(categories, with_stats=False) + [T.forest(max_bins=T.MAX_BINS)]).fit(rows)


def risk_models_fitted(cat):
    """(hold-out rows, fitted models) of the congestion and law-and-order classifiers."""
    def build():
        fit, hold = _risk_rows(cat)
        return hold, {target: _fit_risk(fit, target) for target in ["congested", "law_order"]}
    return cat.memo("risk_models", build)


def law_order_leakage_check(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out AUC of the law-and-order classifier with and without the cause, which also defines its label."""
    cat = catalog(spark, base)
    hold, models = risk_models_fitted(cat)
    blind = _fit_risk(_risk_rows(cat)[0], "law_order", [c for c in CATEGORICAL if c != "event_cause"])
    scores = [_p1(model, hold, "score", "law_order").select(F.lit(name).alias("series"), "score", F.col("law_order").alias("label"))
              for name, model in (("with_cause", models["law_order"]), ("without_cause", blind))]
    return metrics.auc(scores[0].unionByName(scores[1])).select(F.col("series").alias("feature_set"), "n_pos", "n_neg", "auc")


def _p1(model, df, name, *keep):
    """Columns ``keep`` of ``df``, and the probability of label 1 as ``name``."""
    return model.transform(df).select(*keep, vector_to_array("probability")[1].alias(name))


def risk_models(spark: SparkSession, base: str) -> DataFrame:
    """Congestion and law-and-order probabilities on a 20 % hold-out of training incidents."""
    cat = catalog(spark, base)
    hold, models = risk_models_fitted(cat)
    # The second model scores what the first one returns, so the scores needn't be joined.
    scored = _p1(models["congested"], hold, "p_congestion", *hold.columns)
    return _p1(models["law_order"], scored, "p_law_order", "incident_id", "congested", "law_order", "p_congestion")


def risk_model_auc(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out AUC of both risk models."""
    r = risk_models(spark, base)
    df = r.select(F.lit("congestion").alias("series"), F.col("p_congestion").alias("score"),
                  F.col("congested").alias("label")).unionByName(
        r.select(F.lit("law_order").alias("series"), F.col("p_law_order").alias("score"),
                 F.col("law_order").alias("label")))
    return metrics.auc(df)


def _duration_candidates() -> dict[str, Pipeline]:
    """A: classes; B and C: regression on the logarithm of hours."""
    return {name: Pipeline(stages=T.feature_stages() + [last]) for name, last in {
        "A": T.forest(max_bins=T.MAX_BINS),
        "B": GBTRegressor(labelCol="y", maxIter=30, maxDepth=5, maxBins=T.MAX_BINS, seed=42),
        "C": RandomForestRegressor(labelCol="y", numTrees=100, maxDepth=12, maxBins=T.MAX_BINS, seed=42)}.items()}


def _fit_duration(name: str, rows: DataFrame):
    return _duration_candidates()[name].fit(T.balanced_weights(rows) if name == "A" else rows)


def _test_scores(cat) -> DataFrame:
    model = severity_model(cat)
    test = cat.model_features().filter(F.col("split") == "test")
    return T.class_probabilities(model.transform(test))


def _one_against_rest(pred: DataFrame) -> DataFrame:
    """``(series, score, label)``: each class's probability, and whether a row is of that class."""
    return pred.select("severity", F.explode(F.array(*[
        F.struct(F.lit(c).alias("series"), F.col(f"p_{c.lower()}").alias("score")) for c in T.SEVERITY_CLASSES]))
        .alias("s")).select("s.series", "s.score", (F.col("severity") == F.col("s.series")).cast("int").alias("label"))


def severity_average_precision(spark: SparkSession, base: str) -> DataFrame:
    """Average precision of the severity classifier on test incidents: per class, and their mean as ``macro``."""
    long = _one_against_rest(_test_scores(catalog(spark, base)))
    sizes = long.groupBy("series").agg(F.sum("label").alias("n_pos"), F.avg("label").alias("prevalence"))
    per = sizes.join(metrics.average_precision(long).select("series", "ap"), "series", "left").select(
        F.col("series").alias("class"), "n_pos", "prevalence", F.when(F.col("n_pos") > 0, F.col("ap")).alias("ap"))
    macro = per.agg(F.avg("ap").alias("ap")).select(F.lit("macro").alias("class"), F.lit(None).cast("long").alias("n_pos"),
                                                    F.lit(None).cast("double").alias("prevalence"), "ap")
    return per.unionByName(macro)


def severity_roc_analysis(spark: SparkSession, base: str) -> DataFrame:
    """One-vs-rest ROC points, AUC (per class, macro, weighted, micro), Youden and AP on test rows."""
    cat = catalog(spark, base)
    long = _one_against_rest(_test_scores(cat))
    micro = long.withColumn("series", F.lit("micro"))
    pts = metrics.roc_points(long).select("series", F.lit("roc_point").alias("kind"), "threshold", "tpr", "fpr",
                                          F.lit(None).cast("double").alias("value"))
    aucs = metrics.auc(long.unionByName(micro))
    prev = long.groupBy("series").agg(F.avg("label").alias("prev"))
    per = aucs.filter(F.col("series") != "micro").join(prev, "series")
    avg = per.agg(F.avg("auc").alias("macro"), (F.sum(F.col("auc") * F.col("prev")) / F.sum("prev")).alias("weighted"))
    auc_rows = aucs.select("series", F.lit("auc").alias("kind"), F.lit(None).cast("double").alias("threshold"),
                           F.lit(None).cast("double").alias("tpr"), F.lit(None).cast("double").alias("fpr"),
                           F.col("auc").alias("value"))
    avg_rows = avg.select(F.explode(F.array(F.struct(F.lit("macro").alias("series"), F.col("macro").alias("value")),
                                            F.struct(F.lit("weighted").alias("series"), F.col("weighted").alias("value"))))
                          .alias("s")).select("s.series", F.lit("auc").alias("kind"),
                                              F.lit(None).cast("double").alias("threshold"),
                                              F.lit(None).cast("double").alias("tpr"),
                                              F.lit(None).cast("double").alias("fpr"), "s.value")
    yd = metrics.youden(long).select("series", F.lit("youden").alias("kind"), "threshold",
                                     F.col("sensitivity").alias("tpr"), (1 - F.col("specificity")).alias("fpr"),
                                     F.col("j").alias("value"))
    ap = metrics.average_precision(long).select("series", F.lit("average_precision").alias("kind"),
                                                F.lit(None).cast("double").alias("threshold"),
                                                F.lit(None).cast("double").alias("tpr"),
                                                F.lit(None).cast("double").alias("fpr"), F.col("ap").alias("value"))
    return pts.unionByName(auc_rows).unionByName(avg_rows).unionByName(yd).unionByName(ap)


# Hyper-parameter search space of the severity forest (8 parameters).
TUNING_SPACE = {
    "numTrees": [10, 20, 30, 40, 60],
    "maxDepth": [4, 6, 8, 10, 12],
    "minInstancesPerNode": [1, 2, 5, 10, 20],
    "minInfoGain": [0.0, 0.0005, 0.001, 0.005],
    "subsamplingRate": [0.6, 0.7, 0.8, 0.9, 1.0],
    "featureSubsetStrategy": ["sqrt", "log2", "onethird", "0.5"],
    "impurity": ["gini", "entropy"],
    "minWeightFractionPerNode": [0.0, 0.001, 0.01],
}


def _folds(cat) -> DataFrame:
    return impact.stratified_folds(cat.labels().filter(F.col("split") == "train"))


def tune_severity_model(spark: SparkSession, base: str, n_trials: int = 75, seed: int = 42,
                        parallelism: int = 16, k: int = 5) -> DataFrame:
    """Seeded random search over eight forest parameters by 5-fold cross-validated macro-F1.

    Feature stages (corridor statistics, indexers, assembler) are fitted once
    per fold and their output cached; the trials then only fit forests, from a
    pool of driver threads so that the cluster runs several fits at once.
    """
    cat = catalog(spark, base)
    folds = cat._materialize("folds", lambda: _folds(cat))
    data = T.balanced_weights(_train(cat)).join(folds.select("incident_id", "fold"), "incident_id")
    bins = T.MAX_BINS
    prepared = []
    for f in range(k):
        fit = data.filter(F.col("fold") != f)
        feats = Pipeline(stages=T.feature_stages()).fit(fit)
        tr = feats.transform(fit).select("features", "label", "weight")
        va = feats.transform(data.filter(F.col("fold") == f)).select("features", "label")
        # Partitions sized to the rows (about 100k per task), so small folds do not pay per-task overhead.
        n = tr.count()
        parts = max(1, min(spark.sparkContext.defaultParallelism, -(-n // 100_000)))
        tr = tr.repartition(parts).cache()
        va = va.repartition(parts).cache()
        tr.count()
        va.count()
        prepared.append((tr, va))
    rng = random.Random(seed)
    trials = [{name: rng.choice(v) for name, v in TUNING_SPACE.items()} for _ in range(n_trials)]

    def run(job):
        t, f = job
        model = T.forest(trials[t], bins).fit(prepared[f][0])
        return t, T.macro_f1_from_counts(model.transform(prepared[f][1]))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        scores = list(pool.map(run, [(t, f) for t in range(n_trials) for f in range(k)]))
    for tr, va in prepared:
        tr.unpersist()
        va.unpersist()
    mean = {t: sum(v for tt, v in scores if tt == t) / k for t in range(n_trials)}
    rows = [(i, *[str(t[name]) for name in TUNING_SPACE], float(mean[i])) for i, t in enumerate(trials)]
    schema = "trial int, " + ", ".join(f"{name} string" for name in TUNING_SPACE) + ", cv_macro_f1 double"
    out = spark.createDataFrame(rows, schema)
    w = Window.orderBy(F.desc("cv_macro_f1"), "trial")
    return out.withColumn("rank", F.row_number().over(w).cast("int")).withColumn("best", F.col("rank") == 1)


def impact_window_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Cross-validated macro-F1 of the severity model for each post window of the sweep."""
    from roadpulse.plans.queries_core import window_count_sweep
    cat = catalog(spark, base)
    sweep = cat._materialize("window_count_sweep", lambda: window_count_sweep(spark, base))
    feats = _train(cat).drop("severity", "label", "window_count")
    bins = T.MAX_BINS

    def score(spec):
        post_h, deg = spec
        if deg:
            return (float(post_h), None, True)
        lab = sweep.filter(F.col("post_h") == post_h).select("incident_id", "severity")
        data = feats.join(lab, "incident_id").withColumn("label", severity_label())
        folds = impact.stratified_folds(lab)
        f1 = T.cross_validated_f1(T.balanced_weights(data), T.severity_pipeline(max_bins=bins), folds)
        return (float(post_h), float(f1), False)

    specs = sorted(sweep.select("post_h", "degenerate").distinct().collect())
    with ThreadPoolExecutor(max_workers=len(specs) or 1) as pool:
        results = list(pool.map(score, [(r[0], r[1]) for r in specs]))
    out = spark.createDataFrame(results, "post_h double, cv_macro_f1 double, degenerate boolean")
    best = max((r for r in results if r[1] is not None), key=lambda r: r[1], default=None)
    return out.withColumn("best", F.col("post_h") == F.lit(best[0] if best else None))


# Severity-model variants compared against the first (baseline) one.
CORE_FEATURES_CAT = ["event_cause", "corridor", "hour_band", "priority"]
CORE_FEATURES_NUM = ["hour_of_day", "day_of_week", "requires_road_closure", "month", "is_weekend"]
MODEL_VARIANTS = [
    ("core_9", CORE_FEATURES_CAT, CORE_FEATURES_NUM, False, {}),
    ("raw_20", CATEGORICAL, NUMERIC, False, {}),
    ("full_24", CATEGORICAL, NUMERIC, True, {}),
    ("full_24_deep", CATEGORICAL, NUMERIC, True, {"numTrees": 120, "maxDepth": 14, "minInstancesPerNode": 1}),
]


def compare_model_variants(spark: SparkSession, base: str) -> DataFrame:
    """CV and test macro-F1 and per-class test F1 of model variants, with deltas to the baseline."""
    cat = catalog(spark, base)
    train = T.balanced_weights(_train(cat)).cache()
    test = cat.model_features().filter(F.col("split") == "test").cache()
    folds = cat._materialize("folds", lambda: _folds(cat))
    bins = T.MAX_BINS

    def variant(spec):
        name, cats, nums, stats, params = spec
        pipe = T.severity_pipeline(params, bins, cats, nums, stats)
        cv = T.cross_validated_f1(train, pipe, folds)
        pred = pipe.fit(train).transform(test)
        rep = metrics.classification_report(
            pred.select(F.col("label").cast("int").cast("string").alias("actual"),
                        F.col("prediction").cast("int").cast("string").alias("predicted")), ["0", "1", "2"])
        f1 = {r["class_name"]: r["f1"] for r in rep.collect()}
        return (name, len(cats) + len(nums) + (4 if stats else 0), cv, f1["macro"], f1["0"], f1["1"], f1["2"])

    with ThreadPoolExecutor(max_workers=len(MODEL_VARIANTS)) as pool:
        rows = list(pool.map(variant, MODEL_VARIANTS))
    train.unpersist()
    test.unpersist()
    out = spark.createDataFrame(rows, "variant string, n_features int, cv_macro_f1 double, test_macro_f1 double, "
                                      "f1_low double, f1_medium double, f1_high double")
    b = rows[0]
    return out.withColumn("delta_cv", F.col("cv_macro_f1") - F.lit(b[2])).withColumn(
        "delta_test", F.col("test_macro_f1") - F.lit(b[3]))

