"""Profiling, text and statistics queries over current / enriched incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.columns import md5_hex
from roadpulse.functions.text import (
    FAMILIES, STOP_WORDS, ascii_word_regex, keyword_flag_columns,
)
from roadpulse.operators import profile, stats
from roadpulse.operators.enrich import DAY_NAMES, MONTH_NAMES, normalized_text
from roadpulse.operators.frames import attach_scalars, exact_quantiles
from roadpulse.plans.catalog import catalog
from roadpulse.plans.queries_core import CURRENT_INCIDENTS_CTE
from roadpulse.sources.tables import INCIDENT_LOG_SCHEMA


def _enriched(spark, base) -> DataFrame:
    return catalog(spark, base).enriched()


def _resolved(spark, base) -> DataFrame:
    return _enriched(spark, base).filter(F.col("resolution_minutes").isNotNull())


# -- enrichment and text ------------------------------------------------------

def enrich_incidents_for_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Current incidents with resolution, calendar and description columns."""
    return _enriched(spark, base)


def normalize_descriptions(spark: SparkSession, base: str) -> DataFrame:
    """Normalised description text and its word count per current incident."""
    return _enriched(spark, base).select("incident_id", "desc_normalized", "desc_word_count")


def keyword_family_flags(spark: SparkSession, base: str) -> DataFrame:
    """Eleven substring keyword-family flags per current incident."""
    return _enriched(spark, base).select("incident_id", *[f"desc_{f}" for f in FAMILIES])


def incident_text_flags(spark: SparkSession, base: str) -> DataFrame:
    """Whole-word theme flags, word count and the rebuilt high-severity flag."""
    return catalog(spark, base).text_flags()


def _tokens(spark, base) -> DataFrame:
    return _enriched(spark, base).select(
        "incident_id", F.split(F.col("desc_normalized"), " ").alias("toks")).filter(F.size("toks") > 0)


def top_words(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k most frequent words (length > 2, stop words removed)."""
    words = (_enriched(spark, base).select(F.explode(F.split("desc_normalized", " ")).alias("word"))
             .filter((F.length("word") > 2) & ~F.col("word").isin(*STOP_WORDS)))
    vc = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return profile.ranked(vc, [F.desc("n"), F.asc("word")], k).select("rank", "word", "n")


def word_bigram_frequencies(spark: SparkSession, base: str, k: int = 150) -> DataFrame:
    """Top-k words and adjacent word pairs after stop-word removal."""
    toks = (_enriched(spark, base).select(F.filter(
        F.split("desc_normalized", " "),
        lambda w: (F.length(w) > 1) & ~w.isin(*STOP_WORDS)).alias("t")))
    pairs = F.transform(F.sequence(F.lit(0), F.size("t") - 2),
                        lambda i: F.concat_ws(" ", F.element_at("t", i + 1), F.element_at("t", i + 2)))
    uni = toks.select(F.explode("t").alias("term"), F.lit(False).alias("is_bigram"))
    bi = (toks.filter(F.size("t") >= 2).select(F.explode(pairs).alias("term"), F.lit(True).alias("is_bigram")))
    vc = uni.unionByName(bi).groupBy("term", "is_bigram").agg(F.count(F.lit(1)).alias("n"))
    return profile.ranked(vc, [F.desc("n"), F.asc("term")], k).select("rank", "term", "is_bigram", "n")


def word_count_stats(spark: SparkSession, base: str) -> DataFrame:
    """n, mean, median and max of description word counts (non-empty texts)."""
    wc = _enriched(spark, base).filter(F.col("desc_word_count") > 0).select("desc_word_count")
    one = wc.agg(F.count(F.lit(1)).alias("n"), F.avg("desc_word_count").alias("mean_words"),
                 F.max("desc_word_count").cast("int").alias("max_words"))
    med = exact_quantiles(wc, "desc_word_count", [], {"median_words": 0.5}).drop("n")
    return profile._left_scalars(one, med).select("n", "mean_words", "median_words", "max_words")


# -- quality and distributions -------------------------------------------------

def column_null_profile(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Null share per raw export column, the k worst first."""
    shares = profile.null_shares(catalog(spark, base).read("incident_log"))
    return profile.ranked(shares, [F.desc("null_pct"), F.asc("column_name")], k).select(
        "rank", "column_name", "null_pct")


# The twenty key model features graded for fill rate, in report order.
READINESS_FEATURES = [
    "resolution_minutes", "event_cause", "hour", "day_of_week", "latitude", "longitude",
    "priority", "corridor", "zone", "junction", "requires_road_closure", "veh_type",
    "desc_word_count", "desc_lang", "desc_breakdown", "desc_traffic_slow", "desc_waterlogging",
    "desc_road_block", "desc_severity_high", "desc_topic",
]


def ml_readiness_grades(spark: SparkSession, base: str) -> DataFrame:
    """Fill rate and grade of the key model features of the enriched table."""
    enr = _enriched(spark, base)
    present = [f for f in READINESS_FEATURES if f in enr.columns]
    one = enr.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count(F.col(f)).alias(f"_f{i}") for i, f in enumerate(present)])
    entries = []
    for pos, f in enumerate(READINESS_FEATURES, start=1):
        if f in present:
            pct = F.lit(100.0) * F.col(f"_f{present.index(f)}") / F.col("_rows")
        else:
            pct = F.lit(None).cast("double")
        entries.append(F.struct(F.lit(pos).alias("position"), F.lit(f).alias("feature"), pct.alias("fill_pct"),
                                F.lit(f in present).alias("_present")))
    out = one.select(F.explode(F.array(*entries)).alias("s")).select("s.*")
    grade = (F.when(~F.col("_present"), "NOT FOUND").when(F.col("fill_pct") > 70, "✓")
             .when(F.col("fill_pct") > 30, "△").otherwise("✗"))
    return out.select("position", "feature", "fill_pct", grade.alias("grade"))


def resolution_describe(spark: SparkSession, base: str) -> DataFrame:
    """Distribution summary of resolution minutes."""
    return profile.describe(_enriched(spark, base), "resolution_minutes")


def resolution_medians_by_group(spark: SparkSession, base: str) -> DataFrame:
    """Median resolution minutes per cause, time bin and vehicle type."""
    return profile.medians_by(_resolved(spark, base), "resolution_minutes",
                              ["event_cause", "time_bin", "veh_type"])


def cause_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Zero-filled counts of time bin x cause and top-15 corridor x cause."""
    enr = _enriched(spark, base)
    causes = enr.select("event_cause").distinct()
    top = profile.top_values(enr, "corridor", 15).select(F.col("value").alias("corridor"))
    tb = profile.crosstab_dense(enr, "time_bin", "event_cause", "time_bin", causes)
    co = profile.crosstab_dense(enr.join(top, "corridor", "left_semi"), "corridor", "event_cause",
                                "corridor", causes)
    return tb.unionByName(co)


def _family_long(df: DataFrame, extra: list[str]) -> DataFrame:
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("family"), F.col(f"desc_{f}").alias("flag"))
                                  for f in FAMILIES])).alias("s")
    return df.select(*extra, stacked).select(*extra, "s.family", "s.flag")


def keyword_rate_by_cause(spark: SparkSession, base: str) -> DataFrame:
    """Hit rate of each keyword family per incident cause."""
    enr = _enriched(spark, base)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(f"desc_{f}").alias(f) for f in FAMILIES]
    per = enr.groupBy("event_cause").agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("family"), F.col(f).alias("rate"))
                                  for f in FAMILIES])).alias("s")
    return per.select("event_cause", "n", stacked).select("event_cause", "s.family", "n", "s.rate")


def keyword_hit_totals(spark: SparkSession, base: str) -> DataFrame:
    """Hits and hit rate per keyword family over all current incidents."""
    enr = _enriched(spark, base)
    one = enr.agg(F.count(F.lit(1)).alias("_rows"), *[F.sum(f"desc_{f}").alias(f) for f in FAMILIES])
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("family"), F.col(f).cast("long").alias("hits"))
                                  for f in FAMILIES])).alias("s")
    return one.select("_rows", stacked).select("s.family", F.coalesce("s.hits", F.lit(0)).alias("hits"),
                                               (F.coalesce("s.hits", F.lit(0)) / F.col("_rows")).alias("rate"))


def keyword_resolution_effect(spark: SparkSession, base: str, min_hits: int = 5) -> DataFrame:
    """Median resolution with and without each keyword family, for families with enough hits."""
    long = _family_long(_resolved(spark, base), ["resolution_minutes"])
    q = exact_quantiles(long, "resolution_minutes", ["family", "flag"], {"med": 0.5})
    out = q.groupBy("family").agg(
        F.max(F.when(F.col("flag") == 1, F.col("med"))).alias("median_with"),
        F.max(F.when(F.col("flag") == 0, F.col("med"))).alias("median_without"),
        F.coalesce(F.max(F.when(F.col("flag") == 1, F.col("n"))), F.lit(0)).cast("long").alias("n_with"))
    return (out.filter(F.col("n_with") >= min_hits)
            .select("family", "median_with", "median_without",
                    (F.col("median_with") - F.col("median_without")).alias("delta"), "n_with"))


def volume_by_time(spark: SparkSession, base: str) -> DataFrame:
    """Incident counts per hour, weekday and month, every slot listed."""
    cur = catalog(spark, base).current()
    counts = profile.union_all([
        cur.groupBy(F.lit("hour").alias("dimension"), F.col("hour_of_day").alias("slot")).count(),
        cur.groupBy(F.lit("weekday").alias("dimension"), F.col("day_of_week").alias("slot")).count(),
        cur.groupBy(F.lit("month").alias("dimension"), F.col("month").alias("slot")).count()])
    spark_ = cur.sparkSession
    slots = ([("hour", h, str(h)) for h in range(24)] + [("weekday", i, d) for i, d in enumerate(DAY_NAMES)]
             + [("month", i + 1, m) for i, m in enumerate(MONTH_NAMES)])
    grid = spark_.createDataFrame(slots, "dimension string, slot int, label string")
    return (F.broadcast(grid).join(counts, ["dimension", "slot"], "left")
            .select("dimension", "slot", "label", F.coalesce("count", F.lit(0)).cast("long").alias("n")))


def resolution_histogram(spark: SparkSession, base: str) -> DataFrame:
    """40-bin histogram of resolution minutes and 30-bin histogram of word counts."""
    enr = _enriched(spark, base)
    return profile.histogram(enr, "resolution_minutes", 40, "resolution_minutes").unionByName(
        profile.histogram(enr.filter(F.col("desc_word_count") > 0), "desc_word_count", 30, "word_count"))


def resolution_box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot numbers of resolution minutes per cause and per time bin."""
    return profile.box_stats(_resolved(spark, base), "resolution_minutes", ["event_cause", "time_bin"])


def numeric_correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise Pearson correlations of numeric features, cause indicators and keyword flags."""
    enr = _enriched(spark, base)
    causes = sorted(r[0] for r in enr.select("event_cause").distinct().collect())
    cols = {
        "resolution_minutes": F.col("resolution_minutes"), "hour": F.col("hour"),
        "day_of_week": F.col("day_of_week"), "month": F.col("month"),
        "priority_num": F.when(F.col("priority") == "High", 3).when(F.col("priority") == "Medium", 2)
        .when(F.col("priority") == "Low", 1),
        "requires_road_closure": F.col("requires_road_closure").cast("int"),
        "weekend": F.col("weekend").cast("int"), "latitude": F.col("latitude"),
        "longitude": F.col("longitude"), "log_lag_minutes": F.col("log_lag_minutes"),
        "desc_word_count": F.col("desc_word_count"),
    }
    for c in causes:
        cols[f"cause_{c}"] = (F.col("event_cause") == c).cast("int")
    for f in FAMILIES:
        cols[f"desc_{f}"] = F.col(f"desc_{f}")
    return profile.pairwise_pearson_exprs(enr, cols)


def resolution_wordcount_trend(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares line of resolution minutes on description word count."""
    pts = _resolved(spark, base).filter(F.col("desc_word_count") > 0)
    one = pts.agg(F.count(F.lit(1)).alias("n"),
                  F.regr_slope("resolution_minutes", "desc_word_count").alias("slope"),
                  F.regr_intercept("resolution_minutes", "desc_word_count").alias("intercept"),
                  F.min("desc_word_count").alias("_lo"), F.max("desc_word_count").alias("_hi"))
    ok = (F.col("n") > 5) & (F.col("_lo") < F.col("_hi"))
    return one.select("n", F.when(ok, F.col("slope")).alias("slope"),
                      F.when(ok, F.col("intercept")).alias("intercept"))


def lognormal_fit(spark: SparkSession, base: str) -> DataFrame:
    """Log-normal fit (mean and sample std of ln x) of positive resolution minutes."""
    x = _resolved(spark, base).select("resolution_minutes")
    one = x.agg(F.count(F.lit(1)).alias("n"),
                F.count_if(F.col("resolution_minutes") > 0).alias("n_pos"),
                F.avg(F.when(F.col("resolution_minutes") > 0, F.ln("resolution_minutes"))).alias("mu"),
                F.stddev_samp(F.when(F.col("resolution_minutes") > 0, F.ln("resolution_minutes"))).alias("sigma"))
    return one.select("n", "n_pos", F.when(F.col("n") > 5, F.col("mu")).alias("mu"),
                      F.when(F.col("n") > 5, F.col("sigma")).alias("sigma"))


def value_shares(spark: SparkSession, base: str) -> DataFrame:
    """Count and percentage share of each status, event type, cause and priority."""
    cur = catalog(spark, base).current()
    dims = ["status", "event_type", "event_cause", "priority"]
    counts = profile.union_all([cur.groupBy(F.lit(d).alias("dimension"), F.col(d).alias("value")).count()
                                for d in dims])
    total = cur.agg(F.count(F.lit(1)).alias("_rows"))
    out = attach_scalars(counts, total)
    return out.select("dimension", "value", F.col("count").alias("n"),
                      (F.lit(100.0) * F.col("count") / F.col("_rows")).alias("pct"))


def top_frequent_values(spark: SparkSession, base: str) -> DataFrame:
    """Most frequent zones, junctions, corridors (15 each) and causes (10)."""
    cur = catalog(spark, base).current()
    parts = []
    for dim, k, excl in [("zone", 15, None), ("junction", 15, ["unknown"]), ("corridor", 15, None),
                         ("event_cause", 10, None)]:
        parts.append(profile.top_values(cur, dim, k, excl).select(
            F.lit(dim).alias("dimension"), "rank", "value", "n"))
    return profile.union_all(parts)


def _calibration_pool(spark, base) -> DataFrame:
    enr = _enriched(spark, base)
    return enr.filter(F.col("requires_road_closure") & (F.col("priority") == "High")
                      & (F.col("status") == "closed") & F.col("resolution_minutes").isNotNull())


def cause_sample(spark: SparkSession, base: str, per_cause: int = 3, total: int = 15) -> DataFrame:
    """A reproducible varied sample: at most 3 pool incidents per cause, 15 in all."""
    pool = _calibration_pool(spark, base).select("incident_id", "event_cause", "resolution_minutes",
                                                 md5_hex(F.col("incident_id")).alias("_h"))
    # Spark keeps the first rows of each cause before the shuffle.
    first = F.row_number().over(Window.partitionBy("event_cause").orderBy("_h", "incident_id"))
    kept = pool.withColumn("_p", first).filter(F.col("_p") <= per_cause).drop("_p")
    return (profile.ranked(kept, ["event_cause", "_h", "incident_id"], total, name="position")
            .select("position", "incident_id", "event_cause", "resolution_minutes"))


def auth_cause_median_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Median resolution of authenticated vs unauthenticated incidents per cause."""
    q = exact_quantiles(_resolved(spark, base), "resolution_minutes", ["event_cause", "authenticated"],
                        {"med": 0.5})
    out = q.groupBy("event_cause").agg(
        F.max(F.when(F.col("authenticated") == 0, F.col("med"))).alias("median_unauth"),
        F.max(F.when(F.col("authenticated") == 1, F.col("med"))).alias("median_auth"),
        F.coalesce(F.max(F.when(F.col("authenticated") == 0, F.col("n"))), F.lit(0)).cast("long").alias("n_unauth"),
        F.coalesce(F.max(F.when(F.col("authenticated") == 1, F.col("n"))), F.lit(0)).cast("long").alias("n_auth"))
    return (out.filter((F.col("n_unauth") > 0) & (F.col("n_auth") > 0))
            .withColumn("diff", F.col("median_auth") - F.col("median_unauth")))


# -- statistical tests ---------------------------------------------------------

def auth_resolution_effect(spark: SparkSession, base: str) -> DataFrame:
    """Group sizes, medians, means and a two-sided Mann-Whitney U test by authentication."""
    rows = _resolved(spark, base).filter(F.col("event_cause").isNotNull()).select(
        "authenticated", "resolution_minutes")
    per = exact_quantiles(rows, "resolution_minutes", ["authenticated"], {"median_minutes": 0.5})
    means = rows.groupBy("authenticated").agg(F.avg("resolution_minutes").alias("mean_minutes"))
    rs = stats.rank_sum_table(rows, "resolution_minutes", "authenticated")
    mw = stats.mann_whitney_columns(F.col("n0"), F.col("n1"), F.col("r0"), F.col("ties"))
    test = rs.select(mw["u"].alias("u"), mw["z"].alias("z"))
    test = test.withColumn("p_two_sided", F.when(F.col("z").isNotNull(), F.least(F.lit(1.0), 2 * (1 - stats.normal_cdf("z")))))
    out = attach_scalars(per.join(means, "authenticated"), test)
    return out.select(F.col("authenticated").cast("int"), F.col("n").cast("long"), "median_minutes",
                      "mean_minutes", "u", "z", "p_two_sided")


# Causes that alone make an incident high severity in the audited rule.
AUDIT_HIGH_CAUSES = ["accident", "water_logging", "procession", "vip_movement", "protest",
                     "Fog / Low Visibility"]
AUDIT_WORDS_PATTERN = r"\b(?:problem|heavy|block|standstill|complete)\b"


def _audited_rule() -> tuple[Column, Column]:
    """The rule's two conditions, never null: a risky cause, and a road closure with signs of congestion."""
    closure = (F.col("requires_road_closure")
               & ((F.col("desc_traffic_slow") == 1)
                  | F.col("desc_normalized").rlike(ascii_word_regex(AUDIT_WORDS_PATTERN))))
    return (F.coalesce(F.col("event_cause").isin(*AUDIT_HIGH_CAUSES), F.lit(False)), F.coalesce(closure, F.lit(False)))


def severity_rule_sources(spark: SparkSession, base: str) -> DataFrame:
    """Incidents that the audited high-severity rule flags, by what triggered it."""
    cause, closure = _audited_rule()
    one = _enriched(spark, base).select(cause.alias("c"), closure.alias("r")).agg(
        F.count_if(F.col("c") & ~F.col("r")).alias("cause_only"), F.count_if(F.col("r") & ~F.col("c")).alias("closure_only"),
        F.count_if(F.col("c") & F.col("r")).alias("both"))
    return one.select(F.explode(F.array(*[F.struct(F.lit(s).alias("source"), F.col(s).alias("n")) for s in one.columns])).alias("s")).select("s.*")


def severity_rule_audit(spark: SparkSession, base: str) -> DataFrame:
    """Hit rate, top causes and a one-sided resolution test of the rebuilt high-severity rule."""
    cause, closure = _audited_rule()
    rows = _enriched(spark, base).select("event_cause", "resolution_minutes", (cause | closure).alias("high"))
    hit = rows.agg(F.avg(F.col("high").cast("double")).alias("value")).select(
        F.lit("hit_rate").alias("metric"), F.lit("").alias("key"), "value")
    hi_rows = rows.filter("high")
    top = profile.top_values(hi_rows, "event_cause", 10)
    n_high = hi_rows.agg(F.count(F.lit(1)).alias("_nh"))
    top = attach_scalars(top, n_high)
    cc = top.select(F.lit("cause_count").alias("metric"), F.col("value").alias("key"),
                    F.col("n").cast("double").alias("value"))
    cs = top.select(F.lit("cause_share").alias("metric"), F.col("value").alias("key"),
                    (F.col("n") / F.col("_nh")).alias("value"))
    res = rows.filter(F.col("resolution_minutes").isNotNull()).select(
        "resolution_minutes", F.when(F.col("high"), 1).otherwise(0).alias("g"))
    rs = stats.rank_sum_table(res, "resolution_minutes", "g")
    mw = stats.mann_whitney_columns(F.col("n0"), F.col("n1"), F.col("r0"), F.col("ties"))
    t = rs.select("n0", "n1", mw["u"].alias("u"), mw["sigma"].alias("sigma"))
    t = t.withColumn("p_less", F.when(
        F.col("sigma") > 0, stats.normal_cdf((F.col("u") - F.col("n0") * F.col("n1") / 2 + 0.5)
                                             / F.when(F.col("sigma") > 0, F.col("sigma")))))
    tests = t.select(F.explode(F.array(
        F.struct(F.lit("u").alias("metric"), F.col("u").alias("value")),
        F.struct(F.lit("p_less").alias("metric"), F.col("p_less").alias("value")),
        F.struct(F.lit("n_high").alias("metric"), F.col("n1").alias("value")),
        F.struct(F.lit("n_other").alias("metric"), F.col("n0").alias("value")))).alias("s")).select(
        "s.metric", F.lit("").alias("key"), "s.value")
    return profile.union_all([hit, cc, cs, tests])


HOUR_BUCKETS = ["Night (0-5h)", "Morning (6-11h)", "Afternoon (12-17h)", "Evening (18-23h)"]


def missingness_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Where resolution time is missing, a chi-square test against cause, and two verdicts."""
    enr = _enriched(spark, base).select(
        "status", "event_cause", "corridor", "hour",
        F.col("resolution_minutes").isNotNull().cast("double").alias("filled"))
    bucket = F.element_at(F.array(*[F.lit(b) for b in HOUR_BUCKETS]), (F.floor(F.col("hour") / 6) + 1).cast("int"))
    top = profile.top_values(enr, "corridor", 10).select(F.col("value").alias("corridor"))
    groups = profile.union_all([
        enr.groupBy(F.lit("overall").alias("dimension"), F.lit("").alias("key")).agg(
            F.count(F.lit(1)).alias("n"), F.avg("filled").alias("value")),
        enr.groupBy(F.lit("status").alias("dimension"), F.col("status").alias("key")).agg(
            F.count(F.lit(1)).alias("n"), F.avg("filled").alias("value")),
        enr.groupBy(F.lit("event_cause").alias("dimension"), F.col("event_cause").alias("key")).agg(
            F.count(F.lit(1)).alias("n"), F.avg("filled").alias("value")),
        enr.filter(F.col("hour").isNotNull()).groupBy(F.lit("hour_bucket").alias("dimension"),
                                                      bucket.alias("key")).agg(
            F.count(F.lit(1)).alias("n"), F.avg("filled").alias("value")),
        enr.join(top, "corridor", "left_semi").groupBy(F.lit("corridor").alias("dimension"),
                                                       F.col("corridor").alias("key")).agg(
            F.count(F.lit(1)).alias("n"), F.avg("filled").alias("value")),
    ])
    # Chi-square of cause x missing from the contingency counts.
    cells = enr.groupBy("event_cause", "filled").agg(F.count(F.lit(1)).cast("double").alias("o"))
    row_t = cells.groupBy("event_cause").agg(F.sum("o").alias("r"))
    col_t = cells.groupBy("filled").agg(F.sum("o").alias("c"))
    dims = cells.agg(F.count_distinct("event_cause").alias("nr"), F.count_distinct("filled").alias("nc"),
                     F.sum("o").alias("tot"))
    # Every (cause, filled) cell, including empty ones: each cause with the fill states present.
    full = (row_t.withColumn("filled", F.explode(F.array(F.lit(0.0), F.lit(1.0))))
            .join(F.broadcast(col_t), "filled"))
    full = full.join(cells, ["event_cause", "filled"], "left").withColumn("o", F.coalesce("o", F.lit(0.0)))
    full = attach_scalars(full, dims)
    e = F.col("r") * F.col("c") / F.col("tot")
    dof1 = ((F.col("nr") - 1) * (F.col("nc") - 1)) == 1
    diff = F.when(dof1, F.greatest(F.abs(F.col("o") - e) - 0.5, F.lit(0.0))).otherwise(F.abs(F.col("o") - e))
    chi = full.groupBy("nr", "nc").agg(F.sum(diff * diff / e).alias("chi2"))
    ok = (F.col("nr") >= 2) & (F.col("nc") >= 2)
    chi = chi.select(F.when(ok, F.col("chi2")).alias("chi2"),
                     F.when(ok, ((F.col("nr") - 1) * (F.col("nc") - 1)).cast("double")).alias("dof"))
    chi = chi.withColumn("p", stats.chi2_sf("chi2", "dof"))
    status_fill = enr.agg(
        F.coalesce(F.avg(F.when(F.col("status") == "active", F.col("filled"))), F.lit(0.0)).alias("fa"),
        F.coalesce(F.avg(F.when(F.col("status") == "closed", F.col("filled"))), F.lit(0.0)).alias("fc"))
    verdict = attach_scalars(status_fill, chi)
    none_long = F.lit(None).cast("long")
    tests = verdict.select(F.explode(F.array(
        F.struct(F.lit("chi2").alias("key"), F.col("chi2").alias("value")),
        F.struct(F.lit("dof").alias("key"), F.col("dof").alias("value")),
        F.struct(F.lit("p").alias("key"), F.col("p").alias("value")),
        F.struct(F.lit("associated").alias("key"),
                 F.when(F.col("p") < 0.05, 1.0).otherwise(0.0).alias("value")),
        F.struct(F.lit("structural").alias("key"),
                 F.when((F.col("fa") < 0.05) & (F.col("fc") > 0.5), 1.0).otherwise(0.0).alias("value")),
    )).alias("s")).select(F.lit("test").alias("dimension"), "s.key", none_long.alias("n"), "s.value")
    return groups.select("dimension", "key", F.col("n").cast("long"), "value").unionByName(tests)


def auth_effect_regression(spark: SparkSession, base: str) -> DataFrame:
    """OLS of log1p(resolution) on authentication and encoded cause."""
    rows = _resolved(spark, base).select("authenticated", "event_cause", "resolution_minutes")
    # Distinct causes are few (a categorical domain); ranking them is a tiny global window.
    codes = rows.select("event_cause").distinct().select(
        "event_cause", (F.dense_rank().over(Window.orderBy("event_cause")) - 1).alias("cause_code"))
    data = rows.join(F.broadcast(codes), "event_cause").select(
        F.log1p("resolution_minutes").alias("y"), "authenticated", "cause_code")
    fit = stats.ols3(data, "y", "authenticated", "cause_code")
    return fit.select("n", "intercept", F.col("b1").alias("coef_auth"), F.col("b2").alias("coef_cause"),
                      F.exp("b1").alias("auth_multiplier"), "r2",
                      F.when(F.col("b1").isNull(), F.lit(None))
                      .when(F.abs("b1") > 0.05, "REAL EFFECT").otherwise("CONFOUND").alias("verdict"))


# -- language, topics and the summary table --------------------------------------

def description_language(spark: SparkSession, base: str) -> DataFrame:
    """Language code and display label of every current incident's description."""
    from roadpulse.operators.language import language_label, language_of
    cur = catalog(spark, base).current()
    return cur.select("incident_id", language_of("description").alias("desc_lang")).withColumn(
        "desc_lang_label", language_label("desc_lang"))


def description_topics(spark: SparkSession, base: str) -> DataFrame:
    """Six description topics (TF-IDF, PCA, k-means) with five-term labels."""
    from roadpulse.operators.topics import topics
    cat = catalog(spark, base)
    return cat._materialize("topics", lambda: topics(cat.enriched().select("incident_id", "desc_normalized")))


def _long(df: DataFrame, section: str, metric_cols: list[str], key=None) -> DataFrame:
    k = F.lit("") if key is None else F.col(key).cast("string")
    stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                  for m in metric_cols])).alias("s")
    return df.select(k.alias("key"), stacked).select(F.lit(section).alias("section"), "s.metric", "key", "s.value")


def analysis_summary_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Every profile metric as (section, metric, key, value) rows, written as one table."""
    cat = catalog(spark, base)

    def build():
        parts = [
            _long(column_null_profile(spark, base), "quality", ["null_pct"], "column_name"),
            _long(resolution_describe(spark, base), "resolution", ["n", "mean", "median", "std", "p25", "p75", "p90"]),
            _long(lognormal_fit(spark, base), "resolution", ["n_pos", "mu", "sigma"]),
            _long(resolution_medians_by_group(spark, base).withColumn(
                "k", F.concat_ws("=", "dimension", "key")), "resolution_by_group", ["n", "median_minutes"], "k"),
            _long(value_shares(spark, base).withColumn("k", F.concat_ws("=", "dimension", "value")),
                  "distribution", ["n", "pct"], "k"),
            _long(volume_by_time(spark, base).withColumn("k", F.concat_ws("=", "dimension", "label")),
                  "volume", ["n"], "k"),
            _long(top_frequent_values(spark, base).withColumn("k", F.concat_ws("=", "dimension", "value")),
                  "top_values", ["rank", "n"], "k"),
            _long(word_count_stats(spark, base), "text", ["n", "mean_words", "median_words", "max_words"]),
            _long(top_words(spark, base), "top_words", ["rank", "n"], "word"),
            _long(keyword_hit_totals(spark, base), "keywords", ["hits", "rate"], "family"),
            _long(keyword_resolution_effect(spark, base), "keyword_effect",
                  ["median_with", "median_without", "delta", "n_with"], "family"),
            _long(ml_readiness_grades(spark, base).withColumn("k", F.concat_ws(" ", "feature", "grade")),
                  "readiness", ["fill_pct"], "k"),
            _long(resolution_wordcount_trend(spark, base), "text", ["slope", "intercept"]),
            _long(description_language(spark, base).groupBy("desc_lang_label").count(), "language", ["count"],
                  "desc_lang_label"),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    return cat._materialize("analysis_summary", build)


# -- reference SQL (DuckDB dialect) of some profile queries -------------------



# Count and percentage share of each value of four categorical columns.
VALUE_SHARES_SQL = f"""WITH {CURRENT_INCIDENTS_CTE},
t AS (SELECT COUNT(*) AS n_all FROM current_incidents),
l AS (SELECT 'status' AS dimension, status AS value FROM current_incidents
      UNION ALL SELECT 'event_type', event_type FROM current_incidents
      UNION ALL SELECT 'event_cause', event_cause FROM current_incidents
      UNION ALL SELECT 'priority', priority FROM current_incidents)
SELECT dimension, value, COUNT(*) AS n, 100.0 * COUNT(*) / max(n_all) AS pct FROM l, t GROUP BY dimension, value"""

# Share of null values per raw export column, twenty worst first.
COLUMN_NULL_PROFILE_SQL = "WITH s AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, 100.0 * COUNT(*) FILTER (WHERE {c} IS NULL) / COUNT(*) AS null_pct "
    "FROM incident_log" for c in INCIDENT_LOG_SCHEMA.fieldNames()) + """)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY null_pct DESC, column_name) AS INTEGER) AS rank, column_name, null_pct
FROM s QUALIFY rank <= 20"""

# Incident counts per hour, weekday and month, every slot listed.
VOLUME_BY_TIME_SQL = f"""WITH {CURRENT_INCIDENTS_CTE},
slots AS (
  SELECT 'hour' AS dimension, h AS slot, CAST(h AS VARCHAR) AS label FROM range(24) t(h)
  UNION ALL SELECT 'weekday', d, ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][d + 1]
  FROM range(7) t(d)
  UNION ALL SELECT 'month', m, ['January','February','March','April','May','June','July','August','September',
                               'October','November','December'][m] FROM range(1, 13) t(m)),
c AS (SELECT 'hour' AS dimension, hour_of_day AS slot, COUNT(*) AS n FROM current_incidents GROUP BY 2
      UNION ALL SELECT 'weekday', day_of_week, COUNT(*) FROM current_incidents GROUP BY 2
      UNION ALL SELECT 'month', month, COUNT(*) FROM current_incidents GROUP BY 2)
SELECT s.dimension, CAST(s.slot AS INTEGER) AS slot, s.label, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM slots s LEFT JOIN c ON s.dimension = c.dimension AND s.slot = c.slot"""

# Most frequent zones, junctions (without 'unknown'), corridors (15 each) and causes (10).
TOP_FREQUENT_VALUES_SQL = f"""WITH {CURRENT_INCIDENTS_CTE},
v AS (SELECT 'zone' AS dimension, zone AS value, 15 AS k FROM current_incidents
      UNION ALL SELECT 'junction', junction, 15 FROM current_incidents WHERE junction <> 'unknown'
      UNION ALL SELECT 'corridor', corridor, 15 FROM current_incidents
      UNION ALL SELECT 'event_cause', event_cause, 10 FROM current_incidents),
c AS (SELECT dimension, value, max(k) AS k, COUNT(*) AS n FROM v WHERE value IS NOT NULL GROUP BY dimension, value),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY dimension ORDER BY n DESC, value) AS rank FROM c)
SELECT dimension, CAST(rank AS INTEGER) AS rank, value, n FROM r WHERE rank <= k"""

# Distribution summary of resolution minutes (closed, else resolved, minus start; clipped to a day).
RESOLUTION_DESCRIBE_SQL = f"""WITH {CURRENT_INCIDENTS_CTE},
m AS (SELECT CASE WHEN closed_ts IS NOT NULL THEN (epoch_us(closed_ts) - epoch_us(start_ts)) / 60000000.0
                 ELSE (epoch_us(resolved_ts) - epoch_us(start_ts)) / 60000000.0 END AS m FROM current_incidents),
r AS (SELECT CASE WHEN m IS NOT NULL THEN least(greatest(m, 0), 1440) END AS x FROM m)
SELECT COUNT(x) AS n, avg(x) AS mean, quantile_cont(x, 0.5) AS median,
  CASE WHEN COUNT(x) >= 2 THEN stddev_samp(x) END AS std, quantile_cont(x, 0.25) AS p25,
  quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.9) AS p90
FROM r"""
