"""Queries of the ingest and impact-labelling layer; each takes (spark, input folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import impact
from roadpulse.operators.frames import attach_scalars, exact_quantiles
from roadpulse.plans.catalog import catalog


def ingest_incident_export(spark: SparkSession, base: str) -> DataFrame:
    """Current incidents: latest version per incident, parsed and defaulted."""
    return catalog(spark, base).current()


def incident_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Incidents whose latest version lacks a start time or a corridor, with the reason."""
    return catalog(spark, base).quarantine()


def incident_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Other incidents on the same corridor within [start - 1 h, start + 1.5 h]."""
    return catalog(spark, base).window_counts()


def incident_hot_corridor_counts(spark: SparkSession, base: str) -> DataFrame:
    """Archived incidents with the number of others near them in time on their corridor; dense corridors are split by hour."""
    rows = catalog(spark, base).read("incident_archive").filter(F.col("corridor").isNotNull() & F.col("start_ts").isNotNull())
    return impact.window_counts(rows)


def train_val_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Reproducible 70/15/15 split from the md5 of the incident id."""
    return catalog(spark, base).split().select("incident_id", "bucket", "split")


def corridor_baselines(spark: SparkSession, base: str) -> DataFrame:
    """Dense (corridor, hour band, weekday) baselines from train rows."""
    return catalog(spark, base).baselines()


def prepare_impact_labels(spark: SparkSession, base: str) -> DataFrame:
    """Window count, split, baseline, impact score and severity per current incident."""
    return catalog(spark, base).labels()


def impact_thresholds(spark: SparkSession, base: str) -> DataFrame:
    """The two severity thresholds (train tertiles of impact score) as one row."""
    return catalog(spark, base).thresholds()


def stratified_folds(spark: SparkSession, base: str) -> DataFrame:
    """Five folds per severity class by md5 order of the id."""
    train = catalog(spark, base).labels().filter(F.col("split") == "train")
    return impact.stratified_folds(train)


def duration_labels(spark: SparkSession, base: str) -> DataFrame:
    """SHORT / MEDIUM / LONG by train tertiles of duration_h."""
    cat = catalog(spark, base)
    rows = impact.assign_split(cat.current().select("incident_id", "duration_h"))
    return duration_labels_of(rows)


def duration_labels_of(rows: DataFrame) -> DataFrame:
    thr = impact.tertiles(rows.filter(F.col("split") == "train"), "duration_h")

    out = attach_scalars(rows, thr)
    d = F.col("duration_h")
    lab = F.when(d.isNull(), F.lit(None)).when(d <= F.col("low"), "SHORT").when(d <= F.col("high"), "MEDIUM").otherwise("LONG")
    return out.select("incident_id", "split", "duration_h", "low", "high", lab.alias("duration_label"))


# Causes that count as law-and-order risks.
LAW_ORDER_CAUSES = ["riot", "protest", "procession", "public_event", "vip_movement"]


def congestion_risk_labels(spark: SparkSession, base: str) -> DataFrame:
    """Congested = window count above the corridor's train p75; law-and-order by cause."""
    cat = catalog(spark, base)
    train = cat.train_rows()
    return congestion_labels_of(train)


def congestion_labels_of(train: DataFrame) -> DataFrame:
    return with_risk_labels(train).select("incident_id", "corridor", "window_count", "corridor_p75", "congested", "law_order")


def with_risk_labels(train: DataFrame) -> DataFrame:
    """``train`` with both risk labels; needs corridor, window_count and event_cause."""
    p75 = exact_quantiles(train, "window_count", ["corridor"], {"corridor_p75": 0.75}).drop("n")
    return train.join(p75, "corridor").withColumns({
        "congested": (F.col("window_count") > F.col("corridor_p75")).cast("int"),
        "law_order": F.col("event_cause").isin(*LAW_ORDER_CAUSES).cast("int")})


SWEEP_POST_HOURS = (1.0, 1.5, 2.0, 2.5)


def window_count_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Counts, baselines, scores and severities for four post windows in one job."""
    cat = catalog(spark, base)
    cur = impact.assign_split(cat.current()).filter(F.col("split").isin("train", "val"))
    # The four counts come from one probe pass; written once, they feed every branch below.
    rows = cat._materialize("sweep_rows", lambda: impact.window_counts(
        cur, post_hs=SWEEP_POST_HOURS, keep=("corridor",)).join(
        cur.select("incident_id", "zone", "hour_band", "day_of_week", "split"), "incident_id")
        .filter(F.col("split") == "train"))
    base_tbl = impact.corridor_baselines(rows, by=["post_h"])
    labelled, _ = impact.impact_labels(rows, base_tbl, by=["post_h"], fallback_by=[])
    n_sev = labelled.groupBy("post_h").agg(F.count_distinct("severity").alias("_ns"))
    out = labelled.join(n_sev, "post_h")
    return out.select("post_h", "incident_id", "window_count", "baseline", "impact_score", "severity",
                      (F.col("_ns") < 2).alias("degenerate"))




# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the ingest and labelling queries
# return, used by the tests to check the DataFrame plans.

_TS_SQL = ("CASE WHEN regexp_full_match(trim({c}), '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})?') "
           "THEN TRY_CAST(CASE WHEN regexp_matches(trim({c}), '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN trim({c}) "
           "ELSE trim({c}) || 'Z' END AS TIMESTAMPTZ) END")

_RAW_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "incident_id", "event_type", "event_cause", "latitude", "longitude", "corridor", "zone", "police_station",
    "junction", "start_datetime", "created_date", "modified_datetime", "closed_datetime", "resolved_datetime",
    "end_datetime", "requires_road_closure", "priority", "status", "authenticated", "veh_type", "description",
    "reason_breakdown", "cargo_material", "endlatitude", "endlongitude"])

# Current incidents: the winning version per incident, parsed and defaulted.
CURRENT_INCIDENTS_CTE = f"""
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY incident_id ORDER BY
      {_TS_SQL.format(c='modified_datetime')} DESC NULLS LAST,
      CASE lower(trim(status)) WHEN 'closed' THEN 3 WHEN 'resolved' THEN 2 WHEN 'active' THEN 1 ELSE 0 END DESC,
      closed_datetime DESC NULLS LAST, {_RAW_ORDER}) AS rn
  FROM incident_log),
win AS (
  SELECT *, {_TS_SQL.format(c='start_datetime')} AS s_ts, {_TS_SQL.format(c='closed_datetime')} AS c_ts
  FROM ranked WHERE rn = 1),
current_incidents AS (
  SELECT incident_id,
    coalesce(event_type, 'unknown') AS event_type, coalesce(event_cause, 'unknown') AS event_cause, corridor,
    coalesce(zone, 'unknown') AS zone, coalesce(police_station, 'unknown') AS police_station,
    coalesce(junction, 'unknown') AS junction, coalesce(priority, 'unknown') AS priority, status,
    coalesce(veh_type, 'unknown') AS veh_type, description,
    CASE WHEN latitude = 0 OR isnan(latitude) THEN NULL ELSE latitude END AS latitude,
    CASE WHEN longitude = 0 OR isnan(longitude) THEN NULL ELSE longitude END AS longitude,
    s_ts AS start_ts, {_TS_SQL.format(c='created_date')} AS created_ts, c_ts AS closed_ts,
    {_TS_SQL.format(c='resolved_datetime')} AS resolved_ts,
    coalesce(upper(trim(requires_road_closure)) IN ('TRUE', '1'), false) AS requires_road_closure,
    CASE WHEN lower(authenticated) IN ('yes', 'true', '1', 't') THEN 1 ELSE 0 END AS authenticated,
    CAST(floor(epoch_us(s_ts) / 3600000000) % 24 AS INTEGER) AS hour_of_day,
    CAST((floor(epoch_us(s_ts) / 86400000000) + 3) % 7 AS INTEGER) AS day_of_week,
    CAST(month(CAST(to_timestamp(floor(epoch_us(s_ts) / 1000000)) AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS month,
    CAST(((floor(epoch_us(s_ts) / 86400000000) + 3) % 7) >= 5 AS INTEGER) AS is_weekend,
    CASE WHEN floor(epoch_us(s_ts) / 3600000000) % 24 < 6 THEN 'night'
         WHEN floor(epoch_us(s_ts) / 3600000000) % 24 < 12 THEN 'morning'
         WHEN floor(epoch_us(s_ts) / 3600000000) % 24 < 18 THEN 'afternoon' ELSE 'evening' END AS hour_band,
    CASE WHEN (epoch_us(c_ts) - epoch_us(s_ts)) / 3600000000.0 > 0
          AND (epoch_us(c_ts) - epoch_us(s_ts)) / 3600000000.0 <= 24
         THEN (epoch_us(c_ts) - epoch_us(s_ts)) / 3600000000.0 END AS duration_h
  FROM win WHERE s_ts IS NOT NULL AND corridor IS NOT NULL AND corridor <> '')"""

# Current incidents of the export, one row per incident.
INGEST_INCIDENT_EXPORT_SQL = f"WITH {CURRENT_INCIDENTS_CTE} SELECT * FROM current_incidents"

# Other incidents of the same corridor in [start - 1 h, start + 1.5 h].
INCIDENT_WINDOW_COUNTS_SQL = f"""WITH {CURRENT_INCIDENTS_CTE}
SELECT incident_id, corridor, start_ts,
  COUNT(*) OVER (PARTITION BY corridor ORDER BY epoch_us(start_ts)
                 RANGE BETWEEN 3600000000 PRECEDING AND 5400000000 FOLLOWING) - 1 AS window_count
FROM current_incidents"""

# md5 bucket and split of every current incident.
TRAIN_VAL_TEST_SPLIT_SQL = f"""WITH {CURRENT_INCIDENTS_CTE},
b AS (SELECT incident_id, CAST(CAST(('0x' || substr(md5(CAST(incident_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket
      FROM current_incidents)
SELECT incident_id, bucket, CASE WHEN bucket < 70 THEN 'train' WHEN bucket < 85 THEN 'val' ELSE 'test' END AS split FROM b"""

# Window counts, split and train rows of the labelling chain.
_LABEL_INPUT_CTE = f"""{CURRENT_INCIDENTS_CTE},
wc AS (SELECT incident_id, corridor, zone, hour_band, day_of_week,
         COUNT(*) OVER (PARTITION BY corridor ORDER BY epoch_us(start_ts)
                        RANGE BETWEEN 3600000000 PRECEDING AND 5400000000 FOLLOWING) - 1 AS window_count,
         CASE WHEN CAST(('0x' || substr(md5(CAST(incident_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 70 THEN 'train'
              WHEN CAST(('0x' || substr(md5(CAST(incident_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 85 THEN 'val'
              ELSE 'test' END AS split
       FROM current_incidents),
train AS (SELECT * FROM wc WHERE split = 'train'),
gmean AS (SELECT avg(window_count) AS g FROM train),
cell AS (SELECT corridor, hour_band, day_of_week, COUNT(*) AS n_obs, avg(window_count) AS m
         FROM train GROUP BY corridor, hour_band, day_of_week),
zone_of AS (SELECT corridor, zone FROM (SELECT corridor, zone, COUNT(*) AS c FROM train GROUP BY corridor, zone)
            QUALIFY ROW_NUMBER() OVER (PARTITION BY corridor ORDER BY c DESC, zone) = 1),
zcell AS (SELECT zone, hour_band, day_of_week, avg(window_count) AS zm FROM train GROUP BY zone, hour_band, day_of_week),
grid AS (SELECT c.corridor, b.hour_band, CAST(d.dow AS INTEGER) AS day_of_week
         FROM (SELECT DISTINCT corridor FROM train) c, (SELECT DISTINCT hour_band FROM train) b, range(7) d(dow)),
baselines AS (
  SELECT g.corridor, g.hour_band, g.day_of_week, CAST(coalesce(cell.n_obs, 0) AS BIGINT) AS n_obs,
    CASE WHEN coalesce(cell.n_obs, 0) >= 10 THEN 'corridor' WHEN zcell.zm IS NOT NULL THEN 'zone' ELSE 'global' END AS source,
    CASE WHEN coalesce(cell.n_obs, 0) >= 10 THEN cell.m WHEN zcell.zm IS NOT NULL THEN zcell.zm ELSE gmean.g END AS baseline
  FROM grid g CROSS JOIN gmean
  LEFT JOIN cell USING (corridor, hour_band, day_of_week)
  LEFT JOIN zone_of z ON z.corridor = g.corridor
  LEFT JOIN zcell ON zcell.zone = z.zone AND zcell.hour_band = g.hour_band AND zcell.day_of_week = g.day_of_week)"""

# Dense (corridor, hour band, weekday) baselines from train rows.
CORRIDOR_BASELINES_SQL = f"WITH {_LABEL_INPUT_CTE} SELECT * FROM baselines"

# Window count, split, baseline, impact score and severity per current incident.
PREPARE_IMPACT_LABELS_SQL = f"""WITH {_LABEL_INPUT_CTE},
fb AS (SELECT split, avg(window_count) AS f FROM wc GROUP BY split),
scored AS (SELECT wc.*, coalesce(b.baseline, fb.f) AS baseline, wc.window_count - coalesce(b.baseline, fb.f) AS impact_score
           FROM wc LEFT JOIN baselines b USING (corridor, hour_band, day_of_week) JOIN fb USING (split)),
thr AS (SELECT quantile_cont(impact_score, 1/3) AS low, quantile_cont(impact_score, 2/3) AS high
        FROM scored WHERE split = 'train')
SELECT incident_id, corridor, hour_band, day_of_week, split, CAST(window_count AS BIGINT) AS window_count, baseline,
  impact_score, CASE WHEN impact_score <= low THEN 'LOW' WHEN impact_score <= high THEN 'MEDIUM' ELSE 'HIGH' END AS severity
FROM scored CROSS JOIN thr"""

# SHORT / MEDIUM / LONG by train tertiles of duration_h.
DURATION_LABELS_SQL = f"""WITH {_LABEL_INPUT_CTE},
d AS (SELECT c.incident_id, w.split, c.duration_h FROM current_incidents c JOIN wc w USING (incident_id)),
thr AS (SELECT quantile_cont(duration_h, 1/3) AS low, quantile_cont(duration_h, 2/3) AS high
        FROM d WHERE split = 'train' AND duration_h IS NOT NULL)
SELECT incident_id, split, duration_h, low, high,
  CASE WHEN duration_h IS NULL THEN NULL WHEN duration_h <= low THEN 'SHORT' WHEN duration_h <= high THEN 'MEDIUM'
       ELSE 'LONG' END AS duration_label
FROM d CROSS JOIN thr"""

# The labelled incidents of the labelling chain, as a reusable CTE.
LABELLED_CTE = f"""{_LABEL_INPUT_CTE},
fb AS (SELECT split, avg(window_count) AS f FROM wc GROUP BY split),
scored AS (SELECT wc.*, coalesce(b.baseline, fb.f) AS baseline, wc.window_count - coalesce(b.baseline, fb.f) AS impact_score
           FROM wc LEFT JOIN baselines b USING (corridor, hour_band, day_of_week) JOIN fb USING (split)),
thr AS (SELECT quantile_cont(impact_score, 1/3) AS low, quantile_cont(impact_score, 2/3) AS high
        FROM scored WHERE split = 'train'),
labels AS (SELECT scored.*, CASE WHEN impact_score <= low THEN 'LOW' WHEN impact_score <= high THEN 'MEDIUM'
                                 ELSE 'HIGH' END AS severity FROM scored CROSS JOIN thr)"""

# Five folds per severity class by md5 order of the id.
STRATIFIED_FOLDS_SQL = f"""WITH {LABELLED_CTE}
SELECT incident_id, severity,
  CAST((ROW_NUMBER() OVER (PARTITION BY severity ORDER BY md5(CAST(incident_id AS VARCHAR)), incident_id) - 1) % 5
       AS INTEGER) AS fold
FROM labels WHERE split = 'train'"""

# Congested = window count above the corridor's train p75; law-and-order by cause.
CONGESTION_RISK_LABELS_SQL = f"""WITH {LABELLED_CTE},
t AS (SELECT l.incident_id, l.corridor, l.window_count, c.event_cause FROM labels l
      JOIN current_incidents c USING (incident_id) WHERE l.split = 'train'),
p AS (SELECT corridor, quantile_cont(window_count, 0.75) AS corridor_p75 FROM t GROUP BY corridor)
SELECT incident_id, corridor, CAST(window_count AS BIGINT) AS window_count, corridor_p75,
  CASE WHEN window_count > corridor_p75 THEN 1 ELSE 0 END AS congested,
  CASE WHEN event_cause IN ('riot', 'protest', 'procession', 'public_event', 'vip_movement') THEN 1 ELSE 0 END AS law_order
FROM t JOIN p USING (corridor)"""

# Other archived incidents of the same corridor from one hour before to 1.5 hours after each.
INCIDENT_HOT_CORRIDOR_COUNTS_SQL = """SELECT a.incident_id, a.corridor, a.start_ts, COUNT(*) - 1 AS window_count
FROM incident_archive a JOIN incident_archive b ON a.corridor = b.corridor
  AND b.start_ts BETWEEN a.start_ts - INTERVAL 60 MINUTE AND a.start_ts + INTERVAL 90 MINUTE
GROUP BY ALL"""
