"""Planning queries: corridor profiles, diversions, barricades, officers, calendar,
calibration of resolution intervals, action-space expectations and map layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.columns import clip, utc_date
from roadpulse.operators import backtest, calendar, conflicts, recommend, spatial
from roadpulse.operators.frames import exact_quantiles
from roadpulse.operators.profile import union_all
from roadpulse.plans.catalog import catalog
from roadpulse.plans.queries_core import CURRENT_INCIDENTS_CTE, LABELLED_CTE


def corridor_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Usual zone, station and mean location per known or requested corridor."""
    return catalog(spark, base).corridor_metadata()


def corridor_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-corridor HIGH rate, event count, authentication and closure rates."""
    return catalog(spark, base).corridor_stats()


def baseline_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Month by month, how far the baselines of all earlier months miss the window counts, beside a plain mean."""
    cat = catalog(spark, base)
    rows = cat.current().select("incident_id", "start_ts", "corridor", "zone", "hour_band", "day_of_week")
    return backtest.forecast_errors(rows.join(cat.window_counts().select("incident_id", "window_count"), "incident_id"))


def event_plan_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Upcoming events that are close in time and use the same corridor, diversion or barricade junction."""
    cat = catalog(spark, base)
    return conflicts.plan_conflicts(cat.upcoming(), diversion_lookup(spark, base), cat.barricades())


def forward_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """Per train/val incident and other corridor: incidents there within the next hour."""
    return catalog(spark, base).cooccurrence()


def diversion_graph(spark: SparkSession, base: str) -> DataFrame:
    """Two most elevated follow-on corridors per corridor and hour band."""
    return catalog(spark, base).diversion_graph()


def diversion_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Recommended diversion corridors for every upcoming event."""
    cat = catalog(spark, base)
    return recommend.diversion_lookup(cat.upcoming(), cat.diversion_graph())


def barricade_positions(spark: SparkSession, base: str) -> DataFrame:
    """Up to four barricade junctions per upcoming event."""
    return catalog(spark, base).barricades()


def officer_requirements(spark: SparkSession, base: str) -> DataFrame:
    """Officer ranges per upcoming event under each severity."""
    return recommend.officer_requirements(catalog(spark, base).barricades())


def junctions_within_radius(spark: SparkSession, base: str, radius_km: float = 2.0) -> DataFrame:
    """Known junctions whose centroid lies within 2 km of each event's corridor point."""
    cat = catalog(spark, base)
    cur = cat.current().filter((F.col("junction") != "unknown") & F.col("latitude").isNotNull()
                               & F.col("longitude").isNotNull())
    jc = cur.groupBy("junction").agg(F.avg("latitude").alias("r_lat"), F.avg("longitude").alias("r_lng"))
    ev = cat.upcoming().select("plan_id", "corridor").join(
        cat.corridor_metadata().select("corridor", F.col("mean_lat").alias("lat"), F.col("mean_lng").alias("lng")),
        "corridor", "left")
    pairs = spatial.within_distance(ev, jc, radius_km)
    return pairs.select("plan_id", "junction", "distance_km")


def build_holiday_dimension(spark: SparkSession, base: str) -> DataFrame:
    """One resolved holiday per calendar date."""
    return catalog(spark, base).holiday_dimension()


def holiday_features_of(rows: DataFrame, date_col: str, dim: DataFrame) -> DataFrame:
    return calendar.holiday_lookup(rows, date_col, dim)


def holiday_features(spark: SparkSession, base: str) -> DataFrame:
    """Holiday flag, type, name and tier for every current incident and upcoming event."""
    cat = catalog(spark, base)
    dim = cat.holiday_dimension()
    inc = holiday_features_of(cat.current().select(
        F.lit("incident").alias("kind"), F.col("incident_id").alias("id"),
        utc_date("start_ts").alias("holiday_date")), "holiday_date", dim)
    ev = holiday_features_of(cat.upcoming().select(
        F.lit("event").alias("kind"), F.col("plan_id").alias("id"), utc_date("event_start").alias("holiday_date"),
        "holiday_type_override", "holiday_name_override"), "holiday_date", dim)
    ov = calendar.apply_override(F.col("holiday_type_override"), F.col("holiday_name_override"))
    ev = ev.select("kind", "id", "holiday_date", *[v.alias(k) for k, v in ov.items()])
    out = inc.select("kind", "id", "holiday_date", "holiday_type", "holiday_name", "holiday_risk_tier").unionByName(ev)
    return out.select("kind", "id", "holiday_date", (F.col("holiday_type") != "none").cast("int").alias("is_holiday"),
                      "holiday_type", "holiday_name", "holiday_risk_tier")


# Base officer demand by cause for the action-space profile (other causes 1.5).
ACTION_BASE_BY_CAUSE = {
    "accident": 4.2, "water_logging": 3.1, "procession": 5.8, "vip_movement": 6.5,
    "vehicle_breakdown": 1.5, "pot_holes": 1.2, "construction": 2.8, "tree_fall": 2.1,
    "road_conditions": 1.8, "congestion": 3.0, "public_event": 4.0, "protest": 5.0,
}
ACTION_DEFAULT_BASE = 1.5
DIVERSION_PRONE_CAUSES = ["accident", "procession", "vip_movement", "protest", "water_logging"]
BARRICADE_BONUS_CAUSES = ["accident", "procession"]

# Log-normal model of resolution minutes: mu, authentication shift, sigma, 10 % / 90 % z.
LOGNORMAL_MU = 4.526
AUTH_SHIFT = 1.4494
LOGNORMAL_SIGMA = 1.760
Z90 = 1.2816


def action_profile_expectations(spark: SparkSession, base: str) -> DataFrame:
    """Expected officers, diversion probability, barricades and median resolution per incident."""
    cur = catalog(spark, base).current()
    base_map = F.create_map(*[x for k, v in ACTION_BASE_BY_CAUSE.items() for x in (F.lit(k), F.lit(v))])
    lam = (F.coalesce(base_map[F.col("event_cause")], F.lit(ACTION_DEFAULT_BASE))
           * F.when(F.col("requires_road_closure"), 1.8).otherwise(1.0)
           * F.when(F.col("priority") == "High", 1.3).otherwise(1.0))
    closure = F.col("requires_road_closure")
    p = F.when(closure, 0.25).otherwise(0.55)
    cap = F.when(closure, 8).otherwise(4)
    b = F.when(F.col("event_cause").isin(*BARRICADE_BONUS_CAUSES), 1).otherwise(0)
    p_div = (F.when(closure, 0.85).when(F.col("event_cause").isin(*DIVERSION_PRONE_CAUSES), 0.45)
             .otherwise(0.10))
    med = clip(F.exp(F.lit(LOGNORMAL_MU) + F.lit(AUTH_SHIFT) * F.col("authenticated")), 1.0, 1440.0)
    out = cur.select("incident_id", lam.alias("lam"), p.alias("_p"), cap.alias("_cap"), b.alias("_b"),
                     p_div.alias("p_diversion"), med.alias("median_resolution_min"))
    exp_bar = F.col("_b") + (1 - F.pow(1 - F.col("_p"), F.col("_cap") - F.col("_b"))) / F.col("_p")
    return out.select("incident_id", "lam", (F.col("lam") + F.exp(-F.col("lam"))).alias("expected_officers"),
                      "p_diversion", exp_bar.alias("expected_barricades"), "median_resolution_min")


def _calibration(spark, base) -> DataFrame:
    enr = catalog(spark, base).enriched()
    pool = enr.filter(F.col("requires_road_closure") & (F.col("priority") == "High")
                      & (F.col("status") == "closed") & F.col("resolution_minutes").isNotNull())
    mu = F.lit(LOGNORMAL_MU) + F.when(F.col("authenticated") == 1, F.lit(AUTH_SHIFT)).otherwise(0.0)
    q = {name: clip(F.exp(mu + F.lit(z * LOGNORMAL_SIGMA)), 1.0, 1440.0)
         for name, z in [("p10", -Z90), ("p50", 0.0), ("p90", Z90)]}
    out = pool.select("incident_id", "event_cause", "authenticated", "resolution_minutes",
                      *[v.alias(k) for k, v in q.items()])
    r = F.col("resolution_minutes")
    in_range = (F.col("p10") <= r) & (r <= F.col("p90"))
    return out.select("*", in_range.alias("in_range"), (r / F.col("p50")).alias("ratio"),
                      F.when(in_range, "OK").when(r > F.col("p90"), "HIGH").otherwise("LOW").alias("flag"))


def resolution_interval_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Per closed high-priority closure incident: the model's P10/P50/P90 and where it fell."""
    return _calibration(spark, base)


def calibration_worst_misses(spark: SparkSession, base: str, k: int = 3, description_chars: int = 80) -> DataFrame:
    """The incidents that took longest compared with the model's median, with the start of their description."""
    worst = _calibration(spark, base).orderBy(F.desc("ratio"), "incident_id").limit(k)
    text = catalog(spark, base).current().select("incident_id", "description")
    rank = F.row_number().over(Window.orderBy(F.desc("ratio"), "incident_id"))  # of k rows
    return worst.join(text, "incident_id").select(
        rank.cast("int").alias("rank"), "incident_id", "event_cause", F.col("authenticated").cast("int"), "resolution_minutes", "p50",
        "ratio", F.coalesce(F.substring("description", 1, description_chars), F.lit("")).alias("description"))


def calibration_verdict(spark: SparkSession, base: str) -> DataFrame:
    """In-range share and geometric-mean ratio overall and by authentication, with a verdict."""
    cal = _calibration(spark, base)
    long = cal.select(F.lit("all").alias("grp"), "in_range", "ratio").unionByName(
        cal.select(F.concat(F.lit("auth_"), F.col("authenticated").cast("string")).alias("grp"), "in_range", "ratio"))
    agg = long.groupBy("grp").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("in_range").cast("double")).alias("in_range_share"),
        F.exp(F.avg(F.when(F.col("ratio") > 0, F.ln("ratio")))).alias("geo_mean_ratio"),
        F.min("ratio").alias("min_ratio"), F.max("ratio").alias("max_ratio"))
    med = exact_quantiles(long, "ratio", ["grp"], {"median_ratio": 0.5}).drop("n")
    g = F.col("geo_mean_ratio")
    verdict = (F.when(g.isNull(), F.lit(None)).when(g > 2, "UNDERESTIMATE").when(g < 0.5, "OVERESTIMATE")
               .when((g >= 0.7) & (g <= 1.4), "GOOD").otherwise("MILD BIAS"))
    return agg.join(med, "grp", "left").select("grp", "n", "in_range_share", "geo_mean_ratio", "median_ratio",
                                              "min_ratio", "max_ratio", verdict.alias("verdict"))


# Map circle radius in metres by severity.
SEVERITY_RADIUS_M = {"LOW": 500, "MEDIUM": 1000, "HIGH": 2000}


def severity_map_points(spark: SparkSession, base: str) -> DataFrame:
    """Map layers: labelled incidents with severity radius, junction centroids, bounding box."""
    cat = catalog(spark, base)
    cur = cat.current()
    rad = F.create_map(*[x for k, v in SEVERITY_RADIUS_M.items() for x in (F.lit(k), F.lit(v))])
    inc = (cat.labels().select("incident_id", "severity")
           .join(cur.select("incident_id", "latitude", "longitude"), "incident_id")
           .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
           .select(F.lit("incident").alias("layer"), F.col("incident_id").cast("string").alias("key"),
                   F.col("latitude").alias("lat"), F.col("longitude").alias("lng"),
                   rad[F.col("severity")].cast("int").alias("radius_m")))
    jn = (cur.filter((F.col("junction") != "unknown") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
          .groupBy("junction").agg(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lng"))
          .select(F.lit("junction").alias("layer"), F.col("junction").alias("key"), "lat", "lng",
                  F.lit(None).cast("int").alias("radius_m")))
    box = inc.agg(F.min("lat").alias("a"), F.min("lng").alias("b"), F.max("lat").alias("c"), F.max("lng").alias("d"))
    box = box.filter(F.col("a").isNotNull()).select(F.explode(F.array(
        F.struct(F.lit("min").alias("key"), F.col("a").alias("lat"), F.col("b").alias("lng")),
        F.struct(F.lit("max").alias("key"), F.col("c").alias("lat"), F.col("d").alias("lng")))).alias("s")).select(
        F.lit("bbox").alias("layer"), "s.key", "s.lat", "s.lng", F.lit(None).cast("int").alias("radius_m"))
    return union_all([inc, jn, box])


def approx_impact_thresholds(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Severity thresholds from a bounded-memory quantile sketch (for very large inputs)."""
    train = catalog(spark, base).labels().filter(F.col("split") == "train")
    q = F.percentile_approx("impact_score", F.array(F.lit(1 / 3), F.lit(2 / 3)), accuracy)
    return train.agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")).select(
        "n_rows", F.col("_q")[0].alias("low"), F.col("_q")[1].alias("high"))


def approx_resolution_quantiles(spark: SparkSession, base: str, accuracy: int = 1_000) -> DataFrame:
    """Per-cause resolution percentiles from bounded-memory sketches."""
    enr = catalog(spark, base).enriched().filter(F.col("resolution_minutes").isNotNull())
    q = F.percentile_approx("resolution_minutes", F.array(*[F.lit(x) for x in (0.25, 0.5, 0.75, 0.9)]), accuracy)
    return enr.groupBy("event_cause").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "event_cause", "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(["p25", "p50", "p75", "p90"])])




# -- reference SQL (DuckDB dialect) ---------------------------------------------

# One resolved holiday per date: fixed beats variable unless the variable tier is higher.
BUILD_HOLIDAY_DIMENSION_SQL = """WITH best AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY holiday_date, source = 'fixed'
                               ORDER BY risk_tier DESC, holiday_name, holiday_type) AS rn
  FROM holiday_calendar),
f AS (SELECT * FROM best WHERE rn = 1 AND source = 'fixed'),
v AS (SELECT * FROM best WHERE rn = 1 AND source <> 'fixed')
SELECT coalesce(f.holiday_date, v.holiday_date) AS holiday_date,
  CASE WHEN f.holiday_date IS NOT NULL AND (v.holiday_date IS NULL OR f.risk_tier >= v.risk_tier)
       THEN f.holiday_type ELSE v.holiday_type END AS holiday_type,
  CASE WHEN f.holiday_date IS NOT NULL AND (v.holiday_date IS NULL OR f.risk_tier >= v.risk_tier)
       THEN f.holiday_name ELSE v.holiday_name END AS holiday_name,
  CASE WHEN f.holiday_date IS NOT NULL AND (v.holiday_date IS NULL OR f.risk_tier >= v.risk_tier)
       THEN f.risk_tier ELSE v.risk_tier END AS risk_tier,
  CASE WHEN f.holiday_date IS NOT NULL AND (v.holiday_date IS NULL OR f.risk_tier >= v.risk_tier)
       THEN 'fixed' ELSE 'variable' END AS source
FROM f FULL OUTER JOIN v ON f.holiday_date = v.holiday_date"""



# Expected officers, diversion probability, barricades and median resolution per incident.
ACTION_PROFILE_EXPECTATIONS_SQL = f"""WITH {CURRENT_INCIDENTS_CTE},
b AS (SELECT incident_id, event_cause, requires_road_closure AS rc, authenticated,
        CASE event_cause WHEN 'accident' THEN 4.2 WHEN 'water_logging' THEN 3.1 WHEN 'procession' THEN 5.8
          WHEN 'vip_movement' THEN 6.5 WHEN 'vehicle_breakdown' THEN 1.5 WHEN 'pot_holes' THEN 1.2
          WHEN 'construction' THEN 2.8 WHEN 'tree_fall' THEN 2.1 WHEN 'road_conditions' THEN 1.8
          WHEN 'congestion' THEN 3.0 WHEN 'public_event' THEN 4.0 WHEN 'protest' THEN 5.0 ELSE 1.5 END
        * CASE WHEN requires_road_closure THEN 1.8 ELSE 1.0 END
        * CASE WHEN priority = 'High' THEN 1.3 ELSE 1.0 END AS lam,
        CASE WHEN requires_road_closure THEN 0.25 ELSE 0.55 END AS p,
        CASE WHEN requires_road_closure THEN 8 ELSE 4 END AS cap,
        CASE WHEN event_cause IN ('accident', 'procession') THEN 1 ELSE 0 END AS bonus
      FROM current_incidents)
SELECT incident_id, lam, lam + exp(-lam) AS expected_officers,
  CASE WHEN rc THEN 0.85 WHEN event_cause IN ('accident', 'procession', 'vip_movement', 'protest', 'water_logging')
       THEN 0.45 ELSE 0.10 END AS p_diversion,
  bonus + (1 - pow(1 - p, cap - bonus)) / p AS expected_barricades,
  least(greatest(exp(4.526 + CASE WHEN authenticated = 1 THEN 1.4494 ELSE 0 END), 1.0), 1440.0) AS median_resolution_min
FROM b"""



# Train and validation incidents with their start, for the co-occurrence queries.
_TV_CTE = f"""{LABELLED_CTE},
tv AS (SELECT l.incident_id, l.corridor, l.hour_band, l.window_count, epoch_us(c.start_ts) AS t
       FROM labels l JOIN current_incidents c USING (incident_id) WHERE l.split IN ('train', 'val'))"""

# Per train/val incident and other corridor: incidents there starting within the next hour.
FORWARD_COOCCURRENCE_SQL = f"""WITH {_TV_CTE}
SELECT e.incident_id, e.corridor, e.hour_band, f.corridor AS other_corridor, COUNT(*) AS n
FROM tv e JOIN tv f ON f.corridor <> e.corridor AND f.t BETWEEN e.t AND e.t + 3600000000
GROUP BY e.incident_id, e.corridor, e.hour_band, f.corridor"""

_TRAIN_CUR_CTE = f"""{LABELLED_CTE},
tr AS (SELECT c.*, l.severity FROM labels l JOIN current_incidents c USING (incident_id) WHERE l.split = 'train'),
req AS (SELECT DISTINCT corridor FROM upcoming_events WHERE corridor NOT IN (SELECT corridor FROM tr))"""

# Usual zone and station and mean location per corridor; fixed defaults for unseen corridors.
CORRIDOR_METADATA_SQL = f"""WITH {_TRAIN_CUR_CTE},
z AS (SELECT corridor, zone FROM (SELECT corridor, zone, COUNT(*) AS c FROM tr GROUP BY corridor, zone)
      QUALIFY ROW_NUMBER() OVER (PARTITION BY corridor ORDER BY c DESC, zone) = 1),
s AS (SELECT corridor, police_station FROM (SELECT corridor, police_station, COUNT(*) AS c FROM tr
      GROUP BY corridor, police_station)
      QUALIFY ROW_NUMBER() OVER (PARTITION BY corridor ORDER BY c DESC, police_station) = 1),
m AS (SELECT corridor, avg(latitude) AS mean_lat, avg(longitude) AS mean_lng FROM tr GROUP BY corridor)
SELECT m.corridor, z.zone, s.police_station, mean_lat, mean_lng, true AS seen
FROM m JOIN z USING (corridor) JOIN s USING (corridor)
UNION ALL
SELECT corridor, 'unknown', 'unknown', 12.97, 77.59, false FROM req"""

# Per-corridor HIGH rate, event count, authentication and closure rates, with fallbacks for unseen corridors.
CORRIDOR_STATS_SQL = f"""WITH {_TRAIN_CUR_CTE},
per AS (SELECT corridor, avg(CASE WHEN severity = 'HIGH' THEN 1.0 ELSE 0.0 END) AS high_rate,
          CAST(COUNT(*) AS DOUBLE) AS event_count, avg(authenticated) AS auth_rate,
          avg(CASE WHEN requires_road_closure THEN 1.0 ELSE 0.0 END) AS closure_rate FROM tr GROUP BY corridor),
g AS (SELECT avg(CASE WHEN severity = 'HIGH' THEN 1.0 ELSE 0.0 END) AS h, avg(authenticated) AS a,
        avg(CASE WHEN requires_road_closure THEN 1.0 ELSE 0.0 END) AS c,
        (SELECT quantile_cont(event_count, 0.5) FROM per) AS n FROM tr)
SELECT corridor, high_rate, event_count, auth_rate, closure_rate, true AS seen FROM per
UNION ALL
SELECT corridor, h, n, a, c, false FROM req CROSS JOIN g"""

# Co-occurrence cells and the two most elevated follow-on corridors, as a reusable CTE.
_DIVERSION_CTE = f"""{_TV_CTE},
co AS (SELECT e.incident_id, e.corridor, e.hour_band, f.corridor AS other_corridor, COUNT(*) AS n
       FROM tv e JOIN tv f ON f.corridor <> e.corridor AND f.t BETWEEN e.t AND e.t + 3600000000
       GROUP BY e.incident_id, e.corridor, e.hour_band, f.corridor),
cells AS (SELECT corridor, hour_band, other_corridor, COUNT(*) AS events, avg(n) AS mean_count
          FROM co GROUP BY corridor, hour_band, other_corridor HAVING COUNT(*) >= 5),
dm AS (SELECT corridor AS other_corridor, avg(window_count) AS d FROM tv GROUP BY corridor),
gm AS (SELECT avg(window_count) AS g FROM tv),
el AS (SELECT c.*, c.mean_count / CASE WHEN coalesce(dm.d, 0) <> 0 THEN dm.d WHEN coalesce(gm.g, 0) <> 0 THEN gm.g
                                       ELSE 1 END AS elevation
       FROM cells c LEFT JOIN dm USING (other_corridor) CROSS JOIN gm),
graph AS (SELECT corridor, hour_band, CAST(rank AS INTEGER) AS rank, other_corridor AS diversion, elevation, events,
            mean_count
          FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY corridor, hour_band ORDER BY elevation DESC, other_corridor)
                AS rank FROM el) WHERE rank <= 2)"""

# Two most elevated follow-on corridors per corridor and hour band.
DIVERSION_GRAPH_SQL = f"WITH {_DIVERSION_CTE} SELECT * FROM graph"

# Diversions per upcoming event: own band, else the first band with entries, else none.
DIVERSION_LOOKUP_SQL = f"""WITH {_DIVERSION_CTE},
ev AS (SELECT plan_id, corridor,
         CASE WHEN hour(event_start) < 6 THEN 'night' WHEN hour(event_start) < 12 THEN 'morning'
              WHEN hour(event_start) < 18 THEN 'afternoon' ELSE 'evening' END AS hour_band FROM upcoming_events),
lists AS (SELECT corridor, hour_band AS g_band, list(diversion ORDER BY rank) AS d FROM graph GROUP BY corridor, hour_band),
pick AS (SELECT ev.plan_id, ev.hour_band, l.d, l.g_band = ev.hour_band AS exact,
           ROW_NUMBER() OVER (PARTITION BY ev.plan_id ORDER BY l.g_band = ev.hour_band DESC,
             list_position(['morning', 'afternoon', 'evening', 'night'], l.g_band)) AS rn
         FROM ev LEFT JOIN lists l ON l.corridor = ev.corridor)
SELECT plan_id, hour_band, coalesce(d, []::VARCHAR[]) AS diversions,
  CASE WHEN d IS NULL THEN 'none' WHEN exact THEN 'exact' ELSE 'other_band' END AS source
FROM pick WHERE rn = 1"""

# Per closed high-priority closure incident: log-normal P10/P50/P90 and where the resolution fell.
RESOLUTION_INTERVAL_CALIBRATION_SQL = f"""WITH {CURRENT_INCIDENTS_CTE},
r AS (SELECT incident_id, event_cause, authenticated,
        CASE WHEN closed_ts IS NOT NULL THEN (epoch_us(closed_ts) - epoch_us(start_ts)) / 60000000.0
             ELSE (epoch_us(resolved_ts) - epoch_us(start_ts)) / 60000000.0 END AS m
      FROM current_incidents WHERE requires_road_closure AND priority = 'High' AND status = 'closed'),
p AS (SELECT incident_id, event_cause, authenticated, least(greatest(m, 0), 1440) AS resolution_minutes,
        4.526 + CASE WHEN authenticated = 1 THEN 1.4494 ELSE 0 END AS mu FROM r WHERE m IS NOT NULL),
q AS (SELECT *, least(greatest(exp(mu - 1.2816 * 1.760), 1), 1440) AS p10, least(greatest(exp(mu), 1), 1440) AS p50,
        least(greatest(exp(mu + 1.2816 * 1.760), 1), 1440) AS p90 FROM p)
SELECT incident_id, event_cause, authenticated, resolution_minutes, p10, p50, p90,
  resolution_minutes BETWEEN p10 AND p90 AS in_range, resolution_minutes / p50 AS ratio,
  CASE WHEN resolution_minutes BETWEEN p10 AND p90 THEN 'OK' WHEN resolution_minutes > p90 THEN 'HIGH' ELSE 'LOW' END AS flag
FROM q"""

_HAVERSINE_SQL = ("2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians({b}) - radians({a})) / 2), 2) "
                  "+ cos(radians({a})) * cos(radians({b})) * pow(sin((radians({d}) - radians({c})) / 2), 2))))")

# Known junctions whose incident centroid lies within 2 km of each event's corridor point.
JUNCTIONS_WITHIN_RADIUS_SQL = f"""WITH {_TRAIN_CUR_CTE},
meta AS (SELECT corridor, avg(latitude) AS lat, avg(longitude) AS lng FROM tr GROUP BY corridor
         UNION ALL SELECT corridor, 12.97, 77.59 FROM req),
j AS (SELECT junction, avg(latitude) AS jlat, avg(longitude) AS jlng FROM current_incidents
      WHERE junction <> 'unknown' AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY junction),
p AS (SELECT e.plan_id, j.junction, {_HAVERSINE_SQL.format(a='m.lat', b='j.jlat', c='m.lng', d='j.jlng')} AS distance_km
      FROM upcoming_events e JOIN meta m ON m.corridor = e.corridor CROSS JOIN j
      WHERE m.lat IS NOT NULL AND m.lng IS NOT NULL)
SELECT plan_id, junction, distance_km FROM p WHERE distance_km <= 2.0"""

# Map layers: labelled incidents with severity radius, junction centroids and the bounding box.
SEVERITY_MAP_POINTS_SQL = f"""WITH {LABELLED_CTE},
inc AS (SELECT 'incident' AS layer, CAST(l.incident_id AS VARCHAR) AS key, c.latitude AS lat, c.longitude AS lng,
          CASE l.severity WHEN 'LOW' THEN 500 WHEN 'MEDIUM' THEN 1000 ELSE 2000 END AS radius_m
        FROM labels l JOIN current_incidents c USING (incident_id)
        WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL),
jn AS (SELECT 'junction' AS layer, junction AS key, avg(latitude) AS lat, avg(longitude) AS lng,
         CAST(NULL AS INTEGER) AS radius_m FROM current_incidents
       WHERE junction <> 'unknown' AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY junction)
SELECT * FROM inc UNION ALL SELECT * FROM jn
UNION ALL SELECT 'bbox', 'min', min(lat), min(lng), CAST(NULL AS INTEGER) FROM inc HAVING COUNT(*) > 0
UNION ALL SELECT 'bbox', 'max', max(lat), max(lng), CAST(NULL AS INTEGER) FROM inc HAVING COUNT(*) > 0"""

# In-range share and geometric-mean ratio overall and by authentication, with the verdict.
CALIBRATION_VERDICT_SQL = f"""WITH cal AS ({RESOLUTION_INTERVAL_CALIBRATION_SQL}),
l AS (SELECT 'all' AS grp, in_range, ratio FROM cal
      UNION ALL SELECT 'auth_' || CAST(authenticated AS VARCHAR), in_range, ratio FROM cal),
a AS (SELECT grp, COUNT(*) AS n, avg(CASE WHEN in_range THEN 1.0 ELSE 0.0 END) AS in_range_share,
        exp(avg(ln(ratio)) FILTER (WHERE ratio > 0)) AS geo_mean_ratio, quantile_cont(ratio, 0.5) AS median_ratio,
        min(ratio) AS min_ratio, max(ratio) AS max_ratio FROM l GROUP BY grp)
SELECT *, CASE WHEN geo_mean_ratio IS NULL THEN NULL WHEN geo_mean_ratio > 2 THEN 'UNDERESTIMATE'
               WHEN geo_mean_ratio < 0.5 THEN 'OVERESTIMATE' WHEN geo_mean_ratio BETWEEN 0.7 AND 1.4 THEN 'GOOD'
               ELSE 'MILD BIAS' END AS verdict
FROM a"""
