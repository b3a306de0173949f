"""Deployment recommendation: corridor profiles, co-disruption graph, diversions,
barricade junctions and officer numbers, for whole tables of events at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.columns import MICROS_PER_HOUR, haversine_km, hour_band, micros, utc_hour
from roadpulse.operators.frames import attach_scalars, exact_quantiles

# Fallback profile of a corridor never seen in training data (city centre).
UNSEEN_ZONE = "unknown"
UNSEEN_STATION = "unknown"
UNSEEN_LAT, UNSEEN_LNG = 12.97, 77.59

# Band preference when an event's own band has no diversion entry.
BAND_FALLBACK_ORDER = ["morning", "afternoon", "evening", "night"]

# Officer needs per severity: primary range and officers per adjacent junction.
OFFICER_RULES = [("LOW", 2, 4, 0), ("MEDIUM", 4, 6, 1), ("HIGH", 8, 12, 2)]


def corridor_metadata(train: DataFrame, requested: DataFrame) -> DataFrame:
    """Usual zone/station and mean location per corridor; defaults for unseen ones.

    train: corridor, zone, police_station, latitude, longitude.
    requested: corridor (e.g. the corridors of upcoming events).
    """
    # Of equally frequent values, the smallest is the usual one.
    seen = train.groupBy("corridor").agg(
        F.mode("zone", deterministic=True).alias("zone"), F.mode("police_station", deterministic=True).alias("police_station"),
        F.avg("latitude").alias("mean_lat"), F.avg("longitude").alias("mean_lng"), F.lit(True).alias("seen"))
    unseen = (requested.select("corridor").filter(F.col("corridor").isNotNull()).distinct()
              .join(seen.select("corridor"), "corridor", "left_anti")
              .select("corridor", F.lit(UNSEEN_ZONE).alias("zone"), F.lit(UNSEEN_STATION).alias("police_station"),
                      F.lit(UNSEEN_LAT).alias("mean_lat"), F.lit(UNSEEN_LNG).alias("mean_lng"),
                      F.lit(False).alias("seen")))
    return seen.unionByName(unseen)


def corridor_stats(train: DataFrame, requested: DataFrame) -> DataFrame:
    """HIGH rate, event count, authentication and closure rates per corridor.

    train: corridor, severity, authenticated, requires_road_closure.
    Unseen corridors get overall rates and the median per-corridor count.
    """
    hi = (F.col("severity") == "HIGH").cast("double")
    per = train.groupBy("corridor").agg(
        F.avg(hi).alias("high_rate"), F.count(F.lit(1)).cast("double").alias("event_count"),
        F.avg(F.col("authenticated").cast("double")).alias("auth_rate"),
        F.avg(F.col("requires_road_closure").cast("double")).alias("closure_rate"))
    overall = train.agg(F.avg(hi).alias("g_high"), F.avg(F.col("authenticated").cast("double")).alias("g_auth"),
                        F.avg(F.col("requires_road_closure").cast("double")).alias("g_closure"))
    med = exact_quantiles(per, "event_count", [], {"g_count": 0.5}).drop("n")
    fallback = attach_scalars(overall, med)
    seen = per.select("corridor", "high_rate", "event_count", "auth_rate", "closure_rate", F.lit(True).alias("seen"))
    unseen = (requested.select("corridor").filter(F.col("corridor").isNotNull()).distinct()
              .join(per.select("corridor"), "corridor", "left_anti"))
    unseen = attach_scalars(unseen, fallback).select(
        "corridor", F.col("g_high").alias("high_rate"), F.col("g_count").alias("event_count"),
        F.col("g_auth").alias("auth_rate"), F.col("g_closure").alias("closure_rate"), F.lit(False).alias("seen"))
    return seen.unionByName(unseen)


def forward_cooccurrence(rows: DataFrame, horizon_h: float = 1.0,
                         bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Per incident e and other corridor D: incidents of D starting in [t, t + horizon].

    rows: incident_id, corridor, hour_band, start_ts.  Incidents are dealt out
    by time slot, each also to the earlier slots whose incidents it may follow.
    A slot sorts the times of each corridor once and looks up where every
    incident's hour begins and ends, so no pair of incidents is ever formed and
    only the incidents themselves are shuffled, not the counts.
    """
    h = int(round(horizon_h * MICROS_PER_HOUR))
    w = F.lit(bucket_micros)
    base = rows.select("incident_id", "corridor", "hour_band", micros("start_ts").alias("t")).dropna(subset=["corridor", "t"])
    own = F.floor(F.col("t") / w)
    dealt = base.withColumn("slot", F.explode(F.sequence(F.floor((F.col("t") - F.lit(h)) / w), own))).withColumn("own", F.col("slot") == own)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot = pa.Table.from_batches(batches)
        corridor = slot["corridor"].combine_chunks().dictionary_encode()
        code, t = corridor.indices.to_numpy(), slot["t"].to_numpy()
        order = np.lexsort((t, code))
        ends = np.cumsum(np.bincount(code, minlength=len(corridor.dictionary)))
        asking = np.flatnonzero(slot["own"].to_numpy())
        incidents = slot.select(["incident_id", "corridor", "hour_band"]).take(asking).combine_chunks()
        for other, (begin, end) in enumerate(zip([0, *ends], ends)):
            times = t[order[begin:end]]
            n = np.searchsorted(times, t[asking] + h, "right") - np.searchsorted(times, t[asking], "left")
            hit = np.flatnonzero((n > 0) & (code[asking] != other))
            found = incidents.take(hit).append_column("other_corridor", corridor.dictionary.take(pa.array(np.full(len(hit), other))))
            yield from found.append_column("n", pa.array(n[hit].astype(np.int64))).to_batches()

    kind = base.schema["incident_id"].dataType.simpleString()
    return dealt.select("slot", "own", "incident_id", "corridor", "hour_band", "t").groupBy("slot").applyInArrow(
        count, f"incident_id {kind}, corridor string, hour_band string, other_corridor string, n long")


def diversion_graph(cooc: DataFrame, rows: DataFrame, min_events: int = 5, top: int = 2) -> DataFrame:
    """Top corridors whose incidents rise after a corridor's incidents, per hour band.

    cooc: forward_cooccurrence output.  rows: corridor, window_count of the
    same incident population (for each corridor's own mean window count).
    """
    cells = cooc.groupBy("corridor", "hour_band", "other_corridor").agg(
        F.count(F.lit(1)).alias("events"), F.avg("n").alias("mean_count")).filter(F.col("events") >= min_events)
    d_mean = rows.groupBy(F.col("corridor").alias("other_corridor")).agg(F.avg("window_count").alias("_dm"))
    g_mean = rows.agg(F.avg("window_count").alias("_gm"))
    j = attach_scalars(cells.join(d_mean, "other_corridor", "left"), g_mean)
    denom = (F.when(F.coalesce(F.col("_dm"), F.lit(0.0)) != 0, F.col("_dm"))
             .when(F.coalesce(F.col("_gm"), F.lit(0.0)) != 0, F.col("_gm")).otherwise(F.lit(1.0)))
    j = j.withColumn("elevation", F.col("mean_count") / denom)
    w = Window.partitionBy("corridor", "hour_band").orderBy(F.desc("elevation"), F.asc("other_corridor"))
    ranked = j.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
    return ranked.select("corridor", "hour_band", "rank", F.col("other_corridor").alias("diversion"),
                         "elevation", F.col("events").cast("long"), "mean_count")


def diversion_lookup(events: DataFrame, graph: DataFrame) -> DataFrame:
    """Diversions per event: its own band, else the first band with entries, else none."""
    ev = events.select("plan_id", "corridor", hour_band(utc_hour("event_start")).alias("hour_band"))
    per_band = graph.groupBy("corridor", F.col("hour_band").alias("g_band")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "diversion"))).alias("_l"))
    order = F.create_map(*[x for i, b in enumerate(BAND_FALLBACK_ORDER) for x in (F.lit(b), F.lit(i))])
    j = ev.join(per_band, "corridor", "left")
    pref = F.struct(F.when(F.col("g_band") == F.col("hour_band"), 0).otherwise(1).alias("p"),
                    order[F.col("g_band")].alias("o"),
                    F.transform("_l", lambda s: s["diversion"]).alias("d"),
                    (F.col("g_band") == F.col("hour_band")).alias("exact"))
    best = j.groupBy("plan_id", "hour_band").agg(F.min(F.when(F.col("g_band").isNotNull(), pref)).alias("b"))
    return best.select(
        "plan_id", "hour_band",
        F.coalesce(F.col("b.d"), F.array().cast("array<string>")).alias("diversions"),
        F.when(F.col("b").isNull(), "none").when(F.col("b.exact"), "exact").otherwise("other_band").alias("source"))


def junction_centroids(rows: DataFrame) -> DataFrame:
    """Mean location per (corridor, junction) over rows with both coordinates."""
    return rows.groupBy("corridor", "junction").agg(
        F.count(F.lit(1)).alias("closures"),
        F.avg(F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.col("latitude"))).alias("j_lat"),
        F.avg(F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.col("longitude"))).alias("j_lng"))


def barricade_positions(events: DataFrame, metadata: DataFrame, closures: DataFrame,
                        radii=(2.0, 5.0), top_n: int = 4) -> DataFrame:
    """Up to ``top_n`` barricade junctions per event from past closures on its corridor.

    closures: corridor, junction, latitude, longitude of closure incidents
    with a known junction.  The first radius holding at least two junction
    centroids wins; otherwise every junction of the corridor is eligible.
    Candidates are joined on the corridor, so an event only meets the
    junctions of its own corridor.
    """
    jc = junction_centroids(closures)
    ev = events.select("plan_id", "corridor").join(
        metadata.select("corridor", "mean_lat", "mean_lng"), "corridor", "left")
    j = ev.join(jc, "corridor", "left")
    d = haversine_km(F.col("mean_lat"), F.col("mean_lng"), F.col("j_lat"), F.col("j_lng"))
    j = j.withColumn("_d", d)
    counts = j.groupBy("plan_id").agg(*[F.count_if(F.col("_d") <= r).alias(f"_n{i}") for i, r in enumerate(radii)])
    radius = F.lit(None).cast("double")
    for i, r in reversed(list(enumerate(radii))):
        radius = F.when(F.col(f"_n{i}") >= 2, F.lit(float(r))).otherwise(radius)
    counts = counts.withColumn("radius_used", radius)
    j = j.join(counts.select("plan_id", "radius_used"), "plan_id")
    eligible = F.col("junction").isNotNull() & (F.col("radius_used").isNull() | (F.col("_d") <= F.col("radius_used")))
    key = F.struct((-F.col("closures")).alias("k"), F.col("junction").alias("j"))
    agg = j.groupBy("plan_id", "radius_used").agg(F.sort_array(F.collect_list(F.when(eligible, key))).alias("_l"))
    return agg.select("plan_id", F.transform(F.slice("_l", 1, top_n), lambda s: s["j"]).alias("barricades"),
                      "radius_used")


def officer_requirements(barricades: DataFrame) -> DataFrame:
    """Officer ranges per event and severity; adjacent junctions = min(3, barricades)."""
    rules = F.array(*[F.struct(F.lit(s).alias("severity"), F.lit(lo).alias("primary_min"),
                               F.lit(hi).alias("primary_max"), F.lit(per).alias("per_junction"))
                      for s, lo, hi, per in OFFICER_RULES])
    b = barricades.select("plan_id", F.least(F.size("barricades"), F.lit(3)).alias("n_adj"),
                          F.explode(rules).alias("r"))
    adj = F.col("r.per_junction") * F.col("n_adj")
    return b.select("plan_id", "r.severity", F.col("n_adj").cast("int").alias("n_adj"),
                    F.col("r.primary_min").cast("int").alias("primary_min"),
                    F.col("r.primary_max").cast("int").alias("primary_max"), adj.cast("int").alias("adjacent_total"),
                    (F.col("r.primary_min") + adj).cast("int").alias("total_min"),
                    (F.col("r.primary_max") + adj).cast("int").alias("total_max"))
