"""Distance joins on the sphere without cross products.

Points are keyed by grid cells of ``cell_deg`` degrees.  The probe side is
replicated into every cell its search box touches (a box that provably
contains the search circle), the candidate side sits in its own cell, and an
equi-join on the cell plus an exact haversine filter gives the answer.  Work
grows with the number of true neighbours, not with |left| x |right|.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.columns import EARTH_RADIUS_KM, haversine_km
from roadpulse.session import checkpoint_root

KM_PER_DEG = math.pi * EARTH_RADIUS_KM / 180.0


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def cell_of(lat: Column, lng: Column, cell_deg: float) -> tuple[Column, Column]:
    return F.floor(lat / F.lit(cell_deg)).cast("long"), F.floor(lng / F.lit(cell_deg)).cast("long")


def _box_cells(lat: Column, lng: Column, radius_km: Column, cell_deg: float) -> Column:
    """Array of (cy, cx) cells covering the lat/lng box around a circle of radius_km."""
    dlat = radius_km / F.lit(KM_PER_DEG) * 1.001 + F.lit(1e-9)
    top = F.least(F.abs(lat) + dlat, F.lit(89.9))
    coslat = F.cos(F.radians(top))
    dlng = F.least(radius_km / (F.lit(KM_PER_DEG) * coslat) * 1.001 + F.lit(1e-9), F.lit(180.0))
    ys = F.sequence(F.floor((lat - dlat) / cell_deg).cast("long"), F.floor((lat + dlat) / cell_deg).cast("long"))
    xs = F.sequence(F.floor((lng - dlng) / cell_deg).cast("long"), F.floor((lng + dlng) / cell_deg).cast("long"))
    return F.flatten(F.transform(ys, lambda y: F.transform(xs, lambda x: F.struct(y.alias("cy"), x.alias("cx")))))


def within_distance(left: DataFrame, right: DataFrame, radius_km: float, cell_deg: float = 0.05,
                    lat_l: str = "lat", lng_l: str = "lng", lat_r: str = "r_lat", lng_r: str = "r_lng",
                    dist_col: str = "distance_km") -> DataFrame:
    """All (left, right) pairs within ``radius_km``; rows with NULL coordinates never match."""
    lcells = (left.filter(F.col(lat_l).isNotNull() & F.col(lng_l).isNotNull())
              .withColumn("_c", F.explode(_box_cells(F.col(lat_l), F.col(lng_l), F.lit(radius_km), cell_deg)))
              .select("*", "_c.cy", "_c.cx").drop("_c"))
    cy, cx = cell_of(F.col(lat_r), F.col(lng_r), cell_deg)
    rcells = (right.filter(F.col(lat_r).isNotNull() & F.col(lng_r).isNotNull())
              .withColumn("cy", cy).withColumn("cx", cx))
    j = lcells.join(rcells, ["cy", "cx"]).drop("cy", "cx")
    d = haversine_km(F.col(lat_l), F.col(lng_l), F.col(lat_r), F.col(lng_r))
    return j.withColumn(dist_col, d).filter(F.col(dist_col) <= radius_km)


def nearest(left: DataFrame, right: DataFrame, left_id: str, right_id: str,
            cell_deg: float = 0.02, rings: tuple[float, ...] = (2.0, 8.0, 32.0, 128.0, 512.0, 20100.0),
            lat_l: str = "lat", lng_l: str = "lng", lat_r: str = "r_lat", lng_r: str = "r_lng") -> DataFrame:
    """Nearest right point per left point (ties by smallest right id), exact.

    Searches growing radii; a left point is settled at the first radius that
    holds any candidate, since the nearest point is then inside that radius.
    The last ring covers the whole sphere, so every left point is answered.
    """
    spark = left.sparkSession
    settled = None
    todo = left.select(left_id, lat_l, lng_l)
    cand = right.select(right_id, lat_r, lng_r)
    for r in rings:
        cd = cell_deg if r <= 50 else max(cell_deg, r / KM_PER_DEG / 4)
        pairs = within_distance(todo, cand, r, cd, lat_l, lng_l, lat_r, lng_r)
        best = pairs.groupBy(left_id).agg(F.min(F.struct("distance_km", right_id)).alias("_b"))
        best = best.select(left_id, F.col(f"_b.{right_id}").alias(right_id), F.col("_b.distance_km").alias("distance_km"))
        best = _cut(best)
        settled = best if settled is None else settled.unionByName(best)
        todo = _cut(todo.join(best.select(left_id), left_id, "left_anti"))
        if todo.isEmpty():
            break
    if settled is None:
        settled = spark.createDataFrame([], f"{left_id} bigint, {right_id} bigint, distance_km double")
    return settled



def farthest_pairs(points: DataFrame, grid: int = 16) -> DataFrame:
    """Most distant pair of points per group, exact, without forming all pairs.

    points: grp, id, lat, lng (no NULLs).  A lower bound L on each group's
    diameter comes from its extreme points (8 directions).  By the triangle
    inequality a point p can be an end only if d(p, centre) + R >= L (R =
    largest distance from the centre), and two grid cells can hold the pair
    only if d(c1, c2) + r1 + r2 >= L (r = exact cell radius).  Only point
    pairs from surviving cells are measured.  Ties: smallest (id_a, id_b).
    Groups of one point give that point twice at distance 0.
    """
    keys = [F.col("lat"), -F.col("lat"), F.col("lng"), -F.col("lng"), F.col("lat") + F.col("lng"),
            F.col("lat") - F.col("lng"), F.col("lng") - F.col("lat"), -F.col("lat") - F.col("lng")]
    pt = F.struct("id", "lat", "lng")
    ext = points.groupBy("grp").agg(
        *[F.max_by(pt, F.struct(k, -F.col("id"))).alias(f"e{i}") for i, k in enumerate(keys)],
        F.avg("lat").alias("c_lat"), F.avg("lng").alias("c_lng"),
        F.min("lat").alias("lat0"), F.max("lat").alias("lat1"), F.min("lng").alias("lng0"),
        F.max("lng").alias("lng1"), F.count(F.lit(1)).alias("n"), F.min("id").alias("id0"))
    ex = ext.select("grp", F.explode(F.array(*[F.col(f"e{i}") for i in range(len(keys))])).alias("p")).select(
        "grp", "p.*").distinct()
    lb = (ex.alias("a").join(ex.alias("b"), (F.col("a.grp") == F.col("b.grp")) & (F.col("a.id") < F.col("b.id")))
          .select(F.col("a.grp").alias("grp"),
                  haversine_km(F.col("a.lat"), F.col("a.lng"), F.col("b.lat"), F.col("b.lng")).alias("d"))
          .groupBy("grp").agg(F.max("d").alias("L")))
    g = ext.join(lb, "grp", "left").withColumn("L", F.coalesce("L", F.lit(0.0)))
    dlat = (F.col("lat1") - F.col("lat0")) / grid + F.lit(1e-12)
    dlng = (F.col("lng1") - F.col("lng0")) / grid + F.lit(1e-12)
    p = points.join(g.select("grp", "c_lat", "c_lng", "lat0", "lng0", "L", dlat.alias("dlat"), dlng.alias("dlng")), "grp")
    p = p.withColumn("dc", haversine_km("lat", "lng", "c_lat", "c_lng")).withColumn(
        "cell", (F.floor((F.col("lat") - F.col("lat0")) / F.col("dlat")) * (grid + 1)
                 + F.floor((F.col("lng") - F.col("lng0")) / F.col("dlng"))).cast("long"))
    rmax = p.groupBy("grp").agg(F.max("dc").alias("R"))
    cand = p.join(rmax, "grp").filter((F.col("L") > 0) & (F.col("dc") + F.col("R") >= F.col("L") - 1e-9))
    cent = cand.groupBy("grp", "cell").agg(F.avg("lat").alias("clat"), F.avg("lng").alias("clng"))
    cand = cand.join(cent, ["grp", "cell"])
    cells = cand.groupBy("grp", "cell", "clat", "clng", "L").agg(
        F.max(haversine_km("lat", "lng", "clat", "clng")).alias("r"))
    cp = (cells.alias("x").join(cells.alias("y"), (F.col("x.grp") == F.col("y.grp")) & (F.col("x.cell") <= F.col("y.cell")))
          .filter(haversine_km("x.clat", "x.clng", "y.clat", "y.clng") + F.col("x.r") + F.col("y.r") >= F.col("x.L") - 1e-9)
          .select(F.col("x.grp").alias("grp"), F.col("x.cell").alias("c1"), F.col("y.cell").alias("c2")))
    a = cand.select("grp", F.col("cell").alias("c1"), F.col("id").alias("ia"), F.col("lat").alias("la"), F.col("lng").alias("ga"))
    b = cand.select("grp", F.col("cell").alias("c2"), F.col("id").alias("ib"), F.col("lat").alias("lb"), F.col("lng").alias("gb"))
    pairs = (cp.join(a, ["grp", "c1"]).join(b, ["grp", "c2"])
             .filter((F.col("c1") < F.col("c2")) | (F.col("ia") < F.col("ib")))
             .filter(F.col("ia") != F.col("ib")))
    lo, hi = F.least("ia", "ib"), F.greatest("ia", "ib")
    best = (pairs.select("grp", lo.alias("id_a"), hi.alias("id_b"), haversine_km("la", "ga", "lb", "gb").alias("d"))
            .groupBy("grp").agg(F.max(F.struct("d", (-F.col("id_a")).alias("na"), (-F.col("id_b")).alias("nb"))).alias("m"))
            .select("grp", (-F.col("m.na")).alias("id_a"), (-F.col("m.nb")).alias("id_b"), F.col("m.d").alias("distance_km")))
    # Groups of one point, or whose points all coincide: the two smallest ids at distance 0.
    small = (points.join(g.filter(F.col("L") == 0).select("grp"), "grp", "left_semi")
             .groupBy("grp").agg(F.min("id").alias("id_a"), F.count(F.lit(1)).alias("_n")))
    second = (points.join(small.select("grp", "id_a"), "grp").filter(F.col("id") > F.col("id_a"))
              .groupBy("grp").agg(F.min("id").alias("id_b")))
    degenerate = small.join(second, "grp", "left").select(
        "grp", "id_a", F.coalesce("id_b", "id_a").alias("id_b"), F.lit(0.0).alias("distance_km"))
    return best.unionByName(degenerate)
