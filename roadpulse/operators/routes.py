"""Alternative routes that avoid the segments of earlier ones where they can, for many trips at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.graph import _cut, path_to

#: Segments that a search goes on before its state is written, and such rounds between merges of the state.
HOPS, MERGE_EVERY = 4, 4


def _steps(labels: DataFrame, weights: DataFrame, blocked: DataFrame) -> DataFrame:
    """``(qid, src, dst, cost)``: what the trip costs from each segment's start, through its end."""
    steps = (labels.join(weights, F.col("node") == F.col("dst")).select("qid", "src", "dst", "w", "cost")
             .join(blocked.select("qid", "src", "dst", F.lit(1).alias("hit")), ["qid", "src", "dst"], "left"))
    free = F.when(F.col("hit").isNull(), F.col("w")).otherwise(0.0)
    return steps.select("qid", "src", "dst", _cost(F.col("cost.blocked") + F.coalesce("hit", F.lit(0)), F.col("cost.free") + free).alias("cost"))


def _cost(blocked: Column, free: Column) -> Column:
    """Blocked segments count first, then the length of the others."""
    return F.struct(blocked.alias("blocked"), free.alias("free"))


def best_routes(weights: DataFrame, trips: DataFrame, blocked: DataFrame) -> DataFrame:
    """``(qid, cost, path)`` of the route with the fewest blocked segments, and the shortest rest, for each of ``trips(qid, start, end)``.

    ``weights``: ``src``, ``dst``, ``w`` above 0; ``blocked``: ``qid``, ``src``, ``dst``.  Costs spread from the
    ends against the segments, several hops a round.  Every node then points to
    the smallest next node on one of its best routes, so that of equal routes the
    one with the smallest node sequence is found.  Trips without a way, or with
    equal ends, have no row.
    """
    labels = _cut(trips.select("qid", F.col("end").alias("node"), _cost(F.lit(0), F.lit(0.0)).alias("cost")))
    # A free segment from each node to itself keeps what one hop reached for the next.
    stay = weights.select(F.col("dst").alias("src"), "dst", F.lit(0.0).alias("w")).distinct()
    hops = _cut(weights.filter("src <> dst").select("src", "dst", "w").union(stay))
    frontier, rounds = labels, 0
    while True:
        best = frontier
        for _ in range(HOPS):
            best = _steps(best, hops, blocked).groupBy("qid", F.col("src").alias("node")).agg(F.min("cost").alias("cost"))
        known = labels.groupBy("qid", "node").agg(F.min("cost").alias("old"))
        # What costs more than the way found from the start so far can't be on the best one.
        limit = (labels.join(trips.select("qid", F.col("start").alias("node")), ["qid", "node"])
                 .groupBy("qid").agg(F.min("cost").alias("limit")))
        frontier = _cut(best.join(known, ["qid", "node"], "left").join(limit, "qid", "left")
                        .filter("(old is null or cost < old) and (limit is null or cost <= limit)").select("qid", "node", "cost"))
        if frontier.isEmpty():
            break
        labels = labels.union(frontier)
        rounds += 1
        if rounds % MERGE_EVERY == 0:
            labels = _cut(labels.groupBy("qid", "node").agg(F.min("cost").alias("cost")))
    labels = _cut(labels.groupBy("qid", "node").agg(F.min("cost").alias("cost")))
    onward = (_steps(labels, weights, blocked).groupBy("qid", F.col("src").alias("node")).agg(F.min(F.struct("cost", "dst")).alias("next"))
              .join(trips.select("qid", F.col("end").alias("node")), ["qid", "node"], "left_anti")
              .select("qid", "node", F.col("next.dst").alias("parent")))
    starts = trips.filter("start <> end").select("qid", F.col("start").alias("node")).join(labels, ["qid", "node"])
    paths = path_to(onward, starts.select("qid", "node")).select("qid", F.reverse("path").alias("path"))
    return starts.select("qid", "cost").join(paths, "qid")


def segments(routes: DataFrame) -> DataFrame:
    """``(qid, src, dst)`` of all segments of ``routes(qid, path)``."""
    pairs = F.arrays_zip(F.slice("path", F.lit(1), F.size("path") - 1).alias("src"), F.slice("path", F.lit(2), F.size("path") - 1).alias("dst"))
    return routes.select("qid", F.explode(pairs).alias("s")).select("qid", "s.src", "s.dst")


def alternative_routes(weights: DataFrame, trips: DataFrame, n_routes: int = 2, max_ratio: float = 1.8) -> DataFrame:
    """Up to ``n_routes`` accepted alternatives to each trip's shortest route.

    Result: ``qid``, ``route``, ``primary_length_m``, ``length_m``, ``detour_ratio``, ``repeated_segments``, ``path``.
    The segments of the primary route and of each accepted one are blocked for
    those after it.  A trip's first route longer than ``max_ratio`` times the
    primary one ends its search.
    """
    trips = _cut(trips)
    nothing = trips.sparkSession.createDataFrame([], trips.select("qid", F.col("start").alias("src"), F.col("end").alias("dst")).schema)
    primary = _cut(best_routes(weights, trips, nothing))
    length = primary.select("qid", F.col("cost.free").alias("primary_length_m"))
    blocked, found = _cut(segments(primary)), None
    for k in range(1, n_routes + 1):
        routes = _cut(best_routes(weights, trips.join(length, "qid", "left_semi"), blocked))
        full = segments(routes).join(weights, ["src", "dst"]).groupBy("qid").agg(F.sum("w").alias("length_m"))
        accepted = _cut(routes.join(full, "qid").join(length, "qid").withColumn("detour_ratio", F.col("length_m") / F.col("primary_length_m"))
                        .filter(F.col("length_m") <= max_ratio * F.col("primary_length_m"))
                        .select("qid", F.lit(k).alias("route"), "primary_length_m", "length_m", "detour_ratio",
                                F.col("cost.blocked").alias("repeated_segments"), "path"))
        found = accepted if found is None else found.union(accepted)
        length = accepted.select("qid", "primary_length_m")
        blocked = _cut(blocked.union(segments(accepted)).distinct())
    return found
