"""Road-graph and spatial queries: degrees, box cuts, snapping, routes, components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import graph, routes, spatial
from roadpulse.plans.catalog import catalog

# Bounding box of the city road network (lat, lng bounds, inclusive).
CITY_BOX = (12.85, 13.20, 77.40, 77.70)

# Alternatives are blocked edges re-routed at this penalty length and kept
# only while no longer than this multiple of the primary route.
BLOCKED_EDGE_LENGTH = 1e9
MAX_DETOUR_RATIO = 1.8


def node_degrees(spark: SparkSession, base: str) -> DataFrame:
    """In, out and total degree of every road node."""
    cat = catalog(spark, base)
    return graph.node_degrees(cat.read("road_nodes"), cat.read("road_edges"))


def bbox_subgraph(spark: SparkSession, base: str) -> DataFrame:
    """Nodes and segments inside the city box."""
    cat = catalog(spark, base)
    return graph.bbox_subgraph(cat.read("road_nodes"), cat.read("road_edges"), *CITY_BOX)


def _nearest_nodes(cat, incidents: DataFrame) -> DataFrame:
    """The nearest road node of each of ``incidents`` that has a place."""
    pts = incidents.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "incident_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lng"))
    nodes = cat.read("road_nodes").select("node_id", F.col("lat").alias("r_lat"), F.col("lng").alias("r_lng"))
    return spatial.nearest(pts, nodes, "incident_id", "node_id")


def _snaps(cat) -> DataFrame:
    return cat._materialize("node_snaps", lambda: _nearest_nodes(cat, cat.current()))


def snap_to_nearest_node(spark: SparkSession, base: str) -> DataFrame:
    """Nearest road node of every located current incident."""
    return _snaps(catalog(spark, base)).select("incident_id", "node_id", "distance_km")


def snap_to_intersection(spark: SparkSession, base: str) -> DataFrame:
    """Nearest true intersection (within three hops) of every road node."""
    cat = catalog(spark, base)
    return graph.snap_to_intersection(cat.read("road_nodes"), cat.read("road_edges"))


def largest_strong_component(spark: SparkSession, base: str) -> DataFrame:
    """Nodes of the largest strongly connected part of the road graph."""
    cat = catalog(spark, base)
    return graph.largest_strong_component(cat.read("road_nodes"), cat.read("road_edges"))


def _farthest(cat) -> DataFrame:
    def build():
        pts = cat.current().filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
            F.col("corridor").alias("grp"), F.col("incident_id").alias("id"),
            F.col("latitude").alias("lat"), F.col("longitude").alias("lng"))
        return spatial.farthest_pairs(pts).withColumnRenamed("grp", "corridor")
    return cat._materialize("farthest_pairs", build)


def corridor_farthest_pair(spark: SparkSession, base: str) -> DataFrame:
    """The two most distant located incidents of each corridor."""
    return _farthest(catalog(spark, base))


def _route_ends(cat) -> DataFrame:
    fp = _farthest(cat)
    ends = fp.select(F.explode(F.array("id_a", "id_b")).alias("incident_id")).distinct()
    sn = _nearest_nodes(cat, cat.current().join(ends, "incident_id", "left_semi")).select("incident_id", "node_id")
    return (fp.join(sn.select(F.col("incident_id").alias("id_a"), F.col("node_id").alias("start_node")), "id_a")
            .join(sn.select(F.col("incident_id").alias("id_b"), F.col("node_id").alias("end_node")), "id_b")
            .select("corridor", "start_node", "end_node"))


def _routes(cat, ends: DataFrame, penalties: DataFrame | None = None) -> DataFrame:
    w = graph.min_edge_lengths(cat.read("road_edges"))
    src = ends.select(F.col("corridor").alias("qid"), F.col("start_node").alias("node"))
    blocks = cat.memo("road_blocks", lambda: graph.blocks_by_place(cat.read("road_nodes")))
    dist = graph.shortest_paths(w, src, penalties=penalties, blocks=blocks)
    tgt = ends.select(F.col("corridor").alias("qid"), F.col("end_node").alias("node"))
    length = graph._cut(tgt.join(dist.select("qid", "node", "dist"), ["qid", "node"], "left"))
    # No node on the way is farther than the end.
    near = dist.join(length.select("qid", F.col("dist").alias("end")), "qid").filter(F.col("dist") <= F.col("end"))
    paths = graph.path_to(near, tgt)
    out = (ends.join(length.select(F.col("qid").alias("corridor"), F.col("dist").alias("length_m")), "corridor", "left")
           .join(paths.withColumnRenamed("qid", "corridor"), "corridor", "left"))
    return out.select("corridor", "start_node", "end_node", "length_m",
                      F.when(F.col("length_m").isNotNull(), F.col("path")).alias("path"))


def corridor_route_path(spark: SparkSession, base: str) -> DataFrame:
    """Shortest road route between each corridor's two farthest incidents."""
    cat = catalog(spark, base)
    return cat._materialize("routes", lambda: _routes(cat, _route_ends(cat)))


def _path_edges(routes: DataFrame) -> DataFrame:
    idx = F.sequence(F.lit(1), F.size("path") - 1)
    return (routes.filter(F.size("path") >= 2)
            .select("corridor", F.explode(F.transform(idx, lambda i: F.struct(
                F.element_at("path", i).alias("src"), F.element_at("path", i + 1).alias("dst")))).alias("e"))
            .select(F.col("corridor").alias("qid"), "e.src", "e.dst"))


def corridor_alternative_routes(spark: SparkSession, base: str, n_routes: int = 2) -> DataFrame:
    """Up to two alternative routes per corridor, each at most 1.8 x the primary length.

    Each round blocks every segment used so far (primary and accepted
    alternatives) by giving it a prohibitive length, re-routes all corridors
    at once and keeps the routes within the detour ratio.
    """
    cat = catalog(spark, base)
    primary = corridor_route_path(spark, base).filter(F.col("length_m").isNotNull())
    blocked = _path_edges(primary)
    active = primary.select("corridor", "start_node", "end_node", F.col("length_m").alias("primary_m"))
    found = []
    for k in range(1, n_routes + 1):
        pen = blocked.withColumn("w", F.lit(BLOCKED_EDGE_LENGTH))
        alt = _routes(cat, active.select("corridor", "start_node", "end_node"), pen)
        alt = alt.join(active.select("corridor", "primary_m"), "corridor").filter(
            F.col("length_m").isNotNull() & (F.col("length_m") <= F.lit(MAX_DETOUR_RATIO) * F.col("primary_m")))
        alt = cat._materialize(f"alt_routes_{k}", lambda a=alt: a)
        found.append(alt.select("corridor", F.lit(k).alias("route"), "length_m",
                                (F.col("length_m") / F.col("primary_m")).alias("ratio"), "path"))
        blocked = blocked.unionByName(_path_edges(alt)).distinct()
        active = active.join(alt.select("corridor"), "corridor", "left_semi")
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def alternative_route_details(spark: SparkSession, base: str) -> DataFrame:
    """Length, detour ratio, repeated segments and nodes of up to two ways around each blocked corridor."""
    cat = catalog(spark, base)
    trips = _route_ends(cat).select(F.col("corridor").alias("qid"), F.col("start_node").alias("start"), F.col("end_node").alias("end"))
    found = routes.alternative_routes(graph.min_edge_lengths(cat.read("road_edges")), trips, max_ratio=MAX_DETOUR_RATIO)
    return found.withColumnRenamed("qid", "corridor")


# -- reference SQL (DuckDB dialect) ---------------------------------------------

# In, out and total degree of every road node.
NODE_DEGREES_SQL = """SELECT n.node_id,
  CAST(coalesce(i.c, 0) AS BIGINT) AS in_degree, CAST(coalesce(o.c, 0) AS BIGINT) AS out_degree,
  CAST(coalesce(i.c, 0) + coalesce(o.c, 0) AS BIGINT) AS degree
FROM road_nodes n
LEFT JOIN (SELECT dst, COUNT(*) AS c FROM road_edges GROUP BY dst) i ON i.dst = n.node_id
LEFT JOIN (SELECT src, COUNT(*) AS c FROM road_edges GROUP BY src) o ON o.src = n.node_id"""

# Nodes inside the city box and segments with both ends inside.
BBOX_SUBGRAPH_SQL = """WITH inside AS (SELECT node_id FROM road_nodes
  WHERE lat BETWEEN 12.85 AND 13.20 AND lng BETWEEN 77.40 AND 77.70)
SELECT 'node' AS kind, node_id AS src, CAST(NULL AS BIGINT) AS dst, CAST(NULL AS INTEGER) AS edge_key,
       CAST(NULL AS DOUBLE) AS length_m FROM inside
UNION ALL
SELECT 'edge', src, dst, edge_key, length_m FROM road_edges
WHERE src IN (SELECT node_id FROM inside) AND dst IN (SELECT node_id FROM inside)"""
