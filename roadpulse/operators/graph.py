"""Batch graph operators over node / edge tables.

Breadth-first snapping runs as frontier joins, one hop a round.  Shortest paths
and reachability search a block of neighbouring nodes a round, in one task for
each block that was reached anew.
State is checkpointed every round into the shared checkpoint folder, so the
plan never grows with the number of rounds and a lost executor recomputes at
most one round.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from heapq import heapify, heappop, heappush
from math import inf
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.frames import attach_scalars, positions
from roadpulse.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Nodes that one task searches together.
BLOCK_NODES = 10_000


def node_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """In, out and total degree per node; parallel segments and self-loops count each time."""
    outd = edges.groupBy(F.col("src").alias("node_id")).agg(F.count(F.lit(1)).alias("out_degree"))
    ind = edges.groupBy(F.col("dst").alias("node_id")).agg(F.count(F.lit(1)).alias("in_degree"))
    j = nodes.select("node_id").join(ind, "node_id", "left").join(outd, "node_id", "left")
    i, o = F.coalesce("in_degree", F.lit(0)), F.coalesce("out_degree", F.lit(0))
    return j.select("node_id", i.cast("long").alias("in_degree"), o.cast("long").alias("out_degree"),
                    (i + o).cast("long").alias("degree"))


def bbox_subgraph(nodes: DataFrame, edges: DataFrame, lat_lo: float, lat_hi: float,
                  lng_lo: float, lng_hi: float) -> DataFrame:
    """Nodes inside the box and edges with both ends inside, as one long table."""
    inside = nodes.filter(F.col("lat").between(lat_lo, lat_hi) & F.col("lng").between(lng_lo, lng_hi)).select("node_id")
    n = inside.select(F.lit("node").alias("kind"), F.col("node_id").alias("src"), F.lit(None).cast("long").alias("dst"),
                      F.lit(None).cast("int").alias("edge_key"), F.lit(None).cast("double").alias("length_m"))
    e = (edges.join(inside.withColumnRenamed("node_id", "src"), "src", "left_semi")
         .join(inside.withColumnRenamed("node_id", "dst"), "dst", "left_semi")
         .select(F.lit("edge").alias("kind"), "src", "dst", "edge_key", "length_m"))
    return n.unionByName(e)


def undirected(edges: DataFrame) -> DataFrame:
    """Distinct (a, b) neighbour pairs, edges taken in both directions."""
    return (edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
            .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b"))).distinct())


def snap_to_intersection(nodes: DataFrame, edges: DataFrame, max_hops: int = 3, min_degree: int = 3) -> DataFrame:
    """Nearest intersection (degree >= 3) within ``max_hops`` undirected hops; ties by smallest id.

    A multi-source breadth-first search from all intersections at once: a
    node reached at level h takes the smallest snapped id among its
    neighbours settled at level h - 1.
    """
    und = undirected(edges)
    deg = node_degrees(nodes, edges)
    settled = deg.filter(F.col("degree") >= min_degree).select(
        F.col("node_id").alias("node"), F.col("node_id").alias("snap"), F.lit(0).alias("hops"))
    settled = _cut(settled)
    frontier = settled
    for h in range(1, max_hops + 1):
        cand = (frontier.join(und, frontier["node"] == und["a"]).select(F.col("b").alias("node"), "snap")
                .join(settled.select("node"), "node", "left_anti")
                .groupBy("node").agg(F.min("snap").alias("snap")).withColumn("hops", F.lit(h)))
        cand = _cut(cand)
        settled = _cut(settled.unionByName(cand))
        frontier = cand
    j = nodes.join(settled.withColumnRenamed("node", "node_id"), "node_id", "left")
    snapped = F.coalesce(F.col("snap"), F.col("node_id"))
    loc = nodes.select(F.col("node_id").alias("_sid"), F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    out = j.select("node_id", snapped.alias("snapped_node_id"), F.col("hops").cast("int").alias("hops"))
    out = out.join(loc, out["snapped_node_id"] == loc["_sid"], "left")
    return out.select("node_id", "snapped_node_id", "hops", F.col("s_lat").alias("lat"), F.col("s_lng").alias("lng"))


def min_edge_lengths(edges: DataFrame) -> DataFrame:
    """(src, dst, w): the shortest parallel segment between two nodes."""
    return edges.groupBy("src", "dst").agg(F.min("length_m").alias("w"))


def node_blocks(nodes: DataFrame, order: list, size: int = BLOCK_NODES) -> DataFrame:
    """(node, block): ``nodes(node, ...)`` in blocks of about ``size``, each a range of ``order``."""
    n = max(1, -(-nodes.count() // size))
    return _cut(nodes.repartitionByRange(n, *order).select("node", F.spark_partition_id().alias("block")))


def blocks_by_place(nodes: DataFrame) -> DataFrame:
    """Blocks of neighbouring road nodes: ranges of a curve that fills the map square by square."""
    box = nodes.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("lat", "lng") for f in (F.min, F.max)])
    steps = [F.floor(1023 * (F.col(c) - F.col(f"min_{c}")) / F.greatest(F.col(f"max_{c}") - F.col(f"min_{c}"), F.lit(1e-9))) for c in ("lat", "lng")]
    placed = attach_scalars(nodes.select(F.col("node_id").alias("node"), "lat", "lng"), box)
    bits = [F.shiftleft(F.shiftright(step, i).bitwiseAND(1), 2 * i + odd) for odd, step in enumerate(steps) for i in range(10)]
    return node_blocks(placed.select("node", reduce(add, bits).alias("square")), ["square", "node"])


def _search_block(rows: pa.Table) -> pa.Table:
    """Shortest distances inside one block, from the nodes that its ``start`` rows name.

    ``edge`` rows leave nodes of the block, ``penalty`` rows replace an edge's
    length for one query.  A node without edges here belongs to another block
    or leads nowhere; it is marked ``onward``.
    """
    ways, dear, starts = defaultdict(list), {}, defaultdict(list)
    for kind, qid, a, b, w, to in zip(*(rows[c].to_pylist() for c in ("kind", "qid", "a", "b", "w", "to")), strict=True):
        if kind == "edge":
            ways[a].append((b, w, to))
        elif kind == "penalty":
            dear[qid, a, b] = w
        else:
            starts[qid].append((w, a))
    found = []
    for qid, heap in starts.items():
        best, came = {node: dist for dist, node in sorted(heap, reverse=True)}, {}
        heapify(heap)
        while heap:
            dist, node = heappop(heap)
            if dist > best[node]:
                continue
            for other, w, to in ways.get(node, ()):
                further = dist + (dear.get((qid, node, other), w) if dear else w)
                if further < best.get(other, inf):
                    best[other], came[other] = further, (node, to)
                    heappush(heap, (further, other))
        found += [(qid, node, best[node], parent, to, node not in ways) for node, (parent, to) in came.items()]
    columns = zip(*found, strict=True) if found else [[]] * 6
    kinds = [rows.schema.field("qid").type, pa.int64(), pa.float64(), pa.int64(), pa.int32(), pa.bool_()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["qid", "node", "dist", "parent", "block", "onward"])


def shortest_paths(weights: DataFrame, sources: DataFrame, penalties: DataFrame | None = None,
                   blocks: DataFrame | None = None) -> DataFrame:
    """Single-source shortest distances for many queries at once.

    weights: src, dst, w.  sources: qid, node, and dist if a search doesn't start
    at 0.  penalties (optional): qid, src, dst, w — per-query replacement weights for some edges.  blocks
    (optional): node, block — neighbouring nodes, searched together in one task.
    A round searches every block that was reached at a shorter distance than
    before to its borders, so rounds grow with the blocks on a path, not its hops.
    Returns qid, node, dist, parent (parent NULL at the source).
    """
    if blocks is None:
        ends = weights.select(F.col("src").alias("node")).union(weights.select("dst")).union(sources.select("node")).distinct()
        blocks = node_blocks(ends, ["node"])
    home = [blocks.select(F.col("node").alias(end), F.col("block").alias(name)) for end, name in (("src", "block"), ("dst", "to"))]
    none = F.lit(None).cast(sources.schema["qid"].dataType)
    edges = weights.join(home[0], "src").join(home[1], "dst", "left").select(
        "block", F.lit("edge").alias("kind"), none.alias("qid"), F.col("src").alias("a"), F.col("dst").alias("b"), "w", "to")
    if penalties is not None:
        edges = edges.unionByName(penalties.join(home[0], "src").select(
            "block", F.lit("penalty").alias("kind"), "qid", F.col("src").alias("a"), F.col("dst").alias("b"), "w", F.lit(None).cast("int").alias("to")))
    edges = _cut(edges)
    kinds = f"qid {sources.schema['qid'].dataType.simpleString()}, node long, dist double, parent long, block int, onward boolean"
    start = F.col("dist") if "dist" in sources.columns else F.lit(0.0)
    state = _cut(sources.join(blocks, "node", "left").select("qid", "node", start.alias("dist"), F.lit(None).cast("long").alias("parent"),
                                                             "block", F.lit(True).alias("onward")))
    while not (frontier := state.filter("onward")).isEmpty():
        starts = frontier.select("block", F.lit("start").alias("kind"), "qid", F.col("node").alias("a"), F.lit(None).cast("long").alias("b"),
                                 F.col("dist").alias("w"), F.lit(None).cast("int").alias("to"))
        found = (edges.join(F.broadcast(frontier.select("block").distinct()), "block", "left_semi").unionByName(starts)
                 .groupBy("block").applyInArrow(_search_block, kinds))
        # Of equal distances the older one stays, then one whose block has been searched from there.
        both = state.withColumn("onward", F.lit(False)).withColumn("new", F.lit(False)).unionByName(found.withColumn("new", F.lit(True)))
        state = _cut(both.groupBy("qid", "node").agg(F.min(F.struct("dist", "new", "onward", "parent", "block")).alias("s"))
                     .select("qid", "node", "s.dist", "s.parent", "s.block", "s.onward"))
    return state.select("qid", "node", "dist", "parent")


def path_to(dist: DataFrame, targets: DataFrame) -> DataFrame:
    """Node sequence from each query's source to its target, by binary lifting on parents.

    targets: qid, node.  Returns qid, path (array, source first).  Jump tables
    T_k(v) = 2^k-th ancestor are built in log(depth) joins and the ancestors
    of each target are enumerated in as many, instead of one join per hop.
    """
    par = dist.filter(F.col("parent").isNotNull()).select("qid", "node", F.col("parent").alias("up"))
    tables = [_cut(par)]
    while True:
        t = tables[-1]
        nxt = t.alias("x").join(t.alias("y"), (F.col("x.qid") == F.col("y.qid")) & (F.col("x.up") == F.col("y.node"))) \
            .select(F.col("x.qid").alias("qid"), F.col("x.node").alias("node"), F.col("y.up").alias("up"))
        nxt = _cut(nxt)
        if nxt.isEmpty():
            break
        tables.append(nxt)
    cur = _cut(targets.select("qid", "node", F.lit(0).cast("long").alias("pos")))
    for k in reversed(range(len(tables))):
        t = tables[k]
        jumped = cur.join(t, ["qid", "node"]).select("qid", F.col("up").alias("node"),
                                                     (F.col("pos") + F.lit(1 << k)).alias("pos"))
        cur = _cut(cur.unionByName(jumped))
    return cur.groupBy("qid").agg(F.sort_array(F.collect_list(F.struct((-F.col("pos")).alias("o"), "node"))).alias("_p")) \
        .select("qid", F.transform("_p", lambda s: s["node"]).alias("path"))


def reachable(edges: DataFrame, seeds: DataFrame, reverse: bool = False, blocks: DataFrame | None = None) -> DataFrame:
    """Nodes reachable from each seed along directed edges (or against them): qid, node."""
    a, b = ("dst", "src") if reverse else ("src", "dst")
    ways = edges.select(F.col(a).alias("src"), F.col(b).alias("dst"), F.lit(0.0).alias("w")).distinct()
    return shortest_paths(ways, seeds.select("qid", "node").distinct(), blocks=blocks).select("qid", "node")


def largest_strong_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes of the largest strongly connected component (ties: the one with the smallest node id).

    Every node takes the colour of the busiest node that reaches it.  The nodes
    of a colour that lead back to the node it is named after are that node's
    component, so a round finds one in every part of the graph.  What is left of
    a colour is a part of its own, and is dropped once it is smaller than the
    largest component found.
    """
    blocks = blocks_by_place(nodes)
    left = _cut(positions(node_degrees(nodes, edges), [], [F.desc("degree"), "node_id"], "rank")
                .select("node_id", F.col("rank").cast("double").alias("rank"), F.lit(0.0).alias("colour")))
    best_nodes, best_key = None, None

    def inside(rows: DataFrame) -> DataFrame:
        """Edges between nodes of one colour."""
        ends = [rows.select(F.col("node_id").alias(end), "colour") for end in ("src", "dst")]
        return edges.select("src", "dst").distinct().join(ends[0], "src").join(ends[1], ["dst", "colour"]).select("src", "dst", F.lit(0.0).alias("w"))

    while not left.isEmpty():
        every = left.select(F.lit(0).alias("qid"), F.col("node_id").alias("node"), F.col("rank").alias("dist"))
        coloured = shortest_paths(inside(left), every, blocks=blocks).select(F.col("node").alias("node_id"), F.col("dist").alias("colour"))
        left = _cut(left.drop("colour").join(coloured, "node_id"))
        names = left.filter(F.col("rank") == F.col("colour")).select(F.lit(0).alias("qid"), F.col("node_id").alias("node"))
        back = reachable(inside(left), names, reverse=True, blocks=blocks).select(F.col("node").alias("node_id"))
        found = _cut(left.join(back, "node_id"))
        top = found.groupBy("colour").agg(F.count(F.lit(1)).alias("n"), F.min("node_id").alias("m")).orderBy(F.desc("n"), "m").first()
        if best_key is None or (top["n"], -top["m"]) > best_key:
            best_key, best_nodes = (top["n"], -top["m"]), found.filter(F.col("colour") == top["colour"])
        rest = left.join(back, "node_id", "left_anti")
        large = rest.groupBy("colour").count().filter(F.col("count") >= best_key[0]).select("colour")
        left = _cut(rest.join(large, "colour", "left_semi").select("node_id", "rank", "colour"))
    return best_nodes.select("node_id", F.lit(best_key[0]).cast("long").alias("size"))
