import math
import random

from pyspark.sql import functions as F

from roadpulse.operators import graph, spatial


def _hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, x)))


def test_shortest_paths_and_paths(spark):
    edges = [(1, 2, 0, 5.0), (1, 2, 1, 3.0), (2, 3, 0, 4.0), (1, 3, 0, 10.0), (3, 4, 0, 1.0), (5, 1, 0, 1.0)]
    e = spark.createDataFrame(edges, "src bigint, dst bigint, edge_key int, length_m double")
    w = graph.min_edge_lengths(e)
    src = spark.createDataFrame([("q", 1)], "qid string, node bigint")
    dist = graph.shortest_paths(w, src)
    got = {r.node: r.dist for r in dist.collect()}
    assert got == {1: 0.0, 2: 3.0, 3: 7.0, 4: 8.0}
    path = graph.path_to(dist, spark.createDataFrame([("q", 4)], "qid string, node bigint")).first().path
    assert path == [1, 2, 3, 4]


def test_strong_component_and_degrees(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 4), (6, 1)]
    e = spark.createDataFrame([(a, b, 0, 1.0) for a, b in edges], "src bigint, dst bigint, edge_key int, length_m double")
    n = spark.createDataFrame([(i, 0.0, 0.0) for i in range(1, 8)], "node_id bigint, lat double, lng double")
    scc = graph.largest_strong_component(n, e).collect()
    assert sorted(r.node_id for r in scc) == [1, 2, 3] and scc[0].size == 3
    deg = {r.node_id: (r.in_degree, r.out_degree) for r in graph.node_degrees(n, e).collect()}
    assert deg[3] == (1, 2) and deg[7] == (0, 0)


def test_nearest_and_farthest_against_brute_force(spark):
    rng = random.Random(9)
    nodes = [(i, 12.9 + rng.random() * 0.3, 77.4 + rng.random() * 0.3) for i in range(60)]
    pts = [(100 + i, rng.choice("AB"), 12.8 + rng.random() * 0.5, 77.3 + rng.random() * 0.5) for i in range(80)]
    pts.append((999, "C", 13.0, 77.5))
    nd = spark.createDataFrame(nodes, "node_id bigint, r_lat double, r_lng double")
    pt = spark.createDataFrame([(i, la, lo) for i, _, la, lo in pts], "incident_id bigint, lat double, lng double")
    got = {r.incident_id: r.node_id for r in spatial.nearest(pt, nd, "incident_id", "node_id").collect()}
    for i, _, la, lo in pts:
        assert got[i] == min((_hav(la, lo, a, b), n) for n, a, b in nodes)[1]
    g = spark.createDataFrame([(c, i, la, lo) for i, c, la, lo in pts], "grp string, id bigint, lat double, lng double")
    fp = {r.grp: (r.id_a, r.id_b) for r in spatial.farthest_pairs(g).collect()}
    for c in "AB":
        arr = [(i, la, lo) for i, cc, la, lo in pts if cc == c]
        best = max(((_hav(a[1], a[2], b[1], b[2]), -min(a[0], b[0]), -max(a[0], b[0]))
                    for x, a in enumerate(arr) for b in arr[x + 1:]))
        assert fp[c] == (-best[1], -best[2])
    assert fp["C"] == (999, 999)


def test_snap_to_intersection(spark):
    # A star centre 1 with three spokes, and a chain 1-5-6-7-8.
    edges = [(1, 2), (1, 3), (1, 4), (1, 5), (5, 6), (6, 7), (7, 8)]
    e = spark.createDataFrame([(a, b, 0, 1.0) for a, b in edges], "src bigint, dst bigint, edge_key int, length_m double")
    n = spark.createDataFrame([(i, float(i), 0.0) for i in range(1, 9)], "node_id bigint, lat double, lng double")
    got = {r.node_id: (r.snapped_node_id, r.hops) for r in graph.snap_to_intersection(n, e).collect()}
    assert got[1] == (1, 0) and got[6] == (1, 2) and got[7] == (1, 3) and got[8] == (8, None)


def test_block_search_matches_plain_search(spark):
    # A made-up grid of 12 x 12 crossings in several small blocks, with one-way streets and a dearer street for one query.
    rng = random.Random(5)
    edges = {}
    for x in range(12):
        for y in range(12):
            for dx, dy in ((0, 1), (1, 0), (0, -1), (-1, 0)):
                if 0 <= x + dx < 12 and 0 <= y + dy < 12 and rng.random() < 0.8:
                    edges[x * 12 + y, (x + dx) * 12 + y + dy] = float(rng.randrange(0, 9))
    dear = next(k for k in edges if k[0] == 0)
    w = spark.createDataFrame([(a, b, n) for (a, b), n in edges.items()], "src bigint, dst bigint, w double")
    nodes = spark.range(144).select(F.col("id").alias("node"))
    src = spark.createDataFrame([("p", 0), ("q", 0)], "qid string, node bigint")
    pen = spark.createDataFrame([("q", *dear, 1000.0)], "qid string, src bigint, dst bigint, w double")
    rows = graph.shortest_paths(w, src, pen, blocks=graph.node_blocks(nodes, ["node"], size=30)).collect()
    for q in "pq":
        length = edges if q == "p" else {**edges, dear: 1000.0}
        want = {0: 0.0}
        for _ in range(144):
            for (a, b), n in length.items():
                if a in want and want[a] + n < want.get(b, math.inf):
                    want[b] = want[a] + n
        got = {r.node: r for r in rows if r.qid == q}
        assert {n: r.dist for n, r in got.items()} == want
        for n, r in got.items():  # parents lead back to the source, without circles
            for _ in range(144):
                if n == 0:
                    break
                assert got[n].dist == got[got[n].parent].dist + length[got[n].parent, n]
                n = got[n].parent
            assert n == 0


def test_a_chain_takes_few_rounds(spark, monkeypatch):
    cuts = []
    cut = graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df: cuts.append(1) or cut(df))
    e = spark.range(200).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    seed = spark.createDataFrame([(0, 0)], "qid int, node bigint")
    assert graph.reachable(e, seed).count() == 201 and len(cuts) < 10
