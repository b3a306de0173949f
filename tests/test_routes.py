"""Alternative routes against all simple paths of small made-up graphs with many ties."""

import random

from roadpulse.operators.routes import alternative_routes


def _paths(out, start, end):
    """Every path without a repeated node."""
    stack = [(start,)]
    while stack:
        path = stack.pop()
        if path[-1] == end:
            yield path
            continue
        stack += [(*path, v) for v in out.get(path[-1], ()) if v not in path]


def _expected(weights, trips):
    rows = []
    out: dict = {}
    for a, b in weights:
        out.setdefault(a, []).append(b)
    for qid, start, end in trips:
        paths = [(p, list(zip(p, p[1:]))) for p in _paths(out, start, end)] if start != end else []
        if not paths:
            continue
        length = {p: sum(weights[s] for s in steps) for p, steps in paths}
        first = min(paths, key=lambda x: (length[x[0]], x[0]))
        blocked = set(first[1])
        for route in (1, 2):
            p, steps = min(paths, key=lambda x: (sum(s in blocked for s in x[1]), sum(weights[s] for s in x[1] if s not in blocked), x[0]))
            if length[p] > 1.8 * length[first[0]]:
                break
            rows.append((qid, route, length[first[0]], length[p], length[p] / length[first[0]], sum(s in blocked for s in steps), list(p)))
            blocked |= set(steps)
    return rows


def test_routes_match_all_simple_paths(spark):
    rng, weights, trips = random.Random(6), {}, []
    for g in range(12):  # separate graphs of seven nodes, solved together
        nodes = range(10 * g, 10 * g + 7)
        for a in nodes:
            for b in rng.sample(nodes, 3):
                if a != b:
                    weights[a, b] = float(rng.randint(1, 3))
        trips += [(f"t{g}", 10 * g, 10 * g + 6), (f"u{g}", 10 * g + 3, 10 * g + rng.randrange(7))]
    found = alternative_routes(spark.createDataFrame([(a, b, w) for (a, b), w in weights.items()], "src long, dst long, w double"),
                               spark.createDataFrame(trips, "qid string, start long, end long"))
    expected = _expected(weights, trips)
    assert sorted(map(tuple, found.collect())) == sorted(expected) and {r[5] for r in expected} > {0}
