"""The Merkle manifest against a plain one, on small made-up tables."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from roadpulse.llm import manifest

SCHEMA = "id long, kind string, text string, path int, tree string, hash string"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row) -> str:
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a plain tree, and each leaf's siblings on every level."""
    paths, level, at = [[] for _ in nodes], nodes, list(range(len(nodes)))
    while len(level) > 1:
        for i, path in enumerate(paths):
            first = at[i] // 16 * 16
            path.append(("".join(level[first:at[i]]), "".join(level[at[i] + 1:first + 16])))
            at[i] //= 16
        level = [_hash("".join(level[i:i + 16])) for i in range(0, len(level), 16)]
    return level[0], paths


def _rows():
    """Groups of 1 to 300 rows; null groups, keys and texts, repeated rows, columns with the names that the operator uses."""
    rows = [(i, kind, f"tëxt {i % 50}", 1, "x", None)
            for kind, n in [("one", 1), ("run", 16), ("more", 17), ("", 33), ("é", 2), (None, 300)] for i in range(n)]
    return rows + [(None, "run", "no id", 2, "y", "z"), (5, "run", None, 2, "y", "z"), (5, "run", "", 2, "y", "z"), rows[3], rows[3]]


def test_proofs_match_a_plain_tree(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA).repartition(3)
    found = manifest.with_proofs(docs.withColumn("leaf", manifest.row_hash("id", "kind", "text")), "id", "kind")
    assert found.columns == ["id", "kind", "text", "tree", "hash", "leaf", "subroot", "root", "path"]
    rows = sorted(_rows(), key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, _leaf(r)))
    kinds = list(dict.fromkeys(r[1] for r in rows))
    trees = {kind: _tree([_leaf(r) for r in rows if r[1] == kind]) for kind in kinds}
    root, upper = _tree([trees[kind][0] for kind in kinds])
    expected = []
    for kind, above in zip(kinds, upper, strict=True):
        for row, path in zip([r for r in rows if r[1] == kind], trees[kind][1], strict=True):
            expected.append((_leaf(row), trees[kind][0], root, "".join(a + b for a, b in path + above)))
    got = found.select("leaf", "subroot", "root", manifest.siblings().alias("s")).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_only_changed_rows_lead_to_another_root(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    now = F.when(F.col("id") == 7, "changed").otherwise(F.col("text"))
    found = manifest.with_proofs(docs.select("id", "kind", manifest.row_hash("id", "kind", "text").alias("leaf"),
                                             manifest.row_hash("id", "kind", now).alias("now")), "id", "kind")
    for row in found.select("id", (manifest.folded("now") == F.col("root")).alias("holds")).collect():
        assert row.holds == (row.id != 7)


@pytest.mark.parametrize("rows", [[], [(1, None, None, 1, "", "")]])
def test_tiny_tables(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", manifest.row_hash("id", "kind", "text"))
    found = manifest.with_proofs(docs, "id", "kind").collect()
    assert [(r.subroot, r.root, r.path) for r in found] == [(_leaf(r), _leaf(r), []) for r in rows]
