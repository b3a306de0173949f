"""A Merkle manifest of a dataset: one root hash stands for every row, and each row has a proof of a few kilobytes.

Rows are the leaves.  Those of one group (a source, say) are ordered by their
key, and every ``FAN_OUT`` consecutive nodes become the hash of their
concatenated hashes, level by level, until the group has one node, its subroot.
The subroots form the last tree in the same way, whose top is the root.

On each level, lag and lead columns at fixed offsets give a node its siblings.
They are masked by the node's slot in its run and by the run's length, and the
first node of each run hashes its parent.  A run is a window of its own, so a
group with most of the rows is spread as evenly as any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.tables import saved
from roadpulse.operators.frames import positions

FAN_OUT = 16

#: A node's siblings on one level: the concatenated hashes before it, and those after it.
_NO_STEPS = "array<struct<before:string,after:string>>"


def row_hash(*columns: str | Column) -> Column:
    """SHA-256 of values as text, each with its length in bytes before it, so that no two rows are written alike; null is ``-``."""
    parts = []
    for c in columns:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: str | Column, path: str | Column = "path") -> Column:
    """The root that ``leaf`` leads to with the siblings in ``path``; another than the manifest's if the row has changed."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda h, step: F.sha2(F.concat(step["before"], h, step["after"]), 256))


def siblings(path: str | Column = "path") -> Column:
    """All sibling hashes of a path as one string, from the leaf's level to the root, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes(tree, pos, hash, ...)`` with ``run``, ``slot``, ``before``, ``after``, and ``top`` for the only node of its tree."""
    nodes = nodes.withColumn("run", F.floor(F.col("pos") / FAN_OUT)).withColumn("slot", F.col("pos") % FAN_OUT)
    run = Window.partitionBy("tree", "run")
    ordered = run.orderBy("pos")
    nodes = nodes.withColumn("length", F.count("pos").over(run))
    before = [F.when(F.col("slot") >= k, F.lag("hash", k).over(ordered)).otherwise("") for k in range(FAN_OUT - 1, 0, -1)]
    after = [F.when(F.col("slot") + k < F.col("length"), F.lead("hash", k).over(ordered)).otherwise("") for k in range(1, FAN_OUT)]
    return (nodes.withColumn("before", F.concat(*before)).withColumn("after", F.concat(*after))
            .withColumn("top", (F.col("run") == 0) & (F.col("length") == 1)))


def _levels(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The written levels of all trees over ``leaves(tree, pos, hash)``, and ``(tree, hash, level)`` of their tops."""
    levels, tops = [leaves], []
    while True:
        nodes = _with_siblings(levels[-1])
        tops.append(nodes.filter("top").select("tree", "hash", F.lit(len(levels) - 1).alias("level")))
        above = saved(nodes.filter("slot = 0 and not top")
                      .select("tree", F.col("run").alias("pos"), F.sha2(F.concat("hash", "after"), 256).alias("hash")), "hashes")
        if above.isEmpty():
            return levels, saved(reduce(DataFrame.union, tops), "tops")
        levels.append(above)


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest level with each node's ``path``; ``tops(tree, level, path, ...)`` have what follows above each tree, and columns to add."""
    step = F.when(F.col("top"), F.array().cast(_NO_STEPS)).otherwise(F.array(F.struct("before", "after")))
    added = [c for c in tops.columns if c not in ("tree", "level", "path")]
    above = None
    for k in range(len(levels) - 1, -1, -1):
        own = tops.filter(F.col("level") == k).select("tree", F.lit(0).cast("long").alias("run"), F.col("path").alias("rest"), *added)
        above = own if above is None else above.select("tree", F.col("pos").alias("run"), F.col("path").alias("rest"), *added).union(own)
        nodes = _with_siblings(levels[k]).withColumn("step", step)
        above = nodes.join(above, ["tree", "run"]).withColumn("path", F.concat("step", "rest"))
        above = above.select(*levels[k].columns, "path", *added)
        if k:
            above = saved(above, "paths")
    return above


def with_proofs(rows: DataFrame, key: str = "doc_id", group: str = "source", leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``, the siblings that lead from the row's hash ``leaf`` to the root.

    Within a group, leaves ascend by ``key``, null first; equal keys ascend by
    their hash.  Groups ascend by their bytes, null first.  A group of one row
    has its leaf as subroot, and one group's subroot is the root.  No rows give
    no rows.  All other columns are kept, except that ``subroot``, ``root`` and
    ``path`` are replaced.  Rows should be narrow: select what is needed first.
    """
    rows = rows.drop("subroot", "root", "path")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    # Written first, so that sorting into ranges doesn't hash the rows again.
    leaves = saved(rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("hash"), F.struct("*").alias("row")), "hashes")
    levels, subroots = _levels(saved(positions(leaves, ["tree"], ["key", "hash"]), "leaves"))

    groups = positions(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "hash", "level"), ["tree"], ["group"])
    upper, root = _levels(saved(groups, "subroots"))
    top = root.select("tree", "level", F.array().cast(_NO_STEPS).alias("path"), F.col("hash").alias("root"))
    tops = saved(_with_paths(upper, top)
                 .select(F.col("group").alias("tree"), "level", "path", F.col("hash").alias("subroot"), "root"), "tops")
    return _with_paths(levels, tops).select("row.*", "subroot", "root", "path")
