"""Connected components of a link table, by repeated contraction to smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import saved


def _smallest(links: DataFrame) -> DataFrame:
    """For each node its smallest neighbour or itself; a keyed minimum, so a hub's links aren't gathered."""
    return links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node reachable.

    Two alternating steps hang each node's neighbours under its smallest one
    until every component is a star around its smallest node.  The number of
    steps grows with the logarithm of the longest path.  Repeated links, loops
    and links with null are allowed and ignored; no links give no rows.
    """
    links = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    mark = None
    while True:
        both = links.union(links.select("b", "a"))
        large = (both.join(_smallest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        down = large.filter("a <> b").distinct()
        low = _smallest(down)
        small = (down.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(low.select("a", F.col("m").alias("b"))))
        links = saved(small.filter("a <> b").distinct(), "links")
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
