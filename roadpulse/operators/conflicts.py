"""Conflicts between events that are close in time and need the same corridor or junction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Starts of two events whose impact windows (1 h before to 1.5 h after) share a moment differ by so many seconds at most.
CLOSE_SECONDS = 9000
#: Needs of one item and time slot that a task compares at once; busier ones are split.
PART_ROWS = 2000


def close_pairs(needs: DataFrame, seconds: int = CLOSE_SECONDS, part_rows: int = PART_ROWS) -> DataFrame:
    """``(conflict, item, plan_a, plan_b, gap_minutes)`` of rows of ``needs`` with the same item that start close together.

    ``needs``: ``conflict``, ``item``, ``side``, ``plan_id``, ``start`` (seconds).  A row
    with side 0 meets rows with side 1 of other plans, and one with side null all
    of its kind; ``plan_a`` is the smaller id.

    Rows meet by item and time slot.  One side is present in its own slot, the
    other also in both neighbours.  A busy slot's first side is dealt over parts,
    and its second side is copied to each.
    """
    slot = F.floor(F.col("start") / seconds)
    one = needs.filter("side is null or side = 0").withColumn("slot", slot)
    parts = (one.groupBy("conflict", "item", "slot").agg(F.ceil(F.count(F.lit(1)) / part_rows).cast("int").alias("parts")))
    one = one.join(parts, ["conflict", "item", "slot"]).withColumn("part", F.pmod(F.xxhash64("plan_id"), F.col("parts")).cast("int"))
    other = (needs.filter("side is null or side = 1").withColumn("slot", F.explode(F.array(slot - 1, slot, slot + 1)))
             .join(parts, ["conflict", "item", "slot"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("conflict", "item", "slot", "part", F.col("plan_id").alias("other_id"), F.col("start").alias("other_start")))
    gap = F.abs(F.col("start") - F.col("other_start"))
    met = one.join(other, ["conflict", "item", "slot", "part"]).filter(
        (gap <= seconds) & F.when(F.col("side").isNull(), F.col("plan_id") < F.col("other_id")).otherwise(F.col("plan_id") != F.col("other_id")))
    return met.select("conflict", "item", F.least("plan_id", "other_id").alias("plan_a"), F.greatest("plan_id", "other_id").alias("plan_b"),
                      (gap / 60.0).alias("gap_minutes"))


def plan_conflicts(events: DataFrame, diversions: DataFrame, barricades: DataFrame) -> DataFrame:
    """Every conflict of two close events: ``same_corridor``, ``diversion`` onto the other's corridor, or ``junction``.

    ``events``: ``plan_id``, ``corridor``, ``event_start``; ``diversions`` and
    ``barricades``: ``plan_id`` and the list of that name.  Names compare exactly.
    """
    at = events.select("plan_id", "corridor", F.unix_micros("event_start").alias("us")).withColumn("start", F.col("us") / 1e6).drop("us")

    def need(rows: DataFrame, conflict: str, item: str, side: int | None) -> DataFrame:
        return rows.select(F.lit(conflict).alias("conflict"), F.col(item).alias("item"), F.lit(side).cast("int").alias("side"), "plan_id", "start")

    turned = at.select("plan_id", "start").join(diversions.select("plan_id", F.explode("diversions").alias("to")), "plan_id")
    blocked = at.select("plan_id", "start").join(barricades.select("plan_id", F.explode("barricades").alias("junction")), "plan_id")
    needs = (need(at, "same_corridor", "corridor", None).union(need(turned, "diversion", "to", 0))
             .union(need(at, "diversion", "corridor", 1)).union(need(blocked, "junction", "junction", None)))
    return close_pairs(needs).select("plan_a", "plan_b", "conflict", "item", "gap_minutes")
