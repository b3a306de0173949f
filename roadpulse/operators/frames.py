"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.session import work_path


#: Rows that one task sorts at most, if its groups allow it; about 50 MB of whole incidents.
ROWS_PER_TASK = 100_000

#: Rows of one sorted range, which a task numbers at a time; ranges hold a few columns only.
ROWS_PER_RANGE = 1_000_000


def task_count(df: DataFrame) -> int:
    """Tasks to deal the rows of ``df`` to before a sort, so that each one's share fits into memory at any input size."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The aggregate (no grouping keys, so exactly one row) is collected as a
    scalar row and added as typed literals: a projection, not a join.  An
    empty input gives NULLs.
    """
    row = one_row.first()
    cols = []
    for f in one_row.schema.fields:
        v = None if row is None else row[f.name]
        cols.append(F.lit(v).cast(f.dataType).alias(f.name))
    return df.select("*", *cols)


def attach_group_scalars(df: DataFrame, per_group: DataFrame, keys: list[str]) -> DataFrame:
    """Attach per-group aggregates; with no keys this is :func:`attach_scalars`."""
    if not keys:
        return attach_scalars(df, per_group)
    return df.join(per_group, keys, "left")


def _stored_ranges(df: DataFrame, order: list, n_ranges: int | None) -> DataFrame:
    """``df`` in sorted ranges of ``order``, with each row's range number in ``_rng``, written once and read back.

    Spark chooses range limits from a sample, anew for every plan.  Steps that
    must agree on the ranges therefore share this table.  There are more ranges
    for more rows, so that the memory of a task stays the same.
    """
    n = n_ranges or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // ROWS_PER_RANGE))
    path = work_path(df.sparkSession, f"ranges-{uuid.uuid4().hex}")
    df.repartitionByRange(n, *order).withColumn("_rng", F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def positions(df: DataFrame, part_cols: list[str], order_cols: list, name: str = "pos",
              n_ranges: int | None = None) -> DataFrame:
    """Exact 0-based position of each row inside its group, under the given order.

    A window partitioned by a low-cardinality group (three severity classes, a
    dozen causes) would put each group into one task.  Instead rows are
    range-partitioned on (group, order); a row's position is its number inside
    the range plus the number of rows of its group in earlier ranges, taken
    from a small table of per-range counts.  A hot group is thus spread over
    many ranges.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = _stored_ranges(df, [*map(F.col, part_cols), *order], n_ranges)
    earlier = Window.partitionBy(*part_cols).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_rng", *part_cols).agg(F.count(F.lit(1)).alias("_n"))
               .select(F.col("_rng").alias("_r"), *[F.col(c).alias(f"_p_{c}") for c in part_cols],
                       F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off")))
    same = F.col("_rng") == F.col("_r")
    for c in part_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    own = F.row_number().over(Window.partitionBy("_rng", *part_cols).orderBy(*order))
    return (ranged.withColumn("_own", own).join(offsets, same)
            .withColumn(name, (F.col("_own") - 1 + F.col("_off")).cast("long"))
            .drop("_rng", "_r", "_own", "_off", *[f"_p_{c}" for c in part_cols]))


def exact_quantiles(df: DataFrame, value: str, by: list[str], qs: dict[str, float]) -> DataFrame:
    """Exact quantiles with linear interpolation, per group, without holding a group in memory.

    Values are dealt to sorted ranges, and the rows of each group are counted in
    every range.  The counts tell which ranges hold the two ranks around
    ``q * (n - 1)``; only those ranges are numbered.  NULL values and
    groups are ignored.
    Result: ``by`` columns, ``n`` and one column per name in ``qs``.
    """
    keys = [f"_k{i}" for i in range(len(by))]
    vals = df.select(*[F.col(c).alias(k) for c, k in zip(by, keys, strict=True)], F.col(value).cast("double").alias("_v"))
    vals = vals.filter(" AND ".join(f"{c} IS NOT NULL" for c in vals.columns))
    ranged = _stored_ranges(vals, [*map(F.col, keys), F.col("_v")], None)
    group = Window.partitionBy(*keys)
    upto = F.sum("_n").over(group.orderBy("_rng").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counts = (ranged.groupBy("_rng", *keys).agg(F.count(F.lit(1)).alias("_n"))
              .select("_rng", *keys, F.sum("_n").over(group).alias("n"), (upto - F.col("_n")).alias("_from"), upto.alias("_to")))
    wanted = counts.select("*", F.explode(F.array(*[
        F.struct(F.lit(k).alias("_q"), (F.lit(q) * (F.col("n") - 1)).alias("_at")) for k, q in qs.items()])).alias("_t")).select(
        "_rng", *keys, "n", "_from", "_to", "_t.*", F.explode(F.array_distinct(F.array(
            F.floor("_t._at").cast("long"), F.ceil("_t._at").cast("long")))).alias("_pos")).filter(
        (F.col("_pos") >= F.col("_from")) & (F.col("_pos") < F.col("_to")))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"w.{c}")) for c in ["_rng", *keys]]
    held = ranged.alias("r").join(F.broadcast(wanted.select("_rng", *keys).distinct()).alias("w"), same, "left_semi")
    own = held.withColumn("_own", F.row_number().over(Window.partitionBy("_rng", *keys).orderBy("_v")) - 1)
    same.append(F.col("r._own") == F.col("w._pos") - F.col("w._from"))
    picked = own.alias("r").join(F.broadcast(wanted).alias("w"), same).select(*[f"w.{k}" for k in keys], "n", "_q", "_at", "_pos", "_v")
    lo = F.max(F.when(F.col("_pos") == F.floor("_at"), F.col("_v")))
    hi = F.max(F.when(F.col("_pos") == F.ceil("_at"), F.col("_v")))
    frac = F.max(F.col("_at") - F.floor("_at"))
    per_q = picked.groupBy(*keys, "n", "_q").agg((lo + (hi - lo) * frac).alias("_val"))
    wide = per_q.groupBy(*keys, "n").agg(*[F.max(F.when(F.col("_q") == k, F.col("_val"))).alias(k) for k in qs])
    return wide.select(*[F.col(k).alias(c) for c, k in zip(by, keys, strict=True)], "n", *qs)


def modal_value(df: DataFrame, keys: list[str], col: str, name: str | None = None) -> DataFrame:
    """Most frequent non-null ``col`` per key, ties by smallest value.

    A count per (key, value) followed by a keyed min over (-count, value):
    both steps are partial hash aggregates, so a hot key is not a problem.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(*keys).agg(F.min(F.struct((-F.col("_n")).alias("n"), F.col(col).alias("v"))).alias("_b"))
    return best.select(*keys, F.col("_b.v").alias(name or col))


def running_totals(df: DataFrame, part_cols: list[str], order_cols: list, sums: list[str],
                   n_ranges: int | None = None) -> DataFrame:
    """Inclusive running sums ``cum_<c>`` of ``sums`` per group along a total order.

    Range-partitioned like :func:`positions`: each range computes local
    running sums and adds the totals of the group's earlier ranges, so even a
    single global group (ROC curves, rank sums) is spread over many tasks.
    """
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = _stored_ranges(df, [*map(F.col, part_cols), *order_exprs], n_ranges)
    w = (Window.partitionBy("_rng", *part_cols).orderBy(*order_exprs)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.select("*", *[F.sum(c).over(w).alias(f"_l_{c}") for c in sums])
    tot = ranged.groupBy("_rng", *part_cols).agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    wo = Window.partitionBy(*part_cols).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    off = tot.select("_rng", *part_cols, *[F.coalesce(F.sum(f"_t_{c}").over(wo), F.lit(0)).alias(f"_o_{c}")
                                          for c in sums])
    out = local.join(off, ["_rng", *part_cols])
    for c in sums:
        out = out.withColumn(f"cum_{c}", F.col(f"_l_{c}") + F.col(f"_o_{c}")).drop(f"_l_{c}", f"_o_{c}")
    return out.drop("_rng")
