"""Generic profiling aggregates: null shares, describe, medians, histograms, box plots,
pairwise correlation, value counts and top-k lists.

All quantiles are exact and sort-based (:func:`exact_quantiles`), so a large
group is never collected into one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.frames import attach_scalars, exact_quantiles

#: A column whose variance is below this share of its mean square has one value, apart from rounding.
SAME_VALUE = 1e-12


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_shares(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, null_pct) for every column, from one pass."""
    cols = columns or df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                                                 for i, c in enumerate(cols)]
    one = df.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                                  for i, c in enumerate(cols)])).alias("s")
    return one.select("_rows", stacked).select(
        "s.column_name", (F.lit(100.0) * F.col("s.nulls") / F.col("_rows")).alias("null_pct"))


def ranked(df: DataFrame, order: list, k: int | None, part: list[str] | None = None,
           name: str = "rank") -> DataFrame:
    """Row number by a total order (per partition key), keeping the first k.

    Used on small aggregated inputs (value counts, per-column shares), never on raw rows.
    """
    w = Window.partitionBy(*(part or [])).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w).cast("int"))
    return out.filter(F.col(name) <= k) if k else out


def value_counts(df: DataFrame, col: str) -> DataFrame:
    return df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def top_values(df: DataFrame, col: str, k: int, exclude: list[str] | None = None) -> DataFrame:
    """k most frequent values, ties by value ascending; (rank, value, n)."""
    src = df.filter(~F.col(col).isin(*exclude)) if exclude else df
    vc = value_counts(src, col).filter(F.col("value").isNotNull())
    return ranked(vc, [F.desc("n"), F.asc("value")], k).select("rank", "value", "n")


def describe(df: DataFrame, col: str) -> DataFrame:
    """n, mean, median, std (sample), p25, p75, p90 of the non-null values."""
    x = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    moments = x.agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"),
                    F.stddev_samp("x").alias("std"))
    qs = exact_quantiles(x, "x", [], {"median": 0.5, "p25": 0.25, "p75": 0.75, "p90": 0.9}).drop("n")
    out = _left_scalars(moments, qs)
    return out.select("n", "mean", "median", F.when(F.col("n") >= 2, F.col("std")).alias("std"),
                      "p25", "p75", "p90")


def _left_scalars(one: DataFrame, maybe_one: DataFrame) -> DataFrame:
    """Attach a possibly empty one-row frame to a one-row frame (NULLs when empty)."""
    return attach_scalars(one, maybe_one)


def medians_by(df: DataFrame, value: str, dims: list[str]) -> DataFrame:
    """(dimension, key, n, median_minutes) for every dimension, one long table."""
    long = union_all([df.select(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("key"),
                                F.col(value).alias("_v")) for d in dims])
    q = exact_quantiles(long, "_v", ["dimension", "key"], {"median_minutes": 0.5})
    return q.select("dimension", "key", "n", "median_minutes")


def histogram(df: DataFrame, col: str, bins: int, series: str) -> DataFrame:
    """Equal-width bins over [min, max] (last bin closed); every bin listed."""
    x = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    rng = x.agg(F.min("x").alias("mn"), F.max("x").alias("mx")).filter(F.col("mn").isNotNull())
    lo = F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn"))
    hi = F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx"))
    rng = rng.select(lo.alias("lo0"), hi.alias("hi0"))
    w = (F.col("hi0") - F.col("lo0")) / F.lit(bins)
    b = F.least(F.floor((F.col("x") - F.col("lo0")) / w).cast("int"), F.lit(bins - 1))
    counts = attach_scalars(x, rng).select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select("lo0", "hi0", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, "bin", "left")
    return out.select(F.lit(series).alias("series"), F.col("bin").cast("int"),
                      (F.col("lo0") + F.col("bin") * w).alias("lo"),
                      (F.col("lo0") + (F.col("bin") + 1) * w).alias("hi"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def box_stats(df: DataFrame, value: str, dims: list[str]) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per (dimension, key)."""
    long = union_all([df.select(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("key"),
                                F.col(value).cast("double").alias("_v")) for d in dims]).filter(
        F.col("_v").isNotNull())
    q = exact_quantiles(long, "_v", ["dimension", "key"], {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("_iqr", F.col("q3") - F.col("q1"))
    j = long.join(q.select("dimension", "key", "q1", "q3", "_iqr"), ["dimension", "key"])
    fence = j.groupBy("dimension", "key").agg(
        F.min(F.when(F.col("_v") >= F.col("q1") - 1.5 * F.col("_iqr"), F.col("_v"))).alias("whisker_lo"),
        F.max(F.when(F.col("_v") <= F.col("q3") + 1.5 * F.col("_iqr"), F.col("_v"))).alias("whisker_hi"))
    j2 = long.join(fence, ["dimension", "key"])
    outl = j2.groupBy("dimension", "key").agg(
        F.count_if((F.col("_v") < F.col("whisker_lo")) | (F.col("_v") > F.col("whisker_hi"))).alias("outliers"))
    return (q.join(fence, ["dimension", "key"]).join(outl, ["dimension", "key"])
            .select("dimension", "key", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi",
                    F.col("outliers").cast("long")))


def pairwise_pearson_exprs(df: DataFrame, exprs: dict, min_share: float = 0.3) -> DataFrame:
    """:func:`pairwise_pearson` over labelled column expressions (labels may differ only in case)."""
    labels = sorted(exprs)
    wide = df.select(*[exprs[k].cast("double").alias(f"_e{i}") for i, k in enumerate(labels)])
    return pairwise_pearson(wide, [f"_e{i}" for i in range(len(labels))], min_share,
                            names={f"_e{i}": k for i, k in enumerate(labels)})


def pairwise_pearson(df: DataFrame, cols: list[str], min_share: float = 0.3,
                     names: dict | None = None) -> DataFrame:
    """Pearson r and n for every column pair (a < b by name) over pairwise-complete rows.

    Rows with fewer than floor(min_share * columns) non-null values are dropped
    first.  Every task adds up the sums and products of all its column pairs as
    matrices, so a row costs one matrix product instead of an aggregate for each
    pair.
    """
    names = names or {c: c for c in cols}
    cols = sorted(cols, key=lambda c: names[c])
    need = int(min_share * len(cols))
    # Positional aliases: labels may differ only in case, which Spark would treat as one name.
    alias = {c: f"_c{i}" for i, c in enumerate(cols)}
    rows = df.select(*[F.col(c).cast("double").alias(alias[c]) for c in cols]).filter(
        reduce(lambda a, b: a + b, [F.col(alias[c]).isNotNull().cast("int") for c in cols]) >= need)
    # Values count from their column's least one: sums stay small, and those of whole numbers exact.
    least = [v if v is not None and math.isfinite(v) else 0.0 for v in rows.agg(*[F.min(c) for c in alias.values()]).first()]
    first, second = np.triu_indices(len(cols), 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, odd, one, square, product = np.zeros((5, len(least), len(least)))
        for batch in batches:
            given = np.stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns]).astype(np.float64)
            x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) - np.array(least)[:, None]
            usual = np.isfinite(x)
            x = np.where(usual, x, 0.0)
            n += given @ given.T
            odd += (given * ~usual) @ given.T
            one += x @ given.T
            square += (x * x) @ given.T
            product += x @ x.T
        a, b = first, second
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (
            a, b, n[a, b], odd[a, b] + odd[b, a], one[a, b], one[b, a], square[a, b], square[b, a], product[a, b])], names=sums)

    sums = ["a", "b", "n", "odd", "sa", "sb", "qa", "qb", "ab"]
    every = df.sparkSession.range(1).select(F.explode(F.sequence(F.lit(0), F.lit(len(cols) - 1))).alias("a")).select(
        "a", F.explode(F.sequence("a", F.lit(len(cols) - 1))).alias("b")).filter("a < b").select("a", "b", *[F.lit(0.0).alias(c) for c in sums[2:]])
    total = (rows.mapInArrow(add_up, "a long, b long, " + ", ".join(f"{c} double" for c in sums[2:])).unionByName(every)
             .groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in sums[2:]]))
    n = F.col("n")
    va, vb = (n * F.col(f"q{c}") - F.col(f"s{c}") * F.col(f"s{c}") for c in "ab")
    varied = (va > n * F.col("qa") * SAME_VALUE) & (vb > n * F.col("qb") * SAME_VALUE)
    r = F.when((n >= 2) & (F.col("odd") == 0) & varied, (n * F.col("ab") - F.col("sa") * F.col("sb")) / (F.sqrt(va) * F.sqrt(vb)))
    label = F.array(*[F.lit(names[c]) for c in cols])
    return total.select(label[F.col("a").cast("int")].alias("col_a"), label[F.col("b").cast("int")].alias("col_b"), n.cast("long").alias("n"), r.alias("r"))


def crosstab_dense(df: DataFrame, row_col: str, col_col: str, table_name: str,
                   col_values: DataFrame) -> DataFrame:
    """Counts of (row key, column key), zero-filled over present rows x given column values."""
    counts = df.groupBy(F.col(row_col).alias("row_key"), F.col(col_col).alias("event_cause")).agg(
        F.count(F.lit(1)).alias("n"))
    rows = df.select(F.col(row_col).alias("row_key")).distinct()
    cols = col_values.select(F.collect_set("event_cause").alias("_cv"))
    grid = attach_scalars(rows, cols).select("row_key", F.explode("_cv").alias("event_cause"))
    out = grid.join(counts, ["row_key", "event_cause"], "left")
    return out.select(F.lit(table_name).alias("table_name"), "row_key", "event_cause",
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
