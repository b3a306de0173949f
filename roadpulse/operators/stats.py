"""Statistical tests as aggregate queries: Mann-Whitney U, chi-square, least squares.

Rank sums come from per-distinct-value counts and a distributed running total
(:func:`running_totals`), never from sorting raw rows in one task.  Only the
final tail probabilities use a tiny vectorised Python helper on one-row
results, because Spark has no normal or chi-square distribution function.
"""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from roadpulse.functions import distributions
from roadpulse.operators.frames import running_totals


def normal_cdf(z) -> Column:
    """Standard normal CDF of a column (vectorised Python helper on small results)."""
    return _normal_cdf_udf(z)


def chi2_sf(x, dof) -> Column:
    """Upper tail of the chi-square distribution of a column pair."""
    return _chi2_sf_udf(x, dof)


def _make_udfs():
    # The helpers travel by value, so Python workers need not import this package.
    cloudpickle.register_pickle_by_value(distributions)

    @pandas_udf(DoubleType())
    def normal_cdf_udf(z: pd.Series) -> pd.Series:
        return pd.Series([distributions.normal_cdf(v) for v in z], dtype="float64")

    @pandas_udf(DoubleType())
    def chi2_sf_udf(x: pd.Series, dof: pd.Series) -> pd.Series:
        return pd.Series([distributions.chi2_sf(a, b) for a, b in zip(x, dof)], dtype="float64")

    return normal_cdf_udf, chi2_sf_udf


_normal_cdf_udf, _chi2_sf_udf = _make_udfs()


def rank_sum_table(df: DataFrame, value: str, group: str) -> DataFrame:
    """One row: n0, n1, r0 (rank sum of group 0 with average ranks), tie term Σ(t³ - t).

    ``group`` must be 0/1.  Works on per-distinct-value counts.
    """
    per_v = df.groupBy(F.col(value).alias("_v")).agg(
        F.count_if(F.col(group) == 0).cast("double").alias("c0"),
        F.count_if(F.col(group) == 1).cast("double").alias("c1"))
    per_v = per_v.withColumn("t", F.col("c0") + F.col("c1"))
    cum = running_totals(per_v, [], ["_v"], ["t"])
    avg_rank = (F.col("cum_t") - F.col("t")) + (F.col("t") + 1) / 2
    return cum.agg(F.coalesce(F.sum("c0"), F.lit(0.0)).alias("n0"),
                   F.coalesce(F.sum("c1"), F.lit(0.0)).alias("n1"),
                   F.coalesce(F.sum(F.col("c0") * avg_rank), F.lit(0.0)).alias("r0"),
                   F.coalesce(F.sum(F.pow("t", 3) - F.col("t")), F.lit(0.0)).alias("ties"))


def mann_whitney_columns(n0: Column, n1: Column, r0: Column, ties: Column) -> dict[str, Column]:
    """u (of group 0), tie-corrected sigma, two-sided z with continuity correction."""
    n = n0 + n1
    u = r0 - n0 * (n0 + 1) / 2
    sigma = F.sqrt(n0 * n1 / 12 * ((n + 1) - ties / F.when(n > 1, n * (n - 1))))
    ok = (n0 > 0) & (n1 > 0)
    z = (F.greatest(u, n0 * n1 - u) - n0 * n1 / 2 - 0.5) / sigma
    return {"u": F.when(ok, u), "sigma": F.when(ok, sigma), "z": F.when(ok & (sigma > 0), z)}


def ols3(df: DataFrame, y: str, x1: str, x2: str) -> DataFrame:
    """Least squares of y on (1, x1, x2) from one row of sums (normal equations, Cramer's rule).

    Returns n, intercept, b1, b2, r2; coefficients are NULL when the design is singular.
    """
    s = df.select(F.col(y).cast("double").alias("y"), F.col(x1).cast("double").alias("a"),
                  F.col(x2).cast("double").alias("b")).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("a").alias("sa"), F.sum("b").alias("sb"),
        F.sum(F.col("a") * F.col("a")).alias("saa"), F.sum(F.col("a") * F.col("b")).alias("sab"),
        F.sum(F.col("b") * F.col("b")).alias("sbb"), F.sum("y").alias("sy"),
        F.sum(F.col("a") * F.col("y")).alias("say"), F.sum(F.col("b") * F.col("y")).alias("sby"),
        F.sum(F.col("y") * F.col("y")).alias("syy"))
    c = {k: F.col(k) for k in ["n", "sa", "sb", "saa", "sab", "sbb", "sy", "say", "sby", "syy"]}

    def det3(m):
        return (m[0][0] * (m[1][1] * m[2][2] - m[1][2] * m[2][1])
                - m[0][1] * (m[1][0] * m[2][2] - m[1][2] * m[2][0])
                + m[0][2] * (m[1][0] * m[2][1] - m[1][1] * m[2][0]))

    a = [[c["n"], c["sa"], c["sb"]], [c["sa"], c["saa"], c["sab"]], [c["sb"], c["sab"], c["sbb"]]]
    rhs = [c["sy"], c["say"], c["sby"]]
    d = det3(a)

    def replaced(j):
        return [[rhs[i] if k == j else a[i][k] for k in range(3)] for i in range(3)]

    scale = F.greatest(F.abs(c["n"]) * F.abs(c["saa"]) * F.abs(c["sbb"]), F.lit(1.0))
    singular = F.abs(d) <= scale * F.lit(1e-12)
    b0, b1, b2 = [F.when(~singular, det3(replaced(j)) / d) for j in range(3)]
    out = s.select("n", "sy", "syy", "sa", "sb", "say", "sby", b0.alias("b0"), b1.alias("b1"), b2.alias("b2"))
    # SSres = Σy² - 2 b·Xᵀy + bᵀXᵀXb, which equals Σy² - b·Xᵀy at the solution.
    ss_res = F.col("syy") - (F.col("b0") * F.col("sy") + F.col("b1") * F.col("say") + F.col("b2") * F.col("sby"))
    ss_tot = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    return out.select(F.col("n").cast("long").alias("n"), F.col("b0").alias("intercept"),
                      F.col("b1"), F.col("b2"),
                      F.when(ss_tot > 0, 1 - ss_res / ss_tot).alias("r2"))
