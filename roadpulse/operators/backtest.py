"""Monthly backtest of the window-count baselines: what they would have said from earlier months alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _totals_before(facts: DataFrame, asked: DataFrame, keys: list[str]) -> DataFrame:
    """``(keys, month, n, total)``: sums over all months before each ``asked(keys, month)``.

    Both sides are added up by key and month first, so the running totals pass
    over one row a month, however many incidents a key has.
    """
    rows = facts.select(*keys, "month", "n", "total").unionByName(
        asked.select(*keys, "month", F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("total")))
    monthly = rows.groupBy(*keys, "month").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    before = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return monthly.select(*keys, "month", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("n", "total")])


def monthly_forecasts(incidents: DataFrame, min_obs: int = 10) -> DataFrame:
    """Forecast and plain mean of every cell and month with incidents, from the months before.

    ``incidents`` needs ``start_ts``, ``corridor``, ``zone``, ``hour_band``,
    ``day_of_week`` and ``window_count``.  Result: ``month``, the cell, ``n`` and
    ``total`` of its counts in the month, ``n_history``, ``naive``, ``forecast``.
    A cell with fewer than ``min_obs`` earlier incidents takes the mean of its
    corridor's usual zone, and else that of all.  Months without earlier
    incidents are left out.
    """
    cell = ["corridor", "hour_band", "day_of_week"]
    facts = (incidents.withColumn("month", F.trunc("start_ts", "month")).groupBy("month", "zone", *cell)
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("window_count").cast("double")).alias("total")))
    asked = facts.select("month", *cell).distinct()
    own = _totals_before(facts, asked, cell)

    # The zone that most of a corridor's earlier incidents had; the smallest name of equals.
    zones = facts.filter("zone is not null").select("corridor", "zone").distinct()
    seen = _totals_before(facts.filter("zone is not null"), asked.select("corridor", "month").distinct().join(zones, "corridor"), ["corridor", "zone"])
    usual = (seen.filter("n > 0").groupBy("corridor", "month").agg(F.min(F.struct((-F.col("n")).alias("n"), "zone")).alias("z"))
             .select("corridor", "month", "z.zone"))
    asked = asked.join(usual, ["corridor", "month"], "left")
    area = ["zone", "hour_band", "day_of_week"]
    near = _totals_before(facts, asked.filter("zone is not null").select("month", *area).distinct(), area)
    total = _totals_before(facts.withColumn("all", F.lit(0)), asked.select("month", F.lit(0).alias("all")).distinct(), ["all"])

    def mean(name: str, least: int):
        return F.when(F.col(f"{name}_n") >= least, F.col(f"{name}_total") / F.col(f"{name}_n"))

    def named(df: DataFrame, name: str) -> DataFrame:
        return df.withColumnsRenamed({"n": f"{name}_n", "total": f"{name}_total"})

    return (asked.join(named(own, "own"), ["month", *cell]).join(named(near, "near"), ["month", *area], "left")
            .join(named(total.drop("all"), "all"), "month").filter("all_n > 0")
            .select("month", *cell, F.col("all_n").alias("n_history"), mean("all", 1).alias("naive"),
                    F.coalesce(mean("own", min_obs), mean("near", 1), mean("all", 1)).alias("forecast")))


def forecast_errors(incidents: DataFrame, min_obs: int = 10) -> DataFrame:
    """One row a month: incidents, earlier ones, and the errors of the baselines and of a plain mean."""
    cell = ["month", "corridor", "hour_band", "day_of_week"]
    # Equal counts of a cell have equal errors, so they meet their forecast as one row.
    counts = (incidents.withColumn("month", F.trunc("start_ts", "month")).groupBy(*cell, "window_count").agg(F.count(F.lit(1)).alias("k")))
    error = F.col("forecast") - F.col("window_count")
    weighted = {"mae": F.abs(error), "naive_mae": F.abs(F.col("naive") - F.col("window_count")), "bias": error}
    return (counts.join(monthly_forecasts(incidents, min_obs), cell).groupBy("month")
            .agg(F.sum("k").alias("n"), F.first("n_history").alias("n_history"),
                 *[(F.sum(e * F.col("k")) / F.sum("k")).alias(name) for name, e in weighted.items()]))
