"""Holiday dimension and holiday features (with long weekends and planner overrides)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Risk tier implied by a holiday type chosen by a planner.
TIER_OF_TYPE = {"none": 0, "state": 1, "national": 2, "festival": 3}


def holiday_dimension(calendar: DataFrame) -> DataFrame:
    """One holiday per date: the best fixed entry wins over the best variable one
    unless the variable one has a strictly higher tier.  Best = highest tier,
    then name, then type ascending."""
    key = F.struct((-F.col("risk_tier")).alias("t"), F.col("holiday_name").alias("n"),
                   F.col("holiday_type").alias("y"))
    best = calendar.groupBy("holiday_date").agg(
        F.min(F.when(F.col("source") == "fixed", key)).alias("f"),
        F.min(F.when(F.col("source") != "fixed", key)).alias("v"))
    take_f = F.col("f").isNotNull() & (F.col("v").isNull() | (-F.col("f.t") >= -F.col("v.t")))
    pick = F.when(take_f, F.col("f")).otherwise(F.col("v"))
    return best.select("holiday_date", pick.y.alias("holiday_type"), pick.n.alias("holiday_name"),
                       (-pick.t).cast("int").alias("risk_tier"),
                       F.when(take_f, "fixed").otherwise("variable").alias("source"))


def holiday_lookup(rows: DataFrame, date_col: str, dim: DataFrame) -> DataFrame:
    """Adds holiday_type, holiday_name, holiday_risk_tier for the date column.

    The dimension holds at most one row per calendar date of the covered
    years, so it is broadcast for the three lookups (same day, next day,
    previous day).
    """
    d = F.broadcast(dim.select("holiday_date", "holiday_type", "holiday_name", "risk_tier"))
    same = d.select(F.col("holiday_date").alias("_d0"), F.col("holiday_type").alias("_t0"),
                    F.col("holiday_name").alias("_n0"), F.col("risk_tier").alias("_r0"))
    nxt = d.select(F.col("holiday_date").alias("_d1"), F.col("holiday_name").alias("_n1"))
    prv = d.select(F.col("holiday_date").alias("_d2"), F.col("holiday_name").alias("_n2"))
    dt = F.col(date_col)
    wd = F.pmod(F.dayofweek(dt) + 5, 7)  # Monday = 0
    j = (rows.join(same, dt == F.col("_d0"), "left")
         .join(nxt, F.date_add(dt, 1) == F.col("_d1"), "left")
         .join(prv, F.date_sub(dt, 1) == F.col("_d2"), "left"))
    mon = (wd == 0) & F.col("_n1").isNotNull()
    fri = (wd == 4) & F.col("_n2").isNotNull()
    typ = F.when(F.col("_t0").isNotNull(), F.col("_t0")).when(mon | fri, "state").otherwise("none")
    name = (F.when(F.col("_t0").isNotNull(), F.col("_n0"))
            .when(mon, F.concat(F.lit("Long weekend ("), F.col("_n1"), F.lit(")")))
            .when(fri, F.concat(F.lit("Long weekend ("), F.col("_n2"), F.lit(")"))).otherwise(""))
    tier = F.when(F.col("_t0").isNotNull(), F.col("_r0")).when(mon | fri, 1).otherwise(0)
    return (j.withColumn("holiday_type", typ).withColumn("holiday_name", name)
            .withColumn("holiday_risk_tier", tier.cast("int"))
            .drop("_d0", "_t0", "_n0", "_r0", "_d1", "_n1", "_d2", "_n2"))


def apply_override(type_override: Column, name_override: Column) -> dict[str, Column]:
    """Planner override of the automatic holiday columns (type, name, tier)."""
    tier_map = F.create_map(*[x for k, v in TIER_OF_TYPE.items() for x in (F.lit(k), F.lit(v))])
    has = type_override.isNotNull()
    return {
        "holiday_type": F.when(has, type_override).otherwise(F.col("holiday_type")),
        "holiday_name": F.when(has & name_override.isNotNull(), name_override).otherwise(F.col("holiday_name")),
        "holiday_risk_tier": F.when(has, F.coalesce(tier_map[type_override], F.lit(0)))
        .otherwise(F.col("holiday_risk_tier")).cast("int"),
    }
