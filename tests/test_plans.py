"""Physical-plan checks: interval counts and co-occurrence never use nested-loop or cartesian joins."""

from pyspark.sql import functions as F

from roadpulse.operators import impact, recommend


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_nested_loop_or_cartesian(spark):
    rows = [(i, "A" if i % 3 else "B", "morning", 1_700_000_000 + 97 * i) for i in range(50)]
    df = spark.createDataFrame(rows, "incident_id bigint, corridor string, hour_band string, t bigint").select(
        "incident_id", "corridor", "hour_band", F.timestamp_seconds("t").alias("start_ts"))
    for out in [impact.window_counts(df), recommend.forward_cooccurrence(df)]:
        out.collect()
        plan = _plan(out)
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_scan_prunes_columns(spark, sf001):
    from roadpulse.sources.tables import read_table
    df = read_table(spark, sf001, "incident_log").select("incident_id", "corridor").filter(F.col("corridor") == "x")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(corridor), EqualTo(corridor,x)]" in plan
    assert "ReadSchema: struct<incident_id:bigint,corridor:string>" in plan
