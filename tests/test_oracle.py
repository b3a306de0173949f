"""Queries compared with their reference SQL, run by DuckDB over the same parquet tables."""

import datetime as dt
import math

import duckdb
import pandas as pd
import pytest

from roadpulse.plans import queries_core, queries_graph, queries_plan, queries_profile, queries_reports, queries_streams

TABLES = ["incident_log", "post_event_reports", "upcoming_events", "road_nodes", "road_edges", "holiday_calendar",
          "incident_archive"]

CASES = [
    (queries_core.ingest_incident_export, queries_core.INGEST_INCIDENT_EXPORT_SQL),
    (queries_core.incident_window_counts, queries_core.INCIDENT_WINDOW_COUNTS_SQL),
    (queries_core.incident_hot_corridor_counts, queries_core.INCIDENT_HOT_CORRIDOR_COUNTS_SQL),
    (queries_core.train_val_test_split, queries_core.TRAIN_VAL_TEST_SPLIT_SQL),
    (queries_core.corridor_baselines, queries_core.CORRIDOR_BASELINES_SQL),
    (queries_core.prepare_impact_labels, queries_core.PREPARE_IMPACT_LABELS_SQL),
    (queries_core.duration_labels, queries_core.DURATION_LABELS_SQL),
    (queries_core.stratified_folds, queries_core.STRATIFIED_FOLDS_SQL),
    (queries_core.congestion_risk_labels, queries_core.CONGESTION_RISK_LABELS_SQL),
    (queries_plan.forward_cooccurrence, queries_plan.FORWARD_COOCCURRENCE_SQL),
    (queries_plan.corridor_metadata, queries_plan.CORRIDOR_METADATA_SQL),
    (queries_plan.corridor_stats, queries_plan.CORRIDOR_STATS_SQL),
    (queries_plan.diversion_graph, queries_plan.DIVERSION_GRAPH_SQL),
    (queries_plan.diversion_lookup, queries_plan.DIVERSION_LOOKUP_SQL),
    (queries_plan.resolution_interval_calibration, queries_plan.RESOLUTION_INTERVAL_CALIBRATION_SQL),
    (queries_plan.junctions_within_radius, queries_plan.JUNCTIONS_WITHIN_RADIUS_SQL),
    (queries_plan.severity_map_points, queries_plan.SEVERITY_MAP_POINTS_SQL),
    (queries_plan.calibration_verdict, queries_plan.CALIBRATION_VERDICT_SQL),
    (queries_profile.resolution_describe, queries_profile.RESOLUTION_DESCRIBE_SQL),
    (queries_profile.value_shares, queries_profile.VALUE_SHARES_SQL),
    (queries_profile.column_null_profile, queries_profile.COLUMN_NULL_PROFILE_SQL),
    (queries_reports.prediction_vs_outcome, queries_reports.PREDICTION_VS_OUTCOME_SQL),
    (queries_reports.report_auc, queries_reports.REPORT_AUC_SQL),
    (queries_reports.report_roc_points, queries_reports.REPORT_ROC_POINTS_SQL),
    (queries_graph.node_degrees, queries_graph.NODE_DEGREES_SQL),
    (queries_graph.bbox_subgraph, queries_graph.BBOX_SUBGRAPH_SQL),
    (queries_plan.build_holiday_dimension, queries_plan.BUILD_HOLIDAY_DIMENSION_SQL),
    (queries_profile.volume_by_time, queries_profile.VOLUME_BY_TIME_SQL),
    (queries_profile.top_frequent_values, queries_profile.TOP_FREQUENT_VALUES_SQL),
    (queries_plan.action_profile_expectations, queries_plan.ACTION_PROFILE_EXPECTATIONS_SQL),
    (queries_reports.append_post_event_reports, queries_reports.APPEND_POST_EVENT_REPORTS_SQL),
    (queries_reports.post_event_report_history, queries_reports.POST_EVENT_REPORT_HISTORY_SQL),
    (queries_reports.report_youden_threshold, queries_reports.REPORT_YOUDEN_THRESHOLD_SQL),
    (queries_reports.report_average_precision, queries_reports.REPORT_AVERAGE_PRECISION_SQL),
    (queries_streams.stream_report_ingest, queries_reports.STREAM_REPORT_INGEST_SQL),
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)) or (hasattr(v, "ndim") and getattr(v, "ndim", 0) >= 1):
        return tuple(_norm(x) for x in list(v))
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return ("ts", pd.Timestamp(v).value)
    if isinstance(v, pd.Timestamp) or hasattr(v, "tzinfo"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("ts", ts.value)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return repr(tuple(round(x, 5) if isinstance(x, float) else x for x in row))


def _close(x, y):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def same_rows(a: pd.DataFrame, b: pd.DataFrame) -> bool:
    """Equal as multisets of rows, floats equal within 1e-9."""
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    ra = sorted((tuple(_norm(x) for x in r) for r in a.itertuples(index=False)), key=_key)
    rb = sorted((tuple(_norm(x) for x in r) for r in b.itertuples(index=False)), key=_key)
    return len(ra) == len(rb) and all(_close(x, y) for x, y in zip(ra, rb))


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, sf01, query, sql):
    got = query(spark, sf01).toPandas()
    want = duck(sf01).execute(sql).df()
    assert len(got) == len(want)
    assert same_rows(got, want[list(got.columns)])
