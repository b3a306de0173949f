"""Declared schemas and readers for the input tables and the report history."""

from roadpulse.sources.tables import (
    HOLIDAY_SCHEMA, INCIDENT_LOG_SCHEMA, REPORT_SCHEMA, ROAD_EDGE_SCHEMA,
    ROAD_NODE_SCHEMA, UPCOMING_SCHEMA, read_table,
)
