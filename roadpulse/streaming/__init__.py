"""Structured Streaming jobs over the incident export and the report history."""
