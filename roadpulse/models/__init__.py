"""MLlib models of incident severity, duration and risk, and their feature tables."""
