"""DataFrame → DataFrame operators; each one is a Spark plan, nothing runs on the driver."""
