"""Rack telemetry on Spark: ingest sensor readings into a data lake for reporting and alerting."""
