"""Ingest, maintain and analyse building-sensor telemetry with Spark."""

__version__ = "0.1.0"
