"""Reusable DataFrame operators for ingestion and skew-tolerant ordered processing."""
