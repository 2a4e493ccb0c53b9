"""Structured Streaming jobs. Each ``start_*`` function returns its query without blocking."""
