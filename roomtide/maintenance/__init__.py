"""Batch jobs that load, merge, compact and expire the stored tables."""
