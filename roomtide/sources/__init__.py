"""Data sources and sinks: landing folders, topics and tables."""
