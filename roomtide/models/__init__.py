"""Models fitted to the readings: forecasts, fault scores, clusters and sensor corrections."""
