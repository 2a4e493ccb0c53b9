"""Aggregate expressions for computing and merging summary statistics of ``value``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide

# SQL expressions that merge partial aggregates.
MERGE_STATS_EXPRS = {
    "readings": "sum(readings)",
    "min_value": "min(min_value)",
    "mean_value": "try_divide(sum(mean_value * readings), sum(readings))",
    "max_value": "max(max_value)",
}


def single_reading_stats() -> dict[str, Column]:
    """Return the input columns of `MERGE_STATS_EXPRS` for a single reading."""
    return dict.fromkeys(MERGE_STATS_EXPRS, col("value")) | {
        "readings": lit(1).cast("long")
    }


def value_stats(value_col: Column | str = "value") -> list[Column]:
    """Return the ``min_value``, ``mean_value`` and ``max_value`` aggregates."""
    return [
        F.min(value_col).alias("min_value"),
        avg(value_col).alias("mean_value"),
        F.max(value_col).alias("max_value"),
    ]


def merge_value_stats(weight_col: str = "readings") -> list[Column]:
    """Merge partial `value_stats` aggregates, weighting each mean by ``weight_col``."""
    return [
        F.min("min_value").alias("min_value"),
        weighted_mean("mean_value", weight_col).alias("mean_value"),
        F.max("max_value").alias("max_value"),
    ]


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Return the weighted mean of ``value_col``, or null if the weights sum to zero."""
    return try_divide(F.sum(col(value_col) * col(weight_col)), F.sum(weight_col))


def count_readings() -> Column:
    """Return the row count, aliased as ``readings``."""
    return count("*").alias("readings")
