"""Retention: replace expired readings with hourly summaries."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros, when

from roomtide.functions.clock import event_hour, utc_date
from roomtide.functions.summaries import merge_value_stats, count_readings, value_stats
from roomtide.operators.validation import is_finite
from roomtide.schemas import SERIES_KEYS
from roomtide.sources.versioned import (
    VersionedTable,
    rebalance_for_write,
    collect_partitions,
    upsert,
)

# Table metadata key for the time, in epoch seconds, before which readings have been summarised.
RETENTION_CUTOFF_KEY = "expired_before_s"


def summarise_hours(readings: DataFrame) -> DataFrame:
    """Compute the reading count and finite-value statistics per series, unit and hour."""
    finite_value = when(is_finite(), col("value"))
    return readings.groupBy(*SERIES_KEYS, "unit", event_hour(), "event_date").agg(
        count_readings(),
        count(finite_value).alias("finite_readings"),
        *value_stats(finite_value),
    )


def open_summary(table: VersionedTable, path: str) -> VersionedTable:
    """Open the hourly summary for ``table``. It is empty until readings have expired."""
    return VersionedTable.open(
        table.spark, path, summarise_hours(table.read([])).schema
    )


def split_at_time(readings: DataFrame, cutoff: Column) -> tuple[DataFrame, DataFrame]:
    """Split into rows before ``cutoff`` and rows at or after it, with date partition pruning."""
    time = col("event_time")
    date = col("event_date")
    just_before = timestamp_micros(unix_micros(cutoff) - 1)
    return (
        readings.filter((date <= utc_date(just_before)) & (time < cutoff)),
        readings.filter((date >= utc_date(cutoff)) & (time >= cutoff)),
    )


def expire_readings(
    spark: SparkSession, table_path: str, summary_path: str, cutoff: datetime
) -> VersionedTable:
    """Roll up readings older than ``cutoff`` into the hourly summary and delete the originals.

    Both tables are staged before either is published, and the new readings version records its
    matching summary version. If the job fails between the two commits, the next run publishes
    that summary first, so each reading is counted exactly once. Returns the summary table.

    The cutoff is stored under `RETENTION_CUTOFF_KEY` so later merges cannot reinsert expired rows.
    """
    table = VersionedTable.open(spark, table_path)
    summary = open_summary(table, summary_path)
    recorded_summary = table.notes.get("summary")
    if recorded_summary and table.notes["summary_path"] != summary_path:
        raise ValueError(f"{table_path} is summarised in {table.notes['summary_path']}")
    if recorded_summary and recorded_summary["number"] == summary.number:
        summary = summary.restore(recorded_summary).publish()

    dates = _dates_before(table, lit(cutoff))
    metadata = {
        RETENTION_CUTOFF_KEY: max(
            cutoff.timestamp(), table.notes.get(RETENTION_CUTOFF_KEY, float("-inf"))
        )
    }
    if not dates:
        if metadata[RETENTION_CUTOFF_KEY] != table.notes.get(RETENTION_CUTOFF_KEY):
            table.publish(**metadata)
        return summary

    expired, retained = split_at_time(table.read(dates), lit(cutoff))
    merge_keys = [*SERIES_KEYS, "unit", "hour_start"]
    merge_exprs = [F.sum(name).alias(name) for name in ("readings", "finite_readings")]
    merge_exprs += merge_value_stats("finite_readings")
    staged_summary = upsert(
        summary, summarise_hours(expired), merge_keys, merge_exprs, "event_date"
    )
    staged_table = table.draft(
        rebalance_for_write(retained, "event_date"), "event_date", replacing=dates
    )
    staged_table.publish(
        summary=staged_summary.describe(), summary_path=summary_path, **metadata
    )
    return staged_summary.publish()


def _dates_before(table: VersionedTable, cutoff: Column) -> set[str]:
    """Return the dates with rows before ``cutoff``, scanning only the partition that spans it."""
    partition_names = table.spark.createDataFrame(
        pa.table({"name": pa.array(table.folders, pa.string())})
    )
    partition_dates = partition_names.select(
        col("name").try_cast("date").alias("event_date")
    )
    expired, _ = split_at_time(table.read(), cutoff)
    is_fully_expired = col("event_date") < utc_date(cutoff)
    boundary_dates = expired.filter(~is_fully_expired).select("event_date")
    return collect_partitions(
        partition_dates.filter(is_fully_expired).union(boundary_dates), "event_date"
    )
