"""Backfill from archives of raw records, using the same validation rules as the streaming jobs."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import replace
from itertools import groupby

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    lit,
    max_by,
    pmod,
    shiftleft,
    struct,
    timestamp_seconds,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DateType, StringType

from roomtide.functions.clock import DAY, event_date, period_index
from roomtide.functions.rules import DEFAULT_RULES, Rules
from roomtide.maintenance.compaction import checksum
from roomtide.maintenance.retention import RETENTION_CUTOFF_KEY, split_at_time
from roomtide.operators.groups import MAX_GROUP_ROWS, split_by_group_size
from roomtide.operators.layers import to_bronze
from roomtide.operators.validation import filter_valid_readings, with_ingest_time
from roomtide.schemas import BRONZE, READING, SERIES_KEYS, build_schema
from roomtide.sources.scratch import create_scratch_folder, store
from roomtide.sources.splits import read_in_small_splits
from roomtide.sources.tables import AppendTable
from roomtide.sources.versioned import (
    VersionedTable,
    rebalance_for_write,
    collect_partitions,
)

# Event time comes first because Spark sorts fastest on a high-cardinality leading key.
_MEASUREMENT = ["event_time", *SERIES_KEYS]

# Fewer rows than this do not justify the overhead of a separate task and output file.
_MIN_TASK_ROWS = 50_000

# Device hash buckets per date: enough to keep most devices in one task when a date is split.
_PARTS_PER_DATE = 64


def backfill_bronze(
    records: DataFrame, table: AppendTable, rules: Rules = DEFAULT_RULES
) -> None:
    """Append the valid rows of a batch of ``records`` to Bronze with a single ``ingest_time``."""
    table.append(to_bronze(records, rules))


def merge_archive(
    records: DataFrame, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Upsert an archive into the date-partitioned Bronze table at ``path`` and return the result.

    Rows that match on device, type and time are updated to the archive's value, and missing
    measurements are inserted. The returned ``action`` is ``kept``, ``updated`` or ``inserted``.
    Only changed partitions are rewritten, the new version is published atomically, and nothing is
    published if the archive makes no changes.

    Measurements older than the table's retention cutoff may already be in its summary, and there
    is no way to check. They are written to the quarantine table (see `open_quarantine_table`)
    instead, and returned with the action ``set_aside``.
    """
    table = VersionedTable.open(records.sparkSession, path)
    deduped = _materialise_ordered(
        deduplicate_measurements(filter_valid_readings(records, rules))
    )
    expired, current = deduped.limit(0), deduped
    if RETENTION_CUTOFF_KEY in table.notes:
        expired, current = split_at_time(
            deduped, timestamp_seconds(lit(table.notes[RETENTION_CUTOFF_KEY]))
        )
        if not expired.isEmpty():
            _quarantine_readings(table, expired)
    # Only archive rows that fall in existing partitions need to be compared with the table.
    overlaps = _date_filter(table.folders)
    changes = store(_find_changed_rows(table, current.filter(overlaps)))
    merged = merge_readings(
        table.read(collect_partitions(changes, "event_date")), changes
    )
    inserts = _to_new_bronze_rows(current.filter(~overlaps), "inserted").select(
        "*", event_date()
    )
    output = rebalance_for_write(merged.select("*", event_date()), "event_date").union(
        inserts
    )
    draft = table.draft(output, "event_date")
    written_dates = {day for day, _ in draft.folders.items() - table.folders.items()}

    # The new files include an `action` column outside the table schema, used only for this report.
    rewritten = replace(
        draft, schema=build_schema(draft.schema, action=StringType())
    ).read(written_dates)
    if not rewritten.filter(col("action") != "kept").isEmpty():
        draft.publish()
    unchanged = table.read(table.folders.keys() - written_dates).withColumn(
        "action", lit("kept")
    )
    result = rewritten.unionByName(unchanged).select(*BRONZE.names, "action")
    return result.union(_to_new_bronze_rows(expired, "set_aside"))


def open_quarantine_table(table: VersionedTable) -> VersionedTable:
    """Open the table of archive measurements that were past ``table``'s retention on arrival."""
    schema = build_schema(READING, event_date=DateType())
    return VersionedTable.open(table.spark, f"{table.path}/set_aside", schema)


def deduplicate_measurements(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by device, type and time, keeping the one with the greatest value.

    The result is range-partitioned by ``event_date``, so writing it by date needs no extra shuffle.
    """
    # Unlike `max`, `max_by` does not cause Spark to drop the sort before the shuffle.
    max_details = max_by("details", "details").alias("details")
    deduped = _aggregate_by_measurement(_with_details(readings), max_details)
    return deduped.select(*_MEASUREMENT, "details.*", "event_date")


def merge_readings(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` into ``target`` and return the Bronze rows with their ``action``.

    ``source`` must have one row per measurement. A left join and an anti join replace a full outer
    join, whose skewed partitions Spark could not split if a target row had many duplicates.
    """
    is_updated = col("revision") != col("value")
    updates = source.select(*_MEASUREMENT, col("value").alias("revision"))
    existing = target.join(updates, _MEASUREMENT, "left").withColumns(
        {
            "value": when(is_updated, col("revision")).otherwise(col("value")),
            "action": when(is_updated, "updated").otherwise("kept"),
        }
    )
    inserts = source.join(
        target.select(*_MEASUREMENT).distinct(), _MEASUREMENT, "left_anti"
    )
    return existing.select(*BRONZE.names, "action").union(
        _to_new_bronze_rows(inserts, "inserted")
    )


def _to_new_bronze_rows(readings: DataFrame, action: str) -> DataFrame:
    return with_ingest_time(readings).select(*BRONZE.names, lit(action).alias("action"))


def _with_details(readings: DataFrame) -> DataFrame:
    details = struct("value", "building", "floor", "unit").alias("details")
    return readings.select(*_MEASUREMENT, details)


def _aggregate_by_measurement(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per measurement, clustered by date and series.

    A device's rows are kept adjacent in the shuffle so that the repeated names compress well. Hot
    keys are pre-aggregated to avoid sending all their duplicates to one task, so ``aggregates``
    must also be able to combine their own partial results.
    """
    rows, hot_rows, bucket_sizes = split_by_group_size(
        rows, _MEASUREMENT, MAX_GROUP_ROWS, _date_bucket_key()
    )
    if hot_rows is not None:
        rows = rows.unionByName(hot_rows.groupBy(*_MEASUREMENT).agg(*aggregates))
    # A single numeric key sorts much faster than strings with a common prefix.
    series_key = shiftleft(xxhash64("device_id"), 8) + pmod(xxhash64("type"), lit(256))
    partitioned = _range_partition_by_date(
        rows.sortWithinPartitions(series_key), bucket_sizes
    )
    aggregated = partitioned.groupBy(series_key, *_MEASUREMENT, "task").agg(*aggregates)
    return aggregated.select("*", event_date())


def _date_bucket_key() -> Column:
    """Return a bucket key that increases with the date and is constant per device and date."""
    device_bucket = pmod(xxhash64("device_id"), lit(_PARTS_PER_DATE))
    return zeroifnull(period_index("event_time", DAY)) * _PARTS_PER_DATE + device_bucket


def _range_partition_by_date(
    rows: DataFrame, bucket_sizes: Mapping[int, int]
) -> DataFrame:
    """Assign each ``task`` a range of `_date_bucket_key` based on ``bucket_sizes``.

    ``repartitionByRange`` would recompute all rows just to sample them. A bucket's measurements are
    spread evenly between its key and the next, so a range boundary can split a large bucket.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    rows_per_task = min(
        MAX_GROUP_ROWS,
        max(_MIN_TASK_ROWS, math.ceil(sum(bucket_sizes.values()) / cores)),
    )
    starts = _range_starts(bucket_sizes, rows_per_task) or [0.0]
    range_key = _date_bucket_key() + pmod(F.hash(*_MEASUREMENT), lit(2**20)) / 2**20
    bucketizer = Bucketizer(
        splits=[-math.inf, *starts, math.inf], inputCol="place", outputCol="range"
    )
    bucketed = bucketizer.transform(rows.withColumn("place", range_key))
    with_task = bucketed.select(
        *rows.columns, (col("range") - 1).cast("int").alias("task")
    )
    return with_task.repartitionById(len(starts), "task")


def _range_starts(bucket_sizes: Mapping[int, int], rows_per_task: int) -> list[float]:
    """Return the lower bounds of ranges that hold at most ``rows_per_task`` rows each.

    A date that fits in one range is never split.
    """
    starts, capacity = [], 0
    for _, date_buckets in groupby(
        sorted(bucket_sizes), lambda bucket: bucket // _PARTS_PER_DATE
    ):
        sizes = {bucket: bucket_sizes[bucket] for bucket in date_buckets}
        if sum(sizes.values()) > capacity:
            capacity = 0
        for bucket, size in sizes.items():
            starts += (
                bucket + offset / size
                for offset in range(capacity, size, rows_per_task)
            )
            capacity = (capacity - size) % rows_per_task
    return starts


def _materialise_ordered(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch and read them back so each task gets a few short ordered runs."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(rows.sparkSession)}/table"
    schema = store(rows, path).schema
    return read_in_small_splits(
        spark, lambda session: session.read.schema(schema).parquet(path)
    )


def _date_filter(dates: Iterable[str]) -> Column:
    return col("event_date").isin([lit(day).cast("date") for day in dates])


def _read_dates(table: VersionedTable, dates: set[str]) -> DataFrame:
    return read_in_small_splits(
        table.spark, lambda session: replace(table, spark=session).read(dates)
    )


def _find_changed_dates(table: VersionedTable, source: DataFrame) -> set[str]:
    """Return the dates in ``source`` whose row count or value checksums differ from ``table``."""
    source_checksums = _value_checksums_by_date(source)
    target_checksums = _value_checksums_by_date(table.read(source_checksums))
    return {day for day, _ in source_checksums.items() - target_checksums.items()}


def _value_checksums_by_date(rows: DataFrame) -> dict[str, tuple]:
    """Return each date's row count and two checksums of its measurement keys and values."""
    metrics = (
        count("*"),
        checksum([*_MEASUREMENT, "value"]),
        checksum(["value", *_MEASUREMENT]),
    )
    per_date = rows.groupBy("event_date").agg(*metrics)
    formatted = per_date.withColumn("event_date", col("event_date").cast("string"))
    return {row["event_date"]: row[1:] for row in formatted.collect()}


def _find_changed_rows(table: VersionedTable, source: DataFrame) -> DataFrame:
    """Return the measurements in ``source`` that are missing from ``table`` or differ in value."""
    dates = _find_changed_dates(table, source)
    bounds = (col("value").alias(name) for name in ("low", "high"))
    target = _read_dates(table, dates).select(*_MEASUREMENT, *bounds)
    compared = _aggregate_by_measurement(
        _with_details(source.filter(_date_filter(dates))).unionByName(
            target, allowMissingColumns=True
        ),
        first("details", ignorenulls=True).alias("details"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    source_value = col("details.value")
    is_unchanged = source_value.eqNullSafe(col("low")) & source_value.eqNullSafe(
        col("high")
    )
    changed = compared.filter(source_value.isNotNull() & ~is_unchanged)
    return changed.select(*_MEASUREMENT, "details.*", "event_date")


def _quarantine_readings(table: VersionedTable, readings: DataFrame) -> None:
    quarantine = open_quarantine_table(table)
    dates = collect_partitions(
        readings.filter(_date_filter(quarantine.folders)), "event_date"
    )
    rows = readings.filter(~_date_filter(dates))
    if dates:
        combined = readings.filter(_date_filter(dates)).unionByName(
            _read_dates(quarantine, dates)
        )
        rows = rows.union(deduplicate_measurements(combined))
    quarantine.draft(rows, "event_date").publish()
