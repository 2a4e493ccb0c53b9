"""Compact a streaming table's small files into a date-partitioned table with a few large ones.

The streaming table is never modified, so its writer and readers are unaffected. Archive merges and
retention apply to the date-partitioned table.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    pmod,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from roomtide.functions.clock import event_date
from roomtide.sources.storage import Location
from roomtide.sources.tables import AppendTable
from roomtide.sources.versioned import (
    VersionedTable,
    rebalance_for_write,
    collect_partitions,
)

TARGET_FILE_BYTES = 256 * 2**20


class CompactionError(RuntimeError):
    """Raised when compaction would lose or duplicate rows. Nothing is published."""


def copy_by_date(rows: DataFrame, path: str) -> VersionedTable:
    """Return the date-partitioned table at ``path``, creating it from ``rows`` if it is missing."""
    with_date = rows.select("*", event_date())
    table = VersionedTable.open(rows.sparkSession, path, with_date.schema)
    if table.number >= 0:
        return table
    return table.draft(
        rebalance_for_write(with_date, "event_date"), "event_date"
    ).publish()


def compact(
    spark: SparkSession,
    source: AppendTable,
    path: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> VersionedTable:
    """Incrementally compact ``source`` into the date-partitioned table at ``path`` and return it.

    Each run processes the rows ingested since the previous run and rewrites only their partitions.
    The result is published only if every partition reads back with the expected count and checksum.
    """
    rows = source.read(spark).select("*", event_date())
    table = VersionedTable.open(spark, path, rows.schema)
    if table.folders and "source_rows" not in table.notes:
        raise CompactionError(f"{path} holds rows that compaction did not put there")

    watermark_us = table.notes.get("source_until_us")
    is_new = lit(True)
    if watermark_us is not None:
        is_new = col("ingest_time") > timestamp_micros(lit(watermark_us))
    total_count, new_count, max_ingest_us = rows.select(
        F.count("*"), count_if(is_new), unix_micros(F.max("ingest_time"))
    ).first()
    if total_count - new_count != table.notes.get("source_rows", 0):
        raise CompactionError(
            f"the rows of {source.path} that were compacted before have changed"
        )
    if not new_count:
        return table

    pending = rows.filter(is_new)
    if table.folders:
        pending = pending.unionByName(
            table.read(collect_partitions(pending, "event_date"))
        )
    row_bytes = Location(spark, source.path).size() / total_count
    draft = _draft_compacted(
        table, pending, _checksums_by_date(pending), row_bytes, target_file_bytes
    )
    return draft.publish(source_rows=total_count, source_until_us=max_ingest_us)


def compact_in_place(
    spark: SparkSession, path: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> VersionedTable:
    """Rewrite the date partitions that have more files than their size requires."""
    table = VersionedTable.open(spark, path)
    partition_sizes = {}
    for date in table.folders:
        folder = Location(spark, table.folder_of(date))
        if folder.file_count() > math.ceil((size := folder.size()) / target_file_bytes):
            partition_sizes[date] = size
    if not partition_sizes:
        return table
    fragmented = table.read(partition_sizes)
    expected = _checksums_by_date(fragmented)
    row_bytes = sum(partition_sizes.values()) / sum(
        n_rows for n_rows, _ in expected.values()
    )
    return _draft_compacted(
        table, fragmented, expected, row_bytes, target_file_bytes
    ).publish()


def checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum of ``columns`` that is independent of row order."""
    return F.sum(xxhash64(*columns).cast("decimal(20,0)"))


def _draft_compacted(
    table: VersionedTable,
    pending: DataFrame,
    expected: Mapping[str, tuple],
    row_bytes: float,
    target_file_bytes: int,
) -> VersionedTable:
    """Create a draft of ``table`` in which ``pending`` overwrites its date partitions.

    The draft is validated against ``expected``, the result of `_checksums_by_date` for ``pending``.
    """
    spark = table.spark
    rows_per_file = target_file_bytes / row_bytes
    file_counts = {
        date: math.ceil(n_rows / rows_per_file)
        for date, (n_rows, _) in expected.items()
    }
    draft = table.draft(_deal_into_files(pending, file_counts), "event_date")

    # Small files inflate the row size estimate, so a split partition may actually fit in one file.
    to_coalesce = {
        date: 1
        for date, count in file_counts.items()
        if count > 1
        and Location(spark, draft.folder_of(date)).size() <= target_file_bytes
    }
    if to_coalesce:
        draft = draft.draft(
            _deal_into_files(draft.read(to_coalesce), to_coalesce), "event_date"
        )

    if _checksums_by_date(draft.read(expected)) != expected:
        raise CompactionError(
            f"the files written below {table.path} do not match their source"
        )
    return draft


def _checksums_by_date(rows: DataFrame) -> dict[str, tuple]:
    """Return the row count and checksum for each date."""
    per_date = rows.groupBy("event_date").agg(F.count("*"), checksum(rows.columns))
    formatted = per_date.withColumn("event_date", col("event_date").cast("string"))
    return {date: (n_rows, digest) for date, n_rows, digest in formatted.collect()}


def _deal_into_files(rows: DataFrame, file_counts: Mapping[str, int]) -> DataFrame:
    """Repartition to one task per output file, spreading each date's rows evenly over its files."""
    *offsets, n_tasks = accumulate(file_counts.values(), initial=0)
    # Safe to broadcast: one row per date partition, and already in driver memory.
    file_plan = rows.sparkSession.createDataFrame(
        pa.table(
            {
                "event_date": list(file_counts),
                "_files": list(file_counts.values()),
                "_first": offsets,
            }
        )
    ).withColumn("event_date", col("event_date").cast("date"))
    partition_id = col("_first") + pmod("_draw", "_files")
    return (
        rows.withColumn("_draw", xxhash64(*rows.columns, spark_partition_id()))
        .join(broadcast(file_plan), "event_date")
        .repartitionById(n_tasks, partition_id.cast("int"))
        .select(*rows.columns)
        .sortWithinPartitions("event_date", "device_id", "type", "event_time")
    )
