"""A streaming sink for mutable tables that commits one table version per micro-batch."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roomtide.sources.checkpoints import Trigger, validate_checkpoint
from roomtide.sources.live_tables import LIVE_TABLES, LiveTable
from roomtide.sources.versioned import VersionedTable

# Takes the current table version and a micro-batch, and returns the next, uncommitted version.
Update = Callable[[VersionedTable, DataFrame], VersionedTable]


def start_updates(
    stream: DataFrame,
    update: Update,
    schema: StructType,
    path: str,
    checkpoint: str,
    trigger: Trigger,
    **notes: Any,
) -> StreamingQuery:
    """Apply every micro-batch of ``stream`` to the table at ``path`` exactly once.

    The batch ID is committed atomically with the data, so a batch replayed after a restart is
    skipped. ``notes`` are stored as metadata on a new table and must match on an existing one.
    """
    spark = stream.sparkSession
    table = VersionedTable.open(spark, path, schema)
    validate_checkpoint(spark, checkpoint, path, table.notes.get("batch", -1))
    if "batch" not in table.notes:
        table = table.publish(batch=-1, **notes)
    if any(table.notes.get(key) != value for key, value in notes.items()):
        raise ValueError(f"{path} was written by another kind of job")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal table
        if batch_id > table.notes["batch"]:
            table = update(replace(table, spark=batch.sparkSession), batch).publish(
                batch=batch_id
            )

    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint).start()


def start_live_tables(
    stream: DataFrame,
    update: Update,
    tables: Sequence[LiveTable],
    path: str,
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Like `start_updates`, for an ``update`` that writes to ``tables`` (main table first)."""
    metadata = {LIVE_TABLES: [asdict(table) for table in tables]}
    return start_updates(
        stream, update, StructType(), path, checkpoint, trigger, **metadata
    )


def start_incremental_aggregation(
    stream: DataFrame, table: LiveTable, path: str, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    """Incrementally aggregate ``stream`` into ``table``. The result is independent of row order."""

    def update(version: VersionedTable, batch: DataFrame) -> VersionedTable:
        return table.add(version, table.combined(batch))

    projected = stream.select(*table.schema.names)
    return start_live_tables(projected, update, [table], path, checkpoint, trigger)
