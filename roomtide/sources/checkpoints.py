"""Streaming triggers and checkpoint validation."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from roomtide.sources.storage import Location

Trigger = Mapping[str, object]

PROCESSING_TIME_TRIGGER: Trigger = {"processingTime": "0 seconds"}
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}


def every(interval: str) -> Trigger:
    """Return a trigger that runs one batch per ``interval``. Longer intervals write fewer files."""
    return {"processingTime": interval}


class CheckpointMismatchError(RuntimeError):
    """The checkpoint does not match the table, so the job would skip or repeat batches."""


def validate_checkpoint(
    spark: SparkSession, checkpoint: str, table: str, last_batch: int
) -> None:
    """Raise if the checkpoint does not match ``last_batch``, the last batch ID in ``table``.

    A sink detects replayed batches by batch ID alone. A new checkpoint restarts at 0, so an
    existing table would treat its first batches as replays and silently drop them.
    """
    folder = Location(spark, checkpoint)
    committed = (folder / "commits").last_number()
    started = (folder / "offsets").last_number()
    if not committed <= last_batch <= started:
        raise CheckpointMismatchError(
            f"{table} holds {last_batch + 1} batches but {checkpoint} has written "
            f"{committed + 1}; use the table's own checkpoint, or reprocess into a new table"
        )
