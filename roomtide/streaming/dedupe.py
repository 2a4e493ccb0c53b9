"""Streaming deduplication of resent readings."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampType

from roomtide.functions.clock import DAY, HOUR, period_index
from roomtide.functions.rules import DEFAULT_RULES, Rules
from roomtide.schemas import POSITION, READING, build_schema
from roomtide.sources.checkpoints import PROCESSING_TIME_TRIGGER, Trigger
from roomtide.sources.live_tables import LiveTable, partition_by_period
from roomtide.sources.scratch import cached
from roomtide.sources.topics import Topic
from roomtide.sources.versioned import VersionedTable, collect_partitions
from roomtide.streaming.feeds import (
    DEFAULT_LATENESS,
    LatenessTolerance,
    stream_valid_readings,
)
from roomtide.streaming.updates import start_live_tables

_PARTITION_S = 4 * HOUR
_READING_WITH_LINEAGE = build_schema(READING, POSITION, kafka_timestamp=TimestampType())

UNIQUE_READINGS = LiveTable(
    "unique", READING.simpleString(), partition_by_period("event_time", _PARTITION_S)
)
LATE_READINGS = LiveTable(
    "set_aside",
    _READING_WITH_LINEAGE.simpleString(),
    partition_by_period("kafka_timestamp", DAY),
)


def start_dedupe(
    spark: SparkSession,
    topic: Topic,
    path: str,
    checkpoint: str,
    *,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    lateness: LatenessTolerance = DEFAULT_LATENESS,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append deduplicated on-time readings, and route late or early ones to ``set_aside``.

    The stored readings are the only state, so a duplicate is detected however long after the
    original it is consumed. A batch is compared only with the event-time partitions it overlaps.
    """
    readings = stream_valid_readings(spark, topic, checkpoint, rules).select(
        *_READING_WITH_LINEAGE.names
    )
    update = partial(_deduplicate_and_append, lateness=lateness)
    return start_live_tables(
        readings, update, [UNIQUE_READINGS, LATE_READINGS], path, checkpoint, trigger
    )


def read_overlapping_partitions(
    version: VersionedTable, readings: DataFrame
) -> DataFrame:
    """Read the event-time partitions of `UNIQUE_READINGS` that overlap ``readings``."""
    partitions = collect_partitions(
        readings.withColumn("block", period_index("event_time", _PARTITION_S)), "block"
    )
    return UNIQUE_READINGS.pieces(
        version, lambda partition: str(partition) in partitions
    )


def null_safe_anti_join(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` with no match in ``stored`` on ``keys``. Nulls compare equal.

    The stored rows are prefiltered with a semi join, so a small batch never shuffles them.
    """
    conditions = [col(f"batch.{key}").eqNullSafe(col(f"stored.{key}")) for key in keys]
    matched = stored.alias("stored").join(batch.alias("batch"), conditions, "left_semi")
    return batch.alias("batch").join(matched, conditions, "left_anti")


def _deduplicate_and_append(
    version: VersionedTable, batch: DataFrame, lateness: LatenessTolerance
) -> VersionedTable:
    with cached(batch):
        on_time = batch.filter(lateness.on_time()).select(*READING.names)
        new_rows = null_safe_anti_join(
            on_time.distinct(),
            read_overlapping_partitions(version, on_time),
            READING.names,
        )
        return LATE_READINGS.add(
            UNIQUE_READINGS.add(version, new_rows), batch.filter(~lateness.on_time())
        )
