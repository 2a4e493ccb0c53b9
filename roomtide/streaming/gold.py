"""The Gold layer: hourly aggregates of deduplicated readings."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, every, lit, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from roomtide.functions.clock import DAY, event_hour
from roomtide.functions.rules import DEFAULT_RULES, Rules
from roomtide.functions.summaries import MERGE_STATS_EXPRS, value_stats
from roomtide.operators.layers import union_layers
from roomtide.operators.validation import is_finite
from roomtide.schemas import FLOOR_KEYS, READING
from roomtide.sources.checkpoints import (
    AVAILABLE_NOW_TRIGGER,
    PROCESSING_TIME_TRIGGER,
    Trigger,
)
from roomtide.sources.live_tables import (
    LiveTable,
    aggregate_by_keys,
    partition_by_period,
)
from roomtide.sources.scratch import cached
from roomtide.sources.tables import AppendTable, bronze_table, silver_table
from roomtide.sources.topics import Topic
from roomtide.sources.versioned import VersionedTable
from roomtide.streaming.dedupe import UNIQUE_READINGS, read_overlapping_partitions
from roomtide.streaming.ingest import start_files_to_bronze, start_messages_to_silver
from roomtide.streaming.updates import start_live_tables

_HOUR_KEYS = (*FLOOR_KEYS, "type", "unit", "hour_start")
_COUNT_COLUMNS = ("bronze_rows", "silver_rows", "readings", "devices")

GOLD = LiveTable(
    "gold",
    "building string, floor int, type string, unit string, hour_start timestamp, bronze_rows long,"
    " silver_rows long, readings long, devices long, min_value double, mean_value double,"
    " max_value double",
    partition_by_period("hour_start", DAY),
    aggregate_by_keys(
        _HOUR_KEYS,
        **{name: f"sum({name})" for name in _COUNT_COLUMNS} | MERGE_STATS_EXPRS,
    ),
)


class LayerQueries(NamedTuple):
    bronze: StreamingQuery
    silver: StreamingQuery
    gold: StreamingQuery


def start_gold(
    spark: SparkSession,
    bronze: AppendTable,
    silver: AppendTable,
    path: str,
    checkpoint: str,
    *,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Maintain aggregates per floor, type, unit and hour over the finite Bronze and Silver rows.

    Distinct readings are also stored, in the table's ``unique`` route, so duplicates are detected
    however late they arrive. Only readings not yet stored there contribute to the statistics.
    """
    readings = union_layers(
        bronze.read_stream(spark), silver.read_stream(spark)
    ).filter(is_finite())
    return start_live_tables(
        readings, _update_gold, [GOLD, UNIQUE_READINGS], path, checkpoint, trigger
    )


def start_all_layers(
    spark: SparkSession,
    folder: str,
    topic: Topic,
    lake_root: str,
    checkpoint_root: str,
    *,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    rules: Rules = DEFAULT_RULES,
) -> LayerQueries:
    """Start the queries that load files into Bronze, messages into Silver, and both into Gold.

    Each layer uses a subdirectory named after it under ``lake_root`` and ``checkpoint_root``. With
    the available-now trigger, Gold starts after the other two queries have terminated.
    """
    bronze_paths, silver_paths, gold_paths = (
        (f"{lake_root}/{name}", f"{checkpoint_root}/{name}")
        for name in LayerQueries._fields
    )
    queries = [
        start_files_to_bronze(
            spark, folder, *bronze_paths, trigger=trigger, rules=rules
        )
    ]
    try:
        queries.append(
            start_messages_to_silver(
                spark, topic, *silver_paths, trigger=trigger, rules=rules
            )
        )
        if trigger == AVAILABLE_NOW_TRIGGER:
            for query in queries:
                query.awaitTermination()
        tables = bronze_table(bronze_paths[0]), silver_table(silver_paths[0])
        return LayerQueries(
            *queries, start_gold(spark, *tables, *gold_paths, trigger=trigger)
        )
    except BaseException:
        for query in queries:
            query.stop()
        raise


def _update_gold(version: VersionedTable, batch: DataFrame) -> VersionedTable:
    with cached(batch.select(*READING.names, "source")) as incoming:
        with cached(
            _count_arrivals(incoming, read_overlapping_partitions(version, incoming))
        ) as arrival_counts:
            version = GOLD.add(
                version, GOLD.combined(_compute_hourly_increments(arrival_counts))
            )
            return UNIQUE_READINGS.add(
                version, arrival_counts.filter("is_new").select(*READING.names)
            )


def _count_arrivals(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Count each reading's incoming Bronze and Silver rows, and flag whether it ``is_new``.

    Stored readings are prefiltered to the incoming devices and hours, so a small batch never
    shuffles them. Rows that pass the filter through a hash collision do not affect any aggregate.
    """
    device_hour_hash = xxhash64("device_id", event_hour()).alias("visit")
    source = col("source")
    candidates = stored.select("*", device_hour_hash).join(
        incoming.select(device_hour_hash).distinct(), "visit", "left_semi"
    )
    return (
        incoming.union(candidates.select(*READING.names, lit("stored")))
        .groupBy(*READING.names)
        .agg(
            count_if(source == "bronze").alias("bronze_rows"),
            count_if(source == "silver").alias("silver_rows"),
            every(source != "stored").alias("is_new"),
        )
    )


def _compute_hourly_increments(arrival_counts: DataFrame) -> DataFrame:
    """Compute increments per device and hour, counting a device only if all its readings are new."""
    return (
        arrival_counts.select("*", event_hour())
        .groupBy(*_HOUR_KEYS, "device_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("bronze_rows", "silver_rows")),
            count_if("is_new").alias("readings"),
            every("is_new").cast("long").alias("devices"),
            *value_stats(when(col("is_new"), col("value"))),
        )
        .filter(col("bronze_rows") + col("silver_rows") > 0)
    )
