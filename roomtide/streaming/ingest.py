"""Streaming ingestion of files into Bronze and messages into Silver.

Both jobs are stateless and shuffle-free, append each valid reading exactly once across restarts,
and never fail on a bad record. Each job needs its own checkpoint directory.
"""

from dataclasses import replace
from itertools import count
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType

from roomtide.functions.rules import DEFAULT_RULES, Rules
from roomtide.operators.layers import (
    revalidate_quarantined,
    validate_messages,
    to_bronze,
    to_silver,
)
from roomtide.schemas import QUARANTINE, SILVER, build_schema
from roomtide.sources.checkpoints import PROCESSING_TIME_TRIGGER, Trigger
from roomtide.sources.landing import stream_landing_files
from roomtide.sources.storage import Location
from roomtide.sources.tables import ROUTE, AppendTable, bronze_table, silver_table
from roomtide.sources.topics import Topic


def start_files_to_bronze(
    spark: SparkSession,
    folder: str,
    table_path: str,
    checkpoint: str,
    *,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    table_format: str = "parquet",
    rules: Rules = DEFAULT_RULES,
    **source_options: str,
) -> StreamingQuery:
    """Append the valid readings from every JSON Lines file in ``folder`` to Bronze.

    Files already present at the first start are ingested too. A file recorded in the checkpoint
    is never read again, even if it is rewritten; use `start_reprocessing` to reload it.
    """
    readings = to_bronze(stream_landing_files(spark, folder, **source_options), rules)
    return bronze_table(table_path, table_format).append_stream(
        readings, checkpoint, trigger
    )


class Reprocessing(NamedTuple):
    """A reprocessing query and the paths needed to resume it with `start_files_to_bronze`."""

    query: StreamingQuery
    table_path: str
    checkpoint: str


def start_reprocessing(
    spark: SparkSession, folder: str, table_path: str, checkpoint: str, **settings
) -> Reprocessing:
    """Reprocess every file in ``folder`` into a new table with a new checkpoint.

    The new paths are the given ones with the first unused suffix: ``-load2``, ``-load3`` and so
    on. The original table is left unchanged, so the two can be compared before readers cut over.
    ``settings`` are passed to `start_files_to_bronze`.
    """
    base_paths = [path.rstrip("/") for path in (table_path, checkpoint)]
    candidates = (
        [f"{base}-load{load_no}" for base in base_paths] for load_no in count(2)
    )
    new_paths = next(
        paths
        for paths in candidates
        if not any(Location(spark, p).exists() for p in paths)
    )
    return Reprocessing(
        start_files_to_bronze(spark, folder, *new_paths, **settings), *new_paths
    )


def start_messages_to_silver(
    spark: SparkSession,
    topic: Topic,
    table_path: str,
    checkpoint: str,
    *,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    table_format: str = "parquet",
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append valid messages from ``topic`` to Silver, with partition, offset and raw payload."""
    readings = to_silver(topic.subscribe(spark, checkpoint), rules)
    return silver_table(table_path, table_format).append_stream(
        readings, checkpoint, trigger
    )


class ScreenedTables(NamedTuple):
    """The Silver and quarantine tables written by `start_silver_with_quarantine`."""

    silver: AppendTable
    quarantine: AppendTable

    @classmethod
    def at(cls, path: str, table_format: str = "parquet") -> "ScreenedTables":
        return cls(
            AppendTable(path, SILVER, table_format, route="silver"),
            AppendTable(path, QUARANTINE, table_format, route="quarantine"),
        )


def start_silver_with_quarantine(
    spark: SparkSession,
    topic: Topic,
    path: str,
    checkpoint: str,
    *,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    table_format: str = "parquet",
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Like `start_messages_to_silver`, but quarantine rejected messages with reason and raw bytes.

    Both tables are committed in one atomic write, so every message is always in exactly one.
    """
    tables = ScreenedTables.at(path, table_format)
    is_valid = col("reason").isNull()
    routed = validate_messages(topic.subscribe(spark, checkpoint), rules).withColumns(
        {
            ROUTE: when(is_valid, tables.silver.route).otherwise(
                tables.quarantine.route
            ),
            "raw_json": when(is_valid, col("raw_json")),
            "payload": when(~is_valid, col("raw_json").cast("binary")),
        }
    )
    return tables.silver.append_stream(routed, checkpoint, trigger)


def start_quarantine_replay(
    spark: SparkSession,
    quarantine: AppendTable,
    table_path: str,
    checkpoint: str,
    *,
    rules: Rules,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Revalidate each quarantined message against relaxed ``rules``, once per checkpoint.

    Messages that pass go to a separate Silver table with their original lineage. The topic is not
    read, so replay still works after its retention period has expired.
    """
    with_keys = replace(
        quarantine, schema=build_schema(QUARANTINE, kafka_key=StringType())
    )
    readings = revalidate_quarantined(with_keys.read_stream(spark), rules)
    return silver_table(table_path, quarantine.format).append_stream(
        readings, checkpoint, trigger
    )
