"""Live tables built from order-independent aggregations, so late rows can always be merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from roomtide.functions.clock import DAY, HOUR, event_date
from roomtide.functions.rules import DEFAULT_RULES, Rules
from roomtide.functions.summaries import merge_value_stats, count_readings, value_stats
from roomtide.operators.lines import parse_json_lines
from roomtide.operators.messages import decode_messages
from roomtide.operators.validation import is_finite, filter_valid_readings
from roomtide.schemas import READING, SERIES_KEYS
from roomtide.sources.checkpoints import PROCESSING_TIME_TRIGGER, Trigger
from roomtide.sources.live_tables import (
    LiveTable,
    aggregate_by_keys,
    partition_by_period,
)
from roomtide.sources.tables import AppendTable
from roomtide.sources.topics import Topic
from roomtide.sources.versioned import VersionedTable, upsert
from roomtide.streaming.feeds import (
    DEFAULT_LATENESS,
    LatenessTolerance,
    stream_valid_readings,
)
from roomtide.streaming.updates import start_incremental_aggregation, start_updates

# Field order matters: the first three determine which reading is the latest.
_LATEST_READING_FIELDS = (
    "event_time",
    "partition",
    "offset",
    "building",
    "floor",
    "value",
    "unit",
)

CURRENT_STATE = LiveTable(
    "state",
    "device_id string, type string, readings long, newest struct<event_time: timestamp,"
    " partition: int, offset: long, building: string, floor: int, value: double, unit: string>",
    combine=aggregate_by_keys(
        SERIES_KEYS, readings="sum(readings)", newest="max(newest)"
    ),
    view=f"SELECT {', '.join(READING.names)}, `partition`, `offset`, readings"
    " FROM (SELECT *, newest.* FROM {rows})",
)

MATCHES = LiveTable(
    "matches",
    "device_id string, type string, event_time timestamp,"
    " file_time timestamp, topic_time timestamp",
    partition_by_period("event_time", DAY),
    aggregate_by_keys(
        [*SERIES_KEYS, "event_time"],
        file_time="min(file_time)",
        topic_time="min(topic_time)",
    ),
    "SELECT *, CASE WHEN topic_time IS NULL THEN 'file' WHEN file_time IS NULL THEN 'topic'"
    " ELSE 'both' END AS seen_in FROM {rows}",
)


def start_current_state(
    spark: SparkSession,
    topic: Topic,
    path: str,
    checkpoint: str,
    *,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    lateness: LatenessTolerance = DEFAULT_LATENESS,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain the latest reading and the reading count for each device and type.

    Readings future-dated beyond the tolerance are dropped, since they would mask later updates.
    """
    readings = stream_valid_readings(spark, topic, checkpoint, rules).filter(
        lateness.not_early()
    )
    updates = readings.withColumns(
        {"readings": lit(1), "newest": struct(*_LATEST_READING_FIELDS)}
    )
    return start_incremental_aggregation(
        updates, CURRENT_STATE, path, checkpoint, trigger
    )


def start_daily_summary(
    spark: SparkSession,
    bronze: AppendTable,
    path: str,
    checkpoint: str,
    *,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    **source_options: str,
) -> StreamingQuery:
    """Keep figures per building, type and day, reading only what was appended to Bronze since."""
    keys = ["building", "type", "event_date"]
    last_ingest_col = "last_ingest_time"
    merge_exprs = [F.sum("readings").alias("readings"), *merge_value_stats()]
    merge_exprs.append(F.max(last_ingest_col).alias(last_ingest_col))

    def summarise(df: DataFrame) -> DataFrame:
        agg_exprs = (
            count_readings(),
            *value_stats(),
            F.max("ingest_time").alias(last_ingest_col),
        )
        return df.groupBy("building", "type", event_date()).agg(*agg_exprs)

    def update(table: VersionedTable, batch: DataFrame) -> VersionedTable:
        return upsert(table, summarise(batch), keys, merge_exprs, "event_date")

    readings = bronze.read_stream(spark, **source_options).filter(is_finite())
    return start_updates(
        readings, update, summarise(readings).schema, path, checkpoint, trigger
    )


def start_channel_matching(
    spark: SparkSession,
    lines: AppendTable,
    topic: Topic,
    path: str,
    checkpoint: str,
    *,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    tolerance_s: int = 6 * HOUR,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Track each measurement's earliest on-time arrival on the file and topic channels.

    A stream-stream outer join would delay unmatched rows until the watermark passed and would fan
    out on duplicates. Taking the earliest arrival per channel over the union of both streams
    avoids both problems, and either stream may run arbitrarily far ahead of the other.
    """
    keys = [*SERIES_KEYS, "event_time"]
    lateness = LatenessTolerance(tolerance_s)

    def select_arrivals(
        records: DataFrame, arrival_col: str, output_col: str
    ) -> DataFrame:
        on_time = filter_valid_readings(records, rules).filter(
            lateness.on_time(arrival_col)
        )
        return on_time.select(*keys, col(arrival_col).alias(output_col))

    file_arrivals = select_arrivals(
        parse_json_lines(lines.read_stream(spark)), "landed_at", "file_time"
    )
    messages = decode_messages(topic.subscribe(spark, checkpoint))
    topic_arrivals = select_arrivals(messages, "kafka_timestamp", "topic_time")
    arrivals = file_arrivals.unionByName(topic_arrivals, allowMissingColumns=True)
    return start_incremental_aggregation(arrivals, MATCHES, path, checkpoint, trigger)
