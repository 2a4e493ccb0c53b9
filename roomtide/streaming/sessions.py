"""Sessionisation of readings into the periods when each device was online."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomtide.functions.clock import DAY, MINUTE, period_index
from roomtide.functions.rules import DEFAULT_RULES, Rules
from roomtide.functions.summaries import count_readings
from roomtide.sources.checkpoints import PROCESSING_TIME_TRIGGER, Trigger
from roomtide.sources.live_tables import LiveTable, partition_by_period
from roomtide.sources.topics import Topic
from roomtide.sources.versioned import VersionedTable
from roomtide.streaming.feeds import (
    DEFAULT_LATENESS,
    LatenessTolerance,
    stream_valid_readings,
)
from roomtide.streaming.updates import start_live_tables

_SESSION_SCHEMA = (
    "device_id string, started_at timestamp, ended_at timestamp, readings long"
)

# Merges a device's sessions that overlap or are at most max_pause_s apart.
_MERGE_SESSIONS_SQL = """
WITH reached AS (
    SELECT *, max(ended_at) OVER (
        PARTITION BY device_id ORDER BY started_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS online_until
    FROM {{rows}}),
numbered AS (
    SELECT *, count_if(unix_seconds(started_at) - unix_seconds(online_until) > {max_pause_s})
        OVER (PARTITION BY device_id ORDER BY started_at) AS session_no
    FROM reached)
SELECT device_id, min(started_at) AS started_at, max(ended_at) AS ended_at,
       sum(readings) AS readings
FROM numbered GROUP BY device_id, session_no"""


def start_device_sessions(
    spark: SparkSession,
    topic: Topic,
    path: str,
    checkpoint: str,
    *,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    max_pause_s: int = 90 * MINUTE,
    lateness: LatenessTolerance = DEFAULT_LATENESS,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain one row per device session. A gap longer than ``max_pause_s`` starts a new session.

    Spark's session windows emit a session only after it closes, so they cannot show which devices
    are online now. Instead, each batch appends partial sessions that are merged with the stored
    ones. The result is independent of arrival order.
    """
    merge_sql = _MERGE_SESSIONS_SQL.format(max_pause_s=max_pause_s)
    sessions = LiveTable(
        "sessions", _SESSION_SCHEMA, partition_by_period("started_at", DAY), merge_sql
    )

    def update(version: VersionedTable, batch: DataFrame) -> VersionedTable:
        # Readings in the same max_pause_s time bucket always share a session, so pre-aggregation
        # reduces even the busiest device to a few rows before the shuffle.
        partial_sessions = batch.groupBy(
            "device_id", period_index("event_time", max_pause_s).alias("no")
        ).agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count_readings(),
        )
        return sessions.add(version, sessions.combined(partial_sessions))

    readings = stream_valid_readings(spark, topic, checkpoint, rules).filter(
        lateness.on_time()
    )
    event_times = readings.select("device_id", "event_time")
    return start_live_tables(event_times, update, [sessions], path, checkpoint, trigger)
