"""Streaming plans. Each processes all available input in the data folder and returns its table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roomtide.plans.inputs import (
    ARCHIVE_SQL,
    LINES_SQL,
    MESSAGES_SQL,
    READING_SQL,
    read_archived_readings,
    get_job_paths,
    get_sensor_topic,
)
from roomtide.schemas import LINE
from roomtide.sources.catalog import load, table_path
from roomtide.sources.checkpoints import AVAILABLE_NOW_TRIGGER
from roomtide.sources.scratch import create_scratch_folder
from roomtide.sources.storage import Location
from roomtide.sources.tables import AppendTable, read_table
from roomtide.sources.topics import FolderTopic
from roomtide.streaming import (
    alarms,
    anomalies,
    dedupe,
    enrich,
    merges,
    publish,
    sessions,
    windows,
)

# Defines the CTEs `live` (valid and finite) and `on_time`.
_LIVE_SQL = f"""{MESSAGES_SQL},
live AS (SELECT * FROM topic_readings WHERE isfinite(value)),
on_time AS (
    SELECT * FROM live WHERE event_time
    BETWEEN kafka_timestamp - INTERVAL 2 HOUR AND kafka_timestamp + INTERVAL 2 HOUR)"""


def _run_available_now(
    start: Callable[..., StreamingQuery],
    spark: SparkSession,
    output: str | None,
    *sources,
) -> str:
    """Run a streaming query over all available data, and return its output table path."""
    path, checkpoint_path = get_job_paths(spark, output)
    start(
        spark, *sources, path, checkpoint_path, trigger=AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return path


def stream_dedupe(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the on-time readings from the sensor topic."""
    path = _run_available_now(
        dedupe.start_dedupe, spark, output, get_sensor_topic(data_dir)
    )
    return read_table(spark, path)


STREAM_DEDUPE_SQL = f"WITH {_LIVE_SQL} SELECT DISTINCT {READING_SQL} FROM on_time"


def stream_window_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate readings per floor and type in 15-minute tumbling event-time windows."""
    path = _run_available_now(
        windows.start_window_rollup, spark, output, get_sensor_topic(data_dir)
    )
    return read_table(spark, path)


STREAM_WINDOW_ROLLUP_SQL = f"""
WITH {_LIVE_SQL}
SELECT building, floor, type, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
       count(*) AS readings, min(value) AS min_value, avg(value) AS mean_value,
       max(value) AS max_value
FROM on_time GROUP BY ALL"""


def stream_sliding_co2(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate CO2 per building in one-hour windows that slide every ten minutes."""
    path = _run_available_now(
        windows.start_sliding_co2, spark, output, get_sensor_topic(data_dir)
    )
    return read_table(spark, path)


STREAM_SLIDING_CO2_SQL = f"""
WITH {_LIVE_SQL},
spread AS (SELECT *, unnest([0, 10, 20, 30, 40, 50]) AS back FROM on_time WHERE type = 'co2')
SELECT building, time_bucket(INTERVAL 10 MINUTE, event_time) - to_minutes(back) AS window_start,
       count(*) AS readings, avg(value) AS mean_value,
       count(DISTINCT device_id) FILTER (value > 1000) AS high_devices
FROM spread GROUP BY ALL"""


def stream_device_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each device's readings into activity sessions, including the session still open."""
    path = _run_available_now(
        sessions.start_device_sessions, spark, output, get_sensor_topic(data_dir)
    )
    return read_table(spark, path)


STREAM_DEVICE_SESSIONS_SQL = f"""
WITH {_LIVE_SQL},
marked AS (
    SELECT device_id, event_time,
           event_time - lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS pause
    FROM on_time),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 90 MINUTE)
                  OVER (PARTITION BY device_id ORDER BY event_time) AS session_no
    FROM marked)
SELECT device_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS readings
FROM numbered GROUP BY device_id, session_no"""


def stream_current_state_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest reading per device and type into a current-state table."""
    path = _run_available_now(
        merges.start_current_state, spark, output, get_sensor_topic(data_dir)
    )
    return read_table(spark, path)


STREAM_CURRENT_STATE_UPSERT_SQL = f"""
WITH {_LIVE_SQL}
SELECT {READING_SQL}, "partition", "offset", count(*) OVER series AS readings
FROM live WHERE event_time <= kafka_timestamp + INTERVAL 2 HOUR
WINDOW series AS (PARTITION BY device_id, type)
QUALIFY row_number() OVER (series ORDER BY event_time DESC, "partition" DESC, "offset" DESC) = 1"""


def stream_co2_alarms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an event each time a device's CO2 alarm is raised or cleared."""
    path = _run_available_now(
        alarms.start_co2_alarms, spark, output, get_sensor_topic(data_dir)
    )
    return read_table(spark, path)


STREAM_CO2_ALARMS_SQL = f"""
WITH {_LIVE_SQL},
points AS (
    SELECT device_id, event_time, max(value) AS value FROM on_time WHERE type = 'co2' GROUP BY ALL),
decisive AS (
    SELECT device_id, event_time, CASE WHEN value > 1200 THEN 'raised' ELSE 'cleared' END AS change,
           value
    FROM points WHERE value > 1200 OR value < 900)
SELECT * FROM decisive
QUALIFY change <> lag(change, 1, 'cleared') OVER (PARTITION BY device_id ORDER BY event_time)"""


def stream_match_channels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report whether each measurement arrived on time by file, by topic or by both."""
    lines_table = AppendTable(table_path(data_dir, "sensor_lines"), LINE)
    path = _run_available_now(
        merges.start_channel_matching,
        spark,
        output,
        lines_table,
        get_sensor_topic(data_dir),
    )
    return read_table(spark, path)


STREAM_MATCH_CHANNELS_SQL = f"""
WITH {MESSAGES_SQL}, {LINES_SQL},
by_file AS (
    SELECT device_id, type, event_time, min(landed_at) AS file_time FROM file_readings
    WHERE abs(epoch(landed_at - event_time)) <= 21600 GROUP BY ALL),
by_topic AS (
    SELECT device_id, type, event_time, min(kafka_timestamp) AS topic_time FROM topic_readings
    WHERE abs(epoch(kafka_timestamp - event_time)) <= 21600 GROUP BY ALL)
SELECT *, CASE WHEN topic_time IS NULL THEN 'file' WHEN file_time IS NULL THEN 'topic'
               ELSE 'both' END AS seen_in
FROM by_file FULL JOIN by_topic USING (device_id, type, event_time)"""


def stream_enrich_with_registry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich each reading from the topic with device registry attributes."""
    registry_df = load(spark, data_dir, "device_registry")
    path = _run_available_now(
        enrich.start_enrichment, spark, output, get_sensor_topic(data_dir), registry_df
    )
    return AppendTable(path, enrich.ENRICHED).read(spark)


STREAM_ENRICH_WITH_REGISTRY_SQL = f"""
WITH {_LIVE_SQL}
SELECT topic, "partition", "offset", live.device_id, type, value, event_time,
       d.device_id IS NOT NULL AS listed, model, d.building AS registered_building,
       d.floor AS registered_floor,
       listed AND coalesce(event_time >= installed_at AT TIME ZONE 'UTC', TRUE)
              AND coalesce(event_time < retired_at AT TIME ZONE 'UTC', TRUE) AS in_service
FROM live LEFT JOIN device_registry d ON live.device_id = d.device_id"""


def stream_anomaly_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each topic reading against its sensor's hour-of-day profile, fitted on the archive."""
    output_dir = output or create_scratch_folder(spark)
    profiles_path = f"{output_dir}/profiles"
    if not Location(spark, profiles_path).exists():
        anomalies.fit_profiles(read_archived_readings(spark, data_dir), profiles_path)
    path = _run_available_now(
        anomalies.start_anomaly_scores,
        spark,
        output_dir,
        get_sensor_topic(data_dir),
        profiles_path,
    )
    return AppendTable(path, anomalies.SCORED).read(spark)


STREAM_ANOMALY_SCORES_SQL = f"""
WITH {ARCHIVE_SQL}, {_LIVE_SQL},
centred AS (
    SELECT device_id, type, hour(event_time) AS hour, value,
           median(value) OVER (PARTITION BY device_id, type, hour(event_time)) AS expected
    FROM readings),
profiles AS (
    SELECT device_id, type, hour, expected, median(abs(value - expected)) AS mad
    FROM centred GROUP BY ALL HAVING count(*) >= 10)
SELECT "partition", "offset", device_id, type, value, event_time, expected,
       abs(value - expected) / (1.4826 * mad + 0.01) AS score, score > 5 AS unusual
FROM (SELECT *, hour(event_time) AS hour FROM live)
LEFT JOIN profiles USING (device_id, type, hour)"""


def migrate_topic(
    spark: SparkSession, data_dir: str, output: str | None = None, partitions: int = 12
) -> DataFrame:
    """Migrate the sensor topic to one with more partitions and corrected keys, and read it back."""
    log_path, checkpoint_path = get_job_paths(spark, output)
    target_topic = FolderTopic(log_path, partitions=partitions)
    topics = get_sensor_topic(data_dir), target_topic
    publish.start_migration(
        spark, *topics, checkpoint_path, trigger=AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    messages_df = target_topic.read(spark, headers=True)
    columns = "key", "value", "timestamp", "partition", "offset", "headers"
    return publish.with_source_position(messages_df.select(*columns))
