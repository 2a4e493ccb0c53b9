"""Plans for ingesting readings into Bronze and Silver and inspecting those tables.

For plans that record the processing time, the equivalent SQL omits ``ingest_time``.
"""

from pyspark.sql import DataFrame, SparkSession

from roomtide.functions.clock import HOUR, period_start
from roomtide.functions.rules import Rules
from roomtide.maintenance.backfill import backfill_bronze
from roomtide.operators.layers import to_silver
from roomtide.operators.messages import decode_messages
from roomtide.operators.reads import (
    latest_ingested,
    read_latest_ingested,
    with_global_position,
    preview,
)
from roomtide.operators.validation import filter_valid_readings
from roomtide.plans.inputs import (
    ARCHIVE_SQL,
    CLOCK_TIME_SQL,
    IN_RANGE_SQL,
    LAYERS_SQL,
    LINEAGE_SQL,
    MEASUREMENT_SQL,
    MESSAGES_SQL,
    READING_SQL,
    SAMPLES_SQL,
    VALID_SQL,
    get_job_paths,
    get_sensor_topic,
)
from roomtide.schemas import SERIES_KEYS, WIRE
from roomtide.sources.catalog import load, table_path
from roomtide.sources.checkpoints import AVAILABLE_NOW_TRIGGER
from roomtide.sources.scratch import create_scratch_folder
from roomtide.sources.tables import bronze_table, silver_table
from roomtide.sources.topics import FolderTopic
from roomtide.streaming.ingest import (
    ScreenedTables,
    start_messages_to_silver,
    start_quarantine_replay,
    start_silver_with_quarantine,
)
from roomtide.streaming.publish import publish_samples

# Also accepts UTC offsets with a colon, such as +02:00.
WITH_COLON_ZONES = Rules(extra_time_patterns=("yyyy-MM-dd'T'HH:mm:ssXXX",))


def messages_to_silver(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all available messages from the sensor topic into Silver, and return the table."""
    silver_path, checkpoint_path = get_job_paths(spark, output)
    topic = get_sensor_topic(data_dir)
    query = start_messages_to_silver(
        spark, topic, silver_path, checkpoint_path, trigger=AVAILABLE_NOW_TRIGGER
    )
    query.awaitTermination()
    return silver_table(silver_path).read(spark)


MESSAGES_TO_SILVER_SQL = f"""
WITH {MESSAGES_SQL} SELECT {READING_SQL}, {LINEAGE_SQL} FROM topic_readings"""


def quarantine_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the sensor topic into Silver and quarantine tables, and return quarantined rows."""
    path, checkpoint_path = get_job_paths(spark, output)
    topic = get_sensor_topic(data_dir)
    query = start_silver_with_quarantine(
        spark, topic, path, checkpoint_path, trigger=AVAILABLE_NOW_TRIGGER
    )
    query.awaitTermination()
    return ScreenedTables.at(path).quarantine.read(spark)


QUARANTINE_MESSAGES_SQL = f"""
WITH {MESSAGES_SQL}
SELECT topic, "partition", "offset", kafka_timestamp,
       CASE WHEN payload IS NULL THEN 'no_payload'
            WHEN doc IS NULL THEN 'not_an_object'
            WHEN device_id IS NULL THEN 'missing_device_id'
            WHEN building IS NULL THEN 'missing_building'
            WHEN type IS NULL THEN 'missing_type'
            WHEN value IS NULL THEN 'missing_value'
            WHEN event_time IS NULL THEN 'bad_timestamp'
            WHEN NOT {IN_RANGE_SQL} THEN 'out_of_range' END AS reason,
       payload
FROM messages WHERE topic = 'sensor_data' AND reason IS NOT NULL"""


def readmit_quarantined(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = WITH_COLON_ZONES,
) -> DataFrame:
    """Populate the quarantine, replay it with relaxed rules, and return recovered Silver rows."""
    output_dir = output or create_scratch_folder(spark)
    quarantine_messages(spark, data_dir, output_dir)
    screened_path, _ = get_job_paths(spark, output_dir)
    silver_path, checkpoint_path = get_job_paths(spark, f"{output_dir}/readmitted")
    quarantine_table = ScreenedTables.at(screened_path).quarantine
    start_quarantine_replay(
        spark,
        quarantine_table,
        silver_path,
        checkpoint_path,
        rules=rules,
        trigger=AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    return silver_table(silver_path).read(spark)


READMIT_QUARANTINED_SQL = rf"""
WITH {MESSAGES_SQL},
retried AS (
    SELECT * REPLACE (TRY_CAST("timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS event_time)
    FROM messages WHERE topic = 'sensor_data'
     AND regexp_full_match("timestamp", '{CLOCK_TIME_SQL}[+-](18:00|(0\d|1[0-7]):[0-5]\d)'))
SELECT {READING_SQL}, {LINEAGE_SQL} FROM retried WHERE {VALID_SQL}"""


def publish_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every sample to a topic, and return the messages as a consumer decodes them."""
    topic = FolderTopic(output or create_scratch_folder(spark))
    publish_samples(load(spark, data_dir, "device_samples"), topic)
    return decode_messages(topic.read(spark)).select(
        "topic", "kafka_key", "raw_json", *WIRE.names
    )


# Omits `raw_json` because its number formatting depends on the encoder.
PUBLISH_READINGS_SQL = f"""
WITH {SAMPLES_SQL}
SELECT 'sensor_data' AS topic, device_id AS kafka_key, "timestamp", {MEASUREMENT_SQL} FROM shaped"""


def samples_to_silver_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every sample to a three-partition topic, consume it into Silver, and read Silver."""
    output_dir = output or create_scratch_folder(spark)
    silver_path, checkpoint_path = get_job_paths(spark, output_dir)
    topic = FolderTopic(f"{output_dir}/topic", partitions=3, start="earliest")
    publish_samples(load(spark, data_dir, "device_samples"), topic)
    query = start_messages_to_silver(
        spark, topic, silver_path, checkpoint_path, trigger=AVAILABLE_NOW_TRIGGER
    )
    query.awaitTermination()
    return silver_table(silver_path).read(spark)


# Omits columns assigned at run time: partition, offset, Kafka and ingest times, and `raw_json`.
SAMPLES_TO_SILVER_END_TO_END_SQL = f"""
WITH {SAMPLES_SQL}
SELECT {READING_SQL}, 'sensor_data' AS topic, device_id AS kafka_key
FROM shaped WHERE {VALID_SQL}"""


def bronze_batch_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the archive into a Bronze table in one batch, and return the table."""
    table = bronze_table(output or create_scratch_folder(spark))
    backfill_bronze(load(spark, data_dir, "sensor_readings"), table)
    return table.read(spark)


BRONZE_BATCH_BACKFILL_SQL = f"""
WITH {ARCHIVE_SQL} SELECT {READING_SQL} FROM records WHERE {VALID_SQL}"""


def bronze_preview(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return up to ``count`` arbitrary Bronze rows."""
    return preview(
        bronze_table(table_path(data_dir, "bronze_stored")).read(spark), count
    )


def silver_preview(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return up to ``count`` arbitrary Silver rows."""
    return preview(
        silver_table(table_path(data_dir, "silver_stored")).read(spark), count
    )


def bronze_latest_ingested(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the most recently ingested Bronze rows."""
    return read_latest_ingested(
        bronze_table(table_path(data_dir, "bronze_stored")).read(spark), count
    )


BRONZE_LATEST_INGESTED_SQL = f"""
WITH {LAYERS_SQL}
SELECT row_number() OVER (
           ORDER BY ingest_time DESC, device_id DESC, building DESC, floor DESC NULLS LAST,
                    type DESC, value DESC, unit DESC NULLS LAST, event_time DESC
       )::INTEGER AS position, *
FROM bronze QUALIFY position <= 5"""


def silver_latest_ingested(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the most recently ingested Silver rows, each with its source message."""
    return read_latest_ingested(
        silver_table(table_path(data_dir, "silver_stored")).read(spark), count
    )


_LATEST_OF_SILVER_SQL = """
SELECT row_number() OVER (
           ORDER BY ingest_time DESC, "partition" DESC, "offset" DESC, topic DESC
       )::INTEGER AS position, *
FROM silver QUALIFY position <= 20"""

SILVER_LATEST_INGESTED_SQL = f"WITH {LAYERS_SQL} {_LATEST_OF_SILVER_SQL}"


def latest_valid_messages(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the topic's latest valid readings, simulating hourly batch ingestion into Silver."""
    messages_df = get_sensor_topic(data_dir).read(spark)
    return latest_ingested(
        to_silver(messages_df, clock=period_start("kafka_timestamp", HOUR)), count
    )


LATEST_VALID_MESSAGES_SQL = f"""
WITH {MESSAGES_SQL},
silver AS (
    SELECT {READING_SQL}, date_trunc('hour', kafka_timestamp) AS ingest_time, {LINEAGE_SQL}
    FROM topic_readings)
{_LATEST_OF_SILVER_SQL}"""


def sorted_device_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device and type of each valid archived reading, numbered in global sort order."""
    return with_global_position(
        filter_valid_readings(load(spark, data_dir, "sensor_readings")), SERIES_KEYS
    )


SORTED_DEVICE_TYPES_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT row_number() OVER (ORDER BY device_id, type) AS position, device_id, type
FROM records WHERE {VALID_SQL}"""
