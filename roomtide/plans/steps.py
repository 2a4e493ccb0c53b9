"""Individual ingestion pipeline steps, for debugging where a reading was dropped or modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from roomtide.functions.clock import format_wire_time
from roomtide.operators import messages, validation
from roomtide.operators.layers import to_bronze, to_silver
from roomtide.operators.lines import parse_json_lines
from roomtide.operators.reads import sort_by_device_and_type
from roomtide.plans.inputs import (
    ARCHIVE_SQL,
    IN_RANGE_SQL,
    LAYERS_SQL,
    LINEAGE_SQL,
    LINES_SQL,
    MEASUREMENT_SQL,
    MESSAGES_SQL,
    PRESENT_SQL,
    READING_SQL,
    SAMPLES_SQL,
    VALID_SQL,
    get_job_paths,
    get_sensor_topic,
)
from roomtide.schemas import BRONZE, LINEAGE, POSITION
from roomtide.sources.catalog import TABLES, load, table_path
from roomtide.sources.checkpoints import AVAILABLE_NOW_TRIGGER
from roomtide.sources.scratch import create_scratch_folder
from roomtide.sources.tables import AppendTable, bronze_table, silver_table
from roomtide.sources.topics import FolderTopic
from roomtide.streaming.publish import start_publishing


def _replace_invalid_utf8(rows: DataFrame, *columns: str) -> DataFrame:
    """Replace invalid UTF-8 bytes, which Spark tolerates in strings but other tools do not."""
    return rows.withColumns({name: make_valid_utf8(name) for name in columns})


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return AppendTable(table_path(data_dir, name), TABLES[name]).read_stream(spark)


def _materialize_stream(stream_df: DataFrame, output: str | None) -> DataFrame:
    """Append all currently available stream data to a table and return the table's contents."""
    path, checkpoint = get_job_paths(stream_df.sparkSession, output)
    table = AppendTable(path, stream_df.schema)
    table.append_stream(stream_df, checkpoint, AVAILABLE_NOW_TRIGGER).awaitTermination()
    return table.read(stream_df.sparkSession)


def format_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's timestamp in the wire format."""
    samples_df = load(spark, data_dir, "device_samples")
    return samples_df.select(
        "sample_id", format_wire_time("sampled_at").alias("timestamp")
    )


FORMAT_EVENT_TIME_SQL = f'WITH {SAMPLES_SQL} SELECT sample_id, "timestamp" FROM shaped'


def shape_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sample to the wire schema."""
    return messages.to_wire_records(load(spark, data_dir, "device_samples"))


SHAPE_READING_SQL = (
    f'WITH {SAMPLES_SQL} SELECT "timestamp", {MEASUREMENT_SQL} FROM shaped'
)


def encode_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each sample to message key and payload bytes."""
    return messages.encode_messages(shape_reading(spark, data_dir))


def keyed_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the samples to a topic and return the topic's message envelopes."""
    output_dir = output or create_scratch_folder(spark)
    topic = FolderTopic(f"{output_dir}/topic")
    samples_df = _read_table_stream(spark, data_dir, "device_samples")
    query = start_publishing(
        samples_df, topic, f"{output_dir}/checkpoint", trigger=AVAILABLE_NOW_TRIGGER
    )
    query.awaitTermination()
    return topic.read(spark)


def message_stream_source(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Subscribe to the sensor topic and return the consumed message envelopes."""
    output_dir = output or create_scratch_folder(spark)
    _, checkpoint = get_job_paths(spark, output_dir)
    return _materialize_stream(
        get_sensor_topic(data_dir).subscribe(spark, checkpoint), output_dir
    )


MESSAGE_STREAM_SOURCE_SQL = """
SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp")
FROM sensor_messages WHERE topic = 'sensor_data'"""


def decode_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's key and value as UTF-8 strings."""
    decoded_df = messages.decode_text(load(spark, data_dir, "sensor_messages"))
    return _replace_invalid_utf8(decoded_df, "key", "value")


def envelope_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each message envelope to the six Silver lineage columns."""
    lineage_df = messages.to_lineage(load(spark, data_dir, "sensor_messages"))
    return _replace_invalid_utf8(lineage_df, "kafka_key", "raw_json")


def parse_json_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON payload with the wire schema, keeping its topic, partition and offset."""
    parsed_df = messages.with_payload(
        messages.to_lineage(load(spark, data_dir, "sensor_messages"))
    )
    return parsed_df.select(*POSITION.names, "payload.*")


PARSE_JSON_PAYLOAD_SQL = f"""
WITH {MESSAGES_SQL}
SELECT topic, "partition", "offset", "timestamp", {MEASUREMENT_SQL} FROM messages"""


def payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message into the lineage and wire columns passed to validation."""
    decoded_df = messages.decode_messages(load(spark, data_dir, "sensor_messages"))
    return _replace_invalid_utf8(decoded_df, "kafka_key", "raw_json")


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived timestamp string with its parsed event time (null if unparseable)."""
    parsed_df = validation.with_event_time(load(spark, data_dir, "sensor_readings"))
    return parsed_df.select("device_id", "timestamp", "event_time")


PARSE_EVENT_TIME_SQL = (
    f'WITH {ARCHIVE_SQL} SELECT device_id, "timestamp", event_time FROM records'
)


def drop_raw_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each archived record's raw timestamp string with ``event_time``."""
    return validation.parse_time(load(spark, data_dir, "sensor_readings"))


DROP_RAW_TIMESTAMP_SQL = f"WITH {ARCHIVE_SQL} SELECT {READING_SQL} FROM records"


def stamp_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the processing time to each archived record as ``ingest_time``."""
    return validation.with_ingest_time(drop_raw_timestamp(spark, data_dir))


def required_fields_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived records that have all required fields and a parseable timestamp."""
    return validation.filter_complete(drop_raw_timestamp(spark, data_dir))


REQUIRED_FIELDS_FILTER_SQL = f"""
{DROP_RAW_TIMESTAMP_SQL} WHERE {PRESENT_SQL} AND event_time IS NOT NULL"""


def range_filter_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the archived records using only the range check."""
    return validation.filter_in_range(load(spark, data_dir, "sensor_readings"))


RANGE_FILTER_BY_TYPE_SQL = f"SELECT * FROM sensor_readings WHERE {IN_RANGE_SQL}"


def bronze_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform landed files to Bronze rows, using ``landed_at`` as ingest time."""
    records_df = parse_json_lines(load(spark, data_dir, "sensor_lines"))
    return to_bronze(records_df, clock=col("landed_at"))


BRONZE_TRANSFORM_SQL = f"""
WITH {LINES_SQL} SELECT {READING_SQL}, landed_at AS ingest_time FROM file_readings"""


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform messages from all topics to Silver, using ``kafka_timestamp`` as ingest time."""
    return to_silver(
        load(spark, data_dir, "sensor_messages"), clock=col("kafka_timestamp")
    )


SILVER_TRANSFORM_SQL = f"""
WITH {MESSAGES_SQL}
SELECT {READING_SQL}, kafka_timestamp AS ingest_time, {LINEAGE_SQL}
FROM messages WHERE {VALID_SQL}"""


def bronze_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project Silver to the Bronze schema, for consumers written against Bronze."""
    return load(spark, data_dir, "silver_stored").select(*BRONZE.names)


BRONZE_PROJECT_SQL = f"WITH {LAYERS_SQL} SELECT {READING_SQL}, ingest_time FROM silver"


def silver_lineage_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver lineage columns for each valid message in the sensor topic."""
    return to_silver(get_sensor_topic(data_dir).read(spark)).select(
        "device_id", *LINEAGE.names
    )


SILVER_LINEAGE_PROJECT_SQL = f"""
WITH {MESSAGES_SQL} SELECT device_id, {LINEAGE_SQL} FROM topic_readings"""


def bronze_append_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replicate Bronze through the append sink. Reruns copy only new rows."""
    return _materialize_stream(
        _read_table_stream(spark, data_dir, "bronze_stored"), output
    )


BRONZE_APPEND_SINK_SQL = f"WITH {LAYERS_SQL} SELECT * FROM bronze"


def silver_append_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replicate Silver through the append sink. Reruns copy only new rows."""
    return _materialize_stream(
        _read_table_stream(spark, data_dir, "silver_stored"), output
    )


SILVER_APPEND_SINK_SQL = f"WITH {LAYERS_SQL} SELECT * FROM silver"


def micro_batch_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the archive into Bronze with a long-running query, stopping it once it is idle."""
    path, checkpoint = get_job_paths(spark, output)
    table = bronze_table(path)
    query = table.append_stream(
        to_bronze(_read_table_stream(spark, data_dir, "sensor_readings")), checkpoint
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return table.read(spark)


MICRO_BATCH_APPEND_SQL = f"{DROP_RAW_TIMESTAMP_SQL} WHERE {VALID_SQL}"


def table_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all committed Silver rows."""
    return silver_table(table_path(data_dir, "silver_stored")).read(spark)


TABLE_SNAPSHOT_SCAN_SQL = SILVER_APPEND_SINK_SQL


def sort_device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device ID and type of every Bronze row, sorted by both."""
    return sort_by_device_and_type(
        bronze_table(table_path(data_dir, "bronze_stored")).read(spark)
    )


SORT_DEVICE_TYPE_SQL = (
    "SELECT device_id, type FROM bronze_stored ORDER BY device_id, type"
)
