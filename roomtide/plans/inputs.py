"""Shared plan inputs and their equivalent SQL fragments."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from roomtide.operators.validation import finite_readings
from roomtide.sources.catalog import load, table_path
from roomtide.sources.scratch import create_scratch_folder, store
from roomtide.sources.splits import (
    rebind_to_session,
    read_in_small_splits,
    get_session_for_size,
)
from roomtide.sources.storage import Location
from roomtide.sources.topics import FolderTopic


def read_archived_records(
    spark: SparkSession, data_dir: str, *extra_cols: Column
) -> DataFrame:
    """Read archived wire records and any ``extra_cols`` in splits small enough to sort or group."""
    return read_in_small_splits(
        spark,
        lambda session: load(session, data_dir, "sensor_readings").select(
            "*", *extra_cols
        ),
    )


def read_archived_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, finite readings in the archive."""
    return finite_readings(read_archived_records(spark, data_dir))


def get_archive_session(spark: SparkSession, data_dir: str) -> SparkSession:
    """Return ``spark``, or a copy of it if the archive needs more shuffle partitions."""
    archive = Location(spark, table_path(data_dir, "sensor_readings"))
    return get_session_for_size(spark, archive.size()) if archive.exists() else spark


def analyse_archive(
    spark: SparkSession, data_dir: str, analysis: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``analysis`` to the archived readings, keeping task size independent of archive size.

    Shuffles use the configuration of the session that executes them. If the archive needs a
    separate session, the result is therefore eagerly materialised as a scratch table and rebound
    to ``spark``.
    """
    session = get_archive_session(spark, data_dir)
    result_df = analysis(read_archived_readings(session, data_dir))
    return result_df if session is spark else rebind_to_session(spark, store(result_df))


def read_stored_layers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the stored Bronze and Silver tables."""
    return load(spark, data_dir, "bronze_stored"), load(
        spark, data_dir, "silver_stored"
    )


def get_sensor_topic(data_dir: str) -> FolderTopic:
    """Return the sensor topic in the ``data_dir`` message log, starting at the earliest offset."""
    return FolderTopic(table_path(data_dir, "sensor_messages"), start="earliest")


def get_job_paths(spark: SparkSession, output: str | None) -> tuple[str, str]:
    """Return a streaming job's table and checkpoint paths. Reusing ``output`` resumes the job."""
    output_dir = output or create_scratch_folder(spark)
    return f"{output_dir}/table", f"{output_dir}/checkpoint"


MEASUREMENT_SQL = "device_id, building, floor, type, value, unit"
READING_SQL = f"{MEASUREMENT_SQL}, event_time"
LINEAGE_SQL = 'topic, "partition", "offset", kafka_timestamp, kafka_key, raw_json'

CLOCK_TIME_SQL = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

EVENT_TIME_SQL = rf"""
CASE WHEN regexp_full_match("timestamp",
        '{CLOCK_TIME_SQL}(Z|[+-](18(00)?|(0\d|1[0-7])([0-5]\d)?))')
     THEN TRY_CAST("timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"""

PRESENT_SQL = """
(device_id IS NOT NULL AND building IS NOT NULL AND type IS NOT NULL AND value IS NOT NULL)"""

IN_RANGE_SQL = """
CASE type WHEN 'temperature' THEN value BETWEEN -40 AND 120
          WHEN 'humidity' THEN value BETWEEN 0 AND 100
          WHEN 'co2' THEN value BETWEEN 0 AND 10000
          ELSE TRUE END"""

VALID_SQL = f"({PRESENT_SQL} AND event_time IS NOT NULL AND {IN_RANGE_SQL})"

# Defines the CTEs `records` (the whole archive), `readings` (valid and finite) and `points`.
ARCHIVE_SQL = f"""
records AS (SELECT *, {EVENT_TIME_SQL} AS event_time FROM sensor_readings),
readings AS (
    SELECT *, event_time::DATE AS event_date, date_trunc('hour', event_time) AS hour_start
    FROM records WHERE {VALID_SQL} AND isfinite(value)),
points AS (SELECT device_id, type, event_time, max(value) AS value FROM readings GROUP BY ALL)"""

# Defines the CTEs `bronze` and `silver`.
LAYERS_SQL = """
bronze AS (
    SELECT * REPLACE (event_time AT TIME ZONE 'UTC' AS event_time,
                      ingest_time AT TIME ZONE 'UTC' AS ingest_time)
    FROM bronze_stored),
silver AS (
    SELECT * REPLACE (event_time AT TIME ZONE 'UTC' AS event_time,
                      ingest_time AT TIME ZONE 'UTC' AS ingest_time,
                      kafka_timestamp AT TIME ZONE 'UTC' AS kafka_timestamp)
    FROM silver_stored)"""


def json_field_sql(name: str, document: str = "doc") -> str:
    """Build SQL that extracts a field's JSON value, using the last one if the key is duplicated."""
    key_index = f"list_position(list_reverse(json_keys({document})), '{name}')"
    return f"list_reverse(json_extract({document}, '$.*'))[{key_index}]"


def json_int_sql(value: str) -> str:
    """Build SQL that returns a JSON value if it is an unquoted 32-bit integer, otherwise NULL."""
    is_integer = f"json_type({value}) IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(({value} ->> '$') AS INTEGER) END"


def json_object_sql(text: str) -> str:
    """Build SQL that returns ``text`` if it is a single JSON object, otherwise NULL."""
    return f"CASE WHEN TRY(json_type({text})) = 'OBJECT' THEN {text} END"


def _with_wire_fields(relation: str) -> str:
    value = json_field_sql("value")
    string_fields = ("timestamp", "device_id", "building", "type", "unit")
    string_fields_sql = ", ".join(
        f"({json_field_sql(name)} ->> '$') AS \"{name}\"" for name in string_fields
    )
    return f"""
    SELECT *, {EVENT_TIME_SQL} AS event_time FROM (
        SELECT *, {string_fields_sql}, {json_int_sql(json_field_sql("floor"))} AS floor,
               CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      OR ({value} ->> '$') IN ('NaN', 'Infinity', '-Infinity')
                    THEN ({value} ->> '$')::DOUBLE END AS value
        FROM {relation})"""


# Defines the CTEs `envelopes` and `messages` (all topics), and `topic_readings` (valid readings
# from the sensor topic).
MESSAGES_SQL = f"""
envelopes AS (
    SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS kafka_timestamp,
           TRY(decode("key")) AS kafka_key, TRY(decode("value")) AS raw_json,
           "value" AS payload, {json_object_sql("raw_json")} AS doc
    FROM sensor_messages),
messages AS MATERIALIZED ({_with_wire_fields("envelopes")}),
topic_readings AS (SELECT * FROM messages WHERE topic = 'sensor_data' AND {VALID_SQL})"""

# Defines the CTEs `lines`, `line_records` and `file_readings` (valid readings only).
LINES_SQL = f"""
lines AS (
    SELECT * REPLACE (landed_at AT TIME ZONE 'UTC' AS landed_at),
           CASE TRY(json_type(line))
               WHEN 'OBJECT' THEN [line::JSON]
               WHEN 'ARRAY' THEN CASE WHEN list_has_all(['OBJECT'], json_type(line, '$[*]'))
                                      THEN json_extract(line, '$[*]') END
           END AS docs
    FROM sensor_lines),
line_records AS MATERIALIZED (
    {_with_wire_fields("(SELECT file_name, landed_at, unnest(docs) AS doc FROM lines)")}),
file_readings AS (SELECT * FROM line_records WHERE {VALID_SQL})"""

# Defines the CTE `shaped`: each sample's wire record and `event_time`.
SAMPLES_SQL = """
shaped AS (
    SELECT sample_id, date_trunc('second', sampled_at AT TIME ZONE 'UTC') AS event_time,
           strftime(event_time, '%Y-%m-%dT%H:%M:%SZ') AS "timestamp",
           printf('sensor-%03d', device_no) AS device_id, building, floor, type,
           coalesce(round(TRY_CAST(value::VARCHAR AS DECIMAL(38, 20)), 2)::VARCHAR::DOUBLE, value)
               AS value,
           CASE type WHEN 'temperature' THEN '°C' WHEN 'humidity' THEN '%' WHEN 'co2' THEN 'ppm' END
               AS unit
    FROM device_samples)"""
