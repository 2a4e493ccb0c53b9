"""Data quality audits of incoming files, messages and readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roomtide.analytics import quality
from roomtide.operators.validation import filter_valid_readings
from roomtide.plans.inputs import (
    ARCHIVE_SQL,
    CLOCK_TIME_SQL,
    IN_RANGE_SQL,
    LINES_SQL,
    MESSAGES_SQL,
    PRESENT_SQL,
    READING_SQL,
    VALID_SQL,
    read_archived_readings,
)
from roomtide.schemas import READING, WIRE
from roomtide.sources.catalog import load
from roomtide.sources.scratch import store


def file_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank and malformed lines and accepted and rejected records per landed file."""
    return quality.audit_files(load(spark, data_dir, "sensor_lines"))


FILE_INGEST_AUDIT_SQL = rf"""
WITH {LINES_SQL},
by_line AS (
    SELECT file_name, count(*) AS line_count,
           count(*) FILTER (regexp_full_match(line, '[ \t]*')) AS blank_lines,
           count(*) FILTER (docs IS NULL) - blank_lines AS malformed_lines,
           coalesce(sum(len(docs)), 0)::BIGINT AS records
    FROM lines GROUP BY file_name)
SELECT file_name, line_count, blank_lines, malformed_lines,
       count(event_time) AS accepted, records - count(event_time) AS rejected,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM by_line LEFT JOIN file_readings USING (file_name)
GROUP BY file_name, line_count, blank_lines, malformed_lines, records"""


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files uploaded under another name, which would be ingested twice."""
    return quality.find_duplicate_uploads(load(spark, data_dir, "sensor_lines"))


REPEATED_UPLOADS_SQL = """
WITH files AS (
    SELECT file_name, min(landed_at) AT TIME ZONE 'UTC' AS landed_at,
           list(line ORDER BY line_no) AS content
    FROM sensor_lines GROUP BY file_name)
SELECT file_name, landed_at,
       first_value(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name)
           AS original_file,
       len(content) AS line_count
FROM files QUALIFY file_name <> original_file"""


def device_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived records that fail validation, per device and rule."""
    return quality.count_rejects_per_device(load(spark, data_dir, "sensor_readings"))


DEVICE_QUALITY_REPORT_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT device_id, count(*) AS records, count(*) FILTER ({VALID_SQL}) AS accepted,
       count(*) FILTER (NOT {PRESENT_SQL}) AS missing_field,
       count(*) FILTER (event_time IS NULL) AS bad_timestamp,
       count(*) FILTER (NOT {IN_RANGE_SQL}) AS out_of_range,
       (count(*) - accepted) / count(*) AS reject_share
FROM records GROUP BY device_id"""


def recover_rejected_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover archived readings that were rejected only for their timestamp format."""
    return quality.recover_timestamps(load(spark, data_dir, "sensor_readings"))


RECOVER_REJECTED_TIMESTAMPS_SQL = rf"""
WITH {ARCHIVE_SQL},
retried AS (
    SELECT * REPLACE (TRY_CAST(CASE
        WHEN regexp_full_match("timestamp", '{CLOCK_TIME_SQL}(\.\d{{1,6}})?')
            THEN "timestamp" || 'Z'
        WHEN regexp_full_match("timestamp",
            '{CLOCK_TIME_SQL}(\.\d{{1,6}})?(Z|[+-](18(:?00)?|(0\d|1[0-7])(:?[0-5]\d)?))')
            THEN "timestamp"
        END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS event_time)
    FROM records WHERE event_time IS NULL)
SELECT {READING_SQL}, "timestamp" FROM retried WHERE {VALID_SQL}"""


def validate_by_rule_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the archived readings that pass the range rules and return outcome counts per rule."""
    rules_df = load(spark, data_dir, "range_rules")
    checked_df = quality.apply_range_rules(
        load(spark, data_dir, "sensor_readings"), rules_df
    )
    store(checked_df.filter(col("verdict") == "accepted").drop("verdict"), output)
    return quality.count_rule_verdicts(checked_df, rules_df)


VALIDATE_BY_RULE_TABLE_SQL = f"""
WITH {ARCHIVE_SQL},
complete AS (SELECT type, value FROM records WHERE {PRESENT_SQL} AND event_time IS NOT NULL),
verdicts AS (
    SELECT type, range_rules.type IS NOT NULL AS has_rule,
           CASE WHEN value IS NULL THEN NULL
                WHEN NOT has_rule THEN 'accepted'
                WHEN isnan(value) THEN 'nan'
                WHEN NOT isnan(min_value) AND value < min_value THEN 'low'
                WHEN NOT isnan(max_value) AND value > max_value THEN 'high'
                ELSE 'accepted' END AS verdict
    FROM complete FULL JOIN range_rules USING (type))
SELECT type, has_rule, count(verdict) AS checked,
       count(*) FILTER (verdict = 'accepted') AS accepted,
       count(*) FILTER (verdict = 'low') AS too_low,
       count(*) FILTER (verdict = 'high') AS too_high,
       count(*) FILTER (verdict = 'nan') AS not_a_number
FROM verdicts GROUP BY type, has_rule"""


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed payload fields and their JSON types to detect schema drift."""
    return quality.profile_payload_fields(load(spark, data_dir, "sensor_messages"))


PAYLOAD_FIELD_DRIFT_SQL = f"""
WITH {MESSAGES_SQL},
fields AS (
    SELECT topic, "partition", "offset", kafka_timestamp, unnest(json_keys(doc)) AS field,
           unnest(json_type(doc, '$.*')) AS json_kind,
           generate_subscripts(json_keys(doc), 1) AS place
    FROM envelopes),
last_fields AS (
    SELECT * FROM fields
    QUALIFY place = max(place) OVER (PARTITION BY topic, "partition", "offset", field))
SELECT topic, field,
       CASE WHEN json_kind = 'VARCHAR' THEN 'string'
            WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_kind) END AS kind,
       field IN {tuple(WIRE.names)} AS in_schema,
       count(*) AS messages, min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM last_fields GROUP BY ALL"""


def wire_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, cardinality, skew and string lengths for every archive column."""
    return quality.profile_columns(load(spark, data_dir, "sensor_readings"))


def _column_profile_sql(name: str) -> str:
    is_string = name not in ("floor", "value")
    return f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
           count(DISTINCT v) AS distinct_count, coalesce(max(frequency), 0) AS top_count,
           ({"count(*) FILTER (length(v) = 0)" if is_string else "NULL"})::BIGINT AS empty_count,
           ({"max(length(v))" if is_string else "NULL"})::INTEGER AS max_length
    FROM (SELECT "{name}" AS v, count(v) OVER (PARTITION BY v) AS frequency FROM sensor_readings)"""


WIRE_COLUMN_PROFILE_SQL = " UNION ALL ".join(map(_column_profile_sql, WIRE.names))


def normalize_types_and_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize type names and temperature units in the archive and return the valid readings."""
    normalized_df = quality.repair_records(load(spark, data_dir, "sensor_readings"))
    return filter_valid_readings(normalized_df).select(*READING.names, "repaired")


NORMALIZE_TYPES_AND_UNITS_SQL = f"""
WITH {ARCHIVE_SQL},
tidied AS (
    SELECT *, translate(trim(type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS kind,
           coalesce(kind = 'temperature' AND unit IN ('°F', 'K'), FALSE) AS converts,
           CASE unit WHEN 'K' THEN value - 273.15 ELSE (value - 32) / 1.8 END AS celsius
    FROM records),
mended AS (
    SELECT device_id, building, floor, kind AS type,
           CASE WHEN converts THEN round(celsius, 2) ELSE value END AS value,
           CASE WHEN converts THEN '°C' ELSE unit END AS unit,
           event_time, converts OR kind <> tidied.type AS repaired
    FROM tidied)
SELECT * FROM mended WHERE {VALID_SQL}"""


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting values reported for the same device, type and event time."""
    return quality.find_conflicts(read_archived_readings(spark, data_dir))


CONFLICTING_READINGS_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT device_id, type, event_time, count(*) AS readings, count(DISTINCT value) AS distinct_values,
       min(value) AS min_value, max(value) AS max_value
FROM readings GROUP BY ALL HAVING distinct_values > 1"""
