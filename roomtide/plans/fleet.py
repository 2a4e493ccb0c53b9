"""Device fleet status and history."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from roomtide.analytics import fleet
from roomtide.plans.inputs import (
    ARCHIVE_SQL,
    LAYERS_SQL,
    read_archived_readings,
    read_stored_layers,
)
from roomtide.sources.catalog import load
from roomtide.sources.scratch import store

REPORTED_WEEK = tuple(datetime(2025, 3, day, tzinfo=timezone.utc) for day in (4, 11))


def registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag devices that are unregistered, silent, misplaced or still sending after retirement."""
    registry_df = load(spark, data_dir, "device_registry")
    return fleet.compare_with_registry(
        read_archived_readings(spark, data_dir), registry_df
    )


REGISTRY_COVERAGE_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT device_id,
       CASE WHEN count(d.device_id) = 0 THEN 'unlisted'
            WHEN max(event_time) > max(retired_at AT TIME ZONE 'UTC')
                THEN 'sending_after_retirement'
            WHEN max(retired_at) IS NOT NULL THEN 'retired'
            WHEN count(event_time) = 0 THEN 'silent'
            ELSE 'reporting' END AS status,
       count(event_time) AS readings,
       count(*) FILTER (r.building <> d.building OR r.floor <> d.floor) AS misplaced,
       max(event_time) AS last_event
FROM readings r FULL JOIN device_registry d USING (device_id) GROUP BY device_id"""


def reporting_completeness(
    spark: SparkSession,
    data_dir: str,
    period: tuple[datetime, datetime] = REPORTED_WEEK,
) -> DataFrame:
    """Compare received and expected report counts per device and day in service."""
    registry_df = load(spark, data_dir, "device_registry")
    return fleet.daily_completeness(
        read_archived_readings(spark, data_dir), registry_df, *period
    )


REPORTING_COMPLETENESS_SQL = f"""
WITH {ARCHIVE_SQL},
days AS (
    SELECT *, unnest(range(TIMESTAMP '2025-03-04', TIMESTAMP '2025-03-11', INTERVAL 1 DAY)) AS day
    FROM device_registry WHERE interval_s > 0),
served AS (
    SELECT *, greatest(day, installed_at AT TIME ZONE 'UTC') AS since,
           least(day + INTERVAL 1 DAY, retired_at AT TIME ZONE 'UTC') AS until
    FROM days WHERE since < until)
SELECT s.device_id, day::DATE AS event_date,
       ceil(date_diff('second', since, until) / interval_s)::BIGINT AS due,
       count(DISTINCT date_diff('second', since, event_time) // interval_s) AS received,
       received / due AS completeness
FROM served s LEFT JOIN readings r
    ON r.device_id = s.device_id AND event_time >= date_trunc('second', since)
   AND event_time < date_trunc('second', until)
GROUP BY s.device_id, day, since, until, interval_s"""


def latest_reading_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored reading per device and type, with a staleness flag."""
    return fleet.get_latest_readings(*read_stored_layers(spark, data_dir))


LATEST_READING_PER_DEVICE_SQL = f"""
WITH {LAYERS_SQL},
layers AS (
    SELECT *, 'bronze' AS source FROM bronze
    UNION ALL BY NAME SELECT *, 'silver' AS source FROM silver)
SELECT device_id, type, value, event_time, ingest_time, source,
       event_time < (SELECT max(ingest_time) FROM layers) - INTERVAL 6 HOUR AS stale
FROM layers WHERE event_time <= ingest_time + INTERVAL 2 HOUR
QUALIFY row_number() OVER (
    PARTITION BY device_id, type
    ORDER BY event_time DESC, ingest_time DESC, source = 'silver' DESC, value DESC) = 1"""


def device_placement_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each device's location history as an SCD Type 2 table with validity periods."""
    return store(
        fleet.build_location_history(read_archived_readings(spark, data_dir)), output
    )


DEVICE_PLACEMENT_HISTORY_SQL = f"""
WITH {ARCHIVE_SQL},
places AS (
    SELECT DISTINCT ON (device_id, event_time) device_id, event_time, building, floor
    FROM readings WHERE floor IS NOT NULL ORDER BY building DESC, floor DESC),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_time)
            - row_number() OVER (PARTITION BY device_id, building, floor ORDER BY event_time) AS run
    FROM places)
SELECT device_id, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY device_id ORDER BY min(event_time)) AS valid_to,
       building, floor, count(*) AS instants
FROM numbered GROUP BY device_id, building, floor, run"""


def replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each device's hardware replacement chain back to the original device."""
    return fleet.trace_replacements(load(spark, data_dir, "device_registry"))


REPLACEMENT_CHAINS_SQL = """
WITH RECURSIVE chains AS (
    SELECT device_id, device_id AS origin_id, 0::BIGINT AS swaps FROM device_registry
    WHERE replaces IS NULL OR replaces NOT IN (SELECT device_id FROM device_registry)
    UNION ALL
    SELECT later.device_id, origin_id, swaps + 1
    FROM chains JOIN device_registry later ON later.replaces = chains.device_id)
SELECT device_id, origin_id, swaps, origin_id IS NULL AS looped
FROM device_registry LEFT JOIN chains USING (device_id)"""


def calibrate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each archived reading using the calibration in effect at its event time."""
    calibrations_df = load(spark, data_dir, "calibrations")
    return fleet.calibrate(read_archived_readings(spark, data_dir), calibrations_df)


CALIBRATE_READINGS_SQL = f"""
WITH {ARCHIVE_SQL},
in_force AS (
    SELECT * REPLACE (valid_from AT TIME ZONE 'UTC' AS valid_from) FROM calibrations
    WHERE valid_from IS NOT NULL
    QUALIFY calibration_id = max(calibration_id) OVER (PARTITION BY device_id, type, valid_from))
SELECT r.device_id, r.type, event_time, value, calibration_id,
       value * coalesce(gain, 1) + coalesce(shift, 0) AS calibrated_value
FROM readings r ASOF LEFT JOIN in_force c
    ON r.device_id = c.device_id AND r.type = c.type AND event_time >= valid_from"""
