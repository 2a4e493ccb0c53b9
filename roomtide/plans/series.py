"""Time-series transforms and incident reports per device, from the archive."""

from pyspark.sql import DataFrame, SparkSession

from roomtide.analytics import incidents, series
from roomtide.analytics.compression import downsample_series
from roomtide.plans.inputs import (
    ARCHIVE_SQL,
    analyse_archive,
    get_archive_session,
    read_archived_readings,
)
from roomtide.sources.scratch import store
from roomtide.sources.splits import rebind_to_session


def trailing_hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling statistics for each series over a trailing one-hour window."""
    return analyse_archive(spark, data_dir, series.trailing_stats)


TRAILING_HOUR_STATS_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT DISTINCT ON (device_id, type, event_time) device_id, type, event_time,
       count(*) OVER past AS readings, avg(value) OVER past AS mean_value,
       min(value) OVER past AS min_value, max(value) OVER past AS max_value
FROM readings
WINDOW past AS (PARTITION BY device_id, type ORDER BY event_time
                RANGE BETWEEN INTERVAL 3599 SECOND PRECEDING AND CURRENT ROW)"""


def time_weighted_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily time-weighted mean and coverage of each series."""
    return analyse_archive(spark, data_dir, series.time_weighted_means)


TIME_WEIGHTED_DAILY_MEAN_SQL = f"""
WITH {ARCHIVE_SQL},
held AS (
    SELECT *, least(lead(event_time) OVER (PARTITION BY device_id, type ORDER BY event_time),
                    event_time + INTERVAL 1 HOUR) AS until
    FROM points),
dated AS (SELECT *, unnest([event_time::DATE, event_time::DATE + 1]) AS event_date FROM held),
parts AS (
    SELECT *, date_diff('second', greatest(event_time, event_date::TIMESTAMP),
                        least(until, (event_date + 1)::TIMESTAMP)) AS seconds
    FROM dated)
SELECT device_id, type, event_date, sum(seconds)::BIGINT AS covered_s,
       sum(value * seconds) / sum(seconds) AS mean_value
FROM parts WHERE seconds > 0 GROUP BY ALL"""


def resample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to 15-minute intervals, interpolating only across short gaps."""
    return analyse_archive(spark, data_dir, series.resample)


RESAMPLE_SERIES_SQL = f"""
WITH {ARCHIVE_SQL},
spans AS (
    SELECT *, lead(event_time) OVER along AS next_time, lead(value) OVER along AS next_value
    FROM points WINDOW along AS (PARTITION BY device_id, type ORDER BY event_time)
    QUALIFY next_time <= event_time + INTERVAL 2 HOUR),
ticks AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 15 MINUTE, event_time), next_time,
                           INTERVAL 15 MINUTE)) AS grid_time
    FROM spans)
SELECT device_id, type, grid_time,
       value + (next_value - value) * epoch(grid_time - event_time) / epoch(next_time - event_time)
           AS value,
       TRUE AS interpolated
FROM ticks WHERE grid_time > event_time
UNION ALL
SELECT *, FALSE FROM points WHERE event_time = time_bucket(INTERVAL 15 MINUTE, event_time)"""


def dew_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dew point for each temperature reading, to warn of condensation."""
    return analyse_archive(spark, data_dir, series.dew_points)


DEW_POINT_SQL = f"""
WITH {ARCHIVE_SQL},
paired AS (
    SELECT t.device_id, t.event_time, t.value AS temperature,
           CASE WHEN h.event_time >= t.event_time - INTERVAL 1 HOUR THEN h.value END AS humidity,
           CASE WHEN humidity IS NOT NULL THEN h.event_time END AS humidity_time,
           ln(nullif(humidity, 0) / 100) + 17.62 * t.value / (243.12 + t.value) AS g
    FROM (FROM readings WHERE type = 'temperature' AND unit = '°C') t
    ASOF LEFT JOIN (FROM points WHERE type = 'humidity') h
        ON t.device_id = h.device_id AND t.event_time >= h.event_time)
SELECT * EXCLUDE (g), 243.12 * g / (17.62 - g) AS dew_point FROM paired"""


def compress_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write downsampled series whose dropped points can be reconstructed within a tolerance."""
    readings_df = read_archived_readings(get_archive_session(spark, data_dir), data_dir)
    return rebind_to_session(spark, store(downsample_series(readings_df), output))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each device's outages: gaps of more than two hours between readings."""
    return incidents.find_reporting_gaps(read_archived_readings(spark, data_dir))


REPORTING_GAPS_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT device_id, lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS gap_start,
       event_time AS gap_end, date_diff('second', gap_start, gap_end) AS gap_s
FROM readings QUALIFY gap_s > 7200"""


def co2_excess_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sustained periods of high CO2 for each device."""
    return analyse_archive(spark, data_dir, incidents.find_co2_episodes)


CO2_EXCESS_EPISODES_SQL = f"""
WITH {ARCHIVE_SQL},
marked AS (
    SELECT *, coalesce(lag(value) OVER along <= 1000
                       OR event_time > lag(event_time) OVER along + INTERVAL 1 HOUR, TRUE) AS opens
    FROM points WHERE type = 'co2' WINDOW along AS (PARTITION BY device_id ORDER BY event_time)),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY device_id ORDER BY event_time) AS episode
    FROM marked WHERE value > 1000)
SELECT device_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS points,
       max(value) AS peak_value, first(event_time ORDER BY value DESC, event_time) AS peak_at
FROM numbered GROUP BY device_id, episode HAVING ended_at >= started_at + INTERVAL 30 MINUTE"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a sensor was stuck at a constant in-range value."""
    return analyse_archive(spark, data_dir, incidents.find_stuck_runs)


STUCK_SENSOR_RUNS_SQL = f"""
WITH {ARCHIVE_SQL},
numbered AS (
    SELECT *, max(event_time) OVER (PARTITION BY device_id, type) AS last_time,
           row_number() OVER (PARTITION BY device_id, type ORDER BY event_time)
         - row_number() OVER (PARTITION BY device_id, type, value ORDER BY event_time) AS run
    FROM points)
SELECT device_id, type, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS points, value, bool_or(event_time = last_time) AS ongoing
FROM numbered GROUP BY device_id, type, value, run
HAVING count(*) >= 6 AND ended_at >= started_at + INTERVAL 3 HOUR"""


def spike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find in-range readings that deviate sharply from the rolling median (Hampel filter)."""
    return analyse_archive(spark, data_dir, incidents.find_spikes)


SPIKE_READINGS_SQL = f"""
WITH {ARCHIVE_SQL},
framed AS (
    SELECT *, list(value) OVER (PARTITION BY device_id, type ORDER BY event_time
                                ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS around
    FROM points QUALIFY len(around) = 7),
centred AS (SELECT *, list_median(around) AS local_median FROM framed)
SELECT device_id, type, event_time, value, local_median,
       abs(value - local_median)
           / nullif(1.4826 * list_median([abs(v - local_median) FOR v IN around]), 0) AS score
FROM centred WHERE score > 5"""


def peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's daily deviation from the median of the devices on its floor."""
    return incidents.deviation_from_peers(read_archived_readings(spark, data_dir))


PEER_DEVIATION_SQL = f"""
WITH {ARCHIVE_SQL},
means AS (
    SELECT building, floor, type, hour_start, device_id, avg(value) AS mean
    FROM readings WHERE floor IS NOT NULL GROUP BY ALL),
levels AS (
    SELECT building, floor, type, hour_start, median(mean) AS level
    FROM means GROUP BY ALL HAVING count(*) >= 3)
SELECT device_id, type, hour_start::DATE AS event_date, count(*) AS cells,
       avg(mean - level) AS mean_deviation, max(abs(mean - level)) AS max_abs_deviation
FROM means JOIN levels USING (building, floor, type, hour_start) GROUP BY ALL"""
