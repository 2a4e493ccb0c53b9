"""Floor and building reports computed from the archive."""

from pyspark.sql import DataFrame, SparkSession

from roomtide.analytics import reports
from roomtide.plans.inputs import ARCHIVE_SQL, read_archived_readings
from roomtide.sources.scratch import store


def hourly_floor_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the base table for dashboards: aggregates per floor, type and hour."""
    return store(reports.hourly_rollup(read_archived_readings(spark, data_dir)), output)


HOURLY_FLOOR_ROLLUP_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT building, floor, type, hour_start, count(*) AS readings,
       count(DISTINCT device_id) AS devices, min(value) AS min_value, avg(value) AS mean_value,
       max(value) AS max_value, stddev_samp(value) AS stddev_value
FROM readings GROUP BY ALL"""


def daily_location_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily aggregates per type at floor, building and estate level."""
    return reports.location_subtotals(read_archived_readings(spark, data_dir))


DAILY_LOCATION_SUBTOTALS_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT event_date, type,
       CASE grouping(building, floor) WHEN 0 THEN 'floor' WHEN 1 THEN 'building' ELSE 'estate' END
           AS level,
       building, floor, count(*) AS readings, count(DISTINCT device_id) AS devices,
       avg(value) AS mean_value
FROM readings GROUP BY event_date, type, ROLLUP (building, floor)"""


def floor_climate_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot median temperature, humidity and CO2 into one row per floor and hour."""
    return reports.floor_climate(read_archived_readings(spark, data_dir))


FLOOR_CLIMATE_WIDE_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT building, floor, hour_start, median(value) FILTER (type = 'temperature') AS temperature,
       median(value) FILTER (type = 'humidity') AS humidity,
       median(value) FILTER (type = 'co2') AS co2, count(*) AS readings
FROM readings WHERE type IN ('temperature', 'humidity', 'co2') GROUP BY ALL"""


def daily_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily percentiles per building and type, for air-quality reporting."""
    return reports.daily_percentiles(read_archived_readings(spark, data_dir))


DAILY_VALUE_PERCENTILES_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT building, type, event_date, count(*) AS readings,
       quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99
FROM readings GROUP BY ALL"""


def worst_co2_floors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten floors by number of 15-minute intervals with high CO2."""
    return reports.rank_high_co2_floors(read_archived_readings(spark, data_dir))


WORST_CO2_FLOORS_SQL = f"""
WITH {ARCHIVE_SQL},
floors AS (
    SELECT event_date, building, floor, max(value) AS peak_value,
           count(DISTINCT time_bucket(INTERVAL 15 MINUTE, event_time)) AS high_quarters
    FROM readings WHERE type = 'co2' AND floor IS NOT NULL AND value > 1000 GROUP BY ALL)
SELECT event_date,
       row_number() OVER (PARTITION BY event_date
                          ORDER BY high_quarters DESC, peak_value DESC, building, floor)::INTEGER
           AS position,
       building, floor, high_quarters, peak_value
FROM floors QUALIFY position <= 10"""


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly weekday and weekend profiles per building, for HVAC scheduling."""
    return reports.typical_day_profiles(read_archived_readings(spark, data_dir))


HOUR_OF_DAY_PROFILE_SQL = f"""
WITH {ARCHIVE_SQL},
hourly AS (SELECT building, type, hour_start, avg(value) AS mean FROM readings GROUP BY ALL)
SELECT building, type, isodow(hour_start) >= 6 AS weekend,
       hour(hour_start)::INTEGER AS hour_of_day, count(*) AS days, avg(mean) AS typical_value,
       min(mean) AS low_value, max(mean) AS high_value
FROM hourly GROUP BY ALL"""


def metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measurement types on each floor."""
    return reports.correlate_types(read_archived_readings(spark, data_dir))


METRIC_CORRELATION_SQL = f"""
WITH {ARCHIVE_SQL},
hourly AS (
    SELECT building, floor, type, hour_start, median(value) AS m FROM readings GROUP BY ALL)
SELECT building, floor, a.type AS type_a, b.type AS type_b, count(*) AS hours,
       CASE WHEN count(DISTINCT a.m) > 1 AND count(DISTINCT b.m) > 1 THEN corr(a.m, b.m) END
           AS correlation
FROM hourly a JOIN hourly b USING (building, floor, hour_start)
WHERE a.type < b.type GROUP BY ALL HAVING count(*) >= 24"""


def daily_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day Kolmogorov-Smirnov distance per building and type."""
    return reports.distribution_shift(read_archived_readings(spark, data_dir))


DAILY_DISTRIBUTION_SHIFT_SQL = f"""
WITH {ARCHIVE_SQL},
pooled AS (
    SELECT building, type, event_date, value, 1 AS today FROM readings
    UNION ALL SELECT building, type, event_date + 1, value, 0 FROM readings),
curves AS (
    SELECT building, type, event_date,
           sum(today) OVER pair AS n, sum(1 - today) OVER pair AS m,
           sum(today) OVER (pair ORDER BY value) AS n_up_to,
           sum(1 - today) OVER (pair ORDER BY value) AS m_up_to
    FROM pooled WINDOW pair AS (PARTITION BY building, type, event_date))
SELECT building, type, event_date, n::BIGINT AS readings, m::BIGINT AS previous_readings,
       max(abs(n_up_to / n - m_up_to / m)) AS distance
FROM curves WHERE n > 0 AND m > 0 GROUP BY ALL"""
