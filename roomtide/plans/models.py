"""Models fitted to the archived readings."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from roomtide.models.baselines import clip_outliers
from roomtide.models.change_points import find_steady_periods
from roomtide.models.climate import score_climate
from roomtide.models.faults import score_faulty_days
from roomtide.models.forecast import forecast_co2
from roomtide.models.peers import fit_biases, fit_peer_regressions
from roomtide.models.usage import estimate_occupancy, cluster_usage_patterns
from roomtide.models.zones import find_thermal_zones
from roomtide.plans.inputs import ARCHIVE_SQL, analyse_archive, read_archived_readings
from roomtide.plans.reports import FLOOR_CLIMATE_WIDE_SQL
from roomtide.sources.catalog import load

# Train/test split: readings and labels before these cutoffs train the models; the rest are scored.
READINGS_CUTOFF = datetime(2025, 3, 10, tzinfo=timezone.utc)
VERDICTS_CUTOFF = date(2025, 3, 9)


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's baseline mean and standard deviation after sigma clipping."""
    return clip_outliers(read_archived_readings(spark, data_dir))


def _clipping_pass_sql(number: int) -> str:
    return f"""
pass_{number} AS MATERIALIZED (
    SELECT device_id, type, value, coalesce(dropped_in, CASE
        WHEN abs(value - avg(value) OVER rest) > 3 * stddev_pop(value) OVER rest + 1e-6
        THEN {number} END) AS dropped_in
    FROM pass_{number - 1} p WINDOW rest AS (PARTITION BY device_id, type, p.dropped_in))"""


CLIPPED_BASELINES_SQL = f"""
WITH {ARCHIVE_SQL},
pass_0 AS (SELECT device_id, type, value, NULL::INTEGER AS dropped_in FROM readings),
{",".join(map(_clipping_pass_sql, range(1, 11)))}
SELECT device_id, type, count(*) - count(dropped_in) AS kept, count(dropped_in) AS discarded,
       coalesce(max(dropped_in), 0) AS rounds,
       avg(value) FILTER (dropped_in IS NULL) AS mean_value,
       stddev_pop(value) FILTER (dropped_in IS NULL) AS stddev_value
FROM pass_10 GROUP BY ALL"""


def correlated_sensor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each building's sensors into thermal zones by temperature correlation."""
    return find_thermal_zones(read_archived_readings(spark, data_dir))


CORRELATED_SENSOR_GROUPS_SQL = f"""
WITH RECURSIVE {ARCHIVE_SQL},
hourly AS MATERIALIZED (
    SELECT building, device_id, hour_start, median(value) AS m
    FROM readings WHERE type = 'temperature' GROUP BY ALL),
links AS MATERIALIZED (
    SELECT building, a.device_id AS via, b.device_id AS beyond
    FROM hourly a JOIN hourly b USING (building, hour_start) GROUP BY ALL
    HAVING count(*) >= 48 AND min(a.m) < max(a.m) AND min(b.m) < max(b.m)
       AND corr(a.m, b.m) >= 0.8),
reach AS (
    SELECT building, device_id, device_id AS via FROM hourly
    UNION SELECT building, device_id, beyond FROM reach JOIN links USING (building, via))
SELECT building, device_id, min(via) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"""


def sensor_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's constant bias by median polish, without a calibrated reference."""
    return fit_biases(read_archived_readings(spark, data_dir))


def _median_polish_iteration_sql(number: int) -> str:
    return f"""
levels_{number} AS MATERIALIZED (
    SELECT building, floor, type, hour_start, median(m - bias) AS level
    FROM observed JOIN biases_{number - 1} USING (device_id, type) GROUP BY ALL),
biases_{number} AS MATERIALIZED (
    SELECT device_id, type, count(*) AS observations, median(m - level) AS bias
    FROM observed JOIN levels_{number} USING (building, floor, type, hour_start) GROUP BY ALL)"""


SENSOR_BIAS_FIT_SQL = f"""
WITH {ARCHIVE_SQL},
hourly AS (
    SELECT building, floor, type, hour_start, device_id, median(value) AS m
    FROM readings WHERE floor IS NOT NULL GROUP BY ALL),
observed AS MATERIALIZED (
    FROM hourly QUALIFY count(*) OVER (PARTITION BY building, floor, type, hour_start) >= 3),
biases_0 AS (SELECT DISTINCT device_id, type, 0 AS bias FROM observed),
{",".join(map(_median_polish_iteration_sql, range(1, 6)))}
SELECT * FROM biases_5"""


def series_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each sensor's series at change points, to date faults and relocations."""
    return find_steady_periods(read_archived_readings(spark, data_dir))


def forecast_floor_co2(
    spark: SparkSession, data_dir: str, cutoff: datetime = READINGS_CUTOFF
) -> DataFrame:
    """Forecast each floor's CO2 one hour ahead, so that ventilation can start early."""
    return forecast_co2(read_archived_readings(spark, data_dir), cutoff)


def classify_faulty_days(
    spark: SparkSession, data_dir: str, cutoff: date = VERDICTS_CUTOFF
) -> DataFrame:
    """Predict the fault probability of each inspected device-day from the cutoff onwards."""

    def score_readings(readings_df: DataFrame) -> DataFrame:
        labels_df = load(readings_df.sparkSession, data_dir, "fault_labels")
        return score_faulty_days(readings_df, labels_df, cutoff)

    return analyse_archive(spark, data_dir, score_readings)


def cluster_floor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the floors' daily CO2 profiles into four usage patterns."""
    return cluster_usage_patterns(read_archived_readings(spark, data_dir))


def estimate_floor_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each floor's occupancy over time from CO2 build-up and decay."""
    return estimate_occupancy(read_archived_readings(spark, data_dir))


def climate_anomaly_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = READINGS_CUTOFF
) -> DataFrame:
    """Compute hourly anomaly scores per floor from the cutoff onwards.

    The score is the squared Mahalanobis distance over temperature, humidity and CO2.
    """
    return score_climate(read_archived_readings(spark, data_dir), cutoff)


CLIMATE_ANOMALY_SCORES_SQL = f"""
WITH vectors AS (
    SELECT building, floor, hour_start, temperature AS x, humidity AS y, co2 AS z
    FROM ({FLOOR_CLIMATE_WIDE_SQL}) WHERE floor + temperature + humidity + co2 IS NOT NULL),
models AS (
    SELECT building, floor, count(*) AS training_hours, avg(x) AS mx, avg(y) AS my, avg(z) AS mz,
           var_samp(x) + 0.01 AS xx, var_samp(y) + 0.01 AS yy, var_samp(z) + 0.01 AS zz,
           covar_samp(x, y) AS xy, covar_samp(x, z) AS xz, covar_samp(y, z) AS yz
    FROM vectors WHERE hour_start < TIMESTAMP '2025-03-10' GROUP BY ALL HAVING count(*) >= 24),
deviations AS (
    SELECT *, x - mx AS u, y - my AS v, z - mz AS w
    FROM vectors JOIN models USING (building, floor) WHERE hour_start >= TIMESTAMP '2025-03-10')
SELECT building, floor, hour_start, training_hours,
       (u * u * (yy * zz - yz * yz) + v * v * (xx * zz - xz * xz) + w * w * (xx * yy - xy * xy)
        + 2 * u * v * (xz * yz - xy * zz) + 2 * u * w * (xy * yz - xz * yy)
        + 2 * v * w * (xy * xz - xx * yz))
       / (xx * (yy * zz - yz * yz) + xy * (xz * yz - xy * zz) + xz * (xy * yz - xz * yy)) AS score,
       score > 16.27 AS unusual
FROM deviations"""


def virtual_temperature_sensor(
    spark: SparkSession, data_dir: str, cutoff: datetime = READINGS_CUTOFF
) -> DataFrame:
    """Fit a linear regression of each device's temperature on its peers', to impute outages."""
    return fit_peer_regressions(read_archived_readings(spark, data_dir), cutoff)


VIRTUAL_TEMPERATURE_SENSOR_SQL = f"""
WITH {ARCHIVE_SQL},
hourly AS (
    SELECT building, floor, device_id, hour_start, median(value) AS y
    FROM readings WHERE type = 'temperature' GROUP BY ALL),
pairs AS (
    SELECT own.*, own.hour_start < TIMESTAMP '2025-03-10' AS training, avg(other.y) AS x
    FROM hourly own JOIN hourly other USING (building, floor, hour_start)
    WHERE own.device_id <> other.device_id GROUP BY ALL),
fits AS (
    SELECT building, floor, device_id, count(*) AS training_hours, regr_slope(y, x) AS slope,
           regr_intercept(y, x) AS intercept
    FROM pairs WHERE training GROUP BY ALL HAVING count(*) >= 24 AND max(x) - min(x) > 0.01)
SELECT fits.*, count(*) FILTER (NOT training) AS test_hours,
       sqrt(avg((y - slope * x - intercept) ^ 2) FILTER (NOT training)) AS test_rmse
FROM fits JOIN pairs USING (building, floor, device_id) GROUP BY ALL"""
