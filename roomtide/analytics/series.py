"""Per-device time series transformations.

Wire timestamps have one-second resolution. After aggregating to one row per timestamp, a series
has at most 86,400 rows per day regardless of the device's reporting rate. No group in this module
spans more than one day plus a short overlap.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    ln,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from roomtide.functions.clock import DAY, HOUR, QUARTER_HOUR, seconds_between
from roomtide.functions.rules import UNITS
from roomtide.functions.summaries import weighted_mean
from roomtide.operators.asof import asof_join
from roomtide.operators.groups import map_groups, register_module_by_value
from roomtide.schemas import SERIES_KEYS

register_module_by_value(__name__)

# Coefficients of the Magnus formula over water.
MAGNUS_SLOPE = 17.62
MAGNUS_CELSIUS = 243.12

_AGG_UFUNCS = {
    "readings": np.add,
    "total": np.add,
    "min_value": np.minimum,
    "max_value": np.maximum,
}


def to_points(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by device, type and timestamp, keeping the maximum value."""
    return readings.groupBy(*SERIES_KEYS, "event_time").agg(
        F.max("value").alias("value")
    )


def trailing_stats(readings: DataFrame, span_s: int = HOUR) -> DataFrame:
    """Compute the rolling count, mean, min and max over ``span_s`` at each timestamp of a series.

    Spark recomputes a sliding window frame for every row, which takes 3,600 steps per row for a
    one-hour window at 1 Hz. This combines at most twelve pre-aggregated blocks instead.
    """

    def aggregate_windows(
        batch: pa.RecordBatch, group_sizes: np.ndarray
    ) -> pa.RecordBatch:
        since_midnight = batch["second"].to_numpy() - batch["day"].to_numpy() * DAY
        # Offset the groups along one axis, far enough apart that no window spans two groups.
        positions = (
            np.repeat(np.arange(len(group_sizes)), group_sizes) * 3 * DAY
            + since_midnight
        )
        end_indices = np.flatnonzero(since_midnight >= 0)
        start_indices = np.searchsorted(
            positions, positions[end_indices] - span_s, side="right"
        )
        result = batch.select([*SERIES_KEYS, "second"]).take(end_indices)
        for name, ufunc in _AGG_UFUNCS.items():
            aggregated = _reduce_ranges(
                batch[name].to_numpy(), start_indices, end_indices, ufunc
            )
            result = result.append_column(name, pa.array(aggregated))
        return result

    timestamp_stats = readings.groupBy(*SERIES_KEYS, "event_time").agg(
        count("*").alias("readings"),
        F.sum("value").alias("total"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    day_buckets = _with_day_overlap(timestamp_stats, span_s)
    schema = day_buckets.select(
        *SERIES_KEYS, "second", *_AGG_UFUNCS
    ).schema.simpleString()
    return map_groups(
        day_buckets, [*SERIES_KEYS, "day"], "second", aggregate_windows, schema
    ).select(
        *SERIES_KEYS,
        timestamp_seconds("second").alias("event_time"),
        "readings",
        (col("total") / col("readings")).alias("mean_value"),
        "min_value",
        "max_value",
    )


def _reduce_ranges(
    values: np.ndarray,
    start_indices: np.ndarray,
    end_indices: np.ndarray,
    ufunc: np.ufunc,
) -> np.ndarray:
    """Reduce ``values`` over each inclusive index range, using power-of-two block sizes."""
    result = values[end_indices]
    remaining = end_indices - start_indices
    block_size = 1
    while remaining.any():
        mask = (remaining & block_size) > 0
        remaining = remaining - mask * block_size
        result[mask] = ufunc(result[mask], values[(start_indices + remaining)[mask]])
        values = ufunc(values[:-block_size], values[block_size:])
        block_size *= 2
    return result


def time_weighted_means(readings: DataFrame, max_hold_s: int = HOUR) -> DataFrame:
    """Compute the time-weighted mean and the seconds covered per series and day.

    Each value is carried forward to the next point, for at most ``max_hold_s``, even past midnight.
    """
    second = col("second")
    day_start = col("day") * DAY
    valid_until = least(
        lead(second).over(_series_day_window()), second + max_hold_s, day_start + DAY
    )
    return (
        _with_day_overlap(to_points(readings), max_hold_s)
        .withColumn("held_s", valid_until - greatest(second, day_start))
        .filter(col("held_s") > 0)
        .groupBy(*SERIES_KEYS, "day")
        .agg(
            F.sum("held_s").alias("covered_s"),
            weighted_mean("value", "held_s").alias("mean_value"),
        )
        .withColumn("day", date_from_unix_date(col("day").cast("int")))
        .withColumnRenamed("day", "event_date")
    )


def resample(
    readings: DataFrame, step_s: int = QUARTER_HOUR, max_gap_s: int = 2 * HOUR
) -> DataFrame:
    """Resample each series to a regular grid, linearly interpolating gaps up to ``max_gap_s``."""
    second = col("second")
    value = col("value")
    tick = col("tick")
    gap = col("next_second") - second
    first_tick = ceil(second / step_s) * step_s
    segment_end = when(gap <= max_gap_s, col("next_second") - 1).otherwise(second)
    interpolated_value = value + (col("next_value") - value) * (tick - second) / gap
    return (
        _with_day_overlap(to_points(readings), -max_gap_s)
        .withColumns(
            {
                f"next_{c}": lead(c).over(_series_day_window())
                for c in ("second", "value")
            }
        )
        .filter((col("day") == floor(second / DAY)) & (first_tick <= segment_end))
        .withColumn("tick", explode(sequence(first_tick, segment_end, lit(step_s))))
        .select(
            *SERIES_KEYS,
            timestamp_seconds(tick).alias("grid_time"),
            when(tick == second, value).otherwise(interpolated_value).alias("value"),
            (tick != second).alias("interpolated"),
        )
    )


def dew_points(readings: DataFrame, max_age_s: int = HOUR) -> DataFrame:
    """Compute the dew point for each Celsius temperature from its device's latest humidity.

    Humidity readings older than ``max_age_s`` are treated as missing.
    """
    temperatures = readings.filter(
        (col("type") == "temperature") & (col("unit") == UNITS["temperature"])
    ).select("device_id", "event_time", col("value").alias("temperature"))
    humidities = to_points(readings.filter(col("type") == "humidity"))
    humidity_lookup = humidities.withColumn("fact", struct("value", "event_time"))

    is_recent = seconds_between("fact.event_time", "event_time") <= max_age_s
    celsius = col("temperature")
    humidity = when(is_recent, col("fact.value"))
    gamma = ln(humidity / 100) + MAGNUS_SLOPE * celsius / (MAGNUS_CELSIUS + celsius)
    return asof_join(temperatures, humidity_lookup, ["device_id"]).select(
        *temperatures.columns,
        humidity.alias("humidity"),
        when(is_recent, col("fact.event_time")).alias("humidity_time"),
        when(humidity > 0, MAGNUS_CELSIUS * gamma / (MAGNUS_SLOPE - gamma)).alias(
            "dew_point"
        ),
    )


def _with_day_overlap(points: DataFrame, overlap_s: int) -> DataFrame:
    """Replace ``event_time`` with epoch ``second`` and assign each point to a ``day`` bucket.

    A point is also copied to the adjacent day if shifting it by ``overlap_s`` crosses midnight.
    """
    if abs(overlap_s) > DAY:
        raise ValueError(
            "a point can reach at most one day into the past or the future"
        )
    second = col("second")
    event_day = floor(second / DAY)
    shifted_day = floor((second + overlap_s) / DAY)
    days = when(event_day == shifted_day, array(event_day)).otherwise(
        array(event_day, shifted_day)
    )
    epoch_points = points.withColumn("second", unix_seconds("event_time")).drop(
        "event_time"
    )
    return epoch_points.withColumn("day", explode(days))


def _series_day_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEYS, "day").orderBy("second")
