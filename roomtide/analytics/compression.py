"""Time-series downsampling for long-term storage."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds

from roomtide.analytics.series import to_points
from roomtide.functions.clock import DAY, period_index
from roomtide.functions.rules import lookup_by_type
from roomtide.operators.groups import map_groups, register_module_by_value
from roomtide.schemas import SERIES_KEYS

register_module_by_value(__name__)

# Maximum interpolation error for a dropped point, in each sensor type's unit.
ERROR_TOLERANCES = {"temperature": 0.5, "humidity": 2.0, "co2": 50.0}


def downsample_series(
    readings: DataFrame, tolerances: Mapping[str, float] = ERROR_TOLERANCES
) -> DataFrame:
    """Downsample each series so linear interpolation recovers dropped points within tolerance.

    Each day of a series is downsampled independently and keeps its first and last point, so days
    can be stored and read separately. A day has at most 86,400 points. Sensor types missing from
    ``tolerances`` are excluded.
    """
    points = to_points(readings.filter(col("type").isin(*tolerances))).select(
        *SERIES_KEYS,
        unix_seconds("event_time").alias("second"),
        "value",
        period_index("event_time", DAY).alias("day"),
        lookup_by_type(tolerances).cast("double").alias("allowed"),
    )
    schema = "device_id string, type string, second long, value double"
    downsampled = map_groups(
        points, [*SERIES_KEYS, "day"], "second", _downsample_days, schema
    )
    return downsampled.select(
        *SERIES_KEYS, timestamp_seconds("second").alias("event_time"), "value"
    )


def _downsample_days(days: pa.RecordBatch, sizes: np.ndarray) -> pa.RecordBatch:
    """Run vectorised Douglas-Peucker on a batch of days.

    Each pass splits every segment whose maximum deviation exceeds the tolerance.
    """
    times, values, tolerances = (
        days[name].to_numpy() for name in ("second", "value", "allowed")
    )
    end_offsets = np.cumsum(sizes)
    left, right = end_offsets - sizes, end_offsets - 1
    keep_mask = np.zeros(len(times), dtype=bool)
    keep_mask[left] = keep_mask[right] = True

    while (has_interior := right - left > 1).any():
        left = left[has_interior]
        right = right[has_interior]
        split_idx, max_deviations = _find_max_deviations(times, values, left, right)
        needs_split = max_deviations > tolerances[left]
        keep_mask[split_idx[needs_split]] = True
        left = np.concatenate([left[needs_split], split_idx[needs_split]])
        right = np.concatenate([split_idx[needs_split], right[needs_split]])
    return days.select([*SERIES_KEYS, "second", "value"]).filter(keep_mask)


def _find_max_deviations(
    times: np.ndarray, values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and deviation of the interior point farthest from each segment.

    Segments run from ``left`` to ``right``. Ties go to the most central point, so an oscillating
    series is bisected instead of shrinking by one point per pass.
    """
    interior_counts = right - left - 1
    offsets = np.cumsum(interior_counts) - interior_counts
    segment = np.repeat(np.arange(len(left)), interior_counts)
    origin = left[segment]
    idx = origin + 1 + np.arange(len(segment)) - offsets[segment]
    slopes = (values[right] - values[left]) / (times[right] - times[left])
    deviations = np.abs(
        values[idx] - values[origin] - slopes[segment] * (times[idx] - times[origin])
    )
    max_deviations = np.maximum.reduceat(deviations, offsets)
    maxima = np.flatnonzero(deviations == max_deviations[segment])
    centre_dist = np.abs(2 * idx[maxima] - (left + right)[segment[maxima]])
    maxima_offsets = np.searchsorted(maxima, offsets)
    return (
        np.minimum.reduceat(centre_dist * len(times) + idx[maxima], maxima_offsets)
        % len(times),
        max_deviations,
    )
