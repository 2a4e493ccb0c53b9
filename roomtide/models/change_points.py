"""Change point detection for level shifts in sensor readings."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, timestamp_seconds
from pyspark.sql.types import DoubleType, LongType, StringType

from roomtide.functions.clock import HOUR, period_index
from roomtide.operators.groups import map_groups, register_module_by_value
from roomtide.schemas import SERIES_KEYS, build_schema

register_module_by_value(__name__)

_PERIODS_SCHEMA = build_schema(
    device_id=StringType(),
    type=StringType(),
    first_hour=LongType(),
    last_hour=LongType(),
    hours=LongType(),
    level=DoubleType(),
)


def find_steady_periods(
    readings: DataFrame, min_hours: int = 72, min_length: int = 6
) -> DataFrame:
    """Segment each series with at least ``min_hours`` hourly means into constant-level periods.

    Daily seasonality is removed first by subtracting the series' median for each hour of the day.
    Readings are pre-aggregated, so the task that segments a series only receives its hourly means.
    """
    if min_hours < min_length:
        raise ValueError("a series must be long enough for one period")

    def segment_series(batch: pa.RecordBatch, sizes: np.ndarray) -> pa.RecordBatch:
        hours = batch["hour"].to_numpy()
        means = batch["mean"].to_numpy()
        segments = []
        for start, end in pairwise(np.cumsum([0, *sizes])):
            if end - start >= min_hours:
                residuals = _remove_daily_seasonality(
                    hours[start:end], means[start:end]
                )
                penalty = 3 * np.log(len(residuals)) * residuals.var() + 1e-6
                bounds = pairwise(
                    find_optimal_segmentation(residuals, penalty, min_length)
                )
                segments += [
                    (start + a, start + b - 1, residuals[a:b].mean()) for a, b in bounds
                ]
        periods = np.array(segments, [("first", int), ("last", int), ("level", float)])
        first, last = periods["first"], periods["last"]
        key_columns = batch.select(SERIES_KEYS).take(first).columns
        stat_columns = [hours[first], hours[last], last - first + 1, periods["level"]]
        return pa.record_batch(key_columns + stat_columns, names=_PERIODS_SCHEMA.names)

    hour = period_index("event_time", HOUR).alias("hour")
    means = readings.groupBy(*SERIES_KEYS, hour).agg(avg("value").alias("mean"))
    timestamps = {
        c: timestamp_seconds(col(c) * HOUR) for c in ("first_hour", "last_hour")
    }
    return map_groups(
        means, SERIES_KEYS, "hour", segment_series, _PERIODS_SCHEMA
    ).withColumns(timestamps)


def _remove_daily_seasonality(hours: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Subtract the hour-of-day median from each hourly mean."""
    _, hour_groups, sizes = np.unique(
        hours % 24, return_inverse=True, return_counts=True
    )
    sorted_means = means[np.lexsort((means, hour_groups))]
    offsets = np.cumsum(sizes) - sizes
    medians = (
        sorted_means[offsets + (sizes - 1) // 2] + sorted_means[offsets + sizes // 2]
    ) / 2
    return means - medians[hour_groups]


def find_optimal_segmentation(
    values: np.ndarray, penalty: float, min_length: int
) -> list[int]:
    """Return the segment boundaries that minimise squared error plus ``penalty`` per segment.

    Uses optimal partitioning with pruning (PELT; Killick, Fearnhead and Eckley, 2012): a candidate
    start whose cost exceeds the best by more than ``penalty`` can never become optimal. Solutions
    for ``min_length`` consecutive end positions are independent, so they are computed together.
    """
    size = len(values)
    prefix_sums = np.concatenate([[0.0], np.cumsum(values - values.mean())])
    # The total sum of squares is constant across segmentations, so only the explained part counts.
    cost = np.full(size + 1, np.inf)
    cost[0] = 0.0
    backpointers = np.zeros(size + 1, dtype=int)
    starts = np.arange(min_length)
    for first_end in range(min_length, size + 1, min_length):
        ends = np.arange(first_end, min(first_end + min_length, size + 1))
        lengths = ends[:, None] - starts
        candidate_costs = (
            cost[starts]
            - (prefix_sums[ends, None] - prefix_sums[starts]) ** 2 / lengths
        )
        feasible_costs = np.where(lengths < min_length, np.inf, candidate_costs)
        backpointers[ends] = starts[feasible_costs.argmin(axis=1)]
        cost[ends] = feasible_costs.min(axis=1) + penalty
        starts = np.concatenate([starts[candidate_costs[0] <= cost[first_end]], ends])
    bounds = [size]
    while bounds[-1]:
        bounds.append(int(backpointers[bounds[-1]]))
    return bounds[::-1]
