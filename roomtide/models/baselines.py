"""Estimate each sensor's baseline mean and standard deviation using sigma clipping."""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    isnan,
    least,
    lit,
    pmod,
    sqrt,
    xxhash64,
)

from roomtide.functions.summaries import weighted_mean
from roomtide.operators.groups import (
    MAX_GROUP_ROWS,
    map_groups,
    find_oversized_groups,
    register_module_by_value,
)
from roomtide.schemas import SERIES_KEYS
from roomtide.sources.scratch import store

register_module_by_value(__name__)

# Prevents rounding errors from clipping a nearly constant series.
_EPSILON = 1e-6

_LANE_STATS_SCHEMA = (
    "device_id string, type string, lanes long, kept long, total long, rounds int, mean double,"
    " variance double, least double, greatest double"
)


def clip_outliers(
    readings: DataFrame,
    sigmas: float = 3.0,
    max_passes: int = 10,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute each series' mean and standard deviation after iteratively removing outliers.

    Each pass drops values more than ``sigmas`` standard deviations from the mean of the remaining
    values; ``rounds`` counts the passes that dropped any. Clipping operates on distinct value
    counts, hashed into buckets (lanes) of about ``max_group_rows`` rows. Lane statistics are merged
    after every pass. Nearly all series fit in one lane, which runs all its passes locally.
    """
    if sigmas < 1:
        raise ValueError(
            "clipping at less than one deviation could discard every value"
        )
    series_keys = list(SERIES_KEYS)
    value_counts = store(readings.groupBy(*series_keys, "value").count())
    # The retained values always form one interval, so tracking its bounds is enough.
    pending = value_counts.groupBy(*series_keys).agg(
        ceil(F.count("*") / max_group_rows).alias("lanes"),
        lit(0).alias("rounds"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    clip = partial(_clip_lanes, sigmas=sigmas, max_passes=max_passes)
    results = []
    mean = col("mean_value")
    threshold = sigmas * col("stddev_value") + _EPSILON
    bounds = {
        "low": greatest("least", mean - threshold),
        "high": least("greatest", mean + threshold),
    }
    has_outlier = (col("least") < mean - threshold) | (
        col("greatest") > mean + threshold
    )
    should_continue = (
        has_outlier & ~isnan(mean - threshold) & (col("rounds") < max_passes)
    )
    while not results or not pending.isEmpty():
        pending = store(pending.select(*series_keys, "lanes", "rounds", "low", "high"))
        df = value_counts.join(pending, series_keys)
        df = df.withColumn("lane", pmod(xxhash64("value"), "lanes"))
        stats = store(
            _merge_lane_stats(
                map_groups(
                    df, [*series_keys, "lane"], "value", clip, _LANE_STATS_SCHEMA
                )
            )
        )
        results.append(stats.filter(~should_continue))
        pending = stats.filter(should_continue).withColumns(
            bounds | {"rounds": col("rounds") + 1}
        )
    discarded = (col("total") - col("kept")).alias("discarded")
    final_stats = reduce(DataFrame.union, results)
    return final_stats.select(
        *series_keys, "kept", discarded, "rounds", "mean_value", "stddev_value"
    )


def _clip_lanes(
    lanes: pa.RecordBatch, sizes: np.ndarray, sigmas: float, max_passes: int
) -> pa.RecordBatch:
    """Compute inlier statistics per lane, running all passes locally for single-lane series."""
    offsets = np.cumsum(sizes) - sizes
    value, count, low, high = (
        lanes[name].to_numpy() for name in ("value", "count", "low", "high")
    )
    rounds = lanes["rounds"].to_numpy()[offsets]
    is_single_lane = lanes["lanes"].to_numpy()[offsets] == 1
    is_inlier = (value >= low) & (value <= high)
    while True:
        inlier_count = np.add.reduceat(count * is_inlier, offsets)
        mean = np.add.reduceat(count * is_inlier * value, offsets) / np.maximum(
            inlier_count, 1
        )
        distance = np.where(is_inlier, np.abs(value - np.repeat(mean, sizes)), 0.0)
        variance = np.add.reduceat(count * distance**2, offsets) / np.maximum(
            inlier_count, 1
        )
        threshold = np.where(
            is_single_lane & (rounds < max_passes),
            sigmas * np.sqrt(variance) + _EPSILON,
            np.inf,
        )
        if not (is_outlier := distance > np.repeat(threshold, sizes)).any():
            break
        rounds += np.logical_or.reduceat(is_outlier, offsets)
        is_inlier &= ~is_outlier
    stats = {
        "kept": inlier_count,
        "total": np.add.reduceat(count, offsets),
        "rounds": rounds,
        "mean": mean,
        "variance": variance,
        "least": np.minimum.reduceat(np.where(is_inlier, value, np.inf), offsets),
        "greatest": np.maximum.reduceat(np.where(is_inlier, value, -np.inf), offsets),
    }
    return pa.record_batch(
        {key: lanes[key].take(offsets) for key in (*SERIES_KEYS, "lanes")} | stats
    )


def _merge_lane_stats(lanes: DataFrame) -> DataFrame:
    """Merge per-lane statistics into per-series statistics."""
    series_window = Window.partitionBy(*SERIES_KEYS)
    inlier_count = col("kept")
    mean = F.sum(inlier_count * col("mean")).over(series_window) / F.sum(
        inlier_count
    ).over(series_window)
    return (
        lanes.withColumn("mean_value", mean)
        .withColumn("square", col("variance") + (col("mean") - col("mean_value")) ** 2)
        .groupBy(*SERIES_KEYS, "lanes", "rounds", "mean_value")
        .agg(
            *(F.sum(name).alias(name) for name in ("kept", "total")),
            sqrt(weighted_mean("square", "kept")).alias("stddev_value"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
        )
    )
