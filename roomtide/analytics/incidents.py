"""Detect anomalies that range checks miss: gaps, high CO2, stuck values, spikes and outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    floor,
    greatest,
    inline,
    lag,
    least,
    sort_array,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
)

from roomtide.analytics.reports import filter_known_floors
from roomtide.analytics.series import to_points
from roomtide.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    event_hour,
    period_index,
    seconds_between,
    utc_date,
)
from roomtide.functions.rules import HIGH_CO2_PPM
from roomtide.operators.groups import MAX_GROUP_ROWS, find_oversized_groups
from roomtide.operators.quantiles import MAX_COLLECTED_VALUES, sketch_pruned_medians
from roomtide.operators.runs import find_runs
from roomtide.operators.sliced import filter_by_neighbours
from roomtide.schemas import FLOOR_KEYS, SERIES_KEYS
from roomtide.sources.scratch import store

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826

# Peer group key: devices measuring the same type on the same floor in the same hour.
CELL = (*FLOOR_KEYS, "type", "hour_start")

# Partition key covering one day of peer groups for a floor and sensor type.
_FLOOR_DAY = [*FLOOR_KEYS, "type", "event_date"]


def find_reporting_gaps(readings: DataFrame, threshold_s: int = 2 * HOUR) -> DataFrame:
    """Return gaps longer than ``threshold_s`` between a device's consecutive readings.

    Such a gap cannot fit inside a time bucket of ``threshold_s``, so only each bucket's first and
    last timestamps are kept. The window then has a few rows per day even for the busiest device.
    """
    buckets = readings.groupBy(
        "device_id", period_index("event_time", threshold_s)
    ).agg(F.min("event_time").alias("gap_end"), F.max("event_time").alias("last_time"))
    gap_start = lag("last_time").over(
        Window.partitionBy("device_id").orderBy("gap_end")
    )
    return (
        buckets.select("device_id", gap_start.alias("gap_start"), "gap_end")
        .withColumn("gap_s", floor(seconds_between("gap_start", "gap_end")))
        .filter(col("gap_s") > threshold_s)
    )


def find_co2_episodes(
    readings: DataFrame,
    high_ppm: float = HIGH_CO2_PPM,
    min_duration_s: int = 30 * MINUTE,
    max_pause_s: int = HOUR,
) -> DataFrame:
    """Return each device's sustained periods of continuously high CO2, with their peaks."""
    negated_time = -unix_micros("event_time")
    points = to_points(readings.filter(col("type") == "co2")).withColumns(
        {
            "high": col("value") > high_ppm,
            "peak": struct("value", negated_time.alias("earliness")),
        }
    )
    is_sustained = col("high") & (
        seconds_between("started_at", "ended_at") >= min_duration_s
    )
    episodes = find_runs(
        points,
        ["device_id"],
        ["high"],
        max_pause_s=max_pause_s,
        greatest=["peak"],
        keep=is_sustained,
    )
    return episodes.select(
        "device_id",
        "started_at",
        "ended_at",
        "points",
        col("peak.value").alias("peak_value"),
        timestamp_micros(-col("peak.earliness")).alias("peak_at"),
    )


def find_stuck_runs(
    readings: DataFrame, min_points: int = 6, min_duration_s: int = 3 * HOUR
) -> DataFrame:
    """Return long runs of identical consecutive values in each series."""
    meets_min_duration = seconds_between("started_at", "ended_at") >= min_duration_s
    is_stuck = meets_min_duration & (col("points") >= min_points)
    is_ongoing = col("next_at").isNull().alias("ongoing")
    runs = find_runs(to_points(readings), SERIES_KEYS, ["value"], keep=is_stuck)
    return runs.select(
        *SERIES_KEYS, "started_at", "ended_at", "points", "value", is_ongoing
    )


def find_spikes(
    readings: DataFrame, reach: int = 3, min_score: float = 5.0
) -> DataFrame:
    """Detect spikes using a Hampel filter with ``reach`` neighbours on each side.

    ``score`` is the distance from the local median in robust standard deviations.
    """
    sorted_values = [col("around")[i] for i in range(2 * reach + 1)]
    median = sorted_values[reach]
    # The values nearest the median are contiguous in sorted order, so the MAD needs no second sort.
    spans = zip(sorted_values, sorted_values[reach:], strict=False)
    mad = least(*(greatest(median - low, high - median) for low, high in spans))
    score = try_divide(F.abs(col("value") - median), MAD_TO_SIGMA * mad)
    spikes = filter_by_neighbours(
        to_points(readings),
        SERIES_KEYS,
        "event_time",
        period_index("event_time", DAY),
        column=col("value"),
        reach=reach,
        describe=lambda values: sort_array(array(*values)),
        keep=sorted_values[0].isNotNull() & (score > min_score),
    )
    return spikes.withColumns({"local_median": median, "score": score}).drop("around")


def deviation_from_peers(
    readings: DataFrame,
    min_devices: int = 3,
    max_group_rows: int = MAX_GROUP_ROWS,
    max_listed: int = MAX_COLLECTED_VALUES,
) -> DataFrame:
    """Compute each series' daily deviation from the other devices on its floor.

    In each peer group (`CELL`) with at least ``min_devices``, a device's deviation is its mean
    minus the median of all device means. A floor-day with at most ``max_listed`` means is processed
    in one task. Peer groups with more than ``max_group_rows`` devices stay distributed.
    """
    means = store(
        filter_known_floors(readings)
        .groupBy(*FLOOR_KEYS, "type", event_hour(), "device_id")
        .agg(avg("value").alias("value"))
    )
    if max_listed:
        small_groups, large_groups = _split_floor_days_by_size(
            means, min(max_listed, max_group_rows)
        )
        joined = _with_joined_medians(large_groups, min_devices, max_group_rows)
        with_medians = joined.unionByName(
            _with_local_medians(small_groups, min_devices)
        )
    else:
        with_medians = _with_joined_medians(means, min_devices, max_group_rows)
    deviation = col("value") - col("median")
    return with_medians.groupBy(
        *SERIES_KEYS, utc_date("hour_start").alias("event_date")
    ).agg(
        count("*").alias("cells"),
        avg(deviation).alias("mean_deviation"),
        F.max(F.abs(deviation)).alias("max_abs_deviation"),
    )


def _split_floor_days_by_size(
    means: DataFrame, max_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``means`` into small floor-days (at most ``max_rows`` rows) and large ones.

    Large groups are materialised. Small groups are repartitioned by floor-day, so a single shuffle
    co-locates both the devices in a peer group and each device's hourly means.
    """
    with_date = means.withColumn("event_date", utc_date("hour_start"))
    hot_keys = store(find_oversized_groups(with_date, _FLOOR_DAY, max_rows))
    small_groups = with_date.dropna(subset=CELL).join(hot_keys, _FLOOR_DAY, "left_anti")
    large_groups = with_date.join(hot_keys, _FLOOR_DAY, "left_semi").drop("event_date")
    shuffle_partitions = int(
        means.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(shuffle_partitions, 1 + means.count() // MAX_GROUP_ROWS)
    # Reverse the keys: matching the join key order would stop Spark splitting skewed join partitions.
    return small_groups.repartition(num_partitions, *reversed(_FLOOR_DAY)), store(
        large_groups
    )


def _with_local_medians(means: DataFrame, min_devices: int) -> DataFrame:
    """Add peer group ``members`` and ``median`` to each mean within its floor-day partition."""
    peers = collect_list(struct("device_id", "value")).alias("peers")
    return (
        means.groupBy("hour_start", *_FLOOR_DAY)
        .agg(count("*").alias("members"), F.median("value").alias("median"), peers)
        .filter(col("members") >= min_devices)
        .select(*CELL, "members", "median", inline("peers"))
    )


def _with_joined_medians(
    means: DataFrame, min_devices: int, max_group_rows: int
) -> DataFrame:
    """Add ``members`` and ``median`` for peer groups of any size, using several shuffles."""
    medians = sketch_pruned_medians(
        means, CELL, find_oversized_groups(means, CELL, max_group_rows)
    )
    return means.join(store(medians.filter(col("members") >= min_devices)), list(CELL))
