"""Infer floor usage patterns and occupancy from CO2 readings."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    exp,
    greatest,
    lag,
    least,
    lit,
    ln,
    percentile,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from roomtide.analytics.reports import hourly_floor_co2
from roomtide.functions.clock import HOUR, seconds_between, utc_date
from roomtide.schemas import FLOOR_KEYS
from roomtide.sources.scratch import store

# Air changes per hour: the default for floors with no observed decay, and the plausible range.
DEFAULT_AIR_CHANGES = 0.5
AIR_CHANGE_RANGE = (0.1, 6.0)

# Lower bound for each usage level, as a fraction of the floor's peak load.
USE_LEVELS = {"heavy": 2 / 3, "moderate": 1 / 3, "light": 0.0}


def daily_curves(readings: DataFrame) -> DataFrame:
    """Collect the 24 hourly CO2 medians per floor and day into ``curve``, dropping partial days."""
    hours = sort_array(collect_list(struct("hour_start", "value")))
    return (
        hourly_floor_co2(readings)
        .groupBy(*FLOOR_KEYS, utc_date("hour_start").alias("event_date"))
        .agg(hours["value"].alias("curve"))
        .filter(size("curve") == 24)
    )


def cluster_usage_patterns(
    readings: DataFrame, max_clusters: int = 4, restarts: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster the `daily_curves` with k-means and report each curve's ``distance`` to its centroid.

    k-means can converge to a poor local optimum, so the lowest-cost restart is used.
    """
    curves = store(daily_curves(readings)).withColumn(
        "features", array_to_vector(col("curve"))
    )
    # MLlib fails if initialisation finds fewer than k distinct curves, so cap k at the distinct
    # count and run k initialisation steps.
    k = curves.select(xxhash64("curve")).distinct().limit(max_clusters).count()

    def fit(restart: int) -> KMeansModel:
        kmeans = KMeans(
            k=k, initSteps=k, maxIter=50, seed=seed + restart, predictionCol="cluster"
        )
        return kmeans.fit(curves)

    if k < 2:
        clustered = curves.withColumn("cluster", lit(0))
    else:
        with ThreadPoolExecutor(restarts) as pool:
            models = pool.map(
                inheritable_thread_target(curves.sparkSession)(fit), range(restarts)
            )
            clustered = min(
                models, key=lambda model: model.summary.trainingCost
            ).transform(curves)

    mean_curve = array(*(avg(col("curve")[hour]) for hour in range(24)))
    centroids = clustered.groupBy("cluster").agg(mean_curve.alias("centre"))
    squared_diffs = zip_with("curve", "centre", lambda x, mean: (x - mean) * (x - mean))
    # Safe to broadcast: there is only one row per cluster.
    return clustered.join(broadcast(centroids), "cluster").select(
        *FLOOR_KEYS,
        "event_date",
        (_array_sum(col("curve")) / 24).alias("mean_value"),
        "cluster",
        sqrt(_array_sum(squared_diffs)).alias("distance"),
    )


def estimate_occupancy(readings: DataFrame, min_excess_ppm: float = 100.0) -> DataFrame:
    """Estimate occupancy and usage level for each floor-hour whose previous hour has data.

    Uses a mass balance: occupants add CO2 and ventilation removes it in proportion to the excess
    over the unoccupied level. That ``baseline_ppm`` is the floor's tenth percentile, and its
    ``air_changes`` per hour are estimated from its fastest decays, when it is empty. CO2 beyond the
    previous hour's carry-over is attributed to occupants, at the rate ``source_ppm_per_h``. This
    detects departures while CO2 is still high, and arrivals before it has built up.

    A floor is ``occupied`` if the steady-state excess is above ``min_excess_ppm``. Head counts
    would require the floor's volume, so ``load`` is the source rate relative to the floor's peak.
    """
    # Each window partition holds one row per hour for a single floor.
    floor_window = Window.partitionBy(*FLOOR_KEYS)
    time_window = floor_window.orderBy("hour_start")
    is_consecutive = (
        seconds_between(lag("hour_start").over(time_window), "hour_start") == HOUR
    )
    excess = col("excess")
    prev_excess = col("excess_before")
    rate = col("air_changes")

    is_clear_decay = (
        (excess < prev_excess)
        & (prev_excess > min_excess_ppm)
        & (excess > min_excess_ppm / 2)
    )
    measured_rate = percentile(
        when(is_clear_decay, ln(prev_excess / excess)), 0.9
    ).over(floor_window)
    min_rate, max_rate = map(lit, AIR_CHANGE_RANGE)
    estimated_rate = coalesce(measured_rate, lit(DEFAULT_AIR_CHANGES))
    air_changes = least(greatest(estimated_rate, min_rate), max_rate)

    decay_factor = exp(-rate)
    steady_state_excess = greatest(
        (excess - prev_excess * decay_factor) / (1 - decay_factor), lit(0.0)
    )
    source = col("source_ppm_per_h")
    is_occupied = col("occupied")
    peak_source = percentile(when(is_occupied, source), 0.95).over(floor_window)
    levels = (
        when(col("load") > threshold, name) for name, threshold in USE_LEVELS.items()
    )
    return (
        hourly_floor_co2(readings)
        .select(*FLOOR_KEYS, "hour_start", col("value").alias("co2"))
        .withColumn("baseline_ppm", percentile("co2", 0.1).over(floor_window))
        .withColumn("excess", col("co2") - col("baseline_ppm"))
        .withColumn(
            "excess_before", when(is_consecutive, lag(excess).over(time_window))
        )
        .filter(prev_excess.isNotNull())
        .withColumn("air_changes", air_changes)
        .withColumn("source_ppm_per_h", steady_state_excess * rate)
        .withColumn("occupied", steady_state_excess > min_excess_ppm)
        .withColumn(
            "load",
            when(is_occupied, least(source / peak_source, lit(1.0))).otherwise(0.0),
        )
        .withColumn("use", coalesce(*levels, lit("vacant")))
        .drop("excess", "excess_before")
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)
