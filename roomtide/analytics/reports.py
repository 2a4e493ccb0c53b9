"""Aggregate reports at the floor, building and estate levels."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    date_add,
    desc,
    explode,
    greatest,
    grouping,
    least,
    lit,
    row_number,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from roomtide.functions.clock import (
    QUARTER_HOUR,
    event_date,
    event_hour,
    hour_of_day,
    is_weekend,
    period_index,
)
from roomtide.functions.rules import HIGH_CO2_PPM
from roomtide.functions.summaries import count_readings, value_stats
from roomtide.operators.quantiles import (
    exact_medians,
    exact_percentiles,
    bucketize_value,
)
from roomtide.schemas import FLOOR_KEYS
from roomtide.sources.scratch import store

CLIMATE_TYPES = ("temperature", "humidity", "co2")

REPORTED_PERCENTILES = {"p05": 5, "p50": 50, "p95": 95, "p99": 99}

_BUILDING_DAY_KEYS = ("building", "type", "event_date")


def filter_known_floors(readings: DataFrame) -> DataFrame:
    """Return the readings with a non-null floor."""
    return readings.filter(col("floor").isNotNull())


def hourly_medians(readings: DataFrame, *keys: str) -> DataFrame:
    """Compute the count (``readings``) and median (``value``) by ``keys`` and ``hour_start``."""
    return exact_medians(
        readings.select(*keys, event_hour(), "value"), [*keys, "hour_start"]
    )


def hourly_floor_co2(readings: DataFrame) -> DataFrame:
    """Compute the median CO2 (``value``) per known floor and hour."""
    return hourly_medians(
        filter_known_floors(readings).filter(col("type") == "co2"), *FLOOR_KEYS
    )


def hourly_rollup(readings: DataFrame) -> DataFrame:
    """Compute reading and device counts, min, mean, max and stddev per floor, type and hour."""
    return readings.groupBy(*FLOOR_KEYS, "type", event_hour()).agg(
        count_readings(),
        count_distinct("device_id").alias("devices"),
        *value_stats(),
        stddev_samp("value").alias("stddev_value"),
    )


def location_subtotals(readings: DataFrame) -> DataFrame:
    """Compute daily statistics per type at each ``level``: floor, building and estate."""
    day_keys = ["event_date", "type"]
    level = (
        when(grouping("building") == 1, "estate")
        .when(grouping("floor") == 1, "building")
        .otherwise("floor")
    )
    # Pre-aggregate per device so the three grouping sets expand those rows, not every reading.
    return (
        readings.groupBy(event_date(), "type", *FLOOR_KEYS, "device_id")
        .agg(count_readings(), F.sum("value").alias("total"))
        .groupingSets(
            [[*day_keys, *FLOOR_KEYS], [*day_keys, "building"], day_keys],
            *day_keys,
            *FLOOR_KEYS,
        )
        .agg(
            level.alias("level"),
            F.sum("readings").alias("readings"),
            count_distinct("device_id").alias("devices"),
            (F.sum("total") / F.sum("readings")).alias("mean_value"),
        )
        .select(*day_keys, "level", *FLOOR_KEYS, "readings", "devices", "mean_value")
    )


def floor_climate(readings: DataFrame) -> DataFrame:
    """Pivot median temperature, humidity and CO2 into one row per floor and hour."""
    medians = hourly_medians(
        readings.filter(col("type").isin(*CLIMATE_TYPES)), *FLOOR_KEYS, "type"
    )
    return medians.groupBy(*FLOOR_KEYS, "hour_start").agg(
        *(F.max(when(col("type") == t, col("value"))).alias(t) for t in CLIMATE_TYPES),
        F.sum("readings").alias("readings"),
    )


def daily_percentiles(
    readings: DataFrame, percentiles: Mapping[str, int] = REPORTED_PERCENTILES
) -> DataFrame:
    """Exact percentiles per building, type and day."""
    return exact_percentiles(
        readings.select("*", event_date()), _BUILDING_DAY_KEYS, percentiles
    )


def rank_high_co2_floors(
    readings: DataFrame, top_n: int = 10, threshold_ppm: float = HIGH_CO2_PPM
) -> DataFrame:
    """Return each day's ``top_n`` floors by number of 15-minute intervals with high CO2."""
    high_co2 = filter_known_floors(readings).filter(
        (col("type") == "co2") & (col("value") > threshold_ppm)
    )
    rank_window = Window.partitionBy("event_date").orderBy(
        desc("high_quarters"), desc("peak_value"), *FLOOR_KEYS
    )
    return (
        high_co2.groupBy(event_date(), *FLOOR_KEYS)
        .agg(
            count_distinct(period_index("event_time", QUARTER_HOUR)).alias(
                "high_quarters"
            ),
            F.max("value").alias("peak_value"),
        )
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select("event_date", "position", *FLOOR_KEYS, "high_quarters", "peak_value")
    )


def typical_day_profiles(readings: DataFrame) -> DataFrame:
    """Compute hourly weekday and weekend profiles per building and type, weighting days equally."""
    return (
        readings.groupBy("building", "type", event_hour())
        .agg(avg("value").alias("value"))
        .groupBy(
            "building",
            "type",
            is_weekend("hour_start").alias("weekend"),
            hour_of_day("hour_start").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("days"),
            avg("value").alias("typical_value"),
            F.min("value").alias("low_value"),
            F.max("value").alias("high_value"),
        )
    )


def correlate_types(readings: DataFrame, min_hours: int = 24) -> DataFrame:
    """Compute the Pearson correlation of hourly medians per floor and pair of types.

    The self-join uses one median per type and hour, regardless of the floor's device and reading
    counts. Types with fewer than ``min_hours`` hours, such as rare misspellings, are filtered out
    before the join.
    """
    hours_per_type = count("*").over(Window.partitionBy(*FLOOR_KEYS, "type"))
    medians = (
        hourly_medians(filter_known_floors(readings), *FLOOR_KEYS, "type")
        .withColumn("hours", hours_per_type)
        .filter(col("hours") >= min_hours)
        .select(*FLOOR_KEYS, "hour_start", "type", "value")
    )
    left = medians.withColumnsRenamed({"type": "type_a", "value": "a"})
    right = medians.withColumnsRenamed({"type": "type_b", "value": "b"})
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    return (
        left.join(right, [*FLOOR_KEYS, "hour_start"])
        .filter(col("type_a") < col("type_b"))
        .groupBy(*FLOOR_KEYS, "type_a", "type_b")
        .agg(count("*").alias("hours"), when(both_vary, pearson).alias("correlation"))
        .filter(col("hours") >= min_hours)
    )


def distribution_shift(readings: DataFrame) -> DataFrame:
    """Compute the day-over-day Kolmogorov-Smirnov distance per building and type.

    The two empirical CDFs are compared by value bucket (``band``). Only the minimum and maximum
    difference within each bucket are needed, since lower buckets add the same offset to both.
    """
    counts = store(readings.groupBy("building", "type", event_date(), "value").count())
    # Emit each row twice: for its own date and as the baseline for the next date.
    day_offset = col("days_on")
    paired_counts = counts.withColumn("days_on", explode(array(lit(0), lit(1)))).select(
        "building",
        "type",
        date_add("event_date", day_offset).alias("event_date"),
        "value",
        (col("count") * (1 - day_offset)).alias("today"),
        (col("count") * day_offset).alias("yesterday"),
    )
    sample_sizes = store(
        paired_counts.groupBy(*_BUILDING_DAY_KEYS)
        .agg(
            F.sum("today").alias("readings"),
            F.sum("yesterday").alias("previous_readings"),
        )
        .filter((col("readings") > 0) & (col("previous_readings") > 0))
    )

    def cdf_difference(window: WindowSpec) -> Column:
        cdf_today = F.sum("today").over(window) / col("readings")
        return cdf_today - F.sum("yesterday").over(window) / col("previous_readings")

    # Bucket count and bucket size both grow only with the square root of the daily row count.
    resolution = sqrt(col("readings") + col("previous_readings"))
    value_window = Window.partitionBy(*_BUILDING_DAY_KEYS, "band").orderBy("value")
    bucket_window = Window.partitionBy(*_BUILDING_DAY_KEYS).orderBy("band")
    bucket_offset = zeroifnull(
        cdf_difference(bucket_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    max_abs_diff = greatest(
        *(F.abs(col("carried") + col(bound)) for bound in ("least", "greatest"))
    )
    return (
        paired_counts.join(sample_sizes, list(_BUILDING_DAY_KEYS))
        .withColumn("band", bucketize_value("value", resolution))
        # After a shuffle join, Spark would otherwise process all of a day's buckets in one task.
        .repartition(*_BUILDING_DAY_KEYS, "band")
        .withColumn("difference", cdf_difference(value_window))
        .groupBy(*sample_sizes.columns, "band")
        .agg(
            F.min("difference").alias("least"),
            F.max("difference").alias("greatest"),
            *(F.sum(day).alias(day) for day in ("today", "yesterday")),
        )
        .withColumn("carried", bucket_offset)
        .groupBy(*sample_sizes.columns)
        .agg(least(F.max(max_abs_diff), lit(1.0)).alias("distance"))
    )
