"""Exact order statistics for groups of any size.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in one task's memory.
This module first builds a histogram of narrow buckets (the ``band`` column), whose number is
bounded regardless of the data. A rank resolves immediately if its bucket has one distinct value,
or if it is the first or last in the bucket. That is nearly always the case for sensor values; the
remaining buckets need a second scan.

Bucketing does not help small groups, so their percentiles are read from a sorted array of values.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    median,
    percentile_approx,
    signum,
    sort_array,
    struct,
    when,
)

from roomtide.operators.groups import split_by_group_size
from roomtide.operators.sliced import sum_preceding
from roomtide.sources.scratch import store

# Maps a group's size to a 1-based position in its values, sorted ascending.
Rank = Callable[[Column], Column]

# High enough to distinguish two-decimal values up to 2,600.
DEFAULT_BUCKET_RESOLUTION = 2**18

_SLICES_PER_BUCKET = 2**14

# Maximum number of values per group to collect into an array.
MAX_COLLECTED_VALUES = 100_000

# The quantile sketch has a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 20_000


def bucketize_value(value: Column | str, resolution: Column | int) -> Column:
    """Return a non-decreasing bucket index. Buckets are ``(1 + |value|) / resolution`` wide."""
    return floor(signum(value) * log1p(F.abs(value)) * resolution)


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, Rank],
    resolution: int = DEFAULT_BUCKET_RESOLUTION,
) -> DataFrame:
    """Return each group's size as ``readings`` and its ``value`` at each rank, one column per rank.

    ``value`` must be finite. The first pass is materialized eagerly, so the result is cheap to reuse.
    """
    bucketed = df.select(
        *keys, "value", bucketize_value("value", resolution).alias("band")
    )
    value = col("value")
    unresolved = col("unsettled")
    pivot_exprs = [
        F.max(when(col("name") == name, value)).alias(name) for name in ranks
    ]
    rank_location = when(value.isNull(), struct("name", "band", "rank", "low", "high"))
    first_pass = store(
        _locate_rank_buckets(bucketed, keys, ranks)
        .groupBy(*keys, "readings", rank_location.alias("unsettled"))
        .agg(*pivot_exprs)
    )
    unresolved_ranks = first_pass.filter(unresolved.isNotNull())
    if unresolved_ranks.isEmpty():
        return first_pass.drop("unsettled")

    # Wrapping the keys in a struct makes the join null-safe.
    group_key = struct(*keys).alias("group")
    resolved_ranks = _resolve_ranks_in_buckets(
        bucketed.select(group_key, "band", "value"),
        store(unresolved_ranks.select(group_key, "readings", "unsettled.*")),
    )
    resolved_by_group = resolved_ranks.select(
        "group.*", "readings", "name", "value"
    ).groupBy(*keys, "readings")
    return (
        resolved_by_group.agg(*pivot_exprs)
        .unionByName(first_pass.drop("unsettled"))
        .groupBy(*keys, "readings")
        .agg(*(F.max(name).alias(name) for name in ranks))
    )


def _locate_rank_buckets(
    bucketed: DataFrame, keys: Sequence[str], ranks: Mapping[str, Rank]
) -> DataFrame:
    """Find the bucket and the ``rank`` within it for each group and rank ``name``.

    ``value`` is null unless the bucket's minimum or maximum determines it.
    """
    histogram = bucketed.groupBy(*keys, "band").agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    bucket_window = Window.partitionBy(*keys).orderBy("band")
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size = col("size")
    low = col("low")
    high = col("high")
    rank = col("rank")
    totals = {
        "reached": F.sum(size).over(running_window),
        "readings": F.sum(size).over(full_window),
    }
    target_ranks = (
        struct(lit(name).alias("name"), rank_func(col("readings")).alias("rank"))
        for name, rank_func in ranks.items()
    )
    return (
        histogram.withColumns(totals)
        .select("*", inline(array(*target_ranks)))
        .withColumn("rank", rank - (col("reached") - size))
        .filter(rank.between(1, size))
        .withColumn(
            "value", when((rank == 1) | (low == high), low).when(rank == size, high)
        )
    )


def _resolve_ranks_in_buckets(
    bucketed: DataFrame, unresolved_ranks: DataFrame
) -> DataFrame:
    """Look up the ``value`` at each unresolved rank within its bucket."""
    join_keys = ["group", "band"]
    value_counts = (
        bucketed.join(unresolved_ranks, join_keys, "left_semi")
        # Grouping by the join keys would prevent Spark from splitting a skewed bucket.
        .groupBy("group", "value")
        .agg(F.count("*").alias("size"), F.min("band").alias("band"))
        .join(unresolved_ranks, join_keys)
    )
    bucket_fraction = (col("value") - col("low")) / (col("high") - col("low"))
    slice_no = floor(bucket_fraction * _SLICES_PER_BUCKET)
    ranked = sum_preceding(
        value_counts, ["group", "name"], ["value"], slice_no, {"below": col("size")}
    )
    return ranked.filter((col("rank") - col("below")).between(1, col("size")))


def _floor_div_100(count: Column) -> Column:
    """Return ``count / 100`` rounded down, using integer division to stay exact for large counts."""
    return call_function("div", count, lit(100))


def nearest_rank(percent: int) -> Rank:
    """Return a rank function computing ``ceil(percent * size / 100)``, with a minimum of 1."""
    return lambda size: greatest(_floor_div_100(size * percent + 99), lit(1))


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    percents: Mapping[str, int],
    max_collected: int = MAX_COLLECTED_VALUES,
) -> DataFrame:
    """Return each group's ``readings`` count and linearly interpolated percentiles of ``value``.

    ``percents`` maps output column names to percentiles. Groups with more than ``max_collected``
    values stay distributed across tasks. The result is materialized.
    """
    small_groups, large_groups, _ = split_by_group_size(
        df.select(*keys, "value"), keys, max_collected
    )
    percentile_cols = (
        array_percentile(col("values"), percent).alias(name)
        for name, percent in percents.items()
    )
    result = collect_sorted_values(small_groups, keys).select(
        *keys, "readings", *percentile_cols
    )
    if large_groups is not None:
        result = result.union(_bucketed_percentiles(large_groups, keys, percents))
    return store(result)


def exact_medians(
    df: DataFrame, keys: Sequence[str], max_collected: int = MAX_COLLECTED_VALUES
) -> DataFrame:
    """Return each group's ``readings`` count and its median as ``value``."""
    medians = exact_percentiles(df, keys, {"median": 50}, max_collected)
    return medians.withColumnRenamed("median", "value")


def collect_sorted_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ``readings`` count and ascending ``values``. Groups must be small."""
    collected = df.groupBy(*keys).agg(sort_array(collect_list("value")).alias("values"))
    return collected.withColumn("readings", F.size("values").cast("long"))


def array_percentile(sorted_values: Column, percent: int) -> Column:
    """Return the linearly interpolated percentile of an array sorted in ascending order."""
    size = F.size(sorted_values).cast("long")
    lower, upper = (
        sorted_values[_interpolation_rank(percent, round_up, size) - 1]
        for round_up in (0, 99)
    )
    return _interpolate(lower, upper, percent, size)


def _bucketed_percentiles(
    df: DataFrame, keys: Sequence[str], percents: Mapping[str, int]
) -> DataFrame:
    ranks, percentile_cols = {}, []
    for name, percent in percents.items():
        ranks[f"{name}_below"] = partial(_interpolation_rank, percent, 0)
        ranks[f"{name}_above"] = partial(_interpolation_rank, percent, 99)
        lower = col(f"{name}_below")
        upper = col(f"{name}_above")
        percentile_cols.append(
            _interpolate(lower, upper, percent, col("readings")).alias(name)
        )
    return values_at_ranks(df, keys, ranks).select(*keys, "readings", *percentile_cols)


def _interpolation_rank(percent: int, round_up: int, size: Column) -> Column:
    return _floor_div_100((size - 1) * percent + round_up) + 1


def _interpolate(lower: Column, upper: Column, percent: int, size: Column) -> Column:
    weight = (size - 1) * percent % 100 / 100
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)


def sketch_pruned_medians(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Return each group's ``members`` count and exact ``median`` of ``value`` in a single query.

    For groups in ``hot_keys``, a quantile sketch first finds a narrow interval guaranteed to contain
    the middle values. Clamping all other values to its bounds preserves the median and lets each
    task pre-aggregate them instead of shuffling them. ``keys`` must not be null.
    """
    keys, margin = list(keys), 2 / _SKETCH_ACCURACY
    median_bounds = percentile_approx(
        "value", [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
    )
    intervals = (
        df.join(hot_keys, keys, "left_semi")
        .groupBy(*keys)
        .agg(median_bounds.alias("middle"))
    )
    clamped = least(greatest("value", col("middle")[0]), col("middle")[1])
    return (
        # Repartition because Spark cannot split skewed keys in a join that reads an aggregate.
        df.join(intervals.repartition("middle"), keys, "left")
        .groupBy(struct(*keys).alias("group"))
        .agg(F.count("*").alias("members"), median(clamped).alias("median"))
        .select("group.*", "members", "median")
    )
