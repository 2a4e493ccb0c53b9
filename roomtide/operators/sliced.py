"""Window operations for groups that are too large for a single task.

A window partitioned by device sends all rows of a hot device to one task. These operators split
each group into ordered slices, such as days or offset ranges, evaluate the window per slice, and
combine only a few rows per slice at the group level. ``slice_no`` must be non-decreasing in the
sort order; it controls task size and does not affect the result.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lag, lead, lit, when

from roomtide.operators.columns import with_column_once


def aggregate_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_no: Column,
    agg_func: Callable[[str], Column],
    columns: Mapping[str, Column],
) -> DataFrame:
    """Add ``columns``, each aggregated over the group's preceding rows (null for the first row).

    ``agg_func`` must be able to merge its own partial results, as ``F.sum``, ``F.min`` and ``F.max``
    can. Each slice starts with a seed row holding the aggregate of all preceding slices.
    """
    sliced = rows.withColumns({"_slice": slice_no, **columns})
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_slices = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*preceding_frame)
    )
    seeds = (
        sliced.groupBy(*keys, "_slice")
        .agg(*(agg_func(name).alias(name) for name in columns))
        .withColumns({name: agg_func(name).over(preceding_slices) for name in columns})
        .withColumn("_seed", lit(True))
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(desc("_seed"), *order)
    return (
        sliced.withColumn("_seed", lit(False))
        .unionByName(seeds, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_func(name).over(slice_window.rowsBetween(*preceding_frame))
                for name in columns
            }
        )
        .filter(~col("_seed"))
        .drop("_slice", "_seed")
    )


def sum_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_no: Column,
    columns: Mapping[str, Column],
) -> DataFrame:
    """Add ``columns``, each summed over the group's preceding rows (0 for the first row)."""
    summed = aggregate_preceding(rows, keys, order, slice_no, F.sum, columns)
    return summed.withColumns({name: coalesce(name, lit(0)) for name in columns})


def with_row_index(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_no: Column,
    name: str,
) -> DataFrame:
    """Add a 0-based row index within each group as the column ``name``."""
    return sum_preceding(rows, keys, order, slice_no, {name: lit(1).cast("long")})


def filter_by_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    slice_no: Column,
    *,
    column: Column,
    reach: int,
    describe: Callable[[list[Column]], Column],
    keep: Column,
) -> DataFrame:
    """Filter rows using a centred window of ``reach`` neighbours on each side.

    ``describe`` receives the ``2 * reach + 1`` ordered values of ``column`` around a row, padded with
    nulls at the group boundaries. Its result is added as ``around``, which the ``keep`` predicate
    may reference. ``order`` must be non-null and unique within a group.

    Interior rows are evaluated within their slice. Only the ``2 * reach`` rows at each end of a slice
    are combined with those of other slices, regardless of how many empty slices lie between them.
    """

    def summarize_neighbours(window: WindowSpec) -> Column:
        offsets = range(reach, -reach - 1, -1)
        return describe(
            [
                lag(column, offset).over(window) if offset else column
                for offset in offsets
            ]
        )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(order)

    def has_neighbours(distance: int) -> Column:
        preceding = lag(order, distance)
        following = lead(order, distance)
        return (
            preceding.over(slice_window).isNotNull()
            & following.over(slice_window).isNotNull()
        )

    sliced = rows.withColumn("_slice", slice_no).withColumns(
        {
            "around": summarize_neighbours(slice_window),
            "_decided": has_neighbours(reach),
            "_inner": has_neighbours(2 * reach),
        }
    )
    candidates = with_column_once(sliced, "around", col("around")).filter(
        ~col("_inner") | keep
    )
    boundary_window = Window.partitionBy(
        *keys, when(col("_inner"), col("_slice"))
    ).orderBy(order)
    summary = when(col("_decided"), col("around")).otherwise(
        summarize_neighbours(boundary_window)
    )
    resolved = candidates.withColumn("around", summary)
    resolved = with_column_once(resolved, "around", col("around"))
    return resolved.filter(keep).drop("_slice", "_decided", "_inner")
