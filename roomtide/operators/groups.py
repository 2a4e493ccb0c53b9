"""Grouped map operators, and size checks to detect groups too large for a single task."""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, pmod, xxhash64
from pyspark.sql.types import StructType

# Maximum number of rows per group that a single task should process.
MAX_GROUP_ROWS = 1_000_000

_NUM_BUCKETS = 2**15

# Takes a batch of complete, contiguous groups and the row count of each group.
GroupFunction = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


def register_module_by_value(module_name: str) -> None:
    """Pickle the module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_module_by_value(__name__)


def find_oversized_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Return the keys of groups with more than ``max_rows`` rows."""
    sizes = df.groupBy(*keys).agg(count("*").alias("_size"))
    return sizes.where(col("_size") > max_rows).select(*keys)


class GroupSizeSplit(NamedTuple):
    """Rows of small groups, rows of possibly oversized groups (if any), and counts per category."""

    small: DataFrame
    crowded: DataFrame | None
    sizes: dict[int, int]


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int, category: Column | int = 0
) -> GroupSizeSplit:
    """Separate groups guaranteed to have at most ``max_rows`` rows from the rest.

    Rows are counted eagerly in a fixed number of hash buckets, so the aggregate stays small
    regardless of key cardinality. A small group in an oversized bucket is treated as oversized.
    The same pass counts rows per ``category``, which must be a low-cardinality integer.
    """
    bucket = pmod(xxhash64(*keys), lit(_NUM_BUCKETS))
    bucketed = df.select(bucket.alias("bucket"), lit(category).alias("part"))
    counts = bucketed.groupingSets([["bucket"], ["part"]], "bucket", "part").count()
    count_rows = counts.where(
        col("bucket").isNull() | (col("count") > max_rows)
    ).collect()
    sizes = {row["part"]: row["count"] for row in count_rows if row["bucket"] is None}
    oversized_buckets = [
        row["bucket"] for row in count_rows if row["bucket"] is not None
    ]
    if not oversized_buckets:
        return GroupSizeSplit(df, None, sizes)
    is_oversized = bucket.isin(oversized_buckets)
    return GroupSizeSplit(df.where(~is_oversized), df.where(is_oversized), sizes)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    func: GroupFunction,
    schema: StructType | str,
) -> DataFrame:
    """Apply a NumPy function to every group, with the group's rows sorted by ``order``.

    Unlike ``applyInPandas``, this passes many groups per call, so small groups add almost no
    overhead. A task holds one Arrow batch and one group in memory at a time; the caller must ensure
    that group sizes are bounded. ``keys`` must not be null.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (func(batch, sizes) for batch, sizes in _rebatch_by_group(batches, keys))

    return _repartition_and_sort(df, keys, order).mapInArrow(map_partition, schema)


def fold_groups(
    df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    func: Callable[[Iterator[pa.RecordBatch]], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Stream each group to ``func`` as one batch per ``step_col`` value, in ascending order.

    A task holds one step in memory at a time, so only the step size needs to be bounded.
    """

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step_batches = (
            batch[end - size : end]
            for batch, sizes in _rebatch_by_group(batches, [*keys, step_col])
            for size, end in zip(sizes, np.cumsum(sizes), strict=True)
        )
        groups = groupby(
            step_batches, lambda step_batch: [step_batch[key][0] for key in keys]
        )
        return (func(group) for _, group in groups)

    return _repartition_and_sort(df, keys, step_col).mapInArrow(fold_partition, schema)


def _repartition_and_sort(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    # The functions are expensive relative to their input size, so AQE must not coalesce partitions.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys, order)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted ``batches`` to group boundaries and yield each with its group sizes."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if any(pending[0][key][0] != batch[key][-1] for key in keys):
            combined = pa.concat_batches(pending)
            boundaries = _find_group_boundaries(combined, keys)
            yield combined[: boundaries[-1]], np.diff(boundaries, prepend=0)
            pending = [combined[boundaries[-1] :]]
    if pending:
        last_group = pa.concat_batches(pending)
        yield last_group, np.array([len(last_group)])


def _find_group_boundaries(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the indices of rows whose keys differ from those of the previous row."""
    key_changes = [
        np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys
    ]
    return np.flatnonzero(np.any(key_changes, axis=0)) + 1
