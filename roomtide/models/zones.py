"""Thermal zones: groups of devices in a building with correlated temperatures."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from roomtide.analytics.reports import hourly_medians
from roomtide.functions.clock import HOUR, period_index
from roomtide.operators.graphs import connected_components
from roomtide.operators.groups import fold_groups, register_module_by_value
from roomtide.sources.scratch import store

register_module_by_value(__name__)

# Variance below this fraction of the sum of squares is treated as rounding error.
_VARIANCE_EPSILON = 1e-12

_DEVICE_KEYS = ("building", "device_id")

# Each task reads a header block listing its devices, then this many hours at a time.
_BLOCK_HOURS = 256
_DEVICE_LIST_SENTINEL = -(2**62)

# Exponents (i, j) of the sums of x**i * y**j needed to compute a Pearson correlation.
_MOMENTS = ((0, 0), (1, 0), (0, 1), (2, 0), (0, 2), (1, 1))


def find_thermal_zones(
    readings: DataFrame,
    min_correlation: float = 0.8,
    min_hours: int = 48,
    tile_size: int = 1024,
) -> DataFrame:
    """Assign each device to a zone in its building, identified by the zone's smallest device ID.

    Two devices share an edge if their hourly median temperatures correlate over at least
    ``min_hours`` overlapping hours, and each zone is a connected component. Device pairs are never
    materialised as rows. Instead, a building's devices are hashed into tiles of about
    ``tile_size``. Each task compares two tiles by accumulating matrix products over blocks of
    hours, so memory use is independent of history length. It emits at most one edge per device,
    which is enough to preserve connectivity. Only buildings with multiple tiles need their
    components merged afterwards.
    """
    medians = hourly_medians(
        readings.filter(col("type") == "temperature"), *_DEVICE_KEYS
    )
    can_link = (count("*") >= min_hours) & (F.min("value") < F.max("value"))
    agg_exprs = can_link.alias("can_link"), avg("value").alias("mean")
    devices = store(medians.groupBy(*_DEVICE_KEYS).agg(*agg_exprs))
    local_components = store(
        fold_groups(
            _replicate_to_tile_pairs(devices.filter("can_link"), medians, tile_size),
            ["building", "a", "b"],
            "block",
            partial(
                _cluster_tile_pair, min_correlation=min_correlation, min_hours=min_hours
            ),
            "building string, device_id string, tiles long, first string",
        )
    )

    singletons = devices.filter(~col("can_link")).withColumn(
        "group_id", col("device_id")
    )
    single_tile_members = local_components.filter(col("tiles") == 1).select(
        *_DEVICE_KEYS, "first"
    )
    members = singletons.select(*_DEVICE_KEYS, "group_id").union(single_tile_members)
    multi_tile_members = local_components.filter(col("tiles") > 1)
    if not multi_tile_members.isEmpty():
        local_root = struct("building", col("first").alias("device_id"))
        edges = multi_tile_members.select(
            struct(*_DEVICE_KEYS).alias("a"), local_root.alias("b")
        )
        members = members.union(
            connected_components(edges).select("node.*", "root.device_id")
        )
    sizes = store(
        members.groupBy("building", "group_id").agg(count("*").alias("group_size"))
    )
    return members.join(sizes, ["building", "group_id"]).select(
        *_DEVICE_KEYS, "group_id", "group_size"
    )


def _replicate_to_tile_pairs(
    devices: DataFrame, medians: DataFrame, tile_size: int
) -> DataFrame:
    """Replicate each ``block`` of a device's mean-centred medians to all of its tile pairs."""
    tile_counts = devices.groupBy("building").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    tiled = devices.join(store(tile_counts), "building")
    tiled = tiled.withColumn("tile", pmod(xxhash64("device_id"), "tiles"))
    keys = [*_DEVICE_KEYS, "tiles", "tile"]
    hour = period_index("hour_start", HOUR)
    centred = col("value") - col("mean")
    point = struct(pmod(hour, lit(_BLOCK_HOURS)).alias("hour"), centred.alias("value"))
    return (
        medians.join(tiled, list(_DEVICE_KEYS))
        .groupBy(*keys, floor(hour / _BLOCK_HOURS).alias("block"))
        .agg(collect_list(point).alias("points"))
        .select(*keys, "block", "points.hour", "points.value")
        .unionByName(
            tiled.select(*keys, lit(_DEVICE_LIST_SENTINEL).alias("block")),
            allowMissingColumns=True,
        )
        .withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumns({"a": least("tile", "other"), "b": greatest("tile", "other")})
    )


def _cluster_tile_pair(
    blocks: Iterator[pa.RecordBatch], min_correlation: float, min_hours: int
) -> pa.RecordBatch:
    """Label each device in a tile pair with its component's smallest device ID, as ``first``."""
    devices = next(blocks).sort_by("device_id")
    tile = devices["tile"].to_numpy()
    left_mask = tile == tile.min()
    right_mask = tile == tile.max()
    moments = np.zeros((len(_MOMENTS), left_mask.sum(), right_mask.sum()))
    for block in blocks:
        powers = _build_hourly_powers(block, devices["device_id"])
        for total, (x_power, y_power) in zip(moments, _MOMENTS, strict=True):
            total += powers[x_power, left_mask] @ powers[y_power, right_mask].T
    adjacency = np.zeros((len(devices), len(devices)), dtype=bool)
    adjacency[np.ix_(left_mask, right_mask)] = _compute_correlation_mask(
        moments, min_correlation, min_hours
    )
    root_ids = devices["device_id"].take(_label_components(adjacency | adjacency.T))
    return devices.select([*_DEVICE_KEYS, "tiles"]).append_column("first", root_ids)


def _build_hourly_powers(block: pa.RecordBatch, device_ids: pa.Array) -> np.ndarray:
    """Return values raised to the powers 0, 1 and 2 by device and hour; missing hours are all 0."""
    value, hour = (block[name].flatten().to_numpy() for name in ("value", "hour"))
    row_indices = np.repeat(
        pc.index_in(block["device_id"], device_ids), block["hour"].value_lengths()
    )
    powers = np.zeros((3, len(device_ids), _BLOCK_HOURS))
    powers[:, row_indices, hour] = [value**power for power in range(3)]
    return powers


def _compute_correlation_mask(
    moments: np.ndarray, min_correlation: float, min_hours: int
) -> np.ndarray:
    """Return a mask of correlated device pairs, given their `_MOMENTS` over overlapping hours."""
    overlap_hours, sum_x, sum_y = moments[:3]
    squares_x, squares_y, products = moments[3:] * overlap_hours
    variance_x = squares_x - sum_x**2
    variance_y = squares_y - sum_y**2
    covariance = products - sum_x * sum_y
    has_variance = (variance_x > _VARIANCE_EPSILON * squares_x) & (
        variance_y > _VARIANCE_EPSILON * squares_y
    )
    min_covariance = min_correlation * np.sqrt(np.abs(variance_x * variance_y))
    return (overlap_hours >= min_hours) & has_variance & (covariance >= min_covariance)


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its component, using breadth-first search."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
