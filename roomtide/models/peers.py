"""Models that estimate a sensor's readings from the other sensors on its floor.

Readings are aggregated to one median per device and hour, regardless of reporting rate.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    inline,
    lit,
    median,
    monotonically_increasing_id,
    pmod,
    regr_intercept,
    regr_slope,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from roomtide.analytics.reports import hourly_medians, filter_known_floors
from roomtide.functions.clock import HOUR, period_index
from roomtide.operators.groups import MAX_GROUP_ROWS, find_oversized_groups
from roomtide.operators.quantiles import sketch_pruned_medians
from roomtide.schemas import FLOOR_KEYS, SERIES_KEYS
from roomtide.sources.scratch import store

# A block (the `stretch` column) covers this many hours for one floor and sensor type.
_BLOCK_HOURS = 256
_BLOCK_KEYS = [*FLOOR_KEYS, "type", "period"]


def fit_biases(
    readings: DataFrame,
    num_iterations: int = 5,
    min_devices: int = 3,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Estimate each sensor's constant bias relative to its floor using median polish.

    Each iteration computes the bias-corrected median of every cell (floor, type and hour), then
    updates the biases from the residuals. A sensor's observations are shuffled as one row per
    block, and cell medians are computed and applied in the same task. Blocks or sensors with more
    than ``max_group_rows`` observations stay distributed across tasks.
    """

    def assign_group_ids(
        df: DataFrame, keys: Sequence[str], id_column: str
    ) -> DataFrame:
        groups = df.groupBy(*keys).agg(
            (F.sum(size("hour")) > max_group_rows).alias("crowded")
        )
        return store(groups.withColumn(id_column, monotonically_increasing_id()))

    packed = store(
        _group_by_block(
            hourly_medians(filter_known_floors(readings), *FLOOR_KEYS, *SERIES_KEYS)
        )
    )
    blocks = assign_group_ids(packed, _BLOCK_KEYS, "stretch")
    sensors = assign_group_ids(packed, SERIES_KEYS, "sensor")
    joined = packed.join(blocks, _BLOCK_KEYS).join(
        sensors.drop("crowded"), list(SERIES_KEYS)
    )
    observations = store(joined.select("stretch", "crowded", "sensor", "hour", "value"))
    has_oversized_blocks = not blocks.filter("crowded").isEmpty()
    oversized_sensors = sensors.filter("crowded")
    if oversized_sensors.isEmpty():
        # Lets the optimiser eliminate the joins that only oversized sensor groups need.
        oversized_sensors = oversized_sensors.limit(0)

    with_bias = observations.withColumn("bias", lit(0.0))
    for _ in range(num_iterations):
        residuals = _residuals(with_bias.filter("NOT crowded"), min_devices)
        if has_oversized_blocks:
            oversized_residuals = _distributed_residuals(
                with_bias.filter("crowded"), min_devices, max_group_rows
            )
            residuals = residuals.union(oversized_residuals)
        medians = sketch_pruned_medians(residuals, ["sensor"], oversized_sensors)
        biases = store(medians.toDF("sensor", "observations", "bias"))
        with_bias = observations.join(biases, "sensor")
    return sensors.join(biases, "sensor").select(*SERIES_KEYS, "observations", "bias")


def _group_by_block(medians: DataFrame) -> DataFrame:
    """Collect hourly medians into ``hour`` and ``value`` arrays per block and device."""
    period = period_index("hour_start", _BLOCK_HOURS * HOUR).alias("period")
    hour = (
        pmod(period_index("hour_start", HOUR), lit(_BLOCK_HOURS))
        .cast("short")
        .alias("hour")
    )
    return (
        medians.groupBy("device_id", *FLOOR_KEYS, "type", period)
        .agg(sort_array(collect_list(struct(hour, "value"))).alias("seen"))
        .select(*_BLOCK_KEYS, "device_id", "seen.hour", "seen.value")
    )


def _explode_to_cells(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per observation and add its ``cell`` ID."""
    observations = blocks.select(
        "stretch", "sensor", "bias", inline(arrays_zip("hour", "value"))
    )
    return observations.withColumn("cell", col("stretch") * _BLOCK_HOURS + col("hour"))


def _residuals(blocks: DataFrame, min_devices: int) -> DataFrame:
    """Compute residuals from the cell median, for cells with at least ``min_devices`` devices."""
    cell_window = Window.partitionBy("cell", "stretch")
    value = col("value")
    agg_exprs = {"members": count("*"), "median": median(value - col("bias"))}
    observations = _explode_to_cells(blocks.repartition("stretch"))
    with_medians = observations.withColumns(
        {name: expr.over(cell_window) for name, expr in agg_exprs.items()}
    )
    return _subtract_cell_medians(with_medians, min_devices)


def _distributed_residuals(
    blocks: DataFrame, min_devices: int, max_rows: int
) -> DataFrame:
    """Compute the same result as `_residuals` without shuffling a block or cell into one task."""
    observations = _explode_to_cells(blocks)
    corrected = observations.withColumn("value", col("value") - col("bias"))
    medians = store(
        sketch_pruned_medians(
            corrected, ["cell"], find_oversized_groups(observations, ["cell"], max_rows)
        )
    )
    return _subtract_cell_medians(observations.join(medians, "cell"), min_devices)


def _subtract_cell_medians(observations: DataFrame, min_devices: int) -> DataFrame:
    eligible = observations.filter(col("members") >= min_devices)
    return eligible.select("sensor", (col("value") - col("median")).alias("value"))


def fit_peer_regressions(
    readings: DataFrame, cutoff: datetime, min_hours: int = 24, min_span: float = 0.01
) -> DataFrame:
    """Regress each device's temperature on the mean of the other devices on its floor.

    Each linear model is fitted on the hours before ``cutoff`` and evaluated by RMSE on the rest.
    """
    temperatures = filter_known_floors(readings).filter(col("type") == "temperature")
    medians = hourly_medians(temperatures, *FLOOR_KEYS, "device_id")
    floor_hour_keys = [*FLOOR_KEYS, "hour_start"]
    value, peer_mean = col("value"), col("others")
    totals = store(
        medians.groupBy(*floor_hour_keys).agg(
            F.sum(value).alias("total"), count("*").alias("devices")
        )
    )
    leave_one_out_mean = try_divide(col("total") - value, col("devices") - 1)

    device_window = Window.partitionBy(*FLOOR_KEYS, "device_id")
    is_training = col("hour_start") < lit(cutoff)
    train_peer_mean = when(is_training, peer_mean)
    fit_exprs = {
        "training_hours": count(train_peer_mean).over(device_window),
        "slope": regr_slope(value, train_peer_mean).over(device_window),
        "intercept": regr_intercept(value, train_peer_mean).over(device_window),
    }
    span = F.max(train_peer_mean).over(device_window) - F.min(train_peer_mean).over(
        device_window
    )
    error = when(~is_training, value - col("slope") * peer_mean - col("intercept"))
    return (
        medians.join(totals, floor_hour_keys)
        .withColumn("others", leave_one_out_mean)
        .filter(peer_mean.isNotNull())
        .withColumns({**fit_exprs, "span": span})
        .filter((col("training_hours") >= min_hours) & (col("span") > min_span))
        .groupBy(*FLOOR_KEYS, "device_id", *fit_exprs)
        .agg(
            count(error).alias("test_hours"),
            sqrt(avg(error * error)).alias("test_rmse"),
        )
    )
