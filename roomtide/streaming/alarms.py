"""CO2 alarms with hysteresis, so values hovering around a threshold do not cause flapping."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from roomtide.functions.clock import DAY, HOUR, period_index
from roomtide.functions.rules import DEFAULT_RULES, Rules
from roomtide.operators.sliced import filter_by_neighbours
from roomtide.sources.checkpoints import PROCESSING_TIME_TRIGGER, Trigger
from roomtide.sources.live_tables import (
    LiveTable,
    aggregate_by_keys,
    partition_by_period,
)
from roomtide.sources.scratch import cached
from roomtide.sources.topics import Topic
from roomtide.sources.versioned import VersionedTable
from roomtide.streaming.feeds import (
    DEFAULT_LATENESS,
    LatenessTolerance,
    stream_valid_readings,
)
from roomtide.streaming.updates import start_live_tables

# An alarm's raised and cleared rows are both partitioned by the day it was cleared. Active alarms
# use a far-future sentinel day, so a new reading can only affect the latest partitions.
_NOT_CLEARED_DAY = 99_999_999
_CHANGE_COLUMNS = ("device_id", "event_time", "change", "value", "cleared_day")
_POINT_PARTITION_S = 4 * HOUR

# A state change invalidated by a delayed reading is retracted by a row with sign -1.
CHANGES = LiveTable(
    "changes",
    "device_id string, event_time timestamp, change string, value double, cleared_day long,"
    " sign long",
    "cleared_day",
    f"SELECT * FROM ({aggregate_by_keys(_CHANGE_COLUMNS, sign='sum(sign)')}) WHERE sign <> 0",
    "SELECT device_id, event_time, change, value FROM {rows}",
)

POINTS = LiveTable(
    "points",
    "device_id string, event_time timestamp, value double",
    partition_by_period("event_time", _POINT_PARTITION_S),
    aggregate_by_keys(["device_id", "event_time"], value="max(value)"),
)


def start_co2_alarms(
    spark: SparkSession,
    topic: Topic,
    path: str,
    checkpoint: str,
    *,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    raise_above: float = 1200.0,
    clear_below: float = 900.0,
    lateness: LatenessTolerance = DEFAULT_LATENESS,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain a table with one row for each time a device's alarm was raised or cleared.

    An alarm is emitted in the same batch as its reading, without waiting hours for late data. The
    trade-off is that a delayed reading may revise a recent change, so the CO2 points are stored
    too, and each device in a batch is recomputed from its earliest event time in that batch.
    """
    if clear_below > raise_above:
        raise ValueError("clear_below must not exceed raise_above")
    co2 = (
        stream_valid_readings(spark, topic, checkpoint, rules)
        .filter(lateness.on_time() & (col("type") == "co2"))
        .select("device_id", "event_time", "value")
    )
    update = partial(
        _recompute_alarms, raise_above=raise_above, clear_below=clear_below
    )
    return start_live_tables(co2, update, [CHANGES, POINTS], path, checkpoint, trigger)


def detect_alarm_changes(
    points: DataFrame, raise_above: float, clear_below: float
) -> DataFrame:
    """Return alarm state changes, given one CO2 value per device and time. Alarms start cleared."""
    value = col("value")
    change = col("change")
    neighbour = col("around")
    target_state = when(value > raise_above, "raised").when(
        value < clear_below, "cleared"
    )
    filter_per_device = partial(
        filter_by_neighbours,
        keys=["device_id"],
        order="event_time",
        slice_no=period_index("event_time", DAY),
        reach=1,
    )
    # Values between the thresholds leave the state unchanged, so only those outside them matter.
    changes = filter_per_device(
        points.withColumn("change", target_state).filter(change.isNotNull()),
        column=change,
        describe=lambda states: coalesce(states[0], lit("cleared")),
        keep=change != neighbour,
    )
    with_next_time = filter_per_device(
        changes,
        column=col("event_time"),
        describe=lambda times: times[-1],
        keep=lit(True),
    )
    cleared_at = when(change == "cleared", col("event_time")).otherwise(neighbour)
    cleared_day = coalesce(period_index(cleared_at, DAY), lit(_NOT_CLEARED_DAY))
    return with_next_time.withColumn("cleared_day", cleared_day).select(
        *_CHANGE_COLUMNS
    )


def _recompute_alarms(
    version: VersionedTable, co2: DataFrame, raise_above: float, clear_below: float
) -> VersionedTable:
    with cached(POINTS.combined(co2)) as new_points:
        (earliest_s,) = new_points.select(unix_seconds(F.min("event_time"))).first()
        if earliest_s is None:
            return version
        start_times = new_points.groupBy("device_id").agg(
            F.min("event_time").alias("since")
        )
        is_affected = col("event_time") >= col("since")
        later_points = (
            POINTS.pieces(
                version, lambda partition: partition >= earliest_s // _POINT_PARTITION_S
            )
            .filter(col("event_time") >= timestamp_seconds(lit(earliest_s)))
            .join(start_times, "device_id")
            .filter(is_affected)
        )
        recent_changes = CHANGES.pieces(version, lambda day: day >= earliest_s // DAY)
        old_changes = CHANGES.combined(
            recent_changes.join(start_times, "device_id", "left_semi")
        )
        # Replay the readings behind the unaffected changes to restore each device's starting state.
        seed_points = old_changes.join(start_times, "device_id").filter(~is_affected)
        history = seed_points.select(*new_points.columns).union(
            later_points.select(*new_points.columns)
        )
        new_changes = detect_alarm_changes(
            POINTS.combined(new_points.union(history)), raise_above, clear_below
        )
        deltas = new_changes.withColumn("sign", lit(1)).union(
            old_changes.withColumn("sign", lit(-1))
        )
        return POINTS.add(CHANGES.add(version, CHANGES.combined(deltas)), new_points)
