"""Streaming aggregations over event-time windows.

Each micro-batch adds its partial aggregates to the table. Windows are never finalized, so the
latest ones are visible immediately, and a partition that lags by days is still counted in full.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from roomtide.functions.clock import DAY, HOUR, MINUTE, QUARTER_HOUR
from roomtide.functions.rules import DEFAULT_RULES, HIGH_CO2_PPM, Rules
from roomtide.functions.summaries import MERGE_STATS_EXPRS, single_reading_stats
from roomtide.schemas import FLOOR_KEYS
from roomtide.sources.checkpoints import PROCESSING_TIME_TRIGGER, Trigger
from roomtide.sources.live_tables import (
    LiveTable,
    aggregate_by_keys,
    partition_by_period,
)
from roomtide.sources.topics import Topic
from roomtide.streaming.feeds import (
    DEFAULT_LATENESS,
    LatenessTolerance,
    stream_valid_readings,
)
from roomtide.streaming.updates import start_incremental_aggregation

ROLLUP = LiveTable(
    "windows",
    "building string, floor int, type string, window_start timestamp,"
    " readings long, min_value double, mean_value double, max_value double",
    partition_by_period("window_start", DAY),
    aggregate_by_keys([*FLOOR_KEYS, "type", "window_start"], **MERGE_STATS_EXPRS),
)

_SLIDING_AGGREGATES = {
    name: MERGE_STATS_EXPRS[name] for name in ("readings", "mean_value")
}

# Each window has one row per device with high readings and one row for all other readings. This
# gives a distinct device count without collecting a set of device IDs.
SLIDING_CO2 = LiveTable(
    "windows",
    "building string, window_start timestamp, high_device string, readings long, mean_value double",
    partition_by_period("window_start", DAY),
    aggregate_by_keys(
        ["building", "window_start", "high_device"], **_SLIDING_AGGREGATES
    ),
    aggregate_by_keys(
        ["building", "window_start"],
        **_SLIDING_AGGREGATES,
        high_devices="count(high_device)",
    ),
)


def start_window_rollup(
    spark: SparkSession,
    topic: Topic,
    path: str,
    checkpoint: str,
    *,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    length_s: int = QUARTER_HOUR,
    lateness: LatenessTolerance = DEFAULT_LATENESS,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain the count, min, mean and max of on-time readings per floor, type and window."""
    readings = stream_valid_readings(spark, topic, checkpoint, rules).filter(
        lateness.on_time()
    )
    windowed_df = _explode_windows(readings, length_s, length_s)
    return start_incremental_aggregation(windowed_df, ROLLUP, path, checkpoint, trigger)


def start_sliding_co2(
    spark: SparkSession,
    topic: Topic,
    path: str,
    checkpoint: str,
    *,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    length_s: int = HOUR,
    slide_s: int = 10 * MINUTE,
    high_ppm: float = HIGH_CO2_PPM,
    lateness: LatenessTolerance = DEFAULT_LATENESS,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain mean CO2 and the exact count of high-CO2 devices per building and sliding window."""
    readings = stream_valid_readings(spark, topic, checkpoint, rules).filter(
        lateness.on_time()
    )
    windowed_df = _explode_windows(
        readings.filter(col("type") == "co2"), length_s, slide_s
    )
    windowed_df = windowed_df.withColumn(
        "high_device", when(col("value") > high_ppm, col("device_id"))
    )
    return start_incremental_aggregation(
        windowed_df, SLIDING_CO2, path, checkpoint, trigger
    )


def _explode_windows(readings: DataFrame, length_s: int, slide_s: int) -> DataFrame:
    """Return one row per reading and window, with ``window_start`` and single-reading stats."""
    window = F.window("event_time", f"{length_s} seconds", f"{slide_s} seconds")
    return readings.withColumns(
        {"window_start": window.start, **single_reading_stats()}
    )
