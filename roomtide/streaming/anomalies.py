"""Anomaly scoring of streaming readings against each sensor's hour-of-day profile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sort_array, transform
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType, StructType

from roomtide.analytics.incidents import MAD_TO_SIGMA
from roomtide.functions.clock import hour_of_day
from roomtide.functions.rules import DEFAULT_RULES, Rules
from roomtide.operators.groups import split_by_group_size
from roomtide.operators.quantiles import (
    MAX_COLLECTED_VALUES,
    exact_medians,
    array_percentile,
    collect_sorted_values,
)
from roomtide.schemas import SERIES_KEYS, SILVER, build_schema
from roomtide.sources.checkpoints import PROCESSING_TIME_TRIGGER, Trigger
from roomtide.sources.scratch import store
from roomtide.sources.tables import AppendTable
from roomtide.sources.topics import Topic
from roomtide.streaming.feeds import stream_valid_readings

SCORED = build_schema(
    StructType(
        [
            SILVER[name]
            for name in ("partition", "offset", *SERIES_KEYS, "value", "event_time")
        ]
    ),
    expected=DoubleType(),
    score=DoubleType(),
    unusual=BooleanType(),
)

_PROFILE_KEYS = [*SERIES_KEYS, "hour"]

# Avoids division by zero for a sensor with constant readings.
_MIN_SPREAD = 0.01


def fit_profiles(
    readings: DataFrame,
    path: str,
    min_values: int = 10,
    max_listed: int = MAX_COLLECTED_VALUES,
) -> DataFrame:
    """Write a profile to ``path`` for each series and ``hour`` with at least ``min_values`` values.

    A profile holds the median (``expected``) and median absolute deviation (``mad``), both computed
    from one collected array. Groups larger than ``max_listed`` use a distributed median instead.
    """
    values = readings.select(
        *SERIES_KEYS, hour_of_day("event_time").alias("hour"), "value"
    )
    small_groups, large_groups, _ = split_by_group_size(
        values, _PROFILE_KEYS, max_listed
    )
    profiles = _fit_small_group_profiles(small_groups)
    if large_groups is not None:
        profiles = profiles.unionByName(
            _fit_large_group_profiles(store(large_groups), max_listed)
        )
    return store(profiles.filter(col("readings") >= min_values), path)


def _fit_small_group_profiles(values: DataFrame) -> DataFrame:
    deviations = transform("values", lambda value: F.abs(value - col("expected")))
    return (
        collect_sorted_values(values, _PROFILE_KEYS)
        .withColumn("expected", array_percentile(col("values"), 50))
        .withColumn("distances", sort_array(deviations))
        .withColumn("mad", array_percentile(col("distances"), 50))
        .select(*_PROFILE_KEYS, "expected", "readings", "mad")
    )


def _fit_large_group_profiles(values: DataFrame, max_listed: int) -> DataFrame:
    medians = exact_medians(values, _PROFILE_KEYS, max_listed)
    baselines = medians.select(*_PROFILE_KEYS, col("value").alias("expected"))
    abs_deviation = F.abs(col("value") - col("expected"))
    deviations = values.join(baselines, _PROFILE_KEYS).withColumn(
        "value", abs_deviation
    )
    median_deviations = exact_medians(
        deviations, [*_PROFILE_KEYS, "expected"], max_listed
    )
    return median_deviations.withColumnRenamed("value", "mad")


def score_readings(
    readings: DataFrame, profiles: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Return each reading with its absolute robust z-score, which is null if it has no profile.

    The join has no broadcast hint because the profile table grows with the number of devices.
    """
    robust_sigma = MAD_TO_SIGMA * col("mad") + _MIN_SPREAD
    return (
        readings.withColumn("hour", hour_of_day("event_time"))
        .join(profiles, _PROFILE_KEYS, "left")
        .withColumn("score", F.abs(col("value") - col("expected")) / robust_sigma)
        .withColumn("unusual", col("score") > threshold)
        .select(*SCORED.names)
    )


def start_anomaly_scores(
    spark: SparkSession,
    topic: Topic,
    profiles_path: str,
    path: str,
    checkpoint: str,
    *,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    table_format: str = "parquet",
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append each reading from ``topic`` once, scored against the profiles from `fit_profiles`."""
    readings = stream_valid_readings(spark, topic, checkpoint, rules)
    scored = score_readings(readings, spark.read.parquet(profiles_path))
    return AppendTable(path, SCORED, table_format).append_stream(
        scored, checkpoint, trigger
    )
