"""Message delivery audits from lineage metadata: offset gaps, lag, backlog, keys and ordering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    lit,
    median,
    min_by,
    regr_slope,
    shiftright,
    stack,
    struct,
    when,
)

from roomtide.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    event_date,
    micros_between,
    period_index,
    period_start,
    seconds_between,
)
from roomtide.functions.summaries import count_readings
from roomtide.operators.layers import union_layers
from roomtide.operators.quantiles import exact_medians, nearest_rank, values_at_ranks
from roomtide.operators.sliced import (
    filter_by_neighbours,
    aggregate_preceding,
    sum_preceding,
)
from roomtide.schemas import POSITION, SERIES_KEYS, TOPIC_PARTITION_KEYS
from roomtide.sources.scratch import store

CANDIDATE_TOLERANCES_S = (
    MINUTE,
    5 * MINUTE,
    15 * MINUTE,
    HOUR,
    2 * HOUR,
    6 * HOUR,
    DAY,
)

_LAG_PERCENTS = {"min_us": 0, "p50_us": 50, "p95_us": 95, "p99_us": 99, "max_us": 100}

# Lags are nearly all distinct, so a second pass is unavoidable; coarse buckets keep the first cheap.
_LAG_BUCKETS = 2**8


def _offset_block() -> Column:
    """Return the offset's block index.

    Offsets are unique within a partition, so a block contains at most 262,144 messages.
    """
    return shiftright("offset", 18)


def find_offset_gaps(envelopes: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive messages in each partition."""
    after_gaps = filter_by_neighbours(
        envelopes.select(*POSITION.names, "timestamp"),
        TOPIC_PARTITION_KEYS,
        "offset",
        _offset_block(),
        column=struct("offset", "timestamp"),
        reach=1,
        describe=lambda messages: messages[0],
        keep=col("offset") > col("around.offset") + 1,
    )
    first_missing = col("around.offset") + 1
    return after_gaps.select(
        *TOPIC_PARTITION_KEYS,
        first_missing.alias("first_missing"),
        (col("offset") - 1).alias("last_missing"),
        (col("offset") - first_missing).alias("missing"),
        col("around.timestamp").alias("time_before"),
        col("timestamp").alias("time_after"),
    )


def consumer_lag(envelopes: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's lag for every partition of its subscribed topics.

    A group's position is the ``next_offset`` of its latest commit, with ties broken by the highest
    offset. Without a commit, all messages are unread. ``waiting`` counts messages at or after that
    position, so messages the group has rejected do not count as lag. ``skipped`` counts offsets
    that expired unread, between that position and the partition's oldest message.
    """
    partition_keys = list(TOPIC_PARTITION_KEYS)
    offset = col("offset")
    position = col("next_offset")
    latest = F.max(when(position.isNotNull(), struct("committed_at", position))).alias(
        "latest"
    )
    latest_commits = commits.groupBy("group_id", *partition_keys).agg(latest)
    offset_ranges = envelopes.groupBy(*partition_keys).agg(
        F.min(offset).alias("first_offset"), F.max(offset).alias("last_offset")
    )
    subscriptions = (
        commits.select("group_id", "topic").distinct().join(offset_ranges, "topic")
    )
    group_offsets = subscriptions.join(
        latest_commits, ["group_id", *partition_keys], "full"
    )
    skipped = greatest(col("first_offset") - col("latest.next_offset"), lit(0))
    group_offsets = store(
        group_offsets.select(
            "group_id",
            *partition_keys,
            "latest.*",
            "last_offset",
            skipped.alias("skipped"),
        )
    )
    is_unread = offset >= coalesce(position, offset)
    return (
        group_offsets.join(envelopes, partition_keys)
        .unionByName(group_offsets, allowMissingColumns=True)
        .groupBy(*group_offsets.columns)
        .agg(
            count_if(is_unread).alias("waiting"),
            F.min(when(is_unread, col("timestamp"))).alias("waiting_since"),
        )
    )


def evaluate_lateness_tolerances(
    arrivals: DataFrame, tolerances_s: Sequence[int] = CANDIDATE_TOLERANCES_S
) -> DataFrame:
    """Count the readings too late or too early for a streaming job, per ``route`` and tolerance.

    ``arrivals`` must contain each reading's ``route``, ``event_time`` and ``arrived_at``.
    """
    delay = seconds_between("event_time", "arrived_at")
    tolerance_stats = (
        struct(
            lit(tolerance).alias("tolerance_s"),
            count_readings(),
            count_if(delay > tolerance).alias("too_late"),
            count_if(delay < -tolerance).alias("too_early"),
        )
        for tolerance in tolerances_s
    )
    kept_share = 1 - (col("too_late") + col("too_early")) / col("readings")
    per_route = arrivals.groupBy("route").agg(array(*tolerance_stats).alias("effects"))
    return per_route.select("route", inline("effects")).withColumn(
        "kept_share", kept_share
    )


def lag_percentiles(silver: DataFrame) -> DataFrame:
    """Compute exact hourly percentiles of device-to-topic and topic-to-table latency."""
    hop_lags = stack(
        lit(2),
        lit("device_to_topic"),
        micros_between("event_time", "kafka_timestamp"),
        lit("topic_to_table"),
        micros_between("kafka_timestamp", "ingest_time"),
    )
    ingest_hour = period_start("ingest_time", HOUR).alias("ingest_hour")
    lags = silver.select("topic", ingest_hour, hop_lags.alias("leg", "value"))
    ranks = {name: nearest_rank(percent) for name, percent in _LAG_PERCENTS.items()}
    return values_at_ranks(lags, ["topic", "ingest_hour", "leg"], ranks, _LAG_BUCKETS)


def backlog_peaks(silver: DataFrame) -> DataFrame:
    """Compute the message arrival count and peak backlog per partition and hour."""
    queued = silver.filter(col("ingest_time") > col("kafka_timestamp"))
    backlog_deltas = stack(lit(2), "kafka_timestamp", lit(1), "ingest_time", lit(-1))
    net_deltas = (
        queued.select(*TOPIC_PARTITION_KEYS, backlog_deltas.alias("at", "step"))
        .groupBy(*TOPIC_PARTITION_KEYS, "at")
        .agg(F.sum("step").alias("net"), count_if(col("step") > 0).alias("arrivals"))
    )
    minute = period_index("at", MINUTE)
    backlog = col("waiting") + col("net")
    return (
        sum_preceding(
            net_deltas, TOPIC_PARTITION_KEYS, ["at"], minute, {"waiting": col("net")}
        )
        .filter(col("arrivals") > 0)
        .groupBy(*TOPIC_PARTITION_KEYS, period_start("at", HOUR).alias("hour_start"))
        .agg(
            F.sum("arrivals").alias("arrivals"),
            F.max(backlog).alias("peak_backlog"),
            min_by("at", struct(-backlog, "at")).alias("peak_at"),
        )
    )


def audit_keys(silver: DataFrame) -> DataFrame:
    """Report each partition's share of its topic, hottest key, and key problems.

    Problem keys are null, differ from the device ID, or appear in multiple partitions.
    """
    key = col("kafka_key")
    readings = col("readings")
    has_key = key.isNotNull()
    # Both windows contain at most one row per Kafka partition.
    partitions_with_key = count("*").over(Window.partitionBy("topic", "kafka_key"))
    topic_share = readings / F.sum(readings).over(Window.partitionBy("topic"))
    metrics = {
        "null_keys": F.sum(when(has_key, 0).otherwise(readings)),
        "wrong_keys": F.sum("wrong"),
        "distinct_keys": count(key),
        "split_keys": count_if(has_key & col("split")),
        "top_key": min_by(key, when(has_key, struct(-readings, key))),
        "top_key_readings": F.max(when(has_key, readings).otherwise(0)),
    }
    return (
        silver.groupBy(*TOPIC_PARTITION_KEYS, key)
        .agg(count_readings(), count_if(key != col("device_id")).alias("wrong"))
        .withColumn("split", partitions_with_key > 1)
        .groupBy(*TOPIC_PARTITION_KEYS)
        .agg(
            F.sum(readings).alias("readings"),
            *(c.alias(name) for name, c in metrics.items()),
        )
        .select(
            *TOPIC_PARTITION_KEYS, readings, topic_share.alias("topic_share"), *metrics
        )
    )


def find_out_of_order(silver: DataFrame, max_lead_s: int = 2 * HOUR) -> DataFrame:
    """Return readings that arrived after a newer reading from the same device and partition.

    Readings timestamped more than ``max_lead_s`` after their Kafka timestamp are ignored as clock
    errors, since they would make all subsequent readings appear out of order.
    """
    valid_readings = silver.filter(
        seconds_between("kafka_timestamp", "event_time") <= max_lead_s
    )
    with_running_max = aggregate_preceding(
        valid_readings.select(*POSITION.names, "device_id", "event_time"),
        [*TOPIC_PARTITION_KEYS, "device_id"],
        ["offset"],
        _offset_block(),
        F.max,
        {"newest_before": col("event_time")},
    )
    lateness_s = seconds_between("event_time", "newest_before")
    return with_running_max.filter(lateness_s > 0).withColumn(
        "behind_s", floor(lateness_s)
    )


def clock_drift(
    silver: DataFrame, max_skew_s: int = 600, min_hours: int = 3
) -> DataFrame:
    """Estimate each device's clock skew (positive when ahead of the broker) and drift rate.

    Hourly medians prevent delayed messages from being mistaken for drift.
    """
    skews = silver.select(
        "device_id",
        period_index("kafka_timestamp", HOUR).alias("hour_no"),
        seconds_between("kafka_timestamp", "event_time").alias("value"),
    ).filter(F.abs("value") <= max_skew_s)
    return (
        exact_medians(skews, ["device_id", "hour_no"])
        .groupBy("device_id")
        .agg(
            count("*").alias("hours"),
            median("value").alias("skew_s"),
            (regr_slope("value", "hour_no") * 24).alias("drift_s_per_day"),
        )
        .filter(col("hours") >= min_hours)
    )


def reconcile_routes(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count bronze-only, silver-only, matching and mismatched measurements per device and day."""
    measurement_keys = [*SERIES_KEYS, "event_time"]
    in_bronze = col("bronze")
    in_silver = col("silver")
    is_match = col("alike")
    layers = ("bronze", "silver")
    return (
        union_layers(bronze, silver)
        .groupBy(*measurement_keys, "value")
        .agg(*(bool_or(col("source") == name).alias(name) for name in layers))
        .groupBy(*measurement_keys)
        .agg(
            *(bool_or(name).alias(name) for name in layers),
            bool_and(in_bronze & in_silver).alias("alike"),
        )
        .groupBy("device_id", event_date())
        .agg(
            count_if(~in_silver).alias("bronze_only"),
            count_if(~in_bronze).alias("silver_only"),
            count_if(is_match).alias("agreeing"),
            count_if(in_bronze & in_silver & ~is_match).alias("differing"),
        )
    )
