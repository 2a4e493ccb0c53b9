"""As-of join: match each event to the latest fact at or before its event time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    last,
    lit,
    max_by,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from roomtide.functions.clock import DAY, period_index
from roomtide.sources.scratch import store

# About three times the maximum number of facts replicated to each salt bucket.
EVENTS_PER_SALT = 250_000


def asof_join(
    events: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    events_per_salt: int = EVENTS_PER_SALT,
) -> DataFrame:
    """Add the latest ``fact`` for each event's keys as of its ``event_time``, or null if none.

    ``facts`` must have non-null ``keys``, ``event_time`` and ``fact``, and at most one row per key
    and second. Events and facts are sorted together within each day, and each day is seeded with
    the latest fact from earlier days. Days with more than ``events_per_salt`` events are salted,
    with their facts replicated to every salt bucket, so neither a hot key nor a burst of duplicate
    events ends up in a single task. The events are shuffled once.
    """
    day_keys = [*keys, "_day"]
    events = events.withColumn("_day", period_index("event_time", DAY))
    facts = facts.select(
        *keys, "event_time", "fact", period_index("event_time", DAY).alias("_day")
    )
    # Spark would infer this filter for only one of the two branches below and compute facts twice.
    facts = facts.filter(col("_day").isNotNull())
    salt_counts = store(
        events.groupBy(*day_keys).agg(
            ceil(count("*") / events_per_salt).alias("_lanes")
        )
    )

    closing_facts = facts.groupBy(*day_keys).agg(
        max_by("fact", "event_time").alias("fact")
    )
    opening_facts = (
        salt_counts.unionByName(closing_facts, allowMissingColumns=True)
        .withColumn(
            "fact", _forward_fill_fact(keys, [col("_day"), col("_lanes").isNull()])
        )
        .filter(col("_lanes").isNotNull() & col("fact").isNotNull())
    )
    replicated_facts = (
        facts.join(salt_counts, day_keys)
        .unionByName(opening_facts, allowMissingColumns=True)
        .withColumn("_lane", explode(sequence(lit(0), col("_lanes") - 1)))
        .withColumn("_is_event", lit(False))
    )

    salted_events = _salt_events(
        events, salt_counts.filter(col("_lanes") > 1), day_keys
    ).withColumn("_is_event", lit(True))
    return (
        salted_events.unionByName(replicated_facts, allowMissingColumns=True)
        .withColumn(
            "fact",
            _forward_fill_fact([*day_keys, "_lane"], ["event_time", "_is_event"]),
        )
        .filter("_is_event")
        .drop("_day", "_lane", "_lanes", "_is_event")
    )


def _salt_events(
    events: DataFrame, skewed_days: DataFrame, day_keys: list[str]
) -> DataFrame:
    """Add the salt column ``_lane``, which is 0 unless the event's day is skewed."""
    if skewed_days.isEmpty():
        return events.withColumn("_lane", lit(0))
    # Materialize the skewed days separately so Spark sees their small size when planning the join.
    return (
        events.withColumn("_lane", xxhash64("event_time", spark_partition_id()))
        .join(store(skewed_days), day_keys, "left")
        .withColumn("_lane", pmod("_lane", coalesce("_lanes", lit(1))))
    )


def _forward_fill_fact(
    partition_cols: Sequence[str], order: Sequence[Column | str]
) -> Column:
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return last("fact", ignorenulls=True).over(running_window)
