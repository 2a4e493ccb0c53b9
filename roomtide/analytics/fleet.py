"""Device fleet analytics: reporting status, location history, replacements and calibration."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from roomtide.functions.clock import DAY, HOUR, period_index, seconds_between
from roomtide.functions.summaries import count_readings
from roomtide.operators.asof import asof_join
from roomtide.operators.graphs import find_roots
from roomtide.operators.layers import union_layers
from roomtide.operators.runs import find_runs
from roomtide.schemas import FLOOR_KEYS, SERIES_KEYS


def compare_with_registry(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the ``status`` and location mismatch count of every reporting or registered device."""
    per_location = readings.groupBy("device_id", *FLOOR_KEYS).agg(
        count_readings(), F.max("event_time").alias("last_event")
    )
    entries = registry.select(
        "device_id", struct(*FLOOR_KEYS, "retired_at").alias("entry")
    )
    location_mismatch = (col("building") != col("entry.building")) | (
        col("floor") != col("entry.floor")
    )
    last_event = F.max("last_event")
    retired_at = F.max("entry.retired_at")
    status = (
        when(count("entry") == 0, "unlisted")
        .when(last_event > retired_at, "sending_after_retirement")
        .when(retired_at.isNotNull(), "retired")
        .when(last_event.isNull(), "silent")
        .otherwise("reporting")
    )
    return (
        per_location.join(entries, "device_id", "full")
        .groupBy("device_id")
        .agg(
            status.alias("status"),
            zeroifnull(F.sum("readings")).alias("readings"),
            F.sum(when(location_mismatch, col("readings")).otherwise(0)).alias(
                "misplaced"
            ),
            last_event.alias("last_event"),
        )
    )


def daily_completeness(
    readings: DataFrame, registry: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute the fraction of expected reports received per device and day in service.

    Each day's service time between ``start`` and ``end`` is divided into slots of the device's
    registered interval. A slot counts as received if it contains any reading, so a burst cannot
    compensate for a gap. Days with no reports are included. Devices with no interval are excluded.
    """
    interval, day, since, until = map(col, ("interval_s", "day", "since", "until"))
    service_periods = registry.filter(interval > 0).select(
        "device_id",
        interval,
        unix_seconds(greatest("installed_at", lit(start))).alias("since"),
        unix_seconds(least("retired_at", lit(end))).alias("until"),
    )
    service_days = (
        service_periods.filter(since < until)
        .withColumn(
            "day", explode(sequence(floor(since / DAY), floor((until - 1) / DAY)))
        )
        .withColumn("since", greatest(since, day * DAY))
        .withColumn("until", least(until, (day + 1) * DAY))
    )
    time_cols = period_index("event_time", DAY).alias("day"), unix_seconds(
        "event_time"
    ).alias("second")
    second = col("second")
    slot = when(
        (second >= since) & (second < until), floor((second - since) / interval)
    )
    return (
        service_days.join(
            readings.select("device_id", *time_cols).distinct(),
            ["device_id", "day"],
            "left",
        )
        .groupBy(
            "device_id",
            date_from_unix_date(day.cast("int")).alias("event_date"),
            ceil((until - since) / interval).alias("due"),
        )
        .agg(count_distinct(slot).alias("received"))
        .withColumn("completeness", col("received") / col("due"))
    )


def get_latest_readings(
    bronze: DataFrame,
    silver: DataFrame,
    max_lead_s: int = 2 * HOUR,
    stale_after_s: int = 6 * HOUR,
) -> DataFrame:
    """Return the latest reading per device and type across both tables, with a ``stale`` flag.

    Age is measured from the latest ingestion time. Readings timestamped more than ``max_lead_s``
    after their own ingestion time are ignored as clock errors.
    """
    readings = union_layers(bronze, silver)
    max_ingest_time = readings.select(F.max("ingest_time")).scalar()
    # Timestamp ties go to "silver" because it sorts after "bronze".
    latest = F.max(struct("event_time", "ingest_time", "source", "value")).alias(
        "newest"
    )
    return (
        readings.filter(seconds_between("ingest_time", "event_time") <= max_lead_s)
        .groupBy(*SERIES_KEYS)
        .agg(latest)
        .select(
            *SERIES_KEYS,
            "newest.value",
            "newest.event_time",
            "newest.ingest_time",
            "newest.source",
        )
        .withColumn(
            "stale", seconds_between("event_time", max_ingest_time) > stale_after_s
        )
    )


def build_location_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of device locations. ``valid_to`` is null for the current row."""
    locations = (
        readings.filter(col("floor").isNotNull())
        .groupBy("event_time", "device_id")
        .agg(F.max(struct(*FLOOR_KEYS)).alias("place"))
        .select("device_id", "event_time", "place.*")
    )
    return find_runs(locations, ["device_id"], FLOOR_KEYS).select(
        "device_id",
        col("started_at").alias("valid_from"),
        col("next_at").alias("valid_to"),
        *FLOOR_KEYS,
        col("points").alias("instants"),
    )


def trace_replacements(registry: DataFrame) -> DataFrame:
    """Trace each device's replacement chain to the original, counting swaps and flagging cycles."""
    edges = registry.select(
        col("device_id").alias("node"), col("replaces").alias("parent")
    )
    chains = find_roots(edges).toDF("device_id", "origin_id", "swaps")
    return chains.withColumn("looped", col("origin_id").isNull())


def calibrate(readings: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Correct each reading with the calibration for its device and type as of its event time."""
    # Readings have whole-second timestamps, so round valid_from up to a whole second.
    just_before = col("valid_from") - expr("INTERVAL 1 MICROSECOND")
    effective_time = timestamp_seconds(unix_seconds(just_before) + 1).alias(
        "event_time"
    )
    effective_calibrations = (
        calibrations.dropna(subset=[*SERIES_KEYS, "valid_from"])
        .groupBy(*SERIES_KEYS, effective_time)
        .agg(
            F.max(struct("valid_from", "calibration_id", "gain", "shift")).alias("fact")
        )
    )
    columns = [*SERIES_KEYS, "event_time", "value"]
    gain = coalesce("fact.gain", lit(1.0))
    shift = coalesce("fact.shift", lit(0.0))
    return asof_join(
        readings.select(*columns), effective_calibrations, SERIES_KEYS
    ).select(
        *columns,
        "fact.calibration_id",
        (col("value") * gain + shift).alias("calibrated_value"),
    )
