"""Parsing and validation of wire records. All transforms are row-wise and support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from roomtide.functions.rules import DEFAULT_RULES, Rules, has_required_fields
from roomtide.operators.columns import with_column_once


def with_event_time(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``event_time``, which is null where the ``timestamp`` string cannot be parsed."""
    return with_column_once(records, "event_time", rules.event_time())


def parse_time(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replace the ``timestamp`` string with the parsed ``event_time``."""
    return with_event_time(records, rules).drop("timestamp")


def with_ingest_time(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``ingest_time`` from ``clock``, defaulting to processing time (one value per batch)."""
    return df.withColumn("ingest_time", current_timestamp() if clock is None else clock)


def filter_complete(readings: DataFrame) -> DataFrame:
    """Keep the rows that have every required field and an ``event_time``."""
    return readings.filter(has_required_fields() & col("event_time").isNotNull())


def filter_in_range(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep the rows whose value is in range for their type. Types without a range always pass."""
    return readings.filter(rules.in_range())


def filter_valid_readings(
    records: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep the wire records that pass every rule, preserving duplicates and extra columns."""
    return filter_in_range(filter_complete(parse_time(records, rules)), rules)


def is_finite(value: Column | str = "value") -> Column:
    """Check that the value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_readings(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep valid readings with finite values, for use in statistics.

    Types without a range check can pass validation with NaN or infinite values.
    """
    return filter_valid_readings(records, rules).filter(is_finite())
