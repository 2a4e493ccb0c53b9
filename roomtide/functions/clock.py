"""Date and time column expressions.

All expressions work in UTC using epoch arithmetic, so results do not depend on
``spark.sql.session.timeZone`` and the library never has to change that setting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    octet_length,
    pmod,
    replace,
    substring,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    unix_timestamp,
    weekday,
    when,
)

MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_AND_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_WIRE_TIME_REGEX = rf"\A{_DATE_AND_TIME}(?:Z|[+-]\d\d(?:\d\d)?)\z"
_ZONED_TIME_REGEX = rf"\A{_DATE_AND_TIME}(?:\.\d{{1,6}})?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
_NAIVE_TIME_REGEX = rf"\A{_DATE_AND_TIME}(?:\.\d{{1,6}})?\z"


def parse_wire_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` plus ``Z``, ``+/-hh`` or ``+/-hhmm``; return null if invalid.

    A cast validates the digits and the date but accepts many other formats, so the format is
    checked first. Nearly all timestamps end in ``Z`` and take a fast path that checks a few bytes,
    at half the cost of a regex match and time zone lookup. Session parser settings have no effect.
    """

    def slice_bytes(position: int, length: int = 1) -> Column:
        return substring(text.cast("binary"), position, length).cast("string")

    is_utc = (
        (octet_length(text) == 20)
        & text.endswith("Z")
        & slice_bytes(19).between("0", "9")
    )
    has_separators = (
        (slice_bytes(5) == "-") & (slice_bytes(11) == "T") & (slice_bytes(17) == ":")
    )
    utc_timestamp = timestamp_seconds(
        unix_timestamp(slice_bytes(1, 19).try_cast("timestamp_ntz"))
    )
    zoned_timestamp = text.try_cast("timestamp")
    return when(is_utc & has_separators, utc_timestamp).when(
        text.rlike(_WIRE_TIME_REGEX), zoned_timestamp
    )


def parse_lenient_time(text: Column) -> Column:
    """Like `parse_wire_time`, but also accept fractional seconds, ``+/-hh:mm`` or no zone (UTC)."""
    zoned_text = when(text.rlike(_ZONED_TIME_REGEX), text).when(
        text.rlike(_NAIVE_TIME_REGEX), concat(text, lit("Z"))
    )
    return zoned_text.try_cast("timestamp")


def format_wire_time(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC with second precision, such as ``2025-03-15T06:30:00Z``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_text = timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")
    return concat(replace(utc_text, lit(" "), lit("T")), lit("Z"))


def period_index(timestamp: Column | str, period_s: int) -> Column:
    """Return the index, counted from the epoch, of the tumbling window containing the timestamp."""
    return floor(unix_seconds(timestamp) / period_s)


def period_start(timestamp: Column | str, period_s: int) -> Column:
    """Return the start of the tumbling window containing the timestamp."""
    return timestamp_seconds(period_index(timestamp, period_s) * period_s)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of the timestamp, from 0 to 23."""
    return pmod(period_index(timestamp, HOUR), lit(24)).cast("int")


def is_weekend(timestamp: Column | str) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday in UTC."""
    return weekday(utc_date(timestamp)) >= 5


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / 1_000_000


def event_date() -> Column:
    """Derive the ``event_date`` column from ``event_time``."""
    return utc_date("event_time").alias("event_date")


def event_hour() -> Column:
    """Derive the ``hour_start`` column from ``event_time``."""
    return period_start("event_time", HOUR).alias("hour_start")
