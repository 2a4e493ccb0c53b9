"""Validation rules for readings. Every ingestion path builds its checks from the same `Rules`."""

import operator
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_to_timestamp, when

from roomtide.functions.clock import parse_wire_time

# Valid value range per type, inclusive. Other types are not checked.
DEFAULT_RANGES = {
    "temperature": (-40.0, 120.0),
    "humidity": (0.0, 100.0),
    "co2": (0.0, 10000.0),
}

# The unit in which each type is published.
UNITS = {
    "temperature": "°C",
    "humidity": "%",
    "co2": "ppm",
}

# CO2 above this threshold indicates poor ventilation.
HIGH_CO2_PPM = 1000.0

# Wire fields that a reading must have, in addition to a parseable timestamp.
REQUIRED_FIELDS = ("device_id", "building", "type", "value")


def lookup_by_type(
    values_by_type: Mapping[str, object], default: object = None
) -> Column:
    """Look up the row's ``type`` in ``values_by_type`` by exact match, or return ``default``."""
    case_expr = when(lit(False), default)
    for name, value in values_by_type.items():
        case_expr = case_expr.when(col("type") == name, value)
    return case_expr.otherwise(default)


def has_required_fields() -> Column:
    """Check that all required fields are non-null. Empty strings and NaN count as present."""
    return reduce(operator.and_, (col(name).isNotNull() for name in REQUIRED_FIELDS))


@dataclass(frozen=True)
class Rules:
    """Configurable validation rules.

    Attributes:
        ranges: Inclusive bounds per type.
        extra_time_patterns: Fallback Spark datetime patterns, tried in order on timestamps that
            are not in the wire format. A pattern without a zone uses the session time zone.
    """

    ranges: Mapping[str, tuple[float, float]] = field(
        default_factory=DEFAULT_RANGES.copy
    )
    extra_time_patterns: tuple[str, ...] = ()

    def event_time(self) -> Column:
        """Parse the ``timestamp`` string column, returning null if it cannot be parsed."""
        text = col("timestamp")
        fallbacks = (
            try_to_timestamp(text, lit(pattern)) for pattern in self.extra_time_patterns
        )
        return coalesce(parse_wire_time(text), *fallbacks)

    def in_range(self) -> Column:
        """Check whether ``value`` is in range for its type. NaN is outside every range."""
        value = col("value")
        checks = {
            name: value.between(low, high) for name, (low, high) in self.ranges.items()
        }
        return lookup_by_type(checks, default=True)

    def first_violation(self) -> Column:
        """Return the name of the first violated rule, or null. Requires an ``event_time`` column."""
        null_checks = (
            when(col(name).isNull(), f"missing_{name}") for name in REQUIRED_FIELDS
        )
        return coalesce(
            *null_checks,
            when(col("event_time").isNull(), "bad_timestamp"),
            when(~self.in_range(), "out_of_range"),
        )


DEFAULT_RULES = Rules()
