"""Derive deduplicated, unified or enriched tables from entire stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, from_json, struct, when

from roomtide.functions.payload import (
    STRING_MARKER,
    mark_strings,
    marked_int,
    marked_kind,
    quote_numbers,
    unmark,
)
from roomtide.operators.columns import with_column_once
from roomtide.operators.layers import union_layers
from roomtide.schemas import MEASUREMENT, POSITION, READING, SILVER


def deduplicate_messages(silver: DataFrame) -> DataFrame:
    """Keep the earliest message for each reading, with the message count in ``copies``.

    Uses an aggregate rather than a window so that duplicates are combined before the shuffle.
    """
    order_columns = ["kafka_timestamp", *POSITION.names]
    first = F.min(struct(*order_columns, "ingest_time", "kafka_key", "raw_json")).alias(
        "first"
    )
    return (
        silver.groupBy("event_time", *MEASUREMENT.names)
        .agg(first, count("*").alias("copies"))
        .select(*READING.names, "first.*", "copies")
        .select(*SILVER.names, "copies")
    )


def unify_layers(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return each distinct reading in Bronze or Silver, with its first source and ingest time."""
    is_silver = col("source") == "silver"
    first_ingest_time = F.min("ingest_time")
    silver_was_first = F.min(when(is_silver, col("ingest_time"))) == first_ingest_time
    return (
        union_layers(bronze, silver)
        .groupBy(*READING.names)
        .agg(
            count_if(~is_silver).alias("bronze_rows"),
            count_if(is_silver).alias("silver_rows"),
            first_ingest_time.alias("first_ingest_time"),
            when(silver_was_first, "silver").otherwise("bronze").alias("first_source"),
        )
    )


def add_payload_fields(silver: DataFrame) -> DataFrame:
    """Add ``battery``, ``firmware`` and ``diag_code`` to Silver, parsed from the raw JSON payload.

    Fields are parsed as strings and cast afterwards, so a field of the wrong type becomes null.
    """
    payload = _parse_marked_object(
        mark_strings("raw_json"), "battery", "firmware", "diag"
    )
    battery, firmware, diag = (
        col(f"payload.{STRING_MARKER}{name}")
        for name in ("battery", "firmware", "diag")
    )
    kind = marked_kind(firmware)
    # Non-string values may contain nested markers, so that rare case is read from the raw payload.
    as_json = from_json(quote_numbers("raw_json", "firmware"), "firmware string")[
        "firmware"
    ]
    fields = {
        "battery": marked_int(battery),
        "firmware": when(kind == "string", unmark(firmware)).when(
            kind != "null", as_json
        ),
        "diag_code": marked_int(
            _parse_marked_object(diag, "code")[f"{STRING_MARKER}code"]
        ),
    }
    return (
        with_column_once(silver, "payload", payload).withColumns(fields).drop("payload")
    )


def _parse_marked_object(marked_json: Column, *names: str) -> Column:
    return from_json(
        marked_json, ", ".join(f"{STRING_MARKER}{name} string" for name in names)
    )
