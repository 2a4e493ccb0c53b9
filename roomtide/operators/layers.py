"""Shuffle-free transforms that populate the Bronze, Silver and quarantine tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from roomtide.functions.payload import is_json_object
from roomtide.functions.rules import DEFAULT_RULES, Rules
from roomtide.operators.messages import decode_messages
from roomtide.operators.validation import (
    parse_time,
    filter_valid_readings,
    with_ingest_time,
)
from roomtide.schemas import BRONZE, POSITION, SILVER, WIRE


def to_bronze(
    records: DataFrame, rules: Rules = DEFAULT_RULES, clock: Column | None = None
) -> DataFrame:
    """Convert a batch or stream of wire records to validated Bronze rows.

    Columns with mismatched types, such as an inferred 64-bit ``floor``, are cast to the wire schema.
    """
    typed_records = records.withColumns(
        {f.name: col(f.name).try_cast(f.dataType) for f in WIRE}
    )
    return with_ingest_time(filter_valid_readings(typed_records, rules), clock).select(
        *BRONZE.names
    )


def to_silver(
    envelopes: DataFrame, rules: Rules = DEFAULT_RULES, clock: Column | None = None
) -> DataFrame:
    """Convert a batch or stream of messages to validated Silver rows."""
    readings = filter_valid_readings(decode_messages(envelopes), rules)
    return with_ingest_time(readings, clock).select(*SILVER.names)


def validate_messages(envelopes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return all messages in the Silver schema, plus a rejection ``reason`` (null if valid)."""
    messages = with_ingest_time(parse_time(decode_messages(envelopes), rules))
    # A payload with a device id must be a JSON object, so only the few without one are reparsed.
    is_malformed = col("device_id").isNull() & ~is_json_object("raw_json")
    reason = (
        when(col("raw_json").isNull(), "no_payload")
        .when(is_malformed, "not_an_object")
        .otherwise(rules.first_violation())
    )
    return messages.select(*SILVER.names, reason.alias("reason"))


def revalidate_quarantined(quarantined: DataFrame, rules: Rules) -> DataFrame:
    """Return Silver rows for the quarantined messages that pass the given ``rules``."""
    envelopes = quarantined.select(
        col("kafka_key").alias("key"),
        col("payload").alias("value"),
        *POSITION.names,
        col("kafka_timestamp").alias("timestamp"),
    )
    return to_silver(envelopes, rules)


def union_layers(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Union both tables on the Bronze columns, adding each row's table name as ``source``."""
    tagged_bronze = bronze.select(*BRONZE.names, lit("bronze").alias("source"))
    return tagged_bronze.union(silver.select(*BRONZE.names, lit("silver")))
