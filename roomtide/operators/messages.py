"""Conversions between samples, wire records and keyed messages. All support streaming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, when

from roomtide.functions.clock import format_wire_time
from roomtide.functions.payload import format_record, parse_record
from roomtide.functions.rules import UNITS, lookup_by_type
from roomtide.operators.columns import with_column_once
from roomtide.schemas import LINEAGE

DEVICE_ID_FORMAT = "sensor-%03d"
VALUE_DECIMALS = 2


def decode_text(envelopes: DataFrame) -> DataFrame:
    """Decode ``key`` and ``value`` as UTF-8 strings. Invalid UTF-8 does not raise an error."""
    return envelopes.withColumns(
        {name: col(name).cast("string") for name in ("key", "value")}
    )


def to_lineage(envelopes: DataFrame) -> DataFrame:
    """Map envelopes to Silver's lineage columns.

    Renaming avoids collisions with the payload's ``value`` and ``timestamp`` fields.
    """
    column_mapping = {
        "timestamp": "kafka_timestamp",
        "key": "kafka_key",
        "value": "raw_json",
    }
    return (
        decode_text(envelopes).withColumnsRenamed(column_mapping).select(*LINEAGE.names)
    )


def with_payload(messages: DataFrame) -> DataFrame:
    """Add the ``payload`` struct, parsing ``raw_json`` once regardless of downstream filters."""
    return with_column_once(messages, "payload", parse_record("raw_json"))


def decode_messages(envelopes: DataFrame) -> DataFrame:
    """Decode each message into one row of lineage columns and wire fields.

    The wire fields are all null if the payload is not a JSON object.
    """
    return with_payload(to_lineage(envelopes)).select(*LINEAGE.names, "payload.*")


def to_wire_records(samples: DataFrame) -> DataFrame:
    """Convert samples to wire records without validation. Null inputs produce null fields."""
    device_no = col("device_no")
    return samples.select(
        format_wire_time("sampled_at").alias("timestamp"),
        when(device_no.isNotNull(), format_string(DEVICE_ID_FORMAT, device_no)).alias(
            "device_id"
        ),
        "building",
        "floor",
        "type",
        F.round(col("value").cast("double"), VALUE_DECIMALS).alias("value"),
        lookup_by_type(UNITS).alias("unit"),
    )


def encode_messages(records: DataFrame) -> DataFrame:
    """Serialize wire records to UTF-8 bytes: the device id as ``key`` and JSON as ``value``."""
    return records.select(
        col("device_id").cast("binary").alias("key"),
        format_record().cast("binary").alias("value"),
    )
