"""Schemas for input records, messages and stored tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# A sensor measurement and its location. `type` is the metric name and `value` is its value.
MEASUREMENT = build_schema(
    device_id=StringType(),
    building=StringType(),
    floor=IntegerType(),
    type=StringType(),
    value=DoubleType(),
    unit=StringType(),
)

# The wire format sent by devices, with the device timestamp as a string.
WIRE = build_schema(build_schema(timestamp=StringType()), MEASUREMENT)

# A measurement with a parsed event time.
READING = build_schema(MEASUREMENT, event_time=TimestampType())

# Uniquely identifies a message.
POSITION = build_schema(topic=StringType(), partition=IntegerType(), offset=LongType())

# A message as received by a consumer.
ENVELOPE = build_schema(
    build_schema(key=BinaryType(), value=BinaryType()),
    POSITION,
    timestamp=TimestampType(),
)

ENVELOPE_WITH_HEADERS = build_schema(
    ENVELOPE, headers=ArrayType(build_schema(key=StringType(), value=BinaryType()))
)

# Traces a Silver row back to its source message.
LINEAGE = build_schema(
    POSITION,
    kafka_timestamp=TimestampType(),
    kafka_key=StringType(),
    raw_json=StringType(),
)

BRONZE = build_schema(READING, ingest_time=TimestampType())

SILVER = build_schema(BRONZE, LINEAGE)

QUARANTINE = build_schema(
    POSITION, kafka_timestamp=TimestampType(), reason=StringType(), payload=BinaryType()
)

# One line of a landing file.
LINE = build_schema(
    file_name=StringType(),
    line_no=LongType(),
    landed_at=TimestampType(),
    line=StringType(),
)

# A measurement that has not been published yet.
SAMPLE = build_schema(
    sample_id=LongType(),
    device_no=LongType(),
    sampled_at=TimestampType(),
    building=StringType(),
    floor=IntegerType(),
    type=StringType(),
    value=DoubleType(),
)

REGISTRY = build_schema(
    device_id=StringType(),
    model=StringType(),
    building=StringType(),
    floor=IntegerType(),
    interval_s=IntegerType(),
    installed_at=TimestampType(),
    retired_at=TimestampType(),
    replaces=StringType(),
)

CALIBRATION = build_schema(
    calibration_id=LongType(),
    device_id=StringType(),
    type=StringType(),
    valid_from=TimestampType(),
    gain=DoubleType(),
    shift=DoubleType(),
)

FAULT_LABEL = build_schema(
    label_id=LongType(),
    device_id=StringType(),
    event_date=DateType(),
    faulty=BooleanType(),
)

RANGE_RULE = build_schema(
    type=StringType(), min_value=DoubleType(), max_value=DoubleType()
)

# A consumer group's offset commit. `next_offset` is the first unread offset.
COMMIT = build_schema(
    commit_id=LongType(),
    group_id=StringType(),
    topic=StringType(),
    partition=IntegerType(),
    committed_at=TimestampType(),
    next_offset=LongType(),
)

# Grouping keys used throughout the library.
SERIES_KEYS = ("device_id", "type")
FLOOR_KEYS = ("building", "floor")
TOPIC_PARTITION_KEYS = ("topic", "partition")
