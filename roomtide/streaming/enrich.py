"""Enrichment of readings with device registry attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
    TimestampType,
)

from roomtide.functions.rules import DEFAULT_RULES, Rules
from roomtide.schemas import POSITION, build_schema
from roomtide.sources.checkpoints import PROCESSING_TIME_TRIGGER, Trigger
from roomtide.sources.tables import AppendTable
from roomtide.sources.topics import Topic
from roomtide.streaming.feeds import stream_valid_readings

ENRICHED = build_schema(
    POSITION,
    device_id=StringType(),
    type=StringType(),
    value=DoubleType(),
    event_time=TimestampType(),
    listed=BooleanType(),
    model=StringType(),
    registered_building=StringType(),
    registered_floor=IntegerType(),
    in_service=BooleanType(),
)


def enrich(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Left join readings to the device registry and add the ``listed`` and ``in_service`` flags.

    The join has no hint because the registry grows with the number of devices. Spark broadcasts it
    while its files are below the broadcast threshold; above that, AQE splits skewed partitions.
    """
    devices = registry.select(
        "device_id",
        "model",
        "installed_at",
        "retired_at",
        col("building").alias("registered_building"),
        col("floor").alias("registered_floor"),
        lit(True).alias("has_entry"),
    )
    is_registered = col("has_entry").isNotNull()
    event_time = col("event_time")
    out_of_service = (event_time < col("installed_at")) | (
        event_time >= col("retired_at")
    )
    flags = {
        "listed": is_registered,
        "in_service": is_registered & ~coalesce(out_of_service, lit(False)),
    }
    return (
        readings.join(devices, "device_id", "left")
        .withColumns(flags)
        .select(*ENRICHED.names)
    )


def start_enrichment(
    spark: SparkSession,
    topic: Topic,
    registry: DataFrame,
    path: str,
    checkpoint: str,
    *,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    table_format: str = "parquet",
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Enrich and append each reading from ``topic``. Restart to pick up a new Parquet registry."""
    enriched = enrich(stream_valid_readings(spark, topic, checkpoint, rules), registry)
    return AppendTable(path, ENRICHED, table_format).append_stream(
        enriched, checkpoint, trigger
    )
