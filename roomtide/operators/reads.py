"""Queries for previewing, sorting and numbering the rows of a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
)

from roomtide.operators.sliced import sum_preceding
from roomtide.schemas import POSITION, READING, SERIES_KEYS
from roomtide.sources.scratch import store

_POSITIONS_PER_CHUNK = 100_000


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return ``num_rows`` arbitrary rows. The scan stops as soon as it reaches the limit."""
    return df.limit(num_rows)


def latest_ingested(df: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return the ``num_rows`` last ingested Bronze or Silver rows, numbered in ``position``.

    All rows of a micro-batch share an ``ingest_time``. To keep the result deterministic, ties are
    broken by Kafka position for Silver rows and by content for Bronze rows. Each task keeps only
    its own top ``num_rows`` rows, so the full table is never sorted.
    """
    has_lineage = set(POSITION.names) <= set(df.columns)
    tiebreakers = ("partition", "offset", "topic") if has_lineage else READING.names
    order = [desc_nulls_last(name) for name in ("ingest_time", *tiebreakers)]
    position = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(num_rows).select(position.alias("position"), "*")


def read_latest_ingested(df: DataFrame, num_rows: int = 20) -> DataFrame:
    """Apply `latest_ingested` to a table on disk without a full scan of every column.

    A scan of ``ingest_time`` alone finds the cutoff. Every file holds one batch, so file statistics
    allow nearly all files to be skipped.
    """
    latest_times = df.select("ingest_time").orderBy(desc("ingest_time")).limit(num_rows)
    cutoff = latest_times.select(F.min("ingest_time")).scalar()
    return latest_ingested(df.filter(col("ingest_time") >= cutoff), num_rows)


def sort_by_device_and_type(readings: DataFrame) -> DataFrame:
    """Return the device and type of every reading, in ascending order.

    The input partition id is the final sort key, so a hot device's rows can span several tasks.
    """
    pairs = readings.select(*SERIES_KEYS, spark_partition_id().alias("split"))
    return pairs.orderBy(*SERIES_KEYS, "split").drop("split")


def with_global_position(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` for every row, with its 1-based ``position`` in their ascending order.

    Duplicate rows are interchangeable, so only distinct rows are sorted. Each is then exploded into
    its range of positions in chunks, which spreads even the most frequent row across many tasks.
    """
    row_counts = df.groupBy(*columns).agg(count("*").alias("copies"))
    # Range boundaries are sampled, so materialize the result to keep them stable across both uses.
    range_partitioned = store(
        row_counts.repartitionByRange(*columns).withColumn(
            "range", spark_partition_id()
        )
    )
    with_offsets = sum_preceding(
        range_partitioned, [], columns, col("range"), {"before": col("copies")}
    )
    last_position = col("before") + col("copies")
    chunk_starts = sequence(col("before") + 1, last_position, lit(_POSITIONS_PER_CHUNK))
    chunks = with_offsets.select(
        *columns, last_position.alias("last"), explode(chunk_starts).alias("start")
    )
    positions = sequence(
        "start", least(col("start") + (_POSITIONS_PER_CHUNK - 1), "last")
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = chunks.repartition(num_partitions, "start")
    return repartitioned.select(explode(positions).alias("position"), *columns)
