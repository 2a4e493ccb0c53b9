"""Helpers for reading document DataFrames and joining operator results back to their rows."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from roomtide.llm.texts import CHUNK_BYTES, Texts, text_slices


class BroadcastValue:
    """A bounded-size broadcast value, cloudpickled so executors don't need its class installed."""

    def __init__(self, spark: SparkSession, value: Any):
        self.broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @property
    def value(self) -> Any:
        if not hasattr(self, "_value"):
            self._value = cloudpickle.loads(self.broadcast.value)
        return self._value


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text().cast("binary").alias("text")


def row_key() -> Column:
    """Return a non-null join key that disambiguates null or duplicate ``doc_id`` by text hash."""
    return struct(doc_id(), xxhash64(text()).alias("digest")).alias("row")


def total_bytes(docs: DataFrame) -> int:
    return docs.select(F.sum(octet_length(text()))).first()[0] or 0


def unique_column_name(docs: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``docs``."""
    existing_names = {name.lower() for name in docs.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def join_on_row_key(
    docs: DataFrame, results_df: DataFrame, output_col: str
) -> DataFrame:
    """Left-join ``results_df`` to ``docs`` on `row_key`, as the struct column ``output_col``."""
    struct_df = results_df.select(struct("*").alias(output_col))
    return docs.join(struct_df, row_key() == col(output_col)["row"], "left")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for data that tasks read directly from files.

    Spark estimates the size of such data from the file list, so it might otherwise broadcast it.
    """
    return df.hint("merge")


def map_texts(
    func: Callable[[Texts], pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """Apply ``func`` to the ``text`` column in size-bounded chunks, using an Arrow UDF."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in text_slices(batch, chunk_bytes):
                yield func(Texts.of(batch[rows]))

    return arrow_udf(map_batches, return_type)(text_bytes())
