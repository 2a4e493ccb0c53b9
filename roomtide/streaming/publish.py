"""Jobs that publish measurements to a topic or migrate messages between topics."""

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    map_from_entries,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from roomtide.functions.payload import parse_record
from roomtide.operators.messages import encode_messages, to_wire_records
from roomtide.sources.checkpoints import PROCESSING_TIME_TRIGGER, Trigger
from roomtide.sources.storage import Location
from roomtide.sources.topics import Topic


def publish_samples(samples: DataFrame, topic: Topic) -> None:
    """Publish one message per row of ``samples``. Validation is left to the consumer."""
    topic.publish(encode_messages(to_wire_records(samples)))


def start_publishing(
    samples: DataFrame,
    topic: Topic,
    checkpoint: str,
    *,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Publish a stream of samples to ``topic``.

    Stopping the query lets the in-flight batch finish, so a restart sends no duplicates. As with
    any producer, a batch interrupted by a crash is resent (at-least-once delivery).
    """
    return _start_publishing_query(
        encode_messages(to_wire_records(samples)), topic, checkpoint, trigger
    )


def start_migration(
    spark: SparkSession,
    source: Topic,
    destination: Topic,
    checkpoint: str,
    *,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Copy every message from ``source``, rekeyed by the device ID in its payload if present.

    Order is preserved per key and source partition. The source partition, offset and timestamp are
    sent as headers (see `with_source_position`). Shutdown works as in `start_publishing`.
    """
    device_key = parse_record(col("value").cast("string"))["device_id"].cast("binary")
    source_metadata = {
        "source_partition": col("partition"),
        "source_offset": col("offset"),
        "source_timestamp_us": unix_micros("timestamp"),
    }
    headers = (
        struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in source_metadata.items()
    )
    new_columns = {"key": coalesce(device_key, "key"), "headers": array(*headers)}
    messages = source.subscribe(spark, checkpoint).withColumns(new_columns)
    return _start_publishing_query(
        messages, destination, checkpoint, trigger, ["partition", "offset"]
    )


def with_source_position(migrated: DataFrame) -> DataFrame:
    """Extract ``source_partition`` and ``source_offset`` from migrated messages read with headers."""
    headers = map_from_entries("headers")
    dtypes = {"source_partition": "int", "source_offset": "long"}
    position_cols = (
        headers[name].cast("string").cast(dtype).alias(name)
        for name, dtype in dtypes.items()
    )
    return migrated.select(*position_cols, "*").drop("headers")


class _PublishingQuery(StreamingQuery):
    """A query that stops only between batches, since sending and stopping both require ``lock``."""

    def __init__(self, query: StreamingQuery, lock: threading.RLock):
        vars(self).update(vars(query))
        self._turn = lock

    def stop(self) -> None:
        with self._turn:
            super().stop()


def _start_publishing_query(
    messages: DataFrame,
    topic: Topic,
    checkpoint: str,
    trigger: Trigger,
    order: Sequence[str] = (),
) -> StreamingQuery:
    send = topic.producer(order)
    lock = threading.RLock()
    marker_dir = Location(messages.sparkSession, checkpoint) / "sent"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if not lock.acquire(blocking=False):
            raise InterruptedError(
                "the job is stopping; its next run will send this batch"
            )
        try:
            # Skip replays: the query may stop after a batch is sent but before Spark commits it.
            if not (marker_dir / f"{batch_id}.json").exists():
                send(batch)
                marker_dir.create_json(f"{batch_id}.json", {})
        finally:
            lock.release()

    writer = messages.writeStream.foreachBatch(publish_batch).option(
        "checkpointLocation", checkpoint
    )
    return _PublishingQuery(writer.trigger(**trigger).start(), lock)
