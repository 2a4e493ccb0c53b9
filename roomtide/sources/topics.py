"""Message topics backed by Kafka, or by a Parquet log when no broker is available."""

import json
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    collect_set,
    count_if,
    current_timestamp,
    format_string,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    spark_partition_id,
    try_element_at,
    when,
)

from roomtide.operators.sliced import with_row_index
from roomtide.schemas import ENVELOPE, ENVELOPE_WITH_HEADERS
from roomtide.sources.connectors import require_connector
from roomtide.sources.scratch import store
from roomtide.sources.storage import Location
from roomtide.sources.tables import AppendTable

SENSOR_TOPIC = "sensor_data"

# Wait for all replicas, retry up to five times, and batch messages for 20 ms before sending.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "5", "kafka.linger.ms": "20"}

# Observed metric in which a `FolderTopic` consumer reports messages that expired unread.
EXPIRED_UNREAD = "expired_unread"

_START_FILE = "start_offsets.json"


@dataclass(frozen=True)
class Topic(ABC):
    """A partitioned log of keyed messages and its consumer settings.

    Attributes:
        address: The bootstrap servers, or the path of the log.
        name: The topic name.
        start: Starting offsets for a new checkpoint: ``latest``, ``earliest``, or the first
            offset to read in each partition. ``latest`` skips all existing messages.
        fail_on_data_loss: Whether the consumer fails if unread messages have expired.
        options: Passed to Spark's source, for example ``maxOffsetsPerTrigger``, ``minPartitions``
            or ``maxFilesPerTrigger``. Options prefixed with ``kafka.`` also apply to the producer.
    """

    address: str
    name: str = SENSOR_TOPIC
    _: KW_ONLY
    start: str | Mapping[int, int] = "latest"
    fail_on_data_loss: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if isinstance(self.start, str) and self.start not in ("latest", "earliest"):
            raise ValueError(
                f"start must be latest, earliest or offsets, not {self.start!r}"
            )

    @abstractmethod
    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return a stream of message envelopes for the consumer that owns ``checkpoint``."""

    @abstractmethod
    def producer(self, order: Sequence[str] = ()) -> Callable[[DataFrame], None]:
        """Return a function that sends batches of ``key``, ``value`` and optional ``headers``.

        Messages with the same key go to the same partition, sorted by ``order`` within each batch.
        """

    def publish(self, messages: DataFrame) -> None:
        """Send a single batch."""
        self.producer()(messages)


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """An existing topic on a Kafka broker. Requires Spark's Kafka connector."""

    def consumer_options(self) -> dict[str, str]:
        start = self.start
        return {
            "kafka.bootstrap.servers": self.address,
            "subscribe": self.name,
            "startingOffsets": (
                start if isinstance(start, str) else json.dumps({self.name: start})
            ),
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            **self.options,
        }

    def producer_options(self) -> dict[str, str]:
        client_options = {
            k: v for k, v in self.options.items() if k.startswith("kafka.")
        }
        target_options = {"kafka.bootstrap.servers": self.address, "topic": self.name}
        return target_options | PRODUCER_OPTIONS | client_options

    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        require_connector(spark, "kafka")
        reader = spark.readStream.format("kafka").options(**self.consumer_options())
        return reader.load().select(*ENVELOPE.names)

    def producer(self, order: Sequence[str] = ()) -> Callable[[DataFrame], None]:
        def send(messages: DataFrame) -> None:
            require_connector(messages.sparkSession, "kafka")
            if order:
                # Kafka preserves ordering only among messages from the same producer.
                messages = messages.repartition("key").sortWithinPartitions(*order)
            columns = [
                name for name in ("key", "value", "headers") if name in messages.columns
            ]
            writer = messages.select(*columns).write.format("kafka")
            writer.options(**self.producer_options()).save()

        return send


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by a Parquet log of message envelopes, such as a broker archive.

    A log may contain multiple topics but supports only one producer at a time. If a message
    already has a ``timestamp``, it is preserved.
    """

    _: KW_ONLY
    partitions: int = 3

    def read(self, spark: SparkSession, headers: bool = False) -> DataFrame:
        """Read the messages currently retained in the topic."""
        messages = (
            self._log(spark, headers).read(spark).filter(col("topic") == self.name)
        )
        return messages.filter(~_is_before_offsets(self.first_offsets(spark)))

    def first_offsets(self, spark: SparkSession) -> dict[int, int]:
        """Return the earliest retained offset of each partition that has expired messages."""
        expiry_log = self._expiry_notes(spark)
        latest = expiry_log.last_number()
        return (
            _parse_offsets(expiry_log.read_json(f"{latest}.json"))
            if latest >= 0
            else {}
        )

    def expire(self, spark: SparkSession, cutoffs: Mapping[int, int]) -> None:
        """Expire messages below each partition's cutoff offset, emulating broker retention.

        A consumer started afterwards either reports unread expired messages as `EXPIRED_UNREAD`
        or fails. It can detect them only while their files exist, so defer deleting the files.
        """
        expiry_log = self._expiry_notes(spark)
        current = Counter(self.first_offsets(spark))
        expiry_log.create_json(
            f"{expiry_log.last_number() + 1}.json", current | Counter(cutoffs)
        )

    def end_offsets(self, spark: SparkSession) -> dict[int, int]:
        """Return the next offset of each partition that has ever contained messages."""
        offsets = (
            self.read(spark).groupBy("partition").agg(F.max("offset") + 1).collect()
        )
        return self.first_offsets(spark) | dict(offsets)

    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        options = {
            "ignoreMissingFiles": str(not self.fail_on_data_loss),
            **self.options,
        }
        log_df = (
            self._log(spark)
            .read_stream(spark, **options)
            .filter(col("topic") == self.name)
        )
        unread_df = log_df.filter(
            ~_is_before_offsets(self._recorded_start(spark, checkpoint))
        )
        if not (first_offsets := self.first_offsets(spark)):
            return unread_df
        is_expired = _is_before_offsets(first_offsets)
        if self.fail_on_data_loss:
            error = format_string(
                "offset %d of partition %d has expired", "offset", "partition"
            )
            return unread_df.filter(assert_true(~is_expired, error).isNull())
        partitions = sort_array(collect_set(when(is_expired, col("partition"))))
        metrics = count_if(is_expired).alias("messages"), partitions.cast(
            "string"
        ).alias("partitions")
        return unread_df.observe(EXPIRED_UNREAD, *metrics).filter(~is_expired)

    def producer(self, order: Sequence[str] = ()) -> Callable[[DataFrame], None]:
        end_offsets, staged_df = Counter(), None

        def send(messages: DataFrame) -> None:
            nonlocal staged_df
            spark, has_headers = messages.sparkSession, "headers" in messages.columns
            # Scan the log for end offsets once, then advance them by the previous batch's counts.
            if staged_df is None:
                end_offsets.update(self.end_offsets(spark))
            else:
                end_offsets.update(
                    dict(staged_df.groupBy("partition").count().collect())
                )
            # Materialize first, so that offset assignment is deterministic across task retries.
            routing_cols = {
                "partition": pmod(F.hash("key"), lit(self.partitions)),
                "sender": spark_partition_id(),
                "sent_no": monotonically_increasing_id(),
            }
            staged_df = store(
                (messages.orderBy(*order) if order else messages).withColumns(
                    routing_cols
                )
            )
            indexed_df = with_row_index(
                staged_df, ["partition"], ["sent_no"], col("sender"), "ahead"
            )
            envelope_cols = {
                "topic": lit(self.name),
                "offset": coalesce(_lookup_partition_offset(end_offsets), lit(0))
                + col("ahead"),
            }
            if "timestamp" not in messages.columns:
                envelope_cols["timestamp"] = current_timestamp()
            self._log(spark, has_headers).append(indexed_df.withColumns(envelope_cols))

        return send

    def _log(self, spark: SparkSession, headers: bool = False) -> AppendTable:
        folder = Location(spark, self.address)
        if not folder.exists():
            folder.make_folder()
        return AppendTable(self.address, ENVELOPE_WITH_HEADERS if headers else ENVELOPE)

    def _expiry_notes(self, spark: SparkSession) -> Location:
        return Location(spark, self.address) / "_expired" / self.name

    def _recorded_start(self, spark: SparkSession, checkpoint: str) -> dict[int, int]:
        """Resolve and save ``start`` once per checkpoint, so restarts do not skip messages."""
        folder = Location(spark, checkpoint)
        if not (folder / _START_FILE).exists():
            if self.start == "latest":
                offsets = self.end_offsets(spark)
            else:
                offsets = (
                    self.first_offsets(spark)
                    if self.start == "earliest"
                    else self.start
                )
            folder.create_json(_START_FILE, dict(offsets))
        return _parse_offsets(folder.read_json(_START_FILE))


def _parse_offsets(raw_offsets: Mapping[str, int]) -> dict[int, int]:
    return {int(partition): offset for partition, offset in raw_offsets.items()}


def _is_before_offsets(offsets: Mapping[int, int]) -> Column:
    """Check if the row's offset is below its partition's entry in ``offsets``; false if absent."""
    return (
        (col("offset") < _lookup_partition_offset(offsets)).eqNullSafe(True)
        if offsets
        else lit(False)
    )


def _lookup_partition_offset(offsets: Mapping[int, int]) -> Column:
    """Look up the row's partition in ``offsets``, returning null if it is absent."""
    offset_map = from_json(lit(json.dumps(offsets)), "map<string,bigint>")
    return try_element_at(offset_map, col("partition").cast("string"))
