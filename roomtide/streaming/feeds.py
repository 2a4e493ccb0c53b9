"""Input stream and lateness tolerance shared by the streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.clock import HOUR, micros_between
from roomtide.functions.rules import Rules
from roomtide.operators.messages import decode_messages
from roomtide.operators.validation import finite_readings
from roomtide.sources.topics import Topic


@dataclass(frozen=True)
class LatenessTolerance:
    """Maximum difference, in either direction, between a reading's event time and arrival time.

    Lateness is evaluated per reading. No job uses a watermark, so neither message order nor clock
    skew in one message can cause another to be treated as late.
    """

    tolerance_s: int = 2 * HOUR

    def on_time(self, arrival_col: str = "kafka_timestamp") -> Column:
        return (
            F.abs(micros_between(arrival_col, "event_time"))
            <= self.tolerance_s * 1_000_000
        )

    def not_early(self, arrival_col: str = "kafka_timestamp") -> Column:
        return micros_between(arrival_col, "event_time") <= self.tolerance_s * 1_000_000


DEFAULT_LATENESS = LatenessTolerance()


def stream_valid_readings(
    spark: SparkSession, topic: Topic, checkpoint: str, rules: Rules
) -> DataFrame:
    """Return a stream of the valid, finite readings from ``topic``, with lineage columns."""
    return finite_readings(decode_messages(topic.subscribe(spark, checkpoint)), rules)
