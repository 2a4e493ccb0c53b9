"""Test Kafka and Delta connector calls using mocked Spark readers and writers."""

from collections import defaultdict

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import IntegerType

from roomtide.schemas import BRONZE, ENVELOPE, SAMPLE, SILVER, build_schema
from roomtide.sources import connectors
from roomtide.sources.checkpoints import every
from roomtide.sources.tables import bronze_table
from roomtide.sources.topics import KafkaTopic
from roomtide.streaming.ingest import start_messages_to_silver
from roomtide.streaming.publish import publish_samples
from tests.support import make_df, message, collect_sorted_rows, make_wire_record

TOPIC = KafkaTopic("broker:9092")


@pytest.fixture
def calls(spark, monkeypatch):
    """Record the calls made to each reader and writer. ``load`` returns a single stub row."""
    calls_by_builder = defaultdict(dict)
    kafka_schema = build_schema(ENVELOPE, timestampType=IntegerType())
    stub_dfs = {
        "kafka": make_df(spark, [message(7, make_wire_record())], kafka_schema),
        "delta": make_df(spark, [make_wire_record()], BRONZE),
    }

    def make_recorder(method):
        def record_call(builder, *args, **kwargs):
            calls_by_builder[builder][method] = kwargs or (
                args[0] if len(args) == 1 else args
            )
            if method in ("save", "start"):
                calls_by_builder[builder]["rows"] = builder._df
            return (
                stub_dfs[calls_by_builder[builder]["format"]]
                if method == "load"
                else builder
            )

        return record_call

    monkeypatch.setattr(connectors, "_PROVIDER_CLASSES", {})
    monkeypatch.setattr(
        DataStreamWriter, "__init__", lambda self, df: setattr(self, "_df", df)
    )
    methods = (
        "format schema option options mode outputMode trigger load save start".split()
    )
    for builder_cls in (
        DataFrameReader,
        DataFrameWriter,
        DataStreamReader,
        DataStreamWriter,
    ):
        for method in methods:
            monkeypatch.setattr(
                builder_cls, method, make_recorder(method), raising=False
            )
    return calls_by_builder.values()


def test_streams_from_kafka_to_delta(spark, calls):
    options = {"trigger": every("1 minute"), "table_format": "delta"}
    start_messages_to_silver(spark, TOPIC, "lake/silver", "progress", **options)
    source, sink = calls
    assert source == {
        "format": "kafka",
        "options": TOPIC.consumer_options(),
        "load": (),
    }
    written_df = sink.pop("rows")
    assert written_df.columns == SILVER.names and collect_sorted_rows(
        written_df, "offset", "value"
    ) == [(7, 21.5)]
    assert sink == {
        "format": "delta",
        "outputMode": "append",
        "trigger": {"processingTime": "1 minute"},
        "option": ("checkpointLocation", "progress"),
        "start": "lake/silver",
    }


def test_publishes_samples_to_kafka_as_binary_keys_and_values(spark, calls):
    publish_samples(make_df(spark, [{"device_no": 7}], SAMPLE), TOPIC)
    (sink,) = calls
    written_df = sink.pop("rows")
    assert written_df.dtypes == [("key", "binary"), ("value", "binary")]
    assert collect_sorted_rows(written_df, "key") == [(b"sensor-007",)]
    assert sink == {"format": "kafka", "options": TOPIC.producer_options(), "save": ()}


def test_ordered_producer_writes_each_key_in_offset_order(spark, calls):
    envelopes_df = make_df(
        spark, (message(n, b"%d" % n) for n in (3, 1, 2)), ENVELOPE
    ).repartition(3)
    TOPIC.producer(["offset"])(envelopes_df)
    (sink,) = calls
    assert sink["rows"].collect() == [
        (b"sensor-001", value) for value in (b"1", b"2", b"3")
    ]


def test_delta_table_reads_without_explicit_schema_and_appends(spark, calls):
    table = bronze_table("lake/bronze", "delta")
    table.read_stream(spark, maxFilesPerTrigger="5")
    table.append(table.read(spark))
    stream_source, batch_source, sink = calls
    assert stream_source.pop("options")["maxFilesPerTrigger"] == "5"
    assert stream_source == batch_source == {"format": "delta", "load": "lake/bronze"}
    assert sink.pop("rows").columns == BRONZE.names
    assert sink == {"format": "delta", "mode": "append", "save": "lake/bronze"}
