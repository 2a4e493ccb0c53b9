"""Tests for message serialization, publishing, and FolderTopic and KafkaTopic configuration."""

import json
import math
import os
import threading
import time

import pytest

from roomtide.operators.messages import (
    decode_messages,
    encode_messages,
    to_wire_records,
)
from roomtide.schemas import ENVELOPE, SAMPLE, WIRE
from roomtide.sources import connectors
from roomtide.sources.checkpoints import AVAILABLE_NOW_TRIGGER
from roomtide.sources.tables import AppendTable, bronze_table
from roomtide.sources.topics import FolderTopic, KafkaTopic
from roomtide.streaming.publish import (
    publish_samples,
    start_migration,
    start_publishing,
    with_source_position,
)
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    at,
    make_df,
    message,
    collect_sorted_rows,
    make_wire_record,
)


def sample(sample_id, **overrides):
    defaults = {
        "device_no": 7,
        "sampled_at": at(),
        "building": "A",
        "floor": 0,
        "type": "co2",
    }
    return {"sample_id": sample_id, "value": float(sample_id), **defaults, **overrides}


EDGE_CASE_SAMPLES = [
    sample(
        1,
        type="temperature",
        value=21.456,
        sampled_at=at(days=6, hours=2.5, milliseconds=999),
    ),
    sample(2, device_no=12345, type="humidity", value=math.nan, building='Été "east"'),
    sample(3, type="CO2", value=-math.inf),
    {"sample_id": 4},
]

EDGE_CASE_RECORDS = [
    ("2025-03-09T02:30:00Z", "sensor-007", "A", 0, "temperature", 21.46, "°C"),
    (
        "2025-03-03T00:00:00Z",
        "sensor-12345",
        'Été "east"',
        0,
        "humidity",
        math.nan,
        "%",
    ),
    ("2025-03-03T00:00:00Z", "sensor-007", "A", 0, "CO2", -math.inf, None),
    (None,) * 7,
]


def test_payloads_are_utf8_json_with_all_fields_in_schema_order(spark):
    messages = collect_sorted_rows(
        encode_messages(to_wire_records(make_df(spark, EDGE_CASE_SAMPLES, SAMPLE)))
    )
    assert len(messages) == len(EDGE_CASE_SAMPLES)
    for key, value in messages:
        payload = json.loads(value.decode("utf-8"))
        assert list(payload) == WIRE.names
        assert payload["device_id"] == (key and key.decode("utf-8"))


def test_wire_records_round_trip_through_topic(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "log"))
    publish_samples(make_df(spark, EDGE_CASE_SAMPLES, SAMPLE), topic)
    assert_same_rows(
        collect_sorted_rows(decode_messages(topic.read(spark)), *WIRE.names),
        EDGE_CASE_RECORDS,
    )


def test_offsets_are_contiguous_and_keys_preserve_partition_and_order(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "log"))
    publish_samples(
        make_df(spark, [sample(0)], SAMPLE), FolderTopic(topic.address, "other")
    )
    for sample_ids in (range(200), range(200, 300)):
        publish_samples(
            make_df(spark, (sample(n, device_no=n % 20) for n in sample_ids), SAMPLE),
            topic,
        )

    rows = collect_sorted_rows(
        decode_messages(topic.read(spark)), "partition", "offset", "kafka_key", "value"
    )
    end_offsets = topic.end_offsets(spark)
    assert sum(end_offsets.values()) == 300
    assert [row[:2] for row in rows] == [
        (p, offset) for p in range(3) for offset in range(end_offsets[p])
    ]
    for device_no in range(20):
        device_rows = [row for row in rows if row[2] == f"sensor-{device_no:03}"]
        assert len({row[0] for row in device_rows}) == 1
        assert [row[3] for row in device_rows] == list(range(device_no, 300, 20))


def test_sample_stream_is_published_once_across_restarts(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "log"))
    for sample_id in range(2):
        append_parquet_file(tmp_path / "samples", [sample(sample_id)], SAMPLE)
        samples_df = AppendTable(str(tmp_path / "samples"), SAMPLE).read_stream(spark)
        job = start_publishing(
            samples_df, topic, str(tmp_path / "progress"), trigger=AVAILABLE_NOW_TRIGGER
        )
        job.awaitTermination()
    assert collect_sorted_rows(
        decode_messages(topic.read(spark)), "offset", "value"
    ) == [(0, 0.0), (1, 1.0)]


def test_graceful_stop_completes_in_flight_batch_without_duplicates(spark, tmp_path):
    send_started, sent_keys = threading.Event(), []

    class SlowTopic(FolderTopic):
        def producer(self, order=()):
            def send(messages_df):
                send_started.set()
                time.sleep(1)
                sent_keys.extend(collect_sorted_rows(messages_df, "key"))

            return send

    for sample_id in range(3):
        append_parquet_file(
            tmp_path / "samples", [sample(sample_id, device_no=sample_id)], SAMPLE
        )
    samples_table = AppendTable(str(tmp_path / "samples"), SAMPLE)
    samples_df = samples_table.read_stream(spark, maxFilesPerTrigger="1")
    job = start_publishing(samples_df, SlowTopic("log"), str(tmp_path / "progress"))
    assert send_started.wait(60)
    job.stop()
    assert sent_keys
    restart_args = SlowTopic("log"), str(tmp_path / "progress")
    start_publishing(
        samples_df, *restart_args, trigger=AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    assert sorted(sent_keys) == [(b"sensor-000",), (b"sensor-001",), (b"sensor-002",)]


def test_migration_rekeys_messages_and_preserves_order_across_batches(spark, tmp_path):
    # Synthetic payloads with no device ID, plus one with an empty device ID.
    edge_case_payloads = [
        None,
        b"\xff(",
        b"[{}]",
        make_wire_record(device_id=None),
        make_wire_record(device_id=""),
    ]
    payloads = [
        make_wire_record(device_id=f"sensor-{n % 300}") for n in range(900)
    ] + edge_case_payloads
    source_messages = [
        message(n, payload, at(seconds=n), key=b"old", partition=n % 2)
        for n, payload in enumerate(payloads)
    ]
    read_options = {"maxFilesPerTrigger": "1"}
    source = FolderTopic(str(tmp_path / "log"), start="earliest", options=read_options)
    topics = source, FolderTopic(str(tmp_path / "new"), partitions=12)
    for batches in (
        [source_messages[:300], source_messages[300:600]],
        [source_messages[600:]],
    ):
        for batch_index, batch in enumerate(batches):
            os.utime(
                append_parquet_file(tmp_path / "log", batch[::-1], ENVELOPE),
                (1e9, 1e9 + batch_index),
            )
        job = start_migration(
            spark, *topics, str(tmp_path / "progress"), trigger=AVAILABLE_NOW_TRIGGER
        )
        job.awaitTermination()

    migrated_df = with_source_position(topics[1].read(spark, headers=True))
    keys = (
        [payload["device_id"].encode() for payload in payloads[:900]]
        + [b"old"] * 4
        + [b""]
    )
    assert collect_sorted_rows(
        migrated_df, "source_offset", "source_partition", "key", "value", "timestamp"
    ) == [
        (m["offset"], m["partition"], key, m["value"], m["timestamp"])
        for m, key in zip(source_messages, keys)
    ]
    rows = collect_sorted_rows(
        migrated_df, "partition", "offset", "key", "source_partition", "source_offset"
    )
    end_offsets = topics[1].end_offsets(spark)
    assert [row[:2] for row in rows] == [
        (p, offset) for p in range(12) for offset in range(end_offsets[p])
    ]
    assert len({(row[0], row[2]) for row in rows}) == len(set(keys))
    assert sorted(rows, key=lambda row: row[2:4]) == sorted(
        rows, key=lambda row: row[2:]
    )


def test_kafka_defaults():
    topic = KafkaTopic("broker:9092")
    assert topic.consumer_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "sensor_data",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    assert topic.producer_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "sensor_data",
        "kafka.acks": "all",
        "kafka.retries": "5",
        "kafka.linger.ms": "20",
    }


def test_kafka_consumer_and_producer_receive_applicable_options():
    options = {"minPartitions": "64", "kafka.security.protocol": "SSL"}
    starting_offsets = {0: 5, 1: 9}
    topic = KafkaTopic(
        "broker:9092",
        "t",
        start=starting_offsets,
        fail_on_data_loss=True,
        options=options,
    )
    consumer_options = topic.consumer_options()
    producer_options = topic.producer_options()
    assert json.loads(consumer_options["startingOffsets"]) == {"t": {"0": 5, "1": 9}}
    assert consumer_options["failOnDataLoss"] == "true"
    assert options.items() <= consumer_options.items()
    assert (
        producer_options["kafka.security.protocol"] == "SSL"
        and "minPartitions" not in producer_options
    )


def test_invalid_starting_offset_is_rejected():
    with pytest.raises(ValueError, match="newest"):
        FolderTopic("log", start="newest")


def test_missing_connector_error_includes_package_name(spark, tmp_path, monkeypatch):
    missing_providers = dict.fromkeys(["kafka", "delta"], "org.example.NotInstalled")
    monkeypatch.setattr(connectors, "_PROVIDER_CLASSES", missing_providers)
    with pytest.raises(connectors.MissingConnectorError, match="spark-sql-kafka"):
        KafkaTopic("broker:9092").subscribe(spark, str(tmp_path))
    with pytest.raises(connectors.MissingConnectorError, match="delta-spark"):
        bronze_table(str(tmp_path), "delta").read(spark)
