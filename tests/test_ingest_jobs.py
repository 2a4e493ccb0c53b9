"""Tests for file and message ingestion across restarts, crashes and concurrent reads."""

import json
import os
import time
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from roomtide.maintenance.backfill import backfill_bronze
from roomtide.operators.reads import latest_ingested, preview, sort_by_device_and_type
from roomtide.schemas import BRONZE, ENVELOPE, READING, WIRE
from roomtide.sources.checkpoints import AVAILABLE_NOW_TRIGGER, CheckpointMismatchError
from roomtide.sources.tables import (
    MixedWritersError,
    bronze_table,
    read_table,
    silver_table,
)
from roomtide.sources.topics import FolderTopic
from roomtide.sources.versioned import VersionedTable
from roomtide.streaming.gold import GOLD, _update_gold, start_all_layers
from roomtide.streaming.ingest import (
    ScreenedTables,
    start_files_to_bronze,
    start_messages_to_silver,
    start_reprocessing,
    start_silver_with_quarantine,
)
from roomtide.streaming.monitor import monitor_queries
from roomtide.streaming.snapshots import audit_snapshots, assign_run_numbers
from tests.support import (
    append_parquet_file,
    at,
    delete_last_commit,
    make_df,
    message,
    make_reading,
    collect_sorted_rows,
    setting,
    make_wire_record,
    work_done,
)


class FileRoute:
    """Test harness for a landing folder and its Bronze table. Readings are identified by floor."""

    def __init__(self, spark, root):
        self.spark = spark
        self.folder = root / "landing"
        self.checkpoint = root / "checkpoint"
        self.table = bronze_table(str(root / "bronze table"))

    @property
    def paths(self):
        return str(self.folder), self.table.path, str(self.checkpoint)

    def land(self, name, *floors):
        target = self.folder / name
        target.parent.mkdir(parents=True, exist_ok=True)
        staging_file = self.folder.parent / "upload"
        staging_file.write_text(
            "\n".join(json.dumps(make_wire_record(floor=floor)) for floor in floors)
        )
        return staging_file.replace(target)

    def run(self, **options):
        query = start_files_to_bronze(
            self.spark, *self.paths, trigger=AVAILABLE_NOW_TRIGGER, **options
        )
        query.awaitTermination()
        return self.table.read(self.spark)


class MessageRoute:
    """Test harness for a topic and its Silver table."""

    def __init__(self, spark, root):
        self.spark = spark
        self.log = root / "log"
        self.checkpoint = root / "progress"
        self.table = silver_table(str(root / "silver"))

    def send(self, *offsets, **fields):
        envelopes = (
            message(offset, make_wire_record(), **fields) for offset in offsets
        )
        return append_parquet_file(self.log, envelopes, ENVELOPE)

    def run(self, job=start_messages_to_silver, **settings):
        topic = FolderTopic(str(self.log), **settings)
        paths = self.table.path, str(self.checkpoint)
        monitor_queries(job(self.spark, topic, *paths, trigger=AVAILABLE_NOW_TRIGGER))

    def positions(self):
        return collect_sorted_rows(self.table.read(self.spark), "partition", "offset")


@pytest.fixture
def files(spark, tmp_path):
    return FileRoute(spark, tmp_path)


@pytest.fixture
def messages(spark, tmp_path):
    return MessageRoute(spark, tmp_path)


def collect_floors(df):
    return [floor for (floor,) in collect_sorted_rows(df, "floor")]


def test_table_is_empty_but_readable_without_input_files(files):
    bronze_df = files.run()
    assert bronze_df.columns == BRONZE.names
    assert preview(bronze_df).isEmpty() and latest_ingested(bronze_df).isEmpty()


def test_each_run_ingests_only_new_files(files):
    files.land("a.json", 1, 1)
    files.land("collector=7/b.json", 2)
    snapshots = [files.run(), files.run()]
    files.land("a.json", 9)
    files.land("c.json", 3)
    snapshots.append(files.run())
    assert collect_sorted_rows(assign_run_numbers(snapshots), "run_no", "floor") == [
        (1, 1),
        (1, 1),
        (1, 2),
        (3, 3),
    ]
    assert collect_floors(snapshots[0]) == [1, 1, 2]


def test_ingests_file_with_old_modification_time(files):
    files.land("a.json", 1)
    files.run()
    last_year = time.time() - 365 * 86400
    os.utime(files.land("delayed.json", 2), (last_year, last_year))
    assert collect_floors(files.run()) == [1, 2]


def test_ingests_timestamps_at_calendar_boundaries(files):
    timestamps = [
        "0001-01-01T00:00:00Z",
        "1582-10-10T00:00:00Z",
        "9999-12-31T23:59:59Z",
    ]
    files.land("a.json").write_text(
        "\n".join(json.dumps(make_wire_record(timestamp=ts)) for ts in timestamps)
    )
    actual = [ts for (ts,) in collect_sorted_rows(files.run(), "event_time")]
    assert actual == [datetime.fromisoformat(ts) for ts in timestamps]


def test_each_batch_has_distinct_ingest_time(files):
    for floor in range(3):
        os.utime(files.land(f"{floor}.json", floor, floor), (1e9 + floor, 1e9 + floor))
    bronze_df = files.run(maxFilesPerTrigger="1")
    assert [
        floor
        for _, floor in collect_sorted_rows(
            bronze_df.distinct(), "ingest_time", "floor"
        )
    ] == [0, 1, 2]
    assert bronze_df.select("ingest_time").distinct().count() == 3
    assert collect_sorted_rows(latest_ingested(bronze_df, 3), "position", "floor") == [
        (1, 2),
        (2, 2),
        (3, 1),
    ]


def test_file_batch_replay_is_idempotent(files):
    files.land("a.json", 1)
    files.run()
    delete_last_commit(files.checkpoint)
    files.land("b.json", 2)
    assert collect_floors(files.run()) == [1, 2]


def test_rejects_mismatched_table_and_checkpoint(spark, files):
    files.land("a.json", 1)
    files.run()
    landing_path, table_path, checkpoint_path = files.paths
    with pytest.raises(CheckpointMismatchError):
        start_files_to_bronze(spark, landing_path, table_path, f"{checkpoint_path}-new")
    with pytest.raises(CheckpointMismatchError):
        start_files_to_bronze(spark, landing_path, f"{table_path}-new", checkpoint_path)


def test_reprocessing_reloads_all_files_and_preserves_previous_load(spark, files):
    files.land("a.json", 1)
    files.run()
    files.land("b.json", 2)
    for suffix in ("-load2", "-load3"):
        reprocessing = start_reprocessing(
            spark, *files.paths, trigger=AVAILABLE_NOW_TRIGGER
        )
        reprocessing.query.awaitTermination()
        assert reprocessing.table_path == files.table.path + suffix
        assert collect_floors(bronze_table(reprocessing.table_path).read(spark)) == [
            1,
            2,
        ]
    assert collect_floors(files.table.read(spark)) == [1]


def test_batch_and_stream_cannot_share_a_parquet_folder(spark, files, tmp_path):
    records = make_df(spark, [make_wire_record()], WIRE)
    files.run()
    with pytest.raises(MixedWritersError):
        backfill_bronze(records, files.table)
    backfilled_table = bronze_table(str(tmp_path / "loaded"))
    backfill_bronze(records, backfilled_table)
    with pytest.raises(MixedWritersError):
        start_files_to_bronze(
            spark, str(files.folder), backfilled_table.path, str(tmp_path / "new")
        )


def test_readers_do_not_see_uncommitted_files(spark, files, tmp_path):
    files.land("a.json", 1)
    committed_df = files.run()
    append_parquet_file(
        tmp_path / "bronze table", committed_df.toArrow().to_pylist(), BRONZE
    )
    assert collect_floors(files.table.read(spark)) == [1]
    all_files_df = spark.read.parquet(f"{files.table.path}/*.parquet")
    audit = audit_snapshots([committed_df, all_files_df], committed_df)
    assert collect_sorted_rows(audit) == [(1, 1, 1, 0), (2, 1, 2, 1)]


def test_concurrent_readers_see_only_complete_batches(spark, files, messages):
    topic = FolderTopic(str(messages.log))
    queries = [
        start_files_to_bronze(spark, *files.paths),
        start_messages_to_silver(
            spark, topic, messages.table.path, str(messages.checkpoint)
        ),
    ]
    deadline = time.monotonic() + 120
    try:
        for total_rows in (500, 1000, 1500):
            files.land(f"{total_rows}.json", *range(500))
            messages.send(*range(total_rows - 500, total_rows))
            counts = None
            while counts != [total_rows, total_rows]:
                counts = [
                    route.table.read(spark).count() for route in (files, messages)
                ]
                assert (
                    set(counts) <= {total_rows - 500, total_rows}
                    and time.monotonic() < deadline
                )
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()


def test_new_consumer_skips_backlog_only_on_first_run(messages):
    messages.send(10, 11)
    messages.run()
    assert messages.positions() == []
    messages.send(12)
    messages.send(3, partition=1)
    messages.send(13, topic="sensor_staging")
    messages.run()
    assert messages.positions() == [(0, 12), (1, 3)]


@pytest.mark.parametrize(("start", "offsets"), [("earliest", [1, 2, 3]), ({0: 3}, [3])])
def test_starting_offsets_are_configurable(messages, start, offsets):
    messages.send(1, 2, 3)
    messages.run(start=start)
    assert messages.positions() == [(0, offset) for offset in offsets]


def test_expired_messages_do_not_stop_the_consumer(messages):
    messages.send(1)
    messages.run(start="earliest")
    # A corrupt file fails the query after the batch is planned; deleting it then simulates expiry.
    expiring_file = messages.send(2, 3)
    expiring_file.write_bytes(b"made up, and not Parquet")
    with pytest.raises(StreamingQueryException):
        messages.run()
    messages.send(4)
    expiring_file.unlink()
    messages.run()
    assert messages.positions() == [(0, 1), (0, 4)]


def test_expired_unread_messages_raise_or_log_depending_on_fail_on_data_loss(
    spark, messages, caplog
):
    topic = FolderTopic(str(messages.log))
    messages.send(0, 1)
    topic.expire(spark, {0: 1})
    messages.run(start="earliest", fail_on_data_loss=True)
    topic.expire(spark, {0: 2})
    messages.send(2)
    messages.run(fail_on_data_loss=True)

    messages.send(3, 4, 5)
    topic.expire(spark, {0: 5})
    with pytest.raises(
        StreamingQueryException, match="offset 3 of partition 0 has expired"
    ):
        messages.run(fail_on_data_loss=True)
    messages.run()
    assert messages.positions() == [(0, 1), (0, 2), (0, 5)]
    assert (
        "passed over 2 messages that had expired unread, in partitions [0]"
        in caplog.text
    )


def test_ingested_files_can_be_archived(spark, files, tmp_path):
    options = {"cleanSource": "archive", "sourceArchiveDir": str(tmp_path / "done")}
    os.utime(first_file := files.land("a.json", 1), (1e9, 1e9))
    files.land("b.json", 2)
    with setting(spark, "spark.sql.streaming.fileSource.cleaner.numThreads", "0"):
        assert collect_floors(files.run(maxFilesPerTrigger="1", **options)) == [1, 2]
    assert not first_file.exists() and list((tmp_path / "done").rglob("a.json"))


def test_gold_deduplicates_readings_across_sources_batches_and_replay(
    spark, files, messages
):
    root = files.folder.parent
    topic = FolderTopic(str(messages.log), start="earliest")
    job_args = str(files.folder), topic, str(root / "lake"), str(root / "checkpoints")
    messages.send(1, 2)
    monitor_queries(*start_all_layers(spark, *job_args, trigger=AVAILABLE_NOW_TRIGGER))
    delete_last_commit(root / "checkpoints" / "gold")

    queries = start_all_layers(spark, *job_args)
    try:
        files.land("a.json", 1, None, None)
        payloads = [
            make_wire_record(value=23.5),
            make_wire_record(value=30.0, device_id="b"),
            make_wire_record(type="voc", value="NaN"),
        ]
        append_parquet_file(messages.log, map(message, (3, 4, 5), payloads), ENVELOPE)
        # Wait twice: the first call may return on a listing that began before the last file landed.
        for query in (query for query in queries for _ in range(2)):
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    gold_df = read_table(spark, str(root / "lake" / "gold"))
    assert collect_sorted_rows(
        gold_df.drop("building", "type", "unit", "hour_start")
    ) == [
        (None, 2, 0, 1, 1, 21.5, 21.5, 21.5),
        (1, 1, 4, 3, 2, 21.5, 25.0, 30.0),
    ]


def test_gold_shuffles_new_batch_once_and_existing_readings_twice(spark, tmp_path):
    def make_batch(source, seconds):
        df = make_df(
            spark, (make_reading(at(seconds=second), second) for second in seconds)
        )
        return df.selectExpr("*", f"'{source}' AS source")

    version = VersionedTable.open(spark, str(tmp_path), READING)
    version = _update_gold(version, make_batch("bronze", range(2000)))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), work_done(
        spark
    ) as shuffle_metrics:
        version = _update_gold(version, make_batch("silver", range(100, 2100)))
    gold_df = GOLD.read(version).drop("building", "floor", "type", "unit", "hour_start")
    assert collect_sorted_rows(gold_df) == [(2000, 2000, 2100, 1, 0.0, 1049.5, 2099.0)]
    assert shuffle_metrics["rows"] < 6500


def test_messages_reach_silver_or_quarantine_exactly_once_after_replay(spark, messages):
    # Synthetic payload that is not valid UTF-8.
    invalid_utf8 = b"\xc3(\x00\xff"
    append_parquet_file(
        messages.log,
        [message(1, make_wire_record()), message(2, invalid_utf8)],
        ENVELOPE,
    )
    messages.run(start_silver_with_quarantine, start="earliest")
    delete_last_commit(messages.checkpoint)
    append_parquet_file(
        messages.log, [message(3, None), message(4, make_wire_record())], ENVELOPE
    )
    messages.run(start_silver_with_quarantine)

    silver_df, quarantine_df = (
        table.read(spark) for table in ScreenedTables.at(messages.table.path)
    )
    assert collect_sorted_rows(silver_df, "offset", "raw_json") == [
        (n, json.dumps(make_wire_record())) for n in (1, 4)
    ]
    assert collect_sorted_rows(quarantine_df, "offset", "reason", "payload") == [
        (2, "not_an_object", invalid_utf8),
        (3, "no_payload", None),
    ]


def test_preview_and_sort_stored_table(spark, data_dir):
    bronze_df = bronze_table(f"{data_dir}/bronze_stored.parquet").read(spark)
    assert preview(bronze_df).count() == 5
    assert preview(bronze_df).exceptAll(bronze_df).isEmpty()
    pairs = [tuple(row) for row in sort_by_device_and_type(bronze_df).collect()]
    assert pairs == collect_sorted_rows(bronze_df, "device_id", "type")
