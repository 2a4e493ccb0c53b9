"""Tests that live table contents are independent of batching, restarts and batch replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roomtide.functions.rules import Rules
from roomtide.plans import live
from roomtide.schemas import BRONZE, ENVELOPE, LINE
from roomtide.sources.catalog import table_path
from roomtide.sources.checkpoints import AVAILABLE_NOW_TRIGGER, CheckpointMismatchError
from roomtide.sources.live_tables import FAN_IN
from roomtide.sources.storage import Location
from roomtide.sources.tables import AppendTable, bronze_table, read_table
from roomtide.sources.topics import FolderTopic
from roomtide.sources.versioned import VersionedTable
from roomtide.streaming import alarms, dedupe, merges, sessions, windows
from roomtide.streaming.merges import start_current_state, start_daily_summary
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    at,
    delete_last_commit,
    make_data_dir,
    message,
    make_reading,
    collect_sorted_rows,
    make_wire_record,
)


def read_sorted_rows(data_dir, table_name, order):
    return pq.read_table(table_path(data_dir, table_name)).sort_by(order).to_pylist()


def split(rows, num_batches):
    return [
        rows[len(rows) * n // num_batches : len(rows) * (n + 1) // num_batches]
        for n in range(num_batches)
    ]


class StreamingJobHarness:
    """Appends batches to a data folder's message log and resumes a streaming plan after each one."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.output = root / "output"
        self.log = Path(table_path(str(root), "sensor_messages"))
        self.sent = 0

    def run(self, plan, envelopes):
        append_parquet_file(self.log, envelopes, ENVELOPE)
        return plan(self.spark, str(self.root), str(self.output))

    def send(self, plan, *readings, **fields):
        """Publish ``(minute, value)`` readings, timestamped at their event time, and run ``plan``."""
        envelopes = []
        for minute, value in readings:
            self.sent += 1
            event_time = at(minutes=minute)
            envelopes.append(
                message(
                    self.sent,
                    make_wire_record(event_time, value=value, **fields),
                    event_time,
                )
            )
        return self.run(plan, envelopes)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


@pytest.mark.parametrize(
    ("name", "needs_order"),
    [
        ("stream_dedupe", False),
        ("stream_window_rollup", False),
        ("stream_sliding_co2", False),
        ("stream_device_sessions", True),
        ("stream_device_sessions", False),
        ("stream_co2_alarms", True),
        ("stream_co2_alarms", False),
        ("stream_current_state_upsert", False),
        ("stream_enrich_with_registry", False),
        ("stream_anomaly_scores", False),
    ],
)
def test_result_is_independent_of_batching_restarts_and_replay(
    feed, awkward_dir, name, needs_order
):
    for static_table in ("device_registry", "sensor_readings"):
        Path(table_path(str(feed.root), static_table)).symlink_to(
            table_path(awkward_dir, static_table)
        )
    envelopes = read_sorted_rows(awkward_dir, "sensor_messages", "timestamp")
    if not needs_order:
        random.Random(0).shuffle(envelopes)
    for batch_index, batch in enumerate(split(envelopes, 4)):
        result = feed.run(getattr(live, name), batch)
        if batch_index == 1:
            delete_last_commit(feed.output / "checkpoint")
    assert_matches_sql(result, getattr(live, f"{name.upper()}_SQL"), awkward_dir)


def test_single_run_processes_multiple_micro_batches(spark, awkward_dir, tmp_path):
    for batch in split(
        read_sorted_rows(awkward_dir, "sensor_messages", "timestamp"), 3
    ):
        append_parquet_file(tmp_path / "log", batch, ENVELOPE)
    source_options = {"maxFilesPerTrigger": "1"}
    topic = FolderTopic(str(tmp_path / "log"), start="earliest", options=source_options)
    paths = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    start_current_state(
        spark, topic, *paths, trigger=AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    table = VersionedTable.open(spark, paths[0])
    assert table.notes["batch"] == 2
    state_df = read_table(spark, paths[0])
    assert_matches_sql(state_df, live.STREAM_CURRENT_STATE_UPSERT_SQL, awkward_dir)


@pytest.mark.parametrize("files_run_ahead", [True, False])
def test_channel_matching_is_independent_of_arrival_order(
    feed, awkward_dir, files_run_ahead
):
    line_batches = [
        *split(read_sorted_rows(awkward_dir, "sensor_lines", "landed_at"), 2),
        [],
    ]
    message_batches = [
        *split(read_sorted_rows(awkward_dir, "sensor_messages", "timestamp"), 2),
        [],
    ]
    (message_batches if files_run_ahead else line_batches).reverse()
    for lines, envelopes in zip(line_batches, message_batches, strict=True):
        append_parquet_file(
            Path(table_path(str(feed.root), "sensor_lines")), lines, LINE
        )
        result = feed.run(live.stream_match_channels, envelopes)
    assert_matches_sql(result, live.STREAM_MATCH_CHANNELS_SQL, awkward_dir)


def test_daily_summary_rewrites_only_partitions_with_late_rows(spark, tmp_path):
    def append_and_run(*readings):
        append_parquet_file(
            tmp_path / "bronze",
            (r | {"ingest_time": at(days=5)} for r in readings),
            BRONZE,
        )
        paths = str(tmp_path / "daily"), str(tmp_path / "checkpoint")
        bronze = bronze_table(str(tmp_path / "bronze"))
        start_daily_summary(
            spark, bronze, *paths, trigger=AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
        return VersionedTable.open(spark, paths[0])

    first_version = append_and_run(
        make_reading(at(), 10), make_reading(at(), 10), make_reading(at(days=1), 5)
    )
    delete_last_commit(tmp_path / "checkpoint")
    second_version = append_and_run(
        make_reading(at(hours=23), 40), make_reading(at(), "nan")
    )
    daily_stats = collect_sorted_rows(
        second_version.read(), "readings", "min_value", "mean_value", "max_value"
    )
    assert daily_stats == [(1, 5.0, 5.0, 5.0), (3, 10.0, 20.0, 40.0)]
    assert second_version.folders["2025-03-04"] == first_version.folders["2025-03-04"]
    assert second_version.folders["2025-03-03"] != first_version.folders["2025-03-03"]


def test_late_reading_merges_two_sessions_across_midnight(feed):
    def send_and_get_sessions(*minutes):
        result = feed.send(
            live.stream_device_sessions, *((minute, 20) for minute in minutes)
        )
        return collect_sorted_rows(result, "started_at", "ended_at", "readings")

    before_midnight = at(minutes=-60)
    after_midnight = at(minutes=120)
    assert send_and_get_sessions(-60, 120) == [
        (before_midnight, before_midnight, 1),
        (after_midnight, after_midnight, 1),
    ]
    assert send_and_get_sessions(30) == [(before_midnight, after_midnight, 3)]


def test_alarm_persists_across_gaps_and_is_recomputed_for_late_readings(feed):
    def send_and_get_transitions(*readings):
        result = feed.send(live.stream_co2_alarms, *readings, type="co2")
        rows = collect_sorted_rows(result, "event_time", "change")
        return [
            ((event_time - at()).total_seconds() / 60, change)
            for event_time, change in rows
        ]

    assert send_and_get_transitions((0, 800), (10, 1200), (20, 1201)) == [
        (20, "raised")
    ]
    assert send_and_get_transitions((9000, 1300), (9010, 900)) == [(20, "raised")]
    assert send_and_get_transitions((9020, 899), (9030, 500)) == [
        (20, "raised"),
        (9020, "cleared"),
    ]
    assert send_and_get_transitions((9020, 1000)) == [(20, "raised"), (9030, "cleared")]
    assert send_and_get_transitions((20_000, 400), (20_010, 1500))[1:] == [
        (9030, "cleared"),
        (20_010, "raised"),
    ]


def test_dedupe_quarantines_all_late_and_future_readings(feed):
    late = make_wire_record(at(hours=-3))
    future = make_wire_record(at(days=9000))
    feed.run(
        live.stream_dedupe, [message(1, late), message(2, late), message(3, future)]
    )
    signed_zeros = [
        message(4, make_wire_record(value=0.0)),
        message(5, make_wire_record(value=-0.0)),
    ]
    assert collect_sorted_rows(feed.run(live.stream_dedupe, signed_zeros), "value") == [
        (0.0,)
    ]
    quarantine_df = read_table(
        feed.spark, str(feed.output / "table"), route="set_aside"
    )
    assert collect_sorted_rows(quarantine_df, "offset") == [(1,), (2,), (3,)]


@pytest.mark.parametrize(
    "name", ["stream_dedupe", "stream_window_rollup", "stream_sliding_co2"]
)
def test_clock_skew_and_partition_lag_do_not_drop_rows(feed, tmp_path, name):
    def make_envelope(event_time, partition, offset):
        payload = make_wire_record(
            event_time,
            type="co2",
            value=900.0 + 50 * offset,
            device_id=f"sensor-{partition}",
        )
        return message(offset, payload, event_time, partition=partition)

    partitions = [
        [make_envelope(at(hours=7 * n), partition, n) for n in range(9)]
        for partition in (0, 1)
    ]
    batches = [[make_envelope(at(days=27_000), 2, 0)], *partitions]
    for batch in batches:
        result = feed.run(getattr(live, name), batch)
    full_data_dir = make_data_dir(tmp_path / "whole", sensor_messages=sum(batches, []))
    assert_matches_sql(result, getattr(live, f"{name.upper()}_SQL"), full_data_dir)


def start_matching(spark, topic, *paths, **settings):
    lines = AppendTable(
        str(append_parquet_file(Path(topic.address).with_name("lines"), [], LINE)), LINE
    )
    return merges.start_channel_matching(spark, lines, topic, *paths, **settings)


@pytest.mark.parametrize(
    ("start", "sql", "batches"),
    [
        (start_matching, live.STREAM_MATCH_CHANNELS_SQL, 50),
        (start_current_state, live.STREAM_CURRENT_STATE_UPSERT_SQL, 12),
        (sessions.start_device_sessions, live.STREAM_DEVICE_SESSIONS_SQL, 12),
        (alarms.start_co2_alarms, live.STREAM_CO2_ALARMS_SQL, 10),
        (dedupe.start_dedupe, live.STREAM_DEDUPE_SQL, 10),
        (windows.start_window_rollup, live.STREAM_WINDOW_ROLLUP_SQL, 10),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_write_amplification_and_metadata_overhead_are_bounded(
    spark, tmp_path, monkeypatch, start, sql, batches
):
    def make_envelope(offset):
        event_time = at(seconds=offset)
        value = 1500.0 if offset % 7 == 0 else 500.0
        payload = make_wire_record(
            event_time, type="co2", value=value, device_id=str(offset % 90)
        )
        return message(offset, payload, event_time)

    envelopes = [make_envelope(offset) for offset in range(20 * batches)]
    for batch in split(envelopes, batches):
        append_parquet_file(tmp_path / "log", batch, ENVELOPE)
    listed_paths, original_names = [], Location.names
    monkeypatch.setattr(
        Location,
        "names",
        lambda self: listed_paths.append(self.path) or original_names(self),
    )
    source_options = {"maxFilesPerTrigger": "1"}
    topic = FolderTopic(str(tmp_path / "log"), start="earliest", options=source_options)
    table_dir = tmp_path / "table"
    start(
        spark,
        topic,
        str(table_dir),
        f"{table_dir}-progress",
        trigger=AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()

    assert listed_paths.count(f"{table_dir}/_versions") == 1
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in table_dir.rglob("*.parquet")
    )
    assert rows_written <= 3 * len(envelopes)
    assert len(VersionedTable.open(spark, str(table_dir)).folders) <= 2 * FAN_IN
    full_data_dir = make_data_dir(tmp_path / "whole", sensor_messages=envelopes)
    assert_matches_sql(read_table(spark, str(table_dir)), sql, full_data_dir)


def test_live_jobs_apply_custom_rules(spark, tmp_path):
    log = append_parquet_file(
        tmp_path / "log",
        [message(1, make_wire_record(value=150.0)), message(2, make_wire_record())],
        ENVELOPE,
    )
    topic = FolderTopic(str(log), start="earliest")
    paths = (f"{tmp_path}/t", f"{tmp_path}/c")
    high_temperature_rules = Rules({"temperature": (100, 300)})
    query = dedupe.start_dedupe(
        spark,
        topic,
        *paths,
        trigger=AVAILABLE_NOW_TRIGGER,
        rules=high_temperature_rules,
    )
    query.awaitTermination()
    assert collect_sorted_rows(read_table(spark, paths[0]), "value") == [(150.0,)]
    with pytest.raises(ValueError, match="another kind of job"):
        windows.start_window_rollup(spark, topic, *paths)


def test_rejects_new_checkpoint_for_existing_table(feed):
    feed.send(live.stream_current_state_upsert, (0, 20))
    paths = str(feed.output / "table"), str(feed.output / "new checkpoint")
    with pytest.raises(CheckpointMismatchError):
        start_current_state(feed.spark, FolderTopic(str(feed.log)), *paths)
