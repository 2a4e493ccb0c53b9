"""Tests for versioned tables and their maintenance jobs, including recovery from failed commits."""

import itertools
import math
import random
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from roomtide.maintenance import backfill, compaction
from roomtide.maintenance.backfill import (
    merge_archive,
    deduplicate_measurements,
    open_quarantine_table,
)
from roomtide.maintenance.compaction import (
    CompactionError,
    compact,
    compact_in_place,
    copy_by_date,
)
from roomtide.maintenance.erasure import erase
from roomtide.maintenance.nightly import (
    reconcile_reading_counts,
    run_nightly_maintenance,
)
from roomtide.maintenance.retention import expire_readings
from roomtide.schemas import BRONZE, SILVER, WIRE
from roomtide.sources.scratch import create_scratch_folder, store
from roomtide.sources.tables import bronze_table, read_table
from roomtide.sources.versioned import VersionedTable
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    at,
    make_df,
    physical_plan,
    make_reading,
    collect_sorted_rows,
    setting,
    make_wire_record,
    work_done,
)


def make_ingested_reading(event_time, value, ingested=at(days=20), **fields):
    return make_reading(event_time, value, **fields) | {"ingest_time": ingested}


def count_files_per_date(table):
    folders = (Path(path).parent.name for path in table.read().inputFiles())
    return Counter(folder.removeprefix("event_date=") for folder in folders)


@contextmanager
def stopping_before_publishing(path, spared=0):
    """Inject a failure when the table at ``path`` is published and assert that the block raises.

    The first ``spared`` publish calls for that table are allowed to proceed.
    """
    original_publish = VersionedTable.publish
    attempts = itertools.count()

    def failing_publish(table, **notes):
        if table.path == path and next(attempts) >= spared:
            raise InterruptedError
        return original_publish(table, **notes)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "publish", failing_publish)
        yield


@pytest.fixture
def dated(tmp_path):
    return str(tmp_path / "dated")


@pytest.fixture
def streamed(tmp_path):
    """Return a bronze table of five small files, each with rows for the same three dates."""
    for file_index in range(5):
        rows = [
            make_ingested_reading(at(), file_index),
            make_ingested_reading(
                at(days=-9000), math.nan, type="voc", floor=None, unit=None
            ),
            make_ingested_reading(at(days=27_000), -0.0),
        ]
        append_parquet_file(tmp_path / "streamed", rows, BRONZE)
    return bronze_table(str(tmp_path / "streamed"))


def test_scratch_tables_use_checkpoint_dir_and_never_overwrite(spark, tmp_path):
    folder = create_scratch_folder(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.startswith(checkpoint_dir) and folder != create_scratch_folder(spark)
    with pytest.raises(Exception, match="already exists"):
        store(spark.range(1), str(tmp_path))


def test_conflicting_publish_is_rejected(spark, dated):
    table = copy_by_date(
        make_df(spark, [make_ingested_reading(at(), 1)], BRONZE), dated
    )
    table.publish(writer="first")
    with pytest.raises(FileExistsError):
        table.publish(writer="second")
    assert VersionedTable.open(spark, dated).notes == {"writer": "first"}


def test_compaction_keeps_every_row_and_is_incremental(spark, streamed, dated):
    first = compact(spark, streamed, dated)
    assert set(count_files_per_date(first).values()) == {1}
    assert compact(spark, streamed, dated).number == first.number

    append_parquet_file(
        Path(streamed.path),
        [make_ingested_reading(at(), 0, ingested=at(days=21))],
        BRONZE,
    )
    second = compact(spark, streamed, dated)
    assert count_files_per_date(second) == count_files_per_date(first)
    assert dict(second.folders.items() - first.folders.items()).keys() == {"2025-03-03"}
    assert_same_rows(
        collect_sorted_rows(second.read(), *BRONZE.names),
        collect_sorted_rows(streamed.read(spark)),
    )


def test_obsolete_folders_exclude_retained_versions(spark, streamed, dated):
    versions = [compact(spark, streamed, dated)]
    for day in (21, 22):
        append_parquet_file(
            Path(streamed.path),
            [make_ingested_reading(at(), 0, ingested=at(days=day))],
            BRONZE,
        )
        versions.append(compact(spark, streamed, dated))
    first, second, _ = (version.folder_of("2025-03-03") for version in versions)
    obsolete = [
        versions[-1].obsolete_folders(num_retained) for num_retained in (1, 2, 3, 9)
    ]
    assert obsolete == [sorted([first, second]), [first], [], []]


def test_compaction_splits_only_partitions_above_target_size(spark, tmp_path, dated):
    rng = random.Random(0)
    wide_rows = [
        make_ingested_reading(at(), n, device_id=rng.randbytes(40).hex())
        for n in range(3000)
    ]
    # The same row count gives the same initial size estimate, but these rows compress very well.
    narrow_rows = [make_ingested_reading(at(days=1), 1)] * 3000
    append_parquet_file(tmp_path / "streamed", wide_rows + narrow_rows, BRONZE)
    source = bronze_table(str(tmp_path / "streamed"))
    table = compact(spark, source, dated, target_file_bytes=40_000)
    assert count_files_per_date(table)["2025-03-04"] == 1
    assert count_files_per_date(table)["2025-03-03"] >= 3


def test_compaction_leaves_table_unchanged_on_interruption_or_row_loss(
    spark, streamed, dated, monkeypatch
):
    before = collect_sorted_rows(compact(spark, streamed, dated).read())
    append_parquet_file(
        Path(streamed.path),
        [make_ingested_reading(at(), 99, ingested=at(days=21))],
        BRONZE,
    )
    with stopping_before_publishing(dated):
        compact(spark, streamed, dated)
    monkeypatch.setattr(
        compaction, "_deal_into_files", lambda df, _: df.filter("value <> 3")
    )
    with pytest.raises(CompactionError, match="do not match"):
        compact(spark, streamed, dated)
    assert_same_rows(collect_sorted_rows(read_table(spark, dated)), before)


def test_compaction_detects_rows_with_backdated_ingest_time(spark, streamed, dated):
    compact(spark, streamed, dated)
    append_parquet_file(
        Path(streamed.path),
        [make_ingested_reading(at(), 99, ingested=at(days=1))],
        BRONZE,
    )
    with pytest.raises(CompactionError, match="have changed"):
        compact(spark, streamed, dated)


def test_merge_is_atomic_and_idempotent(spark, dated):
    rows = [
        make_ingested_reading(at(), 1),
        make_ingested_reading(at(), 1),
        make_ingested_reading(at(hours=1), 2),
        make_ingested_reading(at(days=1), 3),
    ]
    before = collect_sorted_rows(
        copy_by_date(make_df(spark, rows, BRONZE), dated).read()
    )
    records = [
        make_wire_record(at(), value=5.0, building="moved"),
        make_wire_record(at(), value=4.0),
        make_wire_record(at(hours=1), value=2.0),
        make_wire_record(at(days=2), value=6.0),
        make_wire_record(at(days=3), value=999.0),
    ]
    archive_df = make_df(spark, records, WIRE)

    with stopping_before_publishing(dated):
        merge_archive(archive_df, dated)
    assert collect_sorted_rows(read_table(spark, dated)) == before

    assert collect_sorted_rows(
        merge_archive(archive_df, dated), "action", "building", "value"
    ) == [
        ("inserted", "A", 6.0),
        ("kept", "A", 2.0),
        ("kept", "A", 3.0),
        ("updated", "A", 5.0),
        ("updated", "A", 5.0),
    ]
    merged = VersionedTable.open(spark, dated)
    assert merged.read().columns == [*BRONZE.names, "event_date"]
    assert (
        collect_sorted_rows(merge_archive(archive_df, dated), "action")
        == [("kept",)] * 5
    )
    assert VersionedTable.open(spark, dated).number == merged.number


def test_merge_shuffles_archive_once_and_skips_unchanged_partitions(
    spark, tmp_path, dated
):
    records = [
        make_wire_record(at(seconds=3 * n), value=n % 100.0) for n in range(100_000)
    ]
    archive_df = store(make_df(spark, records, WIRE).coalesce(1))
    copy_by_date(make_df(spark, [], BRONZE), dated)
    merge_archive(archive_df, dated)
    expire_readings(spark, dated, str(tmp_path / "hourly"), at(days=2))
    with work_done(spark) as metrics:
        merge_archive(archive_df, dated)
    assert metrics["rows"] < 1.5 * len(records)


@pytest.mark.parametrize("max_group_rows", [2, 1000])
def test_merge_updates_all_duplicates_and_preserves_unchanged_partitions(
    spark, dated, monkeypatch, max_group_rows
):
    monkeypatch.setattr(backfill, "MAX_GROUP_ROWS", max_group_rows)
    values = {0: [5, 5, 7], 1: [1, math.nan], 2: [math.nan] * 3}
    rows = [
        make_ingested_reading(at(days=day), value, type="voc")
        for day in values
        for value in values[day]
    ]
    before = copy_by_date(make_df(spark, rows, BRONZE), dated)
    updates = [(0, 3.0), (0, 5.0), (0, 4.0), (1, math.nan), (1, 9.0), (2, math.nan)]
    archive_df = make_df(
        spark,
        (make_wire_record(at(days=d), value=v, type="voc") for d, v in updates),
        WIRE,
    )
    expected = [("kept", 5.0)] * 2 + [("kept", math.nan)] * 4
    expected += [("updated", 5.0), ("updated", math.nan)]
    assert_same_rows(
        collect_sorted_rows(merge_archive(archive_df, dated), "action", "value"),
        expected,
    )
    after = VersionedTable.open(spark, dated)
    assert dict(after.folders.items() & before.folders.items()).keys() == {"2025-03-05"}


def test_merge_is_idempotent_for_calendar_boundary_dates(spark, dated):
    timestamps = [
        "0001-01-01T00:00:00+18",
        "1582-10-10T00:00:00Z",
        "9999-12-31T23:59:59-18",
    ]
    archive_df = make_df(
        spark, (make_wire_record(timestamp=ts) for ts in timestamps), WIRE
    )
    copy_by_date(make_df(spark, [], BRONZE), dated)
    for action in ("inserted", "kept"):
        assert (
            collect_sorted_rows(merge_archive(archive_df, dated), "action")
            == [(action,)] * 3
        )


@pytest.mark.parametrize("stop_at", ["dated", "hourly"])
def test_retention_counts_readings_exactly_once_after_interruption(
    spark, tmp_path, dated, stop_at
):
    values = {0: 1, 10: 3, 20: math.nan, 40: 8, 24 * 60: 5}
    rows = [
        make_ingested_reading(at(minutes=m), value, type="voc", unit=None)
        for m, value in values.items()
    ]
    copy_by_date(make_df(spark, rows, BRONZE), dated)
    hourly_path = str(tmp_path / "hourly")

    with stopping_before_publishing(str(tmp_path / stop_at)):
        expire_readings(spark, dated, hourly_path, at(minutes=30))
    for _ in range(2):
        summary_df = expire_readings(spark, dated, hourly_path, at(days=1)).read()
        stat_cols = (
            "readings",
            "finite_readings",
            "min_value",
            "mean_value",
            "max_value",
        )
        assert collect_sorted_rows(summary_df, *stat_cols) == [(4, 3, 1.0, 4.0, 8.0)]
        assert collect_sorted_rows(read_table(spark, dated), "value") == [(5.0,)]


def test_archive_rows_replayed_after_expiry_are_quarantined(spark, tmp_path, dated):
    archive_df = make_df(
        spark, (make_wire_record(at(hours=3 * n)) for n in range(10)), WIRE
    )
    table = copy_by_date(make_df(spark, [], BRONZE), dated)
    for expected_counts in (
        {"inserted": 10},
        {"kept": 2, "set_aside": 8},
        {"kept": 2, "set_aside": 8},
    ):
        assert (
            dict(
                collect_sorted_rows(
                    merge_archive(archive_df, dated).groupBy("action").count()
                )
            )
            == expected_counts
        )
        summary = expire_readings(spark, dated, str(tmp_path / "hourly"), at(days=1))
        assert collect_sorted_rows(summary.read(), "readings") == [(1,)] * 8
    assert collect_sorted_rows(open_quarantine_table(table).read(), "event_time") == [
        (at(hours=3 * n),) for n in range(8)
    ]


@pytest.mark.parametrize(
    ("stop_at", "spared"), [("dated", 1), ("dated", 2), ("hourly", 0)]
)
def test_nightly_maintenance_recovers_on_retry(spark, tmp_path, stop_at, spared):
    paths = str(tmp_path / "dated"), str(tmp_path / "hourly")
    copy_by_date(
        make_df(
            spark,
            [make_ingested_reading(at(), 1), make_ingested_reading(at(), 1)],
            BRONZE,
        ),
        paths[0],
    )
    archive_df = make_df(
        spark, (make_wire_record(at(hours=h), value=4.0 + h) for h in (0, 6, 30)), WIRE
    )
    with stopping_before_publishing(str(tmp_path / stop_at), spared):
        run_nightly_maintenance(archive_df, *paths, at(days=1))
    run_nightly_maintenance(archive_df, *paths, at(days=1))
    reconciliation_df = reconcile_reading_counts(spark, *paths).drop(
        "device_id", "type", "event_date"
    )
    assert collect_sorted_rows(reconciliation_df) == [(0, 3, 0, 6.0), (1, 0, 0, 34.0)]


def test_compact_in_place_rewrites_only_fragmented_partitions(spark, dated):
    rows = [make_ingested_reading(at(), n) for n in range(20)] + [
        make_ingested_reading(at(days=1), 1)
    ]
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        fragmented = copy_by_date(
            make_df(spark, rows, BRONZE).repartition(4, "value"), dated
        )
    compacted = compact_in_place(spark, dated)
    assert (
        count_files_per_date(fragmented)["2025-03-03"]
        > 1
        == count_files_per_date(compacted)["2025-03-03"]
    )
    assert compacted.folders["2025-03-04"] == fragmented.folders["2025-03-04"]
    assert collect_sorted_rows(compacted.read()) == collect_sorted_rows(
        fragmented.read()
    )
    assert compact_in_place(spark, dated).number == compacted.number


def test_deduplication_scans_at_most_twice_and_shuffles_once(spark, monkeypatch):
    monkeypatch.setattr(backfill, "MAX_GROUP_ROWS", 5000)
    readings_df = store(
        make_df(spark, (make_reading(at(minutes=n % 5000), n) for n in range(20_000)))
    )
    with work_done(spark) as metrics:
        deduplicated_df = deduplicate_measurements(readings_df)
        values = collect_sorted_rows(deduplicated_df, "value")
    assert values == [(n,) for n in range(15_000, 20_000)]
    assert metrics["scanned"] <= 2 * 20_000
    assert physical_plan(deduplicated_df).count("Exchange") == 1


def test_deduplication_treats_null_keys_as_separate_groups(spark):
    null_overrides = [{}, {"device_id": None}, {"type": None}, {"event_time": None}]
    rows = [
        make_reading(at(), value) | override
        for override in null_overrides
        for value in (1, 2, 2)
    ]
    assert (
        collect_sorted_rows(deduplicate_measurements(make_df(spark, rows)), "value")
        == [(2.0,)] * 4
    )
    assert deduplicate_measurements(make_df(spark, [])).isEmpty()


def test_deduplication_splits_skewed_device_and_coalesces_small_dates(
    spark, monkeypatch
):
    monkeypatch.setattr(backfill, "MAX_GROUP_ROWS", 1000)
    rows = [make_reading(at(seconds=n), 1, device_id="busy") for n in range(5000)]
    rows += [
        make_reading(at(days=day), 1, device_id=str(n))
        for day in (0, 1, 2)
        for n in range(700)
    ]
    rows += [make_reading(at(days=day), 1) for day in range(-30_000, 0, 1000)]
    partitioned_df = deduplicate_measurements(make_df(spark, rows)).withColumn(
        "task", spark_partition_id()
    )
    assignments = collect_sorted_rows(partitioned_df, "task", "event_date")
    rows_per_task = Counter(task for task, _ in assignments)
    assert (
        rows_per_task.total() == len(rows)
        and len(rows_per_task) <= 9
        and max(rows_per_task.values()) < 1100
    )
    tasks_per_date = Counter(date for _, date in set(assignments))
    assert {date for date, tasks in tasks_per_date.items() if tasks > 1} == {
        at().date()
    }


def test_retention_scans_fully_expired_partitions_once(spark, tmp_path, dated):
    copy_by_date(
        make_df(
            spark, (make_ingested_reading(at(hours=n), n) for n in range(72)), BRONZE
        ),
        dated,
    )
    with work_done(spark) as metrics:
        expire_readings(spark, dated, str(tmp_path / "hourly"), at(days=2))
    assert metrics["scanned"] <= 48
    assert collect_sorted_rows(read_table(spark, dated), "value") == [
        (n,) for n in range(48, 72)
    ]


def test_compact_in_place_counts_fragmented_partition_rows_once(spark, dated):
    readings_df = make_df(
        spark, (make_ingested_reading(at(), n) for n in range(20)), BRONZE
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        copy_by_date(readings_df.repartition(4, "value"), dated)
    with work_done(spark) as metrics:
        compact_in_place(spark, dated)
    # Three scans: count the rows, rewrite them, and read back the output.
    assert metrics["scanned"] <= 3 * 20


@pytest.mark.parametrize("late_us", [-1, 0, 1])
def test_retention_cutoff_is_exact_around_midnight_and_keeps_null_event_times(
    spark, tmp_path, late_us
):
    paths = str(tmp_path / "dated"), str(tmp_path / "hourly")
    rows = [make_ingested_reading(at(microseconds=us), us) for us in (-1, 0, 1)] + [
        make_ingested_reading(at(days=-30_000), -5)
    ]
    copy_by_date(
        make_df(
            spark,
            [*rows, make_ingested_reading(at(), 2) | {"event_time": None}],
            BRONZE,
        ),
        paths[0],
    )
    summary_df = expire_readings(spark, *paths, at(microseconds=late_us)).read()
    assert collect_sorted_rows(read_table(spark, paths[0]), "value") == [
        (n,) for n in range(late_us, 3)
    ]
    assert collect_sorted_rows(summary_df.select(F.sum("readings"))) == [(2 + late_us,)]


def test_nightly_midday_cutoff_handles_duplicates_nulls_and_empty_archive(
    spark, tmp_path
):
    paths = str(tmp_path / "dated"), str(tmp_path / "hourly")
    rows = [make_ingested_reading(at(hours=12), 1, floor=None, unit=None)] * 2
    copy_by_date(make_df(spark, rows, BRONZE), paths[0])
    records = [
        make_wire_record(at(hours=h), value=float(h), floor=None) for h in (11, 12, 13)
    ] * 2
    archive_df = make_df(
        spark,
        [
            *records,
            make_wire_record(device_id=None),
            make_wire_record(timestamp=None),
            {},
        ],
        WIRE,
    )
    for batch_df, cutoff_hour in (
        (archive_df, 12),
        (archive_df, 13),
        (archive_df.limit(0), 13),
    ):
        run_nightly_maintenance(batch_df, *paths, at(hours=cutoff_hour))
    reconciliation_df = reconcile_reading_counts(spark, *paths).drop(
        "device_id", "type", "event_date"
    )
    assert collect_sorted_rows(reconciliation_df) == [(1, 3, 1, 12.0)]


def test_erasure_recovers_on_retry_and_reports_all_stale_folders(spark, tmp_path):
    names = ["gone", "Gone", "gone ", "other"]
    rows = [
        make_ingested_reading(at(days=n), n, device_id=name)
        for n, name in enumerate(names)
    ] * 2
    keyed_rows = [
        row | {"kafka_key": key} for row, key in zip(rows, ["x", None, "", "gone"] * 2)
    ]
    paths = [str(tmp_path / "bronze"), str(tmp_path / "silver")]
    copy_by_date(make_df(spark, rows, BRONZE), paths[0])
    copy_by_date(
        make_df(spark, [*keyed_rows, make_ingested_reading(at(), 9)], SILVER), paths[1]
    )
    devices_df = make_df(
        spark, [{"device_id": name} for name in ("gone", "gone", None)]
    )
    assert [erasure[1:] for erasure in erase(devices_df.limit(0), paths)] == [
        (0, [])
    ] * 2

    with stopping_before_publishing(paths[1]):
        erase(devices_df, paths)
    assert [read_table(spark, path).count() for path in paths] == [6, 9]
    for _ in range(2):
        erasures = erase(devices_df, paths)
        assert [read_table(spark, path).count() for path in paths] == [6, 5]
        assert [
            VersionedTable.open(spark, path).notes["erased_rows"] for path in paths
        ] == [2, 4]
    stale_folders = {
        Path(folder) for erasure in erasures for folder in erasure.stale_folders
    }
    remaining_files = (
        file for file in tmp_path.rglob("*.parquet") if file.parent not in stale_folders
    )
    remaining_rows = [
        row for file in remaining_files for row in pq.read_table(file).to_pylist()
    ]
    assert len(remaining_rows) == 11 and not any(
        "gone" in row.values() for row in remaining_rows
    )
