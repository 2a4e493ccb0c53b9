"""Verify that input splits and shuffle partitions stay bounded in size as the archive grows."""

import uuid

import pytest

from roomtide.plans import series
from roomtide.plans.inputs import read_archived_records
from roomtide.schemas import WIRE
from tests.support import (
    append_parquet_file,
    at,
    collect_sorted_rows,
    setting,
    make_wire_record,
)

NUM_FILES = 24

PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def large_archive(spark, tmp_path):
    """Yield a data directory with three files per core, each with a 16 MB open cost."""
    for file_index in range(NUM_FILES):
        append_parquet_file(
            tmp_path / "sensor_readings.parquet",
            [make_wire_record(at(hours=file_index))],
            WIRE,
        )
    with setting(spark, "spark.sql.files.openCostInBytes", "16m"):
        yield str(tmp_path)


def test_small_splits_return_all_rows_without_modifying_session(spark, large_archive):
    original_conf = spark.conf.getAll
    records_df = read_archived_records(spark, large_archive)
    assert (
        records_df.rdd.getNumPartitions()
        == len(set(collect_sorted_rows(records_df)))
        == NUM_FILES
    )
    assert records_df.sparkSession is spark and spark.conf.getAll == original_conf
    records_df.createOrReplaceTempView("records")
    assert spark.catalog.dropTempView("records")


def test_lower_session_max_partition_bytes_is_respected(spark, large_archive):
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1KB"):
        assert (
            read_archived_records(spark, large_archive).rdd.getNumPartitions()
            > NUM_FILES
        )


def get_max_tasks_per_stage(spark, plan, data_dir):
    """Run the plan and return the maximum task count across its stages."""
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", data_dir)
    try:
        plan(spark, data_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(data_dir))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def test_resampling_aggregates_over_small_splits(spark, large_archive):
    assert (
        get_max_tasks_per_stage(spark, series.resample_series, large_archive)
        == NUM_FILES
    )


def test_spike_detection_aggregates_over_small_splits(spark, large_archive):
    assert (
        get_max_tasks_per_stage(spark, series.spike_readings, large_archive)
        == NUM_FILES
    )


def test_series_compression_aggregates_over_small_splits(spark, large_archive):
    assert (
        get_max_tasks_per_stage(spark, series.compress_series, large_archive)
        == NUM_FILES
    )


def write_fleet_archive(data_dir, num_devices):
    """Write one file per device, with series that fluctuate, spike once and then stay constant."""
    values = [step % 5 / 4 for step in range(20)] + [9.0, 0.5, 0.0, 0.75] + [1.0] * 12
    for device in range(num_devices):
        records = [
            make_wire_record(
                at(hours=18, minutes=20 * step),
                device_id=f"d{device}",
                type=sensor_type,
                value=base + v,
            )
            for sensor_type, base in {
                "temperature": 20,
                "humidity": 40,
                "co2": 1100,
            }.items()
            for step, v in enumerate(values)
        ]
        append_parquet_file(data_dir / "sensor_readings.parquet", records, WIRE)
    return str(data_dir)


def run_and_measure_task_size(spark, plan, data_dir):
    """Return the plan's rows and the highest average shuffle records read per task in any stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    original_conf = spark.conf.getAll
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result_df = plan(spark, data_dir)
        rows = collect_sorted_rows(result_df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert result_df.sparkSession is spark and spark.conf.getAll == original_conf
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        status_store.lastStageAttempt(stage_id)
        for job in jobs
        for stage_id in job.stageIds
    )
    return rows, max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)


def assert_shuffle_partitions_scale_with_input(spark, plan, base_dir):
    small_dir = write_fleet_archive(base_dir / "small", 2)
    large_dir = write_fleet_archive(base_dir / "large", 12)
    with setting(spark, "spark.sql.shuffle.partitions", "1"):
        expected = collect_sorted_rows(plan(spark, large_dir))
        with setting(spark, PARTITION_SIZE_KEY, "16k"):
            with setting(
                spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
            ):
                _, small_rows_per_task = run_and_measure_task_size(
                    spark, plan, small_dir
                )
                rows, large_rows_per_task = run_and_measure_task_size(
                    spark, plan, large_dir
                )
    assert expected and rows == expected
    assert 0 < large_rows_per_task < 2 * small_rows_per_task


@pytest.mark.parametrize(
    "plan",
    [
        series.resample_series,
        series.trailing_hour_stats,
        series.time_weighted_daily_mean,
        series.dew_point,
        series.co2_excess_episodes,
        series.stuck_sensor_runs,
    ],
)
def test_shuffle_partitions_scale_with_input(spark, plan, tmp_path):
    assert_shuffle_partitions_scale_with_input(spark, plan, tmp_path)


def test_duplicates_are_combined_map_side_when_shuffle_partitions_increase(
    spark, tmp_path
):
    append_parquet_file(
        tmp_path / "sensor_readings.parquet",
        [make_wire_record(at(hours=12))] * 1000,
        WIRE,
    )
    with setting(spark, "spark.sql.shuffle.partitions", "1"), setting(
        spark, PARTITION_SIZE_KEY, "1k"
    ):
        rows, rows_per_task = run_and_measure_task_size(
            spark, series.resample_series, str(tmp_path)
        )
    assert len(rows) == 1 and rows_per_task <= 1


def test_spike_detection_shuffle_partitions_scale_with_input(spark, tmp_path):
    assert_shuffle_partitions_scale_with_input(spark, series.spike_readings, tmp_path)


def test_series_compression_shuffle_partitions_scale_with_input(spark, tmp_path):
    assert_shuffle_partitions_scale_with_input(spark, series.compress_series, tmp_path)
