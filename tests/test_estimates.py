"""Test sketches, stratified sampling and downsampling against exact results."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from roomtide.analytics import estimates
from roomtide.analytics.compression import ERROR_TOLERANCES, downsample_series
from roomtide.plans.estimates import (
    approx_active_devices,
    approx_value_quantiles,
    sample_per_building_type,
)
from roomtide.plans.inputs import ARCHIVE_SQL, read_archived_readings
from roomtide.plans.series import compress_series
from roomtide.schemas import READING
from tests.support import (
    at,
    make_df,
    make_reading,
    collect_sorted_rows,
    run_sql,
    work_done,
)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_archive(query, data_dir) -> pd.DataFrame:
    return run_sql(f"WITH {ARCHIVE_SQL} {query}", data_dir).to_pandas()


def test_device_counts_are_estimated_from_stored_sketches(spark, folder, tmp_path):
    actual = collect_sorted_rows(
        approx_active_devices(spark, folder, str(tmp_path / "sketches"))
    )
    expected = query_archive(
        "SELECT building, event_date, count(*), count(DISTINCT device_id) "
        "FROM readings GROUP BY CUBE (building, event_date)",
        folder,
    )
    expected = {
        (building, date): counts
        for building, date, *counts in expected.itertuples(index=False)
    }
    assert len(actual) == len(expected)
    for building, date, reading_count, device_count in actual:
        assert reading_count == expected[building, date][0]
        assert device_count == pytest.approx(expected[building, date][1], rel=0.03)
    sketches_df = spark.read.parquet(str(tmp_path / "sketches"))
    assert collect_sorted_rows(estimates.estimate_active_devices(sketches_df)) == actual


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    readings_df = spark.range(300_000).select(
        col("id").cast("string").alias("device_id"),
        lit("A").alias("building"),
        lit(at()).alias("event_time"),
    )
    sketches_df = estimates.build_device_sketches(readings_df)
    assert len(sketches_df.first().sketch) < 17_000
    assert estimates.estimate_active_devices(
        sketches_df
    ).first().devices == pytest.approx(300_000, rel=0.03)


def test_quantiles_are_within_rank_error(spark, folder):
    readings_pdf = query_archive("SELECT type, building, value FROM readings", folder)
    groups = {
        key: group.value for key, group in readings_pdf.groupby(["type", "building"])
    }
    groups |= {
        (sensor_type, None): group.value
        for sensor_type, group in readings_pdf.groupby("type")
    }
    actual = collect_sorted_rows(approx_value_quantiles(spark, folder))
    assert len(actual) == len(groups) * len(estimates.TUNING_PERCENTS)
    for sensor_type, building, percentile, size, estimate in actual:
        values = groups[sensor_type, building]
        assert size == len(values) and values.min() <= estimate <= values.max()
        assert (values < estimate).sum() <= (percentile / 100 + 0.004) * size + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.004) * size - 1


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    row_id = col("id")
    device_id = (
        when(row_id % 500 == 1, "")
        .when(row_id % 1000 == 2, "just below")
        .when(row_id % 3 == 0, "hot")
        .otherwise(row_id.cast("string"))
    )
    records_df = spark.range(101_000, numPartitions=7).select(
        when(row_id < 100_000, device_id).alias("device_id")
    )
    hot_count = sum(n % 500 != 1 and n % 1000 != 2 for n in range(0, 100_000, 3))
    assert collect_sorted_rows(estimates.find_heavy_hitter_devices(records_df)) == [
        ("", 200, 100_000),
        ("hot", hot_count, 100_000),
    ]


def test_sample_has_expected_stratum_sizes_and_is_unbiased(spark, folder):
    sample_df = sample_per_building_type(spark, folder)
    population_df = read_archived_readings(spark, folder)
    assert sample_df.select(*READING.names).exceptAll(population_df).isEmpty()

    sample_groups = sample_df.toArrow().to_pandas().groupby(["building", "type"])
    ranks = []
    for key, stratum in (
        population_df.toArrow().to_pandas().groupby(["building", "type"])
    ):
        sampled = sample_groups.get_group(key)
        assert len(sampled) == min(100, len(stratum))
        assert (sampled.stratum_size == len(stratum)).all()
        assert sampled.weight.sum() == pytest.approx(len(stratum))
        for column in ("event_time", "value"):
            sorted_values = stratum[column].sort_values()
            rank_sums = sorted_values.searchsorted(
                sampled[column]
            ) + sorted_values.searchsorted(sampled[column], "right")
            ranks += [(column, rank_sum / 2 / len(stratum)) for rank_sum in rank_sums]
    mean_ranks = pd.DataFrame(ranks).groupby(0)[1].mean()
    assert (abs(mean_ranks - 0.5) < 1.2 / math.sqrt(len(ranks) / 2)).all()


def with_row_ids(df):
    return df.withColumn("row_id", monotonically_increasing_id())


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    readings_df = with_row_ids(read_archived_readings(spark, awkward_dir))
    sample_rows = collect_sorted_rows(
        estimates.stratified_sample(readings_df, "row_id")
    )
    repartitioned_df = readings_df.repartition(5, "value")
    assert (
        collect_sorted_rows(estimates.stratified_sample(repartitioned_df, "row_id"))
        == sample_rows
    )
    assert (
        collect_sorted_rows(estimates.stratified_sample(readings_df, "row_id", seed=1))
        != sample_rows
    )


def test_sampling_filters_candidates_before_shuffle(spark):
    columns = {name: lit(value) for name, value in make_reading(at(), 1).items()}
    readings_df = spark.range(40_000, numPartitions=40).withColumns(columns)
    readings_df = readings_df.withColumn("building", (col("id") % 10).cast("string"))
    with work_done(spark) as metrics:
        assert (
            len(collect_sorted_rows(estimates.stratified_sample(readings_df, "id")))
            == 1000
        )
    assert metrics["rows"] < 5000


def test_sampling_selects_lowest_hashes_when_stratum_has_only_high_hashes(spark):
    hashes_df = spark.range(1000).select("id", xxhash64(lit(0), "id").alias("lot"))
    high_hash_ids = [
        row.id for row in hashes_df.where("lot > 0").orderBy("lot").collect()
    ]
    readings_df = make_df(
        spark, (make_reading(at(), row_id) for row_id in high_hash_ids)
    )
    readings_df = readings_df.withColumn("id", col("value").cast("long"))
    sample_df = estimates.stratified_sample(readings_df, "id", size=5)
    assert collect_sorted_rows(sample_df, "value") == sorted(
        (float(row_id),) for row_id in high_hash_ids[:5]
    )


def test_duplicate_and_distinct_readings_are_sampled_at_same_rate(spark):
    stratum = [0] * 300 + [1, 1, 1] * 20 + list(range(2, 542))
    rows = (
        make_reading(at(), value, building=str(n))
        for n in range(60)
        for value in stratum
    )
    sample_df = estimates.stratified_sample(
        with_row_ids(make_df(spark, rows)), "row_id", size=90
    )
    value_counts = Counter(collect_sorted_rows(sample_df, "value"))
    assert value_counts[(0.0,)] == pytest.approx(60 * 30, rel=0.08)
    assert value_counts[(1.0,)] == pytest.approx(60 * 6, rel=0.2)


def count_retained_points(times, values, tolerance):
    """Count the points retained by Ramer-Douglas-Peucker simplification using vertical distance."""
    residuals = abs(values - np.interp(times, times[[0, -1]], values[[0, -1]]))
    split_index = residuals.argmax()
    if residuals[split_index] <= tolerance:
        return min(len(times), 2)
    left_count = count_retained_points(
        times[: split_index + 1], values[: split_index + 1], tolerance
    )
    return (
        left_count
        + count_retained_points(times[split_index:], values[split_index:], tolerance)
        - 1
    )


def test_downsampled_series_reconstruct_every_point_within_tolerance(spark, folder):
    points_pdf = query_archive(
        "SELECT *, epoch(event_time) AS second FROM points ORDER BY second", folder
    )
    downsampled_df = compress_series(spark, folder).withColumn(
        "second", unix_seconds("event_time")
    )
    retained = {
        row[:3]: row[3]
        for row in collect_sorted_rows(
            downsampled_df, "device_id", "type", "second", "value"
        )
    }
    actual_count = reference_count = 0
    for (device, sensor_type, _), day_pdf in points_pdf.groupby(
        ["device_id", "type", points_pdf.second // 86400]
    ):
        if sensor_type in ERROR_TOLERANCES:
            times, values = day_pdf.second.to_numpy(), day_pdf.value.to_numpy()
            retained_times = [
                second for second in times if (device, sensor_type, second) in retained
            ]
            assert (retained_times[0], retained_times[-1]) == (times[0], times[-1])
            interpolated = np.interp(
                times,
                retained_times,
                [retained[device, sensor_type, second] for second in retained_times],
            )
            assert (
                abs(interpolated - values).max() <= ERROR_TOLERANCES[sensor_type] + 1e-9
            )
            assert (interpolated == values)[np.isin(times, retained_times)].all()
            actual_count += len(retained_times)
            reference_count += count_retained_points(
                times, values, ERROR_TOLERANCES[sensor_type]
            )
    assert len(retained) == actual_count <= 1.02 * reference_count


def test_downsampling_keeps_endpoints_breakpoints_and_isolated_points(spark):
    rows = [
        make_reading(at(seconds=n), 20 + min(n, 5000) / 1000) for n in range(20_000)
    ]
    rows += [
        make_reading(at(days=1), 1),
        make_reading(at(days=1), 2),
        make_reading(at(), 1, type="voc"),
    ]
    assert collect_sorted_rows(
        downsample_series(make_df(spark, rows)), "event_time", "value"
    ) == [
        (at(), 20.0),
        (at(seconds=5000), 25.0),
        (at(seconds=19_999), 25.0),
        (at(days=1), 2.0),
    ]


@pytest.mark.parametrize("period_s", [300, 450])
def test_downsampling_dense_sine_wave_stays_near_reference_point_count(spark, period_s):
    times = np.arange(86_400)
    values = (20 + 1.9 * np.sin(math.tau * times / period_s)).round(2)
    readings_df = make_df(
        spark, (make_reading(at(seconds=s), v) for s, v in zip(times.tolist(), values))
    )
    assert downsample_series(readings_df).count() <= 1.05 * count_retained_points(
        times, values, 0.5
    )


def test_downsampling_full_day_zigzag_keeps_every_point(spark):
    zigzag_df = spark.range(86_400).select(
        lit("sensor-001").alias("device_id"),
        lit("temperature").alias("type"),
        timestamp_seconds("id").alias("event_time"),
        (20.0 + 5 * (col("id") % 2)).alias("value"),
    )
    assert downsample_series(zigzag_df).count() == 86_400
