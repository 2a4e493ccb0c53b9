"""Tests for the code paths that handle skewed device and floor keys."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, sin, timestamp_seconds, when

from roomtide.analytics.incidents import deviation_from_peers
from roomtide.analytics.quality import find_duplicate_uploads
from roomtide.analytics.series import trailing_stats
from roomtide.maintenance.backfill import merge_readings, deduplicate_measurements
from roomtide.models.peers import fit_peer_regressions
from roomtide.operators.quantiles import sketch_pruned_medians
from roomtide.plans.inputs import read_archived_readings
from roomtide.plans.series import PEER_DEVIATION_SQL
from roomtide.sources.scratch import store
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    physical_plan,
    make_reading,
    collect_sorted_rows,
    setting,
    work_done,
)


def test_peer_deviation_avoids_window_for_large_groups(spark, awkward_dir):
    result = deviation_from_peers(
        read_archived_readings(spark, awkward_dir), max_group_rows=3
    )
    assert "Window" not in physical_plan(result)
    assert_matches_sql(result, PEER_DEVIATION_SQL, awkward_dir)


def test_hourly_means_shuffle_once_for_aggregation_and_once_for_comparison(spark):
    devices = [{"device_id": str(n), "floor": n % 10} for n in range(100)]
    rows = [
        make_reading(at(hours=h), n, **device)
        for n, device in enumerate(devices)
        for h in range(48)
    ]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "2k"), work_done(
        spark
    ) as shuffle_metrics:
        actual = collect_sorted_rows(
            deviation_from_peers(make_df(spark, rows)), "cells", "mean_deviation"
        )
    assert actual == sorted([(24, deviation) for deviation in range(-45, 50, 10)] * 20)
    assert shuffle_metrics["rows"] < 2.1 * len(rows)


@pytest.mark.parametrize(
    "limits", [{}, {"max_group_rows": 1}, {"max_group_rows": 4}, {"max_listed": 0}]
)
def test_peer_deviation_is_independent_of_skew_thresholds(spark, limits):
    def make_hour_readings(hour, values, **fields):
        return [
            make_reading(at(hours=hour), v, device_id=name, **fields)
            for name, v in values.items()
        ]

    device_values = {"a": 1, "b": 2, "c": 6}
    rows = (
        make_hour_readings(0, device_values) * 2
        + make_hour_readings(1, device_values | {None: 4})
        + make_hour_readings(2, {"a": 0, "b": 50})
    )
    rows += make_hour_readings(3, {"a": 12, "d": 1, "e": 2}, floor=2)
    for key in ("building", "floor", "type", "event_time"):
        rows += [row | {key: None} for row in make_hour_readings(0, device_values)]
    result = deviation_from_peers(make_df(spark, rows), **limits)
    assert collect_sorted_rows(result.drop("type", "event_date")) == [
        (None, 1, 1.0, 1.0),
        ("a", 3, 7 / 3, 10.0),
        ("b", 2, -0.5, 1.0),
        ("c", 2, 3.5, 4.0),
        ("d", 1, -1.0, 1.0),
        ("e", 1, 0.0, 0.0),
    ]
    assert deviation_from_peers(make_df(spark, []), **limits).isEmpty()


@pytest.mark.parametrize("span_s", [1, 3600])
def test_trailing_stats_for_high_frequency_device(spark, span_s):
    rng = np.random.default_rng(0)
    seconds = rng.integers(-4000, 1000, 12_000)
    values = rng.normal(20, 5, 12_000)
    # This outlier would permanently destroy the precision of a running sum.
    values[seconds.argmin()] = 1e200
    pairs = zip(seconds.tolist(), values, strict=True)
    readings = make_df(
        spark, (make_reading(at(seconds=s), v, type="voc") for s, v in pairs)
    )
    expected = []
    for second in np.unique(seconds).tolist():
        window = values[(seconds > second - span_s) & (seconds <= second)]
        expected.append(
            (at(seconds=second), len(window), window.mean(), window.min(), window.max())
        )
    assert_same_rows(
        collect_sorted_rows(trailing_stats(readings, span_s).drop("device_id", "type")),
        expected,
    )


@pytest.fixture
def splits_hot_key(spark):
    """Lower the AQE skew thresholds and yield a check for whether a query uses a skew join."""

    def uses_skew_join(df):
        df.collect()
        return "skew=true" in physical_plan(df)

    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "false"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
        ),
    ):
        yield uses_skew_join


def replicate_row(spark, row, **overrides):
    """Return 20,000 copies of ``row``. Columns in ``overrides`` may reference each copy's ``id``."""
    columns = {name: lit(value) for name, value in row.items()} | overrides
    return spark.range(20_000, numPartitions=8).withColumns(columns).drop("id")


def test_merge_uses_skew_join_for_heavily_duplicated_reading(spark, splits_hot_key):
    target = replicate_row(
        spark, make_reading(at(), 1), ingest_time=timestamp_seconds("id")
    )
    source = deduplicate_measurements(make_df(spark, [make_reading(at(), 2)]))
    assert splits_hot_key(merge_readings(store(target), store(source)))


def test_duplicate_upload_detection_uses_skew_join_for_heavily_duplicated_file(
    spark, splits_hot_key
):
    line = {"line_no": 1, "landed_at": at(), "line": "{}"}
    lines = replicate_row(spark, line, file_name=col("id").cast("string"))
    assert splits_hot_key(find_duplicate_uploads(lines))


def test_peer_regressions_use_skew_join_for_large_group(spark, splits_hot_key):
    hour = col("id") % 2
    overrides = {
        "device_id": (col("id") - hour).cast("string"),
        "event_time": timestamp_seconds(hour * 3600),
        "value": hour + 20.0,
    }
    readings = replicate_row(spark, make_reading(at(), 0), **overrides)
    assert splits_hot_key(fit_peer_regressions(readings, cutoff=at(), min_hours=2))


def test_peer_deviation_uses_skew_join_for_large_group(spark, splits_hot_key):
    readings = replicate_row(
        spark, make_reading(at(), 0), device_id=col("id").cast("string")
    )
    assert splits_hot_key(deviation_from_peers(readings, max_group_rows=1000))


def test_sketch_pruned_medians_are_exact_and_use_skew_join(spark, splits_hot_key):
    key = when(col("id") % 3 == 0, col("id") % 100).otherwise(0)
    value = sin("id") ** 3
    df = spark.range(600_000, numPartitions=8).select(
        key.alias("key"), value.alias("value")
    )
    medians = sketch_pruned_medians(df, ["key"], spark.range(1).toDF("key"))
    assert splits_hot_key(medians)
    expected = df.toArrow().to_pandas().groupby("key").value.agg(["size", "median"])
    assert collect_sorted_rows(medians) == list(expected.itertuples(name=None))
