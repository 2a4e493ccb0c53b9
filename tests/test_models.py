"""Test models against brute-force references, synthetic ground truth and held-out data."""

import math
import random
from datetime import date, timedelta
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from roomtide.models.baselines import clip_outliers
from roomtide.models.change_points import find_optimal_segmentation, find_steady_periods
from roomtide.models.climate import score_climate
from roomtide.models.faults import score_faulty_days
from roomtide.models.forecast import forecast_co2
from roomtide.models.peers import fit_biases
from roomtide.models.usage import (
    daily_curves,
    estimate_occupancy,
    cluster_usage_patterns,
)
from roomtide.models.zones import find_thermal_zones
from roomtide.plans import models as plans
from roomtide.plans.inputs import ARCHIVE_SQL, read_archived_readings
from roomtide.schemas import FAULT_LABEL
from roomtide.sources.catalog import load
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    make_reading,
    collect_sorted_rows,
    run_sql,
    setting,
    work_done,
)


def hourly(values, first_hour=0, **fields):
    return [
        make_reading(at(hours=first_hour + n), value, **fields)
        for n, value in enumerate(values)
    ]


@pytest.mark.parametrize("max_group_rows", [100_000, 20])
def test_outlier_clipping_matches_numpy_for_collected_and_distributed_groups(
    spark, max_group_rows
):
    rng = np.random.default_rng(0)
    series = {
        "spiky": [*rng.normal(20, 1, 300).round(1), 50, 50, -10],
        "never settles": [
            *rng.normal(0, 1, 50),
            *(10.0**power for power in range(2, 12)),
        ],
        "constant": [0.1] * 30 + [9],
        "single": [4],
    }
    expected = []
    for device, values in series.items():
        inliers, passes = np.array(values, dtype=float), 0
        while (
            passes < 4
            and (
                is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-6
            ).any()
        ):
            inliers, passes = inliers[~is_outlier], passes + 1
        stats = (
            len(inliers),
            len(values) - len(inliers),
            passes,
            inliers.mean(),
            inliers.std(),
        )
        expected.append((device, "temperature", *stats))
    rows = [
        row
        for device, values in series.items()
        for row in hourly(values, device_id=device)
    ]
    result = clip_outliers(
        make_df(spark, rows), max_passes=4, max_group_rows=max_group_rows
    )
    assert_same_rows(collect_sorted_rows(result), expected)


@pytest.mark.parametrize("tile_size", [512, 2])
def test_zones_link_devices_transitively_across_tiles(spark, tile_size):
    def make_wave(step, hours=72):
        return [20 + math.sin(hour * math.tau / 24 + step / 2) for hour in range(hours)]

    # Adjacent devices in the chain correlate at 0.88, and all other pairs at 0.54 or less.
    chain = {name: make_wave(step) for step, name in enumerate("ebdac")}
    isolated = {
        "flat1": [20.1] * 72,
        "flat2": [20.1] * 72,
        "brief": make_wave(0, 47),
        "apart": make_wave(8),
    }
    isolated["flat where shared"] = [20.1] * 72 + [25, 30, 35]
    rows = [
        r
        for name, values in (chain | isolated).items()
        for r in hourly(values, device_id=name)
    ]
    rows += hourly(make_wave(0), device_id="e", building="B")
    expected = [("A", name, "a", 5) for name in chain] + [
        ("A", name, name, 1) for name in isolated
    ]
    result = find_thermal_zones(make_df(spark, rows), tile_size=tile_size)
    assert_same_rows(collect_sorted_rows(result), [*expected, ("B", "e", "e", 1)])


def test_zone_correlation_spans_all_time_blocks(spark):
    wave = np.sin(np.arange(900) / 4)
    # The third device matches the others only in the first and last blocks.
    series = {
        "a": wave,
        "b": wave + 1,
        "c": np.where(np.arange(900) // 300 == 1, -wave, wave),
    }
    rows = [
        row for name, values in series.items() for row in hourly(values, device_id=name)
    ]
    rows += hourly(wave[400:], first_hour=400, device_id="late")
    zones = collect_sorted_rows(
        find_thermal_zones(make_df(spark, rows)), "device_id", "group_id"
    )
    assert zones == [("a", "a"), ("b", "a"), ("c", "c"), ("late", "a")]


@pytest.mark.parametrize("max_group_rows", [100_000, 2])
def test_bias_fit_recovers_known_biases(spark, max_group_rows):
    biases = {"a": -0.5, "b": 0.0, "c": 2.0}
    levels = [20 + hour % 7 for hour in range(30)]
    rows = [
        r
        for d, bias in biases.items()
        for r in hourly(np.add(levels, bias), device_id=d)
    ]
    rows += hourly([90, 90], device_id="a") + hourly([5], device_id="d", floor=None)
    fitted_df = fit_biases(make_df(spark, rows), max_group_rows=max_group_rows)
    assert_same_rows(
        collect_sorted_rows(fitted_df, "device_id", "bias"), biases.items()
    )


def test_bias_fit_matches_sql_when_some_floors_exceed_group_limit(spark, data_dir):
    fitted_df = fit_biases(read_archived_readings(spark, data_dir), max_group_rows=600)
    assert_matches_sql(fitted_df, plans.SENSOR_BIAS_FIT_SQL, data_dir)


def test_bias_fit_iterations_do_not_shuffle_individual_observations(spark):
    rows = [
        row
        for n in range(9)
        for row in hourly(range(200), device_id=str(n), floor=n % 3)
    ]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), work_done(
        spark
    ) as metrics:
        assert (
            collect_sorted_rows(
                fit_biases(make_df(spark, rows)), "observations", "bias"
            )
            == [(200, 0.0)] * 9
        )
    assert metrics["rows"] < 4 * len(rows)


def compute_optimal_segmentation_cost(values, penalty, min_length):
    @cache
    def min_prefix_cost(end):
        starts = [s for s in range(end - min_length + 1) if s == 0 or s >= min_length]
        costs = (
            min_prefix_cost(s) + values[s:end].var() * (end - s) + penalty
            for s in starts
        )
        return min(costs, default=0.0)

    return min_prefix_cost(len(values))


def compute_segmentation_cost(values, bounds, penalty):
    return sum(
        segment.var() * len(segment) + penalty
        for segment in np.split(values, bounds[1:-1])
    )


@pytest.mark.parametrize(
    ("size", "min_length"), [(6, 6), (11, 6), (12, 6), (73, 6), (40, 1)]
)
def test_segmentation_is_optimal(size, min_length):
    rng = np.random.default_rng(size)
    for penalty in (0.01, 1.0, 20.0):
        values = rng.normal(0, 1, size) + np.repeat(rng.normal(0, 3, size), 9)[:size]
        bounds = find_optimal_segmentation(values, penalty, min_length)
        assert (bounds[0], bounds[-1]) == (0, size) and min(
            np.diff(bounds)
        ) >= min_length
        min_cost = compute_optimal_segmentation_cost(values, penalty, min_length)
        assert compute_segmentation_cost(values, bounds, penalty) == pytest.approx(
            min_cost
        )


def test_change_point_is_located_despite_daily_seasonality(spark):
    values = [
        10 * math.sin(hour * math.tau / 24) + 3 * (hour >= 130) for hour in range(168)
    ]
    rows = (
        hourly(values)
        + hourly([5] * 72, device_id="flat")
        + hourly([5] * 71, device_id="brief")
    )
    assert_same_rows(
        collect_sorted_rows(find_steady_periods(make_df(spark, rows)).drop("type")),
        [
            ("flat", at(), at(hours=71), 72, 0.0),
            ("sensor-001", at(), at(hours=129), 130, 0.0),
            ("sensor-001", at(hours=130), at(hours=167), 38, 3.0),
        ],
    )


def test_sample_series_segmentation_is_optimal(spark, data_root):
    folder = str(data_root / "sf0.001")
    residuals = (
        run_sql(
            f"""WITH {ARCHIVE_SQL},
        means AS (SELECT device_id, type, hour_start, avg(value) AS m FROM readings GROUP BY ALL)
        SELECT *, m - median(m) OVER (PARTITION BY device_id, type, hour(hour_start)) AS residual
        FROM means QUALIFY count(*) OVER (PARTITION BY device_id, type) >= 72
        ORDER BY hour_start""",
            folder,
        )
        .to_pandas()
        .groupby(["device_id", "type"])
    )
    periods = (
        plans.series_change_points(spark, folder)
        .orderBy("first_hour")
        .toArrow()
        .to_pandas()
    )
    periods = periods.groupby(["device_id", "type"])
    assert len(periods) == len(residuals) > 0
    for key, series in residuals:
        values, series_periods = series.residual.to_numpy(), periods.get_group(key)
        bounds = [0, *series_periods.hours.cumsum()]
        penalty = 3 * math.log(len(values)) * values.var() + 1e-6
        assert bounds[-1] == len(values)
        min_cost = compute_optimal_segmentation_cost(values, penalty, 6)
        assert compute_segmentation_cost(values, bounds, penalty) == pytest.approx(
            min_cost, 1e-9
        )
        assert list(series_periods.level) == pytest.approx(
            [p.mean() for p in np.split(values, bounds[1:-1])]
        )


def test_climate_scores_are_mahalanobis_distances(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 3)) @ [[1, 3, 50], [0, 2, -80], [0, 0, 40]] + [
        20,
        40,
        800,
    ]
    sensor_types = ("temperature", "humidity", "co2")
    rows = [
        row
        for sensor_type, values in zip(sensor_types, vectors.T)
        for row in hourly(values, type=sensor_type)
    ]
    history = vectors[:24]
    centred_holdout = vectors[24:] - vectors[:24].mean(axis=0)
    inverse_cov = np.linalg.inv(np.cov(history.T) + 0.01 * np.eye(3))
    scores = collect_sorted_rows(
        score_climate(make_df(spark, rows), at(hours=24)), "hour_start", "score"
    )
    assert [score for _, score in scores] == pytest.approx(
        ((centred_holdout @ inverse_cov) * centred_holdout).sum(axis=1)
    )


def test_forecast_beats_persistence_baseline_on_held_out_hours(spark, data_dir):
    forecast = plans.forecast_floor_co2(spark, data_dir).toArrow().to_pandas()
    expected = run_sql(
        f"""WITH {ARCHIVE_SQL},
        hours AS (SELECT building, floor, hour_start, median(value) AS m FROM readings
                  WHERE type = 'co2' GROUP BY ALL)
        SELECT building, floor, a.m AS actual, b.m AS previous
        FROM hours a JOIN hours b USING (building, floor)
        WHERE a.hour_start = b.hour_start + INTERVAL 1 HOUR AND a.hour_start >= '2025-03-10'""",
        data_dir,
    ).to_pandas()
    assert_same_rows(
        forecast[expected.columns].values.tolist(), expected.values.tolist()
    )
    mae = (forecast.predicted - forecast.actual).abs().mean(skipna=False)
    assert mae < 0.6 * (forecast.previous - forecast.actual).abs().mean()


def test_forecast_does_not_leak_future_values(spark):
    rng = random.Random(0)
    values = [
        800 + 300 * math.sin(hour * math.tau / 24) + rng.gauss(0, 20)
        for hour in range(120)
    ]

    def collect_predictions(values, cutoff):
        forecast_df = forecast_co2(make_df(spark, hourly(values, type="co2")), cutoff)
        return collect_sorted_rows(forecast_df, "hour_start", "previous", "predicted")

    original = collect_predictions(values, at(hours=72))
    altered = collect_predictions(values[:80] + [5000] * 40, at(hours=72))
    assert_same_rows(altered[:9], original[:9])
    assert all(
        previous == predicted
        for _, previous, predicted in collect_predictions(values, at())
    )


@pytest.mark.parametrize("history", [[500, 600], [500] * 30, [500, 600, 500]])
def test_forecast_is_finite_for_short_or_constant_history(spark, history):
    readings_df = make_df(spark, hourly([*history, 700, 650], type="co2"))
    forecast = collect_sorted_rows(
        forecast_co2(readings_df, at(hours=len(history))), "predicted"
    )
    assert len(forecast) == 2 and np.isfinite(forecast).all()


def test_fault_scores_meet_held_out_auc_without_label_leakage(spark, data_dir):
    scored_df = plans.classify_faulty_days(spark, data_dir)
    labelled_scores = collect_sorted_rows(scored_df, "faulty", "score")
    faulty_scores, healthy_scores = (
        np.array([s for f, s in labelled_scores if f is label])
        for label in (True, False)
    )
    assert (np.sign(faulty_scores[:, None] - healthy_scores).mean() + 1) / 2 > 0.85
    assert all(0 <= score <= 1 for _, score in labelled_scores)

    is_held_out = col("event_date") >= lit(plans.VERDICTS_CUTOFF)
    flipped_labels_df = load(spark, data_dir, "fault_labels").withColumn(
        "faulty", col("faulty") != is_held_out
    )
    rescored_df = score_faulty_days(
        read_archived_readings(spark, data_dir),
        flipped_labels_df,
        plans.VERDICTS_CUTOFF,
    )
    assert_same_rows(
        collect_sorted_rows(rescored_df, "label_id", "score"),
        collect_sorted_rows(scored_df, "label_id", "score"),
    )


@pytest.mark.parametrize("verdicts", [[], [True, True], [True, False, None]])
def test_held_out_labels_are_scored_with_little_or_no_training_data(spark, verdicts):
    cutoff = date(2025, 3, 4)
    labels = [
        ("sensor-001", cutoff - timedelta(days=1), is_faulty) for is_faulty in verdicts
    ]
    labels += [("silent", cutoff, True), ("silent", cutoff, None)]
    labels += [(None, cutoff, True), ("a", None, True)]
    labels = (
        dict(zip(FAULT_LABEL.names, (n, *label))) for n, label in enumerate(labels)
    )
    readings_df = make_df(spark, hourly(range(24)))
    scored_df = score_faulty_days(
        readings_df, make_df(spark, labels, FAULT_LABEL), cutoff
    )
    (first,), (second,) = collect_sorted_rows(scored_df, "score")
    assert 0 <= first == second <= 1


def test_fault_scoring_handles_feature_overflow(spark):
    values = [hour % 2 / 100 for hour in range(96)]
    values[5] = 1.7e308
    days = (date(2025, 3, 3 + offset) for offset in range(4))
    labels = ((n, "sensor-001", day, n == 0) for n, day in enumerate(days))
    labels = make_df(
        spark, (dict(zip(FAULT_LABEL.names, label)) for label in labels), FAULT_LABEL
    )
    scored_df = score_faulty_days(
        make_df(spark, hourly(values, type="voc")), labels, date(2025, 3, 6)
    )
    ((score,),) = collect_sorted_rows(scored_df, "score")
    assert 0 <= score < 0.5


def compute_kmeans_cost(curves, rng):
    centroids = curves[rng.choice(len(curves), 4, replace=False)]
    for _ in range(100):
        squared_distances = ((curves[:, None] - centroids) ** 2).sum(axis=2)
        assignments = squared_distances.argmin(axis=1)
        centroids = np.array(
            [curves[assignments == k].mean(axis=0) for k in np.unique(assignments)]
        )
    return squared_distances.min(axis=1).sum()


def test_usage_clustering_cost_is_comparable_to_kmeans_with_restarts(spark, data_dir):
    result = plans.cluster_floor_days(spark, data_dir)
    curves_df = daily_curves(read_archived_readings(spark, data_dir))
    days = (
        curves_df.join(result, ["building", "floor", "event_date"], "full")
        .toArrow()
        .to_pandas()
    )
    matrix = np.stack(days.curve)
    rng = np.random.default_rng(0)
    assert set(days.cluster) == {0, 1, 2, 3}
    centroids = np.array([matrix[days.cluster == k].mean(axis=0) for k in range(4)])
    distances = np.linalg.norm(matrix - centroids[days.cluster], axis=1)
    assert list(days.distance) == pytest.approx(distances)
    assert list(days.mean_value) == pytest.approx(matrix.mean(axis=1))
    assert (days.distance**2).sum() <= 1.1 * min(
        compute_kmeans_cost(matrix, rng) for _ in range(10)
    )


@pytest.mark.parametrize(
    "levels", [[400], [400, 400, 900], [400] * 60 + [401, 402, 9000]]
)
def test_up_to_k_distinct_curves_get_separate_clusters(spark, levels):
    rows = [
        r
        for n, level in enumerate(levels)
        for r in hourly([level] * 24, type="co2", floor=n)
    ]
    rows += hourly([700] * 23, type="co2", floor=99)
    result = set(
        collect_sorted_rows(
            cluster_usage_patterns(make_df(spark, rows)),
            "mean_value",
            "cluster",
            "distance",
        )
    )
    assert sorted(level for level, _, _ in result) == sorted(set(levels))
    assert sorted(row[1:] for row in result) == [
        (k, 0.0) for k in range(len(set(levels)))
    ]


def test_occupancy_recovers_simulated_floor_schedule(spark):
    def count_occupants(hour):
        return 0 if not 8 <= hour % 24 < 17 else 12 if hour % 24 < 12 else 3

    excess_co2 = 0.0
    decay_factor = math.exp(-0.6)
    values = []
    for hour in range(120):
        excess_co2 = excess_co2 * decay_factor + 80 * count_occupants(hour) * (
            1 - decay_factor
        )
        values.append(430 + excess_co2)
    rows = hourly(values, type="co2") + hourly([450] * 30, type="co2", floor=2)
    rows += hourly([2000], first_hour=500, type="co2")

    result = estimate_occupancy(make_df(spark, rows))
    estimates = collect_sorted_rows(
        result.where("floor = 1"), "hour_start", "occupied", "use", "air_changes"
    )
    usage_labels = {0: "vacant", 3: "light", 12: "heavy"}
    assert [row[1:3] for row in estimates] == [
        (count_occupants(h) > 0, usage_labels[count_occupants(h)])
        for h in range(1, 120)
    ]
    assert estimates[0][3] == pytest.approx(0.6, abs=0.02)
    assert set(collect_sorted_rows(result.where("floor = 2"), "use", "load")) == {
        ("vacant", 0.0)
    }
