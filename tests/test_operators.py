"""Test the skew-resistant operators against plain Python reference implementations."""

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, floor, lit, when

from roomtide.operators.asof import asof_join
from roomtide.operators.graphs import connected_components, find_roots
from roomtide.operators.groups import map_groups
from roomtide.operators.quantiles import (
    exact_percentiles,
    sketch_pruned_medians,
    nearest_rank,
    values_at_ranks,
)
from roomtide.operators.reads import with_global_position
from roomtide.operators.runs import find_runs
from roomtide.operators.sliced import filter_by_neighbours, aggregate_preceding
from tests.support import assert_same_rows, at, make_df, collect_sorted_rows, setting


@pytest.fixture(scope="module")
def groups():
    """Return sorted ``(place, value)`` pairs by key, with dense, sparse and single-row groups."""
    rng = random.Random(1)
    sizes = {"hot": 400, "sparse": 12, "single": 1, None: 30}
    return {
        key: [
            (position, rng.randint(-9, 9))
            for position in sorted(rng.sample(range(-300, 300), size))
        ]
        for key, size in sizes.items()
    }


@pytest.fixture(scope="module")
def grouped(spark, groups):
    rows = (
        {"key": k, "place": p, "value": v}
        for k, group in groups.items()
        for p, v in group
    )
    return make_df(spark, rows, "key string, place long, value long")


@pytest.mark.parametrize("width", [1, 17, 10_000])
def test_running_aggregate_is_independent_of_slice_width(grouped, groups, width):
    slice_id = floor(col("place") / width)
    result = aggregate_preceding(
        grouped, ["key"], ["place"], slice_id, F.sum, {"sum": col("value")}
    )
    expected = [
        (key, *row, sum(value for _, value in group[:index]) if index else None)
        for key, group in groups.items()
        for index, row in enumerate(group)
    ]
    assert_same_rows(collect_sorted_rows(result), expected)


@pytest.mark.parametrize(
    ("width", "reach"), [(1, 1), (5, 3), (17, 1), (40, 3), (10_000, 2)]
)
def test_neighbours_are_found_across_short_and_empty_slices(
    grouped, groups, width, reach
):
    result = filter_by_neighbours(
        grouped,
        ["key"],
        "place",
        floor(col("place") / width),
        column=col("value"),
        reach=reach,
        describe=lambda values: array(*(coalesce(value, lit(99)) for value in values)),
        keep=col("around")[0] > col("around")[2 * reach],
    )
    expected = []
    for key, group in groups.items():
        padded = [99] * reach + [value for _, value in group] + [99] * reach
        frames = (padded[index : index + 2 * reach + 1] for index in range(len(group)))
        expected += [
            (key, *row, f) for row, f in zip(group, frames, strict=True) if f[0] > f[-1]
        ]
    assert_same_rows(collect_sorted_rows(result), expected)


@pytest.mark.parametrize(
    ("max_pause_h", "min_points"), [(None, 1), (None, 4), (6, 1), (6, 3)]
)
def test_runs_span_midnight_and_empty_days(spark, max_pause_h, min_points):
    rng = random.Random(2)
    points, expected = [], []
    for key, change_probability in {
        "steady": 0.04,
        "restless": 0.6,
        "constant": 0.0,
    }.items():
        hour, state, runs = 0, 0, []
        for _ in range(250):
            gap_hours = rng.choice([1, 1, 1, 1, 2, 6, 7, 60])
            hour += gap_hours
            state_changed = rng.random() < change_probability
            state ^= state_changed
            if not runs or state_changed or gap_hours > (max_pause_h or math.inf):
                runs.append([])
            runs[-1].append(
                {
                    "key": key,
                    "event_time": at(hours=hour),
                    "state": state,
                    "v": gap_hours,
                }
            )
        for run, next_run in itertools.zip_longest(runs, runs[1:]):
            points += run
            time_range = run[0]["event_time"], run[-1]["event_time"]
            next_start = next_run and next_run[0]["event_time"]
            peak = max(point["v"] for point in run)
            if len(run) >= min_points:
                expected.append(
                    (key, run[0]["state"], *time_range, len(run), next_start, peak)
                )

    result = find_runs(
        make_df(spark, points, "key string, event_time timestamp, state int, v int"),
        ["key"],
        ["state"],
        max_pause_s=max_pause_h and max_pause_h * 3600,
        greatest=["v"],
        keep=col("points") >= min_points,
    )
    assert_same_rows(collect_sorted_rows(result), expected)


@pytest.mark.parametrize("lane_rows", [7, 1_000_000])
def test_asof_join_with_and_without_hot_key_splitting(spark, lane_rows):
    rng = random.Random(3)
    hours = {"hot": [-9000, *rng.sample(range(200), 40)], "late": [150], "unused": [5]}
    facts = [
        {"key": k, "event_time": at(hours=h), "fact": h}
        for k in hours
        for h in hours[k]
    ]
    events = [("hot", rng.randrange(300)) for _ in range(400)] + [
        ("hot", hours["hot"][1])
    ] * 100
    events += [("late", hour) for hour in (0, 149, 150, 151, 90_000)] + [("unknown", 5)]
    result = asof_join(
        make_df(
            spark,
            ({"key": key, "event_time": at(hours=hour)} for key, hour in events),
            "key string, event_time timestamp",
        ),
        make_df(spark, facts, "key string, event_time timestamp, fact int"),
        ["key"],
        lane_rows,
    )
    expected = [
        (
            key,
            at(hours=hour),
            max((h for h in hours.get(key, []) if h <= hour), default=None),
        )
        for key, hour in events
    ]
    assert_same_rows(collect_sorted_rows(result, "key", "event_time", "fact"), expected)


@pytest.fixture(scope="module")
def samples():
    rng = np.random.default_rng(4)
    return {
        "two decimals": rng.normal(21, 3, 3000).round(2),
        "all in one band": 1000 + rng.random(2001) * 1e-6,
        "around zero": np.concatenate([rng.normal(0, 1e-9, 500), [0.0, -0.0] * 40]),
        "far apart": np.array([-1e300, -1.0, 5e-324, 1e18, 1.7e308, 1.7e308]),
        "constant": np.full(50, 7.25),
        None: np.array([3.5]),
    }


@pytest.fixture(scope="module")
def sampled(spark, samples):
    rows = (
        {"key": key, "value": value}
        for key, values in samples.items()
        for value in values
    )
    return make_df(spark, rows, "key string, value double")


@pytest.mark.parametrize("fineness", [1, 2**18])
def test_ranks_are_exact_at_any_bucket_resolution(sampled, samples, fineness):
    percentiles = (0, 1, 50, 99, 100)
    ranks = {f"p{percentile}": nearest_rank(percentile) for percentile in percentiles}
    expected = {
        (key, len(values), *np.percentile(values, percentiles, method="inverted_cdf"))
        for key, values in samples.items()
    }
    assert (
        set(collect_sorted_rows(values_at_ranks(sampled, ["key"], ranks, fineness)))
        == expected
    )


def test_percentiles_interpolate(sampled, samples):
    result = exact_percentiles(sampled, ["key"], {"low": 5, "middle": 50, "high": 99})
    expected = [(k, len(v), *np.percentile(v, [5, 50, 99])) for k, v in samples.items()]
    assert_same_rows(collect_sorted_rows(result), expected)


@pytest.mark.parametrize("max_listed", [0, 20])
def test_collected_and_bucketed_percentiles_match(sampled, max_listed):
    percentiles = {"least": 0, "low": 5, "middle": 50, "high": 99, "greatest": 100}
    bucketed_df = exact_percentiles(sampled, ["key"], percentiles, max_listed)
    assert collect_sorted_rows(bucketed_df) == collect_sorted_rows(
        exact_percentiles(sampled, ["key"], percentiles)
    )


@pytest.mark.parametrize("all_crowded", [True, False])
def test_sketch_pruning_preserves_exact_medians(grouped, groups, all_crowded):
    df = grouped.dropna().withColumn("value", col("value") / 2)
    result = sketch_pruned_medians(df, ["key"], df.filter(lit(all_crowded)))
    expected = [
        (key, np.median([value / 2 for _, value in group]), len(group))
        for key, group in groups.items()
        if key
    ]
    assert_same_rows(collect_sorted_rows(result, "key", "median", "members"), expected)


@pytest.mark.parametrize("batch_rows", ["1", "13", "10000"])
def test_map_groups_passes_complete_sorted_groups_at_any_batch_size(
    spark, grouped, groups, batch_rows
):
    def collect_positions(batch, sizes):
        offsets = np.cumsum([0, *sizes], dtype=np.int32)
        positions = pa.ListArray.from_arrays(offsets, batch["place"])
        return pa.record_batch(
            {"key": batch["key"].take(offsets[:-1]), "places": positions}
        )

    schema = "key string, places array<long>"
    with (
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows),
        setting(spark, "spark.sql.shuffle.partitions", "1"),
    ):
        result = dict(
            map_groups(
                grouped.dropna(), ["key"], "place", collect_positions, schema
            ).collect()
        )
    assert result == {
        key: [position for position, _ in group] for key, group in groups.items() if key
    }


def test_global_position_handles_duplicates_spanning_multiple_chunks(spark):
    name = when(col("id") < 250_001, "hot").otherwise(
        lit(["é", "", "Z"])[col("id") % 3]
    )
    numbered_df = with_global_position(
        spark.range(250_007).select(name.alias("name")), ["name"]
    )
    names = ["", "", "Z", "Z", *["hot"] * 250_001, "é", "é"]
    assert collect_sorted_rows(numbered_df) == list(enumerate(names, start=1))


def test_find_roots_resolves_roots_and_detects_cycles(spark):
    parents = {node: node - 1 for node in range(70)}
    parents |= {
        100: None,
        101: 100,
        102: 100,
        200: 200,
        300: 301,
        301: 302,
        302: 300,
        303: 302,
    }
    edges = ({"node": node, "parent": parent} for node, parent in parents.items())
    nodes_df = make_df(spark, edges, "node int, parent int")
    expected = [(node, 0, node) for node in range(70)]
    expected += [(100, 100, 0), (101, 100, 1), (102, 100, 1)]
    expected += [(node, None, None) for node in (200, 300, 301, 302, 303)]
    assert collect_sorted_rows(find_roots(nodes_df)) == expected


def test_connected_components_of_path_and_star_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(40), 40)
    edges = [
        *itertools.pairwise(path),
        *((199, leaf) for leaf in range(100, 130)),
        (500, 500),
    ]
    edges_df = make_df(spark, ({"a": a, "b": b} for a, b in edges), "a int, b int")
    result = connected_components(edges_df)
    members = defaultdict(list)
    for node, root in collect_sorted_rows(result):
        members[root].append(node)
    assert members == {0: list(range(40)), 100: [*range(100, 130), 199], 500: [500]}
