"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from roomtide.analytics import incidents
from roomtide.plans.index import all_plans
from tests.support import physical_plan, setting

PLANS = all_plans()


@pytest.fixture
def plan_of(spark, data_root):
    return lambda name: physical_plan(PLANS[name](spark, str(data_root / "sf0.001")))


@pytest.mark.parametrize("name", ["bronze_transform", "silver_transform"])
def test_ingestion_parses_once_without_shuffles_or_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("from_json(") == 1
    assert len(re.findall(r"RLIKE\(\S*timestamp", plan)) == 1
    assert plan.count("RLIKE(") == 2
    assert "Exchange" not in plan and "Python" not in plan


def test_latest_rows_query_avoids_global_sort(plan_of):
    plan = plan_of("silver_latest_ingested")
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, plan_of):
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        scan = plan_of("worst_co2_floors").partition("FileScan")[2]
    assert "EqualTo(type,co2)" in scan and "GreaterThan(value,1000.0)" in scan
    assert "unit" not in scan


@pytest.mark.parametrize("name", ["worst_co2_floors", "sample_per_building_type"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


def test_sampling_shuffles_by_stratum_only(plan_of):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*?), \d+\)", plan_of("sample_per_building_type")
    )
    assert {re.sub(r"#\d+", "", keys) for keys in shuffle_keys} == {"building, type"}


@pytest.mark.parametrize(
    "name",
    [
        "trailing_hour_stats",
        "time_weighted_daily_mean",
        "resample_series",
        "reporting_gaps",
        "co2_excess_episodes",
        "stuck_sensor_runs",
        "spike_readings",
        "peer_deviation",
        "conflicting_readings",
    ],
)
def test_readings_are_partially_aggregated_before_first_shuffle(
    plan_of, name, monkeypatch
):
    # Materializing an intermediate table would hide its upstream stages from the plan.
    captured_plans = []
    monkeypatch.setattr(
        incidents, "store", lambda df: captured_plans.append(physical_plan(df)) or df
    )
    captured_plans.append(plan_of(name))
    below_first_shuffle = captured_plans[0].rpartition("Exchange")[2]
    assert "partial_" in below_first_shuffle


@pytest.mark.parametrize(
    "name",
    ["calibrate_readings", "dew_point", "registry_coverage", "validate_by_rule_table"],
)
def test_joins_respect_auto_broadcast_threshold(spark, plan_of, name):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = plan_of(name)
    assert "Broadcast" not in plan and "Cartesian" not in plan
