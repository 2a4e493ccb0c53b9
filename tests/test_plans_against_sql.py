"""Verify that each plan with a reference SQL query returns the same results as that query."""

import sys

import pytest

from roomtide.plans.index import all_plans
from tests.support import assert_matches_sql, make_data_dir

PLANS = all_plans()

REFERENCE_SQL = {
    name: sql
    for name, plan in PLANS.items()
    if (sql := getattr(sys.modules[plan.__module__], f"{name.upper()}_SQL", None))
}

# Columns that depend on the current time or on the encoder. Other tests cover them.
EXCLUDED_COLUMNS = {
    "messages_to_silver": ["ingest_time"],
    "readmit_quarantined": ["ingest_time"],
    "bronze_batch_backfill": ["ingest_time"],
    "merge_backfill_into_bronze": ["ingest_time"],
    "micro_batch_append": ["ingest_time"],
    "publish_readings": ["raw_json"],
    "samples_to_silver_end_to_end": [
        "ingest_time",
        "partition",
        "offset",
        "kafka_timestamp",
        "raw_json",
    ],
}


def assert_plan_matches_sql(spark, name, data_dir):
    assert_matches_sql(
        PLANS[name](spark, data_dir),
        REFERENCE_SQL[name],
        data_dir,
        EXCLUDED_COLUMNS.get(name, ()),
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_plan_matches_reference_sql_on_sample_tables(spark, data_dir, name):
    assert_plan_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_plan_matches_reference_sql_on_edge_cases(spark, awkward_dir, name):
    assert_plan_matches_sql(spark, name, awkward_dir)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return make_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", PLANS)
def test_plan_runs_on_empty_tables(spark, empty_dir, name):
    if name in REFERENCE_SQL:
        assert_plan_matches_sql(spark, name, empty_dir)
    else:
        assert PLANS[name](spark, empty_dir).isEmpty()
