"""Tests for auditing snapshots read while a table is being appended to."""

from roomtide.streaming.snapshots import audit_snapshots
from tests.support import at, physical_plan, collect_sorted_rows


def test_snapshots_are_audited_without_a_broadcast(spark):
    def make_snapshot(*minutes):
        rows = [(None if minute is None else at(minutes=minute),) for minute in minutes]
        return spark.createDataFrame(rows, "ingest_time timestamp").coalesce(1)

    final_df = make_snapshot(*range(10), 0, 1, None)
    snapshots = [
        make_snapshot(),
        make_snapshot(0, 0),
        make_snapshot(0, 0, 1),
        make_snapshot(2, 99),
        make_snapshot(None),
    ]
    audit_df = audit_snapshots(snapshots, final_df)
    assert collect_sorted_rows(audit_df) == [
        (1, 0, 0, 0),
        (2, 1, 2, 0),
        (3, 2, 3, 1),
        (4, 2, 2, 1),
        (5, 0, 1, 1),
    ]
    assert "Broadcast" not in physical_plan(audit_df)
