"""Test audits and decoding steps against hand-computed expected rows."""

import json
from datetime import date

from roomtide.analytics.delivery import consumer_lag
from roomtide.analytics.fleet import daily_completeness
from roomtide.plans import steps
from roomtide.schemas import COMMIT, ENVELOPE, REGISTRY
from tests.support import (
    at,
    make_df,
    make_data_dir,
    message,
    make_reading,
    collect_sorted_rows,
    make_wire_record,
)


def test_completeness_includes_days_without_readings_and_only_time_in_service(spark):
    every_six_hours = {"interval_s": 21_600}
    registry = [
        {"device_id": "falls silent", **every_six_hours},
        {
            "device_id": "installed",
            "installed_at": at(days=1, hours=11),
            **every_six_hours,
        },
        {"device_id": "retired", "retired_at": at(hours=12), **every_six_hours},
        {"device_id": "long gone", "retired_at": at(), **every_six_hours},
        {"device_id": "no interval"},
    ]
    hours = {
        "falls silent": [0, 1, 2, 18],
        "installed": [30, 35, 41, 47],
        "retired": [3, 13],
    }
    hours |= {"unlisted": [1], "no interval": [1]}
    readings = (
        make_reading(at(hours=hour), 1, device_id=device)
        for device in hours
        for hour in hours[device]
    )
    input_dfs = make_df(spark, readings), make_df(spark, registry, REGISTRY)
    assert collect_sorted_rows(daily_completeness(*input_dfs, at(), at(days=2))) == [
        ("falls silent", date(2025, 3, 3), 4, 2, 0.5),
        ("falls silent", date(2025, 3, 4), 4, 0, 0.0),
        ("installed", date(2025, 3, 4), 3, 3, 1.0),
        ("retired", date(2025, 3, 3), 2, 1, 0.5),
    ]


def test_consumer_lag_uses_latest_commit_per_group_in_subscribed_topics(spark):
    # One valid message followed by five synthetic malformed ones that a consumer would reject.
    envelopes = [
        message(10 + n, b"noise" if n else make_wire_record(), at(minutes=n))
        for n in range(6)
    ]
    envelopes += [
        message(0, make_wire_record(), partition=1),
        message(0, make_wire_record(), topic="sensor_staging"),
    ]
    commits = [
        (1, "caught up", "sensor_data", 0, at(hours=2), 16),
        (2, "caught up", "sensor_data", 0, at(hours=1), 11),
        (3, "caught up", "sensor_data", 0, at(hours=3), None),
        (4, "caught up", "sensor_data", 1, at(hours=1), 1),
        (5, "set back", "sensor_data", 0, at(hours=1), 16),
        (6, "set back", "sensor_data", 0, at(hours=2), 13),
        (7, "too slow", "sensor_data", 0, at(hours=1), 4),
        (8, "too slow", "sensor_data", 1, at(hours=1), 9),
        (9, "too slow", "no messages", 0, at(hours=1), 7),
    ]
    commits = make_df(spark, (dict(zip(COMMIT.names, row)) for row in commits), COMMIT)
    lag_df = consumer_lag(make_df(spark, envelopes, ENVELOPE), commits)
    columns = "group_id", "topic", "partition", "waiting", "waiting_since", "skipped"
    assert collect_sorted_rows(lag_df, *columns) == [
        ("caught up", "sensor_data", 0, 0, None, 0),
        ("caught up", "sensor_data", 1, 0, None, 0),
        ("set back", "sensor_data", 0, 3, at(minutes=3), 0),
        ("set back", "sensor_data", 1, 1, at(), 0),
        ("too slow", "no messages", 0, 0, None, 0),
        ("too slow", "sensor_data", 0, 6, at(), 6),
        ("too slow", "sensor_data", 1, 0, None, 0),
    ]


def test_decoding_preserves_valid_utf8_and_replaces_invalid_bytes(spark, tmp_path):
    valid_json = json.dumps(make_wire_record(), ensure_ascii=False)
    # The second message contains synthetic bytes that are not valid UTF-8.
    raw_messages = [
        (valid_json.encode(), "é".encode()),
        (b"a\xffb", b"\xc3("),
        (None, None),
    ]
    envelopes = [
        message(n, payload, key=key) for n, (payload, key) in enumerate(raw_messages)
    ]
    input_dir = make_data_dir(tmp_path, sensor_messages=envelopes)
    decoded = [("é", valid_json), ("�(", "a�b"), (None, None)]
    lineage = [("sensor_data", 0, n, at(), *pair) for n, pair in enumerate(decoded)]
    payload_fields = [tuple(make_wire_record().values()), (None,) * 7, (None,) * 7]

    lineage_columns = "topic", "partition", "offset", "timestamp", "key", "value"
    assert (
        collect_sorted_rows(steps.decode_utf8(spark, input_dir), *lineage_columns)
        == lineage
    )
    assert collect_sorted_rows(steps.envelope_project(spark, input_dir)) == lineage
    assert collect_sorted_rows(steps.payload_flatten(spark, input_dir)) == [
        a + b for a, b in zip(lineage, payload_fields)
    ]
