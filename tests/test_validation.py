"""Tests for record validation on the three ingestion paths: typed rows, JSON files and messages."""

import itertools
import json
import math
import re
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import col, lit, try_to_timestamp

from roomtide.functions.clock import parse_lenient_time, parse_wire_time
from roomtide.functions.rules import Rules
from roomtide.maintenance.consolidation import add_payload_fields
from roomtide.operators.layers import validate_messages, to_bronze, to_silver
from roomtide.schemas import BRONZE, ENVELOPE, READING, SILVER, WIRE
from roomtide.sources.landing import read_landing_files
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    message,
    collect_sorted_rows,
    setting,
    make_wire_record,
)

# Each case is (field overrides for a valid record, expected rejection reason or None if accepted).
CASES = [
    ({"value": -40}, None),
    ({"value": 120}, None),
    ({"value": -40.01}, "out_of_range"),
    ({"value": 120.01}, "out_of_range"),
    ({"type": "humidity", "value": 0}, None),
    ({"type": "humidity", "value": -0.0}, None),
    ({"type": "humidity", "value": 100}, None),
    ({"type": "humidity", "value": -0.01}, "out_of_range"),
    ({"type": "humidity", "value": 100.01}, "out_of_range"),
    ({"type": "co2", "value": 0}, None),
    ({"type": "co2", "value": 10000}, None),
    ({"type": "co2", "value": -0.01}, "out_of_range"),
    ({"type": "co2", "value": 10000.01}, "out_of_range"),
    ({"type": "pressure", "value": -99999}, None),
    ({"type": "Temperature", "value": 999}, None),
    ({"type": "pressure", "value": math.nan}, None),
    ({"type": "pressure", "value": "-Infinity"}, None),
    ({"value": math.nan}, "out_of_range"),
    ({"value": "Infinity"}, "out_of_range"),
    ({"timestamp": None}, "bad_timestamp"),
    ({"device_id": None}, "missing_device_id"),
    ({"building": None}, "missing_building"),
    ({"type": None}, "missing_type"),
    ({"value": None}, "missing_value"),
    ({"value": "21.5"}, "missing_value"),
    ({"building": None, "timestamp": "", "value": 500}, "missing_building"),
    ({"floor": None}, None),
    ({"floor": "1"}, None),
    ({"floor": 1.5}, None),
    ({"floor": 3_000_000_000}, None),
    ({"device_id": ""}, None),
    ({"device_id": 7}, None),
    ({"extra": {"nested": [1, 2]}}, None),
    ({"timestamp": "2024-03-01T10:00:00+02"}, None),
    ({"timestamp": "2024-03-01T10:00:00+02:00"}, "bad_timestamp"),
    ({"timestamp": "2024-02-30T10:00:00Z"}, "bad_timestamp"),
    ({"timestamp": "1999-01-01T00:00:00Z"}, None),
    ({"timestamp": "2999-01-01T00:00:00Z"}, None),
]

# The unit column is not validated, so it can hold the case index.
RECORDS = [
    make_wire_record(unit=f"{index:02}", **overrides)
    for index, (overrides, _) in enumerate(CASES)
]
ACCEPTED = [
    (f"{index:02}",) for index, (_, reason) in enumerate(CASES) if reason is None
]

# Synthetic corrupted payloads.
TRUNCATED_PAYLOAD = json.dumps(make_wire_record()).encode()[:-1]
NON_OBJECT_PAYLOADS = [
    b"",
    b"  ",
    b"link up",
    b"42",
    b"null",
    b"\xc3(\xff",
    TRUNCATED_PAYLOAD,
]


def make_messages_df(spark, payloads):
    return make_df(
        spark, (message(offset, p) for offset, p in enumerate(payloads)), ENVELOPE
    )


def make_landed_df(spark, landing_dir, lines):
    (landing_dir / "upload.json").write_bytes(b"\n".join(lines))
    return read_landing_files(spark, str(landing_dir))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_files_and_messages_accept_the_same_records(spark, tmp_path, ansi):
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        bronze_df = to_bronze(
            make_landed_df(spark, tmp_path, (json.dumps(r).encode() for r in RECORDS))
        )
        silver_df = to_silver(make_messages_df(spark, RECORDS))
        assert collect_sorted_rows(bronze_df, "unit") == ACCEPTED
        assert_same_rows(
            collect_sorted_rows(silver_df, *READING.names),
            collect_sorted_rows(bronze_df, *READING.names),
        )
    assert bronze_df.schema.simpleString() == BRONZE.simpleString()
    assert silver_df.schema.simpleString() == SILVER.simpleString()


# JSON fields appended to a valid record, and the expected (device_id, floor, value); None if rejected.
JSON_FIELD_CASES = [
    ('"value": "n/a"', None),
    ('"value" : [1], "value": 7', ("sensor-001", 1, 7.0)),
    ('"floor": "two"', ("sensor-001", None, 21.5)),
    ('"floor": 2147483648', ("sensor-001", None, 21.5)),
    ('"floor": 2147483647', ("sensor-001", 2147483647, 21.5)),
    ('"type": "voc", "value": "+INF"', None),
    ('"type": "voc", "value": -INF', None),
    ('"type": "voc", "value": "+Infinity"', None),
    ('"type": "voc", "value": "Infinity"', ("sensor-001", 1, math.inf)),
    ('"device_id": 1.50', ("1.50", 1, 21.5)),
    ('"device_id":-1E2', ("-1E2", 1, 21.5)),
    (r'"x\"value": true, "note": "\"value\": \"+INF\""', ("sensor-001", 1, 21.5)),
    ('"diag": {"value": "n/a", "floor": []}', ("sensor-001", 1, 21.5)),
]


def test_json_parsing_uses_last_duplicate_key_and_preserves_number_formatting(
    spark, tmp_path
):
    json_prefix = json.dumps(make_wire_record())[:-1]
    lines = [
        f'{json_prefix}, "unit": "{n}", {fragment}}}'.encode()
        for n, (fragment, _) in enumerate(JSON_FIELD_CASES)
    ]
    expected = [
        (str(n), *fields) for n, (_, fields) in enumerate(JSON_FIELD_CASES) if fields
    ]
    for df in (
        to_bronze(make_landed_df(spark, tmp_path, lines)),
        to_silver(make_messages_df(spark, lines)),
    ):
        assert_same_rows(
            collect_sorted_rows(df, "unit", "device_id", "floor", "value"), expected
        )


def test_numeric_firmware_version_preserves_formatting(spark):
    silver_df = make_df(spark, [{"raw_json": '{"firmware": 2.10}'}], SILVER)
    assert collect_sorted_rows(add_payload_fields(silver_df), "firmware") == [("2.10",)]


def test_rejection_reason_is_first_failed_rule(spark):
    payloads = [
        *RECORDS,
        None,
        b"{}",
        json.dumps([make_wire_record()]).encode(),
        *NON_OBJECT_PAYLOADS,
    ]
    reasons = [reason for _, reason in CASES] + ["no_payload", "missing_device_id"]
    reasons += ["not_an_object"] * (len(NON_OBJECT_PAYLOADS) + 1)
    validated_df = validate_messages(make_messages_df(spark, payloads))
    assert collect_sorted_rows(validated_df, "offset", "reason") == list(
        enumerate(reasons)
    )


def test_json_array_is_exploded_in_files_but_rejected_in_messages(spark, tmp_path):
    lines = [
        json.dumps([make_wire_record(), make_wire_record(floor="two")]).encode(),
        *NON_OBJECT_PAYLOADS,
    ]
    assert collect_sorted_rows(
        to_bronze(make_landed_df(spark, tmp_path, lines)), "floor"
    ) == [(None,), (1,)]
    assert to_silver(make_messages_df(spark, lines)).isEmpty()


def test_silver_preserves_raw_payload_and_does_not_validate_key(spark):
    payload = (
        ' {"value": 1, "Floor": 9,'
        + json.dumps(make_wire_record(), ensure_ascii=False)[1:]
        + " "
    )
    envelopes = [
        message(5, payload.encode(), at(hours=1), key=None),
        message(6, payload.encode()),
    ]
    silver_df = to_silver(make_df(spark, envelopes, ENVELOPE))
    columns = "offset", "kafka_timestamp", "kafka_key", "raw_json", "value", "floor"
    assert collect_sorted_rows(silver_df, *columns) == [
        (5, at(hours=1), None, payload, 21.5, 1),
        (6, at(), "sensor-001", payload, 21.5, 1),
    ]


def test_typed_rows_are_cast_to_wire_schema(spark):
    input_schema = (
        WIRE.toDDL()
        .replace("floor INT", "floor BIGINT")
        .replace("value DOUBLE", "value INT")
    )
    records_df = make_df(
        spark,
        [make_wire_record(value=20), make_wire_record(value=21, floor=2**40)],
        input_schema,
    )
    bronze_df = to_bronze(records_df)
    assert bronze_df.schema.simpleString() == BRONZE.simpleString()
    assert collect_sorted_rows(bronze_df, "floor", "value") == [(None, 21.0), (1, 20.0)]


def test_ingest_time_is_same_current_timestamp_for_all_rows(spark):
    start_time = datetime.now(timezone.utc)
    ingest_times = set(
        collect_sorted_rows(
            to_bronze(make_df(spark, [make_wire_record()] * 50, WIRE)), "ingest_time"
        )
    )
    ((ingest_time,),) = ingest_times
    assert start_time <= ingest_time <= datetime.now(timezone.utc)


def test_validation_rules_are_configurable(spark):
    rules = Rules(
        ranges={"noise": (0, 110)}, extra_time_patterns=("dd/MM/yyyy HH:mm XXX",)
    )
    records = [
        make_wire_record(type="noise", value=111.0),
        make_wire_record(value=500.0),
        make_wire_record(timestamp="03/03/2025 03:00 +02:00"),
    ]
    bronze_df = to_bronze(make_df(spark, records, WIRE), rules)
    assert collect_sorted_rows(bronze_df, "event_time", "value") == [
        (at(), 500.0),
        (at(hours=1), 21.5),
    ]


# Each case is (input string, expected parse_wire_time result, expected parse_lenient_time result).
TIMESTAMP_CASES = [
    ("2025-03-03T10:00:00Z", at(hours=10), at(hours=10)),
    ("2025-03-03T10:00:00+02", at(hours=8), at(hours=8)),
    ("2025-03-03T10:00:00+0530", at(hours=4.5), at(hours=4.5)),
    ("2025-03-03T10:00:00-1800", at(hours=28), at(hours=28)),
    ("2025-03-03T10:00:00-00", at(hours=10), at(hours=10)),
    ("2025-03-03T10:00:00-03:30", None, at(hours=13.5)),
    ("2025-03-03T10:00:00.25Z", None, at(hours=10, milliseconds=250)),
    ("2025-03-03T10:00:00.000001", None, at(hours=10, microseconds=1)),
    ("2025-03-09T02:30:00", None, at(days=6, hours=2.5)),
    ("2025-03-03T10:00:00.1234567Z", None, None),
    ("2025-03-03T10:00:00+1801", None, None),
    ("2025-03-03T10:00:00+0260", None, None),
    ("2025-03-03T10:00:00+2", None, None),
    ("2025-03-03T24:00:00Z", None, None),
    ("2025-03-03T23:59:60Z", None, None),
    ("2025-02-29T10:00:00Z", None, None),
    ("2025-03-03 10:00:00Z", None, None),
    ("2025-3-3T10:00:00Z", None, None),
    (" 2025-03-03T10:00:00Z", None, None),
    ("2025-03-03T10:00:00Z\n", None, None),
    ("0000-00-00T00:00:00Z", None, None),
    ("1741252500", None, None),
    ("now", None, None),
    ("", None, None),
    (None, None, None),
]


def test_wire_and_lenient_timestamp_parsing(spark):
    text_col = col("text")
    input_df = make_df(
        spark, ({"text": case[0]} for case in TIMESTAMP_CASES), "text string"
    )
    parsed_df = input_df.withColumns(
        {"wire": parse_wire_time(text_col), "lenient": parse_lenient_time(text_col)}
    )
    assert_same_rows(collect_sorted_rows(parsed_df), TIMESTAMP_CASES)
    expected_col = try_to_timestamp(text_col, lit("yyyy-MM-dd'T'HH:mm:ssX"))
    assert parsed_df.filter(~col("wire").eqNullSafe(expected_col)).isEmpty()


def test_timestamp_parsing_matches_python_for_two_character_mutations(spark):
    def parse_with_python(text):
        if not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", text, re.ASCII):
            return None
        try:
            return datetime.strptime(text, "%Y-%m-%dT%H:%M:%S%z")
        except ValueError:
            return None

    # Synthetic corrupted timestamps.
    texts = {"2024-02-19T1:1:1:11Z", "2024-2-9T1:1:1+1:11Z", "202401-2-9T13:41:51Z"}
    for positions in itertools.combinations(range(20), 2):
        for chars in itertools.product("069-+:.TZ é", repeat=2):
            replacements = dict(zip(positions, chars, strict=True))
            texts.add(
                "".join(
                    replacements.get(*pair)
                    for pair in enumerate("2024-02-19T13:41:51Z")
                )
            )
    input_df = make_df(spark, ({"text": text} for text in texts), "text string")
    parsed_df = input_df.withColumn("instant", parse_wire_time(col("text")))
    assert dict(collect_sorted_rows(parsed_df)) == {
        text: parse_with_python(text) for text in texts
    }
