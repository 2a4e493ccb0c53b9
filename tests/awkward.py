"""Generate a small synthetic dataset that exercises edge cases.

Timestamps lie on a coarse grid and values come from a short list, so ties, exact threshold values,
midnight boundaries and duplicates occur frequently.
"""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

from tests.support import at, make_data_dir, message, make_wire_record

DEVICES = ["sensor-001"] * 4 + ["sensor-002", "SENSOR-002", "", "é", "￮", "\U0001f321"]
VALUES = {
    "temperature": [-40.0, 0.0, -0.0, 20.0, 20.0, 20.25, 20.5, 21.0, 120.0, 293.15],
    "humidity": [0.0, 40.0, 40.0, 40.0, 40.0, 40.0, 40.0, 40.0, 100.0, 100.5],
    "co2": [
        400.0,
        899.0,
        900.0,
        1000.0,
        1001.0,
        1100.0,
        1200.0,
        1201.0,
        1500.0,
        1500.0,
    ],
    " Temperature": [68.0, 300.0, math.nan],
    "voc": [-5.0, 0.0, 7.5, math.nan, math.inf, -math.inf],
}
DELAYS_S = [
    0,
    0,
    0,
    0.5,
    30,
    600,
    601,
    -600,
    3600,
    7200,
    7200.001,
    -7200,
    -7201,
    21600,
    21601,
    2e5,
]

EXTRA_FIELDS = [
    '"battery": 80',
    '"battery": "80"',
    '"battery": 80.0',
    '"battery": 2147483648',
    '"battery": 5, "battery": "low"',
    '"battery": "low", "battery": -5',
    '"Battery": 5',
    '"firmware": "s\\"3\\\\"',
    '"firmware": ""',
    '"firmware": 3',
    '"firmware": true',
    '"firmware": {"major":"s","minor":[1,"2"]}',
    '"firmware": "3", "firmware": null',
    '"diag": {"code": 7, "log": "' + 'é \\" ' * 6000 + '"}',
    '"diag": {"code": 7, "code": "7"}',
    '"diag": {"code": 7}, "diag": 3',
    '"diag": "{\\"code\\": 7}"',
    '"diag": [{"code": 7}]',
    '"b\\u0061ttery": 9, "": "{", "note": "true", "rssi": NaN',
]
MALFORMED_PAYLOADS = [
    "",
    " \t",
    "42",
    "null",
    "[]",
    "{}",
    "[1]",
    "link up",
    json.dumps(make_wire_record())[:-1],
]


def build_edge_case_data_dir(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)

    def maybe_null(value, keep_probability=0.95):
        return value if rng.random() < keep_probability else None

    def random_timestamp(first_day, days):
        if rng.random() < 0.01:
            return at(days=rng.choice([-30_000, 27_000]))
        minutes = 15 * rng.randrange(days * 96)
        return at(days=first_day, minutes=minutes, seconds=rng.choice([0, 0, 1]))

    def random_record(event_time):
        sensor_type = rng.choice([*VALUES, "temperature", "humidity", "co2", "co2"])
        return make_wire_record(
            event_time,
            device_id=rng.choice(DEVICES),
            building=rng.choice(["A"] * 8 + ["B", ""]),
            floor=maybe_null(rng.choice([0] * 8 + [-1])),
            type=sensor_type,
            value=rng.choice(VALUES[sensor_type]),
            unit=rng.choice(["°C"] * 5 + ["°F", "K", None]),
        )

    def random_nullable_record(event_time):
        return {
            name: maybe_null(value, 0.98)
            for name, value in random_record(event_time).items()
        }

    def make_payload(fields):
        if rng.random() < 0.03:
            return rng.choice([*MALFORMED_PAYLOADS, json.dumps([fields, fields])])
        extra = f", {rng.choice(EXTRA_FIELDS)}" if rng.random() < 0.2 else ""
        return json.dumps(fields)[:-1] + extra + "}"

    def add_random_delay(timestamp):
        return timestamp + timedelta(seconds=rng.choice(DELAYS_S))

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * 30

    events = add_duplicates(
        [
            (event_time, random_nullable_record(event_time))
            for event_time in (random_timestamp(10, 2) for _ in range(900))
        ]
    )
    messages = [
        message(
            3 * i - rng.choice([0, 2]),
            maybe_null(make_payload(fields).encode(), 0.99),
            add_random_delay(event_time),
            partition=rng.choice([0] * 6 + [1]),
            topic=rng.choice(["sensor_data"] * 20 + ["sensor_staging"]),
        )
        for i, (event_time, fields) in enumerate(events, start=87_000)
    ]

    files = {f"{hour}.json": (at(days=10, hours=hour), []) for hour in range(0, 54, 6)}
    for _, fields in events:
        rng.choice(list(files.values()))[1].append(make_payload(fields))
    landed_at, content = files["6.json"]
    files |= {
        "_again": (landed_at, content),
        "later": (at(days=12), content),
        "reversed": (landed_at, content[::-1]),
        "shorter": (landed_at, content[:-1]),
        "blank": (landed_at, [""]),
    }
    lines = [
        {
            "file_name": name,
            "line_no": i * len(name) * 9000,
            "landed_at": timestamp,
            "line": line,
        }
        for name, (timestamp, content) in files.items()
        for i, line in enumerate(content, start=1)
    ]

    event_times = (random_timestamp(8, 2) for _ in range(700))
    stored_rows = [
        random_record(event_time) | {"event_time": event_time}
        for event_time in event_times
    ]
    bronze = [
        row | {"ingest_time": add_random_delay(row["event_time"])}
        for row in add_duplicates(stored_rows[:500])
    ]
    silver = []
    for i, row in enumerate(add_duplicates(stored_rows[200:])):
        kafka_timestamp = add_random_delay(row["event_time"])
        lineage = {
            "topic": rng.choice(["sensor_data"] * 9 + ["other"]),
            "partition": rng.choice([0, 0, 1]),
            "offset": i * 5000,
            "kafka_timestamp": kafka_timestamp,
            "kafka_key": maybe_null(rng.choice([row["device_id"]] * 9 + ["wrong"])),
            "raw_json": make_payload(make_wire_record()),
        }
        silver.append(
            row | lineage | {"ingest_time": add_random_delay(kafka_timestamp)}
        )
    silver.append(silver[0] | {"partition": 9, "kafka_key": None})

    registered_devices = [*sorted(set(DEVICES) - {"é"}), "spare", "old", "older"]
    registry = [
        {
            "device_id": device,
            "model": maybe_null("m1", 0.7),
            "building": maybe_null("A", 0.7),
            "floor": maybe_null(0, 0.7),
            "interval_s": [None, 0, 900, 7000][len(device) % 4],
            "installed_at": maybe_null(random_timestamp(10, 1), 0.6),
            "retired_at": maybe_null(random_timestamp(5, 7), 0.4),
            "replaces": maybe_null(rng.choice([*registered_devices, "unlisted"]), 0.8),
        }
        for device in registered_devices
    ]
    calibrations = [
        random_nullable_record(at())
        | {
            "calibration_id": i,
            "valid_from": maybe_null(
                add_random_delay(at(days=3, hours=6 * rng.randrange(16)))
            ),
            "gain": maybe_null(rng.uniform(0.9, 1.1), 0.8),
            "shift": maybe_null(rng.uniform(-1, 1), 0.8),
        }
        for i in range(200)
    ]
    samples = [
        random_nullable_record(at())
        | {
            "sample_id": i,
            "device_no": maybe_null(rng.choice([1, 20, 1234, -5])),
            "sampled_at": maybe_null(add_random_delay(random_timestamp(6, 1))),
        }
        for i in range(200)
    ]
    rules = [
        ("voc", 0.0, math.nan),
        ("co2", 1000.0, 900.0),
        ("humidity", None, 40.0),
        ("radon", 0, 1),
    ]
    readings = add_duplicates(
        [random_nullable_record(random_timestamp(4, 4)) for _ in range(6000)]
    )
    commits = [
        {
            "commit_id": i,
            "group_id": rng.choice(["silver", "Silver", "alarms"]),
            "topic": rng.choice(["sensor_data"] * 8 + ["sensor_staging", "gone"]),
            "partition": rng.choice([0, 0, 0, 1, 5]),
            "committed_at": at(days=11, hours=rng.randrange(3)),
            "next_offset": maybe_null(rng.randrange(260_000, 265_000), 0.7),
        }
        for i in range(40)
    ]
    return make_data_dir(
        output_dir,
        sensor_readings=readings,
        consumer_commits=commits,
        sensor_messages=messages,
        sensor_lines=lines,
        bronze_stored=bronze,
        silver_stored=silver,
        device_registry=registry,
        calibrations=calibrations,
        device_samples=samples,
        range_rules=[
            {"type": t, "min_value": low, "max_value": high} for t, low, high in rules
        ],
    )
