"""Test the CLI end to end, from publishing to retention."""

import json
import signal
import threading
import time

import pytest

from roomtide.cli import build_parser, main
from roomtide.plans.index import all_plans
from roomtide.schemas import ENVELOPE, REGISTRY, SAMPLE
from roomtide.sources.checkpoints import (
    AVAILABLE_NOW_TRIGGER,
    PROCESSING_TIME_TRIGGER,
    every,
)
from roomtide.sources.tables import read_table
from tests.support import (
    append_parquet_file,
    at,
    message,
    collect_sorted_rows,
    make_wire_record,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@name`` to ``tmp_path/name`` and returns stdout."""

    def run_command(command):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_message_ingestion_pipeline(spark, run, tmp_path):
    defaults = {"device_no": 7, "sampled_at": at(), "building": "A", "type": "co2"}
    append_parquet_file(
        tmp_path / "samples",
        [defaults | {"value": 612.345}, defaults | {"value": -1.0}],
        SAMPLE,
    )
    run("publish @samples --log @log")
    run(
        "messages-to-silver --log @log --start earliest --quarantine --once @silver @progress"
    )
    output = run("show @silver --route silver --latest")
    assert (
        "sensor-007" in output and "612.35" in output and "out_of_range" not in output
    )
    assert "out_of_range" in run("show @silver --route quarantine")

    run("readmit @silver @readmitted @readmitted-progress --range co2=-5:5000 --once")
    readmitted_df = read_table(spark, str(tmp_path / "readmitted"))
    assert collect_sorted_rows(readmitted_df, "kafka_key", "offset", "value") == [
        ("sensor-007", 1, -1.0)
    ]

    append_parquet_file(
        tmp_path / "registry", [{"device_id": "sensor-007", "model": "m1"}], REGISTRY
    )
    run(
        "enrich @registry @enriched @enriched-progress --log @log --start earliest --once"
    )
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path / "enriched")), "model"
    ) == [("m1",)]

    run(
        "follow current-state @state @state-progress --log @log --start earliest --once"
    )
    assert collect_sorted_rows(read_table(spark, str(tmp_path / "state")), "value") == [
        (612.35,)
    ]


def test_file_ingestion_pipeline(spark, run, tmp_path):
    def read_values(table):
        return [
            value
            for (value,) in collect_sorted_rows(
                read_table(spark, str(tmp_path / table)), "value"
            )
        ]

    records = [
        make_wire_record(value=1),
        make_wire_record(value=2, timestamp="2025-03-04T01:00:00+01:00"),
    ]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.json").write_text("\n".join(map(json.dumps, records)))
    time_pattern_option = "--time-pattern yyyy-MM-dd'T'HH:mm:ssXXX"

    run(
        "files-to-bronze @landing @bronze @progress --once --option maxFilesPerTrigger=1"
    )
    run("backfill @landing @loaded --json")
    assert read_values("bronze") == read_values("loaded") == [1.0]
    output = run(
        f"files-to-bronze @landing @bronze @progress --once --reprocess {time_pattern_option}"
    )
    assert "bronze-load2" in output
    assert read_values("bronze-load2") == [1.0, 2.0]

    run("summarise @bronze @daily @daily-progress --once")
    assert "2025-03-03" in run("show @daily")

    run("compact @bronze @dated")
    assert "inserted" in run(f"merge @landing @dated --json {time_pattern_option}")
    run("expire @dated @hourly 2025-03-04")
    assert read_values("dated") == [2.0]
    assert "mean_value" in run("show @hourly")
    assert run("list-obsolete @dated") == ""
    assert "event_date=2025-03-03" in run("list-obsolete @dated --keep 1")


def test_publish_follow_streams_until_interrupted(spark, run, tmp_path):
    def write_batches_and_interrupt():
        try:
            for batch_id in range(2):
                append_parquet_file(
                    tmp_path / "samples", [{"device_no": 7, "value": batch_id}], SAMPLE
                )
                deadline = time.monotonic() + 60
                while not (tmp_path / "progress" / "commits" / str(batch_id)).exists():
                    assert time.monotonic() < deadline
                    time.sleep(0.1)
        finally:
            signal.raise_signal(signal.SIGINT)

    (tmp_path / "samples").mkdir()
    threading.Thread(target=write_batches_and_interrupt).start()
    run("publish @samples --log @log --follow @progress")
    assert not spark.streams.active
    append_parquet_file(tmp_path / "samples", [{"device_no": 7, "value": 2}], SAMPLE)
    run("publish @samples --log @log --follow @progress --once")
    run("migrate wider @moved --log @log --to-log @new --once")
    for log in ("log", "new"):
        assert collect_sorted_rows(
            read_table(spark, str(tmp_path / log)), "offset"
        ) == [(0,), (1,), (2,)]


def test_medallion_pipeline_and_maintenance_commands(spark, run, tmp_path):
    records = [make_wire_record(at(minutes=minute)) for minute in range(10)] + [
        make_wire_record(at(days=1))
    ]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.json").write_text("\n".join(map(json.dumps, records)))
    append_parquet_file(
        tmp_path / "log",
        [message(0, records[0]), message(1, make_wire_record(value=30.0))],
        ENVELOPE,
    )
    topic_options = "--log @log --start earliest --once"

    run(f"all-layers @landing @lake @progress {topic_options}")
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path / "lake" / "gold")), "readings"
    ) == [(1,), (11,)]
    run("learn-profiles @landing @profiles --json")
    run(f"score @profiles @scored @scored-progress {topic_options}")
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path / "scored")), "unusual"
    ) == [(False,), (True,)]

    run("compact @lake/bronze @dated")
    run("nightly @landing @dated @hourly 2025-03-04 --json")
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path / "hourly")), "readings"
    ) == [(10,)]
    append_parquet_file(tmp_path / "devices", [{"device_id": "sensor-001"}], REGISTRY)
    assert "event_date=2025-03-04" in run("erase @devices @dated")
    assert read_table(spark, str(tmp_path / "dated")).isEmpty()


def test_plan_output_can_be_printed_or_saved(spark, run, data_dir, tmp_path):
    assert "raw_json" in run(f"run silver_latest_ingested {data_dir}")
    run(f"run bronze_latest_ingested {data_dir} --save @latest")
    assert spark.read.parquet(str(tmp_path / "latest")).count() == 5
    run(f"run dedupe_silver {data_dir} --output @deduped")
    assert "copies" in run("show @deduped")
    with pytest.raises(SystemExit, match="--save"):
        run(f"run bronze_preview {data_dir} --output @nowhere")


@pytest.mark.parametrize(
    ("words", "trigger"),
    [
        ([], PROCESSING_TIME_TRIGGER),
        (["--once"], AVAILABLE_NOW_TRIGGER),
        (["--every", "1 minute"], every("1 minute")),
    ],
)
def test_parses_trigger_options(words, trigger):
    assert (
        build_parser().parse_args(["files-to-bronze", "a", "b", "c", *words]).trigger
        == trigger
    )


def test_help_describes_every_plan(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    output = capsys.readouterr().out
    assert all(
        name in output and plan.__doc__ in output for name, plan in all_plans().items()
    )
