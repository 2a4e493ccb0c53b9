"""Command-line interface. Spark settings and packages come from ``spark-submit`` or ``--conf``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from roomtide.functions.rules import DEFAULT_RANGES, Rules
from roomtide.maintenance.backfill import backfill_bronze, merge_archive
from roomtide.maintenance.compaction import TARGET_FILE_BYTES, compact
from roomtide.maintenance.erasure import erase
from roomtide.maintenance.nightly import run_nightly_maintenance
from roomtide.maintenance.retention import expire_readings
from roomtide.operators.reads import read_latest_ingested, preview
from roomtide.operators.validation import finite_readings
from roomtide.plans.index import all_plans
from roomtide.schemas import SAMPLE
from roomtide.session import build_session
from roomtide.sources.checkpoints import (
    AVAILABLE_NOW_TRIGGER,
    PROCESSING_TIME_TRIGGER,
    every,
)
from roomtide.sources.connectors import DELTA_SETTINGS
from roomtide.sources.landing import read_landing_files
from roomtide.sources.tables import AppendTable, bronze_table, read_table
from roomtide.sources.topics import SENSOR_TOPIC, FolderTopic, KafkaTopic, Topic
from roomtide.sources.versioned import VersionedTable
from roomtide.streaming import alarms, dedupe, enrich, ingest, merges, sessions, windows
from roomtide.streaming.anomalies import fit_profiles, start_anomaly_scores
from roomtide.streaming.feeds import DEFAULT_LATENESS, LatenessTolerance
from roomtide.streaming.gold import start_all_layers
from roomtide.streaming.monitor import monitor_queries
from roomtide.streaming.publish import (
    publish_samples,
    start_migration,
    start_publishing,
)

log = logging.getLogger(__name__)

STREAMING_JOBS = {
    "dedupe": dedupe.start_dedupe,
    "window-rollup": windows.start_window_rollup,
    "sliding-co2": windows.start_sliding_co2,
    "sessions": sessions.start_device_sessions,
    "current-state": merges.start_current_state,
    "co2-alarms": alarms.start_co2_alarms,
}


def files_to_bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream a landing folder of JSON-lines files into Bronze."""
    paths = args.folder, args.table, args.checkpoint
    settings = _ingest_settings(args) | dict(args.option)
    if args.reprocess:
        query, table, checkpoint = ingest.start_reprocessing(spark, *paths, **settings)
        print(f"Reprocessing into {table} with checkpoint {checkpoint}")
    else:
        query = ingest.start_files_to_bronze(spark, *paths, **settings)
    monitor_queries(query)


def messages_to_silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream a topic into Silver."""
    start_query = ingest.start_messages_to_silver
    if args.quarantine:
        start_query = ingest.start_silver_with_quarantine
    monitor_queries(
        start_query(
            spark,
            _build_consumer_topic(args),
            args.table,
            args.checkpoint,
            **_ingest_settings(args),
        )
    )


def all_layers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream files into Bronze, a topic into Silver, and both into an hourly Gold table."""
    inputs = (args.folder, _build_consumer_topic(args))
    outputs = (args.table, args.checkpoint)
    monitor_queries(
        *start_all_layers(
            spark, *inputs, *outputs, trigger=args.trigger, rules=_build_rules(args)
        )
    )


def readmit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Revalidate quarantined messages against relaxed rules and write those that pass."""
    quarantine = ingest.ScreenedTables.at(args.screened, args.format).quarantine
    settings = {"rules": _build_rules(args), "trigger": args.trigger}
    monitor_queries(
        ingest.start_quarantine_replay(
            spark, quarantine, args.table, args.checkpoint, **settings
        )
    )


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from a topic."""
    lateness = LatenessTolerance(args.tolerance)
    settings = {
        "trigger": args.trigger,
        "lateness": lateness,
        "rules": _build_rules(args),
    }
    monitor_queries(
        STREAMING_JOBS[args.job](
            spark, _build_consumer_topic(args), args.table, args.checkpoint, **settings
        )
    )


def enrich_readings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream a topic into a table, enriched with device metadata from a Parquet registry."""
    sources = _build_consumer_topic(args), spark.read.parquet(args.registry)
    settings = _ingest_settings(args)
    monitor_queries(
        enrich.start_enrichment(
            spark, *sources, args.table, args.checkpoint, **settings
        )
    )


def learn(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and save each sensor's daily baseline profile from an archive of wire records."""
    fit_profiles(
        finite_readings(_read_archive(spark, args), _build_rules(args)), args.table
    )


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream a topic into a table, scoring each reading against stored profiles."""
    paths = args.profiles, args.table, args.checkpoint
    monitor_queries(
        start_anomaly_scores(
            spark, _build_consumer_topic(args), *paths, **_ingest_settings(args)
        )
    )


def summarise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a daily summary from Bronze."""
    bronze = bronze_table(args.bronze, args.format)
    paths = (args.table, args.checkpoint)
    monitor_queries(
        merges.start_daily_summary(spark, bronze, *paths, trigger=args.trigger)
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a Parquet table of samples to a topic, in batch or streaming mode."""
    if args.follow:
        samples = AppendTable(args.samples, SAMPLE).read_stream(spark)
        monitor_queries(
            start_publishing(
                samples, _build_topic(args), args.follow, trigger=args.trigger
            )
        )
    else:
        publish_samples(spark.read.parquet(args.samples), _build_topic(args))


def migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a topic to another from the earliest offset, rekeyed by each payload's device ID."""
    source = _build_topic(args, start="earliest")
    if args.to_kafka:
        destination = KafkaTopic(
            args.to_kafka, args.new_topic, options=dict(args.option)
        )
    else:
        destination = FolderTopic(
            args.to_log, args.new_topic, partitions=args.partitions
        )
    monitor_queries(
        start_migration(
            spark, source, destination, args.checkpoint, trigger=args.trigger
        )
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append an archive of wire records to Bronze in one batch."""
    backfill_bronze(
        _read_archive(spark, args),
        bronze_table(args.table, args.format),
        _build_rules(args),
    )


def compact_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a compacted, date-partitioned table from Bronze."""
    compact(spark, bronze_table(args.bronze, args.format), args.table, args.file_bytes)


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert an archive of wire records into a date-partitioned table."""
    merge_archive(_read_archive(spark, args), args.table, _build_rules(args)).groupBy(
        "action"
    ).count().show()


def expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace old readings in a date-partitioned table with hourly summaries."""
    expire_readings(spark, args.table, args.summary, args.before)


def nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge an archive into a date-partitioned table, expire old readings, and compact the rest."""
    archive = _read_archive(spark, args)
    rules = _build_rules(args)
    run_nightly_maintenance(
        archive, args.table, args.summary, args.before, rules, args.file_bytes
    )


def erase_devices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase a Parquet list of devices from date-partitioned tables; print the folders to remove."""
    for erasure in erase(spark.read.parquet(args.devices), args.tables):
        log.info(
            "%d rows have been erased from %s", erasure.erased_rows, erasure.table.path
        )
        for folder in erasure.stale_folders:
            print(folder)


def list_obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders of a versioned table that are safe to remove. Nothing is deleted."""
    for folder in VersionedTable.open(spark, args.table).obsolete_folders(args.keep):
        print(folder)


def show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print rows of any table that these jobs write."""
    table = read_table(spark, args.table, args.format, args.route)
    preview_rows = (
        read_latest_ingested(table, args.rows)
        if args.latest
        else preview(table, args.rows)
    )
    preview_rows.show(args.rows, truncate=False)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined plan on a data folder."""
    plan = all_plans()[args.plan]
    if args.output and "output" not in inspect.signature(plan).parameters:
        raise SystemExit(
            f"{args.plan} writes no tables of its own; use --save to keep its result"
        )
    result = plan(
        spark, args.data_dir, **({"output": args.output} if args.output else {})
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _build_rules(args: argparse.Namespace) -> Rules:
    return Rules(DEFAULT_RANGES | dict(args.range), tuple(args.time_pattern))


def _ingest_settings(args: argparse.Namespace) -> dict:
    return {
        "trigger": args.trigger,
        "table_format": args.format,
        "rules": _build_rules(args),
    }


def _build_topic(args: argparse.Namespace, **consumer_settings) -> Topic:
    topic_cls = KafkaTopic if args.kafka else FolderTopic
    return topic_cls(
        args.kafka or args.log,
        args.topic,
        options=dict(args.option),
        **consumer_settings,
    )


def _build_consumer_topic(args: argparse.Namespace) -> Topic:
    return _build_topic(
        args, start=args.start, fail_on_data_loss=args.fail_on_data_loss
    )


def _read_archive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        read_landing_files(spark, args.archive)
        if args.json
        else spark.read.parquet(args.archive)
    )


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_range(text: str) -> tuple[str, tuple[float, float]]:
    name, bounds = _parse_setting(text)
    low, high = map(float, bounds.split(":"))
    return name, (low, high)


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _add_format_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--format", choices=["parquet", "delta"], default="parquet")


def _add_rule_args(parser: argparse.ArgumentParser) -> None:
    help_text = "a further Spark datetime pattern to accept; may be repeated"
    parser.add_argument("--time-pattern", action="append", default=[], help=help_text)
    help_text = "TYPE=LOW:HIGH, the plausible values of a type; may be repeated"
    parser.add_argument(
        "--range", type=_parse_range, action="append", default=[], help=help_text
    )


def _add_option_args(parser: argparse.ArgumentParser) -> None:
    help_text = "NAME=VALUE for Spark's connector, such as maxFilesPerTrigger=500; may be repeated"
    parser.add_argument(
        "--option", type=_parse_setting, action="append", default=[], help=help_text
    )


def _add_archive_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("archive", help="a Parquet table of wire records")
    parser.add_argument("table")
    parser.add_argument(
        "--json", action="store_true", help="the archive is JSON-lines files"
    )


def _add_topic_args(parser: argparse.ArgumentParser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--kafka", metavar="SERVERS", help="the broker's bootstrap servers"
    )
    backend_group.add_argument(
        "--log", metavar="PATH", help="a Parquet log in place of a broker"
    )
    parser.add_argument("--topic", default=SENSOR_TOPIC)
    _add_option_args(parser)


def _add_consumer_args(parser: argparse.ArgumentParser) -> None:
    _add_topic_args(parser)
    help_text = "where a new checkpoint begins; latest skips the backlog"
    parser.add_argument(
        "--start", choices=["latest", "earliest"], default="latest", help=help_text
    )
    help_text = "stop if unread messages have expired"
    parser.add_argument("--fail-on-data-loss", action="store_true", help=help_text)


def _add_lateness_args(parser: argparse.ArgumentParser) -> None:
    help_text = "seconds that a reading's time may differ from its message's"
    parser.add_argument(
        "--tolerance", type=int, default=DEFAULT_LATENESS.tolerance_s, help=help_text
    )


def _add_stream_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("table")
    parser.add_argument("checkpoint")
    _add_trigger_args(parser)


def _add_trigger_args(parser: argparse.ArgumentParser) -> None:
    trigger_group = parser.add_mutually_exclusive_group()
    once_kwargs = {"action": "store_const", "const": AVAILABLE_NOW_TRIGGER}
    trigger_group.add_argument(
        "--once", dest="trigger", help="stop when caught up", **once_kwargs
    )
    trigger_group.add_argument(
        "--every", dest="trigger", type=every, help="such as '1 minute'"
    )
    parser.set_defaults(trigger=PROCESSING_TIME_TRIGGER)


def _add_expiry_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("summary")
    parser.add_argument(
        "before", type=_parse_utc_time, help="an ISO date or time, UTC unless it says"
    )


def _add_file_size_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="target size"
    )


def _add_row_limit_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=20, help="how many rows to print")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roomtide", description="Sensor telemetry on Spark."
    )
    help_text = "NAME=VALUE for the Spark session, such as spark.jars.packages=...; may be repeated"
    parser.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], help=help_text
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name, handler, *arguments, **parser_kwargs
    ) -> argparse.ArgumentParser:
        """Add a subcommand. Each argument is a positional name or a function that adds arguments."""
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **parser_kwargs
        )
        sub.set_defaults(action=handler)
        for argument in arguments:
            if callable(argument):
                argument(sub)
            else:
                sub.add_argument(argument)
        return sub

    ingest_args = _add_stream_args, _add_format_args, _add_rule_args
    sub = add_command(
        "files-to-bronze", files_to_bronze, "folder", _add_option_args, *ingest_args
    )
    sub.add_argument(
        "--reprocess", action="store_true", help="read all again, into a new table"
    )

    sub = add_command(
        "messages-to-silver", messages_to_silver, _add_consumer_args, *ingest_args
    )
    sub.add_argument(
        "--quarantine", action="store_true", help="also keep rejected messages"
    )

    add_command(
        "all-layers",
        all_layers,
        "folder",
        _add_consumer_args,
        _add_stream_args,
        _add_rule_args,
    )
    add_command("readmit", readmit, "screened", *ingest_args)

    sub = add_command(
        "follow", follow, _add_consumer_args, _add_lateness_args, _add_rule_args
    )
    sub.add_argument("job", choices=STREAMING_JOBS)
    _add_stream_args(sub)

    add_command("enrich", enrich_readings, "registry", _add_consumer_args, *ingest_args)
    add_command("learn-profiles", learn, _add_archive_args, _add_rule_args)
    add_command("score", score, "profiles", _add_consumer_args, *ingest_args)
    add_command("summarise", summarise, "bronze", _add_stream_args, _add_format_args)

    sub = add_command("publish", publish, "samples", _add_topic_args, _add_trigger_args)
    sub.add_argument(
        "--follow", metavar="CHECKPOINT", help="publish new files until stopped"
    )

    sub = add_command(
        "migrate",
        migrate,
        "new_topic",
        "checkpoint",
        _add_topic_args,
        _add_trigger_args,
    )
    destination_group = sub.add_mutually_exclusive_group(required=True)
    destination_group.add_argument(
        "--to-kafka", metavar="SERVERS", help="the broker that has the new topic"
    )
    destination_group.add_argument(
        "--to-log", metavar="PATH", help="a Parquet log for the new topic"
    )
    sub.add_argument(
        "--partitions", type=int, default=12, help="of a new topic in a log"
    )

    add_command(
        "backfill", backfill, _add_archive_args, _add_format_args, _add_rule_args
    )
    add_command(
        "compact",
        compact_table,
        "bronze",
        "table",
        _add_format_args,
        _add_file_size_args,
    )
    add_command("merge", merge, _add_archive_args, _add_rule_args)
    add_command("expire", expire, "table", _add_expiry_args)
    add_command(
        "nightly",
        nightly,
        _add_archive_args,
        _add_expiry_args,
        _add_rule_args,
        _add_file_size_args,
    )

    sub = add_command("erase", erase_devices, "devices")
    sub.add_argument("tables", nargs="+")

    sub = add_command("list-obsolete", list_obsolete, "table")
    sub.add_argument(
        "--keep", type=int, default=100, help="how many versions stay readable"
    )

    sub = add_command("show", show, "table", _add_format_args, _add_row_limit_args)
    sub.add_argument(
        "--latest", action="store_true", help="the most recently ingested rows"
    )
    sub.add_argument(
        "--route", help="one of several tables at the path, such as quarantine"
    )

    plans = all_plans()
    plans_help = "\n".join(
        f"{name}\n    {inspect.getdoc(plan)}" for name, plan in plans.items()
    )
    parser_kwargs = {
        "epilog": plans_help,
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }
    sub = add_command("run", run, _add_row_limit_args, **parser_kwargs)
    sub.add_argument(
        "plan", choices=plans, metavar="plan", help="one of those listed below"
    )
    sub.add_argument("data_dir")
    sub.add_argument(
        "--save", metavar="PATH", help="write the result as a new Parquet table"
    )
    sub.add_argument(
        "--output", metavar="PATH", help="keep the plan's tables and checkpoints here"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("roomtide").setLevel(logging.INFO)
    format_settings = DELTA_SETTINGS if vars(args).get("format") == "delta" else {}
    args.action(build_session(settings=format_settings | dict(args.conf)), args)
