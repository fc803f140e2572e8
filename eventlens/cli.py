"""Run a job or a named query. ``python -m eventlens COMMAND --help`` lists a command's options."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from eventlens import schemas
from eventlens.jobs import advising, consuming, maintenance, publishing, reporting
from eventlens.jobs.end_to_end import run_sources_to_revenue
from eventlens.jobs.enrichment import run_enrichment
from eventlens.jobs.layout import DataFolder
from eventlens.jobs.monitoring import MONITORS, Inputs, run_monitor
from eventlens.jobs.telemetry import Telemetry
from eventlens.operators.signals import (
    DEFAULT_METRIC_NAMES,
    DEFAULT_SIGNAL_CONFIG,
    SCRAPE_SECONDS,
    Metrics,
    Ranges,
)
from eventlens.plans.registry import get_named_queries
from eventlens.policy import DEPLOYED_POLICY, CpuPolicy, Policy
from eventlens.session import session_builder
from eventlens.sources.catalog import read_catalog
from eventlens.sources.documents import open_store
from eventlens.sources.folders import (
    read_folder,
    require_disjoint_paths,
    require_shared_path,
    stream_folder,
)
from eventlens.sources.lake import EmptyLakeError, read_lake
from eventlens.sources.log import EventLog, open_log
from eventlens.sources.tables import table_path
from eventlens.sources.uploads import read_event_files, stream_event_files
from eventlens.streaming.telemetry import DEFAULT_SERVICE

# Each option has the same meaning in every command that accepts it.
SHARED_OPTIONS = {
    "--data-dir": dict(
        type=DataFolder,
        default="data",
        help="folder for outputs and checkpoints (default: data)",
    ),
    "--log": dict(
        required=True, help="the event log: kafka://host:port/topic, or a folder"
    ),
    "--batch-messages": dict(
        type=int,
        default=1_000_000,
        help="most messages that a batch takes from a topic",
    ),
    "--batch-bytes": dict(
        type=int, default=2**30, help="most bytes that a batch takes from a folder"
    ),
    "--max-message-bytes": dict(
        type=int,
        help="the log's largest message; larger ones go to the table oversized",
    ),
    "--group": dict(
        default=consuming.DEFAULT_CONSUMER_GROUP,
        help="consumer group; each resumes from its own position",
    ),
    "--from-start": dict(
        action="store_true",
        help="start a new group at the earliest message, not at the end",
    ),
    "--drain": dict(
        action="store_true",
        help="stop once the input that is waiting has been processed",
    ),
    "--store": dict(
        type=open_store,
        required=True,
        help="mongodb://host:port/database.collection, or a JSON folder",
    ),
    "--target": dict(
        type=open_store, required=True, help="a new collection or JSON folder"
    ),
    "--deliveries": dict(
        help="Parquet folder in which to record every receipt, for the telemetry jobs"
    ),
    "--catalog": dict(
        required=True, help="JSON array file of products and their categories"
    ),
    "--files": dict(required=True, help="folder of uploaded JSON array files"),
    "--landing": dict(
        required=True,
        help="folder of JSON lines with request_id, received_at and request_body",
    ),
    "--lake": dict(required=True, help="Parquet folder of enriched events"),
    "--ticks": dict(required=True, help="Parquet folder of scaler ticks"),
    "--runs": dict(required=True, help="Parquet folder of load-test runs"),
    "--samples": dict(required=True, help="Parquet folder of scraped metrics"),
    "--service": dict(
        default=DEFAULT_SERVICE, help="the service to report as (default: %(default)s)"
    ),
    "--sample-seconds": dict(
        type=int,
        default=SCRAPE_SECONDS,
        help="time between samples (default: %(default)s)",
    ),
    "--window": dict(
        default="10 seconds", help="length of a counting window (default: %(default)s)"
    ),
    "--lateness": dict(
        default="1 minute",
        help="how long a window waits for late events (default: %(default)s)",
    ),
    "--tables": dict(required=True, help="folder of <table>.parquet files or folders"),
    "--output": dict(required=True, help="folder to write"),
}


def _dataclass_options(defaults: object, prefix: str = "") -> dict[str, dict]:
    """Build a CLI option for each field of a dataclass."""
    return {
        f"--{prefix}{name}".replace("_", "-"): dict(
            type=type(value), default=value, help=f"default: {value}"
        )
        for name, value in asdict(defaults).items()
    }


POLICY_OPTIONS = _dataclass_options(DEPLOYED_POLICY)
METRIC_NAME_OPTIONS = _dataclass_options(DEFAULT_METRIC_NAMES, "metric_")
SIGNAL_RANGE_OPTIONS = _dataclass_options(DEFAULT_SIGNAL_CONFIG)
CPU_POLICY_OPTIONS = _dataclass_options(CpuPolicy())
SHARED_OPTIONS |= (
    POLICY_OPTIONS | METRIC_NAME_OPTIONS | SIGNAL_RANGE_OPTIONS | CPU_POLICY_OPTIONS
)
LOG_SOURCE_FLAGS = ("--log", "--batch-messages", "--batch-bytes")
LOG_TARGET_FLAGS = ("--log", "--max-message-bytes")
TELEMETRY_FLAGS = (
    "--tables",
    "--data-dir",
    "--drain",
    "--service",
    "--sample-seconds",
    *METRIC_NAME_OPTIONS,
)
OPTIONAL_LOG = dict(help="the event log, if it is not the table event_log")

Settings = TypeVar("Settings")
Command = Callable[[SparkSession, Namespace], None]

parser = argparse.ArgumentParser(
    prog="eventlens", description="Analytics for shop events and their streams."
)
_commands = parser.add_subparsers(required=True, metavar="COMMAND")


def command(*flags: str, **extra_options: dict) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the shared options in ``flags`` and its own ``extra_options``."""

    def register(handler: Command) -> Command:
        subparser = _commands.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        for flag in flags:
            subparser.add_argument(flag, **SHARED_OPTIONS[flag])
        for name, option in extra_options.items():
            subparser.add_argument(name if name == "name" else f"--{name}", **option)
        subparser.set_defaults(run=handler)
        return handler

    return register


@command(
    *LOG_SOURCE_FLAGS,
    "--catalog",
    "--store",
    "--window",
    "--lateness",
    "--data-dir",
    "--drain",
)
def enrich(spark: SparkSession, args: Namespace) -> None:
    """Parse and enrich log messages, writing to the lake, a document store and a windowed counts table."""
    log = _open_source_log(args)
    run_enrichment(
        spark,
        log,
        args.catalog,
        args.store,
        args.data_dir,
        args.drain,
        args.window,
        args.lateness,
    )


@command(
    "--data-dir",
    lake=dict(help="the lake, if it is not the data folder's"),
    days=dict(
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="only these days of a compacted lake",
    ),
)
def reports(spark: SparkSession, args: Namespace) -> None:
    """Print the lake's four reports and write them as CSV."""
    reporting.run_reports(
        spark, args.lake or args.data_dir.lake, args.data_dir.reports, args.days
    )


@command(
    *LOG_SOURCE_FLAGS,
    "--group",
    "--from-start",
    "--store",
    "--deliveries",
    "--data-dir",
    "--drain",
)
def consume(spark: SparkSession, args: Namespace) -> None:
    """Validate log messages, store the valid ones as documents and quarantine the rest."""
    log = _open_source_log(args)
    folder = args.data_dir
    consuming.run_consumer(
        spark,
        log,
        args.store,
        folder,
        args.group,
        args.from_start,
        args.drain,
        args.deliveries,
    )


@command(*LOG_SOURCE_FLAGS, "--group", "--output", "--data-dir", "--drain")
def tail(spark: SparkSession, args: Namespace) -> None:
    """Stream the log from the latest offset and append the decoded messages to a table."""
    consuming.run_tail(
        spark,
        _open_source_log(args),
        args.output,
        args.data_dir.runner(f"tails/{args.group}", args.drain),
    )


@command("--store", "--data-dir", "--drain")
def totals(spark: SparkSession, args: Namespace) -> None:
    """Publish event, purchase and revenue totals from the document store every five seconds."""
    reporting.run_totals(spark, args.store, args.data_dir, args.drain)


@command("--files", *LOG_TARGET_FLAGS, "--data-dir")
def upload(spark: SparkSession, args: Namespace) -> None:
    """Publish each element of the JSON array files in a folder, and record the files that are not arrays."""
    publishing.publish_files(
        read_event_files(spark, args.files), _open_target_log(args), args.data_dir
    )


@command("--landing", *LOG_TARGET_FLAGS, "--data-dir", "--drain")
def push(spark: SparkSession, args: Namespace) -> None:
    """Forward JSON request bodies to the log and record each request's outcome."""
    requests = stream_folder(spark, args.landing, schemas.REQUESTS_SCHEMA, "json")
    folder = args.data_dir
    runner = folder.runner("push", args.drain)
    publishing.ingest_pushed(
        requests, _open_target_log(args), folder.request_outcomes, runner
    ).awaitTermination()


@command("--lake", *LOG_TARGET_FLAGS, "--data-dir")
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a lake's events to the log in the producers' format."""
    result = publishing.publish_events(
        read_lake(spark, args.lake), _open_target_log(args), args.data_dir.oversized
    )
    print(f"sent {result.sent}, failed {result.failed}")


@command(*LOG_SOURCE_FLAGS, "--files", "--landing", "--catalog", "--data-dir")
def sources_to_revenue(spark: SparkSession, args: Namespace) -> None:
    """Ingest live messages, files and request bodies into one log, load the lake and build the revenue report."""
    live_messages = _open_source_log(args).stream(spark)
    files = stream_event_files(spark, args.files)
    requests = stream_folder(spark, args.landing, schemas.REQUESTS_SCHEMA, "json")
    run_sources_to_revenue(
        live_messages, files, requests, read_catalog(spark, args.catalog), args.data_dir
    ).show()


@command("--ticks", "--data-dir", "--drain", *POLICY_OPTIONS)
def advise(spark: SparkSession, args: Namespace) -> None:
    """Score each incoming tick's SLA risk and append the recommended replica count and six gauges."""
    advising.run_advice(
        stream_folder(spark, args.ticks, schemas.TICKS_SCHEMA),
        args.data_dir,
        _policy_from_args(args),
        args.drain,
    )


@command(
    "--samples",
    "--output",
    *POLICY_OPTIONS,
    *METRIC_NAME_OPTIONS,
    *SIGNAL_RANGE_OPTIONS,
)
def samples_to_advice(spark: SparkSession, args: Namespace) -> None:
    """Derive autoscaler signals from scraped metrics and write scaling recommendations."""
    require_disjoint_paths(spark, args.samples, args.output)
    samples = read_folder(spark, args.samples, schemas.SAMPLES_SCHEMA)
    advising.run_samples_to_advice(
        samples, args.output, _policy_from_args(args), *_signal_config_from_args(args)
    )


@command(
    "--samples",
    "--data-dir",
    "--drain",
    *POLICY_OPTIONS,
    *METRIC_NAME_OPTIONS,
    *SIGNAL_RANGE_OPTIONS,
)
def advise_from_samples(spark: SparkSession, args: Namespace) -> None:
    """Update a table of ticks and scaling recommendations as scraped metrics arrive."""
    samples = stream_folder(spark, args.samples, schemas.SAMPLES_SCHEMA)
    advising.run_advice_from_samples(
        samples,
        args.data_dir,
        _policy_from_args(args),
        *_signal_config_from_args(args),
        args.drain,
    )


@command(*TELEMETRY_FLAGS, log=OPTIONAL_LOG)
def export_metrics(spark: SparkSession, args: Namespace) -> None:
    """Export producer and consumer counters and the latency histogram as metric samples."""
    _build_telemetry(spark, args).export_metrics()


@command(*TELEMETRY_FLAGS, log=OPTIONAL_LOG)
def export_offsets(spark: SparkSession, args: Namespace) -> None:
    """Export log end offsets and consumer offsets, labelled with --metric-lag-group and --metric-lag-topic."""
    _build_telemetry(spark, args).export_offsets()


@command(*TELEMETRY_FLAGS, *POLICY_OPTIONS, *SIGNAL_RANGE_OPTIONS, log=OPTIONAL_LOG)
def log_to_advice(spark: SparkSession, args: Namespace) -> None:
    """Derive samples and offsets from sends, the log and deliveries, then compute ticks and scaling recommendations."""
    _build_telemetry(spark, args, _policy_from_args(args)).advise(
        _dataclass_from_args(DEFAULT_SIGNAL_CONFIG, args)
    )


@command(
    "--samples",
    "--output",
    *CPU_POLICY_OPTIONS,
    *METRIC_NAME_OPTIONS,
    *SIGNAL_RANGE_OPTIONS,
)
def baseline_advice(spark: SparkSession, args: Namespace) -> None:
    """Write baseline scaling recommendations based only on consumer CPU usage."""
    require_disjoint_paths(spark, args.samples, args.output)
    samples = read_folder(spark, args.samples, schemas.SAMPLES_SCHEMA)
    advising.run_baseline_advice(
        samples,
        args.output,
        _dataclass_from_args(CpuPolicy(), args),
        *_signal_config_from_args(args),
    )


@command("--runs", "--ticks", "--output")
def applied_scaling(spark: SparkSession, args: Namespace) -> None:
    """Write the observed scaling events, with the signals before and after each one."""
    runs, ticks = _read_load_tests(spark, args)
    advising.run_applied_scaling(ticks, runs, args.output)


@command("--runs", "--ticks", "--output")
def experiment_results(spark: SparkSession, args: Namespace) -> None:
    """Write the load test results as CSV."""
    reporting.run_experiment_results(*_read_load_tests(spark, args), args.output).show()


@command("--lake", "--output")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the lake into fewer files, partitioned by date."""
    maintenance.compact_lake(spark, args.lake, args.output)


@command("--lake", "--catalog", "--output")
def recategorize(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the lake using the current catalog and show the category changes."""
    category_changes = maintenance.recategorize_lake(
        spark, args.lake, read_catalog(spark, args.catalog), args.output
    )
    category_changes.where("changed").show()


@command("--lake", "--output")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Upsert the lake's ten-second window counts, including late events, into a table."""
    maintenance.backfill_window_counts(spark, args.lake, args.output)


@command("--store", "--target")
def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate a document store into a new collection."""
    maintenance.deduplicate_documents(spark, args.store, args.target)


@command("--log", "--output")
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write the log messages that cannot be stored, with their rejection reasons."""
    maintenance.quarantine_rejects(spark, open_log(args.log), args.output)


@command(
    *LOG_SOURCE_FLAGS[1:],
    "--tables",
    "--data-dir",
    "--drain",
    *POLICY_OPTIONS,
    name=dict(choices=sorted(MONITORS)),
    log=OPTIONAL_LOG,
)
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Keep a monitoring table up to date. Time-based monitors read a backlog in one batch, ignoring the batch size."""
    args.log = args.log or table_path(args.tables, "event_log")
    run_monitor(
        args.name,
        Inputs(spark, _open_source_log(args), args.tables, _policy_from_args(args)),
        args.data_dir,
        args.drain,
    )


@command(
    "--tables",
    name=dict(
        choices=sorted(get_named_queries()),
        metavar="NAME",
        help="a name that the command `queries` lists",
    ),
    output=dict(
        help="new Parquet folder for the result; without it, the first rows are shown"
    ),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of tables."""
    result = get_named_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


_commands.add_parser("queries", help="List the named queries.").set_defaults(run=None)


def main(argv: Sequence[str] | None = None) -> int:
    args = parser.parse_args(argv)
    if args.run is None:
        print(
            "\n".join(
                f"{name}: {query_fn.__doc__}"
                for name, query_fn in get_named_queries().items()
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("eventlens").setLevel(logging.INFO)
    try:
        spark = session_builder(f"eventlens {args.run.__name__}").getOrCreate()
        if "data_dir" in args:
            require_shared_path(spark, args.data_dir.root)
        args.run(spark, args)
    except (EmptyLakeError, FileExistsError, ValueError) as error:
        print(f"eventlens: {error}", file=sys.stderr)
        return 1
    return 0


def _open_source_log(args: Namespace) -> EventLog:
    return open_log(
        args.log, getattr(args, "group", None), args.batch_messages, args.batch_bytes
    )


def _open_target_log(args: Namespace) -> EventLog:
    return open_log(args.log, max_message_bytes=args.max_message_bytes)


def _read_load_tests(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    for source in (args.runs, args.ticks):
        require_disjoint_paths(spark, source, args.output)
    return read_folder(spark, args.runs, schemas.RUNS_SCHEMA), read_folder(
        spark, args.ticks, schemas.TICKS_SCHEMA
    )


def _build_telemetry(
    spark: SparkSession, args: Namespace, policy: Policy = DEPLOYED_POLICY
) -> Telemetry:
    inputs = Inputs(
        spark,
        open_log(args.log or table_path(args.tables, "event_log")),
        args.tables,
        policy,
    )
    metric_names = _dataclass_from_args(DEFAULT_METRIC_NAMES, args, "metric_")
    return Telemetry(
        inputs,
        args.data_dir,
        args.drain,
        args.service,
        args.sample_seconds,
        metric_names,
    )


def _dataclass_from_args(
    defaults: Settings, args: Namespace, prefix: str = ""
) -> Settings:
    """Return a copy of ``defaults`` populated with the parsed values of its ``_dataclass_options``."""
    return replace(
        defaults, **{name: getattr(args, prefix + name) for name in asdict(defaults)}
    )


def _policy_from_args(args: Namespace) -> Policy:
    return _dataclass_from_args(DEPLOYED_POLICY, args)


def _signal_config_from_args(args: Namespace) -> tuple[Metrics, Ranges]:
    return _dataclass_from_args(
        DEFAULT_METRIC_NAMES, args, "metric_"
    ), _dataclass_from_args(DEFAULT_SIGNAL_CONFIG, args)
