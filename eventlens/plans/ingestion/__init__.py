"""Queries that ingest events into the log and load them into the lake, document store and window counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from eventlens import schemas
from eventlens.jobs import consuming, publishing
from eventlens.jobs.end_to_end import run_sources_to_revenue
from eventlens.jobs.enrichment import run_enrichment
from eventlens.jobs.layout import DataFolder
from eventlens.operators import documents, events
from eventlens.operators.intake import with_string_fields
from eventlens.operators.time_range import TimeRange
from eventlens.session import new_scratch_path
from eventlens.sources.catalog import write_catalog
from eventlens.sources.documents import FolderStore
from eventlens.sources.folders import read_output
from eventlens.sources.lake import stream_lake
from eventlens.sources.log import FolderLog
from eventlens.sources.tables import batch_bytes, read_table, stream_table, table_log
from eventlens.streaming.consumer import STORED_DOCUMENTS_SCHEMA
from eventlens.streaming.enrichment import (
    WINDOW_COUNTS,
    write_lake,
    write_window_counts,
)
from eventlens.streaming.replay import Replay, run_to_completion
from eventlens.streaming.runner import Runner


def stream_enrich_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse and enrich the full log with the main streaming job and return the resulting lake."""
    folder = DataFolder(new_scratch_path(spark, "enrichment"))
    write_catalog(
        read_table(spark, tables_dir, "product_catalog"), folder.path("catalog")
    )
    log = table_log(tables_dir, batch_bytes(spark))
    store = FolderStore(folder.path("documents"))
    run_enrichment(spark, log, folder.path("catalog"), store, folder, drain=True)
    return read_output(spark, folder.lake, schemas.LAKE_SCHEMA)


def consume_and_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the full log and return the stored documents with their source partition and offset."""
    folder = DataFolder(new_scratch_path(spark, "consumer"))
    log = table_log(tables_dir, batch_bytes(spark))
    store = FolderStore(folder.path("documents"))
    consuming.run_consumer(spark, log, store, folder, from_start=True, drain=True)
    return read_output(
        spark, store.path, STORED_DOCUMENTS_SCHEMA, store.file_format
    ).drop("document_id")


def upload_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the bulk loader on the uploaded files and return the published messages."""
    folder = DataFolder(new_scratch_path(spark, "uploads"))
    files = read_table(spark, tables_dir, "upload_files")
    messages = publishing.publish_files(files, FolderLog(folder.log), folder)
    return with_string_fields(
        messages, **{name: name for name in schemas.TEXT_FIELDS}, time_text="timestamp"
    )


def push_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward pushed request bodies to the log and return the outcome of each request."""
    requests = stream_table(spark, tables_dir, "pushed_requests")
    log = FolderLog(new_scratch_path(spark, "log"))
    outcomes = run_to_completion(
        publishing.ingest_pushed, publishing.OUTCOMES_SCHEMA, requests, log
    )
    return with_string_fields(
        outcomes, event_type="event_type", product_id="product_id"
    )


def publish_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the lake's events to a new log and return its messages."""
    folder = DataFolder(new_scratch_path(spark, "publishing"))
    log = FolderLog(folder.log)
    publishing.publish_events(
        read_table(spark, tables_dir, "event_lake"), log, folder.oversized
    )
    return log.read(spark).select(col("payload").cast("string").alias("message"))


def sources_to_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest live messages, uploaded files and pushed requests into one log and compute revenue by category."""
    live_messages = table_log(tables_dir).stream(spark)
    files, requests = (
        stream_table(spark, tables_dir, name)
        for name in ("upload_files", "pushed_requests")
    )
    folder = DataFolder(new_scratch_path(spark, "sources-to-revenue"))
    return run_sources_to_revenue(
        live_messages,
        files,
        requests,
        read_table(spark, tables_dir, "product_catalog"),
        folder,
    )


def stream_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return finalized ten-second window counts with the full log available at startup, so no events are late."""
    return _run_window_counts(spark, tables_dir, table_log(tables_dir).stream(spark))


def stream_window_counts_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return finalized ten-second window counts after restarting the stream halfway through the log."""
    stopped_at = _log_midpoint_micros(spark, tables_dir)
    return _run_window_counts(
        spark,
        tables_dir,
        Replay(table_log(tables_dir).read(spark), "appended_at", [stopped_at]),
    )


def tail_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the decoded messages received by a consumer that subscribes halfway through the log."""
    log = table_log(tables_dir, batch_bytes(spark))
    folder = DataFolder(new_scratch_path(spark, "tail"))
    subscribed_at = _log_midpoint_micros(spark, tables_dir)
    consuming.run_tail(
        spark,
        log,
        folder.path("tail"),
        folder.runner("tail", drain=True),
        subscribed_at,
    )
    return read_output(spark, folder.path("tail"), consuming.DECODED_SCHEMA)


def parse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each log message into a typed event with its partition and offset, preserving fractional prices."""
    parsed = events.with_event_time(
        events.parse_events(table_log(tables_dir).read(spark))
    )
    return parsed.select(
        "log_partition", "log_offset", *schemas.TEXT_FIELDS, "event_time", "price"
    )


def enrich_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert the full log to enriched lake rows in one batch, as when rebuilding the lake."""
    return events.to_lake_events(
        table_log(tables_dir).read(spark),
        read_table(spark, tables_dir, "product_catalog"),
    )


def conform_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry-run the consumer and return the documents it would store, with their IDs."""
    valid_documents, _ = documents.split_rejects(
        documents.conform_events(table_log(tables_dir).read(spark))
    )
    return valid_documents


def _log_midpoint_micros(spark: SparkSession, tables_dir: str) -> int:
    return TimeRange.of(
        read_table(spark, tables_dir, "event_log"), "appended_at"
    ).micros_at(0.5)


def _run_window_counts(
    spark: SparkSession, tables_dir: str, log: DataFrame | Replay
) -> DataFrame:
    catalog = read_table(spark, tables_dir, "product_catalog")
    lake_path = new_scratch_path(spark, "lake")

    def start_query(
        messages: DataFrame, output_path: str, runner: Runner
    ) -> StreamingQuery:
        # As in the enrichment job, join the catalog in a stateless query so Spark can split skewed product keys.
        write_lake(
            events.to_lake_events(messages, catalog), lake_path, runner.child("lake")
        ).awaitTermination()
        return write_window_counts(
            stream_lake(spark, lake_path), output_path, runner.child("window_counts")
        )

    return events.flatten_window(run_to_completion(start_query, WINDOW_COUNTS, log))
