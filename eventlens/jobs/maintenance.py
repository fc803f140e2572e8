"""Maintenance jobs for the lake, the window counts and the document store. No job modifies its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from eventlens.functions.times import DAY, utc_date
from eventlens.operators import catalog, documents
from eventlens.operators.events import flatten_window
from eventlens.operators.reports import windowed_counts
from eventlens.session import materialize
from eventlens.sources import folders
from eventlens.sources.documents import DocumentStore, FolderStore
from eventlens.sources.keyed_table import KeyedTable, partition_by_period
from eventlens.sources.lake import read_lake
from eventlens.sources.log import EventLog, FolderLog

WINDOW_COUNTS_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, event_type STRING, category STRING, event_count BIGINT"
ROWS_PER_FILE = 10_000_000


def compact_lake(
    spark: SparkSession,
    lake_path: str,
    output_path: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Overwrite ``output_path`` with the compacted lake, partitioned by ``event_date``, and return the new table."""
    folders.require_disjoint_paths(spark, lake_path, output_path)
    events = read_lake(spark, lake_path).select(
        utc_date("event_time").alias("event_date"), "*"
    )
    # Rebalancing gives each small date partition one file and splits large ones across as many tasks as needed.
    writer = events.hint("rebalance", "event_date").write.partitionBy("event_date")
    with folders.replacing(spark, output_path, "compaction"):
        writer.save(
            output_path,
            "parquet",
            "overwrite",
            maxRecordsPerFile=rows_per_file,
            partitionOverwriteMode="static",
        )
    compacted = (
        spark.read.schema(events.schema).parquet(output_path).select(*events.columns)
    )
    rows_read = events.count()
    rows_written = compacted.count()
    if rows_read != rows_written:
        raise RuntimeError(
            f"Read {rows_read} rows from {lake_path}, but {output_path} holds {rows_written}"
        )
    return compacted


def recategorize_lake(
    spark: SparkSession, lake_path: str, products: DataFrame, output_path: str
) -> DataFrame:
    """Write a new lake with the current catalog's categories, and return a summary of the category changes."""
    folders.require_disjoint_paths(spark, lake_path, output_path)
    events = read_lake(spark, lake_path)
    folders.create_table(catalog.recategorize_events(events, products), output_path)
    return catalog.summarize_category_changes(events, products)


def backfill_window_counts(
    spark: SparkSession, lake_path: str, counts_path: str
) -> DataFrame:
    """Upsert ten-second window counts for the whole lake, including late events, and return the updated table."""
    table = KeyedTable(
        spark,
        counts_path,
        ("window_start", "event_type", "category"),
        partition_by_period("window_start", DAY),
    )
    table.upsert(flatten_window(windowed_counts(read_lake(spark, lake_path))))
    return folders.read_output(spark, counts_path, WINDOW_COUNTS_SCHEMA)


def deduplicate_documents(
    spark: SparkSession, source: DocumentStore, target: DocumentStore
) -> DataFrame:
    """Write deduplicated documents to the new store ``target``, and return them with a ``copies`` column."""
    if isinstance(source, FolderStore) and isinstance(target, FolderStore):
        folders.require_disjoint_paths(spark, source.path, target.path)
    deduplicated = materialize(documents.drop_copies(source.read(spark)))
    target.create(deduplicated.drop("copies"))
    return deduplicated


def quarantine_rejects(
    spark: SparkSession, log: EventLog, output_path: str
) -> DataFrame:
    """Write rejected messages with their raw payloads to a new table, and return them with payload sizes instead."""
    if isinstance(log, FolderLog):
        folders.require_disjoint_paths(spark, log.path, output_path)
    _, rejects = documents.split_rejects(documents.conform_events(log.read(spark)))
    return (
        folders.create_table(rejects, output_path)
        .withColumn("payload_bytes", octet_length("payload"))
        .drop("payload")
    )
