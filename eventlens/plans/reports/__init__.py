"""Batch and streaming reports on activity and revenue."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.jobs import reporting
from eventlens.jobs.layout import DataFolder
from eventlens.operators import reports
from eventlens.operators.events import flatten_window
from eventlens.session import new_scratch_path
from eventlens.sources.documents import FolderStore
from eventlens.sources.folders import read_output
from eventlens.sources.tables import (
    batch_bytes,
    read_table,
    read_tables,
    table_log,
    table_path,
)
from eventlens.streaming import totals
from eventlens.streaming.replay import run_to_completion


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute purchase revenue per catalog category from stored documents, preserving fractional prices."""
    documents, catalog = read_tables(
        spark, tables_dir, "event_documents", "product_catalog"
    )
    return reports.revenue_by_catalog_category(documents, catalog)


def batch_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch reporting job on the lake and return the union of its four reports."""
    return reporting.run_reports(
        spark, table_path(tables_dir, "event_lake"), new_scratch_path(spark, "reports")
    )


def running_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the totals job on the full document store and return the latest event, purchase and revenue totals."""
    folder = DataFolder(new_scratch_path(spark, "totals"))
    reporting.run_totals(
        spark,
        FolderStore(table_path(tables_dir, "event_documents"), "parquet"),
        folder,
        drain=True,
    )
    return read_output(spark, folder.totals, totals.TOTALS_SCHEMA)


def event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count lake events by event type."""
    return reports.event_counts(read_table(spark, tables_dir, "event_lake"))


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count lake events by category."""
    return reports.category_counts(read_table(spark, tables_dir, "event_lake"))


def activity_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count lake events per ten-minute window."""
    return flatten_window(
        reports.activity_by_window(read_table(spark, tables_dir, "event_lake"))
    )


def store_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the document store's event, purchase and revenue totals in one batch."""
    return reports.store_totals(read_table(spark, tables_dir, "event_documents"))


def activity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up events, distinct users and revenue by day, category and event type, with subtotals."""
    return reports.activity_rollup(read_table(spark, tables_dir, "event_lake"))


def daily_totals_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initialize daily totals per product from the lake, then merge in updates from the log."""
    messages = table_log(tables_dir, batch_bytes(spark)).stream(spark)
    lake = read_table(spark, tables_dir, "event_lake")
    return run_to_completion(
        totals.merge_daily_totals, totals.DAILY_TOTALS_SCHEMA, messages, lake
    )


def stream_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream revenue per category and ten-minute window, adding late purchases to their event-time window."""
    messages = table_log(tables_dir, batch_bytes(spark)).stream(spark)
    catalog = read_table(spark, tables_dir, "product_catalog")
    return run_to_completion(
        totals.category_revenue, totals.CATEGORY_REVENUE_SCHEMA, messages, catalog
    )


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    return reports.top_products(read_table(spark, tables_dir, "event_lake"))


def traffic_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find ten-minute windows in which traffic reaches five or ten times the preceding hour's rate."""
    return reports.traffic_bursts(read_table(spark, tables_dir, "event_lake"))


def distinct_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate daily and seven-day distinct user counts per category."""
    return reports.approx_distinct_users(read_table(spark, tables_dir, "event_lake"))
