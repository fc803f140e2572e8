"""Maintenance queries for the lake, catalog and document store."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.jobs import maintenance
from eventlens.operators import catalog
from eventlens.operators.documents import reconcile_stores
from eventlens.session import new_scratch_path
from eventlens.sources.catalog import read_catalog, write_catalog
from eventlens.sources.documents import FolderStore
from eventlens.sources.tables import read_table, read_tables, table_path


def window_counts_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert ten-second window counts for the full lake and return the resulting table."""
    lake_path = table_path(tables_dir, "event_lake")
    return maintenance.backfill_window_counts(
        spark, lake_path, new_scratch_path(spark, "counts")
    )


def lake_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the lake into a small number of files partitioned by day and read it back."""
    return maintenance.compact_lake(
        spark, table_path(tables_dir, "event_lake"), new_scratch_path(spark, "lake")
    )


def lake_recategorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the lake using the current catalog and report the category changes."""
    lake_path = table_path(tables_dir, "event_lake")
    products = read_table(spark, tables_dir, "product_catalog")
    return maintenance.recategorize_lake(
        spark, lake_path, products, new_scratch_path(spark, "lake")
    )


def catalog_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip the catalog through a JSON array file and return each product's status."""
    path = new_scratch_path(spark, "catalog")
    write_catalog(read_table(spark, tables_dir, "product_catalog"), path)
    return catalog.get_catalog_status(read_catalog(spark, path))


def catalog_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find products that appear in events but are missing from the catalog."""
    lake, products = read_tables(spark, tables_dir, "event_lake", "product_catalog")
    return catalog.find_catalog_gaps(lake, products)


def store_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the lake with the document store by day."""
    return reconcile_stores(
        *read_tables(spark, tables_dir, "event_lake", "event_documents")
    )


def document_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the document collection and return the remaining documents."""
    source = FolderStore(table_path(tables_dir, "event_documents"), "parquet")
    return maintenance.deduplicate_documents(
        spark, source, FolderStore(new_scratch_path(spark, "documents"))
    )
