"""Readers for a folder of named Parquet tables, where ``<name>.parquet`` is a file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.schemas import TABLE_SCHEMAS
from eventlens.sources.folders import read_folder, stream_folder
from eventlens.sources.log import FolderLog

BATCH_BYTES_PER_CORE = 128 * 2**20


def table_path(tables_dir: str, name: str) -> str:
    return f"{str(tables_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_folder(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in names]


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream the table's files with no batch size limit."""
    return stream_folder(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name])


def table_log(tables_dir: str, max_batch_bytes: int | None = None) -> FolderLog:
    """Open the ``event_log`` table as a ``FolderLog``."""
    return FolderLog(table_path(tables_dir, "event_log"), max_batch_bytes)


def batch_bytes(spark: SparkSession) -> int:
    """Return a batch size limit in bytes that gives each core about one full task."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
