"""Schemas and reader for the corpus tables. Each table is a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.sources.folders import read_folder
from eventlens.sources.tables import table_path

CORPUS_TABLES = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_folder(spark, table_path(tables_dir, name), CORPUS_TABLES[name])
