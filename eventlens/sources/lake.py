"""Readers for the Parquet data lake of enriched events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventlens import schemas
from eventlens.sources import folders


class EmptyLakeError(FileNotFoundError):
    """Raised when the lake folder is missing or contains no data files."""


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """Read all committed events. A folder containing only streaming metadata counts as empty."""
    lake = folders.read_output(spark, path, schemas.LAKE_SCHEMA)
    if not _has_files(lake):
        raise EmptyLakeError(
            f"The lake at {path} has no data files. Run the enrichment job first."
        )
    return lake


def read_days(
    spark: SparkSession, path: str, start_date: date, end_date: date
) -> DataFrame:
    """Read the events in an inclusive date range from a compacted lake, pruning all other partitions."""
    names = folders.list_visible_names(spark, path)
    if not names or not all(name.startswith("event_date=") for name in names):
        raise ValueError(
            f"There is no lake partitioned by day at {path}. Run the compaction job first."
        )
    lake = spark.read.schema(f"{schemas.LAKE_SCHEMA}, event_date DATE").parquet(path)
    return lake.where(lake["event_date"].between(start_date, end_date)).drop(
        "event_date"
    )


def stream_lake(spark: SparkSession, path: str) -> DataFrame:
    """Stream events from the lake as their batches are committed."""
    return spark.readStream.schema(schemas.LAKE_SCHEMA).parquet(path)


def _has_files(lake: DataFrame) -> bool:
    # `DataFrame.inputFiles` would copy every path into Python, with one Py4J call per path.
    return len(lake._jdf.inputFiles()) > 0
