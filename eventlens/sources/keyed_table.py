"""Upserts into a plain partitioned Parquet table, rewriting only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    pmod,
    unix_seconds,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from eventlens.functions.times import floor_time
from eventlens.session import cached
from eventlens.sources import folders

PARTITION_COLUMN = "part"
MERGED_FROM_COLUMN = "merged_from"


def partition_by_period(time_column: str, period_seconds: int) -> Column:
    """Return a partition expression that maps each timestamp to the start of its period in epoch seconds."""
    return unix_seconds(floor_time(time_column, period_seconds))


def partition_by_hash(key: str, num_partitions: int) -> Column:
    return pmod(xxhash64(key), lit(num_partitions))


class KeyedTable:
    """A plain Parquet table with one row per combination of ``keys``, including null keys.

    Incoming rows must also have unique keys, ``partition`` must depend only on the keys, and concurrent writers are
    not supported. Spark deletes a partition before overwriting it, so merged partitions are first staged in a hidden
    folder. Opening the table completes any interrupted overwrite.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], partition: Column
    ):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.partition = partition
        self._merged = f"{path}/_last_merge/partitions"
        if not all(
            name.startswith(f"{PARTITION_COLUMN}=")
            for name in folders.list_visible_names(spark, path)
        ):
            raise ValueError(
                f"{path} holds data that is not partitioned by '{PARTITION_COLUMN}', so it cannot be merged into"
            )
        if folders.exists(spark, f"{self._merged}/_pending"):
            self._apply(
                spark.read.parquet(self._merged)
                .withColumn(PARTITION_COLUMN, col(PARTITION_COLUMN).cast("string"))
                .schema
            )

    def create(self, df: DataFrame) -> bool:
        """Atomically create the table from ``df``. If it already exists, return False without evaluating ``df``."""
        if folders.exists(self.spark, self.path):
            return False
        staging = folders.staging_path(self.path)
        self._writer(self._placed(df)).parquet(staging)
        folders.move_path(self.spark, staging, self.path)
        return True

    def upsert(self, df: DataFrame, newest_by: str | None = None) -> None:
        """Replace stored rows that have matching keys and insert the remaining rows.

        If ``newest_by`` is set, keep the stored row when it has a greater value in that column.
        """
        key_conditions = [
            col(f"stored.{key}").eqNullSafe(col(f"new.{key}")) for key in self.keys
        ]

        def merge(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
            stored_df = stored_df.alias("stored")
            new_df = new_df.alias("new")
            if newest_by:
                is_stale = col(f"new.{newest_by}") < col(f"stored.{newest_by}")
                new_df = new_df.join(
                    stored_df, [*key_conditions, is_stale], "left_anti"
                )
            return stored_df.join(new_df, key_conditions, "left_anti").unionByName(
                new_df
            )

        self._merge(df, merge)

    def accumulate(self, df: DataFrame, batch_name: str) -> None:
        """Add the values in ``df`` to the stored totals, summing arrays element-wise.

        Each row records the last batch merged into its partition, so retrying the latest batch is idempotent,
        even if only some partitions were rewritten.
        """
        is_stored = col("is_stored")
        is_already_merged = bool_or(is_stored & (col(MERGED_FROM_COLUMN) == batch_name))
        batch_marker = lit(batch_name).alias(MERGED_FROM_COLUMN)

        def sum_column(name: str, dtype: str) -> Column:
            current, delta = (
                F.max(when(condition, col(name)))
                for condition in (is_stored, ~is_stored)
            )
            total = (
                zip_with(current, delta, lambda a, b: a + b)
                if dtype.startswith("array")
                else current + delta
            )
            return (
                when(is_already_merged, current)
                .otherwise(coalesce(total, current, delta))
                .alias(name)
            )

        def merge(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
            sums = (
                sum_column(name, dtype)
                for name, dtype in df.dtypes
                if name not in self.keys
            )
            combined_df = stored_df.withColumn("is_stored", lit(True)).unionByName(
                new_df.withColumn("is_stored", lit(False))
            )
            return combined_df.groupBy(PARTITION_COLUMN, *self.keys).agg(
                *sums, batch_marker
            )

        self._merge(df.select("*", batch_marker), merge)

    def _merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        if self.create(df):
            return
        with cached(self._placed(df)) as new_df:
            affected_partitions = [
                row[PARTITION_COLUMN]
                for row in new_df.select(PARTITION_COLUMN).distinct().collect()
            ]
            if affected_partitions:
                stored_df = (
                    self.spark.read.schema(new_df.schema)
                    .parquet(self.path)
                    .where(col(PARTITION_COLUMN).isin(affected_partitions))
                )
                writer = self._writer(merge_fn(stored_df, new_df)).option(
                    "partitionOverwriteMode", "static"
                )
                writer.parquet(self._merged, mode="overwrite")
                folders.make_folder(self.spark, f"{self._merged}/_pending")
                self._apply(new_df.schema)

    def _apply(self, schema: StructType) -> None:
        writer = (
            self.spark.read.schema(schema)
            .parquet(self._merged)
            .write.partitionBy(PARTITION_COLUMN)
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )
        folders.move_path(
            self.spark, f"{self._merged}/_pending", f"{self._merged}/_applied"
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            PARTITION_COLUMN, coalesce(self.partition.cast("string"), lit("none"))
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalancing splits a large partition across tasks but requires adaptive query execution (AQE). Stateful
        # streams disable AQE in their micro-batch session, so the union rebinds the DataFrame to the table's session.
        rebound_df = (
            self.spark.range(0).select().unionByName(df, allowMissingColumns=True)
        )
        return rebound_df.hint("rebalance", PARTITION_COLUMN).write.partitionBy(
            PARTITION_COLUMN
        )
