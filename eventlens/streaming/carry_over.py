"""State carried over between micro-batches.

Keyed state sends all rows for a key to one task. To avoid skew from hot keys, a query instead unions each batch with
the few rows that are still pending and runs a regular batch operator with partial aggregation on the result.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from eventlens.sources import folders
from eventlens.streaming.runner import Batch, Runner


@dataclass(frozen=True)
class BatchStateStore:
    """State kept in two alternating Parquet tables in the checkpoint, so a retried batch reads the same input."""

    runner: Runner
    schema: str

    def before(self, batch: Batch) -> DataFrame:
        spark = batch.rows.sparkSession
        if batch.number == 0:
            return folders.empty_dataframe(spark, self.schema)
        return folders.read_folder(spark, self._path(batch.number - 1), self.schema)

    def leave(self, batch: Batch, state_df: DataFrame) -> DataFrame:
        """Save ``state_df`` for the next batch and read it back."""
        state_df.write.parquet(self._path(batch.number), mode="overwrite")
        return folders.read_folder(
            state_df.sparkSession, self._path(batch.number), self.schema
        )

    def _path(self, batch_id: int) -> str:
        return f"{self.runner.checkpoint}/carried/{batch_id % 2}"
