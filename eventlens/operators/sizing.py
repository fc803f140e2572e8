"""Shuffle partition sizing by row count, so that larger inputs produce more tasks rather than larger ones.

Spark sizes tasks by compressed bytes. A stage that keeps nearly all its rows in a hash table or sort buffer needs many
times that much memory, and gains little from map-side aggregation.
"""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 300_000


def task_count(df: DataFrame, copies: int = 1) -> int:
    """Return the task count for a stage holding each row ``copies`` times, at least one per core. Counts rows eagerly."""
    return max(
        math.ceil(df.count() * copies / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
