"""Skew-tolerant joins between rows and their per-key aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest


def join_summary(
    df: DataFrame, summary: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregated ``summary`` on ``keys``, allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) only splits a skewed join if both sides come directly from a shuffle. An aggregate
    is already partitioned by its keys and would skip that shuffle, so a no-op expression on the join keys forces one.
    """
    return df.join(
        summary.withColumns({key: greatest(key, key) for key in keys}), list(keys), how
    )
