"""Size-bounded sampling and an optimiser for training small models."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64


def bounded_sample(
    df: DataFrame, text_column: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a uniform sample of distinct rows, limited to ``max_rows`` rows and ``max_bytes`` of text.

    Sampling is hash-based, so it does not depend on row order. Only hashes and sizes are ranked; the selected rows
    are then fetched with a broadcast semi-join on at most ``max_rows`` hashes.
    """
    hashed = df.withColumn("draw", xxhash64(*df.columns))
    sizes = hashed.select("draw", octet_length(text_column).alias("size")).where(
        col("size") <= max_bytes
    )
    candidates = sizes.distinct().orderBy("draw").limit(max_rows)
    cumulative_sizes = candidates.withColumn(
        "spent", F.sum("size").over(Window.orderBy("draw"))
    )
    sampled_hashes = cumulative_sizes.where(col("spent") <= max_bytes).select("draw")
    return (
        hashed.join(broadcast(sampled_hashes), "draw", "left_semi")
        .drop("draw")
        .distinct()
    )


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    lower: float = -np.inf,
) -> np.ndarray:
    """Run projected Adam with linear learning rate decay, clipping parameters to a minimum of ``lower``."""
    params = initial_params.astype(float)
    first_moment = np.zeros(len(initial_params))
    second_moment = np.zeros(len(initial_params))
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        first_moment += 0.2 * (grad - first_moment)
        second_moment += 0.1 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
        )
        params = np.maximum(params - rate * (1 - step / (steps + 1)) * direction, lower)
    return params


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
