"""Numeric helpers and guards. Spark sorts NaN above every number, so an unguarded ``x > limit`` is true for NaN."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, expr, get, isnan, lit, when


def is_finite(col_name: str) -> Column:
    return F.abs(col_name) < math.inf


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null so that filters and aggregates skip it."""
    return when(~isnan(col_name), col(col_name))


def sum_or_zero(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))


def bucket_index(value: Column, boundaries: Iterable[int]) -> Column:
    """Count the distinct ``boundaries`` below ``value`` using binary search. Return 0 for null."""
    sorted_bounds = sorted(set(boundaries))
    bounds_array = expr(
        f"CAST(array({', '.join(map(str, sorted_bounds))}) AS ARRAY<BIGINT>)"
    )
    strides = lit(
        [2**power for power in range(len(sorted_bounds).bit_length(), -1, -1)]
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(bounds_array, index + stride - 1) < value, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)
