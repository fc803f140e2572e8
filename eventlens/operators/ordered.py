"""Ordered window operations that stay parallel under key skew.

``Window.partitionBy(key)`` sends all of a key's rows to one task. These operators split each key's rows into slices,
evaluate the window within each slice, and carry state across slice boundaries using a few rows per slice. The results
match those of a plain window, but the largest task holds only one slice of one key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    max_by,
    percentile_approx,
    row_number,
    unix_micros,
    when,
)

from eventlens.functions.numbers import bucket_index
from eventlens.functions.times import HOUR, floor_to, to_micros, shift, time_steps

SLICES_PER_PARTITION = 4
_MAX_STEPS_PER_CHUNK = 2_000

_SLICE_COLUMN = "_slice"
_OVERLAP_COLUMN = "_borrowed"

# An aggregate function that can merge its own partial results: `F.sum`, `F.min` or `F.max`.
AggregateFn = Callable[[Column | str], Column]


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``keys`` and sorted by the non-null ``order`` columns.

    ``slice_of`` assigns each row to a slice and must be non-decreasing in that order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_of: Column

    @classmethod
    def by_time(
        cls, keys: Sequence[str], time_col: str, *tiebreakers: str, seconds: float
    ) -> "Timeline":
        return cls(
            keys,
            (time_col, *tiebreakers),
            floor_to(unix_micros(time_col), to_micros(seconds)),
        )

    @classmethod
    def by_number(
        cls, keys: Sequence[str], order_col: str, *, width: int
    ) -> "Timeline":
        return cls(keys, (order_col,), floor_to(col(order_col), width))

    @classmethod
    def by_share(
        cls, df: DataFrame, keys: Sequence[str], order_col: str, *tiebreakers: str
    ) -> "Timeline":
        """Build quantile-based slices of similar size, a few per shuffle partition, for keys of any density.

        This scans ``df`` for the quantiles of ``order_col``, a timestamp or integer column. Rows with equal values
        cannot be split across slices.
        """
        num_slices = SLICES_PER_PARTITION * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        order_value = (
            unix_micros(order_col)
            if dict(df.dtypes)[order_col] == "timestamp"
            else col(order_col)
        )
        probabilities = expr(
            f"array({', '.join(f'{index}D / {num_slices}' for index in range(1, num_slices))})"
        )
        boundaries = df.agg(
            percentile_approx(order_value, probabilities, 20 * num_slices)
        ).first()[0]
        return cls(
            keys, (order_col, *tiebreakers), bucket_index(order_value, boundaries or [])
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_SLICE_COLUMN, self.slice_of)

    def within_slice(self, *, descending: bool = False) -> WindowSpec:
        direction = desc if descending else asc
        return Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(
            *map(direction, self.order)
        )


def apply_lookback_window(
    df: DataFrame,
    timeline: Timeline,
    lookback: int,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Apply ``transform(rows, window)``, whose window functions may read at most ``lookback`` preceding rows.

    The ``lookback`` rows preceding each slice are copied into it as overlap, even if they span several earlier slices,
    and are dropped afterwards.
    """
    sliced_rows = timeline.sliced(df)
    tail_rows = (
        sliced_rows.withColumn(
            "_from_end", row_number().over(timeline.within_slice(descending=True))
        )
        .where(col("_from_end") <= lookback)
        .drop("_from_end")
    )
    lookahead_window = (
        Window.partitionBy(*timeline.keys)
        .orderBy(*timeline.order)
        .rowsBetween(1, lookback)
    )
    overlap_rows = (
        tail_rows.withColumn(
            "_borrowers",
            array_remove(
                collect_set(_SLICE_COLUMN).over(lookahead_window), col(_SLICE_COLUMN)
            ),
        )
        .withColumn(_SLICE_COLUMN, explode("_borrowers"))
        .drop("_borrowers")
    )
    return _drop_overlap_rows(
        transform(_add_overlap_rows(sliced_rows, overlap_rows), timeline.within_slice())
    )


def with_previous(df: DataFrame, timeline: Timeline, **sources: str) -> DataFrame:
    """For each ``new_name=column``, add the column's value from the previous row; null for a key's first row."""

    def add_lag_columns(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return rows.withColumns(
            {name: lag(source).over(window) for name, source in sources.items()}
        )

    return apply_lookback_window(df, timeline, 1, add_lag_columns)


def with_running_aggregate(
    df: DataFrame,
    timeline: Timeline,
    output_col: str,
    agg_fn: AggregateFn,
    value_col: str,
    *,
    strictly_before: bool = False,
) -> DataFrame:
    """Add ``output_col``, the running ``agg_fn`` of ``value_col`` per key, including the current row and its ties.

    ``strictly_before`` excludes the current row and its ties, and requires ordering by a single integer column.
    """
    return _with_running_aggregates(
        df.withColumn(output_col, col(value_col)),
        timeline,
        {output_col: agg_fn},
        strictly_before,
    )


def running_aggregates_on_grid(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, AggregateFn],
    seconds: int,
    until: Column | None = None,
) -> DataFrame:
    """Compute running aggregates of ``measures`` at every time step from each key's first row to its last.

    The ``at`` timestamps must be aligned to a grid of ``seconds``. If ``until`` is given, every key's grid runs to it.
    """
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in measures.items()]
    grid_end = F.max("at") if until is None else until
    time_grid = explode_time_steps(
        df.groupBy(*keys).agg(F.min("at").alias("first_at"), grid_end.alias("last_at")),
        seconds,
        "at",
    )
    gap_filled = (
        df.unionByName(time_grid, allowMissingColumns=True)
        .groupBy(*keys, "at")
        .agg(*agg_exprs)
    )
    return _with_running_aggregates(
        gap_filled, Timeline.by_time(keys, "at", seconds=HOUR), measures
    )


def explode_time_steps(
    time_ranges: DataFrame, seconds: int, output_col: str
) -> DataFrame:
    """Explode each ``first_at`` to ``last_at`` range into one row per time step, in chunks to avoid large arrays."""
    chunk_seconds = _MAX_STEPS_PER_CHUNK * seconds
    chunks = time_ranges.withColumn(
        "first_at", explode(time_steps("first_at", "last_at", chunk_seconds))
    )
    steps = time_steps(
        "first_at",
        least(shift("first_at", chunk_seconds - seconds), "last_at"),
        seconds,
    )
    return chunks.withColumn(output_col, explode(steps)).drop("first_at", "last_at")


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_col: str, limit: int
) -> DataFrame:
    """Return the latest ``limit`` rows for each key. Each task applies the limit locally before the shuffle."""
    recency_rank = row_number().over(Window.partitionBy(*keys).orderBy(desc(order_col)))
    return (
        df.withColumn("_from_end", recency_rank)
        .where(col("_from_end") <= limit)
        .drop("_from_end")
    )


def find_state_runs(
    df: DataFrame,
    timeline: Timeline,
    state: Column,
    **measures: tuple[AggregateFn, Column],
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same ``state`` (gaps and islands).

    The output has the keys, ``state``, ``first_at``, ``last_at``, ``row_count``, a column for each
    ``name=(agg_fn, value)`` in ``measures``, and ``next_at``, the start of the next run, if any. State comparison is
    null-safe. The timeline must be ordered by a single column without ties.
    """
    (order_col,) = timeline.order
    keys = list(timeline.keys)
    slice_window = timeline.within_slice()
    state_changed = ~col("state").eqNullSafe(lag("state").over(slice_window))
    partial_runs = (
        timeline.sliced(df)
        .withColumn("state", state)
        .withColumn("_changed", state_changed)
        .withColumn("_piece", count_if("_changed").over(slice_window))
        .groupBy(*keys, _SLICE_COLUMN, "_piece", "state")
        .agg(
            F.min(order_col).alias("first_at"),
            F.max(order_col).alias("last_at"),
            count("*").alias("row_count"),
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()),
        )
    )
    run_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy("first_at")
    partial_runs = partial_runs.withColumns(
        {
            "_opens_slice": row_number().over(run_window) == 1,
            "next_at": lead("first_at").over(run_window),
        }
    )
    # Only a slice's first and last runs can cross its boundaries. They are merged in the key's null `_lane` partition.
    is_interior = ~col("_opens_slice") & col("next_at").isNotNull()
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("first_at")
    continues_run = col("_opens_slice") & col("state").eqNullSafe(
        lag("state").over(merge_window)
    )
    return (
        partial_runs.withColumn("_lane", when(is_interior, col(_SLICE_COLUMN)))
        .withColumns(
            {
                "_starts": ~continues_run,
                "next_at": coalesce("next_at", lead("first_at").over(merge_window)),
            }
        )
        .withColumn("_spell", count_if("_starts").over(merge_window))
        .groupBy(*keys, "_lane", "_spell", "state")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("row_count").alias("row_count"),
            *(agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()),
            max_by("next_at", "first_at").alias("next_at"),
        )
        .drop("_lane", "_spell")
    )


def _with_running_aggregates(
    df: DataFrame,
    timeline: Timeline,
    measures: Mapping[str, AggregateFn],
    strictly_before: bool = False,
) -> DataFrame:
    sliced_rows = timeline.sliced(df)
    preceding_window = (
        Window.partitionBy(*timeline.keys)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Seed each slice with one row that aggregates all preceding slices. Its order columns are null, so it sorts first.
    seed_rows = (
        sliced_rows.groupBy(*timeline.keys, _SLICE_COLUMN)
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in measures.items()))
        .withColumns(
            {
                name: agg_fn(name).over(preceding_window)
                for name, agg_fn in measures.items()
            }
        )
    )
    running_window = timeline.within_slice().rangeBetween(
        Window.unboundedPreceding, -1 if strictly_before else Window.currentRow
    )
    running_aggs = {
        name: agg_fn(name).over(running_window) for name, agg_fn in measures.items()
    }
    return _drop_overlap_rows(
        _add_overlap_rows(sliced_rows, seed_rows).withColumns(running_aggs)
    )


def _add_overlap_rows(df: DataFrame, overlap_rows: DataFrame) -> DataFrame:
    return df.withColumn(_OVERLAP_COLUMN, lit(False)).unionByName(
        overlap_rows.withColumn(_OVERLAP_COLUMN, lit(True)), allowMissingColumns=True
    )


def _drop_overlap_rows(df: DataFrame) -> DataFrame:
    return df.where(~col(_OVERLAP_COLUMN)).drop(_OVERLAP_COLUMN, _SLICE_COLUMN)
