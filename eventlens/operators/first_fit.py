"""Greedy first-fit interval selection: sort by end and select each interval that does not overlap the last selected.

Each selection depends on the previous one, so a window function cannot express it. However, the only state a slice
needs from earlier slices is the end of the last selected interval, which only determines which of the slice's first
few intervals is selected first. Each such *candidate* is itself an interval, from its own start to the end of the
slice's resulting selection, and running first fit on the candidates gives each slice its first interval. This step is
applied recursively to wider slices, so no array holds more than one slice's intervals or a few candidates for each
of ``FAN_IN`` slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from eventlens.functions.times import floor_to

MIN_TIME_SENTINEL = -(2**62)
FAN_IN = 1_000


def first_fit(
    intervals: DataFrame, keys: Sequence[str], slice_width: int, fan_in: int = FAN_IN
) -> DataFrame:
    """Return the non-overlapping intervals selected by first fit for each key.

    The BIGINT columns ``start`` and ``end`` define each interval, with ``start < end``. Ends must be unique per key.
    """
    with_sort_key = intervals.withColumn("place", col("end"))
    return _first_fit(with_sort_key, keys, [slice_width, slice_width * fan_in]).select(
        *intervals.columns
    )


def _first_fit(
    intervals: DataFrame, keys: Sequence[str], widths: Sequence[int]
) -> DataFrame:
    """Run first fit ordered by ``place`` and ``start``, recursing once for each slice width in ``widths``."""
    interval_struct = struct(
        "place",
        "start",
        *(name for name in intervals.columns if name not in (*keys, "place", "start")),
    )
    intervals_agg = sort_array(collect_list(interval_struct)).alias("members")
    interval_array = col("members")
    if not widths:
        return (
            intervals.groupBy(*keys)
            .agg(intervals_agg)
            .select(
                *keys,
                inline(
                    _select_fitting_intervals(interval_array, lit(MIN_TIME_SENTINEL))
                ),
            )
        )
    slices = intervals.groupBy(
        *keys, floor_to(col("place"), widths[0]).alias("place")
    ).agg(intervals_agg)
    first_intervals = _first_fit(
        slices.select(
            *keys,
            "place",
            inline(_first_interval_candidates(interval_array, col("place"))),
        ),
        keys,
        widths[1:],
    )
    join_condition = [
        col(f"slices.{name}").eqNullSafe(col(f"chosen.{name}"))
        for name in (*keys, "place")
    ]
    slices_with_start = slices.alias("slices").join(
        first_intervals.alias("chosen"), join_condition
    )
    return slices_with_start.select(
        *(f"slices.{name}" for name in keys),
        inline(_select_fitting_intervals(interval_array, col("chosen.start"))),
    )


def _select_fitting_intervals(intervals: Column, min_start: Column) -> Column:
    def append_if_fits(selected: Column, interval: Column) -> Column:
        fits = interval["start"] >= coalesce(
            try_element_at(selected, lit(-1))["end"], min_start
        )
        return when(fits, array_append(selected, interval)).otherwise(selected)

    return aggregate(intervals, _empty_array_like(intervals), append_if_fits)


def _first_interval_candidates(intervals: Column, slice_start: Column) -> Column:
    """Return the start of each interval that could be selected first, with the end of the resulting selection.

    A candidate starts later than all preceding intervals. Intervals from earlier slices end before ``slice_start``,
    so the first interval that starts inside the slice always fits and is the last candidate.
    """

    def append_if_candidate(starts: Column, start: Column) -> Column:
        latest_start = try_element_at(starts, lit(-1))
        return when(
            (start <= latest_start) | (latest_start >= slice_start), starts
        ).otherwise(array_append(starts, start))

    def advance_end(last_end: Column, interval: Column) -> Column:
        return when(interval["start"] >= last_end, interval["end"]).otherwise(last_end)

    return transform(
        aggregate(
            intervals["start"],
            _empty_array_like(intervals["start"]),
            append_if_candidate,
        ),
        lambda start: struct(
            start.alias("start"), aggregate(intervals, start, advance_end).alias("end")
        ),
    )


def _empty_array_like(array: Column) -> Column:
    """Return an empty array whose type matches the result of appending an element of ``array``."""
    return F.slice(F.array(get(array, 0)), 1, 0)
