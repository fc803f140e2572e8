"""Compare the sliced operators with sequential Python implementations, for slice sizes from one row to a full history."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, pmod

from eventlens.operators import ordered
from eventlens.operators.first_fit import first_fit
from tests.builders import make_df, collect_rows
from tests.comparison import assert_same_rows

WIDTHS = [1, 7, 10_000]


def _generate_history(rng: random.Random, length: int) -> list[tuple[int, int | None]]:
    value = 0
    positions = sorted(rng.sample([*range(-60, 60), *range(500, 900, 20)], length))
    return [
        (position, value := rng.choice([value, value, value, None, 1, 2]))
        for position in positions
    ]


HISTORIES = {
    key: _generate_history(random.Random(length), length)
    for key, length in (("hot", 110), (None, 20), ("one", 1))
}


@pytest.fixture(scope="module")
def readings(spark):
    rows = [(key, *row) for key, history in HISTORIES.items() for row in history]
    return make_df(
        spark, "key STRING, position BIGINT, value BIGINT", rows
    ).repartition(3)


@pytest.fixture(params=[*WIDTHS, "by share"])
def timeline(readings, request):
    if request.param == "by share":
        return ordered.Timeline.by_share(readings, ["key"], "position")
    return ordered.Timeline.by_number(["key"], "position", width=request.param)


def test_lookback_window_spans_empty_and_short_slices(readings, timeline):
    def with_preceding_positions(df, window):
        return df.withColumn(
            "earlier", collect_list("position").over(window.rowsBetween(-3, -1))
        )

    expected = [
        (key, *row, [position for position, _ in history[max(index - 3, 0) : index]])
        for key, history in HISTORIES.items()
        for index, row in enumerate(history)
    ]
    assert_same_rows(
        collect_rows(
            ordered.apply_lookback_window(
                readings, timeline, 3, with_preceding_positions
            )
        ),
        expected,
    )


@pytest.mark.parametrize("strictly_before", [False, True])
def test_running_totals_span_slices_and_are_equal_for_tied_rows(
    readings, timeline, strictly_before
):
    def compute_expected_total(history, position):
        values = [
            v for p, v in history if v is not None and p <= position - strictly_before
        ]
        return 2 * sum(values) if values else None

    duplicated_df = readings.union(readings)
    totals_df = ordered.with_running_aggregate(
        duplicated_df,
        timeline,
        "total",
        F.sum,
        "value",
        strictly_before=strictly_before,
    )
    expected = [
        (key, *row, compute_expected_total(history, row[0]))
        for key, history in HISTORIES.items()
        for row in history * 2
    ]
    assert_same_rows(collect_rows(totals_df), expected)


def test_state_runs_are_merged_across_slices(readings, timeline):
    expected = []
    for key, history in HISTORIES.items():
        runs = [
            (state, [position for position, _ in rows])
            for state, rows in groupby(history, lambda row: row[1])
        ]
        next_starts = [positions[0] for _, positions in runs[1:]] + [None]
        for (state, positions), next_start in zip(runs, next_starts):
            peak = max(position % 5 for position in positions)
            expected.append(
                (
                    key,
                    state,
                    positions[0],
                    positions[-1],
                    len(positions),
                    peak,
                    next_start,
                )
            )
    runs_df = ordered.find_state_runs(
        readings, timeline, state=col("value"), peak=(F.max, pmod("position", lit(5)))
    )
    assert_same_rows(collect_rows(runs_df), expected)


def _select_non_overlapping(intervals, min_start):
    for start, end in intervals:
        if start >= min_start:
            min_start = end
            yield start, end


@pytest.mark.parametrize("width", WIDTHS)
def test_first_fit_is_independent_of_slice_width(spark, width):
    rng = random.Random(width)
    intervals_by_key = {
        key: [(end - rng.choice([1, 3, 4, 25]), end) for end, _ in history]
        for key, history in HISTORIES.items()
    }
    for trial in range(200):
        ends = sorted(rng.sample(range(-50, 50), rng.randrange(40)))
        intervals_by_key[f"trial {trial}"] = [
            (end - rng.randint(1, 30), end) for end in ends
        ]
    # With equal-length overlapping intervals, the first selection determines every later one.
    intervals_by_key["periodic"] = [(end - 5, end) for end in range(200)]
    rows = [
        (key, *interval)
        for key, intervals in intervals_by_key.items()
        for interval in intervals
    ]
    selected_df = first_fit(
        make_df(spark, "key STRING, start BIGINT, end BIGINT", rows),
        ["key"],
        width,
        fan_in=4,
    )
    expected = [
        (key, *interval)
        for key, intervals in intervals_by_key.items()
        for interval in _select_non_overlapping(intervals, -1000)
    ]
    assert_same_rows(collect_rows(selected_df), expected)
