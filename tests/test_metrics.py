"""Test histograms, quantiles, rates and resampling against hand-calculated results."""

import pytest

from eventlens import schemas
from eventlens.operators import delivery, series, service_history
from tests.builders import (
    NAN,
    timestamp_at,
    make_df,
    collect_rows,
    sample,
    make_tick_row,
)
from tests.comparison import assert_same_rows

DELAYS = [-5, 10, 11, 50, 100, 300, 700, 1000, 4000, 9000]


@pytest.fixture(scope="module")
def histogram(spark):
    return delivery.delay_histogram(
        make_df(
            spark, "pod STRING, delay_ms BIGINT", [("a", delay) for delay in DELAYS]
        )
    )


def test_buckets_are_cumulative_with_inclusive_upper_bounds(histogram):
    counts = {
        "10": 2,
        "50": 4,
        "100": 5,
        "250": 5,
        "500": 6,
        "1000": 8,
        "5000": 9,
        "+Inf": 10,
    }
    assert_same_rows(
        collect_rows(histogram),
        [("a", le, count, 10, 15166.0) for le, count in counts.items()],
    )


@pytest.mark.parametrize(
    "q, expected",
    [(0.1, 5.0), (0.5, 100.0), (0.7, 750.0), (0.85, 3000.0), (0.95, 5000.0)],
)
def test_quantiles_are_interpolated_within_their_bucket(histogram, q, expected):
    assert_same_rows(
        collect_rows(series.bucket_quantile(histogram, ["pod"], "bucket_count", q)),
        [("a", expected)],
    )


def test_quantiles_handle_empty_incomplete_and_non_monotonic_histograms(spark):
    histograms = {
        "idle": ({"10": 0.0, "+Inf": 0.0}, NAN),
        "no total": ({"10": 1.0, "20": 2.0}, NAN),
        "only a total": ({"+Inf": 2.0}, NAN),
        "dipping": (
            {"10": 4.0, "20": 3.0, "30": 6.0, "+Inf": 10.0, "junk": 99.0},
            25.0,
        ),
    }
    rows = [
        (name, *bucket)
        for name, (buckets, _) in histograms.items()
        for bucket in buckets.items()
    ]
    medians_df = series.bucket_quantile(
        make_df(spark, "name STRING, le STRING, rate DOUBLE", rows),
        ["name"],
        "rate",
        0.5,
    )
    assert_same_rows(
        collect_rows(medians_df),
        [(name, median) for name, (_, median) in histograms.items()],
    )


def test_rates_handle_resets_new_counters_and_single_samples(spark):
    counters = {
        "steady": [(5 * step, 90.0 + 10 * step) for step in range(1, 13)],
        "reset": [(0, 100.0), (20, 140.0), (40, 10.0), (60, 50.0)],
        "new": [(50, 0.0), (55, 10.0), (60, 20.0)],
        "lone": [(60, 5.0), (60, 6.0), (55, NAN)],
    }
    samples_df = make_df(
        spark,
        schemas.SAMPLES_SCHEMA,
        [sample(*point, pod=pod) for pod in counters for point in counters[pod]],
    )
    rates = collect_rows(series.counter_rate(samples_df), "tick_at", "pod", "rate")
    rates_at_one_minute = [
        (pod, rate) for tick_at, pod, rate in rates if tick_at == timestamp_at(60)
    ]
    assert_same_rows(
        rates_at_one_minute, [("steady", 2.0), ("reset", 1.5), ("new", 1 / 3)]
    )


def test_resampling_forward_fills_until_sample_is_stale_or_series_ends(spark):
    points = [(-12, 1.0), (-12, 0.5), (-4, None), (6, NAN), (20, 2.0)]
    samples_df = make_df(
        spark, schemas.SAMPLES_SCHEMA, [sample(*point) for point in points]
    )
    resampled_df = series.resample_series(
        samples_df, step_seconds=5, lookback_seconds=20
    )
    expected = [(timestamp_at(second), 1.0) for second in (-10, -5, 0, 5)] + [
        (timestamp_at(second), 2.0) for second in range(20, 41, 5)
    ]
    assert_same_rows(collect_rows(resampled_df, "grid_at", "sample_value"), expected)


def test_distinct_label_sets_with_identical_text_remain_separate_series(spark):
    rows = [
        sample(0, 1.0, a="1", b="2"),
        sample(0, 3.0, b="2", a="1"),
        sample(0, 2.0, a="1,b=2"),
    ]
    points_df = series.with_label_text(
        series.finite_points(make_df(spark, schemas.SAMPLES_SCHEMA, rows))
    )
    assert_same_rows(
        collect_rows(points_df, "label_text", "sample_value"),
        [("a=1,b=2", 3.0), ("a=1,b=2", 2.0)],
    )


def test_each_tick_counts_as_half_a_minute_per_replica(spark):
    ticks_df = make_df(
        spark,
        schemas.TICKS_SCHEMA,
        [
            make_tick_row(30 * n, replicas=count)
            for n, count in enumerate([1, 1, 2, 3, 3, 2])
        ],
    )
    assert collect_rows(
        service_history.replica_minutes(ticks_df), "replica_minutes", "peak_replicas"
    ) == [(6.0, 3)]


def test_breach_ends_when_delay_meets_target_or_remains_open(spark):
    delays = [900.0, 1500.0, NAN, 2000.0, 1200.0, 1300.0]
    ticks_df = make_df(
        spark,
        schemas.TICKS_SCHEMA,
        [make_tick_row(30 * n, p95=delay) for n, delay in enumerate(delays)],
    )
    assert_same_rows(
        collect_rows(service_history.recovery_time(ticks_df)),
        [
            ("shop", timestamp_at(30), timestamp_at(120), 90.0, 2, 2000.0),
            ("shop", timestamp_at(150), None, None, 1, 1300.0),
        ],
    )
