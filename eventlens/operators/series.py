"""Operators on scraped time series. A series is identified by its service, pod, metric name and label set."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnan,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from eventlens.functions.labels import matches_series, label_set, label_text
from eventlens.functions.numbers import is_finite
from eventlens.functions.times import (
    MINUTE,
    ceil_to,
    floor_time,
    floor_to,
    to_micros,
    seconds_between,
)
from eventlens.operators.ordered import Timeline, with_previous
from eventlens.operators.sizing import task_count

SERIES_KEYS = ["service", "pod", "metric_name", "labels"]
LOOKBACK_SECONDS = 5 * MINUTE
SCRAPE_SLICE_SECONDS = 5 * MINUTE
SPANS_PER_SLICE = 5


def scrape_timeline(keys: Sequence[str] = tuple(SERIES_KEYS)) -> Timeline:
    return Timeline.by_time(keys, "sampled_at", seconds=SCRAPE_SLICE_SECONDS)


def select_series(
    samples: DataFrame, metric_name: str, labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Filter samples by metric name and the given label values, ignoring any other labels."""
    return samples.where(matches_series(metric_name, labels))


def select_counters(samples: DataFrame) -> DataFrame:
    return samples.where(col("metric_name").endswith("_total"))


def with_label_set(samples: DataFrame) -> DataFrame:
    """Replace ``label_map`` with ``labels``, a canonical form that can be compared for equality."""
    return samples.withColumn("label_map", label_set("label_map")).withColumnRenamed(
        "label_map", "labels"
    )


def with_label_text(series: DataFrame) -> DataFrame:
    """Replace ``labels`` with the human-readable ``label_text``."""
    return series.withColumn("labels", label_text("labels")).withColumnRenamed(
        "labels", "label_text"
    )


def finite_points(samples: DataFrame) -> DataFrame:
    """Deduplicate samples by series and timestamp, keeping the largest finite value."""
    return _points_by_window(samples, MINUTE).drop("window_start")


def counter_increments(samples: DataFrame) -> DataFrame:
    """Compute ``increment``, elapsed ``seconds`` and a ``reset`` flag for each counter sample after its series' first."""
    points = with_previous(
        finite_points(samples),
        scrape_timeline(),
        before="sample_value",
        before_at="sampled_at",
    )
    return points.where(col("before_at").isNotNull()).select(
        *SERIES_KEYS,
        "sampled_at",
        _increment(col("before")).alias("increment"),
        seconds_between("before_at", "sampled_at").alias("seconds"),
        (col("sample_value") < col("before")).alias("reset"),
    )


def resample_series(
    samples: DataFrame,
    step_seconds: int = 5,
    lookback_seconds: int = LOOKBACK_SECONDS,
    until: Column | None = None,
) -> DataFrame:
    """Resample each series to regular ``grid_at`` timestamps, up to ``until`` if given.

    Each sample is forward-filled until the next one, for at most ``lookback_seconds``. NaN is a staleness marker
    that ends the series, and null values are ignored.
    """
    step = to_micros(step_seconds)
    group_keys = (ceil_to(unix_micros("sampled_at"), step), *SERIES_KEYS)
    # This is a sort-based aggregation. Leading with a hash avoids most comparisons of the wide keys.
    latest_samples = (
        with_label_set(samples.where(col("sample_value").isNotNull()))
        .groupBy(xxhash64(*group_keys), *group_keys)
        .agg(F.max(struct("sampled_at", "sample_value")).alias("latest"))
        .select(*SERIES_KEYS, "latest.*")
    )
    next_first_step = lead("first_step").over(
        Window.partitionBy(*SERIES_KEYS, "slice").orderBy("sampled_at")
    )
    grid = (
        _with_step_bounds(latest_samples, step, to_micros(lookback_seconds))
        .withColumn("last_step", least("last_step", next_first_step - step))
        .where(~isnan("sample_value") & (col("first_step") <= col("last_step")))
        .withColumn("step", explode(sequence("first_step", "last_step", lit(step))))
        .select(
            *SERIES_KEYS,
            timestamp_micros("step").alias("grid_at"),
            "sampled_at",
            "sample_value",
        )
    )
    return grid if until is None else grid.where(col("grid_at") <= until)


def counter_window_increases(
    samples: DataFrame, window_seconds: int, step_seconds: int
) -> DataFrame:
    """Compute each counter's ``increase`` from sample ``first_at`` to ``last_at`` in the window ending at each ``tick``.

    Times are epoch microseconds. Windows include both bounds and need two samples. A decrease is a counter reset.
    """
    step = to_micros(step_seconds)
    window_micros = to_micros(window_seconds)
    sample_micros = unix_micros("sampled_at")
    slice_window = Window.partitionBy(*SERIES_KEYS, "slice").orderBy("sampled_at")
    return (
        _with_step_bounds(finite_points(samples), step, window_micros)
        .withColumns(
            {
                "before": lag("sample_value").over(slice_window),
                "before_at": lag(sample_micros).over(slice_window),
            }
        )
        .withColumn("tick", explode(sequence("first_step", "last_step", lit(step))))
        .groupBy(*SERIES_KEYS, "slice", "tick")
        .agg(
            count("*").alias("points"),
            F.min(sample_micros).alias("first_at"),
            F.max(sample_micros).alias("last_at"),
            min_by("sample_value", sample_micros).alias("first_value"),
            F.sum(
                when(
                    col("before_at") >= col("tick") - window_micros,
                    _increment(col("before")),
                )
            ).alias("increase"),
        )
        .where(col("points") >= 2)
    )


def counter_rate(
    samples: DataFrame, window_seconds: int = MINUTE, step_seconds: int = 30
) -> DataFrame:
    """Compute each counter's ``increase`` and per-second ``rate`` over the inclusive window ending at each ``tick_at``.

    A window needs two samples. A decrease is a counter reset. The rate is extrapolated from the first and last
    samples to the window bounds, but not back past the time at which the counter would have been zero, and only
    by half a scrape interval where the series appears to start or end inside the window.
    """
    increases = counter_window_increases(samples, window_seconds, step_seconds)
    window_micros = to_micros(window_seconds)
    increase = col("increase")
    first_value = col("first_value")
    sampled_seconds = (col("last_at") - col("first_at")) / 1e6
    avg_interval = sampled_seconds / (col("points") - 1)
    seconds_since_zero = when(
        (increase > 0) & (first_value >= 0),
        try_divide(sampled_seconds * first_value, increase),
    )

    def limit_extrapolation(seconds: Column) -> Column:
        return when(seconds >= 1.1 * avg_interval - 1e-9, avg_interval / 2).otherwise(
            seconds
        )

    seconds_to_start = limit_extrapolation(
        least((col("first_at") - col("tick") + window_micros) / 1e6, seconds_since_zero)
    )
    seconds_to_end = limit_extrapolation((col("tick") - col("last_at")) / 1e6)
    rate = (
        increase
        * (sampled_seconds + seconds_to_start + seconds_to_end)
        / sampled_seconds
        / window_seconds
    )
    return increases.select(
        *SERIES_KEYS,
        timestamp_micros("tick").alias("tick_at"),
        "increase",
        rate.alias("rate"),
    )


def sum_series(rates: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Sum ``rate`` across series at each ``tick_at``. Compute rates first: summing raw counters hides their resets."""
    return rates.groupBy(*by, "tick_at").agg(F.sum("rate").alias("rate"))


def bucket_quantile(
    buckets: DataFrame, keys: Sequence[str], count_col: str, q: float = 0.95
) -> DataFrame:
    """Estimate ``quantile`` q per key from a cumulative histogram with one row per upper bound ``le``.

    Interpolates linearly within a bucket, starting from zero in the first. In the ``+Inf`` bucket the result is
    the last finite bound. The result is NaN unless there are observations, a ``+Inf`` bucket and a finite bucket.
    """
    if not 0 < q <= 1:
        raise ValueError("q must be above 0 and at most 1")
    bucket_window = Window.partitionBy(*keys).orderBy("upper")
    unbounded_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buckets_with_bounds = (
        buckets.select(
            *keys,
            col("le").try_cast("double").alias("upper"),
            col(count_col).alias("reached"),
        )
        .where(col("upper") <= math.inf)
        .withColumns(
            {
                "lower": lag("upper").over(bucket_window),
                # Buckets scraped at different times can be non-monotonic; the running maximum keeps them cumulative.
                "below": F.max("reached").over(
                    bucket_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "rank": q * F.max("reached").over(unbounded_window),
            }
        )
    )
    upper = col("upper")
    cumulative_count = col("reached")
    rank = col("rank")
    lower = coalesce("lower", lit(0.0))
    count_below = coalesce("below", lit(0.0))
    estimate = when(upper == math.inf, col("lower")).otherwise(
        lower
        + (upper - lower)
        * try_divide(rank - count_below, cumulative_count - count_below)
    )
    quantile = when(
        (F.max(upper) == math.inf) & (F.max(rank) > 0),
        min_by(estimate, when(cumulative_count >= rank, upper)),
    )
    return buckets_with_bounds.groupBy(*keys).agg(
        coalesce(quantile, lit(math.nan)).alias("quantile")
    )


def downsample(samples: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Compute the count, minimum, maximum and last value of each series' ``finite_points`` per window."""
    windows = _points_by_window(samples, window_seconds).groupBy(
        *SERIES_KEYS, "window_start"
    )
    return windows.agg(
        count("*").alias("sample_count"),
        F.min("sample_value").alias("min_value"),
        F.max("sample_value").alias("max_value"),
        max_by("sample_value", "sampled_at").alias("closing_value"),
    )


def _points_by_window(samples: DataFrame, window_seconds: int) -> DataFrame:
    """Return ``finite_points`` with ``window_start``, in partitions of bounded size keyed by series and window."""
    return (
        with_label_set(samples.where(is_finite("sample_value")))
        .withColumn("window_start", floor_time("sampled_at", window_seconds))
        .repartition(task_count(samples), *SERIES_KEYS, "window_start")
        .groupBy(*SERIES_KEYS, "window_start", "sampled_at")
        .agg(F.max("sample_value").alias("sample_value"))
    )


def _increment(prev_value: Column) -> Column:
    """Return a counter's increase since ``prev_value``, assuming it restarts from zero after a reset."""
    value = col("sample_value")
    return when(value < prev_value, value).otherwise(value - prev_value)


def _with_step_bounds(points: DataFrame, step: int, window_micros: int) -> DataFrame:
    """Add the ``first_step`` and ``last_step`` of the grid, in microseconds, whose trailing window contains the point.

    The grid is partitioned into time slices, and a point needed by two slices is replicated to both. Each ``slice``
    therefore has all the points its steps need, and no task has to process an entire series.
    """
    sample_micros = unix_micros("sampled_at")
    slice_width = step * math.ceil(SPANS_PER_SLICE * max(window_micros, step) / step)
    first_step = ceil_to(sample_micros, step)
    last_step = floor_to(sample_micros + window_micros, step)
    return (
        points.where(first_step <= last_step)
        .withColumn(
            "slice",
            explode(
                sequence(floor_to(first_step, slice_width), last_step, lit(slice_width))
            ),
        )
        .withColumns(
            {
                "first_step": greatest(first_step, "slice"),
                "last_step": least(last_step, col("slice") + (slice_width - step)),
            }
        )
    )
