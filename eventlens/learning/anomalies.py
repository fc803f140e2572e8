"""Anomaly detection: periods in which a pod's telemetry deviates from its service's baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    percentile_approx,
    regexp_replace,
    sinh,
    struct,
    try_divide,
    when,
)

from eventlens.functions.times import DAY, MINUTE, floor_time, shift
from eventlens.operators import series
from eventlens.operators.ordered import Timeline, find_state_runs
from eventlens.operators.signals import DEFAULT_METRIC_NAMES, Metrics, minute_rates
from eventlens.session import materialize

POD_MINUTE_KEYS = ["service", "pod", "window_start"]

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


def aggregate_pod_minutes(
    samples: DataFrame, names: Metrics = DEFAULT_METRIC_NAMES
) -> DataFrame:
    """Return one ``value`` per pod, minute and ``signal``: each counter's rate, the mean delay and the mean lag."""
    metric = col("metric_name")
    counters = samples.where(
        metric.endswith("_total") | metric.isin(names.delay_sum, names.delay_count)
    )
    signal = when(
        metric.endswith("_total"), regexp_replace(metric, "_total$", "_rate")
    ).otherwise("mean_delay_ms")
    is_divisor = metric == names.delay_count
    rate = F.sum(when(~is_divisor, col("rate")))
    divisor = F.sum(when(is_divisor, col("rate")))
    rates = (
        minute_rates(counters)
        .withColumn("signal", signal)
        .groupBy(*POD_MINUTE_KEYS, "signal")
        .agg(
            when(col("signal") == "mean_delay_ms", try_divide(rate, divisor))
            .otherwise(rate)
            .alias("value")
        )
    )
    lags = (
        series.finite_points(series.select_series(samples, names.lag))
        .withColumns(
            {
                "window_start": floor_time("sampled_at", MINUTE),
                "signal": lit("mean_lag"),
            }
        )
        .groupBy(*POD_MINUTE_KEYS, "signal")
        .agg(avg("sample_value").alias("value"))
    )
    return rates.unionByName(lags).where(col("value").isNotNull())


def detect_telemetry_anomalies(
    samples: DataFrame,
    names: Metrics = DEFAULT_METRIC_NAMES,
    threshold: float = 3.5,
    min_spread: float = 0.1,
    min_minutes: int = 5,
) -> DataFrame:
    """Return the periods in which the absolute robust z-score of a pod's signal exceeds ``threshold``.

    The baseline is the median and interquartile range over all of the service's pods and minutes, so it is robust
    to the anomalies themselves. Values are asinh-transformed, which compares large values by ratio and values near
    zero by difference. ``min_spread`` prevents jitter in a flat signal from being flagged.

    A service with fewer than ``min_minutes`` of data for a signal falls back to the baseline pooled across all
    services. The ``norm`` column records which baseline was used: ``service`` or ``pooled``.
    """
    pod_minutes = materialize(
        aggregate_pod_minutes(samples, names).withColumn("level", asinh("value"))
    )
    q1, median, q3 = (
        percentile_approx("level", [0.25, 0.5, 0.75])[index] for index in range(3)
    )
    baseline_stats = (
        median.alias("median"),
        greatest((q3 - q1) / NORMAL_IQR, lit(min_spread)).alias("spread"),
    )
    service_baseline = when(
        count("*") >= min_minutes, struct(lit("service").alias("norm"), *baseline_stats)
    )
    pooled_baselines = pod_minutes.groupBy("signal").agg(
        struct(lit("pooled").alias("norm"), *baseline_stats).alias("pooled")
    )
    baselines = (
        pod_minutes.groupBy("service", "signal")
        .agg(service_baseline.alias("own"))
        .join(pooled_baselines, "signal")
        .withColumn("chosen", coalesce("own", "pooled"))
        .select("service", "signal", "chosen.*")
    )
    z_score = (col("level") - col("median")) / col("spread")
    direction = when(z_score > threshold, "above").when(z_score < -threshold, "below")
    deviation = struct(
        F.abs(z_score).alias("score"),
        col("value").alias("worst_value"),
        sinh("median").alias("usual_value"),
    )
    timeline = Timeline.by_time(
        ["service", "pod", "signal", "norm"], "window_start", seconds=DAY
    )
    return (
        find_state_runs(
            pod_minutes.join(baselines, ["service", "signal"]),
            timeline,
            state=direction,
            worst=(F.max, deviation),
        )
        .where(col("state").isNotNull())
        .select(
            *timeline.keys,
            col("state").alias("direction"),
            col("first_at").alias("started_at"),
            shift("last_at", MINUTE).alias("ended_at"),
            col("row_count").alias("minutes"),
            "worst.*",
        )
    )
