"""Baseline autoscaler for the load tests, driven only by consumer CPU usage."""

import math

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    struct,
    timestamp_micros,
    when,
)

from eventlens.functions.numbers import is_finite
from eventlens.functions.times import MINUTE, ceil_time, to_micros, shift, time_steps
from eventlens.operators import series
from eventlens.operators.ordered import Timeline, apply_lookback_window
from eventlens.operators.scaling import TICK_SLICE_SECONDS
from eventlens.operators.signals import (
    DEFAULT_METRIC_NAMES,
    DEFAULT_SIGNAL_CONFIG,
    TICK_KEYS,
    Metrics,
    Ranges,
)
from eventlens.policy import CpuPolicy

# Prevents floating-point error from rounding a whole replica count up by one.
_ROUNDING_TOLERANCE = 1e-9


def compute_baseline_recommendations(
    samples: DataFrame,
    policy: CpuPolicy = CpuPolicy(),
    names: Metrics = DEFAULT_METRIC_NAMES,
    config: Ranges = DEFAULT_SIGNAL_CONFIG,
) -> DataFrame:
    """Compute ``recommended`` replicas and the rate-limited ``desired_replicas`` for each tick with a CPU reading."""
    cpu = series.select_series(samples, names.cpu_seconds, {"job": "consumer"})
    cores = F.sum(col("increase") / ((col("last_at") - col("first_at")) / 1e6)).alias(
        "cpu_cores"
    )
    raw_replicas = (
        col("cpu_cores") / (policy.requested_cores * policy.target_utilization)
        - _ROUNDING_TOLERANCE
    )
    readings = (
        series.counter_window_increases(cpu, config.rate_seconds, config.tick_seconds)
        .groupBy("service", "tick", timestamp_micros("tick").alias("tick_at"))
        .agg(cores)
        .join(
            _latest_gauge(series.select_series(samples, names.replicas), config),
            TICK_KEYS,
            "left",
        )
        .withColumn("replicas", _clamp(col("gauge"), 1, 2**31 - 1).cast("int"))
        .withColumn(
            "recommended",
            ceil(_clamp(raw_replicas, policy.min_replicas, policy.max_replicas)).cast(
                "int"
            ),
        )
    )
    replicas = col("replicas")
    recommended = col("recommended")

    def with_desired_replicas(df: DataFrame, window: WindowSpec) -> DataFrame:
        def rolling_max(value: Column, seconds: int) -> Column:
            return F.max(value).over(
                window.rangeBetween(min(1 - to_micros(seconds), 0), 0)
            )

        stabilized = rolling_max(recommended, policy.stabilization_seconds)
        scale_down_floor = floor(rolling_max(replicas, MINUTE) * policy.down_factor)
        up_target = least(recommended, floor(replicas * float(policy.up_factor)))
        down_target = least(
            lit(policy.max_replicas), replicas, greatest(stabilized, scale_down_floor)
        )
        return df.withColumn(
            "desired_replicas",
            when(recommended >= replicas, up_target).otherwise(down_target).cast("int"),
        )

    lookback_ticks = math.ceil(
        max(policy.stabilization_seconds, MINUTE) / config.tick_seconds
    )
    timeline = Timeline.by_number(
        ["service"], "tick", width=to_micros(TICK_SLICE_SECONDS)
    )
    recommendations = apply_lookback_window(
        readings, timeline, lookback_ticks, with_desired_replicas
    )
    return recommendations.select(
        *TICK_KEYS, "cpu_cores", "replicas", "recommended", "desired_replicas"
    )


def _latest_gauge(samples: DataFrame, config: Ranges) -> DataFrame:
    """Return the latest finite value per service and tick across all series, breaking ties by largest value."""
    latest = F.max(struct("sampled_at", "sample_value"))
    covered_ticks = time_steps(
        "first_tick",
        shift("latest.sampled_at", config.gauge_seconds),
        config.tick_seconds,
    )
    return (
        samples.where(is_finite("sample_value"))
        .groupBy(
            "service", ceil_time("sampled_at", config.tick_seconds).alias("first_tick")
        )
        .agg(latest.alias("latest"))
        .withColumn("tick_at", explode(covered_ticks))
        .groupBy(*TICK_KEYS)
        .agg(F.max("latest")["sample_value"].alias("gauge"))
    )


def _clamp(value: Column, lower: int, upper: int) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))
