"""Per-service cost, SLA breach, scaling and capacity metrics computed from recorded ticks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnan,
    lit,
    signum,
    try_divide,
    when,
)

from eventlens.functions.numbers import is_finite, nan_to_null, sum_or_zero
from eventlens.functions.times import MINUTE, seconds_between, utc_date
from eventlens.operators.ordered import find_state_runs, with_previous
from eventlens.operators.scaling import distinct_ticks, tick_timeline
from eventlens.operators.signals import TICK_SECONDS
from eventlens.policy import DEFAULT_POLICY


def total_replica_minutes(tick_seconds: int = TICK_SECONDS) -> Column:
    """Aggregate replica-minutes as a cost proxy. Each tick counts as ``tick_seconds``, regardless of actual spacing."""
    return sum_or_zero(col("replicas")) * tick_seconds / MINUTE


def replica_minutes(ticks: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Compute replica-minutes and events processed per replica-minute for each service and day."""
    total_minutes = total_replica_minutes(tick_seconds)
    processed_events = tick_seconds * sum_or_zero(
        when(col("replicas").isNotNull(), nan_to_null("out_rate"))
    )
    return (
        distinct_ticks(ticks, "replicas", "out_rate")
        .groupBy("service", utc_date("tick_at").alias("tick_date"))
        .agg(
            count("*").alias("tick_count"),
            count("replicas").alias("sampled_ticks"),
            total_minutes.alias("replica_minutes"),
            F.max("replicas").alias("peak_replicas"),
            try_divide(processed_events, total_minutes).alias(
                "events_per_replica_minute"
            ),
        )
    )


def recovery_time(
    ticks: DataFrame,
    keys: Sequence[str] = ("service",),
    target_ms: float = DEFAULT_POLICY.delay_target_ms,
) -> DataFrame:
    """Return one row per breach of the delay target, from its first tick to the next tick within the target.

    Ticks with a null or NaN P95 neither start nor end a breach. ``recovered_at`` is null while a breach is ongoing.
    """
    p95 = col("p95_delay_ms")
    valid_ticks = (
        ticks.where(~isnan(p95) & p95.isNotNull())
        .select(*keys, "tick_at", p95)
        .distinct()
    )
    return (
        find_state_runs(
            valid_ticks,
            tick_timeline(keys),
            state=p95 > target_ms,
            peak_p95_ms=(F.max, p95),
        )
        .where("state")
        .select(
            *keys,
            col("first_at").alias("breached_at"),
            col("next_at").alias("recovered_at"),
            seconds_between("first_at", "next_at").alias("recovery_seconds"),
            col("row_count").alias("breach_ticks"),
            "peak_p95_ms",
        )
    )


def scaling_flaps(
    ticks: DataFrame, stabilization_seconds: int = 2 * MINUTE
) -> DataFrame:
    """Count each service's observed scaling events and flaps (direction reversals within the stabilization window)."""
    replica_counts = distinct_ticks(ticks.where(col("replicas") >= 1), "replicas")
    step = col("step")
    changes = (
        with_previous(replica_counts, tick_timeline(), before="replicas")
        .select("service", "tick_at", (col("replicas") - col("before")).alias("step"))
        .where(step != 0)
    )
    is_reversal = signum(step) != signum("step_before")
    in_stabilization_window = (
        seconds_between("changed_at", "tick_at") <= stabilization_seconds
    )
    return (
        with_previous(
            changes, tick_timeline(), step_before="step", changed_at="tick_at"
        )
        .unionByName(ticks.select("service"), allowMissingColumns=True)
        .groupBy("service")
        .agg(
            count_if(step > 0).alias("scale_ups"),
            count_if(step < 0).alias("scale_downs"),
            coalesce(F.max(F.abs(step)), lit(0)).alias("largest_step"),
            count_if(is_reversal & in_stabilization_window).alias("flaps"),
        )
    )


def replica_capacity(
    ticks: DataFrame, lag_target: float = DEFAULT_POLICY.lag_target
) -> DataFrame:
    """Estimate each service's events per second per replica, and the replicas needed for its peak input rate.

    A service only runs at capacity with a backlog, so the least-squares fit through the origin uses only those ticks.
    """
    replicas = col("replicas").cast("double")
    has_backlog = is_finite("consumer_lag") & (col("consumer_lag") > lag_target)
    is_saturated = has_backlog & is_finite("out_rate") & (replicas >= 1)
    slope = F.sum(when(is_saturated, col("out_rate") * replicas)) / F.sum(
        when(is_saturated, replicas * replicas)
    )
    rate = col("rate_per_replica")
    return (
        distinct_ticks(ticks, "consumer_lag", "in_rate", "out_rate", "replicas")
        .groupBy("service")
        .agg(
            count_if(is_saturated).alias("saturated_ticks"),
            slope.alias("rate_per_replica"),
            F.max(when(is_finite("in_rate"), col("in_rate"))).alias("peak_in_rate"),
        )
        .where(col("saturated_ticks") > 0)
        .withColumn("replicas_for_peak", when(rate > 0, col("peak_in_rate") / rate))
    )
