"""Observed replica count changes, with the scaler responsible and their effect on the signals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    inline,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from eventlens.functions.numbers import is_finite
from eventlens.functions.times import floor_to, to_micros
from eventlens.operators.experiments import join_runs_to_ticks
from eventlens.operators.ordered import with_previous
from eventlens.operators.scaling import SIGNAL_COLUMNS, distinct_ticks, tick_timeline
from eventlens.operators.signals import TICK_KEYS
from eventlens.operators.time_range import TimeRange
from eventlens.policy import DEFAULT_POLICY
from eventlens.session import materialize

_SHORT_NAMES = dict(zip(SIGNAL_COLUMNS, ("lag", "p95", "in_rate", "out_rate")))
_SIDES = ("before", "after")


def find_scaling_events(
    ticks: DataFrame,
    runs: DataFrame,
    window_seconds: int = DEFAULT_POLICY.cooldown_seconds,
) -> DataFrame:
    """Return the ticks where a service's replica count changed, considering only readings with at least one replica.

    Each row includes the load-test run active at the previous tick (the most recently started, if runs overlap), and
    the mean of each signal's finite values over the ``window_seconds`` ending at that tick and starting at this one.
    """
    valid_ticks = distinct_ticks(
        ticks.where(col("replicas") >= 1), *SIGNAL_COLUMNS, "replicas"
    )
    replica_counts = valid_ticks.select(
        *TICK_KEYS, col("replicas").alias("to_replicas")
    )
    lagged = with_previous(
        replica_counts,
        tick_timeline(),
        previous_at="tick_at",
        from_replicas="to_replicas",
    )
    changes = materialize(lagged.where(col("from_replicas") != col("to_replicas")))
    decision_ticks = changes.select("service", col("previous_at").alias("tick_at"))
    active_runs = (
        join_runs_to_ticks(runs, decision_ticks, TimeRange.of(ticks, "tick_at"))
        .groupBy("service", col("tick_at").alias("previous_at"))
        .agg(F.max(struct("started_at", "run_id", "scaler")).alias("run"))
    )
    means = _means_before_and_after(changes, valid_ticks, to_micros(window_seconds))
    enriched = changes.join(active_runs, ["service", "previous_at"], "left").join(
        means, TICK_KEYS
    )
    return enriched.select(
        *TICK_KEYS,
        "previous_at",
        "from_replicas",
        "to_replicas",
        "run.run_id",
        "run.scaler",
        *means.columns[len(TICK_KEYS) :],
    )


def _means_before_and_after(
    changes: DataFrame, ticks: DataFrame, window_micros: int
) -> DataFrame:
    """Average signals before and after each change with a bucketed range join. A window spans at most two buckets."""

    def build_window(side: str, start: Column) -> Column:
        return struct(
            lit(side).alias("side"),
            start.alias("first"),
            (start + (window_micros - 1)).alias("last"),
        )

    window_starts = (
        unix_micros("previous_at") - (window_micros - 1),
        unix_micros("tick_at"),
    )
    windows = changes.select(
        *TICK_KEYS, inline(array(*map(build_window, _SIDES, window_starts)))
    )
    buckets = explode(
        sequence(floor_to(col("first"), window_micros), "last", lit(window_micros))
    )
    readings = ticks.select(
        "service", unix_micros("tick_at").alias("at"), *SIGNAL_COLUMNS
    )
    means = (
        avg(when((col("side") == side) & is_finite(signal), col(signal))).alias(
            f"{short_name}_{side}"
        )
        for signal, short_name in _SHORT_NAMES.items()
        for side in _SIDES
    )
    return (
        windows.withColumn("period", buckets)
        .join(
            readings.withColumn("period", floor_to(col("at"), window_micros)),
            ["service", "period"],
        )
        .where(col("at").between(col("first"), col("last")))
        .groupBy(*TICK_KEYS)
        .agg(*means)
    )
