"""Delay and lag alerts per service, debounced using the policy's confirmation counts."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from eventlens.functions.times import to_micros
from eventlens.operators.ordered import (
    Timeline,
    apply_lookback_window,
    with_running_aggregate,
)
from eventlens.operators.scaling import TICK_SLICE_SECONDS
from eventlens.policy import Policy

ALERT_KEYS = ["service", "alert_name"]


def get_alert_readings(ticks: DataFrame, policy: Policy) -> DataFrame:
    """Return each alert's ``observed`` value per tick and whether it ``is_over`` target, skipping null and NaN."""
    alert_rules = {
        "delay": ("p95_delay_ms", policy.delay_target_ms),
        "lag": ("consumer_lag", policy.lag_target),
    }
    reading_structs = (
        struct(
            lit(name).alias("alert_name"),
            col(signal).alias("observed"),
            (col(signal) > target).alias("is_over"),
        )
        for name, (signal, target) in alert_rules.items()
    )
    readings = ticks.select("service", "tick_at", inline(array(*reading_structs)))
    return readings.where(col("observed").isNotNull() & ~isnan("observed"))


def update_alert_states(
    readings: DataFrame, previous_states: DataFrame, policy: Policy
) -> DataFrame:
    """Deduplicate readings and add the resulting alert state ``is_on``, plus the ``transition`` if it changed.

    ``up_confirm`` consecutive readings over the target raise an alert, and ``down_confirm`` at or below it clear it.
    ``previous_states`` holds each alert's last ``policy.longest_streak`` rows from earlier results.
    """
    is_over = col("is_over")

    def with_confirmed_state(df: DataFrame, window: WindowSpec) -> DataFrame:
        def has_streak(condition: Column, length: int) -> Column:
            return count_if(condition).over(window.rowsBetween(1 - length, 0)) == length

        state = when(
            has_streak(is_over, policy.up_confirm)
            | has_streak(~is_over, policy.down_confirm),
            is_over,
        )
        return df.withColumn("verdict", coalesce("is_on", state))

    timeline = Timeline.by_number(ALERT_KEYS, "at", width=to_micros(TICK_SLICE_SECONDS))
    combined = (
        readings.distinct()
        .unionByName(previous_states, allowMissingColumns=True)
        .withColumn("at", unix_micros("tick_at"))
    )
    evaluated = apply_lookback_window(
        combined, timeline, policy.longest_streak, with_confirmed_state
    )
    timestamped = evaluated.withColumn(
        "dated", when(isnotnull("verdict"), struct("at", "verdict"))
    )
    was_on = coalesce("before.verdict", lit(False))
    transition = when(col("verdict") > was_on, "raised").when(
        col("verdict") < was_on, "cleared"
    )
    return (
        with_running_aggregate(
            timestamped, timeline, "before", F.max, "dated", strictly_before=True
        )
        .where(isnull("is_on"))
        .select(
            *readings.columns,
            coalesce("verdict", was_on).alias("is_on"),
            transition.alias("transition")
        )
    )
