"""SLA risk scores and scaling recommendations over recorded ticks. Recommendations never affect later replica counts.

A tick produces a *proposal* if it completes a streak of high or low risk and the replica count can change. The
proposal's interval runs from the streak's first tick to the end of its cooldown. It becomes an *action* unless it
overlaps the previous action's interval. Proposals come from window functions, and actions from ``first_fit``.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnan,
    lag,
    least,
    lit,
    nullifzero,
    posexplode,
    struct,
    try_add,
    try_subtract,
    unix_micros,
    when,
)

from eventlens.functions.times import HOUR, to_micros
from eventlens.operators.first_fit import MIN_TIME_SENTINEL, first_fit
from eventlens.operators.ordered import (
    Timeline,
    apply_lookback_window,
    with_running_aggregate,
)
from eventlens.policy import MIN_TREND_BASE, Policy
from eventlens.session import materialize

SIGNAL_COLUMNS = ("consumer_lag", "p95_delay_ms", "in_rate", "out_rate")
RISK_TERM_COLUMNS = ("lag_term", "delay_term", "trend_term", "cost_term")
GAUGE_COLUMNS = (*SIGNAL_COLUMNS, "risk_score", "desired_replicas")
RECOMMENDATION_COLUMNS = (
    "service",
    "tick_at",
    *SIGNAL_COLUMNS,
    "replicas",
    "risk_score",
    "action",
    "desired_replicas",
)

TICK_SLICE_SECONDS = HOUR


def tick_timeline(keys: Sequence[str] = ("service",)) -> Timeline:
    return Timeline.by_time(keys, "tick_at", seconds=TICK_SLICE_SECONDS)


def distinct_ticks(ticks: DataFrame, *columns: str) -> DataFrame:
    """Select the tick keys and the given columns, dropping duplicate rows."""
    return ticks.select("service", "tick_at", *columns).distinct()


def fill_missing_signals(ticks: DataFrame) -> DataFrame:
    """Fill null signals with 0, and null or zero replica counts with 1. NaN values are preserved."""
    signals = {name: coalesce(name, lit(0.0)) for name in SIGNAL_COLUMNS}
    return ticks.withColumns({**signals, "replicas": running_replicas()})


def running_replicas() -> Column:
    return coalesce(nullifzero("replicas"), lit(1))


def rate_trend(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks, fill missing signals and add ``rate_trend``, the relative tick-to-tick change in input rate."""
    return apply_lookback_window(
        _prepare_signals(ticks), tick_timeline(), 1, _with_trend
    )


def risk_score(ticks: DataFrame, policy: Policy) -> DataFrame:
    """Add ``risk_score`` and its four terms. Lag, delay and a rising input rate raise the score; cost lowers it."""
    terms = {
        "lag_term": policy.lag_weight * col("consumer_lag") / policy.lag_target,
        "delay_term": policy.delay_weight
        * col("p95_delay_ms")
        / policy.delay_target_ms,
        "trend_term": policy.trend_weight * greatest("rate_trend", lit(0.0)),
        "cost_term": policy.cost_weight * col("replicas") / policy.max_replicas,
    }
    score = col("lag_term") + col("delay_term") + col("trend_term") - col("cost_term")
    return ticks.withColumns(terms).withColumn("risk_score", score)


def with_risk_band(scored_ticks: DataFrame, policy: Policy) -> DataFrame:
    """Add ``band``: high, low or mid. An idle service's NaN score maps to mid, so it does not trigger scaling."""
    risk = col("risk_score")
    band = when(~isnan(risk) & (risk > policy.up_threshold), "high").when(
        risk < policy.down_threshold, "low"
    )
    return scored_ticks.withColumn("band", band.otherwise("mid"))


def stepped_replicas(policy: Policy) -> tuple[Column, Column]:
    """Return the replica counts after a scale-up and after a scale-down, clamped to the policy's bounds."""
    replicas = col("replicas")
    return (
        least(try_add(replicas, lit(policy.up_step)), lit(policy.max_replicas)),
        greatest(
            try_subtract(replicas, lit(policy.down_step)), lit(policy.min_replicas)
        ),
    )


def cooldown_micros(policy: Policy) -> int:
    """Return the cooldown in microseconds. The minimum is 1, so an action's own tick cannot start the next streak."""
    return max(to_micros(policy.cooldown_seconds), 1)


def scaling_direction() -> Column:
    """Return ``up`` or ``down`` if ``desired_replicas`` differs from ``replicas``, otherwise null."""
    delta = col("desired_replicas").cast("long") - col("replicas")
    return when(delta > 0, "up").when(delta < 0, "down")


def scaling_actions(ticks: DataFrame, policy: Policy) -> DataFrame:
    """Return only the ticks at which the policy would have changed the replica count."""
    return _select_actions(
        _explode_proposals(_with_proposals(ticks, [policy]), "risk_score")
    ).select(
        "service",
        "tick_at",
        scaling_direction().alias("action"),
        "replicas",
        "desired_replicas",
        "risk_score",
    )


def compute_scaling_recommendations(ticks: DataFrame, policy: Policy) -> DataFrame:
    """Return each distinct tick with its risk score, ``action`` (up, down, hold or cooldown) and ``desired_replicas``."""
    return compute_incremental_recommendations(ticks, None, policy).select(
        *RECOMMENDATION_COLUMNS
    )


def compute_incremental_recommendations(
    ticks: DataFrame,
    prior_state: DataFrame | None,
    policy: Policy,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Compute recommendations for the ticks that follow ``prior_state``, with ``cooling_until`` in epoch microseconds.

    ``prior_state`` holds each service's last ``policy.longest_streak`` rows of earlier results, which is all the
    state the policy needs. ``materialize_fn`` persists an intermediate result that is read more than once.
    """
    scored_ticks = materialize_fn(_with_proposals(ticks, [policy], prior_state))
    proposals = _explode_proposals(scored_ticks)
    if prior_state is not None:
        # Carry over the latest action as a proposal that is always accepted.
        last_action = prior_state.groupBy("service").agg(
            F.max("tick_at").alias("tick_at"), F.max("cooling_until").alias("end")
        )
        seed_proposals = last_action.dropna().withColumns(
            {"start": lit(MIN_TIME_SENTINEL), "variant": lit(0)}
        )
        proposals = proposals.unionByName(seed_proposals, allowMissingColumns=True)
    actions = _select_actions(proposals).select(
        "service", "tick_at", "desired_replicas", "end"
    )
    ticks_with_actions = scored_ticks.drop("desired_replicas", "intervals").join(
        actions, ["service", "tick_at"], "left"
    )
    in_cooldown = unix_micros("tick_at") < col("cooling_until")
    return (
        with_running_aggregate(
            ticks_with_actions, tick_timeline(), "cooling_until", F.max, "end"
        )
        .where("is_new")
        .withColumn(
            "action",
            coalesce(scaling_direction(), when(in_cooldown, "cooldown"), lit("hold")),
        )
        .withColumn("desired_replicas", coalesce("desired_replicas", "replicas"))
        .select(*RECOMMENDATION_COLUMNS, "cooling_until")
    )


def health_gauges(recommendations: DataFrame) -> DataFrame:
    """Unpivot the six published gauges into one row per tick and gauge."""
    gauges = recommendations.withColumn(
        "desired_replicas", col("desired_replicas").cast("double")
    )
    return gauges.unpivot(
        ["service", "tick_at"], list(GAUGE_COLUMNS), "gauge_name", "gauge_value"
    )


def policy_sweep(
    ticks: DataFrame,
    policy: Policy,
    up_confirms: Sequence[int] = (1, 2, 3),
    cooldowns: Sequence[int] = (0, 60, 120),
) -> DataFrame:
    """Count each service's scale-ups and scale-downs under every combination of confirmation count and cooldown."""
    variants = [
        replace(policy, up_confirm=count, cooldown_seconds=cooldown)
        for count in up_confirms
        for cooldown in cooldowns
    ]
    actions = _select_actions(
        _explode_proposals(_with_proposals(ticks, variants))
    ).withColumn("action", scaling_direction())
    service_variants = (
        ticks.select("service")
        .distinct()
        .withColumn("variant", explode(lit(list(range(len(variants))))))
    )
    setting_columns = (
        lit([getattr(variant, name) for variant in variants])[col("variant")].alias(
            name
        )
        for name in ("up_confirm", "cooldown_seconds")
    )
    return (
        actions.unionByName(service_variants, allowMissingColumns=True)
        .groupBy("service", *setting_columns)
        .agg(
            count_if(col("action") == "up").alias("scale_ups"),
            count_if(col("action") == "down").alias("scale_downs"),
        )
    )


def _prepare_signals(ticks: DataFrame) -> DataFrame:
    return fill_missing_signals(distinct_ticks(ticks, *SIGNAL_COLUMNS, "replicas"))


def _with_trend(readings: DataFrame, history: WindowSpec) -> DataFrame:
    prev_rate = lag("in_rate", default=0.0).over(history)
    return readings.withColumn(
        "rate_trend",
        (col("in_rate") - prev_rate) / greatest(prev_rate, lit(MIN_TREND_BASE)),
    )


def _with_proposals(
    ticks: DataFrame, variants: Sequence[Policy], prior_state: DataFrame | None = None
) -> DataFrame:
    """Score ticks and add ``intervals``: one proposal interval per variant, with a null start if there is no streak.

    Variants may differ only in confirmation counts and cooldown, which lets them share one pass over the ticks.
    Rows from ``prior_state`` are included with ``is_new`` set to false.
    """
    policy = variants[0]
    is_high_risk = col("band") == "high"
    tick_micros = unix_micros("tick_at")
    scale_up_replicas, scale_down_replicas = stepped_replicas(policy)

    def find_streak_start(band: str, length: int, history: WindowSpec) -> Column:
        is_streak = (
            count_if(col("band") == band).over(history.rowsBetween(1 - length, 0))
            == length
        )
        return when(is_streak, lag(tick_micros, length - 1).over(history))

    def build_interval(variant: Policy, history: WindowSpec) -> Column:
        start = coalesce(
            find_streak_start("high", variant.up_confirm, history),
            find_streak_start("low", variant.down_confirm, history),
        )
        return struct(
            start.alias("start"), (tick_micros + cooldown_micros(variant)).alias("end")
        )

    def build_proposals(readings: DataFrame, history: WindowSpec) -> DataFrame:
        scored_ticks = with_risk_band(
            risk_score(_with_trend(readings, history), policy), policy
        )
        return scored_ticks.select(
            *readings.columns,
            "risk_score",
            when(is_high_risk, scale_up_replicas)
            .otherwise(scale_down_replicas)
            .alias("desired_replicas"),
            array(*(build_interval(variant, history) for variant in variants)).alias(
                "intervals"
            ),
        )

    readings = _prepare_signals(ticks).withColumn("is_new", lit(True))
    if prior_state is not None:
        readings = readings.union(
            prior_state.withColumn("is_new", lit(False)).select(*readings.columns)
        )
    return apply_lookback_window(
        readings,
        tick_timeline(),
        max(variant.longest_streak for variant in variants),
        build_proposals,
    )


def _explode_proposals(scored_ticks: DataFrame, *extra_columns: str) -> DataFrame:
    columns = ("service", "tick_at", "replicas", "desired_replicas", *extra_columns)
    return (
        scored_ticks.where(col("is_new") & scaling_direction().isNotNull())
        .select(*columns, posexplode("intervals").alias("variant", "interval"))
        .select(*columns, "variant", "interval.*")
        .where(col("start").isNotNull())
    )


def _select_actions(proposals: DataFrame) -> DataFrame:
    return first_fit(proposals, ["service", "variant"], to_micros(TICK_SLICE_SECONDS))
