"""Forecasts from a service's recent ticks. Models train on the earlier part of the history and score the rest."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    element_at,
    get,
    greatest,
    lit,
    log1p,
    reverse,
    size,
    when,
)

from eventlens.functions.numbers import is_finite
from eventlens.learning.linear import fit_least_squares, fit_probability
from eventlens.operators.ordered import apply_lookback_window
from eventlens.operators.scaling import (
    SIGNAL_COLUMNS,
    distinct_ticks,
    running_replicas,
    tick_timeline,
)
from eventlens.operators.time_range import TimeRange
from eventlens.policy import DEPLOYED_POLICY, Policy
from eventlens.session import materialize

TRAIN_FRACTION = 0.75


def forecast_input_rate(ticks: DataFrame, num_lags: int = 12) -> DataFrame:
    """Forecast each input rate after the training cutoff from the previous ``num_lags`` rates, with one model for all services.

    The minimum recent rate is also a feature, because it is the baseline that traffic returns to after a burst.
    """

    def with_lagged_rates(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "earlier",
            reverse(collect_list("in_rate").over(window.rowsBetween(-num_lags, -1))),
        )

    rates = distinct_ticks(ticks.where(is_finite("in_rate")), "in_rate")
    examples = materialize(
        apply_lookback_window(
            rates, tick_timeline(), num_lags, with_lagged_rates
        ).where(size("earlier") > 0)
    )
    lagged_rates = [
        coalesce(get("earlier", index), element_at("earlier", -1))
        for index in range(num_lags)
    ]
    cutoff = TimeRange.of(ticks, "tick_at").instant_at(TRAIN_FRACTION)
    training = examples.where(col("tick_at") <= cutoff)
    forecast = fit_least_squares(
        training,
        [*lagged_rates, array_min("earlier")],
        col("in_rate"),
        fallback=lagged_rates[0],
    )
    return examples.where(col("tick_at") > cutoff).select(
        "service",
        "tick_at",
        col("in_rate").alias("actual_rate"),
        lagged_rates[0].alias("previous_rate"),
        greatest(forecast, lit(0.0)).alias("forecast_rate"),
    )


def predict_breaches(
    ticks: DataFrame, policy: Policy = DEPLOYED_POLICY, horizon: int = 2
) -> DataFrame:
    """Predict, for each held-out tick, the ``probability`` that P95 delay exceeds its target ``horizon`` measured ticks later."""
    p95, lag, in_rate, out_rate = map(
        _positive_or_zero, ("p95_delay_ms", "consumer_lag", "in_rate", "out_rate")
    )
    is_breach = col("p95_delay_ms") > policy.delay_target_ms
    trend_signals = [
        log1p(p95 / policy.delay_target_ms),
        log1p(lag / policy.lag_target),
        log1p(in_rate),
    ]
    base_features = [
        *trend_signals,
        log1p(out_rate),
        log1p(lag / (1 + out_rate)),
        is_breach.cast("double"),
        running_replicas() / policy.max_replicas,
    ]

    def with_lagged_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        deltas = (
            coalesce(signal - F.lag(signal).over(window), lit(0.0))
            for signal in trend_signals
        )
        # Each row provides the label for the tick `horizon` rows earlier.
        return df.withColumn("known", array(*base_features, *deltas)).withColumns(
            {
                "known": F.lag("known", horizon).over(window),
                "known_at": F.lag("tick_at", horizon).over(window),
            }
        )

    measured_ticks = distinct_ticks(
        ticks.where(is_finite("p95_delay_ms")), *SIGNAL_COLUMNS, "replicas"
    )
    examples = materialize(
        apply_lookback_window(
            measured_ticks, tick_timeline(), horizon + 1, with_lagged_features
        )
        .where(col("known_at").isNotNull())
        .select("service", "known_at", "known", "tick_at", is_breach.alias("breached"))
    )
    cutoff = TimeRange.of(ticks, "tick_at").instant_at(TRAIN_FRACTION)
    features = [
        col("known")[index] for index in range(len(base_features) + len(trend_signals))
    ]
    probability = fit_probability(
        examples.where(col("tick_at") <= cutoff), features, col("breached")
    )
    return examples.where(col("known_at") > cutoff).select(
        "service",
        col("known_at").alias("tick_at"),
        "breached",
        probability.alias("probability"),
    )


def _positive_or_zero(name: str) -> Column:
    """Return the column's value if it is finite and positive, otherwise 0."""
    return when(is_finite(name) & (col(name) > 0), col(name)).otherwise(0.0)
