"""Grid search for the risk score's weights and thresholds, using ticks from recorded load tests.

Recorded ticks have no counterfactual outcomes, so each tick's risk band is evaluated as a scaling decision against
whether a breach actually followed. A high band costs one extra replica and prevents that breach. A low band saves a
replica and doubles the breach cost. Both incur the cost of the rebalance caused by changing the replica count.
"""

from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from eventlens.functions.numbers import is_finite, sum_or_zero
from eventlens.functions.times import MINUTE
from eventlens.learning.forecasts import TRAIN_FRACTION
from eventlens.operators import scaling
from eventlens.operators.experiments import join_runs_to_ticks
from eventlens.operators.ordered import apply_lookback_window
from eventlens.operators.signals import TICK_SECONDS
from eventlens.operators.time_range import TimeRange
from eventlens.policy import DEPLOYED_POLICY, Policy
from eventlens.session import materialize

WEIGHT_PARAMS = ("lag_weight", "delay_weight", "trend_weight", "cost_weight")
TUNED_PARAMS = (*WEIGHT_PARAMS, "up_threshold", "down_threshold")
TICK_MINUTES = TICK_SECONDS / MINUTE

# Search grid: the current total weight is split into this many equal increments, and thresholds use the steps below.
WEIGHT_GRID_STEPS = 6
THRESHOLD_STEPS_PER_UNIT = 20
THRESHOLD_RANGE = (-1, 4)


@dataclass(frozen=True)
class CostWeights:
    """Costs of one minute above the delay target and of one rebalance, in replica-minutes."""

    breach_minute: float = 2.0
    rebalance: float = 0.2


def tune_risk_score(
    runs: DataFrame,
    ticks: DataFrame,
    policy: Policy = DEPLOYED_POLICY,
    costs: CostWeights = CostWeights(),
    horizon: int = 2,
) -> DataFrame:
    """Return the current and tuned parameters, each evaluated on the training runs and on the later, held-out runs."""
    time_range = TimeRange.of(ticks, "tick_at")
    cutoff = time_range.instant_at(TRAIN_FRACTION)
    split = when(col("started_at") > cutoff, "held_out").when(
        col("outcome_at") <= cutoff, "training"
    )
    decisions = materialize(
        join_runs_to_ticks(runs, _label_outcomes(ticks, policy, horizon), time_range)
        .select(
            split.alias("part"),
            "consumer_lag",
            "p95_delay_ms",
            "rate_trend",
            "replicas",
            "breached",
        )
        .where(col("part").isNotNull())
    )
    tuned_policy = _find_best_policy(
        decisions.where(col("part") == "training"), policy, costs
    )
    return _evaluate_policy(decisions, "current", policy, costs).unionByName(
        _evaluate_policy(decisions, "tuned", tuned_policy, costs)
    )


def _label_outcomes(ticks: DataFrame, policy: Policy, horizon: int) -> DataFrame:
    """Label the inputs of each finite risk score with whether the service ``breached`` ``horizon`` measured ticks later."""
    inputs = struct("tick_at", "consumer_lag", "p95_delay_ms", "rate_trend", "replicas")

    def with_lagged_inputs(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("inputs", F.lag(inputs, horizon).over(window))

    measured_ticks = scaling.rate_trend(ticks).where(is_finite("p95_delay_ms"))
    is_breach = col("p95_delay_ms") > policy.delay_target_ms
    return (
        apply_lookback_window(
            measured_ticks, scaling.tick_timeline(), horizon, with_lagged_inputs
        )
        .select(
            "service",
            "inputs.*",
            col("tick_at").alias("outcome_at"),
            is_breach.alias("breached"),
        )
        .where(is_finite("consumer_lag") & is_finite("rate_trend"))
    )


def _scaling_costs(policy: Policy, costs: CostWeights) -> tuple[Column, Column]:
    """Return a tick's marginal costs of scaling up and down. Each is null at its replica limit, where scaling is a no-op."""
    net_replica_cost = TICK_MINUTES * (
        1 - when(col("breached"), costs.breach_minute).otherwise(0.0)
    )
    replicas = col("replicas")
    return (
        when(replicas < policy.max_replicas, costs.rebalance + net_replica_cost),
        when(replicas > policy.min_replicas, costs.rebalance - net_replica_cost),
    )


def _find_best_policy(
    decisions: DataFrame, policy: Policy, costs: CostWeights
) -> Policy:
    """Run the grid search in one pass: build a score histogram per weight set, then take cumulative sums over its bins."""
    current_weights = [getattr(policy, name) for name in WEIGHT_PARAMS]
    allocations = (
        parts
        for parts in product(range(WEIGHT_GRID_STEPS + 1), repeat=len(WEIGHT_PARAMS))
        if sum(parts) == WEIGHT_GRID_STEPS
    )
    candidates = [
        current_weights,
        *(
            [sum(current_weights) * part / WEIGHT_GRID_STEPS for part in parts]
            for parts in allocations
        ),
    ]

    risk_terms = scaling.risk_score(
        decisions, replace(policy, **dict.fromkeys(WEIGHT_PARAMS, 1.0))
    )
    lag, delay, trend, cost = (
        col("weights")[index] * col(term)
        for index, term in enumerate(scaling.RISK_TERM_COLUMNS)
    )
    score = lag + delay + trend - cost
    min_bin, max_bin = (bound * THRESHOLD_STEPS_PER_UNIT for bound in THRESHOLD_RANGE)
    score_bin = floor(
        least(
            greatest(score * THRESHOLD_STEPS_PER_UNIT, lit(min_bin - 1)), lit(max_bin)
        )
    )
    scale_up_cost, scale_down_cost = _scaling_costs(policy, costs)
    bins = (
        risk_terms.select(
            "*", posexplode(lit(candidates)).alias("candidate", "weights")
        )
        .groupBy("candidate", score_bin.alias("bin"))
        .agg(
            sum_or_zero(scale_up_cost).alias("if_high"),
            sum_or_zero(scale_down_cost).alias("if_low"),
        )
    )
    # At a bin's lower edge, an up threshold marks that bin and all above it high; a down threshold marks all below it low.
    asc_window = Window.partitionBy("candidate").orderBy("bin")
    desc_window = Window.partitionBy("candidate").orderBy(desc("bin"))
    best = (
        bins.withColumns(
            {
                "up_cost": F.sum("if_high").over(desc_window),
                "down_cost": F.sum("if_low").over(asc_window) - col("if_low"),
            }
        )
        .where(col("bin") >= min_bin)
        .withColumn("down", F.min(struct("down_cost", "bin")).over(asc_window))
        .orderBy(F.round(col("up_cost") + col("down.down_cost"), 6), "candidate", "bin")
        .first()
    )
    if best is None:
        return policy
    thresholds = (
        best.bin / THRESHOLD_STEPS_PER_UNIT,
        best.down.bin / THRESHOLD_STEPS_PER_UNIT,
    )
    return replace(
        policy, **dict(zip(TUNED_PARAMS, (*candidates[best.candidate], *thresholds)))
    )


def _evaluate_policy(
    decisions: DataFrame, policy_name: str, policy: Policy, costs: CostWeights
) -> DataFrame:
    scale_up_cost, scale_down_cost = _scaling_costs(policy, costs)
    scales_up = (col("band") == "high") & scale_up_cost.isNotNull()
    scales_down = (col("band") == "low") & scale_down_cost.isNotNull()
    replica_delta = scales_up.cast("int") - scales_down.cast("int")
    breach_minutes = TICK_MINUTES * sum_or_zero(
        when(col("breached"), 1 - replica_delta)
    )
    added_replica_minutes = TICK_MINUTES * F.sum(replica_delta)
    rebalance_count = count_if(replica_delta != 0)
    param_columns = (
        lit(float(getattr(policy, param))).alias(param) for param in TUNED_PARAMS
    )
    return (
        scaling.with_risk_band(scaling.risk_score(decisions, policy), policy)
        .groupBy(lit(policy_name).alias("settings"), "part")
        .agg(
            *param_columns,
            count("*").alias("tick_count"),
            breach_minutes.alias("breach_minutes"),
            added_replica_minutes.alias("added_replica_minutes"),
            rebalance_count.alias("changes"),
            (
                costs.breach_minute * breach_minutes
                + added_replica_minutes
                + costs.rebalance * rebalance_count
            ).alias("cost"),
        )
    )
