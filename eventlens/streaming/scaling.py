"""Streaming scaling recommendations and SLA alerts, computed from ticks or metric samples.

Each micro-batch is combined with each service's most recent results and passed to the batch operators, which split a
service's history into time slices. A tick that is not newer than those results is either dropped as a duplicate or
written to the late-rows table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull
from pyspark.sql.streaming import StreamingQuery

from eventlens import schemas
from eventlens.functions.times import shift
from eventlens.operators import alerts, scaling
from eventlens.operators.joins import join_summary
from eventlens.operators.ordered import get_latest_rows
from eventlens.operators.signals import (
    DEFAULT_METRIC_NAMES,
    DEFAULT_SIGNAL_CONFIG,
    Metrics,
    Ranges,
    compute_scaler_signals,
)
from eventlens.policy import Policy
from eventlens.sources import folders
from eventlens.sources.folders import MaterializeFn
from eventlens.sources.keyed_table import KeyedTable, partition_by_hash
from eventlens.streaming.carry_over import BatchStateStore
from eventlens.streaming.horizon import (
    WatermarkedBatch,
    foreach_watermarked_batch,
    late_rows_path,
)
from eventlens.streaming.runner import Batch, Runner

RECOMMENDATIONS_SCHEMA = (
    f"{schemas.TICKS_SCHEMA}, risk_score DOUBLE, action STRING, desired_replicas INT"
)
GAUGES_SCHEMA = (
    "service STRING, gauge_name STRING, tick_at TIMESTAMP, gauge_value DOUBLE"
)
ALERTS_SCHEMA = "service STRING, alert_name STRING, tick_at TIMESTAMP, transition STRING, observed DOUBLE"

_RECOMMENDATION_STATE_SCHEMA = f"{RECOMMENDATIONS_SCHEMA}, cooling_until BIGINT"
_ALERT_STATE_SCHEMA = f"{ALERTS_SCHEMA}, is_over BOOLEAN, is_on BOOLEAN"

PublishFn = Callable[[DataFrame, Batch], object]


def stream_recommendations(
    ticks: DataFrame, publish: PublishFn, late_path: str, runner: Runner, policy: Policy
) -> StreamingQuery:
    """Call ``publish`` with each batch's rows of ``operators.scaling.compute_scaling_recommendations``."""
    return _process_incrementally_by_key(
        ticks,
        ["service"],
        lambda new_ticks, state, materialize: scaling.compute_incremental_recommendations(
            new_ticks, state, policy, materialize
        ),
        lambda recommendations, batch: publish(
            recommendations.select(*scaling.RECOMMENDATION_COLUMNS), batch
        ),
        BatchStateStore(runner, _RECOMMENDATION_STATE_SCHEMA),
        policy.longest_streak,
        late_path,
    )


def write_recommendations(
    ticks: DataFrame, output: str, runner: Runner, gauges_path: str, policy: Policy
) -> StreamingQuery:
    """Append each tick's recommendation to ``output`` and its six gauges to ``gauges_path``."""

    def publish(recommendations: DataFrame, batch: Batch) -> None:
        folders.append_segment(recommendations, output, batch.name)
        folders.append_segment(
            scaling.health_gauges(recommendations), gauges_path, batch.name
        )

    return stream_recommendations(
        ticks, publish, late_rows_path(output), runner, policy
    )


def gauge_snapshot(
    ticks: DataFrame, output: str, runner: Runner, policy: Policy, partitions: int = 4
) -> StreamingQuery:
    """Upsert each service's six latest gauges. An older tick never overwrites a newer one, even across runs."""
    table = KeyedTable(
        ticks.sparkSession,
        output,
        ("service", "gauge_name"),
        partition_by_hash("service", partitions),
    )

    def upsert_gauges(recommendations: DataFrame, _: Batch) -> None:
        table.upsert(
            scaling.health_gauges(
                get_latest_rows(recommendations, ["service"], "tick_at", 1)
            ),
            newest_by="tick_at",
        )

    return stream_recommendations(
        ticks, upsert_gauges, late_rows_path(output), runner, policy
    )


def sla_alerts(
    ticks: DataFrame, output: str, runner: Runner, policy: Policy
) -> StreamingQuery:
    """Append a row whenever a service's delay or lag alert is raised or cleared."""

    def publish(alert_states: DataFrame, batch: Batch) -> None:
        transitions = alert_states.where(isnotnull("transition")).select(
            *alerts.ALERT_KEYS, "tick_at", "transition", "observed"
        )
        folders.append_if_not_empty(transitions, output, batch.name)

    return _process_incrementally_by_key(
        alerts.get_alert_readings(ticks, policy),
        alerts.ALERT_KEYS,
        lambda new_readings, state, _: alerts.update_alert_states(
            new_readings, state, policy
        ),
        publish,
        BatchStateStore(runner, _ALERT_STATE_SCHEMA),
        policy.longest_streak,
        late_rows_path(output),
    )


def write_recommendations_from_samples(
    streams: Sequence[DataFrame],
    output: str,
    runner: Runner,
    policy: Policy,
    names: Metrics = DEFAULT_METRIC_NAMES,
    signal_config: Ranges = DEFAULT_SIGNAL_CONFIG,
    add_derived_series: Callable[[DataFrame], DataFrame] = lambda samples: samples,
) -> StreamingQuery:
    """Maintain a table of signals and recommendations per service and tick, from streams of metric samples.

    The table always matches the batch result over all on-time samples. Ticks before the watermark are final; the rest
    are provisional. The state holds each service's most recent final ticks and the samples still within the lookback
    window of later ticks. ``add_derived_series`` can add series computed from the existing ones.
    """
    recommendation_store = BatchStateStore(
        runner.child("advice"), _RECOMMENDATION_STATE_SCHEMA
    )
    sample_store = BatchStateStore(runner.child("samples"), schemas.SAMPLES_SCHEMA)

    def process_batch(watermarked: WatermarkedBatch) -> None:
        state = recommendation_store.before(watermarked.batch)
        samples = sample_store.before(watermarked.batch)
        for new_samples in watermarked.inputs:
            samples = samples.unionByName(new_samples)
        # Add a sample with no metric at each recent tick so that ticks are still generated across gaps in the samples.
        placeholders = state.select("service", col("tick_at").alias("sampled_at"))
        signals = compute_scaler_signals(
            add_derived_series(samples).unionByName(
                placeholders, allowMissingColumns=True
            ),
            names,
            signal_config,
        )
        is_final = col("tick_at") < watermarked.horizon
        with folders.scratch_tables(samples.sparkSession, "advice") as materialize:
            new_ticks, _ = _split_late_ticks(signals, state, ["service"])
            recommendations = materialize(
                scaling.compute_incremental_recommendations(
                    materialize(new_ticks), state, policy, materialize
                )
            )
            watermarked.publish(
                recommendations, is_final, output, *scaling.RECOMMENDATION_COLUMNS
            )
            finalized = state.unionByName(recommendations.where(is_final))
            state = recommendation_store.leave(
                watermarked.batch,
                get_latest_rows(
                    finalized, ["service"], "tick_at", policy.longest_streak
                ),
            )
        lookback_starts = state.groupBy("service").agg(
            shift(F.max("tick_at"), -signal_config.longest).alias("seen_from")
        )
        unexpired_samples = join_summary(
            samples, lookback_starts, "service", how="left"
        ).where("(sampled_at < seen_from) IS NOT TRUE")
        sample_store.leave(watermarked.batch, unexpired_samples.drop("seen_from"))

    return foreach_watermarked_batch(
        [(stream, "sampled_at") for stream in streams],
        process_batch,
        late_rows_path(output),
        runner,
    )


def _process_incrementally_by_key(
    ticks: DataFrame,
    keys: list[str],
    compute_results: Callable[[DataFrame, DataFrame, MaterializeFn], DataFrame],
    publish: PublishFn,
    state_store: BatchStateStore,
    history_size: int,
    late_path: str,
) -> StreamingQuery:
    """Compute and publish results for each batch's new ticks, keeping the last ``history_size`` per key as state."""

    def process_batch(batch: Batch) -> None:
        state = state_store.before(batch)
        new_ticks, late_ticks = _split_late_ticks(batch.rows, state, keys)
        folders.append_if_not_empty(
            late_ticks.join(state, [*keys, "tick_at"], "left_anti"),
            late_path,
            batch.name,
        )
        with folders.scratch_tables(state.sparkSession, "ticks") as materialize:
            results = materialize(compute_results(new_ticks, state, materialize))
            publish(results, batch)
            state_store.leave(
                batch,
                get_latest_rows(
                    state.unionByName(results), keys, "tick_at", history_size
                ),
            )

    return state_store.runner.each_batch(ticks, process_batch)


def _split_late_ticks(
    ticks: DataFrame, state: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ticks into (new, late). A tick is late if it is at or before its key's latest tick in ``state``."""
    joined = join_summary(
        ticks,
        state.groupBy(*keys).agg(F.max("tick_at").alias("last_at")),
        *keys,
        how="left",
    )
    is_new = expr("last_at IS NULL OR tick_at > last_at")
    return joined.where(is_new).drop("last_at"), joined.where(~is_new).drop("last_at")
