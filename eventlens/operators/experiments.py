"""Load test results, computed from a table of runs and the ticks recorded during them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    sqrt,
    try_divide,
    unix_micros,
    var_samp,
    when,
)

from eventlens.functions.numbers import nan_to_null
from eventlens.functions.times import (
    MINUTE,
    floor_time,
    floor_to,
    to_micros,
    time_steps,
)
from eventlens.operators.scaling import distinct_ticks
from eventlens.operators.service_history import recovery_time, total_replica_minutes
from eventlens.operators.signals import TICK_SECONDS
from eventlens.operators.time_range import TimeRange

RUN_KEYS = ["run_id", "service", "scenario", "scaler"]

# Roughly the length of a run, so each run spans few buckets and each bucket holds few ticks from other runs.
JOIN_BUCKET_SECONDS = 15 * MINUTE


def join_runs_to_ticks(
    runs: DataFrame, ticks: DataFrame, tick_range: TimeRange | None = None
) -> DataFrame:
    """Join each run to its service's ticks from ``started_at`` (inclusive) to ``ended_at`` (exclusive).

    The join keys are service and time bucket, so a run is only compared with nearby ticks. Buckets are clipped to
    ``tick_range``, the time range covered by the ticks, so a mistyped year in ``runs`` cannot inflate the join.
    """
    tick_range = tick_range or TimeRange.of(ticks, "tick_at")
    start = greatest("started_at", tick_range.instant_at(0))
    end = least("ended_at", tick_range.end())
    buckets = time_steps(
        floor_time(start, JOIN_BUCKET_SECONDS), end, JOIN_BUCKET_SECONDS
    )
    return (
        runs.where(col("started_at") < col("ended_at"))
        .select(*RUN_KEYS, "started_at", "ended_at", explode(buckets).alias("period"))
        .join(
            ticks.withColumn("period", floor_time("tick_at", JOIN_BUCKET_SECONDS)),
            ["service", "period"],
        )
        .where(
            (col("started_at") <= col("tick_at")) & (col("tick_at") < col("ended_at"))
        )
        .drop("period")
    )


def run_summaries(runs: DataFrame, ticks: DataFrame) -> DataFrame:
    """Summarize each run that has ticks: mean P95 delay, lag and throughput, cost, and mean completed recovery time."""
    run_ticks = join_runs_to_ticks(
        runs,
        distinct_ticks(ticks, "p95_delay_ms", "consumer_lag", "out_rate", "replicas"),
    )
    recoveries = (
        recovery_time(run_ticks, ["run_id"])
        .groupBy("run_id")
        .agg(_mean("recovery_seconds"))
    )
    run_metrics = run_ticks.groupBy(*RUN_KEYS).agg(
        _mean("p95_delay_ms"),
        _mean("consumer_lag"),
        _mean("out_rate").alias("throughput"),
        total_replica_minutes().alias("replica_minutes"),
    )
    return run_metrics.join(recoveries, "run_id", "left")


def experiment_summary(runs: DataFrame, ticks: DataFrame) -> DataFrame:
    """Average run metrics by service, scenario and scaler. Runs are weighted equally regardless of duration."""
    return (
        run_summaries(runs, ticks)
        .groupBy("service", "scenario", "scaler")
        .agg(
            count("*").alias("run_count"),
            avg("p95_delay_ms").alias("avg_p95_delay_ms"),
            avg("consumer_lag").alias("avg_lag"),
            avg("throughput").alias("avg_throughput"),
            avg("replica_minutes").alias("replica_minutes"),
            avg("recovery_seconds").alias("recovery_seconds"),
        )
    )


def scaler_comparison(runs: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the proposed scaler's mean minus the baseline's per scenario and measure, with Welch's standard error."""
    compared_runs = runs.where(col("scaler").isin("baseline", "proposed"))
    measures = run_summaries(compared_runs, ticks).unpivot(
        ["scenario", "scaler"],
        ["p95_delay_ms", "throughput", "replica_minutes"],
        "measure_name",
        "value",
    )
    baseline, proposed = (
        when(col("scaler") == scaler, col("value"))
        for scaler in ("baseline", "proposed")
    )

    def variance_of_mean(value: Column) -> Column:
        return try_divide(var_samp(value), count(value))

    return measures.groupBy("scenario", "measure_name").agg(
        count(baseline).alias("baseline_runs"),
        count(proposed).alias("proposed_runs"),
        avg(baseline).alias("baseline_mean"),
        avg(proposed).alias("proposed_mean"),
        (avg(proposed) - avg(baseline)).alias("difference"),
        sqrt(variance_of_mean(baseline) + variance_of_mean(proposed)).alias(
            "standard_error"
        ),
    )


def response_curves(
    runs: DataFrame, ticks: DataFrame, step_seconds: int = TICK_SECONDS
) -> DataFrame:
    """Average delay, lag and replicas by elapsed run time, across all runs of each scenario and scaler."""
    elapsed = floor_to(
        unix_micros("tick_at") - unix_micros("started_at"), to_micros(step_seconds)
    ) / to_micros(1)
    return (
        join_runs_to_ticks(
            runs, distinct_ticks(ticks, "p95_delay_ms", "consumer_lag", "replicas")
        )
        .groupBy("scenario", "scaler", elapsed.cast("long").alias("elapsed_seconds"))
        .agg(
            count_distinct("run_id").alias("run_count"),
            count("*").alias("tick_count"),
            _mean("p95_delay_ms").alias("avg_p95_delay_ms"),
            _mean("consumer_lag").alias("avg_lag"),
            avg("replicas").alias("avg_replicas"),
        )
    )


def _mean(col_name: str) -> Column:
    return avg(nan_to_null(col_name)).alias(col_name)
