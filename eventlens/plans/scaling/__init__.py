"""Queries for SLA risk, scaling recommendations and load tests that compare autoscalers."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.jobs import advising
from eventlens.jobs.layout import DataFolder
from eventlens.jobs.monitoring import Inputs, drain_monitor
from eventlens.jobs.reporting import run_experiment_results
from eventlens.jobs.telemetry import Telemetry
from eventlens.operators import experiments, scaling, service_history
from eventlens.policy import DEFAULT_POLICY, DEPLOYED_POLICY, CpuPolicy
from eventlens.session import new_scratch_path
from eventlens.sources.folders import read_output
from eventlens.sources.tables import read_table, stream_table
from eventlens.streaming import scaling as live


def scaling_advice_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming job with the deployed policy and return the recommendation appended at each tick."""
    folder = DataFolder(new_scratch_path(spark, "advice"))
    advising.run_advice(
        stream_table(spark, tables_dir, "scaler_ticks"),
        folder,
        DEPLOYED_POLICY,
        drain=True,
    )
    return read_output(spark, folder.advice, live.RECOMMENDATIONS_SCHEMA).drop(
        *scaling.SIGNAL_COLUMNS
    )


def samples_to_advice_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute signals, risk and recommendations from each service's scraped metrics at 30-second intervals."""
    samples = read_table(spark, tables_dir, "metric_samples")
    return advising.run_samples_to_advice(
        samples, new_scratch_path(spark, "advice"), DEPLOYED_POLICY
    )


def stream_samples_to_advice_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming job on each service's scraped metrics and return the stored ticks and recommendations."""
    samples = stream_table(spark, tables_dir, "metric_samples")
    folder = DataFolder(new_scratch_path(spark, "advice"))
    advising.run_advice_from_samples(samples, folder, DEPLOYED_POLICY, drain=True)
    return read_output(spark, folder.advised_ticks, live.RECOMMENDATIONS_SCHEMA)


def log_to_advice_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive ticks and recommendations for the shop's consumers from its send attempts, log and deliveries."""
    folder = DataFolder(new_scratch_path(spark, "telemetry"))
    Telemetry(Inputs.of_tables(spark, tables_dir), folder, drain=True).advise()
    return read_output(spark, folder.advised_ticks, live.RECOMMENDATIONS_SCHEMA)


def baseline_advice_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simulate the CPU autoscaler's recommendations for each service at 30-second intervals."""
    samples = read_table(spark, tables_dir, "metric_samples")
    return advising.run_baseline_advice(
        samples, new_scratch_path(spark, "baseline"), CpuPolicy()
    )


def applied_scaling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each applied replica count change, with the active autoscaler and the signals before and after."""
    output_path = new_scratch_path(spark, "applied")
    return advising.run_applied_scaling(
        _read_ticks(spark, tables_dir), _read_runs(spark, tables_dir), output_path
    )


def health_gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a snapshot of each service's six gauges after its latest tick."""
    return drain_monitor(spark, tables_dir, "gauge_snapshot", live.GAUGES_SCHEMA)


def stream_sla_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the state transitions (raised or cleared) of each service's delay and lag alerts."""
    return drain_monitor(spark, tables_dir, "sla_alerts", live.ALERTS_SCHEMA)


def risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the rate trend, four risk terms, risk score and risk band for each tick."""
    scored = scaling.risk_score(
        scaling.rate_trend(_read_ticks(spark, tables_dir)), DEPLOYED_POLICY
    )
    return scaling.with_risk_band(scored, DEPLOYED_POLICY).select(
        "service",
        "tick_at",
        "rate_trend",
        *scaling.RISK_TERM_COLUMNS,
        "risk_score",
        "band"
    )


def scaling_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the default policy's recommendation per recorded tick in one batch, including holds and cooldowns."""
    return scaling.compute_scaling_recommendations(
        _read_ticks(spark, tables_dir), DEFAULT_POLICY
    )


def scaling_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the replica count changes that the default policy would have recommended."""
    return scaling.scaling_actions(_read_ticks(spark, tables_dir), DEFAULT_POLICY)


def policy_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count simulated scaling actions per service for nine combinations of confirmation ticks and cooldown."""
    return scaling.policy_sweep(_read_ticks(spark, tables_dir), DEPLOYED_POLICY)


def replica_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute replica-minutes per service and day as a proxy for cost."""
    return service_history.replica_minutes(_read_ticks(spark, tables_dir))


def recovery_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each breach of the delay target with its recovery time."""
    return service_history.recovery_time(_read_ticks(spark, tables_dir))


def scaling_flaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each service's applied scaling actions and flaps (reversals within two minutes)."""
    return service_history.scaling_flaps(_read_ticks(spark, tables_dir))


def replica_capacity_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each service's per-replica capacity and the replicas required at its peak input rate."""
    return service_history.replica_capacity(_read_ticks(spark, tables_dir))


def experiment_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize load test results by service, scenario and autoscaler."""
    return run_experiment_results(
        _read_runs(spark, tables_dir),
        _read_ticks(spark, tables_dir),
        new_scratch_path(spark, "results"),
    )


def scaler_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the proposed autoscaler to the baseline for each scenario, with standard errors."""
    return experiments.scaler_comparison(
        _read_runs(spark, tables_dir), _read_ticks(spark, tables_dir)
    )


def run_response_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return delay, lag and replica count by elapsed run time for each scenario and autoscaler."""
    return experiments.response_curves(
        _read_runs(spark, tables_dir), _read_ticks(spark, tables_dir)
    )


def _read_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scaler_ticks")


def _read_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "experiment_runs")
