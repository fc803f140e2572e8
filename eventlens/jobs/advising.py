"""Jobs that recommend replica counts. They only write tables; the deployment must apply the recommendations."""

from pyspark.sql import DataFrame

from eventlens.jobs.layout import DataFolder
from eventlens.operators.applied_scaling import find_scaling_events
from eventlens.operators.cpu_scaling import compute_baseline_recommendations
from eventlens.operators.scaling import compute_scaling_recommendations
from eventlens.operators.signals import (
    DEFAULT_METRIC_NAMES,
    DEFAULT_SIGNAL_CONFIG,
    Metrics,
    Ranges,
    compute_scaler_signals,
)
from eventlens.policy import CpuPolicy, Policy
from eventlens.session import materialize
from eventlens.sources.folders import create_table
from eventlens.streaming.scaling import (
    write_recommendations_from_samples,
    write_recommendations,
)


def run_advice(
    ticks: DataFrame, folder: DataFolder, policy: Policy, drain: bool = False
) -> None:
    """Append scaling recommendations and gauges for a stream of ticks.

    Streak counts, the last rate and the cooldown persist across restarts.
    """
    write_recommendations(
        ticks, folder.advice, folder.runner("advice", drain), folder.gauges, policy
    ).awaitTermination()


def run_samples_to_advice(
    samples: DataFrame,
    output_path: str,
    policy: Policy,
    names: Metrics = DEFAULT_METRIC_NAMES,
    signal_config: Ranges = DEFAULT_SIGNAL_CONFIG,
) -> DataFrame:
    """Derive each service's signals from scraped metrics and write per-tick recommendations to a new table."""
    return create_table(
        compute_scaling_recommendations(
            materialize(compute_scaler_signals(samples, names, signal_config)), policy
        ),
        output_path,
    )


def run_advice_from_samples(
    samples: DataFrame,
    folder: DataFolder,
    policy: Policy,
    names: Metrics = DEFAULT_METRIC_NAMES,
    signal_config: Ranges = DEFAULT_SIGNAL_CONFIG,
    drain: bool = False,
) -> None:
    """Derive signals from a stream of samples and write per-tick recommendations to the ``advised_ticks`` table."""
    runner = folder.runner("advised_ticks", drain)
    write_recommendations_from_samples(
        [samples], folder.advised_ticks, runner, policy, names, signal_config
    ).awaitTermination()


def run_baseline_advice(
    samples: DataFrame,
    output_path: str,
    policy: CpuPolicy,
    names: Metrics = DEFAULT_METRIC_NAMES,
    signal_config: Ranges = DEFAULT_SIGNAL_CONFIG,
) -> DataFrame:
    """Write the baseline CPU autoscaler's per-tick recommendations to a new table."""
    return create_table(
        compute_baseline_recommendations(samples, policy, names, signal_config),
        output_path,
    )


def run_applied_scaling(
    ticks: DataFrame, runs: DataFrame, output_path: str
) -> DataFrame:
    """Write the observed scaling events and their effects to a new table."""
    return create_table(find_scaling_events(ticks, runs), output_path)
