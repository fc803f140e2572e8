"""Per-service signals derived from scraped metrics: throughput, delay, lag, CPU and scrape health."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    nullifzero,
    try_divide,
    when,
)

from eventlens.functions.labels import matches_series, label_value
from eventlens.functions.times import MINUTE, ceil_time, floor_time, seconds_between
from eventlens.operators import series
from eventlens.operators.ordered import explode_time_steps, with_previous
from eventlens.policy import DEPLOYED_POLICY, Policy

TICK_SECONDS = 30
SCRAPE_SECONDS = 5

TICK_KEYS = ["service", "tick_at"]


@dataclass(frozen=True)
class Metrics:
    """A deployment's published metric names, and the consumer group to monitor for lag."""

    sent: str = "events_sent_total"
    processed: str = "events_processed_total"
    failed: str = "events_failed_total"
    delay_bucket: str = "processing_delay_ms_bucket"
    delay_count: str = "processing_delay_ms_count"
    delay_sum: str = "processing_delay_ms_sum"
    cpu_seconds: str = "process_cpu_seconds_total"
    replicas: str = "deployment_replicas"
    lag: str = "consumergroup_lag"
    lag_group: str = "store-writers"
    lag_topic: str = "shop-events"

    @property
    def lag_labels(self) -> dict[str, str]:
        return {"consumergroup": self.lag_group, "topic": self.lag_topic}


@dataclass(frozen=True)
class Ranges:
    """Signal settings: the evaluation interval, each signal's lookback window and the delay quantile."""

    tick_seconds: int = TICK_SECONDS
    rate_seconds: int = MINUTE
    delay_seconds: int = 5 * MINUTE
    gauge_seconds: int = series.LOOKBACK_SECONDS
    quantile: float = 0.95

    @property
    def longest(self) -> int:
        return max(self.rate_seconds, self.delay_seconds, self.gauge_seconds)


DEFAULT_METRIC_NAMES = Metrics()
DEFAULT_SIGNAL_CONFIG = Ranges()


def service_throughput(
    samples: DataFrame,
    names: Metrics = DEFAULT_METRIC_NAMES,
    config: Ranges = DEFAULT_SIGNAL_CONFIG,
) -> DataFrame:
    """Compute input, processing and failure rates per service and tick. A rate is null if no pod has one."""
    rate_metrics = {
        "in_rate": names.sent,
        "out_rate": names.processed,
        "fail_rate": names.failed,
    }
    counters = samples.where(col("metric_name").isin(*rate_metrics.values()))
    totals = (
        F.sum(when(matches_series(metric), col("rate"))).alias(name)
        for name, metric in rate_metrics.items()
    )
    return (
        series.counter_rate(counters, config.rate_seconds, config.tick_seconds)
        .groupBy(*TICK_KEYS)
        .agg(*totals)
    )


def delay_bucket_rates(
    samples: DataFrame,
    names: Metrics = DEFAULT_METRIC_NAMES,
    config: Ranges = DEFAULT_SIGNAL_CONFIG,
) -> DataFrame:
    """Compute the delay histogram per service and tick, as events per second at or below each ``le``."""
    buckets = series.select_series(samples, names.delay_bucket)
    rates = series.counter_rate(buckets, config.delay_seconds, config.tick_seconds)
    return series.sum_series(
        rates, by=["service", label_value("labels", "le").alias("le")]
    )


def p95_delay(
    samples: DataFrame,
    names: Metrics = DEFAULT_METRIC_NAMES,
    config: Ranges = DEFAULT_SIGNAL_CONFIG,
) -> DataFrame:
    """Compute the delay at ``config.quantile`` as ``p95_delay_ms`` per service and tick; NaN while the service is idle."""
    quantiles = series.bucket_quantile(
        delay_bucket_rates(samples, names, config), TICK_KEYS, "rate", config.quantile
    )
    return quantiles.withColumnRenamed("quantile", "p95_delay_ms")


def service_ticks(samples: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Generate every tick between each service's first and last sample."""
    bounds = (
        ceil_time(F.min("sampled_at"), tick_seconds).alias("first_at"),
        F.max("sampled_at").alias("last_at"),
    )
    return explode_time_steps(
        samples.groupBy("service").agg(*bounds), tick_seconds, "tick_at"
    )


def align_signals(
    samples: DataFrame,
    names: Metrics = DEFAULT_METRIC_NAMES,
    config: Ranges = DEFAULT_SIGNAL_CONFIG,
) -> DataFrame:
    """Return each service's lag and replica gauges as of every tick. Missing lag is 0; missing or zero replicas is 1."""
    gauges = samples.where(
        matches_series(names.lag, names.lag_labels) | matches_series(names.replicas)
    )
    is_lag = matches_series(names.lag)
    value = col("sample_value")
    gauges_by_tick = (
        series.resample_series(gauges, config.tick_seconds, config.gauge_seconds)
        .groupBy("service", col("grid_at").alias("tick_at"))
        .agg(
            F.sum(when(is_lag, value)).alias("consumer_lag"),
            count_if(is_lag).alias("lag_series"),
            F.max(when(is_lag, seconds_between("sampled_at", "grid_at"))).alias(
                "lag_age_seconds"
            ),
            nullifzero(F.max(when(~is_lag, value)).try_cast("int")).alias("replicas"),
        )
    )
    aligned = service_ticks(samples, config.tick_seconds).join(
        gauges_by_tick, TICK_KEYS, "left"
    )
    return aligned.fillna({"consumer_lag": 0.0, "lag_series": 0, "replicas": 1})


def compute_scaler_signals(
    samples: DataFrame,
    names: Metrics = DEFAULT_METRIC_NAMES,
    config: Ranges = DEFAULT_SIGNAL_CONFIG,
) -> DataFrame:
    """Compute the autoscaler's inputs at every tick, using the recorded tick schema. A null signal means no data."""
    return (
        align_signals(samples, names, config)
        .join(p95_delay(samples, names, config), TICK_KEYS, "left")
        .join(service_throughput(samples, names, config), TICK_KEYS, "left")
        .select(
            *TICK_KEYS,
            "consumer_lag",
            "p95_delay_ms",
            "in_rate",
            "out_rate",
            "replicas"
        )
    )


def delay_slo_attainment(
    samples: DataFrame,
    names: Metrics = DEFAULT_METRIC_NAMES,
    window_seconds: int = 10 * MINUTE,
) -> DataFrame:
    """Compute the observed event count, mean delay and fraction processed within one second, per service and window."""
    counters = samples.where(
        matches_series(names.delay_count)
        | matches_series(names.delay_sum)
        | matches_series(names.delay_bucket, {"le": "1000"})
    )
    observed, total_ms, within_1s = (
        F.sum(when(matches_series(metric), col("increment")))
        for metric in (names.delay_count, names.delay_sum, names.delay_bucket)
    )
    return (
        series.counter_increments(counters)
        .groupBy(
            "service", floor_time("sampled_at", window_seconds).alias("window_start")
        )
        .agg(
            observed.alias("observed"),
            try_divide(total_ms, observed).alias("mean_delay_ms"),
            try_divide(within_1s, observed).alias("share_within_1s"),
        )
        .where(col("observed").isNotNull())
    )


def minute_rates(counters: DataFrame) -> DataFrame:
    """Compute each counter's mean per-second ``rate`` in each minute from its increments, without extrapolation."""
    return (
        series.counter_increments(counters)
        .groupBy(
            *series.SERIES_KEYS, floor_time("sampled_at", MINUTE).alias("window_start")
        )
        .agg((F.sum("increment") / F.sum("seconds")).alias("rate"))
    )


def cpu_utilization(
    samples: DataFrame,
    names: Metrics = DEFAULT_METRIC_NAMES,
    requested_cores: float = 0.1,
    target_utilization: float = 0.6,
    policy: Policy = DEPLOYED_POLICY,
) -> DataFrame:
    """Compute consumers' utilization of requested CPU per service and minute, and the replicas needed to meet the target."""
    used_cores = F.sum("rate")
    consumer_count = count("*")
    desired_replicas = used_cores / (requested_cores * target_utilization)
    clamped_replicas = least(
        greatest(desired_replicas, lit(policy.min_replicas)), lit(policy.max_replicas)
    )
    return (
        minute_rates(
            series.select_series(samples, names.cpu_seconds, {"job": "consumer"})
        )
        .groupBy("service", "window_start")
        .agg(
            consumer_count.alias("consumers"),
            used_cores.alias("cpu_cores"),
            (used_cores / (requested_cores * consumer_count)).alias("utilization"),
            clamped_replicas.alias("replicas_needed"),
        )
    )


def scrape_health(
    samples: DataFrame, scrape_seconds: float = SCRAPE_SECONDS
) -> DataFrame:
    """Summarize each pod's scrapes, gaps between scrapes and restarts (detected from counter resets)."""
    pod_keys = ["service", "pod"]
    scrape_times = samples.select(*pod_keys, "sampled_at").distinct()
    gap = seconds_between("before_at", "sampled_at")
    scrape_stats = (
        with_previous(
            scrape_times, series.scrape_timeline(pod_keys), before_at="sampled_at"
        )
        .groupBy(*pod_keys)
        .agg(
            count("*").alias("scrape_count"),
            F.min("sampled_at").alias("first_scrape"),
            F.max("sampled_at").alias("last_scrape"),
            count_if(gap > 1.5 * scrape_seconds).alias("missed_gaps"),
            count_if(gap > series.LOOKBACK_SECONDS).alias("outages"),
            F.max(gap).alias("longest_gap_seconds"),
        )
    )
    restarts = (
        series.counter_increments(series.select_counters(samples))
        .where("reset")
        .groupBy(*pod_keys)
        .agg(count_distinct("sampled_at").alias("restarts"))
    )
    return scrape_stats.join(restarts, pod_keys, "left").fillna({"restarts": 0})
