"""Queries that derive time series and per-service signals from scraped metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.jobs.monitoring import drain_monitor
from eventlens.operators import series, signals
from eventlens.sources.tables import read_table
from eventlens.streaming import log_health


def select_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select the per-partition lag samples for the shop's consumer group."""
    lag = series.select_series(
        _read_samples(spark, tables_dir),
        signals.DEFAULT_METRIC_NAMES.lag,
        signals.DEFAULT_METRIC_NAMES.lag_labels,
    )
    return series.with_label_text(series.with_label_set(lag)).drop("metric_name")


def sample_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resample each series at five-second intervals, up to the latest sample across all series."""
    samples = _read_samples(spark, tables_dir)
    return series.with_label_text(
        series.resample_series(samples, until=samples.agg(F.max("sampled_at")).scalar())
    )


def counter_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each counter's per-second rate over a one-minute window sliding every 30 seconds."""
    return series.with_label_text(
        series.counter_rate(series.select_counters(_read_samples(spark, tables_dir)))
    )


def service_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute input, processing and failure rates per service."""
    return signals.service_throughput(_read_samples(spark, tables_dir))


def sum_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build each service's delay histogram over time by summing its pods' five-minute bucket rates by upper bound."""
    return signals.delay_bucket_rates(_read_samples(spark, tables_dir))


def bucket_quantile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolate each service's P95 delay from its delay histogram at each tick."""
    return signals.p95_delay(_read_samples(spark, tables_dir))


def align_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each service's lag and replica gauges as of each tick, with fallbacks for missing values."""
    return signals.align_signals(_read_samples(spark, tables_dir))


def delay_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute mean delay and the fraction of events processed within one second, per service and ten-minute window."""
    return signals.delay_slo_attainment(_read_samples(spark, tables_dir))


def scrape_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report missed scrapes, outages and restarts for each scrape target."""
    return signals.scrape_health(_read_samples(spark, tables_dir))


def cpu_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute consumer CPU utilization per minute and the replicas required for a 60% target."""
    return signals.cpu_utilization(_read_samples(spark, tables_dir))


def stream_series_downsample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downsample the metric stream to one row per series and minute."""
    return drain_monitor(
        spark, tables_dir, "series_minutes", log_health.SERIES_MINUTES_SCHEMA
    )


def _read_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_samples")
