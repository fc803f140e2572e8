"""Queries for message delivery latency and completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, try_element_at

from eventlens import schemas
from eventlens.jobs.layout import DataFolder
from eventlens.jobs.monitoring import Inputs, drain_monitor
from eventlens.jobs.telemetry import Telemetry
from eventlens.operators import delivery, offsets
from eventlens.session import new_scratch_path
from eventlens.sources.folders import read_output
from eventlens.sources.tables import read_table, read_tables, table_log
from eventlens.streaming import log_health


def processing_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the delay from event creation to receipt for each delivery."""
    creation_times = delivery.extract_creation_times(table_log(tables_dir).read(spark))
    return delivery.processing_delay(
        read_table(spark, tables_dir, "deliveries"), creation_times
    )


def event_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute cumulative sent, failed and processed counts per pod at five-second intervals."""
    return delivery.event_counters(
        read_table(spark, tables_dir, "send_attempts"),
        processing_delay(spark, tables_dir),
    )


def delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a cumulative histogram of processing delay for each consumer."""
    return delivery.delay_histogram(processing_delay(spark, tables_dir))


def delay_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate P50, P95 and P99 processing delay per ten-minute window."""
    return delivery.delay_percentiles(processing_delay(spark, tables_dir))


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count delivered, skipped, pending and redelivered messages per partition."""
    return delivery.delivery_audit(
        *read_tables(spark, tables_dir, "event_log", "deliveries")
    )


def producer_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each producer's periods of failed sends and count the events lost in each outage."""
    return delivery.producer_outages(read_table(spark, tables_dir, "send_attempts"))


def partition_handovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find partition reassignments between consumers, with the resulting pause and offset rewind."""
    return delivery.partition_handovers(read_table(spark, tables_dir, "deliveries"))


def stream_delay_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate the delivery stream into a processed count and delay histogram per consumer and minute."""
    return drain_monitor(
        spark, tables_dir, "delay_metrics", log_health.DELAY_METRICS_SCHEMA
    )


def stream_overdue_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match the log and delivery streams to find messages that no consumer received within the delay target."""
    return drain_monitor(spark, tables_dir, "overdue", log_health.OVERDUE_SCHEMA)


def stream_log_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each partition's input rate over a one-minute window sliding every five seconds."""
    return drain_monitor(spark, tables_dir, "log_rate", log_health.LOG_RATES_SCHEMA)


def metrics_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export and return five-second samples of the producer and consumer counters and delay histogram."""
    folder = DataFolder(new_scratch_path(spark, "telemetry"))
    Telemetry(Inputs.of_tables(spark, tables_dir), folder, drain=True).export_metrics()
    le = try_element_at("label_map", lit("le")).alias("le")
    samples = read_output(spark, folder.metric_samples, schemas.SAMPLES_SCHEMA)
    return samples.select("pod", "metric_name", le, "sampled_at", "sample_value")


def consumer_offsets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export each partition's end and committed offsets at five-second intervals and return them with the lag."""
    folder = DataFolder(new_scratch_path(spark, "telemetry"))
    Telemetry(Inputs.of_tables(spark, tables_dir), folder, drain=True).export_offsets()
    polls = read_output(spark, folder.partition_offsets, schemas.OFFSETS_SCHEMA)
    return polls.withColumn("lag_messages", offsets.unread_messages())


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute lag per consumer group and topic at each poll."""
    return offsets.consumer_lag(read_table(spark, tables_dir, "partition_offsets"))


def lag_in_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute, at each poll, the time since each partition's oldest unread message was first observed."""
    return offsets.lag_in_seconds(read_table(spark, tables_dir, "partition_offsets"))


def stalled_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find periods of at least 30 seconds in which a partition had lag but no offset commits."""
    return offsets.stalled_partitions(
        read_table(spark, tables_dir, "partition_offsets")
    )
