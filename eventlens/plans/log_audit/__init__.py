"""Data quality queries for the log and for uploaded files awaiting publication."""

from pyspark.sql import DataFrame, SparkSession

from eventlens import schemas
from eventlens.jobs.maintenance import quarantine_rejects
from eventlens.jobs.monitoring import drain_monitor
from eventlens.operators import intake, log_audit
from eventlens.session import new_scratch_path
from eventlens.sources.tables import read_table, table_log


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine messages the consumer cannot store and return them with their rejection reasons."""
    return quarantine_rejects(
        spark, table_log(tables_dir), new_scratch_path(spark, "quarantine")
    )


def stream_drop_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate payloads resent within one minute and return the remaining messages' metadata."""
    return drain_monitor(spark, tables_dir, "cleaned_log", schemas.LOG_SCHEMA).drop(
        "payload"
    )


def upload_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate uploaded files, summarize their contents and flag duplicates."""
    return intake.audit_files(read_table(spark, tables_dir, "upload_files"))


def payload_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile payload fields by JSON type and first-seen time to detect schema drift."""
    return log_audit.field_profile(table_log(tables_dir).read(spark))


def late_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the late events that the window counts could drop at each of four watermark delays."""
    return log_audit.late_events(table_log(tables_dir).read(spark))


def log_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find offset ranges lost by the broker."""
    return log_audit.offset_gaps(read_table(spark, tables_dir, "event_log"))


def partition_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure log partition skew and the resulting effective consumer parallelism per ten-minute window."""
    return log_audit.partition_balance(read_table(spark, tables_dir, "event_log"))


def price_loss_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the revenue missing from the lake because it stores only integer prices."""
    return log_audit.price_conversion_losses(table_log(tables_dir).read(spark))
