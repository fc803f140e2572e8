"""Jobs that read the log as a consumer group. Each group resumes from its own checkpoint."""

from pyspark.sql import SparkSession

from eventlens.jobs.layout import DataFolder
from eventlens.operators.events import decode_payload
from eventlens.sources.documents import DocumentStore
from eventlens.sources.log import EventLog
from eventlens.streaming.consumer import store_events
from eventlens.streaming.runner import Runner

DEFAULT_CONSUMER_GROUP = "store-writers"
DECODED_SCHEMA = "log_partition BIGINT, log_offset BIGINT, appended_at TIMESTAMP, payload_text STRING"


def run_consumer(
    spark: SparkSession,
    log: EventLog,
    store: DocumentStore,
    folder: DataFolder,
    group: str = DEFAULT_CONSUMER_GROUP,
    from_start: bool = False,
    drain: bool = False,
    deliveries_path: str | None = None,
) -> None:
    """Store valid messages and quarantine the rest. A new group starts at the latest offset unless ``from_start``."""
    runner = folder.runner(f"consumers/{group}", drain)
    messages = log.stream(spark) if from_start else log.tail(spark, runner.checkpoint)
    query = store_events(
        messages,
        store,
        folder.quarantine,
        folder.consumer_metrics,
        runner,
        deliveries_path,
        pod=group,
    )
    query.awaitTermination()


def run_tail(
    spark: SparkSession,
    log: EventLog,
    output_path: str,
    runner: Runner,
    since_micros: int | None = None,
) -> None:
    """Append decoded messages to ``output_path``, starting at the log end offset as of now or ``since_micros``."""
    decoded = decode_payload(log.tail(spark, runner.checkpoint, since_micros)).drop(
        "payload"
    )
    runner.append_parquet(decoded, output_path).awaitTermination()
