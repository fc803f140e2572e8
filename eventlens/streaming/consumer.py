"""Streaming consumer that writes event log messages to the document store."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, when
from pyspark.sql.streaming import StreamingQuery

from eventlens import schemas
from eventlens.operators.delivery import (
    DELAY_BOUNDS_MS,
    LOG_POSITION_COLUMNS,
    delay_aggregates,
    with_delay,
)
from eventlens.operators.documents import conform_events, split_rejects
from eventlens.session import cached
from eventlens.sources import folders
from eventlens.sources.documents import DocumentStore
from eventlens.streaming.runner import Batch, Runner

STORED_DOCUMENTS_SCHEMA = (
    f"log_partition BIGINT, log_offset BIGINT, {schemas.DOCUMENTS_SCHEMA}"
)
REJECTS_SCHEMA = (
    "log_partition BIGINT, log_offset BIGINT, reason STRING, payload BINARY"
)
BATCH_METRICS_SCHEMA = "consumed_at TIMESTAMP, processed BIGINT, delay_sum_ms DOUBLE, bucket_counts ARRAY<BIGINT>"

logger = logging.getLogger(__name__)


def store_events(
    messages: DataFrame,
    store: DocumentStore,
    rejects_path: str,
    metrics_path: str,
    runner: Runner,
    deliveries_path: str | None = None,
    pod: str = "consumer",
) -> StreamingQuery:
    """Store each valid message once and quarantine invalid messages without failing the stream.

    Each batch also logs its processed count and delay histogram and appends them to ``metrics_path``. A message counts
    as processed if its timestamp can be parsed, even if it is rejected for another field. If ``deliveries_path`` is
    set, each delivery is recorded there, tagged with ``pod``, for the telemetry jobs to derive samples and offsets.
    """

    def process_batch(batch: Batch) -> None:
        rejected_payload = when(col("reason").isNotNull(), col("payload"))
        with cached(
            conform_events(batch.rows).withColumn("payload", rejected_payload)
        ) as conformed_df:
            documents, rejected_df = split_rejects(conformed_df)
            store.append(documents, batch.name)
            folders.append_if_not_empty(rejected_df, rejects_path, batch.name)
            delays = with_delay(
                conformed_df.where(col("created_ms").isNotNull()), current_timestamp()
            )
            metrics = delays.agg(
                current_timestamp().alias("consumed_at"), *delay_aggregates()
            )
            folders.append_segment(metrics, metrics_path, batch.name)
            if deliveries_path:
                deliveries = conformed_df.select(
                    *LOG_POSITION_COLUMNS,
                    lit(pod).alias("pod"),
                    current_timestamp().alias("received_at"),
                )
                folders.append_segment(deliveries, deliveries_path, batch.name)
        _log_batch_metrics(batch, metrics_path)

    return runner.each_batch(messages, process_batch)


def _log_batch_metrics(batch: Batch, metrics_path: str) -> None:
    if logger.isEnabledFor(logging.INFO):
        metrics = folders.read_folder(
            batch.rows.sparkSession,
            f"{metrics_path}/{batch.name}",
            BATCH_METRICS_SCHEMA,
        ).first()
        histogram = dict(zip(DELAY_BOUNDS_MS, metrics.bucket_counts))
        logger.info(
            "Batch %d: %d processed; delays at or below (ms): %s",
            batch.number,
            metrics.processed,
            histogram,
        )
