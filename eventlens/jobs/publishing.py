"""Jobs that publish typed events, uploaded files and POST request bodies to the event log."""

import logging
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count_if, lit, octet_length
from pyspark.sql.streaming import StreamingQuery

from eventlens.jobs.layout import DataFolder
from eventlens.operators import intake
from eventlens.operators.events import serialize_events
from eventlens.session import cached, materialize
from eventlens.sources import folders
from eventlens.sources.log import EventLog
from eventlens.streaming.runner import Batch, Runner

OUTCOMES_SCHEMA = "request_id BIGINT, outcome STRING, message STRING"
REJECTED_FILES_SCHEMA = "file_path STRING, status STRING"

logger = logging.getLogger(__name__)


class PublishResult(NamedTuple):
    sent: int
    failed: int


def publish(
    messages: DataFrame,
    log: EventLog,
    oversized_path: str,
    batch_name: str | None = None,
) -> PublishResult:
    """Append each row's ``payload`` to the log. Rows over the size limit are written in full to ``oversized_path``.

    Pass a ``batch_name`` to make the write idempotent.
    """
    batch_name = batch_name or uuid.uuid4().hex
    within_limit = _is_within_size_limit("payload", log)
    observation = Observation()
    if log.max_message_bytes is not None:
        oversized = messages.where(~within_limit).withColumn(
            "payload", col("payload").cast("binary")
        )
        folders.append_if_not_empty(oversized, oversized_path, batch_name)
    observed = messages.observe(
        observation,
        count_if(within_limit).alias("sent"),
        count_if(~within_limit).alias("failed"),
    )
    result = (
        PublishResult(**observation.get)
        if log.append(observed.where(within_limit), batch_name)
        else PublishResult(0, 0)
    )
    logger.info("Published %d messages; %d were too large", *result)
    return result


def publish_events(
    events: DataFrame, log: EventLog, oversized_path: str, batch_name: str | None = None
) -> PublishResult:
    """Publish typed events in the producers' wire format, for instance to replay the lake."""
    return publish(serialize_events(events), log, oversized_path, batch_name)


def publish_files(files: DataFrame, log: EventLog, folder: DataFolder) -> DataFrame:
    """Publish every element of every JSON array file, and return the published messages with their file and position.

    Paths of rejected files are written to the folder's ``refused_files`` table, and oversized elements to ``oversized``.
    """
    return _publish_contents(
        materialize(intake.explode_file_messages(files)), log, folder, uuid.uuid4().hex
    )


def ingest_files(
    files: DataFrame, log: EventLog, folder: DataFolder, runner: Runner
) -> StreamingQuery:
    """Streaming version of ``publish_files``. Each file is published exactly once, even across reruns."""

    def publish_batch(batch: Batch) -> None:
        with cached(intake.explode_file_messages(batch.rows)) as contents:
            _publish_contents(contents, log, folder, batch.name)

    return runner.each_batch(files, publish_batch)


def ingest_pushed(
    requests: DataFrame, log: EventLog, outcomes: str, runner: Runner
) -> StreamingQuery:
    """Forward each posted JSON object or array to the log, and append every request's outcome to ``outcomes``."""
    max_bytes = min(
        intake.MAX_BODY_BYTES, log.max_message_bytes or intake.MAX_BODY_BYTES
    )

    def publish_batch(batch: Batch) -> None:
        with cached(intake.validate_requests(batch.rows, max_bytes)) as validated:
            forwarded = validated.where(col("outcome") == "forwarded")
            log.append(forwarded.select(col("message").alias("payload")), batch.name)
            folders.append_segment(validated, outcomes, batch.name)

    return runner.each_batch(requests, publish_batch)


def relay_messages(
    messages: DataFrame, log: EventLog, runner: Runner
) -> StreamingQuery:
    """Copy a stream of messages to another log without modifying the payloads."""
    return runner.each_batch(
        messages.select("payload"), lambda batch: log.append(batch.rows, batch.name)
    )


def _publish_contents(
    contents: DataFrame, log: EventLog, folder: DataFolder, batch_name: str
) -> DataFrame:
    messages = contents.where(col("message").isNotNull()).drop("status")
    publish(
        messages.withColumnRenamed("message", "payload"),
        log,
        folder.oversized,
        batch_name,
    )
    rejected_files = contents.where(col("status") != "ok").select("file_path", "status")
    folders.append_segment(rejected_files, folder.refused_files, batch_name)
    return messages.where(_is_within_size_limit("message", log))


def _is_within_size_limit(payload_col: str, log: EventLog) -> Column:
    max_bytes = log.max_message_bytes
    return (
        lit(True)
        if max_bytes is None
        else coalesce(octet_length(payload_col) <= max_bytes, lit(True))
    )
