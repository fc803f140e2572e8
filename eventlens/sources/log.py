"""Event log backed by a Kafka topic or a folder of files. Both return rows matching ``schemas.LOG_SCHEMA``."""

import json
from dataclasses import dataclass, replace
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    timestamp_micros,
    xxhash64,
)

from eventlens import schemas
from eventlens.sources import folders

# Large topic partitions are split across tasks so that no task reads more than this many messages.
MESSAGES_PER_TASK = 500_000

# Approximate default message size limit of a Kafka broker.
BROKER_MESSAGE_BYTES = 1_000_000

# Maximum number of partition/offset range predicates in a folder log lookup.
MAX_LOOKUP_RANGES = 64

# `monotonically_increasing_id` stores the row index within a task in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


class EventLog(Protocol):
    """An append-only log of keyless messages."""

    max_message_bytes: int | None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset, skipping lost offsets."""

    def without_intake_limit(self) -> "EventLog":
        """Return a copy with no batch size limit, since a limit would not split a backlog in event-time order."""

    def around(self, positions: DataFrame) -> DataFrame:
        """Read only the messages in the offset ranges spanned by ``positions``."""

    def tail(
        self, spark: SparkSession, checkpoint: str, since_micros: int | None = None
    ) -> DataFrame:
        """Stream messages appended after ``since_micros`` (default: now). The starting offsets survive restarts."""

    def append(self, messages: DataFrame, write_id: str) -> bool:
        """Publish each row's ``payload``. Return False if the log skips ``write_id`` as a duplicate."""


@dataclass(frozen=True)
class FolderLog:
    """Event log backed by Parquet segments that store payloads unchanged. Appends are idempotent."""

    path: str
    max_batch_bytes: int | None = None
    max_message_bytes: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return folders.read_folder(spark, self.path, schemas.LOG_SCHEMA)

    def stream(self, spark: SparkSession) -> DataFrame:
        return folders.stream_folder(
            spark, self.path, schemas.LOG_SCHEMA, max_batch_bytes=self.max_batch_bytes
        )

    def without_intake_limit(self) -> "FolderLog":
        return replace(self, max_batch_bytes=None)

    def around(self, positions: DataFrame) -> DataFrame:
        predicate = lit(False)
        for (
            _,
            min_partition,
            max_partition,
            min_offset,
            max_offset,
        ) in _collect_offset_ranges(
            positions, pmod("log_partition", lit(MAX_LOOKUP_RANGES))
        ):
            predicate |= col("log_partition").between(
                min_partition, max_partition
            ) & col("log_offset").between(min_offset, max_offset)
        return self.read(positions.sparkSession).where(predicate)

    def tail(
        self, spark: SparkSession, checkpoint: str, since_micros: int | None = None
    ) -> DataFrame:
        # A restarted query must not skip to the latest offsets, even if it first started from the earliest message.
        if not folders.exists(spark, f"{checkpoint}/offsets"):
            existing_messages = folders.read_folder(
                spark, self.path, schemas.LOG_SCHEMA
            )
            if since_micros is not None:
                existing_messages = existing_messages.where(
                    col("appended_at") <= timestamp_micros(lit(since_micros))
                )
            end_offsets = existing_messages.groupBy("log_partition").agg(
                F.max("log_offset").alias("passed")
            )
            folders.append_segment(end_offsets, checkpoint, "start")
        start_offsets = folders.read_output(
            spark, f"{checkpoint}/start", "log_partition BIGINT, passed BIGINT"
        )
        is_new = col("passed").isNull() | (col("log_offset") > col("passed"))
        return (
            self.stream(spark)
            .join(start_offsets, "log_partition", "left")
            .where(is_new)
            .drop("passed")
        )

    def append(self, messages: DataFrame, write_id: str) -> bool:
        # Each write task gets its own log partition, so offsets can be assigned without coordination.
        records = messages.select(
            shiftrightunsigned(xxhash64(lit(write_id), spark_partition_id()), 1).alias(
                "log_partition"
            ),
            monotonically_increasing_id()
            .bitwiseAND(_ROW_INDEX_MASK)
            .alias("log_offset"),
            current_timestamp().alias("appended_at"),
            col("payload").cast("binary"),
        )
        return folders.append_segment(records, self.path, write_id)


@dataclass(frozen=True)
class KafkaLog:
    """Event log backed by a topic, using Spark's Kafka connector. Retrying an append produces duplicates."""

    servers: str
    topic: str
    group: str | None = None
    max_batch_messages: int | None = None
    max_message_bytes: int | None = BROKER_MESSAGE_BYTES

    def source_options(self, **start: str | None) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "failOnDataLoss": "false",
            "groupIdPrefix": self.group,
            "maxOffsetsPerTrigger": self.max_batch_messages,
            "maxRecordsPerPartition": MESSAGES_PER_TASK,
            **start,
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.read.load(
                format="kafka", **self.source_options(startingOffsets="earliest")
            )
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.readStream.load(
                format="kafka", **self.source_options(startingOffsets="earliest")
            )
        )

    def without_intake_limit(self) -> "KafkaLog":
        return replace(self, max_batch_messages=None)

    def around(self, positions: DataFrame) -> DataFrame:
        spark = positions.sparkSession
        options = self.lookup_options(positions)
        if not options:
            return folders.empty_dataframe(spark, schemas.LOG_SCHEMA)
        return from_kafka(spark.read.load(format="kafka", **options))

    def lookup_options(self, positions: DataFrame) -> dict[str, str]:
        """Return connector options for the offset ranges spanned by ``positions``, or ``{}`` if it is empty."""
        ranges = sorted(_collect_offset_ranges(positions, col("log_partition")))
        bounds = {
            "assign": [offset_range.first for offset_range in ranges],
            "startingOffsets": {
                offset_range.first: offset_range.lowest for offset_range in ranges
            },
            "endingOffsets": {
                offset_range.first: offset_range.highest + 1 for offset_range in ranges
            },
        }
        topic_options = {
            name: json.dumps({self.topic: value}) for name, value in bounds.items()
        }
        return self.source_options(subscribe=None, **topic_options) if ranges else {}

    def tail(
        self, spark: SparkSession, checkpoint: str, since_micros: int | None = None
    ) -> DataFrame:
        start = {"startingOffsets": "latest"}
        if since_micros is not None:
            start = {
                "startingTimestamp": since_micros // 1000 + 1,
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return from_kafka(
            spark.readStream.load(format="kafka", **self.source_options(**start))
        )

    def append(self, messages: DataFrame, write_id: str) -> bool:
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.topic}
        messages.select(col("payload").cast("binary").alias("value")).write.save(
            format="kafka", **options
        )
        return True


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the log schema."""
    return records.select(
        col("partition").cast("long").alias("log_partition"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("appended_at"),
        col("value").alias("payload"),
    )


def open_log(
    address: str,
    group_id_prefix: str | None = None,
    max_batch_messages: int | None = None,
    max_batch_bytes: int | None = None,
    max_message_bytes: int | None = None,
) -> EventLog:
    """Open a log from a ``kafka://host:port[,host:port]/topic`` URI or a folder path.

    Batches are limited by message count for Kafka and by bytes for a folder.
    """
    parts = urlsplit(address)
    if parts.scheme != "kafka":
        return FolderLog(address, max_batch_bytes, max_message_bytes)
    topic = parts.path.strip("/")
    if not parts.netloc or not topic:
        raise ValueError(f"Expected kafka://host:port/topic, not {address}")
    return KafkaLog(
        parts.netloc,
        topic,
        group_id_prefix,
        max_batch_messages,
        max_message_bytes or BROKER_MESSAGE_BYTES,
    )


def _collect_offset_ranges(positions: DataFrame, group_key: Column) -> list[Row]:
    """Collect each group's partition range (``first``, ``last``) and offset range (``lowest``, ``highest``)."""
    partition_bounds = (
        F.min("log_partition").alias("first"),
        F.max("log_partition").alias("last"),
    )
    offset_bounds = (
        F.min("log_offset").alias("lowest"),
        F.max("log_offset").alias("highest"),
    )
    return positions.groupBy(group_key).agg(*partition_bounds, *offset_bounds).collect()
