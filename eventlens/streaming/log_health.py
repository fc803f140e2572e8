"""Streaming health metrics for the log and its consumers. Late rows are saved in a table next to each output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, octet_length
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.numbers import sum_or_zero
from eventlens.functions.times import MINUTE, floor_time, shift, time_steps
from eventlens.operators import delivery, series
from eventlens.operators.delivery import LOG_POSITION_COLUMNS
from eventlens.policy import DEFAULT_POLICY
from eventlens.session import cached
from eventlens.sources import folders
from eventlens.sources.log import EventLog
from eventlens.streaming.carry_over import BatchStateStore
from eventlens.streaming.horizon import (
    LATENESS_SECONDS,
    WatermarkedBatch,
    foreach_watermarked_batch,
    maintain_window_aggregates,
    late_rows_path,
)
from eventlens.streaming.runner import Batch, Runner

LOG_RATES_SCHEMA = (
    "log_partition BIGINT, window_end TIMESTAMP, message_count BIGINT, "
    "messages_per_second DOUBLE, bytes_per_second DOUBLE"
)
DELAY_METRICS_SCHEMA = "pod STRING, window_start TIMESTAMP, processed BIGINT, delay_sum_ms DOUBLE, bucket_counts ARRAY<BIGINT>"
OVERDUE_SCHEMA = (
    "log_partition BIGINT, log_offset BIGINT, appended_at TIMESTAMP, deadline TIMESTAMP"
)
SERIES_MINUTES_SCHEMA = (
    "service STRING, pod STRING, metric_name STRING, label_text STRING, window_start TIMESTAMP, "
    "sample_count BIGINT, min_value DOUBLE, max_value DOUBLE, closing_value DOUBLE"
)

RATE_STEP_SECONDS = 5


def log_rate(
    messages: DataFrame,
    output: str,
    runner: Runner,
    lateness_seconds: float = LATENESS_SECONDS,
) -> StreamingQuery:
    """Maintain each partition's input rate over a one-minute window that slides every five seconds."""

    def aggregate_by_step(sizes: DataFrame) -> DataFrame:
        needed_until = shift(
            floor_time("appended_at", RATE_STEP_SECONDS), MINUTE
        ).alias("needed_until")
        steps = sizes.groupBy("log_partition", needed_until)
        return steps.agg(
            count("*").alias("messages"), sum_or_zero(col("bytes")).alias("bytes")
        )

    def aggregate_by_window(step_totals: DataFrame) -> DataFrame:
        window_ends = time_steps(
            shift("needed_until", RATE_STEP_SECONDS - MINUTE),
            "needed_until",
            RATE_STEP_SECONDS,
        )
        return (
            step_totals.withColumn("window_end", explode(window_ends))
            .groupBy("log_partition", "window_end")
            .agg(
                F.sum("messages").alias("message_count"),
                (F.sum("messages") / MINUTE).alias("messages_per_second"),
                (F.sum("bytes") / MINUTE).alias("bytes_per_second"),
            )
            .withColumn("finished_at", col("window_end"))
        )

    sizes = messages.select(
        *LOG_POSITION_COLUMNS, "appended_at", octet_length("payload").alias("bytes")
    )
    return maintain_window_aggregates(
        sizes,
        "appended_at",
        aggregate_by_step,
        aggregate_by_window,
        output,
        runner,
        lateness_seconds,
    )


def streaming_delay_metrics(
    deliveries: DataFrame,
    log: EventLog,
    output: str,
    runner: Runner,
    lateness_seconds: float = LATENESS_SECONDS,
) -> StreamingQuery:
    """Maintain each consumer's processed count and delay histogram per minute.

    The log grows while the query runs. Each batch reads and parses only the offset ranges it references.
    """

    def aggregate_by_minute(received: DataFrame) -> DataFrame:
        delays = delivery.processing_delay(
            received, delivery.extract_creation_times(log.around(received))
        )
        grouped = delays.groupBy(
            "pod", floor_time("received_at", MINUTE).alias("window_start")
        )
        return grouped.agg(*delivery.delay_aggregates()).withColumn(
            "needed_until", shift("window_start", MINUTE)
        )

    def merge_partials(partials: DataFrame) -> DataFrame:
        bucket_sums = (
            F.sum(col("bucket_counts")[index])
            for index in range(len(delivery.DELAY_BOUNDS_MS))
        )
        sums = (F.sum(name).alias(name) for name in ("processed", "delay_sum_ms"))
        grouped = partials.groupBy(
            "pod", "window_start", col("needed_until").alias("finished_at")
        )
        return grouped.agg(*sums, array(*bucket_sums).alias("bucket_counts"))

    return maintain_window_aggregates(
        deliveries,
        "received_at",
        aggregate_by_minute,
        merge_partials,
        output,
        runner,
        lateness_seconds,
    )


def downsample_series(
    samples: DataFrame,
    output: str,
    runner: Runner,
    lateness_seconds: float = LATENESS_SECONDS,
) -> StreamingQuery:
    """Downsample to one row per series and minute for long-term storage."""

    def with_expiry(new_samples: DataFrame) -> DataFrame:
        return new_samples.withColumn(
            "needed_until", shift(floor_time("sampled_at", MINUTE), MINUTE)
        )

    def aggregate_by_minute(buffered_samples: DataFrame) -> DataFrame:
        return series.with_label_text(series.downsample(buffered_samples)).withColumn(
            "finished_at", shift("window_start", MINUTE)
        )

    return maintain_window_aggregates(
        samples,
        "sampled_at",
        with_expiry,
        aggregate_by_minute,
        output,
        runner,
        lateness_seconds,
    )


def overdue_messages(
    messages: DataFrame,
    deliveries: DataFrame,
    output: str,
    runner: Runner,
    target_ms: float = DEFAULT_POLICY.delay_target_ms,
    lateness_seconds: float = LATENESS_SECONDS,
) -> StreamingQuery:
    """Append each message not delivered within ``target_ms``, once the watermark passes its deadline.

    The state between batches holds pending messages, and receipts whose messages may still arrive.
    """
    state_store = BatchStateStore(runner, f"{OVERDUE_SCHEMA}, received_at TIMESTAMP")
    join_conditions = [
        col(f"message.{name}") == col(f"receipt.{name}")
        for name in LOG_POSITION_COLUMNS
    ]
    join_conditions.append(
        col("received_at").between(col("appended_at"), col("deadline"))
    )

    def process_batch(watermarked: WatermarkedBatch) -> None:
        state, (appended, received) = (
            state_store.before(watermarked.batch),
            watermarked.inputs,
        )
        appended = appended.withColumn(
            "deadline", shift("appended_at", target_ms / 1000)
        )
        appended, received = (
            df.union(state.select(*df.columns).dropna()) for df in (appended, received)
        )
        receipts = received.distinct()
        is_overdue = col("deadline") < watermarked.horizon
        with cached(
            appended.alias("message").join(
                receipts.alias("receipt"), join_conditions, "left_anti"
            )
        ) as unmatched:
            folders.append_if_not_empty(
                unmatched.where(is_overdue), output, watermarked.batch.name
            )
            unexpired_receipts = receipts.where(
                col("received_at") >= watermarked.horizon
            )
            state_store.leave(
                watermarked.batch,
                unmatched.where(~is_overdue).unionByName(
                    unexpired_receipts, allowMissingColumns=True
                ),
            )

    sources = ((messages, "appended_at"), (deliveries, "received_at"))
    inputs = [
        (stream.select(*LOG_POSITION_COLUMNS, time_column), time_column)
        for stream, time_column in sources
    ]
    return foreach_watermarked_batch(
        inputs, process_batch, late_rows_path(output), runner, lateness_seconds
    )


def drop_resends(
    messages: DataFrame, output: str, runner: Runner, within_seconds: int = MINUTE
) -> StreamingQuery:
    """Append deduplicated messages to ``output``. Payloads expire from the state after ``within_seconds``."""
    state_store = BatchStateStore(runner, "payload BINARY, appended_at TIMESTAMP")

    def deduplicate_batch(batch: Batch) -> None:
        seen_payloads = state_store.before(batch)
        folders.append_segment(
            delivery.deduplicate_messages(batch.rows, within_seconds, seen_payloads),
            output,
            batch.name,
        )
        payloads = batch.rows.select(*seen_payloads.columns).unionByName(seen_payloads)
        watermark = payloads.agg(shift(F.max("appended_at"), -within_seconds)).scalar()
        unexpired = payloads.where(
            col("payload").isNotNull() & (col("appended_at") >= watermark)
        )
        state_store.leave(
            batch,
            unexpired.groupBy("payload").agg(F.max("appended_at").alias("appended_at")),
        )

    return runner.each_batch(messages, deduplicate_batch)


def _upsert_windows(
    windows: DataFrame, keys: list[str], time_column: str, output: str, runner: Runner
) -> StreamingQuery:
    """Upsert each window when it changes. Each row holds the window's full aggregate, so retries are idempotent."""
    table = KeyedTable(
        windows.sparkSession, output, [*keys, time_column], by_period(time_column, HOUR)
    )
    return runner.each_batch(
        windows, lambda batch: table.upsert(batch.rows), mode="update"
    )
