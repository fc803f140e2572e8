"""Message delivery metrics: consumer assignment, processing delay and redeliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    lit,
    percentile_approx,
    pmod,
    sequence,
    struct,
    try_subtract,
    unix_millis,
    when,
    xxhash64,
)

from eventlens.functions.times import HOUR, MINUTE, floor_time, seconds_between, shift
from eventlens.operators.documents import created_millis
from eventlens.operators.events import with_body, with_parsed
from eventlens.operators.ordered import (
    Timeline,
    find_state_runs,
    with_previous,
    with_running_aggregate,
)

# Bucket upper bounds of the consumer delay histogram, in milliseconds.
DELAY_BOUNDS_MS = (10, 50, 100, 250, 500, 1000, 5000)

LOG_POSITION_COLUMNS = ["log_partition", "log_offset"]


def extract_creation_times(log: DataFrame) -> DataFrame:
    """Return the partition, offset and ``created_ms`` of each message with a valid event timestamp."""
    parsed = with_parsed(
        with_body(log, "timestamp"), "created_ms", created_millis(col("body.timestamp"))
    )
    return parsed.where(col("created_ms").isNotNull()).select(
        *LOG_POSITION_COLUMNS, "created_ms"
    )


def with_delay(messages: DataFrame, received_at: Column | str) -> DataFrame:
    """Add ``delay_ms``, the time from ``created_ms`` to receipt. Producer clock skew can make it negative."""
    return messages.withColumn(
        "delay_ms", try_subtract(unix_millis(received_at), "created_ms")
    )


def processing_delay(deliveries: DataFrame, creation_times: DataFrame) -> DataFrame:
    """Inner-join batch or streaming deliveries to the output of ``extract_creation_times`` and add ``delay_ms``."""
    return with_delay(
        deliveries.join(creation_times, LOG_POSITION_COLUMNS), "received_at"
    ).drop("created_ms")


def delay_aggregates(bounds: Sequence[int] = DELAY_BOUNDS_MS) -> list[Column]:
    """Build aggregate expressions for ``delay_ms``: row count, sum, and the cumulative count at each bound."""
    delay = col("delay_ms")
    return [
        count("*").alias("processed"),
        F.sum(delay.cast("double")).alias("delay_sum_ms"),
        array(*(count_if(delay <= bound) for bound in bounds)).alias("bucket_counts"),
    ]


def delay_histogram(
    delays: DataFrame,
    keys: Sequence[str] = ("pod",),
    bounds: Sequence[int] = DELAY_BOUNDS_MS,
) -> DataFrame:
    """Build a cumulative delay histogram per key, with one row per inclusive upper bound ``le``, plus ``+Inf``."""
    buckets = arrays_zip(
        lit([*map(str, bounds), "+Inf"]),
        array_append("bucket_counts", col("processed")),
    )
    return (
        delays.groupBy(*keys)
        .agg(*delay_aggregates(bounds))
        .select(
            *keys,
            inline(buckets).alias("le", "bucket_count"),
            "processed",
            "delay_sum_ms",
        )
        .withColumnRenamed("processed", "total_count")
    )


def delay_percentiles(
    delays: DataFrame, window_seconds: int = 10 * MINUTE, accuracy: int = 2000
) -> DataFrame:
    """Estimate P50, P95 and P99 delay per ``received_at`` window, within a relative rank error of ``1 / accuracy``."""
    percents = (50, 95, 99)
    estimates = percentile_approx(
        "delay_ms", [percent / 100 for percent in percents], accuracy
    )
    return delays.groupBy(
        floor_time("received_at", window_seconds).alias("window_start")
    ).agg(
        count("*").alias("observations"),
        *(
            estimates[index].cast("double").alias(f"p{percent}_ms")
            for index, percent in enumerate(percents)
        ),
    )


def event_counters(
    send_attempts: DataFrame, processed: DataFrame, step_seconds: int = 5
) -> DataFrame:
    """Compute running sent, failed and processed totals per pod, for the time steps in which they increased."""
    outcome = when(col("error_text").isNull(), "sent").otherwise("failed")
    sends = send_attempts.select(
        "pod", outcome.alias("counter_name"), col("attempted_at").alias("at")
    )
    receipts = processed.select(
        "pod", lit("processed").alias("counter_name"), col("received_at").alias("at")
    )
    increments = (
        sends.unionByName(receipts)
        .groupBy(
            "pod",
            "counter_name",
            shift(floor_time("at", step_seconds), step_seconds).alias("step_end"),
        )
        .agg(count("*").alias("increase"))
    )
    timeline = Timeline.by_time(["pod", "counter_name"], "step_end", seconds=HOUR)
    return with_running_aggregate(
        increments, timeline, "running_total", F.sum, "increase"
    )


def delivery_audit(log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count delivered, skipped and pending messages, and redeliveries, per log partition.

    An undelivered message counts as skipped if a later offset in its partition has been delivered.
    """
    messages = (
        log.select(*LOG_POSITION_COLUMNS, lit(True).alias("in_log"))
        .unionByName(
            deliveries.select(*LOG_POSITION_COLUMNS, lit(False).alias("in_log"))
        )
        .groupBy(*LOG_POSITION_COLUMNS)
        .agg(
            bool_or("in_log").alias("in_log"),
            count_if(~col("in_log")).alias("receipts"),
        )
    )
    # Salt the join key to spread a hot partition across tasks, in case there are too many partitions to broadcast.
    n_salts = 32
    max_offsets = (
        deliveries.groupBy("log_partition")
        .agg(F.max("log_offset").alias("reached"))
        .withColumn("salt", explode(sequence(lit(0), lit(n_salts - 1))))
    )
    is_logged = col("in_log")
    is_received = col("receipts") > 0
    has_later_delivery = coalesce(col("log_offset") < col("reached"), lit(False))
    return (
        messages.withColumn("salt", pmod("log_offset", lit(n_salts)))
        .join(max_offsets, ["log_partition", "salt"], "left")
        .groupBy("log_partition")
        .agg(
            count_if(is_logged).alias("logged"),
            count_if(is_logged & is_received).alias("delivered"),
            count_if(~is_received & has_later_delivery).alias("skipped"),
            count_if(~is_received & ~has_later_delivery).alias("pending"),
            (F.sum("receipts") - count_if(is_received)).alias("repeat_deliveries"),
            count_if(~is_logged).alias("unlogged"),
        )
    )


def producer_outages(send_attempts: DataFrame) -> DataFrame:
    """Find each producer's outages, from the first failed send to the next attempt timestamp with no failures."""
    failure_counts = send_attempts.groupBy("pod", "attempted_at").agg(
        count("error_text").alias("failures")
    )
    timeline = Timeline.by_share(send_attempts, ["pod"], "attempted_at")
    return (
        find_state_runs(
            failure_counts,
            timeline,
            state=col("failures") > 0,
            failed_sends=(F.sum, col("failures")),
        )
        .where("state")
        .select(
            "pod",
            col("first_at").alias("failed_at"),
            col("next_at").alias("recovered_at"),
            seconds_between("first_at", "next_at").alias("outage_seconds"),
            "failed_sends",
        )
    )


def partition_handovers(deliveries: DataFrame) -> DataFrame:
    """Find partition reassignments between consumers, with the pause duration and number of replayed offsets.

    This measures the rebalancing cost of scaling. Deliveries with the same timestamp are ordered by offset, then pod.
    """
    receipts = deliveries.select(
        "log_partition", "received_at", "log_offset", "pod"
    ).distinct()
    timeline = Timeline.by_share(
        deliveries, ["log_partition"], "received_at", "log_offset", "pod"
    )
    return (
        with_previous(
            receipts,
            timeline,
            from_pod="pod",
            left_at="received_at",
            left_offset="log_offset",
        )
        .where(col("from_pod") != col("pod"))
        .select(
            "log_partition",
            col("received_at").alias("resumed_at"),
            col("log_offset").alias("resumed_offset"),
            "from_pod",
            col("pod").alias("to_pod"),
            seconds_between("left_at", "received_at").alias("pause_seconds"),
            greatest(col("left_offset") - col("log_offset") + 1, lit(0)).alias(
                "rewound_offsets"
            ),
        )
    )


def deduplicate_messages(
    messages: DataFrame, within_seconds: int = MINUTE, seen: DataFrame | None = None
) -> DataFrame:
    """Drop messages whose payload also appeared in the preceding ``within_seconds``, even in a dropped message.

    ``seen`` holds the ``payload`` and ``appended_at`` of earlier messages, used for matching but not returned.
    Null payloads are never treated as duplicates.
    """
    occurrences = messages.where(col("payload").isNotNull())
    if seen is not None:
        occurrences = occurrences.unionByName(seen, allowMissingColumns=True)
    # Only the first occurrence in a time bucket can be kept, so pre-aggregate to one row per payload and bucket.
    # The hash is the first key because payloads share long prefixes, which makes them slow to sort by.
    buckets = occurrences.groupBy(
        xxhash64("payload").alias("digest"),
        "payload",
        floor_time("appended_at", within_seconds).alias("period"),
    ).agg(
        F.min(struct("appended_at", *LOG_POSITION_COLUMNS)).alias("first"),
        F.max("appended_at").alias("last_at"),
    )
    previous_at = lag("last_at").over(
        Window.partitionBy("digest", "payload").orderBy("period")
    )
    is_resend = coalesce(
        col("first.appended_at") <= shift(previous_at, within_seconds), lit(False)
    )
    deduplicated = (
        buckets.withColumn("is_resend", is_resend)
        .where(~col("is_resend") & col("first.log_offset").isNotNull())
        .select("first.*", "payload")
    )
    return (
        messages.where(col("payload").isNull())
        .select(*LOG_POSITION_COLUMNS, "appended_at", "payload")
        .unionByName(deduplicated)
    )
