"""Consumer lag computed from polled broker offsets. Duplicate polls are counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from eventlens.functions.times import MINUTE, seconds_between
from eventlens.operators.ordered import (
    Timeline,
    find_state_runs,
    with_running_aggregate,
)

PARTITION_KEYS = ["consumer_group", "topic", "partition_id"]
OFFSETS_PER_SLICE = 100_000
POLL_SLICE_SECONDS = 5 * MINUTE


def unread_messages() -> Column:
    """Return the lag in messages: null without a valid commit, negative if the commit is past the polled end offset."""
    committed_offset = col("committed_offset")
    return when(committed_offset >= 0, col("end_offset") - committed_offset)


def _distinct_polls(offsets: DataFrame) -> DataFrame:
    return offsets.select(
        *PARTITION_KEYS, "polled_at", "end_offset", "committed_offset"
    ).distinct()


def consumer_lag(offsets: DataFrame) -> DataFrame:
    """Return the total and maximum partition lag per consumer group, topic and poll."""
    return (
        _distinct_polls(offsets)
        .groupBy("consumer_group", "topic", "polled_at")
        .agg(
            F.sum(unread_messages()).alias("total_lag"),
            F.max(unread_messages()).alias("max_lag"),
            count(unread_messages()).alias("measured_partitions"),
            count_if(unread_messages().isNull()).alias("unmeasured_partitions"),
        )
    )


def lag_in_seconds(offsets: DataFrame) -> DataFrame:
    """For each poll, return the time since the partition's oldest unread message was first seen.

    That message is first seen by the earliest poll whose end offset exceeds the committed offset. Sorting offsets in
    descending order makes this a running minimum, which avoids a range self-join and tolerates offset rewinds.
    """
    polls = _distinct_polls(offsets)
    unread_offset = when(unread_messages() > 0, col("committed_offset"))
    newest_message = struct(
        (1 - col("end_offset")).alias("descent"), col("polled_at").alias("shown_at")
    )
    oldest_unread = struct(
        (-unread_offset).alias("descent"), lit(None).alias("shown_at")
    )
    observed_offsets = (
        polls.select(*PARTITION_KEYS, inline(array(newest_message, oldest_unread)))
        .where(col("descent").isNotNull())
        .groupBy(*PARTITION_KEYS, "descent")
        .agg(F.min("shown_at").alias("shown_at"))
    )
    timeline = Timeline.by_number(PARTITION_KEYS, "descent", width=OFFSETS_PER_SLICE)
    first_seen = with_running_aggregate(
        observed_offsets, timeline, "waiting_since", F.min, "shown_at"
    )
    lag_seconds = seconds_between("waiting_since", "polled_at")
    return (
        polls.where(unread_messages().isNotNull())
        .withColumn("descent", -col("committed_offset"))
        .join(first_seen, [*PARTITION_KEYS, "descent"], "left")
        .select(
            *PARTITION_KEYS,
            "polled_at",
            unread_messages().alias("lag_messages"),
            when(unread_messages() > 0, lag_seconds)
            .otherwise(0.0)
            .alias("lag_seconds"),
        )
    )


def stalled_partitions(offsets: DataFrame, min_seconds: float = 30) -> DataFrame:
    """Find periods of at least ``min_seconds`` in which a partition had lag and its committed offset did not change."""
    polls = _distinct_polls(offsets.where(col("committed_offset") >= 0))
    lagging_offset = when(unread_messages() > 0, col("committed_offset"))
    timeline = Timeline.by_time(PARTITION_KEYS, "polled_at", seconds=POLL_SLICE_SECONDS)
    return (
        find_state_runs(
            polls, timeline, state=lagging_offset, peak_lag=(F.max, unread_messages())
        )
        .where(
            col("state").isNotNull()
            & (seconds_between("first_at", "last_at") >= min_seconds)
        )
        .select(
            *PARTITION_KEYS,
            col("first_at").alias("stalled_from"),
            col("last_at").alias("stalled_to"),
            col("row_count").alias("poll_count"),
            col("state").alias("committed_offset"),
            "peak_lag",
            col("next_at").isNull().alias("ongoing"),
        )
    )
