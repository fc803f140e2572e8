"""Audits of the event log, which enforces no schema on write and can silently drop messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    inline,
    lit,
    size,
    struct,
    unix_micros,
    when,
)

from eventlens.functions import json_text, shop
from eventlens.functions.numbers import sum_or_zero
from eventlens.functions.times import MINUTE, floor_time, parse_iso_time, shift
from eventlens.operators.events import decode_payload, with_body, with_parsed
from eventlens.operators.ordered import Timeline, with_previous, with_running_aggregate
from eventlens.schemas import EVENT_FIELDS
from eventlens.session import materialize

OFFSETS_PER_SLICE = 100_000


def field_profile(log: DataFrame) -> DataFrame:
    """Profile top-level fields by name and JSON type, with message counts and first and last seen times."""
    members = col("members")
    field_names = members["key"]

    def is_last_occurrence(member: Column, index: Column) -> Column:
        return ~array_contains(
            F.slice(field_names, index + 2, size(members)), member["key"]
        )

    has_duplicate_keys = size(array_distinct(field_names)) < size(members)
    deduped_members = when(
        has_duplicate_keys, F.filter(members, is_last_occurrence)
    ).otherwise(members)
    return (
        with_parsed(
            decode_payload(log), "members", json_text.parse_members(col("payload_text"))
        )
        .select("appended_at", inline(deduped_members))
        .groupBy(
            json_text.as_string(col("key")).alias("field_name"),
            json_text.json_type(col("value")).alias("json_type"),
        )
        .agg(
            count("*").alias("message_count"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
        .withColumn("in_schema", col("field_name").isin(*EVENT_FIELDS))
    )


def late_events(
    log: DataFrame,
    lateness_seconds: Sequence[int] = (10, 60, 300, 3600),
    window_seconds: int = 10,
) -> DataFrame:
    """For each allowed lateness, count the events that could arrive after their window has closed.

    An event is late if its window ends at or before the watermark: the maximum event time appended before it, minus
    the allowed lateness.
    """
    event_time = parse_iso_time(json_text.as_string(col("body.timestamp")))
    arrivals = materialize(
        with_parsed(with_body(log, "event_type", "timestamp"), "event_time", event_time)
        .where(col("event_time").isNotNull())
        .withColumn("event_type", json_text.as_string(col("body.event_type")))
        .groupBy(
            unix_micros("appended_at").alias("arrival"),
            shift(floor_time("event_time", window_seconds), window_seconds).alias(
                "window_end"
            ),
        )
        .agg(shop.event_count(), shop.purchases(), F.max("event_time").alias("latest"))
    )
    timeline = Timeline.by_share(arrivals, [], "arrival")
    with_max_time = with_running_aggregate(
        arrivals, timeline, "high_mark", F.max, "latest", strictly_before=True
    )

    def count_late_events(lateness: int) -> Column:
        is_late = col("window_end") <= shift("high_mark", -lateness)
        return struct(
            lit(lateness).alias("lateness_seconds"),
            sum_or_zero(col("event_count")).alias("timed_events"),
            sum_or_zero(when(is_late, col("event_count"))).alias("late_events"),
            sum_or_zero(when(is_late, col("purchases"))).alias("late_purchases"),
        )

    return with_max_time.agg(
        array(*map(count_late_events, lateness_seconds)).alias("losses")
    ).select(inline("losses"))


def offset_gaps(log: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets between consecutive messages in each partition."""
    timeline = Timeline.by_number(
        ["log_partition"], "log_offset", width=OFFSETS_PER_SLICE
    )
    offsets = log.select("log_partition", "log_offset", "appended_at")
    offset = col("log_offset")
    prev_offset = col("offset_before")
    return (
        with_previous(
            offsets, timeline, offset_before="log_offset", before_at="appended_at"
        )
        .where(offset - prev_offset > 1)
        .select(
            "log_partition",
            (prev_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - prev_offset - 1).alias("missing_count"),
            "before_at",
            col("appended_at").alias("after_at"),
        )
    )


def partition_balance(log: DataFrame, window_seconds: int = 10 * MINUTE) -> DataFrame:
    """Measure partition skew and the effective consumer parallelism in each window.

    A partition has one consumer at a time, so ``useful_consumers`` is the maximum speedup from adding replicas.
    """
    message_count = col("messages")
    return (
        log.groupBy(
            floor_time("appended_at", window_seconds).alias("window_start"),
            "log_partition",
        )
        .agg(count("*").alias("messages"))
        .groupBy("window_start")
        .agg(
            F.sum(message_count).alias("message_count"),
            count("*").alias("active_partitions"),
            F.min(struct(-message_count, "log_partition"))["log_partition"].alias(
                "busiest_partition"
            ),
            (F.max(message_count) / F.sum(message_count)).alias("busiest_share"),
            (F.sum(message_count) / F.max(message_count)).alias("useful_consumers"),
        )
    )


def price_conversion_losses(log: DataFrame) -> DataFrame:
    """Count purchases by price format, with the amount lost because the data lake stores only integer prices."""
    price = col("body.price")
    price_format = (
        when(json_text.as_integer(price, "int").isNotNull(), "integer")
        .when(json_text.json_type(price) == "number", "other_number")
        .when(json_text.as_quoted_number(price).isNotNull(), "numeric_text")
        .when(json_text.as_text(price) != "", "other")
        .otherwise("missing")
    )
    amount = coalesce(json_text.as_number(price), json_text.as_quoted_number(price))
    return (
        with_body(log, "event_type", "price")
        .where(json_text.as_string(col("body.event_type")) == shop.PURCHASE)
        .groupBy(price_format.alias("price_form"))
        .agg(count("*").alias("purchases"), F.sum(amount).alias("amount"))
        .withColumn(
            "lost_amount",
            when(col("price_form") == "integer", 0.0).otherwise(col("amount")),
        )
    )
