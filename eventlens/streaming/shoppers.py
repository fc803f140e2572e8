"""Streaming shopper analytics: abandoned carts and heavy-hitter users."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions import json_text, shop
from eventlens.functions.times import MINUTE, shift
from eventlens.operators.events import filter_events, with_body
from eventlens.operators.shoppers import (
    CHECKOUT_SECONDS,
    USER_PRODUCT_KEYS,
    cart_outcomes,
)
from eventlens.session import cached
from eventlens.sources import folders
from eventlens.streaming.carry_over import BatchStateStore
from eventlens.streaming.horizon import late_rows_path
from eventlens.streaming.runner import Batch, Runner

ABANDONED_CARTS_SCHEMA = (
    "user_id STRING, product_id STRING, carted_at TIMESTAMP, price INT"
)
HEAVY_USERS_SCHEMA = "user_id STRING, estimated_events BIGINT, total_events BIGINT"


def abandoned_carts(
    events: DataFrame, output: str, runner: Runner, lateness_seconds: int = MINUTE
) -> StreamingQuery:
    """Append each cart addition that is not followed by a purchase of the product within 30 minutes.

    A cart is finalized once the maximum event time is ``lateness_seconds`` past that checkout window. The state
    between batches holds pending carts, purchases that a slightly late cart could still match, and the maximum event
    time. A cart more than ``lateness_seconds`` late cannot be evaluated and is written to the late-rows table.
    """
    events = events.select(*USER_PRODUCT_KEYS, "event_type", "event_time", "price")
    state_store = BatchStateStore(runner, events.schema.toDDL())

    def process_batch(batch: Batch) -> None:
        state = state_store.before(batch)
        previous_max_time, max_time = _max_event_times(state, batch.rows)
        is_late = shop.is_event(shop.CART) & (
            col("event_time") < shift(previous_max_time, -lateness_seconds)
        )
        folders.append_if_not_empty(
            batch.rows.where(is_late), late_rows_path(output), batch.name
        )
        buffered_events = batch.rows.where(~coalesce(is_late, lit(False))).unionByName(
            state
        )
        watermark = shift(max_time, -lateness_seconds)
        is_final = shift("carted_at", CHECKOUT_SECONDS) < watermark
        with cached(
            cart_outcomes(buffered_events).where(~col("purchased")).drop("purchased")
        ) as unpurchased_carts:
            folders.append_segment(
                unpurchased_carts.where(is_final), output, batch.name
            )
            pending_carts = unpurchased_carts.where(~is_final).select(
                *USER_PRODUCT_KEYS,
                lit(shop.CART).alias("event_type"),
                col("carted_at").alias("event_time"),
                "price",
            )
            purchases = filter_events(buffered_events, shop.PURCHASE).where(
                col("event_time") >= watermark
            )
            max_time_row = state.sparkSession.range(1, numPartitions=1).select(
                max_time.alias("event_time")
            )
            state_store.leave(
                batch,
                pending_carts.unionByName(purchases).unionByName(
                    max_time_row, allowMissingColumns=True
                ),
            )

    return runner.each_batch(events, process_batch)


def heavy_users(
    messages: DataFrame,
    output: str,
    runner: Runner,
    share: float = 0.01,
    counters: int = 1000,
) -> StreamingQuery:
    """Maintain a table of users with at least ``share`` of all events, using a fixed number of ``counters``.

    Uses the mergeable Misra-Gries summary (Agarwal et al., 2012). It never overestimates a count, and underestimates
    by at most ``total_events / (counters + 1)``. Users below the threshold by less than that may also be included.
    """
    error_bound = 1 / (counters + 1)
    if share <= error_bound:
        raise ValueError(
            f"{counters} counters cannot find users with a share of {share}"
        )
    state_store = BatchStateStore(runner, "user_id STRING, events BIGINT")
    is_total = col("user_id").isNull()
    event_count = col("events")
    global_window = Window.partitionBy()

    def merge_batch(batch: Batch) -> None:
        # The rollup's grand total row (null user_id) has the largest count, so it is never evicted from the summary.
        counts = (
            batch.rows.rollup("user_id")
            .agg(count("*").alias("events"))
            .unionByName(state_store.before(batch))
        )
        ranked = (
            counts.groupBy("user_id")
            .agg(F.sum("events").alias("events"))
            .orderBy(event_count.desc(), "user_id")
        )
        decrement = when(
            ~is_total & (count("user_id").over(global_window) > counters),
            F.min(event_count).over(global_window),
        )
        decremented = ranked.limit(counters + 2).withColumn(
            "events", event_count - coalesce(decrement, lit(0))
        )
        heavy_hitters = (
            state_store.leave(batch, decremented.where(event_count > 0))
            .select(
                "user_id",
                event_count.alias("estimated_events"),
                F.max(event_count).over(global_window).alias("total_events"),
            )
            .where(
                ~is_total
                & (
                    col("estimated_events")
                    >= (share - error_bound) * col("total_events")
                )
            )
        )
        folders.replace_snapshot(heavy_hitters, output, "heavy_users")

    users = with_body(messages, "user_id").select(
        json_text.as_string(col("body.user_id")).alias("user_id")
    )
    return runner.each_batch(users.where(~is_total), merge_batch)


def _max_event_times(state: DataFrame, new_events: DataFrame) -> list[Column]:
    """Return the maximum event time before and after including ``new_events``, as literal columns."""
    event_micros = unix_micros("event_time")
    times = state.select(
        event_micros.alias("before"), event_micros.alias("after")
    ).union(new_events.select(lit(None), event_micros))
    return [
        timestamp_micros(lit(max_micros))
        for max_micros in times.agg(F.max("before"), F.max("after")).first()
    ]
