"""Shopper journey analytics. Events are pre-aggregated to a few rows per period to avoid data skew from crawlers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnotnull,
    lag,
    lit,
    when,
)

from eventlens.functions import shop
from eventlens.functions.times import HOUR, MINUTE, floor_time, shift, utc_date
from eventlens.operators.events import filter_events
from eventlens.operators.joins import join_summary
from eventlens.operators.ordered import Timeline, with_previous

SESSION_GAP_SECONDS = 30 * MINUTE
CHECKOUT_SECONDS = 30 * MINUTE

USER_PRODUCT_KEYS = ["user_id", "product_id"]


def filter_attributable_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null user ID, product ID and event time."""
    return events.where(
        isnotnull("user_id") & isnotnull("product_id") & isnotnull("event_time")
    )


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Count users in the ordered view, cart, purchase funnel per viewed product. Tied timestamps count as in order."""

    def get_event_time(event_type: str) -> Column:
        return when(shop.is_event(event_type), col("event_time"))

    valid_events = filter_attributable_events(events)
    journeys = (
        valid_events.groupBy(*USER_PRODUCT_KEYS)
        .agg(
            F.min(get_event_time(shop.VIEW)).alias("first_view"),
            F.max(get_event_time(shop.CART)).alias("last_cart"),
            F.max(get_event_time(shop.PURCHASE)).alias("last_purchase"),
        )
        .where(col("first_view").isNotNull())
    )
    # A buyer has a cart event between the first view and the last purchase. Checking the last cart event is enough
    # unless it follows the last purchase; for those users, join back to the earlier cart events.
    has_carted = col("last_cart") >= col("first_view")
    has_purchased = has_carted & (col("last_cart") <= col("last_purchase"))
    returning_buyers = (
        join_summary(
            filter_events(valid_events, shop.CART),
            journeys.where("last_cart > last_purchase"),
            *USER_PRODUCT_KEYS
        )
        .where(col("event_time").between(col("first_view"), col("last_purchase")))
        .groupBy("product_id")
        .agg(count_distinct("user_id").alias("returning"))
    )
    buyers = col("buyers") + coalesce("returning", lit(0))
    return (
        journeys.groupBy("product_id")
        .agg(
            count("*").alias("viewers"),
            count_if(has_carted).alias("carters"),
            count_if(has_purchased).alias("buyers"),
        )
        .join(returning_buyers, "product_id", "left")
        .select("product_id", "viewers", "carters", buyers.alias("buyers"))
        .withColumn("conversion", col("buyers") / col("viewers"))
    )


def user_sessions(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate activity and revenue per user session. A session ends after more than ``gap_seconds`` of inactivity.

    A user's events within one period of that length share a session, so sessionization uses one row per user and period.
    """
    period_keys = ["user_id", "period"]
    valid_events = events.where(isnotnull("user_id") & isnotnull("event_time"))
    activity = valid_events.withColumn("period", floor_time("event_time", gap_seconds))
    user_window = Window.partitionBy("user_id").orderBy("period")
    continues_session = col("first_at") <= shift(
        lag("last_at").over(user_window), gap_seconds
    )
    sessions = (
        activity.groupBy(*period_keys)
        .agg(
            F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at")
        )
        .withColumn(
            "opened_at", when(continues_session, None).otherwise(col("first_at"))
        )
        .select(
            *period_keys, F.max("opened_at").over(user_window).alias("session_start")
        )
    )
    return (
        activity.join(sessions, period_keys)
        .groupBy("user_id", "session_start")
        .agg(
            F.max("event_time").alias("session_end"),
            shop.event_count(),
            count_distinct("product_id").alias("product_count"),
            shop.purchases(),
            shop.revenue(),
        )
    )


def retention(events: DataFrame) -> DataFrame:
    """Compute daily active users, buyers, retention and revenue for the users first seen on each ``cohort_date``."""
    valid_events = events.where(isnotnull("user_id") & isnotnull("event_time"))
    daily_activity = valid_events.groupBy(
        "user_id", utc_date("event_time").alias("day")
    ).agg(shop.purchases(), shop.revenue())
    cohorts = (
        daily_activity.withColumn(
            "cohort_date", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_date", datediff("day", "cohort_date").alias("day_number"))
        .agg(
            count("*").alias("active_users"),
            count_if(col("purchases") > 0).alias("buyers"),
            F.sum("revenue").alias("revenue"),
        )
    )
    # Every user is active on their first day, so the maximum active user count is the cohort size.
    cohorts_with_size = cohorts.withColumn(
        "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_date"))
    )
    retention_rate = (col("active_users") / col("cohort_size")).alias("retention")
    return cohorts_with_size.select(
        "cohort_date",
        "day_number",
        "cohort_size",
        "active_users",
        "buyers",
        retention_rate,
        "revenue",
    )


def cart_outcomes(
    events: DataFrame, checkout_seconds: int = CHECKOUT_SECONDS
) -> DataFrame:
    """Return each distinct cart event, its maximum price and whether it was ``purchased`` within ``checkout_seconds``.

    With time bucketed into periods of that length, only two purchases need checking: the last in the cart event's
    period and the first in the next. This avoids a many-to-many join between cart events and purchases.
    """
    valid_events = filter_attributable_events(events).withColumn(
        "period", floor_time("event_time", checkout_seconds)
    )
    carts = (
        filter_events(valid_events, shop.CART)
        .groupBy(*USER_PRODUCT_KEYS, "period", col("event_time").alias("carted_at"))
        .agg(F.max("price").alias("price"))
    )
    is_same_period = col("settles") == col("period")
    purchases = (
        filter_events(valid_events, shop.PURCHASE)
        .withColumn(
            "settles", explode(array("period", shift("period", -checkout_seconds)))
        )
        .groupBy(*USER_PRODUCT_KEYS, col("settles").alias("period"))
        .agg(
            F.max(when(is_same_period, col("event_time"))).alias("last_in_period"),
            F.min(when(~is_same_period, col("event_time"))).alias("first_in_next"),
        )
    )
    is_purchased = (col("last_in_period") >= col("carted_at")) | (
        col("first_in_next") <= shift("carted_at", checkout_seconds)
    )
    return carts.join(purchases, [*USER_PRODUCT_KEYS, "period"], "left").select(
        *USER_PRODUCT_KEYS,
        "carted_at",
        "price",
        coalesce(is_purchased, lit(False)).alias("purchased")
    )


def product_view_transitions(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count distinct ``views`` by product and ``source``: the session's previously viewed product if different, else null."""
    views = (
        filter_events(filter_attributable_events(events), shop.VIEW)
        .select(*USER_PRODUCT_KEYS, "event_time")
        .distinct()
    )
    timeline = Timeline.by_time(["user_id"], "event_time", "product_id", seconds=HOUR)
    is_transition = (col("before") != col("product_id")) & (
        col("event_time") <= shift("before_at", gap_seconds)
    )
    return (
        with_previous(views, timeline, before="product_id", before_at="event_time")
        .groupBy(when(is_transition, col("before")).alias("source"), "product_id")
        .agg(count("*").alias("views"))
    )
