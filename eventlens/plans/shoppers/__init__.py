"""Queries for shopper behavior analytics."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.jobs.monitoring import drain_monitor
from eventlens.operators import baskets, shoppers
from eventlens.sources.tables import read_table
from eventlens.streaming import shoppers as live


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count shoppers at each stage of the view, cart and purchase funnel for each product."""
    return shoppers.purchase_funnel(read_table(spark, tables_dir, "event_lake"))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize each shopper's events and summarize activity and revenue per session."""
    return shoppers.user_sessions(read_table(spark, tables_dir, "event_lake"))


def shopper_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily retention, buyers and spend for shopper cohorts grouped by first-seen date."""
    return shoppers.retention(read_table(spark, tables_dir, "event_lake"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find product pairs purchased by the same shopper on the same day, with their lift."""
    return baskets.find_copurchased_pairs(read_table(spark, tables_dir, "event_lake"))


def stream_cart_abandonment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect add-to-cart events in the stream that are not followed by a purchase within 30 minutes."""
    return drain_monitor(
        spark, tables_dir, "abandoned_carts", live.ABANDONED_CARTS_SCHEMA
    )


def stream_heavy_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find approximate heavy hitters (users with at least 1% of log messages) using bounded state."""
    return drain_monitor(spark, tables_dir, "heavy_users", live.HEAVY_USERS_SCHEMA)
