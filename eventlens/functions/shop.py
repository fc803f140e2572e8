"""E-commerce event types and the measures shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

VIEW = "view_product"
CART = "add_to_cart"
PURCHASE = "purchase"


def is_event(event_type: str) -> Column:
    """Match the event type exactly, including case and whitespace. Null never matches."""
    return col("event_type") == event_type


def purchase_price() -> Column:
    """Return the price for purchases, otherwise null. View and cart events have prices but generate no revenue."""
    return when(is_event(PURCHASE), col("price").cast("double"))


def event_count() -> Column:
    return count("*").alias("event_count")


def purchases() -> Column:
    return count_if(is_event(PURCHASE)).alias("purchases")


def revenue() -> Column:
    """Sum the purchase prices, returning 0 if there are none."""
    return coalesce(F.sum(purchase_price()), lit(0.0)).alias("revenue")
