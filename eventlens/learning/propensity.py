"""Purchase propensity: the probability that a cart addition converts to a purchase."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log, log1p, struct

from eventlens.functions.times import DAY, floor_time, shift
from eventlens.learning.linear import fit_probability
from eventlens.operators.shoppers import (
    CHECKOUT_SECONDS,
    USER_PRODUCT_KEYS,
    cart_outcomes,
)
from eventlens.operators.time_range import TimeRange
from eventlens.session import materialize

# Additive smoothing: the pseudocount added to each cart outcome of every user and product.
PRIOR_CARTS = 2


def score_purchase_propensity(events: DataFrame, held_out_days: int = 7) -> DataFrame:
    """Train on earlier events and score the carts of the last ``held_out_days`` whose checkout window has closed.

    The features are the cart's price and the purchase log odds of its user and its product in the training set.
    """
    max_event_time = TimeRange.of(events, "event_time").end()
    cutoff = shift(max_event_time, -held_out_days * DAY)
    checkout_deadline = shift("carted_at", CHECKOUT_SECONDS)
    carts = materialize(
        cart_outcomes(events).withColumn("in_training", checkout_deadline <= cutoff)
    )
    examples = materialize(
        carts.withColumn("day", floor_time("carted_at", DAY))
        .join(_count_cart_outcomes(carts, "user_id"), ["user_id", "day"])
        .join(_count_cart_outcomes(carts, "product_id"), ["product_id", "day"])
    )
    price = col("price")
    features = [
        coalesce(log1p(F.abs(price.cast("double"))), lit(0.0)),
        price.isNull(),
        _log_odds(col("user_id_record")),
        _log_odds(col("product_id_record")),
    ]
    probability = fit_probability(
        examples.where("in_training"), features, col("purchased")
    )
    held_out = examples.where(
        (col("carted_at") > cutoff) & (checkout_deadline <= max_event_time)
    )
    return held_out.select(
        *USER_PRODUCT_KEYS, "carted_at", "purchased", probability.alias("probability")
    )


def _count_cart_outcomes(carts: DataFrame, key: str) -> DataFrame:
    """Count purchased and abandoned training carts per key. Totals are repeated per day to reduce join skew on hot keys."""
    outcomes = {"sold": col("purchased"), "left": ~col("purchased")}
    totals = (
        F.sum(name).over(Window.partitionBy(key)).alias(name) for name in outcomes
    )
    return (
        carts.groupBy(key, floor_time("carted_at", DAY).alias("day"))
        .agg(
            *(
                count_if(col("in_training") & outcome).alias(name)
                for name, outcome in outcomes.items()
            )
        )
        .select(key, "day", struct(*totals).alias(f"{key}_record"))
    )


def _log_odds(outcome_counts: Column) -> Column:
    """Return the smoothed log odds of a purchase, excluding a training cart's own outcome to avoid target leakage."""

    def leave_one_out_count(count: Column, has_outcome: Column) -> Column:
        return count - (col("in_training") & has_outcome).cast("int") + PRIOR_CARTS

    return log(
        leave_one_out_count(outcome_counts["sold"], col("purchased"))
        / leave_one_out_count(outcome_counts["left"], ~col("purchased"))
    )
