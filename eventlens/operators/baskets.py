"""Market basket analysis. A basket is the set of products one user purchased on one UTC day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from eventlens.functions import shop
from eventlens.functions.times import utc_date
from eventlens.operators.events import filter_events
from eventlens.operators.shoppers import filter_attributable_events
from eventlens.session import materialize

PAIR_KEYS = ["product_a", "product_b"]


def find_copurchased_pairs(
    events: DataFrame, products_per_tile: int = 100
) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with exact counts and ``lift``.

    Candidate generation excludes each product's largest basket, since a pair that shares two baskets still
    co-occurs in another one. A single bulk order, however large, therefore generates no candidates; it is only
    joined back to complete the counts of pairs found in other baskets.
    """
    basket = struct("user_id", utc_date("event_time").alias("day")).alias("basket")
    items = materialize(
        filter_events(filter_attributable_events(events), shop.PURCHASE)
        .select(basket, "product_id")
        .distinct()
    )
    basket_sizes = items.groupBy("basket").agg(count("*").alias("size"))
    items_with_size = items.join(basket_sizes, "basket")
    product_stats = materialize(
        items_with_size.groupBy("product_id")
        .agg(
            count("*").alias("baskets"),
            F.max(struct("size", "basket"))["basket"].alias("largest"),
        )
        .where(col("baskets") >= 2)
    )
    candidate_items = items_with_size.join(product_stats, "product_id").where(
        (col("size") >= 2) & (col("basket") != col("largest"))
    )
    pairs = _count_cooccurrences(candidate_items, products_per_tile)

    for side, other in ("ab", "ba"):
        side_stats = product_stats.toDF(f"product_{side}", f"baskets_{side}", "basket")
        basket_items = items.select(
            "basket",
            col("product_id").alias(f"product_{other}"),
            lit(1).alias(f"in_{side}"),
        )
        pairs_with_stats = pairs.join(side_stats, f"product_{side}")
        pairs = pairs_with_stats.join(
            basket_items, ["basket", f"product_{other}"], "left"
        ).drop("basket")

    # If each product's largest basket contains the other product, it is the same basket, so count it once.
    pair_count = col("meetings") + coalesce("in_a", "in_b", lit(0))
    total_baskets = basket_sizes.agg(count("*")).scalar()
    lift = (
        col("together").cast("double")
        * total_baskets
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    return (
        pairs.withColumn("together", pair_count)
        .where(col("together") >= 2)
        .select(*PAIR_KEYS, "together", "baskets_a", "baskets_b", lift.alias("lift"))
    )


def _count_cooccurrences(items: DataFrame, products_per_tile: int) -> DataFrame:
    """Count the baskets containing each pair. Large baskets are tiled to spread the self-join across tasks."""
    n_tiles = ceil(col("size") / products_per_tile)
    left = items.select(
        "basket",
        explode(sequence(lit(0), n_tiles - 1)).alias("tile"),
        col("product_id").alias("product_a"),
    )
    right = items.select(
        "basket",
        pmod(xxhash64("product_id"), n_tiles).alias("tile"),
        col("product_id").alias("product_b"),
    )
    return (
        left.join(right, ["basket", "tile"])
        .where(col("product_a") < col("product_b"))
        .groupBy(*PAIR_KEYS)
        .agg(count("*").alias("meetings"))
    )
