"""Product recommendations based on each user's category affinity.

A product's score is the probability that the user interacts with it next: the user's smoothed share of its category
times the product's share of that category's users. The ranking within a category is the same for all users, so
candidates come from the top of a few shared rankings, which avoids a cross join of users with the catalog.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from eventlens.operators.ordered import Timeline, with_running_aggregate
from eventlens.operators.shoppers import USER_PRODUCT_KEYS, filter_attributable_events
from eventlens.operators.sizing import task_count
from eventlens.session import materialize

# Pseudo-category containing all products. It represents global popularity, which acts as a weak prior for every user.
GLOBAL_CATEGORY = "crowd"


def recommend_products(
    events: DataFrame, top_k: int = 10, prior_weight: float = 3.0
) -> DataFrame:
    """Return each user's ``top_k`` highest-scoring unseen products, or all of them if there are fewer.

    The global popularity prior has the same weight as ``prior_weight`` products in the user's history.
    """
    attributable_events = filter_attributable_events(events)
    interactions = materialize(
        attributable_events.select(*USER_PRODUCT_KEYS)
        .repartition(task_count(attributable_events), *USER_PRODUCT_KEYS)
        .distinct()
    )
    category_rankings = materialize(
        _rank_products_by_category(attributable_events, interactions)
    )
    # The remaining steps are per user, on at most one row per product and category, so one shuffle is enough.
    # Spark skips the second repartition unless the rankings are too large to broadcast.
    num_partitions = task_count(interactions, copies=2)
    affinities = (
        interactions.join(
            category_rankings.select("product_id", "shelf", "place"), "product_id"
        )
        .repartition(num_partitions, "user_id")
        .groupBy("user_id", "shelf")
        .agg(count("*").alias("met"), collect_list("place").alias("met_places"))
        .withColumn("met_in_all", F.max("met").over(Window.partitionBy("user_id")))
    )
    # Only the first `top_k` unseen products of a category can be in a user's overall top k.
    unseen_ranks = F.slice(
        array_except(sequence(lit(1), col("met") + top_k), "met_places"), 1, top_k
    )
    affinity_weight = when(col("shelf") == GLOBAL_CATEGORY, 0.0).otherwise(
        col("met") * col("share")
    )
    score = (affinity_weight + prior_weight * col("crowd_share")) / (
        col("met_in_all") + prior_weight
    )
    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "product_id")
    return (
        affinities.withColumn("place", explode(unseen_ranks))
        .join(category_rankings, ["shelf", "place"])
        .repartition(num_partitions, "user_id")
        .groupBy(*USER_PRODUCT_KEYS)
        .agg(F.max(score).alias("score"))
        .select(
            "user_id",
            row_number().over(rank_window).alias("slot"),
            "product_id",
            "score",
        )
        .where(col("slot") <= top_k)
    )


def _rank_products_by_category(events: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return each product's rank (``place``) and ``share`` by user count, in its most frequent category and globally."""
    categories = (
        events.groupBy("product_id", "category")
        .count()
        .groupBy("product_id")
        .agg(
            F.max(struct(col("category").isNotNull(), "count", "category"))[
                "category"
            ].alias("category")
        )
    )
    products = (
        interactions.groupBy("product_id")
        .agg(count("*").alias("users"))
        .join(categories, "product_id")
        .withColumn("crowd_share", col("users") / interactions.agg(count("*")).scalar())
    )
    category_key = concat_ws(":", lit("category"), "category")
    category_products = materialize(
        products.withColumn("shelf", explode(array(category_key, lit(GLOBAL_CATEGORY))))
    )
    totals = category_products.groupBy("shelf").agg(F.sum("users").alias("shelf_users"))
    # Salt equally popular products so that the long tail of single-user products does not end up in one slice.
    salt_buckets = 64
    position = -col("users") * salt_buckets + pmod(
        xxhash64("product_id"), lit(salt_buckets)
    )
    timeline = Timeline(["shelf"], ["position", "product_id"], col("position"))
    return (
        with_running_aggregate(
            category_products.withColumns({"position": position, "one": lit(1)}),
            timeline,
            "place",
            F.sum,
            "one",
        )
        .join(totals, "shelf")
        .withColumn("share", col("users") / col("shelf_users"))
        .select("shelf", "place", "product_id", "crowd_share", "share")
    )
