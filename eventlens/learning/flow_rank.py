"""PageRank over shoppers' transitions between product views."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    when,
)

from eventlens.functions.numbers import sum_or_zero
from eventlens.operators.shoppers import product_view_transitions
from eventlens.session import materialize

STEPS_PER_CHECKPOINT = 6

# All teleports go through this virtual node. Each iteration is then one join and one aggregation over the edges, with
# no global sum to redistribute, and the products' relative ranks are unchanged.
_HUB_NODE_ID = -1
# A self-loop makes the chain aperiodic. Without it, rank could oscillate between the hub and the products forever.
_HUB_SELF_LOOP_PROBABILITY = 0.3


def product_flow_rank(
    events: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each viewed product's inbound and outbound transition counts and its PageRank.

    The random walk follows an outbound transition with probability ``damping``, and otherwise teleports to any product.
    Iteration stops when no rank's relative change in the last step exceeds ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance < 1e-13:
        raise ValueError(
            "The walk only settles with a damping below 1 and a tolerance above rounding errors"
        )
    transitions = materialize(product_view_transitions(events))
    products = materialize(
        _count_transitions(transitions).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    edges = materialize(_build_transition_edges(transitions, products, damping))
    ranks = _run_power_iteration(edges, tolerance).where(col("node") != _HUB_NODE_ID)
    normalized_rank = col("rank") / ranks.agg(F.sum("rank")).scalar()
    return products.join(ranks, "node").select(
        "product_id", "moves_in", "moves_out", normalized_rank.alias("flow_rank")
    )


def _count_transitions(transitions: DataFrame) -> DataFrame:
    has_source = isnotnull("source")
    inbound = transitions.select(
        "product_id", when(has_source, col("views")).alias("moves_in")
    )
    outbound = transitions.where(has_source).select(
        col("source").alias("product_id"), col("views").alias("moves_out")
    )
    counts = (sum_or_zero(col(name)).alias(name) for name in ("moves_in", "moves_out"))
    return (
        inbound.unionByName(outbound, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(*counts)
    )


def _build_transition_edges(
    transitions: DataFrame, products: DataFrame, damping: float
) -> DataFrame:
    """Build the edges from ``node`` to ``target``, with the transition probability in ``chance``."""
    product_edges = (
        transitions.join(
            products.select(col("product_id").alias("source"), "node", "moves_out"),
            "source",
        )
        .join(products.select("product_id", col("node").alias("target")), "product_id")
        .select(
            "node",
            "target",
            (damping * col("views") / col("moves_out")).alias("chance"),
        )
    )
    edges_to_hub = products.select(
        "node",
        lit(_HUB_NODE_ID),
        when(col("moves_out") > 0, 1 - damping).otherwise(1.0),
    )
    edges_from_hub = products.select(
        lit(_HUB_NODE_ID),
        "node",
        (1 - _HUB_SELF_LOOP_PROBABILITY) / products.agg(count("*")).scalar(),
    )
    hub_self_loop = products.limit(1).select(
        lit(_HUB_NODE_ID), lit(_HUB_NODE_ID), lit(_HUB_SELF_LOOP_PROBABILITY)
    )
    return product_edges.union(edges_to_hub).union(edges_from_hub).union(hub_self_loop)


def _run_power_iteration(edges: DataFrame, tolerance: float) -> DataFrame:
    """Run power iteration. Each row carries its previous rank in ``before``, so the convergence check needs no join."""
    target = col("target").alias("node")
    contribution_sums = [
        F.sum(col(name) * col("chance")).alias(name) for name in ("rank", "before")
    ]
    ranks = edges.groupBy(target).agg(
        F.sum("chance").alias("rank"), lit(1.0).alias("before")
    )
    max_change = math.inf
    while max_change > tolerance:
        for _ in range(STEPS_PER_CHECKPOINT):
            ranks = edges.join(ranks, "node").groupBy(target).agg(*contribution_sums)
        ranks = materialize(ranks)
        max_change = (
            ranks.agg(F.max(F.abs(col("before") / col("rank") - 1))).first()[0] or 0.0
        )
    return ranks
