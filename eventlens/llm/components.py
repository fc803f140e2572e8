"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from eventlens.operators.joins import join_summary
from eventlens.sources.folders import MaterializeFn


def connected_components(
    input_edges: DataFrame, materialize_fn: MaterializeFn
) -> DataFrame:
    """Given edges (``a``, ``b``), map each non-root ``vertex`` to the root (minimum vertex) of its ``component``.

    Each step is a min aggregation and a join, so a high-degree vertex's neighbours are never collected in one place.
    The number of iterations grows with the logarithm of a component's size, not with its diameter.
    """
    edges = input_edges.where("a <> b").select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    while True:
        edges = materialize_fn(_small_star(_large_star(edges)))
        if _is_forest_of_stars(edges):
            return edges.select(
                col("high").alias("vertex"), col("low").alias("component")
            )


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum vertex in its neighbourhood."""
    joined = join_summary(edges, _min_neighbours(edges, "low"), "low", how="left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the minimum vertex among them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = join_summary(edges, _min_neighbours(edges, "high"), "high")
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every vertex with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("is_high", "vertex")
    )
    degrees = endpoints.groupBy("vertex").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.where("is_high = 1 AND degree > 1").count() == 0
