"""Product catalog data quality checks and event recategorization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, when

from eventlens.functions import shop


def get_catalog_status(catalog: DataFrame) -> DataFrame:
    """Return one row per product id, with a ``status`` and its ``category`` if it has exactly one.

    ``conflict`` and ``repeated`` entries cause join fan-out; ``no_id`` and ``no_category`` entries enrich no events.
    """
    products = catalog.groupBy("product_id").agg(
        count("*").alias("entry_count"),
        count_distinct("category").alias("category_count"),
        F.min("category").alias("category"),
    )
    status = (
        when(col("product_id").isNull(), "no_id")
        .when(col("category_count") > 1, "conflict")
        .when(col("entry_count") > 1, "repeated")
        .when(col("category_count") == 0, "no_category")
        .otherwise("ok")
    )
    return products.withColumns(
        {
            "category": when(col("category_count") == 1, col("category")),
            "status": status,
        }
    )


def find_catalog_gaps(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return products referenced by events but missing from the catalog, with their traffic and revenue."""
    products = (
        events.where(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            shop.event_count(),
            shop.purchases(),
            shop.revenue(),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    return products.join(catalog, "product_id", "left_anti")


def recategorize_events(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Overwrite each event's category from the catalog where it lists exactly one category for the product."""
    category_lookup = (
        catalog.groupBy("product_id")
        .agg(F.min("category").alias("_settled"), F.max("category").alias("_other"))
        .where(col("_settled") == col("_other"))
    )
    return (
        events.join(category_lookup, "product_id", "left")
        .withColumn("category", coalesce("_settled", "category"))
        .select(*events.columns)
    )


def summarize_category_changes(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate event count and revenue by category before and after ``recategorize_events``."""
    products = events.groupBy("product_id", "category").agg(
        shop.event_count(), shop.revenue()
    )
    changed = ~col("old_category").eqNullSafe(col("category"))
    return (
        recategorize_events(
            products.withColumn("old_category", col("category")), catalog
        )
        .groupBy(
            "old_category",
            col("category").alias("new_category"),
            changed.alias("changed"),
        )
        .agg(
            F.sum("event_count").alias("event_count"), F.sum("revenue").alias("revenue")
        )
    )
