"""Streaming totals with no watermark, so late events are always counted."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions import shop
from eventlens.functions.times import DAY, floor_time
from eventlens.operators import reports
from eventlens.operators.events import enrich_events, filter_events, parse_typed_events
from eventlens.sources import folders
from eventlens.sources.keyed_table import KeyedTable, partition_by_period
from eventlens.streaming.runner import Batch, Runner

TOTALS_SCHEMA = "total_events BIGINT, purchases BIGINT, revenue DOUBLE"
DAILY_TOTALS_SCHEMA = "event_date DATE, product_id STRING, event_count BIGINT, purchases BIGINT, revenue DOUBLE"
CATEGORY_REVENUE_SCHEMA = (
    "window_start TIMESTAMP, category STRING, purchases BIGINT, total_revenue DOUBLE"
)

REFRESH_SECONDS = 5

logger = logging.getLogger(__name__)


def publish_totals(totals: DataFrame, output: str) -> None:
    """Overwrite the single-row table at ``output`` and log the totals. Fails if the directory holds other data."""
    folders.replace_snapshot(totals, output, "running_totals")
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "Totals: %s",
            folders.read_folder(totals.sparkSession, output, TOTALS_SCHEMA)
            .first()
            .asDict(),
        )


def start_running_totals(
    documents: DataFrame,
    output: str,
    runner: Runner,
    trigger_seconds: int = REFRESH_SECONDS,
) -> StreamingQuery:
    """Publish all-time event, purchase and revenue totals, reading each document only once."""
    spark = documents.sparkSession
    if not folders.exists(spark, output):
        publish_totals(
            reports.store_totals(
                folders.empty_dataframe(spark, documents.schema.toDDL())
            ),
            output,
        )
    totals = reports.store_totals(documents)
    return runner.each_batch(
        totals,
        lambda batch: publish_totals(batch.rows, output),
        "complete",
        trigger_seconds,
    )


def merge_daily_totals(
    messages: DataFrame, lake: DataFrame, output: str, runner: Runner
) -> StreamingQuery:
    """Maintain totals per day and product: bootstrap once from the lake, then merge in each batch of messages."""
    table = KeyedTable(
        messages.sparkSession, output, ("event_date", "product_id"), col("event_date")
    )
    table.create(reports.daily_product_totals(lake))

    def merge_batch(batch: Batch) -> None:
        table.accumulate(reports.daily_product_totals(batch.rows), batch.name)

    return runner.each_batch(parse_typed_events(messages), merge_batch)


def category_revenue(
    messages: DataFrame, catalog: DataFrame, output: str, runner: Runner
) -> StreamingQuery:
    """Maintain revenue per ten-minute window and category.

    Past windows are updated in the output table, so the query needs no streaming state.
    """
    table = KeyedTable(
        messages.sparkSession,
        output,
        ("window_start", "category"),
        partition_by_period("window_start", DAY),
    )
    purchases = filter_events(parse_typed_events(messages), shop.PURCHASE).where(
        col("event_time").isNotNull()
    )

    def merge_batch(batch: Batch) -> None:
        window_start = floor_time("event_time", reports.ACTIVITY_SECONDS).alias(
            "window_start"
        )
        product_totals = batch.rows.groupBy(window_start, "product_id").agg(
            shop.purchases(), F.sum(shop.purchase_price()).alias("total_revenue")
        )
        sums = (F.sum(name).alias(name) for name in ("purchases", "total_revenue"))
        table.accumulate(
            enrich_events(product_totals, catalog).groupBy(*table.keys).agg(*sums),
            batch.name,
        )

    return runner.each_batch(purchases, merge_batch)
