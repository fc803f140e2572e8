"""Document ingestion: cast messages to the document store's schema, or reject them with a reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    unix_millis,
    when,
)

from eventlens.functions import json_text, shop
from eventlens.functions.numbers import sum_or_zero
from eventlens.functions.times import parse_iso_time, utc_date
from eventlens.operators.events import with_body
from eventlens.schemas import EVENT_FIELDS, TEXT_FIELDS

DOCUMENT_FIELDS = (*TEXT_FIELDS, "time_text", "price")


def created_millis(timestamp: Column) -> Column:
    """Parse a JSON token into epoch milliseconds. Accepts an ISO-8601 date-time or integer epoch milliseconds."""
    return coalesce(
        json_text.as_integer(timestamp),
        unix_millis(parse_iso_time(json_text.as_string(timestamp))),
    )


def conform_events(messages: DataFrame) -> DataFrame:
    """Add the document fields, ``created_ms``, and a rejection ``reason`` that is null for valid messages.

    Numbers and booleans in text fields are cast to strings. Prices may be numbers, quoted numbers or booleans, and
    an empty string is treated as a null price. The original timestamp text is preserved.
    """
    body = col("body")
    price = body["price"]
    fields = {
        **{name: json_text.as_text(body[name]) for name in TEXT_FIELDS},
        "time_text": json_text.as_text(body["timestamp"]),
        "price": coalesce(
            json_text.as_number(price),
            json_text.as_quoted_number(price),
            when(price == "true", 1.0).when(price == "false", 0.0),
        ),
        "created_ms": created_millis(body["timestamp"]),
    }
    has_valid_timestamp = isnotnull("created_ms") | json_text.is_integer(
        body["timestamp"]
    ).eqNullSafe(True)
    reason = (
        when(body.isNull(), "bad_json")
        .when(~has_valid_timestamp, "bad_timestamp")
        .when(col("price").isNull() & (json_text.as_text(price) != ""), "bad_price")
        .when(
            greatest(*(json_text.is_nested(body[name]) for name in TEXT_FIELDS)),
            "bad_field",
        )
    )
    return (
        with_body(messages, *EVENT_FIELDS)
        .withColumns(fields)
        .withColumn("reason", reason)
        .drop("body")
    )


def split_rejects(conformed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split conformed log messages into documents and rejects.

    The document id is the log partition and offset, so writing a message again is an idempotent upsert.
    """
    position_columns = ("log_partition", "log_offset")
    documents = conformed.where(col("reason").isNull()).select(
        concat_ws(":", *position_columns).alias("document_id"),
        *position_columns,
        *DOCUMENT_FIELDS
    )
    rejects = conformed.where(col("reason").isNotNull()).select(
        *position_columns, "reason", "payload"
    )
    return documents, rejects


def drop_copies(documents: DataFrame) -> DataFrame:
    """Deduplicate on ``DOCUMENT_FIELDS``, keeping each group's smallest id and its row count as ``copies``."""
    return (
        documents.groupBy(*DOCUMENT_FIELDS)
        .agg(F.min("document_id").alias("document_id"), count("*").alias("copies"))
        .select("document_id", *DOCUMENT_FIELDS, "copies")
    )


def reconcile_stores(lake: DataFrame, documents: DataFrame) -> DataFrame:
    """Return daily counts of events found in both stores or in only one, and each store's revenue.

    Events are matched one-to-one on user, type, product and timestamp. Both sides are unioned and aggregated
    rather than joined, which avoids join fan-out on duplicate events.
    """
    columns = (*TEXT_FIELDS, "event_time", shop.purchase_price().alias("earned"))
    document_events = documents.withColumn(
        "event_time", parse_iso_time(col("time_text"))
    )
    in_lake = col("in_lake")
    event_totals = (
        lake.select(*columns, lit(True).alias("in_lake"))
        .unionByName(document_events.select(*columns, lit(False).alias("in_lake")))
        .groupBy(*TEXT_FIELDS, "event_time")
        .agg(
            count_if(in_lake).alias("lake_rows"),
            count_if(~in_lake).alias("document_rows"),
            F.sum(when(in_lake, col("earned"))).alias("lake_earned"),
            F.sum(when(~in_lake, col("earned"))).alias("document_earned"),
        )
    )
    matched_count = least("lake_rows", "document_rows")
    return event_totals.groupBy(utc_date("event_time").alias("event_date")).agg(
        F.sum(matched_count).alias("matched"),
        F.sum(col("lake_rows") - matched_count).alias("lake_only"),
        F.sum(col("document_rows") - matched_count).alias("documents_only"),
        sum_or_zero(col("lake_earned")).alias("lake_revenue"),
        sum_or_zero(col("document_earned")).alias("document_revenue"),
    )
