"""Event parsing, enrichment and serialization. Every operator supports batch and streaming DataFrames.

Parsing is permissive: every log message produces a row, with nulls for fields that cannot be parsed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode_outer, struct, to_json, when

from eventlens.functions import json_text, shop
from eventlens.functions.times import parse_iso_time
from eventlens.schemas import EVENT_FIELDS, TEXT_FIELDS

LAKE_COLUMNS = (
    "product_id",
    "user_id",
    "event_type",
    "event_time",
    "price",
    "category",
)

_PAYLOAD_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "ignoreNullFields": "true",
}


def with_parsed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column from an expensive expression, evaluating it only once per row.

    The optimizer inlines a regular column's expression into every filter on it; using a generator prevents that.
    """
    return df.withColumn(name, explode_outer(array(expr)))


def decode_payload(messages: DataFrame) -> DataFrame:
    """Add ``payload_text``: the decoded payload, or null if it is not valid UTF-8."""
    return messages.withColumn("payload_text", json_text.decode_utf8(col("payload")))


def with_body(messages: DataFrame, *fields: str) -> DataFrame:
    """Add ``body``: the named fields as ``json_text`` tokens; null unless the payload is one UTF-8 JSON object."""
    tokens = col("body")
    body = struct(*(tokens[index].alias(name) for index, name in enumerate(fields)))
    parsed = with_parsed(
        decode_payload(messages),
        "body",
        json_text.parse_fields(col("payload_text"), *fields),
    )
    return parsed.withColumn("body", when(tokens.isNotNull(), body)).drop(
        "payload_text"
    )


def parse_events(messages: DataFrame, price_type: str = "double") -> DataFrame:
    """Replace ``payload`` with the event's five fields, leaving ``timestamp`` as a string.

    Non-string values in text fields become their JSON text. ``price_type="int"`` accepts only prices written as
    32-bit integers, matching the lake schema; ``"double"`` accepts any JSON number.
    """
    if price_type not in ("int", "double"):
        raise ValueError(f"price_type must be 'int' or 'double', not {price_type!r}")
    body = col("body")
    texts = {
        name: json_text.as_text(body[name]) for name in (*TEXT_FIELDS, "timestamp")
    }
    price = (
        json_text.as_integer(body["price"], "int")
        if price_type == "int"
        else json_text.as_number(body["price"])
    )
    return (
        with_body(messages, *EVENT_FIELDS)
        .withColumns({**texts, "price": price})
        .drop("payload", "body")
    )


def with_event_time(events: DataFrame) -> DataFrame:
    """Replace the ``timestamp`` string with the parsed ``event_time``; null unless it is an ISO-8601 date-time."""
    return events.withColumn("event_time", parse_iso_time(col("timestamp"))).drop(
        "timestamp"
    )


def parse_typed_events(messages: DataFrame) -> DataFrame:
    """Parse each message into an event with the lake's column types, without ``category``."""
    return with_event_time(parse_events(messages.select("payload"), price_type="int"))


def enrich_events(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join the catalog to add ``category``. Unmatched products get null; duplicate entries yield a row each.

    There is no broadcast hint. Spark broadcasts the catalog while it is under the session's broadcast threshold;
    above that, it shuffles both sides and splits the skewed partitions of best-selling products.
    """
    return events.join(catalog.select("product_id", "category"), "product_id", "left")


def to_lake_events(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parse and enrich messages into events with the lake schema."""
    return enrich_events(parse_typed_events(messages), catalog).select(*LAKE_COLUMNS)


def normalize_types(events: DataFrame) -> DataFrame:
    """Cast ``price`` to double, and parse ``event_time`` as a timestamp if it is a string."""
    if dict(events.dtypes)["event_time"] == "string":
        events = events.withColumn("event_time", parse_iso_time(col("event_time")))
    return events.withColumn("price", col("price").try_cast("double"))


def filter_events(events: DataFrame, event_type: str) -> DataFrame:
    return events.where(shop.is_event(event_type))


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` and ``window_end``, since CSV does not support structs."""
    bounds = (
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    )
    return df.select(*bounds, *(name for name in df.columns if name != "window"))


def serialize_events(events: DataFrame) -> DataFrame:
    """Serialize each event to a producer-format ``payload``: compact JSON, nulls omitted, millisecond precision."""
    event = struct(*TEXT_FIELDS, col("event_time").alias("timestamp"), "price")
    return events.select(
        to_json(event, _PAYLOAD_JSON_OPTIONS).cast("binary").alias("payload")
    )
