"""Ingestion of uploaded files and request bodies for the event log. Only JSON syntax is validated, not fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    octet_length,
    posexplode_outer,
    sha2,
    struct,
    when,
)

from eventlens.functions import json_text
from eventlens.functions.times import parse_iso_time
from eventlens.operators.events import with_parsed

MAX_BODY_BYTES = 100 * 1024


def parse_files(files: DataFrame) -> DataFrame:
    """Add ``status`` (ok, not_array or bad_json) and, if the whole file is one JSON array, its ``elements``."""
    text = col("file_text")
    status = (
        when(col("elements").isNotNull(), "ok")
        .when(json_text.type_of_text(text).isNotNull(), "not_array")
        .otherwise("bad_json")
    )
    return with_parsed(files, "elements", json_text.parse_array(text)).withColumn(
        "status", status
    )


def explode_file_messages(files: DataFrame) -> DataFrame:
    """Explode ``ok`` files into one ``message`` per element. Others yield one row with a status and a null message."""
    elements = posexplode_outer("elements").alias("element_index", "element")
    message = when(
        col("element_index").isNotNull(), json_text.element_json(col("element"))
    )
    # Each file is parsed by a single task, so rebalance to distribute a large file's elements across tasks.
    rebalanced = (
        parse_files(files).select("file_path", "status", elements).hint("rebalance")
    )
    return rebalanced.withColumn("message", message).drop("element")


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's status, event counts and event time range, and the earliest upload it duplicates, if any."""
    is_ok = col("status") == "ok"
    event_time = parse_iso_time(col("time_text"))
    file_stats = (
        with_string_fields(explode_file_messages(files), time_text="timestamp")
        .groupBy("file_path", "status")
        .agg(
            when(is_ok, count("message")).alias("element_count"),
            when(is_ok, count(event_time)).alias("timed_events"),
            F.min(event_time).alias("first_event"),
            F.max(event_time).alias("last_event"),
        )
    )
    fingerprints = files.select(
        "file_path", "uploaded_at", sha2("file_text", 256).alias("fingerprint")
    )
    earliest_path = F.min(struct("uploaded_at", "file_path"))["file_path"]
    originals = fingerprints.groupBy("fingerprint").agg(earliest_path.alias("copy_of"))
    duplicates = fingerprints.join(originals, "fingerprint").where(
        col("file_path") != col("copy_of")
    )
    return file_stats.join(
        duplicates.select("file_path", "copy_of"), "file_path", "left"
    )


def validate_requests(
    requests: DataFrame, max_bytes: int = MAX_BODY_BYTES
) -> DataFrame:
    """Return each request's ``outcome`` (forwarded, too_large or bad_json) and, if forwarded, its ``message``."""
    body = col("request_body")
    outcome = (
        when(octet_length(body) > max_bytes, "too_large")
        .when(json_text.type_of_text(body).isin("object", "array"), "forwarded")
        .otherwise("bad_json")
    )
    message = when(col("outcome") == "forwarded", json_text.to_single_line(body))
    return with_parsed(requests, "outcome", outcome).select(
        "request_id", "outcome", message.alias("message")
    )


def with_string_fields(messages: DataFrame, **fields: str) -> DataFrame:
    """For each ``column=field``, extract that top-level field of ``message``; null if it is not a JSON string."""
    parsed = with_parsed(
        messages, "_tokens", json_text.parse_fields(col("message"), *fields.values())
    )
    string_cols = {
        column: json_text.as_string(col("_tokens")[index])
        for index, column in enumerate(fields)
    }
    return parsed.withColumns(string_cols).drop("_tokens")
