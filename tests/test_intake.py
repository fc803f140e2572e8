"""Check the messages published by the upload and push jobs against Python's JSON parser."""

import json

import pyarrow.parquet as pq

from eventlens.operators.intake import MAX_BODY_BYTES
from eventlens.plans import ingestion
from tests.builders import collect_rows


def _try_parse_json(text: str | None):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def _extract_string_fields(value, *names: str) -> tuple:
    fields = value if isinstance(value, dict) else {}
    return tuple(
        fields[name] if isinstance(fields.get(name), str) else None for name in names
    )


def test_upload_publishes_one_message_per_array_element(spark, any_tables):
    expected = []
    for file in pq.read_table(f"{any_tables}/upload_files.parquet").to_pylist():
        elements = _try_parse_json(file["file_text"])
        for index, element in enumerate(elements if isinstance(elements, list) else []):
            fields = _extract_string_fields(
                element, "user_id", "event_type", "product_id", "timestamp"
            )
            expected.append((file["file_path"], index, element, *fields))
    published = collect_rows(ingestion.upload_files_job(spark, any_tables))
    assert all(len(row[2].splitlines()) == 1 for row in published)
    assert sorted(
        (*row[:2], json.loads(row[2]), *row[3:]) for row in published
    ) == sorted(expected)


def test_push_publishes_one_message_per_object_or_array_body(spark, any_tables):
    expected = []
    for request in pq.read_table(f"{any_tables}/pushed_requests.parquet").to_pylist():
        body = _try_parse_json(request["request_body"])
        outcome = "forwarded"
        if len((request["request_body"] or "").encode()) > MAX_BODY_BYTES:
            body, outcome = None, "too_large"
        elif not isinstance(body, (dict, list)):
            body, outcome = None, "bad_json"
        expected.append(
            (
                request["request_id"],
                outcome,
                body,
                *_extract_string_fields(body, "event_type", "product_id"),
            )
        )
    outcomes = collect_rows(ingestion.push_ingest_job(spark, any_tables))
    assert all(len(row[2].splitlines()) == 1 for row in outcomes if row[2])
    assert sorted(
        (*row[:2], _try_parse_json(row[2]), *row[3:]) for row in outcomes
    ) == sorted(expected)
