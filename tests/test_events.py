"""Tests for parsing, conforming, enriching and serializing events. The malformed messages are synthetic."""

import json

import pytest

from eventlens import schemas
from eventlens.operators import documents, events, intake, log_audit, reports
from tests.builders import (
    MISSING,
    timestamp_at,
    make_event_payload,
    make_df,
    iso_timestamp_at,
    make_lake_row,
    make_log_rows,
    collect_rows,
)
from tests.comparison import assert_same_rows

NULL_ROW = (None, None, None)

# Each case: payload, expected lake (user_id, event_time, price), expected store (user_id, price) or rejection reason.
MESSAGES = [
    (make_event_payload(), ("U1", timestamp_at(0), 10), ("U1", 10.0)),
    (make_event_payload(price=19.99), ("U1", timestamp_at(0), None), ("U1", 19.99)),
    (make_event_payload(price="300"), ("U1", timestamp_at(0), None), ("U1", 300.0)),
    (
        make_event_payload(price=3_000_000_000),
        ("U1", timestamp_at(0), None),
        ("U1", 3e9),
    ),
    (make_event_payload(price=True), ("U1", timestamp_at(0), None), ("U1", 1.0)),
    (make_event_payload(price=""), ("U1", timestamp_at(0), None), ("U1", None)),
    (
        make_event_payload(price=MISSING, Price=5),
        ("U1", timestamp_at(0), None),
        ("U1", None),
    ),
    (make_event_payload(price="free"), ("U1", timestamp_at(0), None), "bad_price"),
    (
        make_event_payload(price={"amount": 1}, user_id=[1]),
        ("[1]", timestamp_at(0), None),
        "bad_price",
    ),
    (make_event_payload(user_id=7), ("7", timestamp_at(0), 10), ("7", 10.0)),
    (
        make_event_payload(user_id='{"id":1}'),
        ('{"id":1}', timestamp_at(0), 10),
        ('{"id":1}', 10.0),
    ),
    (
        make_event_payload(user_id={"z": "1", "a": 2}),
        ('{"z":"1","a":2}', timestamp_at(0), 10),
        "bad_field",
    ),
    (
        make_event_payload(timestamp="2026-03-01T02:00:00+02:00"),
        ("U1", timestamp_at(0), 10),
        ("U1", 10.0),
    ),
    (
        make_event_payload(timestamp="2026-03-01T00:00:00.1234567"),
        ("U1", timestamp_at(0.123456), 10),
        ("U1", 10.0),
    ),
    (make_event_payload(timestamp=1772323200000), ("U1", None, 10), ("U1", 10.0)),
    (make_event_payload(timestamp=10**20), ("U1", None, 10), ("U1", 10.0)),
    (make_event_payload(timestamp=1772323200000.0), ("U1", None, 10), "bad_timestamp"),
    (make_event_payload(timestamp="1772323200000"), ("U1", None, 10), "bad_timestamp"),
    (make_event_payload(timestamp="2026-03-01"), ("U1", None, 10), "bad_timestamp"),
    (
        make_event_payload(timestamp="2026-03-01 00:00:00"),
        ("U1", None, 10),
        "bad_timestamp",
    ),
    (
        make_event_payload(timestamp="2026-02-30T00:00:00Z"),
        ("U1", None, 10),
        "bad_timestamp",
    ),
    (
        make_event_payload(timestamp=None, price="free"),
        ("U1", None, None),
        "bad_timestamp",
    ),
    (b"{}", NULL_ROW, "bad_timestamp"),
    (make_event_payload()[:-1], NULL_ROW, "bad_json"),
    (make_event_payload() + b" and more", NULL_ROW, "bad_json"),
    (b"[" + make_event_payload() + b"]", NULL_ROW, "bad_json"),
    (make_event_payload().replace(b"U1", b"U\xff"), NULL_ROW, "bad_json"),
    (make_event_payload().replace(b'"', b"'"), NULL_ROW, "bad_json"),
    (b"", NULL_ROW, "bad_json"),
    (None, NULL_ROW, "bad_json"),
]


@pytest.fixture(scope="module")
def log(spark):
    return make_df(
        spark,
        schemas.LOG_SCHEMA,
        make_log_rows(*(payload for payload, _, _ in MESSAGES)),
    )


def test_lake_keeps_every_message_and_nulls_unparseable_fields(log):
    parsed = events.with_event_time(events.parse_events(log, price_type="int")).orderBy(
        "log_offset"
    )
    assert collect_rows(parsed, "user_id", "event_time", "price") == [
        expected for _, expected, _ in MESSAGES
    ]


def test_every_message_is_stored_or_rejected_with_first_error(log):
    valid_df, rejected_df = documents.split_rejects(documents.conform_events(log))
    outcomes = [
        (offset, (user_id, price))
        for offset, user_id, price in collect_rows(
            valid_df, "log_offset", "user_id", "price"
        )
    ]
    outcomes += collect_rows(rejected_df, "log_offset", "reason")
    assert [outcome for _, outcome in sorted(outcomes)] == [
        expected for _, _, expected in MESSAGES
    ]
    assert all(
        payload == MESSAGES[offset][0]
        for offset, payload in collect_rows(rejected_df, "log_offset", "payload")
    )


def test_unknown_price_type_raises(log):
    with pytest.raises(ValueError, match="price_type"):
        events.parse_events(log, price_type="decimal")


def test_enrichment_keeps_unmatched_products_and_fans_out_on_duplicate_keys(spark):
    messages = make_df(
        spark,
        schemas.LOG_SCHEMA,
        make_log_rows(
            make_event_payload(),
            make_event_payload(product_id="P2"),
            make_event_payload(product_id=None),
        ),
    )
    catalog = make_df(
        spark, schemas.CATALOG_SCHEMA, [("P1", "Books"), ("P1", "Toys"), (None, "Lost")]
    )
    assert_same_rows(
        collect_rows(
            events.to_lake_events(messages, catalog), "product_id", "category"
        ),
        [("P1", "Books"), ("P1", "Toys"), ("P2", None), (None, None)],
    )


def test_serialized_events_match_wire_format_and_round_trip(spark):
    user_id = 'a"\\/é😀\n\x01'
    lake = make_df(
        spark,
        schemas.LAKE_SCHEMA,
        [make_lake_row(user_id, "purchase", "P1", 1.999999, -5, "Books"), (None,) * 6],
    )
    messages = events.serialize_events(lake)
    assert [payload.decode() for (payload,) in collect_rows(messages)] == [
        r'{"user_id":"a\"\\/é😀\n\u0001","event_type":"purchase","product_id":"P1",'
        '"timestamp":"2026-03-01T00:00:01.999Z","price":-5}',
        "{}",
    ]
    assert collect_rows(
        events.parse_typed_events(messages), "user_id", "event_time", "price"
    ) == [(user_id, timestamp_at(1.999), -5), NULL_ROW]


def test_normalize_types_parses_string_timestamps_and_is_idempotent(spark):
    normalized_df = events.normalize_types(
        make_df(
            spark,
            "event_time STRING, price INT",
            [(iso_timestamp_at(5), 3), ("soon", None)],
        )
    )
    assert collect_rows(events.normalize_types(normalized_df)) == [
        (timestamp_at(5), 3.0),
        (None, None),
    ]
    assert normalized_df.dtypes == [("event_time", "timestamp"), ("price", "double")]


def test_duplicate_json_key_is_profiled_once_with_last_type(spark):
    messages = make_df(
        spark, schemas.LOG_SCHEMA, make_log_rows(rb'{"a":1,"a":null,"b":{"c":1,"c":2}}')
    )
    profile = collect_rows(
        log_audit.field_profile(messages), "field_name", "json_type", "message_count"
    )
    assert_same_rows(profile, [("a", "null", 1), ("b", "object", 1)])


def test_size_limit_counts_bytes_and_precedes_json_validation(spark):
    at_limit = json.dumps(
        ["é" * ((intake.MAX_BODY_BYTES - 4) // 2)], ensure_ascii=False
    )
    bodies = [at_limit, at_limit + " ", "x" * (intake.MAX_BODY_BYTES + 1)]
    requests = make_df(
        spark,
        schemas.REQUESTS_SCHEMA,
        [(request_id, timestamp_at(0), body) for request_id, body in enumerate(bodies)],
    )
    assert collect_rows(intake.validate_requests(requests), "outcome") == [
        ("forwarded",),
        ("too_large",),
        ("too_large",),
    ]


def test_revenue_is_null_per_category_but_zero_in_total_without_prices(spark):
    lake = make_df(
        spark,
        schemas.LAKE_SCHEMA,
        [
            make_lake_row("U1", "purchase", "P1", 0, None, "Books"),
            make_lake_row("U1", "Purchase", "P2", 0, 9, "Toys"),
        ],
    )
    assert collect_rows(reports.revenue_by_category(lake)) == [("Books", None)]
    report_fns = (reports.total_events, reports.purchase_count, reports.total_revenue)
    assert [collect_rows(report_fn(lake)) for report_fn in report_fns] == [
        [(2,)],
        [(1,)],
        [(0.0,)],
    ]
