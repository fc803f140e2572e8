"""Tests for secret scanning. All keys, tokens and card numbers in this module are fake."""

import hashlib
import random
import re
import string
import zlib

from eventlens.llm.queries import secret_spans
from eventlens.llm.secret_scan import BASE_RULES, CHECKSUM_RULES, find_secrets
from eventlens.llm.tables import read_corpus_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    collect_id_text_pairs,
    make_edge_case_documents,
    make_prose,
)

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def reference_scan(text: str | None) -> list[tuple]:
    """Find secret spans by running every pattern over the full text, without a prefilter."""
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number: int, alphabet: str, width: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(width))
    )


def test_prefilter_has_no_false_negatives(spark):
    fragments = [
        "password",
        "PassWD",
        "secret",
        "TOKEN",
        "api_key",
        "apiKey",
        "ſecret",
        "toKen",
        "=",
        "=",
        ": ",
        '"',
        "'",
    ]
    fragments += [
        " ",
        "\n",
        "é😀",
        "AKIA",
        "akia",
        "Q7" * 4,
        "0a1b2c3d4e5f",
        "ABCDEF",
        "x",
        "-",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(3_000)]
    texts += ["f" * 100_000, make_prose(1, 3_000) + " token=abcdef"]
    actual = dict(find_secrets(make_documents(spark, texts), BASE_RULES).collect())
    assert actual == {doc_id: reference_scan(text) for doc_id, text in enumerate(texts)}
    assert {secret.kind for secrets in actual.values() for secret in secrets} == {
        "assign",
        "access",
        "hex",
    }


def test_assignment_span_includes_keyword_but_min_length_applies_to_value(spark):
    texts = [f'é Token": "{"0f" * 12}"', "password = short"]
    actual = dict(find_secrets(make_documents(spark, texts)).collect())
    assert actual == {0: [("assign", 2, 35), ("hex", 11, 35)], 1: []}


def test_checksum_rules_require_valid_checksum(spark):
    base62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
    body = "MadeUpForThisTest".ljust(30, "x")
    token = f"ghp_{body}{encode_base_n(zlib.crc32(body.encode()), base62, 6)}"
    payload = bytes.fromhex("0488ade4") + bytes(74)
    payload_with_checksum = (
        payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    )
    key = encode_base_n(
        int.from_bytes(payload_with_checksum, "big"), re.sub("[0OIl]", "", base62), 111
    )
    valid_secrets = [
        ("api_token", token),
        ("wallet_key", key),
        ("card", "4111 1111 1111 1111"),
        ("card", "4" + "2" * 12),
    ]
    texts = [f"é {secret}." for _, secret in valid_secrets] + [
        f"é {secret[:-1]}7." for _, secret in valid_secrets
    ]
    actual = [
        secrets
        for _, secrets in sorted(
            find_secrets(make_documents(spark, texts), CHECKSUM_RULES).collect()
        )
    ]
    assert actual == [
        [(kind, 2, 2 + len(secret))] for kind, secret in valid_secrets
    ] + [[]] * len(valid_secrets)


def test_secret_spans_match_reference_on_sample_data(spark, tables):
    expected = []
    for doc_id, text in collect_id_text_pairs(
        read_corpus_table(spark, tables, "documents")
    ):
        spans = reference_scan(text)
        counts = (
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_same_rows(secret_spans(spark, tables).drop("spans").collect(), expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    assert_same_rows(
        find_secrets(make_edge_case_documents(spark)).collect(),
        [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS],
    )
    assert find_secrets(make_documents(spark, [])).collect() == []
