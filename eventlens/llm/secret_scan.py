"""Detect credentials in text using a keyword prefilter, anchored regex matching and checksum validation.

A single Aho-Corasick pass finds the keywords of all rules. Each rule's regex is evaluated only where one of its
keywords starts. For formats with an embedded checksum, a match is kept only if the checksum is valid.
"""

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from eventlens.llm import arrays
from eventlens.llm.frames import text_or_empty

# Encoding alphabets, ordered by digit value.
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase

# The prefilter is case-insensitive and maps every hex digit to 0, so one keyword can match any run of hex digits.
_NORMALIZATION_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else bytes([byte]).lower()[0]
    for byte in range(256)
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of secret.

    Every match of ``pattern`` must start with one of the ``keywords`` after prefilter normalization. ``accepts``
    validates the ``secret`` capture group, or the full match if there is no such group. The reported span always
    covers the full match.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    accepts: Callable[[str], bool] = bool


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def ends_in_crc32(token: str) -> bool:
    """Check that the last six characters are the Base62-encoded CRC-32 of the payload after the prefix."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], _BASE62) == zlib.crc32(body[:-6].encode())


def passes_base58_check(key: str) -> bool:
    """Check that the last four decoded bytes equal the first four of the payload's double SHA-256 (Base58Check)."""
    value = _decode_base_n(key, _BASE58)
    decoded = value.to_bytes((value.bit_length() + 7) // 8, "big")
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def _decode_base_n(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** exponent
        for exponent, digit in enumerate(reversed(digits))
    )


# Secrets detected by format alone.
BASE_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        lambda value: len(value) >= 6,
    ),
    Rule("access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda key: len(key) >= 20),
    Rule("hex", ("0" * 24,), r"[0-9a-f]{24,}"),
)

# Secrets validated by an embedded checksum.
CHECKSUM_RULES = (
    Rule(
        "api_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"\b(?:gh[pousr]|npm)_[A-Za-z0-9]{36}\b",
        ends_in_crc32,
    ),
    Rule(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        rf"\b[xyz]prv[{_BASE58}]{{107}}\b",
        passes_base58_check,
    ),
    Rule(
        "card",
        ("0" * 13, "0000 0000 0000 0000", "0000-0000-0000-0000"),
        r"\b(?<!\d\.)[2-6](?:\d{12,18}|\d{3}([ -])\d{4}\1\d{4}\1\d{4})\b",
        passes_luhn,
    ),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + CHECKSUM_RULES
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of (``kind``, ``start``, ``end``), for each input row.

    Offsets are in code points and ``end`` is exclusive. Secrets are sorted by start offset, then by rule order.
    Matches of the same rule are leftmost and non-overlapping, including matches that later fail validation. Matches
    of different rules may overlap. Rows are scanned independently without a shuffle, so null and duplicate ids have
    no effect. Null or empty text yields an empty array.
    """

    @arrow_udf("ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>")
    def scan_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(rules)
        for texts in batches:
            chunks = arrays.chunk_batches(pa.table({"text": texts}).to_batches())
            yield pa.array(
                [
                    scanner.scan(text)
                    for chunk in chunks
                    for text in chunk["text"].to_pylist()
                ],
                _SPANS_TYPE,
            )

    return docs.select("doc_id", scan_secrets(text_or_empty()).alias("secrets"))


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self.keywords = ahocorasick.Automaton()
        for rule_idx, rule in enumerate(rules):
            for keyword in map(_normalize_for_prefilter, rule.keywords):
                _, rule_indices = self.keywords.get(keyword, (None, set()))
                self.keywords.add_word(
                    keyword, (len(keyword), rule_indices | {rule_idx})
                )
        self.keywords.make_automaton()

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        spans, resume_at = [], [0] * len(self.rules)
        for last_char_idx, (keyword_length, rule_indices) in self.keywords.iter(
            _normalize_for_prefilter(text)
        ):
            start = last_char_idx + 1 - keyword_length
            for rule_idx in rule_indices:
                if start >= resume_at[rule_idx] and (
                    match := self.patterns[rule_idx].match(text, start)
                ):
                    resume_at[rule_idx] = match.end()
                    secret_group = match.re.groupindex.get("secret", 0)
                    if self.rules[rule_idx].accepts(match[secret_group]):
                        spans.append((match.start(), rule_idx, match.end()))
        return [
            (self.rules[rule_idx].kind, start, end)
            for start, rule_idx, end in sorted(spans)
        ]


def _normalize_for_prefilter(text: str) -> str:
    """Normalize text for keyword matching, preserving code point offsets."""
    return (
        text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode("ascii")
    )
