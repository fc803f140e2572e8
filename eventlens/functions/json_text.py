"""Strict, type-preserving JSON parsing that works around three limitations of ``from_json``.

When read as strings, ``1`` and ``"1"`` are indistinguishable. Every string is therefore prefixed with a marker before
parsing, and values are returned as *tokens*: the marker plus the content for a string, null for null, and the JSON
text for anything else.

Numbers are round-tripped through a double, which turns ``1.50`` into ``1.5`` and loses precision. They are therefore
quoted before parsing, without a marker, to preserve their original text.

Parsing stops after the first value, so ``{"a": 1} junk`` is accepted and a JSON Lines file is read as its first line.
The text is therefore wrapped in an envelope, ``{"items": [text], "end": null}``, which must parse to exactly one item
followed by the ``end`` key. The input cannot inject that key, because all of its own keys get the marker prefix.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    size,
    substr,
    substring,
    substring_index,
    to_json,
    try_validate_utf8,
    when,
)

_STRING_MARKER = "_"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
    **dict.fromkeys(("maxNestingDepth", "maxStringLen"), str(2**31 - 1)),
}

_WHITESPACE = r"[ \t\r\n]*+"
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|"{_STRING_CONTENT}")*+)({_NUMBER})(?!{_WHITESPACE}:)'

# The parser's key length limit is not configurable, so a long key is encoded as the value of an extra member.
_LONG_NAME_CHARS = 10_000
_LONG_NAME = rf'([{{,]{_WHITESPACE})("{_STRING_MARKER}(?:[^"\\]|\\.){{{_LONG_NAME_CHARS},}}+")(?={_WHITESPACE}:)'
_NAME_FOLLOWS, _VALUE_FOLLOWS = "name", "value"

# In Java regexes, a greedy quantifier on a single character class is faster than a possessive one.
_FLAT_MEMBER = rf'"\w+":(?:"[^"\\\x00-\x1f]*"|{_NUMBER}|true|false|null)'
_FLAT_OBJECT = rf"\A\{{{_FLAT_MEMBER}(?:,{_FLAT_MEMBER})*+\}}\z"


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(content.cast("string"))


def parse_fields(text: Column, *names: str) -> Column:
    """Return an array of tokens for the named top-level fields, or null unless the text is exactly one JSON object.

    Nearly all events are flat objects without whitespace or escapes. In those, a quoted name followed by a colon can
    only be that field, so a fast path extracts it with substring operations, which is cheaper than parsing.
    """

    def extract_leading_token(remainder: Column) -> Column:
        string_token = replace(
            substring_index(remainder, '"', 2), lit('"'), lit(_STRING_MARKER)
        )
        literal_token = substring_index(substring_index(remainder, ",", 1), "}", 1)
        is_missing = remainder.startswith("{") | remainder.startswith("null")
        return when(remainder.startswith('"'), string_token).when(
            ~is_missing, literal_token
        )

    extracted = F.transform(
        array(*(substring_index(text, f'"{name}":', -1) for name in names)),
        extract_leading_token,
    )
    fields_ddl = ", ".join(f"`{_STRING_MARKER}{name}`: string" for name in names)
    parsed = _parse_strict(
        text,
        f"struct<{fields_ddl}>",
        lambda item: array(*(item[_STRING_MARKER + name] for name in names)),
    )
    return when(text.rlike(_FLAT_OBJECT), extracted).otherwise(parsed)


def parse_members(text: Column) -> Column:
    """Return all top-level members as ``key`` and ``value`` tokens, including duplicate keys.

    The result is null unless the text is exactly one JSON object.
    """

    def to_entries(members: Column) -> Column:
        def restore_long_key(entry: Column, index: Column) -> Column:
            long_key = when(
                entry["key"] == _VALUE_FOLLOWS, get(map_values(members), index - 1)
            )
            return entry.withField("key", coalesce(long_key, entry["key"]))

        return F.filter(
            F.transform(map_entries(members), restore_long_key),
            lambda entry: entry["key"] != _NAME_FOLLOWS,
        )

    return _parse_strict(text, "map<string, string>", to_entries)


def parse_array(text: Column) -> Column:
    """Return the array elements for use with ``element_json``, or null unless the text is exactly one JSON array.

    Escaped backslashes and Unicode escapes are double-escaped so that even unpaired surrogates are preserved.
    """
    return _parse_strict(
        regexp_replace(text, r"(\\\\)|(\\)(u\p{XDigit}{4})", "$1$1$2$2$3"),
        "array<string>",
    )


def element_json(element: Column) -> Column:
    """Serialize an element from ``parse_array`` as single-line JSON, preserving the original number formatting."""
    quoted = btrim(to_json(array(as_string(element))), lit("[]"))
    json = when(is_string(element), quoted).otherwise(
        coalesce(_decode_tokens(element), lit("null"))
    )
    return replace(json, lit("\\\\"), lit("\\"))


def type_of_text(text: Column) -> Column:
    """Return the ``json_type`` of the text, or null unless the text is exactly one JSON value."""
    return (
        when(text.rlike(_FLAT_OBJECT), "object")
        .when(
            text.rlike(rf"\A{_WHITESPACE}\{{"),
            _parse_strict(text, "struct<none: string>", lambda _: lit("object")),
        )
        .when(text.rlike(rf"\A{_WHITESPACE}null{_WHITESPACE}\z"), "null")
        .otherwise(_parse_strict(text, "string", json_type))
    )


def to_single_line(text: Column) -> Column:
    """Remove line breaks from valid JSON. They can only occur between tokens, so the value is unchanged."""
    return regexp_replace(text, r"[\r\n][ \t\r\n]*", "")


def is_string(token: Column) -> Column:
    return token.startswith(_STRING_MARKER)


def is_number(token: Column) -> Column:
    """Return true for a number token. Digits and the minus sign sort before the first character of any other token."""
    return token < ":"


def is_integer(token: Column) -> Column:
    """Return true for a number token without a fraction or exponent."""
    return (
        is_number(token)
        & ~token.contains(".")
        & ~token.contains("e")
        & ~token.contains("E")
    )


def is_nested(token: Column) -> Column:
    return substring(token, 1, 1).isin("{", "[")


def json_type(token: Column) -> Column:
    """Return the token's JSON type: string, number, boolean, object, array or null."""
    return (
        when(is_string(token), "string")
        .when(is_number(token), "number")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("null")
    )


def as_string(token: Column) -> Column:
    """Return the content of a JSON string, or null for any other value."""
    return when(is_string(token), substr(token, lit(2)))


def as_text(token: Column) -> Column:
    """Return the content of a string, or the JSON text of any other non-null value."""
    return coalesce(as_string(token), _decode_tokens(token))


def as_integer(token: Column, data_type: str = "bigint") -> Column:
    """Cast a JSON integer to ``data_type``, returning null on overflow or for any other value."""
    return when(is_integer(token), token.try_cast(data_type))


def as_number(token: Column) -> Column:
    """Cast any JSON number to a double. Values that overflow become infinite."""
    return when(is_number(token), token.try_cast("double"))


def as_quoted_number(token: Column) -> Column:
    """Cast a string to a double if its content is a valid JSON number."""
    return when(
        token.rlike(rf"\A{_STRING_MARKER}{_NUMBER}\z"),
        as_string(token).try_cast("double"),
    )


def _parse_strict(
    text: Column,
    item_type: str,
    transform: Callable[[Column], Column] = lambda item: item,
) -> Column:
    """Encode the text, parse it as ``item_type`` and apply ``transform``.

    The result is null unless the text is exactly one value of that type.
    """
    wrapped = concat(
        lit('{"frame":{"items":['), _encode_tokens(text), lit('],"end":null}}')
    )

    def unwrap_item(parsed: Column) -> Column:
        envelope = parsed["frame"]
        item = get(envelope["items"], 0)
        is_intact = (get(map_keys(envelope), 1) == "end") & (
            size(envelope["items"]) == 1
        )
        return when(
            parsed["damage"].isNull() & is_intact & item.isNotNull(), transform(item)
        )

    # Transforming a single-element array lets `unwrap_item` reference the result several times while parsing once.
    schema = f"frame map<string, array<{item_type}>>, damage string"
    return F.transform(array(from_json(wrapped, schema, _OPTIONS)), unwrap_item)[0]


def _encode_tokens(text: Column) -> Column:
    """Prefix strings with the marker, quote numbers and move long keys into values. Valid JSON stays valid."""
    marked = regexp_replace(text, f'"({_STRING_CONTENT}"?)', f'"{_STRING_MARKER}$1')
    quoted = regexp_replace(marked, _NEXT_NUMBER, '$1"$2"')
    return regexp_replace(
        quoted, _LONG_NAME, f'$1"{_NAME_FOLLOWS}":$2,"{_VALUE_FOLLOWS}"'
    )


def _decode_tokens(encoded: Column) -> Column:
    long_key_pattern = f'"{_NAME_FOLLOWS}":|,"{_VALUE_FOLLOWS}"'
    return regexp_replace(
        encoded,
        f'("){_STRING_MARKER}({_STRING_CONTENT}")|{long_key_pattern}|"([^"]*+)"',
        "$1$2$3",
    )
