"""Compare the strict JSON functions with Python's parser on randomly generated and corrupted documents."""

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, concat, lit, transform

from eventlens.functions import json_text
from tests.builders import make_df, collect_rows

INVALID = object()
SCALARS = [
    *("1", "-0", "2.50", "5.0", "3000000000", "true", "false", "null"),
    *(
        "1e3",
        "-1E-999",
        "1e999",
        "12345678.5",
        "12345678901234567890.12",
        r'"\u00e9 7"',
        r'"\\u00e9"',
    ),
    *(
        '"x"',
        '""',
        '"1"',
        '"_"',
        '"null"',
        '"é😀"',
        '"[x]"',
        '"a,b}"',
        r'"é"',
        r'"\\"',
        r'"{\"a\":1}"',
    ),
]
FRAME_INJECTION_TEXTS = [
    '1],"end":null}} x',
    '1],"x":[2',
    '1],"items":[2',
    '1]},"frame":{"items":[2',
    "{},{}",
    "{}\n{}",
]


def _generate_json_value(rng: random.Random, depth: int = 0) -> str:
    type_selector = rng.random() * (depth + 0.5)
    if type_selector < 0.3:
        members = (
            f'"{rng.choice("abc")}":{rng.choice(["", "", " "])}{_generate_json_value(rng, depth + 1)}'
            for _ in range(3)
        )
        return "{" + ",".join(list(members)[: rng.randrange(4)]) + "}"
    if type_selector < 0.45:
        return (
            "["
            + ",\n".join(
                _generate_json_value(rng, depth + 1) for _ in range(rng.randrange(4))
            )
            + "]"
        )
    return rng.choice(SCALARS)


def _maybe_corrupt(rng: random.Random, text: str) -> str:
    offset = rng.randrange(len(text) + 1)
    noise = rng.choice([*"{}[],:\"\\ \n\t'x0-./\x00", "NaN", "]}"])
    return rng.choice(
        [
            text,
            text,
            text[:offset],
            text[:offset] + text[offset + 1 :],
            text[:offset] + noise + text[offset:],
        ]
    )


def _try_parse_json(text: str | None):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant, parse_float=Decimal)
    except (TypeError, ValueError):
        return INVALID


def _get_json_type(value) -> str:
    type_names = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        dict: "object",
        list: "array",
    }
    return type_names.get(type(value), "number")


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a function that evaluates expressions on the `text` column of every test document.

    Each result row holds the value parsed by Python, followed by the expression results.
    """
    rng = random.Random(7)
    texts = {_maybe_corrupt(rng, _generate_json_value(rng)) for _ in range(10_000)} | {
        *FRAME_INJECTION_TEXTS,
        None,
    }
    texts_df = make_df(spark, "text STRING", [(text,) for text in texts]).repartition(4)
    return lambda *columns: [
        (_try_parse_json(row[0]), *row[1:])
        for row in texts_df.select("text", *columns).collect()
    ]


def test_only_a_single_complete_json_value_is_valid(evaluate):
    for value, json_type in evaluate(json_text.type_of_text(col("text"))):
        assert json_type == (None if value is INVALID else _get_json_type(value))


def test_parse_fields_preserves_types_and_uses_last_duplicate_key(evaluate):
    tokens = json_text.parse_fields(col("text"), "a", "b")
    results = evaluate(
        transform(tokens, json_text.json_type), transform(tokens, json_text.as_text)
    )
    for value, json_types, texts in results:
        if not isinstance(value, dict):
            assert json_types is None
            continue
        for name, json_type, text in zip("ab", json_types, texts, strict=True):
            assert json_type == _get_json_type(value.get(name))
            assert (
                text if json_type in ("string", "null") else _try_parse_json(text)
            ) == value.get(name)


def test_parse_members_returns_unescaped_keys(evaluate):
    keys_col = transform(
        json_text.parse_members(col("text"))["key"], json_text.as_string
    )
    for value, actual_keys in evaluate(keys_col):
        assert (None if actual_keys is None else set(actual_keys)) == (
            set(value) if isinstance(value, dict) else None
        )


def test_array_elements_round_trip_as_single_line_json(evaluate):
    for value, elements in evaluate(
        transform(json_text.parse_array(col("text")), json_text.element_json)
    ):
        if isinstance(value, list):
            assert [_try_parse_json(element) for element in elements] == value
            assert "\n" not in "".join(elements)
        else:
            assert elements is None


def test_to_single_line_preserves_value(evaluate):
    for value, line in evaluate(json_text.to_single_line(col("text"))):
        assert value is INVALID or (_try_parse_json(line) == value and "\n" not in line)


@pytest.mark.parametrize("spacing", ["", " "], ids=["cut out", "parsed"])
def test_numeric_conversions_depend_on_literal_format(spark, spacing):
    expected = {
        "7": (7, 7.0, None),
        "-2147483648": (-(2**31), -(2.0**31), None),
        "2147483648": (None, 2.0**31, None),
        "7.0": (None, 7.0, None),
        "7e0": (None, 7.0, None),
        "1e999": (None, float("inf"), None),
        '"7"': (None, None, 7.0),
        '"-7.5e1"': (None, None, -75.0),
        **dict.fromkeys(
            ['"07"', '"+7"', '"7 "', r'"7\n"', '"7d"', '"NaN"', "true", "[7]"],
            (None, None, None),
        ),
    }
    token = json_text.parse_fields(
        concat(lit('{"n":' + spacing), "text", lit("}")), "n"
    )[0]
    numbers_df = make_df(
        spark, "text STRING", [(text,) for text in expected]
    ).withColumns(
        {
            "integer": json_text.as_integer(token, "int"),
            "number": json_text.as_number(token),
            "quoted": json_text.as_quoted_number(token),
        }
    )
    assert {
        text: tuple(values) for text, *values in collect_rows(numbers_df)
    } == expected


def _evaluate_each(spark, texts: list[str], column_fn) -> list:
    return [
        value
        for (value,) in collect_rows(
            make_df(spark, "text STRING", zip(texts)).select(column_fn(col("text")))
        )
    ]


def _extract_field_text(text):
    return json_text.as_text(json_text.parse_fields(text, "n")[0])


def _extract_array_elements(text):
    return transform(json_text.parse_array(text), json_text.element_json)


@pytest.mark.parametrize("spacing", ["", " "], ids=["compact", "spaced"])
def test_numeric_literals_are_preserved_verbatim(spark, spacing):
    literals = [
        "1.50",
        "1e3",
        "1e999",
        "1E-999",
        "12345678.5",
        "1234567890123456789012",
        '[-0.0,{"1":2e0}]',
    ]
    assert (
        _evaluate_each(
            spark,
            [f'{{"n":{spacing}{value}}}' for value in literals],
            _extract_field_text,
        )
        == literals
    )
    literals += [r'"\ud800"', r'{"\udfff\\":"\"\\\n"}']
    assert _evaluate_each(
        spark, [f"[{f',{spacing}'.join(literals)}]"], _extract_array_elements
    ) == [literals]


def test_accepts_oversized_and_deeply_nested_extra_fields(spark):
    long_key = "x" * 60_000
    extra_fields = [
        f'"x":{"9" * 1_200}',
        f'"{long_key}":{{"{long_key}":1}}',
        f'"x":{"[" * 1_100}{"]" * 1_100}',
    ]
    texts = [f'{{{field},"n":7}}' for field in extra_fields]
    assert _evaluate_each(spark, texts, _extract_field_text) == ["7"] * 3
    assert _evaluate_each(spark, texts, json_text.type_of_text) == ["object"] * 3
    assert _evaluate_each(
        spark, [f"[{text}]" for text in texts[:2]], _extract_array_elements
    ) == [[text] for text in texts[:2]]
    key_tokens = _evaluate_each(
        spark, texts[1:2], lambda text: json_text.parse_members(text)["key"]
    )
    assert [token[1:] for token in key_tokens[0]] == [long_key, "n"]
