"""Synthetic documents for testing the corpus operators."""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

# Column names that the operators use internally, which input columns could collide with.
CLASHING_COLUMNS = (
    "doc document text_hash digest line position runs score verdict secrets counts tokenizer n_tokens n_words n_hit "
    "kept component_id vertex word segment partition draw n_copies n_lines_deleted toxic"
).split()


def words(seed: int | str, count: int) -> list[str]:
    """Generate random words that are unlikely to overlap with those from another seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def make_sentence(seed: int | str, n_words: int = 12) -> str:
    return " ".join(words(seed, n_words)).capitalize() + "."


def make_prose(seed: int | str, n_lines: int = 4) -> str:
    return "\n".join(make_sentence(f"{seed}/{line}") for line in range(n_lines))


# Covers nulls, empty and blank texts, duplicate rows and ids, ties, special characters, and very long texts and words.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\n"),
    (4, "one"),
    (5, "One"),
    (6, make_prose("twice")),
    (6, make_prose("twice")),
    (7, make_prose("first under an id")),
    (7, make_prose("second under an id")),
    (8, make_prose("twice")),
    (None, make_prose("twice")),
    (None, None),
    (-9, "Ünïcödé 😀 text with\x00odd\vcharacters İ K.\r\nLast line"),
    (10, make_prose("long", 3_000)),
    (2**63 - 1, "x" * 60_000),
]


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that jobs reading it do not need a Python worker."""
    names = [column.split()[0] for column in schema.split(", ")]
    columns = {name: [row[i] for row in rows] for i, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema).coalesce(3)


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs, or from plain texts with ids assigned from 0."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    doc_rows = [
        (doc_id, text, "en" if text else None, "web" if doc_id else None)
        for doc_id, text in pairs
    ]
    docs = make_df(
        spark, doc_rows, "doc_id BIGINT, text STRING, lang STRING, source STRING"
    )
    return docs.withColumn("n_chars", length("text").cast("bigint"))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in [*CLASHING_COLUMNS, "with.dot"]}
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))


def collect_id_text_pairs(docs: DataFrame) -> list[tuple]:
    return [tuple(row) for row in docs.select("doc_id", "text").collect()]
