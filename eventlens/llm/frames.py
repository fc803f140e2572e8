"""Shared DataFrame helpers for corpus operators: document keys and joins on them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

DOCUMENT_KEY_TYPE = "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it repeatedly or in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def document_key() -> Column:
    """Build the document join key, which sorts by id. A text hash distinguishes rows with duplicate or null ids."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def text_or_empty(column: str = "text") -> Column:
    """Return the text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key ``doc`` and a non-null ``text``."""
    return docs.select(document_key().alias("doc"), text_or_empty().alias("text"))


def join_documents(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to results keyed by ``doc``.

    The original columns are nested in a ``document`` struct to avoid name collisions with the result columns.
    """
    packed = docs.select(document_key().alias("doc"), struct("*").alias("document"))
    return packed.join(results, "doc", how)


def unpack_documents(joined: DataFrame, **columns: Column) -> DataFrame:
    """Restore the original document columns after ``join_documents``, adding or replacing ``columns``."""
    original_columns = {
        name: col("document")[name] for name in joined.schema["document"].dataType.names
    }
    return joined.select(
        *(value.alias(name) for name, value in {**original_columns, **columns}.items())
    )
