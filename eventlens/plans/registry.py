"""Registry of named queries and their equivalent DuckDB SQL."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans import (
    delivery,
    ingestion,
    learning,
    log_audit,
    maintenance,
    metrics,
    reports,
    scaling,
    shoppers,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingestion,
    log_audit,
    reports,
    maintenance,
    delivery,
    metrics,
    scaling,
    shoppers,
    learning,
)


def get_named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent SQL, if any. The SQL expects views named after the input tables."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return (
        _expand_sql_fragments(sql_file.read_text("utf-8"))
        if sql_file.is_file()
        else None
    )


def _expand_sql_fragments(sql: str) -> str:
    """Replace each ``{{name}}`` with the subquery or expression in ``shared_sql/name.sql``."""

    def load_fragment(match: re.Match) -> str:
        fragment_file = resources.files(__package__) / "shared_sql" / f"{match[1]}.sql"
        return f"(\n{_expand_sql_fragments(fragment_file.read_text('utf-8'))})"

    return re.sub(r"\{\{(\w+)\}\}", load_fragment, sql)
