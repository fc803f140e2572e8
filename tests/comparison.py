"""Helpers to compare a DataFrame with a DuckDB query result by column names, types and rows, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlens.schemas import TABLE_SCHEMAS


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in the directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(tables_dir, f"{name}.parquet")
        if path.exists():
            file_glob = path / "**" / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_glob)).create_view(name)
    return connection


def fetch_sql_rows(sql: str, tables_dir: str) -> list[tuple]:
    with connect(tables_dir) as connection:
        return [
            tuple(row.values())
            for row in connection.sql(sql).to_arrow_table().to_pylist()
        ]


def assert_matches_sql(actual_df: DataFrame, sql: str, tables_dir: str) -> None:
    with connect(tables_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = actual_df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_iter_rows(actual), _iter_rows(expected))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a tolerance, and NaN equals NaN."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _iter_rows(table: pa.Table):
    columns = (
        column.cast("int64") if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return zip(*(column.to_pylist() for column in columns))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        math.inf if math.isnan(value) else round(value, 6)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
