"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "bronze_orders",
    "order_topic",
    "order_outbox",
    "product_catalog",
    "category_prices",
)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with one view per table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def collect_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the host time zone."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match as multisets. NaNs compare equal, and floats have a tolerance for summation order."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result_df` has the same column names, types and rows as the DuckDB query result."""
    actual = result_df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, (float, int)):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error can't reorder otherwise distinct rows."""
    exact_values = [
        (
            str(value.astimezone(timezone.utc))
            if isinstance(value, datetime)
            else repr(value)
        )
        for value in row
        if not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.8g}" for value in row if isinstance(value, float)
    ]
