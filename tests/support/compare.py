"""Helpers for running SQL in DuckDB on the same files as Spark and comparing the results."""

from decimal import Decimal
from math import isclose
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from forecourt.sources.catalog import ALL_TABLES

Row = dict[str, Any]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for spec in ALL_TABLES:
            path = Path(data_dir, f"{spec.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(spec.name)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def query_as_dicts(data_dir: str, sql: str) -> list[Row]:
    columns, rows = run_sql(data_dir, sql)
    return [dict(zip(columns, row)) for row in rows]


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) of a small DataFrame as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted((tuple(row) for row in rows), key=_sort_key)


def get_single_row(df: DataFrame) -> Row:
    (row,) = df.collect()
    return row.asDict()


def to_decimals(*amounts: str | None) -> tuple[Decimal | None, ...]:
    return tuple(amount and Decimal(amount) for amount in amounts)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, ignoring order. Floats use a small tolerance; other values must match exactly."""
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"\n   got {got}\nwanted {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns, f"\n   got {df.columns}\nwanted {columns}"
    assert_same_rows(values(df), expected)


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and wanted is not None:
        return isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> list:
    return [
        (
            value is not None,
            float(f"{value:.6g}") if isinstance(value, float) else value,
        )
        for value in row
    ]
