"""Test helpers for comparing DataFrames and running DuckDB reference queries."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from riskweave.statements import build_query


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def query_duckdb(input_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as conn:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def run_duckdb_statement(name: str, input_dir: str) -> list[dict]:
    """Run the named DuckDB statement and return its rows."""
    return query_duckdb(input_dir, build_query(name))


def select_columns(rows: list[dict], *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def assert_rows_equal(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both inputs have the same columns and rows, ignoring order and floating-point rounding."""
    actual, expected = (
        collect_rows(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert len(actual) == len(expected)
    if not actual:
        return
    assert set(actual[0]) == set(expected[0])
    float_columns = {
        name
        for row in (*actual, *expected)
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(actual[0], key=lambda name: (name in float_columns, name))

    def sort_key(row: dict) -> list:
        return [(0,) if row[name] is None else (1, row[name]) for name in columns]

    def values_differ(name: str, actual_value, expected_value) -> bool:
        if name in float_columns and None not in (actual_value, expected_value):
            return not math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-7
            )
        return actual_value != expected_value

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in columns
            if values_differ(name, actual_row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {actual_row}"
