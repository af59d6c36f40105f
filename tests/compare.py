"""Helpers for comparing Spark results with each other and with DuckDB, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tritally.schemas import SCHEMAS


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, since rounding errors could change their order."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0, 0) if cell is None or isinstance(cell, float) else (1, cell)
            for cell in row
        ]
        return exact_key, [
            round(cell, 6) if isinstance(cell, float) else -math.inf for cell in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _cells_equal(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float | int):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-7)
    return found == expected


def assert_rows_equal(found: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point summation order."""
    found = sort_rows(found)
    expected = sort_rows(expected)
    for left, right in zip(found, expected):
        assert len(left) == len(right) and all(
            map(_cells_equal, left, right)
        ), f"{left} != {right}"
    assert len(found) == len(expected), f"{len(found)} rows, expected {len(expected)}"


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that `df` has the same column names, types and rows as the query result, and return the row count."""
    found = df.toArrow()
    expected = run_sql(query, data_dir)
    assert [(c.name, c.type) for c in found.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert_rows_equal(collect_sorted_rows(found), collect_sorted_rows(expected))
    return found.num_rows
