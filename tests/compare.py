"""Helpers to compare results ignoring row order and to run the cross-check SQL in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from salesmix.queries.crosschecks import crosscheck_sql

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def collect_sorted_rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as tuples, sorted by a key that tolerates floating-point error."""
    if isinstance(result, DataFrame):
        result = zip(*(column.to_pylist() for column in result.toArrow().columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    extra_rows = actual[len(expected) :][:3] or expected[len(actual) :][:3]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {extra_rows}"


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `folder`."""
    conn = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        if path.is_dir() and not any(path.iterdir()):
            continue
        files = path / "*.parquet" if path.is_dir() else path
        conn.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')")
    return conn


def fetch_crosscheck_rows(folder: str | Path, query_name: str) -> list[tuple]:
    """Run the cross-check SQL for a query and return its rows."""
    return connect_duckdb(folder).sql(crosscheck_sql(query_name)).fetchall()


def assert_matches_sql(result: DataFrame, folder: str | Path, query_name: str) -> None:
    """Assert that `result` has the same schema and rows as the cross-check SQL output."""
    expected = connect_duckdb(folder).sql(crosscheck_sql(query_name))
    types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, types)), result.dtypes
    assert_same_rows(result, expected.fetchall())


def _is_number(value) -> bool:
    return isinstance(value, (int, float))


def _values_match(actual, expected) -> bool:
    if actual == expected:
        return True
    if not (
        _is_number(actual)
        and _is_number(expected)
        and float in (type(actual), type(expected))
    ):
        return False
    both_nan = math.isnan(actual) and math.isnan(expected)
    return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)


def _sort_key(row: tuple) -> tuple:
    non_numeric = [repr(value) for value in row if not _is_number(value)]
    numeric = [
        repr(round(float(value), 5) + 0.0) if _is_number(value) else "" for value in row
    ]
    return non_numeric, numeric
