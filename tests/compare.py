"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `df` has the same schema, column order and rows as the result of a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_rows_equal(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive (AQE) plan if `df` has been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_parquet_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of each Parquet part file under `folder`, keyed by path."""
    return {
        path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*.parquet")
    }


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, f"{value + 0.0:.5f}" if isinstance(value, float) else value)
        for value in row
    )


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-7) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
