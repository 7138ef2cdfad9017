"""Helpers for loading results and sample tables as Python values and comparing them."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def read_rows(data_dir: Path, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def run_sql(data_dir: Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB over the Parquet tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return _sort_rows(df.select(*columns or "*").collect())


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats with a small tolerance."""
    actual = _sort_rows(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: Path, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df, expected)
