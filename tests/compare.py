"""Helpers for comparing a job's output with its reference SQL or with hand-written expected rows."""

import math
from collections.abc import Callable, Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from annals.crosscheck import build_check_sql
from annals.sources.records import SCHEMAS


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring row order and allowing a floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{len(actual)} rows against {len(expected)}; got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(spark: SparkSession, job: Callable, data_dir: str) -> None:
    columns, expected = run_sql(data_dir, build_check_sql(job))
    actual_df = job(spark, data_dir)
    assert actual_df.columns == columns
    assert_same_rows(collect_sorted_rows(actual_df), expected)


def _sort_key(value) -> tuple:
    if isinstance(value, float):
        return (2, "nan") if math.isnan(value) else (1, float(f"{value:.6g}"))
    return (0, "") if value is None else (1, value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int | Decimal):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
