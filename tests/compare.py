"""Helpers for comparing a job's result with its DuckDB reference query."""

from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tidemart.plans.check_sql import load_check_queries, build_query_with_inputs


def run_sql(statement: str, input_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        rows = connection.execute(statement).fetchall()
        return [column[0] for column in connection.description], rows


def select(query: str, input_dir: str) -> list[tuple]:
    """Run a query against the parsed inputs and return its rows."""
    return run_sql(build_query_with_inputs(query), input_dir)[1]


def _to_hashable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that `df` contains exactly the expected rows, including duplicates, in any order."""
    actual_counts, expected_counts = (
        Counter(tuple(map(_to_hashable, row)) for row in rows)
        for rows in (collect_rows(df), expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"


def assert_matches_sql(df: DataFrame, query_name: str, input_dir: str) -> int:
    """Assert that `df` matches the named reference query, and return the row count."""
    columns, expected = run_sql(load_check_queries()[query_name], input_dir)
    assert df.columns == columns
    assert_rows_equal(df, expected)
    return len(expected)
