"""Helpers for running DuckDB reference queries and comparing Spark results with expected rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache

import duckdb
import pytest
from pyspark.sql import DataFrame

from tillbook.crosscheck import resolve_duckdb_steps
from tillbook.sources.inputs import BRONZE_SCHEMAS, SCHEMAS


@cache
def _create_database(data_dir: str, bronze_rows: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        condition = bronze_rows if table in BRONZE_SCHEMAS else "true"
        connection.sql(
            f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet' WHERE {condition}"
        )
    return connection


def run_duckdb_query(
    query_name: str, data_dir: str, bronze_rows: str = "true"
) -> duckdb.DuckDBPyRelation:
    """Run a named query on the tables in ``data_dir``, filtering bronze tables by the ``bronze_rows`` predicate."""
    connection = _create_database(data_dir, bronze_rows)
    for step, sql in resolve_duckdb_steps(query_name).items():
        connection.sql(f"CREATE TABLE IF NOT EXISTS {step} AS {sql}")
    return connection.table(query_name)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows),
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small floating-point tolerance."""
    expected_rows = [
        tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in _sort_rows(expected)
    ]
    actual_rows = _sort_rows(actual)
    mismatch = next(
        (
            (left, right)
            for left, right in zip(actual_rows, expected_rows)
            if left != right
        ),
        None,
    )
    assert (
        len(actual_rows) == len(expected_rows) and not mismatch
    ), f"{len(actual_rows)} rows for {len(expected_rows)}: {mismatch}"


def assert_matches_duckdb(
    actual_df: DataFrame, query_name: str, data_dir: str, bronze_rows: str = "true"
) -> None:
    """Assert that a DataFrame matches the named DuckDB query on the columns that the query returns."""
    expected = run_duckdb_query(query_name, data_dir, bronze_rows)
    assert_same_rows(actual_df.select(*expected.columns).collect(), expected.fetchall())
