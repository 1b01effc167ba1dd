"""Test that each query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from tests.compare import assert_same_rows, run_duckdb_query
from tillbook.cli import discover_queries
from tillbook.crosscheck import build_duckdb_sql, find_sql_files
from tillbook.sources.inputs import SCHEMAS

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if name in find_sql_files()
}


@pytest.fixture(scope="module", params=["sample_with_silver", "messy_with_silver"])
def results(request, spark):
    """Run the selected queries concurrently and yield the data directory and a future for each query."""
    data_dir = request.getfixturevalue(request.param)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_same_rows"
    }
    with ThreadPoolExecutor(4) as pool:
        yield data_dir, {
            name: pool.submit(_collect, spark, name, data_dir)
            for name in QUERIES_WITH_SQL
            if name in selected
        }
        pool.shutdown(cancel_futures=True)


def _collect(spark, name, data_dir):
    return QUERIES_WITH_SQL[name](spark, data_dir).collect()


def test_generated_sql_is_self_contained(sample_dir):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.sql(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
    rows = connection.sql(build_duckdb_sql("channel_summary")).fetchall()
    assert_same_rows(rows, run_duckdb_query("channel_summary", sample_dir).fetchall())
