"""Large sources are validated with less shuffling and parsing, and produce the same results as small ones."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_duckdb
from tests.shop import Shop
from tillbook.operators import running
from tillbook.silver import cleaning
from tillbook.silver.queries import rejected_records, silver_web_events
from tillbook.warehouse import open_tables


@pytest.fixture
def large_sources(monkeypatch):
    monkeypatch.setattr(cleaning, "LARGE_SOURCE_BYTES", 0)


def test_foreign_key_checks_on_distinct_values_reject_the_same_records(
    spark, messy_dir, large_sources
):
    assert_matches_duckdb(
        rejected_records(spark, messy_dir), "rejected_records", messy_dir
    )


@pytest.mark.parametrize("broadcast_bytes", ["10MB", "-1"])
def test_web_events_are_not_joined_to_customers_or_orders(
    spark, messy_with_silver, messy_dir, large_sources, settings, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    tables = open_tables(spark, messy_with_silver)
    parent_files = {
        file
        for parent_df in tables.tables("customers", "orders")
        for file in parent_df.inputFiles()
    }
    assert parent_files and parent_files.isdisjoint(
        tables.table("web_events_leaders").inputFiles()
    )
    assert_matches_duckdb(
        silver_web_events(spark, messy_dir), "silver_web_events", messy_dir
    )


def test_payloads_are_parsed_once_for_a_table_and_its_quarantine(
    spark, messy_dir, large_sources
):
    parsed_df = open_tables(spark, messy_dir).table("customers_copies")
    assert parsed_df.count() and not any(
        "master_records" in file for file in parsed_df.inputFiles()
    )


def test_large_source_quarantine_does_not_rescan_bronze(spark, tmp_path, large_sources):
    shop = Shop()
    older_id, _, invalid_id = (
        shop.add("products", product_id=key, unit_price=price)
        for key, price in ("A1", "A2", "B?")
    )
    parsed_df, deduplicated_df = open_tables(spark, shop.write(tmp_path)).tables(
        "products_copies", "products_leaders", reread=["products_leaders"]
    )
    rejected_df = cleaning.rejected(parsed_df, deduplicated_df, "products")
    reasons = sorted(rejected_df.select("raw_record_id", "rejection_reason").collect())
    assert reasons == [
        (older_id, "duplicate_product_id"),
        (invalid_id, "invalid_product"),
    ]
    assert set(rejected_df.inputFiles()) <= set(deduplicated_df.inputFiles())


def test_large_source_hot_key_is_deduplicated_before_shuffle(
    spark, tmp_path, large_sources, monkeypatch
):
    monkeypatch.setattr(running, "HOT_KEY_ROWS", 12)
    shop = Shop()
    record_ids = [shop.add("products", product_id="A", unit_price=1) for _ in range(20)]
    deduplicated_df, rejected_df = open_tables(spark, shop.write(tmp_path)).tables(
        "products_leaders", "products_rejected"
    )
    assert [row.raw_record_id for row in deduplicated_df.collect()] == record_ids[-1:]
    assert sorted(row.raw_record_id for row in rejected_df.collect()) == record_ids[:-1]


@pytest.mark.parametrize("record_id", [7, None])
def test_source_size_does_not_affect_rejections_for_duplicate_or_null_ids(
    spark, tmp_path, monkeypatch, record_id
):
    shop = Shop()
    for lineage in ({}, {"raw_record_id": record_id}, {"raw_record_id": record_id}):
        shop.add("products", product_id="A", unit_price=1, **lineage)
    data_dir = shop.write(tmp_path)
    expected = (
        open_tables(spark, data_dir)
        .table("products_rejected")
        .orderBy("source_row_number")
        .collect()
    )
    monkeypatch.setattr(cleaning, "LARGE_SOURCE_BYTES", 0)
    assert (
        open_tables(spark, data_dir)
        .table("products_rejected")
        .orderBy("source_row_number")
        .collect()
        == expected
    )


def test_materialized_sources_disable_dictionary_encoding_and_limit_codegen_method_size(
    spark, tmp_path
):
    deduplicated_df = open_tables(spark, Shop().add_basics().write(tmp_path)).table(
        "products_leaders", reread=True
    )
    row_groups = [
        pq.read_metadata(file.removeprefix("file://")).row_group(0)
        for file in deduplicated_df.inputFiles()
    ]
    columns = [
        row_group.column(i)
        for row_group in row_groups
        for i in range(row_group.num_columns)
    ]
    assert columns and not any(column.has_dictionary_page for column in columns)
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == "8000"
