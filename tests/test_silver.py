"""Tests for silver validation rules against hand-computed expected results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.compare import assert_matches_duckdb, assert_same_rows, run_duckdb_query
from tests.shop import LOAD_TIME, Shop
from tillbook.plans.layers import silver_build
from tillbook.quality.checks import QualityError
from tillbook.quality.queries import silver_quality_gate
from tillbook.silver import queries
from tillbook.silver.rules import RULES
from tillbook.warehouse import Warehouse

EARLY = "2025-03-01T10:00:00Z"
LATE = "2025-03-01T12:00:00+01:00"


def test_rejection_reason_is_first_failed_rule(spark, tmp_path):
    shop = Shop().add_basics()
    shop.order("O1")
    period = {"valid_from_utc": EARLY, "valid_to_utc": LATE}
    shop.add("customer_profiles", customer_id="C1", city_id="X", **period)
    shop.event(
        "payment",
        "payment_failed",
        EARLY,
        event_id="E",
        payment_id="Y",
        order_id="O1",
        amount="0",
    )
    shop.event(
        "refund",
        "REFUND_ISSUED",
        EARLY,
        event_id="E",
        refund_id="Y",
        order_id="O1",
        amount="5",
    )
    stock = {
        "product_id": "P1",
        "snapshot_date": "2025-03-01",
        "available_quantity": "1.5",
        "reserved_quantity": "0",
    }
    shop.add("inventory_snapshots", location_id="store-9", unit_cost="1", **stock)
    expected = {
        shop.order(
            "O2", updated_at_utc=LATE, shipping_revenue="-1", customer_id="nobody"
        ): "invalid_order",
        shop.order(
            "O2", updated_at_utc=EARLY, loaded_at=LOAD_TIME + timedelta(days=1)
        ): "duplicate_order_id",
        shop.order(None): "duplicate_order_id",
        shop.order(None): "invalid_order",
        shop.order("O3", customer_id="c1"): "invalid_customer_reference",
        shop.order("O4", sales_channel=None): "invalid_sales_channel_reference",
        shop.order("O5", store_id=" "): "invalid_store_reference",
        shop.line("O2", "P1"): "invalid_order_reference",
        shop.line("O1", "P9", quantity="1.5"): "quantity_must_be_positive_integer",
        shop.add(
            "customer_profiles", customer_id="C1", city_id="nowhere", **period
        ): "invalid_city_reference",
        shop.event(
            "payment", "PAYMENT_LOST", LATE, event_id="E", payment_id="Y", order_id="O1"
        ): "invalid_event",
        shop.event("payment", "PAYMENT_CAPTURED", LATE): "invalid_payment_event",
        shop.event(
            "web", "PAGE_VIEW", LATE, session_id="S", order_id="", channel="web"
        ): "invalid_order_reference",
        shop.add(
            "inventory_snapshots", location_id="STORE-9", unit_cost="1", **stock
        ): "invalid_location_reference",
    }
    rejected = queries.rejected_records(spark, shop.write(tmp_path))
    assert_same_rows(
        rejected.select("raw_record_id", "rejection_reason").collect(), expected.items()
    )


def test_json_parsing_returns_scalars_as_strings_and_null_otherwise(spark, tmp_path):
    shop = Shop()
    payloads = [
        '{"product_id": 12.50, "sku": true, "product_name": {"a": 1}, "unit_price": 1.005}',
        '{"product_id": "first", "product_id": " P\\u00e9", "sku": "[1]", "product_name": [], "unit_price": "1e1"}',
        '[{"product_id": "in an array", "unit_price": 1}]',
        '{"product_id": "cut off", "unit_price": 1',
        '{"product_id": "with a tail", "unit_price": 1} x',
    ]
    for payload in payloads:
        shop.add("products", raw_payload=payload)
    for ignored_file in ("Products.json", "old_products.json", "products.json.tmp"):
        shop.add(
            "products", product_id=ignored_file, unit_price=1, source_file=ignored_file
        )
    products = queries.silver_products(spark, shop.write(tmp_path)).selectExpr(
        "product_id", "product_name", "sku", "string(unit_price)"
    )
    assert_same_rows(
        products.collect(),
        [("12.50", None, "true", "1.01"), ("Pé", None, "[1]", "10.00")],
    )


def test_missing_snapshots_cover_full_date_range_per_location(spark, tmp_path):
    start_date = date(1969, 12, 1)
    end_date = date(1970, 4, 1)
    existing_snapshots = {
        (None, start_date),
        ("", end_date),
        ("", date(1969, 12, 31)),
        ("", date(1970, 3, 5)),
    }
    shop = Shop().add_basics()
    for location, day in existing_snapshots:
        measures = dict.fromkeys(
            ["available_quantity", "reserved_quantity", "unit_cost"], "0"
        )
        shop.add(
            "inventory_snapshots",
            product_id="P1",
            location_id=location,
            snapshot_date=str(day),
            **measures,
        )
    date_spine = {
        (location, start_date + timedelta(days))
        for location in (None, "")
        for days in range((end_date - start_date).days + 1)
    }
    missing = queries.missing_inventory_snapshots(spark, shop.write(tmp_path)).drop(
        "product_id"
    )
    assert_same_rows(missing.collect(), date_spine - existing_snapshots)


def test_rebuild_replaces_all_tables_including_empty_ones(spark, tmp_path):
    shop = Shop().add_basics()
    shop.order("O1")
    counts_before = dict(
        silver_build(
            spark, shop.write(tmp_path / "monday"), tmp_path / "tuesday"
        ).collect()
    )
    shop.order("O1", updated_at_utc=LATE, shipping_revenue="free")
    shop.add("products", source_file="notes.json")
    data_dir = shop.write(tmp_path / "tuesday")
    counts_after = dict(silver_build(spark, data_dir, data_dir).collect())
    assert len(counts_before) == 25 and counts_before["web_events"] == 0
    assert counts_after == {**counts_before, "orders": 0, "rejected_records": 2}
    assert (
        Warehouse(spark, data_dir)
        .silver.tables()["rejected_records"]
        .filter("rejected_at IS NOT NULL")
        .count()
        == 2
    )

    check_results = silver_quality_gate(spark, data_dir)
    assert_matches_duckdb(check_results, "silver_quality_gate", data_dir)
    assert [
        row.check_name for row in check_results.collect() if row.status == "FAIL"
    ] == ["bronze_reconciliation"]


def test_empty_bronze_raises_quality_error(spark, tmp_path):
    with pytest.raises(QualityError, match="no records"):
        silver_build(spark, Shop().write(tmp_path))


def test_messy_dataset_has_accepted_and_rejected_records_for_every_source(messy_dir):
    rows = run_duckdb_query("bronze_silver_reconciliation", messy_dir).filter(
        "accepted_rows > 2 AND duplicate_rows > 0"
    )
    assert {row[0] for row in rows.fetchall()} == set(RULES)
