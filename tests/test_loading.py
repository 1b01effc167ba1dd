"""Tests for loading raw payloads. All records are synthetic."""

from __future__ import annotations

import json

import pytest

from tests.shop import Shop
from tillbook.bronze.queries import bronze_load
from tillbook.silver.queries import silver_products
from tillbook.sources.scratch import materialize

ORDERS = "operational/orders.json"
PAYMENTS = "events/payment_events.json"


def write_landing_files(shop: Shop, landing_dir) -> str:
    for file in shop.rows["delivered_files"]:
        path = landing_dir / str(file["delivery_id"]) / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(file["file_text"])
    return str(landing_dir)


def test_payload_must_be_a_single_json_object(spark, tmp_path):
    shop = Shop()
    for i, suffix in enumerate([" ", ',{"product_id": "B"}', "] junk", ",{}]", ","]):
        shop.add("products", product_id=f"P{i}", unit_price=1)
        shop.rows["master_records"][-1]["raw_payload"] += suffix
    assert [
        row.product_id for row in silver_products(spark, shop.write(tmp_path)).collect()
    ] == ["P0"]
