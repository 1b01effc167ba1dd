"""Deliveries are validated, parsed and stored consistently with Python's readers. Corrupt files are synthetic."""

from __future__ import annotations

import hashlib
import json
from random import Random

import pytest
from tests.compare import assert_same_rows
from tests.shop import Shop
from tillbook.bronze import queries
from tillbook.bronze.records import BronzeEvidence
from tillbook.warehouse import Warehouse

ORDERS = "operational/orders.json"
SPEND = "reference/campaign_spend.csv"
PAYMENTS = "events/payment_events.json"


def test_load_preserves_numeric_precision_and_selects_preferred_source_record_id(
    spark, tmp_path
):
    shop = Shop()
    records_with_ids = '{"order_item_id": "L", "order_id": " O", "event_id": ""}, {"source_row_id": 12.50}'
    shop.deliver(
        1, {ORDERS: "[" + records_with_ids + ', {"x": 0.12345678901234567890}]'}
    )
    rows = (
        queries.bronze_load(spark, shop.write(tmp_path))
        .orderBy("source_row_number")
        .collect()
    )
    assert [row.source_record_id for row in rows] == [" O", "12.50", None]
    assert rows[2].raw_payload == '{"x":0.12345678901234567890}'


def test_bronze_load_is_idempotent(spark, sample_dir, tmp_path):
    queries.bronze_load(spark, sample_dir, tmp_path, trigger="monday")
    before = Warehouse(spark, tmp_path).bronze.read().collect()
    queries.bronze_load(spark, sample_dir, tmp_path, trigger="tuesday")
    assert_same_rows(Warehouse(spark, tmp_path).bronze.read().collect(), before)


def test_nested_payload_fields_take_precedence_over_top_level_fields(spark, tmp_path):
    records = [
        {"order_id": "top", "payload": {"order_id": "nested"}},
        {"order_id": "top", "payload": {"order_id": None}},
        {"order_id": "top", "payload": {"order_id": ["list"]}},
        {"order_id": "[top]", "payload": {"amount": 1}},
        {"payload": "no object", "order_id": 7.0},
        {"payload": [{"order_id": "inner"}], "order_id": False},
        [{"order_id": "in an array"}],
    ]
    shop = Shop()
    shop.deliver(1, {PAYMENTS: json.dumps(records)})
    queries.bronze_load(spark, shop.write(tmp_path), tmp_path)
    parsed_df = BronzeEvidence(Warehouse(spark, tmp_path).bronze.read()).records(
        "payment_events", ["order_id"]
    )
    order_ids = [
        row.order_id for row in parsed_df.orderBy("source_row_number").collect()
    ]
    assert order_ids == ["nested", None, None, "[top]", "7.0", "false", None]


def test_manifest_checksum_and_record_count_statuses(spark, tmp_path):
    text = "\ufeffa\r\né"
    checksum = hashlib.sha256(text.encode()).hexdigest()
    entries = {
        "files": {
            SPEND.upper(): checksum,
            "spend.csv": checksum.upper(),
            "gone.csv": checksum,
        }
    }
    shop = Shop()
    shop.deliver(
        1,
        {
            SPEND: text,
            "Manifest.json": json.dumps(
                {**entries, "record_counts": {"campaign_spend": 1, "orders": 2}}
            ),
        },
    )
    for delivery_id, manifest in enumerate(
        [None, "{", '{"files": {}}', '{"files": ["a"]}'], start=2
    ):
        shop.deliver(delivery_id, {"manifest.json": manifest})
    assert_same_rows(
        queries.manifest_checksum_check(spark, shop.write(tmp_path)).collect(),
        [
            (1, SPEND.upper(), checksum, checksum, "MATCH"),
            (1, "spend.csv", checksum.upper(), checksum, "MISMATCH"),
            (1, "gone.csv", checksum, None, "MISSING"),
            *(
                (delivery_id, "manifest.json", None, None, "NO_MANIFEST")
                for delivery_id in range(2, 6)
            ),
        ],
    )
    counts_df = queries.manifest_record_count_check(spark, str(tmp_path)).filter(
        "status <> 'NOT_LISTED'"
    )
    assert_same_rows(
        counts_df.collect(),
        [(1, "campaign_spend", 1, 1, "MATCH"), (1, "orders", 2, 0, "MISMATCH")],
    )
