"""The incremental order table matches a full rebuild regardless of how bronze rows are batched."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.compare import assert_matches_duckdb, assert_same_rows
from tests.shop import Shop
from tillbook.bronze.records import BronzeTables
from tillbook.plans.incremental import IncrementalOrders, order_360_incremental_merge
from tillbook.sources import stored
from tillbook.sources.files import Location


@pytest.mark.parametrize(
    "small_bytes", [stored.SMALL_PART_BYTES, 0], ids=["small tables", "large tables"]
)
def test_late_arriving_rows_update_indirectly_affected_orders(
    spark, tmp_path, monkeypatch, small_bytes
):
    monkeypatch.setattr(stored, "SMALL_PART_BYTES", small_bytes)
    shop = Shop().add_basics()
    late_arrival = {"loaded_at": datetime(2025, 4, 1)}
    shop.order("outranked", "2025-03-02")
    shop.order("earlier", "2025-03-01", **late_arrival)
    shop.order("waiting", customer_id="C3", shipping_revenue="2")
    shop.add("customers", customer_id="C3", city_id="Y", created_at_utc="2024-01-01")
    shop.add("cities", city_id="Y", city_name="Yton", **late_arrival)
    for day, order_id in enumerate(
        ["spoiled", "heir", "robbed", "gifted", "untouched"], start=1
    ):
        shop.order(order_id, f"2025-03-0{day}", customer_id="C2")
    shop.order("spoiled", "2025-03-09", customer_id=None, **late_arrival)
    shop.line("robbed", "P1", order_item_id="moved")
    shop.line("gifted", "P1", order_item_id="moved", **late_arrival)
    shop.event(
        "payment",
        "PAYMENT_AUTHORIZED",
        "2025-03-05",
        payment_id="Y1",
        order_id="outranked",
        amount="1",
    )
    shop.event(
        "payment",
        "PAYMENT_CAPTURED",
        "2025-03-06",
        payment_id="Y1",
        order_id="spoiled",
        amount="1",
    )

    changes_df = order_360_incremental_merge(spark, shop.write(tmp_path)).drop(
        "order_status", "return_status"
    )
    assert_same_rows(
        changes_df.collect(),
        [
            ("outranked", "updated", 0, 0, "PAYMENT_AUTHORIZED", False),
            ("earlier", "inserted", None, 0, "NO_PAYMENT", True),
            ("waiting", "inserted", None, 2, "NO_PAYMENT", True),
            ("spoiled", "deleted", 0, None, None, None),
            ("heir", "updated", 0, 0, "NO_PAYMENT", True),
            ("robbed", "updated", 10, 0, "NO_PAYMENT", False),
            ("gifted", "updated", 0, 10, "NO_PAYMENT", False),
            ("untouched", "unchanged", 0, 0, "NO_PAYMENT", False),
        ],
    )


def test_merges_match_full_rebuild_after_replays_and_partial_commit(
    spark, messy_dir, tmp_path, monkeypatch
):
    table = IncrementalOrders(spark, str(tmp_path))
    bucket = "raw_record_id % 10"
    table.merge(BronzeTables(spark, messy_dir, only=f"{bucket} < 4"))
    assert_matches_duckdb(
        table.order_360.read(), "order_360", messy_dir, f"{bucket} < 4"
    )

    create_text = Location.create_text

    def fail_on_customers_commit(location, manifest):
        if "customer_segment" in manifest:
            raise ConnectionError("made up for the test")
        create_text(location, manifest)

    second_batch = BronzeTables(spark, messy_dir, only=f"{bucket} BETWEEN 4 AND 8")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "create_text", fail_on_customers_commit)
        table.merge(second_batch)
    table.merge(second_batch)
    assert_matches_duckdb(
        table.order_360.read(), "order_360", messy_dir, f"{bucket} < 9"
    )

    table.merge(BronzeTables(spark, messy_dir, only=f"{bucket} >= 8"))
    assert_matches_duckdb(table.order_360.read(), "order_360", messy_dir)
