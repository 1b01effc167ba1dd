"""Check the gold tables against hand-calculated results for a small dataset."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows
from tests.shop import Shop
from tillbook.bronze.records import BronzeTables
from tillbook.gold.schema import GOLD_TABLES
from tillbook.plans.layers import stage_gold, gold_build, silver_build
from tillbook.quality.checks import QualityError
from tillbook.warehouse import Warehouse, derive_tables

DAY_1, DAY_2, DAY_3 = (date(2025, 3, day) for day in (1, 2, 3))


def small_shop() -> Shop:
    """Build a test dataset with three orders.

    O1 has three line items, two promotions, split payments and a partial refund. O2 has only zero-price
    line items, and O3 has no line items.
    """
    shop = Shop().add_basics()
    shop.order("O1", shipping_revenue="10")
    shop.order("O2", sales_channel="app", shipping_revenue="6")
    shop.order(
        "O3", "2025-03-01T23:00:00-05:00", shipping_revenue="4", status="cancelled"
    )
    shop.line("O1", "P1", "2", "10", item_discount_amount="4")
    shop.line("O1", "P1", "3", "10")
    shop.line("O1", "P2", "1", "50")
    shop.line("O2", "P1", "1", "0")
    shop.line("O2", "P2", "7", "0")
    for promotion_id in ("M1", "M2", "M2"):
        shop.add(
            "order_promotions",
            order_id="O1",
            promotion_id=promotion_id,
            discount_amount="3",
        )
    for payment_id, amount in {"Y1": "60", "Y2": "40", "Y3": "99"}.items():
        shop.event(
            "payment",
            "PAYMENT_CAPTURED",
            "2025-03-01T11:00:00",
            payment_id=payment_id,
            order_id="O1",
            amount=amount,
        )
    shop.event(
        "payment",
        "PAYMENT_FAILED",
        "2025-03-01T12:00:00",
        payment_id="Y3",
        order_id="O1",
        amount="99",
    )
    shop.event(
        "payment",
        "PAYMENT_FAILED",
        "2025-03-01T12:00:00",
        payment_id="Y4",
        order_id="O2",
        amount="6",
    )
    shop.event(
        "refund",
        "REFUND_COMPLETED",
        "2025-03-03",
        refund_id="F1",
        order_id="O1",
        amount="50",
    )
    shop.event(
        "refund",
        "REFUND_ISSUED",
        "2025-03-02",
        refund_id="F1",
        order_id="O1",
        amount="50",
    )
    shop.event(
        "refund",
        "REFUND_ISSUED",
        "2025-03-03",
        refund_id="F2",
        order_id="O1",
        amount="5",
    )
    shop.event(
        "return",
        "RETURN_RECEIVED",
        "2025-03-03T08:00:00",
        return_id="R1",
        order_id="O1",
    )
    for _ in range(2):
        shop.event(
            "support",
            "SUPPORT_TICKET_CREATED",
            "2025-03-02",
            ticket_id="T1",
            customer_id="C2",
        )
        shop.event(
            "web",
            "PURCHASE",
            "2025-03-01",
            session_id="S1",
            order_id="O1",
            campaign_id="K1",
            channel="web",
        )
    for session_id in ("S2", "S3"):
        shop.event(
            "web",
            "PAGE_VIEW",
            "2025-03-01",
            session_id=session_id,
            campaign_id="K1",
            channel="web",
        )
    shop.add(
        "campaign_spend",
        spend_date="2025-03-01",
        campaign_id="K1",
        channel="web",
        spend_amount="30",
    )
    shop.add(
        "campaign_spend",
        spend_date="2025-03-02",
        campaign_id="K1",
        channel="web",
        spend_amount="0",
    )
    for location, day, available in (
        ("A", DAY_1, "0.2"),
        ("B", DAY_1, "0.2"),
        ("A", DAY_2, "0"),
    ):
        stock = {
            "available_quantity": available,
            "reserved_quantity": "0.25",
            "unit_cost": "1",
        }
        shop.add(
            "inventory_snapshots",
            product_id="P1",
            location_id=location,
            snapshot_date=str(day),
            **stock,
        )
    for name, start, end in (
        ("Old", "2025-01-01", "2025-03-02"),
        ("New", "2025-03-02", "2099-12-31"),
    ):
        shop.add(
            "product_categories",
            product_id="P1",
            category_id=name,
            category_name=name,
            valid_from_utc=start,
            valid_to_utc=end,
        )
    return shop


@pytest.fixture(scope="module")
def gold(spark, tmp_path_factory):
    bronze = BronzeTables(spark, small_shop().write(tmp_path_factory.mktemp("small")))
    return derive_tables(bronze).named(GOLD_TABLES)


def test_order_360(gold):
    assert_same_rows(
        gold["order_360"].drop("customer_id", "store_id").collect(),
        [
            (
                "O1",
                DAY_1,
                "WEB",
                100,
                10,
                10,
                100,
                50,
                50,
                3,
                6,
                "PLACED",
                "PAYMENT_CAPTURED",
                "RETURN_RECEIVED",
                2,
                True,
            ),
            (
                "O2",
                DAY_1,
                "APP",
                0,
                0,
                6,
                0,
                0,
                6,
                2,
                8,
                "PLACED",
                "PAYMENT_FAILED",
                "NO_RETURN",
                0,
                True,
            ),
            (
                "O3",
                DAY_2,
                "WEB",
                0,
                0,
                4,
                0,
                0,
                4,
                0,
                0,
                "CANCELLED",
                "NO_PAYMENT",
                "NO_RETURN",
                0,
                False,
            ),
        ],
    )


def test_customer_daily(gold):
    assert_same_rows(
        gold["customer_daily"].collect(),
        [
            ("C1", DAY_1, 2, 14, 100, 56, 0, 0, 0, "APP", True, False),
            ("C1", DAY_2, 1, 0, 0, 4, 0, 0, 0, "WEB", False, True),
            ("C1", DAY_3, 0, 0, 0, 0, 50, 1, 0, None, False, True),
            ("C2", DAY_2, 0, 0, 0, 0, 0, 0, 1, None, False, False),
        ],
    )


def test_product_daily_rounds_refunded_units_half_to_even(gold):
    assert_same_rows(
        gold["product_daily"].collect(),
        [
            ("P1", DAY_1, "old", 6, 2, 50, 28.0, 2, 0, 1, False, 2),
            ("P1", DAY_2, "new", 0, 0, 0, 0.0, 0, 0, 0, True, 0),
            ("P2", DAY_1, None, 8, 2, 50, 28.0, 0, None, None, None, 2),
        ],
    )


def test_channel_campaign_daily(gold):
    assert_same_rows(
        gold["channel_campaign_daily"].collect(),
        [
            (
                DAY_1,
                "WEB",
                "K1",
                30,
                1,
                1,
                100,
                50,
                50,
                Decimal("1.6667"),
                Decimal("0.3333"),
            ),
            (DAY_2, "WEB", "K1", 0, 0, 0, 0, 0, 0, None, None),
        ],
    )


def test_executive_kpis_daily(gold):
    freshness = datetime(2025, 3, 3, 8)
    assert_same_rows(
        gold["executive_kpis_daily"].collect(),
        [
            (DAY_1, 2, 100, 56, 28, 1, Decimal("0.5"), 0, 0, 1, 0, freshness),
            (DAY_2, 1, 0, 4, 4, 0, 0, Decimal("0.5"), 1, 2, Decimal("0.5"), freshness),
        ],
    )


def test_failed_quality_gate_leaves_published_gold_unchanged(spark, tmp_path):
    shop = small_shop()
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    first_build = gold_build(
        spark, shop.write(tmp_path / "good"), warehouse.root
    ).collect()
    assert {(row.published, row.run_id) for row in first_build} == {(True, "run-1")}
    for name, df in warehouse.gold.tables().items():
        assert df.dtypes == [
            *(
                (column, dtype.lower())
                for column, dtype in GOLD_TABLES[name].columns.items()
            ),
            ("run_id", "string"),
        ]

    shop.order("O4")
    shop.line("O4", "P1", quantity="9000000000000000000", unit_price="999999999999")
    silver_build(spark, shop.write(tmp_path / "overflowing"), warehouse.root)
    second_build = {
        row.table_name: row
        for row in gold_build(spark, warehouse.root, warehouse.root).collect()
    }
    assert (
        second_build["order_360"].row_count,
        second_build["order_360"].published,
    ) == (4, False)
    assert warehouse.gold.tables()["order_360"].count() == 3


def test_stage_gold_rejects_duplicate_keys_empty_orders_and_missing_tables(
    spark, sample_with_silver
):
    silver = Warehouse(spark, sample_with_silver).silver.tables()
    with pytest.raises(QualityError, match="repeated_keys_orders"):
        stage_gold(
            {**silver, "orders": silver["orders"].union(silver["orders"].limit(1))}
        )
    with pytest.raises(QualityError, match="no accepted orders"):
        stage_gold({**silver, "orders": silver["orders"].limit(0)})
    with pytest.raises(QualityError, match="lacks"):
        stage_gold({"orders": silver["orders"]})
