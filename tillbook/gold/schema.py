"""The fixed grain, key and columns of the five gold tables, on which questions and reports rely."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillbook.operators.frames import project

MONEY = "DECIMAL(14,2)"
RATE = "DECIMAL(14,4)"


@dataclass(frozen=True)
class GoldTable:
    """The published schema of a gold table. Columns not listed in ``optional`` must be non-null."""

    grain: str
    key: tuple[str, ...]
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    date_column: str = "metric_date"
    gross_column: str = "gross_revenue"

    @property
    def mandatory(self) -> list[str]:
        return [column for column in self.columns if column not in self.optional]

    def conform(self, df: DataFrame, **type_overrides: str) -> DataFrame:
        """Select and cast the table's columns. ``type_overrides`` can change their types or add columns.

        A value that overflows its type becomes null, which blocks publication instead of truncating it.
        """
        column_types = {**self.columns, **type_overrides}
        return project(
            df,
            **{
                column: f"try_cast({column} AS {dtype})"
                for column, dtype in column_types.items()
            },
        )

    def insist(self, conformed: DataFrame) -> DataFrame:
        """Add checks that raise an error on reading a mandatory amount or count that overflowed its type."""
        measures = [
            column
            for column in self.mandatory
            if self.columns[column] in (MONEY, "INT")
        ]
        key_sql = ", ".join(f"string({column})" for column in self.key)
        error_sql = f"raise_error(concat_ws(' ', 'A figure is too large for gold at', {key_sql}))"
        exprs = {
            name: f"coalesce({name}, {error_sql})" if name in measures else name
            for name in conformed.columns
        }
        return project(conformed, **exprs)


ORDER_360 = GoldTable(
    grain="one accepted order",
    key=("order_id",),
    columns={
        "order_id": "STRING",
        "customer_id": "STRING",
        "order_date": "DATE",
        "sales_channel": "STRING",
        "store_id": "STRING",
        "gross_merchandise_value": MONEY,
        "discount_amount": MONEY,
        "shipping_revenue": MONEY,
        "captured_payment_amount": MONEY,
        "refunded_amount": MONEY,
        "net_revenue": MONEY,
        "item_count": "INT",
        "unit_quantity": "INT",
        "order_status": "STRING",
        "payment_status": "STRING",
        "return_status": "STRING",
        "promotion_count": "INT",
        "first_order_flag": "BOOLEAN",
    },
    optional=("store_id",),
    date_column="order_date",
    gross_column="gross_merchandise_value",
)

CUSTOMER_DAILY = GoldTable(
    grain="one customer on one day with an order, refund, return or new ticket",
    key=("customer_id", "metric_date"),
    columns={
        "customer_id": "STRING",
        "metric_date": "DATE",
        "order_count": "INT",
        "unit_quantity": "INT",
        "gross_revenue": MONEY,
        "net_revenue": MONEY,
        "refund_amount": MONEY,
        "return_count": "INT",
        "support_contacts": "INT",
        "active_channel": "STRING",
        "new_customer_flag": "BOOLEAN",
        "repeat_customer_flag": "BOOLEAN",
    },
    optional=("active_channel",),
)

PRODUCT_DAILY = GoldTable(
    grain="one product on one day with a sale or a stock count",
    key=("product_id", "metric_date"),
    columns={
        "product_id": "STRING",
        "metric_date": "DATE",
        "active_category": "STRING",
        "units_sold": "INT",
        "order_count": "INT",
        "gross_revenue": MONEY,
        "net_revenue": MONEY,
        "refunded_units": "INT",
        "available_inventory": "INT",
        "reserved_inventory": "INT",
        "stockout_flag": "BOOLEAN",
        "promotion_count": "INT",
    },
    optional=(
        "active_category",
        "available_inventory",
        "reserved_inventory",
        "stockout_flag",
    ),
)

CHANNEL_CAMPAIGN_DAILY = GoldTable(
    grain="one campaign in one channel on one day with spend or visits",
    key=("metric_date", "sales_channel", "campaign_id"),
    columns={
        "metric_date": "DATE",
        "sales_channel": "STRING",
        "campaign_id": "STRING",
        "campaign_spend": MONEY,
        "attributed_orders": "INT",
        "attributed_customers": "INT",
        "gross_revenue": MONEY,
        "net_revenue": MONEY,
        "refunds": MONEY,
        "roas": RATE,
        "conversion_rate": RATE,
    },
    optional=("roas", "conversion_rate"),
)

EXECUTIVE_KPIS_DAILY = GoldTable(
    grain="one day with orders",
    key=("metric_date",),
    columns={
        "metric_date": "DATE",
        "total_orders": "INT",
        "gross_revenue": MONEY,
        "net_revenue": MONEY,
        "average_order_value": MONEY,
        "refund_rate": RATE,
        "return_rate": RATE,
        "repeat_customer_rate": RATE,
        "stockout_rate": RATE,
        "active_customers": "INT",
        "support_contact_rate": RATE,
        "data_freshness_utc": "TIMESTAMP",
    },
)

GOLD_TABLES = {
    "order_360": ORDER_360,
    "customer_daily": CUSTOMER_DAILY,
    "product_daily": PRODUCT_DAILY,
    "channel_campaign_daily": CHANNEL_CAMPAIGN_DAILY,
    "executive_kpis_daily": EXECUTIVE_KPIS_DAILY,
}
