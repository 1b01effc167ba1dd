"""Order-level facts and the allocation of order amounts to line items."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.functions.arithmetic import ratio
from tillbook.gold.schema import MONEY, ORDER_360
from tillbook.operators.frames import project, summarize
from tillbook.operators.joins import lookup_join

BILLED_AMOUNT = "gross_merchandise_value - discount_amount + shipping_revenue"
NET_REVENUE = f"{BILLED_AMOUNT} - refunded_amount"


def flag_first_orders(orders: DataFrame) -> DataFrame:
    """Add ``first_order_flag``, which is true for each customer's earliest order, including ties.

    Including the timestamp in the join key avoids partition skew from high-volume customers.
    """
    first_orders = summarize(
        orders, "customer_id", ordered_at_utc="min(ordered_at_utc)", is_first="true"
    )
    joined = lookup_join(orders, first_orders, ["customer_id", "ordered_at_utc"])
    return project(joined, *orders.columns, first_order_flag="is_first IS NOT NULL")


def order_facts(
    flagged_orders: DataFrame,
    items: DataFrame,
    promotions: DataFrame,
    payment_state: DataFrame,
    refund_state: DataFrame,
    return_state: DataFrame,
) -> DataFrame:
    """Build the ``order_360`` columns, followed by ``ordered_at_utc`` and ``has_completed_refund``.

    Each child table is pre-aggregated to one row per order to avoid join fan-out between lines,
    promotions and payments. All joins are one-to-one on the same key, so each input is shuffled
    once, there is no skew, and Catalyst eliminates joins whose columns are not selected.
    """
    order_aggregates = (
        summarize(
            items,
            "order_id",
            lines_value="sum(quantity * unit_price)",
            lines_discount="sum(item_discount_amount)",
            lines="count(*)",
            units="try_sum(quantity)",
        ),
        summarize(
            promotions,
            "order_id",
            promotions_discount="sum(discount_amount)",
            promotions="count(*)",
        ),
        summarize(
            payment_state,
            "order_id",
            captured="sum(amount) FILTER (WHERE current_status = 'PAYMENT_CAPTURED')",
            is_authorized="bool_or(current_status = 'PAYMENT_AUTHORIZED')",
        ),
        summarize(
            refund_state.filter("current_status = 'REFUND_COMPLETED'"),
            "order_id",
            refunded="sum(amount)",
        ),
        summarize(
            return_state,
            "order_id",
            last_return="max_by(current_status, struct(status_occurred_at_utc, status_event_id))",
        ),
    )
    joined = flagged_orders
    for aggregate in order_aggregates:
        joined = joined.join(aggregate, "order_id", "left")

    order_metrics = project(
        joined,
        "order_id",
        "customer_id",
        "sales_channel",
        "store_id",
        "shipping_revenue",
        "ordered_at_utc",
        "first_order_flag",
        order_date="to_date(ordered_at_utc)",
        gross_merchandise_value="coalesce(lines_value, 0)",
        discount_amount="coalesce(lines_discount, 0) + coalesce(promotions_discount, 0)",
        captured_payment_amount="coalesce(captured, 0)",
        refunded_amount="coalesce(refunded, 0)",
        item_count="coalesce(lines, 0)",
        unit_quantity="IF(lines IS NULL, 0, units)",
        order_status="status",
        payment_status="""CASE
            WHEN captured IS NOT NULL THEN 'PAYMENT_CAPTURED'
            WHEN is_authorized THEN 'PAYMENT_AUTHORIZED'
            WHEN NOT is_authorized THEN 'PAYMENT_FAILED'
            ELSE 'NO_PAYMENT'
        END""",
        return_status="coalesce(last_return, 'NO_RETURN')",
        promotion_count="coalesce(promotions, 0)",
        has_completed_refund="refunded IS NOT NULL",
    )
    with_net_revenue = project(order_metrics, "*", net_revenue=NET_REVENUE)
    return ORDER_360.conform(
        with_net_revenue, ordered_at_utc="TIMESTAMP", has_completed_refund="BOOLEAN"
    )


def dated_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Enrich order lines with the customer, channel and date of their order."""
    headers = project(
        orders,
        "order_id",
        "customer_id",
        "sales_channel",
        order_date="to_date(ordered_at_utc)",
    )
    lines = items.select(
        "order_id", "product_id", "quantity", "unit_price", "item_discount_amount"
    )
    return lookup_join(lines, headers, ["order_id"], "inner")


def allocate_to_lines(items: DataFrame, order_360: DataFrame, *kept: str) -> DataFrame:
    """Allocate each order's discount, shipping, refunds and net revenue to its lines, pro rata by value.

    Zero-value orders are split equally across their lines. Amounts are unrounded to preserve totals.
    ``kept`` lists additional order columns to pass through to the output.
    """
    joined = lookup_join(items, order_360, ["order_id"], "inner")
    with_shares = project(
        joined,
        "*",
        gmv_share=f"coalesce({ratio('quantity * unit_price', 'gross_merchandise_value')}, 1 / item_count)",
        refund_ratio=f"IF({BILLED_AMOUNT} > 0, least({ratio('refunded_amount', BILLED_AMOUNT)}, 1), 0)",
    )
    return project(
        with_shares,
        "order_item_id",
        "order_id",
        "product_id",
        "order_date",
        "quantity",
        *kept,
        line_gmv=f"try_cast(quantity * unit_price AS {MONEY})",
        gmv_share="gmv_share",
        allocated_discount="gmv_share * discount_amount",
        allocated_shipping="gmv_share * shipping_revenue",
        allocated_refund="gmv_share * refunded_amount",
        line_net_revenue="gmv_share * net_revenue",
        estimated_refunded_units="quantity * refund_ratio",
    )
