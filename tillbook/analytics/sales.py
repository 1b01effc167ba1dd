"""Reports on orders, payments and promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.arithmetic import to_fixed_point, sum_money, ratio
from tillbook.gold.orders import BILLED_AMOUNT
from tillbook.gold.schema import MONEY
from tillbook.operators.frames import project, summarize
from tillbook.operators.joins import lookup_join
from tillbook.warehouse import open_tables


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, net revenue, average order value and refund rate per sales channel."""
    return summarize(
        open_tables(spark, data_dir).table("order_360"),
        "sales_channel",
        total_orders="count(*)",
        net_revenue=sum_money("net_revenue"),
        average_order_value=ratio("sum(net_revenue)", "count(*)"),
        refund_rate=ratio("count_if(refunded_amount > 0)", "count(*)"),
    )


def daily_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count, captured payments, refunds and net revenue, all attributed to the order date."""
    aggregations = {
        column: sum_money(column)
        for column in ("captured_payment_amount", "refunded_amount", "net_revenue")
    }
    return summarize(
        open_tables(spark, data_dir).table("order_360"),
        "order_date",
        total_orders="count(*)",
        **aggregations,
    )


def fully_refunded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose completed refunds equal or exceed their revenue."""
    orders = open_tables(spark, data_dir).table("order_360")
    return orders.filter("refunded_amount > 0 AND net_revenue <= 0").select(
        "order_id", "refunded_amount", "net_revenue"
    )


def payment_mismatch_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose billed, captured and refunded amounts do not reconcile, each with its most severe issue."""
    orders = open_tables(spark, data_dir).table("order_360")
    reconciliation = project(
        project(orders, "*", billed_amount=f"try_cast({BILLED_AMOUNT} AS {MONEY})"),
        "*",
        issue="""CASE
            WHEN refunded_amount > 0 AND captured_payment_amount = 0 THEN 'refund_without_capture'
            WHEN refunded_amount > captured_payment_amount THEN 'over_refunded'
            WHEN captured_payment_amount > billed_amount THEN 'over_captured'
            WHEN captured_payment_amount < billed_amount AND NOT order_status <=> 'CANCELLED' THEN 'under_captured'
        END""",
    )
    return reconciliation.filter("issue IS NOT NULL").select(
        "order_id",
        "issue",
        "order_status",
        "billed_amount",
        "captured_payment_amount",
        "refunded_amount",
    )


def promotion_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage, discounts and net revenue per promotion, splitting an order's revenue evenly across its promotions."""
    promotions, order_promotions, orders = open_tables(spark, data_dir).tables(
        "promotions", "order_promotions", "order_360"
    )
    daily_usage = summarize(
        lookup_join(
            order_promotions, orders.drop("discount_amount"), ["order_id"], "inner"
        ),
        "promotion_id",
        "order_date",
        orders="count(*)",
        firsts="count_if(first_order_flag)",
        discount="sum(discount_amount)",
        revenue=f"sum({to_fixed_point(ratio('net_revenue', 'promotion_count'))})",
    )
    return summarize(
        promotions.join(daily_usage, "promotion_id", "left"),
        "promotion_id",
        order_count="coalesce(sum(orders), 0)",
        first_orders="coalesce(sum(firsts), 0)",
        orders_outside_dates="coalesce(sum(orders) FILTER (WHERE order_date NOT BETWEEN start_date AND end_date), 0)",
        discount_amount=sum_money("discount"),
        shared_net_revenue="CAST(coalesce(sum(revenue), 0) AS DOUBLE)",
    )
