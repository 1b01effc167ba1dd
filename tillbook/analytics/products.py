"""Reports on products, categories and stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillbook.functions.arithmetic import to_fixed_point, sum_money, ratio
from tillbook.gold.products import with_active_category
from tillbook.operators.frames import project, summarize, union_all
from tillbook.operators.ranking import top_n_rows
from tillbook.warehouse import open_tables


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gross revenue, net revenue and refunds by product category as of the sale date.

    ``refund_amount`` is gross minus net revenue: it includes discounts and is reduced by shipping.
    """
    net_revenue_sql = f"sum({to_fixed_point('net_revenue')})"
    return summarize(
        open_tables(spark, data_dir).table("product_daily"),
        "active_category",
        gross_revenue=sum_money("gross_revenue"),
        net_revenue=f"CAST({net_revenue_sql} AS DOUBLE)",
        refund_amount=f"CAST(sum(gross_revenue) - {net_revenue_sql} AS DOUBLE)",
    )


def top_products_by_units(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the top products by units sold, breaking ties by product ID. Stocked but unsold products have 0 units."""
    items, snapshots = open_tables(spark, data_dir).tables(
        "order_items", "inventory_snapshots"
    )
    totals = summarize(
        union_all(
            [
                items.select("product_id", "quantity", "unit_price"),
                snapshots.select("product_id"),
            ]
        ),
        "product_id",
        units_sold="coalesce(sum(quantity), 0)",
        gross_revenue=sum_money("quantity * unit_price"),
    )
    return top_n_rows(totals, [desc("units_sold"), "product_id"], count)


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order return rate by category and channel. An order counts once in each of its categories."""
    lines, categories, returns = open_tables(spark, data_dir).tables(
        "dated_lines",
        "product_categories",
        "return_state",
        reread=["product_categories"],
    )
    orders = with_active_category(lines, categories, "order_date").select(
        "active_category", "sales_channel", "order_id"
    )
    return_counts = summarize(returns, "order_id", returns="count(*)")
    return summarize(
        orders.distinct().join(return_counts, "order_id", "left"),
        "active_category",
        "sales_channel",
        order_count="count(*)",
        returned_orders="count(returns)",
        return_rate=ratio("count(returns)", "count(*)"),
    )


def stockout_product_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product-days with no stock available at any reporting location. A missing snapshot is not a stockout."""
    daily_stock, categories = open_tables(spark, data_dir).tables(
        "daily_stock", "product_categories", reread=["product_categories"]
    )
    stockouts = with_active_category(
        daily_stock.filter("stockout_flag"), categories, "metric_date"
    )
    return stockouts.select(
        "product_id", "metric_date", "active_category", "reserved_inventory"
    )


def daily_stockout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily stockout rate among products with a snapshot, including snapshot dates without orders."""
    return open_tables(spark, data_dir).table("stockout_rates")


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive stockout days per product, and whether a restock or missing snapshot ended each.

    Window partitions are bounded because each product has at most one row per day.
    """
    window_sql = "OVER (PARTITION BY product_id ORDER BY metric_date)"
    daily_stock = project(
        open_tables(spark, data_dir).table("daily_stock"),
        "*",
        next_count=f"lead(metric_date) {window_sql}",
    )
    # Gaps and islands: date minus row number is constant across consecutive stockout days.
    stockouts = project(
        daily_stock.filter("stockout_flag"),
        "*",
        spell=f"unix_date(metric_date) - row_number() {window_sql}",
    )
    return summarize(
        stockouts,
        "product_id",
        "spell",
        start_date="min(metric_date)",
        end_date="max(metric_date)",
        spell_days="CAST(count(*) AS INT)",
        ended_by="IF(max(next_count) = max(metric_date) + 1, 'restocked', 'no_snapshot')",
    ).drop("spell")
