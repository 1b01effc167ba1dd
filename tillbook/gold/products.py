"""Daily product metrics, with one row per product and day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.functions.arithmetic import to_fixed_point
from tillbook.gold.orders import allocate_to_lines
from tillbook.gold.schema import PRODUCT_DAILY
from tillbook.operators.frames import project, summarize
from tillbook.operators.intervals import join_as_of

_GRAIN = list(PRODUCT_DAILY.key)


def daily_stock(snapshots: DataFrame) -> DataFrame:
    """Aggregate inventory across locations for each product and snapshot date."""
    return summarize(
        snapshots.withColumnRenamed("snapshot_date", "metric_date"),
        *_GRAIN,
        available_inventory=_sum_rounded_units("available_quantity"),
        reserved_inventory=_sum_rounded_units("reserved_quantity"),
        stockout_flag="sum(available_quantity) = 0",
    )


def _sum_rounded_units(quantity: str) -> str:
    # Stock is never negative. The epsilon prevents floating-point error from rounding an exact half down.
    return f"try_cast(floor(sum({quantity}) + 0.5D + 1e-10) AS INT)"


def with_active_category(
    df: DataFrame, categories: DataFrame, date_column: str
) -> DataFrame:
    """Add ``active_category``, the product's category as of 00:00 UTC on the row's date."""
    joined = join_as_of(
        df, categories, "product_id", date_column, ["category_name"], "category"
    )
    return project(joined, *df.columns, active_category="category.category_name")


def product_orders(
    items: DataFrame, order_360: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Aggregate allocated lines to one row per product and order, with the order's ``promotion_ids``.

    Promotions are joined to orders first, so the lines are shuffled by order only once.
    The array holds distinct IDs, so its size is bounded by the number of promotions in the reference data.
    """
    order_promotions = summarize(
        promotions, "order_id", promotion_ids="sort_array(collect_set(promotion_id))"
    )
    lines = allocate_to_lines(
        items, order_360.join(order_promotions, "order_id", "left"), "promotion_ids"
    )
    return summarize(
        lines.withColumnRenamed("order_date", "metric_date"),
        *_GRAIN,
        "order_id",
        "promotion_ids",
        units="sum(double(quantity))",
        gross="sum(line_gmv)",
        net=f"sum({to_fixed_point('line_net_revenue')})",
        refunded="sum(estimated_refunded_units)",
    )


def product_days(sold: DataFrame, stock: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the ``product_daily`` table from :func:`product_orders`, leaving ``net_revenue`` unrounded.

    Sales and stock are each pre-aggregated to the table's grain, then joined one-to-one.
    """
    by_promotion = sold.selectExpr(
        "*", "posexplode_outer(promotion_ids) AS (place, promotion_id)"
    )
    dedup_filter = "FILTER (WHERE coalesce(place, 0) = 0)"
    sales = summarize(
        by_promotion,
        *_GRAIN,
        **{
            column: f"sum({column}) {dedup_filter}"
            for column in ("units", "gross", "net")
        },
        orders=f"count(*) {dedup_filter}",
        refunded=f"bround(round(sum(refunded) {dedup_filter}, 6))",
        promotions="count(DISTINCT promotion_id)",
    )
    daily_metrics = project(
        sales.join(stock, _GRAIN, "full"),
        *stock.columns,
        units_sold="coalesce(units, 0)",
        order_count="coalesce(orders, 0)",
        gross_revenue="coalesce(gross, 0)",
        net_revenue="coalesce(net, 0)",
        refunded_units="coalesce(refunded, 0)",
        promotion_count="coalesce(promotions, 0)",
    )
    return PRODUCT_DAILY.conform(
        with_active_category(daily_metrics, categories, "metric_date"),
        net_revenue="DOUBLE",
    )
