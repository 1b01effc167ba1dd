"""Executive KPIs, with one row per day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.functions.arithmetic import rate, rounded_ratio
from tillbook.gold.schema import EXECUTIVE_KPIS_DAILY
from tillbook.operators.frames import project, summarize, union_all


def data_freshness(orders: DataFrame, *event_tables: DataFrame) -> DataFrame:
    """Return one row with the latest order update or event ingestion timestamp among accepted records."""
    timestamps = [project(orders, moment="updated_at_utc")]
    timestamps += [project(events, moment="ingested_at_utc") for events in event_tables]
    return summarize(union_all(timestamps), data_freshness_utc="max(moment)")


def stockout_rates(stock: DataFrame) -> DataFrame:
    """Compute the product count, out-of-stock count and stockout rate for each snapshot date."""
    return summarize(
        stock,
        "metric_date",
        counted_products="count(*)",
        stockout_products="count_if(stockout_flag)",
        stockout_rate=rate("count_if(stockout_flag)", "count(*)"),
    )


def executive_days(
    order_facts: DataFrame,
    customer_daily: DataFrame,
    stockouts: DataFrame,
    freshness: DataFrame,
) -> DataFrame:
    """Build the ``executive_kpis_daily`` table.

    The refund rate is refunded orders divided by captured orders, and can exceed 1 if uncaptured
    orders were refunded. Active customers include those with only returns or support contacts.
    """
    order_metrics = summarize(
        order_facts.withColumnRenamed("order_date", "metric_date"),
        "metric_date",
        total_orders="count(*)",
        gross_revenue="sum(gross_merchandise_value)",
        net_revenue="sum(net_revenue)",
        average_order_value=rounded_ratio("sum(net_revenue)", "count(*)", digits=2),
        refund_rate=rate(
            "count_if(has_completed_refund)",
            "count_if(payment_status = 'PAYMENT_CAPTURED')",
        ),
        return_rate=rate("count_if(return_status <> 'NO_RETURN')", "count(*)"),
    )
    customer_metrics = summarize(
        customer_daily,
        "metric_date",
        active_customers="count(*)",
        repeat_customer_rate=rate("count_if(repeat_customer_flag)", "count(*)"),
        support_contact_rate=rate("count_if(support_contacts > 0)", "count(*)"),
    )
    daily_metrics = order_metrics.join(customer_metrics, "metric_date", "left").join(
        stockouts, "metric_date", "left"
    )
    return EXECUTIVE_KPIS_DAILY.conform(
        daily_metrics.fillna(0, ["stockout_rate"]).withColumn(
            "data_freshness_utc", freshness.scalar()
        )
    )
