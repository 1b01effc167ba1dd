"""Reconcile record counts and monetary totals between layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.arithmetic import to_fixed_point, sum_money
from tillbook.gold.schema import MONEY
from tillbook.operators.frames import create_literal_df, project, summarize, union_all
from tillbook.quality.checks import compute_actuals
from tillbook.silver.rules import EVENT_TYPES, RULES
from tillbook.warehouse import open_bronze, open_tables

ALLOCATION_TOLERANCE = 0.0001


def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze, accepted, rejected, duplicate and late-arriving row counts per source.

    Bronze, accepted and rejected rows are counted independently, so a lost or duplicated record shows as a mismatch.
    """
    bronze = open_bronze(spark, data_dir)
    silver = open_tables(spark, data_dir).named([*RULES, "rejected_records"])
    sources = [
        {"source_entity": source, "late": 0 if source in EVENT_TYPES else None}
        for source in RULES
    ]
    dfs = [
        create_literal_df(spark, sources, "source_entity STRING, late INT"),
        project(silver["rejected_records"], "source_entity", "rejection_reason"),
    ]
    for source in RULES:
        late_expr = "CAST(is_late_arriving AS INT)" if source in EVENT_TYPES else "NULL"
        dfs.append(
            project(
                bronze.records(source, RULES[source].unique.key),
                source_entity=f"'{source}'",
                in_bronze="true",
            )
        )
        dfs.append(
            project(
                silver[source],
                source_entity=f"'{source}'",
                in_silver="true",
                late=late_expr,
            )
        )
    return summarize(
        union_all(dfs),
        "source_entity",
        bronze_rows="count(in_bronze)",
        accepted_rows="count(in_silver)",
        rejected_rows="count(rejection_reason)",
        duplicate_rows="count_if(startswith(rejection_reason, 'duplicate_'))",
        late_rows="sum(late)",
    )


def order_product_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose net revenue differs from the amount allocated to products, largest difference first.

    Allocation preserves totals, so these are the orders with revenue but no accepted line items.
    """
    orders, lines = open_tables(spark, data_dir).tables("order_360", "allocated_lines")
    allocated_revenue = summarize(
        lines, "order_id", allocated=f"sum({to_fixed_point('line_net_revenue')})"
    )
    comparison_df = project(
        orders.join(allocated_revenue, "order_id", "left"),
        *orders.columns,
        allocated="coalesce(allocated, 0)",
    )
    return project(
        comparison_df.filter(f"abs(net_revenue - allocated) > {ALLOCATION_TOLERANCE}"),
        "order_id",
        "gross_merchandise_value",
        "discount_amount",
        "shipping_revenue",
        "refunded_amount",
        "net_revenue",
        product_net_revenue=f"CAST(allocated AS {MONEY})",
        difference=f"CAST(net_revenue - allocated AS {MONEY})",
    ).orderBy(F.abs("difference").desc(), "order_id")


def gold_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten silver and gold control totals that match in pairs unless revenue was lost or double counted."""
    orders, refunds, order_360, product_daily, executive_kpis = open_tables(
        spark, data_dir
    ).tables(
        "orders", "refund_state", "order_360", "product_daily", "executive_kpis_daily"
    )
    totals = [
        compute_actuals(orders, silver_orders="count(*)"),
        compute_actuals(
            refunds.filter("current_status = 'REFUND_COMPLETED'"),
            completed_refund_amount=sum_money("amount"),
        ),
        compute_actuals(
            order_360,
            gold_order_360="count(*)",
            order_360_total_gmv=sum_money("gross_merchandise_value"),
            order_360_total_net_revenue=sum_money("net_revenue"),
            order_360_refunded_amount=sum_money("refunded_amount"),
            orders_with_lines_net_revenue=sum_money(
                "IF(item_count > 0, net_revenue, 0)"
            ),
        ),
        compute_actuals(
            product_daily,
            product_daily_total_gross=sum_money("gross_revenue"),
            product_daily_total_net_revenue=sum_money(to_fixed_point("net_revenue")),
        ),
        compute_actuals(
            executive_kpis, executive_total_net_revenue=sum_money("net_revenue")
        ),
    ]
    return union_all(totals).toDF("metric", "total")
