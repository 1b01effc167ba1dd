"""Inventory valuation and days of cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.arithmetic import ratio
from tillbook.operators.frames import project, summarize
from tillbook.warehouse import open_tables

SALES_WINDOW_DAYS = 7

_GRAIN = ["product_id", "metric_date"]


def compute_stock_cover(snapshots: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute stock quantity, value and days of cover per product and day from each location's latest snapshot.

    Window partitions are bounded because a product has at most one snapshot per location and day.
    Sales are aggregated by day before being exploded across the rolling 7-day window.
    """
    max_epoch_day = (
        summarize(snapshots, day="coalesce(max(unix_date(snapshot_date)), 0)")
        .first()
        .day
    )
    next_snapshot_sql = "lead(snapshot_date) OVER (PARTITION BY product_id, location_id ORDER BY snapshot_date)"
    snapshot_intervals = project(
        snapshots,
        "*",
        until=f"coalesce({next_snapshot_sql} - 1, date_from_unix_date({max_epoch_day}))",
    )
    daily_stock = summarize(
        project(
            snapshot_intervals,
            "*",
            metric_date="explode(sequence(snapshot_date, until))",
        ),
        *_GRAIN,
        locations="count(*)",
        carried_locations="count_if(snapshot_date < metric_date)",
        available_quantity="sum(available_quantity)",
        stock_value="sum(available_quantity * unit_cost)",
    )
    daily_sales = summarize(
        lines, "product_id", "order_date", units="sum(double(quantity))"
    )
    exploded_sales = project(
        daily_sales,
        "*",
        metric_date=f"explode(sequence(order_date, order_date + {SALES_WINDOW_DAYS - 1}))",
    )
    rolling_sales = summarize(exploded_sales, *_GRAIN, units="sum(units)")
    return project(
        daily_stock.join(rolling_sales, _GRAIN, "left"),
        *daily_stock.columns,
        units_last_7_days="try_cast(coalesce(units, 0) AS BIGINT)",
        days_of_cover=ratio(f"{SALES_WINDOW_DAYS} * available_quantity", "units"),
    )


def inventory_value_and_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily stock quantity, value and days of cover per product, forward-filling missing snapshots."""
    tables = open_tables(spark, data_dir)
    return compute_stock_cover(
        *tables.tables(
            "inventory_snapshots", "dated_lines", reread=["inventory_snapshots"]
        )
    )
