"""Quality gate reports for a data directory. All rows are returned, even when checks fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.gold.schema import GOLD_TABLES
from tillbook.plans.layers import get_or_build_silver
from tillbook.quality.gates import (
    run_bronze_checks,
    find_captured_cancellations,
    gold_checks,
    run_silver_checks,
)
from tillbook.warehouse import Warehouse, open_bronze, open_tables


def bronze_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether bronze is non-empty and has full lineage. In a batch run, a FAIL blocks the silver build."""
    return run_bronze_checks(open_bronze(spark, data_dir))


def silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality checks on stored silver. In a batch run, a FAIL blocks the gold build.

    If any stored silver table is missing, the layer is first built and written to the scratch directory.
    """
    silver = get_or_build_silver(
        spark, data_dir, Warehouse(spark, data_dir).silver, Warehouse(spark).silver
    )
    return run_silver_checks(silver, open_bronze(spark, data_dir))


def gold_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the gold tables can be published. In a batch run, a FAIL leaves stored gold unchanged."""
    tables = open_tables(spark, data_dir, is_gated=True)
    orders, *gold = tables.tables("orders", *GOLD_TABLES, reread=list(GOLD_TABLES))
    return gold_checks(dict(zip(GOLD_TABLES, gold)), orders)


def cancelled_but_captured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancelled orders that have a captured payment."""
    return find_captured_cancellations(
        *open_tables(spark, data_dir).tables("orders", "payment_events")
    )
