"""Queries that read each gold table from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.warehouse import open_tables


def _read_gold_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return open_tables(spark, data_dir).table(name).drop("run_id")


def order_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per accepted order with its value, discounts, payments, refunds and return status."""
    return _read_gold_table(spark, data_dir, "order_360")


def customer_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily orders, revenue, refunds, returns and tickets per customer, with new and repeat flags."""
    return _read_gold_table(spark, data_dir, "customer_daily")


def order_line_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with the order's discounts, shipping and refunds allocated pro rata by value."""
    return _read_gold_table(spark, data_dir, "allocated_lines").drop("quantity")


def product_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales, allocated revenue and inventory per product, with its category as of that day."""
    return _read_gold_table(spark, data_dir, "product_daily")


def channel_campaign_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, attributed orders and revenue, ROAS and conversion rate per day, channel and campaign."""
    return _read_gold_table(spark, data_dir, "channel_campaign_daily")


def executive_kpis_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return executive KPIs for each day with orders, along with the data freshness timestamp."""
    return _read_gold_table(spark, data_dir, "executive_kpis_daily")
