"""Load tables from a stored warehouse or derive them from a folder of bronze tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillbook.bronze.records import Bronze, BronzeEvidence, BronzeTables
from tillbook.gold.tables import GOLD_RECIPES, UNGATED_GOLD_RECIPES
from tillbook.plans.recipes import TableResolver
from tillbook.session import configure_session
from tillbook.silver.tables import build_silver_definitions
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.stored import AppendTable, Layer


class Warehouse:
    """Storage layers under one root folder, by default a scratch path that lasts for the application's lifetime."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = configure_session(spark)
        self.root = str(root or new_scratch_path(spark)).rstrip("/")
        self.bronze = AppendTable(spark, f"{self.root}/bronze")
        self.silver = Layer(spark, f"{self.root}/silver")
        self.gold = Layer(spark, f"{self.root}/gold")
        self.ops_folder = f"{self.root}/ops"


def derive_tables(
    bronze: Bronze,
    stored_tables: Mapping[str, DataFrame] | None = None,
    is_gated: bool = False,
) -> TableResolver:
    """Return a resolver that lazily derives silver and gold tables from ``bronze`` unless in ``stored_tables``.

    Numeric overflow yields null if a quality gate will check the result (``is_gated``), and raises otherwise.
    """
    gold_definitions = GOLD_RECIPES if is_gated else UNGATED_GOLD_RECIPES
    return TableResolver(
        bronze.spark,
        {**build_silver_definitions(bronze), **gold_definitions},
        stored_tables,
    )


def open_bronze(spark: SparkSession, data_dir: str) -> Bronze:
    """Open the warehouse bronze table in ``data_dir`` if it exists, otherwise the nine separate bronze tables."""
    bronze_table = Warehouse(spark, data_dir).bronze
    return (
        BronzeEvidence(bronze_table.read())
        if bronze_table.exists()
        else BronzeTables(spark, data_dir)
    )


def open_tables(
    spark: SparkSession, data_dir: str, is_gated: bool = False
) -> TableResolver:
    """Open the silver and gold tables published in ``data_dir``, deriving any missing ones from bronze."""
    warehouse = Warehouse(spark, data_dir)
    stored_tables = {**warehouse.silver.tables(), **warehouse.gold.tables()}
    return derive_tables(open_bronze(spark, data_dir), stored_tables, is_gated)
