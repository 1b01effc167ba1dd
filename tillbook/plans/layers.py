"""Full rebuilds of the silver and gold layers. Readers see the old tables until all new ones are published."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillbook.bronze.records import Bronze
from tillbook.functions.arithmetic import sum_money
from tillbook.functions.parsing import quoted
from tillbook.gold.schema import GOLD_TABLES
from tillbook.gold.tables import GOLD_INPUTS, GOLD_RECIPES
from tillbook.operators.frames import project, summarize, union_all
from tillbook.plans.recipes import TableDefinition, TableResolver
from tillbook.quality.checks import QualityError, enforce_quality_gate
from tillbook.quality.gates import (
    gold_checks,
    run_join_key_checks,
    read_back_checks,
    require_tables,
)
from tillbook.session import run_in_parallel
from tillbook.silver.rules import RULES
from tillbook.silver.tables import (
    SILVER_TABLES,
    get_survivors_table_name,
    build_silver_definitions,
)
from tillbook.sources.stored import Layer
from tillbook.warehouse import Warehouse, open_bronze

_LOG = logging.getLogger(__name__)


def publish_silver(
    bronze: Bronze, layer: Layer, names: Sequence[str] = SILVER_TABLES
) -> dict[str, DataFrame]:
    """Rebuild the named silver tables (all by default) from all bronze data and return the published tables.

    Each source's deduplication survivors are written once, partitioned by ``is_accepted``. The accepted
    partition is the silver table, and both partitions together determine which records are quarantined.
    """
    staging_dir = layer.new_folder()
    write_paths = {}
    table_paths = {}
    for name in names:
        is_survivor_partition = name in RULES and not RULES[name].history_of
        write_paths[
            get_survivors_table_name(name) if is_survivor_partition else name
        ] = f"{staging_dir}/{name}"
        table_paths[name] = (
            f"{staging_dir}/{name}/is_accepted=true"
            if is_survivor_partition
            else f"{staging_dir}/{name}"
        )

    tables = TableResolver(bronze.spark, build_silver_definitions(bronze)).tables(
        *names, store=write_paths
    )
    layer.publish(
        {name: (table_paths[name], df.schema) for name, df in zip(names, tables)}
    )
    return layer.tables()


def rebuild_silver(bronze: Bronze, layer: Layer) -> dict[str, DataFrame]:
    """Rebuild the whole silver layer. Raise if bronze is empty, to avoid overwriting good tables."""
    if all(table.isEmpty() for table in bronze.tables()):
        raise QualityError(
            "Bronze holds no records, so there is nothing to build silver from"
        )
    return publish_silver(bronze, layer)


def get_or_build_silver(
    spark: SparkSession,
    data_dir: str,
    stored: Layer,
    spare: Layer,
    names: Sequence[str] = SILVER_TABLES,
) -> dict[str, DataFrame]:
    """Return the ``stored`` tables if they include all ``names``; otherwise build the named tables in ``spare``."""
    tables = stored.tables()
    return (
        tables
        if tables.keys() >= set(names)
        else publish_silver(open_bronze(spark, data_dir), spare, names)
    )


@dataclass(frozen=True)
class StagedGold:
    """The five gold tables, written to a staging ``folder`` in ``layer`` and not yet visible to readers."""

    layer: Layer
    folder: str
    tables: Mapping[str, DataFrame]
    built_rows: Mapping[str, int]
    silver_orders: DataFrame
    run_id: str


def stage_gold(
    silver: Mapping[str, DataFrame],
    run_id: str | None = None,
    layer: Layer | None = None,
) -> StagedGold:
    """Build and stage gold from stored silver. ``run_id`` defaults to the most common run id among the orders.

    Each table is written once, range-partitioned by date and key, so single-day queries can skip other files.
    """
    require_tables("silver", silver, GOLD_INPUTS)
    orders = silver["orders"]
    most_common_run_id = summarize(orders, run_id="mode(run_id, true)").first().run_id
    if most_common_run_id is None:
        raise QualityError(
            "Silver holds no accepted orders, so there is nothing to build gold from"
        )
    enforce_quality_gate("The join key check", run_join_key_checks(silver))

    run_id, layer = (
        run_id or most_common_run_id,
        layer or Warehouse(orders.sparkSession).gold,
    )
    folder = layer.new_folder()
    observations = {name: Observation() for name in GOLD_TABLES}

    def write(name: str, df: DataFrame) -> DataFrame:
        table = GOLD_TABLES[name]
        sort_columns = list(dict.fromkeys([table.date_column, *table.key]))
        output_df = project(table.conform(df), "*", run_id=quoted(run_id))
        sorted_df = output_df.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        return layer.write(
            sorted_df.observe(observations[name], count("*").alias("rows")),
            folder,
            name,
        )

    writers = {
        f"written_{name}": TableDefinition(
            partial(write, name), (name,), writes_itself=True
        )
        for name in GOLD_TABLES
    }
    kpi_definition = GOLD_RECIPES["executive_kpis_daily"]
    kpi_inputs = tuple(
        f"written_{name}" if name in GOLD_TABLES else name
        for name in kpi_definition.inputs
    )
    definitions = {
        **GOLD_RECIPES,
        **writers,
        "executive_kpis_daily": replace(kpi_definition, inputs=kpi_inputs),
    }
    staged = dict(
        zip(
            GOLD_TABLES,
            TableResolver(orders.sparkSession, definitions, silver).tables(*writers),
        )
    )
    return StagedGold(
        layer,
        folder,
        staged,
        {name: observations[name].get["rows"] for name in staged},
        orders,
        run_id,
    )


def publish_gold(staged: StagedGold) -> dict[str, DataFrame]:
    """Validate, publish and return the staged gold tables. If a check fails, raise without publishing."""
    gates = {
        "The gold quality gate": partial(
            gold_checks, staged.tables, staged.silver_orders
        ),
        "The read-back of gold": partial(
            read_back_checks, staged.tables, staged.built_rows
        ),
    }
    run_in_parallel(
        staged.layer.spark,
        lambda gate_name: enforce_quality_gate(gate_name, gates[gate_name]()),
        gates,
    )
    staged.layer.publish(
        {
            name: (f"{staged.folder}/{name}", df.schema)
            for name, df in staged.tables.items()
        }
    )
    return staged.layer.tables()


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty tables."""
    spark = next(iter(tables.values())).sparkSession
    names_df = spark.range(1).selectExpr(
        f"explode(array({', '.join(map(quoted, tables))})) AS table_name"
    )
    tagged_dfs = (
        project(table, table_name=quoted(name), is_row="true")
        for name, table in tables.items()
    )
    return summarize(
        union_all([names_df, *tagged_dfs]), "table_name", row_count="count(is_row)"
    )


def silver_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and publish all 25 silver tables from the bronze data in ``data_dir`` and return their row counts."""
    return count_table_rows(
        rebuild_silver(
            open_bronze(spark, data_dir), Warehouse(spark, warehouse_dir).silver
        )
    )


def gold_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild, validate and publish the five gold tables; return their row counts, date ranges and gross revenue.

    Gold reads only stored silver. If any input is missing, the inputs are first built from bronze in ``data_dir``.
    If a check fails, ``published`` is false and the metrics describe the unpublished staged tables.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    silver = get_or_build_silver(
        spark, data_dir, warehouse.silver, warehouse.silver, GOLD_INPUTS
    )
    staged = stage_gold(silver, layer=warehouse.gold)
    try:
        tables, published = publish_gold(staged), "true"
    except QualityError as error:
        _LOG.error("Gold was not published: %s", error)
        tables, published = staged.tables, "false"
    return union_all(
        summarize(
            tables[name],
            table_name=quoted(name),
            row_count="count(*)",
            first_date=f"min({table.date_column})",
            last_date=f"max({table.date_column})",
            gross_revenue=sum_money(table.gross_column),
            run_id=quoted(staged.run_id),
            published=published,
        )
        for name, table in GOLD_TABLES.items()
    )
