"""Data quality checks between layers. Each gate returns a report; ``enforce_quality_gate`` fails the run."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tillbook.bronze.records import Bronze
from tillbook.functions.parsing import quoted
from tillbook.gold.orders import NET_REVENUE
from tillbook.gold.schema import GOLD_TABLES
from tillbook.operators.counting import count_duplicate_ids
from tillbook.operators.frames import project, summarize, union_all
from tillbook.quality.checks import (
    QualityError,
    compute_expected,
    compute_actuals,
    duplicate_count_expr,
    build_check_report,
)
from tillbook.silver.rules import EVENT_ENTITY_KEYS, EVENT_TYPES, RULES
from tillbook.silver.states import STATE_TABLES
from tillbook.silver.tables import SILVER_TABLES
from tillbook.sources.inputs import LINEAGE_COLUMNS

_NULL_LINEAGE_COUNT = (
    f"count_if({' OR '.join(f'{column} IS NULL' for column in LINEAGE_COLUMNS)})"
)

# Keys that must be unique in the silver tables that gold aggregates or joins.
_JOIN_KEYS = {
    **{
        source: RULES[source].unique.key
        for source in (
            "orders",
            "order_items",
            "order_promotions",
            "inventory_snapshots",
            "campaign_spend",
        )
    },
    **{
        state: (EVENT_ENTITY_KEYS[STATE_TABLES[state]],)
        for state in ("payment_state", "refund_state", "return_state")
    },
}


def run_bronze_checks(bronze: Bronze) -> DataFrame:
    """Check that bronze is non-empty, every record has source lineage, and record IDs are unique."""
    lineage_columns = ("run_id", "source_file", "source_row_number", "raw_payload")
    records = union_all(
        project(
            table,
            "raw_record_id",
            **{
                f"no_{name}": f"{name} IS NULL"
                for name in lineage_columns
                if name in table.columns
            },
        )
        for table in bronze.tables()
    )
    completeness = compute_actuals(
        records,
        has_records="count(*)",
        **{f"null_{name}": f"count_if(no_{name})" for name in lineage_columns},
    )
    uniqueness = compute_actuals(
        count_duplicate_ids(records, "raw_record_id"),
        duplicate_raw_record_id="sum(surplus)",
    )
    metrics = union_all([completeness, uniqueness])
    pass_condition = "IF(check_name = 'has_records', actual > 0, actual = 0)"
    return project(
        metrics,
        "check_name",
        actual="CAST(actual AS BIGINT)",
        status=f"IF({pass_condition}, 'PASS', 'FAIL')",
    )


def require_tables(
    layer: str, tables: Mapping[str, DataFrame], names: Iterable[str]
) -> None:
    """Raise :class:`QualityError` if any of the named tables is missing from the stored layer."""
    missing = [name for name in names if name not in tables]
    if missing:
        raise QualityError(f"The stored {layer} layer lacks {', '.join(missing)}")


def find_captured_cancellations(
    orders: DataFrame, payment_events: DataFrame
) -> DataFrame:
    """Return cancelled orders that have payment captures, with the capture count. Includes reversed captures."""
    captures = summarize(
        payment_events.filter("event_type = 'PAYMENT_CAPTURED'"),
        "order_id",
        capture_events="count(*)",
    )
    cancelled_orders = orders.filter("status = 'CANCELLED'").select(
        "order_id", "ordered_at_utc", "updated_at_utc"
    )
    return cancelled_orders.join(captures, "order_id")


def run_silver_checks(silver: Mapping[str, DataFrame], bronze: Bronze) -> DataFrame:
    """Check silver's key uniqueness, quantities, referential integrity, lineage and row count against bronze."""
    require_tables("silver", silver, SILVER_TABLES)
    checks_by_table = {
        source: {f"duplicate_{source}": duplicate_count_expr(RULES[source].unique.key)}
        for source in ("orders", "order_items", *EVENT_TYPES)
    }
    checks_by_table["order_items"]["non_positive_quantity"] = "count_if(quantity <= 0)"
    accepted_records = union_all(
        silver[source].selectExpr(*LINEAGE_COLUMNS) for source in RULES
    )
    expected_snapshots = union_all(
        [
            project(silver["inventory_snapshots"], is_counted="true"),
            project(silver["missing_inventory_snapshots"], is_counted="false"),
        ]
    )
    metrics = [
        *(
            compute_actuals(silver[source], **checks)
            for source, checks in checks_by_table.items()
        ),
        _count_orphans(
            "orphan_order_customer",
            silver["orders"],
            silver["customers"],
            "customer_id",
        ),
        _count_orphans(
            "orphan_item_order", silver["order_items"], silver["orders"], "order_id"
        ),
        _count_orphans(
            "orphan_item_product",
            silver["order_items"],
            silver["products"],
            "product_id",
        ),
        compute_actuals(
            accepted_records,
            null_lineage=_NULL_LINEAGE_COUNT,
            bronze_reconciliation="count(*)",
        ),
        compute_actuals(silver["rejected_records"], bronze_reconciliation="count(*)"),
        compute_expected(
            union_all(table.select("run_id") for table in bronze.tables()),
            bronze_reconciliation="count(*)",
        ),
        compute_actuals(
            find_captured_cancellations(silver["orders"], silver["payment_events"]),
            cancelled_but_captured="count(*)",
        ),
        compute_actuals(
            expected_snapshots,
            missing_inventory_snapshots="count_if(NOT is_counted)",
            inventory_completeness="try_divide(CAST(100 * count_if(is_counted) AS DECIMAL(20,0)), count(*))",
        ),
    ]
    return build_check_report(
        metrics,
        informative=(
            "missing_inventory_snapshots",
            "cancelled_but_captured",
            "inventory_completeness",
        ),
    )


def _count_orphans(
    check_name: str, child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Count child rows with no matching parent, pre-aggregating by key to avoid join skew."""
    orphan_counts = (
        child_df.groupBy(join_key)
        .count()
        .join(parent_df.select(join_key), join_key, "left_anti")
    )
    return compute_actuals(orphan_counts, **{check_name: "coalesce(sum(count), 0)"})


def run_join_key_checks(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Check silver for duplicate keys that would cause join fan-out or double counting in gold."""
    return build_check_report(
        compute_actuals(
            silver[name],
            **{
                f"repeated_keys_{name}": duplicate_count_expr(
                    [f"struct({', '.join(key)})"]
                )
            },
        )
        for name, key in _JOIN_KEYS.items()
    )


def _null_count_expr(table: str) -> str:
    """Return a SQL aggregate that counts nulls across a gold table's required columns."""
    return " + ".join(
        f"count_if({column} IS NULL)" for column in GOLD_TABLES[table].mandatory
    )


def gold_checks(gold: Mapping[str, DataFrame], silver_orders: DataFrame) -> DataFrame:
    """Check gold's grain uniqueness and required columns, and reconcile order counts and revenue."""
    checks_by_table = {
        name: {f"grain_{name}": duplicate_count_expr(table.key)}
        for name, table in GOLD_TABLES.items()
    }
    for name in (
        "order_360",
        "customer_daily",
        "channel_campaign_daily",
        "executive_kpis_daily",
    ):
        checks_by_table[name][f"nulls_{name}"] = _null_count_expr(name)
    checks_by_table["order_360"]["order_count"] = "count(*)"
    checks_by_table["order_360"][
        "net_revenue_formula"
    ] = f"coalesce(max(abs(net_revenue - ({NET_REVENUE}))), 0)"
    signed_totals = union_all(
        [
            project(
                gold["executive_kpis_daily"],
                orders="total_orders",
                revenue="net_revenue",
            ),
            project(gold["order_360"], orders="-1", revenue="-net_revenue"),
        ]
    )
    return build_check_report(
        [
            *(
                compute_actuals(gold[name], **checks)
                for name, checks in checks_by_table.items()
            ),
            compute_expected(silver_orders, order_count="count(*)"),
            compute_actuals(
                signed_totals,
                executive_orders="abs(coalesce(sum(orders), 0))",
                executive_net_revenue="abs(coalesce(sum(revenue), 0))",
            ),
        ]
    )


def read_back_checks(
    written: Mapping[str, DataFrame], built_rows: Mapping[str, int]
) -> DataFrame:
    """Check that each written gold table has the expected row count and no nulls in required columns."""
    return build_check_report(
        compute_actuals(
            df,
            **{
                f"lost_rows_{name}": f"{built_rows[name]} - count(*)",
                f"nulls_{name}": _null_count_expr(name),
            },
        )
        for name, df in written.items()
    )


def run_published_gold_checks(
    gold: Mapping[str, DataFrame], silver_orders: DataFrame, run_id: str
) -> DataFrame:
    """Check that published gold has unique grains, only this run's ID, and the same order count as silver.

    The INFO rows report the row counts of the gold tables and of silver orders.
    """
    require_tables("gold", gold, GOLD_TABLES)
    checks_by_table = {
        name: {
            f"gold_{name}": "count(*)",
            f"grain_{name}": duplicate_count_expr(table.key),
            "rows_of_other_runs": f"count_if(run_id IS DISTINCT FROM {quoted(run_id)})",
        }
        for name, table in GOLD_TABLES.items()
    }
    checks_by_table["order_360"]["surplus_orders"] = "count(*)"
    metrics = [
        compute_actuals(gold[name], **checks)
        for name, checks in checks_by_table.items()
    ]
    metrics.append(
        compute_actuals(
            silver_orders, silver_orders="count(*)", surplus_orders="-count(*)"
        )
    )
    return build_check_report(
        metrics,
        informative=["silver_orders", *(f"gold_{name}" for name in GOLD_TABLES)],
    )
