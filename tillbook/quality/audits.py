"""Data audits covering raw join keys, gold order lineage, and late or out-of-order events."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.parsing import trim_whitespace
from tillbook.operators.frames import project, summarize, union_all
from tillbook.operators.joins import lookup_join
from tillbook.operators.running import add_running_aggregates
from tillbook.silver.rules import EVENT_ENTITY_KEYS
from tillbook.silver.states import STATE_TABLES
from tillbook.sources.inputs import LINEAGE_COLUMNS, read_input
from tillbook.warehouse import open_tables

# Raw tables that reference orders, mapped to their foreign key column.
_ORDER_FOREIGN_KEYS = {
    "raw_order_items": "order_id",
    "raw_order_promotions": "order_id",
    "raw_order_events": "payload.order_id",
    "raw_web_events": "order_id",
}

# Silver tables that contribute to an order's metrics.
_ORDER_LINEAGE_TABLES = (
    "orders",
    "order_items",
    "order_promotions",
    "payment_state",
    "refund_state",
    "return_state",
)


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw child table's orphan rows and its join fan-out against orders, before any cleaning.

    The joins are never executed. Rows are counted per order id in one pass, and the counts are multiplied.
    """
    key_columns = {"raw_orders": "order_id", **_ORDER_FOREIGN_KEYS}
    keys = union_all(
        project(
            read_input(spark, data_dir, table),
            order_id=trim_whitespace(column),
            table_name=f"'{table}'",
        )
        for table, column in key_columns.items()
    )
    counts = summarize(
        keys,
        "order_id",
        **{table: f"count_if(table_name = '{table}')" for table in key_columns},
    )
    child_counts = project(
        counts, "*", parents="IF(order_id IS NULL, 0, raw_orders)"
    ).unpivot(
        ["order_id", "parents"], list(_ORDER_FOREIGN_KEYS), "child_table", "children"
    )
    child_table_names = spark.range(1).selectExpr(
        f"explode(array{tuple(_ORDER_FOREIGN_KEYS)}) AS child_table"
    )

    def child_count_expr(condition: str) -> str:
        return f"coalesce(sum(children) FILTER (WHERE {condition}), 0)"

    return summarize(
        union_all([child_counts, child_table_names]),
        "child_table",
        child_rows=child_count_expr("true"),
        null_keys=child_count_expr("order_id IS NULL"),
        orphan_rows=child_count_expr("order_id IS NOT NULL AND parents = 0"),
        multiplied_rows=child_count_expr("parents > 1"),
        joined_rows="coalesce(sum(children * parents), 0)",
        max_rows_per_key="coalesce(max(children) FILTER (WHERE order_id IS NOT NULL), 0)",
        many_to_one=f"{child_count_expr('parents > 1')} = 0",
    )


def order_lineage_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each gold order to its source file rows: the order, its items, promotions and latest-state events."""
    silver = dict(
        zip(
            _ORDER_LINEAGE_TABLES,
            open_tables(spark, data_dir).tables(
                *_ORDER_LINEAGE_TABLES, reread=["orders"]
            ),
        )
    )
    records = union_all(
        project(
            df,
            "order_id",
            *LINEAGE_COLUMNS,
            source_entity=f"'{STATE_TABLES.get(name, name)}'",
        )
        for name, df in silver.items()
    )
    order_dates = project(
        silver["orders"], "order_id", order_date="to_date(ordered_at_utc)"
    )
    lineage = lookup_join(records, order_dates, ["order_id"], "inner")
    return lineage.select(
        "source_entity", "raw_record_id", "order_id", "order_date", *LINEAGE_COLUMNS[1:]
    )


def get_event_arrivals(events: Mapping[str, DataFrame]) -> DataFrame:
    """Union event timestamps and arrival delays across sources, with each event's entity key as ``subject``."""
    return union_all(
        project(
            df,
            "event_id",
            "occurred_at_utc",
            "ingested_at_utc",
            "arrival_delay_seconds",
            source_entity=f"'{source}'",
            subject=EVENT_ENTITY_KEYS[source],
        )
        for source, df in events.items()
    )


def event_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late, early (clock skew) and out-of-order events per source and day.

    An event is out of order if another event for the same entity arrived strictly before it but occurred
    strictly after it: that is, if the running maximum event time, in arrival order, exceeds its own.
    """
    arrivals = add_running_aggregates(
        get_event_arrivals(open_tables(spark, data_dir).named(EVENT_ENTITY_KEYS)),
        key=["subject", "source_entity"],
        order=["ingested_at_utc", "occurred_at_utc", "event_id"],
        latest_seen=("max", "occurred_at_utc"),
    )
    return summarize(
        project(arrivals, "*", event_date="to_date(occurred_at_utc)"),
        "source_entity",
        "event_date",
        event_count="count(*)",
        late_events="count_if(arrival_delay_seconds > 0)",
        early_events="count_if(arrival_delay_seconds < 0)",
        out_of_order_events="count_if(latest_seen > occurred_at_utc)",
        max_delay_seconds="max(arrival_delay_seconds)",
        last_ingested_at="max(ingested_at_utc)",
    )
