"""Definitions of the five gold tables and the intermediate tables between silver and gold."""

from __future__ import annotations

from dataclasses import replace

from tillbook.gold.campaigns import campaign_days
from tillbook.gold.customers import customer_days
from tillbook.gold.executive import data_freshness, executive_days, stockout_rates
from tillbook.gold.orders import (
    allocate_to_lines,
    dated_lines,
    flag_first_orders,
    order_facts,
)
from tillbook.gold.products import daily_stock, product_days, product_orders
from tillbook.gold.schema import GOLD_TABLES, ORDER_360, GoldTable
from tillbook.plans.recipes import TableDefinition
from tillbook.silver.rules import EVENT_TYPES

GOLD_RECIPES = {
    "flagged_orders": TableDefinition(
        flag_first_orders, ("orders",), rereads=("orders",)
    ),
    "order_facts": TableDefinition(
        order_facts,
        (
            "flagged_orders",
            "order_items",
            "order_promotions",
            "payment_state",
            "refund_state",
            "return_state",
        ),
    ),
    "order_360": TableDefinition(ORDER_360.conform, ("order_facts",), is_cheap=True),
    "dated_lines": TableDefinition(dated_lines, ("order_items", "orders")),
    "allocated_lines": TableDefinition(allocate_to_lines, ("order_items", "order_360")),
    "product_orders": TableDefinition(
        product_orders, ("order_items", "order_360", "order_promotions")
    ),
    "daily_stock": TableDefinition(daily_stock, ("inventory_snapshots",)),
    "stockout_rates": TableDefinition(
        stockout_rates, ("daily_stock",), is_summary=True
    ),
    "data_freshness": TableDefinition(
        data_freshness, ("orders", *EVENT_TYPES), is_summary=True
    ),
    "customer_daily": TableDefinition(
        customer_days,
        ("order_360", "orders", "refund_state", "return_state", "support_events"),
    ),
    "product_daily": TableDefinition(
        product_days,
        ("product_orders", "daily_stock", "product_categories"),
        rereads=("product_categories",),
    ),
    "channel_campaign_daily": TableDefinition(
        campaign_days, ("web_events", "campaign_spend", "order_360")
    ),
    "executive_kpis_daily": TableDefinition(
        executive_days,
        ("order_facts", "customer_daily", "stockout_rates", "data_freshness"),
    ),
}


def _with_validation(name: str, table: GoldTable) -> TableDefinition:
    definition = GOLD_RECIPES[name]
    return replace(
        definition, build=lambda *inputs: table.insist(definition.build(*inputs))
    )


# For reports that run without a quality gate, where sums would otherwise silently skip overflowed values.
UNGATED_GOLD_RECIPES = {
    **GOLD_RECIPES,
    **{
        name: _with_validation(name, table)
        for name, table in GOLD_TABLES.items()
        if table is not ORDER_360
    },
    "order_facts": _with_validation("order_facts", ORDER_360),
}

# The silver tables that the gold layer depends on.
GOLD_INPUTS = tuple(
    dict.fromkeys(
        name
        for definition in GOLD_RECIPES.values()
        for name in definition.inputs
        if name not in GOLD_RECIPES
    )
)
