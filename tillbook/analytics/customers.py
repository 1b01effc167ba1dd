"""Customer reports: activity, revenue, retention, attribute history and households."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillbook.functions.arithmetic import sum_money, ratio
from tillbook.operators.components import find_connected_components
from tillbook.operators.frames import project, summarize
from tillbook.operators.intervals import join_as_of
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import top_n_rows
from tillbook.sources.scratch import materialize
from tillbook.warehouse import open_tables


def daily_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count of purchasing customers and the repeat rate among all customers seen that day."""
    return summarize(
        open_tables(spark, data_dir).table("customer_daily"),
        "metric_date",
        active_customers="count_if(order_count > 0)",
        repeat_customer_rate=ratio("count_if(repeat_customer_flag)", "count(*)"),
    )


def top_customers(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the top ``count`` customers by net revenue, breaking ties by customer ID."""
    totals = summarize(
        open_tables(spark, data_dir).table("customer_daily"),
        "customer_id",
        net_revenue=sum_money("net_revenue"),
        order_count="sum(order_count)",
    )
    return top_n_rows(totals, [desc("net_revenue"), "customer_id"], count)


def repeat_customers_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeat customers by their primary channel for the day, which is null on days without an order."""
    repeat_customers = (
        open_tables(spark, data_dir)
        .table("customer_daily")
        .filter("repeat_customer_flag")
    )
    return summarize(
        repeat_customers,
        "active_channel",
        repeat_customers="count(DISTINCT customer_id)",
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention and net revenue for cohorts defined by first order week.

    Both windows have at most one row per week for each customer or cohort, so partition sizes are bounded.
    """
    orders = project(
        open_tables(spark, data_dir).table("order_360"),
        "*",
        week="trunc(order_date, 'WEEK')",
    )
    customer_weeks = summarize(
        orders, "customer_id", "week", net_revenue="sum(net_revenue)"
    )
    cohort_weeks = summarize(
        project(
            customer_weeks, "*", cohort_week="min(week) OVER (PARTITION BY customer_id)"
        ),
        "cohort_week",
        "week",
        active_customers="count(*)",
        net_revenue=sum_money("net_revenue"),
    )
    with_cohort_size = project(
        cohort_weeks,
        "*",
        cohort_size="first(active_customers) OVER (PARTITION BY cohort_week ORDER BY week)",
    )
    return with_cohort_size.selectExpr(
        "cohort_week",
        "CAST(datediff(week, cohort_week) DIV 7 AS INT) AS week_number",
        "cohort_size",
        "active_customers",
        f"{ratio('active_customers', 'cohort_size')} AS retention_rate",
        "net_revenue",
    )


def orders_as_of_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with the customer's segment and address as of order time, plus their current segment."""
    history_tables = ("customer_profiles", "customer_addresses")
    orders, cities, profiles, addresses = open_tables(spark, data_dir).tables(
        "orders", "cities", *history_tables, reread=history_tables
    )
    current_segments = project(
        profiles.filter("is_current"), "customer_id", current_segment="customer_segment"
    )

    enriched = lookup_join(
        orders.select("order_id", "customer_id", "ordered_at_utc"),
        current_segments,
        ["customer_id"],
    )
    enriched = join_as_of(
        enriched,
        profiles,
        "customer_id",
        "ordered_at_utc",
        ["customer_segment"],
        "profile",
    )
    enriched = join_as_of(
        enriched,
        addresses,
        "customer_id",
        "ordered_at_utc",
        ["address_id", "city_id"],
        "address",
    )
    enriched = project(enriched, "*", city_id="address.city_id")
    return lookup_join(
        enriched,
        cities.select("city_id", "country"),
        ["city_id"],
        spread_nulls_by="order_id",
    ).selectExpr(
        "order_id",
        "customer_id",
        "ordered_at_utc",
        "profile.customer_segment AS segment_at_order",
        "profile.valid_from_utc AS profile_valid_from",
        "address.address_id",
        "city_id",
        "country",
        "current_segment",
    )


def assign_households(customers: DataFrame, web_events: DataFrame) -> DataFrame:
    """Group customers into households, the connected components formed by shared web sessions.

    Each customer in a session is linked only to the session's minimum customer ID. This yields the same
    components as linking every pair, with one edge per member instead of one per pair.
    """
    session_customers = materialize(
        web_events.filter("customer_id IS NOT NULL")
        .select("session_id", "customer_id")
        .distinct()
    )
    shared_sessions = summarize(
        session_customers, "session_id", hub="min(customer_id)", customers="count(*)"
    ).filter("customers > 1")
    components = find_connected_components(
        lookup_join(session_customers, shared_sessions, ["session_id"], "inner"),
        "customer_id",
        "hub",
    )
    components = project(components, customer_id="node", group_id="root")

    households = project(
        customers.join(components, "customer_id", "left"),
        "customer_id",
        group_id="coalesce(group_id, customer_id)",
    )
    non_root_counts = summarize(components, "group_id", others="count(*)")
    return project(
        lookup_join(households, non_root_counts, ["group_id"]),
        "customer_id",
        "group_id",
        group_size="1 + coalesce(others, 0)",
    )


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's household ID and size, linking accounts through shared sessions."""
    return assign_households(
        *open_tables(spark, data_dir).tables("customers", "web_events")
    )
