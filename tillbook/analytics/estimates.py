"""Approximate metrics that use mergeable sketches to avoid shuffling every distinct value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.frames import project, summarize, union_all
from tillbook.quality.audits import get_event_arrivals
from tillbook.silver.rules import EVENT_TYPES
from tillbook.warehouse import open_tables

# 2^14 HyperLogLog registers: a standard error of 0.8%, and exact counts for small sets.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
ROLLING_DAYS = (1, 7, 30)


def _hll_sketch_sql(column: str) -> str:
    # Hash first because HLL sketches ignore the empty string, which is a valid ID.
    return f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {HLL_PRECISION})"


def _hll_estimate_sql(sketch_expr: str) -> str:
    return f"hll_sketch_estimate(hll_union_agg({sketch_expr}, true))"


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct sessions and customers reached per campaign and across all campaigns.

    The overall row merges the per-campaign sketches, so the events are scanned only once.
    """
    events = (
        open_tables(spark, data_dir)
        .table("web_events")
        .filter("campaign_id IS NOT NULL")
    )
    campaign_sketches = summarize(
        events,
        "campaign_id",
        events="count(*)",
        sessions=_hll_sketch_sql("session_id"),
        customers=_hll_sketch_sql("customer_id"),
    )
    scoped_sketches = campaign_sketches.selectExpr(
        "stack(2, 'campaign', campaign_id, 'all', '') AS (scope, campaign_id)",
        "events",
        "sessions",
        "customers",
    )
    return summarize(
        scoped_sketches,
        "scope",
        "campaign_id",
        event_count="sum(events)",
        sessions=_hll_estimate_sql("sessions"),
        customers=_hll_estimate_sql("customers"),
    )


def approx_arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles for each source's late events, to help tune allowed lateness."""
    late_events = get_event_arrivals(
        open_tables(spark, data_dir).named(EVENT_TYPES)
    ).filter("arrival_delay_seconds > 0")
    delay_stats = summarize(
        late_events,
        "source_entity",
        late_events="count(*)",
        max_seconds="max(arrival_delay_seconds)",
        quantiles=f"approx_percentile(arrival_delay_seconds, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
    )
    return project(
        delay_stats,
        "* EXCEPT (quantiles)",
        p50_seconds="quantiles[0]",
        p90_seconds="quantiles[1]",
        p99_seconds="quantiles[2]",
    )


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 1-, 7- and 30-day distinct customers who ordered or browsed, for each day with activity.

    Each daily sketch is built once, then replicated to every date whose window includes that day.
    """
    orders, web_events = open_tables(spark, data_dir).tables("orders", "web_events")
    activities = union_all(
        [
            project(orders, "customer_id", day="to_date(ordered_at_utc)"),
            project(
                web_events.filter("customer_id IS NOT NULL"),
                "customer_id",
                day="to_date(occurred_at_utc)",
            ),
        ]
    )
    daily_sketches = summarize(
        activities,
        "day",
        activities="count(*)",
        customers=_hll_sketch_sql("customer_id"),
    )
    window_sketches = daily_sketches.selectExpr(
        "*", f"explode(sequence(0, {max(ROLLING_DAYS) - 1})) AS age"
    )
    return summarize(
        project(window_sketches, "*", metric_date="day + age"),
        "metric_date",
        activity_count="sum(IF(age = 0, activities, 0))",
        **{
            f"active_{days}d": _hll_estimate_sql(f"IF(age < {days}, customers, NULL)")
            for days in ROLLING_DAYS
        },
    ).filter("activity_count > 0")
