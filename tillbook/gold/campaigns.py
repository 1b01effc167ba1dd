"""Daily campaign metrics, with one row per day, channel and campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.functions.arithmetic import sum_money, rounded_ratio
from tillbook.gold.schema import CHANNEL_CAMPAIGN_DAILY
from tillbook.operators.frames import project, summarize, union_all
from tillbook.operators.joins import lookup_join

_GRAIN = CHANNEL_CAMPAIGN_DAILY.key


def get_campaign_events(web_events: DataFrame) -> DataFrame:
    """Return web events that have a campaign ID, using each event's own channel and UTC date."""
    return project(
        web_events.filter("campaign_id IS NOT NULL"),
        "campaign_id",
        "session_id",
        metric_date="to_date(occurred_at_utc)",
        sales_channel="channel",
        order_id="IF(event_type = 'PURCHASE', order_id, NULL)",
    )


def campaign_days(
    web_events: DataFrame, campaign_spend: DataFrame, order_360: DataFrame
) -> DataFrame:
    """Build the ``channel_campaign_daily`` table.

    Purchase events are deduplicated by order within each output row, and an order is fully attributed
    to every row it appears in. To split revenue instead, use the multi-touch attribution report.
    """
    # Unpivot each event into a session row and an order row to deduplicate both in one pass.
    unpivoted = (
        get_campaign_events(web_events)
        .selectExpr(
            *_GRAIN,
            "stack(2, session_id, NULL, NULL, order_id) AS (session_id, order_id)",
        )
        .filter("session_id IS NOT NULL OR order_id IS NOT NULL")
    )
    deduped = summarize(
        unpivoted, *_GRAIN, "order_id", sessions="count(DISTINCT session_id)"
    )
    attributed = lookup_join(
        deduped,
        order_360.drop("sales_channel"),
        ["order_id"],
        spread_nulls_by=", ".join(_GRAIN),
    )
    spend = project(
        campaign_spend,
        "campaign_id",
        "spend_amount",
        metric_date="spend_date",
        sales_channel="channel",
    )

    daily_metrics = summarize(
        union_all([attributed, spend]),
        *_GRAIN,
        campaign_spend=sum_money("spend_amount"),
        attributed_orders="count(order_id)",
        attributed_customers="count(DISTINCT customer_id)",
        gross_revenue=sum_money("gross_merchandise_value"),
        net_revenue=sum_money("net_revenue"),
        refunds=sum_money("refunded_amount"),
        roas=rounded_ratio(sum_money("net_revenue"), "sum(spend_amount)"),
        conversion_rate=rounded_ratio("count(order_id)", "sum(sessions)"),
    )
    return CHANNEL_CAMPAIGN_DAILY.conform(daily_metrics)
