"""Campaign spend and order attribution reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from tillbook.functions.arithmetic import to_fixed_point, sum_money, ratio
from tillbook.gold.campaigns import get_campaign_events
from tillbook.operators.frames import project, summarize, union_all
from tillbook.operators.running import add_running_aggregates
from tillbook.warehouse import open_tables


def campaign_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend, attributed net revenue and return on ad spend (ROAS) per campaign.

    Rows are sorted by descending ROAS, with campaigns that have no spend last.
    """
    totals = summarize(
        open_tables(spark, data_dir).table("channel_campaign_daily"),
        "campaign_id",
        campaign_spend=sum_money("campaign_spend"),
        net_revenue=sum_money("net_revenue"),
        roas=ratio("sum(net_revenue)", "sum(campaign_spend)"),
    )
    return totals.orderBy(desc_nulls_last("roas"), "campaign_id")


def channel_campaign_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attributed orders per channel and campaign. An order counts once for each day with a purchase event."""
    web_events, spend = open_tables(spark, data_dir).tables(
        "web_events", "campaign_spend"
    )
    purchases = project(
        get_campaign_events(web_events),
        "sales_channel",
        "campaign_id",
        "order_id",
        purchase_date="IF(order_id IS NULL, NULL, metric_date)",
    )
    activity = union_all(
        [purchases, project(spend, "campaign_id", sales_channel="channel")]
    )
    return summarize(
        activity,
        "sales_channel",
        "campaign_id",
        attributed_orders="count(DISTINCT purchase_date, order_id)",
    )


def attribute_orders(
    web_events: DataFrame, orders: DataFrame, lookback_hours: int = 168
) -> DataFrame:
    """Attribute each order equally to its customer's campaign touches in the lookback window (linear attribution).

    A touch is the first event per session and campaign. Joining orders to touches would be quadratic
    for a shared account, so each customer's timeline is processed in two passes instead. A running count
    of active touches determines each order's per-touch share. Each touch is then credited with the cumulative
    sum of shares at its expiry minus the sum at its start. The sums are decimal, so the subtraction is exact.
    """
    touches = summarize(
        web_events.dropna(subset=["customer_id", "campaign_id"]),
        "customer_id",
        "session_id",
        "campaign_id",
        opened="unix_micros(min(occurred_at_utc))",
    )
    # Break timestamp ties by phase: touch start (-1), order placement (0), then touch expiry (1).
    touch_boundaries = touches.selectExpr(
        "customer_id",
        "campaign_id",
        "xxhash64(session_id, campaign_id) AS tie",
        f"stack(2, opened, -1, opened + {lookback_hours * 3_600_000_000}L, 1) AS (micros, phase)",
    )
    order_events = project(
        orders,
        "customer_id",
        "net_revenue",
        tie="xxhash64(order_id)",
        micros="unix_micros(ordered_at_utc)",
        phase="0",
    )
    timeline = project(
        union_all([touch_boundaries, order_events]),
        "*",
        step="-phase",
        recency="IF(phase = -1, struct(-micros AS age, campaign_id), NULL)",
    )

    partition_cols = ["customer_id"]
    sort_cols = ["micros", "phase", "tie"]
    touch_counts = add_running_aggregates(
        timeline,
        partition_cols,
        sort_cols,
        open_touches=("sum", "step"),
        latest_touch=("min", "recency"),
    )
    shares = project(
        touch_counts.filter("phase <> 0 OR open_touches > 0"),
        *partition_cols,
        *sort_cols,
        campaign_id="IF(phase = 0, latest_touch.campaign_id, campaign_id)",
        order_share=to_fixed_point(
            f"IF(phase = 0, {ratio('1', 'open_touches')}, 0)", digits=20
        ),
        revenue_share=to_fixed_point(
            f"IF(phase = 0, {ratio('net_revenue', 'open_touches')}, 0)", digits=20
        ),
    )
    totals = add_running_aggregates(
        shares,
        partition_cols,
        sort_cols,
        orders_so_far=("sum", "order_share"),
        revenue_so_far=("sum", "revenue_share"),
    )

    def build_credit_expr(cumulative_col: str) -> str:
        return f"CAST(sum(CASE phase WHEN 1 THEN {cumulative_col} WHEN -1 THEN -{cumulative_col} END) AS DOUBLE)"

    return summarize(
        totals,
        "campaign_id",
        credited_orders=build_credit_expr("orders_so_far"),
        credited_net_revenue=build_credit_expr("revenue_so_far"),
        last_touch_orders="count_if(phase = 0)",
    ).filter("credited_orders > 0")


def campaign_multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute orders and net revenue to campaigns over a seven-day lookback window, without double counting."""
    return attribute_orders(
        *open_tables(spark, data_dir).tables("web_events", "order_facts")
    )
