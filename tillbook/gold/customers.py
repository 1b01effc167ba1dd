"""Daily customer metrics, with one row per customer and day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.gold.schema import CUSTOMER_DAILY
from tillbook.operators.frames import project, summarize, union_all
from tillbook.operators.joins import lookup_join

_MEASURES = (
    "order_count",
    "unit_quantity",
    "gross_revenue",
    "net_revenue",
    "refund_amount",
    "return_count",
    "support_contacts",
)


def get_support_contacts(support_events: DataFrame) -> DataFrame:
    """Return one row per customer, ticket and creation date, with ``support_contacts`` set to 1."""
    creation_events = support_events.filter("event_type = 'SUPPORT_TICKET_CREATED'")
    tickets = project(
        creation_events,
        "customer_id",
        "ticket_id",
        metric_date="to_date(occurred_at_utc)",
    )
    return project(
        tickets.distinct(), "customer_id", "metric_date", support_contacts="1"
    )


def customer_days(
    order_360: DataFrame,
    orders: DataFrame,
    refund_state: DataFrame,
    return_state: DataFrame,
    support_events: DataFrame,
) -> DataFrame:
    """Build the ``customer_daily`` table from orders, refunds, returns and new tickets, each on its own date.

    The four activity types are unioned and aggregated rather than joined to a key spine.
    The only window is over a customer's daily rows, so its partition size is bounded by the date range.
    """
    purchases = project(
        order_360,
        "customer_id",
        "sales_channel",
        "unit_quantity",
        "net_revenue",
        metric_date="order_date",
        order_count="1",
        gross_revenue="gross_merchandise_value",
    )
    status_date = "to_date(status_occurred_at_utc)"
    refunds = refund_state.filter("current_status = 'REFUND_COMPLETED'")
    after_sales = union_all(
        [
            project(
                refunds, "order_id", metric_date=status_date, refund_amount="amount"
            ),
            project(
                return_state, "order_id", metric_date=status_date, return_count="1"
            ),
        ]
    )
    after_sales = lookup_join(
        after_sales, orders.select("order_id", "customer_id"), ["order_id"], "inner"
    ).drop("order_id")

    sum_exprs = {measure: f"coalesce(sum({measure}), 0)" for measure in _MEASURES}
    activity = union_all([purchases, after_sales, get_support_contacts(support_events)])
    by_channel = summarize(
        activity, "customer_id", "metric_date", "sales_channel", **sum_exprs
    )
    daily_metrics = summarize(
        by_channel.repartition("customer_id"),
        "customer_id",
        "metric_date",
        active_channel="min_by(sales_channel, struct(-order_count, sales_channel))",
        **sum_exprs,
    )
    with_first_date = project(
        daily_metrics,
        "*",
        first_date="min(IF(order_count > 0, metric_date, NULL)) OVER (PARTITION BY customer_id)",
    )
    with_flags = project(
        with_first_date,
        "*",
        new_customer_flag="(metric_date = first_date) IS TRUE",
        repeat_customer_flag="(metric_date > first_date) IS TRUE",
    )
    return CUSTOMER_DAILY.conform(with_flags)
