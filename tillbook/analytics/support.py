"""Reports on support tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.arithmetic import ratio
from tillbook.gold.customers import get_support_contacts
from tillbook.operators.frames import project, summarize
from tillbook.operators.joins import lookup_join
from tillbook.operators.running import add_running_aggregates
from tillbook.warehouse import open_tables

_MICROS_PER_HOUR = "3.6e9"


def customers_with_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count support contacts per customer. A ticket counts once for each day on which it has a creation event."""
    contacts = get_support_contacts(
        open_tables(spark, data_dir).table("support_events")
    )
    return summarize(contacts, "customer_id", support_contacts="sum(support_contacts)")


def compute_resolution_times(
    support_events: DataFrame, support_state: DataFrame
) -> DataFrame:
    """Compute total, open and timed ticket counts and exact mean and median hours from creation to closure, by reason.

    ``reason`` has low cardinality, and Spark's built-in median would collect all durations for a reason in one task.
    Instead, durations are ranked with a distributed running count and the median is taken from the middle ranks.
    """
    creation_events = support_events.filter("event_type = 'SUPPORT_TICKET_CREATED'")
    creation_times = summarize(
        creation_events, "ticket_id", created_at="min(occurred_at_utc)"
    )
    elapsed_sql = "unix_micros(status_occurred_at_utc) - unix_micros(created_at)"
    tickets = project(
        support_state.join(creation_times, "ticket_id", "left"),
        "reason",
        is_open="current_status = 'SUPPORT_TICKET_CREATED'",
        micros=f"IF(current_status = 'SUPPORT_TICKET_CLOSED', {elapsed_sql}, NULL)",
    )
    duration_counts = summarize(
        tickets,
        "reason",
        "micros",
        total="count(*)",
        open="count_if(is_open)",
        timed="count(micros)",
    )
    ranked = add_running_aggregates(
        duration_counts, ["reason"], ["micros"], last_rank=("sum", "timed")
    )

    # Wrap the reason in an array to make the join key null-safe.
    ranked = project(ranked, "*", reason_key="array(reason)")
    with_totals = lookup_join(
        ranked, summarize(ranked, "reason_key", all_timed="sum(timed)"), ["reason_key"]
    )
    lower_median_sql, upper_median_sql = (
        f"max(micros) FILTER (WHERE {rank} BETWEEN last_rank - timed + 1 AND last_rank)"
        for rank in ("(all_timed + 1) DIV 2", "all_timed DIV 2 + 1")
    )
    return summarize(
        with_totals,
        "reason",
        tickets="sum(total)",
        open_tickets="sum(open)",
        timed_tickets="sum(timed)",
        mean_hours=f"{ratio('sum(CAST(micros AS DECIMAL(18,0)) * timed)', 'sum(timed)')} / {_MICROS_PER_HOUR}",
        median_hours=f"({lower_median_sql} + {upper_median_sql}) / 2 / {_MICROS_PER_HOUR}",
    )


def support_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the support backlog and ticket resolution times by reason."""
    return compute_resolution_times(
        *open_tables(spark, data_dir).tables("support_events", "support_state")
    )
