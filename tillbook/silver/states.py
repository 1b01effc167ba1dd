"""The current state of payments, refunds, returns and support tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.operators.ranking import first_per_key

# Maps each state table to the event table it is derived from.
STATE_TABLES = {
    "payment_state": "payment_events",
    "refund_state": "refund_events",
    "return_state": "return_events",
    "support_state": "support_events",
}


def latest_state(events: DataFrame, subject: str) -> DataFrame:
    """Return the state of each ``subject`` key from its latest event by event time, regardless of arrival order."""
    latest_events = first_per_key(
        events, [subject], "occurred_at_utc DESC, ingested_at_utc DESC, event_id DESC"
    )
    return latest_events.drop(
        "is_late_arriving", "arrival_delay_seconds"
    ).withColumnsRenamed(
        {
            "event_type": "current_status",
            "occurred_at_utc": "status_occurred_at_utc",
            "event_id": "status_event_id",
        }
    )
