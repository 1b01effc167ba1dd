"""Sessionize streaming web events into visits separated by inactivity gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.frames import project, summarize, union_all
from tillbook.operators.joins import lookup_join
from tillbook.silver import cleaning
from tillbook.sources.inputs import stream_input
from tillbook.sources.scratch import materialize
from tillbook.sources.stored import AppendTable, KeyedTable
from tillbook.streaming.job import StreamJob, append_by_day, read_time_ranges

INACTIVITY_GAP_MICROS = 30 * 60 * 1_000_000

_KEY = ["session_id", "visit_start"]


def sessionize_events(events: DataFrame) -> DataFrame:
    """Return one row per visit from events with ``session_id``, ``event_id``, ``micros`` and ``is_purchase``.

    A session's events in the same fixed 30-minute bucket always belong to one visit, so only the buckets
    are sorted (at most 48 per session per day) and then joined back to the events. Spark's
    ``session_window`` would sort a whole session in one task and requires a watermark when streaming.
    """
    bucketed_events = project(
        events, "*", slot=f"micros - pmod(micros, {INACTIVITY_GAP_MICROS})"
    )
    buckets = summarize(
        bucketed_events, "session_id", "slot", first="min(micros)", last="max(micros)"
    )
    over_clause = "OVER (PARTITION BY session_id ORDER BY slot)"
    flagged_buckets = project(
        buckets,
        "*",
        start=f"IF(first - lag(last) {over_clause} <= {INACTIVITY_GAP_MICROS}, NULL, first)",
    )
    visit_starts = project(
        flagged_buckets,
        "session_id",
        "slot",
        visit_start=f"timestamp_micros(max(start) {over_clause})",
    )
    return summarize(
        lookup_join(bucketed_events, visit_starts, ["session_id", "slot"]),
        *_KEY,
        visit_end="timestamp_micros(max(micros))",
        event_count="count(DISTINCT event_id)",
        purchased="bool_or(is_purchase)",
    )


class WebVisitsJob(StreamJob):
    """Store all events and re-sessionize the affected time range of each session after every batch.

    A late event may move a visit's start earlier or merge two visits; the superseded rows are deleted.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.events = AppendTable(spark, f"{self.folder}/events")
        self.visits = KeyedTable(spark, f"{self.folder}/visits", _KEY)

    def prepare(self, raw_web_events: DataFrame) -> DataFrame:
        return project(
            cleaning.parse_bronze_records(raw_web_events, "web_events"),
            "session_id",
            "event_id",
            micros="unix_micros(occurred_at_utc)",
            is_purchase="event_type <=> 'PURCHASE'",
        ).dropna()

    def apply(self, batch_df: DataFrame, batch_id: int | None) -> None:
        new_events = append_by_day(self.events, batch_df, batch_id)
        if not self.visits.exists():
            self.visits.upsert(sessionize_events(new_events))
            return

        padded_ranges = summarize(
            new_events,
            "session_id",
            reach_start=f"min(micros) - {INACTIVITY_GAP_MICROS}",
            reach_end=f"max(micros) + {INACTIVITY_GAP_MICROS}",
        )
        existing_visits = project(
            self.visits.read(matching=new_events),
            *_KEY,
            start="unix_micros(visit_start)",
            end="unix_micros(visit_end)",
        )
        affected_visits = materialize(
            lookup_join(existing_visits, padded_ranges, ["session_id"], "inner").filter(
                "start <= reach_end AND end >= reach_start"
            )
        )
        intervals = union_all(
            [
                affected_visits,
                project(new_events, "session_id", start="micros", end="micros"),
            ]
        )
        recompute_ranges = summarize(
            intervals, "session_id", span_start="min(start)", span_end="max(end)"
        )

        visits = sessionize_events(
            read_time_ranges(self.events, recompute_ranges, "session_id")
        )
        changes = project(
            visits.join(affected_visits.select(*_KEY), _KEY, "full"),
            "*",
            is_replaced="visit_end IS NULL",
        )
        self.visits.upsert(changes, delete_flag="is_replaced")

    def result(self) -> DataFrame:
        return self.visits.read()


def stream_web_visits(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream web events into visits, splitting each session after more than 30 minutes of inactivity."""
    return WebVisitsJob(spark, folder).catch_up(
        stream_input(spark, data_dir, "raw_web_events")
    )
