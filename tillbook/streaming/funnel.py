"""Streaming counts of page views, cart additions and purchases per campaign and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.frames import project, summarize, union_all
from tillbook.silver import cleaning
from tillbook.sources.inputs import stream_input
from tillbook.sources.stored import KeyedTable
from tillbook.streaming.job import StreamJob

_KEY = ("campaign_id", "hour_start")
_FUNNEL_STEPS = {
    "page_views": "PAGE_VIEW",
    "cart_additions": "ADD_TO_CART",
    "purchases": "PURCHASE",
}


class CampaignFunnelJob(StreamJob):
    """Update hourly funnel counts, counting each event in the first micro-batch it appears in, however late.

    The state store holds one entry per event rather than a set per campaign and hour, so a large campaign
    is spread over all partitions. Events are deduplicated with an aggregation: unlike ``dropDuplicates``,
    it combines the rows of a heavily duplicated event before the shuffle.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.hours = KeyedTable(spark, f"{self.folder}/hours", _KEY)

    def prepare(self, raw_web_events: DataFrame) -> DataFrame:
        events = project(
            cleaning.parse_bronze_records(raw_web_events, "web_events"),
            "campaign_id",
            "event_type",
            "event_id",
            hour_start="date_trunc('HOUR', occurred_at_utc)",
        )
        funnel_events = events.dropna().filter(
            events.event_type.isin(*_FUNNEL_STEPS.values())
        )
        # In a streaming query, current_timestamp() is the micro-batch timestamp, which is stable across replays.
        timestamped_events = project(funnel_events, "*", seen_at="current_timestamp()")
        return summarize(
            timestamped_events, *events.columns, is_new="min(seen_at) = max(seen_at)"
        )

    def apply(self, batch_df: DataFrame, batch_id: int | None) -> None:
        count_exprs = {
            column: f"count_if(event_type = '{event_type}')"
            for column, event_type in _FUNNEL_STEPS.items()
        }
        hourly_counts = summarize(batch_df.filter("is_new"), *_KEY, **count_exprs)
        if self.hours.exists():
            increments = self.keep(hourly_counts)
            hourly_counts = summarize(
                union_all([increments, self.hours.read(matching=increments)]),
                *_KEY,
                **{column: f"sum({column})" for column in _FUNNEL_STEPS},
                is_replay=f"bool_or(last_batch <=> '{batch_id}')",
            ).filter("NOT is_replay")
        self.hours.upsert(
            project(hourly_counts, *_KEY, *_FUNNEL_STEPS, last_batch=f"'{batch_id}'")
        )

    def result(self) -> DataFrame:
        return self.hours.read().drop("last_batch")


def stream_campaign_funnel(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream web events into distinct counts of views, cart additions and purchases per campaign and UTC hour."""
    return CampaignFunnelJob(spark, folder).catch_up(
        stream_input(spark, data_dir, "raw_web_events")
    )
