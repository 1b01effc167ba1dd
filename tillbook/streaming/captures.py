"""Match the order and payment streams to find orders whose payment is captured within 24 hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.frames import project, summarize, union_all
from tillbook.operators.running import add_running_aggregates
from tillbook.silver import cleaning
from tillbook.sources.inputs import stream_input
from tillbook.sources.stored import AppendTable, KeyedTable
from tillbook.streaming.job import StreamJob, append_by_day, read_time_ranges

MATCH_WINDOW_MICROS = 24 * 3_600_000_000


def match_captures(placements: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the capture count and first capture time within 24 hours of each distinct placement.

    A placement is identified by ``order_id`` and ``micros``. A sweep line avoids joining placements
    to captures, which would be quadratic for a hot order ID. A capture event matches placements in
    the 24 hours up to its event time, and duplicates with other timestamps extend that interval.
    Each order ID's timeline is scanned in reverse, counting open intervals and tracking the last
    capture seen, which is the earliest one at or after the placement.
    """
    daily_bounds = summarize(
        project(captures, "*", day=f"micros - pmod(micros, {MATCH_WINDOW_MICROS})"),
        "order_id",
        "event_id",
        "day",
        first="min(micros)",
        last="max(micros)",
    )
    # Clip each event's intervals so that they never overlap and the event is counted only once.
    previous_end = "lag(last) OVER (PARTITION BY order_id, event_id ORDER BY day)"
    intervals = project(
        daily_bounds,
        "*",
        start=f"greatest(first - {MATCH_WINDOW_MICROS}, {previous_end} + 1)",
    )
    timeline = union_all(
        [
            intervals.selectExpr(
                "order_id",
                "event_id",
                "stack(2, last, -1, 1, start, 1, -1) AS (micros, phase, step)",
            ),
            project(
                captures.select("order_id", "micros").distinct(),
                "*",
                phase="-1",
                captured="micros",
            ),
            project(
                placements.select("order_id", "micros").distinct(),
                "*",
                phase="0",
                step="0",
            ),
        ]
    )
    running_aggregates = add_running_aggregates(
        project(
            timeline,
            "order_id",
            "phase",
            "step",
            "captured",
            age="-micros",
            tie="xxhash64(event_id)",
        ),
        key=["order_id"],
        order=["age", "phase", "tie"],
        open_stretches=("sum", "step"),
        next_capture=("min", "captured"),
    )
    return project(
        running_aggregates.filter("phase = 0"),
        "order_id",
        ordered_at_utc="timestamp_micros(-age)",
        capture_events="open_stretches",
        first_captured_at="IF(open_stretches > 0, timestamp_micros(next_capture), NULL)",
    )


class CaptureMatchJob(StreamJob):
    """Stores all placements and captures, and recomputes matches for the orders each micro-batch may affect.

    Either side may arrive first, which Spark's stream-stream outer join would need a watermark to handle.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.facts = AppendTable(spark, f"{self.folder}/facts")
        self.matches = KeyedTable(
            spark, f"{self.folder}/matches", ["order_id", "ordered_at_utc"]
        )

    def prepare(self, raw_orders: DataFrame, raw_order_events: DataFrame) -> DataFrame:
        placements = project(
            cleaning.parse_bronze_records(raw_orders, "orders"),
            "order_id",
            micros="unix_micros(ordered_at_utc)",
        )
        payments = cleaning.parse_bronze_records(
            raw_order_events, "payment_events"
        ).filter("event_type = 'PAYMENT_CAPTURED'")
        captures = project(
            payments, "order_id", "event_id", micros="unix_micros(occurred_at_utc)"
        )
        return union_all([placements.dropna(), captures.dropna()])

    def apply(self, batch_df: DataFrame, batch_id: int | None) -> None:
        facts = append_by_day(self.facts, batch_df, batch_id)
        placement_filter = "event_id IS NULL"
        if self.matches.exists():
            time_ranges = summarize(
                facts,
                "order_id",
                span_start=f"min(micros) - {MATCH_WINDOW_MICROS}",
                span_end=f"max(micros) + {MATCH_WINDOW_MICROS}",
            )
            facts = self.keep(read_time_ranges(self.facts, time_ranges, "order_id"))
            placement_filter += f" AND micros + {MATCH_WINDOW_MICROS} <= span_end"
        self.matches.upsert(
            match_captures(
                facts.filter(placement_filter), facts.filter("event_id IS NOT NULL")
            )
        )

    def result(self) -> DataFrame:
        return self.matches.read()


def stream_order_capture_match(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream orders and payments, and return each order's capture count and first capture time within 24 hours."""
    streams = (
        stream_input(spark, data_dir, table)
        for table in ("raw_orders", "raw_order_events")
    )
    return CaptureMatchJob(spark, folder).catch_up(*streams)
