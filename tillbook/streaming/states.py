"""Track the current state of payments, refunds, returns and tickets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.bronze.records import source_file_predicate
from tillbook.functions.parsing import as_money, as_text, quoted
from tillbook.operators.frames import project, summarize
from tillbook.silver.cleaning import parse_columns
from tillbook.silver.rules import EVENT_HEADER, EVENT_ENTITY_KEYS, EVENT_TYPES
from tillbook.silver.states import STATE_TABLES
from tillbook.sources.inputs import stream_input
from tillbook.sources.stored import KeyedTable
from tillbook.streaming.job import StreamJob

_KEY = ("source_entity", "entity_id")
_EVENT_ORDER = "occurred_at_utc, ingested_at_utc, event_id, raw_record_id"


class LatestStateJob(StreamJob):
    """Keep the latest event per entity in Spark's state store and upsert the entities affected by each batch.

    The latest event is selected with ``max``, so the result is independent of arrival order and hot keys
    are partially aggregated before the shuffle. Unlike in silver, foreign keys and amounts are not validated.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.states = KeyedTable(spark, f"{self.folder}/states", _KEY)

    def prepare(self, raw_order_events: DataFrame) -> DataFrame:
        def build_case_expr(expr_for_source: Callable[[str], str]) -> str:
            when_clauses = (
                f"WHEN {source_file_predicate(source)} THEN {expr_for_source(source)}"
                for source in STATE_TABLES.values()
            )
            return f"CASE {' '.join(when_clauses)} END"

        flattened_events = project(
            raw_order_events,
            "*",
            "payload.*",
            source_entity=build_case_expr(quoted),
            entity_id=build_case_expr(
                lambda source: f"payload.{EVENT_ENTITY_KEYS[source]}"
            ),
            known_types=build_case_expr(
                lambda source: f"array({', '.join(map(quoted, EVENT_TYPES[source]))})"
            ),
        )
        events = parse_columns(
            flattened_events,
            {
                **EVENT_HEADER,
                "entity_id": as_text,
                "order_id": as_text,
                "amount": as_money,
            },
        )
        latest_events = summarize(
            events.dropna(subset=[*EVENT_HEADER, "entity_id"]).filter(
                "array_contains(known_types, event_type)"
            ),
            *_KEY,
            deciding=f"max(struct({_EVENT_ORDER}, event_type, order_id, amount))",
            first_occurred_at="min(occurred_at_utc)",
        )
        return latest_events.selectExpr(
            *_KEY,
            "deciding.event_type AS current_status",
            "deciding.occurred_at_utc AS status_occurred_at_utc",
            "deciding.event_id AS status_event_id",
            "deciding.order_id",
            "deciding.amount",
            "first_occurred_at",
        )

    def apply(self, batch_df: DataFrame, batch_id: int | None) -> None:
        self.states.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.states.read()


def stream_current_states(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream order events into the current state of every payment, refund, return and ticket."""
    return LatestStateJob(spark, folder).catch_up(
        stream_input(spark, data_dir, "raw_order_events")
    )
