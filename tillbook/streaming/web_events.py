"""Maintain the clean web event table from a stream containing duplicate and corrected events."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.screening import get_foreign_key_checks
from tillbook.silver import cleaning
from tillbook.silver.rules import RULES
from tillbook.sources.inputs import stream_input
from tillbook.sources.scratch import materialize
from tillbook.sources.stored import KeyedTable
from tillbook.streaming.job import StreamJob
from tillbook.warehouse import open_tables

_SOURCE = "web_events"
_RULES = RULES[_SOURCE]


class CleanWebEventsJob(StreamJob):
    """Apply the silver rules to each micro-batch together with the stored records for its event IDs.

    The top-ranked record per event is stored even if it fails validation, so a lower-ranked duplicate
    cannot replace it later. ``quarantine`` holds every invalid or superseded record with its rejection
    reason. ``parents`` are the accepted customers, orders and sales channels.
    """

    def __init__(
        self,
        spark: SparkSession,
        parents: Mapping[str, DataFrame],
        folder: str | None = None,
    ):
        super().__init__(spark, folder)
        self._parents = parents
        self.leaders = KeyedTable(spark, f"{self.folder}/events", _RULES.unique.key)
        self.quarantine = KeyedTable(
            spark, f"{self.folder}/quarantine", ["raw_record_id"]
        )

    def prepare(self, raw_web_events: DataFrame) -> DataFrame:
        return cleaning.parse_bronze_records(raw_web_events, _SOURCE)

    def apply(self, batch_df: DataFrame, batch_id: int | None) -> None:
        events = self.keep(batch_df)
        if self.leaders.exists():
            existing_events = self.leaders.read(matching=events).select(*events.columns)
            events = events.unionByName(
                materialize(existing_events.join(events, "raw_record_id", "left_anti"))
            )
        candidates = cleaning.get_dedup_candidates(events, _RULES, self._parents)
        parents = cleaning.filter_referenced_parents(candidates, _RULES, self._parents)
        staged_upsert = self.leaders.prepare(
            cleaning.deduplicate_and_validate(
                candidates.filter("event_id IS NOT NULL"), _RULES, parents
            )
        )
        # Write the quarantine first: once a stored record is overwritten, a replay cannot detect it was superseded.
        self.quarantine.upsert(
            cleaning.quarantined(
                cleaning.rejected(candidates, staged_upsert.rows, _SOURCE)
            )
        )
        staged_upsert.commit()

    def result(self) -> DataFrame:
        return (
            self.leaders.read()
            .filter("is_accepted")
            .select(*_RULES.fields, "is_late_arriving", "raw_record_id")
        )


def stream_web_event_dedup(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream raw web events into a table that matches ``silver_web_events``, regardless of arrival order."""
    parents = open_tables(spark, data_dir).named(
        (check.parent for check in get_foreign_key_checks(_RULES.after)), reread=True
    )
    return CleanWebEventsJob(spark, parents, folder).catch_up(
        stream_input(spark, data_dir, "raw_web_events")
    )
