"""Tests that streaming results are unaffected by arrival order, batching, or a crash before a batch is committed."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tests.compare import assert_matches_duckdb, assert_same_rows, run_duckdb_query
from tests.shop import Shop, write_rows
from tillbook.sources.inputs import stream_input
from tillbook.streaming.captures import CaptureMatchJob
from tillbook.streaming.funnel import CampaignFunnelJob, stream_campaign_funnel
from tillbook.streaming.states import LatestStateJob
from tillbook.streaming.visits import WebVisitsJob, stream_web_visits
from tillbook.streaming.web_events import CleanWebEventsJob
from tillbook.warehouse import open_tables

NUM_BATCHES = 3


def stream_with_batch_replay(
    job, source_dir: str, tables: list[str], landing_dir: Path
):
    """Stream the tables in shuffled batches, failing the second after it is applied so that Spark replays it."""
    rows = {
        table: pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()
        for table in tables
    }
    for table_rows in rows.values():
        Random(4).shuffle(table_rows)
    original_apply = job.apply

    def apply_and_crash(batch, batch_id):
        original_apply(batch, batch_id)
        raise ConnectionError("made up for the test")

    for batch_index in range(NUM_BATCHES):
        for table in tables:
            write_rows(
                table,
                rows[table][batch_index::NUM_BATCHES],
                landing_dir / f"{table}.parquet" / f"{batch_index}.parquet",
            )
        streams = [stream_input(job.spark, str(landing_dir), table) for table in tables]
        if batch_index == 1:
            job.apply = apply_and_crash
            with pytest.raises(StreamingQueryException, match="made up"):
                job.catch_up(*streams)
            job.apply = original_apply
        result = job.catch_up(*streams)
    return result


@pytest.mark.parametrize(
    "job_class, tables, statement",
    [
        (LatestStateJob, ["raw_order_events"], "stream_current_states"),
        (CampaignFunnelJob, ["raw_web_events"], "stream_campaign_funnel"),
        (WebVisitsJob, ["raw_web_events"], "stream_web_visits"),
        (
            CaptureMatchJob,
            ["raw_orders", "raw_order_events"],
            "stream_order_capture_match",
        ),
    ],
)
def test_results_are_independent_of_batching_order_and_replay(
    spark, messy_dir, tmp_path, many_partitions, job_class, tables, statement
):
    result = stream_with_batch_replay(
        job_class(spark, tmp_path / "job"), messy_dir, tables, tmp_path
    )
    assert_matches_duckdb(result, statement, messy_dir)


def test_streamed_web_events_and_quarantine_match_silver(
    spark, messy_dir, messy_with_silver, tmp_path
):
    parent_tables = open_tables(spark, messy_with_silver).named(
        ["customers", "orders", "sales_channels"]
    )
    job = CleanWebEventsJob(spark, parent_tables, tmp_path / "job")
    assert_matches_duckdb(
        stream_with_batch_replay(job, messy_dir, ["raw_web_events"], tmp_path),
        "stream_web_event_dedup",
        messy_dir,
    )
    rejected = run_duckdb_query("rejected_records", messy_dir).filter(
        "source_entity = 'web_events'"
    )
    assert_same_rows(
        job.quarantine.read().select("raw_record_id", "rejection_reason").collect(),
        rejected.select("raw_record_id, rejection_reason").fetchall(),
    )


def test_late_event_merges_two_visits(spark, tmp_path):
    def ingest_and_count_visit_events(file_name: str, *event_times: str) -> list[int]:
        shop = Shop()
        for event_time in event_times:
            shop.event(
                "web",
                "PAGE_VIEW",
                f"2025-03-01T{event_time}",
                event_id=event_time,
                session_id="S",
            )
        write_rows(
            "raw_web_events",
            shop.rows["raw_web_events"],
            tmp_path / "raw_web_events.parquet" / file_name,
        )
        return [
            row.event_count
            for row in sorted(
                stream_web_visits(spark, str(tmp_path), tmp_path / "job").collect()
            )
        ]

    assert ingest_and_count_visit_events(
        "on_time", "10:00:00", "11:00:00", "11:30:00.000001"
    ) == [1, 1, 1]
    assert ingest_and_count_visit_events("late", "10:30:00") == [3, 1]


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "raw_web_events.parquet").mkdir()
    assert stream_campaign_funnel(spark, str(tmp_path)).collect() == []
