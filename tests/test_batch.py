"""Test the daily batch from source files to gold tables, including restarts and the run ledger."""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

import pytest
from tests.compare import assert_matches_duckdb, run_duckdb_query
from tests.shop import Shop
from tillbook.gold.schema import GOLD_TABLES
from tillbook.plans.batch import STAGE_NAMES, BatchRun, daily_batch_run
from tillbook.plans.ledger import RUNS, LedgerTable
from tillbook.plans.restart_drill import batch_restart_after_stop
from tillbook.sources.inputs import read_input
from tillbook.warehouse import Warehouse


@pytest.fixture(scope="module")
def published(spark, sample_dir, tmp_path_factory):
    """Run the batch once on the sample deliveries and return the warehouse and the run's result."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("published"))
    return warehouse, daily_batch_run(
        spark, sample_dir, warehouse.root, trigger="nightly"
    )


def test_batch_run_is_recorded_in_ledger(published):
    warehouse, kpis_df = published
    run = BatchRun(warehouse, "nightly")
    (run_row,) = run.runs.read().collect()
    assert (run_row.status, run_row.trigger_id) == (
        "SUCCESS",
        "nightly",
    ) and run_row.started_at < run_row.finished_at
    assert run.stage_statuses() == dict.fromkeys(STAGE_NAMES, "SUCCESS")
    metrics = dict(run.metrics.read().select("metric_name", "metric_value").collect())
    assert metrics["silver_orders"] == metrics["gold_order_360"] > 0
    assert metrics["gold_executive_kpis_daily"] == kpis_df.count()
    assert (
        metrics["refused_deliveries"] * 19
        == run.deliveries.read().filter("NOT delivery_accepted").count()
        > 0
    )


def test_run_without_records_fails_before_writing_silver_or_gold(spark, tmp_path):
    shop = Shop()
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    shop.deliver(1, {})
    result_df = daily_batch_run(spark, shop.write(tmp_path), warehouse.root)
    assert result_df.isEmpty() and result_df.columns == [
        *GOLD_TABLES["executive_kpis_daily"].columns,
        "run_id",
    ]
    (run_row,) = LedgerTable(warehouse, RUNS).read().collect()
    assert run_row.status == "FAILED" and "has_records" in run_row.error_message
    assert not warehouse.silver.exists() and not warehouse.gold.exists()


def test_restart_produces_same_tables_as_uninterrupted_run(spark, messy_dir, tmp_path):
    rows = batch_restart_after_stop(spark, messy_dir, str(tmp_path)).collect()
    assert [row.status for row in rows] == [
        "SUCCESS",
        "SUCCESS",
        "FAILED",
        "NOT_RUN",
    ] + ["SUCCESS"] * 4
    assert [rows[-1][-2:]] == run_duckdb_query("order_360", messy_dir).aggregate(
        "count(*), sum(net_revenue)"
    ).fetchall()
    warehouse = Warehouse(spark, tmp_path)
    assert (warehouse.silver.version(), warehouse.gold.version()) == (1, 1)
    for name in GOLD_TABLES.keys() - {"product_daily"}:
        assert_matches_duckdb(warehouse.gold.tables()[name], name, messy_dir)


def test_failed_quality_gate_stops_initial_run_and_restart(spark, tmp_path):
    shop = Shop().add_basics()
    shop.add("products", source_file="of_no_source.json")
    rows = batch_restart_after_stop(spark, shop.write(tmp_path)).collect()
    assert [row.status for row in rows] == [
        "SUCCESS",
        "FAILED",
        "NOT_RUN",
        "NOT_RUN",
    ] * 2


def test_ledger_upsert_is_idempotent_and_order_independent(spark, messy_dir, tmp_path):
    ledger = LedgerTable(Warehouse(spark, tmp_path), RUNS)
    reports_df = read_input(spark, messy_dir, "run_reports")
    for batch in Random(2).sample([0, 1, 2, 3, 0, 2], k=6):
        ledger.apply(reports_df.filter(f"pmod(hash(report_id), 4) = {batch}"))
    assert_matches_duckdb(ledger.read(), "run_status_upsert", messy_dir)
