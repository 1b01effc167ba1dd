"""Daily batch that loads delivered files through bronze, silver and gold, with quality gates and run tracking.

Each stage reads the persisted output of earlier stages, never their DataFrames, and writes its own
output atomically. A run interrupted at any point can therefore be restarted by rerunning it.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession

from tillbook.bronze.loading import load_deliveries
from tillbook.bronze.records import Bronze, BronzeEvidence
from tillbook.gold.schema import EXECUTIVE_KPIS_DAILY
from tillbook.operators.frames import create_literal_df, summarize
from tillbook.plans.layers import stage_gold, publish_gold, rebuild_silver
from tillbook.plans.ledger import METRICS, RUNS, STAGES, LedgerTable, derive_run_id
from tillbook.quality.checks import QualityError, enforce_quality_gate
from tillbook.quality.gates import (
    run_bronze_checks,
    run_published_gold_checks,
    run_silver_checks,
)
from tillbook.session import run_in_parallel
from tillbook.sources.inputs import SCHEMAS, read_input
from tillbook.sources.scratch import scratch_scope
from tillbook.sources.stored import KeyedTable
from tillbook.warehouse import Warehouse

_LOG = logging.getLogger(__name__)

REBUILD_STAGE_NAMES = (
    "build_silver",
    "silver_quality_gate",
    "build_gold",
    "validate_gold",
)
STAGE_NAMES = ("load_bronze", "bronze_quality_gate", *REBUILD_STAGE_NAMES)


class BatchRun:
    """A batch run over a warehouse. Its ID is derived solely from ``trigger`` and recorded in every layer.

    The delivered ``files`` are loaded into the warehouse's bronze table. Silver is built from that table,
    or from ``bronze`` if provided.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        trigger: str,
        files: DataFrame | None = None,
        bronze: Bronze | None = None,
    ):
        self.warehouse = warehouse
        self.trigger = trigger
        self.run_id = derive_run_id(trigger)
        self.runs, self.stages, self.metrics = (
            LedgerTable(warehouse, kind) for kind in (RUNS, STAGES, METRICS)
        )
        self.deliveries = KeyedTable(
            warehouse.spark,
            f"{warehouse.ops_folder}/deliveries",
            ["delivery_id", "source_file"],
        )
        self._files = files
        self._given_bronze = bronze

    def run(self, stages: Sequence[str] = STAGE_NAMES, resume: bool = False) -> None:
        """Run the named stages in order. Each is a method of this class and may return metrics to record.

        If a stage fails, its error is recorded and re-raised, and later stages do not run.
        With ``resume``, execution starts at the first stage that has not yet succeeded in this run.
        """
        previous_statuses = self.stage_statuses() if resume else {}
        with self._recorder() as submit_reports:
            pending_reports: list[dict] = []
            for stage_name in dropwhile(
                lambda stage: previous_statuses.get(stage) == "SUCCESS", stages
            ):
                submit_reports(
                    *pending_reports,
                    self._status("stage", stage_name, "RUNNING"),
                    self._status("run", stage_name, "RUNNING"),
                )
                try:
                    with scratch_scope(self.warehouse.spark):
                        stage_metrics = getattr(self, stage_name)() or {}
                except Exception as error:
                    submit_reports(
                        *(
                            self._status(kind, stage_name, "FAILED", str(error))
                            for kind in ("stage", "run")
                        )
                    )
                    raise
                pending_reports = [
                    self._report(
                        "metric", metric_name=key, metric_value=stage_metrics[key]
                    )
                    for key in stage_metrics
                ]
                pending_reports.append(self._status("stage", stage_name, "SUCCESS"))
            submit_reports(*pending_reports, self._status("run", "finished", "SUCCESS"))

    def stage_statuses(self) -> dict[str, str]:
        """Return the recorded status of each stage that this run has started."""
        if not self.stages.stored.exists():
            return {}
        stages_df = self.stages.read()
        return {
            row.stage_name: row.status
            for row in stages_df.filter(stages_df.run_id == self.run_id).collect()
        }

    def load_bronze(self) -> Mapping[str, int]:
        """Append new records from accepted deliveries to bronze, and report rejected deliveries in ``deliveries``."""
        if self._files is None:
            return {}
        validation_df = load_deliveries(self._files, self.warehouse.bronze, self.run_id)
        self.deliveries.upsert(validation_df)
        counts = summarize(
            validation_df.select("delivery_id", "delivery_accepted").distinct(),
            accepted_deliveries="count_if(delivery_accepted)",
            refused_deliveries="count_if(NOT delivery_accepted)",
        ).first()
        if counts.refused_deliveries:
            _LOG.warning(
                "%d deliveries were refused; see %s",
                counts.refused_deliveries,
                self.deliveries.root,
            )
        return counts.asDict()

    def bronze_quality_gate(self) -> None:
        """Fail the run unless bronze is non-empty and has traceable lineage."""
        enforce_quality_gate(
            "The bronze quality gate", run_bronze_checks(self._bronze())
        )

    def build_silver(self) -> None:
        """Rebuild the silver tables and the quarantine from all bronze data."""
        rebuild_silver(self._bronze(), self.warehouse.silver)

    def silver_quality_gate(self) -> None:
        """Fail the run unless the persisted silver tables pass the checks required to build gold."""
        enforce_quality_gate(
            "The silver quality gate",
            run_silver_checks(self.warehouse.silver.tables(), self._bronze()),
        )

    def build_gold(self) -> None:
        """Rebuild the gold tables from persisted silver and publish them if they pass their quality gate."""
        publish_gold(
            stage_gold(self.warehouse.silver.tables(), self.run_id, self.warehouse.gold)
        )

    def validate_gold(self) -> Mapping[str, int]:
        """Validate the published gold tables and return their row counts."""
        gold_tables = self.warehouse.gold.tables()
        orders = self.warehouse.silver.tables()["orders"]
        counts = enforce_quality_gate(
            "The check of published gold",
            run_published_gold_checks(gold_tables, orders, self.run_id),
        )
        return {table: int(count) for table, count in counts.items()}

    def _bronze(self) -> Bronze:
        return self._given_bronze or BronzeEvidence(self.warehouse.bronze.read())

    def _status(
        self, kind: str, stage_name: str, status: str, error: str | None = None
    ) -> dict:
        return self._report(
            kind,
            trigger_id=self.trigger,
            stage_name=stage_name,
            status=status,
            error_message=error,
        )

    def _report(self, kind: str, **fields: object) -> dict:
        now = datetime.now(timezone.utc).isoformat()
        return {
            "report_id": time.time_ns(),
            "run_id": self.run_id,
            "report_kind": kind,
            "reported_at": now,
            **fields,
        }

    @contextmanager
    def _recorder(self) -> Iterator[Callable[..., None]]:
        """Yield a callback that writes reports in order on a background thread. Wait for all writes on exit."""
        futures = []
        with ThreadPoolExecutor(1) as executor:
            yield lambda *reports: futures.append(executor.submit(self._store, reports))
        for future in futures:
            future.result()

    def _store(self, reports: Sequence[dict]) -> None:
        reports_df = create_literal_df(
            self.warehouse.spark, reports, SCHEMAS["run_reports"]
        )
        kinds = {report["report_kind"] for report in reports}
        tables = [
            table
            for table in (self.runs, self.stages, self.metrics)
            if table.kind.name in kinds
        ]
        run_in_parallel(
            self.warehouse.spark, lambda table: table.apply(reports_df), tables
        )


def daily_batch_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger: str = "manual",
) -> DataFrame:
    """Process the delivered files in ``data_dir`` through all layers and return the published executive KPIs.

    If a layer is empty or a quality gate fails, the run is recorded as FAILED and an empty DataFrame is returned.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    try:
        BatchRun(
            warehouse, trigger, read_input(spark, data_dir, "delivered_files")
        ).run()
    except QualityError as error:
        _LOG.error("Run %s stopped: %s", trigger, error)
        columns = {**EXECUTIVE_KPIS_DAILY.columns, "run_id": "STRING"}
        return create_literal_df(
            spark, [], ", ".join(f"{name} {type_}" for name, type_ in columns.items())
        )
    return warehouse.gold.tables()["executive_kpis_daily"]
