"""The run ledger: tables with one row per run, per run and stage, and per run and metric.

Runs emit reports with the ``run_reports`` schema, and the ledger upserts them. Every stored row
tracks its earliest and latest report, so merging is commutative and idempotent: batches may be
split arbitrarily, arrive out of order or be applied twice, with the same result.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.frames import project, summarize
from tillbook.sources.inputs import read_input
from tillbook.sources.stored import KeyedTable
from tillbook.warehouse import Warehouse

MAX_STAGE_ERROR_LENGTH = 5000


def derive_run_id(trigger: str) -> str:
    """Derive a deterministic run id from the scheduler's ``trigger`` name, so retries reuse the same id."""
    return str(uuid5(NAMESPACE_URL, f"tillbook:{trigger}"))


@dataclass(frozen=True)
class LedgerSpec:
    """The reports a ledger table accepts, and the SQL expressions for columns taken from the latest report."""

    name: str
    key: tuple[str, ...]
    required: str
    from_last_report: Mapping[str, str]
    columns: tuple[str, ...]


RUNS = LedgerSpec(
    name="run",
    key=("run_id",),
    required="status",
    from_last_report={
        "trigger_id": "trigger_id",
        "status": "status",
        "current_stage": "stage_name",
        "error_message": "error_message",
        "updated_at": "reported_at",
    },
    columns=(
        "trigger_id",
        "status",
        "current_stage",
        "started_at",
        "finished_at",
        "error_message",
        "updated_at",
    ),
)
STAGES = LedgerSpec(
    name="stage",
    key=("run_id", "stage_name"),
    required="status",
    from_last_report={
        "status": "status",
        "error_message": f"left(error_message, {MAX_STAGE_ERROR_LENGTH})",
        "updated_at": "reported_at",
    },
    columns=("status", "started_at", "finished_at", "error_message", "updated_at"),
)
METRICS = LedgerSpec(
    name="metric",
    key=("run_id", "metric_name"),
    required="metric_name",
    from_last_report={"metric_value": "metric_value", "recorded_at": "reported_at"},
    columns=("metric_value", "recorded_at"),
)


class LedgerTable:
    """A ledger table stored in a warehouse and defined by a :class:`LedgerSpec`."""

    def __init__(self, warehouse: Warehouse, kind: LedgerSpec):
        self.kind = kind
        self.stored = KeyedTable(
            warehouse.spark, f"{warehouse.ops_folder}/{kind.name}s", kind.key
        )

    def apply(self, reports: DataFrame) -> None:
        """Upsert ``reports`` by key, leaving all other rows unchanged."""
        spec = self.kind
        valid_reports = reports.filter(f"report_kind = '{spec.name}'").dropna(
            subset=[*spec.key, spec.required]
        )
        last_report_fields = ", ".join(
            f"{expr} AS {column}" for column, expr in spec.from_last_report.items()
        )
        states = project(
            valid_reports,
            *spec.key,
            first_report="struct(reported_at, report_id, IF(status = 'RUNNING', reported_at, NULL) AS started_at)",
            last_report=f"struct(reported_at, report_id, {last_report_fields})",
            finished_at="IF(status IN ('SUCCESS', 'FAILED'), reported_at, NULL)",
        )
        if self.stored.exists():
            states = states.unionByName(self.stored.read(matching=valid_reports))
        merged = summarize(
            states,
            *spec.key,
            first_report="min(first_report)",
            last_report="max(last_report)",
            finished_at="max(finished_at)",
        )
        self.stored.upsert(merged)

    def read(self) -> DataFrame:
        """Return one row per key. ``started_at`` is set only if the first report has status RUNNING."""
        df = self.stored.read().selectExpr(
            *self.kind.key, "first_report.started_at", "last_report.*", "finished_at"
        )
        return df.select(*self.kind.key, *self.kind.columns)


def replay_reports(
    reports: DataFrame, table: LedgerTable, num_batches: int = 3
) -> DataFrame:
    """Upsert a backlog of reports in roughly equal batches, in arrival order, and return the table."""
    quantiles = reports.selectExpr(
        f"approx_percentile(report_id, array{(*(n / num_batches for n in range(num_batches)), 1.0)})"
    )
    boundaries = sorted(set((quantiles.first()[0] or [])[1:-1]))
    for lower_bound, upper_bound in pairwise([None, *boundaries, None]):
        batch = (
            reports
            if lower_bound is None
            else reports.filter(reports.report_id > lower_bound)
        )
        table.apply(
            batch
            if upper_bound is None
            else batch.filter(reports.report_id <= upper_bound)
        )
    table.stored.compact()
    return table.read()


def _replay_into_ledger(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, kind: LedgerSpec
) -> DataFrame:
    return replay_reports(
        read_input(spark, data_dir, "run_reports"),
        LedgerTable(Warehouse(spark, warehouse_dir), kind),
    )


def run_status_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert one status row per batch run from its reports, across failures and restarts."""
    return _replay_into_ledger(spark, data_dir, warehouse_dir, RUNS)


def stage_status_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert one status row per run and stage, so that a failure can be traced to its stage."""
    return _replay_into_ledger(spark, data_dir, warehouse_dir, STAGES)


def run_metrics_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest value per run and metric. Reruns overwrite values instead of accumulating them."""
    return _replay_into_ledger(spark, data_dir, warehouse_dir, METRICS)
