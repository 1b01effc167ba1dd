"""Fault injection drill: fail a run partway through writing gold, then restart it to verify safe recovery."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.arithmetic import sum_money
from tillbook.operators.frames import create_literal_df, summarize
from tillbook.plans.batch import REBUILD_STAGE_NAMES, BatchRun
from tillbook.quality.checks import QualityError
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.stored import Layer
from tillbook.warehouse import Warehouse, open_bronze

_LOG = logging.getLogger(__name__)

_SCHEMA = "attempt INT, stage_name STRING, status STRING, order_rows BIGINT, net_revenue DECIMAL(24,2)"


class InjectedFailure(RuntimeError):
    """Raised by the drill to simulate a write failure."""


class _FailingGoldLayer(Layer):
    """A gold layer that writes ``order_360`` and fails on every other table."""

    def write(self, rows: DataFrame, folder: str, name: str) -> DataFrame:
        if name != "order_360":
            raise InjectedFailure(f"Stopped on purpose before writing {name}")
        return super().write(rows, folder, name)


def batch_restart_after_stop(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fail a run while it writes gold, restart it, and return the stored stage statuses after each attempt.

    Both attempts use the same run id and share only the warehouse files. A successful
    ``validate_gold`` row also includes the row count and net revenue of the stored ``order_360``.
    """
    root = warehouse_dir or new_scratch_path(spark)
    rows = []
    for attempt in (1, 2):
        warehouse = Warehouse(spark, root)
        if attempt == 1:
            warehouse.gold = _FailingGoldLayer(spark, warehouse.gold.root)
        run = BatchRun(warehouse, "restart drill", bronze=open_bronze(spark, data_dir))
        try:
            run.run(REBUILD_STAGE_NAMES, resume=attempt > 1)
        except (InjectedFailure, QualityError) as error:
            _LOG.info("Attempt %d stopped: %s", attempt, error)

        statuses = run.stage_statuses()
        for name in REBUILD_STAGE_NAMES:
            rows.append(
                {
                    "attempt": attempt,
                    "stage_name": name,
                    "status": statuses.get(name, "NOT_RUN"),
                }
            )
        if statuses.get("validate_gold") == "SUCCESS":
            order_360 = warehouse.gold.tables()["order_360"]
            totals = summarize(
                order_360, order_rows="count(*)", net_revenue=sum_money("net_revenue")
            )
            rows[-1] |= totals.first().asDict()
    return create_literal_df(spark, rows, _SCHEMA)
