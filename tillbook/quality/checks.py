"""Compute data quality metrics, compare them with expected values, and raise when a check fails."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from tillbook.operators.frames import project, summarize, union_all


class QualityError(RuntimeError):
    """Raised when a layer fails validation and must not be used downstream."""


def compute_actuals(rows: DataFrame, **aggregates: str) -> DataFrame:
    """Return ``check_name`` and ``actual`` for each named SQL aggregate, in a single pass over ``rows``."""
    totals = summarize(
        rows,
        **{name: f"CAST({expr} AS DECIMAL(24,2))" for name, expr in aggregates.items()},
    )
    stack_args = ", ".join(f"'{name}', `{name}`" for name in aggregates)
    return totals.selectExpr(
        f"stack({len(aggregates)}, {stack_args}) AS (check_name, actual)"
    )


def compute_expected(rows: DataFrame, **aggregates: str) -> DataFrame:
    """Like :func:`compute_actuals`, but for the ``expected`` side of a check."""
    return compute_actuals(rows, **aggregates).withColumnRenamed("actual", "expected")


def duplicate_count_expr(key_columns: Sequence[str]) -> str:
    """Return a SQL aggregate that counts the rows in excess of one per distinct key."""
    return f"count(*) - count(DISTINCT {', '.join(key_columns)})"


def build_check_report(
    metric_dfs: Iterable[DataFrame], informative: Collection[str] = ()
) -> DataFrame:
    """Sum the metrics for each check and mark it PASS or FAIL, or INFO if it is listed in ``informative``.

    The expected value defaults to 0 for checks without a :func:`compute_expected` metric.
    """
    metrics = union_all(metric_dfs)
    expected_expr = (
        "coalesce(sum(expected), 0)" if "expected" in metrics.columns else "0"
    )
    is_info = " OR ".join(f"check_name = '{name}'" for name in informative) or "false"
    checks = summarize(
        metrics,
        "check_name",
        actual="CAST(sum(actual) AS DECIMAL(24,2))",
        expected=f"CAST(IF({is_info}, NULL, {expected_expr}) AS DECIMAL(24,2))",
    )
    return project(
        checks,
        "*",
        status=f"CASE WHEN {is_info} THEN 'INFO' WHEN actual = expected THEN 'PASS' ELSE 'FAIL' END",
    )


def enforce_quality_gate(
    gate_name: str, report: DataFrame
) -> dict[str, Decimal | None]:
    """Raise :class:`QualityError` listing every failed check in ``report``; otherwise return its INFO metrics."""
    rows = sorted(report.collect())
    failures = [
        f"{row.check_name} is {row.actual}" for row in rows if row.status == "FAIL"
    ]
    if failures:
        raise QualityError(f"{gate_name} failed: {', '.join(failures)}")
    return {row.check_name: row.actual for row in rows if row.status == "INFO"}
