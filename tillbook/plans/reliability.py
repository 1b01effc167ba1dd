"""Reliability metrics for batch stages: failures, unfinished attempts, recoveries and durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.frames import project, summarize
from tillbook.operators.percentiles import compute_percentiles
from tillbook.operators.running import add_running_aggregates
from tillbook.sources.inputs import read_input
from tillbook.sources.scratch import materialize

_STAGE_KEY = ["run_id", "stage_name"]


def compute_stage_reliability(reports: DataFrame) -> DataFrame:
    """Return one row of reliability metrics per stage.

    The reports of each run and stage are split into segments after every terminal status (SUCCESS or
    FAILED). A segment counts as an attempt if it contains a RUNNING report.
    """
    is_valid = "report_kind = 'stage' AND stage_name IS NOT NULL AND status IN ('RUNNING', 'SUCCESS', 'FAILED')"
    order_by = ["reported_at", "report_id"]
    flagged = project(
        reports.filter(is_valid),
        *_STAGE_KEY,
        *order_by,
        "status",
        is_end="int(status <> 'RUNNING')",
    )
    numbered = project(
        add_running_aggregates(flagged, _STAGE_KEY, order_by, ends=("sum", "is_end")),
        "*",
        stretch="ends - is_end",
    )
    started_at, succeeded_at = (
        f"min(reported_at) FILTER (WHERE status = '{status}')"
        for status in ("RUNNING", "SUCCESS")
    )
    segments = materialize(
        summarize(
            numbered,
            *_STAGE_KEY,
            "stretch",
            is_attempt="bool_or(status = 'RUNNING')",
            outcome="max(nullif(status, 'RUNNING'))",
            seconds=f"(unix_micros({succeeded_at}) - unix_micros({started_at})) / 1e6",
        )
    )
    attempt_aggs = {
        "attempts": "count_if(is_attempt)",
        "failed_attempts": "count_if(is_attempt AND outcome = 'FAILED')",
        "open_attempts": "count_if(outcome IS NULL)",
    }
    run_stats = summarize(
        segments,
        *_STAGE_KEY,
        failed="bool_or(outcome = 'FAILED')",
        last="max_by(outcome, stretch)",
        **attempt_aggs,
    )
    stage_stats = summarize(
        run_stats,
        "stage_name",
        runs="count(*)",
        failed_runs="count_if(failed)",
        recovered_runs="count_if(failed AND last = 'SUCCESS')",
        **{name: f"sum({name})" for name in attempt_aggs},
    )
    durations = compute_percentiles(
        segments, "stage_name", "seconds", median_seconds=0.5, p95_seconds=0.95
    )
    return stage_stats.join(durations, "stage_name", "left")


def stage_reliability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each batch stage fails, hangs and recovers, and how long it takes."""
    return compute_stage_reliability(read_input(spark, data_dir, "run_reports"))
