"""Exact percentiles per key, avoiding Spark's built-in, which collects all values of a key in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.operators.frames import project, summarize
from tillbook.operators.joins import lookup_join
from tillbook.operators.running import add_running_aggregates_in_blocks


def compute_percentiles(
    df: DataFrame, key: str, value_col: str, **percentiles: float
) -> DataFrame:
    """Compute the named percentiles by linear interpolation, returning one row per ``key`` with non-null values."""
    value_counts_df = summarize(
        df.filter(f"{value_col} IS NOT NULL"), key, value_col, times="count(*)"
    )
    cumulative_counts_df = add_running_aggregates_in_blocks(
        value_counts_df, [key], [value_col], through=("sum", "times")
    )
    ranked_df = lookup_join(
        cumulative_counts_df,
        summarize(cumulative_counts_df, key, last_rank="sum(times) - 1"),
        [key],
    )

    def build_percentile_expr(fraction: float) -> str:
        # A value has weight 1 if its rank range includes the target rank; the weight decreases with distance.
        distance = f"greatest(first - {fraction}D * last_rank, {fraction}D * last_rank - (through - 1), 0)"
        return f"sum({value_col} * greatest(1 - {distance}, 0))"

    measures = {
        name: build_percentile_expr(fraction) for name, fraction in percentiles.items()
    }
    return summarize(project(ranked_df, "*", first="through - times"), key, **measures)
