"""Batch all breakdown queries in a log, using one scan per table and dimension.

Most questions aggregate one measure by one dimension from a start date, and differ only in that date.
Running them individually would rescan the gold table each time. Breakdowns are detected by comparing
Spark's optimized logical plans, so equivalent statements match even when their SQL text differs.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

from pyspark.sql import DataFrame

from tillbook.functions.parsing import quoted
from tillbook.gold.schema import GOLD_TABLES
from tillbook.operators.frames import project, summarize, union_all
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import prefix_key_with_hash, top_n_per_key
from tillbook.questions.catalog import (
    BREAKDOWN_SQL_TEMPLATE,
    dimensions_of,
    measures_of,
)
from tillbook.questions.guard import LARGEST_ROW_LIMIT
from tillbook.questions.results import json_safe_expr
from tillbook.questions.service import STATEMENT_ERRORS, GoldService

BREAKDOWN_SCHEMA = "form STRING, table STRING, dimension STRING, measure STRING, columns ARRAY<STRING>, tables_used ARRAY<STRING>"

_BREAKDOWN_KEY = ["table", "dimension", "measure"]
_DATE_LITERAL_PATTERN = r"\x27(\d{4}-\d\d-\d\d)\x27"
_PLACEHOLDER_DATE = "1777-07-17"
# The years 0 to 9999 span fewer than 2^22 days.
_MAX_TREE_LEVEL = 22


def parameterize_date_literal(statements: DataFrame) -> DataFrame:
    """Where ``safe_sql`` has exactly one date literal, add the date as ``since`` and the SQL template as ``form``."""
    dates_expr = f"regexp_extract_all(safe_sql, r'{_DATE_LITERAL_PATTERN}', 1)"
    has_single_date = (
        f"size({dates_expr}) = 1 AND NOT contains(safe_sql, '{_PLACEHOLDER_DATE[:4]}')"
    )
    dated_statements = project(
        statements,
        "*",
        since=f"IF({has_single_date}, try_cast({dates_expr}[0] AS DATE), NULL)",
    )
    template_expr = f"regexp_replace(safe_sql, r'{_DATE_LITERAL_PATTERN}', {quoted(quoted(_PLACEHOLDER_DATE))})"
    return project(
        dated_statements, "*", form=f"IF(since IS NULL, NULL, {template_expr})"
    )


def match_breakdown(template: str, service: GoldService) -> dict | None:
    """Return a ``BREAKDOWN_SCHEMA`` row if the template's optimized plan matches a breakdown, otherwise None."""
    try:
        result_df, tables_used = service.plan(template)
        plan = result_df._jdf.queryExecution().optimizedPlan()
    except STATEMENT_ERRORS:
        return None
    if len(tables_used) != 1 or len(result_df.columns) != 2:
        return None
    table_name = tables_used[0].rpartition(".")[2]
    table = GOLD_TABLES[table_name]
    for dimension, measure in product(dimensions_of(table), measures_of(table)):
        if dimension in template.lower() and measure in template.lower():
            breakdown_key = {
                "table": table_name,
                "dimension": dimension,
                "measure": measure,
            }
            candidate_sql = BREAKDOWN_SQL_TEMPLATE.format(
                **breakdown_key, date_column=table.date_column, since=_PLACEHOLDER_DATE
            )
            if result_df.columns[0].lower() != dimension:
                # Plan comparison ignores alias names, but distinguishes aliased from unaliased columns.
                candidate_sql = candidate_sql.replace(
                    dimension, f"{dimension} AS renamed", 1
                )
            if plan.sameResult(
                service.plan(candidate_sql).rows._jdf.queryExecution().optimizedPlan()
            ):
                return {
                    "form": template,
                    **breakdown_key,
                    "columns": result_df.columns,
                    "tables_used": tables_used,
                }
    return None


def answer_breakdowns(
    breakdowns: DataFrame, gold: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each matched statement's result ``rows`` as JSON objects, capped at the maximum row limit."""
    # Safe to collect: the gold schema bounds this to a few dozen rows, regardless of log size.
    scans = summarize(
        breakdowns,
        "table",
        "dimension",
        measures="sort_array(collect_set(measure))",
        earliest="unix_date(min(since))",
    ).collect()
    if not scans:
        return project(breakdowns, "*", rows="CAST(array() AS ARRAY<STRING>)")

    breakdown_keys, totals = [], []
    for table_name, dimension, measures, min_epoch_day in scans:
        breakdown_ids = {
            measure: breakdown_id
            for breakdown_id, measure in enumerate(
                measures, start=len(breakdown_keys) + 1
            )
        }
        breakdown_keys += [
            quoted(f"{table_name}.{dimension}.{measure}") for measure in measures
        ]
        totals.append(
            _compute_totals_since(
                gold[table_name], table_name, dimension, breakdown_ids, min_epoch_day
            )
        )
    breakdown_id_expr = f"int(array_position(array({', '.join(breakdown_keys)}), concat_ws('.', {', '.join(_BREAKDOWN_KEY)})))"
    indexed_breakdowns = project(breakdowns, "*", kind=breakdown_id_expr)
    top_members = _get_top_members(
        union_all(totals), indexed_breakdowns.select("kind", "since").distinct()
    )
    total_json_expr = (
        "coalesce(IF(is_count, string(bigint(total)), string(double(total))), 'null')"
    )
    entries_expr = f"sort_array(collect_list(struct(position, member, {total_json_expr} AS number)))"
    answers = summarize(top_members, "kind", "since", entries=entries_expr)
    dimension_name_expr, measure_name_expr = (
        _to_json_expr(f"columns[{index}]") for index in (0, 1)
    )
    joined_df = indexed_breakdowns.join(answers, ["kind", "since"], "left")
    json_keys_df = project(
        joined_df,
        "*",
        keys=f"array(concat('{{', {dimension_name_expr}, ':'), concat(',', {measure_name_expr}, ':'))",
    )
    row_json_expr = "concat(keys[0], entry.member, keys[1], entry.number, '}')"
    return project(
        json_keys_df,
        *breakdowns.columns,
        rows=f"coalesce(transform(entries, entry -> {row_json_expr}), array())",
    )


def _to_json_expr(value: str) -> str:
    return f"regexp_extract(to_json(array({value})), '(?s)^.(.*).', 1)"


def _compute_totals_since(
    df: DataFrame,
    table_name: str,
    dimension: str,
    breakdown_ids: Mapping[str, int],
    min_epoch_day: int,
) -> DataFrame:
    """Compute each measure's reverse cumulative ``total`` by date for each JSON-encoded dimension ``member``.

    A total applies to any query that starts between ``first_day`` (the day after the member's previous date)
    and ``last_day``, inclusive. ``breakdown_ids`` maps each measure to its ID in the ``kind`` column.
    """
    table = GOLD_TABLES[table_name]
    filtered_df = df.filter(
        f"{table.date_column} >= date_from_unix_date({min_epoch_day})"
    )
    projected_df = project(
        filtered_df,
        *breakdown_ids,
        value=dimension,
        last_day=f"unix_date({table.date_column})",
    )
    daily_totals = summarize(
        projected_df,
        "value",
        "last_day",
        **{name: f"CAST(sum({name}) AS DECIMAL(24,2))" for name in breakdown_ids},
    )
    descending_window = (
        "OVER (PARTITION BY xxhash64(value), value ORDER BY last_day DESC)"
    )
    cumulative_totals = project(
        daily_totals,
        "value",
        "last_day",
        first_day=f"coalesce(lead(last_day) {descending_window} + 1, {min_epoch_day})",
        **{name: f"sum({name}) {descending_window}" for name in breakdown_ids},
    )
    member_expr = _to_json_expr(json_safe_expr("value", df.schema[dimension].dataType))
    stack_args = ", ".join(
        f"{breakdown_id}, {name}, {table.columns[name] == 'INT'}"
        for name, breakdown_id in breakdown_ids.items()
    )
    return project(cumulative_totals, "*", member=member_expr).selectExpr(
        "member",
        "first_day",
        "last_day",
        f"stack({len(breakdown_ids)}, {stack_args}) AS (kind, total, is_count)",
    )


def _get_top_members(totals: DataFrame, queries: DataFrame) -> DataFrame:
    """Return the top members by total, with their ``position``, for each requested ``kind`` and ``since`` date.

    Uses a segment tree over dates, where each node (``cell``) at level n spans 2^n days. A total's date range
    decomposes into at most two nodes per level, and a query date falls in one node per level. A member in a date's
    top N is also in the top N of one of its nodes, so each node is pruned to its top N before joining the queries.
    """
    levels = project(
        totals,
        "*",
        level="explode(sequence(0, int(ceil(log2(last_day - first_day + 1)))))",
    )
    covered_ranges = project(
        levels,
        "*",
        low="shiftright(first_day - 1, level) + 1",
        high="shiftright(last_day + 1, level) - 1",
    ).filter("low <= high")
    boundary_nodes_expr = (
        "explode(array(IF(low % 2 <> 0, low, NULL), IF(high % 2 = 0, high, NULL)))"
    )
    nodes = project(
        covered_ranges,
        "kind",
        "level",
        "member",
        "total",
        "is_count",
        cell=boundary_nodes_expr,
    )
    node_key = ["kind", "level", "cell"]
    order_by = "total DESC, member"
    top_per_node = top_n_per_key(
        nodes.filter("cell IS NOT NULL"),
        prefix_key_with_hash(node_key),
        order_by,
        LARGEST_ROW_LIMIT,
    )

    probes = project(queries, "*", level=f"explode(sequence(0, {_MAX_TREE_LEVEL}))")
    probes = project(probes, "*", cell="shiftright(unix_date(since), level)")
    candidates = top_per_node.drop("position").join(probes, node_key)
    return top_n_per_key(candidates, ["since", "kind"], order_by, LARGEST_ROW_LIMIT)
