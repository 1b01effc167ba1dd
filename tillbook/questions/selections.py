"""Batch point lookups: statements that select the rows for one customer, product or other key value.

Running each lookup separately scales poorly, as both the number of lookups and the scanned table grow.
A statement qualifies if Spark finds it semantically equivalent to a simple equality lookup, regardless of syntax.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame

from tillbook.functions.parsing import quoted
from tillbook.operators.frames import project, summarize
from tillbook.operators.joins import semi_join
from tillbook.operators.ranking import top_n_per_key
from tillbook.questions.guard import LARGEST_ROW_LIMIT
from tillbook.questions.results import json_safe_expr
from tillbook.questions.service import STATEMENT_ERRORS, GoldService

_STRING_LITERAL_PATTERN = r"\x27([^\x27\x5C]*+)\x27"
# Randomly generated per process so it cannot collide with a statement's text. It never appears in results.
_PLACEHOLDER_LITERAL = quoted(uuid4().hex)
_SORT_KEYWORDS = ("asc", "desc", "nulls", "first", "last")


class PointLookup(NamedTuple):
    """A query selecting ``columns`` from a gold ``table`` by equality on ``key``, sorted by the SQL in ``order``."""

    table: str
    key: str
    columns: list[str]
    order: list[str]


def parameterize_string_literal(statements_df: DataFrame) -> DataFrame:
    """Split ``safe_sql`` with exactly one simple string literal into value (``wanted``) and template (``pattern``)."""
    has_single_literal = (
        rf"safe_sql RLIKE r'^[^\x27]*+{_STRING_LITERAL_PATTERN}[^\x27]*+\z'"
    )
    return project(
        statements_df,
        "*",
        wanted=f"IF({has_single_literal}, regexp_extract(safe_sql, r'{_STRING_LITERAL_PATTERN}', 1), NULL)",
        pattern=f"IF({has_single_literal}, regexp_replace(safe_sql, r'{_STRING_LITERAL_PATTERN}', {quoted(_PLACEHOLDER_LITERAL)}), NULL)",
    )


def match_point_lookup(pattern: str, service: GoldService) -> PointLookup | None:
    """Return the point lookup that Spark finds semantically equivalent to ``pattern``, or None."""
    try:
        query_df, tables_used = service.plan(pattern)
        if len(tables_used) != 1:
            return None
        table = tables_used[0].rpartition(".")[2]
        column_types = dict(service.gold[table].dtypes)
        tokens = re.findall(r"\w+", pattern.lower())
        if "where" not in tokens or not all(
            column.lower() in column_types for column in query_df.columns
        ):
            return None
        sort_exprs = _infer_order_by(tokens, query_df.columns, list(column_types))
        order_by_clause = f"ORDER BY {', '.join(sort_exprs)}" if sort_exprs else ""
        for key in dict.fromkeys(
            token
            for token in tokens[tokens.index("where") :]
            if column_types.get(token) == "string"
        ):
            candidate_sql = f"SELECT {', '.join(query_df.columns)} FROM {tables_used[0]} WHERE {key} = {_PLACEHOLDER_LITERAL} {order_by_clause}"
            if query_df.sameSemantics(service.plan(candidate_sql).rows):
                return PointLookup(table, key, query_df.columns, sort_exprs)
    except STATEMENT_ERRORS:
        pass
    return None


def _infer_order_by(
    tokens: Sequence[str], selected_columns: Sequence[str], table_columns: Sequence[str]
) -> list[str]:
    """Infer sort columns (by name or ordinal) and directions after BY. This is a heuristic for Spark to verify."""
    column_by_token = {name: name for name in table_columns} | {
        str(ordinal): name for ordinal, name in enumerate(selected_columns, start=1)
    }
    sort_exprs = []
    for token in tokens[tokens.index("by") :] if "by" in tokens else ():
        if token in column_by_token:
            sort_exprs.append(column_by_token[token])
        elif sort_exprs and token in _SORT_KEYWORDS:
            sort_exprs[-1] += f" {token}"
    return sort_exprs


def answer_point_lookups(
    statements_df: DataFrame, lookup: PointLookup, gold_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return JSON ``rows`` for every ``safe_sql`` sharing a pattern in one scan, each capped at the maximum row limit."""
    table, key, columns, sort_exprs = lookup
    matched_df = semi_join(
        gold_tables[table], project(statements_df, **{key: "wanted"}), [key]
    )
    top_rows_df = top_n_per_key(
        matched_df, [key], ", ".join([*sort_exprs, *columns]), LARGEST_ROW_LIMIT
    )
    struct_args = ", ".join(
        f"'{name}', {json_safe_expr(name, matched_df.schema[name.lower()].dataType)}"
        for name in columns
    )
    json_expr = (
        f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'false'))"
    )
    json_rows_df = project(top_rows_df, "position", wanted=key, answer_row=json_expr)
    answers_df = summarize(
        json_rows_df,
        "wanted",
        rows="sort_array(collect_list(struct(position, answer_row))).answer_row",
    )
    return project(
        statements_df.join(answers_df, "wanted", "left"),
        "safe_sql",
        rows="coalesce(rows, array())",
    )
