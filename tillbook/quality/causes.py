"""Trace rejected records to their root causes and detect event sequence violations."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.frames import project, summarize, union_all
from tillbook.operators.joins import lookup_join
from tillbook.operators.screening import REJECTION_REASON_COLUMN, get_foreign_key_checks
from tillbook.silver.rules import EVENT_ENTITY_KEYS, RULES
from tillbook.sources.scratch import materialize
from tillbook.warehouse import open_tables

# The expected order of event types for each source.
EVENT_SEQUENCES = {
    "payment_events": ("PAYMENT_AUTHORIZED", "PAYMENT_CAPTURED"),
    "refund_events": ("REFUND_ISSUED", "REFUND_COMPLETED"),
    "return_events": ("RETURN_REQUESTED", "RETURN_RECEIVED", "RETURN_CLOSED"),
    "support_events": ("SUPPORT_TICKET_CREATED", "SUPPORT_TICKET_CLOSED"),
}

_FOREIGN_KEY_CHECKS = {
    source: get_foreign_key_checks((*rules.before, *rules.after))
    for source, rules in RULES.items()
}
_PARENT_KEYS = {
    check.parent: check.parent_key
    for checks in _FOREIGN_KEY_CHECKS.values()
    for check in checks
}
_RECORD_COLUMNS = ("source_entity", "raw_record_id", REJECTION_REASON_COLUMN)
_ROOT_CAUSE_COLUMNS = ["root_entity", "root_record_id", "root_reason"]


def _get_dependency_depth(source: str) -> int:
    return max(
        (
            1 + _get_dependency_depth(check.parent)
            for check in _FOREIGN_KEY_CHECKS[source]
        ),
        default=0,
    )


def _get_rejection_edges(
    copies: DataFrame, rejected: DataFrame, source: str
) -> DataFrame:
    """Return a source's rejected records, excluding duplicates, as edges from ``name`` to ``parent``."""
    rejections = rejected.filter(
        f"source_entity = '{source}' AND NOT startswith({REJECTION_REASON_COLUMN}, 'duplicate_')"
    ).select(*_RECORD_COLUMNS)
    rejections = rejections.join(copies.drop(REJECTION_REASON_COLUMN), "raw_record_id")
    parent_exprs = (
        f"IF({REJECTION_REASON_COLUMN} = '{check.reason}', concat('{check.parent}:', {check.column}), NULL)"
        for check in _FOREIGN_KEY_CHECKS[source]
    )
    name_expr = f"concat('{source}:', {_PARENT_KEYS.get(source, 'NULL')})"
    return project(
        rejections,
        *_RECORD_COLUMNS,
        name=name_expr,
        parent=f"coalesce({', '.join([*parent_exprs, 'string(NULL)'])})",
    )


def trace_root_causes(
    copies: Mapping[str, DataFrame], rejected: DataFrame
) -> DataFrame:
    """Trace each rejected record through its rejected parents, up to the rules' maximum foreign key depth."""
    edges = materialize(
        union_all(
            _get_rejection_edges(copies[source], rejected, source) for source in RULES
        )
    )
    record_struct = f"struct({', '.join(f'{column} AS {alias}' for column, alias in zip(_RECORD_COLUMNS, _ROOT_CAUSE_COLUMNS))})"
    parents = project(
        edges.filter("name IS NOT NULL"),
        parent="name",
        found=record_struct,
        grandparent="parent",
    )
    traced = project(edges, *_RECORD_COLUMNS, "parent", root=record_struct, depth="0")
    for _ in range(max(map(_get_dependency_depth, RULES))):
        joined = lookup_join(
            traced, parents, ["parent"], spread_nulls_by="raw_record_id"
        )
        updates = {
            "parent": "grandparent",
            "root": "coalesce(found, root)",
            "depth": "depth + int(found IS NOT NULL)",
        }
        traced = project(joined, *_RECORD_COLUMNS, **updates)
    resolved = materialize(traced.select(*_RECORD_COLUMNS, "root.*", "depth"))
    return lookup_join(
        resolved,
        summarize(resolved, *_ROOT_CAUSE_COLUMNS, root_total="count(*)"),
        _ROOT_CAUSE_COLUMNS,
    )


def rejection_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined record with its root-cause record and the number of rejections sharing that root."""
    table_names = (f"{source}_copies" for source in RULES)
    rejected, *source_dfs = open_tables(spark, data_dir).tables(
        "rejected_records", *table_names, reread=["rejected_records"]
    )
    return trace_root_causes(dict(zip(RULES, source_dfs)), rejected)


def find_sequence_violations(
    events: Mapping[str, DataFrame], orders: DataFrame
) -> DataFrame:
    """Return one row per event and sequence violation.

    Events are aggregated to the earliest timestamp per entity and step to avoid a pairwise self-join.
    """
    predecessor_pairs = ", ".join(
        f"'{later}', '{earlier}'"
        for sequence in EVENT_SEQUENCES.values()
        for earlier, later in pairwise(sequence)
    )
    event_columns = ("event_id", "event_type", "order_id", "occurred_at_utc")
    all_events = union_all(
        project(
            events[source],
            *event_columns,
            source_entity=f"'{source}'",
            entity_id=EVENT_ENTITY_KEYS[source],
        )
        for source in EVENT_SEQUENCES
    )
    first_occurrences = summarize(
        project(all_events, "*", step="event_type"),
        "entity_id",
        "step",
        step_at="min(occurred_at_utc)",
    )
    with_predecessor = project(
        all_events, "*", step=f"map({predecessor_pairs})[event_type]"
    )
    joined = lookup_join(
        with_predecessor,
        first_occurrences,
        ["entity_id", "step"],
        spread_nulls_by="event_id",
    )
    joined = lookup_join(
        joined,
        orders.select("order_id", "ordered_at_utc"),
        ["order_id"],
        spread_nulls_by="event_id",
    )
    issues_expr = """stack(3,
        'missing_step', step IS NOT NULL AND step_at IS NULL, step_at,
        'before_previous_step', occurred_at_utc < step_at, step_at,
        'before_order', occurred_at_utc < ordered_at_utc, ordered_at_utc
    ) AS (issue, applies, not_before_utc)"""
    violations = joined.selectExpr("*", issues_expr).filter("applies")
    return violations.select(
        "source_entity",
        "event_id",
        "issue",
        "entity_id",
        *event_columns[1:],
        "not_before_utc",
    )


def event_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment, refund, return and ticket events that skip or precede a prior step, or predate their order."""
    resolver = open_tables(spark, data_dir)
    orders, *events = resolver.tables(
        "orders", *EVENT_SEQUENCES, reread=list(EVENT_SEQUENCES)
    )
    return find_sequence_violations(dict(zip(EVENT_SEQUENCES, events)), orders)
