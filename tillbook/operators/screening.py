"""Validate records against an ordered list of checks, recording the first failure as the rejection reason.

Each list has exactly one :class:`UniqueKeyCheck`. Earlier checks decide which rows are eligible to survive
deduplication. Later checks apply only to the survivor, and if it fails them, no duplicate replaces it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import first_per_key, prefix_key_with_hash
from tillbook.sources.scratch import materialize

REJECTION_REASON_COLUMN = "rejection_reason"
IS_SURVIVOR_COLUMN = "is_leader"


@dataclass(frozen=True)
class RowCheck:
    """Rejects rows for which the SQL condition ``fails_when`` is true."""

    reason: str
    fails_when: str


@dataclass(frozen=True)
class ForeignKeyCheck:
    """Rejects rows whose ``column`` is null or does not match a unique key in ``parent``.

    Only rows for which the SQL condition ``applies_when`` is true are checked.
    """

    reason: str
    column: str
    parent: str
    parent_key: str
    applies_when: str = "true"


@dataclass(frozen=True)
class UniqueKeyCheck:
    """Deduplicates by ``key``, keeping the row with the latest value in the ``newest`` column, if one is set."""

    reason: str
    key: tuple[str, ...]
    newest: str | None = None


def get_foreign_key_checks(
    checks: Sequence[RowCheck | ForeignKeyCheck],
) -> list[ForeignKeyCheck]:
    """Return the checks that require a parent table."""
    return [check for check in checks if isinstance(check, ForeignKeyCheck)]


def find_orphan_keys(
    df: DataFrame, check: ForeignKeyCheck, parent_df: DataFrame
) -> DataFrame:
    """Return the distinct foreign keys missing from the parent, materialized so that Spark knows their size."""
    parent_keys_df = parent_df.selectExpr(f"{check.parent_key} AS {check.column}")
    return materialize(
        df.select(check.column)
        .distinct()
        .join(parent_keys_df, check.column, "left_anti")
        .hint("rebalance")
    )


def apply_checks(
    df: DataFrame,
    checks: Sequence[RowCheck | ForeignKeyCheck],
    parent_tables: Mapping[str, DataFrame],
    row_id: str,
    orphan_keys_by_check: Mapping[ForeignKeyCheck, DataFrame] | None = None,
) -> DataFrame:
    """Set ``rejection_reason`` from the first check each row fails, preserving any existing reason.

    If the result of :func:`find_orphan_keys` is supplied for a check, it is joined instead of the full
    parent table. As long as it is small enough to broadcast, that check does not shuffle ``df``.
    """
    passthrough_cols = [
        column for column in df.columns if column != REJECTION_REASON_COLUMN
    ]
    reason_exprs = [
        (
            REJECTION_REASON_COLUMN
            if REJECTION_REASON_COLUMN in df.columns
            else "CAST(NULL AS STRING)"
        )
    ]
    for index, check in enumerate(checks):
        if orphan_keys_by_check and check in orphan_keys_by_check:
            is_orphan_col = f"_unknown_{index}"
            orphan_keys_df = orphan_keys_by_check[check].selectExpr(
                "*", f"true AS {is_orphan_col}"
            )
            df = lookup_join(df, orphan_keys_df, [check.column], spread_nulls_by=row_id)
            failure_condition = f"({check.applies_when}) AND ({check.column} IS NULL OR {is_orphan_col})"
        elif isinstance(check, ForeignKeyCheck):
            has_parent_col = f"_known_{index}"
            parent_keys_df = parent_tables[check.parent].selectExpr(
                f"{check.parent_key} AS {check.column}", f"true AS {has_parent_col}"
            )
            df = lookup_join(df, parent_keys_df, [check.column], spread_nulls_by=row_id)
            failure_condition = f"({check.applies_when}) AND {has_parent_col} IS NULL"
        else:
            failure_condition = check.fails_when
        reason_exprs.append(f"CASE WHEN {failure_condition} THEN '{check.reason}' END")
    return df.selectExpr(
        *passthrough_cols,
        f"coalesce({', '.join(reason_exprs)}) AS {REJECTION_REASON_COLUMN}",
    )


def leading_copies(
    checked: DataFrame, unique: UniqueKeyCheck, tie_break: str
) -> DataFrame:
    """Deduplicate by key, keeping the top-ranked valid row, or a rejected row if the key has no valid rows.

    Rejected rows are ranked last instead of being filtered out first, because Spark would push the
    filter down below the parsing step and parse every value twice.
    """
    return first_per_key(checked, unique.key, _build_dedup_order(unique, tie_break))


def ranked_copies(
    checked: DataFrame, unique: UniqueKeyCheck, tie_break: str
) -> DataFrame:
    """Return all rows, setting ``is_leader`` on those :func:`leading_copies` keeps and a rejection reason on the rest.

    This sorts once instead of twice, but sends all rows of a key to one task, so there must be no hot keys.
    """
    window = f"PARTITION BY {', '.join(prefix_key_with_hash(unique.key))} ORDER BY {_build_dedup_order(unique, tie_break)}"
    ranked_df = checked.selectExpr(
        "*", f"row_number() OVER ({window}) = 1 AS {IS_SURVIVOR_COLUMN}"
    )
    passthrough_cols = [
        column for column in ranked_df.columns if column != REJECTION_REASON_COLUMN
    ]
    return ranked_df.selectExpr(
        *passthrough_cols,
        f"coalesce({REJECTION_REASON_COLUMN}, IF({IS_SURVIVOR_COLUMN}, NULL, '{unique.reason}')) AS {REJECTION_REASON_COLUMN}",
    )


def _build_dedup_order(unique: UniqueKeyCheck, tie_break: str) -> str:
    sort_exprs = [f"{REJECTION_REASON_COLUMN} IS NULL DESC"]
    if unique.newest:
        sort_exprs.append(f"{unique.newest} DESC NULLS LAST")
    return ", ".join([*sort_exprs, tie_break])
