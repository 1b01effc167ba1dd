"""Parse, deduplicate and validate a source's raw records, splitting them into accepted and rejected."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillbook.bronze.records import select_source_records
from tillbook.functions.parsing import trim_whitespace
from tillbook.operators.counting import count_duplicate_ids
from tillbook.operators.frames import (
    estimate_size_in_bytes,
    project,
    summarize,
    union_all,
)
from tillbook.operators.joins import lookup_join
from tillbook.operators.running import find_hot_key_hashes
from tillbook.operators.screening import (
    IS_SURVIVOR_COLUMN,
    REJECTION_REASON_COLUMN,
    apply_checks,
    leading_copies,
    ranked_copies,
    get_foreign_key_checks,
    find_orphan_keys,
)
from tillbook.silver.rules import RULES, Parser, SourceRules
from tillbook.sources.inputs import LINEAGE_COLUMNS

# Tie-break order for otherwise equal duplicates. The last term resolves all ties, so rebuilds are deterministic.
DEDUP_ORDER = "loaded_at DESC, source_file, source_row_number DESC, copy_order DESC"
# Above this size, scanning one column of a source is cheaper than shuffling all of its columns.
LARGE_SOURCE_BYTES = 16 * 1024 * 1024


def parse_columns(
    rows: DataFrame, parsers: Mapping[str, Parser], untrimmed: Sequence[str] = ()
) -> DataFrame:
    """Trim and parse the given string columns, using two projections so each is trimmed only once."""
    passthrough_columns = [column for column in rows.columns if column not in parsers]
    trimmed_df = project(
        rows,
        *passthrough_columns,
        **{
            name: name if name in untrimmed else trim_whitespace(name)
            for name in parsers
        },
    )
    return project(
        trimmed_df,
        *passthrough_columns,
        **{name: parse(name) for name, parse in parsers.items()},
    )


def cast_records(raw_df: DataFrame, rules: SourceRules) -> DataFrame:
    """Cast each field of a source's raw records to its declared type."""
    return parse_columns(raw_df, rules.fields, rules.untrimmed)


def parse_bronze_records(bronze_df: DataFrame, source: str) -> DataFrame:
    """Extract and cast the records of ``source`` from its bronze table, batch or streaming."""
    return cast_records(
        select_source_records(bronze_df, source, list(RULES[source].fields)),
        RULES[source],
    )


def is_large(df: DataFrame) -> bool:
    """Return whether a source justifies extra jobs to reduce shuffles and parsing. Affects plans, never results."""
    return estimate_size_in_bytes(df) > LARGE_SOURCE_BYTES


def get_dedup_candidates(
    typed_df: DataFrame, rules: SourceRules, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return all records, with a rejection reason on those that fail the pre-deduplication checks."""
    return apply_checks(typed_df, rules.before, parents, "raw_record_id")


def filter_referenced_parents(
    copies: DataFrame, rules: SourceRules, parents: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return a source's parent tables, with non-lookup tables filtered to the keys that ``copies`` references.

    Validating a small batch then scans the large parent tables without shuffling them.
    """
    referenced_parents = {}
    for check in get_foreign_key_checks(rules.after):
        referenced_parents[check.parent] = parents[check.parent]
        if not RULES[check.parent].is_lookup:
            keys_df = project(copies, **{check.parent_key: check.column}).distinct()
            referenced_parents[check.parent] = parents[check.parent].join(
                keys_df, check.parent_key, "left_semi"
            )
    return referenced_parents


def deduplicate_and_validate(
    copies: DataFrame,
    rules: SourceRules,
    parents: Mapping[str, DataFrame],
    may_keep_losers: bool = False,
) -> DataFrame:
    """Deduplicate the output of :func:`get_dedup_candidates` by key and flag valid survivors in ``is_accepted``.

    For large sources, foreign keys to non-lookup tables are checked on distinct values, with identical results.
    With ``may_keep_losers``, a large source without hot keys also returns its duplicates as rejected
    rows that are not ``is_leader``, so building the quarantine needs no second pass.
    """
    non_lookup_checks = [
        check
        for check in get_foreign_key_checks(rules.after)
        if not RULES[check.parent].is_lookup
    ]
    orphan_keys = {}
    if non_lookup_checks and is_large(copies):
        orphan_keys = {
            check: find_orphan_keys(copies, check, parents[check.parent])
            for check in non_lookup_checks
        }
    keep_duplicates = (
        may_keep_losers
        and is_large(copies)
        and find_hot_key_hashes(copies, rules.unique.key).isEmpty()
    )
    ranked_df = (ranked_copies if keep_duplicates else leading_copies)(
        copies, rules.unique, DEDUP_ORDER
    )
    validated_df = apply_checks(
        ranked_df, rules.after, parents, "raw_record_id", orphan_keys
    )
    return project(
        validated_df,
        "*",
        **rules.derived,
        is_accepted=f"{REJECTION_REASON_COLUMN} IS NULL",
    )


def accepted(leaders: DataFrame, rules: SourceRules) -> DataFrame:
    """Build a source's silver table. In history tables, flag each entity's latest versions as ``is_current``."""
    columns = (*rules.fields, *rules.derived)
    accepted_df = leaders.filter("is_accepted").selectExpr(*columns, *LINEAGE_COLUMNS)
    if not rules.history_of:
        return accepted_df
    latest_df = summarize(
        accepted_df,
        rules.history_of,
        valid_from_utc="max(valid_from_utc)",
        is_latest="true",
    )
    flagged_df = lookup_join(
        accepted_df, latest_df, [rules.history_of, "valid_from_utc"]
    )
    return flagged_df.selectExpr(
        *columns, "is_latest IS NOT NULL AS is_current", *LINEAGE_COLUMNS
    )


def rejected(copies: DataFrame, leaders: DataFrame, source: str) -> DataFrame:
    """Return every rejected record with its rejection reason, concatenated key and lineage columns.

    Unless :func:`deduplicate_and_validate` retained them, duplicates are found by joining on the unique record id.
    Ranking all records per key instead would send every row of a hot key to a single task.
    """
    unique_rule = RULES[source].unique
    key_exprs = ", ".join(f"CAST({column} AS STRING)" for column in unique_rule.key)
    # Records with the same id must get the same verdict, which only the join guarantees.
    if (
        IS_SURVIVOR_COLUMN in leaders.columns
        and not count_duplicate_ids(copies, "raw_record_id").first().surplus
    ):
        validated_df = project(leaders, "*", verdict=REJECTION_REASON_COLUMN)
    else:
        survivors_df = (
            leaders.filter(IS_SURVIVOR_COLUMN)
            if IS_SURVIVOR_COLUMN in leaders.columns
            else leaders
        )
        validated_df = copies.join(
            project(
                survivors_df,
                "raw_record_id",
                "is_accepted",
                verdict=REJECTION_REASON_COLUMN,
            ),
            "raw_record_id",
            "left",
        )
    return validated_df.filter("is_accepted IS NOT TRUE").selectExpr(
        f"'{source}' AS source_entity",
        f"coalesce(verdict, {REJECTION_REASON_COLUMN}, '{unique_rule.reason}') AS {REJECTION_REASON_COLUMN}",
        f"concat_ws('|', {key_exprs}) AS source_record_id",
        *LINEAGE_COLUMNS,
    )


def quarantined(*rejected_records: DataFrame) -> DataFrame:
    """Union the :func:`rejected` records of the given sources and add a shared ``rejected_at`` timestamp."""
    return project(union_all(rejected_records), "*", rejected_at="current_timestamp()")
