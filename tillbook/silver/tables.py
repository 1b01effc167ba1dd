"""The 25 silver tables and how each is derived from bronze."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tillbook.bronze.records import Bronze
from tillbook.operators.screening import get_foreign_key_checks
from tillbook.plans.recipes import TableDefinition
from tillbook.silver import cleaning
from tillbook.silver.inventory_gaps import missing_snapshots
from tillbook.silver.rules import EVENT_ENTITY_KEYS, RULES
from tillbook.silver.states import STATE_TABLES, latest_state
from tillbook.sources.scratch import materialize

SILVER_TABLES = (
    *RULES,
    *STATE_TABLES,
    "missing_inventory_snapshots",
    "rejected_records",
)


def get_survivors_table_name(source: str) -> str:
    """Return the name of the intermediate table of dedup survivors, valid or not. It may also hold their duplicates."""
    return f"{source}_leaders"


def build_silver_definitions(bronze: Bronze) -> dict[str, TableDefinition]:
    """Build the definitions of all silver tables and the intermediate tables that derive them from ``bronze``."""
    definitions: dict[str, TableDefinition] = {}
    for source in RULES:
        definitions.update(_build_source_definitions(bronze, source))
    for state_table, event_table in STATE_TABLES.items():
        definitions[state_table] = TableDefinition(
            partial(latest_state, subject=EVENT_ENTITY_KEYS[event_table]),
            (event_table,),
        )
    snapshot_inputs = ("inventory_snapshots",)
    definitions["missing_inventory_snapshots"] = TableDefinition(
        missing_snapshots, snapshot_inputs, rereads=snapshot_inputs
    )
    definitions["rejected_records"] = TableDefinition(
        cleaning.quarantined, tuple(f"{source}_rejected" for source in RULES)
    )
    return definitions


def _build_source_definitions(
    bronze: Bronze, source: str
) -> dict[str, TableDefinition]:
    rules = RULES[source]
    pre_dedup_parents = tuple(
        check.parent for check in get_foreign_key_checks(rules.before)
    )
    post_dedup_parents = tuple(
        check.parent for check in get_foreign_key_checks(rules.after)
    )

    def build_candidates(*parent_dfs: DataFrame) -> DataFrame:
        records = cleaning.cast_records(
            bronze.records(source, list(rules.fields)), rules
        )
        # Foreign key checks and the quarantine reread the records, so materialize large JSON sources to avoid reparsing.
        if (
            bronze.holds_json(source)
            and not rules.is_lookup
            and cleaning.is_large(records)
        ):
            records = materialize(records)
        return cleaning.get_dedup_candidates(
            records, rules, dict(zip(pre_dedup_parents, parent_dfs))
        )

    def build_survivors(candidates: DataFrame, *parent_dfs: DataFrame) -> DataFrame:
        # Candidates joined to parent tables have no known size and are too expensive to scan for hot keys.
        return cleaning.deduplicate_and_validate(
            candidates,
            rules,
            dict(zip(post_dedup_parents, parent_dfs)),
            may_keep_losers=not pre_dedup_parents,
        )

    candidates_table = f"{source}_copies"
    survivors_table = get_survivors_table_name(source)
    return {
        candidates_table: TableDefinition(
            build_candidates, pre_dedup_parents, is_cheap=True
        ),
        survivors_table: TableDefinition(
            build_survivors,
            (candidates_table, *post_dedup_parents),
            is_cheap=rules.is_lookup,
            partition_by=("is_accepted",),
            is_plain=not rules.is_lookup,
        ),
        source: TableDefinition(
            partial(cleaning.accepted, rules=rules),
            (survivors_table,),
            rereads=(survivors_table,) if rules.history_of else (),
            is_cheap=True,
        ),
        f"{source}_rejected": TableDefinition(
            partial(cleaning.rejected, source=source),
            (candidates_table, survivors_table),
            is_summary=True,
        ),
    }
