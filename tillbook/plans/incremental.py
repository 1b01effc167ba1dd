"""Incrementally maintain a stored ``order_360`` table using only newly loaded bronze rows.

For each source, a state table holds the deduplication survivor of every key, accepted or rejected.
New rows are deduplicated only against the stored survivors with the same key, records are revalidated
when their parent's validity changes, and only the affected orders are recomputed. Previously merged
bronze rows are never reread. Stored tables are not rewritten, and small merges do not shuffle them.
For large tables, stale rows are read only from the key ranges that contain them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.bronze.records import Bronze, BronzeTables
from tillbook.functions.parsing import quoted
from tillbook.gold.orders import flag_first_orders, order_facts
from tillbook.gold.schema import ORDER_360
from tillbook.operators.frames import project, summarize, union_all
from tillbook.operators.joins import semi_join, lookup_join, apply_upserts
from tillbook.operators.screening import get_foreign_key_checks
from tillbook.session import configure_session, run_in_parallel
from tillbook.silver import cleaning
from tillbook.silver.rules import EVENT_ENTITY_KEYS, RULES
from tillbook.silver.states import latest_state
from tillbook.sources.scratch import materialize, new_scratch_path, scratch_scope
from tillbook.sources.stored import KeyedTable, PreparedUpsert

_EVENTS = ("payment_events", "refund_events", "return_events")

# Sources of the order table in dependency order. Each references only sources in earlier levels.
_DEPENDENCY_LEVELS = (
    ("cities", "sales_channels", "promotions", "products"),
    ("stores", "customers"),
    ("orders",),
    ("order_items", "order_promotions", *_EVENTS),
)


@dataclass(frozen=True)
class _SourceChangeSet:
    """The changes a merge makes to one source.

    Attributes:
        leaders: the pending upsert of the deduplication survivors validated in this merge.
        accepted: the full silver table after the merge.
        images: before images (``sign`` -1) and after images (``sign`` 1) of the affected accepted rows.
    """

    leaders: PreparedUpsert
    accepted: DataFrame
    images: DataFrame


class IncrementalOrders:
    """An ``order_360`` table stored under ``folder``, with the state needed for incremental merges."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = configure_session(spark)
        folder = folder or new_scratch_path(spark)
        self.order_360 = KeyedTable(spark, f"{folder}/order_360", ORDER_360.key)
        self._leaders = {
            source: KeyedTable(
                spark, f"{folder}/leaders/{source}", RULES[source].unique.key
            )
            for level in _DEPENDENCY_LEVELS
            for source in level
        }

    def merge(self, batch: Bronze) -> None:
        """Insert, update and delete orders so the table matches a full rebuild from all rows merged so far.

        The merge is idempotent. Child tables are committed before their parents, so a retry after
        a partial failure still detects the parent changes.
        """
        with scratch_scope(self.spark):
            changes: dict[str, _SourceChangeSet] = {}
            for level in _DEPENDENCY_LEVELS:
                level_changes = run_in_parallel(
                    self.spark,
                    lambda source: self._screen(source, batch, changes),
                    level,
                )
                changes.update(zip(level, level_changes))

            if self.order_360.exists():
                self.order_360.upsert(
                    self._order_changes(changes), delete_flag="is_gone"
                )
            else:
                silver = {source: change.accepted for source, change in changes.items()}
                self.order_360.upsert(
                    _build_orders(flag_first_orders(silver["orders"]), silver)
                )

            for change in reversed(changes.values()):
                change.leaders.commit()

    def _screen(
        self, source: str, batch: Bronze, parents: Mapping[str, _SourceChangeSet]
    ) -> _SourceChangeSet:
        rules = RULES[source]
        stored = self._leaders[source]
        key = list(rules.unique.key)
        records = cleaning.cast_records(
            batch.records(source, list(rules.fields)), rules
        ).dropna(subset=key)
        parent_tables = {name: change.accepted for name, change in parents.items()}

        if stored.exists():
            stale = self._stale_leaders(source, records, parents)
            records = materialize(
                union_all(
                    [
                        records,
                        project(stale, *records.columns, was_accepted="is_accepted"),
                    ]
                )
            )
            parent_tables = cleaning.filter_referenced_parents(
                records, rules, parent_tables
            )
        else:
            records = project(records, "*", was_accepted="false")

        candidates = cleaning.get_dedup_candidates(
            records.drop("was_accepted"), rules, {}
        )
        survivors = stored.prepare(
            cleaning.deduplicate_and_validate(candidates, rules, parent_tables)
        )
        before = project(records.filter("was_accepted"), "*", sign="-1")
        after = project(survivors.rows.filter("is_accepted"), "*", sign="1")
        merged = (
            apply_upserts(stored.read(), survivors.rows, key)
            if stored.exists()
            else survivors.rows
        )
        return _SourceChangeSet(
            survivors, cleaning.accepted(merged, rules), union_all([before, after])
        )

    def _stale_leaders(
        self, source: str, copies: DataFrame, parents: Mapping[str, _SourceChangeSet]
    ) -> DataFrame:
        """Return stored survivors that share a key with a new record or whose parent's validity changed."""
        rules = RULES[source]
        changed_keys = [copies.select(*rules.unique.key).distinct()]
        for check in get_foreign_key_checks(rules.after):
            net_changes = summarize(
                parents[check.parent].images, check.parent_key, sign="sum(sign)"
            )
            changed_keys.append(
                project(
                    net_changes.filter("sign <> 0"), **{check.column: check.parent_key}
                )
            )

        stored = self._leaders[source]
        if stored.is_large():
            return stored.read(
                matching=materialize(
                    union_all(map(stored.keys_with, map(materialize, changed_keys)))
                )
            )
        flagged = stored.read()
        for i, keys in enumerate(changed_keys):
            flagged = lookup_join(
                flagged, keys.selectExpr("*", f"true AS stale_{i}"), keys.columns
            )
        return flagged.filter(
            " OR ".join(f"stale_{i}" for i in range(len(changed_keys)))
        )

    def _order_changes(self, changes: Mapping[str, _SourceChangeSet]) -> DataFrame:
        """Return the ``order_360`` rows that differ from the stored ones, with deletes flagged by ``is_gone``."""
        silver = {source: change.accepted for source, change in changes.items()}

        def get_event_histories(source: str, events: DataFrame) -> DataFrame:
            return semi_join(silver[source], events, [EVENT_ENTITY_KEYS[source]])

        # A changed event may supersede an event of the same entity that references a different order.
        affected_dfs = [
            changes[source].images for source in ("orders", *_DEPENDENCY_LEVELS[-1])
        ]
        affected_dfs += [
            get_event_histories(source, changes[source].images) for source in _EVENTS
        ]
        direct_ids = materialize(
            union_all(df.select("order_id") for df in affected_dfs).distinct()
        )

        # A changed order may move the first-order flag to or from another order of the same customer.
        direct_orders = union_all(
            [
                changes["orders"].images,
                semi_join(silver["orders"], direct_ids, ["order_id"]),
            ]
        )
        customer_orders = flag_first_orders(
            materialize(semi_join(silver["orders"], direct_orders, ["customer_id"]))
        )
        first_orders = union_all(
            df.filter("first_order_flag")
            for df in (customer_orders, self.order_360.read())
        )
        first_orders = semi_join(
            first_orders, changes["orders"].images, ["customer_id"]
        )
        affected_ids = materialize(
            direct_ids.union(first_orders.select("order_id")).distinct()
        )

        inputs = {
            source: semi_join(silver[source], affected_ids, ["order_id"])
            for source in _DEPENDENCY_LEVELS[-1]
        }
        inputs.update(
            {source: get_event_histories(source, inputs[source]) for source in _EVENTS}
        )
        rebuilt = _build_orders(
            semi_join(customer_orders, affected_ids, ["order_id"]), inputs
        )
        changed = _join_old_and_new(
            self.order_360.read(matching=affected_ids), rebuilt
        ).filter("NOT (old <=> new)")
        return project(changed, "order_id", "new.*", is_gone="new IS NULL")


def _build_orders(
    flagged_orders: DataFrame, silver: Mapping[str, DataFrame]
) -> DataFrame:
    states = [
        latest_state(silver[source], EVENT_ENTITY_KEYS[source]) for source in _EVENTS
    ]
    return ORDER_360.conform(
        order_facts(
            flagged_orders, silver["order_items"], silver["order_promotions"], *states
        )
    )


def _join_old_and_new(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join on ``order_id``, with the other columns in ``old`` and ``new`` structs (null if absent)."""
    struct_expr = f"struct({', '.join(column for column in ORDER_360.columns if column != 'order_id')})"
    return project(old, "order_id", old=struct_expr).join(
        project(new, "order_id", new=struct_expr), "order_id", "full"
    )


def order_360_incremental_merge(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-04-01T00:00:00Z"
) -> DataFrame:
    """Build the order table from rows loaded before ``cutoff``, merge the rest, and compare the two versions.

    Returns one row per order in either version, marked inserted, deleted, updated or unchanged.
    """
    table = IncrementalOrders(spark)
    before_cutoff = f"loaded_at < TIMESTAMP {quoted(cutoff)}"
    table.merge(BronzeTables(spark, data_dir, only=before_cutoff))
    initial_snapshot = table.order_360.read()
    table.merge(BronzeTables(spark, data_dir, only=f"NOT {before_cutoff}"))
    return _join_old_and_new(initial_snapshot, table.order_360.read()).selectExpr(
        "order_id",
        """CASE
            WHEN old IS NULL THEN 'inserted'
            WHEN new IS NULL THEN 'deleted'
            WHEN old <=> new THEN 'unchanged'
            ELSE 'updated'
        END AS change_type""",
        "old.net_revenue AS previous_net_revenue",
        "new.net_revenue",
        "new.order_status",
        "new.payment_status",
        "new.return_status",
        "new.first_order_flag",
    )
