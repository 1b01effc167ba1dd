"""Running sums, minima and maxima per key, with hot keys split across tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillbook.operators.frames import project, summarize
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import materialize

# Approximate row count at which a key is considered hot and split across tasks.
HOT_KEY_ROWS = 200_000

_SAMPLED_ROWS_PER_HOT_KEY = 100
_MERGE_EXPRS = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}

Measures = Mapping[str, tuple[str, str]]


def find_hot_key_hashes(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``_key_hash`` of each key estimated, by sampling, to have too many rows for one task."""
    fraction = min(_SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS, 1.0)
    sampled_hashes_df = project(rows, _key_hash=f"xxhash64({', '.join(key)})").sample(
        fraction, seed=0
    )
    return summarize(sampled_hashes_df, "_key_hash", rows="count(*)").filter(
        f"rows >= {fraction * HOT_KEY_ROWS}"
    )


def add_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    **measures: tuple[str, str],
) -> DataFrame:
    """Add running aggregates per ``key`` in ascending ``order``, up to and including the current row.

    Each measure is ``name=(function, column)``, where the function is ``sum``, ``min`` or ``max``.
    The key may be empty. Rows that tie on key and order stay in the same partition, so the order
    should end with a nearly unique column.

    Regular keys use a plain window, and hot keys use :func:`add_running_aggregates_in_blocks`. Hot keys
    are detected by sampling, which only selects the strategy; both strategies give exact results.
    """
    if not key:
        return add_running_aggregates_in_blocks(rows, key, order, **measures)
    materialized_df = materialize(rows)
    hashed_df = project(materialized_df, "*", _key_hash=f"xxhash64({', '.join(key)})")
    hot_keys_df = find_hot_key_hashes(materialized_df, key)
    if hot_keys_df.isEmpty():
        return project(
            materialized_df, "*", **_build_window_exprs(key, order, measures)
        )

    hot_keys_df = materialize(hot_keys_df)
    regular_df, skewed_df = (
        lookup_join(hashed_df, hot_keys_df, ["_key_hash"], how).drop("_key_hash")
        for how in ("left_anti", "left_semi")
    )
    regular_df = project(regular_df, "*", **_build_window_exprs(key, order, measures))
    return regular_df.unionByName(
        add_running_aggregates_in_blocks(skewed_df, key, order, **measures)
    )


def _build_window_exprs(
    key: Sequence[str],
    order: Sequence[str],
    measures: Measures,
    frame_end: str = "CURRENT ROW",
) -> dict[str, str]:
    frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
    window = f"PARTITION BY {', '.join(key) or 0} ORDER BY {', '.join(order)} {frame}"
    return {
        name: f"{agg_func}({column}) OVER ({window})"
        for name, (agg_func, column) in measures.items()
    }


def add_running_aggregates_in_blocks(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    **measures: tuple[str, str],
) -> DataFrame:
    """Add the same aggregates as :func:`add_running_aggregates` for keys known to be hot.

    Rows are range-partitioned into evenly sized blocks. Each block is aggregated independently, and a
    key's totals are carried over to its next block. The blocks are materialized because their
    boundaries are sampled, and both passes must see the same partitioning.
    """
    blocks_df = materialize(
        project(
            rows.repartitionByRange(*key, *order), "*", _block="spark_partition_id()"
        )
    )
    block_key = [*key, "_block"]

    block_totals_df = summarize(
        blocks_df,
        *block_key,
        **{
            name: f"{agg_func}({column})"
            for name, (agg_func, column) in measures.items()
        },
    )
    carry_measures = {
        f"_carried_{name}": (agg_func, name) for name, (agg_func, _) in measures.items()
    } | {"_blocks": ("count", "1")}
    carry_df = project(
        block_totals_df,
        **{f"_carried_{column}": column for column in block_key},
        **_build_window_exprs(key, ["_block"], carry_measures, "1 PRECEDING"),
    )
    # Only a block's first key can continue from an earlier block, so at most one row per block is broadcast.
    broadcast_carry_df = broadcast(carry_df.filter("_blocks > 0"))
    joined_df = blocks_df.join(
        broadcast_carry_df,
        expr(" AND ".join(f"{column} <=> _carried_{column}" for column in block_key)),
        "left",
    )

    block_exprs = _build_window_exprs(block_key, order, measures)
    merged_exprs = {
        name: _MERGE_EXPRS[agg_func].format(block_exprs[name], f"_carried_{name}")
        for name, (agg_func, _) in measures.items()
    }
    return project(joined_df, *rows.columns, **merged_exprs)
