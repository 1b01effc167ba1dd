"""Skew-tolerant joins for inputs that may have a hot key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with at most a few rows per join key. Null keys never match.

    The ``on`` columns must have the same names and types on both sides.

    No broadcast is forced: Spark broadcasts a side that it finds to be small, and shuffles otherwise.
    Adaptive query execution then splits a skewed partition into many tasks, but only if both sides
    come directly from a shuffle, which is not the case for a side just aggregated by the join key.
    Also joining on the key's hash adds that shuffle to both sides and makes their sorts cheaper.
    For this reason, ``lookup_df`` should not be the direct result of a lookup join on the same key.

    ``spread_nulls_by`` names a column used to salt rows with a null key across all partitions.
    """
    key_aliases = {column: f"_found_{column}" for column in on}
    hash_expr = f"xxhash64({', '.join(on)})"
    if spread_nulls_by:
        has_null_key = " OR ".join(f"{column} IS NULL" for column in on)
        hash_expr = f"IF({has_null_key}, xxhash64({spread_nulls_by}), {hash_expr})"
    join_keys = {
        hash_expr: f"xxhash64({', '.join(key_aliases.values())})",
        **key_aliases,
    }
    condition = expr(
        " AND ".join(
            f"{left_key} = {right_key}" for left_key, right_key in join_keys.items()
        )
    )
    joined_df = df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how)
    return (
        joined_df
        if how in ("left_semi", "left_anti")
        else joined_df.drop(*key_aliases.values())
    )


def semi_join(left_df: DataFrame, right_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``left_df`` whose ``on`` columns have a match in ``right_df``."""
    return lookup_join(left_df, right_df.select(*on).distinct(), on, "left_semi")


def apply_upserts(
    base_df: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return ``base_df`` with ``changes_df`` upserted by ``key``. A small change set avoids shuffling ``base_df``."""
    return lookup_join(base_df, changes_df.select(*key), key, "left_anti").unionByName(
        changes_df
    )
