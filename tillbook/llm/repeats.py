"""Prevent data skew from heavily duplicated or null ids when partitioning by id.

Ids are nearly always unique, so only the key columns are counted and a table without duplicates is
returned unchanged. Otherwise, only the rows with duplicate ids need extra processing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.llm.tasks import stored
from tillbook.operators.frames import project, summarize
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import first_per_key


def split_hot_keys(
    df: DataFrame, key_cols: Sequence[str], most_rows: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key occurs at most ``most_rows`` times and the rest. Null counts as a key."""
    keyed = project(df, "*", _key=f"struct({', '.join(key_cols)})")
    hot_keys = stored(
        summarize(keyed, "_key", rows="count(*)").filter(f"rows > {most_rows}")
    )
    if hot_keys.isEmpty():
        return df, df.filter("false")
    return tuple(
        lookup_join(keyed, hot_keys, ["_key"], how).drop("_key")
        for how in ("left_anti", "left_semi")
    )


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Keep the first row per key under a SQL ordering. Duplicates are pruned before the shuffle by key."""
    unique_rows, duplicate_rows = split_hot_keys(df, key_cols)
    return unique_rows.union(first_per_key(duplicate_rows, key_cols, order_by))


def add_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique row id, ``serial``. The result is materialized so that ids are stable across task retries."""
    return stored(project(df, "*", serial="monotonically_increasing_id()"))
