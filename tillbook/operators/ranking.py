"""Select the top N rows per key or across a whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, row_number


def prefix_key_with_hash(key: Sequence[str]) -> list[str]:
    """Prepend a hash to the key. Grouping is unchanged, but Spark's eight-byte prefix comparison sorts it faster."""
    return [f"xxhash64({', '.join(key)})", *key]


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the first ``n`` rows per key under a SQL ordering, numbered from 1 in ``position``.

    Null keys form one group. Because the row number is filtered immediately, Spark limits each group
    to ``n`` rows per input partition before the shuffle (a partial WindowGroupLimit), so even
    a key with a billion rows sends only a few per partition to its reducer.
    """
    position = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by})"
    return df.selectExpr("*", f"{position} AS position").filter(f"position <= {n}")


def first_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row per key under a SQL ordering, which should break all ties."""
    return top_n_per_key(df, key, order_by, 1).drop("position")


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with a leading ``position`` column. Rows are numbered after the limit."""
    position = row_number().over(Window.partitionBy(lit(0)).orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")
