"""Exact duplicate ID counts with low memory usage per task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from tillbook.operators.frames import project, summarize


def count_duplicate_ids(df: DataFrame, column: str) -> DataFrame:
    """Return one row with ``surplus``: the row count minus the number of distinct non-null values in ``column``.

    ``LongType`` values are packed into 64-bit bitmasks before the shuffle, so up to 64 adjacent IDs
    share one row. Sparse IDs and strings take one row per distinct value.
    """
    is_long = isinstance(df.schema[column].dataType, LongType)
    block_expr, bit_expr = (
        (f"shiftright({column}, 6)", f"shiftleft(1L, int({column} & 63))")
        if is_long
        else (column, "1L")
    )
    bitmasks_df = summarize(
        project(df, block=block_expr, bit=bit_expr),
        "block",
        rows="count(*)",
        mask="bit_or(bit)",
    )
    return summarize(
        bitmasks_df,
        surplus="coalesce(sum(rows - IF(block IS NULL, 0, bit_count(mask))), 0)",
    )
