"""Helpers for building DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit


def project(rows: DataFrame, /, *columns: str, **named_exprs: str) -> DataFrame:
    """Select ``columns``, followed by one column per named SQL expression."""
    return rows.selectExpr(
        *columns,
        *(f"{expression} AS `{name}`" for name, expression in named_exprs.items()),
    )


def summarize(rows: DataFrame, /, *key: str, **measures: str) -> DataFrame:
    """Group by ``key`` and compute the named SQL aggregates. Return a single row if no key is given."""
    return rows.groupBy(*key).agg(
        *(expr(f"{expression} AS `{name}`") for name, expression in measures.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate without running a job. It is close for scans but far too high after joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from dicts and a DDL schema. Unlike ``createDataFrame``, this starts no Python worker."""
    json_literal = lit(json.dumps(list(rows), default=str))
    return spark.range(1, numPartitions=1).select(
        inline(from_json(json_literal, f"ARRAY<STRUCT<{schema}>>"))
    )
