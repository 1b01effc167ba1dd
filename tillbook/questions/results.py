"""Prepare query results for clients: apply row limits, make values JSON-safe and profile columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillbook.functions.parsing import quoted
from tillbook.operators.frames import project, summarize


def _rename_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to ``c0``, ``c1``, etc., since result names may be duplicated or contain special characters."""
    return df.toDF(*(f"c{index}" for index in range(len(df.columns))))


def json_safe_expr(expr: str, data_type: DataType) -> str:
    """Build SQL that makes ``expr`` JSON-safe. Decimals become doubles; dates and timestamps, ISO 8601 strings."""
    if isinstance(data_type, DecimalType):
        return f"CAST({expr} AS DOUBLE)"
    if isinstance(data_type, (DoubleType, FloatType)):
        return f"IF(isnan({expr} * 0), NULL, {expr})"
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        iso_timestamp = f"""replace(date_format({expr}, {quoted("yyyy-MM-dd'T'HH:mm:ss.SSSSSS")}), '.000000')"""
        return (
            f"concat({iso_timestamp}, '+00:00')"
            if isinstance(data_type, TimestampType)
            else iso_timestamp
        )
    if isinstance(data_type, BinaryType):
        return f"base64({expr})"
    if isinstance(data_type, ArrayType):
        return f"transform({expr}, element -> {json_safe_expr('element', data_type.elementType)})"
    if isinstance(data_type, MapType):
        return f"transform_values({expr}, (name, element) -> {json_safe_expr('element', data_type.valueType)})"
    if isinstance(data_type, StructType):
        struct_args = ", ".join(
            f"{quoted(field.name)}, "
            + json_safe_expr(f"{expr}[{quoted(field.name)}]", field.dataType)
            for field in data_type
        )
        return f"IF({expr} IS NULL, NULL, named_struct({struct_args}))"
    if isinstance(data_type, (IntegralType, BooleanType, StringType)):
        return expr
    return f"CAST({expr} AS STRING)"


def make_json_safe(df: DataFrame) -> DataFrame:
    """Convert every column with :func:`json_safe_expr`, preserving column names."""
    renamed_df = _rename_by_position(df)
    return renamed_df.selectExpr(
        *(json_safe_expr(field.name, field.dataType) for field in renamed_df.schema)
    ).toDF(*df.columns)


def to_json_rows(df: DataFrame) -> DataFrame:
    """Serialize each row, including null fields, to a JSON object in the ``answer_row`` column."""
    return project(
        make_json_safe(df),
        answer_row="to_json(struct(*), map('ignoreNullFields', 'false'))",
    )


def limit_result(df: DataFrame, row_limit: int) -> DataFrame:
    """Return the first ``row_limit`` rows, JSON-safe and in order, with a 1-based ``position`` column prepended."""
    limited_df = make_json_safe(df.limit(row_limit)).coalesce(1)
    return limited_df.selectExpr(
        "CAST(monotonically_increasing_id() + 1 AS INT) AS position", "*"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its charting class, row count and non-null count, computed in a single pass."""
    counts_df = summarize(
        _rename_by_position(df),
        row_count="count(*)",
        **{f"c{index}": f"count(c{index})" for index in range(len(df.columns))},
    )
    stack_args = ", ".join(
        f"{quoted(field.name)}, '{_classify_column(field)}', c{index}"
        for index, field in enumerate(df.schema)
    )
    unpivoted_df = counts_df.selectExpr(
        "row_count", f"stack({len(df.columns)}, {stack_args}) AS (name, class, filled)"
    )
    return project(
        unpivoted_df,
        column_name="name",
        column_class="IF(filled = 0, 'categorical', class)",
        row_count="row_count",
        non_null_count="filled",
    )


def _classify_column(field: StructField) -> str:
    is_temporal = isinstance(
        field.dataType, (DateType, TimestampType, TimestampNTZType)
    )
    if is_temporal or any(
        keyword in field.name.lower() for keyword in ("date", "time")
    ):
        return "date"
    return "numeric" if isinstance(field.dataType, NumericType) else "categorical"
