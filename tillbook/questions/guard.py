"""SQL guard: a statement must be a single read-only query that references only the gold schema.

Validation matches keywords instead of parsing SQL. Literals and comments are treated as ordinary text, so
some harmless statements are rejected, and schema names that are quoted or follow a comma are not detected.
``service`` closes that gap by running statements in an isolated session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.functions.parsing import trim_whitespace
from tillbook.operators.frames import project

DEFAULT_ROW_LIMIT = 100
LARGEST_ROW_LIMIT = 1000

# SQL keywords that modify data or privileges, or execute stored procedures.
FORBIDDEN_WORDS = (
    "insert",
    "update",
    "delete",
    "drop",
    "alter",
    "create",
    "truncate",
    "grant",
    "revoke",
    "copy",
    "execute",
    "call",
    "merge",
)

_WORD_START = r"(?<![\p{L}\p{N}_])"
_WORD_END = r"(?![\p{L}\p{N}_])"
_SPACE = r"\p{IsWhite_Space}"
_TABLE_CLAUSE_PREFIX = rf"(?i){_WORD_START}(?:from|join|using){_SPACE}++"
_GOLD_QUALIFIER = rf"gold{_SPACE}*+\."

_VERDICT_EXPR = rf"""CASE
    WHEN normalized = '' THEN 'EMPTY'
    WHEN contains(normalized, ';') THEN 'MULTIPLE_STATEMENTS'
    WHEN normalized NOT RLIKE r'^(?i:select|with){_WORD_END}' THEN 'NOT_A_QUERY'
    WHEN normalized RLIKE r'(?i){_WORD_START}(?:{"|".join(FORBIDDEN_WORDS)}){_WORD_END}' THEN 'FORBIDDEN_OPERATION'
    WHEN normalized NOT RLIKE r'{_TABLE_CLAUSE_PREFIX}{_GOLD_QUALIFIER}' THEN 'NO_GOLD_SCHEMA'
    WHEN normalized RLIKE r'{_TABLE_CLAUSE_PREFIX}(?!{_GOLD_QUALIFIER})[a-z_][a-z0-9_]*+{_SPACE}*+\.' THEN 'OTHER_SCHEMA'
    ELSE 'ALLOWED'
END"""


def validate_sql_requests(requests: DataFrame) -> DataFrame:
    """Validate each request's ``sql_text`` and ``max_rows`` without executing the statement.

    Adds ``verdict``, ``safe_sql`` (the normalized statement if it is ALLOWED, otherwise null) and
    ``row_limit`` (null if the requested limit is out of range).
    """
    stripped_df = project(
        requests,
        "*",
        bare=f"coalesce(trim(TRAILING ';' FROM {trim_whitespace('sql_text')}), '')",
    )
    normalized_df = project(stripped_df, "*", normalized=trim_whitespace("bare"))
    limit_expr = f"coalesce(max_rows, {DEFAULT_ROW_LIMIT})"
    return project(
        project(normalized_df, "*", verdict=_VERDICT_EXPR),
        *requests.columns,
        "verdict",
        safe_sql="IF(verdict = 'ALLOWED', normalized, NULL)",
        row_limit=f"IF({limit_expr} BETWEEN 1 AND {LARGEST_ROW_LIMIT}, {limit_expr}, NULL)",
    )
