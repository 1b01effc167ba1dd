"""DuckDB SQL reference implementations of the queries, used to cross-check the Spark results.

Each package stores its statements in ``sql/<name>.sql``. They favor clarity, using windows and
pairwise joins that do not scale to large data. A statement may reference other statements by name
and use the ``$macro(column)`` macros below. DuckDB is required only to execute them.
"""

from __future__ import annotations

import re
from pathlib import Path

_TRIMMED_TEXT_SQL = (
    r"regexp_replace(@, '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g')"
)
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?"
_WITH_SECONDS_SQL = (
    rf"regexp_replace({_TRIMMED_TEXT_SQL}, '^(.{{16}})([Z+-]|$)', '\1:00\2')"
)
_TIMESTAMP_SQL = rf"""CASE
    WHEN regexp_full_match({_TRIMMED_TEXT_SQL}, '{_DATE_PATTERN}({_TIME_PATTERN})?') THEN try_cast({_WITH_SECONDS_SQL} AS TIMESTAMP)
    WHEN regexp_full_match({_TRIMMED_TEXT_SQL}, '{_DATE_PATTERN}{_TIME_PATTERN}(Z|[+-]\d\d(:?\d\d)?)')
        THEN timezone('UTC', try_cast({_WITH_SECONDS_SQL} AS TIMESTAMPTZ))
END"""
_NUMERIC_TEXT_SQL = rf"CASE WHEN regexp_full_match({_TRIMMED_TEXT_SQL}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN {_TRIMMED_TEXT_SQL} END"

_MACROS = {
    "text": _TRIMMED_TEXT_SQL,
    "time": _TIMESTAMP_SQL,
    "date": f"CASE WHEN {_TIMESTAMP_SQL} IS NOT NULL THEN try_cast(left({_TRIMMED_TEXT_SQL}, 10) AS DATE) END",
    "money": f"try_cast({_NUMERIC_TEXT_SQL} AS DECIMAL(14,2))",
    "number": f"CASE WHEN isfinite(try_cast({_NUMERIC_TEXT_SQL} AS DOUBLE)) THEN try_cast({_NUMERIC_TEXT_SQL} AS DOUBLE) END",
    "whole": f"CASE WHEN try_cast({_NUMERIC_TEXT_SQL} AS DECIMAL(38,18)) % 1 = 0 THEN try_cast({_NUMERIC_TEXT_SQL} AS BIGINT) END",
    "member": "try(CASE WHEN json_type(raw_payload, '$.@') NOT IN ('ARRAY', 'OBJECT') THEN raw_payload ->> '$.@' END)",
    "file_is": r"regexp_extract(source_file, '[^/\\]*$') = '@'",
    "last_copy_first": "loaded_at DESC, source_file, source_row_number DESC, raw_record_id DESC",
    "lineage": "raw_record_id, run_id, timezone('UTC', loaded_at) AS loaded_at, source_file, source_row_number",
}


def find_sql_files() -> dict[str, Path]:
    """Return the SQL file paths, keyed by statement name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def resolve_duckdb_steps(name: str) -> dict[str, str]:
    """Return the named statement and its dependencies in topological order, with macros expanded."""
    sql_files = find_sql_files()
    steps: dict[str, str] = {}

    def add_step(step: str) -> None:
        sql = sql_files[step].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in sql_files and dependency not in steps:
                add_step(dependency)
        steps[step] = re.sub(
            r"\$(\w+)\(([\w.]*)\)",
            lambda match: _MACROS[match[1]].replace("@", match[2]),
            sql,
        )

    add_step(name)
    return steps


def build_duckdb_sql(name: str) -> str:
    """Build a self-contained query with dependencies as CTEs. It expects views named after the input tables."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{sql})"
        for step, sql in resolve_duckdb_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
