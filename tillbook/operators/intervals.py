"""As-of joins on validity intervals that may be adjacent, overlap or have gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.operators.frames import project, summarize
from tillbook.operators.joins import lookup_join

MAX_INLINE_VERSIONS = 64

# An offset of 2^56 keeps epoch microseconds for years 0 to 9999 positive and below 2^59.
_SHIFT = 2**56
_LEVELS = "explode(sequence(0, 58)) AS _level"


def join_as_of(
    df: DataFrame,
    versions_df: DataFrame,
    key: str,
    at: str,
    columns: Sequence[str],
    output: str,
) -> DataFrame:
    """Add a struct column ``output`` with the version of each row's ``key`` that is valid at time ``at``.

    A version is valid from ``valid_from_utc`` to ``valid_to_utc``, inclusive. Overlaps are resolved by
    the latest start, then by the greatest ``columns`` values in order. The struct contains both bounds
    and those columns, and is null if no version matches. The join never fans out rows.

    Short histories are collected into one array per key. Keys with longer histories use
    :func:`_join_via_segment_tree` to avoid a per-key Cartesian product of rows and versions.
    ``versions_df`` is read several times and should be materialized.
    """
    versions_df = versions_df.selectExpr(
        key, f"struct(valid_from_utc, {', '.join(columns)}, valid_to_utc) AS _version"
    )
    long_history_keys_df = (
        versions_df.groupBy(key)
        .count()
        .filter(f"count > {MAX_INLINE_VERSIONS}")
        .select(key)
    )
    version_expr = "array_max(filter(_history, v -> _at BETWEEN v.valid_from_utc AND v.valid_to_utc))"
    timestamped_df = df.selectExpr("*", f"CAST({at} AS TIMESTAMP) AS _at")

    if not long_history_keys_df.isEmpty():
        lookup_times_df = lookup_join(
            timestamped_df.select(key, "_at"), long_history_keys_df, [key], "left_semi"
        ).distinct()
        matched_df = _join_via_segment_tree(
            lookup_times_df,
            lookup_join(versions_df, long_history_keys_df, [key], "left_semi"),
            key,
        )
        timestamped_df = lookup_join(timestamped_df, matched_df, [key, "_at"])
        versions_df = lookup_join(versions_df, long_history_keys_df, [key], "left_anti")
        version_expr = f"coalesce(_version, {version_expr})"

    histories_df = summarize(versions_df, key, _history="collect_list(_version)")
    return project(
        lookup_join(timestamped_df, histories_df, [key]),
        *df.columns,
        **{output: version_expr},
    )


def _join_via_segment_tree(
    lookup_times_df: DataFrame, versions_df: DataFrame, key: str
) -> DataFrame:
    """Return the latest valid version per key and timestamp by equi-joining on segment tree nodes.

    Level n splits time into cells of 2^n microseconds. Each interval is the union of at most two
    cells per level, and each timestamp falls in one cell per level, so the cost is linear in both inputs.
    """
    bounds_df = versions_df.selectExpr(
        "*",
        f"unix_micros(_version.valid_from_utc) + {_SHIFT} AS _start",
        f"unix_micros(_version.valid_to_utc) + {_SHIFT} + 1 AS _end",
        _LEVELS,
    )
    covered_cells_df = bounds_df.selectExpr(
        "*",
        "shiftright(_start - 1, _level) + 1 AS _first",
        "shiftright(_end, _level) - 1 AS _last",
    ).filter("_first <= _last")
    boundary_cells_df = covered_cells_df.selectExpr(
        "*",
        "explode(array(IF(_first % 2 = 1, _first, NULL), IF(_last % 2 = 0, _last, NULL))) AS _cell",
    ).filter("_cell IS NOT NULL")
    latest_per_cell_df = summarize(
        boundary_cells_df, key, "_level", "_cell", _version="max(_version)"
    )

    probes_df = lookup_times_df.selectExpr("*", _LEVELS).selectExpr(
        "*", f"shiftright(unix_micros(_at) + {_SHIFT}, _level) AS _cell"
    )
    matched_df = lookup_join(
        probes_df, latest_per_cell_df, [key, "_level", "_cell"], "inner"
    )
    return summarize(matched_df, key, "_at", _version="max(_version)")
