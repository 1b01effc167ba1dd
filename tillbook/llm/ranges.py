"""Partition a corpus into deterministic ``doc_id`` ranges of roughly equal text size."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillbook.llm.tables import ROW_BYTES
from tillbook.operators.frames import project, summarize
from tillbook.operators.running import add_running_aggregates

# Boundaries are embedded in the query plan, so their count is capped; past this limit, the ranges grow in size.
MOST_RANGES = 100_000


def bisect_right_sql(sorted_array: str, value: str) -> str:
    """Return SQL that counts the elements of an ascending array that are at most ``value``, using binary search."""
    probe_expr = "_found + shiftleft(1, _bit)"
    step_expr = (
        f"IF(get({sorted_array}, {probe_expr} - 1) <= {value}, {probe_expr}, _found)"
    )
    return f"aggregate(sequence(int(log2(size({sorted_array}) + 1)), 0, -1), 0, (_found, _bit) -> {step_expr})"


@dataclass(frozen=True)
class IdRanges:
    """One or more contiguous ranges, each identified by its smallest ``doc_id``."""

    first_ids: tuple[int, ...]

    def __len__(self) -> int:
        return len(self.first_ids)

    def as_sql(self) -> str:
        """Return the lower bounds as a constant SQL array."""
        return (
            f"CAST(split('{','.join(map(str, self.first_ids))}', ',') AS ARRAY<BIGINT>)"
        )

    def number_of(self, doc_id: str) -> str:
        """Return SQL for the zero-based index of the range containing an id. Null ids map to the first range."""
        return f"greatest({bisect_right_sql(self.as_sql(), doc_id)} - 1, 0)"


def compute_id_ranges(docs: DataFrame, range_bytes: int) -> IdRanges:
    """Compute ranges of about ``range_bytes`` of text. Unlike sampled boundaries, these depend only on the data."""
    sizes = summarize(
        docs.filter("doc_id IS NOT NULL"), "doc_id", bytes=f"sum({ROW_BYTES})"
    )
    with_offsets = add_running_aggregates(
        sizes, [], ["doc_id"], through=("sum", "bytes")
    )
    total_bytes = summarize(with_offsets, total="sum(bytes)").first().total or 0
    target_bytes = max(range_bytes, math.ceil(total_bytes / MOST_RANGES))
    bucketed = project(
        with_offsets, "doc_id", number=f"(through - bytes) DIV {target_bytes}"
    )
    lower_bounds = summarize(bucketed, "number", first_id="min(doc_id)").collect()
    return IdRanges(tuple(sorted(row.first_id for row in lower_bounds)) or (0,))
