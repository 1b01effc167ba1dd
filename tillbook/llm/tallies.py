"""Count hashed n-grams across the corpus without creating a Spark row per n-gram.

Each *block* of documents pre-aggregates its n-grams, so even a hot key is shuffled once per block.
It then emits one packed row per *shard*, a range of the hash space. A shard can return one lookup
result per key, and the block reads those results in sorted key order. Blocks and shards are both
hash-partitioned, so frequent words, passages or sources do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame

from tillbook.llm.arrays import pack_binary, unpack_binary
from tillbook.llm.tables import ROW_BYTES
from tillbook.operators.frames import summarize

MIN_BLOCKS = 8
MIN_BLOCK_BYTES = 4 * 1024 * 1024
MAX_BLOCK_BYTES = 64 * 1024 * 1024

# Block size scales with the corpus so that each (block, shard) row covers about this many bytes of text.
_TEXT_BYTES_PER_ROW = 256


class PartitionLayout(NamedTuple):
    """The number of blocks, which is also the number of shards, and the target text bytes per block."""

    count: int
    block_bytes: int


def plan_layout(docs: DataFrame, block_bytes: int | None = None) -> PartitionLayout:
    """Choose a partition layout from the total text size. ``block_bytes`` bounds per-task memory."""
    total_bytes = summarize(docs, total=f"sum({ROW_BYTES})").first().total or 0
    if block_bytes is None:
        block_bytes = min(
            max(math.isqrt(_TEXT_BYTES_PER_ROW * total_bytes), MIN_BLOCK_BYTES),
            MAX_BLOCK_BYTES,
        )
    return PartitionLayout(
        max(math.ceil(total_bytes / block_bytes), MIN_BLOCKS), block_bytes
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least half ``block_bytes``. The last may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if 2 * buffered_bytes >= block_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def compute_shard_offsets(
    sorted_keys: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Partition sorted 64-bit keys by their high 32 bits and return the ids and offsets of the non-empty shards."""
    shard_ids = ((sorted_keys >> 32) * num_shards >> 32).astype(np.int32)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    return shard_ids[starts], np.append(starts, len(sorted_keys))


def build_shard_rows(
    sorted_keys: np.ndarray, num_shards: int, **columns: np.ndarray | pa.Scalar
) -> pa.Table:
    """Build one row per ``shard``. Arrays with one value per key are packed as binary; scalars are repeated."""
    shard_ids, offsets = compute_shard_offsets(sorted_keys, num_shards)
    shard_columns = {
        name: (
            pack_binary(values, offsets)
            if isinstance(values, np.ndarray)
            else pa.repeat(values, len(shard_ids))
        )
        for name, values in columns.items()
    }
    return pa.table({"shard": shard_ids, **shard_columns})


def merge_counts(
    partial_counts: pa.Table, key_type: DTypeLike
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's distinct ``keys``, their total ``counts``, and each input key's index into the distinct keys."""
    keys, inverse_indices = np.unique(
        unpack_binary(partial_counts["keys"], key_type)[0], return_inverse=True
    )
    totals = np.bincount(
        inverse_indices,
        unpack_binary(partial_counts["counts"], np.uint32)[0],
        len(keys),
    )
    return keys, totals.astype(np.int64), inverse_indices


def align_lookup_results(
    lookup_results: pa.Table, column: str, dtype: DTypeLike
) -> np.ndarray:
    """Return one block's lookup results from all shards, aligned with the block's sorted keys."""
    return unpack_binary(lookup_results.sort_by("shard")[column], dtype)[0]
