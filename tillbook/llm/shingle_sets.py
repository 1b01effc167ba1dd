"""Build each document's set of word shingles, sorted by ascending document frequency."""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillbook.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    pack_binary,
    hash_uint64,
    unpack_binary,
)
from tillbook.llm.repeats import deduplicate_by_key
from tillbook.llm.tallies import (
    merge_counts,
    align_lookup_results,
    plan_layout,
    build_shard_rows,
)
from tillbook.llm.tasks import prepare_python_tasks
from tillbook.llm.words import split_words
from tillbook.operators.frames import project

_SET_DDL = "doc_id BIGINT, n_shingles BIGINT, digest BINARY, shared BINARY, n_shared BIGINT, prefix ARRAY<BIGINT>"
_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "shared": pa.binary(),
        "n_shared": pa.int64(),
        "prefix": pa.list_(pa.int64()),
    }
)

# Frequencies are quantized on a log scale to fit in the top byte of a shingle's sort key.
_LEVELS_PER_DOUBLING = 6


def build_frequency_ordered_sets(
    docs: DataFrame,
    threshold: Fraction,
    shingle_size: int,
    block_bytes: int | None = None,
) -> DataFrame:
    """Return one row per ``doc_id`` with its set size and the inputs for a similarity join at ``threshold``.

    Shingles unique to a document sort first and cannot match, so only their count is kept. If they
    fill the entire prefix, the document has no match candidates and the following columns are null:

    - ``digest`` identifies the full set. Among identical sets in a block, only the smallest id has the columns below.
    - ``shared`` holds the ascending sort keys of the ``n_shared`` remaining shingles as packed 64-bit integers.
    - ``prefix`` holds the subset of those keys that falls within the prefix.
    """
    prepare_python_tasks(docs.sparkSession)
    valid_docs = project(
        docs.filter("doc_id IS NOT NULL"), doc_id="bigint(doc_id)", text="text"
    )
    texts = deduplicate_by_key(valid_docs, ["doc_id"], "text DESC")
    num_blocks = plan_layout(texts, block_bytes).count
    blocks = project(
        texts, "*", block=f"int(pmod(xxhash64(doc_id), {num_blocks}))"
    ).groupBy("block")

    def count_shingles(block: pa.Table) -> pa.Table:
        shingles, _ = _hash_shingles(block["text"], shingle_size)
        keys, counts = np.unique(shingles, return_counts=True)
        # 32 bits of the hash suffice within a shard: a collision only overestimates a shingle's frequency.
        return build_shard_rows(
            keys,
            num_blocks,
            block=block["block"][0],
            keys=keys.astype(np.uint32),
            counts=counts.astype(np.uint32),
        )

    def sort_shingles(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        return _build_ordered_sets(
            block.sort_by("doc_id"),
            align_lookup_results(lookup_results, "levels", np.uint8),
            threshold,
            shingle_size,
        )

    partial_counts = blocks.applyInArrow(
        count_shingles, "shard INT, block INT, keys BINARY, counts BINARY"
    )
    levels = partial_counts.groupBy("shard").applyInArrow(
        _compute_frequency_levels, "shard INT, block INT, levels BINARY"
    )
    return blocks.cogroup(levels.groupBy("block")).applyInArrow(sort_shingles, _SET_DDL)


def _hash_windows(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` word hashes."""
    num_windows = max(len(word_hashes) - window_size + 1, 0)
    hashes = word_hashes[:num_windows].copy()
    for shift in range(1, window_size):
        hashes *= HASH_MULTIPLIER
        hashes += word_hashes[shift : shift + num_windows]
    return hash_uint64(hashes)


def _hash_shingles(
    texts: pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    window_hashes = _hash_windows(word_hashes, shingle_size)
    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < shingle_size:
            shingle_sets.append(_hash_windows(word_hashes[start:end], end - start))
        else:
            sorted_hashes = np.sort(window_hashes[start : end - shingle_size + 1])
            shingle_sets.append(
                sorted_hashes[
                    np.concatenate(([True], sorted_hashes[1:] != sorted_hashes[:-1]))
                ]
            )
    return np.concatenate(shingle_sets), lengths_to_offsets(
        [len(shingles) for shingles in shingle_sets]
    )


def _compute_frequency_levels(tallies: pa.Table) -> pa.Table:
    """Return the log-scaled document frequency of each block's shingles. Level 0 means a single document."""
    _, doc_frequencies, inverse_indices = merge_counts(tallies, np.uint32)
    levels = np.minimum(
        np.rint(_LEVELS_PER_DOUBLING * np.log2(doc_frequencies)), 255
    ).astype(np.uint8)
    _, offsets = unpack_binary(tallies["keys"], np.uint32)
    return tallies.select(["shard", "block"]).append_column(
        "levels", pack_binary(levels[inverse_indices], offsets)
    )


def _build_ordered_sets(
    block: pa.Table, levels: np.ndarray, threshold: Fraction, shingle_size: int
) -> pa.Table:
    shingles, offsets = _hash_shingles(block["text"], shingle_size)
    levels = levels[np.unique(shingles, return_inverse=True)[1]]
    is_shared = levels > 0
    sort_keys = levels[is_shared].astype(np.uint64) << 56 | shingles[is_shared] >> 8
    shared_ranges = pairwise(lengths_to_offsets(is_shared)[offsets].tolist())

    rows, seen_digests = [], set()
    for doc_id, (start, end), (shared_start, shared_end) in zip(
        block["doc_id"].to_pylist(), pairwise(offsets.tolist()), shared_ranges
    ):
        row = {"doc_id": doc_id, "n_shingles": end - start}
        # Prefix filter: a match shares at least threshold * size shingles, so at least one must be in the prefix.
        prefix_length = (
            shared_end - shared_start - math.ceil(threshold * (end - start)) + 1
        )
        if shared_end > shared_start and prefix_length > 0:
            row["digest"] = hashlib.blake2b(
                shingles[start:end], digest_size=16
            ).digest()
            if row["digest"] not in seen_digests:
                seen_digests.add(row["digest"])
                shared = np.sort(sort_keys[shared_start:shared_end])
                row.update(
                    shared=shared.tobytes(),
                    n_shared=len(shared),
                    prefix=shared[:prefix_length].view(np.int64),
                )
        rows.append(row)
    return pa.Table.from_pylist(rows, _SET_SCHEMA)
