"""Pack documents, in order, into training sequences that end at document or sentence boundaries.

Dynamic programming selects the cuts that minimize padding plus penalties. The corpus is split into
shards of consecutive ids that are packed in parallel, each streamed in bounded memory.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.arrays import lengths_to_offsets, pack_binary
from tillbook.llm.ranges import MOST_RANGES, compute_id_ranges
from tillbook.llm.repeats import split_hot_keys, add_row_ids
from tillbook.llm.tables import ROW_BYTES
from tillbook.llm.tasks import prepare_python_tasks
from tillbook.llm.tokens import TextEncoder, get_default_vocabulary_path, encoder_for
from tillbook.operators.frames import project, summarize, union_all
from tillbook.operators.running import add_running_aggregates_in_blocks

SHARD_BYTES = 8 * 1024 * 1024
# Cuts are optimal within runs of whole documents totalling about this many tokens.
RUN_TOKENS = 2_000_000
# Maximum rows per id packed in that id's shard. Additional rows go to overflow shards.
MAX_LOCAL_COPIES = 16

_PIECE_SCHEMA = (
    "doc_id BIGINT, copy BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, "
    "sequence_id BIGINT, offset BIGINT, ids BINARY"
)
_FORCED_CUTS_PER_WINDOW = 128


@dataclass(frozen=True)
class WindowConfig:
    """Sequence length and the penalties for splitting a document, measured in padding tokens.

    Attributes:
        sentence_penalty: the cost of a cut between two sentences.
        truncation_penalty: the cost of a mid-sentence cut, allowed only if the sentence exceeds the window length.
    """

    length: int = 2048
    sentence_penalty: int = 16
    truncation_penalty: int = 128


class _TokenizedDocument(NamedTuple):
    shard: int
    doc_id: int | None
    copy: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    windows: WindowConfig = WindowConfig(),
    eos_id: int = 1,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents into sequences, returning one row per piece with its token ``ids`` as little-endian uint32.

    Each document is tokenized and terminated with ``eos_id``, for a total of ``doc_tokens``; null text is empty.
    A piece holds ``length`` tokens from ``start`` and is placed at ``offset`` in its sequence. Sequence
    ids increase with ``doc_id``, with gaps between shards, and are independent of partitioning.

    Every row is packed. Rows with a duplicate or null ``doc_id`` are numbered in ``copy``, in an order
    determined by their text. Each shard is sorted by ``copy`` first to keep duplicates apart, and copies
    numbered ``MAX_LOCAL_COPIES`` or higher go to overflow shards of the same size after the rest of the corpus.
    Other columns are ignored. ``vocabulary_path`` is a ``tokenizers`` file on the driver.
    """
    prepare_python_tasks(docs.sparkSession)
    tokenizer_json = Path(vocabulary_path or get_default_vocabulary_path()).read_text(
        encoding="utf-8"
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    sharded_dfs = _assign_shards(
        project(docs, "text", doc_id="bigint(doc_id)"), shard_bytes
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_broadcast.value)
        for shard, documents in groupby(
            _encode_documents(batches, encoder, eos_id), lambda document: document.shard
        ):
            next_sequence_id = shard << 32
            for run in _group_into_runs(documents):
                pieces = _pack_run(run, encoder, windows, next_sequence_id)
                next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    sorted_dfs = (
        df.sortWithinPartitions("shard", "copy", "doc_id") for df in sharded_dfs
    )
    return union_all(df.mapInArrow(pack_partition, _PIECE_SCHEMA) for df in sorted_dfs)


def build_training_sequences(
    pieces: DataFrame, length: int = WindowConfig.length, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with its ``tokens`` count and token ``ids``.

    A sequence is padded to ``length`` unless its own length is a power of two, which can be batched as is.
    """
    concat_expr = "aggregate(sort_array(collect_list((offset, ids))), X'', (so_far, piece) -> concat(so_far, piece.ids))"
    sequences = summarize(pieces, "sequence_id", tokens="sum(length)", ids=concat_expr)
    padded_expr = f"rpad(ids, {4 * length}, X'{pad_id.to_bytes(4, 'little').hex()}')"
    return project(
        sequences,
        "sequence_id",
        "tokens",
        ids=f"IF(bit_count(tokens) = 1, ids, {padded_expr})",
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], window_size: int
) -> list[int]:
    """Select minimum-cost cuts from sorted ``positions``, including both ends and at most ``window_size`` apart.

    The token count is fixed, so minimizing padding means minimizing the number of windows, and each cut costs
    a full window plus its penalty. A monotonic deque tracks the minimum cost over the sliding window,
    which makes each transition amortized constant time.
    """
    costs = [0]
    predecessors = [0]
    min_queue = deque([0])
    for index in range(1, len(positions)):
        while positions[min_queue[0]] < positions[index] - window_size:
            min_queue.popleft()
        predecessors.append(min_queue[0])
        cost = costs[min_queue[0]] + window_size + penalties[index]
        costs.append(cost)
        while costs[min_queue[-1]] >= cost:
            min_queue.pop()
        min_queue.append(index)

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _assign_shards(docs: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Add ``shard`` and ``copy`` to every row, returning DataFrames in which each shard is in a single partition."""
    regular_rows, hot_rows = split_hot_keys(docs, ["doc_id"], MAX_LOCAL_COPIES)
    if hot_rows.isEmpty():
        return [_assign_shards_by_id(regular_rows, shard_bytes)]

    with_sizes = project(
        add_row_ids(hot_rows),
        "*",
        text_hash="xxhash64(text)",
        bytes=ROW_BYTES,
        one="1L",
    )
    ranked = add_running_aggregates_in_blocks(
        with_sizes, ["doc_id"], ["text_hash", "serial"], place=("sum", "one")
    )
    local_rows = regular_rows.union(
        ranked.filter(f"place <= {MAX_LOCAL_COPIES}").select(*regular_rows.columns)
    )
    overflow_rows = ranked.filter(f"place > {MAX_LOCAL_COPIES}")
    with_offsets = add_running_aggregates_in_blocks(
        overflow_rows, [], ["place", "doc_id"], through=("sum", "bytes")
    )
    shard_expr = f"{MOST_RANGES} + (through - bytes) DIV {shard_bytes}"
    sharded_overflow = project(
        with_offsets, "text", "doc_id", shard=shard_expr, copy="place - 1"
    )
    return [
        _assign_shards_by_id(local_rows, shard_bytes),
        sharded_overflow.repartition("shard"),
    ]


def _assign_shards_by_id(docs: DataFrame, shard_bytes: int) -> DataFrame:
    id_ranges = compute_id_ranges(docs, shard_bytes)
    partitioned = project(
        docs, "*", shard=id_ranges.number_of("doc_id")
    ).repartitionById(len(id_ranges), "shard")
    return project(
        partitioned,
        "*",
        copy="row_number() OVER (PARTITION BY shard, doc_id ORDER BY text) - 1",
    )


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, eos_id: int
) -> Iterator[_TokenizedDocument]:
    for batch in batches:
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        spans = pairwise((offsets + np.arange(len(offsets))).tolist())
        for row, (start, end) in zip(batch.drop_columns("text").to_pylist(), spans):
            yield _TokenizedDocument(**row, ids=ids[start:end])


def _group_into_runs(
    documents: Iterable[_TokenizedDocument],
) -> Iterator[list[_TokenizedDocument]]:
    run, num_tokens = [], 0
    for document in documents:
        if num_tokens >= RUN_TOKENS:
            yield run
            run, num_tokens = [], 0
        run.append(document)
        num_tokens += len(document.ids)
    yield run


def _find_candidate_cuts(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, windows: WindowConfig
) -> tuple[list[int], list[int]]:
    """Return the token positions where a window may end, and their penalties."""
    penalties = np.full(doc_offsets[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = windows.sentence_penalty
    penalties[doc_offsets] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    step = max(windows.length // _FORCED_CUTS_PER_WINDOW, 1)
    for long_span in np.flatnonzero(np.diff(boundaries) > windows.length):
        penalties[boundaries[long_span] + step : boundaries[long_span + 1] : step] = (
            windows.truncation_penalty
        )
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()


def _pack_run(
    run: list[_TokenizedDocument],
    encoder: TextEncoder,
    windows: WindowConfig,
    first_sequence_id: int,
) -> pa.RecordBatch:
    ids = np.concatenate([document.ids for document in run])
    doc_offsets = lengths_to_offsets([len(document.ids) for document in run])
    cuts = np.array(
        find_optimal_cuts(
            *_find_candidate_cuts(doc_offsets, encoder.sentence_ends(ids), windows),
            windows.length,
        )
    )
    piece_offsets = np.union1d(cuts, doc_offsets)
    starts = piece_offsets[:-1]
    doc_indices, window_indices = (
        np.searchsorted(offsets, starts, side="right") - 1
        for offsets in (doc_offsets, cuts)
    )
    return pa.record_batch(
        {
            "doc_id": pa.array([document.doc_id for document in run], pa.int64()).take(
                doc_indices
            ),
            "copy": np.array([document.copy for document in run], np.int64)[
                doc_indices
            ],
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + window_indices,
            "offset": starts - cuts[window_indices],
            "ids": pack_binary(ids.astype("<u4", copy=False), piece_offsets),
        }
    )
