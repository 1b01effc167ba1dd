"""An n-gram language model that stores its counts in log-frequency Bloom filters.

All training n-grams are counted without pruning, and each shard of the hash space has its own filter.
A model within the broadcast limit is broadcast, so scoring needs no shuffle. A larger model stays
distributed and the lookup keys are shuffled to its shards instead. Both strategies give the same scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillbook.llm.arrays import (
    HASH_MULTIPLIER,
    get_segment_ids,
    pack_binary,
    get_segment_positions,
    hash_uint64,
    unpack_binary,
)
from tillbook.llm.bloom import LEVEL_MIDPOINT_COUNTS, build_filter, probe_levels
from tillbook.llm.repeats import split_hot_keys, add_row_ids
from tillbook.llm.tallies import (
    merge_counts,
    coalesce_batches,
    align_lookup_results,
    plan_layout,
    build_shard_rows,
    compute_shard_offsets,
)
from tillbook.llm.tasks import prepare_python_tasks, stored
from tillbook.llm.words import split_words
from tillbook.operators.frames import project, summarize, union_all

# Maximum model size to broadcast. Every Python worker holds its own copy.
BROADCAST_BYTES = 192 * 1024 * 1024

# Sentinel used as both the end-of-text token and the context for the first word. Any non-zero constant works.
_BOUNDARY_HASH = HASH_MULTIPLIER
_PARTIAL_COUNT_SCHEMA = "shard INT, is_word BOOLEAN, keys BINARY, counts BINARY"
_SHARD_SCHEMA = "shard INT, filter BINARY, words BINARY, counts BINARY, tokens BIGINT, types BIGINT, bytes BIGINT"
_SCORE_SCHEMA = (
    "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"
)


class _Ngrams(NamedTuple):
    """Hashed n-grams. ``keys[n - 1]`` holds the n-gram ending at each position; ``offsets`` marks text boundaries."""

    keys: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, order: int) -> _Ngrams:
        words = split_words(pc.ascii_lower(texts))
        tokens = np.insert(
            words.hashes(), np.repeat(words.offsets, 2)[1:-1], _BOUNDARY_HASH
        )
        keys = [tokens]
        for _ in range(1, order):
            keys.append(hash_uint64(np.roll(keys[-1], 1) * HASH_MULTIPLIER + tokens))
        return cls(np.stack(keys), words.offsets + 2 * np.arange(len(words.offsets)))

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys and the inverse indices that reconstruct ``keys``."""
        return np.unique(self.keys, return_inverse=True)


class _Smoothing(NamedTuple):
    """Jelinek-Mercer interpolation with add-one smoothed unigram probabilities as the base case."""

    order: int
    weight: float
    tokens: int
    types: int

    def scores(
        self,
        doc_ids: pa.Array,
        offsets: np.ndarray,
        inverse: np.ndarray,
        exact_counts: np.ndarray,
        levels: np.ndarray,
    ) -> pa.Table:
        """Score each text from the exact counts and filter levels looked up for its distinct keys."""
        positions = get_segment_positions(offsets)
        denominator = self.tokens + self.types + 1
        counts = LEVEL_MIDPOINT_COUNTS[levels[inverse[0]]]
        probs = np.minimum((counts + 1) / denominator, 1)
        for context_len in range(1, self.order):
            context_counts = np.roll(counts, 1) * (positions >= context_len)
            # An n-gram cannot be more frequent than its prefix or suffix; capping corrects many false positives.
            counts = np.minimum(
                LEVEL_MIDPOINT_COUNTS[levels[inverse[context_len]]],
                np.minimum(context_counts, counts),
            )
            probs += (
                self.weight
                * (context_counts > 0)
                * (counts / np.maximum(context_counts, 1) - probs)
            )

        text_indices = get_segment_ids(offsets)
        word_counts = exact_counts[inverse[0]]

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, values * (positions > 0), len(doc_ids))

        return pa.table(
            {
                "doc_id": doc_ids,
                "n_tokens": np.diff(offsets) - 1,
                "n_known": sum_per_text(word_counts > 0).astype(np.int64),
                "base_score": sum_per_text(np.log10((word_counts + 1) / denominator)),
                "score": sum_per_text(np.log10(probs)),
            }
        )


@dataclass(frozen=True)
class BloomLanguageModel:
    """A trained model, split into ``shard_count`` shards and stored as a table with one row per non-empty shard.

    Each text is split into ASCII lower-cased words followed by an end token; null texts are treated as
    empty. Tokens are compared by 64-bit hashes. Alongside its filter, each shard stores exact word
    counts for a unigram baseline.
    """

    shards: DataFrame
    shard_count: int
    bytes: int
    smoothing: _Smoothing

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 2,
        weight: float = 0.3,
        bits_per_insertion: float = 10,
        block_bytes: int | None = None,
    ) -> BloomLanguageModel:
        """Train by counting n-grams of up to ``order`` tokens in every row's ``text``, including duplicate rows.

        ``weight`` is the interpolation weight of each order against the next lower one, applied when the
        context was seen in training. With ``bits_per_insertion=10``, the false positive rate is about 2% per probe.
        """
        prepare_python_tasks(docs.sparkSession)
        layout = plan_layout(docs, block_bytes)

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in coalesce_batches(batches, layout.block_bytes):
                yield from _count_ngrams(
                    _Ngrams.of(block["text"], order), layout.count
                ).to_batches()

        def build_shard(partial_counts: pa.Table) -> pa.Table:
            return _build_shard(partial_counts, bits_per_insertion)

        partial_counts = docs.select("text").mapInArrow(
            count_partition, _PARTIAL_COUNT_SCHEMA
        )
        shards = stored(
            partial_counts.groupBy("shard").applyInArrow(build_shard, _SHARD_SCHEMA)
        )
        agg_exprs = {
            name: f"coalesce(sum({name}), 0)" for name in ("tokens", "types", "bytes")
        }
        token_count, vocab_size, nbytes = summarize(shards, **agg_exprs).first()
        return cls(
            shards.drop(*agg_exprs),
            layout.count,
            nbytes,
            _Smoothing(order, weight, token_count, vocab_size),
        )

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return self.smoothing.tokens

    def score(
        self,
        docs: DataFrame,
        broadcast_bytes: int = BROADCAST_BYTES,
        block_bytes: int | None = None,
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (seen in training) and two log10 probabilities.

        ``score`` comes from the n-gram model and ``base_score`` from exact word counts with add-one
        smoothing. Null and duplicate ids are passed through unchanged. Other columns are ignored.
        """
        texts = project(docs, doc_id="bigint(doc_id)", text="text")
        if self.bytes <= broadcast_bytes:
            return self._score_by_broadcast(texts)
        return self._score_by_exchange(texts, plan_layout(texts, block_bytes).count)

    def _score_by_broadcast(self, texts: DataFrame) -> DataFrame:
        sc = texts.sparkSession.sparkContext
        shard_count = self.shard_count
        smoothing = self.smoothing
        broadcasts = {
            row.shard: sc.broadcast(row.asDict())
            for row in self.shards.toLocalIterator()
        }

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ngrams = _Ngrams.of(batch["text"], smoothing.order)
                keys, inverse = ngrams.distinct()
                shard_ids, offsets = compute_shard_offsets(keys, shard_count)
                results = [
                    _probe_shard(
                        broadcasts[shard_id].value if shard_id in broadcasts else None,
                        keys[start:end],
                    )
                    for shard_id, (start, end) in zip(
                        shard_ids.tolist(), pairwise(offsets)
                    )
                ]
                exact_counts, levels = map(np.concatenate, zip(*results))
                yield from smoothing.scores(
                    batch["doc_id"], ngrams.offsets, inverse, exact_counts, levels
                ).to_batches()

        return texts.mapInArrow(score_partition, _SCORE_SCHEMA)

    def _score_by_exchange(self, texts: DataFrame, block_count: int) -> DataFrame:
        shard_count = self.shard_count
        smoothing = self.smoothing
        regular, skewed = split_hot_keys(texts, ["doc_id"])
        block_expr = f"int(pmod(xxhash64(doc_id, serial), {block_count}))"
        blocks = project(
            union_all([regular, add_row_ids(skewed)]),
            "doc_id",
            "text",
            block=block_expr,
        ).groupBy("block")

        def build_probes(block: pa.Table) -> pa.Table:
            keys, _ = _Ngrams.of(block["text"], smoothing.order).distinct()
            return build_shard_rows(
                keys, shard_count, block=block["block"][0], keys=keys
            )

        def score_block(block: pa.Table, results: pa.Table) -> pa.Table:
            ngrams = _Ngrams.of(block["text"], smoothing.order)
            exact_counts = align_lookup_results(results, "exact", np.int64)
            levels = align_lookup_results(results, "levels", np.uint8)
            return smoothing.scores(
                block["doc_id"],
                ngrams.offsets,
                ngrams.distinct()[1],
                exact_counts,
                levels,
            )

        probes = blocks.applyInArrow(
            build_probes, "shard INT, block INT, keys BINARY"
        ).groupBy("shard")
        result_schema = "shard INT, block INT, exact BINARY, levels BINARY"
        results = probes.cogroup(self.shards.groupBy("shard")).applyInArrow(
            _resolve_probes, result_schema
        )
        return blocks.cogroup(results.groupBy("block")).applyInArrow(
            score_block, _SCORE_SCHEMA
        )


def _count_ngrams(ngrams: _Ngrams, shard_count: int) -> pa.Table:
    """Count a block's n-grams by shard. Unigrams keep 64-bit hashes; longer n-grams need only 32-bit filter keys."""
    positions = get_segment_positions(ngrams.offsets)
    tables = []
    for context_len, hashes in enumerate(ngrams.keys):
        keys, counts = np.unique(
            hashes[positions >= max(context_len, 1)], return_counts=True
        )
        out_keys = keys.astype(np.uint32) if context_len else keys
        is_word = pa.scalar(context_len == 0)
        tables.append(
            build_shard_rows(
                keys,
                shard_count,
                is_word=is_word,
                keys=out_keys,
                counts=counts.astype(np.uint32),
            )
        )
    return pa.concat_tables(tables)


def _build_shard(partial_counts: pa.Table, bits_per_insertion: float) -> pa.Table:
    words, word_counts, _ = merge_counts(
        partial_counts.filter(partial_counts["is_word"]), np.uint64
    )
    ngrams, ngram_counts, _ = merge_counts(
        partial_counts.filter(pc.invert(partial_counts["is_word"])), np.uint32
    )
    keys = np.concatenate((words.astype(np.uint32), ngrams))
    counts = np.concatenate((word_counts, ngram_counts))
    downcast_counts = word_counts.astype(np.min_scalar_type(word_counts.max(initial=0)))
    arrays = {
        "filter": build_filter(keys, counts, bits_per_insertion),
        "words": words,
        "counts": downcast_counts,
    }
    return pa.table(
        {
            "shard": partial_counts["shard"][:1],
            **{name: [values.tobytes()] for name, values in arrays.items()},
            "tokens": [int(word_counts.sum())],
            "types": [len(words)],
            "bytes": [sum(values.nbytes for values in arrays.values())],
        }
    )


def _probe_shard(
    shard: Mapping[str, bytes] | None, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's exact count (0 unless it is a known word) and its Bloom filter level."""
    exact_counts = np.zeros(len(keys), np.int64)
    if shard is None:
        return exact_counts, np.zeros(len(keys), np.uint8)
    words = np.frombuffer(shard["words"], np.uint64)
    if len(words):
        indices = np.minimum(words.searchsorted(keys), len(words) - 1)
        counts = np.frombuffer(
            shard["counts"], f"u{len(shard['counts']) // len(words)}"
        )
        exact_counts = counts[indices].astype(np.int64) * (words[indices] == keys)
    return exact_counts, probe_levels(
        np.frombuffer(shard["filter"], np.uint64), keys.astype(np.uint32)
    )


def _resolve_probes(probes: pa.Table, shard: pa.Table) -> pa.Table:
    keys, offsets = unpack_binary(probes["keys"], np.uint64)
    exact_counts, levels = _probe_shard(
        shard.to_pylist()[0] if len(shard) else None, keys
    )
    results = probes.drop("keys").append_column(
        "exact", pack_binary(exact_counts, offsets)
    )
    return results.append_column("levels", pack_binary(levels, offsets))
