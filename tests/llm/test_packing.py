"""Test sequence packing against the reference tokenizer, and cut selection against brute-force search."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import BLANK_TEXTS, create_documents_df, generate_prose
from tillbook.llm.packing import (
    WindowConfig,
    find_optimal_cuts,
    pack_documents,
    build_training_sequences,
)
from tillbook.llm.queries import packed_pieces
from tillbook.llm.tokens import TextEncoder, get_default_vocabulary_path


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_default_vocabulary_path())


def encode_text(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def get_validated_sequence_lengths(pieces) -> list[int]:
    """Assert that the pieces of each sequence are contiguous and return the sequence lengths."""
    by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sum(by_sequence[piece.sequence_id])
        by_sequence[piece.sequence_id].append(piece.length)
    return [sum(lengths) for lengths in by_sequence.values()]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 25)), min_size=1, max_size=9)
)
def test_optimal_cuts_match_brute_force_minimum_cost(steps):
    positions = [0, *accumulate(step for step, _ in steps)]
    penalties = [0, *(penalty for _, penalty in steps)]

    def compute_cost(cuts):
        if any(end - start > 10 for start, end in pairwise(cuts)):
            return float("inf")
        return sum(
            10 - (end - start) + penalties[positions.index(end)]
            for start, end in pairwise(cuts)
        )

    candidates = (
        inner
        for size in range(len(positions))
        for inner in combinations(positions[1:-1], size)
    )
    optimal_cuts = find_optimal_cuts(positions, penalties, 10)
    assert (optimal_cuts[0], optimal_cuts[-1]) == (0, positions[-1])
    assert compute_cost(optimal_cuts) == min(
        compute_cost([0, *inner, positions[-1]]) for inner in candidates
    )


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_preserves_token_ids(file):
    tokenizer_json = (
        Path(get_default_vocabulary_path()).with_name(file).read_text(encoding="utf-8")
    )
    rng = random.Random(0)
    parts = [
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "　",
        "'s",
        "'",
        "a",
        "Th",
        "7",
        ".",
        "é",
        "中",
        "😀",
    ]
    texts = [
        "".join(rng.choices([*parts, "<|endoftext|>"], k=rng.randint(0, 20)))
        for _ in range(3000)
    ] + [None]
    ids, offsets = TextEncoder(tokenizer_json).encode(pa.array(texts))
    reference = Tokenizer.from_str(tokenizer_json)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encode_text(reference, text) for text in texts
    ]


def test_sequences_preserve_corpus_order_and_end_at_sentence_boundaries(
    spark, tokenizer
):
    rng = random.Random(1)
    rows = [(3 * i - 40, generate_prose(rng, rng.randint(1, 30))) for i in range(120)]
    packed_df = pack_documents(
        create_documents_df(spark, rng.sample(rows, len(rows))),
        windows=WindowConfig(200),
        shard_bytes=20_000,
    )
    pieces = sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    expected_ids = [
        token_id for _, text in rows for token_id in [*encode_text(tokenizer, text), 1]
    ]
    assert [
        token_id for piece in pieces for token_id in unpack_ids(piece.ids)
    ] == expected_ids
    assert (
        max(get_validated_sequence_lengths(pieces)) <= 200
        and len({piece.sequence_id >> 32 for piece in pieces}) > 3
    )
    non_final_pieces = [
        piece for piece in pieces if piece.start + piece.length < piece.doc_tokens
    ]
    assert non_final_pieces and all(
        tokenizer.decode(unpack_ids(piece.ids)).endswith((".", "\n"))
        for piece in non_final_pieces
    )

    repacked_df = pack_documents(
        create_documents_df(spark, rows, partitions=5),
        windows=WindowConfig(200),
        shard_bytes=20_000,
    )
    assert sorted(repacked_df.collect()) == sorted(pieces)


def test_packs_all_edge_case_rows(spark, tokenizer):
    long_sentence = "la " * 40_000
    rows = [*enumerate([*BLANK_TEXTS, long_sentence])]
    rows += [(7, "Twice."), (7, "Twice."), (8, "b"), (8, "a"), (None, "x")]
    pieces = pack_documents(create_documents_df(spark, rows)).collect()
    reassembled = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        reassembled[piece.doc_id, piece["copy"]] += unpack_ids(piece.ids)
    expected = {(doc_id, 0): text for doc_id, text in rows} | {
        (7, 1): "Twice.",
        (8, 1): "b",
    }
    assert reassembled == {
        key: [*encode_text(tokenizer, text), 1] for key, text in expected.items()
    }
    assert max(get_validated_sequence_lengths(pieces)) <= 2048
    assert pack_documents(create_documents_df(spark, [])).collect() == []


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [(0, 2, [9]), (0, 0, [7, 8]), (1, 0, [5, 6])]
    pieces_df = spark.createDataFrame(
        [
            (sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes())
            for sequence_id, offset, ids in rows
        ],
        "sequence_id BIGINT, offset BIGINT, length BIGINT, ids BINARY",
    )
    actual = {
        row.sequence_id: unpack_ids(row.ids)
        for row in build_training_sequences(pieces_df, 6, pad_id=300).collect()
    }
    assert actual == {0: [7, 8, 9, 300, 300, 300], 1: [5, 6]}


def test_sample_corpus_is_packed_losslessly_with_high_utilization(
    spark, sample_dir, tokenizer
):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ids = {
        row["doc_id"]: np.array([*encode_text(tokenizer, row["text"]), 1], "<u4")
        for row in documents
    }
    pieces = sorted(packed_pieces(spark, sample_dir).collect())
    doc_offsets = dict.fromkeys(ids, 0)
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert np.mean(get_validated_sequence_lengths(pieces)) > 0.96 * 2048
