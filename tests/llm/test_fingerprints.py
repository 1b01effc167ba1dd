"""Test Order MinHash against a pure-Python reference implementation and check its sensitivity to edits."""

from __future__ import annotations

import random
import struct
from collections import Counter
from itertools import combinations

import numpy as np
import xxhash

from tests.llm.corpus import (
    BLANK_TEXTS,
    create_documents_df,
    generate_words,
    uses_python_worker,
    words_of,
)
from tillbook.llm.fingerprints import (
    OrderMinHash,
    signature_to_hex,
    signature_similarity,
)


def spark_xxhash64(*parts: bytes) -> int:
    """Reproduce Spark's multi-column ``xxhash64``: start with seed 42 and use each hash as the next seed."""
    digest = 42
    for part in parts:
        digest = xxhash.xxh64_intdigest(part, digest)
    return digest


def to_int32(value: int) -> int:
    return (value + 2**31) % 2**32 - 2**31


def reference_kmer_tuples(text: str | None, minhash: OrderMinHash) -> list[tuple]:
    """Return the lowest-ranked k-mers under each slot's permutation, in text order.

    Repeated k-mers are distinguished by their occurrence number.
    """
    words = words_of(text)
    occurrences = Counter()
    entries = []
    for position in range(max(len(words) - minhash.k + 1, 1) if words else 0):
        kmer = tuple(words[position : position + minhash.k])
        kmer_hash = to_int32(spark_xxhash64(*map(str.encode, kmer)))
        rank = spark_xxhash64(
            struct.pack("<i", minhash.seed),
            struct.pack("<q", kmer_hash),
            struct.pack("<i", occurrences[kmer]),
        )
        entries.append((to_int32(rank), position, kmer))
        occurrences[kmer] += 1
    tuples = []
    for slot in range(minhash.slots):
        start = (2 * slot + 1 - minhash.slots) * 2**31 // minhash.slots
        permuted = sorted(entries, key=lambda entry: (entry[0] - start) % 2**32)
        min_entries = (permuted * minhash.tuple_size)[: minhash.tuple_size]
        tuples.append(
            tuple(
                kmer for _, _, kmer in sorted(min_entries, key=lambda entry: entry[1])
            )
        )
    return tuples


def compute_signatures(spark, texts, minhash: OrderMinHash) -> list[np.ndarray]:
    signatures_df = minhash.sign(create_documents_df(spark, enumerate(texts))).select(
        "doc_id", "signature"
    )
    assert not uses_python_worker(signatures_df)
    return [np.array(row.signature) for row in sorted(signatures_df.collect())]


def test_slot_collisions_match_reference(spark):
    rng = random.Random(0)
    minhash = OrderMinHash(k=2, tuple_size=3, slots=16, seed=5)
    texts = [
        " ".join(rng.choices(["a", "b", "é😀"], k=rng.randint(1, 14)))
        for _ in range(80)
    ] + BLANK_TEXTS
    signatures_with_tuples = zip(
        compute_signatures(spark, texts, minhash),
        (reference_kmer_tuples(text, minhash) for text in texts),
    )
    for (left_signature, left_tuples), (right_signature, right_tuples) in combinations(
        signatures_with_tuples, 2
    ):
        assert (left_signature == right_signature).tolist() == [
            left == right for left, right in zip(left_tuples, right_tuples)
        ]


def test_similarity_decreases_with_edits_to_long_text(spark):
    rng = random.Random(1)
    words = generate_words(rng, 30_000)
    replacements = generate_words(rng, 30_000, "north")
    texts = [
        " ".join(words[:prefix_length] + replacements[prefix_length:])
        for prefix_length in (30_000, 28_000, 15_000, 0)
    ]
    original, *variants = compute_signatures(spark, texts, OrderMinHash(slots=256))
    small_edit_score, half_edit_score, unrelated_score = (
        np.mean(original == variant) for variant in variants
    )
    assert 1 > small_edit_score > 0.6 and 0.25 > half_edit_score > unrelated_score == 0


def test_signature_is_sensitive_to_order_and_repetition(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(variant) for variant in (words, words[::-1], words * 3)]
    original, reordered, repeated = compute_signatures(spark, texts, OrderMinHash(k=1))
    assert np.mean(original == reordered) == 0 and np.mean(original == repeated) < 0.4


def test_equal_texts_have_equal_fingerprints(spark):
    minhash = OrderMinHash()
    signatures_df = minhash.sign(
        create_documents_df(
            spark, [(1, "the same text"), (1, "the same text"), (None, "the same text")]
        )
    )
    actual = signatures_df.select(
        signature_to_hex("signature"), signature_similarity("signature", "signature")
    ).collect()
    assert (
        len(actual) == 3
        and len(set(actual)) == 1
        and (len(actual[0][0]), actual[0][1]) == (8 * minhash.slots, 1)
    )
    assert minhash.sign(create_documents_df(spark, [])).collect() == []
