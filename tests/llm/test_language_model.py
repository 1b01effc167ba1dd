"""Test the Bloom filter language model against a reference that stores n-gram counts in dictionaries."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    BLANK_TEXTS,
    create_documents_df,
    split_lowercase_words,
    run_corpus_query,
)
from tillbook.llm.bloom import build_filter, probe_levels
from tillbook.llm.language_model import BloomLanguageModel
from tillbook.llm.queries import document_likelihoods


def generate_markov_text(rng: random.Random, num_words: int) -> str:
    """Generate text from a Markov chain in which each word strongly predicts the next."""
    state, words = rng.randrange(50), []
    for _ in range(num_words):
        state = (7 * state + rng.randrange(3)) % 50
        words.append(f"{rng.choice('wW')}{state}")
    return " ".join(words)


def reference_scores(
    training_texts: list[str | None], rows: list[tuple], order: int, weight: float
) -> list[tuple]:
    def ngrams_by_position(text):
        tokens = (None, *split_lowercase_words(text), None)
        ends = range(2, len(tokens) + 1)
        return [
            [tokens[end - size : end] for size in range(1, min(order, end) + 1)]
            for end in ends
        ]

    counts = Counter(
        ngram
        for text in training_texts
        for ngrams in ngrams_by_position(text)
        for ngram in ngrams
    )
    smoothed_total = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )

    def get_quantised_count(ngram):
        return counts[ngram] and 1.5 * 2 ** int(math.log2(counts[ngram])) - 0.5

    def interpolate_probability(unigram, *higher_order_ngrams):
        probability = (get_quantised_count(unigram) + 1) / smoothed_total
        for ngram in higher_order_ngrams:
            if counts[ngram[:-1]]:
                probability = (
                    weight
                    * get_quantised_count(ngram)
                    / get_quantised_count(ngram[:-1])
                    + (1 - weight) * probability
                )
        return probability

    scores = []
    for doc_id, text in rows:
        doc_ngrams = ngrams_by_position(text)
        unigram_counts = [counts[ngrams[0]] for ngrams in doc_ngrams]
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in unigram_counts
        )
        score = sum(
            math.log10(interpolate_probability(*ngrams)) for ngrams in doc_ngrams
        )
        scores.append(
            (
                doc_id,
                len(unigram_counts),
                sum(map(bool, unigram_counts)),
                base_score,
                score,
            )
        )
    return scores


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = np.arange(50_000, dtype=np.uint32)
    counts = rng.zipf(1.8, 50_000)
    bloom_filter = build_filter(keys, counts, bits_per_insertion=10)
    errors = probe_levels(bloom_filter, keys) - (1 + np.log2(counts).astype(int))
    assert (
        errors.min() == 0 and np.mean(errors > 0) < 0.03 and np.mean(errors > 1) < 0.002
    )
    assert np.mean(probe_levels(bloom_filter, keys + 50_000) > 0) < 0.03


@pytest.mark.parametrize("broadcast_bytes", [1 << 30, 0], ids=["broadcast", "exchange"])
def test_oversized_filter_scores_match_quantised_reference(spark, broadcast_bytes):
    rng = random.Random(0)
    training_texts = [
        *(generate_markov_text(rng, rng.randint(1, 60)) for _ in range(100)),
        *BLANK_TEXTS,
        *["a repeated row"] * 9,
    ]
    rows = [
        *enumerate(
            [
                *training_texts[:20],
                *BLANK_TEXTS,
                "É unseen w1 w7",
                generate_markov_text(rng, 30_000),
            ]
        )
    ]
    rows += [(None, "no id"), (0, "same id"), (0, "same id")]
    docs = create_documents_df(spark, [(1, text) for text in training_texts])
    model = BloomLanguageModel.train(
        docs, order=3, weight=0.4, bits_per_insertion=4000, block_bytes=1000
    )
    actual = model.score(create_documents_df(spark, rows), broadcast_bytes).collect()
    assert_same_rows(actual, reference_scores(training_texts, rows, 3, 0.4))


def test_held_out_text_scores_above_shuffled_and_model_size_grows_with_corpus(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, f"{generate_markov_text(rng, 50)} own{doc_id}")
        for doc_id in range(400)
    ]
    model, small_model = (
        BloomLanguageModel.train(create_documents_df(spark, training_rows))
        for training_rows in (rows, rows[:50])
    )
    text = generate_markov_text(rng, 200)
    scored_df = model.score(
        create_documents_df(
            spark, enumerate([text, " ".join(rng.sample(text.split(), 200))])
        )
    )
    original, shuffled = sorted(scored_df.collect())
    assert original.score > original.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < shuffled.base_score and model.bytes > 3 * small_model.bytes


@pytest.mark.parametrize("broadcast_bytes", [0, -1], ids=["broadcast", "exchange"])
def test_empty_tables(spark, broadcast_bytes):
    model = BloomLanguageModel.train(create_documents_df(spark, []))
    assert model.score(create_documents_df(spark, []), broadcast_bytes).collect() == []
    assert model.score(
        create_documents_df(spark, [(1, "a b")]), broadcast_bytes
    ).collect() == [(1, 3, 0, 0, 0)]


def test_sample_corpus_matches_duckdb(spark, sample_dir):
    actual = document_likelihoods(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) and row.score < 0
        for row in actual
    )
    training_ids = pa.table(
        {"doc_id": [row.doc_id for row in actual if not row.held_out]}
    )
    expected = run_corpus_query(
        "add_one_word_scores", sample_dir, training_ids=training_ids
    )
    assert_same_rows(
        [[row[column] for column in expected.columns] for row in actual],
        expected.fetchall(),
    )
