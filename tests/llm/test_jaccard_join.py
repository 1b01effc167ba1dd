"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    BLANK_TEXTS,
    create_documents_df,
    split_lowercase_words,
    generate_words,
    run_corpus_query,
)
from tillbook.llm import jaccard_join
from tillbook.llm.jaccard_join import JaccardJoin, overlap_upper_bound
from tillbook.llm.queries import near_duplicate_groups


def shingle_set(text: str | None, width: int) -> frozenset:
    words = split_lowercase_words(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    )


def brute_force_similar_pairs(
    texts: dict, threshold: str, width: int
) -> dict[tuple[int, int], Fraction]:
    shingles = {
        doc_id: shingle_set(text, width)
        for doc_id, text in sorted(texts.items())
        if split_lowercase_words(text)
    }
    similarities = {
        (a, b): Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in combinations(shingles, 2)
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= Fraction(threshold)
    }


def brute_force_components(
    texts: dict, threshold: str = "0.75", width: int = 5
) -> list[tuple]:
    components = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in brute_force_similar_pairs(texts, threshold, width):
        if right_id not in components[left_id]:
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_set(text, width)), min(components[doc_id]))
        for doc_id, text in texts.items()
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 2)
        )
    return words


@pytest.mark.parametrize(
    ("threshold", "width", "partners"), [("0.75", 5, 64), ("0.5", 1, 0)]
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, threshold, width, partners
):
    monkeypatch.setattr(jaccard_join, "PARTNERS_PER_POSTING", partners)
    monkeypatch.setattr(jaccard_join, "LINKS_PER_TASK", 60)
    rng = random.Random(width)
    variants = [generate_words(rng, rng.randint(10, 14 * width)) for _ in range(12)]
    while len(variants) < 220:
        variants.append(
            apply_random_edits(rng, rng.choice(variants), rng.randint(0, 4))
        )
    texts = dict(
        zip(rng.sample(range(-500, 500), len(variants)), map(" ".join, variants))
    )

    join = JaccardJoin(
        create_documents_df(spark, texts.items()),
        float(threshold),
        width,
        block_bytes=4000,
    )
    assert_same_rows(
        join.components().collect(), brute_force_components(texts, threshold, width)
    )
    representatives = {
        row.representative: texts[row.representative]
        for row in join.members().collect()
    }
    assert len(representatives) == len(
        {shingle_set(text, width) for text in texts.values()}
    )
    expected = brute_force_similar_pairs(representatives, threshold, width)
    assert_same_rows(
        join.links().collect(),
        [(*pair, float(similarity)) for pair, similarity in expected.items()],
    )


def test_components_handle_edge_cases(spark):
    long_text = " ".join(f"w{i}" for i in range(60_000))
    rows = [
        *enumerate([*BLANK_TEXTS, *BLANK_TEXTS]),
        *[
            (10, "Two Words"),
            (11, "two\n\twords "),
            (12, "two words more"),
            (13, "É"),
            (14, "é"),
        ],
        *[(20, "a b c d e f g"), (21, "a b c d e f g h"), (22, "z z a b c d e f g")],
        *[
            (30, long_text),
            (31, long_text.replace("w30000 ", "")),
            (32, long_text[: len(long_text) // 2]),
        ],
        *[
            (40, "once only"),
            (40, "once only"),
            (41, None),
            (41, "a lesser text"),
            (41, "two words"),
        ],
    ]
    actual = (
        JaccardJoin(create_documents_df(spark, [*rows, (None, "two words")]))
        .components()
        .collect()
    )
    assert_same_rows(actual, brute_force_components(dict(rows)))
    duplicate_to_component = {
        row.doc_id: row.component_id for row in actual if row.doc_id != row.component_id
    }
    assert duplicate_to_component == {11: 10, 41: 10, 21: 20, 31: 30}


def test_verified_pair_count_is_linear_for_large_clusters_and_templates(
    spark, monkeypatch
):
    rng = random.Random(3)
    original = generate_words(rng, 200)
    template = generate_words(rng, 84)
    near_duplicates = [apply_random_edits(rng, original, 1) for _ in range(300)]
    templated = [template + [f"own{i}x{j}" for j in range(20)] for i in range(300)]
    texts = dict(
        enumerate(map(" ".join, [*near_duplicates, *[original] * 300, *templated]))
    )

    verified_pairs = []
    original_verify = JaccardJoin._verified

    def record_and_verify(join, pairs):
        verified_pairs.extend(pairs.select("one", "other").collect())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", record_and_verify)
    actual = (
        JaccardJoin(create_documents_df(spark, texts.items())).components().collect()
    )
    expected = {doc_id: 0 if doc_id < 600 else doc_id for doc_id in texts}
    assert {row.doc_id: row.component_id for row in actual} == expected
    assert len(set(verified_pairs)) == len(verified_pairs) < 2 * len(near_duplicates)


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(create_documents_df(spark, [])).components().collect() == []


@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)))
def test_suffix_filter_never_underestimates_overlap(left, right):
    bound = overlap_upper_bound(np.array(sorted(left)), np.array(sorted(right)))
    assert len(left & right) <= bound <= min(len(left), len(right))


def test_suffix_filter_prunes_low_overlap_sets():
    assert overlap_upper_bound(np.arange(100), np.arange(90, 190)) < 30


def test_sample_corpus_matches_duckdb(spark, sample_dir):
    expected = run_corpus_query("near_duplicate_groups", sample_dir).fetchall()
    assert_same_rows(near_duplicate_groups(spark, sample_dir).collect(), expected)
