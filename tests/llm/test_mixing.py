"""Test source mixing against iterative redistribution of capped shares and sequential Sainte-Lague apportionment."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    BLANK_TEXTS,
    create_documents_df,
    uses_python_worker,
    words_of,
)
from tillbook.llm import mixing
from tillbook.llm.mixing import mix_sources
from tillbook.llm.queries import source_mix, build_standard_mix


def reference_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(
        source_sizes, key=lambda source: (source is None, source or "")
    )
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source for source in shares if shares[source] > 2 * source_sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | shares
        for source in sources_over_cap:
            capped_targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_meets_targets(actual, input_rows) -> None:
    source_by_id = {row[0]: row[3] for row in input_rows}
    source_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, _, source in input_rows:
        source_sizes[source] += len(words_of(text))
    targets = reference_targets(source_sizes)
    assert Counter((row.doc_id, row.size) for row in actual) == Counter(
        (row[0], len(words_of(row[1]))) for row in input_rows
    )
    for row in actual:
        source = source_by_id[row.doc_id]
        assert (row.source_size, row.target) == (
            source_sizes[source],
            pytest.approx(targets[source], rel=1e-12),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_sizes[source] += row.taken
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.01, abs=1)


def test_quotas_match_sequential_apportionment(spark, monkeypatch, many_partitions):
    monkeypatch.setattr(mixing, "FEWEST_BLOCKS_PER_SOURCE", 1)
    weights = {"a": 53, "b": 29, "c": 7}
    rows = [(doc_id, "word " * 25, None, "abcd"[doc_id % 4]) for doc_id in range(160)]
    docs = create_documents_df(spark, rows)
    weights_df = spark.createDataFrame(weights.items(), "source STRING, weight INT")
    mix = mix_sources(
        docs, weights_df, budget=0.75, most_epochs=2, block_words=10, shard_blocks=32
    )

    allocated_blocks, expected = Counter(), Counter()
    for slot in range(300):
        selected_source = max(
            weights,
            key=lambda source: weights[source] / (2 * allocated_blocks[source] + 1),
        )
        allocated_blocks[selected_source] += 1
        expected[slot // 32, selected_source] += 1
    assert {
        (row.shard, row.source): row.blocks for row in mix.quotas().collect()
    } == expected

    segments = mix.pieces().collect()
    words_per_slot = Counter()
    sample_counts = Counter(
        (row.doc_id, row.first_word + offset)
        for row in segments
        for offset in range(row.words)
    )
    for row in segments:
        words_per_slot[row.seat] += row.words
    assert words_per_slot == dict.fromkeys(range(300), 10)
    for source_index, expected_counts in enumerate([{1, 2}, {0, 1}, {0, 1}, {0}]):
        assert {
            sample_counts[doc_id, offset]
            for doc_id in range(source_index, 160, 4)
            for offset in range(25)
        } == expected_counts
    copy_counts = Counter(row.doc_id for row in mix.whole_documents(docs).collect())
    assert copy_counts == Counter(
        {doc_id: sample_counts[doc_id, 12] for doc_id in range(160)}
    )


def test_sampling_depends_on_seed_not_partitioning(spark):
    rows = [(doc_id, "word " * 5, None, "a") for doc_id in range(50)]
    weights_df = spark.createDataFrame([("a", 0.3)], "source STRING, weight DOUBLE")
    baseline, repartitioned, reseeded = (
        sorted(
            mix_sources(
                create_documents_df(spark, rows, partitions),
                weights_df,
                budget=0.5,
                seed=seed,
            )
            .pieces()
            .collect()
        )
        for partitions, seed in ((1, 0), (5, 0), (1, 1))
    )
    assert (
        baseline == repartitioned != reseeded and len(baseline) == len(reseeded) == 125
    )


def test_mix_meets_targets_with_edge_case_rows(spark):
    rng = random.Random(0)
    sources = [None, "", "B", "a", "￿", "😀", "hot", "hot", "hot"]
    rows = [
        (doc_id, "w " * rng.randrange(90), None, rng.choice(sources))
        for doc_id in range(300)
    ]
    rows += [
        *rows[:9],
        (None, "no id", None, "a"),
        (500, "w " * 50_000, None, "hot"),
        (501, "tiny", None, "tiny"),
    ]
    rows += [
        (doc_id, text, None, "wordless")
        for doc_id, text in enumerate(BLANK_TEXTS, start=600)
    ]
    allocation_df = build_standard_mix(create_documents_df(spark, rows)).taken()
    assert not uses_python_worker(allocation_df)
    assert_meets_targets(allocation_df.collect(), rows)


def test_empty_input_returns_no_rows(spark):
    assert build_standard_mix(create_documents_df(spark, [])).taken().collect() == []


def test_sample_corpus_meets_targets(spark, sample_dir):
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "lang", "source"]
    )
    assert_meets_targets(
        source_mix(spark, sample_dir).collect(),
        [tuple(row.values()) for row in table.to_pylist()],
    )
