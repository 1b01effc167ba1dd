"""Test nearest-neighbour search over binary-quantized vectors against brute-force search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tillbook.llm.neighbours import Quantizer, VectorIndex, prune_candidates
from tillbook.llm.queries import nearest_embeddings

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_neighbours(vectors: dict, query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        ranked = sorted(
            (-float(np.dot(vectors[vec_id], vectors[query_id])), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return neighbours


def assert_high_recall(actual, vectors: dict, query_ids, k: int) -> None:
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(vectors, query_ids, k)
    }
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.99 * len(
        expected
    )
    assert all(
        row.score
        == pytest.approx(np.dot(vectors[row.query_id], vectors[row.vec_id]), 1e-12)
        for row in actual
    )


def test_estimates_are_unbiased_bounded_and_prune_most_candidates():
    rng = np.random.default_rng(0)
    vectors = rng.normal(0.3, 1, (5000, 48)) * rng.uniform(0.5, 2, (5000, 1))
    quantizer = Quantizer.around(vectors.mean(axis=0), 256, seed=1)
    query = rng.normal(size=48)
    estimates, errors = quantizer.estimate(
        quantizer.codes(quantizer.encode(pa.array(list(vectors)))), query
    )
    z_scores = (estimates - vectors @ query) / errors
    assert (
        abs(z_scores.mean()) < 0.1
        and 0.5 < z_scores.std() < 1.05
        and np.mean(abs(z_scores) > 3) < 0.003
    )
    candidates = prune_candidates(estimates + 3 * errors, vectors, query, 10)
    assert len(candidates) < 0.05 * len(vectors) and set(
        np.argsort(vectors @ query)[-10:]
    ) <= set(candidates)


def test_recall_with_multiple_blocks_and_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate(
            (rng.normal(1, 1, (2000, 20)) * rng.uniform(0.1, 3, (2000, 1))).tolist()
        )
    )
    vectors_df = spark.createDataFrame(vectors.items(), VECTOR_SCHEMA)
    actual = (
        VectorIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id < 250"), 5, block_bytes=40_000)
        .collect()
    )
    assert_high_recall(actual, vectors, range(250), 5)


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_vectors = {vec_id: [0.1, 0.7] for vec_id in range(10, 400)} | {
        1: [1.0, 2.0],
        2: [-1.0, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    edge_case_rows = [
        *enumerate(invalid_vectors, start=3),
        (None, [9.0, 9.0]),
        (1, [1.0, 2.0]),
        (1, [0.5, 9.0]),
        (9, [3.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*valid_vectors.items(), *edge_case_rows], VECTOR_SCHEMA
    ).selectExpr("*", "0 AS code", "0 AS block")
    actual = (
        VectorIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id <= 11"), 3)
        .collect()
    )
    assert_same_rows(
        actual,
        brute_force_neighbours(valid_vectors | {9: [3.0, 0.0]}, [1, 2, 9, 10, 11], 3),
    )


@pytest.mark.parametrize("size", [0, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, size):
    vectors = dict.fromkeys(range(size), [2.0])
    vectors_df = spark.createDataFrame(vectors.items(), VECTOR_SCHEMA)
    assert_same_rows(
        VectorIndex.build(vectors_df).search(vectors_df, 20).collect(),
        brute_force_neighbours(vectors, vectors, 20),
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert_high_recall(
        nearest_embeddings(spark, sample_dir).collect(), vectors, query_ids, 20
    )
