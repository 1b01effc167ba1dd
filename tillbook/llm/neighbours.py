"""Approximate nearest neighbour search by inner product, using randomly rotated one-bit codes.

Quantization follows Gao and Long, "RaBitQ" (2024). Each vector's residual from the centroid is randomly
rotated and stored as sign bits plus two scalars. These give an unbiased estimate of any inner
product and an error bound. Only vectors whose upper bound could place them in the top k are
scored exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode

from tillbook.llm.arrays import (
    lengths_to_offsets,
    get_segment_ids,
    pack_binary,
    get_segment_positions,
    unpack_binary,
)
from tillbook.llm.tasks import prepare_python_tasks, stored
from tillbook.operators.frames import project, summarize, union_all
from tillbook.operators.ranking import first_per_key, top_n_per_key

BLOCK_BYTES = 64 * 1024 * 1024
QUERY_BITS = 4

# Candidates per requested neighbour that are scored exactly up front to set the pruning threshold.
_INITIAL_CANDIDATE_FACTOR = 4
_IS_VALID_VECTOR = "exists(embedding, x -> x <> 0) AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"


class QuantizedVectors(NamedTuple):
    """Quantization codes for a batch of vectors.

    Attributes:
        words: the packed sign bits, with one row per 64-bit word and one column per vector.
        ones: the number of set bits per vector.
        scales: factors that convert the dot product of the signs and a rotated query into an estimate.
        spreads: the standard error of that estimate for a unit-norm query.
    """

    words: np.ndarray
    ones: np.ndarray
    scales: np.ndarray
    spreads: np.ndarray


@dataclass(frozen=True)
class Quantizer:
    """One-bit quantizer defined by a centroid (``centre``) and a ``rotation`` into one dimension per code bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, min_bits: int, seed: int) -> Quantizer:
        num_bits = 64 * math.ceil(max(len(centre), min_bits) / 64)
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((num_bits, len(centre)))
        )
        return cls(centre, rotation)

    def matrix(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert a list column to a float64 matrix, zero-padding or truncating rows to the centroid's dimension."""
        offsets = lengths_to_offsets(pc.list_value_length(embeddings).to_numpy())
        rows = get_segment_ids(offsets)
        cols = get_segment_positions(offsets)
        values = pc.list_flatten(embeddings).to_numpy()
        in_bounds = cols < len(self.centre)
        vectors = np.zeros((len(embeddings), len(self.centre)))
        vectors[rows[in_bounds], cols[in_bounds]] = values[in_bounds]
        return vectors

    def encode(self, embeddings: pa.Array) -> pa.Array:
        """Quantize each vector into a struct of packed ``signs``, ``scale`` and ``spread``."""
        num_bits = len(self.rotation)
        rotated = (self.matrix(embeddings) - self.centre) @ self.rotation.T
        squared_norms = (rotated * rotated).sum(axis=1)
        scales = squared_norms / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        spreads = np.sqrt(
            np.maximum(num_bits * scales * scales - squared_norms, 0) / (num_bits - 1)
        )
        signs = pack_binary(
            np.packbits(rotated > 0), np.arange(len(rotated) + 1) * (num_bits // 8)
        )
        return pa.StructArray.from_arrays(
            [signs, pa.array(scales), pa.array(spreads)], ["signs", "scale", "spread"]
        )

    def codes(self, encoded: pa.Array | pa.ChunkedArray) -> QuantizedVectors:
        signs, scales, spreads = encoded.flatten()
        words = unpack_binary(signs, np.uint64)[0].reshape(len(encoded), -1).T.copy()
        return QuantizedVectors(
            words,
            np.bitwise_count(words).sum(axis=0, dtype=float),
            scales.to_numpy(),
            spreads.to_numpy(),
        )

    def estimate(
        self, codes: QuantizedVectors, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return popcount-based estimates of the inner products with ``query``, and their standard errors."""
        rotated = self.rotation @ query
        min_value = rotated.min()
        step = np.ptp(rotated) / (2**QUERY_BITS - 1) or 1.0
        levels = np.rint((rotated - min_value) / step).astype(np.uint8)
        level_sums = np.zeros(len(codes.ones), np.int32)
        for bit in range(QUERY_BITS):
            bit_plane = np.packbits(levels >> bit & 1).view(np.uint64)
            level_sums += (
                np.bitwise_count(codes.words & bit_plane[:, None]).sum(
                    axis=0, dtype=np.int32
                )
                << bit
            )
        dequantized = min_value + step * levels
        signed_sums = (
            2 * (min_value * codes.ones + step * level_sums) - dequantized.sum()
        )
        errors = codes.spreads * np.linalg.norm(query) + codes.scales * np.linalg.norm(
            dequantized - rotated
        )
        float_error = 1e-12 * np.linalg.norm(query) * np.linalg.norm(self.centre)
        return self.centre @ query + codes.scales * signed_sums, errors + float_error


@dataclass(frozen=True)
class VectorIndex:
    """An index of valid vectors, each materialized with its quantization ``code``.

    Rows with a null ``vec_id`` are dropped, as are vectors that are null, all zero or contain a null or non-finite
    component. Duplicate ids keep the vector that sorts highest. Shorter vectors are zero-padded.
    """

    quantizer: Quantizer
    rows: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, min_bits: int = 256, seed: int = 0
    ) -> VectorIndex:
        """Index ``vec_id`` and ``embedding``. Codes use at least one bit per dimension; more bits tighten the bounds."""
        prepare_python_tasks(vectors.sparkSession)
        valid_vectors = _select_valid_vectors(vectors)
        means = summarize(
            valid_vectors.select(posexplode("embedding")), "pos", mean="avg(col)"
        ).collect()
        quantizer = Quantizer.around(
            np.array([mean for _, mean in sorted(means)] or [0.0]), min_bits, seed
        )
        encode_udf = arrow_udf(
            quantizer.encode, "signs BINARY, scale DOUBLE, spread DOUBLE"
        )
        return cls(
            quantizer, stored(valid_vectors.withColumn("code", encode_udf("embedding")))
        )

    def search(
        self,
        queries: DataFrame,
        count: int,
        confidence: float = 3.0,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return each query's ``count`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``queries`` has the same schema and validation rules as the indexed table. The query's own id is excluded.
        Scores are exact double-precision inner products, with ties broken by the smaller id. A neighbour is
        missed only if its score is underestimated by more than ``confidence`` standard errors.

        Each task compares one query block with one index block, each of about ``block_bytes``.
        Query blocks run sequentially, so shuffle storage does not grow with the number of blocks.
        """
        rows_per_block = max(
            block_bytes // (8 * len(self.quantizer.centre) + 24 * count), 1
        )
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        num_index_blocks = max(
            math.ceil(self.rows.count() / rows_per_block), parallelism
        )
        indexed = project(
            self.rows, "*", block=f"int(pmod(xxhash64(vec_id), {num_index_blocks}))"
        )
        valid_queries = stored(_select_valid_vectors(queries))
        num_query_blocks = max(math.ceil(valid_queries.count() / rows_per_block), 1)
        quantizer = self.quantizer

        def search_cogroup(query_rows: pa.Table, index_rows: pa.Table) -> pa.Table:
            return _search_block(quantizer, query_rows, index_rows, count, confidence)

        def search_query_block(block_id: int) -> DataFrame:
            query_block = valid_queries.filter(
                f"pmod(xxhash64(vec_id), {num_query_blocks}) = {block_id}"
            )
            replicated = project(
                query_block, "*", block=f"explode(sequence(0, {num_index_blocks - 1}))"
            )
            left, right = (
                df.repartitionById(num_index_blocks, "block").groupBy("block")
                for df in (replicated, indexed)
            )
            candidates = left.cogroup(right).applyInArrow(
                search_cogroup, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
            )
            top_k = top_n_per_key(candidates, ["query_id"], "score DESC, vec_id", count)
            return stored(
                top_k.selectExpr("query_id", "position AS rank", "vec_id", "score")
            )

        return union_all(map(search_query_block, range(num_query_blocks)))


def prune_candidates(
    upper_bounds: np.ndarray, vectors: np.ndarray, query: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of rows whose upper bound could place them in the top ``count``."""
    if len(upper_bounds) <= _INITIAL_CANDIDATE_FACTOR * count:
        return np.arange(len(upper_bounds))
    initial_candidates = np.argpartition(
        upper_bounds, -_INITIAL_CANDIDATE_FACTOR * count
    )[-_INITIAL_CANDIDATE_FACTOR * count :]
    scores = _inner_products(vectors[initial_candidates], query)
    is_candidate = upper_bounds >= np.partition(scores, -count)[-count]
    is_candidate[initial_candidates] = True
    return np.flatnonzero(is_candidate)


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    with_ids = project(vectors, vec_id="bigint(vec_id)", embedding="embedding").filter(
        "vec_id IS NOT NULL"
    )
    return first_per_key(
        with_ids.filter(_IS_VALID_VECTOR), ["vec_id"], "embedding DESC"
    )


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    # Unlike matmul, rounding here is independent of row position, so identical vectors tie exactly.
    return (vectors * query).sum(axis=1)


def _search_block(
    quantizer: Quantizer,
    queries: pa.Table,
    index_rows: pa.Table,
    count: int,
    confidence: float,
) -> pa.Table:
    """Return the top ``count`` matches for each query within one index block."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(index_rows):
        ids = index_rows["vec_id"].to_numpy()
        vectors = quantizer.matrix(index_rows["embedding"])
        codes = quantizer.codes(index_rows["code"])
        for query_id, query in zip(
            queries["vec_id"].to_numpy(), quantizer.matrix(queries["embedding"])
        ):
            estimates, errors = quantizer.estimate(codes, query)
            upper_bounds = np.where(
                ids == query_id, -np.inf, estimates + confidence * errors
            )
            candidates = prune_candidates(upper_bounds, vectors, query, count)
            candidates = candidates[ids[candidates] != query_id]
            scores = _inner_products(vectors[candidates], query)
            top_k = np.lexsort((ids[candidates], -scores))[:count]
            results.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
