"""Bounded, reproducible sampling of labelled texts for training classifiers.

Examples have ``doc_id``, ``label`` and ``text`` columns; rows with a null label or text are ignored.
Sampling is based on id hashes, so the result is independent of partitioning.
"""

from __future__ import annotations

from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from tillbook.operators.frames import project, summarize

MAX_LABELS = 256

_HASH_RANGE = 1 << 52


def sample_balanced(examples: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample about ``sample_size`` examples with an equal quota per label. Labels below quota are kept in full."""
    label_counts = summarize(
        _add_sampling_hash(examples, seed), "label", size="count(*)"
    ).take(MAX_LABELS + 1)
    if len(label_counts) > MAX_LABELS:
        raise ValueError(
            f"A classifier can learn at most {MAX_LABELS} different labels"
        )
    if not label_counts:
        return examples
    thresholds = (
        (lit(label), lit(_HASH_RANGE * sample_size / len(label_counts) / count))
        for label, count in label_counts
    )
    return _add_sampling_hash(examples, seed).filter(
        col("draw") < create_map(*chain.from_iterable(thresholds))[col("label")]
    )


def sample_labelled_excerpts(
    examples: DataFrame, max_rows: int, max_chars: int, seed: int
) -> pa.Table:
    """Sample up to ``max_rows`` of ``label`` and ``text``, taking a random excerpt of texts over ``max_chars``."""
    start_expr = f"1 + int(draw % greatest(length(text) - {max_chars} + 1, 1))"
    excerpt_expr = f"make_valid_utf8(substr(text, {start_expr}, {max_chars}))"
    excerpts = project(
        _add_sampling_hash(examples, seed), "draw", "label", text=excerpt_expr
    )
    return (
        excerpts.orderBy("draw", "label", "text")
        .limit(max_rows)
        .drop("draw")
        .toArrow()
        .combine_chunks()
    )


def _add_sampling_hash(examples: DataFrame, seed: int) -> DataFrame:
    valid_examples = examples.filter("label IS NOT NULL AND text IS NOT NULL")
    return project(
        valid_examples,
        "doc_id",
        "label",
        "text",
        draw=f"pmod(xxhash64(doc_id, {seed}), {_HASH_RANGE})",
    )
