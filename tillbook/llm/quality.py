"""Score document quality with a conditional random field (CRF) that labels each line good or bad.

Each line is represented by language-independent surface features of itself and its two neighbours.
A document's score is the length-weighted mean probability that its lines are good.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, lit

from tillbook.llm.arrays import get_segment_ids, get_segment_positions, hash_uint64
from tillbook.llm.chain_crf import ChainCrf, Chains, shuffle_segments
from tillbook.llm.sampling import sample_labelled_excerpts
from tillbook.llm.tasks import prepare_python_tasks
from tillbook.llm.words import Words, split_words
from tillbook.operators.frames import summarize
from tillbook.operators.joins import lookup_join

BAD, GOOD = 0, 1

# Non-ASCII bytes are classified as lowercase letters.
_LETTER, _CAPITAL, _DIGIT, _STOP, _PAUSE, _SYMBOL, _SPACE = range(7)
_CHARACTERS_OF_CLASS = {
    _SYMBOL: string.punctuation + "".join(map(chr, range(0x20))),
    _CAPITAL: string.ascii_uppercase,
    _DIGIT: string.digits,
    _STOP: ".!?",
    _PAUSE: ",;:'\"()-",
    _SPACE: string.whitespace,
}
_BYTE_CLASS = np.full(256, _LETTER, np.uint8)
for _kind, _characters in _CHARACTERS_OF_CLASS.items():
    _BYTE_CLASS[list(_characters.encode())] = _kind

_NUM_METRICS = 14
_NUM_BINS = 16
# Each metric yields one feature per template: (relative line offset, number of bins merged into one).
_FEATURE_TEMPLATES = ((0, 1), (0, 4), (-1, 4), (1, 4))
_NUM_FEATURES = len(_FEATURE_TEMPLATES) * _NUM_METRICS * (_NUM_BINS + 1)

_EXCERPTS_PER_STEP = 200
_TRAINING_STEPS = 300
_MEAN_LINES_BETWEEN_SWITCHES = 16


class _LineFeatures(NamedTuple):
    """Features of a batch's non-blank lines: offsets per text, lengths in bytes, and one row of bins per metric."""

    offsets: np.ndarray
    lengths: np.ndarray
    bins: np.ndarray


def _extract_line_features(texts: pa.Array) -> _LineFeatures:
    words = split_words(texts)
    line_ids = np.searchsorted(
        np.flatnonzero(words.data == ord("\n")), words.starts
    ) + get_segment_ids(words.offsets)
    first_words = np.flatnonzero(np.diff(line_ids, prepend=-1))
    word_offsets = np.append(first_words, len(words.starts))
    offsets = np.searchsorted(first_words, words.offsets)
    starts = words.starts[first_words]
    ends = words.ends[word_offsets[1:] - 1]
    word_counts = np.diff(word_offsets)

    classes = _BYTE_CLASS[words.data]
    lengths = ends - starts
    metrics = [
        *(
            np.sqrt(
                np.add.reduceat(classes == char_class, starts, dtype=np.int32) / lengths
            )
            for char_class in range(_SPACE)
        ),
        classes[starts] == _CAPITAL,
        classes[ends - 1] == _STOP,
        np.log2(lengths) / 12,
        np.log2(lengths / word_counts) / 5,
        np.add.reduceat(words.ends - words.starts <= 3, first_words, dtype=np.int32)
        / word_counts,
        *_compute_repetition_metrics(words, word_offsets, offsets),
    ]
    return _LineFeatures(
        offsets,
        lengths,
        np.minimum(np.stack(metrics) * _NUM_BINS, _NUM_BINS - 1).astype(np.int64),
    )


def _compute_repetition_metrics(
    words: Words, word_offsets: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Score each line from 0 to 1 for repeated words, consecutive repeats, and duplicates of the line in its text."""
    hashes = words.hashes()
    line_ids = get_segment_ids(word_offsets)
    positions = get_segment_positions(word_offsets)
    word_counts = np.diff(word_offsets)
    word_keys = np.sort(line_ids.view(np.uint64) << 32 | hashes >> 32)
    repeats = np.bincount(
        line_ids[1:][word_keys[1:] == word_keys[:-1]], minlength=len(word_counts)
    )
    consecutive_repeats = np.bincount(
        line_ids[(hashes == np.roll(hashes, 1)) & (positions > 0)],
        minlength=len(word_counts),
    )
    line_hashes = np.add.reduceat(
        hash_uint64(hashes + positions.view(np.uint64)), word_offsets[:-1]
    )
    line_keys = line_hashes + get_segment_ids(offsets).view(np.uint64)
    _, inverse, line_counts = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )
    return [
        repeats / word_counts,
        np.sqrt(consecutive_repeats / word_counts),
        1 - 1 / line_counts[inverse],
    ]


def _build_chains(offsets: np.ndarray, bins: np.ndarray) -> Chains:
    """Build one CRF chain per text, using a sentinel bin for missing neighbouring lines."""
    line_ids = np.arange(offsets[-1])
    positions = get_segment_positions(offsets)
    chain_lengths = np.diff(offsets)[get_segment_ids(offsets)]
    features = []
    for shift, bin_width in _FEATURE_TEMPLATES:
        in_bounds = (positions + shift >= 0) & (positions + shift < chain_lengths)
        for metric_bins in np.where(
            in_bounds, np.roll(bins, -shift, axis=1) // bin_width, _NUM_BINS
        ):
            features.append((line_ids, len(features) * (_NUM_BINS + 1) + metric_bins))
    return Chains(offsets, line_ids, len(line_ids), features)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted line-quality CRF with about two thousand weights."""

    field: ChainCrf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = 4000,
        excerpt_characters: int = 2000,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on at most ``sample_rows`` documents, using up to ``excerpt_characters`` from each.

        ``labels`` maps ``doc_id`` to a ``quality`` of 0 or 1, applied to every line of the document. Other values
        are ignored, and conflicting labels resolve to the lowest. With no training examples, every line scores 0.5.
        """
        doc_labels = summarize(
            labels.filter("quality IN (0, 1)"), "doc_id", label="int(min(quality))"
        )
        matched_labels = lookup_join(
            doc_labels, docs.select("doc_id"), ["doc_id"], "left_semi"
        )
        sampled_labels = matched_labels.orderBy(
            F.hash("doc_id", lit(seed)), "doc_id"
        ).limit(sample_rows)
        examples = docs.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        sample = sample_labelled_excerpts(
            examples, sample_rows, excerpt_characters, seed
        )

        rng, batches = np.random.default_rng(seed), []
        for batch in sample.to_batches(_EXCERPTS_PER_STEP):
            offsets, _, bins = _extract_line_features(batch["text"])
            order = shuffle_segments(offsets, _MEAN_LINES_BETWEEN_SWITCHES, rng)
            batches.append(
                (
                    _build_chains(offsets, bins[:, order]),
                    batch["label"].to_numpy()[get_segment_ids(offsets)[order]],
                )
            )
        return cls(
            ChainCrf.fit(
                batches,
                len((BAD, GOOD)),
                _NUM_FEATURES,
                max(_TRAINING_STEPS, len(batches)),
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column from 0 to 1. Null, empty or blank text scores 0.

        Each row is scored on its ``text`` alone. An existing ``score`` column is replaced.
        """
        prepare_python_tasks(docs.sparkSession)
        # Mark the UDF nondeterministic so that filtering on the result does not make Spark evaluate it twice.
        return docs.withColumn(
            "score",
            arrow_udf(self._document_scores, "DOUBLE").asNondeterministic()("text"),
        )

    def score_lines(self, docs: DataFrame) -> DataFrame:
        """Add a ``line_scores`` array with the probability that each non-blank line is good."""
        prepare_python_tasks(docs.sparkSession)
        return docs.withColumn(
            "line_scores", arrow_udf(self._line_scores, "ARRAY<FLOAT>")("text")
        )

    def _document_scores(self, texts: pa.Array) -> pa.Array:
        offsets, lengths, bins = _extract_line_features(texts)
        return pa.array(
            self.field.shares(_build_chains(offsets, bins), lengths)[:, GOOD]
        )

    def _line_scores(self, texts: pa.Array) -> pa.Array:
        offsets, _, bins = _extract_line_features(texts)
        good_probs = self.field.marginals(_build_chains(offsets, bins))[:, GOOD]
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(good_probs)
        )
