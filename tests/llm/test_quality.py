"""Test the line-level quality classifier on held-out and mixed-quality documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    BLANK_TEXTS,
    create_documents_df,
    generate_words,
    generate_prose,
)
from tillbook.llm.quality import QualityClassifier
from tillbook.llm.queries import document_quality

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def generate_garbled_text(rng: random.Random, num_lines: int) -> str:
    """Generate deliberately garbled lines to use as low-quality test input."""
    garbled = (
        " ".join(f"{word}={rng.randrange(999)}>>" for word in generate_words(rng, 9))
        for _ in range(num_lines)
    )
    return "\n".join(garbled)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            generate_prose(rng, 15) if doc_id % 2 else generate_garbled_text(rng, 5),
        )
        for doc_id in range(300)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(290)] + [
        (0, 0),
        (291, None),
        (292, 7),
        (None, 1),
        (999, 0),
    ]
    return QualityClassifier.fit(
        create_documents_df(spark, [*rows, (1, None)]),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(1)
    text = "\n\n".join(
        [
            generate_prose(rng, 30),
            generate_garbled_text(rng, 8),
            generate_prose(rng, 30),
        ]
    )
    row = model.score_lines(
        model.score(create_documents_df(spark, [(1, text)]))
    ).first()
    lines = [line for line in text.split("\n") if line]
    assert [score < 0.5 for score in row.line_scores] == [
        ">>" in line for line in lines
    ]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=[len(line.encode()) for line in lines])
    )


def test_scores_edge_case_rows(spark, model):
    rng = random.Random(2)
    clean_text = generate_prose(rng, 10)
    garbled_tail_text = (
        f"{generate_prose(rng, 300)}\n{generate_garbled_text(rng, 5000)}"
    )
    rows = [
        (None, clean_text),
        (1, garbled_tail_text),
        *[(1, text) for text in BLANK_TEXTS],
    ]
    scores = {
        row.text: row.score
        for row in model.score(create_documents_df(spark, rows, 5)).collect()
    }
    assert scores.pop(clean_text) > 0.9 and scores.pop(garbled_tail_text) < 0.1
    assert scores == dict.fromkeys(BLANK_TEXTS, 0)
    assert model.score(create_documents_df(spark, [])).collect() == []


def test_empty_training_set_gives_neutral_score(spark):
    model = QualityClassifier.fit(
        create_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert (
        model.score(create_documents_df(spark, [(1, "Some words.")])).first().score
        == 0.5
    )


def test_predicts_held_out_labels_of_sample_corpus(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    predictions = document_quality(spark, sample_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in predictions
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.9
