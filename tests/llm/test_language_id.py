"""Test language identification on held-out and code-switched texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    BLANK_TEXTS,
    create_documents_df,
    generate_words,
    generate_prose,
)
from tillbook.llm.language_id import LanguageIdentifier
from tillbook.llm.queries import document_languages
from tillbook.llm.sampling import sample_balanced, sample_labelled_excerpts


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_prose(rng, 6, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 40)
    ]
    invalid_rows = [
        (500, None, "ghost"),
        (501, "no language named", None),
        (None, "12 34", "north"),
    ]
    return LanguageIdentifier.fit(
        create_documents_df(spark, [*rows, *rows[:5], *invalid_rows])
    )


def test_labels_each_word_in_code_switched_text(spark, model):
    rng = random.Random(1)
    expected = [
        (word, lang)
        for lang in rng.choices([*SYLLABLES], k=60)
        for word in generate_words(rng, 5, lang)
    ]
    docs = create_documents_df(
        spark, [(1, " - ".join(word for word, _ in expected)), (2, None)]
    )
    actual = {row.doc_id: row.words for row in model.label_words(docs).collect()}
    assert [token.word for token in actual[1]] == [
        word for word, _ in expected
    ] and actual[2] == []
    assert (
        np.mean([token.lang == lang for token, (_, lang) in zip(actual[1], expected)])
        > 0.97
    )


def test_learned_transitions_label_unknown_words_from_context(spark, model):
    rng = random.Random(2)
    rows = [
        (0, f"{generate_prose(rng, 1, lang)} qqq {generate_prose(rng, 1, lang)}", lang)
        for lang in SYLLABLES
    ]
    for row in model.label_words(create_documents_df(spark, rows)).collect():
        assert [token.lang for token in row.words if token.word == "qqq"] == [row.lang]


def test_identify_handles_edge_cases(spark, model):
    rng = random.Random(3)
    east_majority_text = (
        f"{generate_prose(rng, 1000, 'north')} {generate_prose(rng, 3000, 'east')}"
    )
    non_alphabetic_texts = [*BLANK_TEXTS, "12 + 34 😀"]
    rows = [
        (None, east_majority_text, "south"),
        *[(5, text) for text in non_alphabetic_texts],
    ]
    actual = {
        row.text: (row.lang_pred, row.score)
        for row in model.identify(create_documents_df(spark, rows, 5)).collect()
    }
    assert actual.pop(east_majority_text) == ("east", pytest.approx(0.75, abs=0.03))
    assert actual == dict.fromkeys(non_alphabetic_texts, ("und", 0))
    assert model.languages == ("east", "north", "south")
    assert model.identify(create_documents_df(spark, [])).collect() == []


def test_model_without_training_data_predicts_undetermined(spark):
    actual = (
        LanguageIdentifier.fit(create_documents_df(spark, []))
        .identify(create_documents_df(spark, [(1, "some words")]))
        .first()
    )
    assert (actual.lang_pred, actual.score) == ("und", 0)


def test_sampling_is_bounded_balanced_and_deterministic(spark):
    rows = [
        (doc_id, f"{doc_id} " * 50, "rare" if doc_id < 30 else "common")
        for doc_id in range(2000)
    ]
    labelled_dfs = (
        create_documents_df(spark, rows, partitions).withColumnRenamed("lang", "label")
        for partitions in (1, 5)
    )
    sample, repartitioned_sample = (
        sample_labelled_excerpts(sample_balanced(df, 100, seed=0), 100, 20, seed=0)
        for df in labelled_dfs
    )
    assert sample == repartitioned_sample and 50 < len(sample) <= 100
    assert sample["label"].to_pylist().count("rare") == 30 and {
        len(text) for text in sample["text"].to_pylist()
    } == {20}


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    expected = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    actual = document_languages(spark, sample_dir).collect()
    assert len(actual) == len(expected) and all(0 <= row.score <= 1 for row in actual)
    assert (
        np.mean(
            [row.lang_pred == expected[row.doc_id] for row in actual if row.held_out]
        )
        > 0.97
    )
