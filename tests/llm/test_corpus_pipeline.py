"""End-to-end tests for the corpus pipeline, with each stage consuming the previous stage's output."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    SYLLABLES,
    BLANK_TEXTS,
    create_documents_df,
    generate_prose,
    words_of,
)
from tillbook.llm.tables import DOCUMENT_COLUMNS
from tillbook.sources.scratch import materialize

# Fake credential, used only for testing.
LEAKED_PASSWORD = "k3Jd9sLq27xB"


def test_stages_handle_dirty_documents_and_preserve_clean_ones(spark):
    rng = random.Random(0)
    clean_rows = [
        (doc_id, generate_prose(rng, 20, lang), lang, f"s{doc_id % 4}")
        for doc_id, lang in enumerate([*SYLLABLES] * 30)
    ]
    dirty_rows = [
        *[
            (doc_id, text, "north")
            for doc_id, text in enumerate([*BLANK_TEXTS, "1 2 3"], start=100)
        ],
        (110, " ".join(generate_prose(rng, 40, lang) for lang in SYLLABLES)),
        *[
            clean_rows[0],
            (120, *clean_rows[1][1:]),
            (121, f"{clean_rows[2][1]} ка.", "east"),
            (None, generate_prose(rng, 5), "south"),
        ],
        (130, f"{generate_prose(rng, 20)} password={LEAKED_PASSWORD}"),
    ]
    docs = create_documents_df(spark, [*clean_rows, *dirty_rows])
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, docs, "unused"))
        assert name == "packing" or tuple(output_df.columns) == DOCUMENT_COLUMNS
        docs, results[name] = (
            output_df.withColumn("score", lit("unrelated")),
            output_df.collect(),
        )

    assert {row.doc_id for row in results["language_id"]} == {
        *range(90),
        120,
        121,
        130,
        None,
    }
    assert sorted(row.doc_id for row in results["near_duplicates"]) == [*range(90), 130]
    *unchanged_rows, redacted_row = sorted(results["secret_scan"])
    assert [row[:4] for row in unchanged_rows] == clean_rows
    assert redacted_row[1:] == (
        dirty_rows[-1][1].replace(LEAKED_PASSWORD, "[REDACTED]"),
        "south",
        None,
        len(redacted_row.text),
    )

    copy_counts = Counter(row.doc_id for row in results["source_mix"])
    words_before, words_after = (
        sum(len(words_of(row.text)) for row in results[name])
        for name in ("secret_scan", "source_mix")
    )
    assert set(results["source_mix"]) < set(results["secret_scan"])
    assert (
        set(copy_counts.values()) == {1, 2} and 1.4 < words_after / words_before < 1.6
    )
    assert (
        Counter(row.doc_id for row in results["packing"] if row.start == 0)
        == copy_counts
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
