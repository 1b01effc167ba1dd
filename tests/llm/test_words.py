"""Test word splitting, hashing and ID ranges against plain Python equivalents."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, words_of
from tillbook.llm import ranges
from tillbook.llm.words import split_words


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab\0é 😀 \t\n\x0b\x1c", max_size=40), max_size=8))
def test_words_match_regex_and_map_one_to_one_to_hashes(texts):
    words = split_words(pa.array(["sliced away", *texts], pa.string())[1:])
    decoded = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert [decoded[start:end] for start, end in pairwise(words.offsets)] == [
        words_of(text) for text in texts
    ]
    assert (
        len(set(decoded))
        == len(set(words.hashes()))
        == len(set(zip(decoded, words.hashes())))
    )


def test_long_word_hashes_depend_on_full_content_and_byte_order():
    text = " ".join(
        ["a" * 8 + "b" * 8, "b" * 8 + "a" * 8, "x" * 100_000 + "1", "x" * 100_000 + "2"]
    )
    assert len(set(split_words(pa.array([text])).hashes())) == 4


def test_id_ranges_balance_text_size_for_skewed_ids(spark, monkeypatch):
    docs_df = create_documents_df(
        spark, [(i**7 - 50, "x" * 84) for i in range(100)] + [(None, "x")]
    )
    id_ranges = ranges.compute_id_ranges(docs_df, 1000)
    range_by_id = dict(
        docs_df.selectExpr("doc_id", id_ranges.number_of("doc_id")).collect()
    )
    assert range_by_id == {i**7 - 50: i // 10 for i in range(100)} | {None: 0}
    monkeypatch.setattr(ranges, "MOST_RANGES", 4)
    assert len(ranges.compute_id_ranges(docs_df, 1000)) == 4
