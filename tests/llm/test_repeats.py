"""Test that a hot or null key covering a third of all rows neither skews tasks nor changes results."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import GroupedData

from tests.llm.corpus import create_documents_df, generate_prose
from tillbook.llm.jaccard_join import deduplicate_by_jaccard
from tillbook.llm.language_model import BloomLanguageModel
from tillbook.llm.packing import MAX_LOCAL_COPIES, pack_documents
from tillbook.llm.repeats import split_hot_keys
from tillbook.llm.warc import WebArchive

HOT_KEY_ROWS = 200
TEXTS = [generate_prose(random.Random(seed), 3) for seed in range(HOT_KEY_ROWS + 2)]
ROWS = [
    *enumerate(TEXTS[:HOT_KEY_ROWS]),
    *[(-1, TEXTS[-1])] * HOT_KEY_ROWS,
    *[(None, TEXTS[-2])] * HOT_KEY_ROWS,
]


@pytest.fixture
def group_sizes(monkeypatch):
    """Record the document count of each block or bundle passed to a Python task while the test runs."""
    sizes, original_cogroup = [], GroupedData.cogroup

    def cogroup_spy(left, right):
        sizes.extend(
            row["count"] for row in left.count().collect() if "shard" not in row
        )
        return original_cogroup(left, right)

    monkeypatch.setattr(GroupedData, "cogroup", cogroup_spy)
    return sizes


def test_splits_rows_by_key_frequency(spark):
    docs_df = create_documents_df(
        spark, [(1,), (2,), (2,), (3,), (3,), (3,), (None,), (None,), (None,)]
    )
    regular_df, hot_df = split_hot_keys(docs_df, ["doc_id"], most_rows=2)
    assert Counter(row.doc_id for row in regular_df.collect()) == {1: 1, 2: 2}
    assert Counter(row.doc_id for row in hot_df.collect()) == {3: 3, None: 3}
    assert regular_df.columns == hot_df.columns == docs_df.columns

    unsplit_df, empty_df = split_hot_keys(docs_df, ["doc_id"], most_rows=3)
    assert unsplit_df is docs_df and empty_df.isEmpty()


def test_jaccard_join_deduplicates_rows_before_blocking(spark, group_sizes):
    deduplicated = deduplicate_by_jaccard(create_documents_df(spark, ROWS)).collect()
    assert sorted(row.doc_id for row in deduplicated) == list(range(-1, HOT_KEY_ROWS))
    assert sum(group_sizes) == HOT_KEY_ROWS + 1


def test_archive_deduplicates_pages_before_bundling(spark, tmp_path, group_sizes):
    archive = WebArchive(spark, str(tmp_path / "archive"))
    archive.write(
        create_documents_df(spark, ROWS).selectExpr(
            "doc_id AS page_id", "source AS url", "text AS html"
        )
    )
    assert Counter(
        (row.page_id, row.payload.decode()) for row in archive.records().collect()
    ) == Counter(set(ROWS))
    assert sum(group_sizes) == HOT_KEY_ROWS + 2


def test_scoring_distributes_duplicate_rows_across_blocks(spark, group_sizes):
    docs_df = create_documents_df(spark, ROWS)
    model = BloomLanguageModel.train(docs_df)
    assert Counter(model.score(docs_df, broadcast_bytes=0).collect()) == Counter(
        model.score(docs_df).collect()
    )
    assert sum(group_sizes) == len(ROWS) and max(group_sizes) < HOT_KEY_ROWS


def test_packing_keeps_duplicate_rows_without_shard_skew(spark, many_partitions):
    rows = [*ROWS, *((None, text) for text in TEXTS)]
    pieces = pack_documents(
        create_documents_df(spark, rows), shard_bytes=5000
    ).collect()
    first_pieces = [piece for piece in pieces if piece.start == 0]
    copy_counts = Counter(doc_id for doc_id, _ in rows)
    expected = Counter(
        (doc_id, copy) for doc_id, count in copy_counts.items() for copy in range(count)
    )
    assert Counter((piece.doc_id, piece["copy"]) for piece in first_pieces) == expected
    assert (
        max(Counter(piece.sequence_id >> 32 for piece in first_pieces).values())
        < 40 + MAX_LOCAL_COPIES
    )
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)

    unique_id_pieces = pack_documents(
        create_documents_df(spark, enumerate(text for _, text in rows))
    ).collect()
    assert sum(piece.length for piece in pieces) == sum(
        piece.length for piece in unique_id_pieces
    )
    repacked_df = pack_documents(
        create_documents_df(spark, rows[::-1], partitions=5), shard_bytes=5000
    )
    assert Counter(repacked_df.collect()) == Counter(pieces)
