"""Test web archive round trips, the seekable Zstandard format and random access."""

from __future__ import annotations

import io
import random
import struct

import pytest
import zstandard

from tests.compare import assert_same_rows
from tests.llm.corpus import generate_prose, run_corpus_query
from tillbook.llm.queries import archived_pages
from tillbook.llm.seekable import SeekableReader
from tillbook.llm.warc import WebArchive
from tillbook.llm.warc_records import format_record, parse_records

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
# Synthetic test data: a page body and a URL that mimic WARC record framing.
FAKE_WARC_HEADER_HTML = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0é😀"
EDGE_CASE_PAGES = [
    (1, "https://example.com/a b\r\nWARC-Type: revisit", FAKE_WARC_HEADER_HTML),
    (2, None, None),
    (3, "", ""),
    (4, "https://example.com/long", "é" * 1_500_000),
    *[
        (page_id, f"https://example.com/{page_id}", "<p>the same</p>")
        for page_id in range(10, 60)
    ],
]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    rng = random.Random(0)
    archive_dir = tmp_path_factory.mktemp("web") / "an archive"
    pages = [
        *EDGE_CASE_PAGES,
        (None, None, "no id"),
        *[(page_id, "x:y", generate_prose(rng, 9)) for page_id in range(100, 300)],
    ]
    archive = WebArchive(spark, str(archive_dir))
    pages_df = spark.createDataFrame([*pages, *pages[:8]], PAGE_SCHEMA).selectExpr(
        "*", "1 AS bundle", "1 AS payload"
    )
    archive.write(pages_df, frame_bytes=4000)
    return archive, archive_dir, pages


def test_all_payloads_round_trip(written):
    archive, _, pages = written
    records = archive.records().collect()
    by_id = {record.record_id: record for record in records}
    payloads = {
        record.page_id: by_id[record.refers_to or record.record_id].payload
        for record in records
    }
    assert len(records) == len(pages) and payloads == {
        page_id: (html or "").encode() for page_id, _, html in pages
    }
    revisits = {
        record.page_id: by_id[record.refers_to].page_id
        for record in records
        if record.payload is None
    }
    assert revisits == {2: 3} | dict.fromkeys(range(10, 59), 59)


def test_bundles_are_valid_zstandard_and_seek_table_matches_index(written):
    archive, archive_dir, pages = written
    frames_by_bundle = {}
    for path in (archive_dir / "bundles").iterdir():
        content = path.read_bytes()
        frame_count, _, magic = struct.unpack("<IBI", content[-9:])
        assert magic == 0x8F92EAB1 and frame_count > 1
        frames, start = [], 0
        for compressed_size, decompressed_size in struct.iter_unpack(
            "<II", content[-9 - 8 * frame_count : -9]
        ):
            frames.append(
                zstandard.decompress(content[start : start + compressed_size])
            )
            assert len(frames[-1]) == decompressed_size
            start += compressed_size
        assert zstandard.ZstdDecompressor().stream_reader(
            content, read_across_frames=True
        ).read() == b"".join(frames)
        frames_by_bundle[int(path.name.removesuffix(".warc.zst"))] = frames
    entries = archive.index().collect()
    assert len(entries) == len(pages)
    for entry in entries:
        (record,) = parse_records(
            frames_by_bundle[entry.bundle][entry.frame][
                entry.offset : entry.offset + entry.length
            ]
        )
        assert record.record_id == entry.record_id


def test_fetches_records_by_id(spark, written):
    archive, _, _ = written
    expected = archive.records().filter("page_id IN (1, 10, 150, 151)").collect()
    record_ids_df = spark.createDataFrame(
        [(row.record_id,) for row in expected * 2] + [("unknown",)], "record_id STRING"
    )
    assert sorted(archive.fetch(record_ids_df).collect()) == sorted(expected)


def test_existing_archive_is_not_overwritten(spark, written):
    with pytest.raises(FileExistsError):
        written[0].write(spark.createDataFrame([], PAGE_SCHEMA))


def test_rejects_corrupt_records_and_missing_seek_table():
    record = format_record("urn:x:1", 1, None, b"payload", None, "2025-01-01T00:00:00Z")
    for corrupted in (record[:-1], record.replace(b"payload", b"PAYLOAD")):
        with pytest.raises(ValueError):
            list(parse_records(corrupted))
    with pytest.raises(ValueError):
        SeekableReader(io.BytesIO(zstandard.compress(record)))


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_small_tables_match_duckdb(spark, tmp_path, pages):
    spark.createDataFrame(pages, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = run_corpus_query("archived_pages", str(tmp_path)).fetchall()
    assert_same_rows(archived_pages(spark, str(tmp_path)).collect(), expected)


def test_sample_pages_match_duckdb(spark, sample_dir):
    assert_same_rows(
        archived_pages(spark, sample_dir).collect(),
        run_corpus_query("archived_pages", sample_dir).fetchall(),
    )
