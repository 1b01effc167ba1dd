"""Web archives stored as seekable Zstandard bundles, with an index for random access to records.

An archive is a folder of ``bundles/<number>.warc.zst`` and an ``index`` table, which maps each
record id to its bundle, its frame, and its offset and length in that frame.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.repeats import split_hot_keys
from tillbook.llm.seekable import SeekableReader, SeekableWriter
from tillbook.llm.tasks import prepare_python_tasks, stored
from tillbook.llm.warc_records import Record, format_record, parse_records
from tillbook.operators.frames import project, summarize
from tillbook.operators.joins import semi_join, lookup_join
from tillbook.operators.ranking import first_per_key
from tillbook.sources.files import Location

BUNDLE_BYTES = 32 * 1024 * 1024
FRAME_BYTES = 1024 * 1024
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_HEADER_BYTES = 512
_RECORD_COLUMNS = (
    "record_id STRING, record_type STRING, page_id BIGINT, url STRING, "
    "payload_digest STRING, refers_to STRING, payload BINARY"
)
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(Record._fields, pa.string())
    | {"page_id": pa.int64(), "payload": pa.binary()}
)
_INDEX_COLUMNS = (
    "record_id STRING, bundle BIGINT, frame BIGINT, offset BIGINT, length BIGINT"
)
# Derive a deterministic version 8 UUID from the row hash so that task retries are idempotent.
_RECORD_ID_EXPR = (
    "regexp_replace(sha2(to_json(struct(page_id, url, payload_hash)), 256), "
    "'^(.{8})(.{4})(.{3})(.{3})(.{12}).*', 'urn:uuid:$1-$2-8$3-8$4-$5')"
)


class WebArchive:
    """A WARC archive in a folder that all executors can access through both Spark and PyArrow."""

    def __init__(self, spark: SparkSession, folder: str):
        prepare_python_tasks(spark)
        self._spark = spark
        self.folder = Location(spark, folder).uri()

    def write(
        self,
        pages: DataFrame,
        date: str = UNKNOWN_DATE,
        min_revisit_bytes: int = 0,
        bundle_bytes: int = BUNDLE_BYTES,
        frame_bytes: int = FRAME_BYTES,
    ) -> None:
        """Write ``page_id``, ``url`` and ``html`` to the archive folder, which must not exist yet.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
        response record and the others become revisit records. Null html is treated as empty, null ids rank
        lowest, and exact duplicate rows produce one record. Other columns are ignored.

        Bundles are published atomically under fixed names, so tasks are safe to retry. The index is committed last.
        """
        if Location(self._spark, self.folder).exists():
            raise FileExistsError(f"{self.folder} exists already")
        encoded = project(
            pages,
            page_id="bigint(page_id)",
            url="url",
            payload="binary(coalesce(html, ''))",
        )
        unique_pages, duplicate_candidates = split_hot_keys(encoded, ["page_id", "url"])
        hashed = project(
            unique_pages.union(duplicate_candidates.distinct()),
            "*",
            payload_hash="sha2(payload, 256)",
        )
        records = project(hashed, "*", record_id=_RECORD_ID_EXPR)
        metadata = stored(
            project(
                records, "record_id", "page_id", "payload_hash", size="length(payload)"
            )
        )
        total_bytes = (
            summarize(metadata, total=f"sum(size + {_HEADER_BYTES}L)").first().total
            or 0
        )
        num_bundles = max(
            math.ceil(total_bytes / bundle_bytes),
            self._spark.sparkContext.defaultParallelism,
        )

        eligible = metadata.filter(f"size >= {min_revisit_bytes}")
        responses = first_per_key(eligible, ["payload_hash"], "page_id DESC, record_id")
        with_response_id = lookup_join(
            eligible,
            project(responses, "payload_hash", refers_to="record_id"),
            ["payload_hash"],
        )
        revisits = with_response_id.filter("record_id <> refers_to").select(
            "record_id", "refers_to"
        )

        folder = self.folder
        Location(self._spark, f"{folder}/bundles").make_folder()

        def write_bundle(rows: pa.Table, revisit_refs: pa.Table) -> pa.Table:
            return _write_bundle(
                folder,
                rows,
                dict(zip(*revisit_refs.drop("bundle").to_pydict().values())),
                date,
                frame_bytes,
            )

        grouped_records, grouped_revisits = (
            project(df, "*", bundle=f"int(pmod(xxhash64(record_id), {num_bundles}))")
            .repartitionById(num_bundles, "bundle")
            .groupBy("bundle")
            for df in (records.drop("payload_hash"), revisits)
        )
        grouped_records.cogroup(grouped_revisits).applyInArrow(
            write_bundle, _INDEX_COLUMNS
        ).write.parquet(f"{folder}/index")

    def index(self) -> DataFrame:
        """Read the index of record locations."""
        return self._spark.read.schema(_INDEX_COLUMNS).parquet(f"{self.folder}/index")

    def records(self) -> DataFrame:
        """Read all records from the bundles without using the index. Columns match the fields of :class:`Record`."""
        files = self._spark.read.load(
            f"{self.folder}/bundles", "binaryFile", pathGlobFilter="*.warc.zst"
        )
        return files.select("content").mapInArrow(_read_bundles, _RECORD_COLUMNS)

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Look up records by ``record_id``, reading only the frames that contain them. Unknown ids are ignored."""
        folder = self.folder

        def read_entries(entries: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [_to_record_batch(_read_indexed_records(folder, entries))]
            )

        entries = semi_join(self.index(), record_ids, ["record_id"])
        return entries.groupBy("bundle").applyInArrow(read_entries, _RECORD_COLUMNS)


def _resolve_bundle_path(folder: str, bundle_id: int) -> tuple[FileSystem, str]:
    uri = f"{folder}/bundles/{bundle_id:08d}.warc.zst".replace("s3a://", "s3://", 1)
    return FileSystem.from_uri(quote(uri, safe="/:@"))


def _write_bundle(
    folder: str, rows: pa.Table, refers_to: dict[str, str], date: str, frame_bytes: int
) -> pa.Table:
    bundle_id = rows["bundle"][0].as_py()
    fs, path = _resolve_bundle_path(folder, bundle_id)
    temp_path = f"{path}.{uuid4().hex}.pending"
    index = []
    with fs.open_output_stream(temp_path, compression=None) as stream:
        writer = SeekableWriter(stream, frame_bytes)
        for page in sorted(
            rows.drop("bundle").to_pylist(), key=itemgetter("record_id")
        ):
            record_id = page["record_id"]
            record = format_record(
                **page, refers_to=refers_to.get(record_id), date=date
            )
            frame, offset = writer.add(record)
            index.append(
                dict(
                    record_id=record_id,
                    bundle=bundle_id,
                    frame=frame,
                    offset=offset,
                    length=len(record),
                )
            )
        writer.finish()
    fs.move(temp_path, path)
    return pa.Table.from_pylist(index)


def _to_record_batch(records: Iterable[Record]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [record._asdict() for record in records], _RECORD_SCHEMA
    )


def _read_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            reader = SeekableReader(io.BytesIO(content.as_py()))
            for frame in range(len(reader)):
                yield _to_record_batch(parse_records(reader.frame(frame)))


def _read_indexed_records(folder: str, entries: pa.Table) -> Iterator[Record]:
    fs, path = _resolve_bundle_path(folder, entries["bundle"][0].as_py())
    with fs.open_input_file(path) as stream:
        reader = SeekableReader(stream)
        for frame, frame_entries in groupby(
            entries.sort_by("frame").to_pylist(), itemgetter("frame")
        ):
            content = reader.frame(frame)
            for entry in frame_entries:
                yield from parse_records(
                    content[entry["offset"] : entry["offset"] + entry["length"]]
                )
