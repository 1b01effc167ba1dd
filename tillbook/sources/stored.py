"""Parquet tables with atomic commits: whole layers, append-only tables and upserted tables.

Data is always written to a new folder under ``data/`` and becomes visible only when a numbered manifest
in ``versions/`` references it. A job that fails midway therefore leaves the latest version intact,
and nothing is ever overwritten or deleted. Each table or layer supports one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.operators.frames import project, summarize
from tillbook.operators.joins import semi_join, apply_upserts
from tillbook.operators.ranking import first_per_key
from tillbook.session import RECORD_EXPANSION_FACTOR, configure_session
from tillbook.sources.files import Location
from tillbook.sources.scratch import write_table

MOST_UNCOMPACTED_PARTS = 32
SMALL_PART_BYTES = 256 * 1024 * 1024
# Maximum number of lookup keys pushed down as an IN list. Larger key sets become at most this many ranges.
MAX_IN_LIST_KEYS = 200
_MAX_KEY_PREFIX_LENGTH = 32


class _VersionedStore:
    """A store of immutable data folders, with manifests that list the folders in each version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def version(self) -> int:
        """Return the latest manifest version, or 0 if there is none. Version numbers are contiguous."""

        def is_missing(version: int) -> bool:
            return not self._manifest_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def exists(self) -> bool:
        return self._manifest_file(1).exists()

    def new_folder(self) -> str:
        """Return a unique path for uncommitted data, named like a partition so that parts can be read as one table."""
        return f"{self.root}/data/part=p{uuid4().hex}"

    def superseded_folders(self, keep_versions: int = 1) -> list[str]:
        """List the data folders used only by versions before the last ``keep_versions``, for a retention job to expire."""
        folders_by_version = [
            self._folders(self._manifest(version))
            for version in range(1, self.version() + 1)
        ]
        return sorted(
            set().union(*folders_by_version)
            - set().union(*folders_by_version[-max(keep_versions, 1) :])
        )

    def _folders(self, manifest: Mapping) -> set[str]:
        return {f"{self.root}/{part}" for part in manifest["parts"]}

    def _manifest_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/versions/{version:010d}.json")

    def _manifest(self, version: int) -> dict:
        return json.loads(self._manifest_file(version).read_text()) if version else {}

    def _commit(self, version: int, manifest: Mapping) -> None:
        self._manifest_file(version).create_text(json.dumps(manifest))

    def _entry(
        self,
        folders: Sequence[str],
        schema: StructType,
        previous_entry: Mapping | None = None,
    ) -> dict:
        """Build a manifest entry with a table's parts, sizes and schema, reusing sizes from ``previous_entry``."""
        parts = [folder.removeprefix(f"{self.root}/") for folder in folders]
        sizes = {part: self._bytes(previous_entry or {}, [part]) for part in parts}
        return {"parts": parts, "bytes": sizes, "schema": schema.jsonValue()}

    def _bytes(self, entry: Mapping, parts: Sequence[str]) -> int:
        known_sizes = entry.get("bytes", {})
        return sum(
            known_sizes.get(part) or Location(self.spark, f"{self.root}/{part}").size()
            for part in parts
        )

    def _read(self, entry: Mapping, part_slice: slice = slice(None)) -> DataFrame:
        if not entry:
            raise FileNotFoundError(f"Nothing has been stored in {self.root} yet")
        schema = StructType.fromJson(entry["schema"])
        folders = [f"{self.root}/{part}" for part in entry["parts"][part_slice]]
        stored_bytes = self._bytes(entry, entry["parts"][part_slice])
        reader = configure_session(
            self.spark, RECORD_EXPANSION_FACTOR * stored_bytes
        ).read.schema(schema)
        if entry.get("partition_by"):
            return (
                reader.option("basePath", f"{self.root}/data")
                .parquet(*folders)
                .select(schema.names)
            )
        return reader.parquet(*folders)


class Layer(_VersionedStore):
    """A set of tables that are replaced in a single atomic commit."""

    def write(self, rows: DataFrame, folder: str, name: str) -> DataFrame:
        """Write one table into an unpublished :meth:`new_folder`, and read it back."""
        return write_table(rows, f"{folder}/{name}")

    def publish(self, tables: Mapping[str, tuple[str, StructType]]) -> None:
        """Atomically replace the named tables, each given as a folder under :meth:`new_folder` and a schema."""
        for folder, _ in tables.values():
            Location(self.spark, folder).make_folder()
        entries = {
            name: self._entry([folder], schema)
            for name, (folder, schema) in tables.items()
        }
        version = self.version()
        self._commit(version + 1, {**self._manifest(version), **entries})

    def tables(self, version: int | None = None) -> dict[str, DataFrame]:
        """Return the tables as of ``version`` (the latest by default), or an empty dict before the first publish."""
        manifest = self._manifest(self.version() if version is None else version)
        return {name: self._read(entry) for name, entry in manifest.items()}

    def _folders(self, manifest: Mapping) -> set[str]:
        return {
            "/".join([self.root, *entry["parts"][0].split("/")[:3]])
            for entry in manifest.values()
        }


class AppendTable(_VersionedStore):
    """An append-only table. Small parts that accumulate, as with streaming writes, are compacted during appends."""

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Append rows and return them as stored. Replaying a stream's last ``batch_id`` is idempotent.

        All appends to a table must use the same ``partition_by`` column, or none.
        """
        version = self.version()
        manifest = self._manifest(version)
        if batch_id is None or batch_id != manifest.get("batch_id"):
            folder = self.new_folder()
            rows.write.parquet(folder, partitionBy=partition_by)
            entry = self._entry(
                [*self._consolidated_parts(manifest), folder], rows.schema, manifest
            )
            manifest = {**entry, "batch_id": batch_id, "partition_by": partition_by}
            self._commit(version + 1, manifest)
        return self._read(manifest, slice(-1, None))

    def read(self) -> DataFrame:
        return self._read(self._manifest(self.version()))

    def _consolidated_parts(self, manifest: Mapping) -> list[str]:
        parts = manifest.get("parts", [])
        recent_slice = slice(-MOST_UNCOMPACTED_PARTS, None)
        parts_are_large = self._bytes(
            manifest, parts[recent_slice]
        ) > SMALL_PART_BYTES * len(parts[recent_slice])
        if len(parts) < MOST_UNCOMPACTED_PARTS or parts_are_large:
            return parts
        folder = self.new_folder()
        self._read(manifest, recent_slice).write.parquet(
            folder, partitionBy=manifest["partition_by"]
        )
        return [*parts[: recent_slice.start], folder]


@dataclass(frozen=True)
class PreparedUpsert:
    """A staged upsert whose rows are already written and become visible when ``commit`` is called."""

    rows: DataFrame
    commit: Callable[[], None]


class KeyedTable(_VersionedStore):
    """A merge-on-read table with one row per key that supports upserts and deletes.

    An upsert writes only the changed rows, so its cost scales with the batch size; readers select the
    latest row per key. After many upserts the delta parts are merged, or the whole table is rewritten if they
    are larger than the base part. Files are sorted by key, so small lookups skip most Parquet pages.
    """

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str]):
        super().__init__(spark, root)
        self.key = tuple(key)

    def upsert(self, rows: DataFrame, delete_flag: str | None = None) -> None:
        """Idempotently insert or replace ``rows``, which must contain at most one row per key.

        ``delete_flag`` names a boolean column that marks the keys to delete. The column itself is not stored.
        """
        self.prepare(rows, delete_flag).commit()

    def prepare(
        self, rows: DataFrame, delete_flag: str | None = None
    ) -> PreparedUpsert:
        """Stage the rows of an :meth:`upsert` for the caller to commit."""
        version = self.version()
        return self._write_part(rows, delete_flag, version + 1, self._manifest(version))

    def compact(self) -> None:
        """Rewrite the table as a single part containing only its current rows."""
        self._write_part(self.read(), None, self.version() + 1, {}).commit()

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``matching`` on the key columns it contains."""
        manifest = self._manifest(self.version())
        if matching is not None:
            lookup_keys = matching.select(
                *(column for column in self.key if column in matching.columns)
            )
            rows = first_per_key(
                self._versions_with(manifest, lookup_keys), self.key, "_version DESC"
            )
        elif len(manifest.get("parts", ())) > 1:
            rows = apply_upserts(
                self._read(manifest, slice(1)), self._latest_changes(manifest), self.key
            )
        else:
            rows = self._read(manifest)
        return rows.filter("NOT _deleted").drop("_version", "_deleted")

    def keys_with(self, lookup_df: DataFrame) -> DataFrame:
        """Return the keys of stored row versions that match ``lookup_df`` on all its columns, even if superseded.

        Only those columns and the key are read. The result may contain duplicate keys.
        """
        return self._versions_with(self._manifest(self.version()), lookup_df).select(
            *self.key
        )

    def is_large(self) -> bool:
        """Return whether the table is large enough to justify computing lookup keys before reading it."""
        return self._is_large(self._manifest(self.version()))

    def _is_large(self, manifest: Mapping) -> bool:
        return self._bytes(manifest, manifest.get("parts", ())) > SMALL_PART_BYTES

    def _versions_with(self, manifest: Mapping, lookup_df: DataFrame) -> DataFrame:
        rows = self._read(manifest)
        if self._is_large(manifest):
            rows = _apply_pushdown_filter(rows, lookup_df, lookup_df.columns[0])
        return semi_join(rows, lookup_df, lookup_df.columns)

    def _latest_changes(self, manifest: Mapping) -> DataFrame:
        return first_per_key(
            self._read(manifest, slice(1, None)), self.key, "_version DESC"
        )

    def _consolidate(self, version: int) -> None:
        manifest = self._manifest(version)
        base_part, *delta_parts = manifest["parts"]
        if self._bytes(manifest, delta_parts) > self._bytes(manifest, [base_part]):
            self.compact()
        else:
            folder = self.new_folder()
            merged_df = write_table(
                self._latest_changes(manifest).sortWithinPartitions(*self.key), folder
            )
            self._commit(
                version + 1,
                self._entry([base_part, folder], merged_df.schema, manifest),
            )

    def _write_part(
        self,
        rows: DataFrame,
        delete_flag: str | None,
        version: int,
        previous_manifest: Mapping,
    ) -> PreparedUpsert:
        columns = [column for column in rows.columns if column != delete_flag]
        folder = self.new_folder()
        previous_parts = previous_manifest.get("parts", [])
        versioned_df = project(
            rows, *columns, _version=f"{version}L", _deleted=delete_flag or "false"
        )
        part_df = write_table(versioned_df.sortWithinPartitions(*self.key), folder)

        def commit() -> None:
            self._commit(
                version,
                self._entry(
                    [*previous_parts, folder], part_df.schema, previous_manifest
                ),
            )
            if len(previous_parts) >= MOST_UNCOMPACTED_PARTS:
                self._consolidate(version)

        return PreparedUpsert(part_df.drop("_version", "_deleted"), commit)


def _apply_pushdown_filter(
    rows: DataFrame, wanted: DataFrame, column: str
) -> DataFrame:
    """Filter ``rows`` with a pushdown predicate: an IN list if ``wanted`` has few values, otherwise covering ranges.

    Values are grouped into ranges by prefix, using the longest prefix that stays within the range limit. A
    single old ID among many recent ones therefore gets its own range instead of pulling in every ID in between.
    """
    distinct_values = project(wanted, value=column).dropna().distinct()
    in_list = [value for (value,) in distinct_values.take(MAX_IN_LIST_KEYS + 1)]
    if len(in_list) <= MAX_IN_LIST_KEYS:
        return rows.filter(rows[column].isin(in_list))
    # Prepend the length so that 12 and 1234 do not share a prefix.
    encoded_df = project(
        distinct_values,
        "value",
        spelling="concat(length(string(value)), ' ', string(value))",
    )
    exploded_df = project(
        encoded_df, "*", width=f"explode(sequence(0, {_MAX_KEY_PREFIX_LENGTH}))"
    )
    prefixes = project(exploded_df, "value", "width", prefix="left(spelling, width)")
    ranges = summarize(prefixes, "width", "prefix", low="min(value)", high="max(value)")
    eligible_widths = summarize(ranges, "width", ranges="count(*)").filter(
        f"ranges <= {MAX_IN_LIST_KEYS}"
    )
    bounds = ranges.filter(
        ranges.width == summarize(eligible_widths, widest="max(width)").scalar()
    ).collect()
    return rows.filter(
        reduce(or_, (rows[column].between(bound.low, bound.high) for bound in bounds))
    )
