"""Validate delivered files against the checksums and record counts in their manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.bronze.deliveries import validate_deliveries
from tillbook.functions.json_text import parse_document, scalar_text
from tillbook.functions.parsing import as_whole_number, trim_whitespace
from tillbook.operators.frames import project, summarize
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import first_per_key
from tillbook.sources.feeds import FEEDS
from tillbook.sources.folders import streamed_sha256
from tillbook.sources.scratch import materialize

MANIFEST_NAME = "manifest.json"

_IS_MANIFEST = f"endswith(lower(file_path), '{MANIFEST_NAME}')"


def _manifest_section_sql(manifest_text: str, section: str) -> str:
    """Build SQL that extracts a manifest section as a map, or null if it is missing or the manifest is malformed."""
    return f"try_variant_get({parse_document(manifest_text)}, '$.{section}', 'MAP<STRING, VARIANT>')"


def _compute_checksums(files: DataFrame) -> DataFrame:
    """Compute each file's ``checksum``, keeping text only for manifests. Large files use as many partitions as files."""
    checksums = materialize(
        project(
            files,
            "delivery_id",
            "file_id",
            path="lower(file_path)",
            checksum="sha2(file_text, 256)",
            location=(
                "file_location" if "file_location" in files.columns else "string(NULL)"
            ),
            manifest_text=f"IF({_IS_MANIFEST}, file_text, NULL)",
        )
    )
    large_files = checksums.filter("location IS NOT NULL")
    if large_files.isEmpty():
        return checksums
    large_file_checksums = large_files.repartition(large_files.count()).withColumn(
        "checksum", streamed_sha256("location")
    )
    return checksums.filter("location IS NULL").union(materialize(large_file_checksums))


def check_manifests(files: DataFrame) -> DataFrame:
    """Return the expected and actual SHA-256 and a match status for each delivery and listed path.

    A delivery without a usable manifest gets one row with status NO_MANIFEST. Listed paths are matched
    to file paths by case-insensitive suffix. To avoid comparing every listed path with every file, suffixes
    are extracted from each file path at the few distinct path lengths in the manifest and then equi-joined.

    A file with a ``file_location`` instead of inline text is streamed from that location, regardless of size.
    """
    checksums = _compute_checksums(files)
    manifests = first_per_key(
        checksums.select("delivery_id", "file_id", "manifest_text"),
        ["delivery_id"],
        "manifest_text IS NULL, file_id",
    )
    files_section_sql = _manifest_section_sql("manifest_text", "files")
    expected = project(
        manifests.selectExpr(
            "delivery_id",
            f"explode_outer({files_section_sql}) AS (listed_path, listed_checksum)",
        ),
        "delivery_id",
        "listed_path",
        ending="lower(listed_path)",
        expected_checksum=scalar_text("listed_checksum"),
    )

    suffix_lengths = project(
        expected.filter("ending IS NOT NULL"),
        "delivery_id",
        characters="length(ending)",
    ).distinct()
    suffixes = project(
        lookup_join(checksums, suffix_lengths, ["delivery_id"], "inner"),
        "*",
        ending="right(path, characters)",
    )
    actual = summarize(
        suffixes, "delivery_id", "ending", actual_checksum="min_by(checksum, file_id)"
    )
    return project(
        expected.join(actual, ["delivery_id", "ending"], "left"),
        "delivery_id",
        listed_path=f"coalesce(listed_path, '{MANIFEST_NAME}')",
        expected_checksum="expected_checksum",
        actual_checksum="actual_checksum",
        status="""CASE
            WHEN listed_path IS NULL THEN 'NO_MANIFEST'
            WHEN actual_checksum IS NULL THEN 'MISSING'
            WHEN actual_checksum = expected_checksum THEN 'MATCH'
            ELSE 'MISMATCH'
        END""",
    )


def check_record_counts(files: DataFrame) -> DataFrame:
    """Compare manifest record counts with actual counts, returning one row per delivery and source."""
    manifests = first_per_key(files.filter(_IS_MANIFEST), ["delivery_id"], "file_id")
    expected = project(
        manifests,
        "delivery_id",
        counts=_manifest_section_sql("file_text", "record_counts"),
    )
    source_mapping_sql = ", ".join(
        f"'{feed.path}', '{source}'" for source, feed in FEEDS.items()
    )
    actual = project(
        validate_deliveries(files),
        "*",
        source_entity=f"map({source_mapping_sql})[source_file]",
    )
    joined = project(
        actual.join(expected, "delivery_id", "left"),
        "*",
        figure=trim_whitespace(scalar_text("counts[source_entity]")),
    )
    return project(
        project(
            joined,
            "delivery_id",
            "source_entity",
            listed_records=as_whole_number("figure"),
            actual_records="record_count",
        ),
        "*",
        status="""CASE
            WHEN listed_records IS NULL THEN 'NOT_LISTED'
            WHEN listed_records = actual_records THEN 'MATCH'
            ELSE 'MISMATCH'
        END""",
    )
