"""Bronze readers that expose each source's raw string fields and lineage columns to the silver layer.

Bronze has two layouts. :class:`BronzeTables` reads a directory of nine tables written by earlier loads.
:class:`BronzeEvidence` reads the single table of JSON payloads that delivered files are loaded into.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.json_text import scalar_or_null, parse_object
from tillbook.operators.frames import project
from tillbook.sources.feeds import FEEDS
from tillbook.sources.inputs import (
    BRONZE_SCHEMAS,
    EVENT_PAYLOAD_FIELDS,
    LINEAGE_COLUMNS,
    read_input,
    string_columns_ddl,
)

_JSON_TABLES = ("reference_records", "master_records")


class Bronze(Protocol):
    """Common read interface for both bronze layouts."""

    spark: SparkSession

    def records(self, source: str, fields: Sequence[str]) -> DataFrame:
        """Return the source's lineage columns, ``copy_order`` (highest for the latest copy) and string fields."""

    def tables(self) -> list[DataFrame]:
        """Return all bronze tables, including rows that match no source."""

    def holds_json(self, source: str) -> bool:
        """Return whether every read of the source's records requires parsing full JSON payloads."""


def source_file_predicate(source: str) -> str:
    """Build a SQL predicate matching ``source_file`` to the source's file name, with or without a directory prefix."""
    file_name = FEEDS[source].file_name
    return rf"(source_file = '{file_name}' OR endswith(source_file, '/{file_name}') OR endswith(source_file, '\\{file_name}'))"


def select_source_records(
    table: DataFrame, source: str, fields: Sequence[str]
) -> DataFrame:
    """Select the records for ``source`` from its bronze table, given as a batch or streaming DataFrame."""
    lineage = (*LINEAGE_COLUMNS, "raw_record_id AS copy_order")
    table_name = FEEDS[source].bronze_table
    if table_name in _JSON_TABLES:
        parsed = project(
            table.filter(source_file_predicate(source)),
            "*",
            members=parse_object("raw_payload", string_columns_ddl(*fields)),
        )
        return project(
            parsed,
            *lineage,
            **{
                name: scalar_or_null(f"members.{name}", "raw_payload", name)
                for name in fields
            },
        )
    if table_name == "raw_order_events":
        columns = [
            f"payload.{field}" if field in EVENT_PAYLOAD_FIELDS else field
            for field in fields
        ]
        return project(table.filter(source_file_predicate(source)), *lineage, *columns)
    return project(table, *lineage, *fields)


class BronzeTables:
    """Reader for a directory's nine bronze tables, optionally filtered by a SQL predicate on lineage columns."""

    def __init__(self, spark: SparkSession, data_dir: str, only: str | None = None):
        self.spark = spark
        self._data_dir = data_dir
        self._only = only
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            df = read_input(self.spark, self._data_dir, name)
            self._opened.setdefault(name, df.filter(self._only) if self._only else df)
        return self._opened[name]

    def records(self, source: str, fields: Sequence[str]) -> DataFrame:
        return select_source_records(
            self.table(FEEDS[source].bronze_table), source, fields
        )

    def tables(self) -> list[DataFrame]:
        return [self.table(name) for name in BRONZE_SCHEMAS]

    def holds_json(self, source: str) -> bool:
        return FEEDS[source].bronze_table in _JSON_TABLES


class BronzeEvidence:
    """Reader for the single-table bronze layout. Nested ``payload`` fields take precedence over top-level fields."""

    def __init__(self, rows: DataFrame):
        self.spark = rows.sparkSession
        self._rows = rows

    def records(self, source: str, fields: Sequence[str]) -> DataFrame:
        source_records = self._rows.filter(f"source_file = '{FEEDS[source].path}'")
        parse_sql = parse_object(
            "raw_payload", f"{string_columns_ddl(*fields)}, payload MAP<STRING, STRING>"
        )

        def build_field_sql(name: str) -> str:
            value_sql = f"IF(map_contains_key(members.payload, '{name}'), members.payload.{name}, members.{name})"
            return scalar_or_null(value_sql, "raw_payload", f"payload.{name}", name)

        parsed = project(source_records, "*", members=parse_sql)
        return project(
            parsed,
            *LINEAGE_COLUMNS,
            copy_order="delivery_id",
            **{name: build_field_sql(name) for name in fields},
        )

    def tables(self) -> list[DataFrame]:
        return [self._rows]

    def holds_json(self, source: str) -> bool:
        return True
