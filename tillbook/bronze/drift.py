"""Detect schema drift: added fields, dropped fields and type changes between consecutive files of a source."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.bronze.deliveries import (
    file_states,
    judge_deliveries,
    parse_files,
    with_source_file,
)
from tillbook.bronze.loading import LOAD_ORDER
from tillbook.functions.json_text import json_type_name
from tillbook.operators.frames import project, summarize
from tillbook.operators.joins import lookup_join
from tillbook.operators.running import add_running_aggregates_in_blocks
from tillbook.sources.scratch import materialize

_FILE_KEY = ["source_file", "turn"]


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Compare each readable, non-empty file with its source's previous one, returning one row per field in either."""
    parsed = materialize(parse_files(with_source_file(files)))
    non_empty_files = project(
        judge_deliveries(file_states(parsed)).filter("record_count > 0"), "*", one="1L"
    )
    sequenced_files = materialize(
        add_running_aggregates_in_blocks(
            non_empty_files, ["source_file"], LOAD_ORDER, turn=("sum", "one")
        )
    )
    field_stats = summarize(
        _fields(parsed),
        "file_id",
        "field_name",
        present="count(*)",
        nulls="count_if(value_type IS NULL)",
        value_types="nullif(array_join(sort_array(collect_set(value_type)), ','), '')",
    )
    profiles = materialize(
        lookup_join(
            field_stats,
            sequenced_files.select("file_id", *_FILE_KEY),
            ["file_id"],
            "inner",
        )
    )
    previous_profiles = project(
        profiles,
        "source_file",
        "field_name",
        turn="turn + 1",
        was="true",
        types_before="value_types",
    )
    return project(
        lookup_join(
            profiles.join(previous_profiles, [*_FILE_KEY, "field_name"], "full"),
            sequenced_files.drop("file_id"),
            _FILE_KEY,
            "inner",
        ),
        *("delivery_id", "source_file", "field_name", "record_count"),
        present_count="coalesce(present, 0)",
        null_count="coalesce(nulls, 0)",
        value_types="value_types",
        drift="""CASE
            WHEN turn = 1 THEN 'FIRST'
            WHEN was IS NULL THEN 'ADDED'
            WHEN present IS NULL THEN 'DROPPED'
            WHEN value_types <> types_before THEN 'RETYPED'
            ELSE 'SAME'
        END""",
    )


def _fields(parsed: DataFrame) -> DataFrame:
    """Explode each record into one row per field, flattening a nested ``payload`` object into ``payload.*`` fields."""
    cast_to_map = "try_cast({} AS MAP<STRING, VARIANT>)".format
    payload_sql = f"""transform_keys({cast_to_map("members['payload']")}, (name, value) -> concat('payload.', name))"""
    field_maps = project(
        project(parsed, "file_id", members=cast_to_map("record")),
        "*",
        nested=payload_sql,
    )
    top_level_sql = "map_filter(members, (name, value) -> name <> 'payload' AND NOT map_contains_key(nested, name))"
    fields_sql = f"IF(nested IS NULL, members, map_concat({top_level_sql}, nested))"
    exploded = field_maps.selectExpr(
        "file_id", f"explode({fields_sql}) AS (field_name, value)"
    )
    serialized = project(exploded, "file_id", "field_name", json="to_json(value)")
    return project(
        serialized, "file_id", "field_name", value_type=json_type_name("json")
    )
