"""Idempotently append delivered records to the bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.bronze.deliveries import (
    file_states,
    judge_deliveries,
    labelled_records,
    parse_files,
    with_source_file,
)
from tillbook.functions.parsing import quoted
from tillbook.operators.frames import project, summarize, union_all
from tillbook.operators.joins import semi_join, lookup_join
from tillbook.operators.ranking import first_per_key
from tillbook.operators.running import add_running_aggregates
from tillbook.session import spark_threads
from tillbook.sources.scratch import materialize
from tillbook.sources.stored import AppendTable, KeyedTable

# Deduplication key. Identical payloads at different row numbers are separate records and are kept.
RECORD_KEY = ("source_file", "source_row_number", "record_checksum")
LOAD_ORDER = ("loaded_at", "delivery_id")

_FILE_KEY = ["file_id", "delivery_id"]
_FILE_VERSION_KEY = ["source_file", "file_version"]


def get_accepted_records(parsed: DataFrame, validation: DataFrame) -> DataFrame:
    """Return the records of the parsed files that ``validation`` lists for accepted deliveries."""
    accepted_files = validation.filter("delivery_accepted").select(
        *_FILE_KEY, "loaded_at"
    )
    return lookup_join(labelled_records(parsed), accepted_files, _FILE_KEY, "inner")


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records on ``RECORD_KEY``, keeping the copy from the earliest delivery."""
    return first_per_key(records, RECORD_KEY, ", ".join(LOAD_ORDER))


def append_new_records(records: DataFrame, table: AppendTable, run_id: str) -> None:
    """Append records not already in the table. Existing rows are never modified, and reruns are idempotent.

    The record ID is a hash of ``RECORD_KEY`` truncated to 128 bits. It is unique without coordination,
    deterministic across task retries, and the only column that has to be read from existing rows.
    """
    record_id_sql = f"left(sha2(concat_ws('|', {', '.join(f'string({name})' for name in RECORD_KEY)}), 256), 32)"
    with_ids = project(records, "*", raw_record_id=record_id_sql, run_id=quoted(run_id))
    new_records = first_per_key(with_ids, ["raw_record_id"], ", ".join(LOAD_ORDER))
    if table.exists():
        # Semi-join first so that a small load can scan the existing IDs without shuffling them.
        incoming = materialize(new_records)
        existing = table.read().join(incoming, "raw_record_id", "left_semi")
        new_records = incoming.join(existing, "raw_record_id", "left_anti")
    to_append = new_records.select(
        "raw_record_id",
        "run_id",
        *LOAD_ORDER,
        *RECORD_KEY,
        "source_record_id",
        "raw_payload",
    )
    # Rebalance so that a small source is written to one file and a large one is split across tasks.
    table.append(to_append.hint("rebalance", "source_file"), partition_by="source_file")


def load_deliveries(files: DataFrame, table: AppendTable, run_id: str) -> DataFrame:
    """Append new records from all complete, readable deliveries and return the validation report.

    An ingestion log stored with the table tracks each ``file_version``, by default a content hash. A logged
    version is parsed again only if its delivery was previously rejected and is now accepted. The log is
    committed last, so an interrupted run only causes its files to be parsed again.
    """
    ingestion_log = KeyedTable(table.spark, f"{table.root}/files", _FILE_VERSION_KEY)
    files = with_source_file(files)
    if "file_version" not in files.columns:
        files = project(files, "*", file_version="sha2(file_text, 256)")
    new_files, known_states = files, []
    if ingestion_log.exists():
        file_metadata = materialize(
            lookup_join(
                files.drop("file_text"),
                ingestion_log.read(),
                _FILE_VERSION_KEY,
                spread_nulls_by="file_id",
            )
        )
        new_files = _read_selected_files(
            file_metadata.filter("status IS NULL AND source_file IS NOT NULL"), files
        )
        known_states = [
            file_metadata.filter("status IS NOT NULL OR source_file IS NULL")
        ]

    parsed = materialize(parse_files(new_files))
    states = union_all(
        [project(file_states(parsed), "*", is_loaded="boolean(NULL)"), *known_states]
    )
    validation = materialize(judge_deliveries(states))
    with_validation = states.join(
        validation.select(*_FILE_KEY, "delivery_accepted"), _FILE_KEY, "left"
    )
    files_to_reparse = with_validation.filter("delivery_accepted AND NOT is_loaded")
    if known_states and not files_to_reparse.isEmpty():
        parsed = parsed.unionByName(
            materialize(parse_files(_read_selected_files(files_to_reparse, files)))
        )

    pending_files = with_validation.filter(
        "source_file IS NOT NULL AND is_loaded IS NOT TRUE"
    )
    log_updates = summarize(
        pending_files,
        *_FILE_VERSION_KEY,
        "status",
        "record_count",
        is_loaded="bool_or(delivery_accepted IS TRUE)",
    )
    with spark_threads(table.spark, 1) as submit:
        log_future = submit(ingestion_log.prepare, log_updates)
        append_new_records(get_accepted_records(parsed, validation), table, run_id)
    log_future.result().commit()
    return validation


def _read_selected_files(selected: DataFrame, files: DataFrame) -> DataFrame:
    """Return the ``files`` rows matching ``selected``. Files older than every selected file are pruned without being read."""
    min_modified_micros = (
        summarize(selected, oldest="unix_micros(min(modified_at))").first().oldest
    )
    recent_files = files.filter(
        "false"
        if min_modified_micros is None
        else f"modified_at >= timestamp_micros({min_modified_micros})"
    )
    return semi_join(recent_files, selected, _FILE_KEY)


def compute_reload_counts(files: DataFrame) -> DataFrame:
    """Count records read, already stored and appended per accepted delivery and source file, with a running total."""
    parsed = materialize(parse_files(with_source_file(files)))
    validation = materialize(judge_deliveries(file_states(parsed)))
    new_records = deduplicate_records(
        get_accepted_records(parsed, validation).select(*RECORD_KEY, *LOAD_ORDER)
    )
    new_counts = summarize(
        new_records, "delivery_id", "source_file", new_records="count(*)"
    )
    load_counts = project(
        validation.filter("delivery_accepted").join(
            new_counts, ["delivery_id", "source_file"], "left"
        ),
        *LOAD_ORDER,
        "source_file",
        records_read="record_count",
        appended="coalesce(new_records, 0)",
    )
    running_totals = add_running_aggregates(
        load_counts, ["source_file"], LOAD_ORDER, stored_total=("sum", "appended")
    )
    return running_totals.selectExpr(
        "delivery_id",
        "source_file",
        "records_read",
        "records_read - appended AS already_stored",
        "appended",
        "stored_total",
    )
