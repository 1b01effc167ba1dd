"""Entry points for validating and loading a data directory's ``delivered_files`` table and reporting on loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tillbook.bronze.drift import detect_schema_drift
from tillbook.bronze.loading import load_deliveries, compute_reload_counts
from tillbook.bronze.manifests import check_manifests, check_record_counts
from tillbook.bronze.records import BronzeEvidence
from tillbook.operators.frames import project, summarize, union_all
from tillbook.plans.ledger import derive_run_id
from tillbook.quality.checks import enforce_quality_gate
from tillbook.quality.gates import run_bronze_checks
from tillbook.sources.inputs import read_input
from tillbook.warehouse import Warehouse, open_bronze


def manifest_checksum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each file listed in a delivery's manifest exists and matches its checksum."""
    return check_manifests(read_input(spark, data_dir, "delivered_files"))


def manifest_record_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source file's record count against its manifest to detect truncated exports."""
    return check_record_counts(read_input(spark, data_dir, "delivered_files"))


def bronze_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger: str = "manual",
) -> DataFrame:
    """Load accepted deliveries into the bronze table, enforce the quality gate and return the stored rows."""
    bronze_table = Warehouse(spark, warehouse_dir).bronze
    load_deliveries(
        read_input(spark, data_dir, "delivered_files"),
        bronze_table,
        derive_run_id(trigger),
    )
    records = bronze_table.read()
    enforce_quality_gate(
        "The bronze quality gate", run_bronze_checks(BronzeEvidence(records))
    )
    return records.select(
        "delivery_id",
        "source_file",
        "source_row_number",
        "loaded_at",
        "source_record_id",
        "record_checksum",
        "raw_payload",
    )


def bronze_reload_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each accepted delivery's files and how many of them were new to bronze."""
    return compute_reload_counts(read_input(spark, data_dir, "delivered_files"))


def bronze_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts and load timestamps per run and source file name, to help detect incomplete loads."""
    file_name_sql = r"substring_index(translate(source_file, '\\', '/'), '/', -1)"
    records = union_all(
        project(table, "run_id", "loaded_at", file_name=file_name_sql)
        for table in open_bronze(spark, data_dir).tables()
    )
    load_time_aggs = {
        "first_loaded_at": "min(loaded_at)",
        "last_loaded_at": "max(loaded_at)",
    }
    return summarize(
        records, "run_id", "file_name", record_count="count(*)", **load_time_aggs
    )


def source_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's fields and any schema drift from the previous file of the same source."""
    return detect_schema_drift(read_input(spark, data_dir, "delivered_files"))
