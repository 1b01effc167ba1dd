"""Ingest source files into bronze as they land, without waiting for the full delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.bronze.deliveries import (
    file_states,
    labelled_records,
    parse_files,
    with_source_file,
)
from tillbook.bronze.loading import append_new_records
from tillbook.operators.frames import project, summarize
from tillbook.plans.ledger import derive_run_id
from tillbook.sources.folders import empty_files
from tillbook.sources.inputs import repartition_if_few_splits, stream_input
from tillbook.sources.stored import AppendTable
from tillbook.streaming.job import StreamJob
from tillbook.warehouse import Warehouse


class BronzeIngestJob(StreamJob):
    """Append new records to the bronze table of the warehouse at ``folder``.

    Every source file is logged in ``file_log``, and empty or unreadable files are written to ``quarantine``.
    The file stream source skips zero-byte files, so pass ``landing_dir`` to detect them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        landing_dir: str | None = None,
    ):
        super().__init__(spark, folder)
        self._landing_dir = landing_dir
        warehouse = Warehouse(spark, self.folder)
        self.bronze = warehouse.bronze
        self.file_log = AppendTable(spark, f"{warehouse.ops_folder}/ingested_files")
        self.quarantine = AppendTable(
            spark, f"{warehouse.ops_folder}/quarantined_files"
        )

    def prepare(self, files: DataFrame) -> DataFrame:
        return with_source_file(files).filter("source_file IS NOT NULL")

    def apply(self, batch_df: DataFrame, batch_id: int | None) -> None:
        batch_df = repartition_if_few_splits(batch_df)
        if self._landing_dir:
            batch_df = batch_df.unionByName(self._new_empty_files())
        parsed_files = self.keep(parse_files(batch_df))
        file_statuses = file_states(parsed_files)
        invalid_files = file_statuses.filter("status <> 'OK'").select(
            "file_id", "status"
        )
        self.quarantine.append(invalid_files.join(batch_df, "file_id"), batch_id)
        records = project(labelled_records(parsed_files), "*", loaded_at="modified_at")
        append_new_records(
            records, self.bronze, derive_run_id(f"stream batch {batch_id}")
        )
        self.file_log.append(file_statuses, batch_id)

    def _new_empty_files(self) -> DataFrame:
        files = self.prepare(empty_files(self.spark, self._landing_dir))
        return self.keep(
            files.join(self.file_log.read(), "file_id", "left_anti")
            if self.file_log.exists()
            else files
        )

    def result(self) -> DataFrame:
        file_stats = summarize(
            self.file_log.read(),
            "source_file",
            files_loaded="count_if(status = 'OK')",
            files_quarantined="count_if(status <> 'OK')",
            records_read="coalesce(sum(record_count), 0)",
        )
        bronze_counts = summarize(
            self.bronze.read(), "source_file", records_stored="count(*)"
        )
        return file_stats.join(bronze_counts, "source_file", "left").fillna(
            0, ["records_stored"]
        )


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream delivered files into bronze and return file and record counts per ``source_file``."""
    return BronzeIngestJob(spark, folder).catch_up(
        stream_input(spark, data_dir, "delivered_files")
    )
