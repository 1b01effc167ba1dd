"""Base class and helpers for streaming jobs: output folder, checkpointing and idempotent table updates."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.frames import create_literal_df, project, summarize
from tillbook.operators.joins import lookup_join
from tillbook.session import configure_session
from tillbook.sources.scratch import new_scratch_path, scratch_scope
from tillbook.sources.stored import AppendTable

_MICROS_PER_DAY = 86_400_000_000


class StreamJob(ABC):
    """Base class for streaming jobs that incrementally update tables under ``folder``.

    No job sets a watermark, so an event that arrives weeks late still updates the tables. Spark replays
    the last micro-batch on restart, so :meth:`apply` must be idempotent. This ensures that a job
    restarted on the same folder neither loses nor duplicates rows.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = configure_session(spark)
        self.folder = str(folder or new_scratch_path(spark))

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from the job's input streams."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int | None) -> None:
        """Apply one micro-batch of the prepared stream to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from storage."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``"1 minute"``), or with ``availableNow`` if omitted."""

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply(batch_df, batch_id)

        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(apply_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last call, and return the result."""
        self.start(*streams).awaitTermination()
        try:
            return self.result()
        except FileNotFoundError:
            self.apply(
                create_literal_df(
                    self.spark, [], self.prepare(*streams).schema.toDDL()
                ),
                None,
            )
            return self.result()

    def keep(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a micro-batch as Parquet so it can be reused and adaptive query execution applies to it."""
        scratch_path = new_scratch_path(self.spark)
        batch_df.write.parquet(scratch_path)
        return self.spark.read.schema(batch_df.schema).parquet(scratch_path)


def append_by_day(table: AppendTable, df: DataFrame, batch_id: int | None) -> DataFrame:
    """Append ``df`` to ``table``, partitioned by the day of ``micros``, and return the written rows."""
    dated_rows = project(df, "*", stored_day=f"micros DIV {_MICROS_PER_DAY}")
    return table.append(dated_rows, batch_id, partition_by="stored_day").drop(
        "stored_day"
    )


def read_time_ranges(
    table: AppendTable, time_ranges: DataFrame, join_key: str
) -> DataFrame:
    """Read the rows of ``table`` whose ``micros`` is between ``span_start`` and ``span_end`` for their join key.

    Only day partitions that overlap a range are read, so a late event scans its own day, not the weeks since.
    """
    day_ranges = project(
        time_ranges,
        first=f"span_start DIV {_MICROS_PER_DAY}",
        last=f"span_end DIV {_MICROS_PER_DAY}",
    )
    # Safe to collect: at most one row per calendar day, regardless of batch size.
    merged_ranges: list[list[int]] = []
    for first_day, last_day in sorted(
        summarize(day_ranges, "first", last="max(last)").collect()
    ):
        if merged_ranges and first_day <= merged_ranges[-1][1] + 1:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], last_day)
        else:
            merged_ranges.append([first_day, last_day])
    partition_filter = (
        " OR ".join(
            f"stored_day BETWEEN {first_day} AND {last_day}"
            for first_day, last_day in merged_ranges
        )
        or "false"
    )
    candidate_rows = table.read().filter(partition_filter).drop("stored_day")
    return lookup_join(candidate_rows, time_ranges, [join_key], "inner").filter(
        "micros BETWEEN span_start AND span_end"
    )
