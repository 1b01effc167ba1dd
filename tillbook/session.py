"""Spark session configuration and helpers for running jobs concurrently or with a timeout."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Event, Thread
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

Item = TypeVar("Item")
Result = TypeVar("Result")

# Results depend on these, so they are always applied.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Defaults, applied only if not already set on the session.
PREFERRED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Must be set at application startup. Above 2,000 shuffle partitions Spark averages block sizes,
# which would hide a hot key from adaptive execution unless skewed blocks are recorded exactly.
STARTUP_SETTINGS = {
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Approximate ratio of in-memory size to Parquet size for small records.
RECORD_EXPANSION_FACTOR = 16

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_CHOSEN_SHUFFLE_PARTITIONS_CONF = "spark.tillbook.chosenShufflePartitions"
_INPUT_BYTES_PER_PARTITION = 128 * 1024 * 1024
_MAX_SHUFFLE_PARTITIONS = 200_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for this library. ``master`` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("tillbook").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession, input_bytes: int = 0) -> SparkSession:
    """Apply the runtime settings to an existing session.

    Unless the user set the shuffle partition count, it is derived from the cluster's parallelism
    and the largest input seen so far; adaptive execution then coalesces small partitions.
    """
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)

    current_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_CONF, None)
    if current_partitions in (
        None,
        spark.conf.get(_CHOSEN_SHUFFLE_PARTITIONS_CONF, None),
    ):
        partitions_for_input = min(
            input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_SHUFFLE_PARTITIONS
        )
        target_partitions = str(
            max(
                partitions_for_input,
                spark.sparkContext.defaultParallelism,
                int(current_partitions or 0),
            )
        )
        spark.conf.set(_SHUFFLE_PARTITIONS_CONF, target_partitions)
        spark.conf.set(_CHOSEN_SHUFFLE_PARTITIONS_CONF, target_partitions)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply runtime settings to the session, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before adaptive coalescing."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))


@contextmanager
def spark_threads(spark: SparkSession, count: int) -> Iterator[Callable[..., Future]]:
    """Yield a ``submit(func, *args)`` function backed by a thread pool, so Spark jobs can run concurrently.

    The threads inherit the caller's job group and scheduler pool. Exiting the context waits for all of them.
    """
    with ThreadPoolExecutor(max(count, 1)) as pool:

        def submit(func: Callable, *args: object) -> Future:
            return pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), *args
            )

        yield submit


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 16,
) -> list[Result]:
    """Apply ``func`` to all items concurrently and return the results in input order."""
    with spark_threads(spark, max_workers) as submit:
        futures = [submit(func, item) for item in items]
    return [future.result() for future in futures]


@contextmanager
def time_limit(spark: SparkSession, seconds: float) -> Iterator[None]:
    """Cancel Spark jobs started by this thread inside the context once ``seconds`` have elapsed."""
    sc = spark.sparkContext
    job_tag = uuid4().hex
    finished = Event()

    def cancel_on_timeout() -> None:
        finished.wait(seconds)
        # Keep cancelling: a query runs as a series of jobs, so a single cancellation could fall between two.
        while not finished.is_set():
            sc.cancelJobsWithTag(job_tag)
            finished.wait(0.5)

    sc.addJobTag(job_tag)
    Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    finally:
        finished.set()
        sc.removeJobTag(job_tag)
