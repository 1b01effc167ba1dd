"""Intermediate tables, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.files import TemporaryFolder

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_application_folders_lock = Lock()
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def new_scratch_path(spark: SparkSession) -> str:
    """An unused path below ``spark.checkpoint.dir``, which lasts until the application or its scope ends."""
    return f"{_get_current_folder(spark).path}/{uuid4().hex}"


def get_application_folder(spark: SparkSession) -> str:
    """The folder below ``spark.checkpoint.dir`` that lasts until the application ends, whatever the scope."""
    return _get_or_create_application_folder(spark).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so that they do not accumulate in a long-running job."""
    folder = TemporaryFolder(spark, _get_or_create_application_folder(spark).path)
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.discard()


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    return _scoped_folder.get() or _get_or_create_application_folder(spark)


def _get_or_create_application_folder(spark: SparkSession) -> TemporaryFolder:
    with _application_folders_lock:
        cache_key = (spark.sparkContext.applicationId, get_checkpoint_folder(spark))
        if cache_key not in _application_folders:
            _application_folders[cache_key] = TemporaryFolder(spark, cache_key[1])
        return _application_folders[cache_key]


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def write_table(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    disable_dictionary: bool = False,
) -> DataFrame:
    """Write ``rows`` as Parquet to a folder that does not exist yet, and read them back.

    ``disable_dictionary`` turns off dictionary encoding, trading larger files for faster writes.
    """
    writer = (
        rows.write.option("parquet.enable.dictionary", "false")
        if disable_dictionary
        else rows.write
    )
    writer.parquet(folder, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage to compute them once and truncate their lineage.

    Unlike a cached or checkpointed DataFrame, the result has a known size, which Spark uses to decide
    whether to broadcast it, and it supports column pruning and predicate pushdown.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession))


class IterationCheckpointer:
    """Checkpoints an iterative computation in the scratch scope where it started, keeping only the latest state."""

    def __init__(self, spark: SparkSession):
        self._parent = _get_current_folder(spark).path
        self._latest: TemporaryFolder | None = None

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write the next state, which may depend on the previous checkpoint, and then delete that checkpoint."""
        folder = TemporaryFolder(rows.sparkSession, self._parent)
        materialized_df = write_table(rows, f"{folder.path}/rows")
        if self._latest:
            self._latest.discard()
        self._latest = folder
        return materialized_df
