"""Session helpers for corpus operators: code distribution, Arrow batch size limits and shuffle file cleanup."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import configure_session, temporary_settings
from tillbook.sources.files import Location
from tillbook.sources.scratch import get_application_folder, materialize

# A task's working arrays use tens of times as much memory as its input batch.
MAX_ARROW_BATCH_BYTES = 2 * 1024 * 1024

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_prepared_applications: set[str] = set()


def prepare_python_tasks(spark: SparkSession) -> None:
    """Ship this package to current and future executors, and cap the Arrow batch size unless already configured."""
    if configure_session(spark).conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, MAX_ARROW_BATCH_BYTES)
    sc = spark.sparkContext
    # If the package is not a directory, it was loaded from an archive that spark-submit already distributed.
    if sc.applicationId in _prepared_applications or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    zip_location = Location(
        spark, f"{get_application_folder(spark)}/{_PACKAGE_DIR.name}.zip"
    )
    zip_location.create(zip_buffer.getvalue())
    sc.addPyFile(zip_location.uri())
    _prepared_applications.add(sc.applicationId)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch folder and immediately clean up its shuffle files."""
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)
