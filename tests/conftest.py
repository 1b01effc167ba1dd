"""Shared pytest fixtures for the SparkSession and test data directories."""

from __future__ import annotations

import os
import shutil
import time
from pathlib import Path

import pytest

from tests.messy_shop import generate_messy_shop
from tillbook.operators import running
from tillbook.plans.layers import silver_build
from tillbook.session import build_session
from tillbook.sources.inputs import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "8g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings, monkeypatch):
    """Simulate large inputs by disabling AQE partition coalescing and lowering the threshold for splitting hot keys."""
    monkeypatch.setattr(running, "HOT_KEY_ROWS", 12)
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the sample retail tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small tables with many ties, duplicates, nulls and malformed values."""
    return generate_messy_shop(seed=1).write(tmp_path_factory.mktemp("messy"))


def _prepare_silver_dir(spark, source: str, target: Path) -> str:
    for table in SCHEMAS:
        shutil.copyfile(f"{source}/{table}.parquet", target / f"{table}.parquet")
    silver_build(spark, str(target), warehouse_dir=str(target))
    return str(target)


@pytest.fixture(scope="session")
def sample_with_silver(spark, sample_dir, tmp_path_factory) -> str:
    """Return a directory with the sample tables and a prebuilt silver layer, so tests do not have to rebuild it."""
    return _prepare_silver_dir(
        spark, sample_dir, tmp_path_factory.mktemp("sample_silver")
    )


@pytest.fixture(scope="session")
def messy_with_silver(spark, messy_dir, tmp_path_factory) -> str:
    """Return a directory with the messy tables and a prebuilt silver layer."""
    return _prepare_silver_dir(
        spark, messy_dir, tmp_path_factory.mktemp("messy_silver")
    )
