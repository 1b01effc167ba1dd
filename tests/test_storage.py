"""Tests for atomic, idempotent table writes and for intermediate tables in the shared checkpoint directory."""

from __future__ import annotations

from contextlib import nullcontext
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tillbook.operators.frames import create_literal_df
from tillbook.session import configure_session, run_in_parallel, get_shuffle_partitions
from tillbook.sources import stored
from tillbook.sources.files import Location
from tillbook.sources.scratch import (
    IterationCheckpointer,
    materialize,
    new_scratch_path,
    scratch_scope,
    get_checkpoint_folder,
)
from tillbook.sources.stored import AppendTable, KeyedTable, Layer
from tillbook.streaming.job import append_by_day, read_time_ranges


def create_changes_df(spark, **values):
    rows = [
        {"key": key, "value": value, "gone": value is None}
        for key, value in values.items()
    ]
    return create_literal_df(spark, rows, "key STRING, value INT, gone BOOLEAN")


@pytest.mark.parametrize("bystanders", [0, 3000])
def test_keyed_table_inserts_updates_deletes_and_compacts(
    spark, tmp_path, monkeypatch, bystanders
):
    monkeypatch.setattr(stored, "MOST_UNCOMPACTED_PARTS", 3)
    table, expected = KeyedTable(spark, tmp_path, ["key"]), {}
    initial_batch = {
        "a": 1,
        "b": 1,
        **{f"other{number}": number for number in range(bystanders)},
    }
    for batch in (
        initial_batch,
        {"b": 2, "c": 2},
        {"a": None},
        {"a": None},
        {"a": 3, "c": None},
        {},
        {"b": 4},
    ):
        table.upsert(create_changes_df(spark, **batch), delete_flag="gone")
        expected = {
            key: value
            for key, value in {**expected, **batch}.items()
            if value is not None
        }
        assert sorted(table.read().collect()) == sorted(expected.items())
        if batch is initial_batch:
            initial_files = set(table.read().inputFiles())
    assert table.superseded_folders()
    assert (initial_files <= set(table.read().inputFiles())) == (bystanders > 0)
    assert table.read(matching=create_changes_df(spark, b=0, z=0)).collect() == [
        ("b", 4)
    ]


def test_append_table_ignores_replayed_batch(spark, tmp_path):
    table = AppendTable(spark, tmp_path)
    for batch_id in (0, 1, 1, 2):
        assert table.append(
            spark.range(batch_id, batch_id + 1), batch_id
        ).collect() == [(batch_id,)]
    assert sorted(table.read().collect()) == [(0,), (1,), (2,)]


def test_partitioned_append_table_compacts_small_and_empty_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MOST_UNCOMPACTED_PARTS", 3)
    table = AppendTable(spark, tmp_path)
    for num_rows in (0, 2, 0, 1, 0, 1):
        df = spark.range(num_rows).selectExpr("concat('a/', id) AS path", "id")
        assert table.append(df, partition_by="path").count() == num_rows
    assert sorted(table.read().collect()) == [
        ("a/0", 0),
        ("a/0", 0),
        ("a/0", 0),
        ("a/1", 1),
    ]
    assert len(table.superseded_folders()) == 6


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = AppendTable(spark, tmp_path)
    table.append(spark.range(2))
    with pytest.raises(PySparkException):
        table.append(
            spark.range(100).selectExpr("IF(id < 99, id, raise_error('lost')) AS id")
        )
    assert table.read().count() == 2


def test_layer_exposes_only_published_tables_and_retains_old_versions(spark, tmp_path):
    layer = Layer(spark, tmp_path)
    for version in range(1, 6):
        folder = layer.new_folder()
        written = layer.write(spark.range(version), folder, "numbers")
        assert layer.version() == version - 1
        layer.publish({"numbers": (f"{folder}/numbers", written.schema)})
    assert layer.tables()["numbers"].count() == 5
    assert layer.tables(version=2)["numbers"].count() == 2
    assert sorted(
        spark.read.parquet(folder).count()
        for folder in layer.superseded_folders(keep_versions=2)
    ) == [1, 2, 3]


def test_manifest_cannot_be_overwritten(spark, tmp_path):
    manifest = Location(spark, tmp_path / "1.json")
    manifest.create_text("first")
    with pytest.raises(FileExistsError):
        manifest.create_text("second")
    assert manifest.read_text() == "first"


def test_intermediate_tables_are_written_under_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


@pytest.mark.parametrize("master", ["local[2]", "yarn"])
def test_default_checkpoint_dir_is_set_only_in_local_mode(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with (
        pytest.raises(RuntimeError, match="spark.checkpoint.dir")
        if master == "yarn"
        else nullcontext()
    ):
        get_checkpoint_folder(session)
    assert session.sparkContext.setCheckpointDir.called == (master != "yarn")


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_folders = run_in_parallel(
            spark,
            lambda _: Path(new_scratch_path(spark).removeprefix("file:")).parent,
            range(2),
        )
        assert all(folder.exists() for folder in scoped_folders)
    assert not any(folder.exists() for folder in scoped_folders)
    assert unscoped_df.count() == 3


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark):
    session = spark.newSession()
    assert get_shuffle_partitions(
        configure_session(session, input_bytes=2**40)
    ) == get_shuffle_partitions(spark)
    session.conf.unset("spark.sql.shuffle.partitions")
    assert (
        get_shuffle_partitions(configure_session(session))
        == spark.sparkContext.defaultParallelism
    )
    assert (
        get_shuffle_partitions(
            configure_session(configure_session(session, input_bytes=2**40))
        )
        == 8192
    )


def test_shuffle_partitions_scale_with_table_size_for_all_table_types(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillbook.session._INPUT_BYTES_PER_PARTITION", 1000)
    large_df, small_df = (
        spark.range(num_rows).selectExpr("xxhash64(id) AS key")
        for num_rows in (50_000, 1)
    )
    layer = Layer(spark, tmp_path / "layer")
    folder = layer.new_folder()
    layer.publish(
        {"keys": (f"{folder}/keys", layer.write(large_df, folder, "keys").schema)}
    )
    for df in (large_df, small_df):
        AppendTable(spark, tmp_path / "appended").append(df)
        KeyedTable(spark, tmp_path / "keyed", ["key"]).upsert(df)

    for read in (
        lambda session: Layer(session, tmp_path / "layer").tables(),
        lambda session: AppendTable(session, tmp_path / "appended").read(),
        lambda session: KeyedTable(session, tmp_path / "keyed", ["key"]).read(),
    ):
        session = spark.newSession()
        session.conf.unset("spark.sql.shuffle.partitions")
        read(session)
        assert get_shuffle_partitions(session) >= 400


@pytest.mark.parametrize(
    ("wanted", "pushed"), [(3, "In(id"), (500, "LessThanOrEqual(id,1499)")]
)
def test_key_filter_is_pushed_down_to_large_table_scan(
    spark, tmp_path, monkeypatch, settings, wanted, pushed
):
    monkeypatch.setattr(stored, "SMALL_PART_BYTES", 0)
    settings({"spark.sql.maxMetadataStringLength": "100000"})
    table = KeyedTable(spark, tmp_path, ["id"])
    table.upsert(spark.range(5000))
    result = table.read(matching=spark.range(1000, 1000 + wanted))
    assert pushed in result._jdf.queryExecution().executedPlan().toString()
    assert sorted(row.id for row in result.collect()) == list(
        range(1000, 1000 + wanted)
    )


@pytest.mark.parametrize("key", ["id", "concat('E', id)"])
def test_lookup_skips_files_between_old_and_recent_keys(
    spark, tmp_path, monkeypatch, key
):
    monkeypatch.setattr(stored, "SMALL_PART_BYTES", 0)
    df = spark.range(10_000, 40_000, numPartitions=3).selectExpr("id", f"{key} AS key")
    table = KeyedTable(spark, tmp_path, ["key"])
    table.upsert(df)
    # Corrupt the first pages of the middle file so that only its footer is readable.
    (middle_file,) = tmp_path.glob("data/*/part-00001-*.parquet")
    middle_file.write_bytes(bytes(1000) + middle_file.read_bytes()[1000:])
    lookup_keys = df.filter("id >= 39000 OR (id < 20000 AND id % 100 = 7)")
    assert sorted(table.read(matching=lookup_keys).collect()) == lookup_keys.collect()
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.read().collect()


def test_late_event_lookup_prunes_intervening_day_partitions(spark, tmp_path):
    day_micros = 86_400_000_000
    history = AppendTable(spark, tmp_path)
    append_by_day(
        history, spark.range(30).selectExpr("id", f"id * {day_micros} + 5 AS micros"), 0
    )
    # Corrupt the intervening day partitions so that the test fails if any of them is read.
    for day in range(3, 29):
        for file in tmp_path.glob(f"data/*/stored_day={day}/*.parquet"):
            file.write_text("ruined")
    time_ranges = spark.range(2, 30, 27).selectExpr(
        "id", f"id * {day_micros} AS span_start", f"id * {day_micros} + 9 AS span_end"
    )
    assert sorted(
        row.id for row in read_time_ranges(history, time_ranges, "id").collect()
    ) == [2, 29]


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer(spark)
    first = checkpointer.materialize(spark.range(3))
    second = checkpointer.materialize(first.selectExpr("id + 1 AS id"))
    assert not any(
        Path(uri.removeprefix("file://")).exists() for uri in first.inputFiles()
    )
    assert sorted(second.collect()) == [(1,), (2,), (3,)]
