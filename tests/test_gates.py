"""Each data quality check fails with the expected count on deliberately corrupted tables."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, inline, struct

from tests.shop import Shop
from tests.test_gold import small_shop
from tillbook.analytics.sales import channel_summary
from tillbook.bronze.records import BronzeEvidence, BronzeTables
from tillbook.gold.schema import GOLD_TABLES
from tillbook.operators.frames import create_literal_df
from tillbook.plans.layers import gold_build, publish_silver, silver_build
from tillbook.quality import gates
from tillbook.questions.queries import question_suite_answers
from tillbook.session import get_shuffle_partitions
from tillbook.silver.rules import EVENT_TYPES
from tillbook.sources.inputs import BRONZE_SCHEMAS
from tillbook.warehouse import Warehouse, open_tables


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> Warehouse:
    data_dir = small_shop().write(tmp_path_factory.mktemp("gated"))
    silver_build(spark, data_dir, data_dir)
    gold_build(spark, data_dir, data_dir)
    return Warehouse(spark, data_dir)


def add_duplicates(rows: DataFrame, copies: int, **overrides: str) -> DataFrame:
    """Append `copies` duplicates of the first row in sort order, overriding their columns with SQL expressions."""
    duplicates_df = (
        rows.orderBy(*rows.columns)
        .limit(1)
        .select(inline(array_repeat(struct("*"), copies)))
    )
    return rows.union(
        duplicates_df.withColumns(
            {name: F.expr(expr) for name, expr in overrides.items()}
        )
    )


def get_failed_checks(checks_df: DataFrame) -> dict:
    return {
        row.check_name: row.actual
        for row in checks_df.collect()
        if row.status == "FAIL"
    }


def test_bronze_checks(spark, warehouse):
    df = BronzeTables(spark, warehouse.root).table("reference_records")
    null_counts = {
        "run_id": 1,
        "source_file": 2,
        "source_row_number": 3,
        "raw_payload": 4,
    }
    for column, count in null_counts.items():
        df = df.withColumn(
            column, F.expr(f"IF(raw_record_id <= {count}, NULL, {column})")
        )
    df = df.union(df.filter("raw_record_id > 4"))
    expected = {f"null_{column}": count for column, count in null_counts.items()} | {
        "duplicate_raw_record_id": 2
    }
    assert get_failed_checks(gates.run_bronze_checks(BronzeEvidence(df))) == expected


@pytest.mark.parametrize("id_type", ["BIGINT", "STRING"])
def test_duplicate_record_ids_are_counted_exactly(spark, id_type):
    ids = [
        0,
        0,
        63,
        63,
        64,
        -1,
        -1,
        -64,
        -65,
        2**63 - 1,
        2**63 - 1,
        -(2**63),
        None,
        None,
    ]
    defaults = {
        "run_id": "r",
        "source_file": "f",
        "source_row_number": 1,
        "raw_payload": "{}",
    }
    schema = f"raw_record_id {id_type}, run_id STRING, source_file STRING, source_row_number INT, raw_payload STRING"
    df = create_literal_df(
        spark, [{"raw_record_id": record_id, **defaults} for record_id in ids], schema
    )
    assert get_failed_checks(gates.run_bronze_checks(BronzeEvidence(df))) == {
        "duplicate_raw_record_id": 6
    }
    assert get_failed_checks(gates.run_bronze_checks(BronzeEvidence(df.limit(0)))) == {
        "has_records": 0
    }


def test_bronze_checks_preaggregate_ids_and_size_shuffle_for_uncompressed_rows(
    spark, warehouse, monkeypatch, capsys
):
    max_file_bytes = max(
        Path(warehouse.root, f"{table}.parquet").stat().st_size
        for table in BRONZE_SCHEMAS
    )
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "tillbook.session._INPUT_BYTES_PER_PARTITION", max_file_bytes // cores
    )
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    gates.run_bronze_checks(BronzeTables(session, warehouse.root)).explain()
    assert "partial_bit_or" in capsys.readouterr().out
    assert get_shuffle_partitions(session) >= 16 * cores


def test_silver_checks(spark, warehouse):
    silver = warehouse.silver.tables()
    bronze = BronzeTables(spark, warehouse.root)
    bronze_row_count = sum(map(len, small_shop().rows.values()))
    dup_counts = dict(zip(EVENT_TYPES, range(1, 6)))
    corrupted = {
        **silver,
        **{
            source: add_duplicates(silver[source], count)
            for source, count in dup_counts.items()
        },
        "orders": add_duplicates(
            silver["orders"], 6, customer_id="'nobody'", run_id="NULL"
        ),
        "order_items": add_duplicates(
            silver["order_items"], 7, order_id="'none'", quantity="0"
        ),
        "products": silver["products"].filter("product_id <> 'P2'"),
    }
    assert get_failed_checks(gates.run_silver_checks(corrupted, bronze)) == {
        **{f"duplicate_{source}": count for source, count in dup_counts.items()},
        **dict.fromkeys(
            ["duplicate_orders", "orphan_order_customer", "null_lineage"], 6
        ),
        **dict.fromkeys(
            ["duplicate_order_items", "orphan_item_order", "non_positive_quantity"], 7
        ),
        "orphan_item_product": 2,
        "bronze_reconciliation": bronze_row_count + 15 + 6 + 7 - 1,
    }


def test_join_key_checks(warehouse):
    sources = [
        "orders",
        "order_items",
        "order_promotions",
        "inventory_snapshots",
        "campaign_spend",
    ]
    dup_counts = dict(
        zip([*sources, "payment_state", "refund_state", "return_state"], range(1, 9))
    )
    silver = warehouse.silver.tables()
    checks_df = gates.run_join_key_checks(
        {name: add_duplicates(silver[name], n) for name, n in dup_counts.items()}
    )
    assert get_failed_checks(checks_df) == {
        f"repeated_keys_{name}": n for name, n in dup_counts.items()
    }


def test_gold_checks_before_and_after_publication(warehouse):
    gold = warehouse.gold.tables()
    orders_df = warehouse.silver.tables()["orders"]
    dup_counts = dict(zip(GOLD_TABLES, range(1, 6)))
    overrides = {name: {"gross_revenue": "NULL"} for name in GOLD_TABLES}
    overrides["order_360"] = {
        "order_status": "NULL",
        "net_revenue": "net_revenue + 7",
        "run_id": "'other'",
    }
    corrupted = {
        name: add_duplicates(gold[name], n, **overrides[name])
        for name, n in dup_counts.items()
    }
    grain_errors, null_errors = (
        {f"{check}_{name}": n for name, n in dup_counts.items()}
        for check in ("grain", "nulls")
    )

    assert get_failed_checks(gates.gold_checks(corrupted, orders_df)) == {
        **grain_errors,
        **{name: n for name, n in null_errors.items() if name != "nulls_product_daily"},
        "order_count": 4,
        "net_revenue_formula": 7,
        "executive_orders": 5 * 2 - 1,
        "executive_net_revenue": 5 * 56 - 57,
    }
    built_row_counts = {name: df.count() + 9 for name, df in gold.items()}
    row_loss_errors = {f"lost_rows_{name}": 9 - n for name, n in dup_counts.items()}
    assert (
        get_failed_checks(gates.read_back_checks(corrupted, built_row_counts))
        == null_errors | row_loss_errors
    )
    published_checks_df = gates.run_published_gold_checks(corrupted, orders_df, "run-1")
    assert get_failed_checks(published_checks_df) == grain_errors | {
        "rows_of_other_runs": 1,
        "surplus_orders": 1,
    }


def test_question_suite_matches_hand_calculated_answers(spark, warehouse):
    day_1, day_2, day_3 = (f"2025-03-0{day}" for day in (1, 2, 3))
    expected = {
        1: [("WEB", 54), ("APP", 6)],
        2: [("WEB", 0.5), ("APP", 0)],
        3: [(day_1, 2), (day_2, 1)],
        4: [("WEB", 27), ("APP", 6)],
        5: [("P1", day_2)],
        6: [(None, 28), ("old", 28), ("new", 0)],
        7: [(day_1, 1), (day_2, 1)],
        8: [(day_1, 0), (day_2, 0.5), (day_3, 1)],
        9: [("K1", pytest.approx(50 / 30))],
        10: [("WEB", "K1", 1)],
        11: [(day_1, 56), (day_2, 4)],
        12: [(day_1, 1), (day_2, 0)],
        13: [(day_1, 0.5), (day_2, 0)],
        14: [(day_1, 0), (day_2, 1)],
        15: [],
        16: [("C1", 60), ("C2", 0)],
        17: [("C2", 1)],
        18: [(None, 22), ("old", 22), ("new", 0)],
        19: [("K1", 30)],
        20: [(day_1, 2), (day_2, 1)],
        21: [("P2", 8), ("P1", 6)],
        22: [(day_1, 100), (day_2, 0)],
        23: [(day_1, 50), (day_2, 0)],
        24: [(None, 1), ("WEB", 1)],
        25: [("2025-03-03T08:00:00+00:00",)],
    }
    actual = {question_id: [] for question_id in expected}
    for row in sorted(question_suite_answers(spark, warehouse.root).collect()):
        actual[row.question_id].append(tuple(json.loads(row.answer_row).values()))
        assert row.position == len(actual[row.question_id])
    assert actual == expected


def test_gold_builds_from_partial_silver_and_clusters_files_by_date(
    spark, tmp_path, many_partitions
):
    shop = Shop().add_basics()
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    for i in range(140):
        shop.order(f"O{i}", f"2025-03-{1 + i % 28:02d}")
    publish_silver(
        BronzeTables(spark, shop.write(tmp_path)), warehouse.silver, ["products"]
    )
    assert all(
        row.published
        for row in gold_build(spark, str(tmp_path), warehouse.root).collect()
    )
    for name in ("order_360", "customer_daily"):
        files = [
            pq.ParquetFile(uri.removeprefix("file://"))
            for uri in warehouse.gold.tables()[name].inputFiles()
        ]
        dates_per_file = [
            file.read()[GOLD_TABLES[name].date_column].to_pylist() for file in files
        ]
        assert (
            len(files) > 4
            and sum(min(dates).day <= 15 <= max(dates).day for dates in dates_per_file)
            <= 2
        )


def test_report_without_quality_gate_raises_on_amount_overflow(spark, tmp_path):
    shop = small_shop()
    shop.line("O3", "P1", quantity="2000", unit_price="999999999999")
    with pytest.raises(PySparkException, match="too large for gold at O3"):
        channel_summary(spark, shop.write(tmp_path)).collect()


@pytest.mark.parametrize(
    "name", ["customer_daily", "product_daily", "executive_kpis_daily"]
)
def test_daily_total_overflow_raises_even_if_each_order_is_in_range(
    spark, tmp_path, name
):
    shop = small_shop()
    for order_id in ("O4", "O5"):
        shop.order(order_id)
        shop.line(order_id, "P1", quantity="1", unit_price="600000000000")
    with pytest.raises(PySparkException, match="too large for gold at"):
        open_tables(spark, shop.write(tmp_path)).table(name).selectExpr(
            "sum(gross_revenue)"
        ).collect()
