"""The generic operators match brute-force results, including on skewed data."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import desc

from tests.compare import assert_same_rows
from tillbook.operators.components import find_connected_components
from tillbook.operators.frames import create_literal_df, project, summarize
from tillbook.operators.intervals import MAX_INLINE_VERSIONS, join_as_of
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import first_per_key, top_n_rows
from tillbook.operators.running import add_running_aggregates
from tillbook.operators.screening import apply_checks
from tillbook.silver.cleaning import filter_referenced_parents
from tillbook.silver.rules import RULES

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONF = {
    **NO_BROADCAST,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def test_first_per_key_applies_group_limit_before_shuffle(spark, capsys):
    first_df = first_per_key(
        spark.range(1000).selectExpr("nullif(id % 3, 0) AS key", "id"),
        ["key"],
        "id DESC",
    )
    assert dict(first_df.collect()) == {None: 999, 1: 997, 2: 998}
    pre_shuffle_plan = get_final_plan(first_df, capsys).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_top_n_rows_applies_limit_before_ranking(spark, capsys):
    top_df = top_n_rows(spark.range(1000), [desc("id")], 2)
    assert dict(top_df.collect()) == {1: 999, 2: 998}
    assert "TakeOrderedAndProject" in get_final_plan(top_df, capsys)


def test_checks_against_filtered_parents_use_skew_join_for_hot_customer(
    spark, settings, capsys
):
    settings(LOW_SKEW_THRESHOLD_CONF)
    rules = RULES["support_events"]
    ids = spark.range(60_000, numPartitions=8).selectExpr(
        "id AS customer_id", "id AS order_id"
    )
    batch = project(
        ids,
        "order_id",
        customer_id="IF(order_id % 3 = 0, 0, order_id)",
        ticket_id="xxhash64(order_id)",
    )
    parents = filter_referenced_parents(batch, rules, {"customers": ids, "orders": ids})
    assert "skew=true" in get_final_plan(
        apply_checks(batch, rules.after, parents, "ticket_id"), capsys
    )


def test_lookup_join_handles_skew_against_an_aggregate(spark, settings, capsys):
    settings(LOW_SKEW_THRESHOLD_CONF)
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = lookup_join(df, summarize(df, "key", copies="count(*)"), ["key"])
    assert Counter(row.copies for row in joined_df.collect()) == {
        20_000: 20_000,
        1: 40_000,
    }
    assert "skew=true" in get_final_plan(joined_df, capsys)


def test_lookup_join_distributes_null_keys_across_partitions(
    spark, settings, many_partitions
):
    settings(NO_BROADCAST)
    df = spark.range(7000).selectExpr("id", "IF(id = 1, id, NULL) AS key")
    joined_df = lookup_join(
        df,
        spark.range(3).selectExpr("nullif(id, 0) AS key", "true AS found"),
        ["key"],
        spread_nulls_by="id",
    )
    assert joined_df.filter("found").count() == 1
    partition_sizes = Counter(
        row[0]
        for row in joined_df.selectExpr("spark_partition_id()", "found").collect()
    )
    assert max(partition_sizes.values()) < 1500


@pytest.mark.parametrize("key", [["key"], []])
def test_running_aggregates_match_window_functions(spark, many_partitions, key):
    df = spark.range(3000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 100) END AS key",
        "pmod(hash(id), 5) AS time",
        "IF(id % 7 = 0 OR id < 600, NULL, hash(id, 1) % 1000) AS value",
    )
    window = f"OVER (PARTITION BY {', '.join(key) or 'true'} ORDER BY time, id)"
    expected_df = df.selectExpr(
        "*", *(f"{agg_func}(value) {window}" for agg_func in ("sum", "min", "max"))
    )
    actual_df = add_running_aggregates(
        df,
        key,
        ["time", "id"],
        total=("sum", "value"),
        low=("min", "value"),
        high=("max", "value"),
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize(
    "longest_history", [MAX_INLINE_VERSIONS, 5 * MAX_INLINE_VERSIONS]
)
def test_join_as_of_selects_latest_version_valid_at_timestamp(spark, longest_history):
    rng = Random(longest_history)
    tick = timedelta(microseconds=1)
    versions = [("long", datetime(1901, 1, 1), datetime(9998, 1, 1), -1)]
    for key, count in {"long": longest_history - 1, "short": 6}.items():
        for number in range(count):
            start = datetime(2025, 1, 1) + timedelta(hours=rng.randrange(400))
            versions.append(
                (
                    key,
                    start,
                    start
                    + rng.choice([0 * tick, tick, timedelta(hours=rng.randrange(9))]),
                    number,
                )
            )
    boundary_times = {
        bound + offset * tick
        for version in versions
        for bound in version[1:3]
        for offset in (-1, 0, 1)
    }
    lookups = [
        (key, ts) for key in ("long", "short", "unknown", None) for ts in boundary_times
    ]

    def get_expected_version(key, ts):
        matches = [
            (start, number)
            for k, start, end, number in versions
            if k == key and start <= ts <= end
        ]
        return max(matches)[1] if matches else None

    columns = ("key", "valid_from_utc", "valid_to_utc", "number")
    joined_df = join_as_of(
        create_literal_df(
            spark,
            [{"key": key, "at": ts} for key, ts in lookups],
            "key STRING, at TIMESTAMP",
        ),
        create_literal_df(
            spark,
            [dict(zip(columns, version)) for version in versions],
            "key STRING, valid_from_utc TIMESTAMP, valid_to_utc TIMESTAMP, number INT",
        ),
        key="key",
        at="at",
        columns=["number"],
        output="version",
    )
    assert_same_rows(
        joined_df.select("key", "at", "version.number").collect(),
        [(*row, get_expected_version(*row)) for row in lookups],
    )


def test_connected_components_handle_long_chain_star_and_cycles(spark):
    chain = list(range(200))
    Random(3).shuffle(chain)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
        (801, 800),
        (800, 801),
        (None, 900),
    ]
    edges_df = create_literal_df(
        spark, [{"a": a, "b": b} for a, b in edges], "a INT, b INT"
    )
    expected = {
        **dict.fromkeys(range(1, 200), 0),
        **dict.fromkeys([*range(501, 600), 999], 500),
        801: 800,
    }
    assert_same_rows(
        find_connected_components(edges_df, "a", "b").collect(), expected.items()
    )
