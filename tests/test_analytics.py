"""Test reports whose algorithm depends on group size, and the error bounds of approximate aggregates."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import pytest

from tests.compare import assert_matches_duckdb, assert_same_rows, run_duckdb_query
from tillbook.analytics import estimates, product_network
from tillbook.analytics.baskets import compute_pair_lift
from tillbook.analytics.campaigns import campaign_multi_touch_attribution, campaign_roas
from tillbook.analytics.support import support_resolution_times
from tillbook.operators.frames import create_literal_df
from tillbook.quality.audits import event_arrival_report


@pytest.fixture(scope="module")
def baskets():
    """Generate many small baskets, five large overlapping ones, and one containing every product."""
    rng = Random(8)
    products = [f"P{i}" for i in range(150)]
    sizes = [*rng.choices([1, 2, 3, 5], k=200), 40, 40, 60, 90, 90, 150]
    return {
        f"O{i}": rng.sample(products[: max(size, 30)], size)
        for i, size in enumerate(sizes)
    }


def create_items_df(spark, baskets):
    rows = [
        {"order_id": order, "product_id": product}
        for order, basket in baskets.items()
        for product in basket + basket[:1]
    ]
    return create_literal_df(spark, rows, "order_id STRING, product_id STRING")


def count_cooccurrences(baskets) -> Counter:
    return Counter(
        pair for products in baskets.values() for pair in permutations(products, 2)
    )


@pytest.mark.parametrize("min_orders, tile_size", [(3, 4), (1, 16), (3, 1000)])
def test_pair_lift_matches_brute_force(spark, baskets, min_orders, tile_size):
    order_counts = Counter(
        product for products in baskets.values() for product in products
    )
    expected = [
        (
            a,
            b,
            count,
            order_counts[a],
            order_counts[b],
            count * len(baskets) / (order_counts[a] * order_counts[b]),
        )
        for (a, b), count in count_cooccurrences(baskets).items()
        if a < b and count >= min_orders
    ]
    assert_same_rows(
        compute_pair_lift(
            create_items_df(spark, baskets), min_orders, tile_size
        ).collect(),
        expected,
    )


def test_large_basket_avoids_pair_explosion(spark):
    num_products = 50_000
    items_df = spark.range(num_products).selectExpr(
        "explode(array('huge', concat('a', id DIV 2), concat('b', id DIV 2))) AS order_id",
        "string(id) AS product_id",
    )
    assert compute_pair_lift(items_df).groupBy("pair_orders").count().collect() == [
        (3, num_products // 2)
    ]
    ranked_df = product_network.compute_product_rank(items_df, iterations=1)
    assert ranked_df.groupBy("neighbours").count().collect() == [
        (num_products - 1, num_products)
    ]


def test_product_rank_matches_pagerank_on_full_graph(spark, baskets, monkeypatch):
    monkeypatch.setattr(product_network, "PRODUCTS_PER_LANE", 16)
    adjacency = defaultdict(dict)
    for (a, b), count in count_cooccurrences(baskets).items():
        adjacency[a][b] = count
    weighted_degrees = {
        product: sum(edges.values()) for product, edges in adjacency.items()
    }
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(7):
        scores = {
            product: 0.15 / len(scores)
            + 0.85
            * sum(
                scores[neighbour] * count / weighted_degrees[neighbour]
                for neighbour, count in edges.items()
            )
            for product, edges in adjacency.items()
        }
    ranked_df = product_network.compute_product_rank(
        create_items_df(spark, {**baskets, "alone": ["unlinked"]}), iterations=7
    )
    assert_same_rows(
        ranked_df.collect(),
        [
            (product, len(edges), scores[product])
            for product, edges in adjacency.items()
        ],
    )


@pytest.mark.parametrize(
    "query",
    [campaign_multi_touch_attribution, support_resolution_times, event_arrival_report],
)
def test_running_totals_carry_across_partitions(
    spark, messy_with_silver, many_partitions, query
):
    assert_matches_duckdb(
        query(spark, messy_with_silver), query.__name__, messy_with_silver
    )


def test_campaigns_are_sorted_by_roas_descending_nulls_last(spark, sample_with_silver):
    roas_values = [
        row.roas for row in campaign_roas(spark, sample_with_silver).collect()
    ]
    non_null_values = [roas for roas in roas_values if roas is not None]
    assert roas_values == sorted(non_null_values, reverse=True) + [None] * (
        len(roas_values) - len(non_null_values)
    )


@pytest.mark.parametrize(
    "query, statement, exact_columns",
    [
        (estimates.approx_campaign_reach, "exact_campaign_reach", 3),
        (
            estimates.approx_rolling_active_customers,
            "exact_rolling_active_customers",
            2,
        ),
    ],
)
def test_distinct_counts_are_within_five_percent(
    spark, sample_with_silver, query, statement, exact_columns
):
    expected = {
        row[:exact_columns]: row[exact_columns:]
        for row in run_duckdb_query(statement, sample_with_silver).fetchall()
    }
    estimated = {
        row[:exact_columns]: row[exact_columns:]
        for row in query(spark, sample_with_silver).collect()
    }
    assert estimated == {
        key: pytest.approx(counts, rel=0.05) for key, counts in expected.items()
    }


def test_delay_percentile_rank_error_is_within_half_a_percent(
    spark, sample_with_silver
):
    late_events = run_duckdb_query("accepted_events", sample_with_silver).filter(
        "arrival_delay_seconds > 0"
    )
    delays = dict(
        late_events.aggregate(
            "source_entity, list_sort(list(arrival_delay_seconds))"
        ).fetchall()
    )
    rows = estimates.approx_arrival_delay_percentiles(
        spark, sample_with_silver
    ).collect()
    assert {row[:3] for row in rows} == {
        (source, len(values), values[-1]) for source, values in delays.items()
    }
    for source, count, _, *quantiles in rows:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count), count)
            assert (
                delays[source][min_rank - 1] <= estimate <= delays[source][max_rank - 1]
            )
