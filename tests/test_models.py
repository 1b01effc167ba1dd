"""The models beat simple baselines on held-out orders, avoid data leakage, and handle insufficient training data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tillbook.gold.products import with_active_category
from tillbook.models.demand import forecast_week, product_demand_forecast
from tillbook.models.recommendations import (
    rank_unpurchased_products,
    product_recommendations,
    recommend,
)
from tillbook.models.return_risk import (
    build_order_features,
    return_risk_model,
    score_return_risk,
)
from tillbook.models.segments import customer_value_segments, compute_rfm_segments
from tillbook.operators.frames import create_literal_df, project
from tillbook.warehouse import open_tables

HELD_OUT_FROM = date(2025, 4, 14)
FORECAST_FROM = date(2025, 4, 27)


@pytest.fixture(scope="module")
def tables(spark, sample_with_silver):
    return open_tables(spark, sample_with_silver).named(
        ["order_360", "dated_lines", "product_categories"], reread=True
    )


@pytest.fixture(scope="module")
def return_scores(spark, sample_with_silver):
    return return_risk_model(spark, sample_with_silver).collect()


@pytest.fixture(scope="module")
def categorized_lines(tables):
    return with_active_category(
        tables["dated_lines"], tables["product_categories"], "order_date"
    )


def test_return_risk_meets_auc_and_calibration_thresholds(return_scores, tables):
    assert (
        len(return_scores)
        == tables["order_360"].filter(f"order_date >= '{HELD_OUT_FROM}'").count()
    )
    risk, returned = (
        np.array(column)
        for column in zip(
            *((row.return_probability, row.returned) for row in return_scores)
        )
    )
    assert (risk[returned][:, None] > risk[~returned]).mean() >= 0.65
    assert abs(risk.mean() - returned.mean()) <= 0.06


def test_return_risk_has_no_leakage_from_post_order_data(
    return_scores, tables, categorized_lines
):
    masked_df = project(
        tables["order_360"].drop(
            "order_status",
            "payment_status",
            "captured_payment_amount",
            "refunded_amount",
            "net_revenue",
        ),
        "* EXCEPT (return_status)",
        return_status=f"IF(order_date < '{HELD_OUT_FROM}', return_status, 'RETURN_CLOSED')",
    )
    scores_df = score_return_risk(
        build_order_features(masked_df, categorized_lines), HELD_OUT_FROM
    ).drop("returned")
    assert_same_rows(
        scores_df.collect(),
        [(row.order_id, row.return_probability) for row in return_scores],
    )


def test_return_risk_defaults_to_even_odds_without_training_data(
    tables, categorized_lines
):
    scores_df = score_return_risk(
        build_order_features(tables["order_360"], categorized_lines), date(2000, 1, 1)
    )
    assert {row.return_probability for row in scores_df.collect()} == {0.5}


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, sample_with_silver, tables
):
    units_sold = Counter()
    for line in tables["dated_lines"].collect():
        units_sold[line.product_id, line.order_date] += line.quantity
    rows = product_demand_forecast(spark, sample_with_silver).collect()
    assert len(rows) == 7 * len(
        {product for product, day in units_sold if day < FORECAST_FROM}
    )
    assert all(
        actual == units_sold[product, day] and forecast >= 0
        for product, day, actual, forecast in rows
    )
    naive_error = sum(
        (actual - units_sold[product, day - timedelta(7)]) ** 2
        for product, day, actual, _ in rows
    )
    assert (
        sum((actual - forecast) ** 2 for _, _, actual, forecast in rows)
        < 0.7 * naive_error
    )

    backtest_df = forecast_week(
        tables["dated_lines"].filter(f"order_date < '{FORECAST_FROM}'"), FORECAST_FROM
    )
    assert {row[:2]: row.forecast_units for row in backtest_df.collect()} == {
        row[:2]: row.forecast_units for row in rows
    }


@pytest.mark.parametrize("days, weekend_units", [(28, 9), (2, 2), (0, 2)])
def test_forecast_reproduces_stable_weekly_seasonality(spark, days, weekend_units):
    def get_units(day: date) -> int:
        return weekend_units if day.weekday() >= 5 else 2

    history_dates = [FORECAST_FROM - timedelta(offset + 1) for offset in range(days)]
    lines = [
        {"product_id": "P", "order_date": day, "quantity": get_units(day)}
        for day in history_dates
    ]
    forecast_df = forecast_week(
        create_literal_df(
            spark, lines, "product_id STRING, order_date DATE, quantity BIGINT"
        ),
        FORECAST_FROM,
    )
    forecast_dates = [
        FORECAST_FROM + timedelta(offset) for offset in range(7 if days else 0)
    ]
    assert_same_rows(
        forecast_df.collect(),
        [("P", day, 0, float(get_units(day))) for day in forecast_dates],
    )


def test_segments_are_compact_and_assign_customers_to_nearest_centroid(
    spark, sample_with_silver
):
    rows = customer_value_segments(spark, sample_with_silver).collect()
    features = np.array(
        [
            (
                row.recency_days,
                np.log1p(row.order_count),
                np.log1p(max(float(row.net_revenue), 0)),
            )
            for row in rows
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert min(row.recency_days for row in rows) == 0
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (features**2).sum()
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


@pytest.mark.parametrize("customers", [0, 3])
def test_identical_customers_share_a_segment(spark, customers):
    orders_df = spark.range(customers).selectExpr(
        "string(id) AS customer_id",
        "DATE '2025-03-01' AS order_date",
        "-1.00 AS net_revenue",
    )
    assert [row.segment for row in compute_rfm_segments(orders_df).collect()] == [
        0
    ] * customers


def test_unpurchased_product_ranking_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    user_factors, item_factors = (
        rng.random(shape, np.float32).tolist() for shape in ((30, 4), (60, 4))
    )
    purchases = [
        set(rng.choice(60, size, replace=False).tolist())
        for size in rng.integers(1, 59, 30)
    ]
    expected = []
    for customer, seen in enumerate(purchases):
        scores = {
            i: float(max(np.multiply(user_factors[customer], item_factors[i])))
            for i in set(range(60)) - seen
        }
        top_products = sorted(scores, key=scores.get, reverse=True)[:5]
        expected += [
            (customer, product, scores[product], rank)
            for rank, product in enumerate(top_products, start=1)
        ]

    pairs = [
        (customer, product)
        for customer, seen in enumerate(purchases)
        for product in seen
    ]
    factor_schema = "{} INT, purchases BIGINT, weights ARRAY<FLOAT>"
    actual_df = rank_unpurchased_products(
        spark.createDataFrame(pairs, "customer_id INT, product_id INT"),
        spark.createDataFrame(
            zip(range(30), map(len, purchases), user_factors),
            factor_schema.format("customer_id"),
        ),
        spark.createDataFrame(
            zip(range(60), [1] * 60, item_factors), factor_schema.format("product_id")
        ),
        count=5,
    )
    assert_same_rows(actual_df.collect(), expected)


def test_best_seller_buyers_get_long_tail_copurchases_over_popular_products(spark):
    lines = [
        (f"fan{i}", product)
        for i in range(120)
        for product in ("best seller", f"companion{i}")
    ]
    lines += [
        (f"other{i}", f"popular{(i + offset) % 8}")
        for i in range(80)
        for offset in range(3)
    ]
    lines_df = spark.createDataFrame(
        [*lines, ("new", "best seller")], "customer_id STRING, product_id STRING"
    )
    rows = (
        recommend(lines_df, tastes=2)
        .filter("customer_id IN ('new', 'other0')")
        .collect()
    )
    group_counts = Counter(
        (row.customer_id, row.product_id.rstrip("0123456789"))
        for row in rows
        if row.score > 0
    )
    assert group_counts == {("new", "companion"): 5, ("other0", "popular"): 5}


def test_recommendations_are_unpurchased_personalized_and_beat_random_baseline(
    spark, sample_with_silver, tables
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(dict)
    for line in tables["dated_lines"].collect():
        (train if line.order_date < HELD_OUT_FROM else holdout)[line.customer_id].add(
            line.product_id
        )
    buyers = Counter(product for products in train.values() for product in products)
    rows = sorted(product_recommendations(spark, sample_with_silver).collect())
    for row in rows:
        recommendations[row.customer_id][row.product_id] = row.score
        assert row.bought_later == (row.product_id in holdout[row.customer_id])
    for customer, seen in train.items():
        scores = list(recommendations[customer].values())
        assert (
            recommendations[customer].keys() <= buyers.keys() - seen
            and len(scores) == 5
        )
        assert scores == sorted(scores, reverse=True) and scores[0] > 0
    assert len({tuple(recs.values()) for recs in recommendations.values()}) >= len(
        set(map(frozenset, train.values()))
    )

    baseline = np.mean(
        [
            len(holdout[c] & buyers.keys() - seen) / len(buyers.keys() - seen)
            for c, seen in train.items()
        ]
    )
    assert np.mean([row.bought_later for row in rows]) >= 2 * baseline


def test_recommends_remaining_products_when_few_are_unpurchased(spark):
    purchases = {"all": "abc", "most": "ab", "one": "a"}
    lines = [
        {"customer_id": customer, "order_id": customer, "product_id": product}
        for customer, products in purchases.items()
        for product in products
    ]
    actual_df = recommend(
        create_literal_df(
            spark, lines, "customer_id STRING, order_id STRING, product_id STRING"
        )
    )
    assert_same_rows(
        actual_df.drop("score").collect(),
        [("most", "c", 1), ("one", "b", 1), ("one", "c", 2)],
    )
