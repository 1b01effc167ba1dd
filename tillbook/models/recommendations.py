"""Recommend products that each customer has not purchased yet.

MLlib's implicit ALS factorises the customer-product purchase matrix into non-negative latent factors.
It trains on all purchases in linear time and never generates product-product pairs.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.frames import project, summarize
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import top_n_per_key
from tillbook.operators.running import add_running_aggregates_in_blocks
from tillbook.session import run_in_parallel
from tillbook.sources.scratch import materialize
from tillbook.warehouse import open_tables

NUM_LATENT_FACTORS = 16

_PURCHASES_PER_BLOCK = 2_000_000
_RANKS_PER_ROW = 1024
_ID_COLUMNS = ("customer_id", "product_id")


def fit_latent_factors(
    purchases_df: DataFrame, tastes: int = NUM_LATENT_FACTORS
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return customer and product DataFrames with ``purchases`` counts and factor ``weights``."""

    def build_id_index(key: str) -> DataFrame:
        counts_df = summarize(purchases_df, key, purchases="count(*)", one="1")
        return materialize(
            add_running_aggregates_in_blocks(
                counts_df, [], [key], id=("sum", "one")
            ).drop("one")
        )

    customers, products = run_in_parallel(
        purchases_df.sparkSession, build_id_index, _ID_COLUMNS
    )
    num_blocks = math.ceil(purchases_df.count() / _PURCHASES_PER_BLOCK)
    if not num_blocks:
        return project(customers, "*", weights="array(0F)"), project(
            products, "*", weights="array(0F)"
        )
    ratings_df = lookup_join(
        purchases_df, project(customers, "customer_id", user="id"), ["customer_id"]
    )
    ratings_df = lookup_join(
        ratings_df,
        project(products, "product_id", item="id", rating="1F"),
        ["product_id"],
    )
    als = ALS(
        rank=tastes,
        implicitPrefs=True,
        nonnegative=True,
        alpha=10,
        regParam=0.5,
        seed=0,
    )
    model = als.setNumBlocks(num_blocks).fit(ratings_df)
    return tuple(
        materialize(
            index_df.join(factors_df.withColumnRenamed("features", "weights"), "id")
        )
        for index_df, factors_df in (
            (customers, model.userFactors),
            (products, model.itemFactors),
        )
    )


def recommend(
    lines: DataFrame, count: int = 5, tastes: int = NUM_LATENT_FACTORS
) -> DataFrame:
    """Return the top ``count`` unpurchased products per customer, using ``tastes`` latent factors."""
    purchases_df = materialize(lines.select(*_ID_COLUMNS).distinct())
    return rank_unpurchased_products(
        purchases_df, *fit_latent_factors(purchases_df, tastes), count
    )


def rank_unpurchased_products(
    purchases_df: DataFrame, customers: DataFrame, products: DataFrame, count: int
) -> DataFrame:
    """Return each customer's top unpurchased products, scored by their strongest shared latent factor.

    This is equivalent to scoring the full catalogue but avoids a cross join: for a customer with n
    purchased products, only the top n + ``count`` products of each factor can qualify.
    """
    product_factors_df = products.selectExpr(
        "product_id", "-purchases AS rarity", "posexplode(weights) AS (taste, appeal)"
    )
    product_factors_df = project(product_factors_df, "*", weakness="-appeal", one="1L")
    ranked_df = add_running_aggregates_in_blocks(
        product_factors_df,
        ["taste"],
        ["weakness", "rarity", "product_id"],
        rank=("sum", "one"),
    )

    customer_factors_df = customers.selectExpr(
        "*", f"purchases + {count} AS depth", "posexplode(weights) AS (taste, liking)"
    )
    # Always keep the first factor so that there are candidates even if all weights are 0.
    customer_factors_df = customer_factors_df.filter("liking > 0 OR taste = 0")
    rank_starts_df = project(
        customer_factors_df, "*", start=f"explode(sequence(1, depth, {_RANKS_PER_ROW}))"
    )
    candidate_ranks_df = project(
        rank_starts_df,
        "*",
        rank=f"explode(sequence(start, least(start + {_RANKS_PER_ROW - 1}, depth)))",
    )
    candidates_df = lookup_join(
        candidate_ranks_df, ranked_df, ["taste", "rank"], "inner"
    )
    scored_df = summarize(
        candidates_df, *_ID_COLUMNS, score="max(double(liking) * appeal)"
    )
    return top_n_per_key(
        scored_df.join(purchases_df, list(_ID_COLUMNS), "left_anti"),
        ["customer_id"],
        "score DESC, product_id",
        count,
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 4, 14)
) -> DataFrame:
    """Train on orders before ``as_of``, recommend five new products per customer, and flag those purchased later."""
    lines = open_tables(spark, data_dir).table("dated_lines", reread=True)
    holdout_df = summarize(
        lines.filter(lines.order_date >= as_of),
        "customer_id",
        "product_id",
        later_lines="count(*)",
    )
    evaluation_df = recommend(lines.filter(lines.order_date < as_of)).join(
        holdout_df, ["customer_id", "product_id"], "left"
    )
    return project(
        evaluation_df,
        "customer_id",
        "position",
        "product_id",
        "score",
        bought_later="later_lines IS NOT NULL",
    )
