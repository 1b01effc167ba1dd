"""Product centrality in the co-purchase graph.

The edge between two products is weighted by the number of baskets containing both. The graph is
never materialized, because a basket of k products would produce k(k - 1) edges. All computation
uses the basket-product membership table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.frames import project, summarize, union_all
from tillbook.operators.joins import lookup_join
from tillbook.operators.running import add_running_aggregates
from tillbook.session import get_shuffle_partitions
from tillbook.sources.scratch import IterationCheckpointer, materialize
from tillbook.warehouse import open_tables

ITERATIONS_PER_CHECKPOINT = 5
PRODUCTS_PER_LANE = 1024


def compute_product_rank(
    items: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the exact degree (``neighbours``) and weighted PageRank ``score`` of each non-isolated product."""
    order_products = materialize(items.select("order_id", "product_id").distinct())
    basket_sizes = summarize(order_products, "order_id", size="count(*)").filter(
        "size > 1"
    )
    baskets = materialize(
        project(basket_sizes, "*", basket="monotonically_increasing_id()")
    )
    order_products = lookup_join(order_products, baskets, ["order_id"], "inner")

    product_stats = summarize(
        order_products,
        "product_id",
        baskets="count(*)",
        weight="sum(size - 1)",
        largest="max(struct(size, basket))",
        one="1",
    )
    # Index products by basket count so that frequently bought products cluster in a few bitmap words.
    products = materialize(
        add_running_aggregates(
            product_stats, [], ["baskets", "product_id"], product=("sum", "one")
        )
    )
    members = materialize(
        project(
            lookup_join(order_products, products, ["product_id"], "inner"),
            "basket",
            "size",
            "product",
            largest_basket="largest.basket",
            gives="1 / weight",
        )
    )

    scores = _compute_page_rank(members, products, iterations, damping)
    ranked = products.join(scores, "product").join(
        _count_additional_neighbours(members), "product", "left"
    )
    return project(
        ranked,
        "product_id",
        neighbours="largest.size - 1 + coalesce(further, 0)",
        score="score",
    )


def _compute_page_rank(
    members: DataFrame, products: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank by summing contributions per basket, then per product, excluding self-contributions.

    Self-contributions are subtracted through a synthetic, negatively weighted basket per product, so
    each iteration reads the scores only once and the query plan grows linearly between checkpoints.
    """
    product_count = max(products.count(), 1)
    edges = union_all(
        [
            project(members, "basket", "product", "gives", takes="1L"),
            project(
                products,
                "product",
                basket="-product",
                gives="1 / weight",
                takes="-baskets",
            ),
        ]
    )
    scores = project(products, "product", score=f"1D / {product_count}")
    checkpointer = IterationCheckpointer(products.sparkSession)
    for iteration in range(1, iterations + 1):
        basket_contributions = summarize(
            lookup_join(edges, scores, ["product"], "inner"),
            "basket",
            pot="sum(score * gives)",
        )
        scores = summarize(
            lookup_join(edges, basket_contributions, ["basket"], "inner"),
            "product",
            score=f"(1 - {damping}D) / {product_count} + {damping}D * sum(pot * takes)",
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpointer.materialize(scores)
    return scores


def _count_additional_neighbours(members: DataFrame) -> DataFrame:
    """Count each product's neighbours outside its largest basket, returned as ``further``.

    Baskets are encoded as bitmaps of 64-bit words and ORed per product. A product's largest basket is
    only masked out, never expanded, and other large baskets are salted with ``lane`` to reduce join skew.
    """
    basket_bitmaps = summarize(
        project(members, "*", word="shiftright(product, 6)"),
        "basket",
        "size",
        "word",
        bits="bit_or(shiftleft(1L, int(product & 63)))",
    )
    salt_count_sql = f"int(ceil(size / {PRODUCTS_PER_LANE}))"
    salted_members = project(
        members.filter("basket <> largest_basket"),
        "basket",
        "product",
        "largest_basket",
        lane=f"pmod(hash(product), {salt_count_sql})",
    )
    replicated_bitmaps = basket_bitmaps.selectExpr(
        "basket", "word", "bits", f"explode(sequence(0, {salt_count_sql} - 1)) AS lane"
    )
    join_keys = ["basket", "lane"]
    joined = salted_members.repartition(
        get_shuffle_partitions(members.sparkSession), *join_keys
    ).join(replicated_bitmaps, join_keys)
    neighbour_bitmaps = summarize(
        joined, "product", "largest_basket", "word", bits="bit_or(bits)"
    )

    exclusion_masks = project(
        basket_bitmaps, "word", largest_basket="basket", known_bits="bits"
    )
    with_masks = lookup_join(
        neighbour_bitmaps, exclusion_masks, ["largest_basket", "word"]
    )
    return summarize(
        with_masks, "product", further="sum(bit_count(bits & ~coalesce(known_bits, 0)))"
    )


def copurchase_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by co-purchase PageRank, which favours those bought with many well-connected products."""
    return compute_product_rank(open_tables(spark, data_dir).table("order_items"))
