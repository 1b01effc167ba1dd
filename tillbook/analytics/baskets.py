"""Market basket analysis: co-occurrence counts and lift for product pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.frames import project, summarize
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import top_n_per_key
from tillbook.session import get_shuffle_partitions
from tillbook.sources.scratch import materialize
from tillbook.warehouse import open_tables

TILE_SIZE = 128

_PAIR_KEY = ["product_a", "product_b"]
_ITEM_KEY = ["order_id", "product_id"]


def compute_pair_lift(
    items: DataFrame, min_orders: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Compute the exact count and lift of every product pair that occurs in at least ``min_orders`` baskets.

    Candidate pairs are pruned in two ways. First, products in fewer than ``min_orders`` baskets are dropped.
    Second, a pair with n shared baskets has one that is not among the n - 1 largest of either product (prefix
    filtering, as in Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006).
    A product's largest baskets above ``tile_size`` are therefore deferred: they generate no candidates
    for that product and are only probed for pairs found in other baskets.
    """
    entries = materialize(items.select(*_ITEM_KEY).distinct())
    frequent_products = summarize(entries, "product_id", orders="count(*)").filter(
        f"orders >= {min_orders}"
    )
    frequent_entries = lookup_join(
        entries, frequent_products, ["product_id"], "left_semi"
    )
    basket_sizes = summarize(frequent_entries, "order_id", size="count(*)").filter(
        "size > 1"
    )
    entries_with_size = materialize(
        lookup_join(frequent_entries, basket_sizes, ["order_id"], "inner")
    )

    large_baskets = entries_with_size.filter(f"size > {tile_size}")
    deferred = top_n_per_key(
        large_baskets, ["product_id"], "size DESC, order_id", min_orders - 1
    )
    partial_counts = _count_pairs(
        entries_with_size.join(deferred, _ITEM_KEY, "left_anti"), tile_size
    )
    pairs = _add_deferred_counts(partial_counts, deferred, large_baskets, min_orders)

    for side in "ab":
        counts = project(
            frequent_products,
            **{f"product_{side}": "product_id", f"orders_{side}": "orders"},
        )
        pairs = lookup_join(pairs, counts, [f"product_{side}"], "inner")
    basket_count = summarize(entries, baskets="count(DISTINCT order_id)").scalar()
    return project(
        pairs.withColumn("baskets", basket_count),
        *_PAIR_KEY,
        "pair_orders",
        "orders_a",
        "orders_b",
        lift="double(pair_orders) * baskets / (double(orders_a) * orders_b)",
    )


def _count_pairs(entries: DataFrame, tile_size: int) -> DataFrame:
    """Count baskets per product pair. Baskets are split into tiles, and a task handles at most two tiles at once."""
    tiled = project(entries, "*", tiles=f"int(ceil(size / {tile_size}))")
    tiles = summarize(
        project(tiled, "*", tile="pmod(hash(product_id), tiles)"),
        "order_id",
        "tiles",
        "tile",
        products="collect_list(product_id)",
    )
    replicated_tiles = project(
        tiles.selectExpr("*", "explode(sequence(0, tiles - 1)) AS other"),
        "*",
        low="least(tile, other)",
        high="greatest(tile, other)",
    )
    # Set the partition count explicitly, since AQE would size partitions by the small pre-explode input.
    tile_pairs = summarize(
        replicated_tiles.repartition(
            get_shuffle_partitions(entries.sparkSession), "order_id", "low", "high"
        ),
        "order_id",
        "low",
        "high",
        ones="first(products) FILTER (WHERE tile = low)",
        others="first(products) FILTER (WHERE tile = high)",
    )
    exploded = tile_pairs.selectExpr(
        "low < high AS is_mixed", "others", "explode(ones) AS one"
    ).selectExpr("is_mixed", "one", "explode(others) AS other")
    pairs = project(
        exploded.filter("is_mixed OR one < other"),
        product_a="least(one, other)",
        product_b="greatest(one, other)",
    )
    return summarize(pairs, *_PAIR_KEY, found_orders="count(*)")


def _add_deferred_counts(
    found: DataFrame, deferred: DataFrame, large_baskets: DataFrame, min_orders: int
) -> DataFrame:
    """Complete the pair counts by probing each product's deferred baskets, keeping pairs that reach ``min_orders``."""
    deferred_by_product = summarize(
        deferred, "product_id", held="collect_list(order_id)"
    )
    for side in "ab":
        deferred_orders = project(
            deferred_by_product,
            **{f"product_{side}": "product_id", f"held_{side}": "held"},
        )
        found = lookup_join(found, deferred_orders, [f"product_{side}"])
    candidates = project(
        found,
        *_PAIR_KEY,
        "found_orders",
        held="array_union(coalesce(held_a, array()), coalesce(held_b, array()))",
    )
    probes = candidates.filter(f"found_orders + size(held) >= {min_orders}").selectExpr(
        "*", "explode_outer(held) AS order_id"
    )
    for side in "ab":
        membership = project(
            large_baskets,
            "order_id",
            **{f"product_{side}": "product_id", f"has_{side}": "true"},
        )
        probes = lookup_join(
            probes,
            membership,
            ["order_id", f"product_{side}"],
            spread_nulls_by=", ".join(_PAIR_KEY),
        )
    pairs = summarize(
        probes, *_PAIR_KEY, pair_orders="max(found_orders) + count_if(has_a AND has_b)"
    )
    return pairs.filter(f"pair_orders >= {min_orders}")


def basket_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that occur in at least three orders, with their lift."""
    return compute_pair_lift(open_tables(spark, data_dir).table("order_items"))
