"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of the longest path, and the number of edges never grows.
Each step is an aggregation and a many-to-one join, so adjacency lists are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.operators.frames import project, summarize
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import IterationCheckpointer


def find_connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` in an edge list to the ``root`` (smallest node) of its connected component.

    Root nodes and isolated nodes have no output row.
    """
    edges_df = project(
        df.filter(f"{src_col} <> {dst_col}"),
        high=f"greatest({src_col}, {dst_col})",
        low=f"least({src_col}, {dst_col})",
    )
    checkpointer = IterationCheckpointer(df.sparkSession)
    edges_df = checkpointer.materialize(edges_df.distinct())
    while True:
        edges_df = checkpointer.materialize(_small_star(_large_star(edges_df)))
        if edges_df.filter("moved").isEmpty():
            return project(edges_df, node="high", root="low")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest neighbour, if it is smaller."""
    min_neighbours_df = summarize(
        edges_df, "high", smallest="min(low)"
    ).withColumnRenamed("high", "low")
    joined_df = lookup_join(edges_df, min_neighbours_df, ["low"])
    return project(
        joined_df, "high", low="coalesce(smallest, low)", moved="smallest IS NOT NULL"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    joined_df = lookup_join(
        edges_df, summarize(edges_df, "high", smallest="min(low)"), ["high"]
    )
    updated_edges_df = project(
        joined_df,
        high="IF(low = smallest, high, low)",
        low="smallest",
        moved="moved OR low <> smallest",
    )
    return summarize(updated_edges_df, "high", "low", moved="bool_or(moved)")
