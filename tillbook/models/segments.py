"""Cluster customers with orders by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr

from tillbook.functions.arithmetic import sum_money
from tillbook.operators.frames import summarize
from tillbook.sources.scratch import materialize
from tillbook.warehouse import open_tables

_RFM_FEATURES = (
    "double(-last_day)",
    "ln(1 + order_count)",
    "ln(1 + greatest(net_revenue, 0))",
)


def compute_rfm_segments(
    orders: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Compute each customer's RFM metrics and assign a ``segment`` using k-means on the standardized values.

    Frequency and revenue are log-transformed so that a few very large accounts do not dominate the
    clusters. Segments are numbered from 0 in ascending order of centroid revenue.
    """
    rfm_df = materialize(
        summarize(
            orders,
            "customer_id",
            last_day="unix_date(max(order_date))",
            order_count="count(*)",
            net_revenue=sum_money("net_revenue"),
        )
    )
    stats_exprs = (
        f"struct(avg({feature}), IF(min({feature}) < max({feature}), stddev_pop({feature}), 0))"
        for feature in _RFM_FEATURES
    )
    latest_day, *feature_stats = rfm_df.selectExpr(
        "max(last_day)", *stats_exprs
    ).first()
    standardized_exprs = (
        f"({feature} - ({mean}D)) / {stddev}D" if stddev else "0D"
        for feature, (mean, stddev) in zip(_RFM_FEATURES, feature_stats)
    )
    features_df = rfm_df.withColumn(
        "features", array_to_vector(array(*map(expr, standardized_exprs)))
    )

    segment_expr = "0"
    if latest_day is not None:
        model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=5e-3).fit(
            features_df
        )
        centroid_revenues = [
            (centroid[-1], cluster_id)
            for cluster_id, centroid in enumerate(model.clusterCenters())
        ]
        segment_expr = f"array({', '.join(str(sorted(centroid_revenues).index(entry)) for entry in centroid_revenues)})[prediction]"
        features_df = model.transform(features_df)
    return features_df.selectExpr(
        "customer_id",
        f"{latest_day or 0} - last_day AS recency_days",
        "order_count",
        "net_revenue",
        f"{segment_expr} AS segment",
    )


def customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer with orders to one of five RFM clusters."""
    return compute_rfm_segments(open_tables(spark, data_dir).table("order_360"))
