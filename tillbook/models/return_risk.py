"""Predict the return probability of new orders from historical orders."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillbook.functions.arithmetic import ratio
from tillbook.gold.products import with_active_category
from tillbook.operators.frames import project, summarize
from tillbook.sources.scratch import materialize, new_scratch_path
from tillbook.warehouse import open_tables

NUM_HASHED_FEATURES = 2**12
REGULARIZATION = 0.01

# To avoid target leakage, use only data known at order time: no status, payment, refund, return or ticket.
_NUMERIC_FEATURES = {
    "value": "ln(1 + gross_merchandise_value)",
    "discount_share": f"least({ratio('discount_amount', 'greatest(gross_merchandise_value, 0.01)')}, 1)",
    "lines": "ln(1 + item_count)",
    "units": "ln(1D + unit_quantity)",
    "promotions": "double(promotion_count)",
}


def build_order_features(orders: DataFrame, categorized_lines: DataFrame) -> DataFrame:
    """Return each order's date, label and ``features`` vector of amounts, sales channel and product categories."""
    # Hash categories before collecting them to bound the set size, however large the order is.
    category_buckets_df = summarize(
        categorized_lines,
        "order_id",
        categories=f"collect_set(string(pmod(hash(active_category), {NUM_HASHED_FEATURES})))",
    )
    raw_features_df = materialize(
        project(
            orders.join(category_buckets_df, "order_id", "left"),
            "order_id",
            "order_date",
            returned="return_status <> 'NO_RETURN'",
            traits="array_append(coalesce(categories, array()), concat('channel ', sales_channel))",
            **{
                name: f"coalesce({expression}, 0D)"
                for name, expression in _NUMERIC_FEATURES.items()
            },
        )
    )
    hashed_df = HashingTF(
        inputCol="traits",
        outputCol="hashed",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    ).transform(raw_features_df)
    return VectorAssembler(
        inputCols=["hashed", *_NUMERIC_FEATURES], outputCol="features"
    ).transform(hashed_df)


def score_return_risk(features_df: DataFrame, score_from: date) -> DataFrame:
    """Fit a logistic regression on orders before ``score_from`` and score orders on or after that date.

    If the training data does not contain both classes, fall back to the smoothed historical return rate.
    """
    train_df = features_df.filter(features_df.order_date < score_from)
    scoring_df = features_df.filter(features_df.order_date >= score_from)
    train_counts = summarize(
        train_df, orders="count(*)", returns="count_if(returned)"
    ).first()
    if 0 < train_counts.returns < train_counts.orders:
        estimator = LogisticRegression(regParam=REGULARIZATION, tol=1e-5)
        # Save and reload to drop the training summary: its session is not serializable once it has observed a query.
        model_path = new_scratch_path(features_df.sparkSession)
        estimator.fit(project(train_df, "features", label="double(returned)")).save(
            model_path
        )
        scoring_df = LogisticRegressionModel.load(model_path).transform(scoring_df)
        probability = vector_to_array(scoring_df.probability)[1]
    else:
        probability = lit((train_counts.returns + 1) / (train_counts.orders + 2))
    # Round off floating-point noise, which varies with the order of gradient aggregation.
    return scoring_df.select(
        "order_id", "returned", F.round(probability, 6).alias("return_probability")
    )


def return_risk_model(
    spark: SparkSession, data_dir: str, score_from: date = date(2025, 4, 14)
) -> DataFrame:
    """Predict the return probability of each order on or after ``score_from``, alongside the actual outcome."""
    orders, lines, categories = open_tables(spark, data_dir).tables(
        "order_360", "dated_lines", "product_categories", reread=["product_categories"]
    )
    return score_return_risk(
        build_order_features(
            orders, with_active_category(lines, categories, "order_date")
        ),
        score_from,
    )
