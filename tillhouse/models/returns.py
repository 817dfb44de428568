"""Predict an order's return probability from features available at checkout."""

from __future__ import annotations

import json
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    count_if,
    exp,
    expr,
    from_json,
    isnotnull,
    lit,
    to_date,
    try_element_at,
)

from tillhouse.catalog import COMPLETED, ORDER_ITEMS, ORDERS, PRODUCTS, RETURNED
from tillhouse.functions.aggregates import zero_if_null, row_count
from tillhouse.functions.times import date_literal
from tillhouse.models.training import DEFAULT_CUTOFF, weighted_sum_sql
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.inputs import read_current
from tillhouse.workspace import materialize_with_metrics

_MAX_INT = 2**31 - 1
_L2_PENALTY = 0.01
_CHECKOUT_COLUMNS = (
    "order_ts",
    "channel",
    "promo_id",
    "subtotal",
    "discount_amount",
    "total_amount",
)
# These expressions never evaluate to null.
_FEATURES = (
    "log1p(greatest(total_amount, 0))",
    "log1p(greatest(lines, 0))",
    "log1p(greatest(top_price, 0))",
    "least(greatest(try_divide(discount_amount, subtotal), 0), 1)",
    "channel <=> 'online'",
    "promo_id IS NOT NULL",
    "(total_amount > 0) IS NOT TRUE",
    "lines IS NULL",
)


def build_checkout_features(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return checkout-time features and the ``returned`` label for each completed or returned order."""
    categories = collect_set("category").alias("categories")
    baskets = (
        lookup_join(
            lines,
            products.selectExpr("product_id", "lower(trim(category)) AS category"),
            "product_id",
        )
        .groupBy("order_id")
        .agg(
            row_count().alias("lines"),
            F.max("unit_price").alias("top_price"),
            categories,
        )
    )
    status = col("status")
    return (
        orders.filter(status.isin(COMPLETED, RETURNED) & isnotnull("order_ts"))
        .select("order_id", *_CHECKOUT_COLUMNS, (status == RETURNED).alias("returned"))
        .join(baskets, "order_id", "left")
        .withColumn(
            "categories", expr("if(size(categories) > 0, categories, array(''))")
        )
    )


def score_return_risk(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Score the ``risk`` of orders placed on or after ``cutoff`` with a logistic regression trained on earlier orders.

    Each product category in the training data gets its own weight.
    """
    is_training = to_date("order_ts") < date_literal(cutoff)
    is_returned = col("returned")
    features, metrics = materialize_with_metrics(
        build_checkout_features(orders, lines, products),
        "checkouts",
        past=count_if(is_training),
        returns=count_if(is_training & is_returned),
    )
    # Fall back to the smoothed base rate unless the training data contains both classes.
    risk = lit((metrics["returns"] + 1) / (metrics["past"] + 2))
    if 0 < metrics["returns"] < metrics["past"]:
        risk = _fit_risk(features.filter(is_training))
    return features.filter(~is_training).select(
        "order_id", is_returned, risk.alias("risk")
    )


def _fit_risk(training_data: DataFrame) -> Column:
    """Fit the model and return it as a column expression over the output of ``build_checkout_features``."""
    numeric_features = array_to_vector(
        expr(f"array({', '.join(f'double({feature})' for feature in _FEATURES)})")
    )
    stages = [
        CountVectorizer(
            inputCol="categories", outputCol="held", binary=True, vocabSize=_MAX_INT
        ),
        VectorAssembler(inputCols=["measures", "held"], outputCol="features"),
        LogisticRegression(regParam=_L2_PENALTY, tol=1e-4),
    ]
    examples = training_data.withColumns(
        {"measures": numeric_features, "label": col("returned").cast("double")}
    )
    vectorizer, _, model = Pipeline(stages=stages).fit(examples).stages
    weights = model.coefficients.toArray().tolist()
    category_weights_json = json.dumps(
        dict(zip(vectorizer.vocabulary, weights[len(_FEATURES) :]))
    )
    category_weights = from_json(lit(category_weights_json), "map<string, double>")
    base_margin = expr(weighted_sum_sql(weights, _FEATURES, model.intercept))
    margin = aggregate(
        "categories",
        base_margin,
        lambda acc, category: acc
        + zero_if_null(try_element_at(category_weights, category)),
    )
    return 1 / (1 + exp(-margin))


def return_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score return risk for orders placed from September onward, to support returns planning."""
    return score_return_risk(
        read_current(spark, data_dir, ORDERS),
        read_current(
            spark, data_dir, ORDER_ITEMS, "order_id", "product_id", "unit_price"
        ),
        read_current(spark, data_dir, PRODUCTS, "category"),
    )
