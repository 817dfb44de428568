"""Low-cost approximate checks for very large loads. Each uses a fixed-size sketch to avoid shuffling the values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, percentile_approx, transform

from tillhouse import catalog
from tillhouse.functions.aggregates import distinct_estimate_sql, row_count
from tillhouse.functions.conditions import quote_literal, quote_identifier
from tillhouse.operators.frames import aggregate_to_rows, union_with_label
from tillhouse.sources.inputs import read_input

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of an approximate quantile is at most the group size divided by this value.
_RANK_ACCURACY = 1_000
HOT_KEY_COLUMNS = (
    (catalog.ORDER_ITEMS, ["product_id"]),
    (catalog.ORDERS, ["customer_id", "store_id"]),
    (catalog.EVENT_DELIVERIES, ["customer_id", "product_id"]),
)


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each column."""
    metric_exprs = (
        {
            "column_name": quote_literal(column),
            "row_count": "count(*)",
            "null_count": f"count(*) - count({quote_identifier(column)})",
            "distinct_estimate": distinct_estimate_sql(quote_identifier(column)),
        }
        for column in columns
    )
    return aggregate_to_rows(df, metric_exprs)


def estimate_quantiles(
    df: DataFrame, group_column: str, amount_column: str
) -> DataFrame:
    """Return each group's exact count, min and max amount, and approximate ``QUANTILES`` drawn from its actual values."""
    # Use integer cents because the sketch stores doubles, which could lose precision on decimals.
    quantile_cents = percentile_approx(
        (col(amount_column) * 100).cast("bigint"),
        list(QUANTILES.values()),
        _RANK_ACCURACY,
    )
    quantile_amounts = transform(
        quantile_cents,
        lambda cents: (cents.cast("decimal(20,0)") / 100).cast(
            df.schema[amount_column].dataType
        ),
    )
    quantiles = [
        get(quantile_amounts, index).alias(name) for index, name in enumerate(QUANTILES)
    ]
    exact_stats = [
        row_count().alias("value_count"),
        F.min(amount_column).alias("min_total"),
        F.max(amount_column).alias("max_total"),
    ]
    return (
        df.dropna(subset=amount_column)
        .groupBy(group_column)
        .agg(*exact_stats, *quantiles)
    )


def estimate_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find each column's hot keys: all values in at least ``min_share`` of non-null rows, and none below half that share."""
    # The sketch's error is under 3.5 / max_items_tracked of the rows, well within the margin on either side of the threshold.
    threshold = min_share * 0.75
    top_k = round(2 / min_share)
    max_items_tracked = round(100 / min_share)
    metric_exprs = (
        {
            "column_name": quote_literal(column),
            "value_count": f"count({quote_identifier(column)})",
            "top": f"approx_top_k({quote_identifier(column)}, {top_k}, {max_items_tracked})",
        }
        for column in columns
    )
    top_keys = aggregate_to_rows(df, metric_exprs)
    top_keys = top_keys.selectExpr(
        "column_name", "inline(top) AS (key_value, estimated_rows)", "value_count"
    )
    return top_keys.filter(
        f"key_value IS NOT NULL AND estimated_rows >= value_count * {threshold}"
    )


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every ID column in the operational and event tables."""
    estimates = {
        dataset.table: estimate_distinct(
            read_input(spark, data_dir, dataset),
            [c for c in dataset.columns if c.endswith("_id")],
        )
        for dataset in (*catalog.OPERATIONAL, catalog.EVENT_DELIVERIES)
    }
    return union_with_label(estimates, "table_name")


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each product's line totals, as a basis for range checks."""
    return estimate_quantiles(
        read_input(spark, data_dir, catalog.ORDER_ITEMS), "product_id", "line_total"
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot keys that skew each table, such as the walk-in customer and staple products."""
    hot_keys = {
        dataset.table: estimate_hot_keys(read_input(spark, data_dir, dataset), columns)
        for dataset, columns in HOT_KEY_COLUMNS
    }
    return union_with_label(hot_keys, "table_name")
