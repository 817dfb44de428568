"""Approximate distinct customers over any date range from stored daily HLL sketches, without rescanning orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    to_date,
    unix_date,
)

from tillhouse.catalog import ORDERS
from tillhouse.functions.aggregates import distinct_sketch_sql
from tillhouse.sinks.exports import publish
from tillhouse.sources.inputs import read_input
from tillhouse.workspace import make_scratch_path


def build_daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Build a ``customers`` HLL sketch per store and day from all order rows."""
    visits = orders.select(
        "store_id", to_date("order_ts").alias("order_date"), "customer_id"
    ).dropna()
    return visits.groupBy("store_id", "order_date").agg(
        expr(distinct_sketch_sql("customer_id")).alias("customers")
    )


def estimate_trailing_reach(sketches: DataFrame, days: int) -> DataFrame:
    """Estimate each store's distinct customers per day and over the trailing ``days`` days, including that day."""
    trailing_window = (
        Window.partitionBy("store_id")
        .orderBy(unix_date("order_date"))
        .rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "store_id",
        "order_date",
        hll_sketch_estimate("customers").alias("customers_day"),
        hll_sketch_estimate(hll_union_agg("customers").over(trailing_window)).alias(
            f"customers_{days}d"
        ),
    )


def approx_customer_reach(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the daily sketches and use them to estimate each store's trailing 28-day distinct customers."""
    sketches = build_daily_customer_sketches(read_input(spark, data_dir, ORDERS))
    return estimate_trailing_reach(
        publish(sketches, target or make_scratch_path(spark, "customer-sketches")),
        days=28,
    )
