"""Restatement of historical sales after master data changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, trunc, when

from tillhouse.catalog import ORDERS, PRODUCTS, STORES
from tillhouse.functions.aggregates import sum_money, row_count, total
from tillhouse.functions.times import date_literal
from tillhouse.gold.facts import filter_completed_orders, read_order_lines
from tillhouse.operators.frames import explode_rows_sql
from tillhouse.operators.joins import lookup_join
from tillhouse.silver.master_history import (
    get_delivery_dates,
    get_delivery_records,
    effective_delivery_date,
)
from tillhouse.sinks.exports import publish
from tillhouse.sources.inputs import read_current, read_master_deliveries
from tillhouse.workspace import make_scratch_path

_VIEWS = ("then", "now")


def restate_sales(
    lines: DataFrame, orders: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Aggregate lines, revenue and cost by month, region and category, using both order-date and latest master data.

    ``products`` and ``stores`` are dated deliveries. Lines with no match in a delivery are grouped under null.
    """
    order_date = to_date("order_ts")
    sales = (
        filter_completed_orders(orders)
        .dropna(subset="order_ts")
        .select(
            "order_id",
            "store_id",
            trunc(order_date, "month").alias("order_month"),
            *_effective_dates_per_view(
                "products", get_delivery_dates(products), order_date
            ),
            *_effective_dates_per_view(
                "stores", get_delivery_dates(stores), order_date
            ),
        )
    )
    regions = get_delivery_records(stores, STORES, "region")
    for view in _VIEWS:
        join_keys = [f"stores_{view}", "store_id"]
        sales = lookup_join(
            sales, regions.toDF(*join_keys, f"region_{view}"), join_keys
        )

    # Pre-aggregate lines before the product join, so only aggregated rows are exploded into the two views.
    view_columns = [
        f"{prefix}_{view}" for prefix in ("region", "products") for view in _VIEWS
    ]
    product_sales = lookup_join(lines, sales, "order_id", "inner").groupBy(
        "order_month", "product_id", *view_columns
    )
    product_sales = product_sales.agg(
        row_count().alias("lines"),
        F.sum("quantity").alias("units"),
        sum_money("line_total").alias("sold"),
    )
    explode_views_sql = explode_rows_sql(
        {
            "view": f"'{view}'",
            "region": f"region_{view}",
            "delivery_date": f"products_{view}",
        }
        for view in _VIEWS
    )
    costs = get_delivery_records(products, PRODUCTS, "category", "cost_price")
    sales_with_cost = lookup_join(
        product_sales.selectExpr("*", explode_views_sql).drop(*view_columns),
        costs,
        ["delivery_date", "product_id"],
    )
    return sales_with_cost.groupBy("order_month", "region", "category").agg(
        *_build_view_aggregates("then"), *_build_view_aggregates("now")
    )


def _effective_dates_per_view(
    prefix: str, delivery_dates: Sequence[date], order_date: Column
) -> list[Column]:
    return [
        effective_delivery_date(delivery_dates, as_of).alias(f"{prefix}_{view}")
        for view, as_of in zip(_VIEWS, (order_date, date_literal(date.max)))
    ]


def _build_view_aggregates(view: str) -> list[Column]:
    in_view = col("view") == view
    return [
        total(when(in_view, col("lines"))).alias(f"lines_{view}"),
        sum_money(when(in_view, col("sold"))).alias(f"revenue_{view}"),
        sum_money(when(in_view, col("units") * col("cost_price"))).alias(
            f"cost_{view}"
        ),
    ]


def gold_sales_restatement(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish and return monthly sales under point-in-time and latest master data, side by side."""
    restated = restate_sales(
        read_order_lines(spark, data_dir),
        read_current(spark, data_dir, ORDERS, "store_id", "order_ts", "status"),
        read_master_deliveries(spark, data_dir, PRODUCTS),
        read_master_deliveries(spark, data_dir, STORES),
    )
    return publish(restated, target or make_scratch_path(spark, "sales-restatement"))
