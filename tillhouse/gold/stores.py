"""Daily store sales and weather impact reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, to_date, when

from tillhouse.catalog import (
    COMPLETED,
    ONLINE,
    ORDER_STATUSES,
    ORDERS,
    PAID,
    WEATHER_SAMPLE,
)
from tillhouse.functions.aggregates import sum_money, safe_divide, row_count, total
from tillhouse.functions.conditions import first_matching_label
from tillhouse.gold.facts import filter_completed_orders
from tillhouse.operators.joins import lookup_join
from tillhouse.silver.orders import current_orders_table
from tillhouse.sinks.exports import publish
from tillhouse.sinks.follow import refresh_daily_partitions
from tillhouse.sinks.merge import upsert
from tillhouse.sinks.table import Table
from tillhouse.sources.inputs import read_current, read_input
from tillhouse.weather.records import GRAIN, get_sample_daily_max
from tillhouse.workspace import make_scratch_path

RAIN_BANDS = {
    "dry": "rainfall_mm < 1",
    "light": "rainfall_mm < 10",
    "heavy": "rainfall_mm >= 10",
}


def compute_daily_store_sales(orders: DataFrame) -> DataFrame:
    """Count orders by status per store and day. Customers, revenue and discounts cover completed orders only."""
    status = col("status")
    measures = ("customer_id", "total_amount", "discount_amount")
    customer, amount, discount = (
        when(status == COMPLETED, col(name)) for name in measures
    )
    return orders.groupBy("store_id", to_date("order_ts").alias("order_date")).agg(
        row_count().alias("order_count"),
        *[count_if(status == name).alias(f"{name}_orders") for name in ORDER_STATUSES],
        count_distinct(customer).alias("customer_count"),
        sum_money(amount).alias("revenue"),
        sum_money(discount).alias("discounts"),
        safe_divide(sum_money(amount), count(amount)).alias("average_order_value"),
    )


def refresh_daily_totals(batch: DataFrame, target: str) -> Table:
    """Upsert a batch of orders and incrementally refresh completed order counts and revenue per store and day.

    An order that is returned or changes store or date is removed from its previous group. Only the
    affected date partitions are rewritten in the orders and totals tables. Replaying a batch is idempotent.
    Returns the totals table.
    """
    orders_table = current_orders_table(batch.sparkSession, f"{target}/orders")
    totals_table = Table(
        batch.sparkSession, f"{target}/daily_totals", partition="order_date"
    )

    def aggregate_daily_totals(orders: DataFrame) -> DataFrame:
        sales = filter_completed_orders(orders).dropna(subset=["store_id", "order_ts"])
        daily_sales = sales.groupBy("store_id", to_date("order_ts").alias("order_date"))
        daily_sales = daily_sales.agg(
            row_count().alias("order_count"), sum_money("total_amount").alias("revenue")
        )
        # The result has few rows but spans many files, so repartition to stop AQE from coalescing the write into one task.
        return daily_sales.repartition(
            batch.sparkSession.sparkContext.defaultParallelism, "order_date"
        )

    upsert(orders_table, batch, ORDERS)
    refresh_daily_partitions(totals_table, orders_table, aggregate_daily_totals)
    return totals_table


def build_daily_store_report(
    orders: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    weather: DataFrame,
) -> DataFrame:
    """Report completed orders, revenue, units, margin, payments and weather per store and day from cleaned tables."""
    margin = col("line_total") - col("quantity") * col("cost_price")
    lines_with_cost = lookup_join(
        lines, products.select("product_id", "cost_price"), "product_id"
    )
    paid_amounts = payments.filter(col("payment_status") == PAID).select(
        "order_id", "amount"
    )
    measures = lines_with_cost.select(
        "order_id", "quantity", margin.alias("margin")
    ).unionByName(paid_amounts, allowMissingColumns=True)
    per_order = measures.groupBy("order_id").agg(
        *[F.sum(name).alias(name) for name in ("quantity", "margin", "amount")]
    )
    sales = filter_completed_orders(orders).join(per_order, "order_id", "left")
    daily_sales = sales.groupBy(
        "store_id", to_date("order_ts").alias("order_date")
    ).agg(
        row_count().alias("order_count"),
        sum_money("total_amount").alias("revenue"),
        total("quantity").alias("units"),
        sum_money("margin").alias("margin"),
        sum_money("amount").alias("paid_amount"),
    )
    daily_weather = weather.selectExpr(
        "store_id", "observed_date AS order_date", "temperature_c", "rainfall_mm"
    )
    report = daily_sales.join(daily_weather, ["store_id", "order_date"], "left").join(
        stores, "store_id", "left"
    )
    return report.select(
        "store_id",
        "order_date",
        "region",
        *daily_sales.columns[2:],
        "temperature_c",
        "rainfall_mm",
    )


def compute_sales_by_rainfall(orders: DataFrame, sample: DataFrame) -> DataFrame:
    """Aggregate completed orders by store and rainfall band, including days with no orders."""
    rain_band = first_matching_label(RAIN_BANDS, "unknown")
    sales = filter_completed_orders(orders).withColumn(
        "observed_date", to_date("order_ts")
    )
    daily_sales = sales.groupBy(*GRAIN).agg(
        row_count().alias("orders"),
        count_if(col("channel") == ONLINE).alias("online"),
        sum_money("total_amount").alias("revenue"),
    )
    rainfall_with_sales = get_sample_daily_max(sample, "rainfall_mm").join(
        daily_sales, GRAIN, "left"
    )
    return rainfall_with_sales.groupBy("store_id", rain_band.alias("rain_band")).agg(
        row_count().alias("day_count"),
        total("orders").alias("order_count"),
        sum_money("revenue").alias("revenue"),
        safe_divide(total("orders"), row_count()).alias("orders_per_day"),
        safe_divide(total("online"), total("orders")).alias("online_share"),
    )


def gold_daily_store_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish and return the daily orders, customers, revenue and discounts of every store."""
    sales = compute_daily_store_sales(read_current(spark, data_dir, ORDERS))
    return publish(sales, target or make_scratch_path(spark, "daily-store-sales"))


def gold_weather_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's orders and online share on dry and rainy days. Weather data is ingested for this report."""
    return compute_sales_by_rainfall(
        read_current(spark, data_dir, ORDERS),
        read_input(spark, data_dir, WEATHER_SAMPLE),
    )
