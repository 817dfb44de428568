"""Revenue by promotion and payment method."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from tillhouse.catalog import ORDERS, PAYMENTS, PROMOTIONS
from tillhouse.functions.aggregates import (
    sum_money,
    zero_if_null,
    safe_divide,
    row_count,
    total,
)
from tillhouse.functions.times import month_start
from tillhouse.functions.values import DATE
from tillhouse.gold.facts import filter_completed_orders
from tillhouse.operators.joins import join_periods, lookup_join
from tillhouse.quality.reconciliation import payment_totals
from tillhouse.sources.inputs import read_current
from tillhouse.workspace import materialize


def compute_promotion_results(promotions: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare each promotion's completed orders with all completed orders placed during its period.

    Orders are pre-aggregated by day, so overlapping periods fan out daily rows rather than individual orders.
    """
    parsed_dates = {name: DATE.read(name) for name in ("start_date", "end_date")}
    periods = (
        promotions.select("promo_id", *parsed_dates)
        .withColumns(parsed_dates)
        .filter("start_date <= end_date")
    )
    sales = filter_completed_orders(orders).withColumn("day", to_date("order_ts"))
    daily_promo_sales = sales.groupBy("day", "promo_id").agg(
        row_count().alias("orders"),
        sum_money("total_amount").alias("revenue"),
        sum_money("discount_amount").alias("discount"),
    )
    daily_promo_sales = materialize(daily_promo_sales, "promotion-days")
    daily_sales = daily_promo_sales.groupBy("day").agg(
        F.sum("orders").alias("all_orders"), F.sum("revenue").alias("all_revenue")
    )
    promo_days = join_periods(daily_sales, "day", periods, *parsed_dates).join(
        daily_promo_sales, ["day", "promo_id"], "left"
    )
    per_promotion = promo_days.groupBy("promo_id").agg(
        total("all_orders").alias("period_orders"),
        total("orders").alias("promo_orders"),
        sum_money("revenue").alias("promo_revenue"),
        sum_money("discount").alias("promo_discount"),
        sum_money(col("all_revenue") - zero_if_null("revenue")).alias("other_revenue"),
    )
    report = (
        periods.select("promo_id").join(per_promotion, "promo_id", "left").fillna(0)
    )
    return report.withColumn(
        "uptake", safe_divide(col("promo_orders"), col("period_orders"))
    )


def compute_payment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate payments and refunds by month, channel and method, with each method's share of the payment count."""
    payments_with_channel = lookup_join(
        payments, orders.select("order_id", "channel"), "order_id"
    )
    month = month_start(col("payment_ts")).alias("payment_month")
    payment_mix = payments_with_channel.groupBy(month, "channel", "payment_method").agg(
        *payment_totals()
    )
    total_payment_count = F.sum("payment_count").over(
        Window.partitionBy("payment_month", "channel")
    )
    return payment_mix.withColumn(
        "method_share", safe_divide(col("payment_count"), total_payment_count)
    )


def gold_promotion_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report uptake, revenue and discount cost for each promotion with a valid period, to assess its effectiveness."""
    return compute_promotion_results(
        read_current(spark, data_dir, PROMOTIONS), read_current(spark, data_dir, ORDERS)
    )


def gold_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report paid and refunded amounts by month, sales channel and payment method to show payment preferences."""
    return compute_payment_mix(
        read_current(spark, data_dir, PAYMENTS),
        read_current(spark, data_dir, ORDERS, "channel"),
    )
