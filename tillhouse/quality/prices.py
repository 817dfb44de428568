"""Audit order item prices against the list price in effect on the order date."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date, when

from tillhouse.catalog import ORDER_ITEMS, ORDERS, PRODUCTS, PROMOTIONS
from tillhouse.functions.conditions import first_matching_label
from tillhouse.functions.values import BOOLEAN, DATE
from tillhouse.operators.joins import lookup_join
from tillhouse.silver.master_history import (
    get_delivery_dates,
    get_delivery_records,
    effective_delivery_date,
)
from tillhouse.sources.inputs import read_current, read_master_deliveries

TOLERANCE = Decimal("0.05")


def audit_prices(
    order_items: DataFrame,
    orders: DataFrame,
    deliveries: DataFrame,
    promotions: DataFrame,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Return order items with no list price or a relative deviation above ``tolerance``, with the reason in ``finding``.

    The list price comes from the product delivery in effect on the order date. Any lower price is
    accepted if the order's promotion was active on that date and covers the product's category.
    """
    active_promotions = promotions.filter(
        ~BOOLEAN.read("active_flag").eqNullSafe(False)
    ).select(
        "promo_id",
        "category",
        *[DATE.read(name).alias(name) for name in ("start_date", "end_date")],
    )
    order_date = to_date("order_ts")
    enriched_orders = lookup_join(
        orders.dropna(subset="order_ts"), active_promotions, "promo_id"
    ).select(
        "order_id",
        "promo_id",
        order_date.alias("order_date"),
        effective_delivery_date(get_delivery_dates(deliveries), order_date).alias(
            "delivery_date"
        ),
        when(
            order_date.between(col("start_date"), col("end_date")), col("category")
        ).alias("promoted"),
    )
    list_prices = get_delivery_records(deliveries, PRODUCTS, "category", "list_price")
    priced_items = lookup_join(
        order_items.dropna(subset="unit_price"), enriched_orders, "order_id", "inner"
    )
    priced_items = lookup_join(
        priced_items, list_prices, ["delivery_date", "product_id"]
    )
    max_gap_sql = f"{Decimal(str(tolerance)):f} * abs(list_price)"
    finding_conditions = {
        "no_list_price": "list_price IS NULL",
        "above": f"price_gap > {max_gap_sql}",
        "below": f"-price_gap > {max_gap_sql} AND (promoted IN ('All', category)) IS NOT TRUE",
    }
    audited_items = priced_items.withColumn(
        "price_gap", col("unit_price") - col("list_price")
    )
    item_columns = (
        "order_item_id",
        "order_id",
        "product_id",
        "order_date",
        "promo_id",
        "category",
    )
    audited_items = audited_items.select(
        *item_columns,
        "unit_price",
        "list_price",
        "price_gap",
        first_matching_label(finding_conditions).alias("finding"),
    )
    return audited_items.dropna(subset="finding")


def price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order items that have no effective list price, or deviate from it by over 5% with no promotion to explain it."""
    return audit_prices(
        read_current(
            spark, data_dir, ORDER_ITEMS, "order_id", "product_id", "unit_price"
        ),
        read_current(spark, data_dir, ORDERS, "order_ts", "promo_id"),
        read_master_deliveries(spark, data_dir, PRODUCTS),
        read_current(spark, data_dir, PROMOTIONS),
    )
