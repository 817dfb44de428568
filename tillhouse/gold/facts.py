"""Order and order line facts shared by the Gold reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.catalog import COMPLETED, ORDER_ITEMS
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.inputs import read_current


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current order lines with their order, product, quantity and line total."""
    return read_current(
        spark, data_dir, ORDER_ITEMS, "order_id", "product_id", "quantity", "line_total"
    )


def filter_completed_orders(orders: DataFrame) -> DataFrame:
    """Filter current orders to the completed ones, which count as sales."""
    return orders.filter(col("status") == COMPLETED)


def join_product_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner-join order lines to ``orders``, dropping lines with a null ``product_id``."""
    return lookup_join(lines.dropna(subset="product_id"), orders, "order_id", "inner")
