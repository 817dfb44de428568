"""Order line revenue by category, product and supplier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    row_number,
    to_date,
    unix_date,
    when,
)

from tillhouse.catalog import COMPLETED, ORDERS, PRODUCTS, RETURNED, STORES, SUPPLIERS
from tillhouse.functions.aggregates import (
    sum_money,
    zero_if_null,
    safe_divide,
    row_count,
    total,
)
from tillhouse.functions.conditions import all_matching_labels
from tillhouse.functions.times import month_start
from tillhouse.functions.values import MONEY
from tillhouse.gold.facts import (
    filter_completed_orders,
    join_product_lines,
    read_order_lines,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.latest import get_top_n_per_key
from tillhouse.sources.inputs import read_current
from tillhouse.workspace import materialize

_CUBE_DIMENSIONS = ("order_month", "region", "category")
# Window frame bounds for each total, in calendar days relative to the current row.
_TREND_WINDOW_BOUNDS = {
    "revenue_7d": (-6, 0),
    "revenue_previous_7d": (-13, -7),
    "revenue_to_date": (Window.unboundedPreceding, 0),
}


def build_sales_cube(
    lines: DataFrame, orders: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Aggregate completed order lines by month, region and category, with all subtotals.

    Each order has one month and one region. Pre-aggregating by order and category and flagging one
    row per order makes distinct order counts additive and keeps the cube's input small.
    """
    order_dims = lookup_join(
        filter_completed_orders(orders), stores.select("store_id", "region"), "store_id"
    )
    order_dims = order_dims.select(
        "order_id", month_start(col("order_ts")).alias("order_month"), "region"
    )
    aggregates = [
        total("line_count").alias("line_count"),
        total("units").alias("units"),
    ]
    aggregates.append(sum_money("revenue").alias("revenue"))
    preaggregated = (
        lookup_join(lines, products.select("product_id", "category"), "product_id")
        .dropna(subset="order_id")
        .groupBy("order_id", "category")
        .agg(
            row_count().alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum("line_total").alias("revenue"),
        )
        .withColumn(
            "stands_for_order",
            row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1,
        )
        .join(order_dims, "order_id")
        .groupBy(*_CUBE_DIMENSIONS)
        .agg(
            *aggregates,
            row_count().alias("category_orders"),
            count_if("stands_for_order").alias("orders"),
        )
    )
    grouped_by = coalesce(
        all_matching_labels(
            {name: f"grouping({name}) = 0" for name in _CUBE_DIMENSIONS}
        ),
        lit("total"),
    )
    order_count = expr("if(grouping(category) = 0, sum(category_orders), sum(orders))")
    return (
        preaggregated.cube(*_CUBE_DIMENSIONS)
        .agg(
            grouped_by.alias("grouped_by"),
            order_count.alias("order_count"),
            *aggregates,
        )
        .select(
            "grouped_by",
            *_CUBE_DIMENSIONS,
            "line_count",
            "order_count",
            "units",
            "revenue",
        )
    )


def get_top_products(lines: DataFrame, orders: DataFrame, count: int = 5) -> DataFrame:
    """Return each store's top ``count`` products by revenue, with their share of the store's revenue."""
    sold_lines = join_product_lines(
        lines, filter_completed_orders(orders).select("order_id", "store_id").dropna()
    )
    sales = sold_lines.groupBy("store_id", "product_id").agg(
        total("quantity").alias("units"), sum_money("line_total").alias("revenue")
    )
    sales = materialize(sales, "product-sales")
    store_totals = sales.groupBy("store_id").agg(
        F.sum("revenue").alias("store_revenue")
    )
    top_products = get_top_n_per_key(
        sales, ["store_id"], [desc("revenue"), "product_id"], count, "sales_rank"
    )
    share = safe_divide(col("revenue"), col("store_revenue")).alias("revenue_share")
    return top_products.join(store_totals, "store_id").select(
        "store_id", "sales_rank", "product_id", "units", "revenue", share
    )


def compute_sales_trend(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute revenue per product and sale date, with trailing 7-day, previous 7-day and cumulative totals."""
    order_dates = (
        filter_completed_orders(orders)
        .select("order_id", to_date("order_ts").alias("order_date"))
        .dropna()
    )
    window = Window.partitionBy("product_id").orderBy("day_number")
    window_sums = {
        name: zero_if_null(F.sum("revenue").over(window.rangeBetween(*bounds)))
        for name, bounds in _TREND_WINDOW_BOUNDS.items()
    }
    return (
        join_product_lines(lines, order_dates)
        .groupBy("product_id", "order_date")
        .agg(sum_money("line_total").alias("revenue"))
        .withColumn("day_number", unix_date("order_date"))
        .withColumns(window_sums)
        .drop("day_number")
    )


def compute_supplier_margins(
    suppliers: DataFrame, products: DataFrame, lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute product count, sales, margin and line return rate per supplier. Margin excludes lines with unknown cost.

    Lines are pre-aggregated by product before the cost lookup, so the join handles one row per product.
    """
    completed_or_returned = orders.select("order_id", "status").filter(
        col("status").isin(COMPLETED, RETURNED)
    )
    is_completed = col("status") == COMPLETED
    is_margin_eligible = is_completed & isnotnull("quantity") & isnotnull("line_total")

    def sum_if(condition: Column, column: str) -> Column:
        return F.sum(when(condition, col(column)))

    per_product = (
        join_product_lines(lines, completed_or_returned)
        .groupBy("product_id")
        .agg(
            row_count().alias("lines"),
            count_if(is_completed).alias("sold_lines"),
            sum_if(is_completed, "quantity").alias("units"),
            sum_if(is_completed, "line_total").alias("revenue"),
            sum_if(is_margin_eligible, "quantity").alias("costed_units"),
            sum_if(is_margin_eligible, "line_total").alias("costed_revenue"),
        )
    )
    per_supplier = (
        products.join(per_product, "product_id", "left")
        .groupBy("supplier_id")
        .agg(
            row_count().alias("product_count"),
            count_if(zero_if_null("sold_lines") == 0).alias("unsold_products"),
            total("units").alias("units"),
            sum_money("revenue").alias("revenue"),
            sum_money(
                col("costed_revenue") - col("costed_units") * MONEY.read("cost_price")
            ).alias("margin"),
            safe_divide(F.sum(col("lines") - col("sold_lines")), F.sum("lines")).alias(
                "return_rate"
            ),
        )
    )
    report = suppliers.select("supplier_id").join(per_supplier, "supplier_id", "left")
    return report.fillna(
        0, ["product_count", "unsold_products", "units", "revenue", "margin"]
    )


def gold_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order line revenue by month, region and category, with subtotals for drill-down."""
    return build_sales_cube(
        read_order_lines(spark, data_dir),
        read_current(spark, data_dir, ORDERS, "store_id", "order_ts", "status"),
        read_current(spark, data_dir, PRODUCTS, "category"),
        read_current(spark, data_dir, STORES, "region"),
    )


def gold_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's top five products by revenue to help prioritize restocking."""
    return get_top_products(
        read_order_lines(spark, data_dir),
        read_current(spark, data_dir, ORDERS, "store_id", "status"),
    )


def gold_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue per product with trailing and running totals to show sales trends."""
    return compute_sales_trend(
        read_order_lines(spark, data_dir),
        read_current(spark, data_dir, ORDERS, "order_ts", "status"),
    )


def gold_supplier_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, margin and return rate per supplier to support contract negotiations."""
    return compute_supplier_margins(
        read_current(spark, data_dir, SUPPLIERS),
        read_current(spark, data_dir, PRODUCTS, "supplier_id", "cost_price"),
        read_order_lines(spark, data_dir),
        read_current(spark, data_dir, ORDERS, "status"),
    )
