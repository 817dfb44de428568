"""Silver tables for current orders, order lines with margins, and order status history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, to_date, when

from tillhouse.catalog import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    PROMOTIONS,
    STORES,
)
from tillhouse.functions.aggregates import WIDE_MONEY_TYPE
from tillhouse.functions.conditions import first_matching_label
from tillhouse.functions.values import MONEY
from tillhouse.operators.joins import flag_matched_keys, lookup_join
from tillhouse.operators.latest import get_latest_records, get_max_row_per_key
from tillhouse.operators.ordered import (
    OrderedGroups,
    running_max,
    running_min,
    running_sum,
    scan_groups,
)
from tillhouse.operators.rules import any_violation_sql
from tillhouse.sinks.exports import publish
from tillhouse.sinks.quarantine import Verdicts, publish_or_quarantine, rows_without_id
from tillhouse.sinks.table import Table
from tillhouse.sources.inputs import read_current, read_input_list, read_input
from tillhouse.workspace import make_scratch_path

REJECT_REASON = "reject_reason"


def current_orders_table(spark: SparkSession, path: str) -> Table:
    """Return the ``upsert`` target for orders, partitioned by order date so a merge rewrites only affected dates."""
    return Table(spark, path, partition="date(order_ts)", gathered=True)


def publish_orders(
    orders: DataFrame,
    customers: DataFrame,
    stores: DataFrame,
    promotions: DataFrame,
    target: str,
) -> Verdicts:
    """Overwrite the Silver orders with the current versions that pass all row rules and foreign key checks.

    An invalid current version is quarantined, with no fallback to an older version.
    """
    validated = validate_orders(orders, customers, stores, promotions)
    null_key_rows = rows_without_id(orders, ORDERS.key, REJECT_REASON)
    return publish_or_quarantine(
        validated, REJECT_REASON, target, ORDERS.name, also_rejected=null_key_rows
    )


def validate_orders(
    orders: DataFrame, customers: DataFrame, stores: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Return each order's current version with its ``version_count`` and ``REJECT_REASON`` (null if valid)."""
    versions = get_max_row_per_key(
        orders.dropna(subset="order_id"),
        ["order_id", "updated_at"],
        ORDERS.precedence[1:],
    )
    latest_version = F.max(struct(*ORDERS.precedence)).alias("newest")
    current = versions.groupBy("order_id").agg(
        latest_version, count("updated_at").alias("version_count")
    )
    current = current.select("order_id", "newest.*", "version_count")
    parents = {"customer_id": customers, "store_id": stores, "promo_id": promotions}
    for key, parent in parents.items():
        current = flag_matched_keys(current, key, parent, key, f"known_{key}")
    reject_conditions = {
        "row_rule": any_violation_sql(ORDERS.rules),
        "unknown_customer": "NOT known_customer_id",
        "unknown_store": "NOT known_store_id",
        "unknown_promotion": "promo_id IS NOT NULL AND NOT known_promo_id",
    }
    return current.select(
        *ORDERS.columns,
        to_date("order_ts").alias("order_date"),
        (col("subtotal") - col("discount_amount")).alias("net_amount"),
        "version_count",
        first_matching_label(reject_conditions).alias(REJECT_REASON),
    )


def publish_order_lines(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    target: str,
) -> Verdicts:
    """Rebuild the order line fact table from raw item rows and the current orders, products and stores.

    Lines without a matching order are quarantined. Lines with an unknown product or store are kept.
    """
    headers = lookup_join(
        orders, stores.select("store_id", "region"), "store_id"
    ).withColumn("has_order", lit(True))
    costs = products.select(
        "product_id", "category", MONEY.read("cost_price").alias("cost_price")
    )
    lines = get_latest_records(
        items, ORDER_ITEMS, "order_id", "product_id", "quantity", "line_total"
    )
    line_cost = col("quantity") * col("cost_price")
    validated = lookup_join(
        lookup_join(lines, costs, "product_id"), headers, "order_id"
    ).select(
        "order_item_id",
        "order_id",
        to_date("order_ts").alias("order_date"),
        "status",
        "customer_id",
        "store_id",
        "region",
        "product_id",
        "category",
        "quantity",
        "line_total",
        line_cost.cast(WIDE_MONEY_TYPE).alias("line_cost"),
        (col("line_total") - line_cost).cast(WIDE_MONEY_TYPE).alias("margin"),
        when(isnull("has_order"), "no_order").alias(REJECT_REASON),
    )
    null_key_rows = rows_without_id(items, ORDER_ITEMS.key, REJECT_REASON)
    return publish_or_quarantine(
        validated, REJECT_REASON, target, "order_lines", also_rejected=null_key_rows
    )


def build_status_periods(orders: DataFrame) -> DataFrame:
    """Collapse consecutive order versions with the same status into periods, valid until the next status change."""
    version_key = ["order_id", "updated_at"]
    tie_breakers = ORDERS.precedence[1 : ORDERS.precedence.index("status") + 1]
    versions = get_max_row_per_key(
        orders.dropna(subset=version_key), version_key, tie_breakers
    ).select(*version_key, "status")
    return scan_groups(
        versions, ["order_id"], ["updated_at"], _compute_periods, counted=orders
    )


def _compute_periods(versions: DataFrame, groups: OrderedGroups) -> DataFrame:
    """Number the versions, keep those that change the status, and end each period at the next change."""
    is_start = isnull("previous") | ~col("previous.status").eqNullSafe(col("status"))
    numbered = groups.before(
        versions,
        previous=running_max(struct("updated_at", "status")),
        position=running_sum(lit(1)),
    )
    numbered = groups.before(
        numbered, earlier_periods=running_sum(is_start.cast("int"))
    )
    numbered = groups.after(
        numbered,
        next=running_min(when(is_start, struct("updated_at", "position"))),
        later_versions=running_sum(lit(1)),
    )
    return numbered.filter(is_start).selectExpr(
        "order_id",
        "int(earlier_periods + 1) AS period_no",
        "status",
        "updated_at AS valid_from",
        "next.updated_at AS valid_to",
        "next IS NULL AS is_current",
        "coalesce(next.position - position, later_versions + 1) AS version_count",
    )


def silver_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the Silver orders and return every current order with its reject reason, if any."""
    inputs = read_input_list(spark, data_dir, ORDERS, CUSTOMERS, STORES, PROMOTIONS)
    accepted, rejected = publish_orders(
        *inputs, target or make_scratch_path(spark, "silver")
    )
    return accepted.unionByName(
        rejected.dropna(subset="order_id"), allowMissingColumns=True
    ).select(
        "order_id",
        "customer_id",
        "store_id",
        "promo_id",
        "order_date",
        "updated_at",
        "status",
        "channel",
        "net_amount",
        "total_amount",
        "version_count",
        REJECT_REASON,
    )


def silver_order_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish and return order lines enriched with order details, region, category and margin for ad hoc analysis."""
    return publish_order_lines(
        read_input(spark, data_dir, ORDER_ITEMS),
        read_current(
            spark, data_dir, ORDERS, "order_ts", "status", "customer_id", "store_id"
        ),
        read_current(spark, data_dir, PRODUCTS, "category", "cost_price"),
        read_current(spark, data_dir, STORES, "region"),
        target or make_scratch_path(spark, "silver"),
    ).accepted


def order_status_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish and return the status periods of all orders, for point-in-time status lookups."""
    return publish(
        build_status_periods(read_input(spark, data_dir, ORDERS)),
        target or make_scratch_path(spark, "status-history"),
    )
