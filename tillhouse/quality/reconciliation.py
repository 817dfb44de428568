"""Cross-row and cross-table checks that reconcile totals, payments and promotions with orders.

The checks expect the latest record per id. Lines and payments are aggregated per order before
joining to orders, so even an order with very many of them contributes only one row to the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    make_dt_interval,
    struct,
    when,
)

from tillhouse.catalog import (
    COMPLETED,
    ORDER_ITEMS,
    ORDERS,
    PAID,
    PAYMENTS,
    PRODUCTS,
    PROMOTIONS,
    REFUNDED,
)
from tillhouse.functions.aggregates import (
    WIDE_MONEY_TYPE,
    sum_money,
    zero_if_null,
    row_count,
)
from tillhouse.functions.conditions import first_matching_label
from tillhouse.functions.times import whole_seconds
from tillhouse.functions.values import BOOLEAN, DATE
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.latest import get_latest_records
from tillhouse.operators.ordered import OrderedGroups, running_max, scan_groups
from tillhouse.sources.inputs import read_current, read_input

DOUBLE_CHARGE_SECONDS = 600
# A promotion with this category applies to every product.
ALL_CATEGORIES = "All"


def payment_totals() -> list[Column]:
    """Return aggregate expressions for the payment count and the paid and refunded amounts."""
    amounts = {
        status: when(col("payment_status") == status, col("amount"))
        for status in (PAID, REFUNDED)
    }
    totals = [
        sum_money(amount).alias(f"{status}_amount")
        for status, amount in amounts.items()
    ]
    return [row_count().alias("payment_count"), *totals]


def find_order_total_mismatches(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders with no lines, an incorrect line total, or amounts that don't reconcile to the cent."""
    line_totals = lines.groupBy("order_id").agg(
        row_count().alias("line_count"),
        sum_money("line_total").alias("lines_total"),
        expr("count_if((line_total = quantity * unit_price) IS NOT TRUE) AS bad_lines"),
    )
    expected_total = col("subtotal") - col("discount_amount") + col("tax_amount")
    differences = orders.join(line_totals, "order_id", "left").select(
        "order_id",
        *[
            zero_if_null(name).alias(name)
            for name in ("line_count", "lines_total", "bad_lines")
        ],
        (col("subtotal") - zero_if_null("lines_total"))
        .cast(WIDE_MONEY_TYPE)
        .alias("subtotal_gap"),
        (col("total_amount") - expected_total).cast(WIDE_MONEY_TYPE).alias("total_gap"),
    )
    return differences.filter(
        "(line_count > 0 AND bad_lines = 0 AND subtotal_gap = 0 AND total_gap = 0) IS NOT TRUE"
    )


def compute_order_settlements(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the due, paid and refunded amounts per order id. Only completed orders have an amount due."""
    due_amount = zero_if_null(
        when(col("status") == COMPLETED, col("total_amount"))
    ).cast(WIDE_MONEY_TYPE)
    payments_by_order = (
        payments.dropna(subset="order_id").groupBy("order_id").agg(*payment_totals())
    )
    result_conditions = {
        "no_order": "due_amount IS NULL",
        "settled": "balance = 0",
        "no_payment": "payment_count IS NULL",
        "underpaid": "balance > 0",
    }
    metrics = [
        zero_if_null(name).alias(name)
        for name in ("payment_count", "paid_amount", "refunded_amount", "due_amount")
    ]
    return (
        orders.select("order_id", due_amount.alias("due_amount"))
        .join(payments_by_order, "order_id", "full")
        .withColumn("balance", zero_if_null("due_amount") - zero_if_null("paid_amount"))
        .select(
            "order_id",
            *metrics,
            "balance",
            first_matching_label(result_conditions, "overpaid").alias("result"),
        )
    )


def find_duplicate_charges(
    raw_payments: DataFrame, within_seconds: int = DOUBLE_CHARGE_SECONDS
) -> DataFrame:
    """Return paid payments made at most ``within_seconds`` after another with the same order, method and amount.

    Takes raw payment rows. They are deduplicated by id first, so a repeated row never counts as a duplicate charge.
    """
    charge_keys = ["order_id", "payment_method", "amount"]
    sort_columns = ["payment_ts", "payment_id"]
    payments = get_latest_records(
        raw_payments, PAYMENTS, *charge_keys, "payment_ts", "payment_status"
    )
    paid_payments = (
        payments.filter(col("payment_status") == PAID).drop("payment_status").dropna()
    )

    def add_previous_payment(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        return groups.before(df, previous=running_max(struct(*sort_columns)))

    time_gap = col("payment_ts") - col("previous.payment_ts")
    return (
        scan_groups(
            paid_payments,
            charge_keys,
            sort_columns,
            add_previous_payment,
            counted=raw_payments,
        )
        .filter(time_gap <= make_dt_interval(secs=lit(within_seconds)))
        .select(
            "payment_id",
            col("previous.payment_id").alias("previous_payment_id"),
            *charge_keys,
            whole_seconds(time_gap).alias("gap_seconds"),
        )
    )


def audit_promotions(
    orders: DataFrame, lines: DataFrame, products: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Check that each promotion used on an order exists, was active on the order date and applies to a line."""
    promo_terms = promotions.select(
        "promo_id",
        col("category").alias("covers"),
        DATE.read("start_date").alias("start_date"),
        DATE.read("end_date").alias("end_date"),
        BOOLEAN.read("active_flag").eqNullSafe(False).alias("inactive"),
    )
    promo_orders = orders.dropna(subset="promo_id")
    promo_lines = lookup_join(
        lines, promo_orders.select("order_id"), "order_id", "left_semi"
    )
    eligible_counts = (
        lookup_join(
            promo_lines, products.select("product_id", "category"), "product_id"
        )
        .withColumn(
            "covers", explode(array_distinct(array("category", lit(ALL_CATEGORIES))))
        )
        .groupBy("order_id", "covers")
        .agg(row_count().alias("eligible_lines"))
    )
    verdict_conditions = {
        "unknown_promotion": "inactive IS NULL",
        "no_dates": "order_ts IS NULL OR start_date IS NULL OR end_date IS NULL",
        "inactive": "inactive",
        "outside_period": "date(order_ts) NOT BETWEEN start_date AND end_date",
        "no_eligible_line": "eligible_lines IS NULL",
    }
    enriched_orders = lookup_join(promo_orders, promo_terms, "promo_id").join(
        eligible_counts, ["order_id", "covers"], "left"
    )
    return enriched_orders.select(
        "order_id",
        "promo_id",
        "discount_amount",
        zero_if_null("eligible_lines").alias("eligible_lines"),
        first_matching_label(verdict_conditions, "valid").alias("verdict"),
    )


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose header amounts don't match their lines or each other, which row-level rules can't detect."""
    lines = read_current(
        spark, data_dir, ORDER_ITEMS, "order_id", "quantity", "unit_price", "line_total"
    )
    return find_order_total_mismatches(read_current(spark, data_dir, ORDERS), lines)


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders with payments to find unpaid, underpaid or overpaid orders and orphaned payments."""
    return compute_order_settlements(
        read_current(spark, data_dir, ORDERS, "status", "total_amount"),
        read_current(spark, data_dir, PAYMENTS, "order_id", "payment_status", "amount"),
    )


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments recorded twice under different ids, which key checks can't detect."""
    return find_duplicate_charges(read_input(spark, data_dir, PAYMENTS))


def promotion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each promotion used on an order, to find incorrectly applied discounts."""
    return audit_promotions(
        read_current(
            spark, data_dir, ORDERS, "order_ts", "promo_id", "discount_amount"
        ),
        read_current(spark, data_dir, ORDER_ITEMS, "order_id", "product_id"),
        read_current(spark, data_dir, PRODUCTS, "category"),
        read_current(spark, data_dir, PROMOTIONS),
    )
