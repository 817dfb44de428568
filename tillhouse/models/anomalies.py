"""Anomaly detection for orders that pass all validation rules.

Each feature's distribution is modeled as a histogram. An order's score is the sum, over features, of
the log ratio of the peak bin density to the density of the order's bin (Goldstein and Dengel,
"Histogram-based Outlier Score", 2012). The method is unsupervised, interpretable and takes two passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, log, struct

from tillhouse.catalog import ORDER_ITEMS, ORDERS, PAYMENTS
from tillhouse.functions.aggregates import row_count
from tillhouse.functions.conditions import quote_literal
from tillhouse.operators.frames import struct_sql
from tillhouse.operators.ordered import add_row_numbers
from tillhouse.operators.rules import any_violation_sql
from tillhouse.quality.reconciliation import payment_totals
from tillhouse.sources.inputs import read_current
from tillhouse.workspace import materialize

# Feature expressions, in units where a difference of 1 is negligible: rupees, item counts, percent, hours.
FEATURES = {
    "order_value": "total_amount",
    "line_count": "coalesce(lines, 0)",
    "largest_quantity": "top_quantity",
    "discount_rate": "100 * try_divide(discount_amount, subtotal)",
    "discount_without_promotion": "if(promo_id IS NULL, 100 * try_divide(discount_amount, subtotal), 0)",
    "tax_rate": "100 * try_divide(tax_amount, subtotal - discount_amount)",
    "subtotal_against_lines": "100 * try_divide(subtotal - coalesce(lines_total, 0), subtotal)",
    "total_against_parts": "100 * try_divide(total_amount - subtotal + discount_amount - tax_amount, total_amount)",
    "paid_against_due": "100 * (try_divide(coalesce(paid_amount, 0), total_amount) - int(status = 'completed'))",
    "payments": "coalesce(payment_count, 0)",
    "payment_delay": "bigint(first_payment - order_ts) / 3600",
}
_NULL_BIN = 9_999
_OUTPUT_COLUMNS = ("order_id", "store_id", "total_amount")


def _bin_sql(value: str) -> str:
    """Build SQL for a signed log2 bin index. A few hundred bins cover all values, and nulls get their own bin."""
    return f"coalesce(int(round(sign({value}) * log2(abs({value}) + 1))), {_NULL_BIN})"


def bin_order_features(
    orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute and bin the features of each order that passes row-level validation."""
    baskets = lines.groupBy("order_id").agg(
        row_count().alias("lines"),
        F.max("quantity").alias("top_quantity"),
        F.sum("line_total").alias("lines_total"),
    )
    payment_stats = payments.groupBy("order_id").agg(
        *payment_totals(), F.min("payment_ts").alias("first_payment")
    )
    valid_orders = orders.filter(f"NOT {any_violation_sql(ORDERS.rules)}").withColumn(
        "shown", struct(*_OUTPUT_COLUMNS)
    )
    joined = valid_orders.join(baskets, "order_id", "left").join(
        payment_stats, "order_id", "left"
    )
    # Bins are coarse, so cast to double to avoid slow decimal division.
    decimal_cols = [
        name for name, dtype in joined.dtypes if dtype.startswith("decimal")
    ]
    with_doubles = joined.withColumns(
        {name: col(name).cast("double") for name in decimal_cols}
    )
    features = with_doubles.selectExpr(
        "shown.*", *[f"double({expr}) AS {name}" for name, expr in FEATURES.items()]
    )
    return features.selectExpr(
        *_OUTPUT_COLUMNS, *[f"{_bin_sql(name)} AS {name}" for name in FEATURES]
    )


def score_anomalies(
    orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return ``anomaly_score``, ``rarest_trait`` and a 1-based ``anomaly_rank`` for each valid order."""
    binned = materialize(bin_order_features(orders, lines, payments), "order-traits")
    bin_counts = (
        binned.unpivot([], list(FEATURES), "trait", "bin")
        .groupBy("trait", "bin")
        .count()
    )
    density = F.expr(f"count / pow(2, if(bin = {_NULL_BIN}, 0, abs(bin)))")
    bin_score = log(F.max(density).over(Window.partitionBy("trait")) / density)
    histograms = bin_counts.select(
        "trait", "bin", bin_score.alias("surprise")
    ).collect()

    def score_feature(feature: str) -> Column:
        cases = "".join(
            f" WHEN {row.bin} THEN {row.surprise:.17e}"
            for row in histograms
            if row.trait == feature
        )
        return F.expr(f"CASE {feature}{cases} END") if cases else lit(0.0)

    score_structs = ", ".join(
        struct_sql({"surprise": feature, "trait": quote_literal(feature)})
        for feature in FEATURES
    )
    scored = (
        binned.withColumns({feature: score_feature(feature) for feature in FEATURES})
        .withColumn("anomaly_score", F.expr(" + ".join(FEATURES)))
        .selectExpr(
            *_OUTPUT_COLUMNS,
            "anomaly_score",
            f"if(anomaly_score > 0, greatest({score_structs}).trait, NULL) AS rarest_trait",
        )
    )
    return add_row_numbers(scored, [desc("anomaly_score"), "order_id"], "anomaly_rank")


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all valid orders by anomaly score so the top outliers can be reviewed manually."""
    return score_anomalies(
        *(
            read_current(spark, data_dir, table)
            for table in (ORDERS, ORDER_ITEMS, PAYMENTS)
        )
    )
