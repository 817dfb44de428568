"""Customer RFM (recency, frequency, monetary value) scores and cohort retention."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    explode,
    floor,
    lit,
    log1p,
    month,
    signum,
    to_date,
    unix_date,
    year,
)

from tillhouse.catalog import CUSTOMERS, ORDERS
from tillhouse.functions.aggregates import (
    WIDE_MONEY_TYPE,
    sum_money,
    safe_divide,
    row_count,
)
from tillhouse.functions.conditions import quote_literal
from tillhouse.functions.times import month_start
from tillhouse.gold.facts import filter_completed_orders
from tillhouse.operators.frames import explode_rows_sql
from tillhouse.operators.ordered import OrderedGroups, running_sum
from tillhouse.sources.inputs import read_current
from tillhouse.workspace import materialize_with_metrics

NUM_SCORE_LEVELS = 5
# Values are ranked in log-scale buckets, each with a relative width of about 0.4%.
_BUCKETS_PER_LOG_UNIT = 256


def compute_rfm_metrics(orders: DataFrame) -> tuple[DataFrame, int]:
    """Return ``recency_days``, ``order_count`` and ``spend`` per buyer, along with the number of buyers.

    Recency is measured from the latest completed order across all customers.
    """
    sales = filter_completed_orders(orders).dropna(subset=["customer_id", "order_ts"])
    buyers = sales.groupBy("customer_id").agg(
        unix_date(to_date(F.max("order_ts"))).alias("last_day"),
        row_count().alias("order_count"),
        sum_money("total_amount").alias("spend"),
    )
    buyers, metrics = materialize_with_metrics(
        buyers, "buyers", last_day=F.max("last_day")
    )
    recency = lit(metrics["last_day"]).cast("int") - col("last_day")
    return (
        buyers.select(
            "customer_id", recency.alias("recency_days"), "order_count", "spend"
        ),
        metrics["rows"],
    )


def add_rank_scores(
    df: DataFrame, num_rows: int, measures: Mapping[str, str]
) -> DataFrame:
    """Score each measure from 1 to ``NUM_SCORE_LEVELS`` by the exact fraction of ``num_rows`` with a lower value.

    Only the threshold for each score is needed, so the input rows are never sorted, and at most
    ``NUM_SCORE_LEVELS`` values per measure are collected to the driver.
    """
    unpivot_exprs = (
        {"measure": quote_literal(name), "value": f"cast({expr} AS {WIDE_MONEY_TYPE})"}
        for name, expr in measures.items()
    )
    value_counts = (
        df.selectExpr(explode_rows_sql(unpivot_exprs))
        .groupBy("measure", "value")
        .count()
    )
    log_bucket = floor(signum("value") * log1p(F.abs("value")) * _BUCKETS_PER_LOG_UNIT)
    ranked = OrderedGroups(["measure"], ["value"], "piece").before(
        value_counts.withColumn("piece", log_bucket), lower=running_sum(col("count"))
    )
    score = F.expr(f"int(1 + lower * {NUM_SCORE_LEVELS} div {max(num_rows, 1)})").alias(
        "score"
    )
    thresholds = (
        ranked.groupBy("measure", score).agg(F.min("value").alias("value")).collect()
    )

    def build_score_column(name: str) -> Column:
        score_exprs = [
            f"if({measures[name]} >= {row.value:f}, {row.score}, 1)"
            for row in thresholds
            if row.measure == name
        ]
        return F.expr(f"array_max(array({', '.join(['1', *score_exprs])}))")

    return df.withColumns({name: build_score_column(name) for name in measures})


def compute_rfm_scores(orders: DataFrame) -> DataFrame:
    """Score each buyer's recency, frequency and spend relative to all other buyers; 5 is best."""
    buyers, num_buyers = compute_rfm_metrics(orders)
    measures = {
        "recency_score": "-recency_days",
        "frequency_score": "order_count",
        "spend_score": "spend",
    }
    return add_rank_scores(buyers, num_buyers, measures)


def compute_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by first-purchase month and loyalty tier."""
    sales = filter_completed_orders(orders).dropna(subset=["customer_id", "order_ts"])
    active_months = sales.groupBy("customer_id").agg(
        collect_set(month_start(col("order_ts"))).alias("months")
    )
    activity = active_months.join(customers, "customer_id", "left").select(
        array_min("months").alias("cohort_month"),
        "loyalty_tier",
        explode("months").alias("month"),
    )
    months_since = (
        (year("month") - year("cohort_month")) * 12
        + month("month")
        - month("cohort_month")
    )
    cohort_keys = ["cohort_month", "loyalty_tier"]
    counts = activity.groupBy(*cohort_keys, months_since.alias("months_since")).agg(
        row_count().alias("active_customers")
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    with_cohort_size = counts.withColumn(
        "cohort_size", F.max("active_customers").over(Window.partitionBy(*cohort_keys))
    )
    return with_cohort_size.withColumn(
        "retention", safe_divide(col("active_customers"), col("cohort_size"))
    )


def gold_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report RFM scores to identify high-value customers and those at risk of churn."""
    return compute_rfm_scores(
        read_current(
            spark, data_dir, ORDERS, "customer_id", "order_ts", "status", "total_amount"
        )
    )


def gold_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer retention by first-purchase month and loyalty tier."""
    return compute_cohort_retention(
        read_current(spark, data_dir, ORDERS, "customer_id", "order_ts", "status"),
        read_current(spark, data_dir, CUSTOMERS, "loyalty_tier"),
    )
