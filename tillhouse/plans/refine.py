"""Build Silver and Gold tables, data quality reports and model outputs from the Bronze layer.

Each job deduplicates its Bronze inputs to their latest records once, builds its output tables
concurrently, overwrites each one atomically, and returns the table names with their row counts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse import catalog
from tillhouse.analytics.baskets import find_frequent_itemsets, find_product_pairs
from tillhouse.analytics.identity import build_identity_clusters, find_fuzzy_matches
from tillhouse.gold.customers import compute_cohort_retention, compute_rfm_scores
from tillhouse.gold.products import (
    build_sales_cube,
    compute_sales_trend,
    compute_supplier_margins,
    get_top_products,
)
from tillhouse.gold.reach import build_daily_customer_sketches
from tillhouse.gold.stores import compute_daily_store_sales, compute_sales_by_rainfall
from tillhouse.gold.takings import compute_payment_mix, compute_promotion_results
from tillhouse.models.anomalies import score_anomalies
from tillhouse.models.demand import forecast_demand
from tillhouse.models.recommendations import recommend
from tillhouse.models.returns import score_return_risk
from tillhouse.models.segments import segment_customers
from tillhouse.operators.frames import literal_frame
from tillhouse.operators.keys import find_missing_parent_keys
from tillhouse.operators.latest import get_latest_records
from tillhouse.operators.rules import evaluate_rules
from tillhouse.plans.layers import build_silver, build_store_report
from tillhouse.quality.profiles import flag_daily_volumes, profile_columns
from tillhouse.quality.reconciliation import (
    audit_promotions,
    find_duplicate_charges,
    find_order_total_mismatches,
    compute_order_settlements,
)
from tillhouse.schema import Dataset
from tillhouse.silver.customers import publish_customers
from tillhouse.silver.master_data import publish_master_data, publish_products
from tillhouse.silver.orders import (
    publish_order_lines,
    publish_orders,
    build_status_periods,
)
from tillhouse.sinks.table import Table
from tillhouse.storage import Folder
from tillhouse.workspace import materialize, run_concurrently, materialization_scope

_KEYED_DATASETS = (*catalog.OPERATIONAL, *catalog.MASTER)


@materialization_scope()
def build_silver_and_gold(
    spark: SparkSession, bronze_dfs: Mapping[str, DataFrame], target: str
) -> DataFrame:
    """Overwrite the tables under ``<target>/silver`` and ``<target>/gold`` from the output of ``read_bronze``.

    ``silver/closed`` holds nine tables, including weather, with referential integrity enforced. The daily
    store report is built only from those. The other reports use the latest record of every order, even if
    Silver quarantines it, so that an error such as a misspelled channel doesn't understate revenue.
    """
    (
        customers_df,
        orders_df,
        order_items_df,
        payments_df,
        products_df,
        stores_df,
        promotions_df,
        suppliers_df,
    ) = _materialize_current_rows(spark, bronze_dfs, *_KEYED_DATASETS)
    silver_jobs = [
        partial(publish_master_data, spark, bronze_dfs, catalog.MASTER),
        partial(publish_products, bronze_dfs["products"], bronze_dfs["suppliers"]),
        partial(publish_customers, bronze_dfs["customers"]),
        partial(
            publish_orders, bronze_dfs["orders"], customers_df, stores_df, promotions_df
        ),
        partial(
            publish_order_lines,
            bronze_dfs["order_items"],
            orders_df,
            products_df,
            stores_df,
        ),
        lambda silver: build_silver(spark, bronze_dfs, f"{silver}/closed"),
    ]
    run_concurrently(spark, lambda job: job(f"{target}/silver"), silver_jobs)
    builders = {
        "silver/order_status_history": partial(
            build_status_periods, bronze_dfs["orders"]
        ),
        "gold/daily_store_report": partial(
            build_store_report, spark, f"{target}/silver/closed"
        ),
        "gold/daily_store_sales": partial(compute_daily_store_sales, orders_df),
        "gold/sales_by_rain": partial(
            compute_sales_by_rainfall, orders_df, bronze_dfs["weather_sample"]
        ),
        "gold/sales_cube": partial(
            build_sales_cube, order_items_df, orders_df, products_df, stores_df
        ),
        "gold/top_products": partial(get_top_products, order_items_df, orders_df),
        "gold/sales_trend": partial(compute_sales_trend, order_items_df, orders_df),
        "gold/supplier_margins": partial(
            compute_supplier_margins,
            suppliers_df,
            products_df,
            order_items_df,
            orders_df,
        ),
        "gold/customer_value": partial(compute_rfm_scores, orders_df),
        "gold/cohort_retention": partial(
            compute_cohort_retention, orders_df, customers_df
        ),
        "gold/customer_sketches": partial(
            build_daily_customer_sketches, bronze_dfs["orders"]
        ),
        "gold/promotion_results": partial(
            compute_promotion_results, promotions_df, orders_df
        ),
        "gold/payment_mix": partial(compute_payment_mix, payments_df, orders_df),
    }
    _build_tables(spark, builders, target)
    return list_tables(
        spark, target, "silver", "silver/quarantine", "silver/closed", "gold"
    )


@materialization_scope()
def build_quality_reports(
    spark: SparkSession, bronze_dfs: Mapping[str, DataFrame], target: str
) -> DataFrame:
    """Overwrite the reports under ``<target>/quality`` from the output of ``read_bronze``. Findings never fail the job."""
    datasets = (
        catalog.ORDERS,
        catalog.ORDER_ITEMS,
        catalog.PAYMENTS,
        catalog.PRODUCTS,
        catalog.PROMOTIONS,
    )
    orders_df, order_items_df, payments_df, products_df, promotions_df = (
        _materialize_current_rows(spark, bronze_dfs, *datasets)
    )
    builders = {
        "constraints": partial(
            evaluate_rules, bronze_dfs, catalog.OPERATIONAL, catalog.FOREIGN_KEYS
        ),
        "unknown_keys": partial(
            find_missing_parent_keys, bronze_dfs, catalog.CROSS_SOURCE_KEYS
        ),
        "column_profile": partial(profile_columns, spark, bronze_dfs),
        "daily_volumes": partial(flag_daily_volumes, bronze_dfs["orders"]),
        "order_total_gaps": partial(
            find_order_total_mismatches, orders_df, order_items_df
        ),
        "settlements": partial(compute_order_settlements, orders_df, payments_df),
        "double_charges": partial(find_duplicate_charges, payments_df),
        "promotion_verdicts": partial(
            audit_promotions, orders_df, order_items_df, products_df, promotions_df
        ),
    }
    _build_tables(spark, builders, f"{target}/quality")
    return list_tables(spark, target, "quality")


@materialization_scope()
def train_models(
    spark: SparkSession, bronze_dfs: Mapping[str, DataFrame], target: str, cutoff: date
) -> DataFrame:
    """Overwrite ``<target>/models`` from the output of ``read_bronze``. Predictive models train on data up to ``cutoff``."""
    customers_df, orders_df, order_items_df, payments_df, products_df = (
        _materialize_current_rows(
            spark, bronze_dfs, *catalog.OPERATIONAL, catalog.PRODUCTS
        )
    )
    builders = {
        "product_pairs": partial(find_product_pairs, order_items_df),
        "product_bundles": partial(find_frequent_itemsets, order_items_df),
        "identity_clusters": partial(build_identity_clusters, bronze_dfs["customers"]),
        "near_matches": partial(find_fuzzy_matches, customers_df),
        "demand_forecast": partial(
            forecast_demand, bronze_dfs["orders"], bronze_dfs["weather_sample"], cutoff
        ),
        "return_risk": partial(
            score_return_risk, orders_df, order_items_df, products_df, cutoff
        ),
        "segments": partial(segment_customers, orders_df),
        "suggestions": partial(recommend, orders_df, order_items_df, cutoff),
        "anomalies": partial(score_anomalies, orders_df, order_items_df, payments_df),
    }
    _build_tables(spark, builders, f"{target}/models")
    return list_tables(spark, target, "models")


def list_tables(spark: SparkSession, target: str, *layers: str) -> DataFrame:
    """List the tables in the given ``layers`` under ``target``, with the row count of each table's last write."""
    table_names = [
        f"{layer}/{name}"
        for layer in layers
        for name in Folder(spark, f"{target}/{layer}").names()
    ]
    versions = {
        name: Table(spark, f"{target}/{name}").current() for name in table_names
    }
    row_counts = [
        (name, version.rows_written) for name, version in versions.items() if version
    ]
    return literal_frame(spark, row_counts, "table_name string, row_count bigint")


def _materialize_current_rows(
    spark: SparkSession, bronze_dfs: Mapping[str, DataFrame], *datasets: Dataset
) -> list[DataFrame]:
    return run_concurrently(
        spark,
        lambda dataset: materialize(
            get_latest_records(bronze_dfs[dataset.name], dataset), dataset.name
        ),
        datasets,
    )


def _build_tables(
    spark: SparkSession,
    builders: Mapping[str, Callable[[], DataFrame]],
    output_dir: str,
) -> None:
    run_concurrently(
        spark,
        lambda name: Table(spark, f"{output_dir}/{name}").replace(builders[name]()),
        builders,
    )
