"""Consolidate branch workbooks into one set of tables and build a chain-wide sales report.

Branches assign IDs independently, so the same ID in two workbooks refers to different records. Every
table therefore starts with ``branch_id``, the workbook's ``file_id``, and every key includes it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, to_date, trunc

from tillhouse import catalog
from tillhouse.functions.aggregates import sum_money, row_count, total
from tillhouse.gold.facts import filter_completed_orders
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.load import check_records, judge_deliveries
from tillhouse.plans.split import check_sheets, read_required_sheet_rows
from tillhouse.schema import Dataset
from tillhouse.sinks.exports import publish, publish_all
from tillhouse.sources.csv import map_fields_to_columns, cast_records
from tillhouse.sources.workbooks import normalise_date_cells
from tillhouse.workspace import materialize, materialization_scope

BRANCH_COLUMN = "branch_id"


@materialization_scope()
def consolidate(
    files_df: DataFrame, target: str, sheet_rows_df: DataFrame | None = None
) -> DataFrame:
    """Overwrite the tables under ``target`` with the accepted workbooks' data, and return the saved ``chain_sales`` table.

    A workbook is accepted if its sheets and row counts are valid and its operational sheets pass all
    type, rule and key checks. ``<target>/branches`` records the ``cause`` of each rejection. Callers that
    have already parsed the workbooks can pass the output of ``read_required_sheet_rows`` as ``sheet_rows_df``.
    """
    sheet_rows_df = materialize(
        read_required_sheet_rows(files_df) if sheet_rows_df is None else sheet_rows_df,
        "workbook-rows",
        by="sheet_name",
    )
    typed_dfs = {
        dataset.name: _cast_sheet(sheet_rows_df, dataset)
        for dataset in catalog.CSV_DATASETS
    }
    branches_df = publish(
        _validate_branches(files_df, sheet_rows_df, typed_dfs), f"{target}/branches"
    )
    accepted_df = branches_df.filter("cause IS NULL").select(BRANCH_COLUMN)
    dfs_by_path = {
        f"{target}/{dataset.name}": lookup_join(
            typed_dfs[dataset.name], accepted_df, BRANCH_COLUMN, "left_semi"
        ).select(BRANCH_COLUMN, *dataset.columns)
        for dataset in catalog.CSV_DATASETS
    }
    _, orders_df, order_items_df, _, products_df = publish_all(
        files_df.sparkSession, dfs_by_path
    )
    return publish(
        aggregate_chain_sales(order_items_df, orders_df, products_df),
        f"{target}/chain_sales",
    )


def aggregate_chain_sales(
    order_items_df: DataFrame, orders_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Aggregate completed orders by month and category into branch, customer and order counts, units and revenue."""
    order_month = trunc(to_date("order_ts"), "month").alias("order_month")
    completed_df = filter_completed_orders(orders_df).select(
        BRANCH_COLUMN, "order_id", "customer_id", order_month
    )
    categories_df = products_df.groupBy(BRANCH_COLUMN, "product_id").agg(
        F.max("category").alias("category")
    )
    sales_df = lookup_join(
        lookup_join(order_items_df, completed_df, [BRANCH_COLUMN, "order_id"], "inner"),
        categories_df,
        [BRANCH_COLUMN, "product_id"],
    )
    customer_sales_df = sales_df.groupBy(
        "order_month", "category", BRANCH_COLUMN, "customer_id"
    ).agg(
        count_distinct("order_id").alias("orders"),
        total("quantity").alias("units"),
        sum_money("line_total").alias("revenue"),
    )
    return customer_sales_df.groupBy("order_month", "category").agg(
        count_distinct(BRANCH_COLUMN).alias("branch_count"),
        row_count().alias("customer_count"),
        total("orders").alias("order_count"),
        total("units").alias("units"),
        sum_money("revenue").alias("revenue"),
    )


def _cast_sheet(sheet_rows_df: DataFrame, dataset: Dataset) -> DataFrame:
    records_df = sheet_rows_df.filter(
        (col("sheet_name") == dataset.name) & (col("row_no") > 1)
    )
    text_df = map_fields_to_columns(
        records_df.selectExpr(f"file_id AS {BRANCH_COLUMN}", "cells AS fields"), dataset
    ).drop("fields")
    return cast_records(normalise_date_cells(text_df, dataset), dataset)


def _validate_branches(
    files_df: DataFrame, sheet_rows_df: DataFrame, typed_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    sheet_checks_df = check_sheets(
        files_df, sheet_rows_df, catalog.SOURCE_GROUPS
    ).selectExpr(
        f"file_id AS {BRANCH_COLUMN}",
        "sheet_name AS dataset",
        "nullif(sheet_status, 'ok') AS sheet_fault",
    )
    load_results_df = judge_deliveries(
        check_records(typed_dfs, catalog.OPERATIONAL), sheet_checks_df, BRANCH_COLUMN
    )
    results_by_branch = sheet_checks_df.unionByName(
        load_results_df, allowMissingColumns=True
    ).groupBy(BRANCH_COLUMN)
    causes_df = results_by_branch.agg(
        expr(
            "coalesce(min(dataset || ': ' || sheet_fault), min(dataset || ': ' || cause)) AS cause"
        )
    )
    return causes_df.join(
        files_df.selectExpr(f"file_id AS {BRANCH_COLUMN}", "file_path"), BRANCH_COLUMN
    )
