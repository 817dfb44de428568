"""Tests that every row is published or quarantined, and that published rows satisfy the validation rules."""

import pytest

from tests.support.compare import assert_same_rows
from tillhouse import catalog
from tillhouse.catalog import (
    CUSTOMERS,
    FOREIGN_KEYS,
    OPERATIONAL,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
)
from tillhouse.silver.customers import publish_customers, standardise_customers
from tillhouse.silver.master_data import publish_master_data
from tillhouse.silver.orders import publish_order_lines, publish_orders
from tillhouse.sinks.table import Table
from tillhouse.sources.inputs import read_current, read_input_list, read_input


def assert_ids_valid_or_quarantined(output_dfs, input_df, key):
    """Assert that the outputs together hold one row per distinct ID, plus every row with a null ID."""
    input_ids = [row[key] for row in input_df.collect()]
    output_ids = [(row[key],) for df in output_dfs for row in df.collect()]
    assert_same_rows(
        output_ids,
        [(row_id,) for row_id in set(input_ids) - {None}]
        + [(None,)] * input_ids.count(None),
    )


def test_customers_are_published_or_quarantined_and_standardisation_is_idempotent(
    spark, awkward_dir, target
):
    customers_df = read_input(spark, awkward_dir, CUSTOMERS)
    result = publish_customers(customers_df, target)
    assert_ids_valid_or_quarantined(result, customers_df, "customer_id")
    assert_same_rows(standardise_customers(result.accepted), result.accepted)
    assert {"null_id", "join_date:not_null"} <= {
        row.reject_reason for row in result.rejected.collect()
    }


def test_rerun_overwrites_orders_and_quarantine_tables(spark, awkward_dir, target):
    orders_df, *dim_dfs = read_input_list(
        spark, awkward_dir, ORDERS, CUSTOMERS, STORES, catalog.PROMOTIONS
    )
    publish_orders(orders_df, *dim_dfs, target)
    online_df = orders_df.filter("channel = 'online'")
    publish_orders(online_df, *dim_dfs, target)
    output_dfs = [
        Table(spark, f"{target}/{name}").read()
        for name in ("orders", "quarantine/orders")
    ]
    assert_ids_valid_or_quarantined(output_dfs, online_df, "order_id")


def test_order_lines_with_null_id_or_missing_order_are_quarantined(
    spark, awkward_dir, target
):
    items_df = read_input(spark, awkward_dir, ORDER_ITEMS)
    lookup_dfs = [
        read_current(spark, awkward_dir, dataset)
        for dataset in (ORDERS, PRODUCTS, STORES)
    ]
    result = publish_order_lines(items_df, *lookup_dfs, target)
    assert_ids_valid_or_quarantined(result, items_df, "order_item_id")
    assert {row.reject_reason for row in result.rejected.collect()} == {
        "null_id",
        "no_order",
    }


def test_master_tables_match_publish_report(spark, awkward_dir, target):
    products_df = read_input(spark, awkward_dir, PRODUCTS)
    report = publish_master_data(
        spark, {"products": products_df}, [PRODUCTS], target
    ).collect()
    typed_df, rejected_df = (
        Table(spark, f"{target}/{name}").read()
        for name in ("products", "quarantine/products")
    )
    assert dict(typed_df.dtypes)["cost_price"] == "decimal(14,2)"
    assert_same_rows(
        typed_df.select("product_id"),
        [(row.row_id,) for row in report if row.rows_published],
    )
    assert rejected_df.count() == sum(row.rows_rejected for row in report) > 0
    assert rejected_df.drop("bad_columns").exceptAll(products_df).isEmpty()
