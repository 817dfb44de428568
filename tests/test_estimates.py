"""Test that approximate aggregates stay within their documented error bounds."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import desc

from tests.support.compare import run_sql
from tillhouse.gold.reach import approx_customer_reach
from tillhouse.gold.sql import EXACT_CUSTOMER_REACH
from tillhouse.quality import estimates


def read_column_values(data_dir, table, column):
    return pq.read_table(f"{data_dir}/{table}.parquet")[column].to_pylist()


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_key_counts_are_within_tolerance(spark, data_dir):
    rows = estimates.approx_key_counts(spark, data_dir).collect()
    assert len(rows) == 15
    for row in rows:
        values = read_column_values(data_dir, row.table_name, row.column_name)
        assert (row.row_count, row.null_count) == (len(values), values.count(None))
        assert is_close(row.distinct_estimate, len(set(values) - {None}))


def test_distinct_estimate_ignores_duplicates_and_row_order(spark):
    def collect_estimates(df):
        return [
            row.distinct_estimate
            for row in estimates.estimate_distinct(df, df.columns).collect()
        ]

    columns = "string(id) AS many", "id % 900 AS few", "'' AS blank", "NULL AS none"
    original_df = spark.range(0, 60_000, 1, 1).selectExpr(*columns)
    duplicated_df = (
        original_df.union(original_df).repartition(5).sortWithinPartitions(desc("many"))
    )
    original_counts = collect_estimates(original_df)
    duplicated_counts = collect_estimates(duplicated_df)
    assert original_counts == duplicated_counts and original_counts[2:] == [1, 0]


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    amounts_by_product = defaultdict(list)
    for product, amount in zip(
        *(
            read_column_values(data_dir, "order_items", name)
            for name in ("product_id", "line_total")
        )
    ):
        if amount is not None:
            amounts_by_product[product].append(amount)
    rows = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert len(rows) == len(amounts_by_product)
    for row in rows:
        amounts = amounts_by_product[row.product_id]
        assert (row.value_count, row.min_total, row.max_total) == (
            len(amounts),
            min(amounts),
            max(amounts),
        )
        for name, probability in estimates.QUANTILES.items():
            assert row[name] in amounts
            assert (
                sum(value < row[name] for value in amounts)
                <= (probability + 0.01) * len(amounts) + 1
            )
            assert (
                sum(value <= row[name] for value in amounts)
                >= (probability - 0.01) * len(amounts) - 1
            )


def test_approx_hot_keys_are_within_tolerance(spark, data_dir):
    rows = estimates.approx_hot_keys(spark, data_dir).collect()
    for dataset, columns in estimates.HOT_KEY_COLUMNS:
        for column in columns:
            counts = Counter(
                value
                for value in read_column_values(data_dir, dataset.table, column)
                if value is not None
            )
            non_null_count = counts.total()
            hot_keys = {
                row.key_value: row
                for row in rows
                if (row.table_name, row.column_name) == (dataset.table, column)
            }
            assert {
                value
                for value, count in counts.items()
                if count >= 0.01 * non_null_count
            } <= set(hot_keys)
            for value, row in hot_keys.items():
                assert row.value_count == non_null_count
                assert (
                    abs(row.estimated_rows - counts[value])
                    <= 0.005 * non_null_count
                    <= counts[value]
                )


def test_approx_customer_reach_is_within_tolerance(spark, data_dir):
    approx = {
        tuple(row[:2]): row[2:]
        for row in approx_customer_reach(spark, data_dir).collect()
    }
    exact = {row[:2]: row[2:] for row in run_sql(data_dir, EXACT_CUSTOMER_REACH)[1]}
    assert approx.keys() == exact.keys()
    assert all(all(map(is_close, approx[key], exact[key])) for key in exact)
