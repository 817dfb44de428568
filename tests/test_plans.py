"""Tests for physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.files import InboxBuilder, weather_line
from tests.support.sessions import get_executed_plan, override_spark_conf
from tillhouse.catalog import CUSTOMERS, OPERATIONAL, ORDERS, PROMOTIONS, STORES
from tillhouse.operators.frames import can_saturate_cluster
from tillhouse.operators.joins import flag_matched_keys, lookup_join
from tillhouse.operators.keys import find_orphans
from tillhouse.operators.latest import get_latest_records, get_max_row_per_key
from tillhouse.plans.incremental import read_landed_records
from tillhouse.plans.previews import orders_in_period
from tillhouse.quality.constraints import constraint_report
from tillhouse.silver.orders import validate_orders
from tillhouse.sources.inputs import read_delivered_files, read_input_list, read_input
from tillhouse.sources.jsonl import explode_jsonl_lines
from tillhouse.weather.records import unnest_parallel_arrays

# Disable broadcast joins and scale the skew thresholds down to test-sized data.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.mark.parametrize(
    "join",
    [
        lambda fact_df, dim_df: lookup_join(
            fact_df, get_max_row_per_key(dim_df, ["key"], ["version"]), "key"
        ),
        lambda fact_df, dim_df: flag_matched_keys(
            fact_df, "key", dim_df, "key", "known"
        )
        .groupBy("key", "known")
        .sum("id"),
        lambda fact_df, dim_df: find_orphans(fact_df, "key", dim_df, "key"),
    ],
)
@pytest.mark.parametrize("kind", ["string", "binary"])
def test_skew_join_applies_when_other_side_is_deduplicated(spark, join, kind):
    skewed_key_expr = f"{kind}(string(if(id % 3 = 0, 0, id))) AS key"
    fact_df = spark.range(60_000).selectExpr(
        skewed_key_expr, "xxhash64(id) % 1000000000 AS id"
    )
    dim_df = spark.range(50_000).selectExpr(
        f"{kind}(string(id)) AS key", "id AS version"
    )
    with override_spark_conf(spark, LARGE_TABLE_CONF):
        assert "skew=true" in get_executed_plan(join(fact_df, dim_df))


def test_get_latest_records_limits_rows_before_shuffle_and_prunes_columns(
    spark, sample_dir
):
    plan = get_executed_plan(
        get_latest_records(read_input(spark, sample_dir, ORDERS), ORDERS, "store_id")
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)
    assert "total_amount" not in plan


def test_constraint_report_uses_two_scans_per_table_and_one_shuffle(spark, sample_dir):
    plan = get_executed_plan(constraint_report(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (8, 1)


def test_period_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_executed_plan(orders_in_period(spark, sample_dir))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(order_ts", plan)


def test_payload_is_validated_and_parsed_once_without_shuffling_large_log(
    spark, sample_dir
):
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        plan = get_executed_plan(unnest_parallel_arrays(spark, sample_dir))
    assert sorted(re.findall(r"from_json\((\w+)", plan)) == ["ArrayType", "StructField"]
    assert "Exchange" not in plan


def test_large_file_is_split_across_partitions(spark):
    inbox = InboxBuilder()
    inbox.add_lines(*[weather_line(store_id=str(i)) for i in range(20_000)])
    with override_spark_conf(
        spark,
        {**LARGE_TABLE_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        partition_sizes = (
            explode_jsonl_lines(inbox.frame(spark), [])
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert max(line_count for _, line_count in partition_sizes) <= 6_000


def test_large_file_is_split_even_when_input_saturates_cluster(spark, target):
    inbox = InboxBuilder()
    inbox.add_lines(*[weather_line(store_id=str(i)) for i in range(20_000)])
    inbox.frame(spark).write.parquet(target)
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_spark_conf(spark, {**LARGE_TABLE_CONF, **split_conf}):
        files_df = spark.read.parquet(target)
        assert can_saturate_cluster(files_df)
        partition_sizes = (
            explode_jsonl_lines(files_df, [])
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert max(line_count for _, line_count in partition_sizes) <= 6_000


def test_files_are_filtered_before_exploding_lines(spark, sample_dir):
    plan = get_executed_plan(
        read_landed_records(
            read_delivered_files(spark, sample_dir), spark.range(200).toDF("file_id")
        )
    )
    assert plan.index("Generate") < plan.index("LeftSemi")


def test_validate_orders_scans_orders_once(spark, sample_dir):
    with override_spark_conf(spark, LARGE_TABLE_CONF):
        plan = get_executed_plan(
            validate_orders(
                *read_input_list(
                    spark, sample_dir, ORDERS, CUSTOMERS, STORES, PROMOTIONS
                )
            )
        )
    assert plan.count("FileScan") == 4 and plan.count("Exchange hashpartitioning") < 12
