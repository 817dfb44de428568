"""Tests that operators replacing windows, self-joins and loops match a naive implementation, even on skewed keys."""

import random
from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.sessions import override_spark_conf
from tillhouse.operators import itemsets, ordered
from tillhouse.operators.components import connected_components
from tillhouse.operators.diff import diff_snapshots
from tillhouse.operators.frames import literal_frame
from tillhouse.operators.itemsets import frequent_sets, build_baskets
from tillhouse.operators.joins import join_periods, generate_pairs_by_block
from tillhouse.storage import Folder
from tillhouse.workspace import get_shared_dir

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_running_aggregates_span_partitions_of_skewed_group(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", f"k{i % 40}"]), i, rng.choice([None, *range(50)]))
        for i in range(300)
    ]

    def add_running_aggregates(df, series):
        value = col("value")
        df = series.before(
            df, total=ordered.running_sum(value), top=ordered.running_max(value)
        )
        return series.after(df, least=ordered.running_min(value))

    def compute_expected_row(key, position, value):
        preceding = [
            v for k, pos, v in rows if k == key and pos < position and v is not None
        ]
        following = [
            v for k, pos, v in rows if k == key and pos > position and v is not None
        ]
        return (
            key,
            position,
            value,
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )

    df = literal_frame(spark, rows, "key string, at int, value int")
    with override_spark_conf(spark, NO_COALESCE_CONF):
        actual = collect_rows(
            ordered.scan_groups(
                df, ["key"], ["at"], add_running_aggregates, large_group_rows=20
            )
        )
    assert_same_rows(actual, [compute_expected_row(*row) for row in rows])


def test_row_numbers_are_consecutive_across_partitions(spark):
    with override_spark_conf(spark, NO_COALESCE_CONF):
        numbered_rows = collect_rows(
            ordered.add_row_numbers(spark.range(200), [desc("id")], "place")
        )
    assert_same_rows(numbered_rows, [(value, 200 - value) for value in range(200)])


def test_connected_components_handles_long_chain_hub_and_random_edges(spark):
    rng = random.Random(2)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((299, spoke) for spoke in range(200, 260)),
        (500, 500),
        (7, None),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)] * 2
    roots = {node: node for edge in edges for node in edge if node is not None}
    for _ in roots:
        for src, dst in edges:
            if dst is not None:
                roots[src] = roots[dst] = min(roots[src], roots[dst])
    actual_df = connected_components(
        literal_frame(spark, edges, "a int, b int"), "a", "b"
    )
    assert_same_rows(
        actual_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_connected_components_keeps_only_last_materialized_edges(spark):
    materialized_dir = Folder(spark, f"{get_shared_dir(spark)}/tillhouse/copies")
    initial_count = len(materialized_dir.names("links-*"))
    actual_df = connected_components(
        spark.range(8).selectExpr("id AS a", "id + 1 AS b"), "a", "b"
    )
    assert len(materialized_dir.names("links-*")) == initial_count + 1
    assert_same_rows(actual_df, [(node, 0) for node in range(1, 9)])


@pytest.mark.parametrize("ordinary_rows", [1000, 5])
def test_frequent_sets_are_exact_regardless_of_large_basket_count(spark, ordinary_rows):
    rng = random.Random(3)
    item_lists = [
        rng.sample(range(12), rng.choice([1, 2, 3, 4, 5, 9])) for _ in range(45)
    ] + [list(range(60))]
    rows = [
        (f"b{i}", f"p{item:02d}")
        for i, items in enumerate(item_lists)
        for item in items
    ]
    df = literal_frame(
        spark,
        [*rows, *rows[:9], (None, "p01"), ("empty", None)],
        "basket_id string, product string",
    )
    baskets, basket_count = build_baskets(df, "basket_id", "product", ordinary_rows)
    assert basket_count == len(item_lists)
    for size, actual_df in frequent_sets(baskets, support=4, largest=4).items():
        counts = Counter(
            itemset
            for items in item_lists
            for itemset in combinations(sorted(items), size)
        )
        expected = [
            ([f"p{item:02d}" for item in itemset], n)
            for itemset, n in counts.items()
            if n >= 4
        ]
        assert expected
        assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("ordinary_rows", [1000, 5])
def test_infrequent_items_are_pruned_without_changing_basket_count(
    spark, ordinary_rows
):
    rows = [
        (basket, item)
        for basket in range(3)
        for item in ("bread", "milk", *(f"{basket}-{i}" for i in range(9)))
    ]
    df = literal_frame(spark, [*rows, (3, "caviar")], "basket_id int, product string")
    baskets, basket_count = build_baskets(
        df, "basket_id", "product", ordinary_rows, support=3
    )
    assert basket_count == 4
    assert_same_rows(baskets.item_counts(), [("bread", 3), ("milk", 3)])
    assert_same_rows(baskets.frequent_pairs(3), [("bread", "milk", 3)])


def test_partition_count_scales_with_pair_count(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "_PAIRS_PER_TASK", 300, raising=False)
    baskets, _ = build_baskets(
        spark.range(1_000).selectExpr("id div 10 AS basket_id", "id"), "basket_id", "id"
    )
    for pairs_df in (baskets._ordinary_pairs(), baskets.frequent_pairs(1)):
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in pairs_df.select(spark_partition_id()).collect()
        )
        assert partition_sizes.total() == 4_500 and max(partition_sizes.values()) <= 900


def test_generate_pairs_by_block_emits_each_pair_once_per_group(spark):
    groups = {"hot": range(25), "pair": range(2), "alone": range(1)}
    df = literal_frame(
        spark,
        [(key, member) for key in groups for member in groups[key]],
        "key string, member int",
    )
    expected = [(key, *pair) for key in groups for pair in combinations(groups[key], 2)]
    assert_same_rows(
        generate_pairs_by_block(df, ["key"], "member", block_rows=4), expected
    )


def test_join_periods_matches_every_period_containing_the_date(spark):
    days = [
        date(2025, 12, 31),
        date(2026, 1, 31),
        date(2026, 2, 28),
        date(2026, 3, 1),
        date(2026, 3, 31),
    ]
    periods = [(start, end) for start in days for end in days]
    actual_df = join_periods(
        literal_frame(spark, [(day,) for day in (*days, None)], "day date"),
        "day",
        literal_frame(spark, [*periods, (None, days[0])], "first date, last date"),
        "first",
        "last",
    )
    assert_same_rows(
        actual_df,
        [
            (day, start, end)
            for day in days
            for start, end in periods
            if start <= day <= end
        ],
    )


def test_diff_snapshots_uses_null_safe_comparison(spark):
    schema = "id int, a string, b int"
    old_df = literal_frame(
        spark, [(1, "x", None), (2, None, 1), (3, None, None), (5, "x", 1)], schema
    )
    new_df = literal_frame(
        spark, [(1, "x", None), (2, "", None), (4, None, None), (5, "x ", 1)], schema
    )
    actual_df = diff_snapshots(old_df, new_df, "id").select(
        "id", "change_type", "changed_columns"
    )
    assert_same_rows(
        actual_df,
        [
            (2, "update", "a,b"),
            (3, "delete", None),
            (4, "insert", None),
            (5, "update", "a"),
        ],
    )
