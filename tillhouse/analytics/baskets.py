"""Market basket analysis. A basket is the set of distinct products in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.catalog import ORDER_ITEMS
from tillhouse.operators.frames import union_all
from tillhouse.operators.itemsets import frequent_sets, build_baskets
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.inputs import read_input


def find_product_pairs(items: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with confidence (a -> b) and lift."""
    baskets, basket_count = build_baskets(
        items, "order_id", "product_id", support=min_baskets
    )
    pairs = baskets.frequent_pairs(min_baskets).toDF(
        "product_a", "product_b", "pair_baskets"
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            baskets.item_counts().toDF(f"product_{side}", f"{side}_baskets"),
            f"product_{side}",
        )
    pair_count = col("pair_baskets").cast("double")
    support_product = col("a_baskets").cast("double") * col("b_baskets")
    return pairs.withColumns(
        {
            "confidence": pair_count / col("a_baskets"),
            "lift": pair_count * basket_count / support_product,
        }
    )


def find_frequent_itemsets(
    items: DataFrame, sizes: tuple[int, ...] = (3, 4), min_baskets: int = 20
) -> DataFrame:
    """Return all itemsets of the given sizes that occur in at least ``min_baskets`` baskets."""
    baskets, _ = build_baskets(items, "order_id", "product_id", support=min_baskets)
    itemsets_by_size = frequent_sets(baskets, min_baskets, max(sizes))
    return union_all(itemsets_by_size[size] for size in sizes).selectExpr(
        "array_join(items, ',') AS product_ids",
        "size(items) AS set_size",
        "baskets AS basket_count",
    )


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least five orders, as candidates for adjacent shelf placement."""
    return find_product_pairs(read_input(spark, data_dir, ORDER_ITEMS))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets of three or four products that occur in at least twenty orders, as candidates for bundle offers."""
    return find_frequent_itemsets(read_input(spark, data_dir, ORDER_ITEMS))
