"""Product recommendations based on families (clusters) of products bought by the same customers.

Implicit-feedback ALS learns item factors from all purchases, and k-means clusters them into families.
Scores combine a customer's purchase frequency in a family with each product's popularity within it.
The ranking within a family is the same for all customers, so the exact top N can be computed in time
linear in the number of purchases, without scoring every customer against the full catalog.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    to_date,
    transform,
)

from tillhouse.catalog import ORDER_ITEMS, ORDERS
from tillhouse.functions.aggregates import zero_if_null, row_count, total
from tillhouse.functions.times import date_literal
from tillhouse.gold.facts import filter_completed_orders, join_product_lines
from tillhouse.models.training import DEFAULT_CUTOFF
from tillhouse.operators.frames import (
    repartition_for_fan_out,
    with_column_evaluated_once,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.latest import get_top_n_per_key
from tillhouse.operators.ordered import add_row_numbers
from tillhouse.sources.inputs import read_current
from tillhouse.workspace import materialize, materialize_with_metrics, run_concurrently

_PURCHASE_KEY = ["customer_id", "product_id"]
_ALS_SETTINGS = {
    "implicitPrefs": True,
    "rank": 16,
    "alpha": 4.0,
    "regParam": 0.3,
    "maxIter": 5,
    "seed": 1,
}
_FAMILY_COUNT_FACTOR = 2.5
_PURCHASES_PER_BLOCK = 2_000_000
_RANKS_PER_ROW = 1_000
# Number of best sellers per family used to prune candidates. Affects performance only, never the result.
_TOP_PRODUCT_COUNT = 64


def get_distinct_purchases(
    orders: DataFrame, lines: DataFrame, cutoff: date
) -> DataFrame:
    """Return distinct customer-product pairs from completed orders placed before ``cutoff``."""
    sales = (
        filter_completed_orders(orders)
        .select("order_id", "customer_id", "order_ts")
        .dropna()
    )
    sales = sales.filter(to_date("order_ts") < date_literal(cutoff))
    return join_product_lines(lines, sales).select(*_PURCHASE_KEY).distinct()


def assign_product_families(
    purchases: DataFrame, purchase_count: int, families: int | None = None
) -> DataFrame:
    """Return each product's buyer count (``buyers``), overall popularity rank (``place``) and ``family``.

    By default, the number of families scales with the square root of the product count.
    """

    def index_by_frequency(key: str) -> tuple[DataFrame, dict]:
        counts = purchases.groupBy(key).count()
        return materialize_with_metrics(
            add_row_numbers(counts, [desc("count"), key], "number"), f"numbered-{key}"
        )

    (customers, _), (products, metrics) = run_concurrently(
        purchases.sparkSession, index_by_frequency, _PURCHASE_KEY
    )
    products = products.withColumnsRenamed({"count": "buyers", "number": "place"})
    ratings = lookup_join(
        lookup_join(purchases, customers, "customer_id"), products, "product_id"
    )
    ratings = ratings.withColumn("rating", lit(1.0))
    num_blocks = max(2, purchase_count // _PURCHASES_PER_BLOCK)
    als = ALS(userCol="number", itemCol="place", **_ALS_SETTINGS).setNumBlocks(
        num_blocks
    )
    item_factors = (
        als.fit(ratings)
        .itemFactors.select("id", array_to_vector("features"))
        .toDF("place", "taste")
    )
    normalized_factors = Normalizer(inputCol="taste", outputCol="features").transform(
        item_factors
    )
    num_clusters = max(
        2, families or math.ceil(_FAMILY_COUNT_FACTOR * math.sqrt(metrics["rows"]))
    )
    # Only the row solver handles having fewer distinct products than clusters.
    kmeans = KMeans(
        k=num_clusters,
        maxIter=6,
        initMode="random",
        solver="row",
        seed=1,
        predictionCol="family",
    )
    model = kmeans.fit(normalized_factors)
    return products.join(
        model.transform(normalized_factors).select("place", "family"), "place"
    )


def recommend(
    orders: DataFrame,
    lines: DataFrame,
    cutoff: date = DEFAULT_CUTOFF,
    count: int = 10,
    families: int | None = None,
    prior_purchases: float = 10.0,
) -> DataFrame:
    """Return each customer's top ``count`` ranked recommendations among products only other customers have bought."""
    purchases, metrics = materialize_with_metrics(
        get_distinct_purchases(orders, lines, cutoff), "purchases"
    )
    if not metrics["rows"]:
        return purchases.select(
            "customer_id", lit(1).alias("suggestion_rank"), "product_id"
        )
    products = materialize(
        assign_product_families(purchases, metrics["rows"], families),
        "product-families",
    )
    return rank_unpurchased_products(
        purchases, metrics["rows"], products, count, prior_purchases
    )


def rank_unpurchased_products(
    purchases: DataFrame,
    purchase_count: int,
    products: DataFrame,
    count: int,
    prior_purchases: float,
) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products, given the output of ``assign_product_families``.

    The score is the product's share of its family's purchases times the customer's purchases in that
    family, plus its share of all purchases times ``prior_purchases``. For a customer with n purchases in
    a family, the best unpurchased products are among its top n + ``count``; the same holds for the full
    catalog. Candidates that cannot reach the customer's top ``count`` are pruned.
    """
    ranked_products = materialize(
        add_row_numbers(products, ["family", "place"], "shelf"), "shelved-products"
    )
    family_stats = ranked_products.groupBy("family").agg(
        F.min("shelf").alias("first"),
        F.max("shelf").alias("last"),
        F.sum("buyers").alias("family_buyers"),
    )
    sorted_buyer_counts = sort_array(collect_list("buyers"), asc=False).alias("leading")
    family_top_counts = (
        get_top_n_per_key(
            ranked_products, ["family"], ["place"], _TOP_PRODUCT_COUNT, "rank"
        )
        .groupBy("family")
        .agg(sorted_buyer_counts)
    )
    family_stats = materialize(
        family_stats.join(family_top_counts, "family"), "families"
    )
    (global_top_counts,) = (
        ranked_products.filter(col("place") <= _TOP_PRODUCT_COUNT)
        .agg(sorted_buyer_counts)
        .first()
    )
    family_purchases = lookup_join(
        purchases, ranked_products.select("product_id", "family"), "product_id"
    )
    family_purchases = family_purchases.groupBy("customer_id", "family").agg(
        row_count().alias("bought")
    )
    ranges = _find_candidate_ranges(
        lookup_join(family_purchases, family_stats, "family"),
        global_top_counts,
        count,
        prior_purchases / purchase_count,
    )
    ranges, metrics = materialize_with_metrics(
        ranges, "ranges", offers=total(col("last") - col("first") + 1)
    )

    family_ranges = ranges.filter("pull IS NOT NULL")
    global_ranges = ranges.filter("pull IS NULL")
    candidates = _expand_candidate_ranges(
        family_ranges,
        ["customer_id", "pull"],
        ranked_products,
        "shelf",
        metrics["offers"],
    ).unionByName(
        _expand_candidate_ranges(
            global_ranges, ["customer_id"], ranked_products, "place", metrics["offers"]
        ),
        allowMissingColumns=True,
    )
    scored = candidates.withColumn(
        "score",
        col("buyers") * (zero_if_null("pull") + prior_purchases / purchase_count),
    )
    # Union purchases in as exclusion markers to avoid a separate anti-join.
    with_exclusions = scored.unionByName(
        purchases.withColumn("veto", lit(True)), allowMissingColumns=True
    )
    scores = with_exclusions.groupBy(*_PURCHASE_KEY).agg(
        F.max("score").alias("score"), F.count("veto").alias("vetoes")
    )
    order_by = [desc("score"), "product_id"]
    recommendations = get_top_n_per_key(
        scores.filter("vetoes = 0"), ["customer_id"], order_by, count, "suggestion_rank"
    )
    return recommendations.select("customer_id", "suggestion_rank", "product_id")


def _find_candidate_ranges(
    family_purchases: DataFrame,
    global_top_counts: Sequence[int],
    count: int,
    prior: float,
) -> DataFrame:
    """Return each customer's candidate rank ranges (``first`` to ``last``), per family and catalog-wide.

    The catalog-wide range has a null family affinity (``pull``). Given n purchases in a family, its i-th
    best unpurchased product scores at least as high as the product ranked n + i. The ``count``-th highest
    of these lower bounds is therefore a threshold that ``count`` unpurchased products meet. Each range is
    truncated where its best sellers (``leading``) score below the threshold, or kept in full if none do.
    """

    def build_range(
        first: Column,
        last: Column,
        num_purchased: Column,
        affinity: Column,
        top_counts: Column,
    ) -> Column:
        max_candidates = num_purchased.cast("int") + count
        scores = transform(
            F.slice(top_counts, 1, max_candidates),
            lambda buyer_count: buyer_count * (zero_if_null(affinity) + prior),
        )
        last = least(last, first + max_candidates - 1)
        fields = {
            "first": first,
            "last": last,
            "bought": num_purchased,
            "pull": affinity,
            "scores": scores,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    num_purchased = col("bought")
    null_affinity = lit(None).cast("double")
    family_range = build_range(
        col("first"),
        col("last"),
        num_purchased,
        num_purchased / col("family_buyers"),
        col("leading"),
    )
    customers = family_purchases.select(
        "customer_id", "bought", family_range.alias("familiar")
    ).groupBy("customer_id")
    customers = customers.agg(
        collect_list("familiar").alias("familiar"), F.sum("bought").alias("bought")
    )
    lower_bounds_sql = f"flatten(transform(familiar, one -> slice(one.scores, int(one.bought) + 1, {count})))"
    customers = customers.withColumn(
        "needed", expr(f"get(reverse(sort_array({lower_bounds_sql})), {count - 1})")
    )
    global_range = build_range(
        expr("1L"),
        num_purchased + count,
        num_purchased,
        null_affinity,
        lit(list(global_top_counts)).cast("array<bigint>"),
    )
    ranges = customers.select(
        "customer_id", "needed", inline(concat("familiar", array(global_range)))
    )
    first_below_threshold = expr(
        "nullif(array_position(transform(scores, score -> score < needed), true), 0)"
    )
    last = coalesce(col("first") + first_below_threshold - 2, "last")
    ranges = with_column_evaluated_once(ranges, "end", last).filter("first <= `end`")
    return ranges.selectExpr("customer_id", "pull", "first", "`end` AS last")


def _expand_candidate_ranges(
    ranges: DataFrame,
    keep_cols: Sequence[str],
    products: DataFrame,
    rank_col: str,
    candidate_count: int,
) -> DataFrame:
    """Explode ranges into the products with ``rank_col`` from ``first`` to ``last``, splitting long ranges across tasks."""
    chunks = ranges.withColumn(
        "start", explode(sequence("first", "last", lit(_RANKS_PER_ROW)))
    )
    ranks = explode(
        sequence("start", least(col("start") + _RANKS_PER_ROW - 1, "last"))
    ).alias(rank_col)
    candidates = repartition_for_fan_out(
        chunks, ["customer_id", "start"], candidate_count
    ).select(*keep_cols, ranks)
    return lookup_join(
        candidates, products.select(rank_col, "product_id", "buyers"), rank_col, "inner"
    ).drop(rank_col)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per customer, based on purchases before September."""
    return recommend(
        read_current(spark, data_dir, ORDERS, "customer_id", "order_ts", "status"),
        read_current(spark, data_dir, ORDER_ITEMS, "order_id", "product_id"),
    )
