"""Exact frequent itemset mining for baskets of any size.

Itemsets grow one item at a time, and only from itemsets that are already frequent: an itemset of size
n + 1 is a shared prefix plus a pair of final items. Every level therefore reduces to counting pairs.

Baskets within ``MAX_ORDINARY_BASKET_ROWS`` have their pairs enumerated directly, at a bounded cost per
row. Larger baskets are never collected into arrays and are mostly just probed: a pair that occurs in
``support`` baskets must occur in one that is not among the ``support - 1`` largest of either item
(prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Candidates are generated from the remaining
baskets, and the large ones add to their counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from tillhouse.functions.aggregates import row_count, total
from tillhouse.operators.frames import repartition_for_fan_out
from tillhouse.operators.joins import lookup_join, generate_pairs_by_block
from tillhouse.operators.latest import get_top_n_per_key
from tillhouse.workspace import materialize, materialize_with_metrics

MAX_ORDINARY_BASKET_ROWS = 512
_PAIRS_PER_TASK = 1_000_000
_BUCKETS_PER_TASK = 16


@dataclass(frozen=True)
class Baskets:
    """The items that can extend each ``prefix`` in each basket.

    ``ordinary`` has a sorted ``items`` array per row. ``large`` has one ``item`` per row, and is
    None if there are no large baskets. ``pair_count`` is the number of pairs in the ordinary baskets.
    """

    prefix: list[str]
    ordinary: DataFrame
    large: DataFrame | None
    pair_count: int

    def item_counts(self) -> DataFrame:
        """Count the ``baskets`` that contain each ``item``."""
        items_df = self.ordinary.select(explode("items").alias("item"))
        if self.large is not None:
            items_df = items_df.unionByName(self.large.select("item"))
        return items_df.groupBy("item").agg(row_count().alias("baskets"))

    def frequent_pairs(self, support: int) -> DataFrame:
        """Return the prefix columns, ``first`` < ``second`` and ``baskets`` count of each pair that meets ``support``."""
        pair = [*self.prefix, "first", "second"]
        if self.large is None:
            counts_df = _sum_pair_counts(
                self._ordinary_counts(pair), pair, self.pair_count
            )
        else:
            counts_df = self._count_with_large_baskets(pair, support)
        return counts_df.filter(col("baskets") >= support)

    def extended(self, frequent_df: DataFrame) -> Baskets:
        """Build the next level's input: each frequent pair's first item is appended to the prefix, and its second extends it."""
        prefix = [*self.prefix, f"item_{len(self.prefix) + 1}"]
        renames = {"first": prefix[-1], "second": "item"}
        matched_df = lookup_join(
            self._ordinary_pairs(),
            frequent_df,
            [*self.prefix, "first", "second"],
            "left_semi",
        )
        ordinary_df = _collect_basket_items(
            matched_df.withColumnsRenamed(renames), prefix
        ).filter(F.size("items") > 1)
        if self.large is None:
            return _stored(prefix, ordinary_df, None)
        candidates_df = lookup_join(
            frequent_df.drop("baskets"),
            self._large_as("first"),
            [*self.prefix, "first"],
            "inner",
        )
        large_df = self._holding(candidates_df, "second").withColumnsRenamed(renames)
        return _stored(prefix, ordinary_df, materialize(large_df, "large-baskets"))

    def _ordinary_pairs(self) -> DataFrame:
        """Generate all pairs in ordinary baskets, partitioned by hash bucket (``lot``) and scaled to the pair count."""
        num_partitions = max(
            self.ordinary.sparkSession.sparkContext.defaultParallelism,
            self.pair_count // _PAIRS_PER_TASK,
        )
        bucket = pmod(
            xxhash64(*self.prefix, "basket"), lit(num_partitions * _BUCKETS_PER_TASK)
        )
        bucketed_df = self.ordinary.withColumn("lot", bucket).repartition(
            num_partitions, "lot"
        )
        first_items_df = bucketed_df.select(
            "*", posexplode("items").alias("at", "first")
        )
        later_items = F.slice("items", col("at") + 2, F.size("items"))
        return first_items_df.select(
            *self.prefix, "basket", "lot", "first", explode(later_items).alias("second")
        )

    def _ordinary_counts(self, pair: list[str]) -> DataFrame:
        """Pre-aggregate each pair's ``baskets`` count per hash bucket, so a hot pair shuffles few rows to its task."""
        return (
            self._ordinary_pairs()
            .groupBy("lot", *pair)
            .agg(row_count().alias("baskets"))
            .drop("lot")
        )

    def _count_with_large_baskets(self, pair: list[str], support: int) -> DataFrame:
        """Return exact counts for all pairs that can reach ``support``.

        Each item is excluded from its ``support - 1`` largest baskets, and pairs are generated from the
        remaining rows. Pairs that could still reach ``support`` are then looked up in the excluded baskets.
        """
        basket_keys = [*self.prefix, "basket"]
        item_keys = [*self.prefix, "item"]
        sized_df = lookup_join(
            self.large,
            self.large.groupBy(*basket_keys).agg(row_count().alias("size")),
            basket_keys,
        )
        excluded_df = materialize(
            get_top_n_per_key(
                sized_df, item_keys, [desc("size"), "basket"], support - 1, "rank"
            ),
            "set-aside",
        )
        remaining_df = self.large.join(excluded_df, [*basket_keys, "item"], "left_anti")
        (remaining_pair_count,) = (
            remaining_df.groupBy(*basket_keys)
            .count()
            .agg(total(expr("count * (count - 1) div 2")))
            .first()
        )
        pairs_df = generate_pairs_by_block(remaining_df, basket_keys, "item").select(
            *pair, lit(1).alias("baskets")
        )
        counts_df = _sum_pair_counts(
            self._ordinary_counts(pair).unionByName(pairs_df),
            pair,
            self.pair_count + remaining_pair_count,
        )

        excluded_by_item_df = excluded_df.groupBy(*item_keys).agg(
            collect_list("basket").alias("aside")
        )
        for item_col in ("first", "second"):
            lookup_df = excluded_by_item_df.withColumnsRenamed(
                {"item": item_col, "aside": f"{item_col}_aside"}
            )
            counts_df = lookup_join(counts_df, lookup_df, [*self.prefix, item_col])
        unchecked_baskets = array_distinct(
            flatten(array_compact(array("first_aside", "second_aside")))
        )
        counts_df = counts_df.select(
            *pair, "baskets", unchecked_baskets.alias("unseen")
        )
        candidates_df = materialize(
            counts_df.filter(col("baskets") + F.size("unseen") >= support), "candidates"
        )
        probe_df = candidates_df.select(*pair, explode("unseen").alias("basket"))
        matched_df = self._holding(self._holding(probe_df, "first"), "second").select(
            *pair, lit(1).alias("baskets")
        )
        return (
            candidates_df.drop("unseen")
            .unionByName(matched_df)
            .groupBy(*pair)
            .agg(F.sum("baskets").alias("baskets"))
        )

    def _large_as(self, item_col: str) -> DataFrame:
        return self.large.withColumnRenamed("item", item_col)

    def _holding(self, probe_df: DataFrame, item_col: str) -> DataFrame:
        """Keep the rows of ``probe_df`` whose large basket contains the item in ``item_col``."""
        return lookup_join(
            probe_df,
            self._large_as(item_col),
            [*self.prefix, "basket", item_col],
            "left_semi",
        )


def build_baskets(
    rows: DataFrame,
    basket: str,
    item: str,
    max_ordinary_rows: int = MAX_ORDINARY_BASKET_ROWS,
    support: int = 1,
) -> tuple[Baskets, int]:
    """Return the distinct non-null items of each non-null basket, and the number of such baskets.

    Items with fewer than ``support`` rows cannot be in a frequent itemset, so they are pruned before pair generation.
    """
    items_df = rows.select(
        col(basket).alias("basket"), col(item).alias("item")
    ).dropna()
    sizes_df = items_df.groupBy("basket").agg(
        (row_count() > max_ordinary_rows).alias("is_large")
    )
    basket_count, large_count = sizes_df.agg(row_count(), count_if("is_large")).first()
    if support > 1:
        frequent_items_df = (
            items_df.groupBy("item")
            .agg(row_count().alias("rows"))
            .filter(col("rows") >= support)
        )
        items_df = lookup_join(
            items_df,
            materialize(frequent_items_df.select("item"), "common-items"),
            "item",
            "left_semi",
        )
    large_df = None
    if large_count:
        large_ids_df = materialize(sizes_df.filter("is_large"), "large-basket-names")
        # A basket may be large because of duplicate rows. Deduplicate so they aren't all shuffled to one task.
        items_df = items_df.distinct()
        large_df = materialize(
            lookup_join(items_df, large_ids_df, "basket", "left_semi"), "large-baskets"
        )
        items_df = lookup_join(items_df, large_ids_df, "basket", "left_anti")
    return _stored([], _collect_basket_items(items_df, []), large_df), basket_count


def frequent_sets(baskets: Baskets, support: int, largest: int) -> dict[int, DataFrame]:
    """For each itemset size from 2 to ``largest``, return the sorted ``items`` found in at least ``support`` ``baskets``."""
    itemsets_by_size = {}
    for size in range(2, largest + 1):
        pairs_df = baskets.frequent_pairs(support)
        items = array(*baskets.prefix, "first", "second").alias("items")
        if size < largest:
            pairs_df = materialize(pairs_df, "frequent-sets")
            baskets = baskets.extended(pairs_df)
        itemsets_by_size[size] = pairs_df.select(items, "baskets")
    return itemsets_by_size


def _stored(
    prefix: list[str], ordinary_df: DataFrame, large_df: DataFrame | None
) -> Baskets:
    pair_count = total(expr("bigint(size(items)) * (size(items) - 1) div 2"))
    ordinary_df, metrics = materialize_with_metrics(
        ordinary_df, "baskets", pairs=pair_count
    )
    return Baskets(prefix, ordinary_df, large_df, metrics["pairs"])


def _sum_pair_counts(counts: DataFrame, pair: list[str], pair_count: int) -> DataFrame:
    """Sum the ``baskets`` counts per pair. Most pairs occur once, so a task's memory grows with its input row count."""
    return (
        repartition_for_fan_out(counts, pair, pair_count, _PAIRS_PER_TASK)
        .groupBy(*pair)
        .agg(total("baskets").alias("baskets"))
    )


def _collect_basket_items(members: DataFrame, prefix: list[str]) -> DataFrame:
    return members.groupBy(*prefix, "basket").agg(
        sort_array(collect_set("item")).alias("items")
    )
