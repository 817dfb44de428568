"""Running aggregates over groups too large for one task.

A window function sorts each group in a single task. This module splits a group into consecutive range
buckets, runs the window within each bucket, and combines the results using one summary row per bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from tillhouse.functions.aggregates import zero_if_null, row_count
from tillhouse.operators.frames import literal_frame
from tillhouse.operators.joins import null_safe_join, lookup_join
from tillhouse.workspace import materialize, materialize_with_metrics

LARGE_GROUP_ROWS = 1_000
PIECE = "_piece"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over ``value`` and the function that combines two of its partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_max(value: Column) -> RunningAggregate:
    """Return a running maximum that is null for an empty window."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Return a running minimum that is null for an empty window."""
    return RunningAggregate(value, F.min, least)


def running_sum(value: Column) -> RunningAggregate:
    """Return a running sum that is 0 for an empty window."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zero_if_null(left) + zero_if_null(right)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """The grouping keys and sort order for running aggregates.

    ``piece`` names a bucket column that is non-decreasing in the sort order; without one, each group
    is a single bucket. The sort order must have no ties.
    """

    keys: Sequence[str]
    order: Sequence[str]
    piece: str | None = None

    def before(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add aggregates over the rows preceding each row in its group."""
        return self._scan(df, asc, aggregates)

    def after(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add aggregates over the rows following each row in its group."""
        return self._scan(df, desc, aggregates)

    def _scan(
        self,
        df: DataFrame,
        direction: Callable[[str], Column],
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        bucket_keys = [*self.keys, self.piece] if self.piece else self.keys
        row_window = Window.partitionBy(*bucket_keys).orderBy(
            *map(direction, self.order)
        )
        row_window = row_window.rowsBetween(Window.unboundedPreceding, -1)
        if self.piece:
            bucket_window = Window.partitionBy(*self.keys).orderBy(
                direction(self.piece)
            )
            bucket_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
            partials_df = df.groupBy(*bucket_keys).agg(
                *[
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
            cumulative_df = partials_df.withColumns(
                {
                    name: agg.aggregate(col(name)).over(bucket_window)
                    for name, agg in aggregates.items()
                }
            )
            df = null_safe_join(df, cumulative_df, bucket_keys)
        else:
            df = df.withColumns({name: lit(None) for name in aggregates})
        return df.withColumns(
            {
                name: agg.combine(col(name), agg.aggregate(agg.value).over(row_window))
                for name, agg in aggregates.items()
            }
        )


def assign_range_buckets(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition by ``order_by`` into buckets of about equal size, numbered in the ``PIECE`` column.

    The range bounds come from sampling, so the result is materialized to keep the assignment stable.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(PIECE, spark_partition_id()),
        "pieces",
    )


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scan_fn: Callable[[DataFrame, OrderedGroups], DataFrame],
    counted: DataFrame | None = None,
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Apply ``scan_fn`` to mostly small groups, incurring the cost of range bucketing only for the large ones.

    The keys must not be null. If ``df`` is expensive to compute, pass ``counted`` to detect large groups
    from it instead. It must have at least as many rows per key, e.g. the input to a deduplication.
    """
    counted = df if counted is None else counted
    sizes_df = (
        counted.dropna(subset=list(keys)).groupBy(*keys).agg(row_count().alias("_size"))
    )
    large_keys_df, metrics = materialize_with_metrics(
        sizes_df.filter(col("_size") > large_group_rows).select(*keys), "large-groups"
    )
    if not metrics["rows"]:
        return scan_fn(df, OrderedGroups(keys, order_by))
    bucketed_df = assign_range_buckets(
        lookup_join(df, large_keys_df, keys, "left_semi"), *keys, *order_by
    )
    small_groups_df = scan_fn(
        lookup_join(df, large_keys_df, keys, "left_anti"), OrderedGroups(keys, order_by)
    )
    return small_groups_df.unionByName(
        scan_fn(bucketed_df, OrderedGroups(keys, order_by, PIECE)).drop(PIECE)
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number ordered by ``order_by``. Only one count per shuffle partition is collected."""
    bucketed_df = assign_range_buckets(df, *order_by)
    bucket_sizes = dict(sorted(bucketed_df.groupBy(PIECE).count().collect()))
    offsets = zip(bucket_sizes, accumulate(bucket_sizes.values(), initial=0))
    with_offsets_df = bucketed_df.join(
        literal_frame(df.sparkSession, offsets, f"{PIECE} int, _offset bigint"), PIECE
    )
    row_number = F.row_number().over(Window.partitionBy(PIECE).orderBy(*order_by))
    return with_offsets_df.withColumn(output_col, col("_offset") + row_number).drop(
        PIECE, "_offset"
    )
