"""Joins that tolerate skewed keys.

None of these joins uses a broadcast hint. Spark broadcasts a side only if its size is under the
session's threshold, and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    equal_null,
    explode,
    expr,
    lit,
    make_ym_interval,
    pmod,
    sequence,
    trunc,
    xxhash64,
)

from tillhouse.functions.aggregates import row_count, total
from tillhouse.functions.conditions import quote_identifier
from tillhouse.operators.frames import repartition_for_fan_out
from tillhouse.workspace import materialize_with_metrics

BLOCK_ROWS = 1_000


def lookup_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension with few rows per key. Null keys never match.

    AQE splits a skewed join only if both sides come directly from a shuffle and nothing downstream
    relies on their partitioning. A side that was just deduplicated on the join key would keep its
    partitioning and disable this optimization; comparing the keys as binary prevents that.
    """
    aliases = _join_key_aliases(keys)
    conditions = [
        expr(
            f"binary(string({quote_identifier(key)})) = binary(string({quote_identifier(alias)}))"
        )
        for key, alias in aliases.items()
    ]
    return fact_df.join(dimension_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def flag_matched_keys(
    fact_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str,
    flag_col: str,
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true where ``foreign_key`` matches a ``parent_key``. Never duplicates rows."""
    parent_keys_df = (
        parent_df.select(col(parent_key).alias(foreign_key))
        .distinct()
        .withColumn(flag_col, lit(True))
    )
    return lookup_join(fact_df, parent_keys_df, foreign_key).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def null_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on grouping keys with null-safe equality, so null keys match each other."""
    aliases = _join_key_aliases(keys)
    conditions = [equal_null(key, alias) for key, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_periods(
    df: DataFrame, date_col: str, periods_df: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Join each row to every period that contains its date. Both bounds are inclusive.

    Periods are exploded to one row per month they overlap, which turns the range join into an equi-join.
    """
    months = sequence(
        trunc(start_col, "month"),
        trunc(end_col, "month"),
        make_ym_interval(months=lit(1)),
    )
    monthly_df = periods_df.filter(col(start_col) <= col(end_col)).withColumn(
        "_month", explode(months)
    )
    joined_df = df.withColumn("_month", trunc(date_col, "month")).join(
        monthly_df, "_month"
    )
    return joined_df.filter(col(date_col).between(col(start_col), col(end_col))).drop(
        "_month"
    )


def generate_pairs_by_block(
    df: DataFrame, keys: Sequence[str], member_col: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Generate the member pairs ``first`` < ``second`` within each group, for callers that need every pair.

    Each group is split into blocks of about ``block_rows`` rows and each pair of blocks gets its own join
    key, which distributes a large group's work across the cluster. Members must be unique within their group.
    """
    sizes_df = (
        df.groupBy(*keys).agg(row_count().alias("_size")).filter(col("_size") > 1)
    )
    members_df = lookup_join(df.select(*keys, member_col), sizes_df, keys, "inner")
    members_df, metrics = materialize_with_metrics(
        members_df, "grouped-members", comparisons=total("_size")
    )
    num_blocks = ceil(col("_size") / block_rows)
    replicated_df = members_df.select(
        *keys,
        member_col,
        pmod(xxhash64(member_col), num_blocks).alias("_own"),
        explode(sequence(lit(0), num_blocks - 1)).alias("_other"),
    )
    first_df = replicated_df.withColumnsRenamed(
        {member_col: "first", "_own": "_first_block", "_other": "_second_block"}
    )
    second_df = replicated_df.withColumnsRenamed(
        {member_col: "second", "_own": "_second_block", "_other": "_first_block"}
    )
    block_keys = [*keys, "_first_block", "_second_block"]
    pairs_df = repartition_for_fan_out(
        first_df, block_keys, metrics["comparisons"]
    ).join(second_df, block_keys)
    return pairs_df.filter(col("first") < col("second")).select(
        *keys, "first", "second"
    )


def _join_key_aliases(keys: str | Sequence[str]) -> dict[str, str]:
    return {key: f"_other_{key}" for key in ([keys] if isinstance(keys, str) else keys)}
