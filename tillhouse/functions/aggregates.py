"""Aggregate helpers for reporting: empty sums return 0 and undefined ratios return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    try_divide,
)

WIDE_MONEY_TYPE = "decimal(38,2)"


def row_count() -> Column:
    """Count the rows in a group."""
    return F.expr("count(1)")


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(value))


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, widening the decimal type to avoid overflow."""
    amount = col(amount) if isinstance(amount, str) else amount
    return total(amount.cast(WIDE_MONEY_TYPE))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def concat_sorted_distinct(value: Column | str, separator: str = ",") -> Column:
    """Concatenate a group's distinct non-null values in sorted order. Intended for low-cardinality labels."""
    return array_join(sort_array(collect_set(value)), separator)


def distinct_sketch_sql(expr: str) -> str:
    """Return SQL for a mergeable HyperLogLog sketch of the non-null values (0.8% standard error, at most 16 KB)."""
    # Hash the values first, because the sketch ignores empty strings.
    return f"hll_sketch_agg(if({expr} IS NULL, NULL, xxhash64({expr})), 14)"


def distinct_estimate_sql(expr: str) -> str:
    """Return SQL for the approximate count of distinct non-null values."""
    # A merged sketch is estimated from its registers alone, so the self-union makes the result order-independent.
    sketch = distinct_sketch_sql(expr)
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"
