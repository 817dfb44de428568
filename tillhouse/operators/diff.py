"""Change detection between two full snapshots of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct, when

from tillhouse.functions.conditions import (
    all_matching_labels,
    first_matching_label,
    quote_identifier,
)


def diff_snapshots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return each changed key with its ``change_type``, ``changed_columns`` (updates only) and old and new rows.

    Both snapshots must have the same columns and one row per non-null key. Values are compared with null-safe equality.
    """
    value_cols = [column for column in old.columns if column != key]
    changed_cols = all_matching_labels(
        {
            name: f"old.{quote_identifier(name)} IS DISTINCT FROM new.{quote_identifier(name)}"
            for name in value_cols
        }
    )
    change_conditions = {
        "insert": "old IS NULL",
        "delete": "new IS NULL",
        "update": "changed_columns IS NOT NULL",
    }
    return (
        old.select(key, struct(*value_cols).alias("old"))
        .join(new.select(key, struct(*value_cols).alias("new")), key, "full")
        .withColumn(
            "changed_columns",
            when(expr("old IS NOT NULL AND new IS NOT NULL"), changed_cols),
        )
        .select(
            key,
            first_matching_label(change_conditions).alias("change_type"),
            "changed_columns",
            "old",
            "new",
        )
        .dropna(subset="change_type")
    )
