"""Helpers for tables that contain multiple deliveries, each of which assigns its IDs independently."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, to_json, xxhash64

from tillhouse.operators.frames import union_with_label
from tillhouse.operators.rules import CheckFailed
from tillhouse.schema import Dataset

SCOPE_COLUMNS = ("file_id", "delivery_id")


def get_scope_column(df: DataFrame) -> str | None:
    """Return the name of the column that identifies each row's delivery, or None if there isn't one."""
    return next((name for name in SCOPE_COLUMNS if name in df.columns), None)


def filter_by_delivery(df: DataFrame, delivery_id: int | None) -> DataFrame:
    """Filter to one delivery. A table without a scope column applies to all deliveries and is returned unchanged."""
    return (
        df.filter(col(get_scope_column(df)) == delivery_id)
        if delivery_id is not None and get_scope_column(df)
        else df
    )


def require_no_id_collisions(
    tables: Mapping[str, DataFrame],
    fact_datasets: Sequence[Dataset],
    master_datasets: Sequence[Dataset],
) -> None:
    """Raise ``CheckFailed`` if deduplicating by ID would merge records from different deliveries.

    Deliveries may share an ID in ``master_datasets`` as long as all rows with that ID are identical.
    """
    ids_by_dataset = {}
    for dataset in (*fact_datasets, *master_datasets):
        if scope_col := get_scope_column(tables[dataset.name]):
            fingerprint = (
                xxhash64(to_json(struct(*dataset.columns)))
                if dataset in master_datasets
                else col(scope_col)
            )
            ids_by_dataset[dataset.name] = (
                tables[dataset.name]
                .select(dataset.key, scope_col, fingerprint)
                .toDF("id", "scope", "content")
            )
    if not ids_by_dataset:
        return
    has_collision = expr(
        "min(scope) != max(scope) AND min(content) != max(content) AS shared"
    )
    flagged_df = (
        union_with_label(ids_by_dataset, "dataset")
        .dropna()
        .groupBy("dataset", "id")
        .agg(has_collision)
    )
    if collision := flagged_df.filter("shared").first():
        raise CheckFailed(
            f"Several deliveries have their own {collision.dataset} {collision.id!r}, and they would be merged. "
            "Take one delivery at a time, or consolidate the workbooks."
        )
