"""SCD Type 2 history of master data, built from dated deliveries.

A delivery is a full snapshot of a master file. It is effective from its date until the next delivery.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lit,
    max_by,
    struct,
)

from tillhouse.catalog import PRODUCTS, STORES
from tillhouse.functions.text import trim_to_null
from tillhouse.functions.times import date_literal
from tillhouse.operators.latest import get_max_row_per_key
from tillhouse.operators.rows import cast_to_declared_types
from tillhouse.operators.rules import CheckFailed
from tillhouse.schema import Dataset
from tillhouse.sinks.table import Table
from tillhouse.sources.inputs import read_master_deliveries
from tillhouse.workspace import make_scratch_path, run_concurrently

APPLIED_DELIVERIES_KEY = "applied_deliveries"
_LATEST = "latest"


def get_delivery_records(
    deliveries: DataFrame, dataset: Dataset, *columns: str
) -> DataFrame:
    """Return the last record per ``delivery_date`` and key, trimmed and cast. ``columns`` defaults to all columns."""
    column_exprs = {
        name: trim_to_null(name) for name in dataset.columns
    } | cast_to_declared_types(dataset)
    output_columns = ["delivery_date", dataset.key, *(columns or dataset.columns[1:])]
    records = (
        deliveries.withColumns(column_exprs)
        .dropna(subset=dataset.key)
        .select("record_id", *output_columns)
    )
    return get_max_row_per_key(
        records, ["delivery_date", dataset.key], ["record_id"]
    ).drop("record_id")


def get_delivery_dates(deliveries: DataFrame) -> list[date]:
    """Return the sorted distinct delivery dates. Safe to collect, as there is at most one per calendar day."""
    return sorted(
        row.delivery_date
        for row in deliveries.select("delivery_date").distinct().collect()
    )


def effective_delivery_date(dates: Sequence[date], as_of_date: Column) -> Column:
    """Return the latest delivery date on or before ``as_of_date``, or null if there is none."""
    return array_max(
        F.filter(
            _to_date_array(dates), lambda delivery_date: delivery_date <= as_of_date
        )
    )


def history_table(spark: SparkSession, path: str) -> Table:
    """Return the history table, partitioned by ``is_latest`` so deliveries never read or rewrite earlier periods."""
    return Table(spark, path, partition=f"if(is_latest, '{_LATEST}', 'earlier')")


def apply_deliveries(history: Table, batch: DataFrame, dataset: Dataset) -> None:
    """Apply a batch of complete deliveries to the history, reading only each key's latest period.

    A period spans consecutive deliveries that contain a key with unchanged attributes. ``valid_to`` is
    exclusive, and null for open periods. Already applied deliveries are skipped; an unapplied delivery
    older than the last applied one raises ``CheckFailed``.
    """
    applied = history.bookmark(APPLIED_DELIVERIES_KEY, [])
    dates = [day for day in get_delivery_dates(batch) if str(day) not in applied]
    if dates and applied and str(dates[0]) < applied[-1]:
        raise CheckFailed(
            f"The {dataset.name} of {dates[0]} came after those of {applied[-1]} had been applied"
        )
    if history.exists() and not dates:
        return
    records = get_delivery_records(
        batch.filter(array_contains(_to_date_array(dates), col("delivery_date"))),
        dataset,
    )
    next_date = array_min(
        F.filter(
            _to_date_array(dates),
            lambda delivery_date: delivery_date > col("valid_from"),
        )
    )
    periods = records.withColumnRenamed("delivery_date", "valid_from")
    periods = periods.withColumns({"valid_to": next_date, "period_no": lit(1)})
    if history.exists():
        latest = history.read(partitions=[_LATEST]).drop("is_latest")
        periods = periods.unionByName(
            latest.withColumn("valid_to", coalesce("valid_to", date_literal(dates[0])))
        )
    history.append(
        _merge_adjacent_periods(periods, dataset),
        replacing=[_LATEST],
        **{APPLIED_DELIVERIES_KEY: [*applied, *map(str, dates)]},
    )


def backfill_history(
    history: Table, deliveries: DataFrame, dataset: Dataset, batches: int = 2
) -> None:
    """Apply all deliveries in date order, split into ``batches`` commits so a failure loses at most one batch."""
    dates = get_delivery_dates(deliveries)
    for batch_dates in list(
        batched(dates, max(1, math.ceil(len(dates) / batches)))
    ) or [()]:
        apply_deliveries(
            history,
            deliveries.filter(
                col("delivery_date").isin([*map(date_literal, batch_dates)])
            ),
            dataset,
        )


def _merge_adjacent_periods(periods: DataFrame, dataset: Dataset) -> DataFrame:
    """Merge each key's adjacent periods with equal attributes. Expects at most one period per key and delivery."""
    key, *attributes = dataset.columns
    key_window = Window.partitionBy(key)
    ordered_window = key_window.orderBy("valid_from")
    values = struct(*attributes)
    is_continuation = (lag("valid_to").over(ordered_window) == col("valid_from")) & (
        lag(values).over(ordered_window) == values
    )
    flagged = periods.withColumn("starts", ~is_continuation.eqNullSafe(True))
    period_no = (
        F.max("period_no").over(key_window)
        - 1
        + count_if("starts").over(ordered_window)
    )
    merged = flagged.withColumn("period_no", period_no.cast("int")).groupBy(
        key, "period_no", *attributes
    )
    merged = merged.agg(
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", "valid_from").alias("valid_to"),
    )
    return merged.withColumn(
        "is_latest", col("period_no") == F.max("period_no").over(key_window)
    )


def _to_date_array(dates: Sequence[date]) -> Column:
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"array({date_literals})").cast("array<date>")


def master_data_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the validity periods of all products and stores, for point-in-time attribute lookups."""
    target, entities = target or make_scratch_path(spark, "master-history"), {
        "product": PRODUCTS,
        "store": STORES,
    }

    def build_entity_history(entity: str) -> DataFrame:
        dataset = entities[entity]
        history = history_table(spark, f"{target}/{dataset.name}")
        backfill_history(
            history, read_master_deliveries(spark, data_dir, dataset), dataset
        )
        key_exprs = f"'{entity}' AS entity", f"{dataset.key} AS entity_id", "period_no"
        validity_exprs = "valid_from", "valid_to", "valid_to IS NULL AS is_current"
        return history.read().selectExpr(
            *key_exprs, *validity_exprs, *dataset.columns[1:]
        )

    products, stores = run_concurrently(spark, build_entity_history, entities)
    return products.unionByName(stores, allowMissingColumns=True)
