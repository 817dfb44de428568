"""Stateless event streams: raw ingestion into Bronze, and validation into clean and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.catalog import (
    CURRENCY,
    EVENT_DELIVERIES,
    ITEM_ADDED,
    ITEM_REMOVED,
    PRODUCTS,
    STORES,
)
from tillhouse.functions.conditions import first_matching_label
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.latest import get_latest_records
from tillhouse.operators.rows import STREAMING, add_lineage
from tillhouse.schema import Dataset
from tillhouse.sinks.exports import publish_all
from tillhouse.sinks.table import Table
from tillhouse.sources.csv import stream_csv
from tillhouse.sources.inputs import read_input_list, stream_input
from tillhouse.streaming.runner import append_batch_idempotent, start_stream
from tillhouse.workspace import make_scratch_path


def stream_csv_to_bronze(
    source_dir: str,
    bronze: Table,
    dataset: Dataset = EVENT_DELIVERIES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append raw records from the CSV files (with headers) arriving in ``source_dir`` exactly once, adding lineage."""
    records = add_lineage(
        stream_csv(bronze.spark, source_dir, dataset),
        STREAMING,
        col("_metadata.file_path"),
    )
    return start_stream(
        records,
        bronze.path,
        lambda batch, batch_id: append_batch_idempotent(bronze, batch, batch_id),
        trigger_interval,
    )


def validate_events(
    events: DataFrame, categories: DataFrame, regions: DataFrame
) -> DataFrame:
    """Add each event's ``category``, ``region`` and ``verdict``. Both dimensions must have one row per id."""
    enriched = lookup_join(events, regions.withColumn("_store", lit(True)), "store_id")
    enriched = lookup_join(
        enriched, categories.withColumn("_product", lit(True)), "product_id"
    )
    rejection_rules = {
        "missing_field": "event_id IS NULL OR event_ts IS NULL OR order_id IS NULL",
        "bad_type": f"(event_type IN ('{ITEM_ADDED}', '{ITEM_REMOVED}')) IS NOT TRUE",
        "bad_value": f"(quantity > 0 AND unit_price >= 0 AND currency_code = '{CURRENCY}') IS NOT TRUE",
        "unknown_store": "_store IS NULL",
        "unknown_product": "_product IS NULL",
    }
    return enriched.withColumn(
        "verdict", first_matching_label(rejection_rules, "ok")
    ).drop("_store", "_product")


def route_events(
    events: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    target: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append valid events to ``<target>/clean`` and all others to ``<target>/quarantine``.

    The product and store dimensions are snapshotted under ``target`` when the stream starts, to avoid
    deduplicating them in every batch.
    """
    spark = events.sparkSession
    dimensions = {
        f"{target}/categories": get_latest_records(products, PRODUCTS, "category"),
        f"{target}/regions": get_latest_records(stores, STORES, "region"),
    }
    categories, regions = publish_all(spark, dimensions)
    clean_table = Table(
        spark, f"{target}/clean", partition="if(verdict = 'ok', 'clean', 'bad')"
    )
    quarantine_table = Table(spark, f"{target}/quarantine")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        validated = validate_events(batch, categories, regions)
        staged = clean_table.stage(validated, bad=count_if(col("verdict") != "ok"))
        invalid_count = staged.metrics["bad"]
        append_batch_idempotent(
            quarantine_table,
            clean_table.read_staged(
                staged.part({"bad"}, invalid_count, validated.columns)
            ),
            batch_id,
        )
        append_batch_idempotent(
            clean_table,
            staged.part({"clean"}, staged.rows - invalid_count, validated.columns),
            batch_id,
        )

    return start_stream(events, target, process_batch, trigger_interval)


def stream_validate_enrich(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream all events through validation and return both the clean and the quarantined rows."""
    events = stream_input(spark, data_dir, EVENT_DELIVERIES)
    target = target or make_scratch_path(spark, "validated-events")
    route_events(
        events, *read_input_list(spark, data_dir, PRODUCTS, STORES), target
    ).awaitTermination()
    validated = (
        Table(spark, f"{target}/clean")
        .read()
        .unionByName(Table(spark, f"{target}/quarantine").read())
    )
    return validated.select(
        "event_id",
        "received_ts",
        "store_id",
        "product_id",
        "region",
        "category",
        "verdict",
    )
