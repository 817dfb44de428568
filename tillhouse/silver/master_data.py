"""Build typed master data tables, deduplicated by id, from the raw all-string files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, least, lit

from tillhouse import catalog
from tillhouse.functions.aggregates import row_count
from tillhouse.functions.conditions import all_matching_labels, any_of, quote_identifier
from tillhouse.functions.text import trim_to_null
from tillhouse.operators.frames import union_with_label
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.latest import get_latest_records
from tillhouse.operators.rows import cast_to_declared_types, cast_failure_conditions
from tillhouse.schema import Dataset
from tillhouse.sinks.exports import publish_all
from tillhouse.sources.inputs import read_input_list, read_inputs
from tillhouse.workspace import make_scratch_path


def _rejection_conditions(dataset: Dataset) -> dict[str, str]:
    """Map each validated column to the condition that rejects a raw row: a blank id or a failed cast."""
    return {
        dataset.key: f"(trim({quote_identifier(dataset.key)}) != '') IS NOT TRUE",
        **cast_failure_conditions(dataset, blanks_pass=True),
    }


def filter_valid_master_rows(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the rows that have an id and no cast failures."""
    return raw_df.filter(f"NOT {any_of(_rejection_conditions(dataset).values())}")


def clean_master_rows(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Trim and cast the valid rows, then deduplicate by id, keeping the row with the highest precedence."""
    column_exprs = {
        name: trim_to_null(name) for name in dataset.columns
    } | cast_to_declared_types(dataset)
    return get_latest_records(
        filter_valid_master_rows(raw_df, dataset).withColumns(column_exprs), dataset
    )


def get_rejected_master_rows(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the rows that ``clean_master_rows`` rejects, with their original values and a ``bad_columns`` column."""
    return raw_df.withColumn(
        "bad_columns", all_matching_labels(_rejection_conditions(dataset))
    ).dropna(subset="bad_columns")


def count_row_outcomes(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count the rejected, superseded and published rows per id, and list the columns that failed validation."""
    conditions = _rejection_conditions(dataset)
    flags_df = raw_df.select(
        trim_to_null(dataset.key), *map(expr, conditions.values())
    ).toDF("row_id", *conditions)
    rejected_count = expr(f"count_if({any_of(map(quote_identifier, conditions))})")
    published_count = least(row_count() - rejected_count, lit(1))
    return flags_df.groupBy("row_id").agg(
        row_count().alias("rows_in"),
        rejected_count.alias("rows_rejected"),
        (row_count() - rejected_count - published_count).alias("rows_superseded"),
        published_count.alias("rows_published"),
        all_matching_labels(
            {name: f"bool_or({quote_identifier(name)})" for name in conditions}
        ).alias("bad_columns"),
    )


def publish_master_data(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    datasets: Sequence[Dataset],
    target: str,
) -> DataFrame:
    """Overwrite the typed and quarantine tables under ``target``, and return outcome counts for all input rows."""
    outputs = {}
    for dataset in datasets:
        outputs[f"{target}/{dataset.name}"] = clean_master_rows(
            tables[dataset.name], dataset
        )
        outputs[f"{target}/quarantine/{dataset.name}"] = get_rejected_master_rows(
            tables[dataset.name], dataset
        )
    publish_all(spark, outputs)
    return union_with_label(
        {
            dataset.name: count_row_outcomes(tables[dataset.name], dataset)
            for dataset in datasets
        },
        "table_name",
    )


def publish_products(
    products: DataFrame, suppliers: DataFrame, target: str
) -> DataFrame:
    """Overwrite and return the product dimension, enriched with unit margin and supplier details."""
    supplier_lookup = clean_master_rows(suppliers, catalog.SUPPLIERS).select(
        "supplier_id", "supplier_name", "lead_time_days"
    )
    joined_df = lookup_join(
        clean_master_rows(products, catalog.PRODUCTS),
        supplier_lookup.withColumn("found", lit(True)),
        "supplier_id",
    )
    dimension_df = joined_df.select(
        "product_id",
        "product_name",
        "category",
        "cost_price",
        "list_price",
        (col("list_price") - col("cost_price")).alias("unit_margin"),
        "active_flag",
        *supplier_lookup.columns,
        col("found").isNotNull().alias("supplier_known"),
    )
    rejected_df = get_rejected_master_rows(products, catalog.PRODUCTS)
    outputs = {
        f"{target}/product_dimension": dimension_df,
        f"{target}/quarantine/product_dimension": rejected_df,
    }
    return publish_all(products.sparkSession, outputs)[0]


def silver_master_data(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the four master tables and return row outcome counts per id."""
    tables = read_inputs(spark, data_dir, catalog.MASTER)
    return publish_master_data(
        spark, tables, catalog.MASTER, target or make_scratch_path(spark, "silver")
    )


def silver_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish and return the typed products, each with its supplier and its unit margin."""
    products, suppliers = read_input_list(
        spark, data_dir, catalog.PRODUCTS, catalog.SUPPLIERS
    )
    return publish_products(
        products, suppliers, target or make_scratch_path(spark, "silver")
    )
