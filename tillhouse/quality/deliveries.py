"""Validate delivered text files before ingestion."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_distinct,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from tillhouse import catalog
from tillhouse.functions.aggregates import (
    zero_if_null,
    row_count,
    concat_sorted_distinct,
)
from tillhouse.functions.conditions import first_matching_label
from tillhouse.functions.csv_text import parse_csv_fields
from tillhouse.operators.frames import with_column_evaluated_once
from tillhouse.schema import Dataset
from tillhouse.sources import jsonl
from tillhouse.sources.csv import filter_csv_files, file_lines
from tillhouse.sources.files import declared_count, filter_by_format
from tillhouse.sources.inputs import read_delivered_files
from tillhouse.weather.records import GRAIN, RECORD_FIELDS

# Datasets that a delivery must contain, keyed by file format.
REQUIRED_DATASETS = {
    "csv": [dataset.name for dataset in catalog.CSV_DATASETS],
    "jsonl": [catalog.WEATHER],
}


def _parse_headers(files: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Return each CSV file's expected columns (``declared``), actual columns (``header``) and record count (``records``)."""
    declared_columns = coalesce(
        *[
            when(col("dataset") == dataset.name, lit(dataset.columns))
            for dataset in datasets
        ]
    )
    return with_column_evaluated_once(
        filter_csv_files(files, *datasets), "lines", file_lines()
    ).select(
        "file_id",
        "dataset",
        declared_columns.alias("declared"),
        coalesce(parse_csv_fields(get("lines", 0)), array()).alias("header"),
        greatest(size("lines") - 1, lit(0)).cast("bigint").alias("records"),
    )


def find_missing_header_columns(
    files: DataFrame, datasets: Sequence[Dataset]
) -> DataFrame:
    """Find declared columns missing from each CSV header. All records in the file count as affected."""
    missing_columns_sql = "explode(array_except(declared, header)) AS field_name"
    return _parse_headers(files, datasets).selectExpr(
        "file_id", missing_columns_sql, "records AS affected_records"
    )


def find_header_differences(files: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Compare each CSV header with the declared columns by position, classifying each mismatch in ``drift``."""
    drift_conditions = {
        "missing": "found_name IS NULL",
        "extra": "declared_name IS NULL",
        "moved": "array_contains(declared, found_name)",
        "respelt": "lower(trim(found_name)) = declared_name",
    }
    return (
        _parse_headers(files, datasets)
        .select("*", posexplode(arrays_zip("declared", "header")))
        .selectExpr(
            "*",
            "pos + 1 AS column_no",
            "col.declared AS declared_name",
            "col.header AS found_name",
        )
        .filter("declared_name IS DISTINCT FROM found_name")
        .withColumn("drift", first_matching_label(drift_conditions, "renamed"))
        .select(
            "file_id", "dataset", "column_no", "declared_name", "found_name", "drift"
        )
    )


def reconcile_deliveries(
    files: DataFrame, required_datasets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Reconcile declared and actual record counts for each delivery and required dataset."""
    csv_record_count = greatest(size(file_lines()) - 1, lit(0))
    text_files = filter_by_format(files, *required_datasets)
    record_counts = text_files.groupBy("delivery_id", "dataset").agg(
        F.max(declared_count(col("dataset"))).alias("expected"),
        F.sum(
            when(col("file_format") == "csv", csv_record_count).otherwise(
                jsonl.record_count()
            )
        ).alias("actual"),
    )
    required_names = coalesce(
        *[
            when(col("file_format") == file_format, lit(list(names)))
            for file_format, names in required_datasets.items()
        ]
    )
    expected_datasets = text_files.select(
        "delivery_id", explode(required_names).alias("dataset")
    ).distinct()
    failure_conditions = {
        "missing": "actual IS NULL",
        "undeclared": "expected IS NULL",
        "short": "actual < expected",
        "surplus": "actual > expected",
    }
    report = expected_datasets.join(
        record_counts, ["delivery_id", "dataset"], "left"
    ).withColumn("result", first_matching_label(failure_conditions, "ok"))
    return report.withColumn("passed", col("result") == "ok")


def profile_landings(files: DataFrame) -> DataFrame:
    """Profile each landed weather file's records, keys, stores, date range and sources, and flag whether it is ready to ingest."""
    landed_files = filter_by_format(files, "jsonl")
    lines = jsonl.parse_lines(
        jsonl.explode_jsonl_lines(landed_files, ["file_id"]),
        dict.fromkeys([*GRAIN, "source"], "string"),
    )
    is_record = col("is_record")
    line_counts = lines.groupBy("file_id", "is_record", *GRAIN, "source").agg(
        row_count().alias("lines")
    )
    profiles = line_counts.groupBy("file_id").agg(
        F.sum(when(is_record, col("lines"))).alias("record_count"),
        F.sum(when(~is_record, col("lines"))).alias("corrupt_lines"),
        count_distinct(when(is_record, struct(*GRAIN))).alias("unique_keys"),
        count_distinct("store_id").alias("store_count"),
        F.min("observed_date").alias("first_date"),
        F.max("observed_date").alias("last_date"),
        concat_sorted_distinct("source", ", ").alias("sources"),
    )
    counts = {
        name: zero_if_null(name)
        for name in ("record_count", "corrupt_lines", "unique_keys", "store_count")
    }
    all_profiles = (
        landed_files.select("file_id")
        .join(profiles, "file_id", "left")
        .withColumns(counts)
        .fillna({"sources": ""})
    )
    return all_profiles.selectExpr(
        "*",
        "record_count > 0 AND record_count = unique_keys AND corrupt_lines = 0 AS passed",
    )


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find required fields missing from CSV headers or individual JSON records."""
    files = read_delivered_files(spark, data_dir)
    missing_json_fields = jsonl.count_missing_fields(
        jsonl.explode_jsonl_lines(filter_by_format(files, "jsonl"), ["file_id"]),
        RECORD_FIELDS,
    )
    return find_missing_header_columns(files, catalog.CSV_DATASETS).unionByName(
        missing_json_fields
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in CSV headers. Loads map columns by position and would not catch it."""
    return find_header_differences(
        read_delivered_files(spark, data_dir), catalog.CSV_DATASETS
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every delivery contains its required datasets, each with exactly the declared row count."""
    return reconcile_deliveries(
        read_delivered_files(spark, data_dir), REQUIRED_DATASETS
    )


def landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each landed weather file to check that it is ready for ingestion."""
    return profile_landings(read_delivered_files(spark, data_dir))
