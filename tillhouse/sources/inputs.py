"""Readers for the input folder, which holds one Parquet file or folder per table, named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse import catalog
from tillhouse.operators.latest import get_latest_records
from tillhouse.schema import Dataset

# Datasets delivered as files keep every column as a string until a job casts them.
_UNTYPED_DATASETS = (*catalog.MASTER, catalog.WEATHER_SAMPLE)
RESPONSE_LOG_SCHEMA = (
    "response_id bigint, run_id bigint, store_id string, start_date date, end_date date, "
    "requested_ts timestamp_ntz, http_status int, body string"
)
DELIVERED_FILES_SCHEMA = (
    "file_id bigint, delivery_id bigint, file_path string, file_format string, dataset string, "
    "received_ts timestamp_ntz, declared_rows array<struct<dataset: string, row_count: bigint>>, content binary"
)


def input_schema(dataset: Dataset) -> str:
    """Return the DDL schema of a dataset as stored in the input folder."""
    return dataset.text_ddl if dataset in _UNTYPED_DATASETS else dataset.ddl


def read_input(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read a dataset. The explicit schema avoids a schema inference job."""
    return spark.read.schema(input_schema(dataset)).parquet(
        f"{data_dir}/{dataset.table}.parquet"
    )


def read_current(
    spark: SparkSession, data_dir: str, dataset: Dataset, *columns: str
) -> DataFrame:
    """Read the latest record for each key. Pass the non-key ``columns`` needed to reduce the shuffle size."""
    return get_latest_records(read_input(spark, data_dir, dataset), dataset, *columns)


def read_input_list(
    spark: SparkSession, data_dir: str, *datasets: Dataset
) -> list[DataFrame]:
    """Read datasets into a list of DataFrames, in the order given."""
    return [read_input(spark, data_dir, dataset) for dataset in datasets]


def read_inputs(
    spark: SparkSession, data_dir: str, datasets: Iterable[Dataset]
) -> dict[str, DataFrame]:
    """Read datasets into a dict of DataFrames, keyed by dataset name."""
    return {dataset.name: read_input(spark, data_dir, dataset) for dataset in datasets}


def read_master_deliveries(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    """Read the records from all dated deliveries of a master file, such as ``product_deliveries`` for products."""
    schema = f"record_id bigint, delivery_date date, {dataset.text_ddl}"
    return spark.read.schema(schema).parquet(
        f"{data_dir}/{dataset.key.removesuffix('_id')}_deliveries.parquet"
    )


def read_response_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged weather service responses, one row per request."""
    return spark.read.schema(RESPONSE_LOG_SCHEMA).parquet(
        f"{data_dir}/weather_responses.parquet"
    )


def read_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the files delivered by branches, one row per file with its binary content."""
    return spark.read.schema(DELIVERED_FILES_SCHEMA).parquet(
        f"{data_dir}/source_files.parquet"
    )


def stream_input(
    spark: SparkSession, data_dir: str, dataset: Dataset, batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Stream a dataset's files in micro-batches of about ``batch_bytes``."""
    reader = spark.readStream.schema(input_schema(dataset)).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file stream source rejects a plain path to a single file, but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{dataset.table}.parquet}}")
