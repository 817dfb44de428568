"""Read CSV with a header row, from paths or from the binary content of delivered files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, min_by

from tillhouse.formats import CSV_OPTIONS
from tillhouse.functions.aggregates import row_count
from tillhouse.functions.conditions import (
    all_matching_labels,
    first_matching_label,
    quote_identifier,
)
from tillhouse.functions.csv_text import parse_csv_fields, split_csv_records
from tillhouse.operators.rows import cast_to_declared_types
from tillhouse.operators.rules import CheckFailed
from tillhouse.schema import Dataset
from tillhouse.sources.files import explode_lines, file_text, filter_by_format
from tillhouse.workspace import materialize_with_metrics

ERROR_COLUMN = "_problem"
CORRUPT_RECORD_COLUMN = "_malformed"


def read_csv(
    spark: SparkSession, path: str | list[str], multi_line: bool = True
) -> DataFrame:
    """Read CSV with a header row, keeping every column as a string.

    Disable ``multi_line`` if no field contains a line break, so that Spark can split large files.
    """
    return spark.read.options(**{**CSV_OPTIONS, "multiLine": multi_line}).csv(path)


def stream_csv(
    spark: SparkSession, folder: str, dataset: Dataset, batch_files: int = 10_000
) -> DataFrame:
    """Stream CSV files with a header row from a folder, using the dataset's declared schema.

    Values that fail to parse become null, and the raw record is kept in ``CORRUPT_RECORD_COLUMN``.
    """
    options = {
        **CSV_OPTIONS,
        "maxFilesPerTrigger": batch_files,
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    return (
        spark.readStream.schema(f"{dataset.ddl}, {CORRUPT_RECORD_COLUMN} string")
        .options(**options)
        .csv(folder)
    )


def read_csv_records(
    spark: SparkSession,
    path: str | list[str],
    dataset: Dataset,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV with a header row, map fields to columns by position and apply ``cast_records``."""
    options = {
        **CSV_OPTIONS,
        "multiLine": multi_line,
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    raw_df = (
        spark.read.options(**options)
        .schema(f"{dataset.text_ddl}, {CORRUPT_RECORD_COLUMN} string")
        .csv(path)
    )
    return cast_records(raw_df, dataset, f"{CORRUPT_RECORD_COLUMN} IS NOT NULL").drop(
        CORRUPT_RECORD_COLUMN
    )


def read_typed_csv(
    spark: SparkSession,
    path: str | list[str],
    dataset: Dataset,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV with a header row into the declared schema by position. Any invalid record fails the read.

    Spark's fail-fast mode misses invalid values in columns that a later query prunes, so all
    records are validated here while a typed copy is materialized.
    """
    typed_df = read_csv_records(spark, path, dataset, multi_line)
    materialized_df, metrics = materialize_with_metrics(
        typed_df, dataset.name, bad=count(ERROR_COLUMN), example=F.min(ERROR_COLUMN)
    )
    if metrics["bad"]:
        raise CheckFailed(
            f"{metrics['bad']} records of {dataset.name} cannot be read, for example: {metrics['example']}"
        )
    return materialized_df.drop(ERROR_COLUMN)


def filter_csv_files(files_df: DataFrame, *datasets: Dataset) -> DataFrame:
    """Return the delivered CSV files that belong to any of the given datasets."""
    return filter_by_format(files_df, "csv").filter(
        col("dataset").isin([dataset.name for dataset in datasets])
    )


def file_lines() -> Column:
    """Split a delivered file into an array of its header followed by its records."""
    return split_csv_records(file_text())


def explode_record_lines(files_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode delivered files into one row per record, with ``keep_cols``, a 1-based ``record_no`` and ``line``."""
    return (
        explode_lines(files_df, file_lines(), keep_cols)
        .filter("position > 0")
        .withColumnRenamed("position", "record_no")
    )


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Replace the ``line`` column from ``explode_record_lines`` with its parsed ``fields``."""
    return lines_df.withColumn("fields", parse_csv_fields(col("line"))).drop("line")


def parse_csv_records(files_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode delivered files into one row per record and parse each record into ``fields``."""
    return split_lines(explode_record_lines(files_df, keep_cols))


def map_fields_to_columns(records_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Map parsed ``fields`` to the dataset's columns by position, as strings. Empty or missing fields are null."""
    fields = {
        name: F.expr(f"nullif(get(fields, {index}), '')")
        for index, name in enumerate(dataset.columns)
    }
    return records_df.withColumns(fields)


def cast_records(
    raw_df: DataFrame, dataset: Dataset, wrong_field_count: str = "false"
) -> DataFrame:
    """Cast string columns to their declared types. ``ERROR_COLUMN`` holds the failure reason, or null if valid."""
    casts = cast_to_declared_types(dataset)
    # Cast into temporary columns so that each value is parsed once for both validation and output.
    cast_df = raw_df.withColumns(
        {f"_typed_{name}": expr for name, expr in casts.items()}
    )
    typed_cols = {name: quote_identifier(f"_typed_{name}") for name in casts}
    failed_cols = all_matching_labels(
        {
            name: f"{quote_identifier(name)} IS NOT NULL AND {typed_cols[name]} IS NULL"
            for name in casts
        }
    )
    error = coalesce(
        first_matching_label({"wrong field count": wrong_field_count}),
        concat(lit("unreadable "), failed_cols),
    )
    columns = [
        f"{typed_cols.get(name, quote_identifier(name))} AS {quote_identifier(name)}"
        for name in raw_df.columns
    ]
    return cast_df.withColumn(ERROR_COLUMN, error).selectExpr(*columns, ERROR_COLUMN)


def cast_fields(records_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Apply ``cast_records`` to the output of ``parse_csv_records``."""
    wrong_field_count = f"size(fields) != {len(dataset.columns)}"
    return cast_records(
        map_fields_to_columns(records_df, dataset), dataset, wrong_field_count
    ).drop("fields")


def find_failed_files(typed_df: DataFrame) -> DataFrame:
    """Count ``bad_records`` per failed ``file_id``, with the ``record_no`` and ``cause`` of its first error."""
    first_error = F.min("record_no").alias("record_no"), min_by(
        ERROR_COLUMN, "record_no"
    ).alias("cause")
    return (
        typed_df.dropna(subset=ERROR_COLUMN)
        .groupBy("file_id")
        .agg(row_count().alias("bad_records"), *first_error)
    )
