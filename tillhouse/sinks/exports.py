"""Export tables as CSV and JSON Lines for consumers outside Spark."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import initcap
from pyspark.sql.types import BooleanType, StructField, TimestampNTZType

from tillhouse.functions.times import format_timestamp_seconds
from tillhouse.operators.frames import literal_frame
from tillhouse.operators.rows import add_extraction_timestamp
from tillhouse.sinks.journal import Journal
from tillhouse.sinks.table import Table, Version
from tillhouse.workspace import run_concurrently


def format_for_export(df: DataFrame) -> DataFrame:
    """Cast all columns to strings, formatting booleans as True/False and timestamps with second precision."""

    def format_column(field: StructField) -> Column:
        if isinstance(field.dataType, TimestampNTZType):
            return format_timestamp_seconds(df[field.name])
        value = df[field.name].cast("string")
        return initcap(value) if isinstance(field.dataType, BooleanType) else value

    return df.select(*[format_column(field).alias(field.name) for field in df.schema])


def export_table(spark: SparkSession, target: str, group: str, name: str) -> Table:
    """Return the table that ``export_csv`` writes a dataset to."""
    return Table(spark, f"{target}/{group}/{name}", "csv")


def export_csv(
    spark: SparkSession, groups: Mapping[str, Mapping[str, DataFrame]], target: str
) -> DataFrame:
    """Write each group's datasets as CSV with headers under ``<target>/<group>/<name>``, replacing earlier exports.

    Saves a JSON manifest of each dataset's source group, row count, columns and path, and returns it as a DataFrame.
    """

    def export_dataset(dataset_key: tuple[str, str]) -> tuple[str, dict]:
        group, name = dataset_key
        df = groups[group][name]
        table = export_table(spark, target, group, name)
        version = table.replace(format_for_export(df))
        path = f"{group}/{name}/{version.folders[0]}"
        return name, {
            "source_group": group,
            "rows": version.rows_written,
            "columns": df.columns,
            "file": path,
        }

    dataset_keys = [
        (group, name) for group, datasets in groups.items() for name in datasets
    ]
    Journal(spark, f"{target}/manifest").add(
        dict(run_concurrently(spark, export_dataset, dataset_keys))
    )
    return read_export_manifest(spark, target)


def read_export_manifest(spark: SparkSession, target: str) -> DataFrame:
    """Return the manifest of the latest ``export_csv`` to ``target``, with one row per dataset."""
    entries = Journal(spark, f"{target}/manifest").latest() or {}
    rows = [
        (
            name,
            entry["source_group"],
            entry["rows"],
            ",".join(entry["columns"]),
            entry["file"],
        )
        for name, entry in entries.items()
    ]
    schema = "dataset string, source_group string, row_count bigint, column_names string, file string"
    return literal_frame(spark, rows, schema)


def land_jsonl(
    df: DataFrame, path: str, extracted_at: datetime | None = None
) -> Version:
    """Atomically overwrite ``path`` with UTF-8 JSON Lines, adding the same extraction timestamp to every row."""
    return Table(df.sparkSession, path, "json").replace(
        add_extraction_timestamp(df, extracted_at)
    )


def publish(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite the table at ``path`` and read back the written version."""
    table = Table(df.sparkSession, path, file_format)
    return table.read(table.replace(df).number)


def publish_all(
    spark: SparkSession, dfs_by_path: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Publish independent DataFrames concurrently, each to its own path."""
    return run_concurrently(
        spark, lambda path: publish(dfs_by_path[path], path), dfs_by_path
    )
