"""Row-level ingestion transformations: lineage, timestamps, renames, casts and filters. None requires a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, date_add, lit, struct

from tillhouse.functions.conditions import all_matching_labels, any_of, quote_identifier
from tillhouse.functions.times import Period, date_literal, format_utc
from tillhouse.functions.values import ValueType
from tillhouse.schema import Dataset

LINEAGE_COLUMNS = ("_ingestion_ts", "_source_system", "_source_object")
EXTRACTION_TS = "_extraction_ts"

# Values of _source_system for the four source types.
DATABASE = "postgresql"
FLAT_FILE = "flat_file"
WEATHER_LANDING = "open_meteo_landing"
STREAMING = "streaming"


def add_lineage(
    df: DataFrame,
    source_system: str,
    source_object: Column | str,
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Append lineage columns: the ingestion timestamp, source system, and source table or file.

    Existing lineage columns are replaced.
    """
    ingestion_ts = (
        lit(format_utc(ingested_at)).cast("timestamp")
        if ingested_at
        else current_timestamp()
    )
    lineage_cols = [
        value.alias(name)
        for name, value in zip(
            LINEAGE_COLUMNS, (ingestion_ts, lit(source_system), lit(source_object))
        )
    ]
    with_lineage_df = df.withColumn("_lineage", struct(*lineage_cols)).drop(
        *LINEAGE_COLUMNS
    )
    return with_lineage_df.select("*", "_lineage.*").drop("_lineage")


def add_extraction_timestamp(
    df: DataFrame, extracted_at: datetime | None = None
) -> DataFrame:
    """Append a single extraction timestamp for the whole batch, as a UTC string."""
    return df.withColumn(EXTRACTION_TS, lit(format_utc(extracted_at)))


def conform(
    df: DataFrame, keep_cols: Iterable[str], renames: Mapping[str, str], source: str
) -> DataFrame:
    """Select ``keep_cols``, then the provider's columns under their canonical names, then a ``source`` tag."""
    renamed_cols = [
        col(source_col).alias(target_col) for source_col, target_col in renames.items()
    ]
    return df.select(*keep_cols, *renamed_cols, lit(source).alias("source"))


def filter_by_period(df: DataFrame, column: str, period: Period) -> DataFrame:
    """Keep rows whose date or timestamp falls on a day in the period. The filter is pushed down to the scan."""
    data_type = df.schema[column].dataType
    start = date_literal(period.start)
    end_exclusive = date_add(date_literal(period.end), 1)
    return df.filter(
        (col(column) >= start.cast(data_type))
        & (col(column) < end_exclusive.cast(data_type))
    )


def rows_with_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return rows with a null in any of ``columns``, listing the affected columns in ``null_columns``."""
    null_conditions = {
        column: f"{quote_identifier(column)} IS NULL" for column in columns
    }
    return df.filter(any_of(null_conditions.values())).withColumn(
        "null_columns", all_matching_labels(null_conditions)
    )


def cast_to_declared_types(dataset: Dataset) -> dict[str, Column]:
    """Return a cast expression for each string column with a declared type. Unparseable values become null."""
    return {
        column: value_type.read(column)
        for column, value_type in dataset.typed_columns.items()
    }


def cast_failure_conditions(
    dataset: Dataset, blanks_pass: bool = False
) -> dict[str, str]:
    """Return a SQL condition for each string column with a declared type, true where its value cannot be cast."""

    def build_condition(column_sql: str, value_type: ValueType) -> str:
        has_value = (
            f"(trim({column_sql}) != '') IS TRUE"
            if blanks_pass
            else f"{column_sql} IS NOT NULL"
        )
        return f"{has_value} AND {value_type.read_sql(column_sql)} IS NULL"

    return {
        column: build_condition(quote_identifier(column), value_type)
        for column, value_type in dataset.typed_columns.items()
    }
