"""Read JSON Lines from paths or from the binary content of delivered files.

A record is a line containing exactly one JSON object. Other lines are blank or corrupt.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    explode,
    expr,
    inline,
    lit,
    row_number,
    size,
    split,
)
from pyspark.sql.types import StructType

from tillhouse.functions.aggregates import row_count
from tillhouse.functions.conditions import first_matching_label, quote_identifier
from tillhouse.functions.json_text import (
    variant_schema,
    is_json_object,
    json_number,
    json_string,
    object_keys,
    parse_object,
    infer_value_types,
)
from tillhouse.operators.frames import with_column_evaluated_once
from tillhouse.operators.rules import missing_columns
from tillhouse.sources.files import explode_lines, file_text

_READERS = {"string": json_string, "double": json_number}


def read_jsonl(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    known_fields: Iterable[str] = (),
) -> DataFrame:
    """Read JSON Lines with ``schema``, or infer one in an extra pass, with columns sorted by name.

    Inference misses fields absent from every record, so missing ``known_fields`` are added as null string columns.
    """
    if schema is not None:
        return spark.read.schema(schema).json(path)
    df = spark.read.json(path)
    null_cols = {
        name: lit(None).cast("string") for name in missing_columns(df, known_fields)
    }
    return (
        df.withColumns(null_cols).select(*sorted([*df.columns, *null_cols]))
        if null_cols
        else df
    )


def record_count() -> Column:
    """Count the records in a delivered file."""
    return size(F.filter(split(file_text(), "\n"), is_json_object)).cast("bigint")


def explode_jsonl_lines(files_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode delivered files into one row per non-blank ``line``, with a 1-based ``line_no``."""
    lines_df = explode_lines(files_df, split(file_text(), "\n"), keep_cols)
    return lines_df.filter(col("line").rlike(r"(?U)\S")).selectExpr(
        *keep_cols, "position + 1 AS line_no", "line"
    )


def parse_lines(lines_df: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Parse each line, adding ``is_record`` and the ``fields``, each typed as ``string`` or ``double``.

    A missing key or a JSON type mismatch produces null in that column only.
    """
    parsed_df = with_column_evaluated_once(
        lines_df, "_record", parse_object(col("line"), variant_schema(fields))
    )
    values = {
        name: _READERS[dtype](f"_record.{quote_identifier(name)}")
        for name, dtype in fields.items()
    }
    return parsed_df.withColumns(
        {"is_record": col("_record").isNotNull(), **values}
    ).drop("_record")


def count_missing_fields(
    lines_df: DataFrame, required_fields: Sequence[str]
) -> DataFrame:
    """Count ``affected_records`` per ``file_id`` and missing required ``field_name``. JSON nulls count as present."""
    missing_fields = array_except(lit(list(required_fields)), object_keys(col("line")))
    missing_df = lines_df.select("file_id", explode(missing_fields).alias("field_name"))
    return missing_df.groupBy("file_id", "field_name").agg(
        row_count().alias("affected_records")
    )


def infer_schemas(lines_df: DataFrame) -> DataFrame:
    """Infer each file's schema, giving each top-level key the narrowest type compatible with all its values.

    Spark's built-in inference yields one schema per read, which would hide schema drift in individual files.
    """
    value_types_df = lines_df.select("file_id", inline(infer_value_types(col("line"))))
    dtypes = ("null", "bigint", "double", "boolean", "nested")
    type_counts_df = value_types_df.groupBy(
        "file_id", col("key").alias("field_name")
    ).agg(
        row_count().alias("present_count"),
        *[expr(f"count_if(kind = '{dtype}') AS {dtype}_count") for dtype in dtypes],
    )
    type_conditions = {
        "string": "null_count = present_count",
        "bigint": "null_count + bigint_count = present_count",
        "double": "null_count + bigint_count + double_count = present_count",
        "boolean": "null_count + boolean_count = present_count",
        "nested": "null_count + nested_count = present_count",
    }
    return type_counts_df.select(
        "file_id",
        "field_name",
        row_number()
        .over(Window.partitionBy("file_id").orderBy("field_name"))
        .alias("field_no"),
        first_matching_label(type_conditions, "string").alias("inferred_type"),
        "present_count",
        "null_count",
    )
