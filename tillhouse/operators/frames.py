"""Helpers for creating, combining and repartitioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.functions.aggregates import row_count
from tillhouse.functions.conditions import quote_identifier

_ROWS_PER_TASK = 5_000_000


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker and has a known size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    if not records:
        return spark.range(0).select(
            *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, keeping duplicates, with each one's name in a leading ``label_col`` column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def row_counts(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and exact ``row_count`` of each DataFrame, including empty ones."""
    count_dfs = {
        name: df.agg(row_count().alias("row_count")) for name, df in dfs.items()
    }
    return union_with_label(count_dfs, "table_name")


def struct_sql(fields: Mapping[str, str]) -> str:
    """Build the SQL for a struct from a mapping of field names to SQL expressions."""
    return f"struct({', '.join(f'{expr} AS {quote_identifier(name)}' for name, expr in fields.items())})"


def explode_rows_sql(row_exprs: Iterable[Mapping[str, str]]) -> str:
    """Build SQL that explodes each input row into one row per mapping of column names to SQL expressions."""
    return f"inline(array({', '.join(map(struct_sql, row_exprs))}))"


def aggregate_to_rows(
    df: DataFrame,
    row_exprs: Iterable[Mapping[str, str]],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute several rows of named SQL aggregates per group in a single pass over ``df``."""
    aggregated_df = df.groupBy(*group_cols).agg(
        F.expr(f"array({', '.join(map(struct_sql, row_exprs))}) AS _rows")
    )
    return aggregated_df.select(*group_cols, inline("_rows"))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Spark inlines a regular column's expression into every filter on it, but cannot push those filters below a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def can_saturate_cluster(df: DataFrame, bytes_per_core: int | None = None) -> bool:
    """Return whether the estimated size gives every core ``bytes_per_core``, by default a full input partition.

    Uses the optimizer estimate shown by ``explain("cost")``, because counting partitions would run the plan's shuffles.
    """
    spark = df.sparkSession
    bytes_per_core = (
        bytes_per_core
        or spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        >= bytes_per_core * spark.sparkContext.defaultParallelism
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the scan would leave cores idle. Large inputs are not shuffled."""
    return (
        df
        if can_saturate_cluster(df)
        else df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    )


def repartition_for_fan_out(
    df: DataFrame,
    keys: Sequence[str],
    output_rows: int,
    rows_per_task: int = _ROWS_PER_TASK,
) -> DataFrame:
    """Repartition by ``keys`` before a step that expands the input to about ``output_rows`` rows.

    Adaptive query execution (AQE) sizes partitions by their input, so it would give such a step too few tasks.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, output_rows // rows_per_task), *keys)
