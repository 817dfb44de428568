"""Top-N selection per group and deduplication to the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

from tillhouse.schema import Dataset


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle, so a hot key sends
    only ``limit`` rows per partition to its task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls rank lowest."""
    if not order_by:
        return df.dropDuplicates(list(keys))
    return get_top_n_per_key(
        df, keys, [desc_nulls_last(column) for column in order_by], 1, "_rank"
    ).drop("_rank")


def get_latest_records(df: DataFrame, dataset: Dataset, *columns: str) -> DataFrame:
    """Return the latest record for each non-null key, breaking ties on all columns in order.

    If ``columns`` are given, only the key and those columns are returned. Columns with lower precedence
    than all of them cannot affect the result and are not read.
    """
    output_cols = [dataset.key, *columns] if columns else dataset.columns
    order_by = dataset.precedence
    while order_by and order_by[-1] not in output_cols:
        order_by.pop()
    keyed_df = df.filter(col(dataset.key).isNotNull()).select(dataset.key, *order_by)
    return get_max_row_per_key(keyed_df, [dataset.key], order_by).select(*output_cols)
