"""Read workbooks as rows and cells. A workbook is a zip archive, so each is decoded by a single task."""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, posexplode, regexp_replace
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.functions.values import DATE
from tillhouse.operators.frames import spread
from tillhouse.schema import Dataset
from tillhouse.sources import xlsx
from tillhouse.sources.files import filter_by_format

# Pickle the decoder by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def read_workbook_rows(files_df: DataFrame, with_header: bool = False) -> DataFrame:
    """Return ``file_id, sheet_name, row_no, cells`` for row 1 and every non-empty row of each sheet.

    Cells are strings: booleans become True or False, date-formatted numbers become ``yyyy-MM-dd HH:mm:ss``,
    and other numbers keep their stored digits. A corrupt or incomplete workbook produces no rows.
    ``with_header`` adds row 1 to every row as a ``header`` column.
    """
    workbooks_df = spread(
        filter_by_format(files_df, "xlsx").select("file_id", "content")
    )
    schema = (
        xlsx.ROW_SCHEMA
        if with_header
        else xlsx.ROW_SCHEMA.remove(xlsx.ROW_SCHEMA.get_field_index("header"))
    )
    return workbooks_df.mapInArrow(
        partial(xlsx.decode_batches, schema=schema), from_arrow_schema(schema)
    )


def normalise_date_cells(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Strip the midnight time from date columns before casting, as workbooks have no date-only type."""
    date_cols = {
        name: regexp_replace(name, r" 00:00:00\z", "")
        for name, dtype in dataset.types.items()
        if dtype is DATE
    }
    return raw_df.withColumns(date_cols)


def read_workbook_cells(files_df: DataFrame) -> DataFrame:
    """Return one row per non-empty cell below the header, with its position and column name."""
    rows_df = read_workbook_rows(files_df, with_header=True).filter(col("row_no") > 1)
    cells_df = rows_df.select(
        "file_id", "sheet_name", "row_no", posexplode(arrays_zip("header", "cells"))
    )
    return cells_df.filter(col("col.cells").isNotNull()).select(
        "file_id",
        "sheet_name",
        "row_no",
        (col("pos") + 1).alias("column_no"),
        col("col.header").alias("column_name"),
        col("col.cells").alias("cell_text"),
    )
