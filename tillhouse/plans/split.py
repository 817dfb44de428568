"""Validate delivered workbooks and split their sheets into CSV sources.

Each export is written to new folders and becomes current when its manifest is published::

    <target>/files/<export>/source_group=<group>/sheet_name=<sheet>/file_id=<workbook>/    one CSV file
    <target>/manifest    JSON Lines: source_group, rows, columns and file of every exported sheet
    <target>/report      validation results for every workbook, exported or not
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    expr,
    format_string,
    size,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse import catalog, mounted
from tillhouse.formats import TABLE_OPTIONS
from tillhouse.functions.conditions import first_matching_label, quote_literal
from tillhouse.functions.csv_text import format_csv_record
from tillhouse.operators.frames import (
    repartition_for_fan_out,
    literal_frame,
    explode_rows_sql,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.schema import Dataset
from tillhouse.sinks.table import Table
from tillhouse.sources.files import declared_count, filter_by_format
from tillhouse.sources.inputs import read_delivered_files
from tillhouse.sources.workbooks import normalise_date_cells, read_workbook_rows
from tillhouse.storage import Folder
from tillhouse.workspace import materialize, make_scratch_path, materialization_scope

SourceGroups = Mapping[str, Sequence[Dataset]]

_SHEETS_PER_TASK = 500
_SHEET_KEYS = ["file_id", "sheet_name"]
_FILE_KEYS = ["source_group", "sheet_name", "file_id"]
_REPORT_COLUMNS = [
    *_SHEET_KEYS,
    "source_group",
    "expected_rows",
    "actual_rows",
    "column_names",
    "sheet_status",
    "exported",
]


def check_sheets(files: DataFrame, rows: DataFrame, groups: SourceGroups) -> DataFrame:
    """Check that each required sheet exists and has the row count declared by its sender.

    ``rows`` is the output of ``read_workbook_rows(files)``. Returns one row per workbook and required
    sheet. A workbook is marked ``exported`` only if all its required sheets pass.
    """
    required_sheets_sql = explode_rows_sql(
        {
            "sheet_name": quote_literal(dataset.name),
            "source_group": quote_literal(group),
        }
        for group in groups
        for dataset in groups[group]
    )
    expected_sheets = filter_by_format(files, "xlsx").selectExpr(
        "file_id", "declared_rows", required_sheets_sql
    )
    expected_sheets = expected_sheets.withColumn(
        "expected_rows", declared_count(col("sheet_name"))
    ).drop("declared_rows")
    actual_sheets = rows.groupBy(*_SHEET_KEYS).agg(
        expr("count_if(row_no > 1) AS actual_rows"),
        expr("max(cells) FILTER (WHERE row_no = 1) AS header"),
    )
    workbook_window = Window.partitionBy("file_id")
    failure_conditions = {
        "unreadable": "sheets_found = 0",
        "missing": "actual_rows IS NULL",
        "count_mismatch": "actual_rows IS DISTINCT FROM expected_rows",
    }
    return (
        expected_sheets.join(actual_sheets, _SHEET_KEYS, "full")
        .withColumn("sheets_found", count("actual_rows").over(workbook_window))
        .dropna(subset="source_group")
        .withColumns(
            {
                "sheet_status": first_matching_label(failure_conditions, "ok"),
                "column_names": array_join("header", ","),
            }
        )
        .withColumn(
            "exported", expr("bool_and(sheet_status = 'ok')").over(workbook_window)
        )
        .select(*_REPORT_COLUMNS, "header")
    )


@materialization_scope()
def split(
    files: DataFrame, target: str, groups: SourceGroups = catalog.SOURCE_GROUPS
) -> DataFrame:
    """Export workbooks that pass ``check_sheets`` as CSV with headers, replacing earlier exports; return the check results.

    Each sheet is written to its own file, with exactly the ``columns`` and ``rows`` listed in the
    manifest. Short rows are padded to the header width, and cells beyond that width are preserved.
    """
    spark = files.sparkSession
    export_dir = f"files/{uuid.uuid4().hex}"
    rows = materialize(read_required_sheet_rows(files, groups), "workbook-rows")
    report_table = Table(spark, f"{target}/report")
    staged_report = report_table.stage(
        check_sheets(files, rows, groups), sheets=count_if("exported")
    )
    checks = report_table.read_staged(staged_report)
    sheet_count = staged_report.metrics["sheets"]

    column_names_sql = (
        "if(size(header) = 0, array(''), transform(header, name -> coalesce(name, '')))"
    )
    exported_sheets = checks.filter("exported").withColumn(
        "columns", expr(column_names_sql)
    )
    if sheet_count:
        _write_sheets(rows, exported_sheets, sheet_count, f"{target}/{export_dir}")

    folder_template = export_dir + "/source_group=%s/sheet_name=%s"
    folders = {
        dataset.name: folder_template % (group, dataset.name)
        for group in groups
        for dataset in groups[group]
        if sheet_count
    }
    manifest = exported_sheets.withColumn(
        "file", format_string(folder_template + "/file_id=%s", *_FILE_KEYS)
    )
    manifest = manifest.selectExpr(
        *_SHEET_KEYS, "source_group", "actual_rows AS rows", "columns", "file"
    )
    export_manifest_table(spark, target).replace(manifest, folders=folders)
    report_table.replace(staged_report)
    return checks.select(*_REPORT_COLUMNS)


def export_manifest_table(spark: SparkSession, target: str) -> Table:
    """Return the manifest table: one row per exported workbook and sheet, with its source group, rows, columns and file."""
    return Table(spark, f"{target}/manifest", "json")


def read_exported(spark: SparkSession, target: str, dataset: Dataset) -> DataFrame:
    """Read a sheet's current export as strings, mapping columns by position and adding ``file_id`` and ``source_file``.

    On a mounted file system, manifest entries are distributed across tasks to avoid listing files on the driver.
    """
    manifest = export_manifest_table(spark, target)
    version = manifest.version()
    folders = version.bookmarks["folders"]
    if not (folder := folders.get(dataset.name)):
        return literal_frame(
            spark, [], f"file_id bigint, {dataset.text_ddl}, source_file string"
        )
    if root := Folder(spark, target).mounted_path():
        entries = manifest.read(version.number).filter(
            col("sheet_name") == dataset.name
        )
        entries = entries.selectExpr("file_id", "file AS folder")
        sheet_count = version.rows_written // len(folders)
        entries = (
            repartition_for_fan_out(entries, ["file_id"], sheet_count, _SHEETS_PER_TASK)
            .distinct()
            .coalesce(sheet_count)
        )
        records = entries.mapInArrow(
            partial(mounted.read_parts, root=root),
            from_arrow_schema(mounted.RECORD_SCHEMA),
        )
        column_exprs = [
            f"nullif(get(fields, {index}), '') AS {name}"
            for index, name in enumerate(dataset.columns)
        ]
        return records.selectExpr("file_id", *column_exprs, "source_file")
    schema = f"{dataset.text_ddl}, file_id bigint"
    records = spark.read.load(
        f"{target}/{folder}", "csv", schema, **TABLE_OPTIONS["csv"]
    )
    return records.selectExpr(
        "file_id", *dataset.columns, "_metadata.file_path AS source_file"
    )


def read_sheet(spark: SparkSession, target: str, dataset: Dataset) -> DataFrame:
    """Read a sheet with ``read_exported`` and normalise its date cells for casting."""
    return normalise_date_cells(
        read_exported(spark, target, dataset).drop("source_file"), dataset
    )


def read_required_sheet_rows(
    files: DataFrame, groups: SourceGroups = catalog.SOURCE_GROUPS
) -> DataFrame:
    """Read the rows of required sheets. Other sheets keep only a header row with a null sheet name, to show the file is readable."""
    is_required = col("sheet_name").isin(
        [dataset.name for datasets in groups.values() for dataset in datasets]
    )
    rows = read_workbook_rows(files).filter(is_required | expr("row_no = 1"))
    return rows.withColumn("sheet_name", when(is_required, col("sheet_name")))


def _write_sheets(
    rows: DataFrame, exported_sheets: DataFrame, sheet_count: int, path: str
) -> None:
    """Write sheets as preformatted CSV lines so that one job can handle sheets with different column counts."""
    widths = exported_sheets.select(*_FILE_KEYS, size("columns").alias("width"))
    padded_cells = expr("concat(cells, array_repeat('', width - size(cells)))")
    lines = lookup_join(rows, widths, _SHEET_KEYS, "inner").select(
        *_FILE_KEYS, "row_no", format_csv_record(padded_cells)
    )
    # Opening a file costs more than writing its contents, so size partitions by file count rather than bytes.
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        sheet_count // _SHEETS_PER_TASK,
    )
    sorted_lines = (
        lines.toDF(*_FILE_KEYS, "row_no", "line")
        .repartition(num_partitions, *_FILE_KEYS)
        .sortWithinPartitions(*_FILE_KEYS, "row_no")
    )
    if root := Folder(rows.sparkSession, path).mounted_path():
        partition_path = format_string(
            "/".join(f"{name}=%s" for name in _FILE_KEYS), *_FILE_KEYS
        )
        output_lines = sorted_lines.select(
            partition_path.alias("folder"), col("line").cast("binary")
        )
        output_lines.mapInArrow(
            partial(mounted.write_parts, root=root), "files bigint"
        ).collect()
    else:
        sorted_lines.drop("row_no").write.partitionBy(*_FILE_KEYS).text(path)


def split_workbooks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split all delivered workbooks into CSV sources, and report on each of their ten required sheets."""
    return split(
        read_delivered_files(spark, data_dir),
        target or make_scratch_path(spark, "sources"),
    )


def missing_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List required sheets that are missing or belong to an unreadable workbook, without exporting anything."""
    files = read_delivered_files(spark, data_dir)
    checks = check_sheets(files, read_workbook_rows(files), catalog.SOURCE_GROUPS)
    return checks.filter("sheet_status IN ('unreadable', 'missing')").select(
        *_SHEET_KEYS, "sheet_status"
    )
