"""Read the files delivered by branches: CSV, landed JSON Lines and workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillhouse import catalog
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rows import FLAT_FILE, add_lineage
from tillhouse.schema import Dataset
from tillhouse.sinks.exports import publish
from tillhouse.sinks.quarantine import Verdicts, publish_or_quarantine
from tillhouse.sources import csv, jsonl
from tillhouse.sources.files import filter_by_format
from tillhouse.sources.inputs import read_delivered_files
from tillhouse.sources.workbooks import read_workbook_cells
from tillhouse.weather.records import LANDED_FIELDS
from tillhouse.workspace import materialize, make_scratch_path


def scan_raw_csv(files: DataFrame, dataset: Dataset) -> DataFrame:
    """Read a dataset's CSV records as raw strings, with lineage columns identifying the source file."""
    records = csv.map_fields_to_columns(
        csv.parse_csv_records(csv.filter_csv_files(files, dataset), ["file_path"]),
        dataset,
    )
    return add_lineage(records, FLAT_FILE, col("file_path")).drop(
        "file_path", "record_no", "fields"
    )


def scan_typed_csv(files: DataFrame, dataset: Dataset, report_path: str) -> Verdicts:
    """Read a dataset's CSV records and cast them to its schema, rejecting any file with an invalid record.

    Rejected files are reported at ``report_path`` with a failure reason. Other files are unaffected.
    """
    records = csv.parse_csv_records(csv.filter_csv_files(files, dataset), ["file_id"])
    typed_records = materialize(csv.cast_fields(records, dataset), "typed-records")
    failed_files = publish(csv.find_failed_files(typed_records), report_path, "json")
    return Verdicts(
        lookup_join(typed_records, failed_files, "file_id", "left_anti").drop(
            "record_no", csv.ERROR_COLUMN
        ),
        failed_files,
    )


def scan_landed_weather(files: DataFrame, target: str) -> Verdicts:
    """Publish landed weather records as one typed table and quarantine corrupt lines."""
    parsed = jsonl.parse_lines(
        jsonl.explode_jsonl_lines(filter_by_format(files, "jsonl"), ["file_id"]),
        LANDED_FIELDS,
    )
    flagged = parsed.withColumn(
        "corrupt_line", when(~col("is_record"), col("line"))
    ).drop("line", "is_record")
    return publish_or_quarantine(
        flagged, "corrupt_line", target, catalog.WEATHER, ["file_id", *LANDED_FIELDS]
    )


def csv_scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read delivered product files as string columns, with lineage on each row."""
    return scan_raw_csv(read_delivered_files(spark, data_dir), catalog.PRODUCTS).drop(
        "_ingestion_ts"
    )


def csv_scan_typed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return typed records from all delivered order files that parse without errors."""
    files = read_delivered_files(spark, data_dir)
    return scan_typed_csv(
        files, catalog.ORDERS, target or make_scratch_path(spark, "failed-files")
    ).accepted


def jsonl_scan(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return typed records from all landed weather files. Corrupt lines are quarantined without affecting other lines."""
    files = read_delivered_files(spark, data_dir)
    return scan_landed_weather(
        files, target or make_scratch_path(spark, "landed-weather")
    ).accepted


def jsonl_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each landed file to detect schema drift before ingestion."""
    landed_files = filter_by_format(read_delivered_files(spark, data_dir), "jsonl")
    return jsonl.infer_schemas(jsonl.explode_jsonl_lines(landed_files, ["file_id"]))


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-empty cell in the delivered workbooks, with its row and column position."""
    return read_workbook_cells(read_delivered_files(spark, data_dir))
