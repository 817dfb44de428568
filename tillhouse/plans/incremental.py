"""Incremental Bronze ingestion of changed rows from a source table and new files from a landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sha2
from pyspark.sql.types import TimestampType

from tillhouse.functions.conditions import first_matching_label
from tillhouse.functions.times import format_instant
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rows import WEATHER_LANDING, add_lineage
from tillhouse.plans.bronze import Source
from tillhouse.sinks.table import Table
from tillhouse.sources.files import filter_by_format
from tillhouse.sources.jsonl import explode_jsonl_lines, parse_lines, record_count
from tillhouse.weather.records import LANDED_FIELDS
from tillhouse.workspace import materialize, materialization_scope

WATERMARK_KEY = "mark"
_BRONZE_VERSION = "bronze_version"


def extract_changes(source: Source, bronze_table: Table, watermark_column: str) -> int:
    """Append source rows whose ``watermark_column`` exceeds the saved watermark, and return their count.

    The first run is a full load. The filter is pushed down to the source. Rows are staged and then committed
    atomically with the new watermark, so a failure in between neither loses nor duplicates data.
    """
    source_df = source.read(bronze_table.spark)
    watermark = bronze_table.bookmark(WATERMARK_KEY)
    changed_at = col(watermark_column)
    data_type = source_df.schema[watermark_column].dataType
    if bronze_table.exists():
        source_df = source_df.filter(
            changed_at.isNotNull()
            if watermark is None
            else changed_at > lit(watermark).cast(data_type)
        )
    new_watermark = (
        format_instant(F.max(changed_at))
        if isinstance(data_type, TimestampType)
        else F.max(changed_at).cast("string")
    )
    staged = bronze_table.stage(
        add_lineage(source_df, source.system, source.origin), newest=new_watermark
    )
    return bronze_table.append(
        staged, **{WATERMARK_KEY: staged.metrics["newest"] or watermark}
    ).rows_written


@materialization_scope()
def ingest_new_files(
    files_df: DataFrame, bronze_table: Table, log_table: Table
) -> None:
    """Append records from landed weather files that are not yet in ``log_table``, skipping duplicate files.

    The log gets one row per file, whose ``action`` is ingested, empty, or duplicate if an earlier
    file has the same SHA-256 digest. It also records the Bronze version it covers: if a run fails
    between the two writes, the next run finds the unlogged files in Bronze and logs them without re-ingesting.
    """
    landed_df = new_files_df = filter_by_format(files_df, "jsonl")
    if log_table.exists():
        logged_ids_df = log_table.read().select("file_id")
        min_received_ts = (
            landed_df.join(logged_ids_df, "file_id", "left_anti")
            .selectExpr("string(min(received_ts))")
            .first()[0]
        )
        if min_received_ts is None:
            return
        # This predicate is pushed down to the scan, which then skips the content of files from earlier runs.
        landed_df = landed_df.filter(
            col("received_ts") >= lit(min_received_ts).cast("timestamp_ntz")
        )
        new_files_df = landed_df.join(logged_ids_df, "file_id", "left_anti")
    digest = sha2("content", 256).alias("digest")
    num_records = record_count().alias("records")
    file_metadata_df = materialize(
        new_files_df.select("file_id", "file_path", "received_ts", digest, num_records),
        "arrived-files",
    )
    staged_entries = log_table.stage(_build_log_entries(file_metadata_df, log_table))

    pending_ids_df = (
        log_table.read_staged(staged_entries)
        .filter("action = 'ingested'")
        .select("file_id")
    )
    logged_version = log_table.bookmark(_BRONZE_VERSION, 0)
    current_version = bronze_table.current()
    if current_version and current_version.number > logged_version:
        unlogged_ids_df = (
            bronze_table.changes(logged_version, current_version.number)
            .select("file_id")
            .distinct()
        )
        pending_ids_df = pending_ids_df.join(unlogged_ids_df, "file_id", "left_anti")
    new_version = bronze_table.append(read_landed_records(landed_df, pending_ids_df))
    log_table.append(staged_entries, **{_BRONZE_VERSION: new_version.number})


def read_landed_records(files_df: DataFrame, file_ids_df: DataFrame) -> DataFrame:
    """Parse the files listed in ``file_ids_df`` into records with lineage. Other files are never split into lines."""
    lines_df = explode_jsonl_lines(
        files_df.join(file_ids_df, "file_id", "left_semi"), ["file_id", "file_path"]
    )
    records_df = (
        parse_lines(lines_df, LANDED_FIELDS).filter("is_record").drop("is_record")
    )
    return add_lineage(records_df, WEATHER_LANDING, col("file_path")).drop("file_path")


def _build_log_entries(new_files_df: DataFrame, log_table: Table) -> DataFrame:
    """Classify each new file as ingested, empty or duplicate. Logged files take precedence when deduplicating."""
    candidates_df = new_files_df.selectExpr(
        "digest", "struct(true AS is_new, received_ts, file_id) AS arrival"
    )
    if log_table.exists():
        logged_df = (
            log_table.read()
            .filter("action = 'ingested'")
            .join(new_files_df.select("digest").distinct(), "digest")
        )
        candidates_df = candidates_df.union(
            logged_df.selectExpr(
                "digest", "struct(false AS is_new, received_ts, file_id)"
            )
        )
    originals_df = candidates_df.groupBy("digest").agg(
        expr("min(arrival).file_id AS original")
    )
    action = first_matching_label(
        {"empty": "records = 0", "duplicate": "original != file_id"}, "ingested"
    )
    classified_df = lookup_join(new_files_df, originals_df, "digest").withColumn(
        "action", action
    )
    return classified_df.selectExpr(
        "file_id",
        "action",
        "if(action = 'duplicate', original, NULL) AS duplicate_of",
        "if(action = 'ingested', records, 0) AS rows_added",
        "file_path",
        "received_ts",
        "digest",
    )
