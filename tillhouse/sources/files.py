"""Load delivered files as a DataFrame with one row per file, to process many small files in one Spark job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    expr,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillhouse.functions.conditions import quote_literal
from tillhouse.operators.frames import can_saturate_cluster

_LINES_PER_CHUNK = 2_000
# Each delivered file is stored as a single binary value, which cannot exceed this size.
_MAX_FILE_BYTES = 1 << 31


def scan_inbox(
    spark: SparkSession, path: str, declared_rows: Mapping[str, int] | None = None
) -> DataFrame:
    """Load the workbooks, CSV and JSON Lines files under ``path`` using the delivered-files schema.

    Each folder is one delivery, and a text file's name identifies its dataset. IDs are path hashes,
    so they are stable across runs. ``declared_rows`` sets the expected row counts for every file.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{xlsx,csv,jsonl}"
    )
    folder, stem, suffix = (
        regexp_extract("path", r"^(.*)/([^/]*)\.([a-z]+)$", group)
        for group in (1, 2, 3)
    )
    counts = [
        expr(f"struct({quote_literal(name)}, {count:d}L)")
        for name, count in (declared_rows or {}).items()
    ]
    return reader.load(path).select(
        shiftrightunsigned(xxhash64("path"), 1).alias("file_id"),
        shiftrightunsigned(xxhash64(folder), 1).alias("delivery_id"),
        col("path").alias("file_path"),
        suffix.alias("file_format"),
        when(suffix != "xlsx", stem).alias("dataset"),
        col("modificationTime").cast("timestamp_ntz").alias("received_ts"),
        array(*counts)
        .cast("array<struct<dataset: string, row_count: bigint>>")
        .alias("declared_rows"),
        "content",
    )


def override_declared_counts(files_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Override ``declared_rows`` for the files listed in ``counts_df`` (columns ``file``, ``sheet`` and ``rows``).

    ``file`` is a path suffix, such as a file name or a folder and file name. The longest match is used.
    """
    count_struct = expr("struct(sheet AS dataset, bigint(rows) AS row_count)")
    overrides_df = counts_df.groupBy("file").agg(
        collect_list(count_struct).alias("claims")
    )
    same_name = expr(
        "substring_index(file_path, '/', -1) = substring_index(file, '/', -1)"
    )
    matched_df = (
        files_df.select("file_id", "file_path")
        .join(overrides_df, same_name)
        .filter("endswith(file_path, '/' || file)")
    )
    longest_match_df = matched_df.groupBy("file_id").agg(
        expr("max_by(claims, length(file)) AS claims")
    )
    declared_rows = coalesce("claims", "declared_rows")
    return (
        files_df.join(longest_match_df, "file_id", "left")
        .withColumn("declared_rows", declared_rows)
        .drop("claims")
    )


def filter_by_format(files_df: DataFrame, *formats: str) -> DataFrame:
    """Filter delivered files to the given formats (xlsx, csv or jsonl)."""
    return files_df.filter(col("file_format").isin(*formats))


def file_text() -> Column:
    """Decode a file's content as UTF-8, replacing invalid bytes with U+FFFD."""
    return make_valid_utf8(col("content").cast("string"))


def explode_lines(
    files_df: DataFrame, lines: Column, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode each delivered file's ``lines`` into rows of ``keep_cols``, a 0-based ``position`` and ``line``.

    Lines are rebalanced in chunks, so only the initial split of a large file runs in a single task.
    The shuffle is skipped when the input is so large that no file can exceed one core's share of it.
    """
    exploded_df = files_df.select("*", posexplode(lines).alias("position", "line"))
    if not can_saturate_cluster(files_df, _MAX_FILE_BYTES):
        chunked_df = exploded_df.withColumn(
            "_piece", expr(f"position div {_LINES_PER_CHUNK}")
        )
        exploded_df = chunked_df.hint("rebalance", "file_id", "_piece")
    return exploded_df.select(*keep_cols, "position", "line")


def declared_count(dataset: Column) -> Column:
    """Return the maximum row count that a file's sender declared for a dataset, or null if there is none."""
    return array_max(
        F.filter("declared_rows", lambda entry: entry["dataset"] == dataset)[
            "row_count"
        ]
    )
