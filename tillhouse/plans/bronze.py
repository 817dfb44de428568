"""Bronze layer: ingest raw source snapshots with lineage columns and verify the stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from tillhouse import catalog
from tillhouse.functions.conditions import any_of, first_matching_label
from tillhouse.functions.times import format_utc
from tillhouse.operators.checksums import compare_columns
from tillhouse.operators.frames import literal_frame, union_with_label
from tillhouse.operators.rows import (
    DATABASE,
    FLAT_FILE,
    LINEAGE_COLUMNS,
    WEATHER_LANDING,
    add_lineage,
)
from tillhouse.operators.rules import CheckFailed, require_checks_passed
from tillhouse.operators.scopes import filter_by_delivery, require_no_id_collisions
from tillhouse.sinks.delta import DeltaTable
from tillhouse.sinks.exports import format_for_export, publish
from tillhouse.sinks.journal import Journal
from tillhouse.sinks.table import Table
from tillhouse.sources.csv import read_csv
from tillhouse.sources.inputs import read_input
from tillhouse.sources.jdbc import Database
from tillhouse.sources.jsonl import read_jsonl
from tillhouse.storage import strip_credentials
from tillhouse.workspace import (
    MAX_CONCURRENT_ACTIONS,
    make_scratch_path,
    run_concurrently,
)

WRITE_MODE = "overwrite"
_MANIFEST_SCHEMA = "table_name string, source_system string, row_count bigint, column_names string, write_mode string, path string"

OpenTable = Callable[[SparkSession, str], Table | DeltaTable]


@dataclass(frozen=True)
class Source:
    """The source of a Bronze table. ``origin`` identifies the table or file and never contains credentials."""

    name: str
    system: str
    origin: Column | str
    read: Callable[[SparkSession], DataFrame]


def database_source(
    database: Database,
    table: str,
    partition_column: str | None = None,
    after: str | None = None,
) -> Source:
    """Create a source for a database table with its declared types. See ``Database.read`` for JDBC partitioning."""
    return Source(
        table,
        DATABASE,
        table,
        lambda spark: database.read(spark, table, partition_column, after=after),
    )


def csv_source(name: str, path: str, multi_line: bool = True) -> Source:
    """Create a source for CSV with a header row. Columns stay strings so that Bronze preserves the raw values."""
    return Source(
        name,
        FLAT_FILE,
        strip_credentials(path),
        lambda spark: read_csv(spark, path, multi_line),
    )


def landing_source(name: str, path: str, known_fields: Iterable[str] = ()) -> Source:
    """Create a source for a landing table or JSON Lines files. The schema is inferred, so new fields reach Bronze."""

    def read(spark: SparkSession) -> DataFrame:
        landing_table = Table(spark, path)
        return read_jsonl(
            spark,
            landing_table.data_paths() if landing_table.exists() else path,
            known_fields=known_fields,
        )

    return Source(name, WEATHER_LANDING, strip_credentials(path), read)


def frame_source(
    name: str, df: DataFrame, system: str = DATABASE, origin: Column | str | None = None
) -> Source:
    """Create a source from an existing DataFrame, such as one read from a database's Parquet export."""
    origin = name if origin is None else origin
    return Source(
        name,
        system,
        strip_credentials(origin) if isinstance(origin, str) else origin,
        lambda _: df,
    )


def ingest(
    spark: SparkSession,
    sources: Sequence[Source],
    target: str,
    *,
    run_id: str | None = None,
    clock: datetime | None = None,
    at_once: int = MAX_CONCURRENT_ACTIONS,
    open_table: OpenTable = Table,
) -> DataFrame:
    """Overwrite each source's table under ``target`` with a full snapshot, and return the saved manifest.

    Each table is committed separately and atomically, so an interrupted run leaves no table partially
    written. Retrying with the same ``run_id`` skips the tables already committed. Tables from
    other sources, and their manifest entries, are unchanged.
    """
    if not sources:
        raise CheckFailed("There is no source to ingest")

    def write_snapshot(source: Source) -> tuple[str, dict]:
        table = open_table(spark, f"{target}/{source.name}")
        if run_id is not None and table.bookmark("run_id") == run_id:
            snapshot_df = table.read()
            row_count = snapshot_df.count()
        else:
            snapshot_df = add_lineage(
                source.read(spark), source.system, source.origin, clock
            )
            row_count = table.replace(snapshot_df, run_id=run_id).rows_written
        path = strip_credentials(table.path)
        return source.name, {
            "source_system": source.system,
            "rows": row_count,
            "columns": snapshot_df.columns,
            "path": path,
        }

    entries = dict(run_concurrently(spark, write_snapshot, sources, at_once))
    journal = Journal(spark, f"{target}/_manifest")
    previous_entries = (journal.latest() or {}).get("tables", {})
    journal.add(
        {
            "generated_at_utc": format_utc(clock),
            "write_mode": WRITE_MODE,
            "tables": {**previous_entries, **entries},
        }
    )
    return read_manifest(spark, target)


def read_manifest(spark: SparkSession, target: str) -> DataFrame:
    """Read the latest manifest of a Bronze directory, with one row per table."""
    manifest = Journal(spark, f"{target}/_manifest").latest() or {"tables": {}}
    rows = [
        (
            name,
            entry["source_system"],
            entry["rows"],
            ",".join(entry["columns"]),
            manifest["write_mode"],
            entry["path"],
        )
        for name, entry in manifest["tables"].items()
    ]
    return literal_frame(spark, rows, _MANIFEST_SCHEMA)


def read_bronze(
    spark: SparkSession,
    target: str,
    open_table: OpenTable = Table,
    delivery: int | None = None,
) -> dict[str, DataFrame]:
    """Read the nine Bronze tables without lineage columns. Weather columns are strings, as in the offline sample.

    Raises ``CheckFailed`` if a table is missing, regardless of the manifest. Downstream steps treat IDs
    as global, so it is also raised if IDs collide across deliveries and no ``delivery`` is selected.
    """
    tables = {
        name: open_table(spark, f"{target}/{name}") for name in catalog.BRONZE_TABLES
    }
    if missing_tables := [name for name, table in tables.items() if not table.exists()]:
        raise CheckFailed(
            f"{strip_credentials(target)} lacks the Bronze tables {', '.join(missing_tables)}"
        )
    keyed_datasets = (*catalog.OPERATIONAL, *catalog.MASTER)
    weather_dataset = catalog.WEATHER_SAMPLE
    dfs = {
        name: filter_by_delivery(table.read(), delivery)
        for name, table in tables.items()
    }
    require_no_id_collisions(dfs, catalog.OPERATIONAL, catalog.MASTER)
    weather_df = format_for_export(
        dfs[catalog.WEATHER].select(*weather_dataset.columns)
    )
    return {
        dataset.name: dfs[dataset.name].select(*dataset.columns)
        for dataset in keyed_datasets
    } | {weather_dataset.name: weather_df}


def verify_tables(
    spark: SparkSession,
    target: str,
    expected_counts: Mapping[str, int],
    open_table: OpenTable = Table,
) -> DataFrame:
    """Read each expected table back from storage and validate its row count and lineage columns.

    The report has one row per table, with the cause of any failure. It is saved first, superseding
    any previous report; then ``CheckFailed`` is raised if any table failed.
    """
    if not expected_counts:
        raise CheckFailed(
            f"No tables are expected in {strip_credentials(target)}, so nothing can be verified"
        )

    def verify_table(name: str) -> DataFrame:
        table = open_table(spark, f"{target}/{name}")
        if not table.exists():
            missing_result = [(expected_counts[name], None, None, "missing_table")]
            return literal_frame(
                spark,
                missing_result,
                "expected bigint, actual bigint, metadata_nulls bigint, cause string",
            )
        bronze_df = table.read()
        lineage_columns = [
            column for column in LINEAGE_COLUMNS if column in bronze_df.columns
        ]
        counts_df = bronze_df.selectExpr(
            f"{expected_counts[name]:d}L AS expected",
            "count(*) AS actual",
            f"count_if({any_of(f'{column} IS NULL' for column in lineage_columns)}) AS metadata_nulls",
        )
        failure_conditions = {
            "missing_column": f"{len(lineage_columns)} < {len(LINEAGE_COLUMNS)}",
            "count_mismatch": "actual != expected",
            "null_lineage": "metadata_nulls > 0",
        }
        return counts_df.withColumn("cause", first_matching_label(failure_conditions))

    results_df = union_with_label(
        dict(
            zip(expected_counts, run_concurrently(spark, verify_table, expected_counts))
        ),
        "table_name",
    )
    results_df = results_df.withColumn("passed", isnull("cause"))
    rows = results_df.collect()
    all_passed = all(row.passed for row in rows)
    journal_entry = {
        "generated_at_utc": format_utc(),
        "overall_passed": all_passed,
        "tables": [row.asDict() for row in rows],
    }
    Journal(spark, f"{target}/_verification").add(journal_entry)
    report_df = literal_frame(spark, rows, results_df.schema).withColumn(
        "overall_passed", lit(all_passed)
    )
    require_checks_passed(report_df, "Bronze verification")
    return report_df


def compare_content(
    spark: SparkSession,
    sources: Sequence[Source],
    target: str,
    open_table: OpenTable = Table,
) -> DataFrame:
    """Re-read the sources, compare each column's values with Bronze, then save and return the report.

    Matching row counts don't prove matching content. A source that has changed since its snapshot also fails.
    """

    def compare_source(source: Source) -> tuple[str, DataFrame]:
        source_df = source.read(spark)
        bronze_df = open_table(spark, f"{target}/{source.name}").read()
        return source.name, compare_columns(
            source_df.drop(*LINEAGE_COLUMNS), bronze_df, key=source_df.columns[0]
        )

    report_df = union_with_label(
        dict(run_concurrently(spark, compare_source, sources)), "table_name"
    )
    return publish(report_df, f"{target}/_content", "json")


def ingest_manifest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Snapshot the operational and master tables directly from their Parquet exports, and return the manifest."""
    datasets_by_system = {DATABASE: catalog.OPERATIONAL, FLAT_FILE: catalog.MASTER}
    sources = [
        frame_source(dataset.name, read_input(spark, data_dir, dataset), system)
        for system, datasets in datasets_by_system.items()
        for dataset in datasets
    ]
    return ingest(spark, sources, target or make_scratch_path(spark, "bronze")).drop(
        "path"
    )


def bronze_content_check(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Snapshot the operational tables, and report whether each Bronze column matches its source."""
    sources = [
        frame_source(dataset.name, read_input(spark, data_dir, dataset))
        for dataset in catalog.OPERATIONAL
    ]
    target = target or make_scratch_path(spark, "bronze")
    ingest(spark, sources, target)
    return compare_content(spark, sources, target)
