"""Ingest, validate and report on retail chain data. Each command runs one Spark job and prints its report."""

from __future__ import annotations

import argparse
import dataclasses
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse import catalog
from tillhouse.functions.times import Period
from tillhouse.models.training import DEFAULT_CUTOFF
from tillhouse.operators.frames import literal_frame, row_counts
from tillhouse.operators.rules import CheckFailed, require_checks_passed
from tillhouse.operators.scopes import require_no_id_collisions
from tillhouse.plans import bronze
from tillhouse.plans.audit import run_audit
from tillhouse.plans.chain import exported_source, run_pipeline
from tillhouse.plans.consolidate import consolidate
from tillhouse.plans.incremental import WATERMARK_KEY, extract_changes
from tillhouse.plans.load import copy_to_database, load_exports, load_files, load_folder
from tillhouse.plans.refine import (
    train_models,
    build_silver_and_gold,
    build_quality_reports,
)
from tillhouse.plans.split import read_sheet, split
from tillhouse.schema import Dataset
from tillhouse.session import build_session
from tillhouse.sinks.delta import DeltaTable
from tillhouse.sinks.outbox import publish_outbox
from tillhouse.sinks.table import Table
from tillhouse.sources.csv import read_csv, stream_csv
from tillhouse.sources.files import scan_inbox, override_declared_counts
from tillhouse.sources.jdbc import Database
from tillhouse.streaming import carts
from tillhouse.streaming.events import deduplicate_events
from tillhouse.weather.landing import MODES, land_weather
from tillhouse.weather.records import LANDED_FIELDS
from tillhouse.weather.service import PUBLIC_ARCHIVE, STORE_TIME_ZONE, LiveService
from tillhouse.workspace import materialization_scope

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]
Option = Callable[[argparse.ArgumentParser], object]

_COMMANDS: dict[str, tuple[Command, Sequence[Option]]] = {}
_MAX_DISPLAY_ROWS = 50
# Partition column for each table's parallel JDBC read.
_PARTITION_COLUMNS = {
    "customers": "join_date",
    "orders": "order_ts",
    "order_items": "unit_price",
    "payments": "payment_ts",
}


def _option(flag: str, **kwargs: Any) -> Option:
    return lambda parser: parser.add_argument(flag, **kwargs)


def _mutually_exclusive(*options: Option, required: bool = True) -> Option:
    def add_group(parser: argparse.ArgumentParser) -> None:
        group = parser.add_mutually_exclusive_group(required=required)
        for option in options:
            option(group)

    return add_group


def _command(name: str, *options: Option) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _parse_expected_count(text: str) -> tuple[str, int]:
    name, _, count = text.partition("=")
    return name, int(count)


_EXPECTED_COUNT_KWARGS = {
    "nargs": "+",
    "type": _parse_expected_count,
    "metavar": "NAME=ROWS",
}
_WORKBOOK_OPTIONS = (
    _option("--inbox", required=True, help="a workbook, or a folder of them"),
    _mutually_exclusive(
        _option(
            "--expect",
            help="the rows that each of the ten sheets must have in every workbook",
            **_EXPECTED_COUNT_KWARGS,
        ),
        _option(
            "--counts",
            help="CSV with file, sheet and rows: the expected rows of each workbook",
        ),
    ),
)
_PERIOD_OPTIONS = (
    _option(
        "--start-date", type=date.fromisoformat, default=catalog.DEFAULT_PERIOD.start
    ),
    _option("--end-date", type=date.fromisoformat, default=catalog.DEFAULT_PERIOD.end),
)
_DATABASE_OPTION = _option(
    "--database",
    nargs="?",
    const="",
    metavar="JDBC_URL",
    help="without a URL, as PGHOST etc. say",
)
_EXPORTS_OPTION = _option("--exports", help="the target folder of the split command")
_LOADED_OPTION = _option("--loaded", help="the target folder of the load command")
_SINGLE_LINE_OPTION = _option(
    "--single-line",
    dest="multi_line",
    action="store_false",
    help="no CSV field spans lines, so files can be split",
)
_DELTA_OPTION = _option(
    "--delta",
    dest="open_table",
    action="store_const",
    const=DeltaTable,
    default=Table,
    help="Bronze is in Delta Lake",
)
_BRONZE_OPTIONS = (
    _option("--bronze", required=True, help="the target folder of the ingest command"),
    _option(
        "--delivery",
        type=int,
        help="take only this file_id or delivery_id, where deliveries share ids",
    ),
    _DELTA_OPTION,
)


@_command("split", *_WORKBOOK_OPTIONS)
def split_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate workbooks and export their sheets as CSV."""
    report = split(_read_workbooks(spark, args), args.target)
    require_checks_passed(
        report.selectExpr(
            "file_id", "sheet_name", "sheet_status", "sheet_status = 'ok' AS passed"
        ),
        "A workbook",
    )
    return report


@_command(
    "load",
    _mutually_exclusive(
        _option("--inbox", help="many small deliveries, one folder each"),
        _option(
            "--folder",
            help="one delivery of any size: customers.csv, orders.csv and so on",
        ),
        _EXPORTS_OPTION,
    ),
    _SINGLE_LINE_OPTION,
    _DATABASE_OPTION,
)
def load_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV files into the operational tables, enforcing constraints, and optionally copy them to a database."""
    if args.inbox:
        report = load_files(scan_inbox(spark, args.inbox), args.target)
    elif args.folder:
        report = load_folder(
            spark, args.folder, args.target, multi_line=args.multi_line
        )
    else:
        report = load_exports(spark, args.exports, args.target)
    require_checks_passed(
        report.selectExpr("*", "load_status != 'rejected' AS passed"), "A delivery"
    )
    if args.database is not None:
        copy_to_database(spark, args.target, _get_database(args))
    return report


@_command("audit", _mutually_exclusive(_DATABASE_OPTION, _LOADED_OPTION))
def audit_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count rows and orphaned records in the operational tables."""
    tables = {
        source.name: source.read(spark)
        for source in _get_operational_sources(spark, args)
    }
    return run_audit(tables, catalog.FOREIGN_KEYS, args.target)


@_command(
    "land",
    *_PERIOD_OPTIONS,
    _option("--mode", choices=MODES, default="auto"),
    _option("--stores", help="CSV with store_id, latitude and longitude"),
    _option("--sample", help="CSV with the offline weather sample"),
    _EXPORTS_OPTION,
    _option(
        "--endpoint",
        default=PUBLIC_ARCHIVE,
        help="the weather archive to ask (default: %(default)s)",
    ),
    _option("--time-zone", default=STORE_TIME_ZONE),
    _option(
        "--stop-on-failure",
        action="store_true",
        help="a connection sends nothing after its first failure",
    ),
)
def land_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Land daily weather data for each store from the weather API or the offline sample."""

    def read_optional_input(path: str | None, dataset: Dataset) -> DataFrame | None:
        if path:
            return read_csv(spark, path)
        return read_sheet(spark, args.exports, dataset) if args.exports else None

    service = LiveService(
        args.endpoint, args.time_zone, stop_on_failure=args.stop_on_failure
    )
    stores = read_optional_input(args.stores, catalog.STORES)
    sample = read_optional_input(args.sample, catalog.WEATHER_SAMPLE)
    period = Period(args.start_date, args.end_date)
    report = land_weather(
        spark,
        args.target,
        period,
        args.mode,
        service=service,
        stores=stores,
        sample=sample,
    )
    schema = "outcome string, failed_requests bigint, source string, record_count bigint, path string"
    return literal_frame(
        spark,
        [(*dataclasses.astuple(report), *Table(spark, args.target).data_paths())],
        schema,
    )


@_command(
    "ingest",
    _mutually_exclusive(_DATABASE_OPTION, _LOADED_OPTION, required=False),
    _mutually_exclusive(
        _option("--flat-files", help="folder with products.csv, stores.csv and so on"),
        _EXPORTS_OPTION,
        required=False,
    ),
    _option(
        "--landing", help="the target folder of the land command, or JSON Lines files"
    ),
    _option(
        "--only",
        nargs="+",
        metavar="TABLE",
        help="reprocess these tables and leave the others",
    ),
    _option("--run-id", help="give the same id again to resume a run that stopped"),
    _option(
        "--compare",
        action="store_true",
        help="read the sources again and compare their values with Bronze",
    ),
    _SINGLE_LINE_OPTION,
    _DELTA_OPTION,
)
def ingest_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Snapshot the operational tables, master files and landed weather into Bronze."""
    sources = _get_operational_sources(spark, args)
    if args.flat_files:
        paths = {
            dataset.name: f"{args.flat_files}/{dataset.name}.csv"
            for dataset in catalog.MASTER
        }
        sources += [
            bronze.csv_source(name, path, args.multi_line)
            for name, path in paths.items()
        ]
    if args.exports:
        sources += [
            exported_source(spark, args.exports, dataset) for dataset in catalog.MASTER
        ]
    if args.landing:
        sources.append(
            bronze.landing_source(catalog.WEATHER, args.landing, LANDED_FIELDS)
        )
    selected_sources = [
        source for source in sources if not args.only or source.name in args.only
    ]
    manifest = bronze.ingest(
        spark,
        selected_sources,
        args.target,
        run_id=args.run_id,
        open_table=args.open_table,
    )
    if args.compare:
        require_checks_passed(
            bronze.compare_content(
                spark, selected_sources, args.target, args.open_table
            ),
            "The comparison with the sources",
        )
    return manifest


@_command(
    "verify",
    _option(
        "--expect",
        help="by default all nine, as in the manifest",
        **_EXPECTED_COUNT_KWARGS,
    ),
    _DELTA_OPTION,
)
def verify_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check the row counts and lineage of the Bronze tables."""
    manifest_counts = bronze.read_manifest(spark, args.target).select(
        "table_name", "row_count"
    )
    expected = (
        dict(args.expect)
        if args.expect
        else dict.fromkeys(catalog.BRONZE_TABLES, 0) | dict(manifest_counts.collect())
    )
    return bronze.verify_tables(spark, args.target, expected, args.open_table)


@_command("chain", *_WORKBOOK_OPTIONS, *_PERIOD_OPTIONS)
def chain_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the end-to-end pipeline from workbooks to verified Bronze tables."""
    report = run_pipeline(
        _read_workbooks(spark, args),
        args.target,
        Period(args.start_date, args.end_date),
    )
    require_checks_passed(
        report.selectExpr("file_id", "failed_gate", "failed_gate IS NULL AS passed"),
        "A workbook",
    )
    return report


@_command("consolidate", *_WORKBOOK_OPTIONS)
def consolidate_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Consolidate branch workbooks with overlapping IDs and report chain-wide sales."""
    report = consolidate(_read_workbooks(spark, args), args.target)
    require_checks_passed(
        Table(spark, f"{args.target}/branches")
        .read()
        .selectExpr("*", "cause IS NULL AS passed"),
        "A workbook",
    )
    return report


@_command(
    "publish",
    _EXPORTS_OPTION,
    _option("--landing", help="the target folder of the land command"),
)
def publish_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the exported sheets and landed weather data to stable paths for external consumers."""
    groups = catalog.SOURCE_GROUPS if args.exports else {}
    sheets = {
        dataset.name: read_sheet(spark, args.exports, dataset)
        for group in groups.values()
        for dataset in group
    }
    if sheets:
        require_no_id_collisions(sheets, catalog.OPERATIONAL, catalog.MASTER)
    frames = {
        group: {
            dataset.name: sheets[dataset.name].drop("file_id")
            for dataset in groups[group]
        }
        for group in groups
    }
    weather = Table(spark, args.landing).read() if args.landing else None
    return publish_outbox(spark, frames, weather, args.target)


@_command(
    "extract",
    _DATABASE_OPTION,
    _option("--table", default="orders"),
    _option("--changed-at", default="updated_at"),
)
def extract_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally extract a database table, appending rows changed since the last watermark."""
    table = Table(spark, args.target)
    source = bronze.database_source(
        _get_database(args),
        args.table,
        args.changed_at,
        after=table.bookmark(WATERMARK_KEY),
    )
    rows_added = extract_changes(source, table, args.changed_at)
    return literal_frame(
        spark,
        [(rows_added, table.bookmark(WATERMARK_KEY))],
        "rows_added bigint, mark string",
    )


@_command(
    "stream",
    _option(
        "--events",
        required=True,
        help="the folder in which CSV files of cart events appear",
    ),
    _option(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '1 minute'; else stop when all is read",
    ),
    _option(
        "--state-partitions",
        type=int,
        help="how many parts remember the events seen; fixed at the first start",
    ),
)
def stream_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Deduplicate the cart event stream and refresh the hourly totals, carts and sessions derived from it."""
    refresh_callbacks = [
        carts.refresh_hourly_additions,
        carts.refresh_carts,
        carts.refresh_sessions,
    ]
    deliveries = stream_csv(spark, args.events, catalog.EVENT_DELIVERIES)
    deduplicate_events(
        deliveries, args.target, refresh_callbacks, args.every, args.state_partitions
    ).awaitTermination()
    tables = {
        name: Table(spark, f"{args.target}/{name}")
        for name in ("events", "hourly_additions", "carts", "sessions")
    }
    if not tables["events"].exists():
        raise CheckFailed(f"No events have arrived in {args.events}")
    return row_counts({name: table.read() for name, table in tables.items()})


@_command("check", *_BRONZE_OPTIONS)
def check_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build data quality reports for the Bronze tables: constraints, keys, profiles and reconciliations."""
    return build_quality_reports(spark, _read_bronze_tables(spark, args), args.target)


@_command("refine", *_BRONZE_OPTIONS)
def refine_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the Silver and Gold tables from Bronze."""
    return build_silver_and_gold(spark, _read_bronze_tables(spark, args), args.target)


@_command(
    "learn",
    *_BRONZE_OPTIONS,
    _option("--cutoff", type=date.fromisoformat, default=DEFAULT_CUTOFF),
)
def learn_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Mine Bronze for itemsets, duplicate accounts, segments and anomalies, and predict from the cutoff date onward."""
    return train_models(
        spark, _read_bronze_tables(spark, args), args.target, args.cutoff
    )


@_command(
    "table",
    _mutually_exclusive(
        _option(
            "--restore",
            type=int,
            metavar="VERSION",
            help="make this version current again",
        ),
        _option(
            "--compact",
            action="store_true",
            help="merge the small files that appends have left",
        ),
        _option(
            "--expired",
            type=int,
            metavar="KEEP",
            help="list folders that the newest KEEP versions don't need",
        ),
        required=False,
    ),
)
def table_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the target table's version history, newest first, or run table maintenance."""
    table = Table(spark, args.target)
    if args.expired is not None:
        return literal_frame(
            spark,
            [(path,) for path in table.expired_paths(args.expired)],
            "path string",
        )
    if args.restore is not None:
        table.restore(args.restore)
    if args.compact:
        table.compact()
    versions = [
        (version.number, version.operation, version.committed_at, version.rows_written)
        for version in table.history()[::-1]
    ]
    return literal_frame(
        spark,
        versions,
        "version_no int, operation string, committed_at string, rows_written bigint",
    )


def _read_workbooks(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    files = scan_inbox(spark, args.inbox, dict(args.expect or ()))
    return (
        override_declared_counts(files, read_csv(spark, args.counts))
        if args.counts
        else files
    )


def _read_bronze_tables(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, DataFrame]:
    return bronze.read_bronze(spark, args.bronze, args.open_table, args.delivery)


def _get_database(args: argparse.Namespace) -> Database:
    return Database.from_environment(url=args.database)


def _get_operational_sources(
    spark: SparkSession, args: argparse.Namespace
) -> list[bronze.Source]:
    if args.database is not None:
        return [
            bronze.database_source(_get_database(args), name, column)
            for name, column in _PARTITION_COLUMNS.items()
        ]
    names = [dataset.name for dataset in catalog.OPERATIONAL] if args.loaded else []
    return [
        bronze.frame_source(name, Table(spark, f"{args.loaded}/{name}").read())
        for name in names
    ]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--target", required=True, help="the folder that the job writes to"
        )
        for option in options:
            option(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its report. Return exit code 1 if a data check fails."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        with materialization_scope():
            args.run(SparkSession.getActiveSession() or build_session(), args).show(
                _MAX_DISPLAY_ROWS, truncate=False
            )
    except CheckFailed as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0
