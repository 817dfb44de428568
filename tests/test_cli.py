"""End-to-end tests that run the CLI commands in sequence on local files."""

from pathlib import Path

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.files import (
    NOON,
    make_branch_sheets,
    with_cell_value,
    count_sheet_rows,
    csv_bytes,
    workbook_bytes,
)
from tests.support.sessions import embedded_database_url
from tillhouse.cli import main
from tillhouse.plans.bronze import read_bronze
from tillhouse.sinks.table import Table
from tillhouse.workspace import get_shared_dir


def run(command, target, *args):
    return main([command, "--target", *map(str, (target, *args))])


def write_delivery(folder: Path, sheets: dict) -> Path:
    folder.mkdir(parents=True)
    for name, rows in sheets.items():
        (folder / f"{name}.csv").write_bytes(csv_bytes(rows))
    return folder


def read_stored_table(spark, path):
    return Table(spark, str(path)).read()


@pytest.fixture(scope="module")
def bronze(spark, tmp_path_factory):
    """Build a Bronze directory from one delivery using the load, land and ingest commands."""
    root = tmp_path_factory.mktemp("commands")
    delivery_dir = write_delivery(root / "inbox" / "branch", make_branch_sheets())
    assert run("load", root / "loaded", "--inbox", delivery_dir.parent) == 0
    assert run("audit", root / "audit", "--loaded", root / "loaded") == 0
    assert (
        run(
            "land",
            root / "landing",
            "--mode",
            "fallback",
            "--sample",
            delivery_dir / "weather_sample.csv",
        )
        == 0
    )
    source_args = (
        "--loaded",
        root / "loaded",
        "--flat-files",
        delivery_dir,
        "--landing",
        root / "landing",
    )
    assert run("ingest", root / "bronze", *source_args, "--compare") == 0
    return root / "bronze"


def test_verify_fails_on_row_count_mismatch(bronze, capsys):
    assert run("verify", bronze) == 0
    assert run("verify", bronze, "--expect", "orders=1", "weather=3") == 1
    assert "count_mismatch" in capsys.readouterr().err


def test_verify_requires_all_nine_tables(spark, tmp_path, capsys):
    assert (
        run(
            "ingest",
            tmp_path / "bronze",
            "--flat-files",
            write_delivery(tmp_path / "files", make_branch_sheets()),
        )
        == 0
    )
    assert run("verify", tmp_path / "bronze") == 1
    assert capsys.readouterr().err.count("missing_table") == 5


def test_refine_builds_gold_and_cleans_up_temporary_copies(spark, bronze, tmp_path):
    copies_dir = Path(
        get_shared_dir(spark).removeprefix("file:"), "tillhouse", "copies"
    )
    copies_before = set(copies_dir.glob("*"))
    assert run("refine", tmp_path, "--bronze", bronze) == 0
    (rain_sales,) = (
        read_stored_table(spark, tmp_path / "gold/sales_by_rain")
        .filter("rain_band = 'light'")
        .collect()
    )
    (daily_sales,) = read_stored_table(
        spark, tmp_path / "gold/daily_store_sales"
    ).collect()
    assert (rain_sales.day_count, daily_sales.store_id, str(daily_sales.revenue)) == (
        1,
        "S1",
        "11.01",
    )
    assert read_stored_table(spark, tmp_path / "silver/closed/weather").count() == 2
    assert (
        str(
            read_stored_table(spark, tmp_path / "gold/daily_store_report")
            .first()
            .paid_amount
        )
        == "11.01"
    )
    assert set(copies_dir.glob("*")) == copies_before


def test_check_reports_findings_without_failing(spark, bronze, tmp_path):
    assert run("check", tmp_path, "--bronze", bronze) == 0
    missing_keys = [
        ("order_items", "product_id", product_id, 1, False)
        for product_id in ("P1", "P9")
    ]
    assert_same_rows(
        read_stored_table(spark, tmp_path / "quality/unknown_keys"), missing_keys
    )
    assert collect_rows(
        read_stored_table(spark, tmp_path / "quality/constraints")
        .groupBy("passed")
        .count()
    ) == [(True, 77)]


def test_learn_forecasts_from_cutoff_date(spark, bronze, tmp_path):
    assert run("learn", tmp_path, "--bronze", bronze, "--cutoff", "2026-07-01") == 0
    dates = sorted(
        str(row.forecast_date)
        for row in read_stored_table(
            spark, tmp_path / "models/demand_forecast"
        ).collect()
    )
    assert (dates[0], len(dates)) == ("2026-07-01", 30)


def test_database_load_and_extract_round_trip(spark, tmp_path):
    delivery_dir = write_delivery(tmp_path / "files", make_branch_sheets())
    db_args = ("--database", embedded_database_url(spark))
    assert run("load", tmp_path / "loaded", "--folder", delivery_dir, *db_args) == 0
    assert run("ingest", tmp_path / "bronze", *db_args, "--compare") == 0
    assert read_stored_table(spark, tmp_path / "bronze/order_items").count() == 2
    for _ in range(2):
        assert run("extract", tmp_path / "changes", *db_args) == 0
    assert collect_rows(
        read_stored_table(spark, tmp_path / "changes").select("order_id", "updated_at")
    ) == [("O1", NOON)]


@pytest.mark.parametrize(
    ("sheets", "cause"),
    [
        (
            with_cell_value(make_branch_sheets(), "orders", 1, "status", "lost"),
            "status:allowed",
        ),
        (
            {
                name: rows
                for name, rows in make_branch_sheets().items()
                if name != "orders"
            },
            "no file",
        ),
    ],
)
def test_folder_load_stops_at_first_rejected_dataset(spark, tmp_path, sheets, cause):
    assert (
        run(
            "load",
            tmp_path / "loaded",
            "--folder",
            write_delivery(tmp_path / "files", sheets),
        )
        == 1
    )
    report = {
        row.dataset: row
        for row in read_stored_table(spark, tmp_path / "loaded/report").collect()
    }
    statuses = [
        report[name].load_status
        for name in ("customers", "orders", "order_items", "payments")
    ]
    assert (statuses, report["orders"].cause) == (
        ["loaded", "rejected", "skipped", "skipped"],
        cause,
    )


@pytest.fixture
def workbook(tmp_path):
    """Write a valid workbook and return the CLI arguments for its path and expected row counts."""
    sheets = make_branch_sheets()
    (tmp_path / "branch.xlsx").write_bytes(workbook_bytes(sheets))
    expected_counts = [
        f"{name}={count}" for name, count in count_sheet_rows(sheets).items()
    ]
    return "--inbox", tmp_path / "branch.xlsx", "--expect", *expected_counts


def test_split_fails_on_row_count_mismatch(spark, workbook, target):
    assert run("split", target, *workbook) == 0
    assert run("split", target, *workbook, "orders=2") == 1


def test_workbook_is_ingested_into_bronze_step_by_step(spark, workbook, tmp_path):
    export_args = "--exports", tmp_path / "exports"
    assert run("split", tmp_path / "exports", *workbook) == 0
    assert run("load", tmp_path / "loaded", *export_args) == 0
    assert run("land", tmp_path / "landing", *export_args, "--mode", "fallback") == 0
    source_args = (
        *export_args,
        "--loaded",
        tmp_path / "loaded",
        "--landing",
        tmp_path / "landing",
    )
    assert run("ingest", tmp_path / "bronze", *source_args) == 0
    assert (
        run(
            "verify",
            tmp_path / "bronze",
            "--expect",
            "customers=2",
            "products=1",
            "promotions=0",
            "weather=2",
        )
        == 0
    )
    assert (
        run(
            "publish",
            tmp_path / "outbox",
            *export_args,
            "--landing",
            tmp_path / "landing",
        )
        == 0
    )
    (part_file,) = (tmp_path / "outbox/source/postgres_seed/order_items.csv").glob(
        "part-*"
    )
    assert part_file.read_bytes() == csv_bytes(make_branch_sheets()["order_items"])


def test_different_sized_workbooks_with_overlapping_ids_are_not_merged(
    spark, tmp_path, capsys
):
    branches = {"north": make_branch_sheets(), "south": make_branch_sheets()}
    branches["south"]["order_items"].pop()
    counts = [["file", "sheet", "rows"]]
    for name, sheets in branches.items():
        (tmp_path / "inbox" / name).mkdir(parents=True)
        (tmp_path / "inbox" / name / "book.xlsx").write_bytes(workbook_bytes(sheets))
        counts += [
            [f"{name}/book.xlsx", *count] for count in count_sheet_rows(sheets).items()
        ]
    (tmp_path / "counts.csv").write_bytes(csv_bytes(counts))
    workbook_args = "--inbox", tmp_path / "inbox", "--counts", tmp_path / "counts.csv"
    assert run("chain", tmp_path / "lake", *workbook_args) == 0
    assert run("refine", tmp_path / "lake", "--bronze", tmp_path / "lake/bronze") == 1
    assert "would be merged" in capsys.readouterr().err

    file_id = read_stored_table(spark, tmp_path / "lake/bronze/orders").first().file_id
    assert (
        read_bronze(spark, str(tmp_path / "lake/bronze"), delivery=file_id)[
            "orders"
        ].count()
        == 1
    )
    assert run("consolidate", tmp_path / "chain", *workbook_args) == 0
    assert collect_rows(
        read_stored_table(spark, tmp_path / "chain/chain_sales").select(
            "order_count", "revenue"
        )
    ) == [(2, 14)]


def test_stream_deduplicates_redelivered_events(spark, tmp_path):
    header, event = make_branch_sheets()["stream_events"]
    events_dir = write_delivery(
        tmp_path / "events",
        {"first": [[*header, "received_ts"], [*event, NOON], [*event, NOON]]},
    )
    assert run("stream", tmp_path / "live", "--events", events_dir) == 0
    assert collect_rows(
        read_stored_table(spark, tmp_path / "live/carts").select("order_id", "units")
    ) == [("O1", 1)]


def test_table_command_compacts_and_restores(spark, target, capsys):
    table = Table(spark, target, "json")
    for start in range(3):
        table.append(spark.range(start, start + 1))
    assert run("table", target, "--compact") == 0
    assert (len(table.data_paths()), table.version().format, table.read().count()) == (
        1,
        "json",
        3,
    )
    (compacted_path,) = table.data_paths()
    assert (
        run("table", target, "--restore", 1)
        == run("table", target, "--expired", 1)
        == 0
    )
    assert (
        collect_rows(table.read()) == [(0,)]
        and compacted_path in capsys.readouterr().out
    )
