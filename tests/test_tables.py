"""Tests that table commits are atomic and that merges rewrite only the affected partitions."""

import json
import random
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.failures import (
    INJECTED_FAILURE_MESSAGE,
    make_failing_ids,
    fail_before_commit,
)
from tests.support.tables import make_dataframe
from tillhouse.catalog import ORDERS
from tillhouse.gold.stores import refresh_daily_totals
from tillhouse.operators.frames import literal_frame
from tillhouse.silver.orders import current_orders_table
from tillhouse.sinks.exports import export_csv, export_table, land_jsonl
from tillhouse.sinks.journal import Journal
from tillhouse.sinks.merge import upsert
from tillhouse.sinks.table import Table, get_partition_label


def order(order_id, month, version, status="completed", store_id="S1"):
    timestamps = {
        "order_ts": datetime(2026, month, 1),
        "updated_at": datetime(2026, 9, version),
    }
    return {
        "order_id": order_id,
        "store_id": store_id,
        "status": status,
        "total_amount": Decimal(10),
        **timestamps,
    }


def test_table_can_be_overwritten_from_its_own_snapshot(spark, target):
    table = Table(spark, target)
    table.replace(spark.range(10))
    original_df = table.read()
    version = table.replace(
        original_df.filter("id < 3").selectExpr("string(id) AS name")
    )
    assert (version.number, version.rows_written, table.read().columns) == (
        2,
        3,
        ["name"],
    )
    assert original_df.count() == table.read(1).count() == 10


def test_failed_write_preserves_previous_version_and_needs_no_cleanup(spark, target):
    table = Table(spark, target)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.replace(make_failing_ids(spark))
    assert_same_rows(table.read(), [(0,), (1,)])
    assert table.replace(spark.range(5)).number == 2
    expired = table.expired_paths(keep_versions=1)
    assert len(expired) == 2 and not set(expired) & set(table.data_paths())


def test_previous_version_can_be_restored(spark, target):
    table = Table(spark, target)
    table.replace(spark.range(4))
    table.replace(spark.range(0).selectExpr("id", "id AS other"))
    table.restore(1)
    expected = [
        (1, "overwrite", 4, 1, False),
        (2, "overwrite", 0, 2, False),
        (3, "restore", 4, 1, True),
    ]
    assert_same_rows(table.summarise_history(), expected)
    with pytest.raises(LookupError):
        table.restore(9)


def test_append_preserves_schema_and_bookmarks(spark, target):
    table = Table(spark, target, partition="id % 2")
    table.append(spark.range(2), mark=1)
    table.append(spark.range(2, 4))
    with pytest.raises(ValueError, match="Cannot append"):
        table.append(spark.range(1).toDF("other"))
    assert_same_rows(table.changes(1, 2), [(2, 1), (3, 1)])
    assert len(Table(spark, target).compact().folders) == 2
    assert table.bookmark("mark") == 1
    assert_same_rows(table.read(partitions={"1"}), [(1,), (3,)])


def test_append_allows_new_columns_but_rejects_type_or_format_changes(spark, target):
    table = Table(spark, target)
    table.append(spark.range(1))
    table.append(spark.range(1, 2).selectExpr("'new' AS note", "id"))
    assert_same_rows(table.read(), [(None, 0), ("new", 1)])
    with pytest.raises(ValueError, match="Cannot append"):
        table.append(table.read().selectExpr("note", "string(id) AS id"))
    with pytest.raises(ValueError, match="Cannot append"):
        Table(spark, target, "json").append(table.read())


def test_conflicting_concurrent_commit_is_rejected(spark, target):
    table = Table(spark, target)
    base_version = table.replace(spark.range(1))
    staged = table.stage(spark.range(2))
    table.replace(spark.range(3))
    with pytest.raises(FileExistsError):
        table.commit(base_version, "overwrite", staged, staged.folders, {})
    assert table.read().count() == 3


def test_csv_export_round_trips_special_characters(spark, target):
    rng = random.Random(1)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        "\n",
        "\r\n",
        "\r",
        "\\",
        "#",
        "\t",
        "é",
        "\U0001f600",
        " ",
        "null",
        "'",
    ]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randint(0, 5))) or None for _ in "ab")
        for _ in range(2000)
    ]
    df = literal_frame(spark, rows, "a string, b string")
    entry = export_csv(spark, {"group": {"texts": df}}, target).first()
    assert tuple(entry)[:4] == ("texts", "group", 2000, "a,b")
    assert_same_rows(export_table(spark, target, "group", "texts").read(), rows)
    files = [
        plain.parse_csv_rows(path.read_bytes())
        for path in Path(target, entry.file).glob("*.csv")
    ]
    assert {tuple(file[0]) for file in files} == {("a", "b")}
    assert_same_rows(
        [[text or None for text in record] for file in files for record in file[1:]],
        rows,
    )


def test_land_jsonl_overwrites_output_and_preserves_nulls_and_non_ascii_text(
    spark, target
):
    land_jsonl(spark.range(3), target)
    df = literal_frame(
        spark,
        [("Zoë \U0001f600", None, date(2026, 6, 1))],
        "name string, rain double, day date",
    )
    land_jsonl(df, target, datetime(2026, 10, 6, tzinfo=timezone.utc))
    text = "".join(
        path.read_text()
        for path in Path(*Table(spark, target).data_paths()).glob("*.json")
    )
    extraction_ts = "2026-10-06T00:00:00.000000+00:00"
    assert json.loads(text) == {
        "name": "Zoë \U0001f600",
        "rain": None,
        "day": "2026-06-01",
        "_extraction_ts": extraction_ts,
    }
    assert "Zoë \U0001f600" in text


def test_upsert_is_idempotent_and_ignores_stale_records(spark, target):
    table = current_orders_table(spark, target)
    upsert(
        table,
        make_dataframe(
            spark,
            ORDERS,
            order("may", 5, 1),
            order("moves", 6, 1),
            order("stays", 6, 5),
        ),
        ORDERS,
    )
    may_folder = next(
        folder
        for folder in table.version().folders
        if get_partition_label(folder) == "2026-05-01"
    )
    batch_df = make_dataframe(
        spark,
        ORDERS,
        order("moves", 7, 3),
        order("stays", 6, 2),
        order("new", 5, 1),
        order(None, 5, 1),
    )
    with fail_before_commit(target):
        upsert(table, batch_df, ORDERS)
    assert table.read().count() == 3
    upsert(table, batch_df, ORDERS)
    upsert(table, batch_df, ORDERS)
    actual_df = table.read().selectExpr("order_id", "day(updated_at)", "last_action")
    expected = [
        ("may", 1, "initial"),
        ("moves", 3, "updated"),
        ("stays", 5, "initial"),
        ("new", 1, "inserted"),
    ]
    assert_same_rows(actual_df, expected)
    assert table.version().number == 2 and may_folder in table.version().folders


def test_daily_totals_reflect_returns_and_store_changes_after_failed_commit(
    spark, target
):
    initial_df = make_dataframe(
        spark,
        ORDERS,
        order("a", 5, 1),
        order("b", 6, 1),
        order("c", 7, 1),
        order("d", 7, 1),
    )
    may_folder = min(
        refresh_daily_totals(initial_df, target).version().folders,
        key=get_partition_label,
    )
    updates_df = make_dataframe(
        spark, ORDERS, order("b", 6, 2, "returned"), order("c", 7, 2, store_id="S2")
    )
    with fail_before_commit("daily_totals"):
        refresh_daily_totals(updates_df, target)
    refresh_daily_totals(updates_df, target)
    totals = refresh_daily_totals(updates_df, target)
    actual = collect_rows(
        totals.read().selectExpr(
            "store_id", "month(order_date)", "order_count", "revenue"
        )
    )
    assert_same_rows(actual, [("S1", 5, 1, 10), ("S1", 7, 1, 10), ("S2", 7, 1, 10)])
    assert totals.version().number == 2 and may_folder in totals.version().folders


def test_returned_order_rewrites_only_its_date_partition(spark, target):
    def make_june_order(day, store_id):
        order_ts = datetime(2026, 6, day)
        return {
            **order(f"{day}-{store_id}", 6, 1, store_id=store_id),
            "order_ts": order_ts,
            "updated_at": order_ts,
        }

    june_orders = [
        make_june_order(day, store_id) for day in range(1, 21) for store_id in "ABC"
    ]
    refresh_daily_totals(make_dataframe(spark, ORDERS, *june_orders), target)
    returned_order = {
        **make_june_order(7, "B"),
        "status": "returned",
        "updated_at": datetime(2026, 7, 1),
    }
    totals = refresh_daily_totals(make_dataframe(spark, ORDERS, returned_order), target)
    assert (
        Table(spark, f"{target}/orders").version().rows_written,
        totals.version().rows_written,
    ) == (3, 2)
    assert totals.read().count() == 59


def test_journal_finds_last_entry_number_at_every_length(spark, target):
    journal = Journal(spark, target)
    for entry_count in range(18):
        assert journal.last_number() == entry_count
        journal.add({})
