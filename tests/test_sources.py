"""Tests for the source readers. All test data, including the corrupt files, is synthetic."""

from datetime import date

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.files import (
    RawCell,
    make_branch_sheets,
    with_cell_value,
    csv_bytes,
    workbook_bytes,
)
from tillhouse.catalog import ORDER_ITEMS, ORDERS
from tillhouse.operators.rules import CheckFailed
from tillhouse.plans import bronze
from tillhouse.sources.csv import read_csv, read_typed_csv
from tillhouse.sources.jsonl import read_jsonl
from tillhouse.sources.xlsx import decode_workbook


def parse_sheets(content: bytes, **options) -> dict:
    sheets = {}
    for name, row_no, cells, _ in decode_workbook(content, **options):
        sheets.setdefault(name, {})[row_no] = cells
    return sheets


def test_read_csv_preserves_raw_text(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        '﻿id,name\r\n007," Tea, ""green""\nloose "\r\n\r\n8,\r\n'.encode()
    )
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [("id", "string"), ("name", "string")]
    assert collect_rows(df) == [("007", ' Tea, "green"\nloose '), ("8", None)]


def test_read_typed_csv_fails_on_any_malformed_record(spark, tmp_path):
    path = tmp_path / "items.csv"
    valid_csv = csv_bytes(make_branch_sheets()["order_items"])
    path.write_bytes(valid_csv)
    assert_same_rows(
        read_typed_csv(spark, str(path), ORDER_ITEMS).select("quantity", "line_total"),
        [(1, 4), (2, 6)],
    )
    invalid_csv = csv_bytes(
        with_cell_value(make_branch_sheets(), "order_items", 2, "quantity", "4.5")[
            "order_items"
        ]
    )
    for content, message in (
        (invalid_csv, "unreadable quantity"),
        (valid_csv + b"L3,O1\n", "wrong field count"),
    ):
        path.write_bytes(content)
        with pytest.raises(CheckFailed, match=message):
            read_typed_csv(spark, str(path), ORDER_ITEMS)


def test_read_jsonl_infers_sorted_schema_and_includes_known_fields(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text('{"z": 1, "day": "2026-06-01"}\n{"z": 1.5}\n')
    actual_df = read_jsonl(spark, str(tmp_path), known_fields=["rain", "z"])
    assert actual_df.dtypes == [("day", "string"), ("rain", "string"), ("z", "double")]


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('<c r="A2"><v>1.50E+3</v></c>', "1.50E+3"),
        ('<c r="A2" s="2"><v>46174</v></c>', "2026-06-01 00:00:00"),
        ('<c r="A2" s="1"><v>46174.999999</v></c>', "2026-06-02 00:00:00"),
        ('<c r="A2" s="1"><v>1e12</v></c>', "1e12"),
        ('<c r="A2" s="3"><v>12</v></c>', "12"),
        ('<c t="b"><v>0</v></c>', "False"),
        ('<c r="A2" t="str"><f>B1</f><v>result</v></c>', "result"),
        (
            '<c r="A2" t="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></is></c>',
            "rich",
        ),
    ],
)
def test_cell_is_decoded_as_text(cell, text):
    assert parse_sheets(workbook_bytes({"s": [["h"], [RawCell(cell)]]})) == {
        "s": {1: ["h"], 2: [text]}
    }


def test_skipped_and_empty_cells_do_not_shift_positions():
    rows = [
        [],
        [RawCell('<c r="A2" s="3"/>'), ""],
        [RawCell('<c r="AB3"><v>1</v></c>')],
    ]
    assert parse_sheets(workbook_bytes({"s": rows})) == {
        "s": {1: [], 3: [None] * 27 + ["1"]}
    }


def test_workbook_with_one_corrupt_sheet_yields_no_sheets():
    assert (
        parse_sheets(workbook_bytes({"fine": [["h"]], "cut": [[RawCell("<c><v>1")]]}))
        == {}
    )
    assert (
        parse_sheets(workbook_bytes({"s": [[RawCell('<c t="s"><v>9</v></c>')]]})) == {}
    )


@pytest.mark.parametrize("method", [12, 14, 99])
def test_workbook_with_wrong_compression_method_yields_no_sheets(method):
    # Corrupt the workbook by overwriting the compression method of every ZIP central directory entry.
    prefix, *entries = workbook_bytes(make_branch_sheets()).split(b"PK\x01\x02")
    corrupted = b"PK\x01\x02".join(
        [prefix, *(entry[:6] + bytes([method]) + entry[7:] for entry in entries)]
    )
    assert parse_sheets(corrupted) == {}


def test_workbook_exceeding_row_buffer_parses_identically_and_fails_atomically():
    content = workbook_bytes(make_branch_sheets())
    assert parse_sheets(content, held_rows=2) == parse_sheets(content) != {}
    assert (
        parse_sheets(
            workbook_bytes({**make_branch_sheets(), "cut": [[RawCell("<c><v>1")]]}),
            held_rows=2,
        )
        == {}
    )
