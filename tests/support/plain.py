"""Plain Python reference implementations of the file ingestion jobs, processing one file at a time."""

from __future__ import annotations

import csv
import io
import json
import re
import zipfile
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import zip_longest
from xml.dom import minidom

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.files import HEADERS
from tillhouse.sql_terms import OPERATIONAL, breaks_row_rule, dataset_name, row_rules

DATASET_GROUPS = dict(
    zip(HEADERS, ["postgres_seed"] * 4 + ["flat_files"] * 4 + ["weather", "streaming"])
)
CSV_DATASETS = list(HEADERS)[:5]
NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]{1,2})?"


def _require_pattern(text: str, pattern: str) -> str:
    if not re.fullmatch(pattern, text.strip(" "), re.ASCII):
        raise ValueError(text)
    return text.strip(" ")


def number(text: str) -> float:
    return float(_require_pattern(text, NUMBER_PATTERN))


def parse_money(text: str) -> Decimal:
    if abs(amount := Decimal(_require_pattern(text, NUMBER_PATTERN))) >= Decimal(
        "999999999999.995"
    ):
        raise ValueError(text)
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP) + 0


def parse_integer(text: str) -> int:
    if not -(2**31) <= (value := int(_require_pattern(text, r"[+-]?\d+"))) < 2**31:
        raise ValueError(text)
    return value


def parse_date(text: str) -> date:
    return date.fromisoformat(_require_pattern(text, r"\d{4}-\d\d-\d\d"))


def moment(text: str) -> datetime:
    return datetime.fromisoformat(
        _require_pattern(text, r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d")
    )


def parse_boolean(text: str) -> bool:
    return _require_pattern(text, "(?i)true|false|t|f|yes|no|y|n|1|0")[0] in "tTyY1"


_COLUMN_PARSERS = {
    **dict.fromkeys(
        "subtotal discount_amount tax_amount total_amount unit_price line_total amount".split(),
        parse_money,
    ),
    **dict.fromkeys(("order_ts", "updated_at", "payment_ts"), moment),
    **{
        "quantity": parse_integer,
        "join_date": parse_date,
        "active_flag": parse_boolean,
    },
}


def parse_or_none(parser, text: str | None):
    try:
        return None if text is None else parser(text)
    except ValueError:
        return None


def read_delivered_files(data_dir: str, *formats: str) -> list[dict]:
    files = pq.read_table(f"{data_dir}/source_files.parquet").to_pylist()
    return [file for file in files if file["file_format"] in formats]


def parse_csv_rows(content: bytes) -> list[list[str]]:
    return [
        row
        for row in csv.reader(
            io.StringIO(content.decode("utf-8-sig", "replace"), newline="")
        )
        if row
    ]


def parse_json_object(line: str) -> dict | None:
    try:
        value = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_json_records(content: bytes) -> list[dict]:
    return [
        record
        for record in map(
            parse_json_object, content.decode(errors="replace").split("\n")
        )
        if record is not None
    ]


def parse_workbook_cells(
    content: bytes,
) -> dict[str, dict[tuple[int, int], str]] | None:
    """Return each sheet's non-empty cells keyed by (row, column), or None if the file is not a ZIP archive."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node) -> str:
        return node.nodeValue or "".join(map(get_text, node.childNodes))

    def parse_value(cell) -> str:
        raw_value = get_text(cell)
        cell_type = cell.getAttribute("t")
        if cell_type in ("s", "b"):
            return (
                shared_strings[int(raw_value)]
                if cell_type == "s"
                else str(raw_value == "1")
            )
        if format_ids[int(cell.getAttribute("s") or 0)] in ("14", "22", "164"):
            return str(
                datetime(1899, 12, 30)
                + timedelta(seconds=round(Decimal(raw_value) * 86400))
            )
        return raw_value

    def parse_position(cell) -> tuple[int, int]:
        return (
            int(cell.getAttribute("r")[1:]),
            ord(cell.getAttribute("r")[0]) - ord("A") + 1,
        )

    shared_strings = [
        get_text(item) for item in find_elements("sharedStrings.xml", "si")
    ]
    format_ids = [
        style.getAttribute("numFmtId")
        for style in find_elements("styles.xml", "cellXfs")[0].childNodes
    ]
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    parts = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    return {
        sheet.getAttribute("name"): {
            parse_position(cell): parse_value(cell)
            for cell in find_elements(parts[sheet.getAttribute("r:id")], "c")
            if get_text(cell)
        }
        for sheet in find_elements("workbook.xml", "sheet")
    }


def extract_data_rows(cells: dict, num_columns: int) -> list[list[str]]:
    row_numbers = sorted({row for row, _ in cells} - {1})
    return [
        [cells.get((row, column), "") for column in range(1, num_columns + 1)]
        for row in row_numbers
    ]


def _get_declared_row_count(files: list[dict], dataset: str) -> int | None:
    declarations = [
        entry
        for file in files
        for entry in file["declared_rows"] or []
        if entry["dataset"] == dataset
    ]
    return max((entry["row_count"] for entry in declarations), default=None)


def parse_typed_records(dataset: str, records: list[list[str]]) -> list[dict] | None:
    """The records as typed rows, or None if one has the wrong field count or an unreadable value."""

    def parse_row(fields: list[str]) -> dict:
        pairs = zip(HEADERS[dataset], fields, strict=True)
        return {
            column: _COLUMN_PARSERS.get(column, str)(text) if text else None
            for column, text in pairs
        }

    try:
        return [parse_row(fields) for fields in records]
    except ValueError:
        return None


def reference_load_statuses(records: dict[str, list[list[str]]]) -> dict[str, str]:
    statuses, loaded_keys = {}, {}
    for table in OPERATIONAL:
        name = dataset_name(table)
        primary_key, foreign_key = HEADERS[name][:2]
        rows = parse_typed_records(name, records[name]) if name in records else None
        loaded_keys[primary_key] = {row[primary_key] for row in rows or []} - {None}
        is_valid = rows is not None and len(loaded_keys[primary_key]) == len(rows)
        if is_valid and rows:
            foreign_keys_valid = name == "customers" or all(
                row[foreign_key] in loaded_keys[foreign_key] for row in rows
            )
            invalid_rows = (
                duckdb.from_arrow(pa.Table.from_pylist(rows))
                .filter(breaks_row_rule(table))
                .fetchall()
            )
            is_valid = foreign_keys_valid and not invalid_rows
        statuses[name] = (
            "skipped"
            if "rejected" in statuses.values()
            else "loaded" if is_valid else "rejected"
        )
    return statuses


def _deliveries(files: list[dict]) -> dict[int, list[dict]]:
    deliveries = defaultdict(list)
    for file in files:
        deliveries[file["delivery_id"]].append(file)
    return deliveries


def reference_raw_products(data_dir: str):
    for file in read_delivered_files(data_dir, "csv"):
        for fields in (
            parse_csv_rows(file["content"])[1:] if file["dataset"] == "products" else []
        ):
            yield *[
                text or None for text in (fields + [""] * 8)[:8]
            ], "flat_file", file["file_path"]


def reference_typed_orders(data_dir: str):
    for file in read_delivered_files(data_dir, "csv"):
        if file["dataset"] == "orders":
            for row in (
                parse_typed_records("orders", parse_csv_rows(file["content"])[1:]) or []
            ):
                yield file["file_id"], *row.values()


def reference_non_empty_cells(data_dir: str):
    for file in read_delivered_files(data_dir, "xlsx"):
        for name, cells in (parse_workbook_cells(file["content"]) or {}).items():
            for (row, column), text in cells.items():
                if row > 1:
                    yield file["file_id"], name, row, column, cells.get(
                        (1, column)
                    ), text


def reference_sheet_checks(data_dir: str):
    for file in read_delivered_files(data_dir, "xlsx"):
        sheets, checks = parse_workbook_cells(file["content"]), []
        for name, group in DATASET_GROUPS.items():
            expected = _get_declared_row_count([file], name)
            actual = None
            header = None
            status = "unreadable" if sheets is None else "missing"
            if sheets and name in sheets:
                actual = len(extract_data_rows(sheets[name], 0))
                header = ",".join(
                    text for (row, _), text in sorted(sheets[name].items()) if row == 1
                )
                status = "ok" if actual == expected else "count_mismatch"
            checks.append(
                (file["file_id"], name, group, expected, actual, header, status)
            )
        yield from (
            (*check, all(result[-1] == "ok" for result in checks)) for check in checks
        )


def reference_missing_sheets(data_dir: str):
    return [
        (*check[:2], check[6])
        for check in reference_sheet_checks(data_dir)
        if check[6] in ("unreadable", "missing")
    ]


def reference_load_report(data_dir: str):
    for delivery_id, files in _deliveries(
        read_delivered_files(data_dir, "csv")
    ).items():
        records = {}
        for file in files:
            records.setdefault(file["dataset"], []).extend(
                parse_csv_rows(file["content"])[1:]
            )
        for name, status in reference_load_statuses(records).items():
            row_count = len(records.get(name, []))
            yield delivery_id, name, status, row_count, (
                row_count if status == "loaded" else 0
            )


def reference_pipeline_report(data_dir: str):
    exported_file_ids = {
        check[0] for check in reference_sheet_checks(data_dir) if check[-1]
    }
    for file in read_delivered_files(data_dir, "xlsx"):
        if file["file_id"] not in exported_file_ids:
            yield file["file_id"], "split", 0, 0
            continue
        sheets = parse_workbook_cells(file["content"])
        records = {
            name: extract_data_rows(sheets[name], len(columns))
            for name, columns in HEADERS.items()
        }
        parsed_rows = [
            (row[0], parse_or_none(parse_date, row[1]), row[2:7])
            for row in records["weather_sample"]
        ]
        weather_rows = [
            row
            for row in parsed_rows
            if row[1] and date(2026, 6, 1) <= row[1] <= date(2026, 8, 31)
        ]
        has_invalid_number = any(
            text and parse_or_none(number, text) is None
            for row in weather_rows
            for text in row[2]
        )
        if set(reference_load_statuses(records).values()) != {"loaded"}:
            yield file["file_id"], "load", 0, 0
        elif (
            not weather_rows
            or has_invalid_number
            or len({row[:2] for row in weather_rows}) < len(weather_rows)
        ):
            yield file["file_id"], "weather", 0, 0
        else:
            other_row_count = sum(len(records[name]) for name in list(HEADERS)[:8])
            yield file["file_id"], None, other_row_count + len(weather_rows), len(
                weather_rows
            )


def reference_missing_fields(data_dir: str):
    for file in read_delivered_files(data_dir, "csv"):
        header, *records = parse_csv_rows(file["content"]) or [[]]
        required_columns = (
            HEADERS[file["dataset"]] if file["dataset"] in CSV_DATASETS else []
        )
        yield from (
            (file["file_id"], name, len(records))
            for name in required_columns
            if name not in header
        )
    for file in read_delivered_files(data_dir, "jsonl"):
        records = parse_json_records(file["content"])
        missing_counts = Counter(
            name
            for record in records
            for name in HEADERS["weather_sample"]
            if name not in record
        )
        yield from ((file["file_id"], *entry) for entry in missing_counts.items())


def reference_count_reconciliation(data_dir: str):
    def count_records(file: dict) -> int:
        return len(
            parse_csv_rows(file["content"])[1:]
            if file["file_format"] == "csv"
            else parse_json_records(file["content"])
        )

    datasets_by_format = {"csv": CSV_DATASETS, "jsonl": ["weather"]}
    for delivery_id, files in _deliveries(
        read_delivered_files(data_dir, *datasets_by_format)
    ).items():
        for name in {
            name for file in files for name in datasets_by_format[file["file_format"]]
        }:
            dataset_files = [file for file in files if file["dataset"] == name]
            expected = _get_declared_row_count(dataset_files, name)
            actual = sum(map(count_records, dataset_files)) if dataset_files else None
            if not dataset_files or expected is None:
                status = "undeclared" if dataset_files else "missing"
            else:
                status = (
                    "short"
                    if actual < expected
                    else "surplus" if actual > expected else "ok"
                )
            yield delivery_id, name, expected, actual, status, status == "ok"


def reference_header_differences(data_dir: str):
    for file in read_delivered_files(data_dir, "csv"):
        if file["dataset"] not in CSV_DATASETS:
            continue
        columns, (header, *_) = HEADERS[file["dataset"]], parse_csv_rows(
            file["content"]
        ) or [[]]
        for position, (expected, actual) in enumerate(zip_longest(columns, header), 1):
            if expected is None or actual is None:
                drift = "extra" if expected is None else "missing"
            else:
                drift = (
                    "moved"
                    if actual in columns
                    else "respelt" if actual.strip().lower() == expected else "renamed"
                )
            if expected != actual:
                yield file["file_id"], file[
                    "dataset"
                ], position, expected, actual, drift


def _get_row_errors(table: str, records: list[list[str]]) -> list[str]:
    """Return each record's validation errors, excluding primary and foreign key violations."""
    columns = HEADERS[dataset_name(table)]
    raw_rows = [dict(zip(columns, fields + [""] * len(columns))) for fields in records]
    rows = [
        {
            name: parse_or_none(_COLUMN_PARSERS.get(name, str), row[name] or None)
            for name in columns
        }
        for row in raw_rows
    ]
    label_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{name}:{rule}' END"
        for name, rule, condition in row_rules(table)
    )
    violated_rules = (
        duckdb.from_arrow(pa.Table.from_pylist(rows))
        .select(f"concat_ws(',', {label_exprs})")
        .fetchall()
    )
    errors = []
    for fields, raw_row, row, (violations,) in zip(
        records, raw_rows, rows, violated_rules
    ):
        unparseable_columns = ",".join(
            name for name in columns if raw_row[name] and row[name] is None
        )
        value_errors = (
            f"unreadable {unparseable_columns}" if unparseable_columns else violations
        )
        errors.append(
            value_errors if len(fields) == len(columns) else "wrong field count"
        )
    return errors


def reference_invalid_records(data_dir: str):
    files = read_delivered_files(data_dir, "csv")
    key_counts = {}
    for table in OPERATIONAL:
        name = dataset_name(table)
        primary_key, foreign_key = HEADERS[name][:2]
        records = [
            (file["delivery_id"], file["file_id"], record_number, fields)
            for file in files
            if file["dataset"] == name
            for record_number, fields in enumerate(
                parse_csv_rows(file["content"])[1:], 1
            )
        ]
        key_counts[primary_key] = Counter(
            (delivery_id, fields[0]) for delivery_id, _, _, fields in records
        )
        for (delivery_id, *location, fields), error in zip(
            records, _get_row_errors(table, [record[-1] for record in records])
        ):
            row_id, parent_id = (fields + [""])[:2]
            errors = [error] if error else []
            if not row_id or key_counts[primary_key][delivery_id, row_id] > 1:
                errors.append(f"{primary_key}:primary_key")
            if (
                name != "customers"
                and parent_id
                and not key_counts[foreign_key][delivery_id, parent_id]
            ):
                errors.append(f"{foreign_key}:foreign_key")
            if errors:
                yield name, delivery_id, *location, row_id or None, ",".join(errors)
