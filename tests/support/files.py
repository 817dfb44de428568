"""Builders for the delivered files used in tests. All names, addresses and data errors are synthetic."""

from __future__ import annotations

import csv
import io
import json
import zipfile
from datetime import datetime, timedelta
from xml.sax.saxutils import escape, quoteattr

from tillhouse.operators.frames import literal_frame
from tillhouse.sources.inputs import DELIVERED_FILES_SCHEMA
from tillhouse.sql_terms import COLUMNS, dataset_name

HEADERS = {dataset_name(table): columns for table, columns in COLUMNS.items()}
NOON = datetime(2026, 6, 2, 12)

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_STYLES = """<numFmts><numFmt numFmtId="164" formatCode="d/m/yy h:mm"/>
<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="14"/><xf numFmtId="165"/></cellXfs>"""


class RawCell(str):
    """Raw cell XML that is written to the worksheet verbatim."""


def make_branch_sheets() -> dict[str, list[list]]:
    """Return the ten sheets of a small valid delivery, each starting with its header row."""
    rows_by_sheet = {
        "customers": [
            [
                "C1",
                "Zoë",
                'Line\nbreak, "quoted"',
                "a@",
                None,
                " Velm ",
                "Gold",
                "2021-01-31",
                True,
            ],
            [
                "C2",
                "Bo",
                "Ek",
                "bo@shop.example",
                "+999-1234567",
                None,
                "Bronze",
                "2022-02-02",
                False,
            ],
        ],
        "orders": [
            [
                "O1",
                "C1",
                "S1",
                NOON,
                NOON,
                "completed",
                "store",
                None,
                10,
                0,
                1.005,
                11.01,
                "PKR",
            ]
        ],
        "order_items": [
            ["L1", "O1", "P1", 1, 4, 4, "PKR"],
            ["L2", "O1", "P9", 2, 3, 6, "PKR"],
        ],
        "payments": [["Y1", "O1", NOON, "cash", "paid", 11.01, "PKR"]],
        "products": [["007", "Tea, green", "Drinks", "V1", "2.50", "4", "PKR", True]],
        "stores": [["S1", "Depot", "Velm", "North", 31.5, 74.3, "2020-01-01", "Ila"]],
        "promotions": [],
        "suppliers": [["V1", "Mills", None, None, None, None, 3, None]],
        "weather_sample": [
            ["S1", "2026-06-01", 30.5, 0, 57.9, None, 3, "log"],
            ["S1", "2026-08-31", 28, 1.5, 60, 4, 61, "log"],
            ["S1", "2026-09-01", "hot", 0, 60, 4, 1, "log"],
        ],
        "stream_events": [
            ["E1", "item_added", NOON, "O1", "C1", "S1", "P1", 1, 4, "PKR"]
        ],
    }
    return {name: [list(HEADERS[name]), *rows] for name, rows in rows_by_sheet.items()}


def with_cell_value(
    sheets: dict, sheet_name: str, row_index: int, column: str, value
) -> dict:
    sheets[sheet_name][row_index][HEADERS[sheet_name].index(column)] = value
    return sheets


def count_sheet_rows(sheets: dict) -> dict[str, int]:
    return {name: len(rows) - 1 for name, rows in sheets.items()}


def csv_bytes(rows: list[list], line_terminator: str = "\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue().encode()


def workbook_bytes(sheets: dict[str, list[list]], shared: bool = True) -> bytes:
    """Build an XLSX file whose worksheet parts are numbered in reverse sheet order."""
    strings = []

    def render_cell(value, cell_ref: str) -> str:
        if value is None or isinstance(value, RawCell):
            return value or ""
        if isinstance(value, bool):
            return f'<c r="{cell_ref}" t="b"><v>{value:d}</v></c>'
        if isinstance(value, datetime):
            return f'<c r="{cell_ref}" s="1"><v>{(value - datetime(1899, 12, 30)) / timedelta(1)}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{cell_ref}"><v>{value}</v></c>'
        strings.append(f'<t xml:space="preserve">{escape(value)}</t>')
        if shared:
            return f'<c r="{cell_ref}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{cell_ref}" t="inlineStr"><is>{strings[-1]}</is></c>'

    def render_row(row_number: int, values: list) -> str:
        cells = "".join(
            render_cell(value, f"{chr(ord('A') + i)}{row_number}")
            for i, value in enumerate(values)
        )
        return f'<row r="{row_number}">{cells}</row>'

    parts = {}
    sheets_xml = ""
    rel_targets = {"styles": "styles.xml", "sharedStrings": "sharedStrings.xml"}
    for position, (name, rows) in enumerate(sheets.items()):
        rel_targets[f"worksheet{position}"] = path = (
            f"worksheets/sheet{len(sheets) - position}.xml"
        )
        parts[path] = (
            "worksheet",
            f"<sheetData>{''.join(render_row(*item) for item in enumerate(rows, 1))}</sheetData>",
        )
        sheets_xml += f'<sheet name={quoteattr(name)} sheetId="{position + 1}" r:id="worksheet{position}"/>'
    parts["workbook.xml"] = "workbook", f"<sheets>{sheets_xml}</sheets>"
    parts["styles.xml"] = "styleSheet", _STYLES
    parts["sharedStrings.xml"] = "sst", "".join(f"<si>{text}</si>" for text in strings)
    relationships = (
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_id.rstrip("0123456789")}" Target="{path}"/>'
        for rel_id, path in rel_targets.items()
    )
    parts["_rels/workbook.xml.rels"] = "Relationships", "".join(relationships)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, (root, body) in parts.items():
            archive.writestr(
                f"xl/{path}",
                f'<{root} xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{body}</{root}>',
            )
    return buffer.getvalue()


def weather_line(**overrides) -> str:
    record = (
        dict(
            zip(
                HEADERS["weather_sample"],
                ["S1", "2026-06-01", 30.5, 0.0, 57, 4.2, 3, "relevé"],
            )
        )
        | overrides
    )
    return json.dumps(
        {key: value for key, value in record.items() if value is not ...},
        ensure_ascii=False,
    )


class InboxBuilder:
    """Builds rows for the delivered-files table."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []

    def add(
        self,
        content: bytes,
        file_format: str,
        dataset=None,
        delivery=None,
        declared=None,
        minute=None,
    ) -> int:
        file_id = len(self.rows) + 1
        declared_rows = declared and [
            {"dataset": name, "row_count": count} for name, count in declared
        ]
        received_ts = NOON + timedelta(minutes=file_id if minute is None else minute)
        path = f"inbox/{file_id}.{file_format}"
        self.rows.append(
            (
                file_id,
                delivery or 1000 + file_id,
                path,
                file_format,
                dataset,
                received_ts,
                declared_rows,
                content,
            )
        )
        return file_id

    def add_workbook(self, sheets: dict, declared=None, shared: bool = True) -> int:
        return self.add(
            workbook_bytes(sheets, shared),
            "xlsx",
            declared=declared or count_sheet_rows(sheets).items(),
        )

    def add_csv_delivery(
        self, delivery: int, sheets: dict, line_terminator: str = "\n"
    ) -> None:
        for name in ("customers", "orders", "order_items", "payments", "products"):
            if name in sheets:
                self.add(
                    csv_bytes(sheets[name], line_terminator),
                    "csv",
                    name,
                    delivery,
                    [(name, len(sheets[name]) - 1)],
                )

    def add_lines(self, *lines: str, **kwargs) -> int:
        return self.add("\n".join(lines).encode(), "jsonl", "weather", **kwargs)

    def frame(self, spark):
        return literal_frame(spark, self.rows, DELIVERED_FILES_SCHEMA)


def make_edge_case_inbox() -> InboxBuilder:
    """Build an inbox with one delivery for each valid or invalid input scenario."""
    inbox = InboxBuilder()
    valid_sheets = make_branch_sheets
    variants = [
        valid_sheets(),
        {**valid_sheets(), "Read me": [[None, "note"], [], ["x", None, 1.50]]},
        {**valid_sheets(), "payments": [HEADERS["payments"]]},
        {name: rows for name, rows in valid_sheets().items() if name != "order_items"},
        {
            name.capitalize() if name == "products" else name: rows
            for name, rows in valid_sheets().items()
        },
        with_cell_value(valid_sheets(), "customers", 2, "customer_id", "C1"),
        with_cell_value(valid_sheets(), "customers", 2, "email", "@a@b"),
        with_cell_value(valid_sheets(), "customers", 2, "join_date", "2026-06-31"),
        with_cell_value(valid_sheets(), "orders", 0, "status", "State"),
        with_cell_value(valid_sheets(), "orders", 1, "customer_id", "c1"),
        with_cell_value(valid_sheets(), "orders", 1, "subtotal", "1e13"),
        with_cell_value(valid_sheets(), "order_items", 1, "quantity", 0),
        with_cell_value(valid_sheets(), "order_items", 2, "order_item_id", None),
        with_cell_value(valid_sheets(), "payments", 1, "payment_id", "Y" * 31),
        with_cell_value(valid_sheets(), "payments", 1, "order_id", "O2"),
        with_cell_value(
            valid_sheets(), "weather_sample", 2, "observed_date", " 2026-06-01"
        ),
        with_cell_value(valid_sheets(), "weather_sample", 2, "rainfall_mm", " "),
        {**valid_sheets(), "weather_sample": [HEADERS["weather_sample"]]},
    ]
    for delivery, sheets in enumerate(variants, 1):
        inbox.add_workbook(sheets, shared=delivery % 2 == 0)
        inbox.add_csv_delivery(delivery, sheets, "\r\n" if delivery % 2 else "\n")
    inbox.add_workbook(
        valid_sheets(),
        [*count_sheet_rows(valid_sheets()).items(), ("orders", 7), ("stores", 0)],
    )
    inbox.add(workbook_bytes(valid_sheets()), "xlsx")
    inbox.add(
        workbook_bytes(valid_sheets())[:-40],
        "xlsx",
        declared=count_sheet_rows(valid_sheets()).items(),
    )
    inbox.add(b"", "xlsx")

    orders_csv = csv_bytes(valid_sheets()["orders"])
    products_csv = csv_bytes(valid_sheets()["products"])
    inbox.add(csv_bytes(valid_sheets()["payments"]), "csv", "payments", delivery=2)
    inbox.add(
        b"\xef\xbb\xbf" + orders_csv.rstrip(),
        "csv",
        "orders",
        declared=[("orders", 2), ("other", 9)],
    )
    inbox.add(orders_csv + b"O2,short\n", "csv", "orders")
    inbox.add(orders_csv.rstrip() + b",surplus\n", "csv", "orders")
    inbox.add(
        products_csv
        + b'\n\nP2,bad \xff byte\n1,2,3,4,5,6,7,8,9\n"",a"b, \nP3,"open\n,to the end',
        "csv",
        "products",
    )
    inbox.add(b"", "csv", "customers")
    inbox.add(products_csv, "csv")
    inbox.add(
        products_csv.replace(b"product_id,product_name", b" Product_ID,category,name"),
        "csv",
        "products",
    )

    lines = [
        weather_line(),
        weather_line(observed_date="2026-06-02", humidity_pct=57.5, rainfall_mm=None),
    ]
    inbox.add_lines(*lines, "", declared=[("weather", 2)], minute=500)
    inbox.add_lines(*lines, "", declared=[("weather", 3)], minute=0)
    inbox.add_lines(
        lines[0],
        lines[0] + "\r",
        " \t",
        lines[1][:30],
        "[1]",
        "null",
        lines[1] + " x",
        "{'a': 1}",
        "{}",
    )
    inbox.add_lines(
        weather_line(
            store_id=7,
            wind_speed_kmh="4.2",
            source=...,
            Source=True,
            extra={"a": [1]},
            z=None,
        )
    )
    inbox.add_lines()
    inbox.add_lines()
    inbox.add_lines("corrupt")
    return inbox
