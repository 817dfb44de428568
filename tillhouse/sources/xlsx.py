"""Executor-side XLSX decoder that converts a file's bytes into rows of cell text."""

from __future__ import annotations

import io
import lzma
import math
import posixpath
import re
import string
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from itertools import batched, chain, islice
from xml.etree import ElementTree

import pyarrow as pa

ROW_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "sheet_name": pa.string(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
        "header": pa.list_(pa.string()),
    }
)
_BATCH_ROWS = 10_000
_MAX_BUFFERED_ROWS = 100_000
# Built-in number formats for dates and times (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')
_MAX_COLUMNS = 16_384
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
)
_DECODE_ERRORS = (*_ARCHIVE_ERRORS, ElementTree.ParseError, LookupError, ValueError)

Cells = list[str | None]
# (sheet name, row number, cells, header cells from row 1)
Row = tuple[str, int, Cells, Cells]


def decode_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Decode batches of ``file_id`` and ``content`` into batches with ``ROW_SCHEMA`` or its leading columns."""
    files = (
        file
        for batch in batches
        for file in zip(batch["file_id"].to_pylist(), batch["content"])
    )
    rows = (
        (file_id, *row)
        for file_id, content in files
        for row in decode_workbook(content.as_py())
    )
    for chunk in batched(rows, _BATCH_ROWS):
        yield pa.record_batch(list(zip(*chunk))[: len(schema)], schema=schema)


def decode_workbook(
    content: bytes, held_rows: int = _MAX_BUFFERED_ROWS
) -> Iterable[Row]:
    """Return row 1 and every non-empty row of each sheet, or no rows if any part of the file is corrupt.

    Ruling out corruption takes a full pass, so a file with more than ``held_rows`` rows is read twice, not buffered.
    """
    try:
        workbook = _Workbook(zipfile.ZipFile(io.BytesIO(content)))
        rows = workbook.rows()
        buffered_rows = list(islice(rows, held_rows))
        return workbook.rows() if sum(1 for _ in rows) else buffered_rows
    except _DECODE_ERRORS:
        return []


class _Workbook:
    def __init__(self, archive: zipfile.ZipFile) -> None:
        self.archive = archive
        self.book = self._part("workbook.xml")
        self.namespace = self.book.tag.removesuffix("workbook")
        relationships = [rel.attrib for rel in self._part("_rels/workbook.xml.rels")]
        self.targets = {rel["Id"]: rel["Target"] for rel in relationships}
        targets_by_type = {
            posixpath.basename(rel["Type"]): rel["Target"] for rel in relationships
        }
        shared_strings = (
            self._part(targets_by_type["sharedStrings"])
            if "sharedStrings" in targets_by_type
            else ()
        )
        self.strings = [self._string(item) for item in shared_strings]
        self.date_styles = (
            _date_styles(self._part(targets_by_type["styles"]))
            if "styles" in targets_by_type
            else set()
        )
        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in self.book.iterfind("{*}workbookPr")
        )
        self.epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)

    def rows(self) -> Iterator[Row]:
        targets = {}
        for sheet in self.book.iterfind("{*}sheets/{*}sheet"):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.items()
            }
            targets[attributes["name"]] = self.targets[attributes["id"]]
        for name, target in targets.items():
            non_empty_rows = self._filled_rows(target)
            first_rows = {1: []} | dict(islice(non_empty_rows, 1))
            yield from (
                (name, row_no, cells, first_rows[1])
                for row_no, cells in chain(first_rows.items(), non_empty_rows)
            )

    def _open(self, target: str) -> io.BufferedIOBase:
        return self.archive.open(
            posixpath.normpath(posixpath.join("xl", target)).lstrip("/")
        )

    def _part(self, target: str) -> ElementTree.Element:
        return ElementTree.parse(self._open(target)).getroot()

    def _filled_rows(self, target: str) -> Iterator[tuple[int, Cells]]:
        row_no, row_tag = 0, f"{self.namespace}row"
        for _, row in ElementTree.iterparse(self._open(target)):
            if row.tag != row_tag:
                continue
            prev_row_no, row_no, column_no, values = (
                row_no,
                int(row.get("r", row_no + 1)),
                0,
                {},
            )
            if row_no <= prev_row_no:
                raise ValueError(f"No sheet has row {row_no} after row {prev_row_no}")
            for cell in row:
                column_no = _column_number(cell.get("r", "")) or column_no + 1
                if text := self._cell_text(cell):
                    values[column_no] = text
            if values:
                yield row_no, [
                    values.get(column) for column in range(1, max(values) + 1)
                ]
            row.clear()

    def _cell_text(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._string, cell.findall(f"{self.namespace}is")))
        raw_value = cell.findtext(f"{self.namespace}v")
        if not raw_value:
            return None
        if cell_type == "s":
            return self.strings[int(raw_value)]
        if cell_type == "b":
            return str(raw_value in ("1", "true"))
        if cell_type == "n" and cell.get("s", "0") in self.date_styles:
            try:
                return str(
                    self.epoch
                    + timedelta(seconds=math.floor(float(raw_value) * 86_400 + 0.5))
                )
            except OverflowError:
                return raw_value
        return raw_value

    def _string(self, item: ElementTree.Element) -> str:
        """Return a string item's plain text or concatenated rich text runs, excluding phonetic hints."""
        parts = [item, *item.findall(f"{self.namespace}r")]
        return "".join(part.findtext(f"{self.namespace}t", "") for part in parts)


def _date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indices of the cell styles that format a number as a date or time."""
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        pattern = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date[int(custom_format.attrib["numFmtId"])] = bool(
            re.search("[ymdhs]", pattern, re.IGNORECASE)
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if is_date.get(int(style.get("numFmtId", 0)))
    }


def _column_number(address: str) -> int:
    """Return the 1-based column number of a cell address (28 for ``AB7``), or 0 if the address is empty."""
    number = 0
    for letter in address.rstrip(string.digits):
        number = number * 26 + string.ascii_uppercase.index(letter) + 1
    if number > _MAX_COLUMNS:
        raise ValueError(f"No sheet has a cell {address}")
    return number
