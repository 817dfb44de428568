"""Executor-side I/O helpers for many small files on a mounted file system (Spark's ``file:`` scheme).

Without its native library, Hadoop spawns a process for every local file, checksum file and directory it
creates, and Spark's readers list and plan each file separately. Both cost far more than a small file's actual I/O.
"""

from __future__ import annotations

import csv
import sys
import uuid
from collections.abc import Iterator
from itertools import batched, groupby, islice
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_SCHEMA = pa.schema(
    {"file_id": pa.int64(), "fields": pa.list_(pa.string()), "source_file": pa.string()}
)
_BATCH_ROWS = 10_000
_MAX_FIELD_SIZE = 2**31 - 1
_URI_SAFE_CHARS = "/=:@&+$,;!*'()"


def write_parts(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Write the ``line`` bytes to one part file per ``folder`` under ``root`` and yield the ``files`` count.

    Rows for a folder must be contiguous. Each part file is atomically renamed to a fixed name, so task
    retries leave no partial or duplicate part files.
    """
    rows = (
        row
        for batch in batches
        for row in zip(batch["folder"].to_pylist(), batch["line"].to_pylist())
    )
    file_count = 0
    for folder, folder_rows in groupby(rows, itemgetter(0)):
        temp_path = Path(root, folder, f"_draft-{uuid.uuid4().hex}")
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        with temp_path.open("xb") as stream:
            stream.writelines(line + b"\n" for _, line in folder_rows)
        temp_path.replace(temp_path.with_name("part-00000.txt"))
        file_count += 1
    yield pa.record_batch({"files": [file_count]})


def read_parts(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Stream CSV records from each ``folder`` under ``root``, tagged with its ``file_id``. Header rows are skipped."""
    csv.field_size_limit(_MAX_FIELD_SIZE)
    folders = (
        row
        for batch in batches
        for row in zip(batch["file_id"].to_pylist(), batch["folder"].to_pylist())
    )
    records = (
        (file_id, *record)
        for file_id, folder in folders
        for record in _read_csv_records(Path(root, folder))
    )
    for chunk in batched(records, _BATCH_ROWS):
        yield pa.record_batch(list(zip(*chunk)), schema=RECORD_SCHEMA)


def _read_csv_records(folder: Path) -> Iterator[tuple[list[str], str]]:
    for part_file in (
        file for file in folder.iterdir() if not file.name.startswith(("_", "."))
    ):
        uri = f"file:{quote(str(part_file), _URI_SAFE_CHARS)}"
        with part_file.open(encoding="utf-8", errors="replace", newline="") as stream:
            yield from (
                (fields, uri)
                for fields in islice(filter(None, csv.reader(stream)), 1, None)
            )
