"""Versioned storage with atomic updates for small JSON documents, such as manifests and reports."""

from __future__ import annotations

import json
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from tillhouse.storage import Folder

_ENTRIES = "[0-9]*.json"


class Journal:
    """An append-only folder of numbered documents, where the highest number is the current version.

    Updates add a new document instead of overwriting the previous one, so readers never see a missing or
    partially written document.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def numbers(self) -> list[int]:
        return [_entry_number(name) for name in self._folder.names(_ENTRIES)]

    def last_number(self) -> int:
        """Return the latest number, or 0 if empty. Numbers are contiguous, so exponential search avoids a listing."""
        upper_bound = 1
        while self._folder.has(_entry_name(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda number: not self._folder.has(_entry_name(number)),
        )

    def read(self, number: int) -> dict[str, Any]:
        """Read the document with the given number. Raises ``LookupError`` if it does not exist."""
        if not self._folder.has(_entry_name(number)):
            raise LookupError(f"{self._folder.path} has no entry {number}")
        return json.loads(self._folder.read(_entry_name(number)))

    def latest(self) -> dict[str, Any] | None:
        number = self.last_number()
        return self.read(number) if number else None

    def add(self, document: dict[str, Any], number: int | None = None) -> None:
        """Save a document under the next number, or under ``number`` unless another writer has already used it."""
        content = json.dumps(document, ensure_ascii=False, indent=2).encode()
        self._folder.create(_entry_name(number or self.last_number() + 1), content)


def _entry_name(number: int) -> str:
    return f"{number:010d}.json"


def _entry_number(name: str) -> int:
    return int(name.removesuffix(".json"))
