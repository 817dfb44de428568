"""Bronze snapshots in Delta Lake, for sessions that have its Spark extension installed.

The tests don't cover this module, because Delta doesn't ship with PySpark.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sinks.journal import Journal
from tillhouse.storage import Folder


class DeltaWrite(NamedTuple):
    """Metrics of a completed write, as required by ingestion."""

    rows_written: int


@dataclass(frozen=True)
class DeltaTable:
    """Delta implementation of the subset of the ``Table`` interface used by Bronze ingestion and verification."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        return Folder(self.spark, self.path).has("_delta_log")

    def read(self) -> DataFrame:
        return self.spark.read.load(self.path, "delta")

    def replace(self, rows: DataFrame, **bookmarks: Any) -> DeltaWrite:
        """Overwrite the table in a single commit without deleting files. The row count comes from the Delta log."""
        rows.write.save(self.path, "delta", "overwrite", overwriteSchema="true")
        self._bookmarks.add(bookmarks)
        return DeltaWrite(self.read().count())

    def bookmark(self, name: str, default: Any = None) -> Any:
        return (self._bookmarks.latest() or {}).get(name, default)

    @property
    def _bookmarks(self) -> Journal:
        return Journal(self.spark, f"{self.path}/_bookmarks")
