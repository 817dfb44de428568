"""Versioned tables with atomic commits.

Spark's built-in overwrite deletes before it writes, so a failure, or reading from the same path, loses
the table. Here Spark always writes to a new folder, and a small manifest then lists the folders that
make up the next version::

    <table>/data/<id>/part-*          immutable data files
    <table>/_versions/<number>.json   folders, schema and the job's bookmarks

An interrupted write leaves an orphaned folder that no version references. Nothing is ever deleted, so
earlier versions stay readable. Concurrent writers are not supported.
"""

from __future__ import annotations

import dataclasses
import logging
import uuid
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, regexp_extract
from pyspark.sql.types import StructType

from tillhouse.formats import TABLE_OPTIONS
from tillhouse.functions.aggregates import row_count
from tillhouse.functions.times import format_utc
from tillhouse.operators.frames import literal_frame, union_all
from tillhouse.sinks.journal import Journal
from tillhouse.storage import Folder, strip_credentials
from tillhouse.workspace import measure

SIGN = "_sign"
_PARTITION = "_partition"
_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been fully written but not yet committed to a table."""

    folders: list[str]
    schema: StructType
    metrics: Mapping[str, Any]

    @property
    def rows(self) -> int:
        return self.metrics["rows"]

    @property
    def partitions(self) -> set[str]:
        return {get_partition_label(folder) for folder in self.folders}

    def part(
        self, partitions: Collection[str], rows: int, columns: Iterable[str]
    ) -> StagedWrite:
        """Select a subset of partitions and columns. ``rows`` is the total row count of those partitions."""
        folders = [
            folder
            for folder in self.folders
            if get_partition_label(folder) in partitions
        ]
        return StagedWrite(
            folders, StructType([self.schema[name] for name in columns]), {"rows": rows}
        )

    def plus(self, other: StagedWrite) -> StagedWrite:
        """Combine two staged writes with the same schema so they can be committed together."""
        return StagedWrite(
            self.folders + other.folders, self.schema, {"rows": self.rows + other.rows}
        )


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``bookmarks`` track a job's progress and are committed atomically with its data."""

    number: int
    operation: str
    committed_at: str
    format: str
    schema: dict[str, Any]
    folders: list[str]
    rows_written: int
    bookmarks: dict[str, Any]


def get_partition_label(folder: str) -> str:
    """Return a data folder's partition label, or an empty string for an unpartitioned table."""
    return folder.partition(f"{_PARTITION}=")[2]


@dataclass(frozen=True)
class Table:
    """A versioned table of Parquet, CSV or JSON Lines files.

    ``partition`` is a SQL expression that evaluates to a date, a number or a simple word. Each partition
    has its own folders and can be overwritten independently. With many partitions, such as daily ones, set
    ``gathered`` to rebalance rows by partition first, so that tasks don't each write to every partition.
    """

    spark: SparkSession
    path: str
    format: str = "parquet"
    partition: str | None = None
    gathered: bool = False

    @cached_property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.path}/_versions")

    def current(self) -> Version | None:
        """Return the current version, or None if nothing has been committed yet."""
        manifest = self._journal.latest()
        return Version(**manifest) if manifest else None

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._journal.last_number() > 0

    def version(self, number: int | None = None) -> Version:
        """Return a version, by default the current one. Raises ``LookupError`` if it does not exist."""
        return Version(
            **self._journal.read(
                self._journal.last_number() if number is None else number
            )
        )

    def history(self) -> list[Version]:
        """Return all versions, oldest first."""
        return [self.version(number) for number in self._journal.numbers()]

    def summarise_history(self, *aggregates: Column) -> DataFrame:
        """Return one row per version, with row and column counts and the given aggregates over its data."""
        versions = self.history()

        def summarise_version(version: Version) -> DataFrame:
            df = self.read(version.number)
            return df.agg(
                lit(version.number).alias("version_no"),
                lit(version.operation).alias("operation"),
                row_count().alias("row_count"),
                lit(len(df.columns)).alias("column_count"),
                *aggregates,
                lit(version is versions[-1]).alias("is_current"),
            )

        return union_all(map(summarise_version, versions))

    def bookmark(self, name: str, default: Any = None) -> Any:
        """Return a bookmark saved with the current version, such as a job's high-water mark."""
        current = self.current()
        return current.bookmarks.get(name, default) if current else default

    def partition_label(self) -> Column:
        """Return each row's partition label as a string column."""
        return (
            coalesce(expr(self.partition).cast("string"), lit("none"))
            if self.partition
            else lit("")
        )

    def data_paths(self) -> list[str]:
        """Return the current version's data folders, for readers that take plain paths."""
        return [f"{self.path}/{folder}" for folder in self.version().folders]

    def read(
        self, version: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a version, by default the current one. Later writes don't affect the result."""
        snapshot = self.version(version)
        folders = [
            folder
            for folder in snapshot.folders
            if partitions is None or get_partition_label(folder) in partitions
        ]
        return self._load(
            folders, StructType.fromJson(snapshot.schema), snapshot.format
        )

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        """Read staged data back, to validate or use it before it is committed."""
        return self._load(staged.folders, staged.schema, self.format)

    def changes(self, from_version: int, to_version: int) -> DataFrame:
        """Return the rows added (``SIGN`` 1) and removed (-1) between two versions; 0 is the initial empty table.

        Only folders that differ are read. A row that was rewritten unchanged appears with both signs.
        """
        snapshot = self.version(to_version)
        old_folders = set(self.version(from_version).folders if from_version else [])
        schema = StructType.fromJson(snapshot.schema)
        added_df = self._load(
            set(snapshot.folders) - old_folders, schema, snapshot.format
        ).withColumn(SIGN, lit(1))
        if removed_folders := old_folders - set(snapshot.folders):
            return added_df.unionByName(
                self._load(removed_folders, schema, snapshot.format).withColumn(
                    SIGN, lit(-1)
                )
            )
        return added_df

    def stage(self, df: DataFrame, **metrics: Column) -> StagedWrite:
        """Write rows without committing them, collecting the row count and ``metrics`` during the write."""
        output_df = (
            df.withColumn(_PARTITION, self.partition_label()) if self.partition else df
        )
        return self._write(
            output_df.hint("rebalance", _PARTITION) if self.gathered else output_df,
            metrics,
        )

    def replace(self, rows: DataFrame | StagedWrite, **bookmarks: Any) -> Version:
        """Overwrite the table's data and schema. The input may be read from this same table."""
        base = self.current()
        staged = self._staged(rows)
        return self.commit(base, "overwrite", staged, staged.folders, bookmarks)

    def append(
        self,
        rows: DataFrame | StagedWrite,
        replacing: Collection[str] = (),
        **bookmarks: Any,
    ) -> Version:
        """Append rows and drop the existing partitions listed in ``replacing``, in a single commit.

        The input must contain all existing columns. It may add new ones, which are null for earlier rows.
        """
        base = self.current()
        if base is None:
            staged = self._staged(rows)
            return self.commit(None, "append", staged, staged.folders, bookmarks)
        self._require_fit(base, rows.schema)
        staged = self._staged(rows)
        retained_folders = [
            folder
            for folder in base.folders
            if get_partition_label(folder) not in replacing
        ]
        added_folders = staged.folders if staged.rows else []
        return self.commit(
            base,
            "append",
            staged,
            retained_folders + added_folders,
            {**base.bookmarks, **bookmarks},
        )

    def restore(self, number: int) -> Version:
        """Restore an earlier version as a new commit, without copying data."""
        restored = dataclasses.replace(
            self.version(number),
            number=self._journal.last_number() + 1,
            operation="restore",
            committed_at=format_utc(),
        )
        self._journal.add(dataclasses.asdict(restored), restored.number)
        return restored

    def compact(self) -> Version:
        """Compact the files of each partition that appends have fragmented across multiple folders."""
        snapshot = self.version()
        fragmented = {
            label
            for label, count in Counter(
                map(get_partition_label, snapshot.folders)
            ).items()
            if count > 1
        }
        if not fragmented:
            return snapshot
        df = self.read(snapshot.number, fragmented)
        if fragmented == {""}:
            rebalanced_df = df.hint("rebalance")
        else:
            label = regexp_extract(
                "_metadata.file_path", rf"/{_PARTITION}=([^/]*)/[^/]*\z", 1
            )
            rebalanced_df = df.withColumn(_PARTITION, label).hint(
                "rebalance", _PARTITION
            )
        table = dataclasses.replace(self, format=snapshot.format)
        return table.append(table._write(rebalanced_df, {}), replacing=fragmented)

    def expired_paths(self, keep_versions: int) -> list[str]:
        """List data folders not referenced by the latest ``keep_versions`` versions, for external clean-up.

        Do not call this during a write, because its uncommitted folder would be listed too.
        """
        if keep_versions < 1:
            raise ValueError("The current version must be kept")
        retained_versions = [
            self.version(number) for number in self._journal.numbers()[-keep_versions:]
        ]
        referenced_folders = {
            folder.split("/")[1]
            for version in retained_versions
            for folder in version.folders
        }
        data_folder = Folder(self.spark, f"{self.path}/data")
        return [
            f"{data_folder.path}/{name}"
            for name in data_folder.names()
            if name not in referenced_folders
        ]

    def commit(
        self,
        base: Version | None,
        operation: str,
        staged: StagedWrite,
        folders: list[str],
        bookmarks: dict[str, Any],
    ) -> Version:
        """Commit the version that follows ``base``. This is the only step visible to readers."""
        number = base.number + 1 if base else 1
        schema = staged.schema.jsonValue()
        num_rows = staged.rows
        version = Version(
            number,
            operation,
            format_utc(),
            self.format,
            schema,
            folders,
            num_rows,
            bookmarks,
        )
        self._journal.add(dataclasses.asdict(version), number)
        _LOG.info(
            "Published version %d of %s: %s, %d rows",
            number,
            strip_credentials(self.path),
            operation,
            num_rows,
        )
        return version

    def _require_fit(self, base: Version, schema: StructType) -> None:
        existing, incoming = (
            [field.simpleString() for field in struct]
            for struct in (StructType.fromJson(base.schema), schema)
        )
        # CSV columns are resolved by position; the other formats resolve them by name.
        is_compatible = (
            existing == incoming
            if self.format == "csv"
            else set(existing) <= set(incoming)
        )
        if not is_compatible or base.format != self.format:
            raise ValueError(
                f"Cannot append {incoming} as {self.format} to a table of {existing} as {base.format}"
            )

    def _staged(self, rows: DataFrame | StagedWrite) -> StagedWrite:
        return rows if isinstance(rows, StagedWrite) else self.stage(rows)

    def _write(self, rows: DataFrame, metrics: Mapping[str, Column]) -> StagedWrite:
        """Write to a new folder, with one subfolder per partition if the partition column is present."""
        folder = f"data/{uuid.uuid4().hex}"
        is_partitioned = _PARTITION in rows.columns
        observed_df, observation = measure(rows, **metrics)
        writer = observed_df.write.format(self.format).options(
            **TABLE_OPTIONS[self.format]
        )
        writer.save(
            f"{self.path}/{folder}", partitionBy=_PARTITION if is_partitioned else None
        )
        folders = [folder]
        if is_partitioned:
            names = Folder(self.spark, f"{self.path}/{folder}").names(f"{_PARTITION}=*")
            folders = [f"{folder}/{name}" for name in names]
        return StagedWrite(folders, rows.drop(_PARTITION).schema, observation.get)

    def _load(
        self, folders: Iterable[str], schema: StructType, file_format: str
    ) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in sorted(folders)]
        if not paths:
            return literal_frame(self.spark, [], schema)
        return self.spark.read.load(
            paths,
            file_format,
            schema,
            recursiveFileLookup=True,
            **TABLE_OPTIONS[file_format],
        )
