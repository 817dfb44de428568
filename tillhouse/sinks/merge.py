"""Row-level replacement and upserts by key for stored tables.

Only partitions containing a matching key are read in full, and only those with replaced or deleted rows are
rewritten. Each change commits one new version, so a failed job leaves the previous version intact.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, lit, struct, when

from tillhouse.operators.latest import get_latest_records
from tillhouse.schema import Dataset
from tillhouse.sinks.table import StagedWrite, Table

LAST_ACTION = "last_action"


def find_partitions_with_keys(
    table: Table, keys: DataFrame, candidate_partitions: Collection[str] | None = None
) -> list[str]:
    """Return the partitions containing any key in ``keys``, a single-column DataFrame.

    Reads only the key and partition columns, and skips files whose key range does not overlap that of ``keys``.
    """
    (key,) = keys.columns
    existing = table.read(partitions=candidate_partitions).filter(
        col(key).between(*keys.agg(F.min(key), F.max(key)).first())
    )
    return (
        existing.join(keys, key, "left_semi")
        .agg(collect_set(table.partition_label()))
        .first()[0]
    )


def replace_rows(
    table: Table,
    stale_keys: DataFrame,
    partitions: Collection[str],
    staged: StagedWrite,
    **bookmarks: Any,
) -> None:
    """Delete the rows matching ``stale_keys`` and append ``staged``. ``partitions`` must contain all matching rows."""
    if partitions:
        staged = staged.plus(
            table.stage(
                table.read(partitions=partitions).join(
                    stale_keys, stale_keys.columns, "left_anti"
                )
            )
        )
    table.append(staged, replacing=partitions, **bookmarks)


def upsert(table: Table, batch: DataFrame, dataset: Dataset) -> None:
    """Merge a batch into a table that holds the current row for each key.

    A row is replaced only by one with strictly higher precedence, so late or replayed batches are safe.
    ``LAST_ACTION`` records the last operation on each key: initial, inserted or updated.
    """
    incoming = get_latest_records(batch, dataset)
    key = dataset.key
    if not table.exists():
        table.replace(incoming.withColumn(LAST_ACTION, lit("initial")))
        return
    precedence = struct(*dataset.precedence)
    # Filter the table to the batch's keys first so a small batch never shuffles the whole table.
    keys = batch.select(key).distinct()
    existing = table.read(partitions=find_partitions_with_keys(table, keys)).join(
        keys, key, "left_semi"
    )
    existing = existing.select(
        key, precedence.alias("_stored"), table.partition_label().alias("_stored_in")
    )
    is_new = isnull("_stored")
    upserts = (
        incoming.join(existing, key, "left")
        .filter(is_new | (precedence > col("_stored")))
        .withColumn(LAST_ACTION, when(is_new, "inserted").otherwise("updated"))
        .drop("_stored")
    )
    staged = table.stage(upserts, losing=collect_set("_stored_in"))
    if staged.rows:
        updated_keys = table.read_staged(staged).dropna(subset="_stored_in").select(key)
        staged_output = staged.part(
            staged.partitions, staged.rows, [*dataset.columns, LAST_ACTION]
        )
        replace_rows(table, updated_keys, staged.metrics["losing"], staged_output)
