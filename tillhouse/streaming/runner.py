"""Helpers for starting streaming queries and writing each micro-batch exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sinks.table import StagedWrite, Table
from tillhouse.workspace import is_local, get_shuffle_partitions

BATCH_ID = "batch_id"

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_settings_lock = threading.Lock()


def start_stream(
    stream: DataFrame,
    target: str,
    on_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``target``.

    It processes the available data and stops, unless given a ``trigger_interval`` such as ``"1 minute"``.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(on_batch)
    )
    return writer.start(checkpointLocation=f"{target}/_progress")


@contextmanager
def use_rocksdb_state_store(
    spark: SparkSession, num_partitions: int | None = None
) -> Iterator[None]:
    """Use a RocksDB state store with ``num_partitions`` partitions for streams started in this block.

    Both settings are fixed for the life of the checkpoint. The partition count defaults to the session's
    shuffle partitions, or to the core count in a local session that hasn't set them. A cluster's core
    count is not used, since it may scale up later. Apart from an explicit ``num_partitions``, existing
    session settings take precedence. The original configuration is restored on exit.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        _SHUFFLE_PARTITIONS_SETTING: (
            spark.sparkContext.defaultParallelism
            if is_local(spark)
            else get_shuffle_partitions(spark)
        ),
    }
    with _settings_lock:
        original_conf = {name: spark.conf.get(name, None) for name in defaults}
        for name, value in original_conf.items():
            spark.conf.set(
                name,
                (num_partitions if name == _SHUFFLE_PARTITIONS_SETTING else None)
                or value
                or defaults[name],
            )
        try:
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def has_batch(table: Table, batch_id: int) -> bool:
    """Return whether the batch is already committed to the table. Spark may replay the last batch on restart."""
    return table.bookmark(BATCH_ID, -1) >= batch_id


def append_batch_idempotent(
    table: Table, batch: DataFrame | StagedWrite, batch_id: int
) -> None:
    """Append a batch and record its id, unless it is already committed to the table."""
    if not has_batch(table, batch_id):
        table.append(batch, **{BATCH_ID: batch_id})
