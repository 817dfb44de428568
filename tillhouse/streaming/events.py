"""Streaming deduplication into a table of unique events, however late the duplicates arrive.

Spark's state store holds each id's first delivery, so a batch is deduplicated without reading the
table. There is no watermark, because duplicates arriving after its threshold would get through. The
state therefore grows with the number of events and is stored on disk in RocksDB.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    current_timestamp,
    expr,
    isnull,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.catalog import EVENT_DELIVERIES
from tillhouse.sinks.merge import find_partitions_with_keys, replace_rows
from tillhouse.sinks.table import Table, get_partition_label
from tillhouse.sources.inputs import stream_input
from tillhouse.streaming.runner import (
    BATCH_ID,
    append_batch_idempotent,
    has_batch,
    start_stream,
    use_rocksdb_state_store,
)
from tillhouse.workspace import make_scratch_path

TableRefresher = Callable[[Table, str], Table]

_SUPERSEDES = "_supersedes"
_NO_ID = "no_id"
_DAY_PARTITION_EXPR = "coalesce(string(date(event_ts)), 'none')"


def select_first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return an update-mode stream of the earliest delivery seen so far for each event.

    Deliveries are ordered by arrival time, with all columns as tie-breakers. If files are read out of
    arrival order, a delivery can supersede one from an earlier batch; ``_SUPERSEDES`` then holds the
    first and last date partitions that could contain the superseded row.
    """
    batch_ts = current_timestamp()
    timestamped = deliveries.dropna(subset="event_id").withColumn("_batch", batch_ts)
    event_state = timestamped.groupBy("event_id").agg(
        F.min(struct(*EVENT_DELIVERIES.precedence, "_batch")).alias("first"),
        expr(
            f"if(min(_batch) != max(_batch), array(min({_DAY_PARTITION_EXPR}), max({_DAY_PARTITION_EXPR})), NULL)"
        ).alias(_SUPERSEDES),
    )
    return (
        event_state.select("event_id", "first.*", _SUPERSEDES)
        .filter(col("_batch") == batch_ts)
        .drop("_batch")
    )


def unique_events_table(spark: SparkSession, target: str) -> Table:
    """Return the table of deduplicated events under ``target``, partitioned by event date."""
    return Table(
        spark,
        f"{target}/events",
        partition=f"if(event_id IS NULL, '{_NO_ID}', {_DAY_PARTITION_EXPR})",
        gathered=True,
    )


def deduplicate_events(
    deliveries: DataFrame,
    target: str,
    refreshers: Sequence[TableRefresher] = (),
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Deduplicate events into ``unique_events_table`` and quarantine null ids in ``<target>/without_id``.

    After each batch, every refresher is called with the events table and ``target`` to update its own table.
    ``state_partitions`` only takes effect on the first start; see ``use_rocksdb_state_store``.
    """
    spark = deliveries.sparkSession
    events_table = unique_events_table(spark, target)
    quarantine_table = Table(spark, f"{target}/without_id")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Stage replayed batches too, because Spark only commits its state if the batch is consumed.
        staged = events_table.stage(
            batch, superseding=collect_set(_SUPERSEDES), named=count("event_id")
        )
        staged_with_id = staged.part(
            staged.partitions - {_NO_ID},
            staged.metrics["named"],
            EVENT_DELIVERIES.columns,
        )
        staged_without_id = staged.part(
            {_NO_ID}, staged.rows - staged.metrics["named"], EVENT_DELIVERIES.columns
        )
        append_batch_idempotent(
            quarantine_table, events_table.read_staged(staged_without_id), batch_id
        )
        if not (date_ranges := staged.metrics["superseding"]):
            append_batch_idempotent(events_table, staged_with_id, batch_id)
        elif not has_batch(events_table, batch_id):
            ids = (
                events_table.read_staged(staged)
                .dropna(subset=_SUPERSEDES)
                .select("event_id")
            )
            stored_days = map(get_partition_label, events_table.version().folders)
            candidate_days = {
                day
                for day in stored_days
                if any(first <= day <= last for first, last in date_ranges)
            }
            replace_rows(
                events_table,
                ids,
                find_partitions_with_keys(events_table, ids, candidate_days),
                staged_with_id,
                **{BATCH_ID: batch_id},
            )
        for refresher in refreshers:
            refresher(events_table, target)

    without_id = deliveries.filter(isnull("event_id"))
    stream = select_first_deliveries(deliveries).unionByName(
        without_id, allowMissingColumns=True
    )
    with use_rocksdb_state_store(spark, state_partitions):
        return start_stream(stream, target, process_batch, trigger_interval, "update")


def run_event_stream(
    spark: SparkSession,
    data_dir: str,
    refresher: TableRefresher,
    target: str | None = None,
) -> DataFrame:
    """Stream and deduplicate all delivered events, and return the rows of the table that ``refresher`` maintains."""
    target = target or make_scratch_path(spark, "events")
    deduplicate_events(
        stream_input(spark, data_dir, EVENT_DELIVERIES), target, [refresher]
    ).awaitTermination()
    return refresher(unique_events_table(spark, target), target).read()


def stream_deduplicate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream all delivered events and return the first delivery of each."""
    target = target or make_scratch_path(spark, "events")
    deduplicate_events(
        stream_input(spark, data_dir, EVENT_DELIVERIES), target
    ).awaitTermination()
    return unique_events_table(spark, target).read()
