"""Streaming upserts of order changes into a current orders table, with totals per store and status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillhouse.catalog import ORDERS
from tillhouse.functions.aggregates import WIDE_MONEY_TYPE
from tillhouse.silver.orders import current_orders_table
from tillhouse.sinks.follow import refresh_totals
from tillhouse.sinks.merge import upsert
from tillhouse.sinks.table import Table
from tillhouse.streaming.runner import start_stream


def status_totals_table(spark: SparkSession, target: str) -> Table:
    """Return the table of ``order_count`` and ``amount_sum`` per store and status, written by ``track_order_status``."""
    return Table(spark, f"{target}/status_totals")


def track_order_status(
    changes: DataFrame, target: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert order changes into ``<target>/orders`` and keep ``status_totals_table`` in sync.

    Changes may arrive out of order, and replaying a batch after a restart is idempotent.
    """
    orders_table = current_orders_table(changes.sparkSession, f"{target}/orders")
    totals_table = status_totals_table(changes.sparkSession, target)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        upsert(orders_table, batch, ORDERS)
        amount = col("total_amount").cast(WIDE_MONEY_TYPE)
        refresh_totals(
            totals_table,
            orders_table,
            lambda df: df,
            ["store_id", "status"],
            "order_count",
            {"amount_sum": amount},
        )

    return start_stream(changes, target, process_batch, trigger_interval)
