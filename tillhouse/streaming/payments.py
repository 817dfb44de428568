"""Match an order stream with a payment stream to find orders that were not paid on time.

Either side may arrive first or days late, so a stream-stream join would need unbounded state.
Rows are instead buffered in a date-partitioned table, and each batch rereads only the partitions
it touches and their neighbours.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.catalog import ORDERS, PAYMENTS
from tillhouse.functions.times import time_bucket, whole_seconds
from tillhouse.sinks.follow import refresh_daily_partitions
from tillhouse.sinks.table import Table
from tillhouse.sources.inputs import stream_input
from tillhouse.streaming.runner import append_batch_idempotent, start_stream
from tillhouse.workspace import make_scratch_path

PAYMENT_MINUTES = 60
# Each time bucket in the join spans this many payment windows, so most orders fall in a single bucket.
_WINDOWS_PER_BUCKET = 4
_ORDER_COLUMNS = ["order_id", "order_ts"]


def join_payments_within_window(
    records: DataFrame, minutes: int = PAYMENT_MINUTES
) -> DataFrame:
    """Left join each distinct order to the payments made within ``minutes`` after it.

    ``records`` has an ``order_id``, a ``moment`` and a ``payment_id``, which is null for orders.
    The join key includes a time bucket to reduce skew from order ids with very many rows.
    """
    deduplicated = records.distinct()
    orders = deduplicated.filter(isnull("payment_id")).selectExpr(
        "order_id", "moment AS order_ts"
    )
    payments = deduplicated.filter(isnotnull("payment_id")).selectExpr(
        "order_id", "payment_id", "moment AS payment_ts"
    )
    order_ts = col("order_ts")
    payment_ts = col("payment_ts")
    deadline = order_ts + make_dt_interval(mins=lit(minutes))
    bucket_minutes = minutes * _WINDOWS_PER_BUCKET
    matches = (
        orders.withColumn(
            "slot",
            explode(
                sequence(
                    time_bucket(order_ts, bucket_minutes),
                    time_bucket(deadline, bucket_minutes),
                )
            ),
        )
        .join(
            payments.withColumn("slot", time_bucket(payment_ts, bucket_minutes)),
            ["order_id", "slot"],
        )
        .filter(payment_ts.between(order_ts, deadline))
        .select(
            *_ORDER_COLUMNS,
            "payment_id",
            "payment_ts",
            whole_seconds(payment_ts - order_ts).alias("delay_seconds"),
        )
    )
    unmatched = orders.join(
        matches.select(*_ORDER_COLUMNS).distinct(), _ORDER_COLUMNS, "left_anti"
    )
    return matches.unionByName(unmatched, allowMissingColumns=True)


def get_payment_matches_table(spark: SparkSession, target: str) -> Table:
    """Return the table of ``join_payments_within_window`` results that ``start_payment_matching`` maintains."""
    return Table(spark, f"{target}/matches", partition="date(order_ts)", gathered=True)


def start_payment_matching(
    orders: DataFrame,
    payments: DataFrame,
    target: str,
    minutes: int = PAYMENT_MINUTES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the matches table from both streams. A late-arriving payment can replace its order's unmatched row."""
    buffer_table = Table(
        orders.sparkSession,
        f"{target}/waiting",
        partition="date(moment)",
        gathered=True,
    )
    matches_table = get_payment_matches_table(orders.sparkSession, target)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch_idempotent(buffer_table, batch, batch_id)
        refresh_daily_partitions(
            matches_table,
            buffer_table,
            partial(join_payments_within_window, minutes=minutes),
            math.ceil(minutes / (24 * 60)),
        )

    order_records = orders.selectExpr("order_id", "order_ts AS moment").dropna()
    payment_records = payments.selectExpr(
        "order_id", "payment_ts AS moment", "payment_id"
    ).dropna()
    return start_stream(
        order_records.unionByName(payment_records, allowMissingColumns=True),
        target,
        process_batch,
        trigger_interval,
    )


def stream_payment_match(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream all orders and payments, and return which orders were paid within an hour and which were not."""
    orders, payments = (
        stream_input(spark, data_dir, dataset) for dataset in (ORDERS, PAYMENTS)
    )
    target = target or make_scratch_path(spark, "payment-match")
    start_payment_matching(orders, payments, target).awaitTermination()
    return get_payment_matches_table(spark, target).read()
