"""Tables derived from the deduplicated cart events: hourly totals, cart contents and shopping sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnotnull,
    lag,
    lit,
    make_dt_interval,
    when,
)

from tillhouse.catalog import CART_EVENT_TYPES, ITEM_ADDED, ORDERS
from tillhouse.functions.aggregates import WIDE_MONEY_TYPE, row_count, total
from tillhouse.functions.times import hour_start, time_bucket
from tillhouse.operators.joins import flag_matched_keys, lookup_join
from tillhouse.sinks.follow import IntervalSpec, refresh_summary, refresh_totals
from tillhouse.sinks.table import Table
from tillhouse.sources.inputs import read_input
from tillhouse.streaming.events import run_event_stream

SESSION_GAP_MINUTES = 30


def refresh_hourly_additions(events: Table, target: str) -> Table:
    """Refresh the hourly cart additions per store. Late events are assigned to an hour by event time."""
    totals_table = Table(
        events.spark,
        f"{target}/hourly_additions",
        partition="date(window_start)",
        gathered=True,
    )

    def select_additions(df: DataFrame) -> DataFrame:
        additions = df.filter((col("event_type") == ITEM_ADDED) & isnotnull("event_ts"))
        return additions.withColumn("window_start", hour_start(col("event_ts")))

    measures = {
        "units": col("quantity").cast("bigint"),
        "added_value": (col("quantity") * col("unit_price")).cast(WIDE_MONEY_TYPE),
    }
    refresh_totals(
        totals_table,
        events,
        select_additions,
        ["store_id", "window_start"],
        "event_count",
        measures,
    )
    return totals_table


def compute_cart_contents(events: DataFrame) -> DataFrame:
    """Count the products and units left in each cart after all additions and removals, regardless of event order."""
    quantity_delta = when(col("event_type") == ITEM_ADDED, col("quantity")).otherwise(
        -col("quantity")
    )
    is_in_cart = col("net") > 0
    return (
        events.filter(col("event_type").isin(*CART_EVENT_TYPES) & (col("quantity") > 0))
        .dropna(subset=["order_id", "product_id", "event_ts"])
        .groupBy("order_id", "product_id")
        .agg(
            F.sum(quantity_delta).alias("net"),
            F.min("event_ts").alias("first"),
            F.max("event_ts").alias("last"),
        )
        .groupBy("order_id")
        .agg(
            count_if(is_in_cart).alias("product_count"),
            total(when(is_in_cart, col("net"))).alias("units"),
            F.min("first").alias("first_event_ts"),
            F.max("last").alias("last_event_ts"),
        )
    )


def refresh_carts(events: Table, target: str) -> Table:
    """Refresh the cart contents table, recomputing only the carts that have new events."""
    interval_spec = IntervalSpec(
        "order_id", "event_ts", "first_event_ts", "last_event_ts"
    )
    carts_table = Table(
        events.spark,
        f"{target}/carts",
        partition=interval_spec.partition,
        gathered=True,
    )
    refresh_summary(carts_table, events, compute_cart_contents, interval_spec)
    return carts_table


def sessionise_events(
    events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Group each customer's events into sessions with no inactivity gap longer than ``gap_minutes``.

    Events are pre-aggregated into time buckets of that length, as a bucket's events always share a session.
    The window runs over a customer's buckets, so its size is bounded by the time range, not the event count.
    """
    bucket = time_bucket(col("event_ts"), gap_minutes).alias("slot")
    bucket_keys = ["customer_id", "slot"]
    cart_activity = (
        events.dropna(subset=["customer_id", "event_ts"])
        .groupBy("customer_id", bucket, "order_id")
        .agg(
            F.min("event_ts").alias("first"),
            F.max("event_ts").alias("last"),
            row_count().alias("events"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    is_same_session = col("first") - lag("last").over(
        customer_window
    ) <= make_dt_interval(mins=lit(gap_minutes))
    bucket_sessions = (
        cart_activity.groupBy(*bucket_keys)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("start", when(~is_same_session.eqNullSafe(True), col("first")))
        .select(
            *bucket_keys, F.max("start").over(customer_window).alias("session_start")
        )
    )
    return (
        lookup_join(cart_activity, bucket_sessions, bucket_keys, "inner")
        .groupBy("customer_id", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("events").alias("event_count"),
            count_distinct("order_id").alias("cart_count"),
        )
    )


def refresh_sessions(events: Table, target: str) -> Table:
    """Refresh the sessions table. A late event reopens sessions within the session gap and may merge them."""
    interval_spec = IntervalSpec(
        "customer_id", "event_ts", "session_start", "session_end", SESSION_GAP_MINUTES
    )
    sessions_table = Table(
        events.spark,
        f"{target}/sessions",
        partition=interval_spec.partition,
        gathered=True,
    )
    refresh_summary(sessions_table, events, sessionise_events, interval_spec)
    return sessions_table


def stream_window_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream all events and return the hourly cart additions per store, a measure of demand before checkout."""
    return run_event_stream(spark, data_dir, refresh_hourly_additions, target)


def stream_customer_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream all events and return every customer's shopping sessions, including open ones."""
    return run_event_stream(spark, data_dir, refresh_sessions, target)


def stream_cart_state(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream all events and return each cart's contents and whether it was ordered or abandoned."""
    carts = run_event_stream(spark, data_dir, refresh_carts, target).drop(
        "first_event_ts"
    )
    return flag_matched_keys(
        carts, "order_id", read_input(spark, data_dir, ORDERS), "order_id", "ordered"
    )
