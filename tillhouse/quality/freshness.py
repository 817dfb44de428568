"""Per-store data freshness checks. Chain-wide counts can hide a single store that stops sending data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from tillhouse.catalog import EVENT_DELIVERIES, ORDERS, STORES, WEATHER_SAMPLE
from tillhouse.operators.frames import union_with_label
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.inputs import read_input_list
from tillhouse.weather.records import parse_dated_sample_rows
from tillhouse.weather.service import get_store_ids

ALLOWED_DAYS_BEHIND = 3


def measure_freshness(
    stores: DataFrame,
    feeds: Mapping[str, DataFrame],
    max_lag_days: int = ALLOWED_DAYS_BEHIND,
) -> DataFrame:
    """Return the ``last_date`` with data and its lag behind the feed's median (``days_behind``) per known store and feed.

    Each feed must have ``store_id`` and ``day`` columns. The baseline is the median across stores, so a few
    far-future timestamps don't make all other stores look stale. A store with no data fails the check.
    """
    last_dates = (
        union_with_label(feeds, "feed")
        .groupBy("store_id", "feed")
        .agg(F.max("day").alias("last_date"))
    )
    expected_feeds = get_store_ids(stores).withColumn("feed", explode(lit(list(feeds))))
    store_feeds = expected_feeds.join(last_dates, ["store_id", "feed"], "left")
    median_last_day = expr(
        "int(percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_date(last_date))) AS usual"
    )
    return (
        lookup_join(
            store_feeds, store_feeds.groupBy("feed").agg(median_last_day), "feed"
        )
        .selectExpr(
            "store_id",
            "feed",
            "last_date",
            "usual - unix_date(last_date) AS days_behind",
        )
        .withColumn("passed", expr(f"(days_behind <= {max_lag_days:d}) IS TRUE"))
    )


def store_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the freshness of each store's orders, cart events and weather relative to the other stores."""
    stores, orders, events, weather_sample = read_input_list(
        spark, data_dir, STORES, ORDERS, EVENT_DELIVERIES, WEATHER_SAMPLE
    )
    feeds = {
        "orders": orders.selectExpr("store_id", "date(order_ts) AS day"),
        "events": events.selectExpr("store_id", "date(event_ts) AS day"),
        "weather": parse_dated_sample_rows(weather_sample).selectExpr(
            "store_id", "observed_date AS day"
        ),
    }
    return measure_freshness(stores, feeds)
