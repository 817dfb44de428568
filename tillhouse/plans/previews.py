"""Preview the effect of individual ingestion steps on full tables before running a job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse import catalog
from tillhouse.functions.json_text import row_to_json
from tillhouse.functions.times import Period, format_instant, format_timestamp_seconds
from tillhouse.operators.rows import (
    DATABASE,
    add_lineage,
    add_extraction_timestamp,
    filter_by_period,
)
from tillhouse.plans.exports import FIXED_CLOCK
from tillhouse.sinks.exports import publish
from tillhouse.sources.inputs import read_input
from tillhouse.workspace import make_scratch_path


def payments_with_lineage(
    spark: SparkSession, data_dir: str, clock: datetime = FIXED_CLOCK
) -> DataFrame:
    """Return payments with Bronze lineage columns, formatting the ingestion timestamp as a UTC string."""
    payments_df = add_lineage(
        read_input(spark, data_dir, catalog.PAYMENTS),
        DATABASE,
        catalog.PAYMENTS.name,
        clock,
    )
    return payments_df.withColumn("_ingestion_ts", format_instant(col("_ingestion_ts")))


def stamped_weather_sample(
    spark: SparkSession, data_dir: str, clock: datetime = FIXED_CLOCK
) -> DataFrame:
    """Return the offline weather sample with the extraction timestamp that the landing step would add."""
    return add_extraction_timestamp(
        read_input(spark, data_dir, catalog.WEATHER_SAMPLE), clock
    )


def orders_in_period(
    spark: SparkSession, data_dir: str, period: Period = catalog.DEFAULT_PERIOD
) -> DataFrame:
    """Return the order rows placed within ``period``, including its start and end dates."""
    return filter_by_period(
        read_input(spark, data_dir, catalog.ORDERS), "order_ts", period
    )


def order_times_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's ``order_ts`` and ``updated_at`` in the CSV export format."""
    orders_df = read_input(spark, data_dir, catalog.ORDERS)
    return orders_df.select(
        "order_id",
        *[
            format_timestamp_seconds(col(name)).alias(name)
            for name in ("order_ts", "updated_at")
        ],
    )


def customers_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each customer row as a JSON object in the landing format."""
    customers_df = read_input(spark, data_dir, catalog.CUSTOMERS)
    return customers_df.select(
        "customer_id", row_to_json(customers_df.columns).alias("json_line")
    )


def stored_payments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write payments to a table and read back its current snapshot."""
    return publish(
        read_input(spark, data_dir, catalog.PAYMENTS),
        target or make_scratch_path(spark, "snapshot"),
    )
