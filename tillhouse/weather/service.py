"""Fetch each store's daily weather from the live API or replay it from a response log."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from tillhouse import catalog
from tillhouse.functions.times import Period, date_literal
from tillhouse.functions.urls import request_url
from tillhouse.operators.latest import get_max_row_per_key
from tillhouse.sinks.table import Table
from tillhouse.sources import http
from tillhouse.sources.inputs import read_input, read_response_log
from tillhouse.weather.records import (
    OK,
    SERVICE_MEASURE_MAPPING,
    array_size_or_zero,
    parse_payloads,
)
from tillhouse.workspace import make_scratch_path

ENDPOINT_SETTING = "spark.tillhouse.weather.endpoint"
NO_ENDPOINT = "no_endpoint"
# A reserved domain that never resolves, used to preview requests before an endpoint is configured.
PLACEHOLDER_ENDPOINT = "https://weather.example/v1/archive"
# The public Open-Meteo archive, which is the CLI's default endpoint.
PUBLIC_ARCHIVE = "https://archive-api.open-meteo.com/v1/archive"
# The service reports local dates in this time zone.
STORE_TIME_ZONE = "Asia/Karachi"


def build_weather_url(
    period: Period,
    endpoint: str = PLACEHOLDER_ENDPOINT,
    time_zone: str = STORE_TIME_ZONE,
) -> Column:
    """Build the request URL for the daily measures at a row's ``latitude`` and ``longitude``."""
    parameters = {
        "latitude": col("latitude"),
        "longitude": col("longitude"),
        "start_date": date_literal(period.start),
        "end_date": date_literal(period.end),
        "daily": lit(",".join(SERVICE_MEASURE_MAPPING)),
        "timezone": lit(time_zone),
    }
    return request_url(endpoint, parameters)


def get_store_ids(stores: DataFrame) -> DataFrame:
    """Return the distinct store IDs that need weather data, excluding planned sites, which have no ID yet."""
    return stores.select("store_id").filter(col("store_id").isNotNull()).distinct()


class WeatherService(Protocol):
    """Interface for a source of weather API responses."""

    def ask(self, stores: DataFrame, period: Period) -> DataFrame:
        """Return one row per store ID with ``reached`` (null if unsent), ``http_status``, ``body`` and ``error``."""


@dataclass(frozen=True)
class LiveService:
    """Sends one request per store from the executors, without retries. Sends nothing if no endpoint is set."""

    endpoint: str | None
    time_zone: str = STORE_TIME_ZONE
    connections: int = 8
    stop_on_failure: bool = False
    transport: http.Transport = http.http_get

    def ask(self, stores: DataFrame, period: Period) -> DataFrame:
        if not self.endpoint:
            null_columns = (
                "boolean(NULL) AS reached",
                "int(NULL) AS http_status",
                "string(NULL) AS body",
            )
            return get_store_ids(stores).selectExpr(
                "store_id", *null_columns, f"'{NO_ENDPOINT}' AS error"
            )
        non_key_columns = [column for column in stores.columns if column != "store_id"]
        unique_stores = get_max_row_per_key(
            stores.dropna(subset="store_id"), ["store_id"], non_key_columns
        )
        requests = unique_stores.select(
            "store_id",
            build_weather_url(period, self.endpoint, self.time_zone).alias("url"),
        )
        # The endpoint may contain an API key, so the URL is not stored with the response.
        return http.fetch(
            requests,
            self.transport,
            self.connections,
            stop_on_failure=self.stop_on_failure,
        ).drop("url")


@dataclass(frozen=True)
class ReplayedService:
    """Replays the latest logged response for each requested store and date range."""

    log: DataFrame

    def ask(self, stores: DataFrame, period: Period) -> DataFrame:
        period_filter = (
            f"start_date = DATE '{period.start}' AND end_date = DATE '{period.end}'"
        )
        latest = get_max_row_per_key(
            self.log.filter(period_filter),
            ["store_id"],
            ["requested_ts", "response_id"],
        )
        responses = get_store_ids(stores).join(latest, "store_id", "left")
        reached = "response_id IS NOT NULL AS reached"
        return responses.selectExpr(
            "store_id", reached, "http_status", "body", "string(NULL) AS error"
        )


def fetch_weather(
    service: WeatherService, stores: DataFrame, period: Period, responses_path: str
) -> DataFrame:
    """Fetch and save one raw response per store. The result reads the saved data, so actions don't resend requests."""
    Table(stores.sparkSession, responses_path).replace(service.ask(stores, period))
    return read_saved_responses(stores.sparkSession, responses_path)


def read_saved_responses(spark: SparkSession, responses_path: str) -> DataFrame:
    """Read saved responses and parse them with ``parse_payloads``.

    The outcome is ``no_response`` if the service was unreachable, or the ``error`` value if the request was never sent.
    """
    outcome = expr(
        "CASE WHEN reached THEN outcome WHEN NOT reached THEN 'no_response' ELSE error END"
    )
    return parse_payloads(Table(spark, responses_path).read()).withColumn(
        "outcome", outcome
    )


def build_request_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weather request URL for each row of the stores file, for inspection before sending."""
    stores = read_input(spark, data_dir, catalog.STORES)
    return stores.select(
        "store_id", build_weather_url(catalog.DEFAULT_PERIOD).alias("url")
    )


def fetch_api_responses(
    spark: SparkSession,
    data_dir: str,
    service: WeatherService | None = None,
    target: str | None = None,
) -> DataFrame:
    """Return each store's response and outcome for the default period, replayed unless ``service`` is given."""
    service = service or ReplayedService(read_response_log(spark, data_dir))
    stores = read_input(spark, data_dir, catalog.STORES)
    responses = fetch_weather(
        service,
        stores,
        catalog.DEFAULT_PERIOD,
        target or make_scratch_path(spark, "answers"),
    )
    day_count = when(col("outcome") == OK, array_size_or_zero("daily.time")).otherwise(
        0
    )
    return responses.select(
        "store_id", "http_status", "body", "outcome", day_count.alias("day_count")
    )
