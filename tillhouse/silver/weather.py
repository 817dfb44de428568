"""Deduplicate overlapping fetch runs and the offline sample into one weather record per store and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse import catalog
from tillhouse.operators.latest import get_max_row_per_key
from tillhouse.sinks.exports import publish
from tillhouse.sources.inputs import read_input, read_response_log
from tillhouse.weather.records import (
    GRAIN,
    MEASURES,
    RECORD_FIELDS,
    truncate_integer_measures,
    parse_dated_sample_rows,
)
from tillhouse.weather.series import RECENCY_COLUMNS, extract_service_observations
from tillhouse.workspace import make_scratch_path


def merge_weather_sources(responses: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the latest API observation per store and day, or else the sample row that ranks highest by measures.

    Sample rows have no request time, so they rank below all API observations. Fields are never mixed across records.
    """
    sample_rows = parse_dated_sample_rows(sample).dropna(subset="store_id")
    candidates = extract_service_observations(responses).unionByName(
        sample_rows, allowMissingColumns=True
    )
    return truncate_integer_measures(
        get_max_row_per_key(candidates, GRAIN, [*RECENCY_COLUMNS, *MEASURES])
    ).select(*RECORD_FIELDS)


def silver_weather(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish and return the preferred weather record for every store and day present in either source."""
    weather = merge_weather_sources(
        read_response_log(spark, data_dir),
        read_input(spark, data_dir, catalog.WEATHER_SAMPLE),
    )
    return publish(weather, target or make_scratch_path(spark, "silver-weather"))
