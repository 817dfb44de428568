"""Gap detection, interpolation and source reconciliation for each store's daily weather time series.

Rows are deduplicated by store and date first, so a window partition holds at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from tillhouse import catalog
from tillhouse.functions.times import Period, date_literal
from tillhouse.operators.latest import get_max_row_per_key
from tillhouse.sources.inputs import read_input_list, read_input, read_response_log
from tillhouse.weather.records import (
    GRAIN,
    explode_payload_days,
    parse_payloads,
    parse_dated_sample_rows,
    get_sample_daily_max,
)
from tillhouse.weather.service import get_store_ids

# Both sources report one decimal place, so this accepts a difference of 0.5 degrees and flags anything larger.
TEMPERATURE_TOLERANCE = 0.55
_FLOAT_EPSILON = 1e-9
# Ordering used to select the latest observation when a store and date has several.
RECENCY_COLUMNS = ["requested_ts", "response_id", "day_no"]


def find_coverage_gaps(
    stores: DataFrame, sample: DataFrame, period: Period
) -> DataFrame:
    """Return each store's date ranges within ``period`` that have no weather rows.

    Gaps are derived from adjacent covered dates, which avoids generating a row per missing day.
    """
    day = col("observed_date")
    store_ids = get_store_ids(stores)
    covered = (
        parse_dated_sample_rows(sample)
        .filter(period.covers(day))
        .select(*GRAIN)
        .distinct()
    )
    covered = covered.join(store_ids, "store_id", "left_semi")
    with_sentinel = covered.unionByName(
        store_ids.withColumn("observed_date", date_add(date_literal(period.end), 1))
    )
    expected_date = date_add(
        lag(day).over(Window.partitionBy("store_id").orderBy(day)), 1
    )
    candidate_gaps = with_sentinel.withColumn(
        "gap_start", coalesce(expected_date, date_literal(period.start))
    )
    return candidate_gaps.filter(col("gap_start") < day).select(
        "store_id",
        "gap_start",
        date_sub(day, 1).alias("gap_end"),
        datediff(day, "gap_start").alias("missing_days"),
    )


def interpolate_gaps(sample: DataFrame, measure: str) -> DataFrame:
    """Linearly interpolate missing days between each store's first and last observation, flagged as ``filled``."""
    observed = get_sample_daily_max(sample, measure).filter(col(measure).isNotNull())
    store_window = Window.partitionBy("store_id").orderBy("observed_date")
    segments = observed.withColumns(
        {
            "days": coalesce(
                datediff(lead("observed_date").over(store_window), "observed_date"),
                lit(1),
            ),
            "rise": lead(measure).over(store_window) - col(measure),
        }
    )
    step = col("step")
    interpolated = col(measure) + col("rise") * step / col("days")
    value = (
        when(step == 0, col(measure))
        .when(F.abs(interpolated) < _FLOAT_EPSILON, 0.0)
        .otherwise(interpolated)
    )
    return segments.withColumn(
        "step", explode(sequence(lit(0), col("days") - 1))
    ).select(
        "store_id",
        date_add("observed_date", step).alias("observed_date"),
        value.alias(measure),
        (step > 0).alias("filled"),
    )


def extract_service_observations(responses: DataFrame) -> DataFrame:
    """Extract daily observations from valid responses, including the columns that order them by recency."""
    return explode_payload_days(parse_payloads(responses), RECENCY_COLUMNS[:2])


def get_latest_observations(observations: DataFrame) -> DataFrame:
    """Return the latest row of ``extract_service_observations`` for each store and date."""
    return get_max_row_per_key(observations, GRAIN, RECENCY_COLUMNS).drop(
        *RECENCY_COLUMNS
    )


def compare_sources(
    responses: DataFrame, sample: DataFrame, measure: str, tolerance: float
) -> DataFrame:
    """Compare the service's and the sample's date coverage and values of ``measure`` for each store."""
    service_values = get_latest_observations(
        extract_service_observations(responses).filter(col(measure).isNotNull())
    )
    sample_values = get_sample_daily_max(sample, measure).filter(
        col(measure).isNotNull()
    )
    service_values = service_values.select(*GRAIN, col(measure).alias("served"))
    joined = service_values.join(
        sample_values.withColumnRenamed(measure, "sampled"), GRAIN, "full"
    )
    difference = F.abs(col("served") - col("sampled"))
    return joined.groupBy("store_id").agg(
        count(difference).alias("both_days"),
        count_if(col("sampled").isNull()).alias("service_only_days"),
        count_if(col("served").isNull()).alias("sample_only_days"),
        count_if(difference > tolerance).alias("differing_days"),
        F.max(difference).alias("max_difference"),
        avg(difference).alias("mean_difference"),
    )


def find_weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each store's gaps in the offline sample over the default period."""
    return find_coverage_gaps(
        *read_input_list(spark, data_dir, catalog.STORES, catalog.WEATHER_SAMPLE),
        catalog.DEFAULT_PERIOD,
    )


def interpolate_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate and flag each store's missing daily temperatures, for consumers that need a continuous series."""
    return interpolate_gaps(
        read_input(spark, data_dir, catalog.WEATHER_SAMPLE), "temperature_c"
    )


def compare_weather_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile service and sample temperatures by value, since matching row counts don't imply matching data."""
    sample = read_input(spark, data_dir, catalog.WEATHER_SAMPLE)
    return compare_sources(
        read_response_log(spark, data_dir),
        sample,
        "temperature_c",
        TEMPERATURE_TOLERANCE,
    )
