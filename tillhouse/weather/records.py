"""Parse weather API payloads and the offline sample into daily weather records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    arrays_zip,
    bool_or,
    col,
    expr,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import StructField, StructType

from tillhouse import catalog
from tillhouse.functions.aggregates import zero_if_null, row_count, total
from tillhouse.functions.conditions import any_of, first_matching_label
from tillhouse.functions.json_text import variant_schema, json_numbers, parse_object
from tillhouse.functions.values import DATE, NUMBER, truncate_to_long
from tillhouse.operators.frames import spread, with_column_evaluated_once
from tillhouse.operators.rows import EXTRACTION_TS, conform
from tillhouse.operators.rules import missing_columns
from tillhouse.sources.inputs import read_input, read_response_log

# Maps the service's daily field names to record column names.
SERVICE_MEASURE_MAPPING = {
    "temperature_2m_mean": "temperature_c",
    "precipitation_sum": "rainfall_mm",
    "relative_humidity_2m_mean": "humidity_pct",
    "wind_speed_10m_max": "wind_speed_kmh",
    "weather_code": "weather_code",
}
# Values of a record's source column.
SOURCE_SERVICE = "open_meteo"
SOURCE_SAMPLE = "dummy_fallback"

OK = "ok"
GRAIN = ["store_id", "observed_date"]
MEASURES = list(SERVICE_MEASURE_MAPPING.values())
INTEGER_MEASURES = ["humidity_pct", "weather_code"]
RECORD_FIELDS = [*GRAIN, *MEASURES, "source"]
LANDED_FIELDS = {
    name: "double" if name in MEASURES else "string"
    for name in (*RECORD_FIELDS, EXTRACTION_TS)
}

_PAYLOAD_SCHEMA = StructType(
    [StructField("daily", variant_schema(["time", *SERVICE_MEASURE_MAPPING]))]
)


def parse_payloads(responses: DataFrame) -> DataFrame:
    """Parse each ``body`` into ``daily``, a struct of arrays, and add the response's ``outcome``.

    A response is valid (outcome ``ok``) if its status is 200, it has at least one date, and every
    measure array is at least as long as the date array. Missing or wrongly typed arrays become null.
    """
    parsed = with_column_evaluated_once(
        spread(responses), "_payload", parse_object(col("body"), _PAYLOAD_SCHEMA)
    )
    measure_arrays = [
        json_numbers(f"_payload.daily.{name}").alias(name)
        for name in SERVICE_MEASURE_MAPPING
    ]
    dates = expr(
        f"transform(try_cast(_payload.daily.time AS array<string>), day -> {DATE.read_sql('day')})"
    )
    typed = with_column_evaluated_once(
        parsed, "daily", struct(dates.alias("time"), *measure_arrays)
    )
    too_short = [
        f"coalesce(array_size(daily.{name}), 0) < array_size(daily.time)"
        for name in SERVICE_MEASURE_MAPPING
    ]
    failure_conditions = {
        "timeout": "http_status IS NULL",
        "http_error": "http_status != 200",
        "bad_json": "_payload IS NULL",
        "no_dates": "coalesce(array_size(daily.time), 0) = 0",
        "bad_lists": any_of(["exists(daily.time, day -> day IS NULL)", *too_short]),
    }
    return typed.withColumn(
        "outcome", first_matching_label(failure_conditions, OK)
    ).drop("_payload")


def array_size_or_zero(column: str) -> Column:
    """Return the size of an array column, or 0 if it is null."""
    return zero_if_null(array_size(column))


def explode_payload_days(
    payloads: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode valid payloads to one row per date, with record column names and a 1-based ``day_no``.

    Measure values beyond the length of the date array are dropped.
    """
    arrays = [
        col(f"daily.{name}").alias(name) for name in ("time", *SERVICE_MEASURE_MAPPING)
    ]
    zipped = F.slice(arrays_zip(*arrays), 1, array_size_or_zero("daily.time"))
    days = payloads.filter(col("outcome") == OK).select(
        *extra_columns, "store_id", posexplode(zipped)
    )
    days = days.select(
        *extra_columns, (col("pos") + 1).alias("day_no"), "store_id", "col.*"
    )
    return conform(
        days,
        [*extra_columns, "day_no", "store_id"],
        {"time": "observed_date", **SERVICE_MEASURE_MAPPING},
        SOURCE_SERVICE,
    )


def build_service_records(
    payloads: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build landing records from ``explode_payload_days``, truncating the integer measures."""
    return truncate_integer_measures(explode_payload_days(payloads, extra_columns))


def parse_dated_sample_rows(
    sample: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Apply ``parse_sample`` and drop rows without a valid date."""
    return parse_sample(sample, extra_columns).dropna(subset="observed_date")


def parse_sample(sample: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Parse the date and numeric measures of every sample row.

    Null or empty measures become null. Other non-numeric strings also become null and set ``bad_number``.
    """
    with_date = with_column_evaluated_once(sample, "_day", DATE.read("observed_date"))
    parsed = with_date.selectExpr(
        "*", *[f"{NUMBER.read_sql(name)} AS _{name}" for name in MEASURES]
    )
    has_invalid_number = any_of(
        f"{name} != '' AND _{name} IS NULL" for name in MEASURES
    )
    return parsed.selectExpr(
        *extra_columns,
        "store_id",
        "_day AS observed_date",
        *[f"_{name} AS {name}" for name in MEASURES],
        f"'{SOURCE_SAMPLE}' AS source",
        f"{has_invalid_number} IS TRUE AS bad_number",
    )


def check_sample_columns(sample: DataFrame) -> str | None:
    """Return a batch outcome listing the sample's missing required columns, or None if all are present."""
    missing = missing_columns(sample, [*GRAIN, *MEASURES])
    return f"missing_columns: {', '.join(missing)}" if missing else None


def build_sample_records(
    sample: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build landing records from ``parse_dated_sample_rows``, truncating the integer measures."""
    return truncate_integer_measures(parse_dated_sample_rows(sample, extra_columns))


def get_sample_daily_max(sample: DataFrame, measure: str) -> DataFrame:
    """Return the maximum of ``measure`` per non-null store ID and date, or null if no value is valid."""
    days = parse_dated_sample_rows(sample).filter(col("store_id").isNotNull())
    return days.groupBy(*GRAIN).agg(F.max(measure).alias(measure))


def truncate_integer_measures(df: DataFrame) -> DataFrame:
    """Truncate humidity and weather code to integers so that both sources land with the same schema."""
    return df.withColumns(
        {name: truncate_to_long(col(name)) for name in INTEGER_MEASURES}
    )


def compute_key_stats(records: DataFrame, batch_keys: Sequence[str] = ()) -> DataFrame:
    """Compute the ``records`` count and the ``repeated`` and ``bad_number`` flags per batch, store and date."""
    has_invalid_number = (
        bool_or("bad_number") if "bad_number" in records.columns else lit(False)
    )
    return records.groupBy(*batch_keys, *GRAIN).agg(
        row_count().alias("records"),
        (row_count() > 1).alias("repeated"),
        has_invalid_number.alias("bad_number"),
    )


def roll_up_stats(stats: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate the output of ``compute_key_stats`` to a coarser grain."""
    flags = [bool_or(name).alias(name) for name in ("repeated", "bad_number")]
    return stats.groupBy(*group_keys).agg(total("records").alias("records"), *flags)


def validate_batch_stats(stats: DataFrame, batch_keys: Sequence[str]) -> DataFrame:
    """Apply the ``validate_batches`` checks to precomputed key statistics."""
    failure_conditions = {
        "bad_number": "bad_number",
        "empty": "records = 0",
        "duplicate_keys": "repeated",
    }
    totals = roll_up_stats(stats, batch_keys)
    return totals.select(
        *batch_keys,
        col("records").alias("record_count"),
        first_matching_label(failure_conditions, OK).alias("outcome"),
    )


def validate_batches(records: DataFrame, batch_keys: Sequence[str] = ()) -> DataFrame:
    """Return each batch's ``record_count`` and ``outcome``: ``ok``, or the reason it must not be published."""
    return validate_batch_stats(compute_key_stats(records, batch_keys), batch_keys)


def unnest_parallel_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest the per-measure arrays of each valid logged response into one record per day."""
    return build_service_records(
        parse_payloads(read_response_log(spark, data_dir)), ["response_id"]
    )


def conform_service_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the service's fields to record column names and add the source, leaving values unchanged."""
    return explode_payload_days(
        parse_payloads(read_response_log(spark, data_dir)), ["run_id", "response_id"]
    )


def get_payload_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's day count and date range. A missing or unparsable ``daily`` counts as empty."""
    return parse_payloads(read_response_log(spark, data_dir)).select(
        "response_id",
        "store_id",
        array_size_or_zero("daily.time").alias("day_count"),
        array_min("daily.time").alias("first_date"),
        array_max("daily.time").alias("last_date"),
    )


def cast_sample_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every sample row's measures to numbers, treating blanks as null and flagging non-numeric values."""
    return parse_sample(read_input(spark, data_dir, catalog.WEATHER_SAMPLE)).drop(
        "source"
    )


def truncate_sample_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the humidity and weather code of every sample row, truncated toward zero."""
    parsed = parse_sample(read_input(spark, data_dir, catalog.WEATHER_SAMPLE))
    return truncate_integer_measures(parsed).select(*GRAIN, *INTEGER_MEASURES)
