"""Land recorded fetch runs in bulk, using the same rules as a single live batch.

A run spans its earliest start date to its latest end date. All runs are evaluated in a single
query plan, regardless of how many there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from tillhouse import catalog
from tillhouse.functions.aggregates import zero_if_null
from tillhouse.functions.conditions import first_matching_label
from tillhouse.functions.times import Period, date_literal
from tillhouse.operators.frames import union_with_label
from tillhouse.operators.joins import flag_matched_keys, join_periods, lookup_join
from tillhouse.operators.rows import add_extraction_timestamp
from tillhouse.operators.rules import missing_columns
from tillhouse.sinks.table import Table
from tillhouse.sources.inputs import read_input_list, read_response_log
from tillhouse.weather import records
from tillhouse.weather.landing import MODES, REQUEST_FAILED, validate_mode
from tillhouse.weather.records import SOURCE_SAMPLE, SOURCE_SERVICE, OK, RECORD_FIELDS
from tillhouse.weather.service import get_store_ids
from tillhouse.workspace import materialize, make_scratch_path, materialization_scope


def plan_runs(
    payloads: DataFrame,
    stores: DataFrame,
    sample: DataFrame,
    modes: Sequence[str],
    period: Period | None = None,
) -> DataFrame:
    """Return the date range, ``failed_requests``, ``source``, ``record_count`` and ``outcome`` per run and mode.

    ``payloads`` is the response log parsed by ``parse_payloads``. A store with no request in a run
    counts as a failed request. ``period`` restricts every run to that date range.
    """
    runs = _summarize_runs(payloads, stores, period)
    daily_sample_stats = records.roll_up_stats(
        records.compute_key_stats(
            records.parse_dated_sample_rows(_add_missing_columns(sample))
        ),
        ["observed_date"],
    )
    run_sample_stats = join_periods(
        daily_sample_stats, "observed_date", runs, "start_date", "end_date"
    )
    validation_results = {
        SOURCE_SERVICE: records.validate_batches(
            _get_service_records_in_period(payloads, period), ["run_id"]
        ),
        SOURCE_SAMPLE: records.validate_batch_stats(run_sample_stats, ["run_id"]),
    }
    source = first_matching_label(
        {
            SOURCE_SERVICE: "mode != 'fallback' AND failed_requests = 0",
            SOURCE_SAMPLE: "mode != 'api'",
        }
    )
    runs_with_source = runs.withColumn("mode", explode(lit(list(modes)))).withColumns(
        {
            "source": source,
            "failed_requests": expr("if(mode = 'fallback', 0, failed_requests)"),
        }
    )
    source_error = when(isnull("source"), REQUEST_FAILED)
    source_error = source_error.when(
        col("source") == SOURCE_SAMPLE, records.check_sample_columns(sample)
    )
    outcome = coalesce(source_error, "outcome", lit("empty"))
    return runs_with_source.join(
        union_with_label(validation_results, "source"), ["run_id", "source"], "left"
    ).select(
        "run_id",
        "mode",
        "start_date",
        "end_date",
        "failed_requests",
        "source",
        zero_if_null("record_count").alias("record_count"),
        outcome.alias("outcome"),
    )


@materialization_scope()
def land_runs(
    responses: DataFrame,
    stores: DataFrame,
    sample: DataFrame,
    path: str,
    mode: str = "auto",
    period: Period | None = None,
    extraction_time: datetime | None = None,
) -> DataFrame:
    """Publish each valid run as JSON Lines to the table at ``path`` and return the saved ``plan_runs`` report.

    Each run overwrites only its own partition. A failed run leaves existing data unchanged.
    """
    validate_mode(mode)
    payloads = parse_response_log(responses)
    report_table = Table(responses.sparkSession, f"{path}/report", "json")
    staged_report = report_table.stage(
        plan_runs(payloads, stores, sample, [mode], period)
    )
    report = report_table.read_staged(staged_report)
    valid_runs = report.filter(col("outcome") == OK)
    service_runs = valid_runs.filter(col("source") == SOURCE_SERVICE).select("run_id")
    sample_runs = valid_runs.filter(col("source") == SOURCE_SAMPLE).select(
        "run_id", "start_date", "end_date"
    )
    service_records = _get_service_records_in_period(
        lookup_join(payloads, service_runs, "run_id", "left_semi"), period
    )
    sample_records = records.build_sample_records(_add_missing_columns(sample))
    sample_records = join_periods(
        sample_records, "observed_date", sample_runs, "start_date", "end_date"
    )
    batch = service_records.unionByName(sample_records, allowMissingColumns=True)

    landing_table = Table(responses.sparkSession, path, "json", partition="run_id")
    staged = landing_table.stage(
        add_extraction_timestamp(
            batch.select("run_id", *RECORD_FIELDS), extraction_time
        )
    )
    landing_table.append(staged, replacing=staged.partitions)
    report_table.replace(staged_report)
    return report


def parse_response_log(responses: DataFrame) -> DataFrame:
    """Parse and materialize the logged payloads so that later passes don't parse them again."""
    parsed = records.parse_payloads(responses)
    return materialize(
        parsed.select(
            "run_id", "store_id", "start_date", "end_date", "outcome", "daily"
        ),
        "payloads",
    )


def _add_missing_columns(sample: DataFrame) -> DataFrame:
    """Add missing columns as nulls. Runs that need the sample still fail, but the others can be planned."""
    missing = missing_columns(sample, catalog.WEATHER_SAMPLE.columns)
    return sample.withColumns({name: lit(None).cast("string") for name in missing})


def _get_service_records_in_period(
    payloads: DataFrame, period: Period | None
) -> DataFrame:
    service_records = records.build_service_records(payloads, ["run_id"])
    return (
        service_records.filter(period.covers(col("observed_date")))
        if period
        else service_records
    )


def _summarize_runs(
    payloads: DataFrame, stores: DataFrame, period: Period | None
) -> DataFrame:
    """Return each run's date range and ``failed_requests`` count."""
    start_date = F.min("start_date")
    end_date = F.max("end_date")
    if period:
        start_date = greatest(start_date, date_literal(period.start))
        end_date = least(end_date, date_literal(period.end))
    date_bounds = [start_date.alias("start_date"), end_date.alias("end_date")]
    request_stats = payloads.groupBy("run_id", "store_id").agg(
        *date_bounds, count_if(col("outcome") != OK).alias("unsound")
    )
    missing_store_count = get_store_ids(stores).count() - count_if("is_store")
    request_stats = flag_matched_keys(
        request_stats, "store_id", stores, "store_id", "is_store"
    )
    return request_stats.groupBy("run_id").agg(
        *date_bounds, (F.sum("unsound") + missing_store_count).alias("failed_requests")
    )


def plan_source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each recorded run would land in each of the three modes, without publishing."""
    stores, sample = read_input_list(
        spark, data_dir, catalog.STORES, catalog.WEATHER_SAMPLE
    )
    payloads = parse_response_log(read_response_log(spark, data_dir))
    return plan_runs(payloads, stores, sample, MODES).drop("start_date", "end_date")


def land_observations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Land each recorded run's responses, falling back to the offline sample, and return the landed records."""
    stores, sample = read_input_list(
        spark, data_dir, catalog.STORES, catalog.WEATHER_SAMPLE
    )
    path = target or make_scratch_path(spark, "landing")
    land_runs(read_response_log(spark, data_dir), stores, sample, path)
    return Table(spark, path).read().select("run_id", *RECORD_FIELDS)
