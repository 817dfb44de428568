"""Land one batch of daily store weather as JSON Lines.

In ``api`` mode every request must succeed. ``fallback`` mode sends no requests and uses the offline
sample. ``auto`` mode calls the API and uses the sample for the whole batch if any request fails, so
a batch never mixes sources. There is no fallback for a batch that then fails validation.
"""

from __future__ import annotations

import dataclasses
import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse import catalog
from tillhouse.functions.times import Period, format_utc
from tillhouse.operators.rules import CheckFailed
from tillhouse.sinks.exports import land_jsonl
from tillhouse.sinks.journal import Journal
from tillhouse.sinks.table import Table
from tillhouse.sources.inputs import read_input
from tillhouse.weather.records import (
    SOURCE_SAMPLE,
    SOURCE_SERVICE,
    OK,
    RECORD_FIELDS,
    validate_batches,
    array_size_or_zero,
    check_sample_columns,
    build_sample_records,
    build_service_records,
)
from tillhouse.weather.service import (
    ENDPOINT_SETTING,
    NO_ENDPOINT,
    LiveService,
    WeatherService,
    fetch_weather,
    read_saved_responses,
)
from tillhouse.workspace import make_scratch_path

MODES = ("api", "auto", "fallback")
REQUEST_FAILED = "request_failed"
_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingReport:
    """The result of a landing run. ``record_count`` rows from ``source`` were landed if ``outcome`` is ok."""

    outcome: str
    failed_requests: int
    source: str | None
    record_count: int


class LandingFailed(CheckFailed):
    """Raised when a batch is not landed; ``landing`` holds the report with the reason."""

    def __init__(self, landing: LandingReport) -> None:
        super().__init__(f"No weather was landed: {landing}")
        self.landing = landing


def validate_mode(mode: str) -> None:
    """Raise ``ValueError`` unless the mode is one of ``MODES``."""
    if mode not in MODES:
        raise ValueError(f"The mode must be one of {', '.join(MODES)}, not {mode!r}")


def land_weather(
    spark: SparkSession,
    path: str,
    period: Period = catalog.DEFAULT_PERIOD,
    mode: str = "auto",
    *,
    service: WeatherService | None = None,
    stores: DataFrame | None = None,
    sample: DataFrame | None = None,
    extraction_ts: datetime | None = None,
) -> LandingReport:
    """Load API or sample weather, validate and timestamp it, and atomically replace the data at ``path``.

    The report is saved under ``<path>/_reports`` and raw responses under ``<path>/answers``. A failed
    batch raises ``LandingFailed`` and leaves the previously landed data unchanged.
    """
    validate_mode(mode)
    if (mode != "fallback" and (service is None or stores is None)) or (
        mode != "api" and sample is None
    ):
        raise ValueError(
            "Modes api and auto need a service and stores; auto and fallback need a sample"
        )
    extraction_ts = extraction_ts or datetime.now(timezone.utc)

    failed_requests = 0
    failure_reason = None
    source = None
    records = None
    if mode != "fallback":
        payloads = fetch_weather(service, stores, period, f"{path}/answers")
        count_exprs = (
            f"count_if(reached IS NOT NULL AND outcome != '{OK}')",
            "count_if(reached IS NULL)",
        )
        failed_requests, unsent_requests = payloads.selectExpr(*count_exprs).first()
        if failed_requests or unsent_requests:
            failure_reason = REQUEST_FAILED if failed_requests else NO_ENDPOINT
        else:
            source = SOURCE_SERVICE
            records = build_service_records(payloads)
    if records is None and mode != "api":
        source = SOURCE_SAMPLE
        failure_reason = check_sample_columns(sample)
        records = (
            None
            if failure_reason
            else build_sample_records(sample).filter(
                period.covers(col("observed_date"))
            )
        )

    report = LandingReport(failure_reason, failed_requests, source, 0)
    if not failure_reason:
        validation_result = validate_batches(records).first()
        report = LandingReport(
            validation_result.outcome,
            failed_requests,
            source,
            validation_result.record_count,
        )
    if report.outcome == OK:
        land_jsonl(records.select(*RECORD_FIELDS), path, extraction_ts)
    run_metadata = {
        "extraction_ts": format_utc(extraction_ts),
        "mode": mode,
        "start_date": str(period.start),
        "end_date": str(period.end),
    }
    Journal(spark, f"{path}/_reports").add(
        {**run_metadata, **dataclasses.asdict(report)}
    )
    if report.outcome != OK:
        raise LandingFailed(report)
    return report


def land_observations_offline(
    spark: SparkSession,
    data_dir: str,
    period: Period = catalog.DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Land a period from the offline sample and return the landed rows, or an empty DataFrame if the batch fails."""
    sample = read_input(spark, data_dir, catalog.WEATHER_SAMPLE)
    path = target or make_scratch_path(spark, "landing")
    try:
        land_weather(spark, path, period, "fallback", sample=sample)
    except LandingFailed as exc:
        _LOG.warning("%s", exc)
        return build_sample_records(sample).select(*RECORD_FIELDS).filter(lit(False))
    return Table(spark, path).read().select(*RECORD_FIELDS)


def land_observations_live(
    spark: SparkSession,
    data_dir: str,
    service: LiveService | None = None,
    target: str | None = None,
) -> DataFrame:
    """Land the default period from the live service in ``api`` mode and return each store's request outcome.

    Weather is requested for every store from ``service``, which defaults to the one at ``ENDPOINT_SETTING``.
    If neither is set, all outcomes are no_endpoint. If the batch fails, ``landed_days`` is 0 for every
    store and ``batch_outcome`` holds the reason.
    """
    service = service or LiveService(spark.conf.get(ENDPOINT_SETTING, None))
    stores = read_input(spark, data_dir, catalog.STORES)
    path = target or make_scratch_path(spark, "landing")
    try:
        report = land_weather(spark, path, mode="api", service=service, stores=stores)
    except LandingFailed as exc:
        _LOG.warning("%s", exc)
        report = exc.landing
    return read_saved_responses(spark, f"{path}/answers").select(
        "store_id",
        "http_status",
        col("outcome").alias("request_outcome"),
        lit(report.outcome).alias("batch_outcome"),
        (array_size_or_zero("daily.time") if report.outcome == OK else lit(0)).alias(
            "landed_days"
        ),
    )
