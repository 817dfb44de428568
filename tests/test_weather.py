"""Tests for fetching and landing weather data, using a stub HTTP transport with synthetic responses."""

import io
import urllib.error
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import (
    make_dataframe,
    make_weather_payload,
    write_input_tables,
)
from tillhouse.catalog import DEFAULT_PERIOD, STORES, WEATHER_SAMPLE
from tillhouse.functions.times import Period
from tillhouse.operators.frames import literal_frame
from tillhouse.quality.profiles import check_non_empty
from tillhouse.sinks.journal import Journal
from tillhouse.sinks.table import Table
from tillhouse.sources.http import http_get
from tillhouse.sources.inputs import RESPONSE_LOG_SCHEMA
from tillhouse.weather.landing import (
    LandingFailed,
    LandingReport,
    land_observations_live,
    land_weather,
)
from tillhouse.weather.records import (
    LANDED_FIELDS,
    cast_sample_measures,
    truncate_sample_measures,
)
from tillhouse.weather.runs import land_runs
from tillhouse.weather.service import (
    PLACEHOLDER_ENDPOINT,
    LiveService,
    fetch_weather,
    read_saved_responses,
)

VALID_PAYLOAD = make_weather_payload(
    ["2026-06-01", "2026-06-02"], precipitation_sum=[None, 0]
)
DUPLICATE_DATE_PAYLOAD = make_weather_payload(["2026-06-01", "2026-06-01"])


@pytest.fixture
def request_log(tmp_path):
    (tmp_path / "requests").touch()
    return tmp_path / "requests"


@pytest.fixture
def service(request_log):
    """Return a LiveService whose stubbed response depends on the requested latitude."""

    def stub_transport(url, timeout):
        with request_log.open("a") as log:
            log.write(f"{timeout} {url}\n")
        if "latitude=slow" in url:
            raise TimeoutError
        if "latitude=down" in url:
            raise ConnectionRefusedError
        return 429 if "latitude=busy" in url else 200, (
            DUPLICATE_DATE_PAYLOAD if "latitude=twice" in url else VALID_PAYLOAD
        ).encode()

    return LiveService(PLACEHOLDER_ENDPOINT, connections=2, transport=stub_transport)


def make_stores(spark, *latitudes):
    return make_dataframe(
        spark,
        STORES,
        *({"store_id": latitude, "latitude": latitude} for latitude in latitudes),
    )


def make_weather_sample(spark, *temperatures):
    readings = enumerate(temperatures, 1)
    rows = [
        {"store_id": "S", "observed_date": f"2026-06-0{day}", "temperature_c": value}
        for day, value in readings
    ]
    return make_dataframe(spark, WEATHER_SAMPLE, *rows)


def test_fetch_weather_sends_one_request_per_store_and_records_failures(
    spark, service, request_log, target
):
    responses_df = fetch_weather(
        service,
        make_stores(spark, "1", "1", None, "slow", "down", "busy"),
        DEFAULT_PERIOD,
        target,
    )
    for _ in range(2):
        actual = dict(responses_df.select("store_id", "outcome").collect())
        assert actual == {
            "1": "ok",
            "slow": "timeout",
            "down": "no_response",
            "busy": "http_error",
        }
    requests = request_log.read_text().splitlines()
    assert len(requests) == 4 and all(
        line.startswith(f"30 {PLACEHOLDER_ENDPOINT}?latitude=") for line in requests
    )


def test_stop_on_failure_skips_remaining_requests_on_connection(
    spark, service, request_log, target
):
    fail_fast_service = LiveService(
        service.endpoint,
        connections=1,
        stop_on_failure=True,
        transport=service.transport,
    )
    with pytest.raises(LandingFailed) as exc_info:
        land_weather(
            spark,
            target,
            mode="api",
            service=fail_fast_service,
            stores=make_stores(spark, "slow1", "slow2", "slow3"),
        )
    assert (
        len(request_log.read_text().splitlines())
        == exc_info.value.landing.failed_requests
        == 1
    )
    outcomes_df = (
        read_saved_responses(spark, f"{target}/answers").groupBy("outcome").count()
    )
    assert_same_rows(outcomes_df, [("timeout", 1), ("not_sent", 2)])


@pytest.mark.parametrize(
    ("mode", "latitudes", "expected"),
    [
        ("api", ["1", "2"], LandingReport("ok", 0, "open_meteo", 4)),
        ("auto", ["1", "slow"], LandingReport("ok", 1, "dummy_fallback", 1)),
        ("fallback", ["1"], LandingReport("ok", 0, "dummy_fallback", 1)),
    ],
)
def test_batch_has_one_source_and_extraction_timestamp(
    spark, service, request_log, target, mode, latitudes, expected
):
    inputs = {
        "service": service,
        "stores": make_stores(spark, *latitudes),
        "sample": make_weather_sample(spark, ""),
    }
    assert land_weather(spark, target, mode=mode, **inputs) == expected
    assert bool(request_log.read_text()) == (mode != "fallback")
    files = Path(*Table(spark, target).data_paths()).glob("*.json")
    records = [
        record
        for file in files
        for record in plain.parse_json_records(file.read_bytes())
    ]
    assert [list(record) for record in records] == [
        list(LANDED_FIELDS)
    ] * expected.record_count
    assert (
        len({(record["source"], record["_extraction_ts"]) for record in records}) == 1
    )


@pytest.mark.parametrize(
    ("mode", "latitudes", "temperatures", "outcome"),
    [
        ("api", ["1", "busy"], ["20"], "request_failed"),
        ("auto", ["twice"], ["20"], "duplicate_keys"),
        ("fallback", [], ["20", "warm"], "bad_number"),
        ("fallback", [], [], "empty"),
    ],
)
def test_failed_batch_preserves_previous_output(
    spark, service, target, mode, latitudes, temperatures, outcome
):
    land_weather(spark, target, mode="fallback", sample=make_weather_sample(spark, "7"))
    inputs = {
        "service": service,
        "stores": make_stores(spark, *latitudes),
        "sample": make_weather_sample(spark, *temperatures),
    }
    with pytest.raises(LandingFailed, match=outcome):
        land_weather(spark, target, mode=mode, **inputs)
    assert Journal(spark, f"{target}/_reports").latest()["outcome"] == outcome
    assert collect_rows(Table(spark, target).read().select("temperature_c")) == [(7.0,)]


def test_live_landing_reports_every_store(spark, service, sample_dir):
    stores = (
        spark.read.parquet(f"{sample_dir}/stores.parquet")
        .select("store_id")
        .dropna()
        .distinct()
        .collect()
    )
    expected = [(store.store_id, 200, "ok", "ok", 2) for store in stores]
    assert_same_rows(land_observations_live(spark, sample_dir, service), expected)


def test_live_landing_continues_after_http_errors_and_skips_requests_without_endpoint(
    spark, sample_dir
):
    failing_service = LiveService(
        PLACEHOLDER_ENDPOINT, transport=lambda url, timeout: (503, b"")
    )
    outcomes = {
        row[1:]
        for row in land_observations_live(spark, sample_dir, failing_service).collect()
    }
    assert outcomes == {(503, "http_error", "request_failed", 0)}
    outcomes = {row[1:] for row in land_observations_live(spark, sample_dir).collect()}
    assert outcomes == {(None, "no_endpoint", "no_endpoint", 0)}


def test_sample_with_missing_column_fails_and_records_reason(spark, target):
    incomplete_df = make_weather_sample(spark, "20").drop("weather_code")
    reason = "missing_columns: weather_code"
    with pytest.raises(LandingFailed, match=reason):
        land_weather(spark, f"{target}/one", mode="fallback", sample=incomplete_df)
    assert Journal(spark, f"{target}/one/_reports").latest()["outcome"] == reason

    request = "1", date(2026, 6, 1), date(2026, 6, 2), datetime(2026, 7, 1)
    log_df = literal_frame(
        spark,
        [(1, 1, *request, 200, VALID_PAYLOAD), (2, 2, *request, 500, VALID_PAYLOAD)],
        RESPONSE_LOG_SCHEMA,
    )
    report_df = land_runs(
        log_df, make_stores(spark, "1"), incomplete_df, f"{target}/runs"
    )
    assert dict(report_df.select("run_id", "outcome").collect()) == {1: "ok", 2: reason}


@pytest.mark.parametrize("cast", [cast_sample_measures, truncate_sample_measures])
def test_cast_keeps_rows_with_unparseable_dates(spark, awkward_dir, cast):
    assert (
        cast(spark, awkward_dir).count()
        == spark.read.parquet(f"{awkward_dir}/weather_sample.parquet").count()
    )


def test_check_non_empty_flags_stores_with_any_empty_response_or_no_request(
    spark, tmp_path
):
    common_fields = date(2026, 6, 1), date(2026, 6, 2), datetime(2026, 7, 1), 200
    tables = {
        "stores": [(store, *[None] * 7) for store in ("fine", "mixed", "unasked")],
        "weather_responses": [
            (1, 1, "fine", *common_fields, VALID_PAYLOAD),
            (2, 1, "mixed", *common_fields, VALID_PAYLOAD),
        ]
        + [(3, 2, "mixed", *common_fields, make_weather_payload([]))],
    }
    failed_df = check_non_empty(spark, write_input_tables(tmp_path, tables)).filter(
        "kind != 'table' AND NOT passed"
    )
    expected = [
        ("response", "3"),
        ("store_weather", "mixed"),
        ("store_weather", "unasked"),
    ]
    assert_same_rows(failed_df.select("kind", "name"), expected)


def test_run_overwrites_only_its_own_output_and_only_on_success(spark, target):
    def land_responses(status_by_run, mode, period=None):
        date_range = date(2026, 6, 1), date(2026, 6, 2)
        rows = [
            (run, run, "1", *date_range, datetime(2026, 7, 1), status, VALID_PAYLOAD)
            for run, status in status_by_run.items()
        ]
        log_df = literal_frame(spark, rows, RESPONSE_LOG_SCHEMA)
        return land_runs(
            log_df,
            make_stores(spark, "1"),
            make_weather_sample(spark, "20"),
            target,
            mode,
            period,
        )

    land_responses({1: 200, 2: 200, 3: 500}, "auto")
    report_df = land_responses(
        {1: 500, 2: 200}, "api", Period(date(2026, 6, 2), date(2026, 6, 30))
    )
    assert dict(report_df.select("run_id", "outcome").collect()) == {
        1: "request_failed",
        2: "ok",
    }
    counts_df = Table(spark, target).read().groupBy("run_id", "source").count()
    assert_same_rows(
        counts_df,
        [(1, "open_meteo", 2), (2, "open_meteo", 1), (3, "dummy_fallback", 1)],
    )


def test_http_get_returns_responses_and_raises_on_timeout(tmp_path):
    (tmp_path / "answer").write_text(VALID_PAYLOAD)
    assert http_get((tmp_path / "answer").as_uri(), 30)[1] == VALID_PAYLOAD.encode()
    http_error = urllib.error.HTTPError(
        PLACEHOLDER_ENDPOINT, 429, "Too Many Requests", None, io.BytesIO(b"slow down")
    )
    with patch(
        "urllib.request.urlopen",
        side_effect=[http_error, urllib.error.URLError(TimeoutError())],
    ):
        assert http_get(PLACEHOLDER_ENDPOINT, 30) == (429, b"slow down")
        with pytest.raises(TimeoutError):
            http_get(PLACEHOLDER_ENDPOINT, 30)
