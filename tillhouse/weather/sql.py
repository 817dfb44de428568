"""DuckDB reference SQL that computes the expected results of the weather queries for tests."""

from tillhouse.sql_terms import is_json_object, parse_as

_SERVICE_FIELD_BY_MEASURE = {
    "temperature_c": "temperature_2m_mean",
    "rainfall_mm": "precipitation_sum",
    "humidity_pct": "relative_humidity_2m_mean",
    "wind_speed_kmh": "wind_speed_10m_max",
    "weather_code": "weather_code",
}
MEASURES = ", ".join(_SERVICE_FIELD_BY_MEASURE)
TRUNCATED_MEASURES = """temperature_c, rainfall_mm, TRY_CAST(trunc(humidity_pct) AS BIGINT) AS humidity_pct,
    wind_speed_kmh, TRY_CAST(trunc(weather_code) AS BIGINT) AS weather_code"""

_ARRAYS_ARE_VALID = " AND ".join(
    f"""json_array_length(doc, '$.daily.{name}') >= day_count AND list_has_all(
        ['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], json_type(doc, '$.daily.{name}[*]'))"""
    for name in _SERVICE_FIELD_BY_MEASURE.values()
)
RESPONSES = f"""(
    SELECT *, CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status <> 200 THEN 'http_error'
                   WHEN doc IS NULL THEN 'bad_json' WHEN day_count = 0 THEN 'no_dates'
                   WHEN list_count(dates) = day_count AND {_ARRAYS_ARE_VALID} THEN 'ok'
                   ELSE 'bad_lists' END AS outcome
    FROM (SELECT *, coalesce(json_array_length(doc, '$.daily.time'), 0)::INTEGER AS day_count,
                 [{parse_as("date", "day")} FOR day IN json_extract_string(doc, '$.daily.time[*]')] AS dates
          FROM (SELECT *, CASE WHEN {is_json_object("body")} THEN body END AS doc FROM weather_responses)))"""

_VALUES_AT_DAY = ", ".join(
    f"json_extract_string(doc, '$.daily.{field}[*]')[day_no]::DOUBLE AS {measure}"
    for measure, field in _SERVICE_FIELD_BY_MEASURE.items()
)
SERVICE_DAYS = f"""(
    SELECT run_id, response_id, requested_ts, day_no::INTEGER AS day_no, store_id, dates[day_no] AS observed_date,
           {_VALUES_AT_DAY}, 'open_meteo' AS source, false AS bad_number
    FROM (SELECT *, unnest(generate_series(1, day_count)) AS day_no FROM {RESPONSES} WHERE outcome = 'ok'))"""

_SAMPLE_MEASURE_CASTS = ", ".join(
    f"{parse_as('number', f's.{name}')} AS {name}" for name in _SERVICE_FIELD_BY_MEASURE
)
_HAS_INVALID_NUMBER = " OR ".join(
    f"s.{name} <> '' AND {parse_as('number', f's.{name}')} IS NULL"
    for name in _SERVICE_FIELD_BY_MEASURE
)
_PARSED_SAMPLE = f"""(
    SELECT store_id, {parse_as("date", "s.observed_date")} AS observed_date, {_SAMPLE_MEASURE_CASTS},
           'dummy_fallback' AS source, coalesce({_HAS_INVALID_NUMBER}, false) AS bad_number
    FROM weather_sample s)"""
DATED_SAMPLE_ROWS = f"(SELECT * FROM {_PARSED_SAMPLE} WHERE observed_date IS NOT NULL)"

_STORE_IDS = "(SELECT DISTINCT store_id FROM stores WHERE store_id IS NOT NULL)"
_SAMPLE_TEMPERATURES = f"""(
    SELECT store_id, observed_date, max(temperature_c) AS temperature_c FROM {DATED_SAMPLE_ROWS}
    WHERE store_id IS NOT NULL AND temperature_c IS NOT NULL GROUP BY ALL)"""

SERVICE_RECORDS = f"SELECT response_id, day_no, store_id, observed_date, {TRUNCATED_MEASURES}, source FROM {SERVICE_DAYS}"

CONFORMED_SERVICE_DAYS = (
    f"SELECT * EXCLUDE (requested_ts, bad_number) FROM {SERVICE_DAYS}"
)

PAYLOAD_DATE_RANGES = f"""
SELECT response_id, store_id, day_count, list_min(dates) AS first_date, list_max(dates) AS last_date FROM {RESPONSES}
"""

SAMPLE_NUMERIC_MEASURES = f"SELECT * EXCLUDE (source) FROM {_PARSED_SAMPLE}"

SAMPLE_INTEGER_MEASURES = f"""
SELECT store_id, observed_date, humidity_pct, weather_code
FROM (SELECT store_id, observed_date, {TRUNCATED_MEASURES} FROM {_PARSED_SAMPLE})
"""

REQUEST_URLS = f"""
SELECT store_id,
       'https://weather.example/v1/archive?latitude=' || replace(url_encode(coalesce(latitude, '')), '%20', '+')
       || '&longitude=' || replace(url_encode(coalesce(longitude, '')), '%20', '+')
       || '&start_date=2026-06-01&end_date=2026-08-31&daily={"%2C".join(_SERVICE_FIELD_BY_MEASURE.values())}'
       || '&timezone=Asia%2FKarachi' AS url
FROM stores
"""

REPLAYED_RESPONSES = f"""
SELECT store_id, http_status, body, coalesce(outcome, 'no_response') AS outcome,
       CASE WHEN outcome = 'ok' THEN day_count ELSE 0 END AS day_count
FROM {_STORE_IDS} LEFT JOIN (
    SELECT * FROM {RESPONSES} WHERE start_date = '2026-06-01' AND end_date = '2026-08-31'
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY requested_ts DESC, response_id DESC) = 1
) USING (store_id)
"""

OFFLINE_LANDING = f"""
WITH batch AS (SELECT * FROM {DATED_SAMPLE_ROWS} WHERE observed_date BETWEEN '2026-06-01' AND '2026-08-31')
SELECT store_id, observed_date, {TRUNCATED_MEASURES}, source FROM batch
WHERE NOT EXISTS (SELECT 1 FROM batch GROUP BY store_id, observed_date HAVING count(*) > 1 OR bool_or(bad_number))
"""

_RUN_PLAN_CTES = f"""
WITH responses AS MATERIALIZED {RESPONSES},
runs AS (
    SELECT run_id, min(start_date) AS first_day, max(end_date) AS last_day,
           count(*) FILTER (outcome <> 'ok') + (SELECT count(*) FROM {_STORE_IDS} WHERE store_id NOT IN
               (SELECT store_id FROM responses own WHERE own.run_id = r.run_id)) AS failures
    FROM responses r GROUP BY run_id),
choices AS (
    SELECT run_id, mode, CASE WHEN mode = 'fallback' THEN 0 ELSE failures END AS failed_requests,
           CASE WHEN mode = 'fallback' OR mode = 'auto' AND failures > 0 THEN 'dummy_fallback'
                WHEN failures = 0 THEN 'open_meteo' END AS source
    FROM (SELECT *, unnest(['api', 'auto', 'fallback']) AS mode FROM runs)),
offered AS MATERIALIZED (
    SELECT * FROM {SERVICE_DAYS} UNION ALL BY NAME
    SELECT run_id, s.* FROM runs JOIN {DATED_SAMPLE_ROWS} s ON observed_date BETWEEN first_day AND last_day),
decided AS (
    SELECT run_id, mode, failed_requests, source, count(observed_date) AS record_count,
           CASE WHEN source IS NULL THEN 'request_failed' WHEN bool_or(bad_number) THEN 'bad_number'
                WHEN record_count = 0 THEN 'empty'
                WHEN count(DISTINCT (store_id, observed_date)) < record_count THEN 'duplicate_keys'
                ELSE 'ok' END AS outcome
    FROM choices LEFT JOIN offered USING (run_id, source) GROUP BY run_id, mode, failed_requests, source)
"""

RUN_PLANS = f"{_RUN_PLAN_CTES} SELECT * FROM decided"

LANDED_RUNS = f"""{_RUN_PLAN_CTES}
SELECT run_id, store_id, observed_date, {TRUNCATED_MEASURES}, source
FROM decided JOIN offered USING (run_id, source) WHERE mode = 'auto' AND outcome = 'ok'
"""

COVERAGE_GAPS = f"""
WITH missing AS (
    SELECT store_id, DATE '2026-06-01' + unnest(range(92))::INTEGER AS day FROM {_STORE_IDS}
    EXCEPT SELECT store_id, observed_date FROM {DATED_SAMPLE_ROWS}),
stretches AS (SELECT *, day - row_number() OVER (PARTITION BY store_id ORDER BY day)::INTEGER AS stretch FROM missing)
SELECT store_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS missing_days
FROM stretches GROUP BY store_id, stretch
"""

INTERPOLATED_TEMPERATURES = f"""
WITH seen AS {_SAMPLE_TEMPERATURES},
days AS (
    SELECT store_id, unnest(generate_series(min(observed_date), max(observed_date), INTERVAL 1 DAY))::DATE AS day
    FROM seen GROUP BY store_id),
placed AS (
    SELECT d.store_id, day, day <> a.observed_date AS filled, a.temperature_c AS observed,
           a.temperature_c + (b.temperature_c - a.temperature_c) * (day - a.observed_date)
               / (b.observed_date - a.observed_date) AS on_line
    FROM days d
    ASOF JOIN seen a ON d.store_id = a.store_id AND day >= a.observed_date
    ASOF JOIN seen b ON d.store_id = b.store_id AND day <= b.observed_date)
SELECT store_id, day AS observed_date,
       CASE WHEN NOT filled THEN observed WHEN abs(on_line) < 1e-9 THEN 0 ELSE on_line END AS temperature_c, filled
FROM placed
"""

TEMPERATURE_COMPARISON = f"""
WITH served AS (
    SELECT * FROM {SERVICE_DAYS} WHERE temperature_c IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id, observed_date ORDER BY requested_ts DESC, response_id DESC, day_no DESC) = 1),
days AS (
    SELECT store_id, a.temperature_c AS served, b.temperature_c AS sampled,
           abs(a.temperature_c - b.temperature_c) AS difference
    FROM served a FULL JOIN {_SAMPLE_TEMPERATURES} b USING (store_id, observed_date))
SELECT store_id, count(difference) AS both_days, count(*) - count(sampled) AS service_only_days,
       count(*) - count(served) AS sample_only_days, count(*) FILTER (difference > 0.55) AS differing_days,
       max(difference) AS max_difference, avg(difference) AS mean_difference
FROM days GROUP BY store_id
"""
