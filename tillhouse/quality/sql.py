"""DuckDB reference SQL that computes the expected results for the data quality tests."""

from tillhouse.sql_terms import (
    COLUMNS,
    FOREIGN_KEYS,
    INTENDED_TYPES,
    JSON_LINES,
    MASTER,
    OPERATIONAL,
    current,
    dataset_name,
    entries,
    effective_delivery_date,
    json_text,
    lacks_parent,
    lower_ascii,
    money_sum,
    parse_as,
    row_rules,
    strip,
    seconds_between,
)
from tillhouse.weather.sql import RESPONSES


def _rule_check_query(
    table: str, column: str, rule: str, failure_condition: str
) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
                      count(*) AS failure_count, count(*) = 0 AS passed FROM {table} t WHERE {failure_condition}"""


def _rule_report_query(*rule_kinds: str) -> str:
    queries = (
        _rule_check_query(table, *rule)
        for table in OPERATIONAL
        for rule in row_rules(table)
        if rule[1] in rule_kinds
    )
    return " UNION ALL ".join(queries)


def _primary_key_check_query(table: str) -> str:
    key = COLUMNS[table][0]
    return _rule_check_query(
        table,
        key,
        "primary_key",
        f"(SELECT count(*) FROM {table} u WHERE u.{key} = t.{key}) <> 1",
    )


_RULE_KINDS = ("not_null", "length", "allowed", "range", "email", "time_order")
NULL_FAILURES = _rule_report_query("not_null")
ALLOWED_VALUE_FAILURES = _rule_report_query("allowed")
RANGE_FAILURES = _rule_report_query("range")
TIME_ORDER_FAILURES = _rule_report_query("time_order")
EMAIL_FAILURES = _rule_report_query("email")
FOREIGN_KEY_FAILURES = " UNION ALL ".join(
    _rule_check_query(
        child,
        key,
        "foreign_key",
        f"{key} IS NOT NULL AND {lacks_parent(f't.{key}', parent)}",
    )
    for _, child, key, parent in FOREIGN_KEYS
)
CONSTRAINT_REPORT = " UNION ALL ".join(
    [
        _rule_report_query(*_RULE_KINDS),
        FOREIGN_KEY_FAILURES,
        *map(_primary_key_check_query, OPERATIONAL),
    ]
)

FAILING_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{rule_kind}' AS check_name, count(*) AS failure_count FROM {table} WHERE {broken}"
    for table in OPERATIONAL
    for rule_kind in _RULE_KINDS
    if (
        broken := " OR ".join(
            condition for _, rule, condition in row_rules(table) if rule == rule_kind
        )
    )
)

ROW_RULE_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {COLUMNS[table][0]} AS row_id, '{column}' AS column_name, '{rule}' AS rule,
               {column if rule in ("allowed", "email") else "NULL"}::VARCHAR AS bad_value FROM {table} WHERE {condition}"""
    for table in OPERATIONAL
    for column, rule, condition in row_rules(table)
)

_NAMES_IF_NULL = ", ".join(
    f"CASE WHEN {column} IS NULL THEN '{column}' END"
    for column in COLUMNS["shop_orders"]
    if column != "promo_id"
)
INCOMPLETE_ORDERS = f"""
SELECT *, concat_ws(',', {_NAMES_IF_NULL}) AS null_columns FROM shop_orders WHERE null_columns <> ''
"""

KEY_CONFLICTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {COLUMNS[table][0]} AS key_value, count(*) AS row_count,
               count(DISTINCT t) AS distinct_rows
        FROM {table} t GROUP BY key_value HAVING key_value IS NULL OR count(*) > 1"""
    for table in (*OPERATIONAL, *MASTER)
)


def _unknown_keys(child: str, parent: str) -> str:
    key = COLUMNS[parent][0]
    normalized_key, normalized_value = (
        lower_ascii(f"trim({column}, ' ')") for column in (key, "missing_key")
    )
    return f"""
    SELECT '{child}' AS child_table, '{key}' AS child_column, *,
           EXISTS (SELECT 1 FROM {parent} WHERE {normalized_key} = {normalized_value}) AS near_match
    FROM (SELECT {key} AS missing_key, count(*) AS child_rows FROM {child} c
          WHERE {key} IS NOT NULL AND {lacks_parent(f"c.{key}", parent)} GROUP BY ALL)"""


UNKNOWN_KEYS = " UNION ALL ".join(
    [
        _unknown_keys("shop_orders", "stores"),
        _unknown_keys("weather_sample", "stores"),
        _unknown_keys("shop_orders", "promotions"),
        _unknown_keys("order_items", "products"),
        _unknown_keys("products", "suppliers"),
    ]
)

TYPE_REPORT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{type_name}' AS type_name,
               count(*) FILTER (blank) AS blank_count, count(value) AS valid_count,
               count(*) - blank_count - valid_count AS failure_count,
               min(text) FILTER (NOT blank AND value IS NULL) AS least_bad_value, failure_count = 0 AS passed
        FROM (SELECT {column} AS text, {strip(column)} IS NULL AS blank, {parse_as(type_name, column)} AS value
              FROM {table})"""
    for table, column_types in INTENDED_TYPES.items()
    for column, type_name in column_types.items()
)

LANDING_PROFILE = f"""
WITH lines AS (
    SELECT file_id, record IS NOT NULL AS is_record, {json_text("store_id")} AS store_id,
           {json_text("observed_date")} AS day, {json_text("source")} AS source
    FROM {JSON_LINES})
SELECT file_id, count(*) FILTER (is_record) AS record_count, count(*) FILTER (NOT is_record) AS corrupt_lines,
       count(DISTINCT (store_id, day)) FILTER (is_record) AS unique_keys, count(DISTINCT store_id) AS store_count,
       min(day) AS first_date, max(day) AS last_date,
       coalesce(string_agg(DISTINCT source, ', ' ORDER BY source), '') AS sources,
       record_count > 0 AND record_count = unique_keys AND corrupt_lines = 0 AS passed
FROM source_files LEFT JOIN lines USING (file_id) WHERE file_format = 'jsonl' GROUP BY file_id
"""


def _column_profile(table: str, column: str) -> str:
    is_text = any(
        rule_column == column and rule == "length"
        for rule_column, rule, _ in row_rules(table)
    )
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           (SELECT coalesce(max(n), 0) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})) AS top_count,
           CASE WHEN {is_text} THEN count(*) FILTER (trim({column}::VARCHAR, ' ') = '') END AS blank_count,
           CASE WHEN {is_text} THEN max(length({column}::VARCHAR))::INTEGER END AS max_length
    FROM {table}"""


COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile(table, column) for table in OPERATIONAL for column in COLUMNS[table]
)

DAILY_VOLUME_FLAGS = """
WITH counts AS (
    SELECT store_id, order_ts::DATE AS order_date, count(DISTINCT order_id) AS n FROM shop_orders
    WHERE order_id IS NOT NULL AND store_id IS NOT NULL AND order_ts IS NOT NULL GROUP BY ALL),
days AS (
    SELECT store_id, unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM counts GROUP BY store_id),
calendar AS (SELECT store_id, order_date, coalesce(n, 0) AS order_count FROM days NATURAL LEFT JOIN counts),
compared AS (
    SELECT today.*, median(earlier.order_count)::DOUBLE AS baseline
    FROM calendar today JOIN calendar earlier
      ON today.store_id = earlier.store_id AND today.order_date - earlier.order_date IN (7, 14, 21, 28)
    GROUP BY ALL HAVING count(*) = 4)
SELECT *, CASE WHEN baseline >= 4 AND order_count < baseline / 3 THEN 'low'
               WHEN baseline >= 4 AND order_count >= 2 * baseline THEN 'high' ELSE 'normal' END AS flag
FROM compared
"""

EVENT_LATENESS = f"""
WITH lags AS (
    SELECT *, epoch_us(max(event_ts) OVER (
        PARTITION BY store_id ORDER BY received_ts RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)) - epoch_us(event_ts) AS lag
    FROM stream_events WHERE event_ts IS NOT NULL)
SELECT store_id, count(*) AS row_count, count(*) FILTER (received_ts < event_ts) AS early_rows,
       count(*) FILTER (lag > 60e6) AS behind_1m, count(*) FILTER (lag > 3600e6) AS behind_1h,
       count(*) FILTER (lag > 86400e6) AS behind_1d,
       max({seconds_between("event_ts", "received_ts")}) AS max_delay_seconds
FROM lags GROUP BY store_id
"""

AUDIT_SAMPLE = f"""
SELECT order_id, store_id, status, total_amount,
       row_number() OVER (PARTITION BY store_id, status ORDER BY sha256('audit:' || order_id))::INTEGER AS draw_no,
       count(*) OVER (PARTITION BY store_id, status) AS stratum_size, stratum_size / least(stratum_size, 10) AS weight
FROM {current("shop_orders")} QUALIFY draw_no <= 10
"""

WEATHER_GRAIN = """
SELECT count(*) AS row_count, count(DISTINCT (store_id, observed_date)) AS distinct_keys,
       row_count = distinct_keys AS passed
FROM weather_sample
"""

WEATHER_SOURCES = "SELECT DISTINCT source FROM weather_sample WHERE source IS NOT NULL ORDER BY source"

_TABLE_SIZES = " UNION ALL ".join(
    f"SELECT 'table' AS kind, '{dataset_name(table)}' AS name, count(*) AS n FROM {table}"
    for table in (*OPERATIONAL, *MASTER, "weather_sample")
)
NON_EMPTY_CHECKS = f"""
SELECT *, n > 0 AS passed
FROM ({_TABLE_SIZES}
      UNION ALL SELECT 'response', response_id::VARCHAR, day_count FROM {RESPONSES}
      UNION ALL SELECT 'store_weather', store_id, coalesce(min(day_count), 0)
                FROM {RESPONSES} FULL JOIN stores USING (store_id) WHERE store_id IS NOT NULL GROUP BY ALL)
"""

ORDER_TOTAL_MISMATCHES = f"""
WITH gaps AS (
    SELECT order_id, count(order_item_id) AS line_count, {money_sum("line_total")} AS lines_total,
           line_count - count(*) FILTER (line_total = quantity * unit_price::DECIMAL(26,2)) AS bad_lines,
           (any_value(subtotal) - lines_total)::DECIMAL(38,2) AS subtotal_gap,
           any_value(total_amount - (subtotal - discount_amount + tax_amount))::DECIMAL(38,2) AS total_gap
    FROM {current("shop_orders")} LEFT JOIN {current("order_items")} USING (order_id) GROUP BY order_id)
SELECT * FROM gaps
WHERE line_count = 0 OR bad_lines > 0 OR subtotal_gap IS DISTINCT FROM 0 OR total_gap IS DISTINCT FROM 0
"""

ORDER_SETTLEMENTS = f"""
SELECT order_id, count(payment_id) AS payment_count,
       {money_sum("amount", "payment_status = 'paid'")} AS paid_amount,
       {money_sum("amount", "payment_status = 'refunded'")} AS refunded_amount,
       coalesce(max(total_amount) FILTER (status = 'completed'), 0)::DECIMAL(38,2) AS due_amount,
       due_amount - paid_amount AS balance,
       CASE WHEN count(o.order_id) = 0 THEN 'no_order' WHEN balance = 0 THEN 'settled'
            WHEN payment_count = 0 THEN 'no_payment' WHEN balance > 0 THEN 'underpaid' ELSE 'overpaid' END AS result
FROM {current("shop_orders")} o FULL JOIN {current("payments")} p USING (order_id)
WHERE order_id IS NOT NULL GROUP BY 1
"""

DOUBLE_CHARGES = f"""
WITH series AS (
    SELECT *, lag(payment_id) OVER earlier AS previous_payment_id, lag(payment_ts) OVER earlier AS previous_ts
    FROM {current("payments")}
    WHERE payment_status = 'paid' AND order_id IS NOT NULL AND payment_ts IS NOT NULL
      AND payment_method IS NOT NULL AND amount IS NOT NULL
    WINDOW earlier AS (PARTITION BY order_id, payment_method, amount ORDER BY payment_ts, payment_id))
SELECT payment_id, previous_payment_id, order_id, payment_method, amount,
       {seconds_between("previous_ts", "payment_ts")} AS gap_seconds
FROM series WHERE payment_ts <= previous_ts + INTERVAL 600 SECONDS
"""

PROMOTION_AUDIT_RESULTS = f"""
WITH lines AS (
    SELECT order_id, category FROM {current("order_items")} LEFT JOIN {current("products")} USING (product_id)),
used AS (
    SELECT o.*, p.promo_id IS NULL AS unknown, {parse_as("boolean", "active_flag")} AS active,
           {parse_as("date", "start_date")} AS first_day, {parse_as("date", "end_date")} AS last_day,
           (SELECT count(*) FROM lines l WHERE l.order_id = o.order_id AND p.category IN ('All', l.category))
               AS eligible_lines
    FROM {current("shop_orders")} o LEFT JOIN {current("promotions")} p ON o.promo_id = p.promo_id
    WHERE o.promo_id IS NOT NULL)
SELECT order_id, promo_id, discount_amount, eligible_lines,
       CASE WHEN unknown THEN 'unknown_promotion'
            WHEN order_ts IS NULL OR first_day IS NULL OR last_day IS NULL THEN 'no_dates'
            WHEN NOT active THEN 'inactive'
            WHEN order_ts::DATE NOT BETWEEN first_day AND last_day THEN 'outside_period'
            WHEN eligible_lines = 0 THEN 'no_eligible_line' ELSE 'valid' END AS verdict
FROM used
"""

STORE_FRESHNESS = f"""
WITH known AS (SELECT DISTINCT store_id FROM stores WHERE store_id IS NOT NULL),
latest AS (
    SELECT store_id, 'orders' AS feed, max(order_ts)::DATE AS last_date
    FROM known LEFT JOIN shop_orders USING (store_id) GROUP BY ALL
    UNION ALL SELECT store_id, 'events', max(event_ts)::DATE
    FROM known LEFT JOIN stream_events USING (store_id) GROUP BY ALL
    UNION ALL SELECT store_id, 'weather', max({parse_as("date", "observed_date")})
    FROM known LEFT JOIN weather_sample USING (store_id) GROUP BY ALL)
SELECT *, (quantile_disc(last_date, 0.5) OVER (PARTITION BY feed) - last_date)::INTEGER AS days_behind,
       coalesce(days_behind <= 3, false) AS passed
FROM latest
"""

PRICE_FINDINGS = f"""
WITH placed AS (SELECT order_id, promo_id, order_ts::DATE AS order_date,
                       {effective_delivery_date("product", "order_ts::DATE")} AS delivery_date
                FROM {current("shop_orders")} WHERE order_ts IS NOT NULL)
SELECT order_item_id, order_id, product_id, order_date, promo_id, entry.category, unit_price, list_price,
       (unit_price - list_price)::DECIMAL(15,2) AS price_gap,
       CASE WHEN list_price IS NULL THEN 'no_list_price'
            WHEN abs(price_gap) * 20 <= abs(list_price) THEN NULL
            WHEN price_gap > 0 THEN 'above'
            WHEN order_date BETWEEN {parse_as("date", "start_date")} AND {parse_as("date", "end_date")}
                 AND coalesce({parse_as("boolean", "promo.active_flag")}, true)
                 AND (promo.category = 'All' OR promo.category = entry.category) THEN NULL
            ELSE 'below' END AS finding
FROM {current("order_items")} JOIN placed USING (order_id)
LEFT JOIN {entries("product")} entry USING (delivery_date, product_id)
LEFT JOIN {current("promotions")} promo USING (promo_id)
WHERE unit_price IS NOT NULL AND finding IS NOT NULL
"""
