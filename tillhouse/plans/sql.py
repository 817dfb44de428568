"""DuckDB reference SQL that gives the expected results of the ingestion queries in tests."""

from tillhouse.silver.sql import clean_master
from tillhouse.sql_terms import (
    COLUMNS,
    FOREIGN_KEYS,
    JSON_RECORDS,
    MASTER,
    OPERATIONAL,
    dataset_name,
    json_text,
    lacks_parent,
    money_sum,
    valid_rows,
    integer_sum,
)
from tillhouse.weather.sql import MEASURES, DATED_SAMPLE_ROWS

_FIXED_TIMESTAMP = "'2026-10-06T04:05:06.123456+00:00'"


def _row_counts(*tables: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{dataset_name(table)}' AS table_name, count(*) AS row_count FROM {table}"
        for table in tables
    )


INPUT_ROW_COUNTS = _row_counts(*COLUMNS, "weather_responses", "source_files")

SORTED_ROW_COUNTS = f"{_row_counts(*OPERATIONAL)} ORDER BY table_name"

ORPHAN_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS failure_count FROM {child} c WHERE {lacks_parent(f'c.{key}', parent)}"
    for name, child, key, parent in FOREIGN_KEYS
)

SOURCE_AUDIT = f"""
SELECT 'row_count' AS kind, table_name AS name, row_count AS n FROM ({SORTED_ROW_COUNTS})
UNION ALL SELECT 'orphans', * FROM ({ORPHAN_COUNTS})
"""

ORPHAN_ROWS = " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, {COLUMNS[child][0]} AS child_id, {key} AS parent_key
        FROM {child} c WHERE {lacks_parent(f"c.{key}", parent)}"""
    for name, child, key, parent in FOREIGN_KEYS
)

_JSON_MEASURES = ", ".join(
    f"""CASE WHEN json_type(record, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN (record ->> '$.{name}')::DOUBLE END AS {name}"""
    for name in COLUMNS["weather_sample"][2:7]
)
LANDED_RECORDS = f"""
SELECT file_id, {json_text("store_id")} AS store_id, {json_text("observed_date")} AS observed_date, {_JSON_MEASURES},
       {json_text("source")} AS source, {json_text("_extraction_ts")} AS _extraction_ts
FROM {JSON_RECORDS}
"""

LANDED_SCHEMAS = f"""
WITH keys AS (SELECT file_id, record, unnest(json_keys(record)) AS field_name FROM {JSON_RECORDS}),
kinds AS (SELECT file_id, field_name, nullif(json_type(record, '$."' || field_name || '"'), 'NULL') AS kind FROM keys)
SELECT file_id, field_name, row_number() OVER (PARTITION BY file_id ORDER BY field_name)::INTEGER AS field_no,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind IN ('OBJECT', 'ARRAY')) THEN 'nested'
            ELSE 'string' END AS inferred_type,
       count(*) AS present_count, count(*) - count(kind) AS null_count
FROM kinds GROUP BY file_id, field_name
"""

_SOURCE_GROUPS = {
    **dict.fromkeys(OPERATIONAL, "postgres_seed"),
    **dict.fromkeys(MASTER, "flat_files"),
    "weather_sample": "weather",
    "stream_events": "streaming",
}
EXPORT_MANIFEST = " UNION ALL ".join(
    f"""SELECT '{dataset_name(table)}' AS dataset, '{group}' AS source_group, count(*) AS row_count,
               '{",".join(COLUMNS[table])}' AS column_names FROM {table}"""
    for table, group in _SOURCE_GROUPS.items()
)

INGEST_MANIFEST = " UNION ALL ".join(
    f"""SELECT '{dataset_name(table)}' AS table_name, '{system}' AS source_system, count(*) AS row_count,
               '{",".join(COLUMNS[table])},_ingestion_ts,_source_system,_source_object' AS column_names,
               'overwrite' AS write_mode FROM {table}"""
    for system, tables in (("postgresql", OPERATIONAL), ("flat_file", MASTER))
    for table in tables
)

_EXPORT_FORMAT_EXPRS = {
    "order_ts": "strftime(order_ts, '%Y-%m-%d %H:%M:%S')",
    "updated_at": "strftime(updated_at, '%Y-%m-%d %H:%M:%S')",
    "active_flag": "CASE active_flag WHEN true THEN 'True' WHEN false THEN 'False' END",
}


def _exported_records(table: str) -> str:
    fields = ", ".join(
        f"coalesce(({_EXPORT_FORMAT_EXPRS.get(name, name)})::VARCHAR, '')"
        for name in COLUMNS[table]
    )
    return f"SELECT '{dataset_name(table)}' AS dataset, concat_ws('|', {fields}) AS record_text FROM {table}"


EXPORTED_RECORDS = (
    f"{_exported_records('customers')} UNION ALL {_exported_records('shop_orders')}"
)

LANDED_CUSTOMERS = (
    f"SELECT *, {_FIXED_TIMESTAMP} AS _extraction_ts, 10 AS key_count FROM customers"
)

PAYMENTS_WITH_LINEAGE = f"""
SELECT *, {_FIXED_TIMESTAMP} AS _ingestion_ts, 'postgresql' AS _source_system, 'payments' AS _source_object FROM payments
"""

STAMPED_WEATHER_SAMPLE = (
    f"SELECT *, {_FIXED_TIMESTAMP} AS _extraction_ts FROM weather_sample"
)

ORDERS_IN_PERIOD = "SELECT * FROM shop_orders WHERE order_ts::DATE BETWEEN '2026-06-01' AND '2026-08-31'"

ORDER_TIMES_AS_TEXT = f"""
SELECT order_id, {_EXPORT_FORMAT_EXPRS["order_ts"]} AS order_ts, {_EXPORT_FORMAT_EXPRS["updated_at"]} AS updated_at
FROM shop_orders
"""

CUSTOMERS_AS_JSON = (
    "SELECT customer_id, to_json(c)::VARCHAR AS json_line FROM customers c"
)

UNCHANGED_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{dataset_name(table)}' AS table_name, '{column}' AS column_name, count({column}) AS source_values,
               count({column}) AS stored_values, true AS passed FROM {table}"""
    for table in OPERATIONAL
    for column in (*COLUMNS[table], "*")
)

STORED_PAYMENTS = "SELECT * FROM payments"

DAILY_STORE_REPORT = f"""
WITH shops AS {clean_master("stores")}, goods AS {clean_master("products")}, offers AS {clean_master("promotions")},
buyers AS {valid_rows("customers", {})},
clean AS {valid_rows("shop_orders", {"customer_id": "buyers", "store_id": "shops", "promo_id": "offers"})},
sold AS (SELECT order_id, sum(quantity) AS quantity, sum(line_total - quantity * cost_price::DECIMAL(26,2)) AS gain
         FROM {valid_rows("order_items", {})} JOIN goods USING (product_id) GROUP BY ALL),
paid AS (SELECT order_id, sum(amount) AS amount FROM {valid_rows("payments", {})}
         WHERE payment_status = 'paid' GROUP BY ALL),
weather AS (SELECT *, observed_date AS order_date FROM {DATED_SAMPLE_ROWS} QUALIFY row_number() OVER (
    PARTITION BY store_id, observed_date ORDER BY {MEASURES.replace(",", " DESC NULLS LAST,")} DESC NULLS LAST) = 1)
SELECT store_id, order_date, region, count(*) AS order_count, {money_sum("total_amount")} AS revenue,
       {integer_sum("quantity")} AS units, {money_sum("gain")} AS margin, {money_sum("amount")} AS paid_amount,
       temperature_c, rainfall_mm
FROM (SELECT *, order_ts::DATE AS order_date FROM clean WHERE status = 'completed') JOIN shops USING (store_id)
LEFT JOIN sold USING (order_id) LEFT JOIN paid USING (order_id) LEFT JOIN weather USING (store_id, order_date)
GROUP BY ALL
"""
