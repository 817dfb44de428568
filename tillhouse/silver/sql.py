"""DuckDB reference SQL that the tests use to compute the expected results of the Silver queries."""

from tillhouse.sql_terms import (
    COLUMNS,
    INTENDED_TYPES,
    MASTER,
    breaks_row_rule,
    current,
    entries,
    lacks_parent,
    lower_ascii,
    phone_digits,
    parse_as,
    strip,
    typed_columns,
)
from tillhouse.weather.sql import (
    TRUNCATED_MEASURES,
    MEASURES,
    DATED_SAMPLE_ROWS,
    SERVICE_DAYS,
)


def _rejection_conditions(table: str) -> dict[str, str]:
    key = COLUMNS[table][0]
    column_types = INTENDED_TYPES[table]
    parse_failures = {
        name: f"({strip(name)} IS NOT NULL AND {parse_as(column_types[name], name)} IS NULL)"
        for name in column_types
    }
    return {key: f"{strip(key)} IS NULL", **parse_failures}


def clean_master(table: str) -> str:
    valid_rows = f"(SELECT * FROM {table} WHERE NOT ({' OR '.join(_rejection_conditions(table).values())}))"
    return current(table, source=f"(SELECT {typed_columns(table)} FROM {valid_rows})")


def _row_outcome_counts(table: str) -> str:
    bad_columns = ", ".join(
        f"CASE WHEN bool_or({condition}) THEN '{name}' END"
        for name, condition in _rejection_conditions(table).items()
    )
    return f"""
    SELECT '{table}' AS table_name, {strip(COLUMNS[table][0])} AS row_id, count(*) AS rows_in,
           count(*) FILTER ({" OR ".join(_rejection_conditions(table).values())}) AS rows_rejected,
           greatest(rows_in - rows_rejected - 1, 0) AS rows_superseded,
           rows_in - rows_rejected - rows_superseded AS rows_published,
           nullif(concat_ws(',', {bad_columns}), '') AS bad_columns
    FROM {table} GROUP BY row_id"""


MASTER_ROW_OUTCOMES = " UNION ALL ".join(map(_row_outcome_counts, MASTER))

PRODUCT_DIMENSION = f"""
SELECT product_id, product_name, category, cost_price, list_price, list_price - cost_price AS unit_margin,
       p.active_flag, p.supplier_id, supplier_name, lead_time_days, s.supplier_id IS NOT NULL AS supplier_known
FROM {clean_master("products")} p LEFT JOIN {clean_master("suppliers")} s ON p.supplier_id = s.supplier_id
"""

CLEAN_CUSTOMERS = f"""
WITH cleaned AS (
    SELECT customer_id, {strip("first_name")} AS first_name, {strip("last_name")} AS last_name,
           {lower_ascii(strip("email"))} AS email, {phone_digits("phone")} AS phone, {strip("city")} AS city,
           CASE {lower_ascii(strip("loyalty_tier"))} WHEN 'bronze' THEN 'Bronze' WHEN 'silver' THEN 'Silver'
                WHEN 'gold' THEN 'Gold' ELSE {strip("loyalty_tier")} END AS loyalty_tier,
           join_date, active_flag
    FROM {current("customers")})
SELECT * FROM cleaned WHERE NOT {breaks_row_rule("customers")}
"""

VALIDATED_ORDERS = f"""
SELECT order_id, customer_id, store_id, promo_id, order_ts::DATE AS order_date, updated_at, status, channel,
       subtotal - discount_amount AS net_amount, total_amount,
       (SELECT count(DISTINCT updated_at) FROM shop_orders v WHERE v.order_id = o.order_id) AS version_count,
       CASE WHEN {breaks_row_rule("shop_orders")} THEN 'row_rule'
            WHEN {lacks_parent("o.customer_id", "customers")} THEN 'unknown_customer'
            WHEN {lacks_parent("o.store_id", "stores")} THEN 'unknown_store'
            WHEN promo_id IS NOT NULL AND {lacks_parent("o.promo_id", "promotions")} THEN 'unknown_promotion'
       END AS reject_reason
FROM {current("shop_orders")} o
"""

ORDER_LINE_FACTS = f"""
SELECT order_item_id, order_id, order_ts::DATE AS order_date, status, customer_id, store_id, region,
       product_id, category, quantity, line_total,
       (quantity * {parse_as("money", "cost_price")}::DECIMAL(26,2))::DECIMAL(38,2) AS line_cost,
       line_total - line_cost AS margin
FROM {current("order_items")} JOIN {current("shop_orders")} USING (order_id)
LEFT JOIN {current("products")} USING (product_id) LEFT JOIN {current("stores")} USING (store_id)
"""

MERGED_WEATHER = f"""
WITH served AS (
    SELECT * FROM {SERVICE_DAYS} QUALIFY row_number() OVER (
        PARTITION BY store_id, observed_date ORDER BY requested_ts DESC, response_id DESC, day_no DESC) = 1),
sampled AS (
    SELECT * FROM {DATED_SAMPLE_ROWS} ANTI JOIN served USING (store_id, observed_date) WHERE store_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id, observed_date ORDER BY {MEASURES.replace(",", " DESC NULLS LAST,")} DESC NULLS LAST) = 1)
SELECT store_id, observed_date, {TRUNCATED_MEASURES}, source FROM (FROM served UNION ALL BY NAME FROM sampled)
"""


def _validated_child_rows(table: str, foreign_key: str, parent: str) -> str:
    child_key = f"c.{COLUMNS[table][0]}"
    return f"""(
    SELECT '{table}' AS table_name, {child_key} AS row_id,
           CASE WHEN {breaks_row_rule(table)} THEN 'row_rule' WHEN p.row_id IS NULL THEN 'parent_missing'
                WHEN p.verdict IS NOT NULL THEN 'parent_rejected' END AS found,
           found AS verdict,
           CASE WHEN found = 'parent_rejected' THEN p.root_table ELSE '{table}' END AS root_table,
           CASE WHEN found = 'parent_rejected' THEN p.root_id ELSE {child_key} END AS root_id
    FROM {current(table)} c
    LEFT JOIN (SELECT row_id, verdict, root_table, root_id FROM {parent}) p ON c.{foreign_key} = p.row_id)"""


CASCADED_REJECTIONS = f"""
WITH judged_customers AS (
    SELECT 'customers' AS table_name, customer_id AS row_id, 'customers' AS root_table, customer_id AS root_id,
           CASE WHEN {breaks_row_rule("customers")} THEN 'row_rule' END AS verdict
    FROM {current("customers")}),
judged_orders AS {_validated_child_rows("shop_orders", "customer_id", "judged_customers")}
SELECT table_name, row_id, verdict AS cause, root_table, root_id
FROM (FROM judged_customers UNION ALL BY NAME FROM judged_orders
      UNION ALL BY NAME FROM {_validated_child_rows("order_items", "order_id", "judged_orders")}
      UNION ALL BY NAME FROM {_validated_child_rows("payments", "order_id", "judged_orders")})
WHERE verdict IS NOT NULL
"""

STATUS_PERIODS = f"""
WITH versions AS (
    SELECT * FROM shop_orders WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, updated_at
        ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in COLUMNS["shop_orders"])}) = 1),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at)
              - row_number() OVER (PARTITION BY order_id, status ORDER BY updated_at) AS run
    FROM versions),
periods AS (
    SELECT order_id, status, min(updated_at) AS valid_from, count(*) AS version_count
    FROM numbered GROUP BY order_id, status, run)
SELECT order_id, (row_number() OVER in_time)::INTEGER AS period_no, status, valid_from,
       lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current, version_count
FROM periods WINDOW in_time AS (PARTITION BY order_id ORDER BY valid_from)
"""


def _master_periods(entity: str) -> str:
    """Build gaps-and-islands SQL: consecutive deliveries with equal attributes share a row number difference."""
    attributes = ", ".join(COLUMNS[f"{entity}s"][1:])
    return f"""(
    WITH dates AS (SELECT delivery_date, row_number() OVER in_time AS number, lead(delivery_date) OVER in_time AS next
                   FROM (SELECT DISTINCT delivery_date FROM {entity}_deliveries)
                   WINDOW in_time AS (ORDER BY delivery_date)),
    runs AS (SELECT *, number - row_number() OVER (PARTITION BY {entity}_id, {attributes} ORDER BY number) AS run
             FROM {entries(entity)} JOIN dates USING (delivery_date))
    SELECT '{entity}' AS entity, {entity}_id AS entity_id,
           (row_number() OVER (PARTITION BY {entity}_id ORDER BY min(number)))::INTEGER AS period_no,
           min(delivery_date) AS valid_from, last(next ORDER BY number) AS valid_to, valid_to IS NULL AS is_current,
           {attributes}
    FROM runs GROUP BY {entity}_id, run, {attributes})"""


MASTER_PERIODS = (
    f"{_master_periods('product')} UNION ALL BY NAME {_master_periods('store')}"
)
