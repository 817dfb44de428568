"""DuckDB reference queries for testing the streaming results once all input has been processed."""

from tillhouse.sql_terms import (
    COLUMNS,
    current,
    lacks_parent,
    money_sum,
    seconds_between,
    integer_sum,
)

DEDUPLICATED_EVENTS = f"""
SELECT * FROM stream_events WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id
    ORDER BY received_ts, {", ".join(f"{name} NULLS FIRST" for name in COLUMNS["stream_events"])}) = 1
"""

HOURLY_ADDITIONS = f"""
SELECT store_id, date_trunc('hour', event_ts) AS window_start, count(*) AS event_count,
       {integer_sum("quantity")} AS units, {money_sum("quantity * unit_price::DECIMAL(26,2)")} AS added_value
FROM ({DEDUPLICATED_EVENTS}) WHERE event_type = 'item_added' AND event_ts IS NOT NULL GROUP BY ALL
"""

CUSTOMER_SESSIONS = f"""
WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts) + INTERVAL 30 MINUTES AS opens
    FROM ({DEDUPLICATED_EVENTS}) WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY event_ts) AS visit FROM marked)
SELECT customer_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS event_count,
       count(DISTINCT order_id) AS cart_count
FROM numbered GROUP BY customer_id, visit
"""

CART_CONTENTS = f"""
WITH contents AS (
    SELECT order_id, product_id, max(event_ts) AS last_event_ts,
           sum(CASE event_type WHEN 'item_added' THEN quantity ELSE -quantity END) AS net
    FROM ({DEDUPLICATED_EVENTS})
    WHERE event_type IN ('item_added', 'item_removed') AND quantity > 0
      AND order_id IS NOT NULL AND product_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL)
SELECT order_id, count(*) FILTER (net > 0) AS product_count, {integer_sum("net", "net > 0")} AS units,
       max(last_event_ts) AS last_event_ts, NOT {lacks_parent("contents.order_id", "shop_orders")} AS ordered
FROM contents GROUP BY order_id
"""

PAYMENT_MATCHES = f"""
SELECT o.order_id, order_ts, payment_id, payment_ts, {seconds_between("order_ts", "payment_ts")} AS delay_seconds
FROM (SELECT DISTINCT order_id, order_ts FROM shop_orders WHERE order_id IS NOT NULL AND order_ts IS NOT NULL) o
LEFT JOIN (SELECT DISTINCT payment_id, order_id, payment_ts FROM payments WHERE payment_id IS NOT NULL) p
  ON o.order_id = p.order_id AND payment_ts BETWEEN order_ts AND order_ts + INTERVAL 60 MINUTES
"""

EVENT_VALIDATION_RESULTS = f"""
SELECT event_id, received_ts, e.store_id, e.product_id, region, category,
       CASE WHEN event_id IS NULL OR event_ts IS NULL OR order_id IS NULL THEN 'missing_field'
            WHEN (event_type IN ('item_added', 'item_removed')) IS NOT TRUE THEN 'bad_type'
            WHEN (quantity > 0 AND unit_price >= 0 AND e.currency_code = 'PKR') IS NOT TRUE THEN 'bad_value'
            WHEN s.store_id IS NULL THEN 'unknown_store' WHEN p.product_id IS NULL THEN 'unknown_product'
            ELSE 'ok' END AS verdict
FROM stream_events e
LEFT JOIN {current("stores")} s ON e.store_id = s.store_id
LEFT JOIN {current("products")} p ON e.product_id = p.product_id
"""
