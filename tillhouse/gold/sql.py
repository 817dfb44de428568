"""DuckDB reference queries that define the expected Gold results in tests."""

from tillhouse.sql_terms import (
    COMPLETED_ORDERS,
    current,
    entries,
    effective_delivery_date,
    money_sum,
    parse_as,
    integer_sum,
)
from tillhouse.weather.sql import DATED_SAMPLE_ROWS

_COMPLETED = "status = 'completed'"
_SOLD_LINES = f"{current('order_items')} JOIN {COMPLETED_ORDERS} USING (order_id)"

DAILY_STORE_SALES = f"""
SELECT store_id, order_ts::DATE AS order_date, count(*) AS order_count,
       count(*) FILTER ({_COMPLETED}) AS completed_orders, count(*) FILTER (status = 'cancelled') AS cancelled_orders,
       count(*) FILTER (status = 'returned') AS returned_orders,
       count(DISTINCT customer_id) FILTER ({_COMPLETED}) AS customer_count,
       {money_sum("total_amount", _COMPLETED)} AS revenue, {money_sum("discount_amount", _COMPLETED)} AS discounts,
       avg(total_amount) FILTER ({_COMPLETED})::DOUBLE AS average_order_value
FROM {current("shop_orders")} GROUP BY ALL
"""

SALES_CUBE = f"""
WITH lines AS (
    SELECT date_trunc('month', order_ts)::DATE AS order_month, region, category, order_id, quantity, line_total
    FROM {_SOLD_LINES}
    LEFT JOIN {current("products")} USING (product_id) LEFT JOIN {current("stores")} USING (store_id))
SELECT coalesce(nullif(concat_ws(',', CASE grouping(order_month) WHEN 0 THEN 'order_month' END,
                                      CASE grouping(region) WHEN 0 THEN 'region' END,
                                      CASE grouping(category) WHEN 0 THEN 'category' END), ''), 'total') AS grouped_by,
       order_month, region, category, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       {integer_sum("quantity")} AS units, {money_sum("line_total")} AS revenue
FROM lines GROUP BY CUBE (order_month, region, category) HAVING count(*) > 0
"""

TOP_PRODUCTS = f"""
WITH sales AS (
    SELECT store_id, product_id, {integer_sum("quantity")} AS units, {money_sum("line_total")} AS revenue
    FROM {_SOLD_LINES} WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY revenue DESC, product_id)::INTEGER AS sales_rank,
       product_id, units, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY store_id), 0)::DOUBLE AS revenue_share
FROM sales QUALIFY sales_rank <= 5
"""

CUSTOMER_ACTIVITY = f"""
SELECT customer_id, (max(max(order_ts::DATE)) OVER () - max(order_ts::DATE))::INTEGER AS recency_days,
       count(*) AS order_count, {money_sum("total_amount")} AS spend
FROM {COMPLETED_ORDERS} WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_VALUE = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM ({CUSTOMER_ACTIVITY})
"""

PROMOTION_RESULTS = f"""
WITH p AS (
    SELECT promo_id, {parse_as("date", "start_date")} AS first_day, {parse_as("date", "end_date")} AS last_day
    FROM {current("promotions")})
SELECT p.promo_id, count(order_id) AS period_orders, count(*) FILTER (o.promo_id = p.promo_id) AS promo_orders,
       {money_sum("total_amount", "o.promo_id = p.promo_id")} AS promo_revenue,
       {money_sum("discount_amount", "o.promo_id = p.promo_id")} AS promo_discount,
       {money_sum("total_amount", "o.promo_id IS DISTINCT FROM p.promo_id")} AS other_revenue,
       promo_orders / nullif(period_orders, 0) AS uptake
FROM p LEFT JOIN {COMPLETED_ORDERS} o ON order_ts::DATE BETWEEN first_day AND last_day
WHERE first_day <= last_day GROUP BY p.promo_id
"""

SALES_BY_RAIN = f"""
WITH days AS (
    SELECT store_id, observed_date, max(rainfall_mm) AS rain FROM {DATED_SAMPLE_ROWS} WHERE store_id IS NOT NULL GROUP BY ALL)
SELECT d.store_id,
       CASE WHEN rain < 1 THEN 'dry' WHEN rain < 10 THEN 'light' WHEN rain >= 10 THEN 'heavy' ELSE 'unknown' END
           AS rain_band,
       count(DISTINCT observed_date) AS day_count, count(order_id) AS order_count,
       {money_sum("total_amount")} AS revenue, order_count / day_count AS orders_per_day,
       count(*) FILTER (channel = 'online') / nullif(order_count, 0) AS online_share
FROM days d LEFT JOIN {COMPLETED_ORDERS} o ON d.store_id = o.store_id AND observed_date = order_ts::DATE
GROUP BY 1, 2
"""

PAYMENT_MIX = f"""
WITH mix AS (
    SELECT date_trunc('month', payment_ts)::DATE AS payment_month, channel, payment_method, count(*) AS payment_count,
           {money_sum("amount", "payment_status = 'paid'")} AS paid_amount,
           {money_sum("amount", "payment_status = 'refunded'")} AS refunded_amount
    FROM {current("payments")} LEFT JOIN {current("shop_orders")} USING (order_id) GROUP BY ALL)
SELECT *, payment_count / sum(payment_count) OVER (PARTITION BY payment_month, channel) AS method_share FROM mix
"""

_LINE_MARGIN = (
    f"line_total - quantity * {parse_as('money', 'cost_price')}::DECIMAL(26,2)"
)
SUPPLIER_MARGINS = f"""
WITH lines AS (
    SELECT product_id, quantity, line_total, status
    FROM {current("order_items")} JOIN {current("shop_orders")} USING (order_id)
    WHERE status IN ('completed', 'returned'))
SELECT supplier_id, count(DISTINCT product_id) AS product_count,
       product_count - count(DISTINCT product_id) FILTER ({_COMPLETED}) AS unsold_products,
       {integer_sum("quantity", _COMPLETED)} AS units, {money_sum("line_total", _COMPLETED)} AS revenue,
       {money_sum(_LINE_MARGIN, _COMPLETED)} AS margin,
       count(*) FILTER (status = 'returned') / nullif(count(status), 0) AS return_rate
FROM {current("suppliers")} LEFT JOIN {current("products")} USING (supplier_id) LEFT JOIN lines USING (product_id)
GROUP BY supplier_id
"""

COHORT_RETENTION = f"""
WITH visits AS (
    SELECT customer_id, loyalty_tier, order_ts,
           date_trunc('month', min(order_ts) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM {COMPLETED_ORDERS} LEFT JOIN {current("customers")} USING (customer_id)
    WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL),
sized AS (SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY cohort_month, loyalty_tier) AS size FROM visits)
SELECT cohort_month, loyalty_tier, date_diff('month', cohort_month, order_ts)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, max(size) AS cohort_size,
       active_customers / cohort_size AS retention
FROM sized GROUP BY 1, 2, 3
"""

SALES_TREND = f"""
WITH daily AS (
    SELECT product_id, order_ts::DATE AS order_date, {money_sum("line_total")} AS revenue
    FROM {_SOLD_LINES} WHERE product_id IS NOT NULL AND order_ts IS NOT NULL GROUP BY ALL)
SELECT today.*, {money_sum("past.revenue", "today.order_date - past.order_date <= 6")} AS revenue_7d,
       {money_sum("past.revenue", "today.order_date - past.order_date BETWEEN 7 AND 13")} AS revenue_previous_7d,
       {money_sum("past.revenue")} AS revenue_to_date
FROM daily today JOIN daily past ON today.product_id = past.product_id AND past.order_date <= today.order_date
GROUP BY ALL
"""

# Exact distinct counts that the HLL sketches approximate.
EXACT_CUSTOMER_REACH = """
WITH visits AS (
    SELECT DISTINCT store_id, order_ts::DATE AS day, customer_id FROM shop_orders
    WHERE store_id IS NOT NULL AND order_ts IS NOT NULL AND customer_id IS NOT NULL)
SELECT d.store_id, d.day AS order_date, count(*) FILTER (v.day = d.day) AS customers_day,
       count(DISTINCT customer_id) AS customers_28d
FROM (SELECT DISTINCT store_id, day FROM visits) d
JOIN visits v ON v.store_id = d.store_id AND v.day BETWEEN d.day - 27 AND d.day GROUP BY ALL
"""


def _sales_as_of_sql(view: str, as_of: str) -> str:
    return f"""
    SELECT '{view}' AS seen, date_trunc('month', order_ts)::DATE AS order_month, region, category, line_total,
           quantity * cost_price::DECIMAL(26,2) AS cost
    FROM (SELECT *, {effective_delivery_date("product", as_of)} AS products_of, {effective_delivery_date("store", as_of)} AS stores_of
          FROM {_SOLD_LINES} WHERE order_ts IS NOT NULL) line
    LEFT JOIN {entries("product")} p ON p.product_id = line.product_id AND p.delivery_date = products_of
    LEFT JOIN {entries("store")} s ON s.store_id = line.store_id AND s.delivery_date = stores_of"""


def _view_aggregates_sql(view: str) -> str:
    in_view = f"seen = '{view}'"
    return f"""count(*) FILTER ({in_view}) AS lines_{view}, {money_sum("line_total", in_view)} AS revenue_{view},
               {money_sum("cost", in_view)} AS cost_{view}"""


RESTATED_SALES = f"""
SELECT order_month, region, category, {_view_aggregates_sql("then")}, {_view_aggregates_sql("now")}
FROM ({_sales_as_of_sql("then", "order_ts::DATE")} UNION ALL {_sales_as_of_sql("now", "DATE '9999-12-31'")}) GROUP BY ALL
"""
