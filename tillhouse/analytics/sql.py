"""DuckDB reference SQL that gives the expected results of the analytics queries in tests."""

from tillhouse.sql_terms import current, lower_ascii, phone_digits, strip

_BASKET_ITEMS = "(SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id NOTNULL AND product_id NOTNULL)"

PRODUCT_PAIRS = f"""
WITH members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM {_BASKET_ITEMS})
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       max(a.baskets) AS a_baskets, max(b.baskets) AS b_baskets, pair_baskets / a_baskets AS confidence,
       pair_baskets * (SELECT count(DISTINCT order_id) FROM members) / (a_baskets * b_baskets) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 5
"""


def _extend_itemsets(itemsets_cte: str) -> str:
    return f"""(
    SELECT s.order_id, list_append(s.items, product_id) AS items
    FROM {itemsets_cte} s JOIN members m ON s.order_id = m.order_id AND product_id > s.items[-1]
    QUALIFY count(*) OVER (PARTITION BY s.items, product_id) >= 20)"""


PRODUCT_BUNDLES = f"""
WITH members AS {_BASKET_ITEMS}, singles AS (SELECT order_id, [product_id] AS items FROM members),
pairs AS {_extend_itemsets("singles")}, triples AS {_extend_itemsets("pairs")},
quadruples AS {_extend_itemsets("triples")}
SELECT array_to_string(items, ',') AS product_ids, len(items)::INTEGER AS set_size, count(*) AS basket_count
FROM (FROM triples UNION ALL FROM quadruples) GROUP BY items
"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE accounts AS (
    SELECT customer_id, {lower_ascii(strip("email"))} AS email, {phone_digits("phone")} AS phone
    FROM customers WHERE customer_id IS NOT NULL),
holders AS (
    SELECT customer_id, email AS contact FROM accounts WHERE strpos(email, '@') BETWEEN 2 AND length(email) - 1
    UNION SELECT customer_id, phone FROM accounts WHERE phone IS NOT NULL),
shared AS (SELECT * FROM holders QUALIFY count(*) OVER (PARTITION BY contact) <= 5),
links AS (SELECT a.customer_id AS one, b.customer_id AS other FROM shared a JOIN shared b USING (contact)),
reached(customer_id, member) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION SELECT customer_id, other FROM reached JOIN links ON member = one)
SELECT customer_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY customer_id
"""

# DuckDB's edit distance counts bytes, so check for a single edit at each character position instead.
NEAR_MATCHES = f"""
WITH named AS (
    SELECT customer_id, {lower_ascii(strip("city"))} AS city,
           {lower_ascii(strip("first_name"))} || ' ' || {lower_ascii(strip("last_name"))} AS name
    FROM {current("customers")})
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, a.city, (a.name <> b.name)::INTEGER AS distance
FROM named a JOIN named b ON a.city = b.city AND a.customer_id < b.customer_id
WHERE CASE WHEN abs(length(a.name) - length(b.name)) <= 1 AND (a.name[1] = b.name[1] OR a.name[-1] = b.name[-1])
      THEN list_bool_or([left(a.name, i) = left(b.name, i) AND (substr(a.name, i + 2) = substr(b.name, i + 1)
                             OR substr(b.name, i + 2) IN (substr(a.name, i + 1), substr(a.name, i + 2)))
                         FOR i IN generate_series(0, length(a.name))]) END
"""
