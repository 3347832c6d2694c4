"""Common table expressions of the reference SQL that tests compare the jobs with.

The SQL is written for DuckDB over the raw tables registered as views under
their table names. It states each result independently of the Spark plan.
"""

# Each order's current version: the row with the latest received_at.
CURRENT_ORDERS = """cur AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1)"""

# Lines with a current order and a known product, priced exactly.
LINES = """lines AS (
  SELECT i.order_id, i.product_id, o.customer_id, o.order_date, o.status,
         p.name AS product_name, p.category, i.quantity, p.unit_price,
         CAST(i.quantity * p.unit_price AS DECIMAL(21,2)) AS amount
  FROM shop_order_items i
  JOIN cur o ON o.order_id = i.order_id
  JOIN shop_products p ON p.product_id = i.product_id)"""

# Current orders with the sum of their line amounts (NULL without amounts).
VALUED = """valued AS (
  SELECT o.*, v.order_value
  FROM cur o
  LEFT JOIN (SELECT order_id, sum(amount) AS order_value FROM lines GROUP BY order_id) v
    ON v.order_id = o.order_id)"""

# Curated customers with the stored salts.
CURATED_CUSTOMERS = """cc AS (
  SELECT c.customer_id, c.region, c.signup_date, sha256(c.email || s.salt) AS email_hash
  FROM (SELECT DISTINCT * FROM shop_customers) c
  JOIN salt_keys s ON s.customer_id = c.customer_id)"""

# Curated support tickets with the stored salts.
CURATED_TICKETS = """ct AS (
  SELECT t.ticket_id, t.customer_id, t.order_id, timezone('UTC', t.opened_at) AS opened_at, t.channel,
         sha256(t.email || s.salt) AS email_hash, CAST(length(t.body) AS INTEGER) AS body_len
  FROM support_tickets t
  JOIN salt_keys s ON s.customer_id = t.customer_id)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
