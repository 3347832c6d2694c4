"""Jobs that write: loading raw tables, keeping current orders, numbering tickets.

Outputs go below the cluster's shared checkpoint folder (see
``saltveil.session.work_path``), one fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.operators.loading import load_shop_tables as load_tables
from saltveil.operators.ranking import assign_consecutive
from saltveil.operators.stores import upsert_orders
from saltveil.session import work_path
from saltveil.sources.tables import RAW_SHOP_TABLES, Shop


def load_shop_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the four raw tables under their declared schemas, quarantining bad rows."""
    shop = Shop(spark, base_dir)
    return load_tables(spark, {t: shop.table(t) for t in RAW_SHOP_TABLES}, work_path(spark, "load"))


def upsert_orders_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge every order row into a stored current-orders table, latest arrival winning."""
    table = f"{work_path(spark, 'orders_current')}/shop_orders"
    return upsert_orders(spark, table, Shop(spark, base_dir).orders)


def assign_ticket_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive ticket numbers 1..N in opening order, as a database sequence gives."""
    tickets = Shop(spark, base_dir).tickets.select("ticket_id", "opened_at")
    numbered = assign_consecutive(tickets, [F.col("opened_at").asc(), F.col("ticket_id").asc()], "ticket_no")
    return numbered.select("ticket_id", "ticket_no")


TICKET_NUMBERS_SQL = """
SELECT ticket_id, row_number() OVER (ORDER BY opened_at, ticket_id) AS ticket_no FROM support_tickets"""

LOADED_TABLE_COUNTS_SQL = """
WITH cust AS (SELECT DISTINCT * FROM shop_customers),
cust_ok AS (SELECT * FROM cust WHERE customer_id IS NOT NULL AND name IS NOT NULL AND email IS NOT NULL
              AND region IS NOT NULL AND signup_date IS NOT NULL
              AND customer_id IN (SELECT customer_id FROM cust GROUP BY customer_id HAVING count(*) = 1)),
prod_ok AS (SELECT * FROM shop_products WHERE product_id IS NOT NULL AND name IS NOT NULL
              AND category IS NOT NULL AND unit_price IS NOT NULL),
cur AS (SELECT * FROM shop_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1),
ord_ok AS (SELECT * FROM cur WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
             AND status IS NOT NULL AND received_at IS NOT NULL
             AND customer_id IN (SELECT customer_id FROM cust_ok)),
item_ok AS (SELECT * FROM shop_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
              AND quantity IS NOT NULL AND order_id IN (SELECT order_id FROM ord_ok)
              AND product_id IN (SELECT product_id FROM prod_ok)),
stats AS (
  SELECT 'shop_customers' AS table_name, (SELECT count(*) FROM shop_customers) AS rows_read,
         (SELECT count(*) FROM cust_ok) AS rows_loaded, (SELECT count(*) FROM cust) - (SELECT count(*) FROM cust_ok) AS rows_rejected
  UNION ALL
  SELECT 'shop_products', (SELECT count(*) FROM shop_products), (SELECT count(*) FROM prod_ok),
         (SELECT count(*) FROM shop_products) - (SELECT count(*) FROM prod_ok)
  UNION ALL
  SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM ord_ok),
         (SELECT count(*) FROM cur) - (SELECT count(*) FROM ord_ok)
  UNION ALL
  SELECT 'shop_order_items', (SELECT count(*) FROM shop_order_items),
         (SELECT count(*) FROM (SELECT DISTINCT order_id, product_id FROM item_ok)),
         (SELECT count(*) FROM shop_order_items) - (SELECT count(*) FROM item_ok))
SELECT table_name, rows_read, rows_loaded, rows_rejected, rows_read - rows_loaded - rows_rejected AS rows_collapsed
FROM stats"""

CURRENT_ORDERS_TABLE_SQL = """
SELECT order_id, customer_id, order_date, status, notes, timezone('UTC', received_at) AS received_at
FROM shop_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1"""
