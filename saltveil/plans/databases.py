"""Jobs over databases that were never masked or documented, and a copy to rehearse masking on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saltveil.operators.databases import mask_database, orders_with_masked_customers
from saltveil.operators.inference import infer_relationships as relationships_of
from saltveil.operators.inference import infer_table_keys as keys_of
from saltveil.operators.masking import HASH, KEEP, LENGTH, ColumnRule
from saltveil.operators.rehearsal import copied_rows
from saltveil.operators.rehearsal import copy_for_rehearsal as copy_tables
from saltveil.session import work_path
from saltveil.sources.tables import read_table

#: A trading database whose three tables name a customer by three columns.
TRADE_RULES = {
    "customer": [ColumnRule("c_custkey", HASH, 1, "customer"), ColumnRule("c_nationkey", KEEP, 2),
                 ColumnRule("c_mktsegment", KEEP, 3)],
    "orders": [ColumnRule("o_orderkey", KEEP, 1), ColumnRule("o_custkey", HASH, 2, "customer"),
               ColumnRule("o_orderstatus", KEEP, 3), ColumnRule("o_totalprice", KEEP, 4)],
    "events": [ColumnRule("event_id", KEEP, 1), ColumnRule("user_id", HASH, 2, "customer"),
               ColumnRule("event_type", KEEP, 3), ColumnRule("props", LENGTH, 4)],
}


def mask_another_database(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mask the trading database and answer from its masked copies who ordered and how active they are."""
    root = work_path(spark, "mask_another_database")
    copies = mask_database(spark, {name: read_table(spark, base_dir, name) for name in TRADE_RULES}, TRADE_RULES,
                           f"{root}/private/vaults", f"{root}/masked")
    return orders_with_masked_customers(copies["customer"], copies["orders"], copies["events"])


# Without the pseudonyms, which are random: the same join on the raw keys.
ORDERS_WITH_CUSTOMERS_SQL = """
SELECT o_orderkey, o_orderstatus, o_totalprice, c_nationkey, c_mktsegment,
       (SELECT count(*) FROM events WHERE user_id = o_custkey) AS n_events
FROM orders LEFT JOIN customer ON c_custkey = o_custkey"""


#: The shop's tables, as somebody finds them who knows nothing else.
SHOP_TABLES = ("shop_customers", "shop_products", "shop_orders", "shop_order_items", "salt_keys", "signup_feed",
               "support_tickets", "ticket_changes", "column_policies")


def infer_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which columns of the shop's tables hold the same values, without being told what to compare."""
    return relationships_of({name: read_table(spark, base_dir, name) for name in SHOP_TABLES})


def infer_table_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which sets of columns identify a row in each of the shop's tables."""
    return keys_of({name: read_table(spark, base_dir, name) for name in SHOP_TABLES})


def copy_for_rehearsal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy about a sixteenth of the shop, with all that it refers to, and count what was copied."""
    tables = {name: read_table(spark, base_dir, name) for name in
              ("shop_customers", "shop_products", "shop_orders", "shop_order_items", "support_tickets", "ticket_changes")}
    return copied_rows(tables, copy_tables(spark, tables, work_path(spark, "rehearsal")))


COPIED_ROWS_SQL = """
WITH tickets AS (SELECT * FROM support_tickets WHERE sha256(CAST(coalesce(customer_id, ticket_id) AS VARCHAR)) LIKE '0%'),
order_ids AS (SELECT order_id FROM shop_orders WHERE sha256(CAST(coalesce(customer_id, order_id) AS VARCHAR)) LIKE '0%'
              UNION SELECT order_id FROM tickets),
copied AS (SELECT * FROM shop_orders WHERE order_id IN (FROM order_ids)),
referred AS (SELECT customer_id FROM copied UNION SELECT customer_id FROM tickets)
SELECT 'shop_products' AS table_name, count(*) AS n_rows, count(*) AS n_copied FROM shop_products
UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM copied)
UNION ALL SELECT 'support_tickets', (SELECT count(*) FROM support_tickets), (SELECT count(*) FROM tickets)
UNION ALL SELECT 'shop_customers', count(*), count(*) FILTER (sha256(CAST(customer_id AS VARCHAR)) LIKE '0%'
    OR customer_id IN (SELECT customer_id FROM referred WHERE customer_id IS NOT NULL)) FROM shop_customers
UNION ALL SELECT 'shop_order_items', count(*), count(*) FILTER (
    order_id IN (SELECT order_id FROM order_ids WHERE order_id IS NOT NULL)) FROM shop_order_items
UNION ALL SELECT 'ticket_changes', count(*), count(*) FILTER (ticket_id IN (SELECT ticket_id FROM tickets)) FROM ticket_changes"""
