"""Data-quality jobs over the raw shop tables: constraints, profiles, relations, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saltveil.operators import quality as Q
from saltveil.operators.common import union_all
from saltveil.operators.orders import current_orders, distinct_customers
from saltveil.operators.vault import unsalted, vault_health
from saltveil.plans.sql_common import CURRENT_ORDERS, with_ctes
from saltveil.sources.schemas import PRODUCTS
from saltveil.sources.tables import Shop, scan_table, table_path

# Required (NOT NULL) columns of the four raw shop tables.
REQUIRED_COLUMNS = {
    "shop_customers": ("customer_id", "name", "email", "region", "signup_date"),
    "shop_products": ("product_id", "name", "category", "unit_price"),
    "shop_orders": ("order_id", "customer_id", "order_date", "status"),
    "shop_order_items": ("order_id", "product_id", "quantity"),
}


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs in every required column of the four raw tables, zeros included."""
    shop = Shop(spark, base_dir)
    return union_all([Q.null_counts(shop.table(t), t, cols) for t, cols in REQUIRED_COLUMNS.items()])


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
    for t, cols in REQUIRED_COLUMNS.items() for c in cols)


def duplicate_customer_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer ids held by more than one raw row."""
    return Q.repeated_keys(Shop(spark, base_dir).customers, "customer_id")


DUPLICATE_CUSTOMER_KEYS_SQL = """
SELECT customer_id, count(*) AS n_rows FROM shop_customers GROUP BY customer_id HAVING count(*) > 1"""


def duplicate_order_item_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-line keys that repeat or have a NULL part."""
    return Q.repeated_keys(Shop(spark, base_dir).items, ["order_id", "product_id"], include_null_parts=True)


DUPLICATE_ORDER_ITEM_KEYS_SQL = """
SELECT order_id, product_id, count(*) AS n_rows FROM shop_order_items GROUP BY order_id, product_id
HAVING count(*) > 1 OR order_id IS NULL OR product_id IS NULL"""


def orphan_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders whose non-NULL customer does not exist."""
    shop = Shop(spark, base_dir)
    cur = current_orders(shop.orders).select("order_id", "customer_id")
    return Q.orphans(cur, "customer_id", shop.customers, "customer_id").select("order_id", "customer_id")


ORPHAN_ORDERS_SQL = with_ctes(CURRENT_ORDERS) + """
SELECT order_id, customer_id FROM cur
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)"""


def orphan_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line keys whose order, product or both do not exist."""
    shop = Shop(spark, base_dir)
    return Q.orphan_order_items(shop.items, shop.orders, shop.products)


ORPHAN_ORDER_ITEMS_SQL = """
SELECT order_id, product_id,
       CASE WHEN no_order AND no_product THEN 'both' WHEN no_order THEN 'order' ELSE 'product' END AS missing,
       count(*) AS n_rows
FROM (SELECT i.order_id, i.product_id,
             i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id) AS no_order,
             i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id) AS no_product
      FROM shop_order_items i)
WHERE no_order OR no_product GROUP BY 1, 2, 3"""


def unexpected_order_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statuses of current orders outside completed, refunded and pending."""
    return Q.unexpected_values(current_orders(Shop(spark, base_dir).orders).select("status"), "status")


UNEXPECTED_ORDER_STATUSES_SQL = with_ctes(CURRENT_ORDERS) + """
SELECT status, count(*) AS n_rows FROM cur
WHERE status IS NULL OR status NOT IN ('completed', 'refunded', 'pending') GROUP BY status"""


def orders_without_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders that no line row refers to."""
    shop = Shop(spark, base_dir)
    return Q.orders_without_lines(shop.orders, shop.items)


ORDERS_WITHOUT_LINES_SQL = with_ctes(CURRENT_ORDERS) + """
SELECT order_id, customer_id, order_date, status FROM cur
WHERE NOT EXISTS (SELECT 1 FROM shop_order_items i WHERE i.order_id = cur.order_id)"""


def unsalted_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers without a salt, who would vanish from curated customers."""
    shop = Shop(spark, base_dir)
    cust = distinct_customers(shop.customers, "customer_id", "signup_date")
    return cust.join(unsalted(cust, shop.salts), "customer_id", "inner")


UNSALTED_CUSTOMERS_SQL = """
SELECT DISTINCT customer_id, signup_date FROM shop_customers c
WHERE NOT EXISTS (SELECT 1 FROM salt_keys s WHERE s.customer_id = c.customer_id)"""


def check_salt_vault(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated keys, malformed salts, orphan and shared salts in the vault."""
    shop = Shop(spark, base_dir)
    return vault_health(shop.salts, shop.customers)


SALT_VAULT_HEALTH_SQL = """
SELECT (SELECT count(*) FROM salt_keys) AS n_salts,
       (SELECT count(*) FROM (SELECT customer_id FROM salt_keys GROUP BY customer_id HAVING count(*) > 1)) AS n_repeated_keys,
       (SELECT count(*) FROM salt_keys WHERE salt IS NULL OR NOT regexp_full_match(salt, '[0-9a-f]{32}')) AS n_bad_format,
       (SELECT count(DISTINCT customer_id) FROM salt_keys s
         WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = s.customer_id)) AS n_orphan_salts,
       (SELECT count(*) FROM (SELECT salt FROM salt_keys WHERE salt IS NOT NULL GROUP BY salt
         HAVING count(DISTINCT customer_id) > 1)) AS n_shared_salts"""


def late_order_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and orders per whole-day arrival delay."""
    return Q.late_arrivals(Shop(spark, base_dir).orders)


LATE_ORDER_ARRIVALS_SQL = """
SELECT CAST(CAST(timezone('UTC', received_at) AS DATE) - order_date AS INTEGER) AS delay_days,
       count(*) AS n_rows, count(DISTINCT order_id) AS n_orders
FROM shop_orders GROUP BY 1"""


def status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status changes between successive arriving versions of each order."""
    return Q.status_transitions(Shop(spark, base_dir).orders)


STATUS_TRANSITIONS_SQL = """
SELECT from_status, to_status, count(*) AS n_transitions, count(DISTINCT order_id) AS n_orders
FROM (SELECT order_id, lag(status) OVER w AS from_status, status AS to_status, row_number() OVER w AS pos
      FROM (SELECT DISTINCT order_id, received_at, status FROM shop_orders)
      WINDOW w AS (PARTITION BY order_id ORDER BY received_at))
WHERE pos > 1 GROUP BY 1, 2"""

PROFILED_TABLES = ("shop_customers", "shop_products", "shop_orders", "shop_order_items",
                   "salt_keys", "signup_feed", "support_tickets", "column_policies")


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every column of every table with its type and statistics from the data."""
    shop = Shop(spark, base_dir)
    return Q.profile_columns({t: shop.table(t) for t in PROFILED_TABLES})


# Candidate foreign keys: (child table, column) -> (parent table, column).
RELATIONSHIP_CANDIDATES = (
    (("shop_orders", "customer_id"), ("shop_customers", "customer_id")),
    (("shop_order_items", "order_id"), ("shop_orders", "order_id")),
    (("shop_order_items", "product_id"), ("shop_products", "product_id")),
    (("salt_keys", "customer_id"), ("shop_customers", "customer_id")),
    (("support_tickets", "customer_id"), ("shop_customers", "customer_id")),
    (("support_tickets", "order_id"), ("shop_orders", "order_id")),
)


def discover_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Containment of each candidate child key in its parent key."""
    shop = Shop(spark, base_dir)
    names = {t for pair in RELATIONSHIP_CANDIDATES for t, _ in pair}
    return Q.discover_relationships({t: shop.table(t) for t in names}, RELATIONSHIP_CANDIDATES)


DISCOVER_RELATIONSHIPS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{ct}.{cc}' AS child, '{pt}.{pc}' AS parent,
       (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE
                 CAST(count(*) FILTER (WHERE v IN (SELECT {pc} FROM {pt})) AS DOUBLE) / count(*) END
        FROM (SELECT DISTINCT {cc} AS v FROM {ct} WHERE {cc} IS NOT NULL)) AS containment,
       (SELECT count(*) = count(DISTINCT {pc}) FROM {pt} WHERE {pc} IS NOT NULL) AS parent_unique"""
    for (ct, cc), (pt, pc) in RELATIONSHIP_CANDIDATES)


def check_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policy columns missing from the raw tables, and raw columns the policy omits."""
    shop = Shop(spark, base_dir)
    tables = {t: shop.table(t) for t in ("shop_customers", "shop_products", "shop_orders",
                                         "shop_order_items", "support_tickets")}
    return Q.check_drift(spark, shop.policies, tables)


def read_with_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products conformed to their declared schema; fails on any value that does not fit."""
    return scan_table(spark, table_path(base_dir, "shop_products"), PRODUCTS)


READ_PRODUCTS_WITH_SCHEMA_SQL = "SELECT product_id, name, category, unit_price FROM shop_products"

