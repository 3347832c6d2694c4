"""Curated (masked) tables built with the stored salts, and lookups on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.operators import masking as M
from saltveil.operators.history import pseudonym_history
from saltveil.operators.orders import order_changes
from saltveil.operators.vault import sync_salts
from saltveil.plans.sql_common import CURATED_CUSTOMERS, CURATED_TICKETS, CURRENT_ORDERS, with_ctes
from saltveil.session import work_path
from saltveil.sources.sinks import write_version
from saltveil.sources.tables import Shop


def curated_layer(shop: Shop, vault: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five curated tables keyed by their raw table name.

    Customers, orders, lines and products follow the shop's fixed curated
    shapes; support tickets follow their stored policy rows.
    """
    vault = shop.salts if vault is None else vault
    return {
        "shop_customers": M.curated_customers(shop.customers, vault),
        "shop_orders": M.curated_orders(shop.orders),
        "shop_order_items": M.curated_order_items(shop.items),
        "shop_products": M.curated_products(shop.products),
        "support_tickets": M.curated_tickets(shop.tickets, vault, M.rules_for(shop.policies, "support_tickets")),
    }


def curated_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with name and phone withheld and a salted email pseudonym,
    written to a curated location and read back from there."""
    shop = Shop(spark, base_dir)
    out = f"{work_path(spark, 'curated')}/shop_customers"
    M.curated_customers(shop.customers, shop.salts).write.parquet(out)
    return spark.read.parquet(out)


CURATED_CUSTOMERS_SQL = with_ctes(CURATED_CUSTOMERS) + "SELECT customer_id, region, signup_date, email_hash FROM cc"


def curated_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders with notes reduced to their length in code points."""
    return M.curated_orders(Shop(spark, base_dir).orders)


CURATED_ORDERS_SQL = with_ctes(CURRENT_ORDERS) + """
SELECT order_id, customer_id, order_date, status, CAST(length(notes) AS INTEGER) AS notes_len FROM cur"""


def curated_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines through an explicit allow-list."""
    return M.curated_order_items(Shop(spark, base_dir).items)


CURATED_ORDER_ITEMS_SQL = "SELECT order_id, product_id, quantity FROM shop_order_items"


def curated_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products through an explicit allow-list; product names are kept."""
    return M.curated_products(Shop(spark, base_dir).products)


CURATED_PRODUCTS_SQL = "SELECT product_id, name, category, unit_price FROM shop_products"


def curated_support_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Support tickets masked by their stored policy rows."""
    shop = Shop(spark, base_dir)
    return M.curated_tickets(shop.tickets, shop.salts, M.rules_for(shop.policies, "support_tickets"))


CURATED_SUPPORT_TICKETS_SQL = with_ctes(CURATED_TICKETS) + "SELECT * FROM ct"


def lookup_email_hash(spark: SparkSession, base_dir: str, customer_id: int = 1) -> DataFrame:
    """One customer's published pseudonym; no row when unknown or unsalted."""
    shop = Shop(spark, base_dir)
    return M.lookup_pseudonym(M.curated_customers(shop.customers, shop.salts), customer_id)


LOOKUP_CUSTOMER_ONE_HASH_SQL = with_ctes(CURATED_CUSTOMERS) + "SELECT customer_id, email_hash FROM cc WHERE customer_id = 1"


def apply_column_policies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compile every policy table's stored rules into its masked projection.

    Returns one row per published column: table_name, position, column_name,
    source_column, action, data_type and n_values (non-NULL values in the
    masked output). Fails when a policy names a column its raw table lacks.
    """
    shop = Shop(spark, base_dir)
    names = [r.table_name for r in shop.policies.select("table_name").distinct().orderBy("table_name").collect()]
    parts = []
    for name in names:
        rules = M.rules_for(shop.policies, name)
        masked = M.apply_policy(M.prepare_for_policy(name, shop.table(name)), rules, shop.salts, name)
        published = [r for r in rules if r.action != M.DROP]
        wide = masked.agg(*[F.count(F.col(r.output_name)).alias(r.output_name) for r in published])
        meta = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(r.output_name).alias("column_name"),
                                  F.lit(r.column).alias("source_column"), F.lit(r.action).alias("action"),
                                  F.lit(masked.schema[r.output_name].dataType.simpleString()).alias("data_type"),
                                  F.col(r.output_name).cast("bigint").alias("n_values"))
                         for i, r in enumerate(published)])
        parts.append(wide.select(F.lit(name).alias("table_name"), F.inline(meta)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def published_order_changes(spark: SparkSession, base_dir: str, cutoff: str = "2025-12-01 00:00:00") -> DataFrame:
    """What changed in curated orders through rows received since ``cutoff`` (UTC), for readers who catch up."""
    orders = Shop(spark, base_dir).orders
    return order_changes(M.curated_orders(orders.where(F.col("received_at") < F.lit(cutoff).cast("timestamp"))),
                         M.curated_orders(orders))


ORDER_CHANGES_SINCE_DECEMBER_2025_SQL = """
WITH versions AS (SELECT order_id, customer_id, order_date, status, CAST(length(notes) AS INTEGER) AS notes_len,
                         received_at, timezone('UTC', received_at) < TIMESTAMP '2025-12-01' AS early FROM shop_orders),
after AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1),
before AS (SELECT * FROM versions WHERE early QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1)
SELECT a.order_id, CASE WHEN b.order_id IS NULL THEN 'added' ELSE 'changed' END AS change,
       a.customer_id, a.order_date, a.status, a.notes_len
FROM after a LEFT JOIN before b ON b.order_id = a.order_id
WHERE b.order_id IS NULL OR (a.customer_id, a.order_date, a.status, a.notes_len)
      IS DISTINCT FROM (b.customer_id, b.order_date, b.status, b.notes_len)"""


def customer_pseudonym_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pseudonym a customer has had, with its dates, as a table of the curated zone.

    Customers without a salt get one first, in a vault beside the stored one.
    """
    shop, root = Shop(spark, base_dir), work_path(spark, "pseudonym_history")
    ids = shop.customers.select("customer_id").unionAll(shop.feed.select("customer_id"))
    vault = sync_salts(spark, ids, f"{root}/private/salt_keys", base=shop.salts)
    return write_version(pseudonym_history(shop.customers, shop.feed, vault), f"{root}/curated/pseudonym_history")


# email_hash is NULL where the stored vault has no salt; the job draws a random one there.
PSEUDONYM_PERIODS_SQL = """
WITH emails AS (
  SELECT DISTINCT customer_id, email, CAST(NULL AS TIMESTAMP) AS since FROM shop_customers
  UNION SELECT customer_id, email, timezone('UTC', received_at) FROM signup_feed),
placed AS (
  SELECT *, row_number() OVER w AS place, lag(email) OVER w AS before FROM emails
  WINDOW w AS (PARTITION BY customer_id ORDER BY since NULLS FIRST)),
starts AS (SELECT * FROM placed WHERE place = 1 OR email IS DISTINCT FROM before)
SELECT s.customer_id, row_number() OVER p AS period, sha256(s.email || k.salt) AS email_hash,
       s.since AS valid_from, lead(s.since) OVER p AS valid_to
FROM starts s LEFT JOIN salt_keys k ON k.customer_id = s.customer_id
WINDOW p AS (PARTITION BY s.customer_id ORDER BY s.since NULLS FIRST)"""
