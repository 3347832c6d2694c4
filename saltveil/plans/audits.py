"""Audits of the curated layer built with the stored salts, and joins on pseudonyms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.operators import audit as V
from saltveil.operators import masking as M
from saltveil.operators.analytics import REVENUE
from saltveil.operators.orders import distinct_customers, summed_lines
from saltveil.operators.vault import unsalted
from saltveil.plans.curated import curated_layer
from saltveil.plans.sql_common import CURATED_CUSTOMERS, CURATED_TICKETS, CURRENT_ORDERS, LINES, with_ctes
from saltveil.sources.tables import Shop

HASH_COLUMNS = (("shop_customers", "email_hash"), ("support_tickets", "email_hash"))


def sensitive_sources(shop: Shop) -> dict[str, DataFrame]:
    """Raw personal values and salts that must never appear in curated cells."""
    return {
        "shop_customers.name": shop.customers.select("name"),
        "shop_customers.email": shop.customers.select("email"),
        "shop_customers.phone": shop.customers.select("phone"),
        "support_tickets.email": shop.tickets.select("email"),
        "salt_keys.salt": shop.salts.select("salt"),
    }


def forbidden_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw personal columns present in the curated output, or NULL when clean."""
    return V.forbidden_columns(spark, curated_layer(Shop(spark, base_dir)))


NO_FORBIDDEN_COLUMNS_SQL = "SELECT CAST(NULL AS VARCHAR) AS raw_cols"


def hash_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published pseudonyms that are not 64 lower-case hex characters."""
    return V.hash_format(curated_layer(Shop(spark, base_dir)), HASH_COLUMNS)


HASH_FORMAT_SQL = with_ctes(CURATED_CUSTOMERS, CURATED_TICKETS) + """
SELECT 'shop_customers' AS table_name, 'email_hash' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE email_hash IS NOT NULL AND NOT regexp_full_match(email_hash, '[0-9a-f]{64}')) AS n_bad
FROM cc
UNION ALL
SELECT 'support_tickets', 'email_hash', count(*),
       count(*) FILTER (WHERE email_hash IS NOT NULL AND NOT regexp_full_match(email_hash, '[0-9a-f]{64}'))
FROM ct"""


def pseudonym_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose tickets carry a different email pseudonym than their record."""
    layer = curated_layer(Shop(spark, base_dir))
    return V.pseudonym_consistency(layer["shop_customers"], layer["support_tickets"])


PSEUDONYM_CONSISTENCY_SQL = with_ctes(CURATED_CUSTOMERS, CURATED_TICKETS) + """
SELECT count(*) AS n_shared, count(*) FILTER (WHERE bad) AS n_mismatched
FROM (SELECT cc.customer_id, bool_or(cc.email_hash IS DISTINCT FROM ct.email_hash) AS bad
      FROM cc JOIN ct ON ct.customer_id = cc.customer_id GROUP BY cc.customer_id)"""

# Every string cell of the curated layer, and the sensitive raw values.
_CURATED_STRING_CELLS = """cells AS (
  SELECT 'shop_customers' AS t, 'region' AS c, region AS v FROM cc UNION ALL
  SELECT 'shop_customers', 'email_hash', email_hash FROM cc UNION ALL
  SELECT 'shop_orders', 'status', status FROM cur UNION ALL
  SELECT 'shop_products', 'name', name FROM shop_products UNION ALL
  SELECT 'shop_products', 'category', category FROM shop_products UNION ALL
  SELECT 'support_tickets', 'channel', channel FROM ct UNION ALL
  SELECT 'support_tickets', 'email_hash', email_hash FROM ct)"""
_SENSITIVE_VALUES = """sens AS (
  SELECT 'shop_customers.name' AS s, name AS v FROM shop_customers WHERE name IS NOT NULL UNION
  SELECT 'shop_customers.email', email FROM shop_customers WHERE email IS NOT NULL UNION
  SELECT 'shop_customers.phone', phone FROM shop_customers WHERE phone IS NOT NULL UNION
  SELECT 'support_tickets.email', email FROM support_tickets WHERE email IS NOT NULL UNION
  SELECT 'salt_keys.salt', salt FROM salt_keys WHERE salt IS NOT NULL)"""


def raw_value_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated cells equal to a raw personal value or a salt, per column and source."""
    shop = Shop(spark, base_dir)
    return V.raw_value_leaks(curated_layer(shop), sensitive_sources(shop))


RAW_VALUE_LEAKS_SQL = with_ctes(CURRENT_ORDERS, CURATED_CUSTOMERS, CURATED_TICKETS,
                                _CURATED_STRING_CELLS, _SENSITIVE_VALUES) + """
SELECT t AS table_name, c AS column_name, s AS source_column, count(*) AS n_cells
FROM cells JOIN sens ON sens.v = cells.v GROUP BY 1, 2, 3"""


def approx_raw_value_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leak counts by 64-bit fingerprints: never under-counts; every column and source reported."""
    shop = Shop(spark, base_dir)
    return V.approx_raw_value_leaks(spark, curated_layer(shop), sensitive_sources(shop))


def verify_curated_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pass or fail, with a count, for each audit a published layer must pass."""
    shop = Shop(spark, base_dir)
    layer = curated_layer(shop)
    return V.verification_report(
        V.forbidden_columns(spark, layer),
        V.hash_format(layer, HASH_COLUMNS),
        V.raw_value_leaks(layer, sensitive_sources(shop)),
        unsalted(shop.customers, shop.salts),
        V.pseudonym_consistency(layer["shop_customers"], layer["support_tickets"]))


VERIFY_CURATED_LAYER_SQL = with_ctes(CURRENT_ORDERS, CURATED_CUSTOMERS, CURATED_TICKETS,
                                     _CURATED_STRING_CELLS, _SENSITIVE_VALUES) + """
, checks AS (
  SELECT 'forbidden_columns' AS check_name, 0 AS n_findings UNION ALL
  SELECT 'hash_format', (SELECT count(*) FROM (SELECT email_hash FROM cc UNION ALL SELECT email_hash FROM ct)
                         WHERE email_hash IS NOT NULL AND NOT regexp_full_match(email_hash, '[0-9a-f]{64}')) UNION ALL
  SELECT 'raw_value_leaks', (SELECT count(*) FROM cells JOIN sens ON sens.v = cells.v) UNION ALL
  SELECT 'salt_coverage', (SELECT count(DISTINCT customer_id) FROM shop_customers c
                           WHERE NOT EXISTS (SELECT 1 FROM salt_keys s WHERE s.customer_id = c.customer_id)) UNION ALL
  SELECT 'pseudonym_consistency', (SELECT count(*) FROM (
      SELECT cc.customer_id FROM cc JOIN ct ON ct.customer_id = cc.customer_id GROUP BY cc.customer_id
      HAVING bool_or(cc.email_hash IS DISTINCT FROM ct.email_hash))))
SELECT check_name, CASE WHEN check_name = 'pseudonym_consistency' THEN true ELSE n_findings = 0 END AS passed,
       CAST(n_findings AS BIGINT) AS n_findings
FROM checks"""


def tickets_joined_by_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated customers and tickets joined on the email pseudonym alone."""
    layer = curated_layer(Shop(spark, base_dir))
    c = layer["shop_customers"].select("customer_id", "region", "email_hash")
    t = layer["support_tickets"].select("ticket_id", "channel", "email_hash")
    return M.join_on_pseudonym(c, t).select("customer_id", "ticket_id", "region", "channel")


TICKETS_JOINED_BY_HASH_SQL = with_ctes(CURATED_CUSTOMERS, CURATED_TICKETS) + """
SELECT cc.customer_id, ct.ticket_id, cc.region, ct.channel
FROM cc JOIN ct ON ct.email_hash = cc.email_hash"""


def curated_revenue_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue on raw tables against revenue reachable through curated customers."""
    shop = Shop(spark, base_dir)
    per_customer = (summed_lines(shop.orders, shop.items, shop.products)
                    .groupBy("customer_id").agg(F.sum("amount").alias("amount")))
    raw_ids = shop.customers.select("customer_id").distinct().withColumn("_raw", F.lit(True))
    hashed = (curated_layer(shop)["shop_customers"].where(F.col("email_hash").isNotNull())
              .select("customer_id").distinct().withColumn("_cur", F.lit(True)))
    flagged = per_customer.join(raw_ids, "customer_id", "left").join(hashed, "customer_id", "left")
    sums = flagged.agg(F.sum(F.when(F.col("_raw"), F.col("amount"))).cast(REVENUE).alias("revenue_raw"),
                       F.sum(F.when(F.col("_cur"), F.col("amount"))).cast(REVENUE).alias("revenue_curated"))
    return sums.withColumn("revenue_gap", (F.col("revenue_raw") - F.col("revenue_curated")).cast("decimal(32,2)"))


REVENUE_RECONCILIATION_SQL = with_ctes(CURRENT_ORDERS, LINES, CURATED_CUSTOMERS) + """
SELECT revenue_raw, revenue_curated, CAST(revenue_raw - revenue_curated AS DECIMAL(32,2)) AS revenue_gap
FROM (SELECT
  CAST(sum(amount) FILTER (WHERE customer_id IN (SELECT customer_id FROM shop_customers)) AS DECIMAL(31,2)) AS revenue_raw,
  CAST(sum(amount) FILTER (WHERE customer_id IN (SELECT customer_id FROM cc WHERE email_hash IS NOT NULL))
       AS DECIMAL(31,2)) AS revenue_curated
FROM lines)"""


def pseudonym_join_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often a support ticket can be joined to a customer on the email pseudonym.

    Per UTC month of opening and channel, over curated tickets with a
    pseudonym: n_tickets; n_joined, tickets whose pseudonym equals some
    curated customer's; n_own_match, tickets whose pseudonym equals their
    own customer's; coverage = n_joined / n_tickets. A typed email that
    differs in case or spacing from the stored one hashes differently, so
    this measures what analysts lose by joining on pseudonyms alone.
    """
    layer = curated_layer(Shop(spark, base_dir))
    return V.pseudonym_join_coverage(layer["shop_customers"], layer["support_tickets"])


PSEUDONYM_JOIN_COVERAGE_SQL = with_ctes(CURATED_CUSTOMERS, CURATED_TICKETS) + """
SELECT CAST(date_trunc('month', ct.opened_at) AS DATE) AS month, ct.channel,
       count(*) AS n_tickets,
       count(*) FILTER (WHERE ct.email_hash IN (SELECT email_hash FROM cc WHERE email_hash IS NOT NULL)) AS n_joined,
       count(*) FILTER (WHERE own.email_hash = ct.email_hash) AS n_own_match,
       CAST(count(*) FILTER (WHERE ct.email_hash IN (SELECT email_hash FROM cc WHERE email_hash IS NOT NULL))
            AS DOUBLE) / count(*) AS coverage
FROM ct LEFT JOIN cc own ON own.customer_id = ct.customer_id
WHERE ct.email_hash IS NOT NULL
GROUP BY 1, 2"""


def rainbow_table_attack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Guess published emails by the plain digests of known ones, with the salts and as if there were none."""
    shop = Shop(spark, base_dir)
    salted = M.curated_customers(shop.customers, shop.salts)
    unsalted_hashes = (distinct_customers(shop.customers).join(shop.salts, "customer_id", "left_semi")
                       .select("customer_id", F.sha2("email", 256).alias("email_hash")))
    return V.guessed_pseudonyms({"salted": salted, "unsalted": unsalted_hashes}, [shop.feed.select("email"), shop.tickets.select("email")])


GUESSED_PSEUDONYMS_SQL = with_ctes(CURATED_CUSTOMERS) + """
, known AS (SELECT email AS e FROM signup_feed WHERE email IS NOT NULL UNION SELECT email FROM support_tickets WHERE email IS NOT NULL)
, guesses AS (SELECT sha256(e) AS h FROM known UNION SELECT sha256(trim(e, ' ')) FROM known
              UNION SELECT sha256(translate(trim(e, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) FROM known)
, layers AS (SELECT 'salted' AS layer, email_hash AS h FROM cc
             UNION ALL SELECT 'unsalted', sha256(email) FROM (SELECT DISTINCT * FROM shop_customers)
             WHERE customer_id IN (SELECT customer_id FROM salt_keys))
SELECT l.layer, count(h) AS n_customers, count(*) FILTER (WHERE h IN (SELECT h FROM guesses)) AS n_guessed
FROM (VALUES ('salted'), ('unsalted')) AS l(layer) LEFT JOIN layers USING (layer) GROUP BY 1"""
