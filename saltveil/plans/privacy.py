"""Privacy jobs: k-anonymity, date generalisation, embedded personal data, identity clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.operators import masking as M
from saltveil.operators import privacy as P
from saltveil.operators.common import union_all
from saltveil.operators.embedded import customers_in_texts
from saltveil.operators.identity import identity_clusters
from saltveil.operators.orders import current_orders
from saltveil.plans.sql_common import CURATED_CUSTOMERS, CURRENT_ORDERS, LINES, with_ctes
from saltveil.session import work_path
from saltveil.sources.sinks import write_version
from saltveil.sources.tables import Shop


def k_anonymity_report(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """(region, signup_date) groups of published customers smaller than k."""
    shop = Shop(spark, base_dir)
    return P.small_groups(M.curated_customers(shop.customers, shop.salts), ["region", "signup_date"], k)


K_ANONYMITY_SMALL_GROUPS_SQL = with_ctes(CURATED_CUSTOMERS) + """
SELECT region, signup_date, count(*) AS n_customers FROM cc GROUP BY region, signup_date HAVING count(*) < 5"""


def publish_safe_aggregates(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Publish sales figures for readers who may not see rows, as a table of the curated zone."""
    shop = Shop(spark, base_dir)
    return write_version(P.safe_sales(shop.customers, shop.orders, shop.items, shop.products, k),
                         f"{work_path(spark, 'safe_aggregates')}/curated/sales")


SALES_OF_FIVE_CUSTOMERS_OR_MORE_SQL = with_ctes(CURRENT_ORDERS, LINES) + """
SELECT CAST(date_trunc('month', l.order_date) AS DATE) AS month, c.region, l.category, l.status,
       count(DISTINCT l.customer_id) AS n_customers, count(DISTINCT l.order_id) AS n_orders, sum(l.amount) AS revenue
FROM lines l JOIN (SELECT DISTINCT customer_id, region FROM shop_customers) c ON c.customer_id = l.customer_id
GROUP BY ALL HAVING count(DISTINCT l.customer_id) >= 5"""


def generalize_signup_dates(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Per region, the finest date level at which every group holds k customers."""
    shop = Shop(spark, base_dir)
    return P.generalize_dates(M.curated_customers(shop.customers, shop.salts), "region", "signup_date", k)


GENERALIZED_SIGNUP_DATES_SQL = with_ctes(CURATED_CUSTOMERS) + """
, lv AS (
  SELECT cc.customer_id, cc.region, l.lvl,
         CAST(CASE l.lvl WHEN 0 THEN cc.signup_date
                         WHEN 1 THEN date_trunc('week', cc.signup_date)
                         WHEN 2 THEN date_trunc('month', cc.signup_date)
                         WHEN 3 THEN date_trunc('quarter', cc.signup_date)
                         ELSE date_trunc('year', cc.signup_date) END AS DATE) AS bucket
  FROM cc, (SELECT unnest(range(5)) AS lvl) l)
, sz AS (SELECT region, lvl, bucket, count(*) AS size FROM lv GROUP BY ALL)
, ok AS (SELECT region, min(lvl) AS chosen FROM (
           SELECT region, lvl FROM sz GROUP BY region, lvl HAVING min(size) >= 5) GROUP BY region)
SELECT lv.customer_id, lv.region,
       CASE WHEN ok.chosen IS NULL AND sz.size < 5 THEN 'suppressed'
            ELSE ['day', 'week', 'month', 'quarter', 'year'][lv.lvl + 1] END AS level,
       CASE WHEN ok.chosen IS NULL AND sz.size < 5 THEN NULL ELSE lv.bucket END AS signup_bucket
FROM lv
LEFT JOIN ok ON ok.region IS NOT DISTINCT FROM lv.region
JOIN sz ON sz.region IS NOT DISTINCT FROM lv.region AND sz.lvl = lv.lvl AND sz.bucket = lv.bucket
WHERE lv.lvl = coalesce(ok.chosen, 4)"""


def embedded_pii_in_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Emails, phone numbers and known customer emails inside notes and ticket bodies."""
    shop = Shop(spark, base_dir)
    emails = shop.customers.select("email")
    notes = current_orders(shop.orders).select(F.col("order_id").alias("text_id"), F.col("notes").alias("text"))
    bodies = shop.tickets.select(F.col("ticket_id").alias("text_id"), F.col("body").alias("text"))
    return union_all([P.embedded_pii(notes, "shop_orders", "notes", emails),
                      P.embedded_pii(bodies, "support_tickets", "body", emails)])


EMBEDDED_PII_IN_TEXT_SQL = with_ctes(CURRENT_ORDERS) + f"""
, texts AS (SELECT 'shop_orders' AS t, 'notes' AS c, notes AS x FROM cur
            UNION ALL SELECT 'support_tickets', 'body', body FROM support_tickets)
, em AS (SELECT DISTINCT lower(trim(email)) AS e FROM shop_customers WHERE email IS NOT NULL)
, hits AS (SELECT t, c, x, EXISTS (SELECT 1 FROM em WHERE contains(lower(texts.x), em.e)) AS known
           FROM texts WHERE x IS NOT NULL)
SELECT t AS table_name, c AS column_name, count(*) AS n_texts,
       count(*) FILTER (WHERE regexp_matches(x, '{P.EMAIL_PATTERN}')) AS n_with_email,
       count(*) FILTER (WHERE regexp_matches(x, '{P.PHONE_PATTERN}')) AS n_with_phone,
       count(*) FILTER (WHERE known) AS n_with_customer_email
FROM hits GROUP BY 1, 2"""


def customers_named_in_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose name, email or phone stands in order notes or ticket bodies, whoever wrote them."""
    shop = Shop(spark, base_dir)
    return customers_in_texts(shop.customers, {
        "orders": shop.orders.select(F.col("order_id").alias("text_id"), F.col("notes").alias("text")),
        "tickets": shop.tickets.select(F.col("ticket_id").alias("text_id"), F.col("body").alias("text"))})


CUSTOMERS_NAMED_IN_TEXTS_SQL = r"""
WITH texts AS (
  SELECT 'orders' AS source, order_id AS id, notes AS t FROM shop_orders UNION
  SELECT 'tickets', ticket_id, body FROM support_tickets),
folded AS (
  SELECT source, id, translate(t, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS low,
         regexp_replace(t, '[ ().-]', '', 'g') AS packed FROM texts WHERE t IS NOT NULL),
vals AS (
  SELECT customer_id, 'name' AS value_type, translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS v
  FROM shop_customers UNION
  SELECT customer_id, 'email', translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FROM shop_customers UNION
  SELECT customer_id, 'phone', right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) FROM shop_customers
  WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10),
hits AS (
  SELECT value_type = 'phone' AS is_phone, v, source, id FROM (SELECT DISTINCT value_type, v FROM vals WHERE v <> '') d
  JOIN folded ON contains(CASE WHEN value_type = 'phone' THEN packed ELSE low END, v)),
counts AS (
  SELECT is_phone, v, count(DISTINCT id) FILTER (WHERE source = 'orders') AS n_orders,
         count(DISTINCT id) FILTER (WHERE source = 'tickets') AS n_tickets FROM hits GROUP BY ALL)
SELECT customer_id, value_type, n_orders, n_tickets FROM vals JOIN counts c ON c.v = vals.v AND c.is_phone = (value_type = 'phone')"""


def customer_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer ids grouped into people or households through shared emails and phones."""
    shop = Shop(spark, base_dir)
    return identity_clusters(shop.customers, shop.tickets)
