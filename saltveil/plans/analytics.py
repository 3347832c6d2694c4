"""Order analytics jobs over a folder of shop tables.

Each job takes a Spark session and the folder holding the tables and
returns a lazy DataFrame. The SQL constants beside them state the same
results for DuckDB; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.operators import analytics as A
from saltveil.operators import masking as M
from saltveil.operators import orders as O
from saltveil.operators.activity import rolling_customers, write_daily_customers
from saltveil.operators.ranking import preview
from saltveil.plans.sql_common import CURATED_CUSTOMERS, CURATED_TICKETS, CURRENT_ORDERS, LINES, VALUED, with_ctes
from saltveil.session import work_path
from saltveil.sources.tables import Shop


def _lines(shop: Shop) -> DataFrame:
    return O.order_lines(shop.orders, shop.items, shop.products)


def _summed(shop: Shop, *by: str) -> DataFrame:
    return O.summed_lines(shop.orders, shop.items, shop.products, *by)


def _valued(shop: Shop) -> DataFrame:
    return O.orders_with_value(shop.orders, shop.items, shop.products)


def _curated_customers(shop: Shop) -> DataFrame:
    return M.curated_customers(shop.customers, shop.salts)


def count_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders visible to an analyst: distinct order ids."""
    return A.count_orders(Shop(spark, base_dir).orders)


COUNT_ORDERS_SQL = "SELECT count(DISTINCT order_id) AS orders_visible FROM shop_orders"


def revenue_all_vs_completed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of all current orders and of completed ones, in one pass."""
    return A.revenue_all_vs_completed(_summed(Shop(spark, base_dir)))


REVENUE_ALL_VS_COMPLETED_SQL = with_ctes(CURRENT_ORDERS, LINES) + """
SELECT CAST(sum(amount) AS DECIMAL(31,2)) AS revenue_all,
       CAST(sum(amount) FILTER (WHERE status = 'completed') AS DECIMAL(31,2)) AS revenue_completed
FROM lines"""


def monthly_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count and order value per calendar month."""
    return A.monthly_orders(_valued(Shop(spark, base_dir)))


MONTHLY_ORDERS_SQL = with_ctes(CURRENT_ORDERS, LINES, VALUED) + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS n_orders,
       CAST(sum(order_value) AS DECIMAL(31,2)) AS order_value
FROM valued GROUP BY 1"""


def orders_in_month(spark: SparkSession, base_dir: str, month: str = "2025-05-01",
                    statuses=None) -> DataFrame:
    """Orders placed in one month and their total value."""
    shop = Shop(spark, base_dir)
    return A.orders_in_month(shop.orders, shop.items, shop.products, month, statuses)


ORDERS_IN_MAY_2025_SQL = with_ctes(CURRENT_ORDERS, LINES, VALUED) + """
SELECT count(*) AS n_orders, CAST(sum(order_value) AS DECIMAL(31,2)) AS order_value
FROM valued WHERE order_date >= DATE '2025-05-01' AND order_date < DATE '2025-06-01'"""


def category_revenue(spark: SparkSession, base_dir: str, statuses=("completed",)) -> DataFrame:
    """Revenue per product category from completed orders, highest first."""
    rev = A.category_revenue(_summed(Shop(spark, base_dir), "category"), statuses)
    return rev.orderBy(F.col("revenue").desc_nulls_last(), "category")


COMPLETED_REVENUE_PER_CATEGORY_SQL = with_ctes(CURRENT_ORDERS, LINES) + """
SELECT category, CAST(sum(amount) AS DECIMAL(31,2)) AS revenue
FROM lines WHERE status = 'completed' GROUP BY category"""


def top_category_completed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The category with the most completed revenue."""
    return A.top_category(A.category_revenue(_summed(Shop(spark, base_dir), "category")))


TOP_COMPLETED_CATEGORY_SQL = with_ctes(CURRENT_ORDERS, LINES) + """
SELECT category, CAST(sum(amount) AS DECIMAL(31,2)) AS revenue
FROM lines WHERE status = 'completed' GROUP BY category
HAVING sum(amount) IS NOT NULL
ORDER BY revenue DESC, category ASC LIMIT 1"""


def revenue_by_pseudonym(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue per email pseudonym, on curated tables only."""
    shop = Shop(spark, base_dir)
    return A.revenue_by_pseudonym(_curated_customers(shop), _valued(shop))


REVENUE_PER_PSEUDONYM_SQL = with_ctes(CURRENT_ORDERS, LINES, VALUED, CURATED_CUSTOMERS) + """
SELECT cc.email_hash, count(*) AS n_orders, CAST(sum(v.order_value) AS DECIMAL(31,2)) AS revenue
FROM valued v JOIN cc ON cc.customer_id = v.customer_id
WHERE cc.email_hash IS NOT NULL GROUP BY cc.email_hash"""


def top_pseudonyms_by_revenue(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Top customers by revenue, identified only by their email pseudonym."""
    shop = Shop(spark, base_dir)
    return A.top_pseudonyms_by_revenue(_curated_customers(shop), _valued(shop), k)


TOP_FIVE_PSEUDONYMS_BY_REVENUE_SQL = with_ctes(CURRENT_ORDERS, LINES, VALUED, CURATED_CUSTOMERS) + """
SELECT cc.email_hash, CAST(sum(v.order_value) AS DECIMAL(31,2)) AS revenue
FROM valued v JOIN cc ON cc.customer_id = v.customer_id
WHERE cc.email_hash IS NOT NULL GROUP BY cc.email_hash
ORDER BY revenue DESC NULLS LAST, cc.email_hash LIMIT 5"""


def signup_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, orders and revenue by signup month and order month."""
    shop = Shop(spark, base_dir)
    return A.signup_cohorts(_curated_customers(shop), _valued(shop))


SIGNUP_COHORTS_SQL = with_ctes(CURRENT_ORDERS, LINES, VALUED, CURATED_CUSTOMERS) + """
SELECT CAST(date_trunc('month', cc.signup_date) AS DATE) AS cohort_month,
       CAST(date_trunc('month', v.order_date) AS DATE) AS order_month,
       count(DISTINCT v.customer_id) AS n_customers, count(*) AS n_orders,
       CAST(sum(v.order_value) AS DECIMAL(31,2)) AS revenue
FROM valued v JOIN cc ON cc.customer_id = v.customer_id GROUP BY 1, 2"""


def top_customers_by_orders(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Top names by number of current orders; namesakes merge."""
    shop = Shop(spark, base_dir)
    return A.top_customers_by_orders(shop.customers, shop.orders, k)


TOP_FIVE_NAMES_BY_ORDERS_SQL = with_ctes(CURRENT_ORDERS) + """
SELECT c.name, count(*) AS orders
FROM cur o JOIN (SELECT DISTINCT customer_id, name FROM shop_customers) c ON c.customer_id = o.customer_id
GROUP BY c.name ORDER BY orders DESC, c.name LIMIT 5"""


def top_customers_by_revenue(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Top names by revenue, refunds included; namesakes merge."""
    shop = Shop(spark, base_dir)
    valued = O.orders_with_value(shop.orders, shop.items, shop.products, lines_only=True)
    return A.top_customers_by_revenue(shop.customers, valued, k)


TOP_FIVE_NAMES_BY_REVENUE_SQL = with_ctes(CURRENT_ORDERS, LINES, VALUED) + """
SELECT c.name, CAST(sum(v.order_value) AS DECIMAL(31,2)) AS revenue
FROM valued v JOIN (SELECT DISTINCT customer_id, name FROM shop_customers) c ON c.customer_id = v.customer_id
WHERE v.order_id IN (SELECT order_id FROM lines)
GROUP BY c.name ORDER BY revenue DESC NULLS LAST, c.name LIMIT 5"""


def orders_in_period(spark: SparkSession, base_dir: str, statuses=("completed",),
                     start: str = "2025-01-01", end: str = "2025-07-01") -> DataFrame:
    """Current orders with a listed status in the half-open date range."""
    return O.current_orders_where(Shop(spark, base_dir).orders, O.order_condition(statuses, start, end))


COMPLETED_ORDERS_FIRST_HALF_2025_SQL = with_ctes(CURRENT_ORDERS) + """
SELECT order_id, customer_id, order_date, status, notes, timezone('UTC', received_at) AS received_at FROM cur
WHERE status IN ('completed') AND order_date >= DATE '2025-01-01' AND order_date < DATE '2025-07-01'"""


def customer_order_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per current order with its (existing) customer."""
    shop = Shop(spark, base_dir)
    return O.customer_orders(shop.customers, shop.orders)


CUSTOMER_ORDER_ROWS_SQL = with_ctes(CURRENT_ORDERS) + """
SELECT o.order_id, o.customer_id, c.name, c.region, o.order_date, o.status
FROM cur o JOIN (SELECT DISTINCT customer_id, name, region FROM shop_customers) c
  ON c.customer_id = o.customer_id"""


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per priced line of a current order."""
    return _lines(Shop(spark, base_dir))


ORDER_LINES_SQL = with_ctes(CURRENT_ORDERS, LINES) + "SELECT * FROM lines"


def preview_rows(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first rows of curated customers by customer_id; never raw values."""
    return preview(_curated_customers(Shop(spark, base_dir)), n, F.col("customer_id").asc())


PREVIEW_TEN_CURATED_CUSTOMERS_SQL = with_ctes(CURATED_CUSTOMERS) + """
SELECT customer_id, region, signup_date, email_hash FROM cc ORDER BY customer_id LIMIT 10"""


def customer_lifetime_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per curated customer with orders: counts, revenue, first and last order."""
    shop = Shop(spark, base_dir)
    return A.customer_lifetime_summary(_curated_customers(shop), _valued(shop))


CUSTOMER_LIFETIME_SUMMARY_SQL = with_ctes(CURRENT_ORDERS, LINES, VALUED, CURATED_CUSTOMERS) + """
SELECT cc.customer_id, cc.email_hash, count(*) AS n_orders,
       count(*) FILTER (WHERE v.status = 'completed') AS n_completed,
       CAST(sum(v.order_value) AS DECIMAL(31,2)) AS revenue,
       min(v.order_date) AS first_order_date, max(v.order_date) AS last_order_date
FROM valued v JOIN cc ON cc.customer_id = v.customer_id GROUP BY cc.customer_id, cc.email_hash"""


def monthly_revenue_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed revenue per published region and order month."""
    shop = Shop(spark, base_dir)
    return A.monthly_revenue_by_region(_curated_customers(shop), _summed(shop))


MONTHLY_COMPLETED_REVENUE_BY_REGION_SQL = with_ctes(CURRENT_ORDERS, LINES, CURATED_CUSTOMERS) + """
SELECT cc.region, CAST(date_trunc('month', l.order_date) AS DATE) AS month,
       CAST(sum(l.amount) AS DECIMAL(31,2)) AS revenue
FROM lines l JOIN cc ON cc.customer_id = l.customer_id
WHERE l.status = 'completed' GROUP BY 1, 2"""


def refund_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each category's revenue that was refunded."""
    return A.refund_rate_by_category(_summed(Shop(spark, base_dir), "category"))


REFUND_SHARE_PER_CATEGORY_SQL = with_ctes(CURRENT_ORDERS, LINES) + """
SELECT category, n_lines, revenue_all, revenue_refunded,
       CASE WHEN revenue_all IS NULL OR revenue_all = 0 THEN NULL
            WHEN revenue_refunded IS NULL THEN 0.0
            ELSE CAST(revenue_refunded AS DOUBLE) / CAST(revenue_all AS DOUBLE) END AS refund_share
FROM (SELECT category, count(*) AS n_lines, CAST(sum(amount) AS DECIMAL(31,2)) AS revenue_all,
             CAST(sum(amount) FILTER (WHERE status = 'refunded') AS DECIMAL(31,2)) AS revenue_refunded
      FROM lines GROUP BY category)"""


def product_sales_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products ranked by completed revenue, with units sold."""
    return A.product_sales_ranking(_summed(Shop(spark, base_dir), "product_id", "product_name"))


PRODUCT_SALES_RANKING_SQL = with_ctes(CURRENT_ORDERS, LINES) + """
SELECT product_id, name, units, revenue,
       CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS sales_rank
FROM (SELECT product_id, product_name AS name, CAST(sum(quantity) AS BIGINT) AS units,
             CAST(sum(amount) AS DECIMAL(31,2)) AS revenue
      FROM lines WHERE status = 'completed' GROUP BY product_id, product_name)"""


def ticket_volume_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets per UTC month and channel, with distinct customers and guests."""
    return A.ticket_volume_by_channel(Shop(spark, base_dir).tickets)


TICKET_VOLUME_BY_MONTH_AND_CHANNEL_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', opened_at)) AS DATE) AS month, channel,
       count(*) AS n_tickets, count(DISTINCT customer_id) AS n_customers,
       count(*) FILTER (WHERE customer_id IS NULL) AS n_guest
FROM support_tickets GROUP BY 1, 2"""


def customer_activity_by_pseudonym(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, revenue and tickets per email pseudonym, joined on the hash."""
    shop = Shop(spark, base_dir)
    tickets = M.curated_tickets(shop.tickets, shop.salts, M.rules_for(shop.policies, "support_tickets"))
    return A.customer_activity_by_pseudonym(_curated_customers(shop), tickets, _valued(shop))


ACTIVITY_PER_PSEUDONYM_SQL = with_ctes(CURRENT_ORDERS, LINES, VALUED, CURATED_CUSTOMERS, CURATED_TICKETS) + """
SELECT h.email_hash, coalesce(o.n_orders, 0) AS n_orders, o.revenue, coalesce(t.n_tickets, 0) AS n_tickets
FROM (SELECT DISTINCT email_hash FROM cc WHERE email_hash IS NOT NULL) h
LEFT JOIN (SELECT cc.email_hash, count(*) AS n_orders, CAST(sum(v.order_value) AS DECIMAL(31,2)) AS revenue
           FROM valued v JOIN cc ON cc.customer_id = v.customer_id GROUP BY cc.email_hash) o
  ON o.email_hash = h.email_hash
LEFT JOIN (SELECT email_hash, count(*) AS n_tickets FROM ct WHERE email_hash IS NOT NULL GROUP BY email_hash) t
  ON t.email_hash = h.email_hash"""


def approx_distinct_buyers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct buyers per order month (HyperLogLog++)."""
    return A.approx_distinct_buyers_by_month(Shop(spark, base_dir).orders)


def approx_order_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of order value per month."""
    return A.approx_order_value_quantiles(_valued(Shop(spark, base_dir)))


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each signup-month cohort of published customers ordering N months later."""
    shop = Shop(spark, base_dir)
    return A.cohort_retention(_curated_customers(shop), _valued(shop))


COHORT_RETENTION_SQL = with_ctes(CURRENT_ORDERS, CURATED_CUSTOMERS) + """
, cust AS (SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month FROM cc)
, sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cust GROUP BY 1)
, active AS (
  SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, CAST(date_trunc('month', o.order_date) AS DATE))
                              AS INTEGER) AS months_since,
         count(DISTINCT o.customer_id) AS n_active
  FROM cur o JOIN cust c ON c.customer_id = o.customer_id GROUP BY 1, 2)
SELECT a.cohort_month, a.months_since, a.n_active, s.cohort_size,
       CAST(a.n_active AS DOUBLE) / s.cohort_size AS retention
FROM active a JOIN sizes s ON s.cohort_month = a.cohort_month"""


def ticket_resolution_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long support tickets take to be resolved, without reading what customers wrote."""
    shop = Shop(spark, base_dir)
    return A.ticket_resolution_times(shop.tickets, shop.table("ticket_changes"))


TICKET_RESOLUTION_TIMES_SQL = """
WITH last AS (SELECT * FROM ticket_changes
              QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC) = 1),
timed AS (SELECT date_trunc('month', t.opened_at)::DATE AS month, t.channel,
                 (epoch_us(l.changed_at) - epoch_us(t.opened_at)) / 3.6e9 AS hours
          FROM support_tickets t LEFT JOIN last l ON l.ticket_id = t.ticket_id AND lower(trim(l.status)) = 'closed')
SELECT month, channel, count(*) AS n_tickets, count(hours) AS n_resolved,
       avg(hours) AS mean_hours, median(hours) AS median_hours
FROM timed GROUP BY 1, 2"""


def active_customers_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customers with an order in the day, week and 30 days up to each date, from stored summaries."""
    path = f"{work_path(spark, 'active_customers')}/daily_customers"
    return rolling_customers(write_daily_customers(Shop(spark, base_dir).orders, path))


ACTIVE_CUSTOMERS_BY_DAY_SQL = with_ctes(CURRENT_ORDERS) + """
, active AS (SELECT DISTINCT order_date, customer_id FROM cur)
, days AS (SELECT DISTINCT order_date AS day FROM cur)
SELECT day, count(DISTINCT customer_id) FILTER (WHERE order_date = day) AS customers_1d,
       count(DISTINCT customer_id) FILTER (WHERE order_date > day - 7) AS customers_7d, count(DISTINCT customer_id) AS customers_30d
FROM days JOIN active ON order_date BETWEEN day - 29 AND day GROUP BY day"""
