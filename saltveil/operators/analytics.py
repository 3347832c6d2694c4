"""Order analytics: counts, revenue, months, categories, cohorts, rankings.

Conventions shared by every revenue figure: an order counts in its current
state; a line's amount is quantity * unit_price, exact, and every line row
counts as given; a line needs its order and its product; sums ignore NULL
amounts and a sum over nothing is NULL (never coalesced to 0). Status
compares exactly: only 'completed' is completed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.functions import month_start, utc_date
from saltveil.operators.orders import (current_orders, current_orders_where, distinct_customers, latest_per_key,
                                       order_values)
from saltveil.operators.ranking import assign_consecutive, top_k
from saltveil.session import ensure_checkpoint_dir

REVENUE = "decimal(31,2)"


def orders_per_customer(valued_orders: DataFrame, *extra_keys) -> DataFrame:
    """Current orders summed per customer (and optional extra keys) before any customer join.

    One row per customer reaches the join instead of one per order, so a
    customer holding a large share of all orders costs one row, not a
    skewed join partition; the partial aggregate runs map-side.
    """
    return (valued_orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id", *extra_keys)
            .agg(F.count(F.lit(1)).alias("_orders"), F.sum("order_value").alias("_value")))


def count_orders(orders: DataFrame) -> DataFrame:
    """Distinct order ids: versions and repeated rows of one order count once."""
    return orders.agg(F.count_distinct("order_id").alias("orders_visible"))


def revenue_all_vs_completed(lines: DataFrame) -> DataFrame:
    """A plain and a filtered sum in one pass over the lines."""
    return lines.agg(
        F.sum("amount").cast(REVENUE).alias("revenue_all"),
        F.sum(F.when(F.col("status") == "completed", F.col("amount"))).cast(REVENUE).alias("revenue_completed"))


def monthly_orders(valued_orders: DataFrame) -> DataFrame:
    """Orders and their value per calendar month; orders without lines count."""
    return (valued_orders.groupBy(month_start("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum("order_value").cast(REVENUE).alias("order_value")))


def orders_in_month(orders: DataFrame, items: DataFrame, products: DataFrame, month,
                    statuses=None) -> DataFrame:
    """Orders dated in the month starting at ``month`` (and with a listed status).

    Only orders with a row in the month reach the current-state shuffle, and
    only their lines are priced and summed.
    """
    first = F.trunc(F.lit(month).cast("date"), "month")
    cond = (F.col("order_date") >= first) & (F.col("order_date") < F.add_months(first, 1))
    if statuses is not None:
        cond = cond & F.col("status").isin(list(statuses))
    ensure_checkpoint_dir(orders.sparkSession)
    # Checkpointed, so that Spark can split the lines of an order that holds very many.
    cur = current_orders_where(orders, cond).select("order_id").checkpoint()
    values = order_values(items.join(cur, "order_id", "left_semi"), products)
    return (cur.join(values, "order_id", "left")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum("order_value").cast(REVENUE).alias("order_value")))


def category_revenue(lines: DataFrame, statuses=("completed",)) -> DataFrame:
    """Revenue per category as stored, for lines of orders with the statuses."""
    kept = lines if statuses is None else lines.where(F.col("status").isin(list(statuses)))
    return kept.groupBy("category").agg(F.sum("amount").cast(REVENUE).alias("revenue"))


def top_category(category_rev: DataFrame) -> DataFrame:
    """The category with the most revenue; ties go to the smallest name."""
    return top_k(category_rev.where(F.col("revenue").isNotNull()), 1,
                 F.col("revenue").desc(), F.col("category").asc_nulls_last())


def top_customers_by_orders(customers: DataFrame, orders: DataFrame, k: int = 5,
                            by: str = "name") -> DataFrame:
    """Most orders per ``by`` (namesakes merge by default); all statuses count."""
    cust = distinct_customers(customers, "customer_id", by)
    per_customer = (current_orders(orders).where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders")))
    counts = (per_customer.join(cust, "customer_id", "inner")
              .groupBy(by).agg(F.sum("_orders").cast("bigint").alias("orders")))
    return top_k(counts, k, F.col("orders").desc(), F.col(by).asc_nulls_last())


def top_customers_by_revenue(customers: DataFrame, valued_orders: DataFrame, k: int = 5,
                             by: str = "name") -> DataFrame:
    """Highest revenue per ``by``, refunds included; ties by ``by`` ascending.

    ``valued_orders`` are the orders with a line: a name without any is left
    out, one whose lines have no amount has NULL revenue. Lines are summed per order and orders per customer before the join
    with customers, so the customer join sees one row per customer.
    """
    cust = distinct_customers(customers, "customer_id", by)
    rev = (orders_per_customer(valued_orders)
           .join(cust, "customer_id", "inner")
           .groupBy(by).agg(F.sum("_value").cast(REVENUE).alias("revenue")))
    return top_k(rev, k, F.col("revenue").desc_nulls_last(), F.col(by).asc_nulls_last())


def revenue_by_pseudonym(curated_cust: DataFrame, valued_orders: DataFrame) -> DataFrame:
    """Orders and revenue per non-NULL email pseudonym, from curated tables."""
    cust = curated_cust.where(F.col("email_hash").isNotNull()).select("customer_id", "email_hash")
    return (orders_per_customer(valued_orders)
            .join(cust, "customer_id", "inner")
            .groupBy("email_hash")
            .agg(F.sum("_orders").cast("bigint").alias("n_orders"),
                 F.sum("_value").cast(REVENUE).alias("revenue")))


def top_pseudonyms_by_revenue(curated_cust: DataFrame, valued_orders: DataFrame, k: int = 5) -> DataFrame:
    rev = revenue_by_pseudonym(curated_cust, valued_orders).select("email_hash", "revenue")
    return top_k(rev, k, F.col("revenue").desc_nulls_last(), F.col("email_hash").asc_nulls_last())


def signup_cohorts(curated_cust: DataFrame, valued_orders: DataFrame) -> DataFrame:
    """Customers, orders and revenue by signup month and order month."""
    cust = curated_cust.select("customer_id", month_start("signup_date").alias("cohort_month"))
    per_month = orders_per_customer(valued_orders, month_start("order_date").alias("order_month"))
    # One pre-aggregated row per (customer, order month): counting rows counts distinct customers.
    return (per_month.join(cust, "customer_id", "inner")
            .groupBy("cohort_month", "order_month")
            .agg(F.count(F.lit(1)).alias("n_customers"),
                 F.sum("_orders").cast("bigint").alias("n_orders"),
                 F.sum("_value").cast(REVENUE).alias("revenue")))


def customer_lifetime_summary(curated_cust: DataFrame, valued_orders: DataFrame) -> DataFrame:
    per_customer = (valued_orders.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("n_orders"),
                         F.count_if(F.col("status") == "completed").alias("n_completed"),
                         F.sum("order_value").cast(REVENUE).alias("revenue"),
                         F.min("order_date").alias("first_order_date"),
                         F.max("order_date").alias("last_order_date")))
    return (per_customer.join(curated_cust.select("customer_id", "email_hash"), "customer_id", "inner")
            .select("customer_id", "email_hash", "n_orders", "n_completed", "revenue",
                    "first_order_date", "last_order_date"))


def monthly_revenue_by_region(curated_cust: DataFrame, lines: DataFrame) -> DataFrame:
    """Completed revenue per published region and order month.

    Lines are summed per (customer, month) before the customer join.
    """
    per_cust = (lines.where(F.col("status") == "completed")
                .groupBy("customer_id", month_start("order_date").alias("month"))
                .agg(F.sum("amount").alias("amount")))
    return (per_cust.join(curated_cust.select("customer_id", "region"), "customer_id", "inner")
            .groupBy("region", "month").agg(F.sum("amount").cast(REVENUE).alias("revenue")))


def refund_rate_by_category(summed_lines: DataFrame) -> DataFrame:
    """Lines, revenue and refunded share per category, from lines summed per order and category."""
    agg = summed_lines.groupBy("category").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("amount").cast(REVENUE).alias("revenue_all"),
        F.sum(F.when(F.col("status") == "refunded", F.col("amount"))).cast(REVENUE).alias("revenue_refunded"))
    share = (F.when(F.col("revenue_all").isNull() | (F.col("revenue_all") == 0), F.lit(None))
             .when(F.col("revenue_refunded").isNull(), F.lit(0.0))
             .otherwise(F.col("revenue_refunded").cast("double") / F.col("revenue_all").cast("double")))
    return agg.withColumn("refund_share", share.cast("double"))


def product_sales_ranking(lines: DataFrame) -> DataFrame:
    """Completed revenue and units per product, ranked 1, 2, ... without ties.

    The rank is a distributed consecutive numbering in (revenue desc NULLs
    last, product_id) order, so no single task sees every product.
    """
    per_product = (lines.where(F.col("status") == "completed")
                   .groupBy("product_id", F.col("product_name").alias("name"))
                   .agg(F.sum("quantity").cast("bigint").alias("units"),
                        F.sum("amount").cast(REVENUE).alias("revenue")))
    ranked = assign_consecutive(per_product, [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()],
                                "sales_rank")
    return ranked.select("product_id", "name", "units", "revenue", F.col("sales_rank").cast("int"))


def customer_activity_by_pseudonym(curated_cust: DataFrame, curated_tix: DataFrame,
                                   valued_orders: DataFrame) -> DataFrame:
    """Orders, revenue and tickets per email pseudonym, joined on the hash."""
    hashes = curated_cust.where(F.col("email_hash").isNotNull()).select("customer_id", "email_hash")
    orders_per_hash = (orders_per_customer(valued_orders)
                       .join(hashes, "customer_id", "inner")
                       .groupBy("email_hash")
                       .agg(F.sum("_orders").cast("bigint").alias("n_orders"),
                            F.sum("_value").cast(REVENUE).alias("revenue")))
    tickets_per_hash = (curated_tix.where(F.col("email_hash").isNotNull())
                        .groupBy("email_hash").agg(F.count(F.lit(1)).alias("n_tickets")))
    return (hashes.select("email_hash").distinct()
            .join(orders_per_hash, "email_hash", "left")
            .join(tickets_per_hash, "email_hash", "left")
            .select("email_hash",
                    F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
                    "revenue",
                    F.coalesce("n_tickets", F.lit(0)).cast("bigint").alias("n_tickets")))


def ticket_volume_by_channel(tickets: DataFrame) -> DataFrame:
    return (tickets.groupBy(month_start(utc_date("opened_at")).alias("month"), "channel")
            .agg(F.count(F.lit(1)).alias("n_tickets"),
                 F.count_distinct("customer_id").alias("n_customers"),
                 F.count_if(F.col("customer_id").isNull()).alias("n_guest")))


def approx_distinct_buyers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per order month.

    Sketches merge map-side, so memory per month is fixed however many
    buyers there are. At 1% relative standard deviation, a 5% error is a
    five-sigma event; small counts are near exact (linear counting).
    """
    return (current_orders(orders).where(F.col("customer_id").isNotNull())
            .groupBy(month_start("order_date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("n_buyers")))


def approx_order_value_quantiles(valued_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of order value per month.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most n / accuracy; its sketches merge map-side.
    """
    valued = valued_orders.where(F.col("order_value").isNotNull())
    q = (valued.groupBy(month_start("order_date").alias("month"))
         .agg(F.count(F.lit(1)).alias("n_orders"),
              F.percentile_approx("order_value", [0.5, 0.9, 0.99], accuracy).alias("_q")))
    return q.select("month", "n_orders",
                    F.col("_q")[0].cast(REVENUE).alias("p50"),
                    F.col("_q")[1].cast(REVENUE).alias("p90"),
                    F.col("_q")[2].cast(REVENUE).alias("p99"))



def cohort_retention(curated_cust: DataFrame, valued_orders: DataFrame) -> DataFrame:
    """Share of each signup-month cohort that orders in each later month.

    cohort_size counts the cohort's published customers; n_active those with
    a current order in the month ``months_since`` months after the signup
    month (0 is the signup month itself); retention = n_active / cohort_size.
    Orders are reduced to one row per (customer, order month) before the
    customer join, and cohort sizes come from one aggregate of customers.
    """
    cust = curated_cust.select("customer_id", month_start("signup_date").alias("cohort_month"))
    sizes = cust.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (orders_per_customer(valued_orders, month_start("order_date").alias("order_month"))
              .join(cust, "customer_id", "inner")
              .withColumn("months_since", F.months_between("order_month", "cohort_month").cast("int"))
              .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("n_active")))
    return (active.join(sizes, "cohort_month", "inner")
            .select("cohort_month", "months_since", "n_active", "cohort_size",
                    (F.col("n_active").cast("double") / F.col("cohort_size").cast("double")).alias("retention")))


def ticket_resolution_times(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """Per month and channel: tickets, resolved ones, and the mean and median hours to their closing.

    A ticket is resolved if its latest change is a closing. The median is taken at its
    place in a distributed numbering, so no task holds all times of a channel.
    """
    ensure_checkpoint_dir(tickets.sparkSession)
    last = latest_per_key(changes.select("ticket_id", "status", "changed_at"), "ticket_id", F.col("changed_at").desc())
    closed = last.where(F.lower(F.trim("status")) == "closed").select("ticket_id", "changed_at").checkpoint()
    hours = (F.unix_micros("changed_at") - F.unix_micros("opened_at")) / F.lit(3.6e9)
    timed = (tickets.select("ticket_id", "opened_at", "channel").join(closed, "ticket_id", "left")
             .select("ticket_id", month_start(utc_date("opened_at")).alias("month"), "channel", hours.alias("hours")))
    group = ["month", "channel"]
    counts = timed.groupBy(*group).agg(F.count("*").alias("n_tickets"), F.count("hours").alias("n_resolved"),
                                       F.avg("hours").alias("mean_hours"))
    ranked = assign_consecutive(timed.where(F.col("hours").isNotNull()), [*group, "hours", "ticket_id"], "_n")
    first = ranked.groupBy(*group).agg(F.min("_n").alias("_first"), F.count("*").alias("_size"))
    low, high = (F.col("_first") + F.floor((F.col("_size") - i) / 2) for i in (1, 0))
    median = (ranked.join(F.broadcast(first), group).where((F.col("_n") == low) | (F.col("_n") == high))
              .groupBy(*group).agg(F.avg("hours").alias("median_hours")))
    return counts.join(median, group, "left").select(*group, "n_tickets", "n_resolved", "mean_hours", "median_hours")
