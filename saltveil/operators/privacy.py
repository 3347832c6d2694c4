"""Privacy measurements: k-anonymity of published columns, date generalisation,
and personal data embedded in free text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.operators.embedded import values_in_texts
from saltveil.operators.orders import distinct_customers, summed_lines

# Patterns of an email address and of a phone number inside free text.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
PHONE_PATTERN = r"\+?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}"

# Generalisation levels for dates, finest first.
DATE_LEVELS = ("day", "week", "month", "quarter", "year")

def small_groups(df: DataFrame, keys, k: int) -> DataFrame:
    """Groups of ``keys`` holding fewer than ``k`` rows, with their size."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_customers"))
            .where(F.col("n_customers") < k))


def safe_sales(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """n_customers, n_orders and revenue per month, region, category and status, without small groups.

    Groups of fewer than ``k`` customers are left out, and there are no totals, from which a
    withheld figure could be found by subtraction. Counted are lines whose current order,
    product and customer exist. Sales are summed per customer first, which leaves few rows of
    any customer to join and makes each row of a group one customer.
    """
    own = (summed_lines(orders, items, products, "category")
           .groupBy("customer_id", F.trunc("order_date", "month").alias("month"), "category", "status")
           .agg(F.count("*").alias("n_orders"), F.sum("amount").alias("revenue")))
    return (own.join(distinct_customers(customers, "customer_id", "region"), "customer_id")
            .groupBy("month", "region", "category", "status")
            .agg(F.count("*").alias("n_customers"), F.sum("n_orders").alias("n_orders"),
                 F.sum("revenue").cast("decimal(31,2)").alias("revenue"))
            .where(F.col("n_customers") >= k))


def _bucket(level: str, d):
    if level == "day":
        return d
    if level == "week":
        return F.date_trunc("week", d).cast("date")
    return F.trunc(d, level)


def generalize_dates(df: DataFrame, group_col: str, date_col: str, k: int,
                     id_col: str = "customer_id") -> DataFrame:
    """Per group, coarsen dates to the finest level where every (group, bucket)
    holds at least ``k`` rows; if even a year fails, rows of small year
    buckets are suppressed.

    Levels are chosen from the counts per group and day, which are few; each
    row then gets its one bucket. The chosen level and the small years of a
    group travel with it as one row.
    """
    levels = F.array(*[F.struct(F.lit(i).alias("lvl"), _bucket(name, F.col(date_col)).alias("bucket"))
                       for i, name in enumerate(DATE_LEVELS)])
    days = df.groupBy(group_col, date_col).agg(F.count("*").alias("n"))
    sizes = days.select(group_col, "n", F.inline(levels)).groupBy(group_col, "lvl", "bucket").agg(F.sum("n").alias("size"))
    year = len(DATE_LEVELS) - 1
    per_level = sizes.groupBy(group_col, "lvl").agg(
        F.min("size").alias("smallest"), F.collect_set(F.when(F.col("size") < k, F.struct("bucket"))).alias("small"))
    chosen = (per_level.groupBy(F.col(group_col).alias("_g"))
              .agg(F.min(F.when(F.col("smallest") >= k, F.col("lvl"))).alias("chosen"),
                   F.max_by("small", "lvl").alias("small_years")))
    rows = (df.select(id_col, group_col, date_col)
            .join(chosen, F.col(group_col).eqNullSafe(F.col("_g")))
            .withColumn("lvl", F.coalesce("chosen", F.lit(year))))
    bucket = F.element_at(levels, F.col("lvl") + 1)["bucket"]
    suppressed = F.col("chosen").isNull() & F.array_contains("small_years", F.struct(bucket.alias("bucket")))
    level_name = F.element_at(F.array(*[F.lit(n) for n in DATE_LEVELS]), F.col("lvl") + 1)
    return rows.select(id_col, group_col,
                       F.when(suppressed, F.lit("suppressed")).otherwise(level_name).alias("level"),
                       F.when(suppressed, F.lit(None).cast("date")).otherwise(bucket).alias("signup_bucket"))


def texts_containing(texts: DataFrame, emails: DataFrame) -> DataFrame:
    """Ids of texts that contain, case-insensitively, one of the emails without its outer spaces.

    ``texts`` has columns ``text_id`` and ``text``; ``emails`` one column.
    """
    known = emails.select(F.lower(F.trim(F.col(emails.columns[0]))).alias("email"))
    low = texts.select("text_id", F.lower("text").alias("text")).where(F.col("text").isNotNull())
    if not known.where(F.col("email") == "").isEmpty():
        # The empty string is contained in every text.
        return low.select("text_id").distinct()
    return values_in_texts(low, known).select("text_id").distinct()


def embedded_pii(texts: DataFrame, table_name: str, column_name: str, customer_emails: DataFrame) -> DataFrame:
    """Counts of texts holding an email, a phone number, or a known customer email.

    ``texts`` has columns ``text_id`` and ``text``.
    """
    filled = texts.where(F.col("text").isNotNull())
    base = filled.agg(F.count(F.lit(1)).alias("n_texts"),
                      F.count_if(F.col("text").rlike(EMAIL_PATTERN)).alias("n_with_email"),
                      F.count_if(F.col("text").rlike(PHONE_PATTERN)).alias("n_with_phone"))
    known = texts_containing(filled, customer_emails).agg(F.count(F.lit(1)).alias("n_with_customer_email"))
    return (base.unionByName(known, allowMissingColumns=True)
            .agg(*[F.max(c).cast("bigint").alias(c) for c in
                   ("n_texts", "n_with_email", "n_with_phone", "n_with_customer_email")])
            .select(F.lit(table_name).alias("table_name"), F.lit(column_name).alias("column_name"),
                    "n_texts", "n_with_email", "n_with_phone",
                    F.coalesce("n_with_customer_email", F.lit(0)).cast("bigint").alias("n_with_customer_email")))
