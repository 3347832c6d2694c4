"""Distinct customers of any period, from one stored summary per day.

A summary holds a bit for each customer id, in rows of 32,768 ids. The bits of several days
merge without counting anybody twice, so no period needs the orders again. Ids should come
from a sequence: far scattered ids fill many rows with few bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.operators.orders import current_orders

SUMMARY = "bucket long, customers binary, day date"


def write_daily_customers(orders: DataFrame, path: str) -> DataFrame:
    """Store who has a current order on each date; NULL is nobody, but its date stays known."""
    days = (current_orders(orders).groupBy(F.col("order_date").alias("day"), F.bitmap_bucket_number("customer_id").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("customer_id")).alias("customers")))
    days.select("bucket", "customers", "day").repartitionByRange("day", "bucket").write.parquet(path)
    return read_daily_customers(orders.sparkSession, path)


def read_daily_customers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(path)


def customers_between(summary: DataFrame, start, end) -> DataFrame:
    """One row, n_customers: distinct customers active from ``start`` to ``end``, both included."""
    merged = (summary.where(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
              .groupBy("bucket").agg(F.bitmap_or_agg("customers").alias("customers")))
    return merged.agg(F.coalesce(F.sum(F.bitmap_count("customers")), F.lit(0)).alias("n_customers"))


def rolling_customers(summary: DataFrame, periods=(1, 7, 30)) -> DataFrame:
    """For each day, distinct customers of the calendar days that end with it: customers_<n>d per period.

    Each summary goes to the days whose periods it belongs to, where its bits are merged.
    """
    ends = summary.select("day").distinct()
    spread = summary.select("bucket", "customers", F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("ago"),
                            F.date_add("day", F.col("ago")).alias("day"))
    merged = (spread.join(ends, "day", "left_semi").groupBy("day", "bucket")
              .agg(*[F.bitmap_or_agg(F.when(F.col("ago") < n, F.col("customers"))).alias(f"_{n}") for n in periods]))
    return merged.groupBy("day").agg(*[F.coalesce(F.sum(F.bitmap_count(f"_{n}")), F.lit(0)).cast("bigint").alias(f"customers_{n}d") for n in periods])
