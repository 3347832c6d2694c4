"""Completed revenue per month and category, kept current while orders arrive and change.

A new version of an order takes the amounts of the last one out and puts its own in. Each
micro-batch stores only these differences, so the totals are current after every batch and
no earlier order is summed again. All tables lie below one folder, together with the
stream's checkpoint:

- ``amounts``: what each order spends per category, summed once from the order lines;
- ``orders``: the versions that counted, by batch;
- ``changes``: what each batch added to the totals.

Tables are split by ranges of order ids. Orders that arrive together have close ids, so a
batch reads few parts. Everything a batch writes follows from what earlier batches wrote:
if it runs again after a stop, it writes the same rows, of which readers take one copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saltveil.functions import month_start
from saltveil.operators.orders import latest_per_key, priced_lines
from saltveil.sources.sinks import GEN, current_version, promote, new_version, read_or_empty
from saltveil.streaming.orders import order_stream

#: Order ids in a part of the stored tables.
PART_IDS = 1_000_000

ORDERS_SCHEMA = f"order_id long, month date, completed boolean, received_at timestamp, {GEN} long, part long"
CHANGES_SCHEMA = f"month date, category string, n_orders long, n_amounts long, revenue decimal(31,2), {GEN} long"
AMOUNTS_SCHEMA = "order_id long, category string, amount decimal(31,2), part long"


def order_part() -> Column:
    """The part of the stored tables that an order_id belongs to."""
    return F.floor(F.col("order_id") / PART_IDS)


def append_parts(df: DataFrame, path: str, batch_id: int, part: str) -> None:
    """Append a batch's rows to a table split by ``part``.

    The rows of a part meet in one task first. Else every task would write a file for every part.
    """
    df.repartition(part).withColumn(GEN, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(part).parquet(path)


def _amounts(spark: SparkSession, items: DataFrame, products: DataFrame, root: str) -> str:
    """The stored amounts of all orders; written when the stream first starts."""
    stored = current_version(spark, root)
    if stored is None:
        stored = new_version(root)
        (priced_lines(items, products).groupBy("order_id", "category").agg(F.sum("amount").cast("decimal(31,2)").alias("amount"))
         .withColumn("part", order_part()).repartition("part", F.pmod("order_id", F.lit(8))).write.partitionBy("part").parquet(stored))
        promote(spark, root, stored)
    return stored


def _changes(new: DataFrame, old: DataFrame, amounts: DataFrame) -> DataFrame:
    """What newer versions of orders change in the totals, per month and category."""
    pairs = new.join(old.select("order_id", F.struct("month", "completed", "received_at").alias("old")), "order_id", "left")
    newer = pairs.where(F.col("old").isNull() | (F.col("received_at") > F.col("old.received_at")))
    signs = newer.select("order_id", F.inline(F.array(
        F.struct(F.when(F.col("old.completed"), -1).alias("sign"), F.col("old.month").alias("month")),
        F.struct(F.when(F.col("completed"), 1).alias("sign"), F.col("month"))))).where(F.col("sign").isNotNull())
    return (signs.join(amounts, "order_id").groupBy("month", "category")
            .agg(F.sum("sign").alias("n_orders"), F.sum(F.when(F.col("amount").isNotNull(), F.col("sign"))).alias("n_amounts"),
                 F.sum(F.when(F.col("sign") > 0, F.col("amount")).otherwise(-F.col("amount"))).cast("decimal(31,2)").alias("revenue")))


def start_category_revenue(spark: SparkSession, source_dir: str, items: DataFrame, products: DataFrame, path: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the totals below ``path`` current as order rows arrive in ``source_dir``.

    An order's row with the latest ``received_at`` counts, in whatever order rows arrive. Lines
    and products are read when the stream first starts. Start again with the same ``path`` to go on.
    """
    amounts_path = _amounts(spark, items, products, f"{path}/amounts")

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = latest_per_key(batch.select("order_id", month_start("order_date").alias("month"),
                                          F.coalesce(F.col("status") == "completed", F.lit(False)).alias("completed"), "received_at"),
                             "order_id", F.col("received_at").desc()).withColumn("part", order_part()).persist()
        parts = [r.part for r in new.select("part").distinct().collect()]
        in_parts = F.col("part").isin(parts)
        before = read_or_empty(spark, f"{path}/orders", ORDERS_SCHEMA).where(in_parts & (F.col(GEN) < batch_id))
        amounts = read_or_empty(spark, amounts_path, AMOUNTS_SCHEMA).where(in_parts).select("order_id", "category", "amount")
        changes = _changes(new, latest_per_key(before, "order_id", F.col("received_at").desc()), amounts)
        changes.withColumn(GEN, F.lit(batch_id).cast("long")).coalesce(1).write.mode("append").parquet(f"{path}/changes")
        append_parts(new, f"{path}/orders", batch_id, "part")
        new.unpersist()

    writer = (order_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(merge)
              .option("checkpointLocation", f"{path}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_category_revenue(spark: SparkSession, path: str) -> DataFrame:
    """month, category, n_orders and revenue of the orders read so far; a group without orders has no row."""
    changes = read_or_empty(spark, f"{path}/changes", CHANGES_SCHEMA).dropDuplicates([GEN, "month", "category"])
    totals = changes.groupBy("month", "category").agg(*[F.sum(c).alias(c) for c in ("n_orders", "n_amounts", "revenue")])
    return totals.where(F.col("n_orders") > 0).select(
        "month", "category", "n_orders", F.when(F.col("n_amounts") > 0, F.col("revenue")).cast("decimal(31,2)").alias("revenue"))
