"""The customers with the most orders so far, and how their ranking stood after each day.

An order counts once, for the customer and the UTC date of its earliest row. Each
micro-batch stores what it changes in the number of orders per date and customer, so the
ranking follows from these few numbers and the orders aren't read again. If an earlier row of a
counted order arrives late, its old count is taken back. As in ``saltveil.streaming.revenue``,
everything lies below one folder, and a batch that runs again writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saltveil.functions import utc_date
from saltveil.operators.orders import latest_per_key
from saltveil.sources.sinks import GEN, read_or_empty
from saltveil.streaming.orders import order_stream
from saltveil.streaming.revenue import append_parts, order_part

ORDERS_SCHEMA = f"order_id long, customer_id long, received_at timestamp, {GEN} long, part long"
CHANGES_SCHEMA = f"day date, customer_id long, n_orders long, {GEN} long"


def _changes(batch: DataFrame, first: DataFrame, old: DataFrame) -> DataFrame:
    """day, customer_id, n_orders: orders more or fewer than before; NULL with 0 keeps each date on which rows came."""
    pairs = first.join(old.select("order_id", F.struct("customer_id", "received_at").alias("old")), "order_id", "left")
    earlier = pairs.where(F.col("old").isNull() | (F.col("received_at") < F.col("old.received_at")))
    counts = earlier.select(F.inline(F.array(
        F.struct(utc_date("received_at").alias("day"), F.col("customer_id"), F.lit(1).alias("n")),
        F.struct(utc_date("old.received_at").alias("day"), F.col("old.customer_id").alias("customer_id"), F.lit(-1).alias("n")))))
    counts = counts.where(F.col("customer_id").isNotNull())
    days = batch.select(utc_date("received_at").alias("day"), F.lit(None).cast("long").alias("customer_id"), F.lit(0).alias("n")).distinct()
    return counts.unionByName(days).groupBy("day", "customer_id").agg(F.sum("n").alias("n_orders"))


def start_top_customers(spark: SparkSession, source_dir: str, path: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count orders per date and customer below ``path`` as their rows arrive; start again with the same ``path`` to go on."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        first = (latest_per_key(batch.select("order_id", "customer_id", "received_at"), "order_id", F.col("received_at").asc())
                 .withColumn("part", order_part()).persist())
        parts = [r.part for r in first.select("part").distinct().collect()]
        before = read_or_empty(spark, f"{path}/orders", ORDERS_SCHEMA).where(F.col("part").isin(parts) & (F.col(GEN) < batch_id))
        changes = _changes(batch, first, latest_per_key(before, "order_id", F.col("received_at").asc()))
        changes.withColumn(GEN, F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{path}/changes")
        append_parts(first, f"{path}/orders", batch_id, "part")
        first.unpersist()

    writer = (order_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(merge)
              .option("checkpointLocation", f"{path}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_top_customers(spark: SparkSession, path: str, k: int = 5) -> DataFrame:
    """day, place, customer_id, n_orders: the ``k`` customers with the most orders by the end of each day.

    Ties go to the smaller id. Who is among the first k was so on their last active day too, so
    the k best of each day's active customers are all that the ranking needs: k rows a day.
    """
    changes = read_or_empty(spark, f"{path}/changes", CHANGES_SCHEMA).dropDuplicates([GEN, "day", "customer_id"])
    counts = changes.groupBy("day", "customer_id").agg(F.sum("n_orders").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("customer_id").orderBy("day"))
    active = counts.where(F.col("customer_id").isNotNull() & (F.col("n") != 0)).withColumn("total", so_far)
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("total"), "customer_id"))
    best: dict = {r.day: {} for r in counts.select("day").distinct().collect()}
    for r in active.withColumn("place", place).where(F.col("place") <= k).collect():
        best[r.day][r.customer_id] = r.total
    ranking, rows = {}, []
    for day in sorted(best):
        ranking = dict(sorted((ranking | best[day]).items(), key=lambda x: (-x[1], x[0]))[:k])
        rows += [(day, i, customer, n) for i, (customer, n) in enumerate(ranking.items(), 1)]
    return spark.createDataFrame(rows, "day date, place int, customer_id long, n_orders long")
