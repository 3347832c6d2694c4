"""Streaming jobs over arriving order rows.

Both jobs read a folder that order files land in, and write through
``foreachBatch`` so each micro-batch is merged idempotently: a batch appends
its rows as one generation tagged with the batch id, and readers take one
row per key by precedence, so a batch replayed after a failure adds only
copies that readers collapse. Progress is kept in the checkpoint folder, so
a restart resumes where the last commit ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saltveil.functions import code_points, month_start
from saltveil.operators.orders import latest_per_key
from saltveil.sources.schemas import ORDERS
from saltveil.sources.sinks import GEN, append_generation, last_generation, read_upserted

#: Generations set apart for the batches of one checkpoint.
BATCHES_PER_RUN = 1 << 32
SEEN_ORDERS_SCHEMA = "order_id long, order_date date, month date"
CURATED_ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "status", "notes_len")


def order_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    """Order rows as they land in a folder."""
    reader = spark.readStream.schema(ORDERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_curated_orders(spark: SparkSession, source_dir: str, sink_path: str, checkpoint_path: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep curated orders current as order rows arrive.

    Notes are reduced to their length before anything is written, so raw
    notes never reach the sink. Each batch keeps its latest row per order;
    readers take the latest ``received_at`` per order across batches, so a
    version arriving after a newer one never replaces it.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        masked = batch.select("order_id", "customer_id", "order_date", "status",
                              code_points("notes").alias("notes_len"), "received_at")
        append_generation(latest_per_key(masked, "order_id", [F.col("received_at").desc()]), sink_path, batch_id)

    writer = (order_stream(spark, source_dir, max_files_per_trigger).writeStream
              .foreachBatch(merge).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_curated_orders(spark: SparkSession, sink_path: str) -> DataFrame:
    """The curated orders table as the stream has built it so far."""
    current = read_upserted(spark, sink_path, "order_id", [F.col("received_at").desc()])
    return current.select(*CURATED_ORDER_COLUMNS)


def start_order_counts_by_day(spark: SparkSession, source_dir: str, sink_path: str, checkpoint_path: str,
                              available_now: bool = True,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running count of distinct orders per order date, late rows included.

    Each (order_id, order_date) seen is stored by month beside the checkpoint, with
    no time limit: a row of any lateness still counts, and versions or repeats of an
    order count once. A batch counts the dates anew that it has rows of, so its memory
    doesn't grow with the orders seen, and merges their totals into the sink.
    """
    seen_path = f"{checkpoint_path}/seen_orders"

    def merge(batch: DataFrame, batch_id: int) -> None:
        seen = batch.select("order_id", "order_date", month_start("order_date").alias("month")).distinct()
        dates = batch.select("order_date").distinct().collect()
        # The rows of a month meet first. Else every task would write a file for every month.
        seen.repartition("month").sortWithinPartitions("month", "order_date").write.mode("append").partitionBy("month").parquet(seen_path)
        touched = [F.col(c).isin(values) | (F.col(c).isNull() & F.lit(None in values)) for c, values in (
            ("order_date", [r.order_date for r in dates]),
            ("month", list({r.order_date and r.order_date.replace(day=1) for r in dates})))]
        counts = (spark.read.schema(SEEN_ORDERS_SCHEMA).parquet(seen_path).where(touched[0] & touched[1])
                  .select("order_id", "order_date").distinct().groupBy("order_date").agg(F.count(F.lit(1)).alias("n_orders")))
        # A new checkpoint counts from batch 0 again; its totals must still beat those of earlier runs.
        last = last_generation(spark, sink_path)
        run = 0 if last is None else last // BATCHES_PER_RUN + (batch_id == 0)
        append_generation(counts, sink_path, run * BATCHES_PER_RUN + batch_id)

    writer = (order_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_order_counts_by_day(spark: SparkSession, sink_path: str) -> DataFrame:
    current = read_upserted(spark, sink_path, "order_date", [F.col(GEN).desc()])
    return current.select("order_date", F.col("n_orders").cast("bigint"))
