"""Orders that arrive before their customer does.

Analysts see such an order without a customer. Orders and signups arrive in two streams, each
in the order of ``received_at``. An order is judged once both streams have passed the end of
its patience, so it doesn't matter which of them runs ahead; it is reported at most once. As
in ``saltveil.streaming.revenue``, everything lies below one folder, and a batch that runs
again after a stop writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saltveil.functions import MICROS_PER_DAY, utc_date
from saltveil.operators.orders import latest_per_key
from saltveil.sources.schemas import SIGNUP_FEED
from saltveil.sources.sinks import GEN, read_or_empty
from saltveil.streaming.orders import order_stream
from saltveil.streaming.revenue import PART_IDS, append_parts, order_part

CLOCK_SCHEMA = f"source string, latest long, {GEN} long"
SEEN_SCHEMA = f"order_id long, {GEN} long, part long"
WAITING_SCHEMA = f"order_id long, customer_id long, order_arrived_at timestamp, {GEN} long, day date"
CUSTOMERS_SCHEMA = f"customer_id long, arrived_at timestamp, {GEN} long, part long"
REPORTS_SCHEMA = "order_id long, customer_id long, order_arrived_at timestamp, customer_arrived_at timestamp"


def _passed(spark: SparkSession, path: str, last_batch: int) -> int | None:
    """Up to when, in microseconds, both streams have arrived with the given batch."""
    clock = read_or_empty(spark, f"{path}/clock", CLOCK_SCHEMA).where(F.col(GEN) <= last_batch)
    latest = [r.latest for r in clock.groupBy("source").agg(F.max("latest").alias("latest")).collect()]
    return min(latest) if len(latest) == 2 else None


def _judged(waiting: DataFrame, path: str, last_batch: int, patience: int) -> DataFrame:
    """The waiting orders whose customer hadn't arrived, with when the customer did within the patience."""
    spark = waiting.sparkSession
    parts = [r.part for r in waiting.select(F.floor(F.col("customer_id") / PART_IDS).alias("part")).distinct().collect()]
    arrived = (read_or_empty(spark, f"{path}/customers", CUSTOMERS_SCHEMA).where(F.col("part").isin(parts) & (F.col(GEN) <= last_batch))
               .groupBy("customer_id").agg(F.min("arrived_at").alias("at")))
    late = F.unix_micros("at") - F.unix_micros("order_arrived_at")
    return (waiting.join(arrived, "customer_id", "left").where(F.col("at").isNull() | (late > 0))
            .select("order_id", "customer_id", "order_arrived_at", F.when(late <= patience, F.col("at")).alias("customer_arrived_at")))


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    df.withColumn(GEN, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)


def start_early_orders(spark: SparkSession, orders_dir: str, feed_dir: str, customers: DataFrame, path: str,
                       patience_days: int = 7, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Report below ``path`` each order that came before its customer; start again with the same ``path`` to go on.

    ``customers`` are known from the start. An order counts from the first row of it that arrives,
    with that row's customer; without one it is never reported.
    """
    patience = patience_days * MICROS_PER_DAY
    feed = spark.readStream.schema(SIGNUP_FEED)
    if max_files_per_trigger:
        feed = feed.option("maxFilesPerTrigger", max_files_per_trigger)
    columns = ("source", "order_id", "customer_id", "received_at")
    rows = order_stream(spark, orders_dir, max_files_per_trigger).withColumn("source", F.lit("orders")).select(*columns).unionByName(
        feed.parquet(feed_dir).withColumns({"source": F.lit("signups"), "order_id": F.lit(None).cast("long")}).select(*columns))

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write(batch.groupBy("source").agg(F.max(F.unix_micros("received_at")).alias("latest")), f"{path}/clock", batch_id)
        signups = batch.where("source = 'signups' AND customer_id IS NOT NULL").groupBy("customer_id").agg(F.min("received_at").alias("arrived_at"))
        append_parts(signups.withColumn("part", F.floor(F.col("customer_id") / PART_IDS)), f"{path}/customers", batch_id, "part")

        first = latest_per_key(batch.where("source = 'orders'").drop("source"), "order_id", F.col("received_at").asc()).withColumn("part", order_part())
        parts = [r.part for r in first.select("part").distinct().collect()]
        seen = read_or_empty(spark, f"{path}/seen", SEEN_SCHEMA).where(F.col("part").isin(parts) & (F.col(GEN) < batch_id))
        new = first.join(seen.select("order_id"), "order_id", "left_anti")
        unknown = new.where("customer_id IS NOT NULL").join(customers.select("customer_id"), "customer_id", "left_anti")
        append_parts(unknown.select("order_id", "customer_id", F.col("received_at").alias("order_arrived_at"), utc_date("received_at").alias("day")),
                     f"{path}/waiting", batch_id, "day")
        append_parts(new.select("order_id", "part"), f"{path}/seen", batch_id, "part")
        batch.unpersist()

        before, now = (_passed(spark, path, last) for last in (batch_id - 1, batch_id))
        if now is not None:
            due = _waiting(spark, path, batch_id).where(_arrived_before(now - patience))
            if before is not None:
                # Orders of earlier batches were judged as far as the streams had come.
                due = due.where((F.col(GEN) == batch_id) | ~_arrived_before(before - patience))
            _write(_judged(due, path, batch_id, patience), f"{path}/reports", batch_id)

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", f"{path}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _arrived_before(micros: int) -> Column:
    # The date prunes the stored parts.
    day = F.date_from_unix_date(F.lit(micros // MICROS_PER_DAY).cast("int"))
    return (F.col("day") <= day) & (F.unix_micros("order_arrived_at") < micros)


def _waiting(spark: SparkSession, path: str, last_batch: int) -> DataFrame:
    return read_or_empty(spark, f"{path}/waiting", WAITING_SCHEMA).where(F.col(GEN) <= last_batch).dropDuplicates(["order_id"])


def read_early_orders(spark: SparkSession, path: str, ended: bool = False, patience_days: int = 7) -> DataFrame:
    """order_id, customer_id, order_arrived_at, customer_arrived_at of the orders reported so far.

    ``customer_arrived_at`` is NULL if the customer didn't come within the patience. With
    ``ended``, nothing more will arrive, and orders that still wait are reported too.
    """
    reports = read_or_empty(spark, f"{path}/reports", REPORTS_SCHEMA).dropDuplicates(["order_id"])
    if not ended:
        return reports
    last = read_or_empty(spark, f"{path}/clock", CLOCK_SCHEMA).agg(F.max(GEN)).first()[0]
    if last is None:
        return reports
    patience, waiting = patience_days * MICROS_PER_DAY, _waiting(spark, path, last)
    if (now := _passed(spark, path, last)) is not None:
        waiting = waiting.where(~_arrived_before(now - patience))
    return reports.unionByName(_judged(waiting, path, last, patience))
