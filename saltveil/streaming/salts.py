"""Salting customers as they arrive through the signup feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saltveil.operators.keyed_vault import adopt_salts, read_salts, sync_keys
from saltveil.sources.schemas import SIGNUP_FEED


def start_salt_sync(spark: SparkSession, feed_dir: str, vault_path: str, checkpoint_path: str,
                    available_now: bool = True, max_files_per_trigger: int | None = None,
                    base: DataFrame | None = None) -> StreamingQuery:
    """Give each newly arriving customer one salt, never changing a stored one.

    Each micro-batch runs a vault sync: distinct new ids, anti-joined with the parts of the
    vault that they fall in, get fresh random salts appended. A batch replayed after a stop
    finds its ids already salted and appends nothing, so a restart never re-salts a customer.
    ``base`` holds earlier salts (customer_id, salt); those not in the vault yet are copied
    there once, before the stream starts.
    """
    if base is not None:
        adopt_salts(spark, base.select("customer_id", "salt"), vault_path)
    reader = spark.readStream.schema(SIGNUP_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def sync(batch: DataFrame, batch_id: int) -> None:
        sync_keys(spark, batch.select("customer_id"), vault_path)

    writer = (reader.parquet(feed_dir).writeStream.foreachBatch(sync)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_synced_vault(spark: SparkSession, vault_path: str) -> DataFrame:
    """customer_id and salt of every salted customer."""
    return read_salts(spark, vault_path).select(F.col("entity_key").cast("bigint").alias("customer_id"), "salt")
