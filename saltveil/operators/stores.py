"""Maintaining the stored customer and order tables from arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.operators import masking as M
from saltveil.operators.orders import latest_per_key
from saltveil.operators.vault import sync_salts, unsalted
from saltveil.sources.schemas import CUSTOMERS
from saltveil.sources.sinks import (GEN, append_generation, compact, current_version, insert_if_absent,
                                    last_generation, new_version, promote, read_upserted, write_version)

CUSTOMER_COLUMNS = CUSTOMERS.fieldNames()
#: Merges whose leftovers a reader has to rank before the table is written anew.
MERGES_BEFORE_COMPACTION = 20


def customer_precedence():
    """Upserted customers: the latest merge wins."""
    return [F.col(GEN).desc()]


def order_precedence():
    """Upserted orders: the latest version by arrival time wins, whatever the merge order."""
    return [F.col("received_at").desc()]


def append_batch(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Plain bulk append of a batch in the stored table's columns; no checks."""
    stored = spark.read.parquet(table_path)
    batch.select(*[F.col(f.name).cast(f.dataType) for f in stored.schema.fields]) \
        .write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


def insert_new_customers(spark: SparkSession, table_path: str, feed: DataFrame) -> DataFrame:
    """Append feed customers whose id is not stored, from their earliest feed row.

    Stored rows are never rewritten; a rerun with the same feed appends nothing.
    """
    first = latest_per_key(feed.where(F.col("customer_id").isNotNull()), "customer_id",
                           [F.col("received_at").asc()]).select(*CUSTOMER_COLUMNS)
    return insert_if_absent(spark, first, table_path, "customer_id").select(*CUSTOMER_COLUMNS)


def upsert_customers(spark: SparkSession, table_path: str, feed: DataFrame) -> DataFrame:
    """Merge the feed into the upserted customer table by customer_id.

    Each id's latest feed row replaces the stored one, values copied as they
    are; ids absent from the feed keep their stored row. Salts are not
    touched: a changed email keeps its customer's salt.
    """
    latest = latest_per_key(feed.where(F.col("customer_id").isNotNull()), "customer_id",
                            [F.col("received_at").desc()]).select(*CUSTOMER_COLUMNS)
    append_generation(latest, table_path)
    return current_customers(spark, table_path)


def current_customers(spark: SparkSession, table_path: str) -> DataFrame:
    return read_upserted(spark, table_path, "customer_id", customer_precedence()).select(*CUSTOMER_COLUMNS)


def upsert_orders(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge order rows into the current-orders table at ``root``; the latest arrival wins.

    Only rows later than the stored ones are added, so merging a batch again adds
    nothing. After MERGES_BEFORE_COMPACTION merges the table is written anew
    with one row per order, as a new version.
    """
    path = current_version(spark, root)
    latest = latest_per_key(batch.where(F.col("order_id").isNotNull()), "order_id", order_precedence()[0])
    if path is None:
        path = new_version(root)
        append_generation(latest, path)
        promote(spark, root, path)
        return current_stored_orders(spark, root)
    known = (spark.read.parquet(path).groupBy("order_id").agg(F.max("received_at").alias("_stored"))
             .withColumnRenamed("order_id", "_id"))
    newer = latest.join(known, F.col("order_id") == F.col("_id"), "left").where(
        F.col("_stored").isNull() | (F.col("received_at") > F.col("_stored"))).drop("_id", "_stored")
    append_generation(newer, path)
    if last_generation(spark, path) >= MERGES_BEFORE_COMPACTION:
        target = new_version(root)
        compact(spark, path, "order_id", order_precedence(), target)
        promote(spark, root, target)
    return current_stored_orders(spark, root)


def current_stored_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_upserted(spark, current_version(spark, root), "order_id", order_precedence())


class UnsaltedCustomersError(RuntimeError):
    """Customers would vanish from the curated layer for want of a salt."""


def refresh_curated_customers(spark: SparkSession, customers_path: str, feed: DataFrame,
                              vault_path: str, curated_root: str, vault_base: DataFrame | None = None) -> DataFrame:
    """Apply the feed, salt new customers, and republish curated customers.

    The upserted table and the vault are written and read back before any
    hash is computed; publication is refused while any customer lacks a salt.
    """
    customers = upsert_customers(spark, table_path=customers_path, feed=feed)
    vault = sync_salts(spark, customers, vault_path, base=vault_base)
    if unsalted(customers, vault).limit(1).count():
        raise UnsaltedCustomersError("customers without a salt after the sync")
    return write_version(M.curated_customers(customers, vault), curated_root)
