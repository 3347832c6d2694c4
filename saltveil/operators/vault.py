"""The private salt vault: one permanent random salt per customer.

The vault is append-only. A sync appends salts only for customers that have
none and never rewrites a stored row, so it is safe to rerun and to restart
after a stop: the anti-join against what is stored makes a repeated run add
nothing. Salts are written and read back before anything hashes with them;
a lazy plan would draw new random salts on every evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.functions import is_lower_hex, secure_salt
from saltveil.operators.common import one_row_of_counts
from saltveil.sources.schemas import SALT_KEYS
from saltveil.sources.sinks import read_or_empty


class VaultError(RuntimeError):
    """The vault holds a repeated key after a sync."""


def read_vault(spark: SparkSession, vault_path: str, base: DataFrame | None = None) -> DataFrame:
    """The stored vault; a vault that was never written is empty.

    ``base`` holds salts kept elsewhere, which syncs never write or copy.
    """
    stored = read_or_empty(spark, vault_path, SALT_KEYS).select("customer_id", "salt")
    return stored if base is None else base.select("customer_id", "salt").unionAll(stored)


def unsalted(entities: DataFrame, vault: DataFrame, key: str = "customer_id") -> DataFrame:
    """Distinct non-NULL entity keys that have no salt."""
    return (entities.select(key).where(F.col(key).isNotNull()).distinct()
            .join(vault.select(F.col("customer_id").alias(key)), key, "left_anti"))


def sync_salts(spark: SparkSession, entities: DataFrame, vault_path: str,
               key: str = "customer_id", base: DataFrame | None = None) -> DataFrame:
    """Salt every entity without a salt; return the vault as written.

    New salts go to ``vault_path`` only. An existing vault can stay where it
    is as ``base``: its salts count as stored, and nothing is written to it.

    Raises VaultError when the written vault holds a key twice (a second
    concurrent writer); the vault must have a single writer.
    """
    stored = read_vault(spark, vault_path, base)
    new = (unsalted(entities, stored, key)
           .select(F.col(key).alias("customer_id"))
           .withColumn("salt", secure_salt(F.col("customer_id"))))
    new.write.mode("append").parquet(vault_path)
    vault = read_vault(spark, vault_path, base)
    repeated = vault.groupBy("customer_id").count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise VaultError(f"salt vault {vault_path} holds a customer_id more than once")
    return vault


def vault_health(vault: DataFrame, customers: DataFrame) -> DataFrame:
    """One row of counts; salts themselves are never output.

    n_repeated_keys: keys in more than one row; n_bad_format: salts that are
    NULL or not 32 lower-case hex characters; n_orphan_salts: keys with no
    customer; n_shared_salts: salt values used by more than one key.
    """
    per_key = vault.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    repeated = per_key.agg(F.count_if(F.col("n") > 1).alias("n_repeated_keys"))
    fmt = vault.agg(F.count_if(F.col("salt").isNull() | ~is_lower_hex("salt", 32)).alias("n_bad_format"))
    known = customers.select("customer_id").distinct()
    orphans = (per_key.select("customer_id").join(known, "customer_id", "left_anti")
               .agg(F.count(F.lit(1)).alias("n_orphan_salts")))
    shared = (vault.where(F.col("salt").isNotNull()).groupBy("salt")
              .agg(F.count_distinct("customer_id").alias("k"))
              .agg(F.count_if(F.col("k") > 1).alias("n_shared_salts")))
    return one_row_of_counts({
        "n_salts": vault.agg(F.count(F.lit(1))),
        "n_repeated_keys": repeated,
        "n_bad_format": fmt.select("n_bad_format"),
        "n_orphan_salts": orphans,
        "n_shared_salts": shared,
    })
