"""A private salt vault for the keys of any entity, stored in parts by a hash of the key.

A sync needs to know which of its keys have a salt. It reads only the parts that these keys
fall in, so a few arriving keys cost a few small files, however many salts are stored. Keys
are kept as text, so tables that hold one key in different number types share its salt.

The vault is append-only and has a single writer: a stored salt never changes, and a sync
that is repeated adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.functions import col, secure_salt
from saltveil.operators.vault import VaultError
from saltveil.sources.sinks import read_or_empty

#: Parts of a vault, fixed once it holds salts. More parts suit vaults with billions of keys.
PARTS = 64
VAULT = "entity_key string, salt string, part int"


def part_of(key: Column | str) -> Column:
    return F.pmod(F.xxhash64(col(key)), F.lit(PARTS)).cast("int")


def _in_parts(keys: DataFrame) -> DataFrame:
    """The distinct non-NULL keys of a single column, as text and with their part."""
    key = F.col(keys.columns[0]).cast("string").alias("entity_key")
    return keys.select(key).where(F.col("entity_key").isNotNull()).distinct().withColumn("part", part_of("entity_key"))


def read_salts(spark: SparkSession, path: str, parts: list[int] | None = None) -> DataFrame:
    """entity_key, salt and part of a vault, or of the given parts only. A vault never written is empty."""
    stored = read_or_empty(spark, path, VAULT)
    return stored if parts is None else stored.where(F.col("part").isin(parts))


def _append(salts: DataFrame, path: str, parts: list[int]) -> DataFrame:
    """Write new salts, one file for each part, and read all salts of these parts back."""
    salts.write.mode("append").partitionBy("part").parquet(path)
    stored = read_salts(salts.sparkSession, path, parts)
    if not stored.groupBy("entity_key").count().where(F.col("count") > 1).isEmpty():
        raise VaultError(f"salt vault {path} holds a key more than once")
    return stored


def sync_keys(spark: SparkSession, keys: DataFrame, path: str) -> DataFrame:
    """Salt each key of a single column that has no salt; return the salts of all parts it fell in.

    Raises VaultError if the written parts hold a key twice, which a second writer causes.
    """
    wanted = _in_parts(keys)
    parts = sorted(r.part for r in wanted.select("part").distinct().collect())
    new = wanted.join(read_salts(spark, path, parts), ["part", "entity_key"], "left_anti")
    # Salts are drawn by the tasks that write them.
    return _append(new.repartition("part").select("entity_key", secure_salt(F.col("entity_key")).alias("salt"), "part"), path, parts)


def adopt_salts(spark: SparkSession, salts: DataFrame, path: str) -> DataFrame:
    """Take over salts (key, salt) that were kept elsewhere; keys that have a salt here keep it."""
    named = salts.toDF("entity_key", "salt").select(F.col("entity_key").cast("string").alias("entity_key"), "salt")
    new = (named.withColumn("part", part_of("entity_key"))
           .join(read_salts(spark, path), ["part", "entity_key"], "left_anti").select("entity_key", "salt", "part"))
    return _append(new.repartition("part"), path, list(range(PARTS)))
