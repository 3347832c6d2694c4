"""Masking a whole database that was never masked before.

Tables of one database mostly carry the same entity's key under several names. A pseudonym
made from the key and the entity's own salt is the same in all of them, so the masked copies
still join, while nobody without the salts can tell or test a key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.functions import code_points, salted_sha256
from saltveil.operators import audit
from saltveil.operators.common import one_row_of_counts
from saltveil.operators.keyed_vault import read_salts, sync_keys
from saltveil.operators.masking import DROP, HASH, KEEP, ColumnRule, PolicyError
from saltveil.operators.quality import check_drift
from saltveil.session import ensure_checkpoint_dir

#: Table of withheld columns beside the masked tables.
WITHHELD = "_withheld"


class MaskingError(RuntimeError):
    """The written copies failed an audit and must not be used."""


def _keys(tables: dict[str, DataFrame], rules: dict[str, list[ColumnRule]], entity: str) -> DataFrame:
    """Every value of the columns that hold the entity's key."""
    return reduce(DataFrame.unionAll, [
        tables[name].select(F.col(rule.column).cast("string").alias("entity_key"))
        for name, own in rules.items() for rule in own if rule.action == HASH and rule.salt_key == entity])


def masked_by_keys(df: DataFrame, rules: list[ColumnRule], salts: dict[str, DataFrame]) -> DataFrame:
    """All rows of ``df`` with only the published columns; a NULL key gives a NULL pseudonym.

    ``salts`` holds entity_key and salt per entity. They are stored tables with one row per
    key, so Spark can split the rows of a key that very many rows carry.
    """
    published = sorted((r for r in rules if r.action != DROP), key=lambda r: r.ordinal)
    columns = []
    for i, rule in enumerate(published):
        if rule.action == KEEP:
            columns.append(F.col(rule.column))
        elif rule.action == HASH:
            own = salts[rule.salt_key].select(F.col("entity_key").alias(f"_key{i}"), F.col("salt").alias(f"_salt{i}"))
            df = df.join(own, F.col(rule.column).cast("string") == F.col(f"_key{i}"), "left")
            columns.append(salted_sha256(F.col(rule.column).cast("string"), f"_salt{i}").alias(rule.output_name))
        else:
            columns.append(code_points(rule.column).alias(rule.output_name))
    return df.select(*columns)


def audit_copies(tables: dict[str, DataFrame], copies: dict[str, DataFrame], rules: dict[str, list[ColumnRule]],
                 salts: dict[str, DataFrame]) -> dict[str, int]:
    """Findings of each audit of the written copies; all 0 if they can be used.

    lost_rows: rows of a table without a row in its copy, or the reverse; unmasked_keys: keys
    that got no pseudonym; bad_pseudonyms: not 64 lower-case hex characters; shared_pseudonyms:
    keys less pseudonyms, which differ if two keys share one or one key has two; leaked_salts:
    cells that hold a salt.
    """
    hashed = [(name, rule) for name, own in rules.items() for rule in own if rule.action == HASH]
    raw = {name: tables[name].agg(F.count("*").alias("n"), *[
        F.count(rule.column).alias(rule.column) for table, rule in hashed if table == name]).first() for name in rules}
    written = {name: copies[name].agg(F.count("*").alias("n"), *[
        F.count(rule.output_name).alias(rule.column) for table, rule in hashed if table == name]).first() for name in rules}
    shared = 0
    for entity in salts:
        pseudonyms = reduce(DataFrame.unionAll, [copies[name].select(F.col(rule.output_name).alias("hash"))
                                                 for name, rule in hashed if rule.salt_key == entity])
        shared += abs(_keys(tables, rules, entity).distinct().where("entity_key IS NOT NULL").count()
                      - pseudonyms.distinct().where("hash IS NOT NULL").count())
    findings = one_row_of_counts({
        "bad_pseudonyms": audit.hash_format(copies, [(name, rule.output_name) for name, rule in hashed]).agg(F.sum("n_bad")),
        "leaked_salts": audit.raw_value_leaks(copies, {f"{entity}.salt": own.select("salt") for entity, own in salts.items()}).agg(F.sum("n_cells")),
    }).first().asDict()
    return findings | {
        "lost_rows": sum(abs(raw[name].n - written[name].n) for name in rules),
        "unmasked_keys": sum(abs(raw[name][rule.column] - written[name][rule.column]) for name, rule in hashed),
        "shared_pseudonyms": shared}


def mask_database(spark: SparkSession, tables: dict[str, DataFrame], rules: dict[str, list[ColumnRule]],
                  vault_root: str, out: str) -> dict[str, DataFrame]:
    """Write a masked copy of every table below ``out`` and return the copies, once they pass all audits.

    A hash rule's ``salt_key`` names the entity whose key the column holds; equal keys of an
    entity get one pseudonym in all tables. Steps: fail if a policy column is missing; write the
    withheld columns and how many values each holds to ``out/_withheld``; salt all keys in
    ``vault_root/<entity>`` and read the salts back; write the copies; audit what was written.
    Raises MaskingError if an audit finds anything. Keep ``out`` private until this returns.
    """
    named = spark.createDataFrame([(name, rule.column) for name, own in rules.items() for rule in own],
                                  "table_name string, column_name string")
    drift = check_drift(spark, named, tables)
    if missing := [f"{r.table_name}.{r.column_name}" for r in drift.where("issue = 'missing'").collect()]:
        raise PolicyError(f"policy columns missing from the raw tables: {sorted(missing)}")
    drift.where("issue = 'unlisted'").select("table_name", "column_name", "n_values").write.parquet(f"{out}/{WITHHELD}")

    entities = sorted({rule.salt_key for own in rules.values() for rule in own if rule.action == HASH})
    for entity in entities:
        sync_keys(spark, _keys(tables, rules, entity), f"{vault_root}/{entity}")
    salts = {entity: read_salts(spark, f"{vault_root}/{entity}") for entity in entities}
    copies = {}
    for name, own in rules.items():
        masked = masked_by_keys(tables[name], own, salts)
        masked.write.parquet(f"{out}/{name}")
        copies[name] = spark.read.schema(masked.schema).parquet(f"{out}/{name}")
    if failed := {k: n for k, n in audit_copies(tables, copies, rules, salts).items() if n}:
        raise MaskingError(f"audits of the masked copies failed: {failed}")
    return copies


def orders_with_masked_customers(customers: DataFrame, orders: DataFrame, events: DataFrame) -> DataFrame:
    """Each masked order with its customer's attributes and events, joined on the pseudonym alone.

    An order without a known customer has NULL attributes, and 0 events if none carries its
    pseudonym. Customers and event counts are stored first, so a busy customer's orders can be split.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    known = customers.where(F.col("c_custkey_hash").isNotNull()).dropDuplicates(["c_custkey_hash"]).withColumnRenamed("c_custkey_hash", "customer_hash")
    active = (events.where(F.col("user_id_hash").isNotNull()).groupBy(F.col("user_id_hash").alias("customer_hash"))
              .agg(F.count("*").alias("n_events")))
    people = known.join(active, "customer_hash", "full").checkpoint()
    return (orders.withColumnRenamed("o_custkey_hash", "customer_hash").join(people, "customer_hash", "left")
            .select("o_orderkey", "customer_hash", "o_orderstatus", "o_totalprice", "c_nationkey", "c_mktsegment",
                    F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events")))
