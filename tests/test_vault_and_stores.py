"""Salt vault syncs and stored-table maintenance: idempotent, append-only, restartable."""

from __future__ import annotations

import datetime as dt
import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from saltveil.functions import salted_sha256
from saltveil.operators import stores
from saltveil.operators.stores import (current_stored_orders, insert_new_customers, upsert_customers,
                                       upsert_orders)
from saltveil.operators.vault import sync_salts, vault_health
from saltveil.sources.sinks import append_generation, current_version
from tests.fixtures import fixed_salt, golden_tables, nullable

D, TS = dt.date, dt.datetime


def customers(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "customer_id long")


def test_sync_adds_only_missing_and_is_idempotent(spark, scratch):
    vault = f"{scratch}/vault"
    spark.createDataFrame([(1, fixed_salt(1)), (99, fixed_salt(99))], "customer_id long, salt string") \
        .write.parquet(vault)
    first = {r.customer_id: r.salt for r in sync_salts(spark, customers(spark, [1, 2, 3, 3, None]), vault).collect()}
    assert set(first) == {1, 2, 3, 99}
    assert first[1] == fixed_salt(1) and first[99] == fixed_salt(99)
    assert all(len(s) == 32 and s == s.lower() and int(s, 16) >= 0 for s in first.values())
    assert len(set(first.values())) == 4
    second = {r.customer_id: r.salt for r in sync_salts(spark, customers(spark, [1, 2, 3]), vault).collect()}
    assert second == first
    health = vault_health(spark.read.parquet(vault), customers(spark, [1, 2, 3])).first()
    assert (health.n_salts, health.n_repeated_keys, health.n_bad_format, health.n_orphan_salts,
            health.n_shared_salts) == (4, 0, 0, 1, 0)


def test_sync_into_an_empty_vault(spark, scratch):
    vault = sync_salts(spark, customers(spark, range(1, 101)), f"{scratch}/new_vault")
    assert vault.count() == 100 and vault.select("salt").distinct().count() == 100


def test_fresh_salts_differ_between_runs(spark, scratch):
    a = sync_salts(spark, customers(spark, [1]), f"{scratch}/a").first().salt
    b = sync_salts(spark, customers(spark, [1]), f"{scratch}/b").first().salt
    assert a != b


@settings(max_examples=20, deadline=None)
@given(value=st.text(max_size=40), salt=st.text(alphabet="0123456789abcdef", min_size=32, max_size=32))
def test_pseudonym_equals_hashlib(spark, value, salt):
    got = spark.createDataFrame([(value, salt)], "v string, s string").select(salted_sha256("v", "s")).first()[0]
    assert got == hashlib.sha256((value + salt).encode("utf-8")).hexdigest()


def test_insert_if_absent_never_rewrites(spark, scratch):
    cust_rows, schema = golden_tables()["shop_customers"]
    table = f"{scratch}/customers"
    spark.createDataFrame(cust_rows, nullable(schema)).write.parquet(table)
    feed_schema = nullable(golden_tables()["signup_feed"][1])
    feed = spark.createDataFrame([
        (1, "Changed", "x@example.com", "West", D(2025, 1, 1), None, TS(2025, 12, 20)),
        (6, "Zoe Park", "zoe.park@example.com", "North", D(2025, 12, 20), None, TS(2025, 12, 21)),
        (6, "Zoe Park", "ZOE.PARK@example.com", "North", D(2025, 12, 20), None, TS(2025, 12, 22)),
    ], feed_schema)
    out = insert_new_customers(spark, table, feed)
    again = insert_new_customers(spark, table, feed)
    got = {r.customer_id: r.email for r in again.collect()}
    assert out.count() == again.count() == 6
    assert got[1] == "ava.romano@example.com" and got[6] == "zoe.park@example.com"


def test_upsert_takes_latest_feed_row(spark, scratch):
    cust_rows, schema = golden_tables()["shop_customers"]
    table = f"{scratch}/upserted"
    append_generation(spark.createDataFrame(cust_rows + cust_rows[:1], nullable(schema)), table, generation=0)
    feed_schema = nullable(golden_tables()["signup_feed"][1])
    feed = spark.createDataFrame([
        (1, "Ava Romano", "AVA.ROMANO@example.com", "West", D(2025, 1, 12), None, TS(2025, 12, 20)),
        (6, "Zoe Park", "zoe.park@example.com", "North", D(2025, 12, 20), None, TS(2025, 12, 21)),
        (6, "Zoe Park", "zoe_park@example.com", "North", D(2025, 12, 20), None, TS(2025, 12, 23)),
    ], feed_schema)
    first = {r.customer_id: r.email for r in upsert_customers(spark, table, feed).collect()}
    second = {r.customer_id: r.email for r in upsert_customers(spark, table, feed).collect()}
    assert first == second
    assert first[1] == "AVA.ROMANO@example.com" and first[6] == "zoe_park@example.com" and len(first) == 6


def test_order_upserts_do_not_depend_on_merge_order(spark, scratch):
    v1 = (1, 1, D(2025, 5, 1), "pending", None, TS(2025, 5, 1, 10))
    v2 = (1, 1, D(2025, 5, 1), "completed", "x", TS(2025, 5, 3, 10))
    other = (2, None, D(2025, 5, 2), None, None, TS(2025, 5, 2, 10))
    schema = nullable(golden_tables()["shop_orders"][1])
    for name, batches in {"forward": [[v1, other], [v2]], "backward": [[v2], [v1, other], [v1]]}.items():
        table = f"{scratch}/{name}"
        for b in batches:
            upsert_orders(spark, table, spark.createDataFrame(b, schema))
        got = {r.order_id: r.status for r in current_stored_orders(spark, table).collect()}
        assert got == {1: "completed", 2: None}, name


def test_merging_orders_again_stores_nothing_new(spark, scratch, monkeypatch):
    schema = nullable(golden_tables()["shop_orders"][1])
    batch = spark.createDataFrame([(i, 1, D(2025, 5, 1), "pending", None, TS(2025, 5, 1, 10)) for i in range(9)], schema)
    root = f"{scratch}/orders"
    upsert_orders(spark, root, batch.unionAll(batch))
    upsert_orders(spark, root, batch)
    assert spark.read.parquet(current_version(spark, root)).count() == 9
    monkeypatch.setattr(stores, "MERGES_BEFORE_COMPACTION", 1)
    later = batch.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 1 DAY"))
    assert upsert_orders(spark, root, later.withColumn("status", F.lit("completed"))).where("status = 'completed'").count() == 9
    assert spark.read.parquet(current_version(spark, root)).count() == 9


def test_a_vault_kept_elsewhere_is_not_written(spark, scratch):
    base = spark.createDataFrame([(1, "a" * 32)], "customer_id long, salt string")
    vault = {r.customer_id: r.salt for r in sync_salts(spark, customers(spark, [1, 2]), f"{scratch}/new", base=base).collect()}
    assert vault[1] == "a" * 32 and set(vault) == {1, 2}
    assert [r.customer_id for r in spark.read.parquet(f"{scratch}/new").collect()] == [2]


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    from saltveil.plans.analytics import revenue_by_pseudonym
    base = sorted(map(tuple, revenue_by_pseudonym(spark, sf_dir).collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert sorted(map(tuple, revenue_by_pseudonym(spark, sf_dir).collect())) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
