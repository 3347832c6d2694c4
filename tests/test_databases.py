"""Masking a whole database, and the vault in parts that it salts its keys from."""

from __future__ import annotations

import hashlib
import pathlib

import duckdb
import pytest
from pyspark.sql import functions as F

from saltveil.operators import databases
from saltveil.operators.databases import MaskingError, mask_database
from saltveil.operators.keyed_vault import adopt_salts, part_of, read_salts, sync_keys
from saltveil.operators.masking import HASH, KEEP, ColumnRule, PolicyError
from saltveil.plans.databases import ORDERS_WITH_CUSTOMERS_SQL, TRADE_RULES, mask_another_database
from tests.compare import assert_same_rows
from tests.conftest import data_root

RULES = {"people": [ColumnRule("id", HASH, 1, "person"), ColumnRule("town", KEEP, 2)],
         "visits": [ColumnRule("visitor", HASH, 1, "person"), ColumnRule("host", HASH, 2, "person")]}


@pytest.fixture()
def tables(spark):
    people = spark.createDataFrame([(1, "A", "Ann"), (2, "B", "Bob"), (None, "C", None)], "id int, town string, name string")
    visits = spark.createDataFrame([("2", 1), ("2", None), (None, 3), ("2", 1)], "visitor string, host long")
    return {"people": people, "visits": visits}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_masked_copies_join_like_the_raw_tables(spark, folder):
    con = duckdb.connect()
    for name in TRADE_RULES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_root()}/{folder}/{name}.parquet')")
    found = mask_another_database(spark, f"{data_root()}/{folder}").persist()
    assert_same_rows(found.drop("customer_hash"), con, ORDERS_WITH_CUSTOMERS_SQL)
    keys = dict(con.execute("SELECT o_orderkey, o_custkey FROM orders").fetchall())
    pairs = {(keys[r.o_orderkey], r.customer_hash) for r in found.collect()}
    assert len(pairs) == len({k for k, _ in pairs}) == len({h for _, h in pairs})
    assert all((k is None) == (h is None) for k, h in pairs)


def test_pseudonyms_are_the_salted_keys(spark, tables, scratch):
    copies = mask_database(spark, tables, RULES, f"{scratch}/vaults", f"{scratch}/out")
    salts = {r.entity_key: r.salt for r in read_salts(spark, f"{scratch}/vaults/person").collect()}
    assert set(salts) == {"1", "2", "3"} and len(set(salts.values())) == 3
    name = {k: hashlib.sha256(f"{k}{s}".encode()).hexdigest() for k, s in salts.items()} | {None: None}
    order = lambda rows: sorted(map(tuple, rows), key=repr)
    assert order(copies["people"].collect()) == order([(name["1"], "A"), (name["2"], "B"), (None, "C")])
    assert order(copies["visits"].collect()) == order([(name["2"], name["1"]), (name["2"], None), (None, name["3"]), (name["2"], name["1"])])
    withheld = spark.read.parquet(f"{scratch}/out/{databases.WITHHELD}").collect()
    assert [tuple(r) for r in withheld] == [("people", "name", 2)]
    # A second run keeps the salts, and so the pseudonyms.
    again = mask_database(spark, tables, RULES, f"{scratch}/vaults", f"{scratch}/again")
    assert order(again["people"].collect()) == order(copies["people"].collect())


def test_a_missing_policy_column_is_fatal(spark, tables, scratch):
    tables["visits"] = tables["visits"].drop("host")
    with pytest.raises(PolicyError, match="visits.host"):
        mask_database(spark, tables, RULES, f"{scratch}/vaults", f"{scratch}/out")


def test_copies_that_fail_an_audit_are_refused(spark, tables, scratch, monkeypatch):
    whole = databases.masked_by_keys
    monkeypatch.setattr(databases, "masked_by_keys", lambda df, *rest: whole(df, *rest).limit(1))
    with pytest.raises(MaskingError, match="lost_rows.*5|5.*lost_rows"):
        mask_database(spark, tables, RULES, f"{scratch}/vaults", f"{scratch}/out")


def test_empty_tables_are_masked(spark, tables, scratch):
    copies = mask_database(spark, {n: df.limit(0) for n, df in tables.items()}, RULES, f"{scratch}/vaults", f"{scratch}/out")
    assert {n: df.count() for n, df in copies.items()} == {"people": 0, "visits": 0}


def test_a_sync_reads_only_the_parts_of_its_keys(spark, scratch):
    vault = f"{scratch}/vault"
    before = {r.entity_key: r.salt for r in sync_keys(spark, spark.range(3000), vault).collect()}
    assert len(before) == 3000
    keys = spark.createDataFrame([(7,), (7,), (9001,), (None,)], "id long")
    touched = {r[0] for r in keys.where("id IS NOT NULL").select(part_of(F.col("id").cast("string"))).collect()}
    # Damage every other part: a sync that read one of them would fail.
    for file in pathlib.Path(vault).glob("part=*/*.parquet"):
        if int(file.parent.name.split("=")[1]) not in touched:
            file.write_bytes(b"damaged for this test")
    for _ in range(2):
        found = sync_keys(spark, keys, vault)
        salts = {r.entity_key: r.salt for r in found.collect()}
        assert salts["7"] == before["7"] and len(salts["9001"]) == 32
        assert {r.part for r in found.select("part").distinct().collect()} == touched
    plan = found._jdf.queryExecution().toString()
    assert "PartitionFilters: [" in plan and "part" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_adopted_salts_are_kept(spark, scratch):
    vault = f"{scratch}/vault"
    sync_keys(spark, spark.range(3), vault)
    own = {r.entity_key: r.salt for r in read_salts(spark, vault).collect()}
    old = spark.createDataFrame([(2, "a" * 32), (5, "b" * 32)], "customer_id long, salt string")
    for _ in range(2):
        adopt_salts(spark, old, vault)
    assert {r.entity_key: r.salt for r in read_salts(spark, vault).collect()} == own | {"5": "b" * 32}
