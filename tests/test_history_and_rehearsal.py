"""Pseudonyms over time, sales figures without small groups, and the copy to rehearse masking on."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from saltveil.operators.history import email_periods, pseudonym_history
from saltveil.operators.privacy import safe_sales
from saltveil.operators.rehearsal import REFERENCES, LostReferenceError, copy_for_rehearsal, lost_references
from saltveil.plans.curated import PSEUDONYM_PERIODS_SQL, customer_pseudonym_history
from saltveil.sources.tables import read_table
from tests.compare import duck_rows, normalized, spark_rows
from tests.conftest import data_root, duck_over

TABLES = ("shop_customers", "shop_products", "shop_orders", "shop_order_items", "support_tickets", "ticket_changes")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_its_sql_where_salts_are_stored(spark, folder):
    path = f"{data_root()}/{folder}"
    con = duck_over(path)
    found = customer_pseudonym_history(spark, path)
    assert found.columns == ["customer_id", "period", "email_hash", "valid_from", "valid_to"]
    salted = {r[0] for r in con.execute("SELECT customer_id FROM salt_keys").fetchall()}
    masked = lambda rows: normalized([(c, p, h if c in salted else None, a, b) for c, p, h, a, b in rows])
    assert masked(spark_rows(found)) == masked(duck_rows(con, PSEUDONYM_PERIODS_SQL))
    new = [r for r in found.collect() if r.customer_id not in salted and r.email_hash]
    assert all(len(r.email_hash) == 64 for r in new)


def test_returning_and_missing_emails(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    customers = spark.createDataFrame([(1, "a"), (1, "a"), (3, None), (None, "x")], "customer_id long, email string")
    feed = spark.createDataFrame(
        [(1, "a", day(1)), (1, "b", day(2)), (1, "b", day(2)), (1, "b", day(3)), (1, "a", day(4)),
         (2, None, day(1)), (2, None, day(2)), (2, "c", day(3)), (3, None, day(5))],
        "customer_id long, email string, received_at timestamp")
    found = sorted(map(tuple, email_periods(customers, feed).collect()), key=lambda r: r[:2])
    assert found == [(1, 1, "a", None, day(2)), (1, 2, "b", day(2), day(4)), (1, 3, "a", day(4), None),
                     (2, 1, None, day(1), day(3)), (2, 2, "c", day(3), None), (3, 1, None, None, None)]
    vault = spark.createDataFrame([(1, "s"), (2, "t"), (3, "u")], "customer_id long, salt string")
    hashes = {(r.customer_id, r.period): r.email_hash for r in pseudonym_history(customers, feed.union(feed), vault).collect()}
    assert len(hashes) == 6 and hashes[1, 1] == hashes[1, 3] != hashes[1, 2] and hashes[2, 1] is None


def test_sales_of_small_groups_are_withheld(spark):
    customers = spark.createDataFrame([(1, "N"), (1, "N"), (2, "N"), (3, "S")], "customer_id long, region string")
    orders = spark.sql("""SELECT order_id, customer_id, DATE'2025-03-09' AS order_date, status, TIMESTAMP'2025-03-09' AS received_at
                          FROM VALUES (1, 1, NULL), (2, 2, NULL), (3, 3, NULL), (4, 2, 'done'), (5, 9, NULL) AS t(order_id, customer_id, status)""")
    items = spark.createDataFrame([(1, 1, 2), (1, 1, 2), (1, 7, 1), (2, 1, None), (3, 1, 1), (4, 1, 1), (5, 1, 1)],
                                  "order_id int, product_id int, quantity int")
    products = spark.sql("SELECT 1 AS product_id, 'p' AS name, 'c' AS category, 1.50BD AS unit_price")
    found = safe_sales(customers, orders, items, products, k=2).collect()
    assert [(str(r.month), r.region, r.status, r.n_customers, r.n_orders, str(r.revenue)) for r in found] == \
        [("2025-03-01", "N", None, 2, 2, "6.00")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rehearsal_copy_keeps_references_and_is_the_same_twice(spark, scratch, folder):
    tables = {name: read_table(spark, f"{data_root()}/{folder}", name) for name in TABLES}
    first, second = (copy_for_rehearsal(spark, tables, f"{scratch}/{run}") for run in "ab")
    for name in TABLES:
        assert first[name].schema == tables[name].schema
        assert first[name].exceptAll(second[name]).isEmpty() and second[name].exceptAll(first[name]).isEmpty()
        assert first[name].exceptAll(tables[name]).isEmpty()
    for child, key, parent in REFERENCES:
        keys = lambda name, of: {r[0] for r in of[name].select(key).distinct().collect()} - {None}
        assert keys(child, first) & keys(parent, tables) <= keys(parent, first)


def test_a_lost_reference_is_found(spark, scratch, monkeypatch):
    tables = {name: read_table(spark, f"{data_root()}/sf0.001", name) for name in TABLES}
    copies = dict(tables) | {"shop_products": tables["shop_products"].where(F.col("product_id") != 1)}
    lost = lost_references(tables, copies)
    assert lost["shop_order_items product_id"] == 1 and sum(lost.values()) == 1
    monkeypatch.setattr("saltveil.operators.rehearsal.lost_references", lambda *_: lost)
    with pytest.raises(LostReferenceError, match="product_id': 1"):
        copy_for_rehearsal(spark, tables, f"{scratch}/copy")
