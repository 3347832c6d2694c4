"""Inferred relations and keys against brute force, and summaries of daily customers."""

from __future__ import annotations

import datetime as dt
import os
from itertools import combinations

import pytest

from saltveil.operators import inference
from saltveil.operators.activity import customers_between, read_daily_customers, write_daily_customers
from saltveil.plans.databases import SHOP_TABLES, infer_relationships, infer_table_keys
from saltveil.plans.quality import discover_relationships
from tests.conftest import data_root, duck_over


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_relationships_equal_pairwise_comparison(spark, folder):
    path = os.path.join(data_root(), folder)
    con = duck_over(path)
    columns = [(f"{t}.{c}", kind, [v for (v,) in con.execute(f"SELECT {c} FROM {t} WHERE {c} IS NOT NULL").fetchall()])
               for t in SHOP_TABLES for c, kind, *_ in con.execute(f"DESCRIBE {t}").fetchall()]
    held = {name: set(values) for name, _, values in columns}
    want = {}
    for child, kind, values in columns:
        for parent, other, theirs in columns:
            if child != parent and kind == other and held[child] & held[parent]:
                want[child, parent] = (len(held[child] & held[parent]) / len(held[child]),
                                       sum(v in held[parent] for v in values) / len(values), len(theirs) == len(held[parent]))
    found = {(r.child, r.parent): (r.containment, r.row_containment, r.parent_unique) for r in infer_relationships(spark, path).collect()}
    assert found == want
    for r in discover_relationships(spark, path).collect():
        assert found[r.child, r.parent][::2] == (r.containment, r.parent_unique)


@pytest.mark.parametrize("folder,tried", [("sf0.001", 20_000), ("odd", 5)])
def test_keys_equal_a_search_of_all_column_sets(spark, monkeypatch, folder, tried):
    monkeypatch.setattr(inference, "TRIED_ROWS", tried)
    monkeypatch.setattr(inference, "REFUTING_GROUPS", max(tried // 50, 2))
    path = os.path.join(data_root(), folder)
    con, want = duck_over(path), set()
    for table in SHOP_TABLES:
        names = [c for c, *_ in con.execute(f"DESCRIBE {table}").fetchall()]
        rows = con.execute(f"SELECT DISTINCT * FROM {table}").fetchall()
        keys: list[tuple[int, ...]] = []
        for size in range(1, len(names) + 1):
            for key in combinations(range(len(names)), size):
                if not any(set(k) <= set(key) for k in keys) and len({tuple(r[i] for i in key) for r in rows}) == len(rows):
                    keys.append(key)
        want |= {(table, ",".join(names[i] for i in key), any(r[i] is None for r in rows for i in key)) for key in keys}
    found = [tuple(r) for r in infer_table_keys(spark, path).collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_keys_of_small_tables(spark):
    schema = "a int, `b.c` string"
    tables = {"none": spark.createDataFrame([], schema), "one": spark.createDataFrame([(1, None), (1, None)], schema),
              "pair": spark.createDataFrame([(1, "x"), (1, "y"), (2, "x")], schema)}
    assert sorted(map(tuple, inference.infer_table_keys(tables).collect())) == [
        ("one", "a", False), ("one", "b.c", True), ("pair", "a,b.c", False)]


def test_any_period_is_counted_from_the_summaries(spark, scratch):
    # Made-up orders: ids in several summary rows, a repeated version, and nobody.
    rows = [(i, (i * 7919) % 90_000 if i % 9 else None, dt.date(2025, 1, 1 + i % 20), dt.datetime(2025, 2, 1)) for i in range(600)]
    rows += [(5, 77, dt.date(2025, 1, 9), dt.datetime(2025, 2, 2))]
    orders = spark.createDataFrame(rows, "order_id long, customer_id long, order_date date, received_at timestamp")
    write_daily_customers(orders, f"{scratch}/daily")
    summary = read_daily_customers(spark, f"{scratch}/daily")
    current = {r[0]: r for r in rows}.values()
    for first, last in ((1, 1), (3, 12), (1, 31), (25, 26)):
        want = {c for _, c, day, _ in current if c is not None and first <= day.day <= last}
        assert customers_between(summary, dt.date(2025, 1, first), dt.date(2025, 1, last)).first()[0] == len(want)


def test_equal_rows_are_found_by_their_key_alone(spark):
    rows = spark.createDataFrame([("a", None, "1"), ("a", "", "2"), ("b", "x", "3"), ("b", "x", "4")], "c0 string, c1 string, c2 string")
    assert inference._equal_rows(rows, ["c2"]) == []
    # NULL and an empty text are different values.
    assert set(inference._equal_rows(rows, ["c0", "c1"])) == {("b", "x", "3"), ("b", "x", "4")}
    assert len(set(inference._equal_rows(rows, ["c0"]))) == 4
