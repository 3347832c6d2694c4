"""Distributed numbering, connected components and the approximate jobs,
each against a brute-force answer."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from saltveil.operators import identity
from saltveil.operators.identity import connected_components, identity_clusters
from saltveil.operators.privacy import texts_containing
from saltveil.operators.ranking import assign_consecutive
from saltveil.plans import analytics as A
from saltveil.plans import audits as V
from saltveil.plans.jobs import assign_ticket_numbers
from saltveil.sources.tables import Shop
from tests.conftest import data_root


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_consecutive_numbers_match_a_global_sort(spark, partitions):
    rows = [(i, (i * 7919) % 50) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, k long").repartition(5)
    got = assign_consecutive(df, [F.col("k").asc(), F.col("id").asc()], "n", num_partitions=partitions)
    got = {r.id: r.n for r in got.collect()}
    want = {id_: n for n, (id_, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])), start=1)}
    assert got == want


def test_ticket_numbers_are_a_gapless_sequence(spark, sf_dir):
    got = assign_ticket_numbers(spark, sf_dir)
    stats = got.agg(F.count("*").alias("n"), F.min("ticket_no").alias("lo"), F.max("ticket_no").alias("hi"),
                    F.count_distinct("ticket_no").alias("d")).first()
    assert (stats.lo, stats.hi, stats.d) == (1, stats.n, stats.n)


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    nodes = list(range(1, 41))
    edges = [(i, i + 1) for i in range(1, 15)] + [(20, 39), (39, 21), (30, 31), (40, 17)]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node long"),
                               spark.createDataFrame(edges, "src long, dst long"))
    assert {r.node: r.label for r in got.collect()} == union_find(nodes, edges)


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    follow = identity._to_roots
    monkeypatch.setattr(identity, "_to_roots", lambda parents: rounds.append(1) or follow(parents))
    # A chain of 1,000 nodes whose ids rise and fall along the way.
    chain = [i * 617 % 1009 for i in range(1000)]
    got = connected_components(spark.createDataFrame([(n,) for n in chain], "node long"),
                               spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long"))
    assert {r.label for r in got.collect()} == {0} and len(rounds) <= 10


def test_many_emails_without_a_sign_or_with_one_local_part(spark):
    # Invented addresses of one shop's customers: all start alike, or lack an '@'.
    emails = [f"info@{i}.example" for i in range(20_000)] + [f"user{i:05d}" for i in range(20_000)]
    texts = [(i, f"write to info@{i * 50}.example today") for i in range(300)] + [(999, "ask USER00042!"), (1000, "info@ user")]
    got = {r.text_id for r in texts_containing(spark.createDataFrame(texts, "text_id long, text string"),
                                               spark.createDataFrame([(e,) for e in emails], "email string")).collect()}
    assert got == set(range(300)) | {999}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_identity_clusters_against_brute_force(spark, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    shop = Shop(spark, path)
    cust = shop.customers.select("customer_id", "email", "phone").collect()
    tickets = shop.tickets.select("customer_id", "email").collect()

    def norm_email(e):
        e = e.strip().lower() if e is not None else None
        return e or None

    def norm_phone(p):
        d = "".join(ch for ch in (p or "") if ch.isdigit())
        return d if len(d) >= 10 else None

    ids = sorted({r.customer_id for r in cust})
    edges = []
    by_email, by_phone = {}, {}
    for r in cust:
        if norm_email(r.email):
            by_email.setdefault(norm_email(r.email), set()).add(r.customer_id)
        if norm_phone(r.phone):
            by_phone.setdefault(norm_phone(r.phone), set()).add(r.customer_id)
    for group in list(by_email.values()) + list(by_phone.values()):
        g = sorted(group)
        edges += [(g[0], x) for x in g[1:]]
    for t in tickets:
        e = norm_email(t.email)
        if t.customer_id in set(ids) and e in by_email:
            edges += [(t.customer_id, x) for x in by_email[e]]
    want = union_find(ids, edges)
    got = {r.customer_id: r.cluster_id for r in identity_clusters(shop.customers, shop.tickets).collect()}
    assert got == want


def test_identity_clusters_normalise_each_table_once(spark, small_dir, monkeypatch):
    members, star_edges = [], identity.star_edges
    monkeypatch.setattr(identity, "star_edges", lambda df, *names: members.append(df) or star_edges(df, *names))
    shop = Shop(spark, small_dir)
    identity_clusters(shop.customers, shop.tickets)
    # Links are made of stored rows, not of the tables again.
    assert len(members) == 2 and not any("FileScan" in df._jdf.queryExecution().toString() for df in members)


def test_texts_containing_equals_brute_force(spark):
    # Made-up texts and emails, including a match inside a longer token and a case change.
    texts = [(1, "mail ANA.B@x.org now"), (2, "xana.b@x.org"), (3, "ana.b@x.or"), (4, "no at sign"),
             (5, "two @ signs ana.b@x.org@"), (6, None), (7, "b@y.com")]
    emails = [(" ana.b@x.org ",), ("b@y.com",), (None,), ("zed@q.net",)]
    got = {r.text_id for r in texts_containing(spark.createDataFrame(texts, "text_id long, text string"),
                                               spark.createDataFrame(emails, "email string")).collect()}
    norm = [e.strip().lower() for (e,) in emails if e is not None]
    want = {i for i, t in texts if t is not None and any(e in t.lower() for e in norm)}
    assert got == want == {1, 2, 5, 7}


def test_approx_distinct_buyers_within_bounds(spark, sf_dir, duck):
    got = {r.month: r.n_buyers for r in A.approx_distinct_buyers_by_month(spark, sf_dir).collect()}
    exact = dict(duck.execute("""
        WITH cur AS (SELECT * FROM shop_orders
                     QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1)
        SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_id)
        FROM cur WHERE customer_id IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= (0.05 * n if n > 100 else 5), month


def test_approx_quantiles_within_rank_bounds(spark, sf_dir, duck):
    values = duck.execute("""
        WITH cur AS (SELECT * FROM shop_orders
                     QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1),
        v AS (SELECT i.order_id, sum(i.quantity * p.unit_price) AS value FROM shop_order_items i
              JOIN shop_products p ON p.product_id = i.product_id GROUP BY i.order_id)
        SELECT CAST(date_trunc('month', cur.order_date) AS DATE), v.value FROM cur JOIN v USING (order_id)
        WHERE v.value IS NOT NULL""").fetchall()
    per_month = {}
    for m, v in values:
        per_month.setdefault(m, []).append(v)
    for r in A.approx_order_value_quantiles(spark, sf_dir).collect():
        vals = sorted(per_month[r.month])
        n = len(vals)
        assert r.n_orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (r.month, q)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (r.month, q)


def test_approx_leaks_never_undercount(spark, sf_dir):
    exact = {(r.table_name, r.column_name, r.source_column): r.n_cells
             for r in V.raw_value_leaks(spark, sf_dir).collect()}
    for r in V.approx_raw_value_leaks(spark, sf_dir).collect():
        e = exact.get((r.table_name, r.column_name, r.source_column), 0)
        assert e <= r.n_cells <= e + 0.01 * r.n_scanned


@pytest.mark.parametrize("partitions", [1, 4, 16])
def test_previous_in_key_with_a_hot_key(spark, partitions):
    from saltveil.operators.ranking import previous_in_key
    # One key holds most rows, so it spans several range partitions.
    rows = [(1, t, f"s{t % 3}") for t in range(300)] + [(k, t, f"s{(k + t) % 2}") for k in range(2, 40)
                                                       for t in range(k % 4)]
    df = spark.createDataFrame(rows, "k long, t long, s string")
    got = {(r.k, r.t): (r._has_prev, r._prev_s)
           for r in previous_in_key(df, "k", ["t"], ["s"], num_partitions=partitions).collect()}
    want = {}
    for k, t, s in rows:
        prev = [r for r in rows if r[0] == k and r[1] < t]
        want[(k, t)] = (True, max(prev, key=lambda r: r[1])[2]) if prev else (False, None)
    assert {key: v[0] for key, v in got.items()} == {key: v[0] for key, v in want.items()}
    assert {key: v[1] for key, v in got.items() if v[0]} == {key: v[1] for key, v in want.items() if v[0]}


def test_texts_containing_handles_emails_without_at(spark):
    # Made-up texts and malformed emails (one without '@', one blank).
    texts = [(1, "contact: JOHN.DOE please"), (2, "nothing here"), (3, "a@b.co")]
    emails = [("john.doe",), ("a@b.co",)]
    got = {r.text_id for r in texts_containing(spark.createDataFrame(texts, "text_id long, text string"),
                                               spark.createDataFrame(emails, "email string")).collect()}
    assert got == {1, 3}
    blank = spark.createDataFrame([("  ",)], "email string")
    got = {r.text_id for r in texts_containing(spark.createDataFrame(texts, "text_id long, text string"),
                                               blank).collect()}
    assert got == {1, 2, 3}
