"""Streaming jobs: the final result equals the batch answer, across restarts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.operators.masking import curated_orders
from saltveil.operators.orders import summed_lines
from saltveil.sources.schemas import ORDERS, SIGNUP_FEED
from saltveil.sources.tables import Shop
from saltveil.streaming.early_orders import read_early_orders, start_early_orders
from saltveil.streaming.orders import (read_curated_orders, read_order_counts_by_day, start_curated_orders,
                                       start_order_counts_by_day)
from saltveil.streaming import revenue
from saltveil.streaming.revenue import read_category_revenue, start_category_revenue
from saltveil.streaming.salts import read_synced_vault, start_salt_sync
from saltveil.streaming.top_customers import read_top_customers, start_top_customers
from tests.fixtures import fixed_salt


def land(df, folder, pieces, order_col="received_at"):
    """Write the rows as ``pieces`` successive files, earliest arrivals first."""
    bounds = df.agg(F.min(F.unix_micros(order_col)), F.max(F.unix_micros(order_col))).first()
    span = bounds[1] - bounds[0] + 1
    tagged = df.withColumn("_p", F.floor((F.unix_micros(order_col) - F.lit(bounds[0])) * pieces / F.lit(span)))
    return [tagged.where(F.col("_p") == i).drop("_p") for i in range(pieces)]


def test_curated_orders_stream_survives_restarts(spark, small_dir, scratch):
    orders = Shop(spark, small_dir).orders
    parts = land(orders, scratch, 4)
    source, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    # Newest rows land first here, so late versions must not overwrite newer ones.
    for part in reversed(parts[2:]):
        part.write.mode("append").parquet(source)
    start_curated_orders(spark, source, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    for part in parts[:2]:
        part.write.mode("append").parquet(source)
    start_curated_orders(spark, source, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    # A restart with nothing new changes nothing.
    start_curated_orders(spark, source, sink, ckpt).awaitTermination()
    got = sorted(map(tuple, read_curated_orders(spark, sink).collect()))
    want = sorted(map(tuple, curated_orders(orders).collect()))
    assert got == want
    assert "notes" not in spark.read.parquet(sink).columns


def test_order_counts_stream_counts_each_order_once(spark, small_dir, scratch):
    orders = Shop(spark, small_dir).orders
    source, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    parts = land(orders, scratch, 3)
    parts[0].write.mode("append").parquet(source)
    start_order_counts_by_day(spark, source, sink, ckpt).awaitTermination()
    for p in parts[1:]:
        p.write.mode("append").parquet(source)
    # Re-delivered rows: the first slice lands again.
    parts[0].write.mode("append").parquet(source)
    start_order_counts_by_day(spark, source, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    got = {r.order_date: r.n_orders for r in read_order_counts_by_day(spark, sink).collect()}
    want = {r.order_date: r.n for r in
            orders.groupBy("order_date").agg(F.count_distinct("order_id").alias("n")).collect()}
    assert got == want


def test_order_counts_stream_holds_no_orders_in_memory(spark, small_dir, scratch):
    source, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    Shop(spark, small_dir).orders.write.parquet(source)
    query = start_order_counts_by_day(spark, source, f"{scratch}/sink", ckpt)
    query.awaitTermination()
    assert sum(s["numRowsTotal"] for s in query.lastProgress["stateOperators"]) == 0
    seen = spark.read.parquet(f"{ckpt}/seen_orders").select("month", F.col("_metadata.file_path").alias("file"))
    assert seen.groupBy("month").agg(F.count_distinct("file").alias("n")).agg(F.max("n")).first()[0] == 1


def files_per_part(table):
    """How many files the parts of a stored table have at most for one batch."""
    found = table.select("_gen", F.col("_metadata.file_path").alias("file"), F.regexp_extract("_metadata.file_path", "/((part|day)=[^/]+)/", 1).alias("part"))
    return found.groupBy("_gen", "part").agg(F.count_distinct("file").alias("n")).agg(F.max("n")).first()[0]


def test_category_revenue_is_current_after_every_batch(spark, small_dir, scratch, monkeypatch):
    shop = Shop(spark, small_dir)
    monkeypatch.setattr(revenue, "PART_IDS", 500)
    parts = land(shop.orders, scratch, 4)
    source, path = f"{scratch}/landing", f"{scratch}/revenue"
    order = [2, 0, 3, 1, 0]  # Late versions, and one slice delivered again.
    for i, piece in enumerate(order):
        parts[piece].write.mode("append").parquet(source)
        start_category_revenue(spark, source, shop.items, shop.products, path).awaitTermination()
        arrived = reduce(DataFrame.unionAll, [parts[p] for p in set(order[:i + 1])])
        completed = summed_lines(arrived, shop.items, shop.products, "category").where("status = 'completed'")
        want = completed.groupBy(F.trunc("order_date", "month"), "category").agg(F.count("*"), F.sum("amount"))
        assert sorted(map(tuple, read_category_revenue(spark, path).collect())) == sorted(map(tuple, want.collect()))
    assert files_per_part(spark.read.parquet(f"{path}/orders")) == 1
    # A batch that runs again after a stop writes its rows a second time.
    before = sorted(map(tuple, read_category_revenue(spark, path).collect()))
    for name in ("changes", "orders"):
        again = spark.read.parquet(f"{path}/{name}").where(F.col("_gen") == 1).checkpoint()
        writer = again.write.mode("append")
        (writer.partitionBy("part") if name == "orders" else writer).parquet(f"{path}/{name}")
    start_category_revenue(spark, source, shop.items, shop.products, path).awaitTermination()
    assert sorted(map(tuple, read_category_revenue(spark, path).collect())) == before


def test_top_customers_of_each_day_in_any_order_of_arrival(spark, scratch):
    rng = random.Random(8)
    # Made-up orders: versions with another customer or none, repeats, and days that bring only later versions.
    rows = [(i, rng.choice([1, 1, 2, 3, 4, 5, 6, 7, None]), dt.date(2025, 1, 1), "pending", None,
             dt.datetime(2025, 1, rng.randint(1, 25), rng.randint(0, 23))) for i in rng.choices(range(90), k=260)]
    rows = list({(r[0], r[5]): r for r in rows}.values())
    source, path, seen = f"{scratch}/landing", f"{scratch}/top", []
    for part in (rows[150:], rows[:80], rows[80:150] + rows[:20]):
        spark.createDataFrame(part, ORDERS).write.mode("append").parquet(source)
        start_top_customers(spark, source, path).awaitTermination()
        seen += part
        first = {}
        for r in sorted(seen, key=lambda r: r[5]):
            first.setdefault(r[0], r)
        want = []
        for day in sorted({r[5].date() for r in seen}):
            n = Counter(r[1] for r in first.values() if r[1] and r[5].date() <= day)
            want += [(day, i, c, k) for i, (c, k) in enumerate(sorted(n.items(), key=lambda x: (-x[1], x[0]))[:5], 1)]
        assert sorted(map(tuple, read_top_customers(spark, path).collect())) == want
    assert files_per_part(spark.read.parquet(f"{path}/orders")) == 1


def test_early_orders_are_reported_once_at_any_pace(spark, scratch):
    day = lambda n, hour=0: dt.datetime(2025, 1, n, hour)
    order = lambda i, customer, at: (i, customer, dt.date(2025, 1, 1), "pending", None, at)
    signup = lambda customer, at: (customer, "Made Up", None, "West", dt.date(2025, 1, 1), None, at)
    known = spark.createDataFrame([(1,)], "customer_id long")
    source, feed, path = f"{scratch}/orders", f"{scratch}/signups", f"{scratch}/early"

    def run(orders, signups):
        spark.createDataFrame(orders, ORDERS).write.mode("append").parquet(source)
        spark.createDataFrame(signups, SIGNUP_FEED).write.mode("append").parquet(feed)
        start_early_orders(spark, source, feed, known, path).awaitTermination()
        return sorted((r.order_id, r.customer_arrived_at) for r in read_early_orders(spark, path).collect())

    # Orders run far ahead of the signups: nothing can be said yet.
    assert run([order(1, 1, day(1)), order(2, 2, day(2)), order(3, 3, day(2)), order(4, None, day(2)), order(5, 5, day(3)), order(6, 6, day(3)),
                order(7, 7, day(28))], [signup(3, day(2))]) == []
    # A later version names a customer; a signup comes twice.
    assert run([order(4, 9, day(29)), order(2, 2, day(29))], [signup(2, day(9)), signup(2, day(9, 5)), signup(8, day(9, 6))]) == [(2, day(9))]
    assert run([], [signup(5, day(12))]) == [(2, day(9)), (5, None), (6, None)]
    assert run([], []) == [(2, day(9)), (5, None), (6, None)]
    assert sorted(r.order_id for r in read_early_orders(spark, path, ended=True).collect()) == [2, 5, 6, 7]
    assert files_per_part(spark.read.parquet(f"{path}/waiting")) == 1


def test_salt_stream_keeps_stored_salts_and_salts_each_id_once(spark, scratch):
    vault = f"{scratch}/vault"
    stored = spark.createDataFrame([(1, fixed_salt(1))], "customer_id long, salt string")
    schema = ("customer_id long, name string, email string, region string, signup_date date, "
              "phone string, received_at timestamp")
    # Made-up signups; customer 2 arrives twice with a corrected email.
    rows = [(1, "A", "a@example.com", "West", dt.date(2025, 1, 1), None, dt.datetime(2025, 12, 20)),
            (2, "B", "b@example.com", "West", dt.date(2025, 1, 1), None, dt.datetime(2025, 12, 21)),
            (2, "B", "B@example.com", "West", dt.date(2025, 1, 1), None, dt.datetime(2025, 12, 22)),
            (3, "C", "c@example.com", "East", dt.date(2025, 1, 1), None, dt.datetime(2025, 12, 23))]
    source, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    spark.createDataFrame(rows[:2], schema).write.mode("append").parquet(source)
    start_salt_sync(spark, source, vault, ckpt, base=stored).awaitTermination()
    before = {r.customer_id: r.salt for r in read_synced_vault(spark, vault).collect()}
    spark.createDataFrame(rows[2:], schema).write.mode("append").parquet(source)
    start_salt_sync(spark, source, vault, ckpt, base=stored).awaitTermination()
    after = {r.customer_id: r.salt for r in read_synced_vault(spark, vault).collect()}
    assert set(after) == {1, 2, 3} and read_synced_vault(spark, vault).count() == 3
    assert after[1] == fixed_salt(1) and after[2] == before[2]
    assert len(set(after.values())) == 3
