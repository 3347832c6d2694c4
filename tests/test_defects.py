"""Planted defects: each check must find what was planted (an empty result on
clean data proves nothing)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saltveil.operators import audit as V
from saltveil.operators import masking as M
from saltveil.operators import quality as Q
from saltveil.operators.analytics import revenue_all_vs_completed
from saltveil.operators.analytics import top_customers_by_revenue
from saltveil.operators.orders import order_lines, orders_with_value
from saltveil.operators.publish import PublishError, publish_curated, published_version
from saltveil.plans import quality as QP
from saltveil.sources import schemas as S
from saltveil.sources.tables import conform_strict
from tests.fixtures import fixed_salt, golden_tables, nullable, write_tables

D = dt.date


def frame(spark, name, rows=None, overrides=None):
    tables = golden_tables()
    base_rows, schema = tables[name]
    return spark.createDataFrame(rows if rows is not None else base_rows, nullable(schema))


def test_price_that_does_not_fit_fails_the_read(spark, scratch):
    wide = T.StructType([T.StructField("product_id", T.LongType()), T.StructField("name", T.StringType()),
                         T.StructField("category", T.StringType()), T.StructField("unit_price", T.DecimalType(12, 2))])
    spark.createDataFrame([(1, "Big", "X", Decimal("123456789.00")), (2, "Ok", "X", Decimal("1.00"))], wide) \
        .write.parquet(f"{scratch}/shop_products.parquet")
    with pytest.raises(ValueError, match="unit_price"):
        QP.read_with_schema(spark, scratch)


def test_rounding_is_a_misfit_too(spark):
    wide = T.StructType([T.StructField("product_id", T.LongType()), T.StructField("name", T.StringType()),
                         T.StructField("category", T.StringType()), T.StructField("unit_price", T.DecimalType(10, 3))])
    df = spark.createDataFrame([(1, "A", "X", Decimal("1.005"))], wide)
    with pytest.raises(ValueError):
        conform_strict(df, S.PRODUCTS)


def test_null_email_gives_null_hash_and_is_counted(spark):
    rows = golden_tables()["shop_customers"][0] + [(9, "No Mail", None, "West", D(2025, 1, 1), None)]
    cust = frame(spark, "shop_customers", rows)
    vault = spark.createDataFrame([(i, fixed_salt(i)) for i in (1, 2, 3, 4, 5, 9)], "customer_id long, salt string")
    got = dict((r.customer_id, r.email_hash) for r in M.curated_customers(cust, vault).collect())
    assert got[9] is None and got[1] is not None
    nulls = {r.column_name: r.null_rows for r in Q.null_counts(cust, "shop_customers", ["email"]).collect()}
    assert nulls == {"email": 1}


def test_shared_email_gives_different_pseudonyms(spark):
    rows = [(1, "A", "same@example.com", "West", D(2025, 1, 1), None),
            (2, "B", "same@example.com", "West", D(2025, 1, 1), None)]
    vault = spark.createDataFrame([(1, fixed_salt(1)), (2, fixed_salt(2))], "customer_id long, salt string")
    hashes = [r.email_hash for r in M.curated_customers(frame(spark, "shop_customers", rows), vault).collect()]
    assert len(set(hashes)) == 2


def test_lengths_count_code_points(spark):
    # Made-up notes: empty, emoji with a trailing space, a tab.
    rows = [(1, 1, D(2025, 5, 1), "completed", "", dt.datetime(2025, 5, 1)),
            (2, 1, D(2025, 5, 1), "completed", "ok \U0001F600 ", dt.datetime(2025, 5, 1)),
            (3, 1, D(2025, 5, 1), "completed", "a\tb", dt.datetime(2025, 5, 1))]
    got = dict((r.order_id, r.notes_len) for r in M.curated_orders(frame(spark, "shop_orders", rows)).collect())
    assert got == {1: 0, 2: 5, 3: 3}


def test_bad_hash_shapes_are_counted(spark):
    good = "a" * 64
    df = spark.createDataFrame([(good,), (good.upper(),), (good[:63],), (good + "\n",), (None,)], "email_hash string")
    row = V.hash_format({"t": df}, [("t", "email_hash")]).first()
    assert (row.n_rows, row.n_bad) == (5, 3)


def test_different_vaults_break_the_hash_join(spark):
    cust = frame(spark, "shop_customers")
    tickets = frame(spark, "support_tickets")
    rules = M.rules_for(frame(spark, "column_policies"), "support_tickets")
    vault_a = spark.createDataFrame([(i, fixed_salt(i)) for i in range(1, 6)], "customer_id long, salt string")
    vault_b = spark.createDataFrame([(i, fixed_salt(100 + i)) for i in range(1, 6)], "customer_id long, salt string")
    cc = M.curated_customers(cust, vault_a)
    same = M.curated_tickets(tickets, vault_a, rules)
    other = M.curated_tickets(tickets, vault_b, rules)
    assert cc.join(same, "email_hash").count() == 1
    assert cc.join(other, "email_hash").count() == 0
    assert V.pseudonym_consistency(cc, other).first().n_mismatched == 1


def test_raw_value_under_a_harmless_name_is_found(spark):
    # Made-up curated table that leaks an email and a salt under innocent names.
    curated = {"shop_orders": spark.createDataFrame(
        [("completed", "ava.romano@example.com"), ("pending", fixed_salt(1)), ("pending", "fine")],
        "status string, comment string")}
    sources = {"shop_customers.email": frame(spark, "shop_customers").select("email"),
               "salt_keys.salt": spark.createDataFrame([(fixed_salt(1),)], "salt string")}
    got = {(r.column_name, r.source_column): r.n_cells for r in V.raw_value_leaks(curated, sources).collect()}
    assert got == {("comment", "shop_customers.email"): 1, ("comment", "salt_keys.salt"): 1}
    approx = {(r.column_name, r.source_column): (r.n_cells, r.n_scanned)
              for r in V.approx_raw_value_leaks(spark, curated, sources).collect()}
    assert approx[("comment", "shop_customers.email")] == (1, 3)
    assert approx[("status", "salt_keys.salt")] == (0, 3)


def test_forbidden_column_is_listed(spark):
    curated = {"shop_customers": spark.createDataFrame([(1, "x@example.com")], "customer_id long, email string"),
               "shop_products": spark.createDataFrame([(1, "Widget")], "product_id long, name string")}
    assert V.forbidden_columns(spark, curated).first().raw_cols == "shop_customers.email"
    clean = {"shop_products": curated["shop_products"]}
    assert V.forbidden_columns(spark, clean).first().raw_cols is None


def test_missing_policy_column_is_fatal_and_new_column_unlisted(spark):
    policies = frame(spark, "column_policies")
    renamed = frame(spark, "shop_customers").withColumnRenamed("email", "mail")
    with pytest.raises(M.PolicyError):
        M.apply_policy(renamed, M.rules_for(policies, "shop_customers"), frame(spark, "salt_keys"))
    drift = {(r.column_name, r.issue): r.n_values
             for r in Q.check_drift(spark, policies, {"shop_customers": renamed}).collect()}
    assert drift[("email", "missing")] is None
    assert ("mail", "unlisted") in drift and ("phone", "unlisted") in drift


def test_no_completed_orders_gives_null_not_zero(spark):
    rows = [(1, 1, D(2025, 5, 1), "refunded", None, dt.datetime(2025, 5, 1))]
    lines = order_lines(frame(spark, "shop_orders", rows), frame(spark, "shop_order_items"),
                        frame(spark, "shop_products"))
    row = revenue_all_vs_completed(lines).first()
    assert row.revenue_all == Decimal("12.00") and row.revenue_completed is None


def test_repeated_and_orphan_keys_are_reported(spark):
    items = frame(spark, "shop_order_items", [(1, 1, 1), (1, 1, 2), (None, 1, 1), (99, 1, 1), (1, 77, 1)])
    dup = {(r.order_id, r.product_id): r.n_rows
           for r in Q.repeated_keys(items, ["order_id", "product_id"], include_null_parts=True).collect()}
    assert dup == {(1, 1): 2, (None, 1): 1}
    orph = {(r.order_id, r.product_id): r.missing for r in
            Q.orphan_order_items(items, frame(spark, "shop_orders"), frame(spark, "shop_products")).collect()}
    assert orph == {(99, 1): "order", (1, 77): "product"}


def test_publication_refuses_a_leak_and_promotes_nothing(spark, scratch):
    folder = write_tables(spark, f"{scratch}/raw", golden_tables())
    raw = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in
           ("shop_customers", "shop_products", "shop_orders", "shop_order_items", "support_tickets")}
    # A product named like a customer makes the curated products leak a raw name.
    raw["shop_products"] = raw["shop_products"].withColumn(
        "name", F.when(F.col("product_id") == 1, F.lit("Ava Romano")).otherwise(F.col("name")))
    spark.read.parquet(f"{folder}/salt_keys.parquet").write.parquet(f"{scratch}/vault")
    sensitive = {"shop_customers.name": raw["shop_customers"].select("name")}
    policies = spark.read.parquet(f"{folder}/column_policies.parquet")
    with pytest.raises(PublishError, match="raw_value_leaks"):
        publish_curated(spark, raw, policies, f"{scratch}/vault", f"{scratch}/curated", sensitive)
    assert published_version(spark, f"{scratch}/curated") is None
    assert not os.path.exists(f"{scratch}/curated")


def test_clean_publication_is_promoted(spark, scratch):
    folder = write_tables(spark, f"{scratch}/raw", golden_tables())
    raw = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in
           ("shop_customers", "shop_products", "shop_orders", "shop_order_items", "support_tickets")}
    spark.read.parquet(f"{folder}/salt_keys.parquet").write.parquet(f"{scratch}/vault")
    policies = spark.read.parquet(f"{folder}/column_policies.parquet")
    sensitive = {"shop_customers.name": raw["shop_customers"].select("name"),
                 "shop_customers.email": raw["shop_customers"].select("email")}
    out = {r.table_name: (r.n_rows, r.columns)
           for r in publish_curated(spark, raw, policies, f"{scratch}/vault", f"{scratch}/curated", sensitive).collect()}
    assert out["shop_customers"] == (5, "customer_id,region,signup_date,email_hash")
    assert out["shop_orders"] == (8, "order_id,customer_id,order_date,status,notes_len")
    assert out["support_tickets"][1] == "ticket_id,customer_id,order_id,opened_at,channel,email_hash,body_len"
    version = published_version(spark, f"{scratch}/curated")
    assert version is not None
    assert spark.read.parquet(f"{version}/shop_customers").columns == ["customer_id", "region", "signup_date",
                                                                       "email_hash"]


def test_top_customers_have_lines(spark):
    orders = frame(spark, "shop_orders")
    items = frame(spark, "shop_order_items", [(1, 1, None), (2, 1, 3)])
    valued = orders_with_value(orders, items, frame(spark, "shop_products"), lines_only=True)
    found = {r.name: r.revenue for r in top_customers_by_revenue(frame(spark, "shop_customers"), valued, 5).collect()}
    buyers = {r.customer_id for r in orders.where("order_id IN (1, 2)").collect()}
    names = {r.name for r in frame(spark, "shop_customers").collect() if r.customer_id in buyers}
    assert set(found) == names
