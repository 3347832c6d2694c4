"""Loading raw tables: every raw row is loaded, rejected with a reason, or collapsed."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saltveil import session
from saltveil.operators.loading import load_shop_tables, loaded_table
from saltveil.sources import schemas as S
from tests.fixtures import nullable

D, TS = dt.date, dt.datetime


def raw_tables(spark):
    # Made-up shop rows with planted defects.
    customers = [
        (1, "Ann", "ann@example.com", "West", D(2024, 1, 1), "555-0100"),
        (1, "Ann", "ann@example.com", "West", D(2024, 1, 1), "555-0100"),   # exact repeat
        (2, "Bob", "bob@example.com", "East", D(2024, 1, 2), "555-0101"),
        (2, "Bob", "bob2@example.com", "East", D(2024, 1, 2), "555-0101"),  # conflicting rows
        (3, "Cy", None, "North", D(2024, 1, 3), "555-0102"),                 # NULL required email
    ]
    products = [(10, "Widget", "Tools", Decimal("2.50")), (11, "Gizmo", None, Decimal("1.00"))]
    orders = [
        (100, 1, D(2024, 2, 1), "pending", None, TS(2024, 2, 1, 9)),
        (100, 1, D(2024, 2, 1), "completed", "ok", TS(2024, 2, 3, 9)),      # newer version
        (101, 2, D(2024, 2, 2), "completed", None, TS(2024, 2, 2, 9)),      # customer rejected
        (102, 1, D(2024, 2, 2), None, None, TS(2024, 2, 2, 9)),             # NULL status
    ]
    items = [(100, 10, 1), (100, 10, 2), (100, 11, 1), (101, 10, 1), (100, None, 1), (999, 10, 1),
             (100, 10, None)]
    schemas = {"shop_customers": S.CUSTOMERS, "shop_products": S.PRODUCTS, "shop_orders": S.ORDERS,
               "shop_order_items": S.ORDER_ITEMS}
    rows = {"shop_customers": customers, "shop_products": products, "shop_orders": orders,
            "shop_order_items": items}
    return {t: spark.createDataFrame(rows[t], nullable(schemas[t])) for t in rows}


def test_load_accounts_for_every_row(spark, scratch):
    raw = raw_tables(spark)
    report = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_rejected, r.rows_collapsed)
              for r in load_shop_tables(spark, raw, scratch).collect()}
    assert report["shop_customers"] == (5, 1, 3, 1)
    assert report["shop_products"] == (2, 1, 1, 0)
    assert report["shop_orders"] == (4, 1, 2, 1)
    assert report["shop_order_items"] == (7, 1, 5, 1)
    lines = [tuple(r) for r in loaded_table(spark, scratch, "shop_order_items").collect()]
    assert lines == [(100, 10, 3)]
    reasons = {r.reason for r in loaded_table(spark, scratch, "shop_order_items", quarantine=True).collect()}
    assert reasons == {"unknown order_id", "unknown product_id", "null product_id", "null quantity"}
    assert loaded_table(spark, scratch, "shop_orders").first().status == "completed"


def test_rerun_replaces_the_loaded_tables(spark, scratch):
    raw = raw_tables(spark)
    load_shop_tables(spark, raw, scratch)
    load_shop_tables(spark, raw, scratch)
    assert loaded_table(spark, scratch, "shop_customers").count() == 1
    assert loaded_table(spark, scratch, "shop_order_items").count() == 1


def test_a_value_that_would_be_rounded_fails_the_load(spark, scratch):
    raw = raw_tables(spark)
    price = F.when(F.col("product_id") == 10, F.lit("1.239")).otherwise(F.lit("1.5"))
    raw["shop_products"] = raw["shop_products"].withColumn("unit_price", price)
    with pytest.raises(ValueError, match="unit_price': 1"):
        load_shop_tables(spark, raw, scratch)


def test_a_missing_phone_is_loaded(spark, scratch):
    raw = raw_tables(spark)
    raw["shop_customers"] = raw["shop_customers"].withColumn("phone", F.lit(None).cast("string"))
    load_shop_tables(spark, raw, scratch)
    assert loaded_table(spark, scratch, "shop_customers").count() == 1


def test_more_rows_are_shuffled_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    deal = lambda: spark.range(5000).groupBy(F.col("id") % 1000).count().rdd.getNumPartitions()
    before = deal()
    with session.sized_shuffles(spark, 5000):
        assert deal() == 50
    assert deal() == before < 50
