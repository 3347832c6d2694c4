"""Hand-computed answers on the small golden shop."""

from __future__ import annotations

import hashlib
from decimal import Decimal

import pytest

from saltveil.plans import analytics as A
from saltveil.plans import curated as C
from saltveil.plans import quality as Q
from tests.fixtures import golden_tables, fixed_salt, write_tables


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), golden_tables())


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_counts_and_lines(spark, shop):
    assert rows(A.count_orders(spark, shop)) == [(8,)]
    assert A.order_lines(spark, shop).count() == 9
    assert A.customer_order_rows(spark, shop).count() == 8


def test_revenue_with_and_without_refunds(spark, shop):
    assert rows(A.revenue_all_vs_completed(spark, shop)) == [(Decimal("751.50"), Decimal("631.50"))]


def test_orders_in_may(spark, shop):
    assert rows(A.orders_in_month(spark, shop)) == [(8, Decimal("751.50"))]
    assert rows(A.orders_in_month(spark, shop, statuses=["completed"])) == [(7, Decimal("631.50"))]


def test_category_revenue(spark, shop):
    got = sorted(rows(A.category_revenue(spark, shop)))
    assert got == [("Gadgets", Decimal("248.50")), ("Services", Decimal("200.00")), ("Widgets", Decimal("183.00"))]
    assert rows(A.top_category_completed(spark, shop)) == [("Gadgets", Decimal("248.50"))]


def test_count_and_revenue_pick_different_winners(spark, shop):
    by_orders = rows(A.top_customers_by_orders(spark, shop))
    assert by_orders == [("Liam Chen", 4), ("Ava Romano", 1), ("Ethan Brooks", 1), ("Mia Johnson", 1),
                         ("Noah Patel", 1)]
    by_revenue = rows(A.top_customers_by_revenue(spark, shop))
    assert by_revenue == [("Ethan Brooks", Decimal("440.00")), ("Noah Patel", Decimal("120.00")),
                          ("Mia Johnson", Decimal("98.00")), ("Ava Romano", Decimal("49.00")),
                          ("Liam Chen", Decimal("44.50"))]


def test_notes_reduced_to_lengths(spark, shop):
    got = dict(rows(C.curated_orders(spark, shop).select("order_id", "notes_len")))
    assert [got[i] for i in range(1, 9)] == [7, 7, 7, 7, 20, None, 28, None]


def test_pseudonym_equals_hashlib(spark, shop):
    got = dict(rows(C.curated_customers(spark, shop).select("customer_id", "email_hash")))
    assert got[1] == hashlib.sha256(("ava.romano@example.com" + fixed_salt(1)).encode()).hexdigest()
    assert len(got) == 5


def test_known_hash_vector():
    salt = "00000000000000000000000000000001"
    assert hashlib.sha256(("ava.romano@example.com" + salt).encode()).hexdigest() == \
        "93e6bad671318e8d1ad7f487d193bf175bf76fe291d02822cd1eb6f1d1f843b0"


def test_pseudonym_revenue_agrees_with_raw(spark, shop):
    by_hash = {r.revenue for r in A.revenue_by_pseudonym(spark, shop).collect()}
    assert by_hash == {Decimal("440.00"), Decimal("120.00"), Decimal("98.00"), Decimal("49.00"), Decimal("44.50")}


def test_signup_cohorts(spark, shop):
    got = sorted((r.cohort_month.month, r.order_month.month, r.n_customers, r.n_orders, r.revenue)
                 for r in A.signup_cohorts(spark, shop).collect())
    assert got == [(1, 5, 1, 1, Decimal("49.00")), (2, 5, 2, 5, Decimal("164.50")),
                   (3, 5, 1, 1, Decimal("98.00")), (4, 5, 1, 1, Decimal("440.00"))]


def test_clean_shop_has_no_constraint_findings(spark, shop):
    assert Q.orphan_orders(spark, shop).count() == 0
    assert Q.unexpected_order_statuses(spark, shop).count() == 0
    assert Q.unsalted_customers(spark, shop).count() == 0
    assert Q.duplicate_customer_keys(spark, shop).count() == 0


def test_filter_orders_by_status_and_half_open_range(spark, shop):
    from saltveil.operators.orders import filter_orders
    orders = spark.read.parquet(f"{shop}/shop_orders.parquet")
    got = sorted(r.order_id for r in filter_orders(orders, ["completed"], "2025-05-05", "2025-05-20").collect())
    assert got == [2, 3, 6]


def test_schema_drift_reports_unlisted_columns(spark, shop):
    got = {(r.table_name, r.column_name): (r.issue, r.n_values) for r in Q.check_schema_drift(spark, shop).collect()}
    assert got == {("shop_customers", "phone"): ("unlisted", 0),
                   ("shop_orders", "received_at"): ("unlisted", 8),
                   ("support_tickets", "subject"): ("unlisted", 2)}


def test_policies_compile_to_the_curated_columns(spark, shop):
    rows = C.apply_column_policies(spark, shop).collect()
    by_table = {}
    for r in sorted(rows, key=lambda r: (r.table_name, r.position)):
        by_table.setdefault(r.table_name, []).append((r.column_name, r.action, r.n_values))
    assert by_table["shop_customers"] == [("customer_id", "keep", 5), ("region", "keep", 5),
                                          ("signup_date", "keep", 5), ("email_hash", "hash", 5)]
    assert by_table["shop_orders"][-1] == ("notes_len", "length", 6)
    assert [c for c, _, _ in by_table["support_tickets"]] == ["ticket_id", "customer_id", "order_id", "opened_at",
                                                               "channel", "email_hash", "body_len"]
    assert by_table["support_tickets"][0][2] == 1


def test_profile_of_the_customer_table(spark, shop):
    got = {r.column_name: (r.data_type, r.n_rows, r.n_nulls, r.n_distinct)
           for r in Q.profile_columns(spark, shop).collect() if r.table_name == "shop_customers"}
    assert got["customer_id"] == ("bigint", 5, 0, 5)
    assert got["region"] == ("string", 5, 0, 3)
    assert got["phone"] == ("string", 5, 5, 0)
    assert got["signup_date"] == ("date", 5, 0, 5)


def test_five_customers_cannot_hide_in_groups_of_five(spark, shop):
    from saltveil.plans import privacy as P
    small = {(r.region, r.n_customers) for r in P.k_anonymity_report(spark, shop).collect()}
    assert small == {("West", 1), ("East", 1), ("Central", 1)}
    levels = {(r.level, r.signup_bucket) for r in P.generalize_signup_dates(spark, shop).collect()}
    assert levels == {("suppressed", None)}
    coarse = {(r.customer_id, r.level, str(r.signup_bucket)) for r in P.generalize_signup_dates(spark, shop, k=2).collect()}
    # West signed up in January and February (one quarter), East in February
    # and April (one year), Central has a single customer.
    assert coarse == {(1, "quarter", "2025-01-01"), (3, "quarter", "2025-01-01"), (2, "year", "2025-01-01"),
                      (5, "year", "2025-01-01"), (4, "suppressed", "None")}
