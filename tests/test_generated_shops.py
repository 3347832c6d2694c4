"""Generated small shops with odd rows, checked against a plain-Python answer."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from saltveil.operators.analytics import (category_revenue, monthly_orders, refund_rate_by_category,
                                          revenue_all_vs_completed)
from saltveil.operators.orders import order_lines, orders_with_value, summed_lines

STATUSES = ["completed", "refunded", "pending", "Completed", "completed ", None]

order_rows = st.lists(st.tuples(
    st.integers(1, 8),                                   # order_id (repeats are versions)
    st.one_of(st.none(), st.integers(1, 4)),             # customer_id
    st.integers(0, 70),                                  # order day offset
    st.sampled_from(STATUSES),
    st.integers(0, 5),                                   # arrival hour
), min_size=1, max_size=20)
item_rows = st.lists(st.tuples(
    st.integers(1, 10),                                  # order_id, some unknown
    st.one_of(st.none(), st.integers(1, 5)),             # product_id, 5 is unknown
    st.one_of(st.none(), st.integers(-1, 7)),            # quantity, odd values included
), max_size=25)

PRICES = {1: Decimal("12.00"), 2: Decimal("0.00"), 3: Decimal("8.50"), 4: Decimal("120.99")}
# Categories as stored: case and a trailing space make distinct categories.
CATEGORIES = {1: "Tools", 2: "tools ", 3: "Tools", 4: "Garden"}


def build(spark, orders, items):
    base = dt.date(2025, 1, 1)
    # Versions of one order share their arrival hour only when they are the same row.
    seen, rows = {}, []
    for oid, cid, day, status, hour in orders:
        key = (oid, hour)
        if key in seen:
            rows.append(seen[key])
            continue
        row = (oid, cid, base + dt.timedelta(days=day), status, None, dt.datetime(2025, 3, 1, hour))
        seen[key] = row
        rows.append(row)
    o = spark.createDataFrame(rows, "order_id long, customer_id long, order_date date, status string, "
                                    "notes string, received_at timestamp")
    i = spark.createDataFrame(items, "order_id long, product_id long, quantity int")
    p = spark.createDataFrame([(k, f"p{k}", CATEGORIES[k], v) for k, v in PRICES.items()],
                              "product_id long, name string, category string, unit_price decimal(10,2)")
    return rows, o, i, p


def brute_force(rows, items):
    current = {}
    for r in rows:
        if r[0] not in current or r[5] > current[r[0]][5]:
            current[r[0]] = r
    amounts = []
    for oid, pid, q in items:
        if oid in current and pid in PRICES:
            amounts.append((current[oid], None if q is None else q * PRICES[pid]))
    def total(vals):
        vals = [v for v in vals if v is not None]
        return sum(vals, Decimal("0.00")) if vals else None
    rev_all = total(a for _, a in amounts)
    rev_completed = total(a for o, a in amounts if o[3] == "completed")
    months = {}
    for o in current.values():
        m = o[2].replace(day=1)
        months.setdefault(m, [0, []])[0] += 1
    for o, a in amounts:
        months[o[2].replace(day=1)][1].append(a)
    by_category = {}
    for o, a, cat in ((o, a, CATEGORIES[pid]) for (o, a), (_, pid, _) in
                      zip(amounts, [it for it in items if it[0] in current and it[1] in PRICES])):
        by_category.setdefault(cat, []).append((o[3], a))
    completed = {c: total(a for st_, a in v if st_ == "completed") for c, v in by_category.items()
                 if any(st_ == "completed" for st_, _ in v)}
    refunds = {}
    for c, v in by_category.items():
        every, refunded = total(a for _, a in v), total(a for st_, a in v if st_ == "refunded")
        share = None if every is None or every == 0 else (0.0 if refunded is None else float(refunded) / float(every))
        refunds[c] = (len(v), every, refunded, share)
    return rev_all, rev_completed, {m: (n, total(v)) for m, (n, v) in months.items()}, completed, refunds


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(orders=order_rows, items=item_rows)
def test_revenue_and_months_match_brute_force(spark, orders, items):
    rows, o, i, p = build(spark, orders, items)
    want_all, want_completed, want_months, want_categories, want_refunds = brute_force(rows, items)
    got = revenue_all_vs_completed(order_lines(o, i, p)).first()
    assert (got.revenue_all, got.revenue_completed) == (want_all, want_completed)
    got_months = {r.month: (r.n_orders, r.order_value) for r in monthly_orders(orders_with_value(o, i, p)).collect()}
    assert got_months == want_months
    lines = summed_lines(o, i, p, "category")
    assert {r.category: r.revenue for r in category_revenue(lines).collect()} == want_categories
    got_refunds = {r.category: (r.n_lines, r.revenue_all, r.revenue_refunded, r.refund_share)
                   for r in refund_rate_by_category(lines).collect()}
    assert got_refunds.keys() == want_refunds.keys()
    for c, (n, every, refunded, share) in want_refunds.items():
        g = got_refunds[c]
        assert g[:3] == (n, every, refunded)
        assert (g[3] is None and share is None) or abs(g[3] - share) < 1e-12


# Made-up emails: padded, mixed case, non-ASCII, empty and missing.
EMAILS = st.one_of(st.none(), st.sampled_from(["a@example.com", " A@Example.com ", "zoë@exämple.org", "", "x@y"]),
                   st.text(max_size=12))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(customers=st.lists(st.tuples(st.integers(1, 6), EMAILS), max_size=12),
       salted=st.sets(st.integers(1, 8), max_size=8))
def test_curated_customers_match_hashlib(spark, customers, salted):
    import hashlib

    from saltveil.operators.masking import curated_customers
    # Rows equal in customer_id are copies, as in the raw table.
    first = {}
    for cid, email in customers:
        first.setdefault(cid, email)
    rows = [(cid, "n", first[cid], "West", dt.date(2025, 1, 1), None) for cid, _ in customers]
    cust = spark.createDataFrame(rows, "customer_id long, name string, email string, region string, "
                                       "signup_date date, phone string")
    vault = spark.createDataFrame([(i, f"{i:032x}") for i in sorted(salted)], "customer_id long, salt string")
    got = {r.customer_id: r.email_hash for r in curated_customers(cust, vault).collect()}
    want = {cid: (None if email is None else hashlib.sha256((email + f"{cid:032x}").encode()).hexdigest())
            for cid, email in first.items() if cid in salted}
    assert got == want
