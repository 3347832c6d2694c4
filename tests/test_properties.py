"""Properties that hold whatever the data: curated and raw revenue agree, and
results do not depend on how the rows are partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from saltveil.plans import analytics as A
from saltveil.plans import audits as V
from saltveil.plans import privacy as P
from saltveil.plans import quality as Q


def test_pseudonym_revenue_sums_to_curated_revenue(spark, sf_dir):
    by_hash = A.revenue_by_pseudonym(spark, sf_dir).agg(F.sum("revenue")).first()[0]
    recon = V.curated_revenue_reconciliation(spark, sf_dir).first()
    assert by_hash == recon.revenue_curated
    assert recon.revenue_gap == recon.revenue_raw - recon.revenue_curated
    assert recon.revenue_gap >= 0


def test_monthly_values_sum_to_total_revenue(spark, sf_dir):
    monthly = A.monthly_orders(spark, sf_dir).agg(F.sum("order_value")).first()[0]
    total = A.revenue_all_vs_completed(spark, sf_dir).first().revenue_all
    assert monthly == total


JOBS = [A.top_customers_by_revenue, A.signup_cohorts, A.product_sales_ranking, Q.status_transitions,
        P.generalize_signup_dates, V.raw_value_leaks, P.customer_identity_clusters]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_results_do_not_depend_on_partitioning(spark, small_dir, job):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "5", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, job(spark, small_dir).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1] == results[2]


def test_candidate_pruning_equals_filtering_current_rows(spark):
    import datetime as dt

    from saltveil.operators.orders import current_orders, current_orders_where, order_condition
    ts = dt.datetime
    # Made-up versions: order 1 was completed in May, then refunded; order 2 moved into May;
    # order 3 moved out of May; order 4 is a plain May order with a repeated row.
    rows = [(1, 1, dt.date(2025, 5, 3), "completed", None, ts(2025, 5, 3)),
            (1, 1, dt.date(2025, 5, 3), "refunded", None, ts(2025, 6, 1)),
            (2, 2, dt.date(2025, 4, 30), "completed", None, ts(2025, 4, 30)),
            (2, 2, dt.date(2025, 5, 2), "completed", None, ts(2025, 5, 2)),
            (3, 3, dt.date(2025, 5, 9), "completed", None, ts(2025, 5, 9)),
            (3, 3, dt.date(2025, 6, 9), "completed", None, ts(2025, 6, 9)),
            (4, None, dt.date(2025, 5, 20), "completed", "x", ts(2025, 5, 20)),
            (4, None, dt.date(2025, 5, 20), "completed", "x", ts(2025, 5, 20))]
    orders = spark.createDataFrame(rows, "order_id long, customer_id long, order_date date, status string, "
                                         "notes string, received_at timestamp")
    cond = order_condition(["completed"], "2025-05-01", "2025-06-01")
    got = sorted(map(tuple, current_orders_where(orders, cond).collect()))
    want = sorted(map(tuple, current_orders(orders).where(cond).collect()))
    assert got == want and [r[0] for r in got] == [2, 4]
