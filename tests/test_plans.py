"""Physical plans: pruned scans, pushed filters, no cartesian products, no
Python evaluation except the secure salt generator."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from saltveil.operators.loading import _flag_missing
from saltveil.operators.orders import customer_orders, order_lines
from saltveil.plans import analytics as A
from saltveil.plans import audits as V
from saltveil.plans import curated as C
from saltveil.plans import privacy as P
from saltveil.plans import quality as Q


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


LAZY_JOBS = [A.revenue_all_vs_completed, A.monthly_orders, A.top_pseudonyms_by_revenue, A.signup_cohorts,
             A.top_customers_by_revenue, A.customer_activity_by_pseudonym, A.refund_rate_by_category,
             C.curated_support_tickets, Q.orphan_order_items, Q.discover_relationships, Q.status_transitions,
             V.raw_value_leaks, V.approx_raw_value_leaks, V.tickets_joined_by_hash, V.pseudonym_consistency,
             P.generalize_signup_dates, P.k_anonymity_report]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_cartesian_product_and_no_python(spark, sf_dir, job):
    text = plan_text(job(spark, sf_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad


def test_count_reads_one_column(spark, sf_dir):
    text = plan_text(A.count_orders(spark, sf_dir))
    assert "ReadSchema: struct<order_id:bigint>" in text


def test_key_lookup_is_pushed_into_both_scans(spark, sf_dir):
    text = plan_text(C.lookup_email_hash(spark, sf_dir, customer_id=7))
    assert text.count("EqualTo(customer_id,7)") >= 2


def test_current_state_limits_rows_before_the_shuffle(spark, sf_dir):
    text = plan_text(C.curated_orders(spark, sf_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_top_k_avoids_a_full_sort(spark, sf_dir):
    assert "TakeOrderedAndProject" in plan_text(A.top_customers_by_orders(spark, sf_dir))


def test_date_filters_reach_the_candidate_scan(spark, sf_dir):
    text = plan_text(A.orders_in_period(spark, sf_dir))
    assert "GreaterThanOrEqual(order_date,2025-01-01)" in text and "LessThan(order_date,2025-07-01)" in text


HOT_KEYS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture()
def splitting(spark):
    """Thresholds low enough for a test's few rows to count as a hot partition."""
    before = {key: spark.conf.get(key, None) for key in HOT_KEYS}
    for key, value in HOT_KEYS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def split_joins(df) -> int:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().count("skew=true")


def test_hot_keys_are_split_between_tasks(spark, splitting):
    # Half of all orders belong to customer 1, and half of all lines to order 1.
    half = F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id"))
    ids = spark.range(1, 60_001, numPartitions=6)
    orders = ids.select(F.col("id").alias("order_id"), half.alias("customer_id"), F.lit("2025-01-01").cast("date").alias("order_date"),
                        F.uuid().alias("status"), F.lit("2025-01-01").cast("timestamp").alias("received_at"))
    customers = ids.select(F.col("id").alias("customer_id"), F.lit("n").alias("name"), F.lit("r").alias("region"))
    items = ids.select(half.alias("order_id"), F.lit(1).cast("long").alias("product_id"), F.col("id").alias("quantity"))
    products = spark.createDataFrame([(1, "p", "c", 2)], "product_id long, name string, category string, unit_price int") \
        .withColumn("unit_price", F.col("unit_price").cast("decimal(10,2)"))
    assert split_joins(customer_orders(customers, orders))
    assert split_joins(order_lines(orders, items, products))
    assert split_joins(_flag_missing(items, "order_id", orders, "missing"))
