"""Each job against its reference SQL, on the sf0.01 tables and on the odd tables
(NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from saltveil.plans import analytics as A
from saltveil.plans import audits as V
from saltveil.plans import curated as C
from saltveil.plans import databases as D
from saltveil.plans import jobs as J
from saltveil.plans import privacy as P
from saltveil.plans import quality as Q
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_over

CASES = [
    (A.count_orders, A.COUNT_ORDERS_SQL),
    (A.revenue_all_vs_completed, A.REVENUE_ALL_VS_COMPLETED_SQL),
    (A.monthly_orders, A.MONTHLY_ORDERS_SQL),
    (A.orders_in_month, A.ORDERS_IN_MAY_2025_SQL),
    (A.category_revenue, A.COMPLETED_REVENUE_PER_CATEGORY_SQL),
    (A.top_category_completed, A.TOP_COMPLETED_CATEGORY_SQL),
    (A.revenue_by_pseudonym, A.REVENUE_PER_PSEUDONYM_SQL),
    (A.top_pseudonyms_by_revenue, A.TOP_FIVE_PSEUDONYMS_BY_REVENUE_SQL),
    (A.signup_cohorts, A.SIGNUP_COHORTS_SQL),
    (A.cohort_retention, A.COHORT_RETENTION_SQL),
    (A.top_customers_by_orders, A.TOP_FIVE_NAMES_BY_ORDERS_SQL),
    (A.top_customers_by_revenue, A.TOP_FIVE_NAMES_BY_REVENUE_SQL),
    (A.orders_in_period, A.COMPLETED_ORDERS_FIRST_HALF_2025_SQL),
    (A.customer_order_rows, A.CUSTOMER_ORDER_ROWS_SQL),
    (A.order_lines, A.ORDER_LINES_SQL),
    (A.preview_rows, A.PREVIEW_TEN_CURATED_CUSTOMERS_SQL),
    (A.customer_lifetime_summary, A.CUSTOMER_LIFETIME_SUMMARY_SQL),
    (A.monthly_revenue_by_region, A.MONTHLY_COMPLETED_REVENUE_BY_REGION_SQL),
    (A.refund_rate_by_category, A.REFUND_SHARE_PER_CATEGORY_SQL),
    (A.product_sales_ranking, A.PRODUCT_SALES_RANKING_SQL),
    (A.ticket_volume_by_channel, A.TICKET_VOLUME_BY_MONTH_AND_CHANNEL_SQL),
    (A.ticket_resolution_times, A.TICKET_RESOLUTION_TIMES_SQL),
    (A.customer_activity_by_pseudonym, A.ACTIVITY_PER_PSEUDONYM_SQL),
    (A.active_customers_by_day, A.ACTIVE_CUSTOMERS_BY_DAY_SQL),
    (C.curated_customers, C.CURATED_CUSTOMERS_SQL),
    (C.curated_orders, C.CURATED_ORDERS_SQL),
    (C.curated_order_items, C.CURATED_ORDER_ITEMS_SQL),
    (C.curated_products, C.CURATED_PRODUCTS_SQL),
    (C.curated_support_tickets, C.CURATED_SUPPORT_TICKETS_SQL),
    (C.published_order_changes, C.ORDER_CHANGES_SINCE_DECEMBER_2025_SQL),
    (C.lookup_email_hash, C.LOOKUP_CUSTOMER_ONE_HASH_SQL),
    (Q.null_counts, Q.NULL_COUNTS_SQL),
    (Q.duplicate_customer_keys, Q.DUPLICATE_CUSTOMER_KEYS_SQL),
    (Q.duplicate_order_item_keys, Q.DUPLICATE_ORDER_ITEM_KEYS_SQL),
    (Q.orphan_orders, Q.ORPHAN_ORDERS_SQL),
    (Q.orphan_order_items, Q.ORPHAN_ORDER_ITEMS_SQL),
    (Q.unexpected_order_statuses, Q.UNEXPECTED_ORDER_STATUSES_SQL),
    (Q.orders_without_lines, Q.ORDERS_WITHOUT_LINES_SQL),
    (Q.unsalted_customers, Q.UNSALTED_CUSTOMERS_SQL),
    (Q.check_salt_vault, Q.SALT_VAULT_HEALTH_SQL),
    (Q.late_order_arrivals, Q.LATE_ORDER_ARRIVALS_SQL),
    (Q.status_transitions, Q.STATUS_TRANSITIONS_SQL),
    (Q.discover_relationships, Q.DISCOVER_RELATIONSHIPS_SQL),
    (Q.read_with_schema, Q.READ_PRODUCTS_WITH_SCHEMA_SQL),
    (V.forbidden_columns, V.NO_FORBIDDEN_COLUMNS_SQL),
    (V.hash_format, V.HASH_FORMAT_SQL),
    (V.pseudonym_consistency, V.PSEUDONYM_CONSISTENCY_SQL),
    (V.raw_value_leaks, V.RAW_VALUE_LEAKS_SQL),
    (V.verify_curated_layer, V.VERIFY_CURATED_LAYER_SQL),
    (V.tickets_joined_by_hash, V.TICKETS_JOINED_BY_HASH_SQL),
    (V.curated_revenue_reconciliation, V.REVENUE_RECONCILIATION_SQL),
    (V.pseudonym_join_coverage, V.PSEUDONYM_JOIN_COVERAGE_SQL),
    (V.rainbow_table_attack, V.GUESSED_PSEUDONYMS_SQL),
    (P.k_anonymity_report, P.K_ANONYMITY_SMALL_GROUPS_SQL),
    (P.generalize_signup_dates, P.GENERALIZED_SIGNUP_DATES_SQL),
    (P.embedded_pii_in_text, P.EMBEDDED_PII_IN_TEXT_SQL),
    (P.customers_named_in_texts, P.CUSTOMERS_NAMED_IN_TEXTS_SQL),
    (P.publish_safe_aggregates, P.SALES_OF_FIVE_CUSTOMERS_OR_MORE_SQL),
    (D.copy_for_rehearsal, D.COPIED_ROWS_SQL),
    (J.load_shop_tables, J.LOADED_TABLE_COUNTS_SQL),
    (J.upsert_orders_latest, J.CURRENT_ORDERS_TABLE_SQL),
    (J.assign_ticket_numbers, J.TICKET_NUMBERS_SQL),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def ducks():
    cons = {}
    for name in FOLDERS:
        folder = os.path.join(data_root(), name)
        if os.path.isdir(folder):
            cons[name] = (folder, duck_over(folder))
    return cons


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_job_matches_reference_sql(spark, ducks, folder, job, sql):
    if folder not in ducks:
        pytest.skip(f"no {folder} tables")
    path, con = ducks[folder]
    assert_same_rows(job(spark, path), con, sql)
