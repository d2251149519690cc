"""Each job agrees with an independent DuckDB statement of the same result.

Run over the clean small tables and over the deliberately dirty copy
(NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import pytest

from larder import jobs
from larder.operators import (
    accounts,
    approx,
    customer_master,
    customers,
    feed_audit,
    history,
    identity,
    orders,
    products,
    quality,
    revenue_audit,
    staging,
    timeseries,
)
from larder.plans import build, refresh
from larder.sources import loading
from larder.streaming import order_feed
from tests.conftest import assert_same_rows, data_dir

PAIRS = [
    (jobs.completed_lines, orders.COMPLETED_LINES_SQL),
    (jobs.fct_revenue, orders.FCT_REVENUE_SQL),
    (jobs.order_line_details, orders.ORDER_LINE_DETAILS_SQL),
    (jobs.fct_order_items, orders.FCT_ORDER_ITEMS_SQL),
    (jobs.fct_orders, orders.FCT_ORDERS_SQL),
    (jobs.fct_daily_sales, orders.FCT_DAILY_SALES_SQL),
    (jobs.order_status_mix, orders.ORDER_STATUS_MIX_SQL),
    (jobs.customer_history, customers.CUSTOMER_HISTORY_SQL),
    (jobs.fct_customer_orders, customers.FCT_CUSTOMER_ORDERS_SQL),
    (jobs.dim_customer, customers.DIM_CUSTOMER_SQL),
    (jobs.customer_segments, customers.CUSTOMER_SEGMENTS_SQL),
    (jobs.customer_churn_flags, customers.CUSTOMER_CHURN_FLAGS_SQL),
    (jobs.order_gap_days, customers.ORDER_GAP_DAYS_SQL),
    (jobs.cohort_retention, customers.COHORT_RETENTION_SQL),
    (jobs.monthly_kpis, customers.MONTHLY_KPIS_SQL),
    (jobs.new_vs_returning_revenue, customers.NEW_VS_RETURNING_REVENUE_SQL),
    (jobs.top_customers_by_revenue, customers.TOP_CUSTOMERS_BY_REVENUE_SQL),
    (jobs.city_revenue, customers.CITY_REVENUE_SQL),
    (jobs.rfm_scores, customers.RFM_SCORES_SQL),
    (jobs.mask_pii, customers.MASK_PII_SQL),
    (jobs.dim_product, products.DIM_PRODUCT_SQL),
    (jobs.active_products, products.ACTIVE_PRODUCTS_SQL),
    (jobs.fct_product_sales, products.FCT_PRODUCT_SALES_SQL),
    (jobs.category_rollup, products.CATEGORY_ROLLUP_SQL),
    (jobs.product_pairs, products.PRODUCT_PAIRS_SQL),
    (jobs.basket_affinity_rules, products.BASKET_AFFINITY_RULES_SQL),
    (jobs.basket_size_by_category, products.BASKET_SIZE_BY_CATEGORY_SQL),
    (jobs.top_products_by_month, products.TOP_PRODUCTS_BY_MONTH_SQL),
    (jobs.stg_customers, staging.STG_CUSTOMERS_SQL),
    (jobs.stg_products, staging.STG_PRODUCTS_SQL),
    (jobs.stg_orders, staging.STG_ORDERS_SQL),
    (jobs.stg_order_items, staging.STG_ORDER_ITEMS_SQL),
    (jobs.normalize_text, staging.NORMALIZE_TEXT_SQL),
    (jobs.dedupe_customers, staging.DEDUPE_CUSTOMERS_SQL),
    (jobs.check_not_null, quality.CHECK_NOT_NULL_SQL),
    (jobs.check_unique, quality.CHECK_UNIQUE_SQL),
    (jobs.check_accepted_values, quality.CHECK_ACCEPTED_VALUES_SQL),
    (jobs.check_suite, quality.CHECK_SUITE_SQL),
    (jobs.check_relationships, quality.CHECK_RELATIONSHIPS_SQL),
    (jobs.check_positive_values, quality.CHECK_POSITIVE_VALUES_SQL),
    (jobs.check_line_total, quality.CHECK_LINE_TOTAL_SQL),
    (jobs.check_cancelled_revenue, quality.CHECK_CANCELLED_REVENUE_SQL),
    (jobs.check_order_totals, quality.CHECK_ORDER_TOTALS_SQL),
    (jobs.check_order_after_signup, quality.CHECK_ORDER_AFTER_SIGNUP_SQL),
    (jobs.check_retired_products, quality.CHECK_RETIRED_PRODUCTS_SQL),
    (jobs.check_email_format, quality.CHECK_EMAIL_FORMAT_SQL),
    (jobs.check_order_date_range, quality.CHECK_ORDER_DATE_RANGE_SQL),
    (jobs.check_source_freshness, quality.CHECK_SOURCE_FRESHNESS_SQL),
    (jobs.check_status_transitions, quality.CHECK_STATUS_TRANSITIONS_SQL),
    (jobs.check_duplicate_rows, quality.CHECK_DUPLICATE_ROWS_SQL),
    (jobs.current_order_state, history.CURRENT_ORDER_STATE_SQL),
    (jobs.current_customer_profile, history.CURRENT_CUSTOMER_PROFILE_SQL),
    (jobs.scd2_product_prices, history.SCD2_PRODUCT_PRICES_SQL),
    (jobs.scd2_customer_details, history.SCD2_CUSTOMER_DETAILS_SQL),
    (jobs.price_realization, history.PRICE_REALIZATION_SQL),
    (jobs.order_lifecycle_times, history.ORDER_LIFECYCLE_TIMES_SQL),
    (jobs.late_arrivals_report, history.LATE_ARRIVALS_REPORT_SQL),
    (jobs.clean_order_lines, history.CLEAN_ORDER_LINES_SQL),
    (jobs.daily_sales_filled, timeseries.DAILY_SALES_FILLED_SQL),
    (jobs.revenue_trend, timeseries.REVENUE_TREND_SQL),
    (jobs.weekday_revenue_profile, timeseries.WEEKDAY_REVENUE_PROFILE_SQL),
    (jobs.incremental_orders_merge, history.INCREMENTAL_ORDERS_MERGE_SQL),
    (jobs.incremental_orders_append, history.INCREMENTAL_ORDERS_APPEND_SQL),
    (jobs.incremental_orders_delete_insert, history.INCREMENTAL_ORDERS_DELETE_INSERT_SQL),
    (jobs.stream_apply_order_updates, order_feed.STREAM_APPLY_ORDER_UPDATES_SQL),
    (jobs.stream_order_status_counts, order_feed.STREAM_ORDER_STATUS_COUNTS_SQL),
    (jobs.stream_daily_revenue, order_feed.STREAM_DAILY_REVENUE_SQL),
    (jobs.customer_identity_resolution, identity.CUSTOMER_IDENTITY_RESOLUTION_SQL),
    (jobs.approx_heavy_products, approx.APPROX_HEAVY_PRODUCTS_SQL),
    (jobs.build_marts, build.BUILD_MARTS_SQL),
    (jobs.publish_layers, build.PUBLISH_LAYERS_SQL),
    (jobs.dim_dates, timeseries.DIM_DATES_SQL),
    (jobs.category_share_by_month, products.CATEGORY_SHARE_BY_MONTH_SQL),
    (jobs.product_price_changes, history.PRODUCT_PRICE_CHANGES_SQL),
    (jobs.customer_reactivation, customers.CUSTOMER_REACTIVATION_SQL),
    (jobs.fulfilment_funnel, history.FULFILMENT_FUNNEL_SQL),
    (jobs.join_order_lines, orders.JOIN_ORDER_LINES_SQL),
    (jobs.customer_order_count, customers.CUSTOMER_ORDER_COUNT_SQL),
    (jobs.customer_lifetime_revenue, customers.CUSTOMER_LIFETIME_REVENUE_SQL),
    (jobs.customer_order_span, customers.CUSTOMER_ORDER_SPAN_SQL),
    (jobs.load_named_sources, loading.LOAD_NAMED_SOURCES_SQL),
    (jobs.order_feed_reconciliation, feed_audit.ORDER_FEED_RECONCILIATION_SQL),
    (jobs.revenue_restatement, feed_audit.REVENUE_RESTATEMENT_SQL),
    (jobs.customer_monthly_snapshot, accounts.CUSTOMER_MONTHLY_SNAPSHOT_SQL),
    (jobs.personal_data_retention, accounts.PERSONAL_DATA_RETENTION_SQL),
    (jobs.customer_master, customer_master.CUSTOMER_MASTER_SQL),
    (jobs.refund_rate_by_category, revenue_audit.REFUND_RATE_BY_CATEGORY_SQL),
    (jobs.revenue_leakage, revenue_audit.REVENUE_LEAKAGE_SQL),
    (jobs.revenue_change_drivers, revenue_audit.REVENUE_CHANGE_DRIVERS_SQL),
    (jobs.refresh_marts, refresh.REFRESH_MARTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_job_matches_sql(spark, folder, job, sql):
    source = data_dir(folder)
    assert_same_rows(job(spark, source), sql, source)
