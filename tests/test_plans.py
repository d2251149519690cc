"""Physical plans: filters reach the scans, unused columns are not read, and no
model plans a Cartesian product or evaluates Python per row."""

from __future__ import annotations

import pytest

from larder.operators import customers as cust
from larder.operators import history as hist
from larder.operators import identity as ident
from larder.operators import orders as ords
from larder.operators import products as prods
from larder.operators import quality as qual
from larder.operators import staging as stg
from larder.operators import timeseries as ts
from larder.sources.readers import Sources
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def models(spark):
    s = Sources(spark, data_dir("sf0.001"))
    customers, products = stg.stg_customers(s.customers), stg.stg_products(s.products)
    orders, items = stg.stg_orders(s.orders), stg.stg_order_items(s.lines)
    lines = ords.completed_lines(orders, items, products)
    revenue = ords.fct_revenue(lines)
    history = cust.customer_history(customers, revenue)
    order_fact = ords.fct_orders(orders, items)
    return {
        "completed_lines": lines,
        "fct_revenue": revenue,
        "customer_history": history,
        "order_line_details": ords.order_line_details(items, orders, products, customers),
        "fct_orders": order_fact,
        "fct_daily_sales": ords.fct_daily_sales(order_fact),
        "order_status_mix": ords.order_status_mix(orders),
        "cohort_retention": cust.cohort_retention(revenue),
        "monthly_kpis": cust.monthly_kpis(revenue),
        "new_vs_returning_revenue": cust.new_vs_returning_revenue(revenue),
        "order_gap_days": cust.order_gap_days(revenue),
        "top_customers_by_revenue": cust.top_customers_by_revenue(history),
        "city_revenue": cust.city_revenue(history),
        "mask_pii": cust.mask_pii(customers),
        "fct_product_sales": prods.fct_product_sales(lines),
        "category_rollup": prods.category_rollup(lines),
        "product_pairs": prods.product_pairs(lines),
        "basket_size_by_category": prods.basket_size_by_category(lines),
        "top_products_by_month": prods.top_products_by_month(lines),
        "dedupe_customers": stg.dedupe_customers(customers),
        "check_relationships": qual.check_relationships(s.lines, s.orders, s.products, s.customers),
        "check_order_totals": qual.check_order_totals(orders, items),
        "check_status_transitions": qual.check_status_transitions(s.order_updates),
        "check_duplicate_rows": qual.check_duplicate_rows({"order_lines": s.lines}),
        "current_order_state": hist.current_order_state(s.orders, s.order_updates),
        "scd2_product_prices": hist.scd2_product_prices(s.product_versions),
        "scd2_customer_details": hist.scd2_customer_details(s.customers, s.customer_updates),
        "order_lifecycle_times": hist.order_lifecycle_times(s.order_updates),
        "clean_order_lines": hist.clean_order_lines(s.lines, s.orders, s.products),
        "account_emails": ident.account_emails(s.customers, s.customer_updates),
        "daily_sales_filled": ts.daily_sales_filled(orders, ords.fct_daily_sales(order_fact)),
        "revenue_trend": ts.revenue_trend(ts.daily_sales_filled(orders, ords.fct_daily_sales(order_fact))),
    }


def test_no_cartesian_products_or_python_rows(models):
    for name, df in models.items():
        plan = plan_of(df)
        for node in FORBIDDEN:
            assert node not in plan, (name, node)


def test_status_filter_reaches_the_order_scan(models):
    plan = plan_of(models["completed_lines"])
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,completed)" in plan


def test_scans_read_only_needed_columns(models):
    plan = plan_of(models["fct_revenue"])
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for scan in scans:
        schema = scan.split("ReadSchema: ")[1]
        assert "loaded_at" not in schema and "total_amount" not in schema
        assert "product_name" not in schema and "price" not in schema.replace("unit_price", "")


def test_customer_measures_need_no_distinct_aggregation(models):
    plan = plan_of(models["customer_history"])
    assert "count(distinct" not in plan.lower()
