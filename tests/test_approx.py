"""Approximate aggregates stay inside their stated error bounds against exact answers."""

from __future__ import annotations

import pytest

from larder import jobs
from tests.conftest import data_dir, duck

FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_buyers_per_month_within_five_percent(spark, folder):
    source = data_dir(folder)
    got = {r.month: r.buyers_estimate for r in jobs.approx_buyers_per_month(spark, source).collect()}
    exact = dict(
        duck(source)
        .execute(
            "SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_id) FROM shop_orders "
            "WHERE status = 'completed' AND order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_value_quantiles_within_rank_bound(spark, folder):
    source = data_dir(folder)
    got = {r.month: (r.p50, r.p90, r.p99) for r in jobs.approx_order_value_quantiles(spark, source).collect()}
    revenue = jobs.fct_revenue(spark, source).where("order_date IS NOT NULL AND order_revenue IS NOT NULL")
    by_month: dict = {}
    for r in revenue.selectExpr("trunc(order_date, 'month') AS month", "CAST(order_revenue AS DOUBLE) AS v").collect():
        by_month.setdefault(r.month, []).append(r.v)
    assert set(got) == set(by_month)
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        for q, estimate in zip((0.5, 0.9, 0.99), got[month]):
            low = sum(1 for v in values if v < estimate)
            high = sum(1 for v in values if v <= estimate)
            target = q * n
            # Some rank held by the estimate lies within 0.01 n of q n.
            assert low - 0.01 * n - 1 <= target <= high + 0.01 * n + 1, (month, q, estimate)


def test_heavy_products_bounds(spark):
    source = data_dir("odd")
    lines = jobs.completed_lines(spark, source)
    n = lines.count()
    exact = {r.product_id: r["count"] for r in lines.groupBy("product_id").count().collect()}
    got = {r.product_id: r.line_estimate for r in jobs.approx_heavy_products(spark, source).collect()}
    for product, count in exact.items():
        if count > 0.01 * n:
            assert product in got
        if count <= 0.005 * n:
            assert product not in got
    for product, estimate in got.items():
        assert abs(estimate - exact[product]) <= 0.001 * n
