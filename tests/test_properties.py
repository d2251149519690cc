"""Properties on random small shops: completed revenue is the same at every grain."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.operators import customers as cust
from larder.operators import orders as ords
from larder.operators import products as prods
from larder.operators import staging as stg
from larder.operators import timeseries as ts
from larder.sources.schemas import RAW_SCHEMAS

LOADED = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
STATUSES = ["completed", "completed", "cancelled", "placed", "Completed", None]

orders_strategy = st.lists(
    st.tuples(st.integers(1, 6), st.integers(0, 40), st.sampled_from(STATUSES)), min_size=1, max_size=12
)
lines_strategy = st.lists(
    st.tuples(
        st.integers(0, 13),
        st.integers(1, 5),
        st.one_of(st.none(), st.integers(-2, 9)),
        st.one_of(st.none(), st.decimals(min_value=0, max_value=50, places=2)),
    ),
    max_size=30,
)


def total(df, column):
    value = df.agg(F.sum(column)).first()[0]
    return value if value is not None else Decimal("0.00")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(orders_strategy, lines_strategy)
def test_revenue_agrees_across_grains(spark, order_rows, line_rows):
    orders = spark.createDataFrame(
        [
            (i, customer, dt.date(2025, 1, 1) + dt.timedelta(days=day), status, Decimal("1.00"), LOADED)
            for i, (customer, day, status) in enumerate(order_rows)
        ],
        RAW_SCHEMAS["shop_orders"],
    )
    lines = spark.createDataFrame(
        [(k, order, product, qty, price, LOADED) for k, (order, product, qty, price) in enumerate(line_rows)],
        RAW_SCHEMAS["order_lines"],
    )
    products = spark.createDataFrame(
        [(p, f"p{p}", ["bread", "cake", None][p % 3], Decimal("1.00"), True) for p in range(1, 5)],
        RAW_SCHEMAS["shop_products"],
    )
    customers = spark.createDataFrame(
        [(c, "A", "B", f"c{c}@example.com", "Town", dt.date(2024, 1, 1), LOADED) for c in range(1, 5)],
        RAW_SCHEMAS["shop_customers"],
    )
    completed = ords.completed_lines(stg.stg_orders(orders), stg.stg_order_items(lines), stg.stg_products(products))
    revenue = ords.fct_revenue(completed)
    by_lines = total(completed, "line_total")
    assert total(revenue, "order_revenue") == by_lines
    assert total(prods.fct_product_sales(completed), "revenue") == by_lines
    rollup = prods.category_rollup(completed).where("level = 'total'")
    assert total(rollup, "revenue") == by_lines
    history = cust.customer_history(stg.stg_customers(customers), revenue)
    unattributed = revenue.join(customers.select("customer_id"), "customer_id", "left_anti")
    assert total(history, "lifetime_revenue") + total(unattributed, "order_revenue") == by_lines
    order_fact = ords.fct_orders(stg.stg_orders(orders), stg.stg_order_items(lines))
    daily = ts.daily_sales_filled(stg.stg_orders(orders), ords.fct_daily_sales(order_fact))
    # The order fact also counts lines of unknown products; restricted to known ones it agrees.
    known = lines.join(products.select("product_id"), "product_id", "left_semi")
    known_fact = ords.fct_orders(stg.stg_orders(orders), stg.stg_order_items(known))
    assert total(known_fact, "total_revenue") == by_lines
    assert total(daily, "total_revenue") == total(order_fact, "total_revenue")
