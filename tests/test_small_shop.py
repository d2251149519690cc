"""Golden results on a ten-customer shop, worked out by hand, and its edge cases.

The names, emails and cities are made up for the test; the orders, lines and
prices form a small scenario whose revenue can be checked on paper.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larder.operators import customers as cust
from larder.operators import orders as ords
from larder.operators import products as prods
from larder.operators import quality as qual
from larder.operators import staging as stg
from larder.operators import timeseries as ts
from larder.sources.schemas import RAW_SCHEMAS

D = Decimal
LOADED = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
SIGNUPS = ["01-10", "01-15", "02-03", "02-14", "03-01", "03-22", "04-05", "04-18", "05-02", "05-20"]
CITIES = ["Leeds", "York", "Bath", "Hull", "Ely", "Wells", "Ripon", "Truro", "Derby", "Selby"]


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(f"2024-{text}")


CUSTOMERS = [
    (i + 1, f"Ann{i}", f"Baker{i}", f"ann{i}@example.com", CITIES[i], day(SIGNUPS[i]), LOADED) for i in range(10)
]
PRICES = {1: "6.50", 2: "3.25", 3: "5.75", 4: "3.25", 5: "3.75", 6: "4.50", 7: "45.00", 8: "38.00", 9: "35.00",
          10: "3.00", 11: "4.50", 12: "4.00", 13: "24.00"}
CATEGORY = {**{p: "bread" for p in (1, 2, 3)}, **{p: "pastry" for p in (4, 5, 6)},
            **{p: "cake" for p in (7, 8, 9, 13)}, **{p: "drink" for p in (10, 11, 12)}}
PRODUCTS = [(p, f"item {p}", CATEGORY[p], D(PRICES[p]), p != 13) for p in range(1, 14)]
# (order, customer, date, status, header total, [(product, quantity)])
ORDERS = [
    (1, 1, "02-01", "completed", "16.00", [(1, 2), (10, 1)]),
    (2, 2, "02-05", "completed", "38.00", [(8, 1)]),
    (3, 3, "02-10", "cancelled", "13.00", [(4, 4)]),
    (4, 4, "02-14", "completed", "45.00", [(7, 1)]),
    (5, 5, "02-20", "completed", "15.50", [(2, 2), (11, 2)]),
    (6, 6, "03-01", "processing", "23.75", [(1, 1), (5, 3), (10, 2)]),
    (7, 7, "03-05", "completed", "50.50", [(9, 1), (11, 2), (4, 2)]),
    (8, 8, "03-10", "completed", "35.00", [(9, 1)]),
    (9, 9, "03-15", "placed", "10.50", [(2, 2), (12, 1)]),
    (10, 10, "03-20", "completed", "48.00", [(7, 1), (10, 1)]),
    (11, 1, "04-01", "completed", "17.50", [(3, 2), (10, 2)]),
    (12, 3, "04-10", "completed", "38.00", [(8, 1)]),
    (13, 5, "04-15", "cancelled", "9.00", [(6, 2)]),
    (14, 2, "04-20", "completed", "45.00", [(7, 1)]),
    (15, 7, "05-01", "processing", "15.50", [(5, 2), (12, 2)]),
]


def shop_rows():
    orders, lines = [], []
    item = 0
    for order_id, customer, date, status, total, items in ORDERS:
        orders.append((order_id, customer, day(date), status, D(total), LOADED))
        for product, quantity in items:
            item += 1
            lines.append((item, order_id, product, quantity, D(PRICES[product]), LOADED))
    return orders, lines


@pytest.fixture()
def shop(spark):
    orders, lines = shop_rows()
    return {
        "customers": spark.createDataFrame(CUSTOMERS, RAW_SCHEMAS["shop_customers"]),
        "products": spark.createDataFrame(PRODUCTS, RAW_SCHEMAS["shop_products"]),
        "orders": spark.createDataFrame(orders, RAW_SCHEMAS["shop_orders"]),
        "lines": spark.createDataFrame(lines, RAW_SCHEMAS["order_lines"]),
    }


def build(shop):
    customers, products = stg.stg_customers(shop["customers"]), stg.stg_products(shop["products"])
    orders, items = stg.stg_orders(shop["orders"]), stg.stg_order_items(shop["lines"])
    lines = ords.completed_lines(orders, items, products)
    revenue = ords.fct_revenue(lines)
    history = cust.customer_history(customers, revenue)
    return {"lines": lines, "revenue": revenue, "history": history, "orders": orders, "items": items,
            "customers": customers, "products": products}


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_revenue_fact(shop):
    revenue = build(shop)["revenue"]
    got = {r.order_id: (r.total_items, r.total_units, r.order_revenue) for r in revenue.collect()}
    assert got == {
        1: (2, 3, D("16.00")), 2: (1, 1, D("38.00")), 4: (1, 1, D("45.00")), 5: (2, 4, D("15.50")),
        7: (3, 5, D("50.50")), 8: (1, 1, D("35.00")), 10: (2, 2, D("48.00")), 11: (2, 4, D("17.50")),
        12: (1, 1, D("38.00")), 14: (1, 1, D("45.00")),
    }
    assert total(revenue, "order_revenue") == D("348.50") and total(revenue, "total_units") == 23


def test_customer_history(shop):
    history = {r.customer_id: r for r in build(shop)["history"].collect()}
    expected = {1: (2, "33.50", "02-01", "04-01"), 2: (2, "83.00", "02-05", "04-20"), 3: (1, "38.00", "04-10", "04-10"),
                4: (1, "45.00", "02-14", "02-14"), 5: (1, "15.50", "02-20", "02-20"), 7: (1, "50.50", "03-05", "03-05"),
                8: (1, "35.00", "03-10", "03-10"), 10: (1, "48.00", "03-20", "03-20")}
    for customer, (n, value, first, last) in expected.items():
        row = history[customer]
        assert (row.total_orders, row.lifetime_revenue, row.first_order_date, row.last_order_date) == (
            n, D(value), day(first), day(last))
    for customer in (6, 9):
        row = history[customer]
        assert (row.total_orders, row.lifetime_revenue, row.first_order_date, row.last_order_date) == (
            0, D("0.00"), None, None)


def test_analyses(shop):
    built = build(shop)
    rollup = {(r.level, r.category): r.revenue for r in prods.category_rollup(built["lines"]).collect()
              if r.level != "product"}
    assert rollup == {("category", "bread"): D("31.00"), ("category", "pastry"): D("6.50"),
                      ("category", "cake"): D("281.00"), ("category", "drink"): D("30.00"), ("total", None): D("348.50")}
    pairs = {(r.product_a, r.product_b) for r in prods.product_pairs(built["lines"]).collect()}
    assert pairs == {(1, 10), (2, 11), (3, 10), (4, 9), (4, 11), (7, 10), (9, 11)}
    mix = {r.status: r.orders for r in ords.order_status_mix(built["orders"]).collect()}
    assert mix == {"completed": 10, "processing": 2, "cancelled": 2, "placed": 1}
    daily = ords.fct_daily_sales(ords.fct_orders(built["orders"], built["items"]))
    assert daily.count() == 15 and daily.where("avg_order_value IS NULL").count() == 5
    filled = ts.daily_sales_filled(built["orders"], daily)
    assert filled.count() == 91 and filled.where("total_orders = 0").count() == 76
    trend = {r.period.month: r.revenue for r in ts.revenue_trend(filled).collect()}
    assert trend == {2: D("114.50"), 3: D("133.50"), 4: D("100.50"), 5: D("0.00")}
    assert prods.active_products(prods.dim_product(built["products"])).count() == 12
    after_signup = qual.check_order_after_signup(built["orders"], built["customers"])
    assert sorted(r.order_id for r in after_signup.collect()) == [5, 6, 7, 8, 9, 10]


def test_the_checks_pass_on_the_clean_shop(spark, shop):
    built = build(shop)
    relations = {
        "stg_customers": built["customers"], "stg_products": built["products"], "stg_orders": built["orders"],
        "stg_order_items": built["items"], "completed_lines": built["lines"], "customer_history": built["history"],
        "fct_revenue": built["revenue"], "fct_customer_orders": cust.fct_customer_orders(built["history"]),
        "dim_customer": cust.dim_customer(built["history"]), "dim_product": prods.dim_product(built["products"]),
    }
    report = qual.suite_report(spark, relations)
    assert report.count() == 67
    assert qual.gate(report).where("status = 'fail'").count() == 0


def with_rows(spark, shop, table, change):
    frame = shop[table]
    rows = [change(r.asDict()) for r in frame.collect()]
    return {**shop, table: spark.createDataFrame([r for r in rows if r is not None], frame.schema)}


def test_header_and_list_price_do_not_change_revenue(spark, shop):
    changed = with_rows(spark, shop, "products", lambda r: {**r, "price": D("99.00")} if r["product_id"] == 1 else r)
    changed = with_rows(spark, changed, "orders", lambda r: {**r, "total_amount": D("99.00")} if r["order_id"] == 1 else r)
    built = build(changed)
    assert total(built["revenue"], "order_revenue") == D("348.50")
    flagged = qual.check_order_totals(built["orders"], built["items"])
    assert [r.order_id for r in flagged.collect()] == [1]


def test_status_must_match_exactly(spark, shop):
    changed = with_rows(spark, shop, "orders", lambda r: {**r, "status": "Completed"} if r["order_id"] == 2 else r)
    built = build(changed)
    assert total(built["revenue"], "order_revenue") == D("310.50")
    values = qual.check_accepted_values({"stg_products": built["products"], "stg_orders": built["orders"]})
    assert [(r.value, r.n_records) for r in values.collect()] == [("Completed", 1)]


def test_unknown_and_duplicated_products(spark, shop):
    unknown = with_rows(spark, shop, "lines", lambda r: {**r, "product_id": 999} if r["order_item_id"] == 2 else r)
    revenue = {r.order_id: r for r in build(unknown)["revenue"].collect()}
    assert (revenue[1].total_items, revenue[1].order_revenue) == (1, D("13.00"))
    extra = spark.createDataFrame([(8, "item 8 again", "cake", D("38.00"), True)], RAW_SCHEMAS["shop_products"])
    doubled = build({**shop, "products": shop["products"].unionByName(extra)})
    revenue = {r.order_id: r.order_revenue for r in doubled["revenue"].collect()}
    assert revenue[2] == D("76.00") and revenue[12] == D("76.00")


def test_unknown_customer_stays_in_revenue_only(spark, shop):
    changed = with_rows(spark, shop, "orders", lambda r: {**r, "customer_id": 999} if r["order_id"] == 4 else r)
    built = build(changed)
    assert total(built["revenue"], "order_revenue") == D("348.50")
    assert total(built["history"], "lifetime_revenue") == D("303.50")


def test_null_quantity(spark, shop):
    changed = with_rows(spark, shop, "lines", lambda r: {**r, "quantity": None} if r["order_item_id"] == 3 else r)
    built = build(changed)
    order = [r for r in built["revenue"].collect() if r.order_id == 2][0]
    assert (order.total_items, order.total_units, order.order_revenue) == (1, None, None)
    customer = [r for r in built["history"].collect() if r.customer_id == 2][0]
    assert (customer.total_orders, customer.lifetime_revenue) == (2, D("45.00"))


def test_empty_orders(spark, shop):
    built = build({**shop, "orders": shop["orders"].where(F.lit(False))})
    assert built["revenue"].count() == 0
    history = built["history"].collect()
    assert len(history) == 10 and all(r.total_orders == 0 and r.first_order_date is None for r in history)


def test_emails_repeated_and_missing(spark, shop):
    def change(r):
        if r["customer_id"] in (1, 2, 3):
            return {**r, "email": "shared@example.com"}
        if r["customer_id"] in (4, 5):
            return {**r, "email": None}
        return r

    customers = stg.stg_customers(with_rows(spark, shop, "customers", change)["customers"])
    staged = {"stg_customers": customers}
    repeated = [r for r in repeated_rows(staged) if r.column_name == "email"]
    assert len(repeated) == 1 and repeated[0].n_records == 3
    nulls = {r.column_name: r.failures for r in qual.null_counts(customers, "stg_customers", ("email",)).collect()}
    assert nulls == {"email": 2}
    survivors = {r.customer_id: r.survivor_id for r in stg.dedupe_customers(customers).collect()}
    assert survivors[1] == survivors[2] == survivors[3] == 1 and survivors[4] == 4 and survivors[5] == 5


def repeated_rows(staged):
    return qual.repeated_values(staged["stg_customers"], "stg_customers", ("customer_id", "email")).collect()


def test_malformed_date_fails_the_cast(spark):
    bad = spark.createDataFrame([("2024-02-30",)], "order_date string")
    with pytest.raises(Exception):
        bad.select(F.col("order_date").cast("date")).collect()
