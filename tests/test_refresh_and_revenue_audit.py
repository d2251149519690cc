"""The nightly run when it is stopped, merged customers and revenue audits; results worked out by hand.

All names and orders are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from larder.operators.customer_master import customer_master, merged_revenue
from larder.operators.revenue_audit import refund_rate_by_category, revenue_change_drivers, revenue_leakage
from larder.operators.staging import dedupe_customers
from larder.plans.build import MartBuild
from larder.plans.refresh import MART_KEYS, refresh_marts
from larder.plans.warehouse import Warehouse
from larder.sources.loading import read_csv_by_header
from larder.sources.schemas import INTERMEDIATE_SCHEMAS, MART_CONTRACTS, STAGED_SCHEMAS
from tests.conftest import data_dir, normalized


class Stopped(RuntimeError):
    pass


def marts(build):
    return {name: normalized(build.published(name).collect()) for name in MART_KEYS}


def test_stopped_refresh_leaves_old_marts_or_is_finished_by_the_next(spark, monkeypatch):
    folder = data_dir("sf0.001")
    expected = MartBuild.open(spark, folder)
    expected.build()
    before = marts(expected)
    first = refresh_marts(expected).collect()
    after = marts(expected)
    assert sum(r.changed + r.added + r.removed for r in first) > 0 and before != after

    build = MartBuild.open(spark, folder)
    build.build()
    write, rename = Warehouse.write_table, Warehouse.rename

    def stop_at(table, position, original):
        def step(self, *args, **kwargs):
            if args[position] == table:
                raise Stopped(table)
            return original(self, *args, **kwargs)

        return step

    # Stopped before the new version is complete: the published marts stay.
    monkeypatch.setattr(Warehouse, "write_table", stop_at("refresh_report__next", 2, write))
    with pytest.raises(Stopped):
        refresh_marts(build)
    monkeypatch.undo()
    assert marts(build) == before

    # Stopped while publishing: the next run finishes, and then finds nothing to change.
    monkeypatch.setattr(Warehouse, "rename", stop_at("dim_customer__next", 1, rename))
    with pytest.raises(Stopped):
        refresh_marts(build)
    monkeypatch.undo()
    report = refresh_marts(build).collect()
    assert marts(build) == after
    assert [(r.added, r.removed, r.changed) for r in report] == [(0, 0, 0)] * 4
    checks = build.warehouse.table(build.namespace("fct_revenue"), "refresh_checks")
    assert {r.table_name for r in checks.collect()} == set(MART_KEYS)


def test_accounts_with_one_email_become_one_customer(spark):
    day = dt.date(2024, 5, 1)
    customers = spark.createDataFrame(
        [
            (1, "Ann", "A", " ANN@x ", "Rome", None),
            (2, "Anna", "A", "ann@x", "Oslo", day),
            (3, "Bo", "B", None, None, day),
            (4, "Cy", "C", None, None, day),
        ],
        STAGED_SCHEMAS["stg_customers"],
    )
    fact = spark.createDataFrame(
        [(10, 1, day, 1, 1, D("5.00")), (11, 2, None, 1, 1, D("2.50")), (12, 99, day, 1, 1, D("1.00")), (13, None, day, 1, 1, None)],
        MART_CONTRACTS["fct_revenue"],
    )
    survivors = dedupe_customers(customers)
    merged = merged_revenue(fact, survivors)
    assert {r.order_id: r.customer_id for r in merged.collect()} == {10: 2, 11: 2, 12: 99, 13: None}
    rows = {r.customer_id: r for r in customer_master(customers, survivors, merged).collect()}
    assert sorted(rows) == [2, 3, 4]
    assert tuple(rows[2]) == (2, "Anna", "A", "ann@x", "Oslo", day, 2, 2, D("7.50"), day, day, "repeat")
    assert tuple(rows[3])[6:] == (1, 0, D("0.00"), None, None, "prospect")


def completed(spark, *rows):
    names = INTERMEDIATE_SCHEMAS["completed_lines"].fieldNames()
    made = []
    for product, date, quantity, total in rows:
        row = dict.fromkeys(names) | {"product_id": product, "order_date": date, "quantity": quantity, "category": "cake"}
        made.append(tuple((row | {"line_total": None if total is None else D(total)})[n] for n in names))
    return spark.createDataFrame(made, INTERMEDIATE_SCHEMAS["completed_lines"])


def test_change_in_revenue_is_split_into_its_drivers(spark):
    january, march = dt.date(2024, 1, 9), dt.date(2024, 3, 2)
    february = dt.date(2024, 2, 29)
    lines = completed(
        spark,
        (1, january, 10, "20.00"), (1, february, 15, "45.00"),  # more units at a higher price
        (2, january, 4, "8.00"),  # goes in February
        (3, february, -1, "-2.00"), (3, march, 2, "4.00"),  # refunds have no average price
        (4, march, None, None), (4, None, 1, "9.00"),
    )
    rows = {(r.product_id, r.month.month): tuple(r)[2:] for r in revenue_change_drivers(lines).collect()}
    assert rows == {
        (1, 2): (D("45.00"), D("25.00"), 10.0, 15.0, D("0.00")),
        (1, 3): (D("0.00"), D("-45.00"), 0.0, 0.0, D("-45.00")),
        (2, 2): (D("0.00"), D("-8.00"), 0.0, 0.0, D("-8.00")),
        (3, 2): (D("-2.00"), D("-2.00"), 0.0, 0.0, D("-2.00")),
        (3, 3): (D("4.00"), D("6.00"), 0.0, 0.0, D("6.00")),
    }
    assert revenue_change_drivers(lines.limit(0)).count() == 0


def test_refunds_are_a_share_of_what_was_sold(spark):
    day = dt.date(2024, 1, 9)
    lines = completed(spark, (1, day, 4, "8.00"), (1, day, -1, "-2.00"), (1, day, 0, "0.00"), (1, None, -1, "-3.00"))
    rows = {r.month: tuple(r)[2:] for r in refund_rate_by_category(lines).collect()}
    assert rows == {dt.date(2024, 1, 1): (D("8.00"), D("2.00"), 0.25), None: (D("0.00"), D("3.00"), None)}


def test_every_line_gets_the_first_outcome_that_applies(spark):
    price = D("2.00")
    items = [
        (1, 10, 1, 1, price), (1, 10, 1, 1, price), (2, 10, 1, None, price), (3, 99, 1, 1, price), (4, None, 1, 1, price),
        (5, 11, 1, 1, price), (6, 10, 7, 1, price), (7, 12, 1, 3, price), (8, 13, None, 1, price),
    ]
    orders = [(10, 1, None, "completed", None), (11, 1, None, None, None), (12, None, None, "completed", None), (13, 5, None, "completed", None)]
    found = revenue_leakage(
        spark.createDataFrame(items, STAGED_SCHEMAS["stg_order_items"]),
        spark.createDataFrame(orders, STAGED_SCHEMAS["stg_orders"]),
        spark.createDataFrame([(1, None, None, None, None)], STAGED_SCHEMAS["stg_products"]),
        spark.createDataFrame([(1, None, None, None, None, None)], STAGED_SCHEMAS["stg_customers"]),
    )
    assert {(r.outcome, r.status): tuple(r)[2:] for r in found.collect()} == {
        ("counted", "completed"): (2, 1, D("4.00")),
        ("no_amount", "completed"): (1, 1, D("0.00")),
        ("unknown_order", None): (2, 1, D("4.00")),
        ("not_completed", None): (1, 1, D("2.00")),
        ("unknown_product", "completed"): (2, 2, D("4.00")),
        ("unknown_customer", "completed"): (1, 1, D("6.00")),
    }


def test_quoted_column_names_load(spark, tmp_path):
    path = tmp_path / "products.csv"
    path.write_text('"product_id",product_name,"category",price,"is_active"\n1,"Rye, dark",bread,2.50,true\n')
    rows = read_csv_by_header(spark, str(path), STAGED_SCHEMAS["stg_products"]).collect()
    assert [tuple(r) for r in rows] == [(1, "Rye, dark", "bread", D("2.50"), True)]
