"""Account snapshots, data retention, feed audits and recommendations; results worked out by hand.

All names and orders are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from larder import jobs
from larder.operators.accounts import customer_monthly_snapshot, erase_inactive_accounts
from larder.operators.feed_audit import order_feed_reconciliation, revenue_restatement
from larder.operators.history import scd2_customer_details
from larder.operators.recommendations import product_recommendations
from larder.plans.build import RELATIONS, MartBuild
from larder.plans.warehouse import Warehouse, new_run_id
from larder.sources.loading import load_named_sources
from larder.sources.readers import NamedSources, Sources
from larder.sources.schemas import INTERMEDIATE_SCHEMAS, MART_CONTRACTS, RAW_SCHEMAS
from tests.conftest import data_dir, normalized


def at(year: int, month: int, day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(year, month, day, hour, tzinfo=dt.timezone.utc)


def raw(spark, name: str, *rows):
    return spark.createDataFrame(list(rows), RAW_SCHEMAS[name])


def test_builds_from_names_equal_builds_from_files(spark):
    folder = data_dir("sf0.001")
    warehouse, namespace = Warehouse.open(spark), f"raw_{new_run_id()[-8:]}"
    load_named_sources(warehouse, folder, namespace)
    load_named_sources(warehouse, folder, namespace)  # replaces the first load
    by_name = MartBuild(NamedSources(spark, namespace), warehouse)
    by_file = MartBuild(Sources(spark, folder), warehouse)
    for build in (by_name, by_file):
        build.build()
    for name, *_ in RELATIONS:
        assert normalized(by_name.published(name).collect()) == normalized(by_file.published(name).collect()), name


def test_snapshot_keeps_months_as_they_were(spark):
    customers = raw(
        spark, "shop_customers",
        (1, "A", "A", "a@x", "Rome", dt.date(2023, 1, 20), at(2023, 1, 21)),
        (2, "B", "B", "b@x", None, None, at(2023, 3, 5)),
    )
    edits = [
        (1, 1, "A", "A", "a@x", "Oslo", at(2023, 2, 3), at(2023, 2, 3)),
        (2, 1, "A", "A", "a@x", "Bern", at(2023, 2, 27), at(2023, 2, 27)),
    ]
    revenue = [
        (10, 1, dt.date(2022, 12, 1), 1, 1, D("5.00")),
        (11, 1, dt.date(2023, 3, 31), 1, 1, None),
        (12, 1, None, 1, 1, D("7.00")),
        (13, 2, dt.date(2023, 4, 1), 1, 1, D("9.00")),
        (14, None, dt.date(2023, 1, 1), 1, 1, D("9.00")),
    ]

    def snapshot(edits, revenue):
        details = scd2_customer_details(customers, raw(spark, "customer_updates", *edits))
        fact = spark.createDataFrame(revenue, MART_CONTRACTS["fct_revenue"])
        found = customer_monthly_snapshot(customers, details, fact, dt.date(2023, 1, 1), dt.date(2023, 3, 1))
        return sorted((r[0], r[1].month, *r[2:]) for r in found.collect())

    expected = [
        (1, 1, "Rome", 1, D("5.00"), "one_time"),
        (1, 2, "Bern", 1, D("5.00"), "one_time"),
        (1, 3, "Bern", 2, D("5.00"), "repeat"),
        (2, 3, None, 0, D("0.00"), "prospect"),
    ]
    assert snapshot(edits, revenue) == expected
    later_edit = (3, 1, "A", "A", "a@x", "Lima", at(2023, 4, 1, 0), at(2023, 4, 1))
    assert snapshot([*edits, later_edit], [*revenue, (15, 1, dt.date(2023, 4, 2), 1, 1, D("1.00"))]) == expected


def test_erasing_twice_changes_nothing_more(spark):
    customers = raw(
        spark, "shop_customers",
        (1, "A", "A", "a@x", "Rome", dt.date(2020, 1, 1), at(2020, 1, 1)),
        (2, "B", "B", "b@x", "Rome", dt.date(2020, 1, 1), at(2020, 1, 1)),
        (3, "C", "C", "c@x", "Rome", None, at(2024, 1, 2)),
        (4, "D", "D", "d@x", "Rome", dt.date(2020, 1, 1), at(2020, 1, 1)),
    )
    edits = raw(
        spark, "customer_updates",
        (1, 1, "A", "A", "a@x", "Oslo", at(2023, 12, 31), at(2024, 3, 1)),
        (2, 4, "D", "D", "d@x", "Oslo", at(2024, 1, 2, 0), at(2024, 1, 2)),
        (3, 99, "X", "X", "x@x", "Oslo", at(2020, 1, 2), at(2020, 1, 2)),
    )
    orders = raw(spark, "shop_orders", (7, 2, dt.date(2027, 1, 1), "cancelled", None, at(2024, 1, 1)))
    period = {"as_of": dt.date(2026, 1, 1), "retention_days": 730}
    accounts, changed = erase_inactive_accounts(customers, edits, orders, **period)
    assert {r.customer_id: (r.first_name, r.email, r.city, r.is_expired) for r in accounts.collect()} == {
        1: (None, None, "Rome", True),
        2: ("B", "b@x", "Rome", False),
        3: ("C", "c@x", "Rome", False),
        4: ("D", "d@x", "Rome", False),
    }
    assert {r.change_id: r.last_name for r in changed.collect()} == {1: None, 2: "D", 3: "X"}
    again = erase_inactive_accounts(accounts.select(customers.columns), changed, orders, **period)
    assert normalized(again[0].collect()) == normalized(accounts.collect())
    assert normalized(again[1].collect()) == normalized(changed.collect())


def change(number, order, day, status, total, op, updated, loaded):
    return (number, order, 1, day, status, total, op, updated, loaded)


def test_each_planted_difference_gives_one_row(spark):
    day, seen = dt.date(2025, 11, 1), at(2025, 11, 2)
    orders = raw(
        spark, "shop_orders",
        (1, 1, day, "placed", D("5.00"), seen),
        (2, 1, day, "placed", D("5.00"), seen),
        (3, None, day, "Placed", None, seen),
        (4, 1, day, "placed", D("5.00"), seen),
        (5, 1, dt.date(2025, 9, 30), "placed", D("5.00"), seen),
        (6, 1, day, "placed", D("5.00"), seen),
    )
    feed = raw(
        spark, "order_updates",
        change(1, 1, day, "placed", D("5.00"), "upsert", seen, at(2026, 1, 9)),
        change(9, 1, day, "completed", D("5.00"), "upsert", at(2026, 1, 1, 4), at(2026, 1, 2)),
        change(2, 2, day, "placed", D("5.00"), "delete", seen, seen),
        change(3, 3, day, "placed", D("5.00"), "upsert", seen, seen),
        change(4, 4, dt.date(2025, 11, 2), "placed", D("5.00"), "upsert", seen, seen),
        change(7, 7, day, "placed", D("5.00"), "upsert", seen, seen),
        change(8, 8, day, "placed", D("5.00"), "delete", seen, seen),
    )
    assert sorted(map(tuple, order_feed_reconciliation(orders, feed).collect()), key=str) == [
        (2, "deleted_in_feed", None, None),
        (3, "customer_id", None, "1"),
        (3, "status", "Placed", "placed"),
        (3, "total_amount", None, "5.00"),
        (4, "order_date", "2025-11-01", "2025-11-02"),
        (6, "missing_in_feed", None, None),
        (7, "missing_in_extract", None, None),
    ]


def test_months_are_restated_as_changes_arrive(spark):
    october, november = dt.date(2025, 10, 1), dt.date(2025, 11, 1)
    feed = [
        change(1, 1, dt.date(2025, 10, 5), "completed", None, "upsert", at(2025, 10, 6), at(2025, 10, 6)),
        change(1, 1, dt.date(2025, 10, 5), "completed", None, "upsert", at(2025, 10, 6), at(2025, 10, 6)),
        # The date moves to November; an older change that arrives later says nothing new.
        change(3, 1, dt.date(2025, 11, 5), "completed", None, "upsert", at(2025, 10, 8), at(2025, 10, 9, 23)),
        change(2, 1, dt.date(2025, 10, 5), "cancelled", None, "upsert", at(2025, 10, 7), at(2025, 10, 12)),
        change(4, 2, dt.date(2025, 10, 9), "completed", None, "upsert", at(2025, 10, 9), at(2025, 10, 9)),
        change(5, 2, dt.date(2025, 10, 9), "completed", None, "delete", at(2025, 10, 10), at(2025, 11, 20)),
        change(6, 3, None, "completed", None, "upsert", at(2025, 10, 9), at(2025, 10, 9)),
    ]
    lines = [(1, 1, 7, 2, D("3.00")), (2, 2, 7, 1, D("4.00")), (3, 2, 99, 1, D("50.00")), (4, 3, 7, None, D("1.00"))]
    found = revenue_restatement(
        raw(spark, "order_updates", *feed),
        raw(spark, "order_lines", *[(*line, at(2025, 12, 1)) for line in lines]),
        raw(spark, "shop_products", (7, "loaf", "bread", D("3.00"), True)),
    )
    assert sorted(map(tuple, found.collect())) == [
        (october, dt.date(2025, 10, 6), D("6.00"), D("6.00")),
        (october, dt.date(2025, 10, 9), D("-2.00"), D("4.00")),
        (october, dt.date(2025, 11, 20), D("-4.00"), D("0.00")),
        (november, dt.date(2025, 10, 9), D("6.00"), D("6.00")),
    ]


def test_recommendations_are_new_active_and_complete(spark):
    products = raw(
        spark, "shop_products",
        *[(i, f"p{i}", ("bread", " Bread", "cake", None)[i % 4], D("1.00"), (True, True, True, False, None)[i % 5]) for i in range(40)],
    )
    customers = raw(spark, "shop_customers", *[(i, "A", "A", None, None, None, at(2023, 1, 1)) for i in range(6)])
    active = {i for i in range(40) if i % 5 < 3}
    owned = {0: {0}, 1: set(range(40)), 2: active - {1, 2}, 3: {4, 8, 12, 3}, 9: {0}}
    names = INTERMEDIATE_SCHEMAS["completed_lines"].fieldNames()
    rows = [tuple({"customer_id": c, "product_id": p}.get(name) for name in names) for c, ps in owned.items() for p in ps]
    lines = spark.createDataFrame(rows * 2, INTERMEDIATE_SCHEMAS["completed_lines"])
    lists: dict[int, list] = {}
    for row in sorted(product_recommendations(lines, customers, products).collect()):
        lists.setdefault(row.customer_id, []).append(row)
    assert {c: len(found) for c, found in lists.items()} == {0: 10, 2: 2, 3: 10}
    for c, found in lists.items():
        assert [row.rank for row in found] == list(range(1, len(found) + 1))
        assert {row.product_id for row in found} <= active - owned[c] and len({r.product_id for r in found}) == len(found)
        assert [r.score for r in found] == sorted((r.score for r in found), reverse=True)
    assert product_recommendations(lines.limit(0), customers, products).count() == 0


def test_recommendations_beat_random_products_on_later_purchases(spark):
    folder, split = data_dir("sf0.01"), dt.date(2025, 10, 1)
    sources = Sources(spark, folder)
    lines = jobs.completed_lines(spark, folder).where(F.col("order_date").isNotNull())
    past, later = lines.where(F.col("order_date") < split), lines.where(F.col("order_date") >= split)
    pair = ["customer_id", "product_id"]
    active = sources.products.where("is_active").select("product_id")
    lists = product_recommendations(past, sources.customers, sources.products)
    firsts = later.select(pair).distinct().join(past.select(pair), pair, "left_anti").join(active, "product_id")
    firsts = firsts.join(lists.select("customer_id").distinct(), "customer_id", "left_semi")
    hits = firsts.join(lists, pair).count()
    # A random list of the same length holds each eligible product with this chance.
    owned = past.join(active, "product_id").select(pair).distinct().groupBy("customer_id").agg(F.count("*").alias("owned"))
    length = lists.groupBy("customer_id").agg(F.count("*").alias("length"))
    chance = F.col("length") / (F.lit(active.count()) - F.coalesce("owned", F.lit(0)))
    expected = firsts.join(length, "customer_id").join(owned, "customer_id", "left").agg(F.sum(chance)).first()[0]
    assert hits > 1.2 * expected
