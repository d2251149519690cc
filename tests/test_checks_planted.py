"""Each rule check finds faults planted in small made-up tables, and passes clean rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from larder.operators import quality as qual
from larder.sources.schemas import RAW_SCHEMAS

D = Decimal


def test_line_total_check_finds_wrong_totals(spark):
    fact = spark.createDataFrame(
        [
            (1, D("2"), D("3.00"), D("6.00")),
            (2, D("2"), D("3.00"), D("6.02")),
            (3, D("2"), D("3.00"), D("6.01")),
            (4, None, D("3.00"), D("9.99")),
            (5, D("-1"), D("3.00"), D("-3.00")),
        ],
        "order_item_id bigint, quantity decimal(10,0), unit_price decimal(18,2), line_total decimal(29,2)",
    ).selectExpr("order_item_id", "CAST(quantity AS INT) AS quantity", "unit_price", "line_total")
    found = [(r.order_item_id, r.expected) for r in qual.check_line_total(fact).collect()]
    assert found == [(2, D("6.00"))]


def test_cancelled_revenue_check(spark):
    fact = spark.createDataFrame(
        [(1, "cancelled", D("5.00")), (2, "cancelled", D("0.00")), (3, "completed", D("5.00")), (4, "Cancelled", D("1.00"))],
        "order_id bigint, status string, total_revenue decimal(38,2)",
    )
    assert [r.order_id for r in qual.check_cancelled_revenue(fact).collect()] == [1]


def test_email_shape(spark):
    # Made-up addresses, some deliberately malformed.
    emails = [
        (1, "ann@example.com"), (2, " ann@example.com"), (3, "ann@example"), (4, "ann@@example.com"),
        (5, "ANN@EXAMPLE.COM"), (6, None), (7, "a b@example.com"), (8, "ann@sub.example.co.uk"),
        (9, "ann@example.com\n"), (10, "@example.com"),
    ]
    customers = spark.createDataFrame(emails, "customer_id bigint, email string")
    assert sorted(r.customer_id for r in qual.check_email_format(customers).collect()) == [2, 3, 4, 7, 9, 10]


def test_order_date_range_uses_the_given_day(spark):
    loaded = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    orders = spark.createDataFrame(
        [
            (1, 1, dt.date(2025, 12, 31), "placed", D("1.00"), loaded),
            (2, 1, dt.date(2026, 1, 1), "placed", D("1.00"), loaded),
            (3, 1, dt.date(2026, 1, 2), "placed", D("1.00"), loaded),
            (4, 1, None, "placed", D("1.00"), loaded),
        ],
        RAW_SCHEMAS["shop_orders"],
    )
    assert [r.order_id for r in qual.check_order_date_range(orders).collect()] == [3]
    assert [r.order_id for r in qual.check_order_date_range(orders, as_of=dt.date(2025, 12, 30)).collect()] == [1, 2, 3]


def test_freshness_levels_and_empty_source(spark):
    as_of = dt.datetime(2026, 1, 11, 12, tzinfo=dt.timezone.utc)
    schema = "loaded_at timestamp"
    sources = {
        "fresh": spark.createDataFrame([(as_of - dt.timedelta(hours=2),)], schema),
        "stale": spark.createDataFrame([(as_of - dt.timedelta(hours=30),)], schema),
        "old": spark.createDataFrame([(as_of - dt.timedelta(hours=80),)], schema),
        "empty": spark.createDataFrame([], schema),
    }
    report = {r.table_name: (r.status, r.age_hours) for r in qual.check_source_freshness(sources, as_of).collect()}
    assert report == {"fresh": ("ok", 2.0), "stale": ("warn", 30.0), "old": ("error", 80.0), "empty": ("error", None)}


def test_status_transitions_flag_only_broken_moves(spark):
    t = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
    feed = [
        (1, 1, 1, None, "placed", None, "upsert", t, t),
        (2, 1, 1, None, "processing", None, "upsert", t + dt.timedelta(hours=1), t),
        (3, 1, 1, None, "placed", None, "upsert", t + dt.timedelta(hours=2), t),
        (3, 1, 1, None, "placed", None, "upsert", t + dt.timedelta(hours=2), t),
        (4, 2, 1, None, "placed", None, "upsert", t, t),
        (5, 2, 1, None, "completed", None, "upsert", t + dt.timedelta(hours=1), t),
        (6, 2, 1, None, "completed", None, "delete", t + dt.timedelta(hours=2), t),
        (7, 3, 1, None, "processing", None, "upsert", t, t),
        (8, 3, 1, None, "processing", None, "upsert", t + dt.timedelta(hours=1), t),
        (9, 3, 1, None, "cancelled", None, "upsert", t + dt.timedelta(hours=2), t),
    ]
    df = spark.createDataFrame(feed, RAW_SCHEMAS["order_updates"])
    found = sorted((r.order_id, r.change_id, r.from_status, r.to_status) for r in qual.check_status_transitions(df).collect())
    assert found == [(1, 3, "processing", "placed"), (2, 5, "placed", "completed")]
