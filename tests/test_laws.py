"""Laws the jobs promise, checked on small tables built here and on the dirty copy.

Restarting a stream, replaying a feed batch, rerunning a build and re-ordering
input must not change results; incremental results must equal a rebuild.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larder.operators import customers as cust
from larder.operators import history as hist
from larder.operators import identity as ident
from larder.operators import orders as ords
from larder.operators import quality as qual
from larder.operators import staging as stg
from larder.plans import incremental as inc
from larder.plans.build import MartBuild
from larder.plans.warehouse import ContractViolation, Warehouse, namespace_for
from larder.sources.readers import Sources
from larder.sources.schemas import MART_CONTRACTS, RAW_SCHEMAS
from larder.streaming import order_feed as feed
from tests.conftest import data_dir

UTC = dt.timezone.utc


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 10, day, hour, tzinfo=UTC)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


# A small change feed, made up for the test: order 1 moves through its
# lifecycle with a late, out-of-order copy; order 2 is created and deleted;
# order 3 exists only in the extract; order 4 arrives only in the feed.
FEED = [
    (10, 1, 7, dt.date(2025, 10, 1), "placed", Decimal("5.00"), "upsert", ts(1), ts(1, 1)),
    (11, 1, 7, dt.date(2025, 10, 1), "processing", Decimal("5.00"), "upsert", ts(2), ts(2, 1)),
    (13, 1, 7, dt.date(2025, 10, 1), "completed", Decimal("5.00"), "upsert", ts(4), ts(4, 1)),
    (11, 1, 7, dt.date(2025, 10, 1), "processing", Decimal("5.00"), "upsert", ts(2), ts(6, 1)),
    (20, 2, 8, dt.date(2025, 10, 2), "placed", Decimal("9.00"), "upsert", ts(2), ts(2, 2)),
    (21, 2, 8, dt.date(2025, 10, 2), "placed", Decimal("9.00"), "delete", ts(5), ts(5, 2)),
    (20, 2, 8, dt.date(2025, 10, 2), "placed", Decimal("9.00"), "upsert", ts(2), ts(7, 2)),
    (40, 4, None, dt.date(2025, 10, 3), "completed", Decimal("3.50"), "upsert", ts(3), ts(3, 3)),
]
EXTRACT = [
    (1, 7, dt.date(2025, 10, 1), "placed", Decimal("5.00"), ts(1, 2)),
    (2, 8, dt.date(2025, 10, 2), "placed", Decimal("9.00"), ts(2, 3)),
    (3, 9, dt.date(2025, 9, 30), "completed", Decimal("2.00"), ts(1, 3)),
]
LINES = [
    (100, 1, 1001, 2, Decimal("2.50"), ts(1)),
    (101, 1, 1001, 2, Decimal("2.50"), ts(1)),
    (300, 3, 1002, 1, Decimal("2.00"), ts(1)),
    (400, 4, None, 1, Decimal("3.50"), ts(3)),
    (401, 4, 1002, None, Decimal("1.00"), ts(3)),
]


@pytest.fixture()
def small(spark):
    feed_df = spark.createDataFrame(FEED, RAW_SCHEMAS["order_updates"])
    orders = spark.createDataFrame(EXTRACT, RAW_SCHEMAS["shop_orders"])
    lines = spark.createDataFrame(LINES, RAW_SCHEMAS["order_lines"])
    return feed_df, orders, lines


def test_current_order_state_newest_wins_and_deletes_remove(small):
    feed_df, orders, _ = small
    state = {r.order_id: (r.status, r.source) for r in hist.current_order_state(orders, feed_df).collect()}
    assert state == {1: ("completed", "feed"), 3: ("completed", "extract"), 4: ("completed", "feed")}


def test_current_order_state_ignores_arrival_order(small):
    feed_df, orders, _ = small
    shuffled = feed_df.orderBy(F.col("loaded_at").desc()).repartition(3)
    assert rows(hist.current_order_state(orders, shuffled)) == rows(hist.current_order_state(orders, feed_df))


def test_merge_in_any_batches_equals_rebuild_and_replay_changes_nothing(spark, small):
    feed_df, orders, lines = small
    expected = rows(ords.fct_orders(hist.current_order_state(orders, feed_df), lines))
    for period in ("day", "month"):
        merge = inc.OrderFactMerge(Warehouse.open(spark), "laws_merge")
        merge.initialize(orders, lines)
        assert rows(inc.merge_in_arrival_batches(merge, feed_df, lines, period)) == expected
        merge.refresh(feed_df, lines)
        assert rows(merge.current()) == expected


def test_merge_late_older_change_never_overwrites(spark, small):
    feed_df, orders, lines = small
    merge = inc.OrderFactMerge(Warehouse.open(spark), "laws_late")
    merge.initialize(orders, lines)
    merge.refresh(feed_df.where(F.col("loaded_at") <= ts(5, 23)), lines)
    # The late copies of older changes (loaded on days 6 and 7) arrive afterwards.
    merge.refresh(feed_df, lines)
    by_id = {r.order_id: r for r in merge.current().collect()}
    assert by_id[1].status == "completed" and 2 not in by_id
    assert by_id[1].total_revenue == Decimal("10.00") and by_id[1].item_count == 2


def test_append_adds_only_new_keys_once(spark, small):
    feed_df, orders, lines = small
    wh = Warehouse.open(spark)
    wh.write_table(ords.fct_orders(orders, lines), "laws_append", "fact")
    first = rows(inc.append_new_orders(wh, "laws_append", "fact", feed_df, lines))
    again = rows(inc.append_new_orders(wh, "laws_append", "fact", feed_df, lines))
    assert first == again
    ids = [r[0] for r in first]
    assert sorted(ids) == [1, 2, 3, 4]
    # Existing orders keep their extracted status.
    assert [r for r in first if r[0] == 1][0][3] == "placed"


def test_delete_insert_equals_merge_and_drops_emptied_months(spark, small):
    feed_df, orders, lines = small
    wh = Warehouse.open(spark)
    inc.store_by_month(wh, "laws_di", "fact", ords.fct_orders(orders, lines))
    result = rows(inc.replace_touched_months(wh, "laws_di", "fact", orders, feed_df, lines))
    assert result == rows(ords.fct_orders(hist.current_order_state(orders, feed_df), lines))


def _write_feed_files(spark, folder: str, batches: list[list[tuple]], first: int = 0) -> None:
    for i, batch in enumerate(batches, start=first):
        spark.createDataFrame(batch, RAW_SCHEMAS["order_updates"]).coalesce(1).write.parquet(
            os.path.join(folder, f"part-{i:03d}")
        )


def _stream_once(spark, folder: str, sinks, checkpoint: str) -> None:
    stream = feed.read_feed_stream(spark, folder + "/*", file_glob="*.parquet", max_files_per_trigger=1)
    feed.run_until_caught_up(feed.newest_changes(stream), sinks, checkpoint)


def test_stream_survives_restart_and_equals_batch_state(spark, small, scratch_dir):
    feed_df, orders, lines = small
    folder = os.path.join(scratch_dir, "feed-restart")
    wh = Warehouse.open(spark)
    apply_sink = feed.CurrentOrdersSink(wh, "laws_stream")
    apply_sink.initialize(orders)
    counts = feed.VersionedTotalsSink(
        wh, "laws_stream", "status_counts", ("status",), (("orders", "bigint"),), feed.status_deltas
    )
    counts.initialize(spark)
    transitions = feed.FeedTransitions(wh, "laws_stream")
    transitions.initialize(spark)
    products = spark.createDataFrame(
        [(1001, "rye loaf", "bread", Decimal("2.50"), True), (1002, "bun", "bread", Decimal("2.00"), True)],
        RAW_SCHEMAS["shop_products"],
    )
    revenue = feed.order_revenue_from_lines(lines, products)
    daily = feed.VersionedTotalsSink(
        wh, "laws_stream", "daily_revenue", ("order_date",),
        (("completed_orders", "bigint"), ("revenue", "decimal(38,2)")), feed.daily_revenue_deltas(revenue),
    )
    daily.initialize(spark)
    daily_transitions = feed.FeedTransitions(wh, "laws_stream", name="daily_feed_state")
    daily_transitions.initialize(spark)
    sinks = [apply_sink, feed.TransitionSink(transitions, counts), feed.TransitionSink(daily_transitions, daily)]
    checkpoint = wh.path("stream-checkpoint")
    by_arrival = sorted(FEED, key=lambda r: r[8])
    _write_feed_files(spark, folder, [by_arrival[:3], by_arrival[3:5]])
    _stream_once(spark, folder, sinks, checkpoint)
    # Stop, more files arrive (including late copies of old changes), restart.
    _write_feed_files(spark, folder, [by_arrival[5:], by_arrival[:2]], first=2)
    _stream_once(spark, folder, sinks, checkpoint)
    expected = hist.current_order_state(orders, feed_df).drop("source")
    assert rows(apply_sink.current()) == rows(expected)
    newest = hist.newest_order_changes(feed_df).where(F.col("op") != "delete")
    assert rows(counts.current()) == rows(newest.groupBy("status").agg(F.count(F.lit(1)).alias("orders")))
    # Order 1 (two lines of a known product) and order 4 (only lines without a
    # known product or quantity) end completed.
    assert rows(daily.current()) == [
        (dt.date(2025, 10, 1), 1, Decimal("10.00")),
        (dt.date(2025, 10, 3), 1, Decimal("0.00")),
    ]


def test_versioned_totals_replay_is_idempotent(spark, small):
    feed_df, _, _ = small
    wh = Warehouse.open(spark)
    counts = feed.VersionedTotalsSink(
        wh, "laws_replay", "status_counts", ("status",), (("orders", "bigint"),), feed.status_deltas
    )
    counts.initialize(spark)
    transitions = feed.FeedTransitions(wh, "laws_replay")
    transitions.initialize(spark)
    sink = feed.TransitionSink(transitions, counts)
    newest = hist.newest_order_changes(feed_df).select("order_id", *feed.CHANGE_FIELDS)
    sink(newest, 0)
    once = rows(counts.current())
    sink(newest, 0)
    assert rows(counts.current()) == once


def test_build_twice_gives_same_tables(spark):
    source = data_dir("sf0.001")
    build = MartBuild.open(spark, source, environment="laws_twice")
    first = rows(build.build())
    marts = {n: rows(build.published(n)) for n in ("fct_revenue", "dim_product")}
    again = MartBuild(build.sources, build.warehouse, "laws_twice")
    assert rows(again.build()) == first
    for name, content in marts.items():
        assert rows(again.published(name)) == content


def test_refused_mart_leaves_stored_table(spark):
    source = data_dir("sf0.001")
    build = MartBuild.open(spark, source)
    stored = rows(build.fct_revenue)
    broken = build.fct_revenue.drop("total_units")
    with pytest.raises(ContractViolation):
        build.warehouse.write_mart(broken, build.namespace("fct_revenue"), "fct_revenue", MART_CONTRACTS["fct_revenue"])
    assert rows(build.warehouse.table(build.namespace("fct_revenue"), "fct_revenue")) == stored


def test_personal_data_tagged_in_stored_dimension(spark):
    build = MartBuild.open(spark, data_dir("sf0.001"))
    tags = {f.name: f.metadata.get("pii", False) for f in build.dim_customer.schema.fields}
    assert tags == {
        "customer_id": False,
        "first_name": True,
        "last_name": True,
        "email": True,
        "city": False,
        "created_at": False,
    }


def test_namespaces_per_environment():
    assert namespace_for("prod", "marts") == "marts"
    assert namespace_for("prod", " marts ") == "marts"
    assert namespace_for("dev", "marts") == "dev_marts"
    assert namespace_for("staging", "intermediate") == "staging_intermediate"
    assert namespace_for("dev", None) == "default"


def test_gate_raises_on_failures(spark):
    s = Sources(spark, data_dir("odd"))
    report = qual.suite_report(spark, {"stg_customers": stg.stg_customers(s.customers)})
    with pytest.raises(qual.DataQualityError):
        qual.gate(report)
    products = spark.createDataFrame(
        [(1, "rye loaf", "bread", Decimal("4.50"), True), (2, "eclair", "pastry", Decimal("3.00"), False)],
        RAW_SCHEMAS["shop_products"],
    )
    clean = qual.suite_report(spark, {"stg_products": stg.stg_products(products)})
    assert qual.gate(clean) is clean


def test_survivors_and_people_map_to_themselves(spark):
    s = Sources(spark, data_dir("odd"))
    survivors = stg.dedupe_customers(s.customers)
    assert survivors.where("customer_id = survivor_id").count() == survivors.select("survivor_id").distinct().count()
    people = ident.customer_identity_resolution(s.customers, s.customer_updates)
    assert people.where("customer_id = person_id").count() == people.select("person_id").distinct().count()
    assert people.count() == s.customers.count()


def test_type2_versions_never_overlap_and_one_is_current(spark):
    history = hist.scd2_product_prices(Sources(spark, data_dir("odd")).product_versions)
    for product_id, versions in _group(history.collect(), "product_id").items():
        versions.sort(key=lambda r: r.valid_from)
        assert sum(1 for v in versions if v.is_current) == 1, product_id
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to == b.valid_from


def _group(items, key):
    out: dict = {}
    for item in items:
        out.setdefault(item[key], []).append(item)
    return out


def test_revenue_agrees_across_grains(spark):
    build = MartBuild.open(spark, data_dir("sf0.01"))
    lines_total = build.completed_lines.agg(F.sum("line_total")).first()[0]
    orders_total = build.fct_revenue.agg(F.sum("order_revenue")).first()[0]
    known = build.fct_revenue.join(build.stg_customers.select("customer_id"), "customer_id", "left_semi")
    customers_total = build.customer_history.agg(F.sum("lifetime_revenue")).first()[0]
    assert lines_total == orders_total
    assert customers_total == known.agg(F.sum("order_revenue")).first()[0]
    segments = cust.customer_segments(build.customer_history).agg(F.sum("lifetime_revenue")).first()[0]
    assert segments == customers_total


def test_identity_chain_resolves_to_smallest_account(spark):
    # Made-up accounts linked in a long chain: account i shares an email with i + 1.
    n = 40
    loaded = dt.datetime(2025, 1, 1, tzinfo=UTC)
    accounts = spark.createDataFrame(
        [(i, "A", "B", f"link{i}@example.com", "Town", dt.date(2024, 1, 1), loaded) for i in range(n)]
        + [(1000, "C", "D", None, "Town", None, loaded)],
        RAW_SCHEMAS["shop_customers"],
    )
    edits = spark.createDataFrame(
        [(i, i + 1, "A", "B", f" LINK{i}@example.com", "Town", loaded, loaded) for i in range(n - 1)]
        + [(999, 5000, "X", "Y", "link0@example.com", "Town", loaded, loaded)],
        RAW_SCHEMAS["customer_updates"],
    )
    people = {r.customer_id: (r.person_id, r.group_size) for r in ident.customer_identity_resolution(accounts, edits).collect()}
    assert all(people[i] == (0, n) for i in range(n))
    assert people[1000] == (1000, 1) and 5000 not in people
