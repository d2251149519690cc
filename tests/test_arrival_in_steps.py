"""Refreshes equal a rebuild when orders, lines and changes arrive in steps; results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from larder import jobs
from larder.operators.orders import fct_daily_sales, fct_orders
from larder.plans.incremental import OrderFactMerge, append_new_orders
from larder.plans.publish import publish_layers
from larder.plans.warehouse import Warehouse
from larder.sources.schemas import RAW_SCHEMAS
from larder.streaming.order_feed import read_feed_stream
from tests.conftest import data_dir

D = Decimal
DAY = dt.date(2025, 10, 5)


def at(hour: int) -> dt.datetime:
    return dt.datetime(2025, 11, 1, hour, tzinfo=dt.timezone.utc)


def orders(spark, *rows):
    return spark.createDataFrame([(o, 1, DAY, status, None, at(0)) for o, status in rows], RAW_SCHEMAS["shop_orders"])


def lines(spark, *rows):
    return spark.createDataFrame(
        [(i, order, product, n, D(price), at(hour)) for i, (order, product, n, price, hour) in enumerate(rows)],
        RAW_SCHEMAS["order_lines"],
    )


def changes(spark, *rows):
    """(change, order, status, op, hour of the change, hour of arrival)"""
    return spark.createDataFrame(
        [(c, order, 1, DAY, status, None, op, at(hour), at(loaded)) for c, order, status, op, hour, loaded in rows],
        RAW_SCHEMAS["order_updates"],
    )


def totals(fact) -> dict:
    return {r.order_id: (r.item_count, r.total_revenue) for r in fact.collect()}


def test_merge_counts_lines_that_arrive_later(spark):
    merge = OrderFactMerge(Warehouse.open(spark), "steps_merge")
    first = [(1, 7, 2, "1.50", 1)]
    merge.initialize(orders(spark, (1, "completed"), (2, "placed")), lines(spark, *first))
    assert totals(merge.current()) == {1: (1, D("3.00")), 2: (0, D("0.00"))}
    # Order 3 is new with a line of its own; order 1 gains a line without any change of its header.
    later = lines(spark, *first, (3, 7, 4, "1.50", 5), (1, 8, 1, "2.00", 5))
    feed = changes(spark, (1, 3, "completed", "upsert", 4, 5))
    merge.refresh(feed, later)
    expected = {1: (2, D("5.00")), 2: (0, D("0.00")), 3: (1, D("6.00"))}
    assert totals(merge.current()) == expected
    merge.refresh(feed, later)  # nothing new
    assert totals(merge.current()) == expected


def test_append_keeps_a_deleted_order_out_when_an_older_change_follows(spark):
    warehouse, no_lines = Warehouse.open(spark), lines(spark, (9, 1, 1, "1.00", 1))
    warehouse.write_table(fct_orders(orders(spark, (1, "placed")), no_lines), "steps_append", "fact")
    deleted = [(11, 2, "placed", "delete", 3, 3)]
    append_new_orders(warehouse, "steps_append", "fact", changes(spark, *deleted), no_lines)
    late = changes(spark, *deleted, (10, 2, "placed", "upsert", 2, 6), (12, 3, "placed", "upsert", 6, 6))
    fact = append_new_orders(warehouse, "steps_append", "fact", late, no_lines)
    assert set(totals(fact)) == {1, 3}


def test_lines_without_a_product_earn_revenue(spark):
    fact = fct_orders(orders(spark, (1, "completed")), lines(spark, (1, None, 2, "1.25", 1), (1, 7, 1, "1.00", 1)))
    assert totals(fact) == {1: (2, D("3.50"))}
    assert [r.total_revenue for r in fct_daily_sales(fact).select("total_revenue").collect()] == [D("3.50")]


def test_stream_reads_a_table_stored_as_file_or_folder(spark, scratch_dir):
    feed = spark.read.parquet(os.path.join(data_dir("sf0.001"), "order_updates.parquet"))
    folder = os.path.join(scratch_dir, "feed-as-folder")
    feed.repartition(3).write.parquet(os.path.join(folder, "order_updates.parquet"))
    for i, place in enumerate((data_dir("sf0.001"), folder)):
        query = read_feed_stream(spark, place).writeStream.format("memory").queryName(f"read_feed_{i}")
        query.trigger(availableNow=True).start().awaitTermination()
        assert spark.table(f"read_feed_{i}").count() == feed.count()


def test_publishing_one_layer_leaves_nothing_in_the_others(spark):
    publish_layers(spark, data_dir("sf0.001"), environment="onlymarts", layers=("marts",))
    for row in spark.sql("SHOW DATABASES").where("namespace LIKE 'onlymarts%'").collect():
        names = {r.tableName for r in spark.sql(f"SHOW TABLES IN {row.namespace}").where("NOT isTemporary").collect()}
        assert not names if "marts" not in row.namespace.removeprefix("onlymarts") else "fct_revenue" in names
        assert not any(name.endswith("__next") for name in names)


def test_analyses_store_nothing_and_account_jobs_read_only_accounts(spark):
    def relations() -> int:
        spaces = [r.namespace for r in spark.sql("SHOW DATABASES").collect()]
        return sum(spark.sql(f"SHOW TABLES IN {space}").where("NOT isTemporary").count() for space in spaces)

    before = relations()
    jobs.category_rollup(spark, data_dir("sf0.001")).collect()
    masked = jobs.mask_pii(spark, data_dir("sf0.001"))
    assert relations() == before
    assert all("shop_customers" in file for file in masked.inputFiles())
