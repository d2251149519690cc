"""A key holding a third of all rows: the hot join partition is split, results stay whole."""

from __future__ import annotations

import contextlib
import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from larder.operators import orders as ords
from larder.operators import products as prods
from larder.operators.staging import dedupe_customers
from larder.sources.schemas import RAW_SCHEMAS

LOADED = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

# Settings under which partitions as small as a test's count as skewed.
SPLIT_SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextlib.contextmanager
def settings(spark, values):
    previous = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def hot_shop(spark):
    # Made-up shop: product 1 is the first line of every order, a third of all
    # lines; each order's two other lines are two different products.
    n_orders = 3000
    orders = spark.range(n_orders).select(
        F.col("id").alias("order_id"),
        (F.col("id") % 97).alias("customer_id"),
        F.date_add(F.lit(dt.date(2025, 1, 1)), (F.col("id") % 300).cast("int")).alias("order_date"),
        F.lit("completed").alias("status"),
        F.lit(Decimal("1.00")).cast("decimal(8,2)").alias("total_amount"),
        F.lit(LOADED).alias("loaded_at"),
    )
    lines = spark.range(n_orders * 3).select(
        F.col("id").alias("order_item_id"),
        (F.col("id") % n_orders).alias("order_id"),
        F.when(F.col("id") < n_orders, F.lit(1)).otherwise(F.col("id") % 499 + 2).cast("long").alias("product_id"),
        F.lit(1).cast("int").alias("quantity"),
        F.lit(Decimal("2.00")).cast("decimal(6,2)").alias("unit_price"),
        F.lit(LOADED).alias("loaded_at"),
    )
    products = spark.range(1, 600).select(
        F.col("id").alias("product_id"),
        F.concat(F.lit("item "), F.col("id").cast("string")).alias("product_name"),
        F.lit("bread").alias("category"),
        F.lit(Decimal("2.00")).cast("decimal(6,2)").alias("price"),
        F.lit(True).alias("is_active"),
    )
    for name, df in (("shop_orders", orders), ("order_lines", lines), ("shop_products", products)):
        assert df.schema.fieldNames() == RAW_SCHEMAS[name].fieldNames()
    return orders, lines, products


def test_hot_product_join_is_split_and_complete(spark):
    orders, lines, products = hot_shop(spark)
    with settings(spark, SPLIT_SMALL_PARTITIONS):
        joined = ords.completed_lines(orders, lines, products)
        revenue = ords.fct_revenue(joined)
        rows = revenue.collect()
        # After an action the adaptive plan of this DataFrame is the final, executed one.
        plan = revenue._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan
        assert len(rows) == 3000
        assert sum(r.order_revenue for r in rows) == Decimal("18000.00")
        pairs = prods.product_pairs(joined)
        hot_pairs = pairs.where("product_a = 1").agg(F.sum("orders")).first()[0]
        assert hot_pairs == 3000 * 2


def test_shared_email_is_split_between_tasks(spark):
    # Made-up accounts: a third of them share one email.
    accounts = spark.range(6000).select(
        F.col("id").alias("customer_id"),
        F.when(F.col("id") % 3 == 0, F.lit("shop@example.org"))
        .otherwise(F.concat(F.lit("a"), (F.col("id") / 2).cast("long").cast("string"), F.lit("@example.org")))
        .alias("email"),
        F.lit(dt.date(2024, 1, 1)).alias("created_at"),
    )
    with settings(spark, SPLIT_SMALL_PARTITIONS):
        mapped = dedupe_customers(accounts)
        rows = mapped.collect()
        assert "skew=true" in mapped._jdf.queryExecution().executedPlan().toString()
    assert len(rows) == 6000
    assert {(r.survivor_id, r.group_size) for r in rows if r.customer_id % 3 == 0} == {(0, 2000)}


def test_lines_of_a_task_do_not_grow_with_the_table(spark):
    orders, lines, products = hot_shop(spark)
    few = ords.completed_lines(orders, lines, products, rows_per_task=300)
    for df in (few, prods.order_products(few)):
        sizes = [r["count"] for r in df.groupBy(F.spark_partition_id().alias("task")).count().collect()]
        assert sum(sizes) == 9000
        assert max(sizes) < 900
    assert ords.fct_revenue(few).count() == 3000
