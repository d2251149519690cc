"""Where revenue went: refunds, money that never became revenue, and what moved it from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import line_total, month_start, ratio, zero_fill
from larder.operators.orders import COMPLETED_LINES_CTE
from larder.session import ensure_checkpoint_dir
from larder.sources.schemas import COMPLETED, SUM_MONEY


def no_money() -> Column:
    return F.lit(0).cast(SUM_MONEY)


def refund_rate_by_category(lines: DataFrame) -> DataFrame:
    """Revenue sold and taken back per category and month of the order, and the share taken back.

    Lines of negative quantity are refunds, however late they were delivered.
    Categories are grouped as stored; a NULL category or date is a group of its own.
    """

    def total(condition, amount):
        return zero_fill(F.sum(F.when(condition, amount)), no_money()).cast(SUM_MONEY)

    sums = lines.groupBy("category", month_start("order_date").alias("month")).agg(
        total(F.col("quantity") > 0, F.col("line_total")).alias("sold_revenue"),
        total(F.col("quantity") < 0, -F.col("line_total")).alias("refunded_revenue"),
    )
    return sums.withColumn("refund_rate", ratio("refunded_revenue", "sold_revenue"))


def revenue_leakage(order_items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines, orders and money by what became of them, from lines without an amount to counted revenue.

    Every line gets the first outcome that applies. Orders learn whether their
    account is known before they meet their lines, so the lines are shuffled
    for their order and their product only. Keys of the looked-up tables are unique.
    """
    known = customers.select("customer_id", F.lit(True).alias("_customer"))
    headers = orders.join(known, "customer_id", "left").select(
        "order_id", "status", "_customer", F.lit(True).alias("_order")
    )
    catalogue = products.select("product_id", F.lit(True).alias("_product"))
    judged = order_items.join(headers, "order_id", "left").join(catalogue, "product_id", "left")
    outcome = (
        F.when(line_total().isNull(), "no_amount")
        .when(F.col("_order").isNull(), "unknown_order")
        .when(~F.col("status").eqNullSafe(F.lit(COMPLETED)), "not_completed")
        .when(F.col("_product").isNull(), "unknown_product")
        .when(F.col("_customer").isNull(), "unknown_customer")
        .otherwise("counted")
    )
    return judged.groupBy(outcome.alias("outcome"), "status").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        zero_fill(F.sum(line_total()), no_money()).cast(SUM_MONEY).alias("amount"),
    )


def revenue_change_drivers(lines: DataFrame) -> DataFrame:
    """Each product's change in monthly revenue, split into volume, price and range effects.

    A product sold in both months moves revenue by its units at the old average
    price, and by its average price at the new units. One that came or went, or
    whose units were not above zero, moves it by its range. The effects add up
    to the change. The first month has nothing to compare with and is left out.

    Each month's totals are added once to their own month and once to the next,
    so months meet in a grouping, without a join or a window. The totals are
    stored first: the lines are joined and read a single time.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    monthly = (
        lines.where(F.col("order_date").isNotNull() & F.col("line_total").isNotNull())
        .groupBy("product_id", month_start("order_date").alias("month"))
        .agg(F.sum("quantity").alias("units"), F.sum("line_total").cast(SUM_MONEY).alias("revenue"))
        .checkpoint()
    )
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    none = F.lit(0).cast("long")
    this = monthly.select("*", none.alias("old_units"), no_money().alias("old_revenue"))
    before = monthly.select(
        "product_id",
        F.add_months("month", 1).alias("month"),
        none.alias("units"),
        no_money().alias("revenue"),
        F.col("units").alias("old_units"),
        F.col("revenue").alias("old_revenue"),
    )
    both = (
        this.unionByName(before)
        .where((F.col("month") > F.lit(first)) & (F.col("month") <= F.lit(last)))
        .groupBy("product_id", "month")
        .agg(
            F.sum("units").alias("units"),
            F.sum("old_units").alias("old_units"),
            F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
            F.sum("old_revenue").cast(SUM_MONEY).alias("old_revenue"),
        )
    )
    sold_in_both = (F.col("units") > 0) & (F.col("old_units") > 0)
    price, old_price = ratio("revenue", "units"), ratio("old_revenue", "old_units")
    change = (F.col("revenue") - F.col("old_revenue")).cast(SUM_MONEY)
    return both.select(
        "product_id",
        "month",
        "revenue",
        change.alias("revenue_change"),
        F.when(sold_in_both, (F.col("units") - F.col("old_units")) * old_price).otherwise(0.0).alias("volume_effect"),
        F.when(sold_in_both, (price - old_price) * F.col("units")).otherwise(0.0).alias("price_effect"),
        F.when(sold_in_both, no_money()).otherwise(change).alias("range_effect"),
    )


# --- Reference SQL (DuckDB) ---

REFUND_RATE_BY_CATEGORY_SQL = f"""
WITH {COMPLETED_LINES_CTE},
sums AS (
    SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS month,
           CAST(coalesce(sum(line_total) FILTER (WHERE quantity > 0), 0) AS DECIMAL(38,2)) AS sold_revenue,
           CAST(coalesce(-sum(line_total) FILTER (WHERE quantity < 0), 0) AS DECIMAL(38,2)) AS refunded_revenue
    FROM completed_lines GROUP BY 1, 2)
SELECT *, CASE WHEN sold_revenue <> 0 THEN CAST(refunded_revenue AS DOUBLE) / CAST(sold_revenue AS DOUBLE) END AS refund_rate
FROM sums
"""

REVENUE_LEAKAGE_SQL = """
WITH judged AS (
    SELECT l.order_id, o.status, l.quantity * l.unit_price AS amount,
           CASE WHEN l.quantity IS NULL OR l.unit_price IS NULL THEN 'no_amount'
                WHEN o.order_id IS NULL THEN 'unknown_order'
                WHEN o.status IS DISTINCT FROM 'completed' THEN 'not_completed'
                WHEN l.product_id IS NULL OR l.product_id NOT IN (SELECT product_id FROM shop_products) THEN 'unknown_product'
                WHEN o.customer_id IS NULL OR o.customer_id NOT IN (SELECT customer_id FROM shop_customers)
                THEN 'unknown_customer' ELSE 'counted' END AS outcome
    FROM order_lines l LEFT JOIN shop_orders o ON l.order_id = o.order_id)
SELECT outcome, status, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount
FROM judged GROUP BY outcome, status
"""

REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH {COMPLETED_LINES_CTE},
monthly AS (
    SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(quantity) AS units, sum(line_total) AS revenue
    FROM completed_lines WHERE order_date IS NOT NULL AND line_total IS NOT NULL GROUP BY 1, 2),
spans AS (SELECT min(month) AS first, max(month) AS last FROM monthly),
pairs AS (
    SELECT coalesce(n.product_id, o.product_id) AS product_id,
           coalesce(n.month, CAST(o.month + INTERVAL 1 MONTH AS DATE)) AS month,
           coalesce(n.units, 0) AS u1, coalesce(o.units, 0) AS u0, coalesce(n.revenue, 0) AS r1, coalesce(o.revenue, 0) AS r0
    FROM monthly n FULL JOIN monthly o ON n.product_id = o.product_id AND n.month = CAST(o.month + INTERVAL 1 MONTH AS DATE))
SELECT product_id, month, CAST(r1 AS DECIMAL(38,2)) AS revenue, CAST(r1 - r0 AS DECIMAL(38,2)) AS revenue_change,
       CASE WHEN u1 > 0 AND u0 > 0 THEN (u1 - u0) * (CAST(r0 AS DOUBLE) / u0) ELSE 0.0 END AS volume_effect,
       CASE WHEN u1 > 0 AND u0 > 0 THEN (CAST(r1 AS DOUBLE) / u1 - CAST(r0 AS DOUBLE) / u0) * u1 ELSE 0.0 END AS price_effect,
       CAST(CASE WHEN u1 > 0 AND u0 > 0 THEN 0 ELSE r1 - r0 END AS DECIMAL(38,2)) AS range_effect
FROM pairs, spans WHERE month > first AND month <= last
"""
