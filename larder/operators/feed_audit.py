"""What the order change feed says against what else is known about the orders.

Both jobs take an order's newest change by (``updated_at``, ``change_id``), so
repeated deliveries and the order of arrival make no difference.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import line_total, month_start, utc_date
from larder.operators.history import ORDER_VALUE_COLUMNS, newest_order_changes
from larder.sources.schemas import COMPLETED, SUM_MONEY

EXTRACTED_AT = dt.datetime(2026, 1, 1, 3, tzinfo=dt.timezone.utc)
FEED_START = dt.date(2025, 10, 1)


def order_feed_reconciliation(
    orders: DataFrame, order_updates: DataFrame, extracted_at: dt.datetime = EXTRACTED_AT, feed_start: dt.date = FEED_START
) -> DataFrame:
    """One row per order and difference between the full extract and the feed as of the extract time.

    An order may be missing on either side, or deleted in the feed though the
    extract holds it; the values are NULL then. Otherwise each column that
    differs gives a row with both values as text. Orders placed before the feed
    started, or after the day before the extract, are not expected in it.
    """
    state = newest_order_changes(order_updates.where(F.col("updated_at") <= F.lit(extracted_at)))
    there = state.select("order_id", "op", F.struct(*ORDER_VALUE_COLUMNS).alias("feed"))
    here = orders.select("order_id", F.struct(*ORDER_VALUE_COLUMNS).alias("extract"))
    both = here.join(there, "order_id", "full_outer")
    in_extract, in_feed, deleted = F.col("extract").isNotNull(), F.col("feed").isNotNull(), F.col("op") == "delete"
    expected = F.col("extract.order_date").between(feed_start, F.date_sub(F.lit(extracted_at.date()), 1))

    def issue(applies, name, extract_value=None, feed_value=None):
        text = [F.lit(None).cast("string") if v is None else v.cast("string") for v in (extract_value, feed_value)]
        return F.when(applies, F.struct(F.lit(name).alias("issue"), text[0].alias("extract_value"), text[1].alias("feed_value")))

    issues = [
        issue(~in_extract & ~deleted, "missing_in_extract"),
        issue(in_extract & deleted, "deleted_in_feed"),
        issue(~in_feed & expected, "missing_in_feed"),
    ]
    for name in ORDER_VALUE_COLUMNS:
        a, b = F.col(f"extract.{name}"), F.col(f"feed.{name}")
        issues.append(issue(in_extract & in_feed & ~deleted & ~a.eqNullSafe(b), name, a, b))
    return both.select("order_id", F.inline(F.array_compact(F.array(*issues))))


def revenue_restatement(order_updates: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every day on which late changes moved a month's known completed revenue, and by how much.

    A change counts from the UTC day on which it arrived, in the month of its
    order date. Revenue comes from the order's lines of known products, whenever
    these were loaded. A month's changes add up to its last known revenue.
    """
    by_day = order_updates.groupBy("order_id", utc_date("loaded_at").alias("arrival_date")).agg(
        F.max(F.struct("updated_at", "change_id", "op", "status", "order_date")).alias("change")
    )
    # An order has a handful of arrival days.
    history = Window.partitionBy("order_id").orderBy("arrival_date")
    known = by_day.select("order_id", "arrival_date", F.max("change").over(history).alias("known"))
    counted = (F.col("known.op") == "upsert") & (F.col("known.status") == COMPLETED)
    state = F.when(counted, F.struct(month_start("known.order_date").alias("month")))
    steps = known.select("order_id", "arrival_date", state.alias("now"), F.lag(state).over(history).alias("before"))
    steps = steps.where(~F.col("now").eqNullSafe(F.col("before")))
    moved = steps.select(
        "order_id",
        "arrival_date",
        F.inline(
            F.filter(
                F.array(
                    F.struct(F.col("now").isNotNull().alias("holds"), F.col("now.month").alias("order_month"), F.lit(1).alias("sign")),
                    F.struct(F.col("before").isNotNull().alias("holds"), F.col("before.month").alias("order_month"), F.lit(-1).alias("sign")),
                ),
                lambda step: step["holds"],
            )
        ),
    )
    sold = lines.join(products.select("product_id"), "product_id", "left_semi")
    revenue = sold.groupBy("order_id").agg(F.sum(line_total()).cast(SUM_MONEY).alias("revenue"))
    signed = F.when(F.col("sign") > 0, F.col("revenue")).otherwise(-F.col("revenue"))
    daily = (
        moved.join(revenue, "order_id")
        .groupBy("order_month", "arrival_date")
        .agg(F.sum(signed).cast(SUM_MONEY).alias("revenue_change"))
        .where(F.col("revenue_change") != 0)
    )
    # One row per month and day is left.
    so_far = Window.partitionBy("order_month").orderBy("arrival_date")
    return daily.withColumn("known_revenue", F.sum("revenue_change").over(so_far).cast(SUM_MONEY))


# --- Reference SQL (DuckDB) ---

ORDER_FEED_RECONCILIATION_SQL = """
WITH state AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) AS rn
        FROM order_updates WHERE updated_at <= TIMESTAMPTZ '2026-01-01 03:00:00+00') WHERE rn = 1),
pairs AS (SELECT o.*, f.order_id IS NOT NULL AS fed, f.op, f.customer_id AS c2, f.order_date AS d2, f.status AS s2,
                 f.total_amount AS t2
          FROM shop_orders o LEFT JOIN state f USING (order_id)),
kept AS (SELECT * FROM pairs WHERE fed AND op <> 'delete')
SELECT order_id, 'missing_in_extract' AS issue, CAST(NULL AS VARCHAR) AS extract_value, CAST(NULL AS VARCHAR) AS feed_value
FROM state WHERE op <> 'delete' AND order_id NOT IN (SELECT order_id FROM shop_orders)
UNION ALL SELECT order_id, 'deleted_in_feed', NULL, NULL FROM pairs WHERE fed AND op = 'delete'
UNION ALL SELECT order_id, 'missing_in_feed', NULL, NULL FROM pairs
          WHERE NOT fed AND order_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
UNION ALL SELECT order_id, 'customer_id', CAST(customer_id AS VARCHAR), CAST(c2 AS VARCHAR) FROM kept
          WHERE customer_id IS DISTINCT FROM c2
UNION ALL SELECT order_id, 'order_date', CAST(order_date AS VARCHAR), CAST(d2 AS VARCHAR) FROM kept
          WHERE order_date IS DISTINCT FROM d2
UNION ALL SELECT order_id, 'status', status, s2 FROM kept WHERE status IS DISTINCT FROM s2
UNION ALL SELECT order_id, 'total_amount', CAST(total_amount AS VARCHAR), CAST(t2 AS VARCHAR) FROM kept
          WHERE total_amount IS DISTINCT FROM t2
"""

REVENUE_RESTATEMENT_SQL = """
WITH feed AS (SELECT DISTINCT *, CAST(timezone('UTC', loaded_at) AS DATE) AS arrived FROM order_updates),
days AS (SELECT DISTINCT arrived AS day FROM feed),
states AS (
    SELECT d.day, f.*, row_number() OVER (PARTITION BY d.day, f.order_id ORDER BY updated_at DESC, change_id DESC) AS rn
    FROM days d JOIN feed f ON f.arrived <= d.day),
revenue AS (
    SELECT order_id, sum(quantity * unit_price) AS revenue FROM order_lines
    WHERE product_id IN (SELECT product_id FROM shop_products) GROUP BY order_id),
known AS (
    SELECT s.day, CAST(date_trunc('month', s.order_date) AS DATE) AS month, sum(coalesce(r.revenue, 0)) AS revenue
    FROM states s LEFT JOIN revenue r ON s.order_id = r.order_id
    WHERE s.rn = 1 AND s.op = 'upsert' AND s.status = 'completed' GROUP BY 1, 2),
grid AS (
    SELECT m.month, d.day, coalesce(k.revenue, 0) AS revenue
    FROM (SELECT DISTINCT month FROM known) m CROSS JOIN days d
    LEFT JOIN known k ON k.day = d.day AND k.month IS NOT DISTINCT FROM m.month),
steps AS (SELECT *, revenue - coalesce(lag(revenue) OVER (PARTITION BY month ORDER BY day), 0) AS change FROM grid)
SELECT month AS order_month, day AS arrival_date, CAST(change AS DECIMAL(38,2)) AS revenue_change,
       CAST(revenue AS DECIMAL(38,2)) AS known_revenue
FROM steps WHERE change <> 0
"""
