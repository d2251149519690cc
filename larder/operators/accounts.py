"""Accounts over time: month-end snapshots and the retention of personal data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import month_start, utc_date
from larder.operators.customers import customer_segment
from larder.sources.schemas import PII_COLUMNS, SUM_MONEY

FIRST_MONTH, LAST_MONTH = dt.date(2023, 1, 1), dt.date(2025, 12, 1)


def customer_monthly_snapshot(
    customers: DataFrame,
    detail_history: DataFrame,
    revenue: DataFrame,
    first_month: dt.date = FIRST_MONTH,
    last_month: dt.date = LAST_MONTH,
) -> DataFrame:
    """Every account at each month's end: city, completed orders and revenue so far, and segment.

    ``detail_history`` is the type-2 history of customer details and ``revenue``
    the revenue fact. A version of an account holds from the month in which it
    began until the next one with a later version, so the snapshot unfolds these
    stretches instead of searching versions month by month. Later orders and
    edits change no earlier month.
    """
    first, last = F.lit(first_month), F.lit(last_month)
    started = month_start(F.coalesce("created_at", utc_date("loaded_at")))
    accounts = customers.select("customer_id", F.greatest(started, first).alias("start"))
    never = F.lit(dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc))
    cities = detail_history.groupBy("customer_id", month_start(utc_date("valid_from")).alias("since")).agg(
        F.max_by("city", F.struct("valid_from", F.coalesce("valid_to", never))).alias("city")
    )
    # An account has a few versions, and here at most one row per month.
    versions = Window.partitionBy("customer_id").orderBy("since")
    stretches = cities.withColumn("until", F.coalesce(F.add_months(F.lead("since").over(versions), -1), last))
    begin, end = F.greatest("since", "start"), F.least("until", last)
    months = (
        accounts.join(stretches, "customer_id")
        .where(begin <= end)
        .select("customer_id", "city", F.explode(F.sequence(begin, end, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    )
    ordered = (
        revenue.where(F.col("order_date").isNotNull() & (month_start("order_date") <= last))
        .groupBy("customer_id", month_start("order_date").alias("ordered"))
        .agg(F.countDistinct("order_id").alias("orders"), F.sum("order_revenue").alias("revenue"))
        .join(accounts, "customer_id")
        .groupBy("customer_id", F.greatest("ordered", "start").alias("month"))
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    so_far = Window.partitionBy("customer_id").orderBy("month")
    totals = months.join(ordered, ["customer_id", "month"], "left").select(
        "customer_id",
        "month",
        "city",
        F.coalesce(F.sum("orders").over(so_far), F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(F.sum("revenue").over(so_far), F.lit(0)).cast(SUM_MONEY).alias("lifetime_revenue"),
    )
    return totals.withColumn("customer_segment", customer_segment("total_orders"))


def last_activity(customers: DataFrame, customer_updates: DataFrame, orders: DataFrame) -> DataFrame:
    """Per account the latest date on which it was created, edited or placed an order of any status."""
    active = [
        orders.groupBy("customer_id").agg(F.max("order_date").alias("day")),
        customer_updates.groupBy("customer_id").agg(F.max(utc_date("updated_at")).alias("day")),
        customers.select("customer_id", F.coalesce("created_at", utc_date("loaded_at")).alias("day")),
    ]
    days = active[0].unionByName(active[1]).unionByName(active[2])
    return days.groupBy("customer_id").agg(F.max("day").alias("last_activity"))


def without_personal_data(df: DataFrame, expired: Column) -> list[Column]:
    """All columns of ``df``, those with personal data NULL where ``expired``."""
    return [F.when(~expired, F.col(name)).alias(name) if name in PII_COLUMNS else F.col(name) for name in df.columns]


def erase_inactive_accounts(
    customers: DataFrame, customer_updates: DataFrame, orders: DataFrame, as_of: dt.date, retention_days: int
) -> tuple[DataFrame, DataFrame]:
    """The accounts and profile edits without the personal data of accounts inactive beyond the retention period.

    Names and email become NULL in both tables; no row goes, and all other
    columns stay, so sales figures do not change. The accounts also tell their
    last activity and whether they are expired. Erasing again changes nothing.
    """
    activity = last_activity(customers, customer_updates, orders)
    judged = activity.withColumn("is_expired", F.col("last_activity") < F.date_sub(F.lit(as_of), retention_days))
    joined = customers.join(judged, "customer_id", "left")
    accounts = joined.select(*without_personal_data(customers, F.col("is_expired")), "last_activity", "is_expired")
    known = customers.select("customer_id").join(judged.where("is_expired"), "customer_id", "left_semi")
    expired = F.coalesce(F.col("_expired"), F.lit(False))
    edits = customer_updates.join(known.withColumn("_expired", F.lit(True)), "customer_id", "left").select(
        *without_personal_data(customer_updates, expired)
    )
    return accounts, edits


# --- Reference SQL (DuckDB) ---


def _monthly_snapshot_sql() -> str:
    from larder.operators.history import SCD2_CUSTOMER_DETAILS_SQL
    from larder.operators.orders import COMPLETED_LINES_CTE

    return f"""WITH {COMPLETED_LINES_CTE},
details AS ({SCD2_CUSTOMER_DETAILS_SQL}),
months AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
grid AS (
    SELECT c.customer_id, m.month FROM shop_customers c JOIN months m
      ON m.month >= date_trunc('month', coalesce(c.created_at, CAST(timezone('UTC', c.loaded_at) AS DATE)))),
cities AS (
    SELECT g.customer_id, g.month, d.city,
           row_number() OVER (PARTITION BY g.customer_id, g.month ORDER BY d.valid_from DESC, d.valid_to DESC NULLS FIRST) AS rn
    FROM grid g JOIN details d ON d.customer_id = g.customer_id
     AND timezone('UTC', d.valid_from) < g.month + INTERVAL 1 MONTH),
totals AS (
    SELECT g.customer_id, g.month, count(DISTINCT l.order_id) AS total_orders,
           CAST(coalesce(sum(l.line_total), 0) AS DECIMAL(38,2)) AS lifetime_revenue
    FROM grid g LEFT JOIN completed_lines l ON l.customer_id = g.customer_id AND l.order_date < g.month + INTERVAL 1 MONTH
    GROUP BY 1, 2)
SELECT t.customer_id, t.month, c.city, t.total_orders, t.lifetime_revenue,
       CASE WHEN total_orders = 0 THEN 'prospect' WHEN total_orders = 1 THEN 'one_time'
            WHEN total_orders <= 4 THEN 'repeat' ELSE 'loyal' END AS customer_segment
FROM totals t JOIN cities c ON c.customer_id = t.customer_id AND c.month = t.month AND c.rn = 1"""


CUSTOMER_MONTHLY_SNAPSHOT_SQL = _monthly_snapshot_sql()

PERSONAL_DATA_RETENTION_SQL = """
WITH days AS (
    SELECT customer_id, order_date AS day FROM shop_orders
    UNION ALL SELECT customer_id, CAST(timezone('UTC', updated_at) AS DATE) FROM customer_updates
    UNION ALL SELECT customer_id, coalesce(created_at, CAST(timezone('UTC', loaded_at) AS DATE)) FROM shop_customers),
judged AS (
    SELECT customer_id, max(day) AS last_activity, max(day) < DATE '2026-01-01' - 730 AS is_expired FROM days GROUP BY 1)
SELECT c.customer_id, CASE WHEN NOT is_expired THEN first_name END AS first_name,
       CASE WHEN NOT is_expired THEN last_name END AS last_name, CASE WHEN NOT is_expired THEN email END AS email,
       city, created_at, last_activity, is_expired
FROM shop_customers c JOIN judged j ON j.customer_id = c.customer_id
"""
