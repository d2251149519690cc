"""Calendar and time series: gap-free daily sales, monthly trend and weekday profile.

Calendars are generated from the range of the data (one row exploded into
one row per day, bounded by the span of dates, not by the number of rows).
Windows without a partition run only over already aggregated periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import iso_weekday, month_start, ratio
from larder.sources.schemas import SUM_MONEY


def order_calendar(orders: DataFrame) -> DataFrame:
    """Every calendar day from the earliest to the latest non-NULL order date."""
    bounds = orders.agg(F.min("order_date").alias("_lo"), F.max("order_date").alias("_hi")).where(
        F.col("_lo").isNotNull()
    )
    return bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("order_date"))


def dim_dates(orders: DataFrame) -> DataFrame:
    """Calendar of the order date range: ISO year and week, month, quarter, weekday and weekend flag."""
    days = order_calendar(orders).withColumnRenamed("order_date", "day")
    return days.select(
        "day",
        F.expr("extract(YEAROFWEEK FROM day)").cast("int").alias("iso_year"),
        F.weekofyear("day").alias("iso_week"),
        F.month("day").alias("month"),
        F.quarter("day").alias("quarter"),
        iso_weekday("day").cast("int").alias("day_of_week"),
        (F.weekday("day") >= 5).alias("is_weekend"),
    )


def daily_sales_filled(orders: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Daily totals with a zero row for every day without orders."""
    zero = F.lit(0).cast("long")
    return order_calendar(orders).join(daily_sales, "order_date", "left").select(
        "order_date",
        F.coalesce("total_orders", zero).alias("total_orders"),
        F.coalesce("completed_orders", zero).alias("completed_orders"),
        F.coalesce("total_revenue", F.lit(0).cast(SUM_MONEY)).cast(SUM_MONEY).alias("total_revenue"),
        "avg_order_value",
    )


def revenue_trend(filled_daily: DataFrame) -> DataFrame:
    """Monthly revenue with change, running total and three-month moving average."""
    monthly = filled_daily.groupBy(month_start("order_date").alias("period")).agg(
        F.sum("total_revenue").cast(SUM_MONEY).alias("revenue")
    )
    ordered = Window.orderBy("period")
    return monthly.select(
        "period",
        "revenue",
        (F.col("revenue") - F.lag("revenue").over(ordered)).cast(SUM_MONEY).alias("change"),
        F.sum("revenue").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).cast(SUM_MONEY).alias("running"),
        F.avg(F.col("revenue").cast("double")).over(ordered.rowsBetween(-2, 0)).alias("moving_avg"),
    )


def weekday_revenue_profile(revenue_fact: DataFrame) -> DataFrame:
    """Completed orders and revenue by ISO day of the week (1 Monday to 7 Sunday)."""
    return (
        revenue_fact.where(F.col("order_date").isNotNull())
        .groupBy(iso_weekday("order_date").cast("int").alias("day_of_week"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_revenue").cast(SUM_MONEY).alias("revenue"))
        .withColumn("avg_order_value", ratio("revenue", "orders"))
    )


# --- Oracle SQL (DuckDB) ---


def _filled_cte() -> str:
    from larder.operators.orders import FCT_DAILY_SALES_CTE, FCT_ORDERS_CTE

    return f"""{FCT_ORDERS_CTE},{FCT_DAILY_SALES_CTE},
calendar AS (
    SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date
    FROM shop_orders),
daily_sales_filled AS (
    SELECT c.order_date, CAST(coalesce(d.total_orders, 0) AS BIGINT) AS total_orders,
           CAST(coalesce(d.completed_orders, 0) AS BIGINT) AS completed_orders,
           CAST(coalesce(d.total_revenue, 0) AS DECIMAL(38,2)) AS total_revenue, d.avg_order_value
    FROM calendar c LEFT JOIN fct_daily_sales d ON c.order_date = d.order_date)"""


DAILY_SALES_FILLED_SQL = f"WITH {_filled_cte()}\nSELECT * FROM daily_sales_filled"

REVENUE_TREND_SQL = f"""WITH {_filled_cte()},
monthly AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS period,
                   CAST(sum(total_revenue) AS DECIMAL(38,2)) AS revenue
            FROM daily_sales_filled GROUP BY 1)
SELECT period, revenue,
       CAST(revenue - lag(revenue) OVER (ORDER BY period) AS DECIMAL(38,2)) AS change,
       CAST(sum(revenue) OVER (ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
           AS running,
       avg(CAST(revenue AS DOUBLE)) OVER (ORDER BY period ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM monthly"""


def _weekday_sql() -> str:
    from larder.operators.orders import COMPLETED_LINES_CTE, FCT_REVENUE_CTE

    return f"""WITH {COMPLETED_LINES_CTE},{FCT_REVENUE_CTE}
SELECT CAST(isodow(order_date) AS INTEGER) AS day_of_week, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(order_revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(order_revenue) AS DOUBLE) / count(*) AS avg_order_value
FROM fct_revenue WHERE order_date IS NOT NULL GROUP BY 1"""


WEEKDAY_REVENUE_PROFILE_SQL = _weekday_sql()

DIM_DATES_SQL = """
WITH calendar AS (
    SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day
    FROM shop_orders)
SELECT day, CAST(isoyear(day) AS INTEGER) AS iso_year, CAST(week(day) AS INTEGER) AS iso_week,
       CAST(month(day) AS INTEGER) AS month, CAST(quarter(day) AS INTEGER) AS quarter,
       CAST(isodow(day) AS INTEGER) AS day_of_week, isodow(day) >= 6 AS is_weekend
FROM calendar"""
