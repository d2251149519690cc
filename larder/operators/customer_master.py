"""One customer for all accounts that share an email, with their orders pointed at it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import normalize_text
from larder.operators.customers import CUSTOMER_HISTORY_CTE, customer_history, customer_segment
from larder.operators.orders import COMPLETED_LINES_CTE, FCT_REVENUE_CTE
from larder.operators.staging import DEDUPE_CUSTOMERS_SQL


def merged_revenue(revenue_fact: DataFrame, survivors: DataFrame) -> DataFrame:
    """The revenue fact with each merged account's id replaced by its survivor's; other ids stay.

    Only accounts that were merged into another are looked up, a small part of all.
    """
    merged = survivors.where(F.col("customer_id") != F.col("survivor_id")).select("customer_id", "survivor_id")
    return revenue_fact.join(merged, "customer_id", "left").select(
        *[
            F.coalesce("survivor_id", "customer_id").alias(c) if c == "customer_id" else F.col(c)
            for c in revenue_fact.columns
        ]
    )


def customer_master(customers: DataFrame, survivors: DataFrame, merged_fact: DataFrame) -> DataFrame:
    """One row per surviving account: its attributes, the accounts it stands for, and all their completed orders.

    ``survivors`` comes from :func:`larder.operators.staging.dedupe_customers`,
    ``merged_fact`` from :func:`merged_revenue`. The email is trimmed and lower-cased.
    """
    heads = survivors.where(F.col("customer_id") == F.col("survivor_id"))
    history = customer_history(customers.join(heads, "customer_id", "left_semi"), merged_fact)
    sizes = heads.select("customer_id", F.col("group_size").alias("accounts"))
    return history.join(sizes, "customer_id").select(
        "customer_id",
        "first_name",
        "last_name",
        normalize_text("email").alias("email"),
        "city",
        "created_at",
        "accounts",
        "total_orders",
        "lifetime_revenue",
        "first_order_date",
        "last_order_date",
        customer_segment("total_orders").alias("customer_segment"),
    )


# --- Reference SQL (DuckDB) ---

CUSTOMER_MASTER_SQL = f"""
WITH {COMPLETED_LINES_CTE},{FCT_REVENUE_CTE},{CUSTOMER_HISTORY_CTE},
people AS ({DEDUPE_CUSTOMERS_SQL}),
totals AS (
    SELECT survivor_id, count(*) AS accounts, CAST(sum(total_orders) AS BIGINT) AS total_orders,
           CAST(sum(lifetime_revenue) AS DECIMAL(38,2)) AS lifetime_revenue,
           min(first_order_date) AS first_order_date, max(last_order_date) AS last_order_date
    FROM people JOIN customer_history USING (customer_id) GROUP BY survivor_id)
SELECT c.customer_id, c.first_name, c.last_name, lower(trim(c.email)) AS email, c.city, c.created_at, t.accounts,
       t.total_orders, t.lifetime_revenue, t.first_order_date, t.last_order_date,
       CASE WHEN t.total_orders = 0 THEN 'prospect' WHEN t.total_orders = 1 THEN 'one_time'
            WHEN t.total_orders <= 4 THEN 'repeat' ELSE 'loyal' END AS customer_segment
FROM totals t JOIN shop_customers c ON c.customer_id = t.survivor_id
"""
