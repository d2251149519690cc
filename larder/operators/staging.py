"""Staging: one relation per raw source, typed, nothing cleaned.

Staging keeps the declared columns and types them; it never trims, folds
case, deduplicates or filters. Cleaning helpers for matching (normalised
emails, one survivor per email) live here too but are separate relations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import normalize_text
from larder.functions.layout import own_shuffle
from larder.sources.schemas import STAGING_EXPRESSIONS


def stage(name: str, raw: DataFrame) -> DataFrame:
    """Apply the declared staging select of ``name`` to its raw source."""
    _, expressions = STAGING_EXPRESSIONS[name]
    return raw.selectExpr(*expressions)


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    return stage("stg_customers", raw_customers)


def stg_products(raw_products: DataFrame) -> DataFrame:
    return stage("stg_products", raw_products)


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    return stage("stg_orders", raw_orders)


def stg_order_items(raw_lines: DataFrame) -> DataFrame:
    return stage("stg_order_items", raw_lines)


def staging_view_sql(name: str, source_relation: str) -> str:
    """SELECT text of a staging view over ``source_relation`` (a table name or ``parquet.`path```)."""
    _, expressions = STAGING_EXPRESSIONS[name]
    return f"SELECT {', '.join(expressions)} FROM {source_relation}"


def normalized_emails(customers: DataFrame) -> DataFrame:
    """customer_id, email as stored, and the email trimmed and lower-cased for matching."""
    return customers.select("customer_id", "email", normalize_text("email").alias("email_normalized"))


def dedupe_customers(customers: DataFrame) -> DataFrame:
    """Map every account to the surviving account of its email.

    Accounts whose normalised emails are equal form a group; the survivor has
    the earliest ``created_at`` (NULL counts as latest), then the lowest id.
    Accounts without an email survive themselves. The survivor is found with
    one grouped ``min`` per email, partially aggregated before the shuffle.
    Only emails of several accounts are joined back; the join can split an
    email that a large part of all accounts share.
    """
    keyed = customers.select(
        "customer_id",
        "created_at",
        normalize_text("email").alias("_email"),
    )
    survivors = (
        keyed.where(F.col("_email").isNotNull())
        .groupBy("_email")
        .agg(
            F.min(
                F.struct(
                    F.col("created_at").isNull().alias("no_date"),
                    F.col("created_at").alias("created_at"),
                    F.col("customer_id").alias("customer_id"),
                )
            )
            .getField("customer_id")
            .alias("_survivor"),
            F.count(F.lit(1)).alias("_size"),
        )
        .where(F.col("_size") > 1)
    )
    joined = keyed.join(own_shuffle(survivors), "_email", "left")
    return joined.select(
        "customer_id",
        F.coalesce(F.col("_survivor"), F.col("customer_id")).alias("survivor_id"),
        F.coalesce(F.col("_size"), F.lit(1).cast("long")).alias("group_size"),
    )


# --- Oracle SQL (DuckDB) ---

STG_CUSTOMERS_SQL = "SELECT customer_id, first_name, last_name, email, city, created_at FROM shop_customers"
STG_PRODUCTS_SQL = (
    "SELECT product_id, product_name, category, CAST(price AS DECIMAL(18,2)) AS price, is_active FROM shop_products"
)
STG_ORDERS_SQL = (
    "SELECT order_id, customer_id, order_date, status, CAST(total_amount AS DECIMAL(18,2)) AS total_amount "
    "FROM shop_orders"
)
STG_ORDER_ITEMS_SQL = (
    "SELECT order_item_id, order_id, product_id, quantity, CAST(unit_price AS DECIMAL(18,2)) AS unit_price "
    "FROM order_lines"
)

NORMALIZE_TEXT_SQL = "SELECT customer_id, email, lower(trim(email)) AS email_normalized FROM shop_customers"

DEDUPE_CUSTOMERS_SQL = """
WITH keyed AS (SELECT customer_id, created_at, lower(trim(email)) AS e FROM shop_customers),
grouped AS (
    SELECT customer_id, e,
           first_value(customer_id) OVER (PARTITION BY e ORDER BY created_at NULLS LAST, customer_id) AS survivor,
           count(*) OVER (PARTITION BY e) AS size
    FROM keyed)
SELECT customer_id,
       CASE WHEN e IS NULL THEN customer_id ELSE survivor END AS survivor_id,
       CAST(CASE WHEN e IS NULL THEN 1 ELSE size END AS BIGINT) AS group_size
FROM grouped
"""
