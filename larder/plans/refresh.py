"""The nightly run: change feeds applied, the marts rebuilt, compared and published together.

Everything is built beside the published tables first. The change report is
stored last, so its presence says that the new version is complete. A run that
finds one left by a stopped run finishes that run's publishing before its own;
a run stopped earlier leaves the published tables as they were.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.history import (
    CURRENT_CUSTOMER_PROFILE_SQL,
    CURRENT_ORDER_STATE_SQL,
    current_customer_profile,
    current_order_state,
)
from larder.operators.quality import suite_report
from larder.plans.build import MartBuild
from larder.sources.readers import SourceTables
from larder.sources.schemas import RAW_SCHEMAS

MART_KEYS = {
    "fct_revenue": "order_id",
    "fct_customer_orders": "customer_id",
    "dim_customer": "customer_id",
    "dim_product": "product_id",
}
INTERMEDIATES = ("completed_lines", "customer_history")
CHECKS = "refresh_checks"
REPORT = "refresh_report"
NEXT = "__next"


@dataclass(frozen=True)
class UpdatedSources(SourceTables):
    """Raw sources with the change feeds of orders and profiles applied; the rest stays as delivered."""

    delivered: SourceTables

    @property
    def spark(self) -> SparkSession:
        return self.delivered.spark

    def table(self, name: str) -> DataFrame:
        raw = self.delivered
        if name == "shop_orders":
            return current_order_state(raw.orders, raw.order_updates)
        if name == "shop_customers":
            rows = current_customer_profile(raw.customers, raw.customer_updates, keep=("created_at", "loaded_at"))
            return rows.select(*RAW_SCHEMAS[name].fieldNames())
        return raw.table(name)


def version_changes(name: str, before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row: rows before and after, and how many keys were added, removed or changed in any other column."""
    values = [c for c in before.columns if c != key]
    old = before.select(key, F.struct(*values).alias("_old"))
    new = after.select(key, F.struct(*values).alias("_new"))
    was, there = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    return (
        old.join(new, key, "full_outer")
        .agg(
            F.count_if(was).alias("rows_before"),
            F.count_if(there).alias("rows_after"),
            F.count_if(~was).alias("added"),
            F.count_if(~there).alias("removed"),
            F.count_if(was & there & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("changed"),
        )
        .select(F.lit(name).alias("mart_name"), "*")
    )


def publish_next(build: MartBuild) -> bool:
    """Put a complete new version in place of the published one; can be stopped and called again."""
    warehouse, marts = build.warehouse, build.namespace("fct_revenue")
    if not warehouse.exists(marts, REPORT + NEXT):
        return False
    places = [(build.namespace(name), name) for name in (*INTERMEDIATES, *MART_KEYS)]
    # The report goes last: as long as it waits, there is something left to publish.
    for namespace, name in [*places, (marts, CHECKS), (marts, REPORT)]:
        if warehouse.exists(namespace, name + NEXT):
            warehouse.drop(namespace, name)
            warehouse.rename(namespace, name + NEXT, name)
    return True


def refresh_marts(build: MartBuild) -> DataFrame:
    """Refresh the published marts of ``build`` from its sources and their feeds; report what changed.

    The declared checks run on the new marts before they are published; their
    verdicts are stored beside them in ``refresh_checks``. The intermediates
    are replaced with the marts that were built from them.
    """
    publish_next(build)
    warehouse, marts = build.warehouse, build.namespace("fct_revenue")
    fed = MartBuild(UpdatedSources(build.sources), warehouse, build.environment, suffix=NEXT, staging_views=False)
    refreshed = {name: fed.relation(name) for name in MART_KEYS}
    warehouse.write_table(suite_report(build.spark, refreshed), marts, CHECKS + NEXT)
    changes = [version_changes(name, build.published(name), refreshed[name], key) for name, key in MART_KEYS.items()]
    warehouse.write_table(reduce(DataFrame.unionByName, changes), marts, REPORT + NEXT)
    publish_next(build)
    return warehouse.table(marts, REPORT)


# --- Reference SQL (DuckDB) ---


def _version_sql(version: str, orders: str, customers: str) -> str:
    """The four marts over the given headers and accounts, as rows of key and other values."""
    return f"""
{version}_lines AS (
    SELECT o.order_id, o.customer_id, o.order_date, l.order_item_id, l.quantity, l.quantity * l.unit_price AS amount
    FROM {orders} o JOIN order_lines l ON o.order_id = l.order_id JOIN shop_products p ON l.product_id = p.product_id
    WHERE o.status = 'completed'),
{version} AS (
    SELECT 'fct_revenue' AS mart_name, order_id AS id,
           CAST(row(customer_id, order_date, count(order_item_id), sum(quantity), sum(amount)) AS VARCHAR) AS v
    FROM {version}_lines GROUP BY order_id, customer_id, order_date
    UNION ALL
    SELECT 'fct_customer_orders', c.customer_id,
           CAST(row(count(DISTINCT order_id), coalesce(sum(amount), 0.00), min(order_date), max(order_date)) AS VARCHAR)
    FROM {customers} c LEFT JOIN {version}_lines l ON c.customer_id = l.customer_id GROUP BY c.customer_id
    UNION ALL
    SELECT 'dim_customer', customer_id, CAST(to_json([first_name, last_name, email, city]) AS VARCHAR) FROM {customers}
    UNION ALL
    SELECT 'dim_product', product_id, '' FROM shop_products)"""


REFRESH_MARTS_SQL = f"""
WITH fed_orders AS ({CURRENT_ORDER_STATE_SQL}),
fed_customers AS ({CURRENT_CUSTOMER_PROFILE_SQL}),{_version_sql("old", "shop_orders", "shop_customers")},{_version_sql("new", "fed_orders", "fed_customers")}
SELECT coalesce(o.mart_name, n.mart_name) AS mart_name, count(o.id) AS rows_before, count(n.id) AS rows_after,
       count(*) FILTER (WHERE o.id IS NULL) AS added, count(*) FILTER (WHERE n.id IS NULL) AS removed,
       count(*) FILTER (WHERE o.v <> n.v) AS changed
FROM old o FULL JOIN new n ON o.mart_name = n.mart_name AND o.id = n.id GROUP BY 1
"""
