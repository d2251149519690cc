"""Approximate aggregates: distinct buyers and order-value quantiles per month.

Both use Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary for quantiles), which are partially aggregated on
every task and merged after the shuffle, so memory per group is bounded
whatever the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import month_start
from larder.sources.schemas import COMPLETED

# Relative standard deviation of the distinct-count sketch: estimates stay
# well within 5% of the exact count.
BUYERS_RSD = 0.006
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_buyers_per_month(orders: DataFrame, rsd: float = BUYERS_RSD) -> DataFrame:
    """Estimated distinct customers with a completed order, per month of order."""
    completed = orders.where(
        (F.col("status") == F.lit(COMPLETED)) & F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()
    )
    return completed.groupBy(month_start("order_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("buyers_estimate")
    )


def approx_order_value_quantiles(revenue_fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed order revenue per month."""
    dated = revenue_fact.where(F.col("order_date").isNotNull() & F.col("order_revenue").isNotNull())
    quantiles = F.percentile_approx(F.col("order_revenue").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        dated.groupBy(month_start("order_date").alias("month"))
        .agg(quantiles.alias("_q"))
        .select("month", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))])
    )


# --- Oracle SQL (DuckDB) ---
# Exact line counts per product: the heavy-product query counts exactly.


def _heavy_sql() -> str:
    from larder.operators.orders import COMPLETED_LINES_CTE

    return f"""WITH {COMPLETED_LINES_CTE},
counts AS (SELECT product_id, count(*) AS line_estimate FROM completed_lines GROUP BY product_id)
SELECT product_id, CAST(line_estimate AS BIGINT) AS line_estimate FROM counts
WHERE line_estimate > 0.01 * (SELECT count(*) FROM completed_lines)"""


APPROX_HEAVY_PRODUCTS_SQL = _heavy_sql()
