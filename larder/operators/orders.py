"""Order models: completed lines, the revenue fact and the order-level facts.

Revenue is recognised only on orders whose status is exactly ``completed``
and always comes from the lines (quantity times the price charged), never
from the header's total or the product's current price.

Join strategy: lines join products on ``product_id`` and then their completed
orders on ``order_id``, so that what follows finds an order's lines together,
in tasks whose number grows with the lines. No side is forced to broadcast: the
product catalogue grows with the shop, so Catalyst broadcasts it only when
its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise sort-merges, with adaptive execution splitting the partition of
the hot product. Aggregations by order reuse the ``order_id`` partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import line_total, month_start, ratio
from larder.functions.layout import ROWS_PER_TASK, by_key, tasks_for
from larder.sources.schemas import COMPLETED, SUM_MONEY

COMPLETED_LINES_COLUMNS = (
    "order_item_id",
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "status",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "line_total",
)


def completed_orders(orders: DataFrame) -> DataFrame:
    """Orders that earn revenue: status equal to 'completed', case and spaces included."""
    return orders.where(F.col("status") == F.lit(COMPLETED))


def completed_order_lines(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Each completed order expanded into its line rows (one-to-many), before the product match."""
    o = completed_orders(orders).select("order_id", "customer_id", "order_date", "status")
    li = order_items.select("order_item_id", "order_id", "product_id", "quantity", "unit_price")
    return o.join(li, "order_id", "inner").select(
        "order_item_id", "order_id", "customer_id", "product_id", "order_date", "status", "quantity", "unit_price"
    )


def completed_lines(
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    rows_per_task: int = ROWS_PER_TASK,
    line_count: int | None = None,
) -> DataFrame:
    """Every line of a completed order whose product is known, with its line total.

    Inner joins: a completed order without lines and a line with an unknown
    (or NULL) product are both dropped. Repeated line rows stay, one output
    row per copy. Lines are counted first, unless ``line_count`` tells their number:
    the join by order, and groupings by order after it, get about ``rows_per_task``
    lines a task however many there are.
    """
    rows = order_items.count() if line_count is None else line_count
    tasks = tasks_for(rows, order_items.sparkSession.sparkContext.defaultParallelism, rows_per_task)
    o = completed_orders(orders).select("order_id", "customer_id", "order_date", "status")
    li = order_items.select("order_item_id", "order_id", "product_id", "quantity", "unit_price")
    p = products.select("product_id", "product_name", "category")
    # A line without an order has no match, and would only crowd one task.
    sold = li.where(F.col("order_id").isNotNull()).join(p, "product_id", "inner")
    joined = by_key(o, "order_id", tasks).join(by_key(sold, "order_id", tasks), "order_id", "inner")
    return joined.select(
        "order_item_id",
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "status",
        "product_name",
        "category",
        "quantity",
        "unit_price",
        line_total().alias("line_total"),
    )


def fct_revenue(lines: DataFrame) -> DataFrame:
    """One row per completed order with matched lines: line count, units and revenue.

    ``sum`` ignores NULLs and is NULL when every input is NULL, so an order
    whose line totals are all NULL has NULL revenue.
    """
    return lines.groupBy("order_id", "customer_id", "order_date").agg(
        F.count("order_item_id").alias("total_items"),
        F.sum("quantity").cast("long").alias("total_units"),
        F.sum("line_total").cast(SUM_MONEY).alias("order_revenue"),
    )


def order_line_details(
    order_items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Every delivered line of any status with its order, product and customer city.

    Left joins from the lines, so no line is lost; each looked-up column is
    NULL when its match is missing. Parent keys are unique, so no line is
    repeated by the joins.
    """
    li = order_items.select("order_item_id", "order_id", "product_id", "quantity", "unit_price")
    o = orders.select("order_id", "customer_id", "order_date", "status")
    p = products.select("product_id", "product_name", "category")
    c = customers.select("customer_id", "city")
    joined = li.join(o, "order_id", "left").join(p, "product_id", "left").join(c, "customer_id", "left")
    return joined.select(
        "order_item_id",
        "order_id",
        "product_id",
        "customer_id",
        "order_date",
        "status",
        "product_name",
        "category",
        "city",
        "quantity",
        "unit_price",
        line_total().alias("line_total"),
    )


def fct_order_items(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Line-level fact of every line, any status, with the order's attributes."""
    li = order_items.select("order_item_id", "order_id", "product_id", "quantity", "unit_price")
    o = orders.select("order_id", "customer_id", "order_date", "status")
    return li.join(o, "order_id", "left").select(
        "order_item_id",
        "order_id",
        "product_id",
        "customer_id",
        "order_date",
        "status",
        "quantity",
        "unit_price",
        line_total().alias("line_total"),
    )


def with_order_month(df: DataFrame, date_column: str = "order_date") -> DataFrame:
    """Add ``order_month``, the partition column of stored order facts."""
    return df.withColumn("order_month", month_start(date_column))


def order_line_totals(order_items: DataFrame) -> DataFrame:
    """Per order id: number of line rows and the exact sum of their line totals.

    Lines with a NULL factor add nothing to the sum, whatever their product;
    the sum is NULL when no line has both factors. Aggregated before any join, so the
    join with headers is one-to-one.
    """
    return order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum(line_total()).cast(SUM_MONEY).alias("line_revenue"),
    )


def fct_orders(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per order header of any status with its line count and recognised revenue."""
    return fct_orders_from_totals(orders, order_line_totals(order_items.where(F.col("order_id").isNotNull())))


def fct_orders_from_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """The order fact from headers and per-order line totals (see :func:`order_line_totals`)."""
    zero = F.lit(0).cast(SUM_MONEY)
    joined = orders.select("order_id", "customer_id", "order_date", "status").join(totals, "order_id", "left")
    return joined.select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        F.coalesce(F.col("item_count"), F.lit(0).cast("long")).alias("item_count"),
        F.when(F.col("status") == F.lit(COMPLETED), F.coalesce(F.col("line_revenue"), zero))
        .otherwise(zero)
        .cast(SUM_MONEY)
        .alias("total_revenue"),
    )


def fct_daily_sales(order_fact: DataFrame) -> DataFrame:
    """Daily totals over the order fact: orders placed, completed, revenue and mean order value."""
    daily = (
        order_fact.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if(F.col("status") == F.lit(COMPLETED)).alias("completed_orders"),
            F.sum("total_revenue").cast(SUM_MONEY).alias("total_revenue"),
        )
    )
    return daily.withColumn("avg_order_value", ratio("total_revenue", "completed_orders"))


def order_status_mix(orders: DataFrame) -> DataFrame:
    """Number and share of orders per status as stored (NULL is its own status).

    The share divides by a total taken with a window over the already
    aggregated rows, one per distinct status.
    """
    from pyspark.sql import Window

    counts = orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
    everything = Window.partitionBy()
    return counts.withColumn("share", F.col("orders").cast("double") / F.sum("orders").over(everything))


# --- Oracle SQL (DuckDB), stating the same results over the raw tables ---

COMPLETED_LINES_CTE = """
completed_lines AS (
    SELECT l.order_item_id, l.order_id, o.customer_id, l.product_id, o.order_date, o.status,
           p.product_name, p.category, l.quantity,
           CAST(l.unit_price AS DECIMAL(18,2)) AS unit_price,
           CAST(l.quantity * CAST(l.unit_price AS DECIMAL(18,2)) AS DECIMAL(29,2)) AS line_total
    FROM shop_orders o
    JOIN order_lines l ON o.order_id = l.order_id
    JOIN shop_products p ON l.product_id = p.product_id
    WHERE o.status = 'completed'
)"""

FCT_REVENUE_CTE = """
fct_revenue AS (
    SELECT order_id, customer_id, order_date,
           CAST(count(order_item_id) AS BIGINT) AS total_items,
           CAST(sum(quantity) AS BIGINT) AS total_units,
           CAST(sum(line_total) AS DECIMAL(38,2)) AS order_revenue
    FROM completed_lines
    GROUP BY order_id, customer_id, order_date
)"""

def fct_orders_cte(headers: str, name: str = "fct_orders") -> str:
    """CTEs computing the order fact over the header relation ``headers``."""
    return f"""
line_totals AS (
    SELECT order_id, count(*) AS item_count,
           sum(CAST(quantity * CAST(unit_price AS DECIMAL(18,2)) AS DECIMAL(29,2))) AS line_revenue
    FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
),
{name} AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.status,
           CAST(coalesce(t.item_count, 0) AS BIGINT) AS item_count,
           CAST(CASE WHEN o.status = 'completed' THEN coalesce(t.line_revenue, 0) ELSE 0 END AS DECIMAL(38,2))
               AS total_revenue
    FROM {headers} o LEFT JOIN line_totals t ON o.order_id = t.order_id
)"""


FCT_ORDERS_CTE = fct_orders_cte("shop_orders")

COMPLETED_LINES_SQL = f"WITH {COMPLETED_LINES_CTE}\nSELECT * FROM completed_lines"

FCT_REVENUE_SQL = f"WITH {COMPLETED_LINES_CTE},{FCT_REVENUE_CTE}\nSELECT * FROM fct_revenue"

ORDER_LINE_DETAILS_SQL = """
SELECT l.order_item_id, l.order_id, l.product_id, o.customer_id, o.order_date, o.status,
       p.product_name, p.category, c.city, l.quantity,
       CAST(l.unit_price AS DECIMAL(18,2)) AS unit_price,
       CAST(l.quantity * CAST(l.unit_price AS DECIMAL(18,2)) AS DECIMAL(29,2)) AS line_total
FROM order_lines l
LEFT JOIN shop_orders o ON l.order_id = o.order_id
LEFT JOIN shop_products p ON l.product_id = p.product_id
LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
"""

FCT_ORDER_ITEMS_SQL = """
SELECT l.order_item_id, l.order_id, l.product_id, o.customer_id, o.order_date, o.status, l.quantity,
       CAST(l.unit_price AS DECIMAL(18,2)) AS unit_price,
       CAST(l.quantity * CAST(l.unit_price AS DECIMAL(18,2)) AS DECIMAL(29,2)) AS line_total
FROM order_lines l LEFT JOIN shop_orders o ON l.order_id = o.order_id
"""

FCT_ORDERS_SQL = f"WITH {FCT_ORDERS_CTE}\nSELECT * FROM fct_orders"

FCT_DAILY_SALES_CTE = """
fct_daily_sales AS (
    SELECT order_date,
           CAST(count(*) AS BIGINT) AS total_orders,
           CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed_orders,
           CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue,
           CASE WHEN count(*) FILTER (WHERE status = 'completed') > 0
                THEN CAST(sum(total_revenue) AS DOUBLE) / count(*) FILTER (WHERE status = 'completed') END
               AS avg_order_value
    FROM fct_orders WHERE order_date IS NOT NULL GROUP BY order_date
)"""

FCT_DAILY_SALES_SQL = f"WITH {FCT_ORDERS_CTE},{FCT_DAILY_SALES_CTE}\nSELECT * FROM fct_daily_sales"

ORDER_STATUS_MIX_SQL = """
SELECT status, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM shop_orders GROUP BY status
"""

JOIN_ORDER_LINES_SQL = """
SELECT l.order_item_id, l.order_id, o.customer_id, l.product_id, o.order_date, o.status, l.quantity,
       CAST(l.unit_price AS DECIMAL(18,2)) AS unit_price
FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id
WHERE o.status = 'completed'
"""
