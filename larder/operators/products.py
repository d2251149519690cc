"""Product models: the product dimension and product and basket analyses.

Categories are grouped as stored (variants and NULL are their own groups)
and products by id, never by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import month_start
from larder.sources.schemas import SUM_MONEY


def dim_product(products: DataFrame) -> DataFrame:
    """Every product, active or retired, with its list price and flag."""
    return products.select("product_id", "product_name", "category", "price", "is_active")


def active_products(product_dimension: DataFrame) -> DataFrame:
    """The current catalogue: rows whose active flag is true (false and NULL excluded)."""
    return product_dimension.where(F.col("is_active") == F.lit(True))


def fct_product_sales(lines: DataFrame) -> DataFrame:
    """Completed orders, units and revenue per product and order date.

    Distinct orders per (product, day) are counted on distinct
    (product, day, order) triples, pre-aggregated per order before the final
    grouping, so no distinct aggregation carries every line.
    """
    per_order = lines.groupBy("product_id", "order_date", "order_id").agg(
        F.sum("quantity").alias("_units"), F.sum("line_total").alias("_revenue")
    )
    return per_order.groupBy("product_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_units").cast("long").alias("units"),
        F.sum("_revenue").cast(SUM_MONEY).alias("revenue"),
    )


def category_rollup(lines: DataFrame) -> DataFrame:
    """Units and revenue by product within category, by category and overall (one ``rollup``)."""
    rolled = lines.rollup("category", "product_id").agg(
        F.sum("quantity").cast("long").alias("units"),
        F.sum("line_total").cast(SUM_MONEY).alias("revenue"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "product").when(F.col("_gid") == 1, "category").otherwise("total")
    return rolled.select(level.alias("level"), "category", "product_id", "units", "revenue")


def order_products(lines: DataFrame) -> DataFrame:
    """Each completed order's set of distinct products."""
    return lines.select("order_id", "product_id").distinct()


def product_pairs(lines: DataFrame) -> DataFrame:
    """Pairs of different products in the same order, counted once per order.

    A self-join of the distinct (order, product) rows on ``order_id`` with
    ``a < b``. Each order yields its own pairs only, so the work per order is
    bounded by its basket. Both sides keep the layout by order that
    ``completed_lines`` has, and the pair counts are partially aggregated
    before their shuffle.
    """
    baskets = order_products(lines)
    a = baskets.select("order_id", F.col("product_id").alias("product_a"))
    b = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))


def basket_affinity_rules(lines: DataFrame, min_orders: int = 20) -> DataFrame:
    """Support, confidence and lift of every ordered product pair seen in ``min_orders`` orders or more."""
    baskets = order_products(lines)
    n_orders = lines.select(F.count_distinct("order_id")).first()[0] or 0
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_x"))
    pairs = product_pairs(lines).where(F.col("orders") >= min_orders)
    both_ways = pairs.select(
        F.col("product_a").alias("antecedent"), F.col("product_b").alias("consequent"), "orders"
    ).unionByName(
        pairs.select(F.col("product_b").alias("antecedent"), F.col("product_a").alias("consequent"), "orders")
    )
    ante = per_product.select(F.col("product_id").alias("antecedent"), F.col("n_x").alias("n_ante"))
    cons = per_product.select(F.col("product_id").alias("consequent"), F.col("n_x").alias("n_cons"))
    rules = both_ways.join(ante, "antecedent").join(cons, "consequent")
    n = F.lit(float(n_orders))
    confidence = F.col("orders").cast("double") / F.col("n_ante")
    return rules.select(
        "antecedent",
        "consequent",
        "orders",
        (F.col("orders").cast("double") / n).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_cons").cast("double") / n)).alias("lift"),
    )


def basket_size_by_category(lines: DataFrame) -> DataFrame:
    """Mean units of a category per completed order containing it (all-NULL quantities count as 0)."""
    per_order = lines.groupBy("category", "order_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("_units")
    )
    return per_order.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("_units").cast("double")).alias("avg_units"),
    )


def top_products_by_month(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest revenue in each month, ties to the lower id.

    The ``row_number() <= k`` filter lets Spark insert a per-partition group
    limit before the shuffle, so each month moves at most k rows per task.
    """
    monthly = (
        lines.where(F.col("order_date").isNotNull() & F.col("line_total").isNotNull())
        .groupBy(month_start("order_date").alias("month"), "product_id")
        .agg(F.sum("line_total").cast(SUM_MONEY).alias("revenue"))
    )
    ranking = Window.partitionBy("month").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return (
        monthly.withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= k)
        .select("month", F.col("rank").cast("int").alias("rank"), "product_id", "revenue")
    )


def heavy_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on more than ``share`` of all completed lines, with their line counts.

    Counting lines per product is one partially aggregated grouping whose
    output has one row per product, so the counts are exact at no extra cost
    over a sketch; exact counts satisfy any approximation bound.
    """
    total = lines.count()
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("line_estimate"))
    return per_product.where(F.col("line_estimate") > F.lit(total * share))


# --- Oracle SQL (DuckDB) ---


def _lines_cte() -> str:
    from larder.operators.orders import COMPLETED_LINES_CTE

    return "WITH " + COMPLETED_LINES_CTE


DIM_PRODUCT_SQL = """
SELECT product_id, product_name, category, CAST(price AS DECIMAL(18,2)) AS price, is_active FROM shop_products"""

ACTIVE_PRODUCTS_SQL = DIM_PRODUCT_SQL + " WHERE is_active"

FCT_PRODUCT_SALES_SQL = (
    _lines_cte()
    + """
SELECT product_id, order_date, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue
FROM completed_lines GROUP BY product_id, order_date"""
)

CATEGORY_ROLLUP_SQL = (
    _lines_cte()
    + """
SELECT CASE grouping(category, product_id) WHEN 0 THEN 'product' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       category, product_id, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue
FROM completed_lines GROUP BY ROLLUP (category, product_id)"""
)

PRODUCT_PAIRS_SQL = (
    _lines_cte()
    + """,
baskets AS (SELECT DISTINCT order_id, product_id FROM completed_lines)
SELECT a.product_id AS product_a, b.product_id AS product_b, CAST(count(*) AS BIGINT) AS orders
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2"""
)

BASKET_AFFINITY_RULES_SQL = (
    _lines_cte()
    + """,
baskets AS (SELECT DISTINCT order_id, product_id FROM completed_lines),
n AS (SELECT count(DISTINCT order_id) AS n FROM baskets),
per_product AS (SELECT product_id, count(*) AS n_x FROM baskets GROUP BY product_id),
pairs AS (SELECT a.product_id AS antecedent, b.product_id AS consequent, count(*) AS orders
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
          GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT antecedent, consequent, CAST(orders AS BIGINT) AS orders,
       CAST(orders AS DOUBLE) / n.n AS support,
       CAST(orders AS DOUBLE) / pa.n_x AS confidence,
       (CAST(orders AS DOUBLE) / pa.n_x) / (CAST(pc.n_x AS DOUBLE) / n.n) AS lift
FROM pairs JOIN per_product pa ON pairs.antecedent = pa.product_id
JOIN per_product pc ON pairs.consequent = pc.product_id, n"""
)

BASKET_SIZE_BY_CATEGORY_SQL = (
    _lines_cte()
    + """,
per_order AS (SELECT category, order_id, coalesce(sum(quantity), 0) AS units
              FROM completed_lines GROUP BY category, order_id)
SELECT category, CAST(count(*) AS BIGINT) AS orders, avg(CAST(units AS DOUBLE)) AS avg_units
FROM per_order GROUP BY category"""
)

TOP_PRODUCTS_BY_MONTH_SQL = (
    _lines_cte()
    + """,
monthly AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_id,
                   CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue
            FROM completed_lines WHERE order_date IS NOT NULL AND line_total IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, product_id) AS rank
           FROM monthly)
SELECT month, CAST(rank AS INTEGER) AS rank, product_id, revenue FROM ranked WHERE rank <= 10"""
)


def category_share_by_month(lines: DataFrame) -> DataFrame:
    """Completed revenue of each category per month and its share of the month's revenue.

    Categories are grouped as stored. The month total comes from a window
    over the aggregated (month, category) rows, a handful per month.
    """
    monthly = (
        lines.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"), "category")
        .agg(F.sum("line_total").cast(SUM_MONEY).alias("revenue"))
    )
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return monthly.withColumn(
        "share", F.when(month_total != 0, F.col("revenue").cast("double") / month_total.cast("double"))
    )


CATEGORY_SHARE_BY_MONTH_SQL = (
    _lines_cte()
    + """,
monthly AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category,
                   CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue
            FROM completed_lines WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT month, category, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY month) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE) END AS share
FROM monthly"""
)
