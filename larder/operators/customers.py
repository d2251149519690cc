"""Customer models: lifetime history, the customer marts and customer analyses.

Customer measures are aggregated from the order-level revenue fact (one row
per completed order) rather than from lines: an order's lines all share its
customer, so counting fact rows counts distinct orders exactly without a
distinct aggregation, and the shuffle carries one row per order instead of
one per line. Every grouping by customer is partially aggregated before its
shuffle, so the wholesale account (a few percent of all orders) costs no
more than any other key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import month_start, normalize_text, ratio, sha256_hex, zero_fill
from larder.operators.ranking import min_ranks
from larder.sources.schemas import PII_COLUMNS, SUM_MONEY

CUSTOMER_ATTRIBUTES = ("customer_id", "first_name", "last_name", "email", "city", "created_at")

DEFAULT_AS_OF = dt.date(2026, 1, 1)


def customer_order_totals(revenue_fact: DataFrame) -> DataFrame:
    """Per known customer id: completed orders, lifetime revenue, first and last order date."""
    return (
        revenue_fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("order_revenue").cast(SUM_MONEY).alias("lifetime_revenue"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def customer_history(customers: DataFrame, revenue_fact: DataFrame) -> DataFrame:
    """Every account with its lifetime completed-order measures; non-buyers get zeros and NULL dates."""
    totals = customer_order_totals(revenue_fact)
    joined = customers.select(*CUSTOMER_ATTRIBUTES).join(totals, "customer_id", "left")
    return joined.select(
        *CUSTOMER_ATTRIBUTES,
        zero_fill("total_orders").cast("long").alias("total_orders"),
        zero_fill("lifetime_revenue", F.lit(0).cast(SUM_MONEY)).cast(SUM_MONEY).alias("lifetime_revenue"),
        "first_order_date",
        "last_order_date",
    )


def fct_customer_orders(history: DataFrame) -> DataFrame:
    return history.select("customer_id", "total_orders", "lifetime_revenue", "first_order_date", "last_order_date")


def tag_personal_data(df: DataFrame, columns: tuple[str, ...] = PII_COLUMNS) -> DataFrame:
    """Mark personal-data columns in the schema metadata (kept by Parquet)."""
    for name in columns:
        if name in df.columns:
            df = df.withMetadata(name, {"pii": True})
    return df


def dim_customer(customers: DataFrame) -> DataFrame:
    """One row per account with its attributes; needs the accounts alone."""
    return tag_personal_data(customers.select(*CUSTOMER_ATTRIBUTES))


def customer_segment(total_orders: str) -> F.Column:
    """The segment that the number of completed orders puts an account in."""
    n = F.col(total_orders)
    return F.when(n <= 0, "prospect").when(n == 1, "one_time").when(n <= 4, "repeat").otherwise("loyal")


def customer_segments(history: DataFrame) -> DataFrame:
    """Lifetime value and a segment from completed order count: prospect, one_time, repeat, loyal."""
    segment = customer_segment("total_orders").alias("customer_segment")
    return history.select("customer_id", "total_orders", "lifetime_revenue", segment)


def customer_churn_flags(history: DataFrame, as_of: dt.date = DEFAULT_AS_OF, window_days: int = 180) -> DataFrame:
    """Days since the last completed order and whether the account has lapsed."""
    as_of_col = F.lit(as_of)
    last = F.col("last_order_date")
    return history.select(
        "customer_id",
        "last_order_date",
        F.datediff(as_of_col, last).alias("days_since_last_order"),
        (last.isNull() | (last < F.date_sub(as_of_col, window_days))).alias("is_lapsed"),
    )


def _dated_buyer_orders(revenue_fact: DataFrame) -> DataFrame:
    return revenue_fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def order_gap_days(revenue_fact: DataFrame) -> DataFrame:
    """Gaps in days between each customer's consecutive distinct completed order dates.

    Distinct (customer, date) pairs first: per customer they are bounded by
    the number of calendar days, so the window per customer stays small even
    for the wholesale account. The mean of consecutive gaps telescopes to
    (last - first) / (dates - 1).
    """
    days = _dated_buyer_orders(revenue_fact).select("customer_id", "order_date").distinct()
    previous = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("_gap", F.datediff("order_date", F.lag("order_date").over(previous)))
    return (
        gaps.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_dates"),
            F.min("order_date").alias("_first"),
            F.max("order_date").alias("_last"),
            F.max("_gap").alias("max_gap_days"),
        )
        .where(F.col("_dates") >= 2)
        .select(
            "customer_id",
            (F.col("_dates") - 1).cast("long").alias("gaps"),
            (F.datediff("_last", "_first").cast("double") / (F.col("_dates") - 1)).alias("mean_gap_days"),
            F.col("max_gap_days").cast("int").alias("max_gap_days"),
        )
    )


def first_order_months(revenue_fact: DataFrame) -> DataFrame:
    """Per customer: the first day of the month of their earliest dated completed order."""
    return (
        _dated_buyer_orders(revenue_fact)
        .groupBy("customer_id")
        .agg(month_start(F.min("order_date")).alias("first_month"))
    )


def cohort_retention(revenue_fact: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort that orders again N months later."""
    active = (
        _dated_buyer_orders(revenue_fact)
        .select("customer_id", month_start("order_date").alias("month"))
        .distinct()
    )
    cohorts = first_order_months(revenue_fact)
    sizes = cohorts.groupBy("first_month").agg(F.count(F.lit(1)).alias("_size"))
    months_since = (F.year("month") * 12 + F.month("month")) - (F.year("first_month") * 12 + F.month("first_month"))
    per_cell = (
        active.join(cohorts, "customer_id")
        .groupBy("first_month", months_since.cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    return per_cell.join(sizes, "first_month").select(
        F.col("first_month").alias("cohort_month"),
        "months_since",
        "customers",
        (F.col("customers").cast("double") / F.col("_size")).alias("retention"),
    )


def monthly_kpis(revenue_fact: DataFrame) -> DataFrame:
    """Monthly revenue, completed orders, buyers, mean order value and new buyers."""
    dated = revenue_fact.where(F.col("order_date").isNotNull()).withColumn("month", month_start("order_date"))
    per_buyer = dated.groupBy("month", "customer_id").agg(
        F.sum("order_revenue").alias("_revenue"), F.count(F.lit(1)).alias("_orders")
    )
    monthly = per_buyer.groupBy("month").agg(
        F.sum("_revenue").cast(SUM_MONEY).alias("revenue"),
        F.sum("_orders").cast("long").alias("completed_orders"),
        F.count("customer_id").alias("buyers"),
    )
    newcomers = (
        first_order_months(revenue_fact)
        .groupBy(F.col("first_month").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_buyers"))
    )
    return monthly.join(newcomers, "month", "left").select(
        "month",
        "revenue",
        "completed_orders",
        "buyers",
        ratio("revenue", "completed_orders").alias("avg_order_value"),
        F.coalesce(F.col("new_buyers"), F.lit(0).cast("long")).alias("new_buyers"),
    )


def new_vs_returning_revenue(revenue_fact: DataFrame) -> DataFrame:
    """Monthly revenue of first-month buyers, returning buyers and orders without a customer.

    Revenue is summed per customer and month first. A customer then has one
    row per month at most, so a window finds the first of them without a join,
    however many orders one account places.
    """
    monthly = (
        revenue_fact.where(F.col("order_date").isNotNull())
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("order_revenue").cast(SUM_MONEY).alias("revenue"))
    )
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    buyer = (
        F.when(F.col("customer_id").isNull(), "unattributed")
        .when(F.col("month") == first_month, "new")
        .otherwise("returning")
    )

    def part(kind: str):
        revenue = F.sum(F.when(F.col("_buyer") == kind, F.col("revenue")))
        return F.coalesce(revenue, F.lit(0).cast(SUM_MONEY)).cast(SUM_MONEY).alias(f"{kind}_revenue")

    return monthly.withColumn("_buyer", buyer).groupBy("month").agg(part("new"), part("returning"), part("unattributed"))


def top_customers_by_revenue(history: DataFrame, k: int = 100) -> DataFrame:
    """The k accounts with the highest lifetime revenue, ties to the lower id.

    ``orderBy().limit()`` runs as a per-partition top-k followed by a merge of
    k rows per partition; the rank is then numbered over those k rows only.
    """
    top = history.orderBy(F.col("lifetime_revenue").desc(), F.col("customer_id").asc()).limit(k)
    numbered = Window.orderBy(F.col("lifetime_revenue").desc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(numbered).cast("int").alias("rank"),
        "customer_id",
        "lifetime_revenue",
        "total_orders",
    )


def city_revenue(history: DataFrame) -> DataFrame:
    """Buyers and revenue per city, city names trimmed and lower-cased."""
    return (
        history.where(F.col("total_orders") > 0)
        .groupBy(normalize_text("city").alias("city_key"))
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.sum("lifetime_revenue").cast(SUM_MONEY).alias("revenue"),
        )
    )


def rfm_scores(history: DataFrame, as_of: dt.date = DEFAULT_AS_OF, bands: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to ``bands`` (best) for every buyer.

    score = 1 + floor(bands * (rank - 1) / n), with ties sharing the lowest
    rank; recency is ranked from the oldest last order, the others from the
    smallest value. Ranks come from :func:`min_ranks`, which ranks all three
    in one pass and never gathers the buyers into one task.
    """
    buyers = history.where((F.col("total_orders") > 0) & F.col("last_order_date").isNotNull()).select(
        "customer_id",
        F.datediff(F.lit(as_of), F.col("last_order_date")).alias("recency_days"),
        F.col("total_orders").alias("frequency"),
        F.col("lifetime_revenue").alias("monetary"),
    )
    n = buyers.count()
    ranks = min_ranks(
        buyers,
        "customer_id",
        {"_r_rank": ("recency_days", True), "_f_rank": ("frequency", False), "_m_rank": ("monetary", False)},
    )
    ranked = buyers.join(ranks, "customer_id")

    def score(rank_col: str):
        return (F.floor(F.lit(bands) * (F.col(rank_col) - 1) / F.lit(max(n, 1))) + 1).cast("int")

    return ranked.select(
        "customer_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
        score("_r_rank").alias("r_score"),
        score("_f_rank").alias("f_score"),
        score("_m_rank").alias("m_score"),
    )


def mask_pii(dimension: DataFrame, salt: str = "shop-salt", columns: tuple[str, ...] = PII_COLUMNS) -> DataFrame:
    """Replace personal-data columns by salted SHA-256 digests; other columns unchanged.

    The columns come from the declared list, not from whatever metadata a
    column still carries, since a cast drops field metadata.
    """
    return dimension.select(
        *[sha256_hex(salt, c).alias(c) if c in columns else F.col(c) for c in dimension.columns]
    )


# --- Oracle SQL (DuckDB) ---

CUSTOMER_HISTORY_CTE = """
customer_totals AS (
    SELECT customer_id, count(DISTINCT order_id) AS total_orders, sum(line_total) AS lifetime_revenue,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM completed_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
),
customer_history AS (
    SELECT c.customer_id, c.first_name, c.last_name, c.email, c.city, c.created_at,
           CAST(coalesce(t.total_orders, 0) AS BIGINT) AS total_orders,
           CAST(coalesce(t.lifetime_revenue, 0) AS DECIMAL(38,2)) AS lifetime_revenue,
           t.first_order_date, t.last_order_date
    FROM shop_customers c LEFT JOIN customer_totals t ON c.customer_id = t.customer_id
)"""


def _with(*ctes: str) -> str:
    from larder.operators.orders import COMPLETED_LINES_CTE, FCT_REVENUE_CTE

    parts = {"completed_lines": COMPLETED_LINES_CTE, "fct_revenue": FCT_REVENUE_CTE, "history": CUSTOMER_HISTORY_CTE}
    return "WITH " + ",".join(parts[c] for c in ctes)


CUSTOMER_HISTORY_SQL = _with("completed_lines", "history") + "\nSELECT * FROM customer_history"

FCT_CUSTOMER_ORDERS_SQL = (
    _with("completed_lines", "history")
    + "\nSELECT customer_id, total_orders, lifetime_revenue, first_order_date, last_order_date FROM customer_history"
)

DIM_CUSTOMER_SQL = "SELECT customer_id, first_name, last_name, email, city, created_at FROM shop_customers"

CUSTOMER_SEGMENTS_SQL = (
    _with("completed_lines", "history")
    + """
SELECT customer_id, total_orders, lifetime_revenue,
       CASE WHEN total_orders <= 0 THEN 'prospect' WHEN total_orders = 1 THEN 'one_time'
            WHEN total_orders <= 4 THEN 'repeat' ELSE 'loyal' END AS customer_segment
FROM customer_history"""
)

CUSTOMER_CHURN_FLAGS_SQL = (
    _with("completed_lines", "history")
    + """
SELECT customer_id, last_order_date,
       CAST(DATE '2026-01-01' - last_order_date AS INTEGER) AS days_since_last_order,
       (last_order_date IS NULL OR last_order_date < DATE '2026-01-01' - INTERVAL 180 DAY) AS is_lapsed
FROM customer_history"""
)

ORDER_GAP_DAYS_SQL = (
    _with("completed_lines", "fct_revenue")
    + """,
days AS (SELECT DISTINCT customer_id, order_date FROM fct_revenue
         WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
gaps AS (SELECT customer_id, order_date,
                order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
         FROM days)
SELECT customer_id, CAST(count(*) - 1 AS BIGINT) AS gaps, avg(gap)::DOUBLE AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps GROUP BY customer_id HAVING count(*) >= 2"""
)

COHORT_RETENTION_SQL = (
    _with("completed_lines", "fct_revenue")
    + """,
dated AS (SELECT * FROM fct_revenue WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
cohorts AS (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
            FROM dated GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS size FROM cohorts GROUP BY cohort_month),
cells AS (
    SELECT c.cohort_month,
           CAST(date_diff('month', c.cohort_month, CAST(date_trunc('month', d.order_date) AS DATE)) AS INTEGER)
               AS months_since,
           count(DISTINCT d.customer_id) AS customers
    FROM dated d JOIN cohorts c ON d.customer_id = c.customer_id
    GROUP BY 1, 2)
SELECT cells.cohort_month, months_since, CAST(customers AS BIGINT) AS customers,
       CAST(customers AS DOUBLE) / size AS retention
FROM cells JOIN sizes ON cells.cohort_month = sizes.cohort_month"""
)

MONTHLY_KPIS_SQL = (
    _with("completed_lines", "fct_revenue")
    + """,
dated AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM fct_revenue
          WHERE order_date IS NOT NULL),
firsts AS (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS month
           FROM fct_revenue WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id),
newcomers AS (SELECT month, count(*) AS new_buyers FROM firsts GROUP BY month),
monthly AS (SELECT month, CAST(sum(order_revenue) AS DECIMAL(38,2)) AS revenue,
                   CAST(count(*) AS BIGINT) AS completed_orders,
                   CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers
            FROM dated GROUP BY month)
SELECT m.month, revenue, completed_orders, buyers,
       CAST(revenue AS DOUBLE) / completed_orders AS avg_order_value,
       CAST(coalesce(n.new_buyers, 0) AS BIGINT) AS new_buyers
FROM monthly m LEFT JOIN newcomers n ON m.month = n.month"""
)

NEW_VS_RETURNING_REVENUE_SQL = (
    _with("completed_lines", "fct_revenue")
    + """,
dated AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM fct_revenue
          WHERE order_date IS NOT NULL),
firsts AS (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS first_month
           FROM fct_revenue WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id)
SELECT month,
       CAST(coalesce(sum(order_revenue) FILTER (WHERE d.customer_id IS NOT NULL AND month = first_month), 0)
            AS DECIMAL(38,2)) AS new_revenue,
       CAST(coalesce(sum(order_revenue) FILTER (WHERE d.customer_id IS NOT NULL AND month > first_month), 0)
            AS DECIMAL(38,2)) AS returning_revenue,
       CAST(coalesce(sum(order_revenue) FILTER (WHERE d.customer_id IS NULL), 0) AS DECIMAL(38,2))
           AS unattributed_revenue
FROM dated d LEFT JOIN firsts f ON d.customer_id = f.customer_id
GROUP BY month"""
)

TOP_CUSTOMERS_BY_REVENUE_SQL = (
    _with("completed_lines", "history")
    + """
SELECT CAST(row_number() OVER (ORDER BY lifetime_revenue DESC, customer_id) AS INTEGER) AS rank,
       customer_id, lifetime_revenue, total_orders
FROM customer_history
ORDER BY lifetime_revenue DESC, customer_id LIMIT 100"""
)

CITY_REVENUE_SQL = (
    _with("completed_lines", "history")
    + """
SELECT lower(trim(city)) AS city_key, CAST(count(*) AS BIGINT) AS buyers,
       CAST(sum(lifetime_revenue) AS DECIMAL(38,2)) AS revenue
FROM customer_history WHERE total_orders > 0 GROUP BY 1"""
)

RFM_SCORES_SQL = (
    _with("completed_lines", "history")
    + """,
buyers AS (
    SELECT customer_id, CAST(DATE '2026-01-01' - last_order_date AS INTEGER) AS recency_days,
           total_orders AS frequency, lifetime_revenue AS monetary
    FROM customer_history WHERE total_orders > 0 AND last_order_date IS NOT NULL),
ranked AS (
    SELECT *, rank() OVER (ORDER BY recency_days DESC) AS r, rank() OVER (ORDER BY frequency) AS f,
           rank() OVER (ORDER BY monetary) AS m, count(*) OVER () AS n
    FROM buyers)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (r - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (f - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (m - 1) / n) AS INTEGER) AS m_score
FROM ranked"""
)

MASK_PII_SQL = """
SELECT customer_id,
       CASE WHEN first_name IS NOT NULL THEN sha256('shop-salt' || first_name) END AS first_name,
       CASE WHEN last_name IS NOT NULL THEN sha256('shop-salt' || last_name) END AS last_name,
       CASE WHEN email IS NOT NULL THEN sha256('shop-salt' || email) END AS email,
       city, created_at
FROM shop_customers"""


def customer_reactivation(revenue_fact: DataFrame, lapse_days: int = 180) -> DataFrame:
    """Returns of lapsed buyers: consecutive distinct completed order dates more than ``lapse_days`` apart.

    One row per return: customer_id, lapsed_after (the last order before the
    gap), returned_on and gap_days. The window runs per customer over
    distinct order days, bounded by the calendar.
    """
    days = _dated_buyer_orders(revenue_fact).select("customer_id", "order_date").distinct()
    previous = Window.partitionBy("customer_id").orderBy("order_date")
    steps = days.select(
        "customer_id", F.lag("order_date").over(previous).alias("lapsed_after"), F.col("order_date").alias("returned_on")
    )
    return steps.where(F.datediff("returned_on", "lapsed_after") > lapse_days).select(
        "customer_id", "lapsed_after", "returned_on", F.datediff("returned_on", "lapsed_after").alias("gap_days")
    )


CUSTOMER_REACTIVATION_SQL = (
    _with("completed_lines", "fct_revenue")
    + """,
days AS (SELECT DISTINCT customer_id, order_date FROM fct_revenue
         WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
steps AS (SELECT customer_id, lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS lapsed_after,
                 order_date AS returned_on FROM days)
SELECT customer_id, lapsed_after, returned_on, CAST(returned_on - lapsed_after AS INTEGER) AS gap_days
FROM steps WHERE returned_on - lapsed_after > 180"""
)


CUSTOMER_TOTALS_CTE = """
customer_totals AS (
    SELECT customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
           CAST(sum(line_total) AS DECIMAL(38,2)) AS lifetime_revenue,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM completed_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
)"""


def _totals_sql(columns: str) -> str:
    from larder.operators.orders import COMPLETED_LINES_CTE

    return f"WITH {COMPLETED_LINES_CTE},{CUSTOMER_TOTALS_CTE}\nSELECT customer_id, {columns} FROM customer_totals"


CUSTOMER_ORDER_COUNT_SQL = _totals_sql("total_orders")
CUSTOMER_LIFETIME_REVENUE_SQL = _totals_sql("lifetime_revenue")
CUSTOMER_ORDER_SPAN_SQL = _totals_sql("first_order_date, last_order_date")
