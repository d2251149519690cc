"""Data-quality checks. A check returns its violations; no rows means it passes.

Row-level checks of one table are fused into a single aggregate of
conditional counts (one scan per table, whatever the number of columns), and
all uniqueness checks of a table share one grouping over the stacked
(column, value) pairs. The suite report is a small DataFrame; :func:`gate`
turns failures into an error for pipelines that must stop.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.columns import hours_between, line_total
from larder.functions.layout import ROWS_PER_TASK, by_key, tasks_for
from larder.sources.schemas import ACCEPTED_CATEGORIES, ACCEPTED_STATUSES, SUM_MONEY

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED = "accepted_values"

ACCEPTED_VALUES = {"category": ACCEPTED_CATEGORIES, "status": ACCEPTED_STATUSES}

# The declared checks of every built relation: (relation, not-null columns,
# unique columns, accepted-values columns).
DECLARED_CHECKS: tuple[tuple[str, tuple[str, ...], tuple[str, ...], tuple[str, ...]], ...] = (
    ("stg_customers", ("customer_id", "first_name", "last_name", "email"), ("customer_id", "email"), ()),
    ("stg_products", ("product_id", "product_name", "category", "price"), ("product_id",), ("category",)),
    ("stg_orders", ("order_id", "customer_id", "order_date", "status", "total_amount"), ("order_id",), ("status",)),
    (
        "stg_order_items",
        ("order_item_id", "order_id", "product_id", "quantity", "unit_price"),
        ("order_item_id",),
        (),
    ),
    (
        "completed_lines",
        (
            "order_item_id",
            "order_id",
            "customer_id",
            "product_id",
            "order_date",
            "status",
            "quantity",
            "unit_price",
            "line_total",
        ),
        ("order_item_id",),
        (),
    ),
    (
        "customer_history",
        ("customer_id", "first_name", "last_name", "email", "total_orders", "lifetime_revenue"),
        ("customer_id", "email"),
        (),
    ),
    (
        "fct_revenue",
        ("order_id", "customer_id", "order_date", "total_items", "total_units", "order_revenue"),
        ("order_id",),
        (),
    ),
    ("fct_customer_orders", ("customer_id", "total_orders", "lifetime_revenue"), ("customer_id",), ()),
    ("dim_customer", ("customer_id", "first_name", "last_name", "email"), ("customer_id", "email"), ()),
    (
        "dim_product",
        ("product_id", "product_name", "category", "price", "is_active"),
        ("product_id",),
        ("category",),
    ),
)

STAGING_RELATIONS = ("stg_customers", "stg_products", "stg_orders", "stg_order_items")

class DataQualityError(RuntimeError):
    """At least one check at severity error failed."""


def null_counts(df: DataFrame, table_name: str, columns: tuple[str, ...]) -> DataFrame:
    """(table_name, column_name, failures): NULL rows per column, zeros included, in one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "failures").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("failures").cast("long").alias("failures")
    )


def repeated_keys(
    columns: list[tuple[str, DataFrame, str]], rows: Mapping[str, int] | None = None, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """(table_name, column_name, value, n_records) for values held by more than one row; NULLs are ignored.

    ``columns`` lists a relation's name, the relation and the column. Columns of
    one type share one grouping, in which a value travels in its own type with
    the number of its column; only repeated values are turned into text.

    Where ``rows`` tells how many rows each relation has, a task gets about
    ``rows_per_task`` values, however many there are.
    """
    by_type: dict[str, list[DataFrame]] = {}
    sizes: Counter[str] = Counter()
    for number, (name, df, column) in enumerate(columns):
        sizes[df.schema[column].dataType.simpleString()] += rows[name] if rows else 0
        values = df.select(F.lit(number).alias("_column"), F.col(column).alias("value")).where(F.col("value").isNotNull())
        by_type.setdefault(df.schema[column].dataType.simpleString(), []).append(values)
    parallelism = columns[0][1].sparkSession.sparkContext.defaultParallelism
    repeats = [
        by_key(_union(values), "value", tasks_for(sizes[kind], parallelism, rows_per_task))
        .groupBy("_column", "value")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
        .select("_column", F.col("value").cast("string").alias("value"), "n_records")
        for kind, values in by_type.items()
    ]
    names = F.array(*[F.struct(F.lit(name).alias("table"), F.lit(column).alias("column")) for name, _, column in columns])
    declared = F.get(names, F.col("_column"))
    return _union(repeats).select(
        declared["table"].alias("table_name"), declared["column"].alias("column_name"), "value", "n_records"
    )


def repeated_values(df: DataFrame, table_name: str, columns: tuple[str, ...]) -> DataFrame:
    """:func:`repeated_keys` for the columns of a single relation."""
    return repeated_keys([(table_name, df, column) for column in columns])


def unaccepted_values(df: DataFrame, table_name: str, column: str, accepted: tuple[str, ...]) -> DataFrame:
    """(table_name, column_name, value, n_records) per distinct non-NULL value outside the list."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(*accepted))
        .groupBy(c.cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "n_records")
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def check_not_null(staged: Mapping[str, DataFrame]) -> DataFrame:
    """NULL counts of every column the staging layer declares not null."""
    frames = [
        null_counts(staged[name], name, not_null)
        for name, not_null, _, _ in DECLARED_CHECKS
        if name in STAGING_RELATIONS
    ]
    return _union(frames)


def check_unique(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Values repeated in a column the staging layer declares unique; NULLs ignored."""
    return repeated_keys(
        [
            (name, staged[name], column)
            for name, _, unique, _ in DECLARED_CHECKS
            if name in STAGING_RELATIONS
            for column in unique
        ]
    )


def check_accepted_values(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Category and status values outside their accepted lists, matched exactly."""
    return unaccepted_values(staged["stg_products"], "stg_products", "category", ACCEPTED_CATEGORIES).unionByName(
        unaccepted_values(staged["stg_orders"], "stg_orders", "status", ACCEPTED_STATUSES)
    )


def suite_report(
    spark: SparkSession, relations: Mapping[str, DataFrame], rows: Mapping[str, int] | None = None
) -> DataFrame:
    """Evaluate every declared check over the built relations.

    Relations missing from ``relations`` are skipped. One row per check:
    failures are NULL rows (not_null), repeated values (unique) or distinct
    unaccepted values (accepted_values); status is 'fail' when failures > 0.

    Each relation is scanned once for its not-null and accepted-values checks
    (one aggregate of conditional counts), and the uniqueness checks of all
    relations share one grouping for each type of key, laid out by the number
    of ``rows`` of each relation where the caller knows it.
    """
    frames = []
    declared_unique = []
    for name, not_null, unique, accepted in DECLARED_CHECKS:
        if name not in relations:
            continue
        df = relations[name]
        measures = [F.count_if(F.col(c).isNull()).alias(f"{NOT_NULL}:{c}") for c in not_null]
        for column in accepted:
            c = F.col(column)
            unaccepted = F.when(c.isNotNull() & ~c.isin(*ACCEPTED_VALUES[column]), c)
            measures.append(F.count_distinct(unaccepted).alias(f"{ACCEPTED}:{column}"))
        counts = df.agg(*measures)
        long_form = counts.unpivot([], counts.columns, "_check", "failures")
        frames.append(
            long_form.select(
                F.lit(name).alias("table_name"),
                F.split("_check", ":")[1].alias("column_name"),
                F.split("_check", ":")[0].alias("check_name"),
                F.col("failures").cast("long").alias("failures"),
            )
        )
        declared_unique.extend((name, df, c) for c in unique)
    if declared_unique:
        repeats = (
            repeated_keys(declared_unique, rows)
            .groupBy("table_name", "column_name")
            .agg(F.count(F.lit(1)).alias("_repeats"))
        )
        declared = spark.createDataFrame([(n, c) for n, _, c in declared_unique], "table_name string, column_name string")
        frames.append(
            declared.join(repeats, ["table_name", "column_name"], "left").select(
                "table_name",
                "column_name",
                F.lit(UNIQUE).alias("check_name"),
                F.coalesce(F.col("_repeats"), F.lit(0)).cast("long").alias("failures"),
            )
        )
    report = _union([f.select("table_name", "column_name", "check_name", "failures") for f in frames])
    return report.withColumn("status", F.when(F.col("failures") > 0, "fail").otherwise("pass"))


def gate(report: DataFrame) -> DataFrame:
    """Raise :class:`DataQualityError` when any check of the report failed; else return it."""
    failed = report.where(F.col("status") == "fail").collect()
    if failed:
        listed = ", ".join(f"{r.table_name}.{r.column_name} {r.check_name} ({r.failures})" for r in failed)
        raise DataQualityError(f"{len(failed)} checks failed: {listed}")
    return report


# --- relationship and rule checks ---------------------------------------------------


def check_relationships(lines: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Child rows whose non-NULL reference has no parent (anti-joins; NULL references pass)."""

    def orphans(child: DataFrame, row_id: str, ref: str, parent: DataFrame, parent_key: str, label: str) -> DataFrame:
        keys = parent.select(F.col(parent_key).alias(ref)).where(F.col(ref).isNotNull())
        return (
            child.where(F.col(ref).isNotNull())
            .select(row_id, ref)
            .join(keys, ref, "left_anti")
            .select(F.lit(label).alias("relationship"), F.col(row_id).alias("row_id"), F.col(ref).alias("missing_value"))
        )

    return _union(
        [
            orphans(lines, "order_item_id", "order_id", orders, "order_id", "line_order"),
            orphans(lines, "order_item_id", "product_id", products, "product_id", "line_product"),
            orphans(orders, "order_id", "customer_id", customers, "customer_id", "order_customer"),
        ]
    )


def check_positive_values(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Non-positive list prices, quantities and unit prices; NULL passes."""

    def rule(df: DataFrame, column: str, row_id: str) -> DataFrame:
        return df.where(F.col(column) <= 0).select(
            F.lit(column).alias("rule_column"),
            F.col(row_id).alias("row_id"),
            F.col(column).cast("decimal(18,2)").alias("value"),
        )

    return _union(
        [
            rule(products, "price", "product_id"),
            rule(lines, "quantity", "order_item_id"),
            rule(lines, "unit_price", "order_item_id"),
        ]
    )


def check_line_total(line_fact: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Stored line totals more than ``tolerance`` from quantity times unit price, compared exactly."""
    expected = line_total()
    complete = F.col("line_total").isNotNull() & F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    return line_fact.where(complete & (F.abs(F.col("line_total") - expected) > F.lit(tolerance).cast("decimal(4,2)"))).select(
        "order_item_id", "line_total", expected.alias("expected")
    )


def check_cancelled_revenue(order_fact: DataFrame) -> DataFrame:
    """Cancelled orders carrying positive revenue in the order fact."""
    return order_fact.where((F.col("status") == "cancelled") & (F.col("total_revenue") > 0)).select(
        "order_id", "total_revenue"
    )


def check_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Headers whose total differs from their lines' exact sum (two NULLs equal, one NULL differs)."""
    sums = (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(line_total()).cast(SUM_MONEY).alias("lines_total"))
    )
    joined = orders.select("order_id", "total_amount").join(sums, "order_id", "left")
    return joined.where(~F.col("total_amount").eqNullSafe(F.col("lines_total"))).select(
        "order_id", "total_amount", "lines_total"
    )


def check_order_after_signup(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders dated strictly before their customer's account was created."""
    accounts = customers.select("customer_id", "created_at")
    return (
        orders.select("order_id", "customer_id", "order_date")
        .join(accounts, "customer_id")
        .where(F.col("order_date") < F.col("created_at"))
        .select("order_id", "customer_id", "order_date", "created_at")
    )


def check_retired_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of any status for products whose active flag is false (NULL is not retired)."""
    retired = products.where(F.col("is_active") == F.lit(False)).select("product_id")
    return lines.join(retired, "product_id", "left_semi").select("order_item_id", "order_id", "product_id")


# Whole-string shape of an email address: something without @ or white space,
# an @, more of the same, a dot, and more of the same.
EMAIL_PATTERN = r"\A[^@\s]+@[^@\s]+\.[^@\s]+\z"


def check_email_format(customers: DataFrame) -> DataFrame:
    """Accounts whose non-NULL email is not shaped like an address."""
    email = F.col("email")
    return customers.where(email.isNotNull() & ~email.rlike(EMAIL_PATTERN)).select("customer_id", "email")


def check_order_date_range(orders: DataFrame, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Orders dated after ``as_of`` (a parameter, never the clock)."""
    return orders.where(F.col("order_date") > F.lit(as_of)).select("order_id", "order_date")


DEFAULT_FRESHNESS_AS_OF = dt.datetime(2026, 1, 11, 12, 0, tzinfo=dt.timezone.utc)


def check_source_freshness(
    sources: Mapping[str, DataFrame],
    as_of: dt.datetime = DEFAULT_FRESHNESS_AS_OF,
    warn_after_hours: float = 24.0,
    error_after_hours: float = 72.0,
) -> DataFrame:
    """Age of each source's newest loaded row, as ok, warn or error; an empty source is an error."""
    as_of_col = F.lit(as_of).cast("timestamp")
    frames = []
    for name, df in sources.items():
        newest = df.agg(F.max("loaded_at").alias("newest_loaded_at"))
        age = hours_between(as_of_col, F.col("newest_loaded_at"))
        frames.append(
            newest.select(F.lit(name).alias("table_name"), "newest_loaded_at", age.alias("age_hours")).withColumn(
                "status",
                F.when(F.col("newest_loaded_at").isNull() | (F.col("age_hours") > error_after_hours), "error")
                .when(F.col("age_hours") > warn_after_hours, "warn")
                .otherwise("ok"),
            )
        )
    return _union(frames)


# Allowed moves of an order's status between consecutive changes, besides
# staying in the same status.
ALLOWED_TRANSITIONS = (
    ("placed", "processing"),
    ("placed", "cancelled"),
    ("processing", "completed"),
    ("processing", "cancelled"),
)


def distinct_changes(feed: DataFrame) -> DataFrame:
    """A change feed with each change_id once (repeated deliveries are identical copies)."""
    return feed.dropDuplicates(["change_id"])


def check_status_transitions(order_updates: DataFrame) -> DataFrame:
    """Consecutive upsert changes of an order whose status move breaks the lifecycle.

    The window is per order; an order has a handful of changes, so no
    window partition grows with the data.
    """
    upserts = distinct_changes(order_updates).where(F.col("op") == "upsert")
    previous = Window.partitionBy("order_id").orderBy("updated_at", "change_id")
    moves = upserts.select(
        "order_id", "change_id", F.lag("status").over(previous).alias("from_status"), F.col("status").alias("to_status"),
        F.row_number().over(previous).alias("_n"),
    ).where(F.col("_n") > 1)
    allowed = F.col("from_status").eqNullSafe(F.col("to_status"))
    for a, b in ALLOWED_TRANSITIONS:
        allowed = allowed | ((F.col("from_status") == a) & (F.col("to_status") == b))
    return moves.where(~F.coalesce(allowed, F.lit(False))).select("order_id", "change_id", "from_status", "to_status")


def duplicate_row_counts(table_name: str, df: DataFrame) -> DataFrame:
    """One row: total rows, distinct rows (NULL equal to NULL), repeats and repeated first-column keys."""
    key = df.columns[0]
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = copies.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows"))
    summary = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count_if(F.col("_versions") > 1).cast("long").alias("repeated_keys"),
    )
    return summary.select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
        "repeated_keys",
    )


def check_duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows delivered more than once, per raw table."""
    return _union([duplicate_row_counts(name, df) for name, df in tables.items()])


# --- Oracle SQL (DuckDB) ---
# Staged relations hold the raw columns under the same names, so the oracle
# reads the raw tables directly.

RAW_OF_STAGED = {
    "stg_customers": "shop_customers",
    "stg_products": "shop_products",
    "stg_orders": "shop_orders",
    "stg_order_items": "order_lines",
}


def _not_null_sql(relation: str, source: str, column: str) -> str:
    return (
        f"SELECT '{relation}' AS table_name, '{column}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS failures FROM {source}"
    )


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    _not_null_sql(name, RAW_OF_STAGED[name], column)
    for name, not_null, _, _ in DECLARED_CHECKS
    if name in STAGING_RELATIONS
    for column in not_null
)

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{column}' AS column_name, CAST({column} AS VARCHAR) AS value, "
    f"CAST(count(*) AS BIGINT) AS n_records FROM {RAW_OF_STAGED[name]} WHERE {column} IS NOT NULL "
    f"GROUP BY {column} HAVING count(*) > 1"
    for name, _, unique, _ in DECLARED_CHECKS
    if name in STAGING_RELATIONS
    for column in unique
)


def _accepted_list(column: str) -> str:
    return ", ".join(f"'{v}'" for v in ACCEPTED_VALUES[column])


CHECK_ACCEPTED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{column}' AS column_name, CAST({column} AS VARCHAR) AS value, "
    f"CAST(count(*) AS BIGINT) AS n_records FROM {RAW_OF_STAGED[name]} "
    f"WHERE {column} IS NOT NULL AND {column} NOT IN ({_accepted_list(column)}) GROUP BY {column}"
    for name, column in (("stg_products", "category"), ("stg_orders", "status"))
)


def _suite_sql() -> str:
    from larder.operators.customers import CUSTOMER_HISTORY_CTE
    from larder.operators.orders import COMPLETED_LINES_CTE, FCT_REVENUE_CTE

    sources = dict(RAW_OF_STAGED)
    sources.update(
        {
            "completed_lines": "completed_lines",
            "customer_history": "customer_history",
            "fct_revenue": "fct_revenue",
            "fct_customer_orders": "customer_history",
            "dim_customer": "shop_customers",
            "dim_product": "shop_products",
        }
    )
    parts = []
    for name, not_null, unique, accepted in DECLARED_CHECKS:
        src = sources[name]
        for column in not_null:
            parts.append(
                f"SELECT '{name}' AS table_name, '{column}' AS column_name, 'not_null' AS check_name, "
                f"CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS failures FROM {src}"
            )
        for column in unique:
            parts.append(
                f"SELECT '{name}', '{column}', 'unique', CAST(count(*) AS BIGINT) FROM "
                f"(SELECT {column} FROM {src} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1)"
            )
        for column in accepted:
            parts.append(
                f"SELECT '{name}', '{column}', 'accepted_values', "
                f"CAST(count(DISTINCT {column}) FILTER (WHERE {column} NOT IN ({_accepted_list(column)})) AS BIGINT) "
                f"FROM {src}"
            )
    body = "\nUNION ALL\n".join(parts)
    return (
        f"WITH {COMPLETED_LINES_CTE},{FCT_REVENUE_CTE},{CUSTOMER_HISTORY_CTE},\nchecks AS (\n{body}\n)\n"
        "SELECT table_name, column_name, check_name, failures, "
        "CASE WHEN failures > 0 THEN 'fail' ELSE 'pass' END AS status FROM checks"
    )


CHECK_SUITE_SQL = _suite_sql()

CHECK_RELATIONSHIPS_SQL = """
SELECT 'line_order' AS relationship, l.order_item_id AS row_id, l.order_id AS missing_value
FROM order_lines l WHERE l.order_id IS NOT NULL AND l.order_id NOT IN (SELECT order_id FROM shop_orders)
UNION ALL
SELECT 'line_product', l.order_item_id, l.product_id
FROM order_lines l WHERE l.product_id IS NOT NULL
  AND l.product_id NOT IN (SELECT product_id FROM shop_products)
UNION ALL
SELECT 'order_customer', o.order_id, o.customer_id
FROM shop_orders o WHERE o.customer_id IS NOT NULL
  AND o.customer_id NOT IN (SELECT customer_id FROM shop_customers)
"""

CHECK_POSITIVE_VALUES_SQL = """
SELECT 'price' AS rule_column, product_id AS row_id, CAST(price AS DECIMAL(18,2)) AS value
FROM shop_products WHERE price <= 0
UNION ALL
SELECT 'quantity', order_item_id, CAST(quantity AS DECIMAL(18,2)) FROM order_lines WHERE quantity <= 0
UNION ALL
SELECT 'unit_price', order_item_id, CAST(unit_price AS DECIMAL(18,2)) FROM order_lines WHERE unit_price <= 0
"""


def _line_total_sql() -> str:
    from larder.operators.orders import FCT_ORDER_ITEMS_SQL

    return f"""
WITH f AS ({FCT_ORDER_ITEMS_SQL})
SELECT order_item_id, line_total, CAST(quantity * unit_price AS DECIMAL(29,2)) AS expected
FROM f
WHERE line_total IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
  AND abs(line_total - quantity * unit_price) > 0.01"""


CHECK_LINE_TOTAL_SQL = _line_total_sql()


def _cancelled_sql() -> str:
    from larder.operators.orders import FCT_ORDERS_CTE

    return f"""WITH {FCT_ORDERS_CTE}
SELECT order_id, total_revenue FROM fct_orders WHERE status = 'cancelled' AND total_revenue > 0"""


CHECK_CANCELLED_REVENUE_SQL = _cancelled_sql()

CHECK_ORDER_TOTALS_SQL = """
WITH sums AS (
    SELECT order_id, sum(CAST(quantity * CAST(unit_price AS DECIMAL(18,2)) AS DECIMAL(29,2))) AS lines_total
    FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.order_id, CAST(o.total_amount AS DECIMAL(18,2)) AS total_amount,
       CAST(s.lines_total AS DECIMAL(38,2)) AS lines_total
FROM shop_orders o LEFT JOIN sums s ON o.order_id = s.order_id
WHERE o.total_amount IS DISTINCT FROM s.lines_total
"""

CHECK_ORDER_AFTER_SIGNUP_SQL = """
SELECT o.order_id, o.customer_id, o.order_date, c.created_at
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.order_date < c.created_at
"""

CHECK_RETIRED_PRODUCTS_SQL = """
SELECT l.order_item_id, l.order_id, l.product_id FROM order_lines l
WHERE l.product_id IN (SELECT product_id FROM shop_products WHERE is_active = false)
"""

CHECK_EMAIL_FORMAT_SQL = r"""
SELECT customer_id, email FROM shop_customers
WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[^@\s]+@[^@\s]+\.[^@\s]+')
"""

CHECK_ORDER_DATE_RANGE_SQL = "SELECT order_id, order_date FROM shop_orders WHERE order_date > DATE '2026-01-01'"

CHECK_SOURCE_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, newest AS newest_loaded_at, age AS age_hours,
       CASE WHEN newest IS NULL OR age > 72 THEN 'error' WHEN age > 24 THEN 'warn' ELSE 'ok' END AS status
FROM (SELECT max(loaded_at) AS newest,
             (epoch_us(TIMESTAMPTZ '2026-01-11 12:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 AS age
      FROM {name})"""
    for name in ("shop_customers", "customer_updates", "shop_orders", "order_lines", "order_updates")
)

CHECK_STATUS_TRANSITIONS_SQL = """
WITH u AS (SELECT DISTINCT * FROM order_updates WHERE op = 'upsert'),
m AS (SELECT order_id, change_id, lag(status) OVER w AS from_status, status AS to_status,
             row_number() OVER w AS n
      FROM u WINDOW w AS (PARTITION BY order_id ORDER BY updated_at, change_id))
SELECT order_id, change_id, from_status, to_status FROM m
WHERE n > 1 AND NOT coalesce(
    from_status IS NOT DISTINCT FROM to_status
    OR (from_status = 'placed' AND to_status = 'processing')
    OR (from_status = 'placed' AND to_status = 'cancelled')
    OR (from_status = 'processing' AND to_status = 'completed')
    OR (from_status = 'processing' AND to_status = 'cancelled'), false)
"""

DUPLICATE_ROW_TABLES = (
    ("shop_customers", "customer_id"),
    ("customer_updates", "change_id"),
    ("shop_products", "product_id"),
    ("product_versions", "product_id"),
    ("shop_orders", "order_id"),
    ("order_lines", "order_item_id"),
    ("order_updates", "change_id"),
)

CHECK_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name,
       CAST((SELECT count(*) FROM {name}) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS BIGINT)
           AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {name})
                                   GROUP BY {key} HAVING count(*) > 1)) AS BIGINT) AS repeated_keys"""
    for name, key in DUPLICATE_ROW_TABLES
)
