"""History and change feeds: current state, type-2 history, lifecycle and arrival measures.

"Newest change wins" is a grouped ``max`` over a struct that starts with the
ordering fields (``updated_at``, then ``change_id``): Spark aggregates it
partially before the shuffle, it does not depend on arrival order, and a
repeated delivery of a change cannot change the maximum.

Windows here are always partitioned by one product or account, whose
captures and edits are few, so no window partition grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import hours_between, month_start, utc_date, utc_day_end, utc_day_start
from larder.operators.quality import distinct_changes
from larder.sources.schemas import LINE_MONEY, SUM_MONEY

ORDER_VALUE_COLUMNS = ("customer_id", "order_date", "status", "total_amount")
PROFILE_COLUMNS = ("first_name", "last_name", "email", "city")
MICROS_PER_DAY_HOURS = 24.0


def newest_per_key(changes: DataFrame, key: str, values: tuple[str, ...]) -> DataFrame:
    """Per key, the change with the greatest (updated_at, change_id), with its values."""
    newest = F.max(F.struct("updated_at", "change_id", *values)).alias("_newest")
    return changes.groupBy(key).agg(newest).select(key, *[F.col(f"_newest.{c}").alias(c) for c in ("updated_at", "change_id", *values)])


def newest_order_changes(order_updates: DataFrame) -> DataFrame:
    """Per order in the feed: its newest change (op and the header after it)."""
    return newest_per_key(distinct_changes(order_updates), "order_id", ("op", *ORDER_VALUE_COLUMNS))


def current_order_state(orders: DataFrame, order_updates: DataFrame) -> DataFrame:
    """Extracted orders with the feed merged in: the newest change per order wins, deletes remove.

    One full outer join on ``order_id``: orders absent from the feed keep
    their extracted values, fed orders take the newest change's values, and
    fed orders that do not exist in the extract are added.
    """
    newest = newest_order_changes(order_updates)
    extract = orders.select("order_id", *[F.col(c).alias(f"_x_{c}") for c in ORDER_VALUE_COLUMNS])
    joined = extract.join(newest, "order_id", "full_outer")
    from_feed = F.col("change_id").isNotNull()
    return joined.where(~from_feed | (F.col("op") != "delete")).select(
        "order_id",
        *[F.when(from_feed, F.col(c)).otherwise(F.col(f"_x_{c}")).alias(c) for c in ORDER_VALUE_COLUMNS],
        F.when(from_feed, "feed").otherwise("extract").alias("source"),
    )


def current_customer_profile(
    customers: DataFrame, customer_updates: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Accounts with their newest profile edit applied; unknown accounts' edits ignored.

    ``keep`` names further columns of the accounts that no edit changes.
    """
    newest = newest_per_key(distinct_changes(customer_updates), "customer_id", PROFILE_COLUMNS)
    edits = newest.select("customer_id", "updated_at", *[F.col(c).alias(f"_e_{c}") for c in PROFILE_COLUMNS])
    joined = customers.select("customer_id", *PROFILE_COLUMNS, *keep).join(edits, "customer_id", "left")
    edited = F.col("updated_at").isNotNull()
    return joined.select(
        "customer_id",
        *[F.when(edited, F.col(f"_e_{c}")).otherwise(F.col(c)).alias(c) for c in PROFILE_COLUMNS],
        *keep,
        "updated_at",
    )


def _same(columns: tuple[str, ...], window: Window) -> Column:
    """True when every column equals its value in the previous row (NULL equal to NULL)."""
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(window))
    return same


def type2_versions(
    captures: DataFrame, key: str, tracked: tuple[str, ...], time: str, order: list[Column]
) -> DataFrame:
    """Collapse ordered captures into versions with half-open validity.

    A capture starts a new version when a tracked value differs from the
    previous capture; ``valid_to`` is the next version's start.
    """
    sequence = Window.partitionBy(key).orderBy(*order)
    starts = captures.withColumn("_first", F.row_number().over(sequence) == 1).withColumn(
        "_same", _same(tracked, sequence)
    )
    versions = starts.where(F.col("_first") | ~F.col("_same"))
    following = Window.partitionBy(key).orderBy(*order)
    return versions.select(
        key,
        *tracked,
        F.col(time).alias("valid_from"),
        F.lead(time).over(following).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def scd2_product_prices(product_versions: DataFrame) -> DataFrame:
    """Type-2 history of each product's list price and active flag.

    Captures at the same instant are ordered lower price first (NULL first),
    then false before true; exact repeats are dropped first.
    """
    captures = product_versions.select("product_id", "price", "is_active", "captured_at").distinct()
    order = [F.col("captured_at").asc(), F.col("price").asc_nulls_first(), F.col("is_active").asc_nulls_first()]
    return type2_versions(captures, "product_id", ("price", "is_active"), "captured_at", order).select(
        "product_id", "price", "is_active", "valid_from", "valid_to", "is_current"
    )


def scd2_customer_details(customers: DataFrame, customer_updates: DataFrame) -> DataFrame:
    """Type-2 history of names, email and city from registration and profile edits."""
    registered = customers.select(
        "customer_id",
        *PROFILE_COLUMNS,
        F.coalesce(utc_day_start("created_at"), F.col("loaded_at")).alias("_at"),
        F.lit(None).cast("long").alias("_change"),
    )
    known = customers.select("customer_id")
    edits = (
        distinct_changes(customer_updates)
        .join(known, "customer_id", "left_semi")
        .select("customer_id", *PROFILE_COLUMNS, F.col("updated_at").alias("_at"), F.col("change_id").alias("_change"))
    )
    captures = registered.unionByName(edits)
    order = [F.col("_at").asc(), F.col("_change").asc_nulls_first()]
    return type2_versions(captures, "customer_id", PROFILE_COLUMNS, "_at", order).select(
        "customer_id", *PROFILE_COLUMNS, "valid_from", "valid_to", "is_current"
    )


def price_realization(lines: DataFrame, price_history: DataFrame) -> DataFrame:
    """Paid revenue against revenue at the list price valid at the end of the order date.

    The validity lookup runs on distinct (product, order date) pairs, bounded
    by products times calendar days, instead of on every line: each pair is
    matched to its product's versions (a handful per product) and the valid
    one kept; lines then pick up their list price by an equi-join.
    """
    usable = lines.where(
        F.col("order_date").isNotNull() & F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    )
    days = usable.select("product_id", "order_date").distinct().withColumn("_at", utc_day_end("order_date"))
    versions = price_history.select("product_id", "price", "valid_from", "valid_to")
    valid = (
        days.join(versions, "product_id")
        .where((F.col("valid_from") <= F.col("_at")) & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to"))))
        .select("product_id", "order_date", F.col("price").alias("list_price"))
        .where(F.col("list_price").isNotNull())
    )
    priced = usable.join(valid, ["product_id", "order_date"])
    return priced.groupBy("product_id", month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((F.col("quantity") * F.col("list_price")).cast(LINE_MONEY)).cast(SUM_MONEY).alias("list_revenue"),
        F.sum("line_total").cast(SUM_MONEY).alias("paid_revenue"),
    ).withColumn(
        "discount_share",
        F.when(
            F.col("list_revenue") != 0,
            F.lit(1.0) - F.col("paid_revenue").cast("double") / F.col("list_revenue").cast("double"),
        ),
    )


def order_lifecycle_times(order_updates: DataFrame) -> DataFrame:
    """Hours from an order's first 'placed' change to its first completion or cancellation after it."""
    upserts = distinct_changes(order_updates).where(F.col("op") == "upsert")
    placed = upserts.where(F.col("status") == "placed").groupBy("order_id").agg(F.min("updated_at").alias("placed_at"))
    finals = upserts.where(F.col("status").isin("completed", "cancelled")).select(
        "order_id", "updated_at", "change_id", "status"
    )
    first_final = (
        finals.join(placed, "order_id")
        .where(F.col("updated_at") > F.col("placed_at"))
        .groupBy("order_id", "placed_at")
        .agg(F.min(F.struct("updated_at", "change_id", "status")).alias("_final"))
    )
    return first_final.select(
        "order_id",
        "placed_at",
        F.col("_final.status").alias("final_status"),
        F.col("_final.updated_at").alias("final_at"),
        hours_between(F.col("_final.updated_at"), F.col("placed_at")).alias("hours_to_final"),
    )


def late_arrivals(feeds: dict[str, DataFrame], late_after_hours: float = MICROS_PER_DAY_HOURS) -> DataFrame:
    """Per feed and UTC arrival day: changes, changes arriving over a day late, and the longest delay."""
    frames = []
    for name, feed in feeds.items():
        delay = hours_between("loaded_at", "updated_at")
        frames.append(
            distinct_changes(feed)
            .groupBy(F.lit(name).alias("table_name"), utc_date("loaded_at").alias("arrival_date"))
            .agg(
                F.count(F.lit(1)).alias("changes"),
                F.count_if(delay > late_after_hours).alias("late_changes"),
                F.max(delay).alias("max_delay_hours"),
            )
        )
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


QUARANTINE_REASONS = ("null_key", "unknown_order", "unknown_product", "bad_quantity", "bad_price")


def clean_order_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order_item_id, the latest delivery, with the first rule it breaks (NULL if none).

    Among deliveries of a line the one with the greatest loaded_at wins, then
    the greatest quantity, then the greatest unit price (NULLs lowest).
    """
    latest = lines.groupBy("order_item_id").agg(
        F.max(F.struct("loaded_at", "quantity", "unit_price", "order_id", "product_id")).alias("_kept")
    )
    kept = latest.select(
        "order_item_id", *[F.col(f"_kept.{c}").alias(c) for c in ("order_id", "product_id", "quantity", "unit_price", "loaded_at")]
    )
    order_keys = orders.select("order_id", F.lit(True).alias("_order_known"))
    product_keys = products.select("product_id", F.lit(True).alias("_product_known"))
    checked = kept.join(order_keys, "order_id", "left").join(product_keys, "product_id", "left")
    reason = (
        F.when(F.col("order_id").isNull() | F.col("product_id").isNull(), "null_key")
        .when(F.col("_order_known").isNull(), "unknown_order")
        .when(F.col("_product_known").isNull(), "unknown_product")
        .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), "bad_quantity")
        .when(F.col("unit_price").isNull() | (F.col("unit_price") <= 0), "bad_price")
    )
    return checked.select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price", "loaded_at", reason.alias("reason")
    )


# --- Oracle SQL (DuckDB) ---

NEWEST_ORDER_CHANGES_CTE = """
newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) AS rn
        FROM (SELECT DISTINCT * FROM order_updates))
    WHERE rn = 1
)"""

CURRENT_ORDER_STATE_CTE = (
    NEWEST_ORDER_CHANGES_CTE
    + """,
current_order_state AS (
    SELECT coalesce(n.order_id, o.order_id) AS order_id,
           CASE WHEN n.order_id IS NOT NULL THEN n.customer_id ELSE o.customer_id END AS customer_id,
           CASE WHEN n.order_id IS NOT NULL THEN n.order_date ELSE o.order_date END AS order_date,
           CASE WHEN n.order_id IS NOT NULL THEN n.status ELSE o.status END AS status,
           CASE WHEN n.order_id IS NOT NULL THEN n.total_amount ELSE o.total_amount END AS total_amount,
           CASE WHEN n.order_id IS NOT NULL THEN 'feed' ELSE 'extract' END AS source
    FROM shop_orders o FULL OUTER JOIN newest n ON o.order_id = n.order_id
    WHERE n.order_id IS NULL OR n.op <> 'delete'
)"""
)

CURRENT_ORDER_STATE_SQL = f"WITH {CURRENT_ORDER_STATE_CTE}\nSELECT * FROM current_order_state"

CURRENT_CUSTOMER_PROFILE_SQL = """
WITH newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, change_id DESC) AS rn
        FROM (SELECT DISTINCT * FROM customer_updates))
    WHERE rn = 1)
SELECT c.customer_id,
       CASE WHEN n.customer_id IS NOT NULL THEN n.first_name ELSE c.first_name END AS first_name,
       CASE WHEN n.customer_id IS NOT NULL THEN n.last_name ELSE c.last_name END AS last_name,
       CASE WHEN n.customer_id IS NOT NULL THEN n.email ELSE c.email END AS email,
       CASE WHEN n.customer_id IS NOT NULL THEN n.city ELSE c.city END AS city,
       n.updated_at
FROM shop_customers c LEFT JOIN newest n ON c.customer_id = n.customer_id
"""

SCD2_PRODUCT_PRICES_CTE = """
captures AS (SELECT DISTINCT product_id, price, is_active, captured_at FROM product_versions),
sequenced AS (
    SELECT *, row_number() OVER w AS rn, lag(price) OVER w AS prev_price, lag(is_active) OVER w AS prev_active
    FROM captures
    WINDOW w AS (PARTITION BY product_id ORDER BY captured_at, price NULLS FIRST, is_active NULLS FIRST)),
starts AS (
    SELECT * FROM sequenced
    WHERE rn = 1 OR price IS DISTINCT FROM prev_price OR is_active IS DISTINCT FROM prev_active),
price_history AS (
    SELECT product_id, price, is_active, captured_at AS valid_from,
           lead(captured_at) OVER (PARTITION BY product_id
                                   ORDER BY captured_at, price NULLS FIRST, is_active NULLS FIRST) AS valid_to
    FROM starts)"""

SCD2_PRODUCT_PRICES_SQL = (
    f"WITH {SCD2_PRODUCT_PRICES_CTE}\n"
    "SELECT product_id, price, is_active, valid_from, valid_to, valid_to IS NULL AS is_current FROM price_history"
)

SCD2_CUSTOMER_DETAILS_SQL = """
WITH captures AS (
    SELECT customer_id, first_name, last_name, email, city,
           coalesce(to_timestamp(epoch(created_at)), loaded_at) AS cap_at, CAST(NULL AS BIGINT) AS cap_change
    FROM shop_customers
    UNION ALL
    SELECT DISTINCT customer_id, first_name, last_name, email, city, updated_at, change_id
    FROM customer_updates WHERE customer_id IN (SELECT customer_id FROM shop_customers)),
sequenced AS (
    SELECT *, row_number() OVER w AS rn, lag(first_name) OVER w AS p1, lag(last_name) OVER w AS p2,
           lag(email) OVER w AS p3, lag(city) OVER w AS p4
    FROM captures WINDOW w AS (PARTITION BY customer_id ORDER BY cap_at, cap_change NULLS FIRST)),
starts AS (
    SELECT * FROM sequenced
    WHERE rn = 1 OR first_name IS DISTINCT FROM p1 OR last_name IS DISTINCT FROM p2
       OR email IS DISTINCT FROM p3 OR city IS DISTINCT FROM p4),
versions AS (
    SELECT customer_id, first_name, last_name, email, city, cap_at AS valid_from,
           lead(cap_at) OVER (PARTITION BY customer_id ORDER BY cap_at, cap_change NULLS FIRST) AS valid_to
    FROM starts)
SELECT *, valid_to IS NULL AS is_current FROM versions
"""


def _price_realization_sql() -> str:
    from larder.operators.orders import COMPLETED_LINES_CTE

    return f"""WITH {COMPLETED_LINES_CTE},{SCD2_PRODUCT_PRICES_CTE},
priced AS (
    SELECT l.product_id, CAST(date_trunc('month', l.order_date) AS DATE) AS month, l.quantity, l.line_total,
           v.price AS list_price
    FROM completed_lines l JOIN price_history v ON l.product_id = v.product_id
     AND v.valid_from <= to_timestamp(epoch(l.order_date) + 86400) - INTERVAL 1 MICROSECOND
     AND (v.valid_to IS NULL OR to_timestamp(epoch(l.order_date) + 86400) - INTERVAL 1 MICROSECOND < v.valid_to)
    WHERE l.order_date IS NOT NULL AND l.quantity IS NOT NULL AND l.unit_price IS NOT NULL
      AND v.price IS NOT NULL)
SELECT product_id, month, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(CAST(quantity * list_price AS DECIMAL(29,2))) AS DECIMAL(38,2)) AS list_revenue,
       CAST(sum(line_total) AS DECIMAL(38,2)) AS paid_revenue,
       CASE WHEN sum(CAST(quantity * list_price AS DECIMAL(29,2))) <> 0
            THEN 1 - CAST(sum(line_total) AS DOUBLE) / CAST(sum(CAST(quantity * list_price AS DECIMAL(29,2))) AS DOUBLE)
       END AS discount_share
FROM priced GROUP BY product_id, month"""


PRICE_REALIZATION_SQL = _price_realization_sql()

ORDER_LIFECYCLE_TIMES_SQL = """
WITH u AS (SELECT DISTINCT * FROM order_updates WHERE op = 'upsert'),
p AS (SELECT order_id, min(updated_at) AS placed_at FROM u WHERE status = 'placed' GROUP BY order_id),
f AS (SELECT u.order_id, p.placed_at, u.updated_at, u.status,
             row_number() OVER (PARTITION BY u.order_id ORDER BY u.updated_at, u.change_id) AS rn
      FROM u JOIN p ON u.order_id = p.order_id
      WHERE u.status IN ('completed', 'cancelled') AND u.updated_at > p.placed_at)
SELECT order_id, placed_at, status AS final_status, updated_at AS final_at,
       (epoch_us(updated_at) - epoch_us(placed_at)) / 3600000000.0 AS hours_to_final
FROM f WHERE rn = 1
"""

LATE_ARRIVALS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, CAST(timezone('UTC', loaded_at) AS DATE) AS arrival_date,
       CAST(count(*) AS BIGINT) AS changes,
       CAST(count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(updated_at) > 86400000000) AS BIGINT)
           AS late_changes,
       max((epoch_us(loaded_at) - epoch_us(updated_at)) / 3600000000.0) AS max_delay_hours
FROM (SELECT DISTINCT * FROM {name}) GROUP BY 2"""
    for name in ("order_updates", "customer_updates")
)

CLEAN_ORDER_LINES_SQL = """
WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_item_id
                                     ORDER BY loaded_at DESC, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
                                              order_id DESC NULLS LAST, product_id DESC NULLS LAST) AS rn
        FROM order_lines)
    WHERE rn = 1)
SELECT order_item_id, order_id, product_id, quantity, unit_price, loaded_at,
       CASE WHEN order_id IS NULL OR product_id IS NULL THEN 'null_key'
            WHEN order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'unknown_order'
            WHEN product_id NOT IN (SELECT product_id FROM shop_products) THEN 'unknown_product'
            WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
            WHEN unit_price IS NULL OR unit_price <= 0 THEN 'bad_price' END AS reason
FROM kept
"""


def _incremental_sql() -> tuple[str, str]:
    from larder.operators.orders import fct_orders_cte

    rebuilt = (
        f"WITH {CURRENT_ORDER_STATE_CTE},{fct_orders_cte('current_order_state')}\nSELECT * FROM fct_orders"
    )
    appended = f"""WITH {NEWEST_ORDER_CHANGES_CTE},
headers AS (
    SELECT order_id, customer_id, order_date, status FROM shop_orders
    UNION ALL
    SELECT order_id, customer_id, order_date, status FROM newest
    WHERE op <> 'delete' AND order_id NOT IN (SELECT order_id FROM shop_orders)),{fct_orders_cte('headers')}
SELECT * FROM fct_orders"""
    return rebuilt, appended


# The order fact over the merged current state, which the merge and the
# delete+insert refreshes must both arrive at; and the append-only result.
INCREMENTAL_ORDERS_MERGE_SQL, INCREMENTAL_ORDERS_APPEND_SQL = _incremental_sql()
INCREMENTAL_ORDERS_DELETE_INSERT_SQL = INCREMENTAL_ORDERS_MERGE_SQL


def product_price_changes(price_history: DataFrame) -> DataFrame:
    """Every change of a product's list price between consecutive versions of its type-2 history.

    One row per version whose price differs from the previous version's
    (NULL prices included as values): old and new price, the change in
    percent of the old price (NULL when the old price is 0 or NULL) and when
    it took effect. Versions that changed only the active flag are skipped.
    """
    sequence = Window.partitionBy("product_id").orderBy("valid_from")
    with_previous = price_history.select(
        "product_id",
        "valid_from",
        F.lag("price").over(sequence).alias("old_price"),
        F.col("price").alias("new_price"),
        F.row_number().over(sequence).alias("_n"),
    )
    changed = with_previous.where((F.col("_n") > 1) & ~F.col("old_price").eqNullSafe(F.col("new_price")))
    return changed.select(
        "product_id",
        F.col("valid_from").alias("changed_at"),
        "old_price",
        "new_price",
        F.when(
            F.col("old_price") != 0,
            (F.col("new_price") - F.col("old_price")).cast("double") / F.col("old_price").cast("double") * 100.0,
        ).alias("change_percent"),
    )


PRODUCT_PRICE_CHANGES_SQL = f"""WITH {SCD2_PRODUCT_PRICES_CTE},
price_steps AS (
    SELECT product_id, valid_from, lag(price) OVER w AS old_price, price AS new_price, row_number() OVER w AS n
    FROM price_history WINDOW w AS (PARTITION BY product_id ORDER BY valid_from))
SELECT product_id, valid_from AS changed_at, old_price, new_price,
       CASE WHEN old_price <> 0 THEN CAST(new_price - old_price AS DOUBLE) / CAST(old_price AS DOUBLE) * 100.0 END
           AS change_percent
FROM price_steps WHERE n > 1 AND old_price IS DISTINCT FROM new_price"""


def fulfilment_funnel(order_updates: DataFrame) -> DataFrame:
    """Per month of first placement in the feed: orders placed, then processed, completed and cancelled.

    Counts orders whose feed history holds a 'placed' change; each later
    stage counts the orders whose history also holds that status.
    """
    upserts = distinct_changes(order_updates).where(F.col("op") == "upsert")
    per_order = upserts.groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "placed", F.col("updated_at"))).alias("_placed_at"),
        F.max((F.col("status") == "processing").cast("int")).alias("_processing"),
        F.max((F.col("status") == "completed").cast("int")).alias("_completed"),
        F.max((F.col("status") == "cancelled").cast("int")).alias("_cancelled"),
    )
    return (
        per_order.where(F.col("_placed_at").isNotNull())
        .groupBy(month_start(utc_date("_placed_at")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("placed"),
            F.sum("_processing").cast("long").alias("processed"),
            F.sum("_completed").cast("long").alias("completed"),
            F.sum("_cancelled").cast("long").alias("cancelled"),
        )
    )


FULFILMENT_FUNNEL_SQL = """
WITH u AS (SELECT DISTINCT * FROM order_updates WHERE op = 'upsert'),
per_order AS (
    SELECT order_id, min(updated_at) FILTER (WHERE status = 'placed') AS placed_at,
           max(CASE WHEN status = 'processing' THEN 1 ELSE 0 END) AS processing,
           max(CASE WHEN status = 'completed' THEN 1 ELSE 0 END) AS completed,
           max(CASE WHEN status = 'cancelled' THEN 1 ELSE 0 END) AS cancelled
    FROM u GROUP BY order_id)
SELECT CAST(date_trunc('month', CAST(timezone('UTC', placed_at) AS DATE)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS placed, CAST(sum(processing) AS BIGINT) AS processed,
       CAST(sum(completed) AS BIGINT) AS completed, CAST(sum(cancelled) AS BIGINT) AS cancelled
FROM per_order WHERE placed_at IS NOT NULL GROUP BY 1"""
