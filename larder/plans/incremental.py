"""Incremental refreshes of the order fact from the order change feed.

Three strategies keep a stored order fact current without rebuilding it:

* **merge** (:class:`OrderFactMerge`): the fact is stored once and then grows by
  batches. Each refresh reads only feed rows newer than the stored high-water
  mark of ``loaded_at``, keeps the newest change per order, and adds new
  versions of just those orders; readers take each order's last version. Every
  version remembers the change it came from, and deletes stay as tombstones, so
  a late change older than the stored one never overwrites it. A batch counts
  only once it is committed together with its high-water marks, so replaying a
  batch or restarting after a stop at any moment gives the same table.
* **append** (:func:`append_new_orders`): orders the fact does not hold yet
  are added; existing rows are never changed.
* **delete+insert** (:func:`replace_touched_months`): the fact is partitioned
  by order month; every month the feed touches is rebuilt from the current
  order state and replaces the stored month, and months emptied by deletes
  are dropped.

Partition replacement uses Spark's dynamic partition overwrite; the rows to
write are first checkpointed to the shared checkpoint folder, which cuts their
lineage from the table being overwritten.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.columns import month_start
from larder.operators.history import current_order_state, newest_order_changes
from larder.operators.orders import fct_orders, fct_orders_from_totals, order_line_totals
from larder.plans.batches import BATCH, BatchStore
from larder.plans.warehouse import Warehouse, qualified
from larder.session import ensure_checkpoint_dir
from larder.sources.schemas import FCT_ORDERS_SCHEMA, SUM_MONEY

HIGH_WATER_MARK = "larder.high_water_mark"
FACT_COLUMNS = tuple(FCT_ORDERS_SCHEMA.fieldNames())


@contextlib.contextmanager
def dynamic_partition_overwrite(spark: SparkSession) -> Iterator[None]:
    """Within the block, an overwriting insert replaces only the partitions it writes."""
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def read_high_water_mark(spark: SparkSession, table: str):
    """The stored high-water mark of a table as a timestamp literal, or None."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {table}").where(F.col("key") == HIGH_WATER_MARK).collect()
    return rows[0].value if rows else None


def store_high_water_mark(spark: SparkSession, table: str, value) -> None:
    if value is not None:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{HIGH_WATER_MARK}' = '{value}')")


def newer_than(feed: DataFrame, mark) -> DataFrame:
    """Feed rows that arrived after the high-water mark (all rows without one)."""
    if mark is None:
        return feed
    return feed.where(F.col("loaded_at") > F.to_timestamp(F.lit(mark)))


def newest_arrival(feed: DataFrame) -> str | None:
    """The greatest loaded_at of the feed as ISO-8601 UTC text."""
    value = feed.agg(F.date_format(F.max("loaded_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")).first()[0]
    return value


# --- merge -----------------------------------------------------------------------------


@dataclass
class OrderFactMerge:
    """A stored order fact kept current by merging the change feed by order_id."""

    warehouse: Warehouse
    namespace: str
    name: str = "fct_orders_merged"

    @property
    def store(self) -> BatchStore:
        return BatchStore(self.warehouse, self.namespace, self.name)

    def initialize(self, orders: DataFrame, lines: DataFrame) -> DataFrame:
        """Store the fact over the extracted orders; extracted rows carry no change yet.

        Per-order line totals are stored beside it, so a refresh looks up the
        changed orders' totals instead of rescanning every line.
        """
        store = self.store
        batch = store.begin()
        totals = store.write(order_line_totals(lines.where(F.col("order_id").isNotNull())), "line_totals", batch)
        fact = fct_orders_from_totals(orders, totals).select(
            *FACT_COLUMNS,
            F.lit(None).cast("timestamp").alias("updated_at"),
            F.lit(None).cast("long").alias("change_id"),
            F.lit(False).alias("deleted"),
        )
        store.write(fact, "versions", batch)
        loaded = newest_arrival(lines) if "loaded_at" in lines.columns else None
        store.commit(batch, {"lines": loaded}, is_base=True)
        return self.current()

    def refresh(self, feed: DataFrame, lines: DataFrame | None = None) -> bool:
        """Apply the feed rows newer than the high-water mark; returns whether there were any.

        If ``lines`` are given with their ``loaded_at``, those loaded since the
        last refresh count from now on, and orders that gained lines are
        recomputed even without a change of their own.
        """
        store, spark = self.store, self.warehouse.spark
        marks = store.marks()
        new_changes, new_lines = newer_than(feed, marks.get("feed")), None
        arrived, loaded = newest_arrival(new_changes), None
        if lines is not None and "loaded_at" in lines.columns:
            new_lines = newer_than(lines, marks.get("lines")).where(F.col("order_id").isNotNull())
            loaded = newest_arrival(new_lines)
        if arrived is None and loaded is None:
            return False
        batch = store.begin()
        ensure_checkpoint_dir(spark)
        # Computed once: used to find the touched orders and for the merge.
        changes = newest_order_changes(new_changes).checkpoint(eager=True)
        touched = changes.select("order_id")
        batches = store.batches()
        if loaded is not None:
            gained = store.write(order_line_totals(new_lines), "line_totals", batch)
            touched = touched.union(gained.select("order_id")).distinct()
            batches = [*batches, batch]
        totals = self._totals(store.rows("line_totals", batches).join(touched, "order_id", "left_semi"))
        headers = self._merged(self.versions().join(touched, "order_id", "left_semi"), changes)
        fact = fct_orders_from_totals(headers, totals).join(
            headers.select("order_id", "updated_at", "change_id", "deleted"), "order_id"
        )
        store.write(fact, "versions", batch)
        store.commit(batch, marks | {name: mark for name, mark in (("feed", arrived), ("lines", loaded)) if mark})
        return True

    @staticmethod
    def _totals(rows: DataFrame) -> DataFrame:
        return rows.groupBy("order_id").agg(
            F.sum("item_count").alias("item_count"), F.sum("line_revenue").cast(SUM_MONEY).alias("line_revenue")
        )

    @staticmethod
    def _merged(stored: DataFrame, changes: DataFrame) -> DataFrame:
        """The header of every order: its newest change, or what is stored if that is as new."""
        header = ("customer_id", "order_date", "status", "deleted")
        old = stored.select("order_id", F.struct("updated_at", "change_id", *header).alias("old"))
        new = changes.withColumn("deleted", F.col("op") == "delete").select(
            "order_id", F.struct("updated_at", "change_id", *header).alias("new")
        )
        # NULL sorts first, so any change is newer than an extracted row; an equal change has equal values.
        newest = F.greatest("old", "new")
        return old.join(new, "order_id", "full_outer").select("order_id", newest.alias("_newest")).select("order_id", "_newest.*")

    def versions(self) -> DataFrame:
        """The last version of every order, deleted ones included."""
        store = self.store
        first, *later = store.batches()
        base = store.rows("versions", [first]).drop(BATCH)
        if not later:
            return base
        values = [F.col(name) for name in base.columns if name != "order_id"]
        newest = store.rows("versions", later).groupBy("order_id").agg(F.max_by(F.struct(*values), BATCH).alias("_last"))
        newest = newest.select("order_id", "_last.*")
        rest = base.join(newest.select("order_id"), "order_id", "left_anti")
        # Dealt out anew (few rows): Spark 4.1 wrongly joins a union on the key by which both its inputs are partitioned.
        return rest.unionByName(newest.repartition(int(base.sparkSession.conf.get("spark.sql.shuffle.partitions"))))

    def compact(self) -> None:
        """Gather all batches in one, so that readers have fewer to merge. Worth it after some hundred refreshes."""
        store = self.store
        batch = store.begin()
        store.write(self._totals(store.rows("line_totals")), "line_totals", batch)
        store.write(self.versions(), "versions", batch)
        store.commit(batch, store.marks(), is_base=True)

    def current(self) -> DataFrame:
        """The fact as users see it: deleted orders removed, bookkeeping columns dropped."""
        return self.versions().where(~F.col("deleted")).select(*FACT_COLUMNS)


def arrival_cutoffs(feed: DataFrame, period: str = "month") -> list:
    """End points that split a feed into batches of arrival (one per period of loaded_at).

    The list has one entry per period, so it is bounded by the feed's time span.
    """
    truncated = feed.select(F.date_trunc(period, "loaded_at").alias("_p")).distinct()
    starts = sorted(r._p for r in truncated.collect())
    return starts[1:] + [None]


def merge_in_arrival_batches(
    merge: OrderFactMerge, feed: DataFrame, lines: DataFrame, period: str = "month"
) -> DataFrame:
    """Apply the feed in batches of arrival, each reading only rows above the high-water mark."""
    for cutoff in arrival_cutoffs(feed, period):
        batch = feed if cutoff is None else feed.where(F.col("loaded_at") < F.lit(cutoff))
        merge.refresh(batch, lines)
    return merge.current()


# --- append ------------------------------------------------------------------------------


def append_new_orders(
    warehouse: Warehouse, namespace: str, name: str, feed: DataFrame, lines: DataFrame
) -> DataFrame:
    """Add orders from the feed that the stored fact does not hold; never change existing rows.

    New orders take their newest change in the whole ``feed``, unless it is a
    delete; so pass the feed from its beginning, not a batch. The high-water mark of loaded_at is stored with the table, and keys already
    present are skipped, so replaying the feed adds nothing.
    """
    spark = warehouse.spark
    table = qualified(namespace, name)
    mark = read_high_water_mark(spark, table)
    batch = newer_than(feed, mark)
    arrived = newest_arrival(batch)
    if arrived is None:
        return spark.table(table)
    existing = spark.table(table).select("order_id")
    # An older change can arrive after the order's deletion, so the newest change
    # of a batch's orders is taken from everything the feed has said about them.
    unknown = batch.select("order_id").distinct().join(existing, "order_id", "left_anti")
    newest = newest_order_changes(feed.join(unknown, "order_id", "left_semi")).where(F.col("op") != "delete")
    headers = newest.select("order_id", "customer_id", "order_date", "status")
    additions = fct_orders(headers, lines.join(headers.select("order_id"), "order_id", "left_semi"))
    ensure_checkpoint_dir(spark)
    additions.select(*FACT_COLUMNS).checkpoint(eager=True).write.insertInto(table, overwrite=False)
    store_high_water_mark(spark, table, arrived)
    return spark.table(table)


# --- delete+insert -------------------------------------------------------------------------


def store_by_month(warehouse: Warehouse, namespace: str, name: str, fact: DataFrame) -> DataFrame:
    """Store an order fact partitioned by month of order_date."""
    stored = fact.select(*FACT_COLUMNS, month_start("order_date").alias("order_month"))
    return warehouse.write_table(stored, namespace, name, partition_by=("order_month",))


def replace_touched_months(
    warehouse: Warehouse,
    namespace: str,
    name: str,
    orders: DataFrame,
    feed: DataFrame,
    lines: DataFrame,
    lookback_months: int = 0,
) -> DataFrame:
    """Rebuild every month the feed touches from the current order state and replace it.

    Touched months are the months of the feed rows' order dates, the months
    where the fed orders sit in the stored fact (so an order whose date moved
    leaves no stale copy), and ``lookback_months`` months before each of
    them. A touched month that ends up with no orders is dropped.
    """
    spark = warehouse.spark
    table = qualified(namespace, name)
    stored = spark.table(table)
    fed_orders = feed.select("order_id").distinct()
    months = feed.select(month_start("order_date").alias("order_month")).unionByName(
        stored.join(fed_orders, "order_id", "left_semi").select("order_month")
    )
    if lookback_months:
        months = months.select(
            F.explode(
                F.sequence(F.add_months("order_month", -lookback_months), "order_month", F.expr("INTERVAL 1 MONTH"))
            ).alias("order_month")
        )
    # One row per calendar month: bounded by the time span of the data.
    touched = sorted({r.order_month for r in months.distinct().collect()}, key=lambda d: (d is None, d))
    state = current_order_state(orders, feed).withColumn("order_month", month_start("order_date"))
    in_touched = F.col("order_month").isin([m for m in touched if m is not None])
    if None in touched:
        in_touched = in_touched | F.col("order_month").isNull()
    rebuilt_headers = state.where(in_touched)
    rebuilt = fct_orders(
        rebuilt_headers.select("order_id", "customer_id", "order_date", "status"),
        lines.join(rebuilt_headers.select("order_id"), "order_id", "left_semi"),
    ).select(*FACT_COLUMNS, month_start("order_date").alias("order_month"))
    ensure_checkpoint_dir(spark)
    frozen = rebuilt.checkpoint(eager=True)
    with dynamic_partition_overwrite(spark):
        frozen.write.insertInto(table, overwrite=True)
    written = {r.order_month for r in frozen.select("order_month").distinct().collect()}
    for month in touched:
        if month not in written:
            spec = "order_month = NULL" if month is None else f"order_month = DATE'{month.isoformat()}'"
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({spec})")
    return spark.table(table).select(*FACT_COLUMNS)
