"""Structured Streaming over the order change feed.

The feed is read as a file stream with its declared schema. Each order's
newest change (greatest ``updated_at``, then ``change_id``) is kept by a
streaming aggregation, ``max`` over a struct of the change, so the state
lives in Spark's checkpointed state store and is updated inside the JVM. In
update mode every micro-batch emits the current newest change of the orders
it touched; late, out-of-order and repeated changes cannot displace a newer
one.

Sinks apply each micro-batch with ``foreachBatch`` so that replaying a batch
after a stop gives the same tables: on restart Spark restores the state as of
the previous batch and the replayed batch emits the same rows.

* :class:`CurrentOrdersSink` upserts and deletes rows of a current-orders
  table partitioned into hash buckets of ``order_id``, rewriting only the
  buckets the batch touches.
* :class:`FeedTransitions` turns emitted rows into transitions (the order's
  previous newest change and its new one) using a bucketed table that keeps,
  per order, the newest change and the one it replaced together with the
  batch id that wrote them; a replayed batch finds its own earlier write and
  reuses the recorded previous change.
* :class:`VersionedTotalsSink` keeps small aggregate tables (orders per
  status, completed revenue per day) as one version per batch id: version k
  is version k-1 plus the batch's deltas.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.incremental import dynamic_partition_overwrite
from larder.plans.warehouse import Warehouse, qualified
from larder.session import ensure_checkpoint_dir
from larder.sources.schemas import RAW_SCHEMAS, SUM_MONEY

CHANGE_FIELDS = ("updated_at", "change_id", "op", "customer_id", "order_date", "status", "total_amount")


def read_feed_stream(
    spark: SparkSession, folder: str, file_glob: str = "order_updates.parque[t]", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The order change feed in ``folder`` as a stream: what matches ``file_glob``, be it files or folders of part files.

    The glob is part of the path. As a filter on file names it would drop the
    part files of a table stored as a folder.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["order_updates"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{file_glob}")


def newest_changes(feed: DataFrame) -> DataFrame:
    """Streaming: per order, its newest change so far (emitted for the orders each batch touches)."""
    newest = F.max(F.struct(*CHANGE_FIELDS)).alias("_newest")
    return (
        feed.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(newest)
        .select("order_id", *[F.col(f"_newest.{c}").alias(c) for c in CHANGE_FIELDS])
    )


def _bucket_of(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")


def _rewrite_buckets(spark: SparkSession, table: str, rows: DataFrame, touched: list[int] | None = None) -> None:
    """Replace the buckets present in ``rows``; touched buckets left with no rows are dropped."""
    ensure_checkpoint_dir(spark)
    frozen = rows.checkpoint(eager=True)
    with dynamic_partition_overwrite(spark):
        frozen.write.insertInto(table, overwrite=True)
    if touched:
        written = {r[0] for r in frozen.select("_bucket").distinct().collect()}
        for bucket in sorted(set(touched) - written):
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (_bucket = {bucket})")


@dataclass
class FeedTransitions:
    """Per batch, the orders whose newest change moved, with the change they left."""

    warehouse: Warehouse
    namespace: str
    name: str = "order_feed_state"
    buckets: int = 32

    @property
    def table(self) -> str:
        return qualified(self.namespace, self.name)

    def initialize(self, spark: SparkSession) -> None:
        empty = spark.createDataFrame(
            [],
            "order_id bigint, cur_updated_at timestamp, cur_change_id bigint, cur_op string, cur_order_date date, "
            "cur_status string, prev_exists boolean, prev_updated_at timestamp, prev_change_id bigint, "
            "prev_op string, prev_order_date date, prev_status string, batch_id bigint, _bucket int",
        )
        self.warehouse.write_table(empty, self.namespace, self.name, partition_by=("_bucket",))

    def __call__(self, newest: DataFrame, batch_id: int) -> DataFrame:
        spark = newest.sparkSession
        emitted = newest.withColumn("_bucket", _bucket_of(self.buckets))
        # Bounded by the bucket count.
        touched = [r[0] for r in emitted.select("_bucket").distinct().collect()]
        if not touched:
            return empty_transitions(spark)
        stored = spark.table(self.table).where(F.col("_bucket").isin(touched))
        replay = F.col("batch_id") == F.lit(batch_id)
        previous = stored.select(
            "order_id",
            F.when(replay, F.col("prev_exists")).otherwise(F.lit(True)).alias("had_before"),
            *[
                F.when(replay, F.col(f"prev_{c}")).otherwise(F.col(f"cur_{c}")).alias(f"old_{c}")
                for c in ("updated_at", "change_id", "op", "order_date", "status")
            ],
        )
        joined = emitted.join(previous, "order_id", "left").withColumn(
            "had_before", F.coalesce(F.col("had_before"), F.lit(False))
        )
        moved = ~F.col("had_before") | ~(
            F.col("old_updated_at").eqNullSafe(F.col("updated_at")) & F.col("old_change_id").eqNullSafe(F.col("change_id"))
        )
        ensure_checkpoint_dir(spark)
        decided = joined.withColumn("_moved", moved).checkpoint(eager=True)
        untouched = stored.join(emitted.select("order_id"), "order_id", "left_anti")
        written = decided.select(
            "order_id",
            *[F.col(c).alias(f"cur_{c}") for c in ("updated_at", "change_id", "op", "order_date", "status")],
            F.col("had_before").alias("prev_exists"),
            *[F.col(f"old_{c}").alias(f"prev_{c}") for c in ("updated_at", "change_id", "op", "order_date", "status")],
            F.lit(batch_id).cast("long").alias("batch_id"),
            "_bucket",
        )
        _rewrite_buckets(spark, self.table, untouched.unionByName(written))
        return decided.where(F.col("_moved")).select(*TRANSITION_COLUMNS)


TRANSITION_COLUMNS = (
    "order_id",
    "had_before",
    "old_op",
    "old_order_date",
    "old_status",
    "updated_at",
    "change_id",
    "op",
    "customer_id",
    "order_date",
    "status",
    "total_amount",
)


def empty_transitions(spark: SparkSession) -> DataFrame:
    """A transitions frame with no rows."""
    return spark.createDataFrame(
        [],
        "order_id bigint, had_before boolean, old_op string, old_order_date date, old_status string, "
        "updated_at timestamp, change_id bigint, op string, customer_id bigint, order_date date, status string, "
        "total_amount decimal(8,2)",
    )


# --- current-orders table ----------------------------------------------------------------

CURRENT_ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "status", "total_amount")


@dataclass
class CurrentOrdersSink:
    """A current-orders table kept up to date from transitions, bucket by bucket."""

    warehouse: Warehouse
    namespace: str
    name: str = "current_orders_stream"
    buckets: int = 32

    @property
    def table(self) -> str:
        return qualified(self.namespace, self.name)

    def _bucket(self) -> F.Column:
        return _bucket_of(self.buckets)

    def initialize(self, orders: DataFrame) -> None:
        """Start the table from the extracted order headers."""
        start = orders.select(*CURRENT_ORDER_COLUMNS).withColumn("_bucket", self._bucket())
        self.warehouse.write_table(start, self.namespace, self.name, partition_by=("_bucket",))

    def __call__(self, newest: DataFrame, batch_id: int) -> None:
        spark = newest.sparkSession
        changes = newest.withColumn("_bucket", self._bucket())
        # Bounded by the bucket count.
        touched = [r[0] for r in changes.select("_bucket").distinct().collect()]
        if not touched:
            return
        stored = spark.table(self.table).where(F.col("_bucket").isin(touched))
        kept = stored.join(changes.select("order_id"), "order_id", "left_anti")
        upserts = changes.where(F.col("op") != "delete").select(*CURRENT_ORDER_COLUMNS, "_bucket")
        merged = kept.select(*CURRENT_ORDER_COLUMNS, "_bucket").unionByName(upserts)
        _rewrite_buckets(spark, self.table, merged, touched)

    def current(self) -> DataFrame:
        return self.warehouse.spark.table(self.table).select(*CURRENT_ORDER_COLUMNS)


# --- versioned aggregate tables ----------------------------------------------------------


@dataclass
class VersionedTotalsSink:
    """Small aggregate tables stored as one version per micro-batch.

    ``deltas(transitions, batch_id)`` turns a batch's transitions into signed
    changes of the measures per key; version k is version k-1 plus them.
    Keys whose first measure drops to zero disappear.
    """

    warehouse: Warehouse
    namespace: str
    name: str
    keys: tuple[str, ...]
    measures: tuple[tuple[str, str], ...]
    deltas: object

    @property
    def table(self) -> str:
        return qualified(self.namespace, self.name)

    def initialize(self, spark: SparkSession) -> None:
        columns = ", ".join(
            [f"{k} {t}" for k, t in self._key_types()] + [f"{m} {t}" for m, t in self.measures] + ["batch_id bigint"]
        )
        empty = spark.createDataFrame([], columns)
        self.warehouse.write_table(empty, self.namespace, self.name, partition_by=("batch_id",))

    def _key_types(self) -> list[tuple[str, str]]:
        return [(k, {"status": "string", "order_date": "date"}[k]) for k in self.keys]

    def _previous(self, spark: SparkSession, batch_id: int) -> DataFrame:
        versions = spark.sql(f"SHOW PARTITIONS {self.table}").collect()
        earlier = [int(r[0].split("=")[1]) for r in versions if int(r[0].split("=")[1]) < batch_id]
        stored = spark.table(self.table)
        if not earlier:
            return stored.where(F.lit(False))
        return stored.where(F.col("batch_id") == max(earlier))

    def __call__(self, transitions: DataFrame, batch_id: int) -> None:
        spark = transitions.sparkSession
        measure_names = [m for m, _ in self.measures]
        previous = self._previous(spark, batch_id).select(*self.keys, *measure_names)
        changes = self.deltas(transitions).select(*self.keys, *measure_names)
        totals = (
            previous.unionByName(changes)
            .groupBy(*self.keys)
            .agg(*[F.sum(m).cast(t).alias(m) for m, t in self.measures])
            .where(F.col(measure_names[0]) != 0)
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        )
        ensure_checkpoint_dir(spark)
        frozen = totals.checkpoint(eager=True)
        with dynamic_partition_overwrite(spark):
            frozen.write.insertInto(self.table, overwrite=True)
        if frozen.isEmpty():
            # An empty version still marks the batch as applied.
            spark.sql(f"ALTER TABLE {self.table} ADD IF NOT EXISTS PARTITION (batch_id = {batch_id})")
        for r in spark.sql(f"SHOW PARTITIONS {self.table}").collect():
            version = int(r[0].split("=")[1])
            if version < batch_id - 1:
                spark.sql(f"ALTER TABLE {self.table} DROP IF EXISTS PARTITION (batch_id = {version})")

    def current(self) -> DataFrame:
        spark = self.warehouse.spark
        versions = [int(r[0].split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {self.table}").collect()]
        stored = spark.table(self.table)
        if not versions:
            return stored.where(F.lit(False)).drop("batch_id")
        return stored.where(F.col("batch_id") == max(versions)).drop("batch_id")


@dataclass
class TransitionSink:
    """Feeds a batch's transitions into a totals sink."""

    transitions: FeedTransitions
    totals: VersionedTotalsSink

    def __call__(self, newest: DataFrame, batch_id: int) -> None:
        self.totals(self.transitions(newest, batch_id), batch_id)


def status_deltas(transitions: DataFrame) -> DataFrame:
    """-1 for the status an order leaves, +1 for the status it enters (deletes enter none)."""
    leave = transitions.where(F.col("had_before") & (F.col("old_op") != "delete")).select(
        F.col("old_status").alias("status"), F.lit(-1).cast("long").alias("orders")
    )
    enter = transitions.where(F.col("op") != "delete").select("status", F.lit(1).cast("long").alias("orders"))
    return leave.unionByName(enter)


def daily_revenue_deltas(order_revenue: DataFrame):
    """Delta builder for completed orders and revenue per order date.

    ``order_revenue`` holds one row per order: its revenue from lines of known
    products. An order counts while its newest change is a completed upsert.
    """

    def deltas(transitions: DataFrame) -> DataFrame:
        with_revenue = transitions.join(order_revenue, "order_id", "left").withColumn(
            "_rev", F.coalesce(F.col("revenue"), F.lit(0).cast(SUM_MONEY))
        )
        was = F.col("had_before") & (F.col("old_op") == "upsert") & (F.col("old_status") == "completed")
        now = (F.col("op") == "upsert") & (F.col("status") == "completed")
        leave = with_revenue.where(was).select(
            F.col("old_order_date").alias("order_date"),
            F.lit(-1).cast("long").alias("completed_orders"),
            (-F.col("_rev")).cast(SUM_MONEY).alias("revenue"),
        )
        enter = with_revenue.where(now).select(
            "order_date", F.lit(1).cast("long").alias("completed_orders"), F.col("_rev").cast(SUM_MONEY).alias("revenue")
        )
        return leave.unionByName(enter)

    return deltas


def order_revenue_from_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: sum of quantity x unit price over lines whose product exists (NULL factors ignored)."""
    known = lines.join(products.select("product_id"), "product_id", "left_semi")
    return known.groupBy("order_id").agg(
        F.sum((F.col("quantity") * F.col("unit_price")).cast("decimal(29,2)")).cast(SUM_MONEY).alias("revenue")
    )


def run_until_caught_up(newest: DataFrame, sinks: list, checkpoint: str) -> None:
    """Process everything available now through the sinks, then stop (resumable from ``checkpoint``).

    Each sink is called with the batch's newest changes and the batch id.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        ensure_checkpoint_dir(batch.sparkSession)
        # Computed once per batch and stored in the shared checkpoint folder,
        # so every sink reads the same rows.
        frozen = batch.checkpoint(eager=True)
        for sink in sinks:
            sink(frozen, batch_id)

    query = (
        newest.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- Oracle SQL (DuckDB) ---

NEWEST_FEED_CHANGES_CTE = """
newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) AS rn
        FROM (SELECT DISTINCT * FROM order_updates) WHERE order_id IS NOT NULL)
    WHERE rn = 1
)"""

STREAM_APPLY_ORDER_UPDATES_SQL = f"""WITH {NEWEST_FEED_CHANGES_CTE}
SELECT coalesce(n.order_id, o.order_id) AS order_id,
       CASE WHEN n.order_id IS NOT NULL THEN n.customer_id ELSE o.customer_id END AS customer_id,
       CASE WHEN n.order_id IS NOT NULL THEN n.order_date ELSE o.order_date END AS order_date,
       CASE WHEN n.order_id IS NOT NULL THEN n.status ELSE o.status END AS status,
       CASE WHEN n.order_id IS NOT NULL THEN n.total_amount ELSE o.total_amount END AS total_amount
FROM shop_orders o FULL OUTER JOIN newest n ON o.order_id = n.order_id
WHERE n.order_id IS NULL OR n.op <> 'delete'"""

STREAM_ORDER_STATUS_COUNTS_SQL = f"""WITH {NEWEST_FEED_CHANGES_CTE}
SELECT status, CAST(count(*) AS BIGINT) AS orders FROM newest WHERE op <> 'delete' GROUP BY status"""

STREAM_DAILY_REVENUE_SQL = f"""WITH {NEWEST_FEED_CHANGES_CTE},
revenue AS (
    SELECT l.order_id, sum(CAST(l.quantity * l.unit_price AS DECIMAL(29,2))) AS revenue
    FROM order_lines l WHERE l.product_id IN (SELECT product_id FROM shop_products) GROUP BY l.order_id)
SELECT n.order_date, CAST(count(*) AS BIGINT) AS completed_orders,
       CAST(sum(coalesce(r.revenue, 0)) AS DECIMAL(38,2)) AS revenue
FROM newest n LEFT JOIN revenue r ON n.order_id = r.order_id
WHERE n.op = 'upsert' AND n.status = 'completed'
GROUP BY n.order_date"""
