"""Distributed ranking over a whole table.

``rank()`` over a window without ``partitionBy`` moves every row into one
task. :func:`min_rank` instead counts each distinct value once, range-partitions
the distinct values, ranks them inside each range and adds the number of rows
in all earlier ranges (a table with one row per range). The work is spread
over all tasks whatever the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.session import ensure_checkpoint_dir


def min_rank(
    df: DataFrame,
    value: str,
    rank_name: str,
    descending: bool = False,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``rank_name``: 1 + the number of rows ordered strictly before this row's value.

    Equal values share the lowest rank, as SQL ``rank()`` does. NULL values
    get a NULL rank and are not counted. ``ranges`` is the number of range
    partitions (default: the session's shuffle partitions).
    """
    spark = df.sparkSession
    parts = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    distinct_values = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    ensure_checkpoint_dir(spark)
    # Materialised once so that every use sees the same range assignment.
    ranged = (
        distinct_values.repartitionByRange(parts, order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    earlier_in_range = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier_in_range), F.lit(0)))
    range_sizes = ranged.groupBy("_range").agg(F.sum("_rows").alias("_range_rows"))
    earlier_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = range_sizes.select(
        "_range", F.coalesce(F.sum("_range_rows").over(earlier_ranges), F.lit(0)).alias("_offset")
    )
    # One row per range partition: a proven size bound, safe to broadcast.
    ranks = within.join(F.broadcast(offsets), "_range").select(
        value, (F.col("_offset") + F.col("_before") + 1).cast("long").alias(rank_name)
    )
    return df.join(ranks, value, "left")


def min_ranks(
    df: DataFrame,
    key: str,
    metrics: dict[str, tuple[str, bool]],
    value_type: str = "decimal(38,2)",
    ranges: int | None = None,
) -> DataFrame:
    """(key, one rank column per metric) with every metric ranked in a single pass.

    ``metrics`` maps an output column to (value column, descending). The
    values of all metrics are stacked as (metric, value) pairs of one common
    exact type, so one grouping, one range partitioning and one lineage cut
    serve every metric; ranges are ordered by (metric, value) and the offsets
    are summed per metric. Keys with a NULL value get a NULL rank for it.
    """
    spark = df.sparkSession
    parts = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    stacks = []
    for name, (column, descending) in metrics.items():
        value = F.col(column).cast(value_type)
        stacks.append(
            df.select(key, F.lit(name).alias("_metric"), (-value if descending else value).cast(value_type).alias("_v"))
        )
    stacked = stacks[0]
    for frame in stacks[1:]:
        stacked = stacked.unionByName(frame)
    stacked = stacked.where(F.col("_v").isNotNull())
    distinct_values = stacked.groupBy("_metric", "_v").agg(F.count(F.lit(1)).alias("_rows"))
    ensure_checkpoint_dir(spark)
    ranged = (
        distinct_values.repartitionByRange(parts, "_metric", "_v")
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    earlier_in_range = (
        Window.partitionBy("_range", "_metric").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    )
    within = ranged.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier_in_range), F.lit(0)))
    sizes = ranged.groupBy("_metric", "_range").agg(F.sum("_rows").alias("_range_rows"))
    earlier_ranges = Window.partitionBy("_metric").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (metric, range partition): a proven size bound, safe to broadcast.
    offsets = sizes.select(
        "_metric", "_range", F.coalesce(F.sum("_range_rows").over(earlier_ranges), F.lit(0)).alias("_offset")
    )
    ranks = within.join(F.broadcast(offsets), ["_metric", "_range"]).select(
        "_metric", "_v", (F.col("_offset") + F.col("_before") + 1).cast("long").alias("_rank")
    )
    ranked = stacked.join(ranks, ["_metric", "_v"])
    pivoted = ranked.groupBy(key).pivot("_metric", list(metrics)).agg(F.first("_rank"))
    return df.select(key).distinct().join(pivoted, key, "left")
