"""Connected components of an undirected graph given as an edge table.

Every round alternates two star contractions: each node's larger neighbours
are pointed at the smallest node it knows, then its smaller neighbours are.
The number of rounds grows with the logarithm of the longest path. All steps
are grouped minima and joins; no component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import ensure_checkpoint_dir


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One contraction of ``edges`` (a, b), with a > b; returns edges in the same form."""
    if larger:
        links = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        links = edges
    # Stored, so that both join inputs come straight from a shuffle: only then
    # does adaptive execution split the partition of a node with very many links.
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
    joined = links.join(lowest, "a").select("a", "b", F.least("a", "low").alias("low"))
    if larger:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            joined.select("a", F.col("low").alias("b"))
        )
    return moved.where(F.col("a") > F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b); a component is named by its smallest node.

    Repeated edges, loops and either direction are accepted; nodes without
    an edge to another node are not returned. An edge with a NULL end is
    ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        found = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
        ).first()
        if tuple(found) == state or found[0] == 0:
            break
        state = tuple(found)
        current = _star(_star(current, larger=True), larger=False).checkpoint()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
