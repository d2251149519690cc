"""Clustering of integer vectors around centroids, in Spark's own expressions.

The centroids are literal arrays in the query plan. ``zip_with`` and
``aggregate`` give a vector's squared distance to each, ``array_min`` over
(distance, number) pairs chooses the cluster, and one sum per dimension moves
the centroids. Only centroids and per-cluster totals ever reach the driver, so
a cluster may hold any share of the vectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.vector_search import quantized

Centroid = tuple[int, ...]


def starting_order(vector_id: Column, seed: int) -> Column:
    """A fixed random order of the vectors: the SHA-256 of seed and id, as hex."""
    return F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(vector_id.cast("string"), F.lit(""))), 256)


def squared_distance(vector: Column, centroid: Centroid) -> Column:
    """Squared Euclidean distance of integer vectors of equal size."""
    there = F.expr(f"array({', '.join(f'{x}L' for x in centroid)})")
    parts = F.zip_with(vector, there, lambda a, b: (a - b) * (a - b))
    return F.aggregate(parts, F.lit(0).cast("long"), lambda total, x: total + x)


def nearest_centroid(vector: Column, centroids: list[Centroid]) -> Column:
    """(distance, cluster) of the nearest centroid; ties go to the smaller number."""
    return F.array_min(
        F.array(
            *[
                F.struct(squared_distance(vector, centroid).alias("distance"), F.lit(number).alias("cluster"))
                for number, centroid in enumerate(centroids)
            ]
        )
    )


def _moved(assigned: DataFrame, centroids: list[Centroid], dims: int) -> list[Centroid]:
    """Each centroid moved to the floored mean of its vectors; those without vectors stay."""
    totals = assigned.groupBy("nearest.cluster").agg(
        F.count(F.lit(1)).alias("count"), *[F.sum(F.col("vector")[i]).alias(f"sum{i}") for i in range(dims)]
    )
    moved = list(centroids)
    # One row for each centroid.
    for cluster, count, *sums in totals.collect():
        moved[cluster] = tuple(total // count for total in sums)
    return moved


def cluster_vectors(
    vectors: DataFrame,
    k: int = 16,
    rounds: int = 3,
    dims: int = 64,
    scale: float = 64.0,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid) of every usable vector.

    Components are scaled and floored to integers, so all distances and means
    are exact and do not depend on how the rows are partitioned. Clusters start
    at the ``k`` vectors that come first in a random order fixed by ``seed``
    (all vectors, if fewer). In each round every vector joins its nearest
    centroid and every centroid moves to the floored mean of its vectors;
    inertia is the sum of squared distances after the last round.

    Vectors that are NULL, hold a NULL or non-finite component or have not
    exactly ``dims`` components are left out. Repeated rows count as vectors of
    their own. An empty table gives an empty result. A squared distance beyond
    64 bits fails the query.
    """
    usable = vectors.select(
        F.col(id_col).alias("id"), F.when(F.size(vector_col) == dims, quantized(F.col(vector_col), scale)).alias("vector")
    ).where(F.col("vector").isNotNull())
    first = usable.select("vector", starting_order(F.col("id"), seed).alias("order")).orderBy("order", "vector").limit(k)
    centroids = [tuple(row.vector) for row in first.collect()]
    if not centroids:
        return usable.select(
            "id",
            F.lit(0).alias("cluster"),
            *[F.lit(0).cast("long").alias(name) for name in ("distance", "cluster_inertia", "inertia")],
            F.col("vector").alias("centroid"),
        )

    def assigned() -> DataFrame:
        return usable.select("id", "vector", nearest_centroid(F.col("vector"), centroids).alias("nearest"))

    for _ in range(rounds):
        centroids = _moved(assigned(), centroids, dims)
    spread = dict(assigned().groupBy("nearest.cluster").agg(F.sum("nearest.distance")).collect())

    def by_cluster(values: list[str]) -> Column:
        return F.expr(f"array({', '.join(values)})")[F.col("nearest.cluster")]

    return assigned().select(
        "id",
        F.col("nearest.cluster").alias("cluster"),
        F.col("nearest.distance").alias("distance"),
        by_cluster([f"{spread.get(number, 0)}L" for number in range(len(centroids))]).alias("cluster_inertia"),
        F.lit(sum(spread.values())).cast("long").alias("inertia"),
        by_cluster([f"array({', '.join(f'{x}L' for x in centroid)})" for centroid in centroids]).alias("centroid"),
    )
