"""Exact top-k search by inner product over integer vectors.

Vectors are packed into blocks in descending order of length. A first pass
over the longest vectors gives every query a score that its k-th best result
cannot fall below. Blocks whose longest vector cannot reach it with any query
of a query block are skipped (Cauchy-Schwarz). In the others the vectors are
rotated so that the first coordinates carry most of their length: the inner
product over these, plus the product of the remaining lengths, bounds the
score, and only vectors whose bound reaches the floor are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.common import stored

#: Vectors in a block, and queries in a query block.
BLOCK_VECTORS = 8192
QUERY_VECTORS = 1024
#: Relative slack of all bounds, far above the rounding errors of double arithmetic.
SLACK = 1e-9

BLOCK_SCHEMA = "longest double, ids binary, vectors binary"


def quantized(vector: Column, scale: float) -> Column:
    """floor(``scale`` * x) of each component as integers; NULL for vectors with a NULL or non-finite component."""
    unusable = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~unusable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(data: bytes, dims: int) -> np.ndarray:
    return np.frombuffer(data, "<i8").reshape(-1, dims)


def _pack(rows: DataFrame, dims: int, size: int) -> DataFrame:
    """Blocks of ``size`` vectors in the order in which the partitions hold them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, lengths = [], [], []

        def block() -> pa.RecordBatch:
            data = np.concatenate(vectors).tobytes()
            row = {"longest": max(lengths), "ids": np.array(ids, "<i8").tobytes(), "vectors": data}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for name, length, vector in zip(*(batch.column(i) for i in range(3))):
                ids.append(name.as_py())
                lengths.append(length.as_py())
                values = vector.values.to_numpy()
                vectors.append(np.pad(values, (0, dims - len(values))).astype("<i8"))
                if len(ids) == size:
                    yield block()
                    ids, vectors, lengths = [], [], []
        if ids:
            yield block()

    return rows.select("id", "length", "vector").mapInArrow(pack, BLOCK_SCHEMA)


def _rotation(vectors: DataFrame, dims: int) -> np.ndarray:
    """Right singular vectors of the matrix of all vectors, strongest first."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            for data in batch.column(0):
                part = _matrix(data.as_py(), dims).astype(float)
                total += part.T @ part
        yield pa.record_batch({"cell": np.arange(dims * dims), "value": total.ravel()})

    gram = np.zeros(dims * dims)
    # One row for each pair of dimensions.
    for cell, value in vectors.select("vectors").mapInArrow(products, "cell long, value double").groupBy("cell").sum("value").collect():
        gram[cell] = value
    return np.linalg.eigh(gram.reshape(dims, dims))[1][:, ::-1].copy()


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        floor = np.partition(scores, len(scores) - k)[len(scores) - k]
        among = np.flatnonzero(scores >= floor)
        return among[np.lexsort((ids[among], -scores[among]))[:k]]
    return np.lexsort((ids, -scores))


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: float = 256.0,
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows with the highest inner product with each query row.

    Components are scaled and rounded down to integers first, so scores are
    exact; they must fit 64 bits. A query is not its own result, nor are other
    rows with its id; ties go to the smaller id. Rows with a NULL id, a NULL
    vector, or a NULL or non-finite component take no part. Of repeated rows
    each is a candidate, and the query is answered once, for the smallest of
    its vectors if they differ. Shorter vectors are
    filled up with zeros.
    """
    usable = vectors.select(
        F.col(id_col).cast("long").alias("id"), is_query.alias("is_query"), quantized(F.col(vector_col), scale).alias("vector")
    ).where(F.col("id").isNotNull() & F.col("vector").isNotNull())
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = stored(usable.withColumn("length", F.sqrt(squares)), "vectors")
    result = "query_id long, id long, score long"
    dims = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    ordered = rows.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length"), "id")
    blocks = stored(_pack(ordered, dims, BLOCK_VECTORS), "vector-blocks")
    rotation = _rotation(blocks, dims)
    head = max(1, dims // 4)

    longest = blocks.orderBy(F.desc("longest")).limit(1).collect()
    seed_ids = np.frombuffer(longest[0].ids, "<i8") if longest else np.empty(0, np.int64)
    seeds = _matrix(longest[0].vectors, dims) if longest else np.empty((0, dims), np.int64)

    def with_floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query's k-th best score among the longest vectors, and the length that a better one needs."""
        for batch in batches:
            for row in batch.to_pylist():
                queries, ids = _matrix(row["vectors"], dims), np.frombuffer(row["ids"], "<i8")
                floors = np.full(len(ids), -np.inf)
                for i, query in enumerate(queries):
                    scores = (seeds @ query)[seed_ids != ids[i]]
                    if len(scores) >= k:
                        floors[i] = np.partition(scores, len(scores) - k)[len(scores) - k]
                lengths = np.linalg.norm(queries.astype(float), axis=1)
                needed = np.where(floors > 0, floors / np.maximum(lengths, 1e-300), 0.0).min()
                yield pa.RecordBatch.from_pylist(
                    [{"needed": needed * (1 - SLACK), "queries": row["vectors"], "query_ids": row["ids"], "floors": floors.tobytes()}]
                )

    smallest = F.min(F.struct("vector", "length")).alias("smallest")
    asked = _pack(rows.where("is_query").groupBy("id").agg(smallest).select("id", "smallest.*"), dims, QUERY_VECTORS)
    query_blocks = stored(
        asked.mapInArrow(with_floors, "needed double, queries binary, query_ids binary, floors binary"), "queries"
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids, query_ids = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["query_ids"], "<i8")
                candidates, queries = _matrix(row["vectors"], dims), _matrix(row["queries"], dims)
                turned, asked = candidates @ rotation, queries @ rotation
                rest = np.linalg.norm(turned[:, head:], axis=1)
                asked_rest = np.linalg.norm(asked[:, head:], axis=1)
                slack = SLACK * (1 + np.linalg.norm(turned, axis=1).max() * np.linalg.norm(asked, axis=1))
                floors = np.frombuffer(row["floors"]) - slack
                found = []
                for q, query in enumerate(queries):
                    bound = turned[:, :head] @ asked[q, :head] + rest * asked_rest[q]
                    near = np.flatnonzero((bound >= floors[q]) & (ids != query_ids[q]))
                    scores = candidates[near] @ query
                    best = _best(ids[near], scores, k)
                    found.append((np.full(len(best), query_ids[q]), ids[near][best], scores[best]))
                yield pa.record_batch(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*found)))))

    # Each query block meets every candidate block once, in the bucket that its ids fall into.
    buckets = max(1, query_blocks.count())
    pairs = (
        blocks.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
        .join(query_blocks.withColumn("bucket", F.pmod(F.xxhash64("query_ids"), F.lit(buckets)).cast("int")), "bucket")
        .where(F.col("longest") >= F.col("needed"))
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        pairs.repartition(F.xxhash64("ids", "query_ids"))
        .mapInArrow(score, result)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
