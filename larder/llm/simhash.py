"""SimHash near-duplicates, linked through the anchors of a covering code.

A fingerprint is split into blocks, few enough that two fingerprints within
``max_bits`` differ by at most ``max_bits // blocks`` bits in one of them. Per
block the anchors are the codewords of a linear code with covering radius 1:
every block value has a codeword within one bit, its home anchor. A partner
whose block differs by d bits lies within 1 + d bits of that home, so each
fingerprint is replicated to all anchors within 1 + d bits and compared there
with the fingerprints at home. No pair within ``max_bits`` is missed.

Exact copies share a fingerprint and are compared once. Tasks report links as
stars around the smallest fingerprint, never as all pairs of a dense group,
and anchors with very many homes are dealt to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.common import free_name, stored, text_digest
from larder.llm.components import connected_components
from larder.session import ensure_checkpoint_dir

FINGERPRINT_BITS = 64
#: Seed of the shingle hash.
SHINGLE_SEED = 42
#: Homes of one anchor that one task compares with the anchor's replicas.
HOMES_PER_CELL = 20_000
#: Pairs compared at once in a task; bounds its memory, not the result.
PAIRS_AT_ONCE = 2_000_000
#: Rows of the table of crowded anchors up to which it is broadcast; beyond, it is joined by shuffle.
BROADCAST_ROWS = 1_000_000


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """SimHash of one text as a signed 64-bit number; 0 without words."""
    words = text.lower().split()  # on bytes: only A-Z are lowered, only ASCII white space splits
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), SHINGLE_SEED) for i in range(last)),
        dtype="<u8",
        count=last,
    )
    ones = np.zeros(FINGERPRINT_BITS, np.int64)
    for at in range(0, last, 65_536):
        part = hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """64-bit SimHash of ``text`` over its word shingles, repeats included.

    NULL and texts without words have fingerprint 0; a text with fewer words
    than a shingle is one shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint_of(x.as_py(), shingle_words) for x in texts), pa.int64())

    return simhash(F.coalesce(text, F.lit("")).cast("binary"))


class CoveringCode:
    """Linear code of radius 1 on ``bits`` bits; a word's syndrome says which bit leads to its codeword."""

    def __init__(self, bits: int, reach: int) -> None:
        self.checks = (bits + 1).bit_length() - 1
        syndromes = np.arange(bits) % ((1 << self.checks) - 1) + 1
        by_syndrome: list[list[int]] = [[] for _ in range(1 << self.checks)]
        for weight in range(reach + 1):
            for flipped in combinations(range(bits), weight):
                syndrome = int(np.bitwise_xor.reduce(syndromes[list(flipped)])) if flipped else 0
                by_syndrome[syndrome].append(sum(1 << bit for bit in flipped))
        #: Bit flips that lead from a word to each codeword in reach, nearest first, by syndrome.
        self.flips = [np.array(masks, np.uint64) for masks in by_syndrome]
        self.columns = [
            np.uint64(sum(1 << bit for bit in range(bits) if syndromes[bit] >> row & 1)) for row in range(self.checks)
        ]

    def syndrome(self, words: np.ndarray) -> np.ndarray:
        found = np.zeros(len(words), np.int64)
        for row, column in enumerate(self.columns):
            found |= (np.bitwise_count(words & column) & 1).astype(np.int64) << row
        return found


@lru_cache(maxsize=8)
def anchor_plan(max_bits: int) -> list[tuple[int, int, CoveringCode]]:
    """(first bit, bits, code) of each block."""
    blocks = max_bits // 2 + 1
    edges = [round(i * FINGERPRINT_BITS / blocks) for i in range(blocks + 1)]
    return [(a, b - a, CoveringCode(b - a, 1 + max_bits // blocks)) for a, b in zip(edges, edges[1:])]


def anchors_of(prints: np.ndarray, max_bits: int, home_only: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(anchor, row of ``prints``) arrays: each print's home anchors, or all anchors within reach."""
    plan = anchor_plan(max_bits)
    for block, (first, bits, code) in enumerate(plan):
        words = (prints.view(np.uint64) >> np.uint64(first)) & np.uint64((1 << bits) - 1)
        syndromes = code.syndrome(words)
        for syndrome, flips in enumerate(code.flips):
            rows = np.flatnonzero(syndromes == syndrome)
            flips = flips[:1] if home_only else flips
            codewords = (words[rows][:, None] ^ flips[None, :]).ravel()
            # Blocks have few enough bits that the codeword and the block number fit together.
            yield (codewords * np.uint64(len(plan)) + np.uint64(block)).view(np.int64), np.repeat(rows, len(flips))


def _labels(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each node to the smallest node it reaches through the pairs (a, b)."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def similar_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Edges (a, b) that connect all fingerprints of column ``fp`` within ``max_bits`` of each other.

    The edges have the same connected components as the graph of all such
    pairs, without listing the pairs. ``fp`` must be distinct and not NULL.
    """
    if not 0 <= max_bits <= 16:
        raise ValueError("max_bits must be between 0 and 16: beyond, blocks are too short to tell fingerprints apart")
    ensure_checkpoint_dir(prints.sparkSession)

    def at_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchors, _ in anchors_of(batch.column(0).to_numpy(), max_bits, home_only=True):
                yield pa.record_batch({"anchor": anchors})

    crowded = (
        prints.select("fp")
        .mapInArrow(at_home, "anchor long")
        .groupBy("anchor")
        .count()
        .where(F.col("count") > HOMES_PER_CELL)
        .select("anchor", F.ceil(F.col("count") / HOMES_PER_CELL).cast("int").alias("cells"))
        .checkpoint()
    )

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2_000):
                fps = batch.column(0).slice(at, 2_000).to_numpy()
                for home in (True, False):
                    for anchors, rows in anchors_of(fps, max_bits, home_only=home):
                        yield pa.record_batch(
                            {"anchor": anchors, "fp": fps[rows], "replica": np.full(len(rows), not home)}
                        )

    dealt = prints.select("fp").mapInArrow(replicate, "anchor long, fp long, replica boolean")
    n_crowded = crowded.count()
    if n_crowded:
        # A crowded anchor's homes are dealt to cells; its replicas visit every cell.
        small = F.broadcast(crowded) if n_crowded <= BROADCAST_ROWS else crowded
        own_cell = F.array(F.pmod(F.xxhash64("fp"), F.coalesce("cells", F.lit(1))).cast("int"))
        all_cells = F.sequence(F.lit(0), F.coalesce("cells", F.lit(1)) - 1)
        dealt = dealt.join(small, "anchor", "left").select(
            "anchor", "fp", "replica", F.explode(F.when(F.col("replica"), all_cells).otherwise(own_cell)).alias("cell")
        )
    else:
        dealt = dealt.withColumn("cell", F.lit(0))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by anchor and cell, homes first; the last cell's homes are kept for the next batch."""
        kept = None
        for batch in batches:
            anchor, cell = batch.column("anchor").to_numpy(), batch.column("cell").to_numpy()
            fps = batch.column("fp").to_numpy()
            replica = batch.column("replica").to_numpy(zero_copy_only=False)
            new = np.ones(len(fps), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (cell[1:] != cell[:-1])
            group = np.cumsum(new)
            if kept is not None and kept[0] == (anchor[0], cell[0]):
                homes = np.concatenate([kept[1], fps[~replica]])
                home_group = np.concatenate([np.ones(len(kept[1]), group.dtype), group[~replica]])
            else:
                homes, home_group = fps[~replica], group[~replica]
            kept = (anchor[-1], cell[-1]), homes[home_group == group[-1]]
            visitors, visited = fps[replica], group[replica]
            first = np.searchsorted(home_group, visited, "left")
            count = np.searchsorted(home_group, visited, "right") - first
            ends = np.cumsum(count)
            at = 0
            while at < len(visitors):
                done = ends[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
                part = count[at:to]
                offset = np.arange(part.sum()) - np.repeat(np.cumsum(part) - part, part)
                a, b = np.repeat(visitors[at:to], part), homes[np.repeat(first[at:to], part) + offset]
                near = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits) & (a != b)
                if near.any():
                    larger, smaller = _labels(a[near], b[near])
                    yield pa.record_batch({"a": larger, "b": smaller})
                at = to

    return (
        dealt.repartition("anchor", "cell")
        .sortWithinPartitions("anchor", "cell", "replica")
        .mapInArrow(compare, "a long, b long")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """(id, digest, fingerprint, component, root) of every row of ``docs``.

    Documents are linked when their fingerprints differ by at most
    ``max_bits`` bits; ``component`` is the smallest id reachable through
    links and ``root`` the smallest fingerprint of the group. NULL and wordless texts share fingerprint 0 and are linked like any
    other; rows with a NULL id are grouped, but name no component unless it
    has no other member. Repeated rows give repeated results, an empty table
    an empty one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col(text_col)
    marked = stored(
        docs.select(
            F.col(id_col).alias("id"), text_digest(text).alias("digest"), fingerprint(text, shingle_words).alias("fp")
        ),
        "fingerprints",
    )
    prints = marked.groupBy("fp").agg(F.min("id").alias("first_id")).checkpoint()
    linked = connected_components(similar_fingerprints(prints, max_bits))
    named = prints.join(linked.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("root")
    )
    roots = named.groupBy("root").agg(F.min("first_id").alias("component"))
    # Stored, so that the fingerprint of a very large group of copies can be split in the join.
    names = named.join(roots, "root").select("fp", "component", "root").checkpoint()
    return marked.join(names, "fp").select("id", "digest", F.col("fp").alias("fingerprint"), "component", "root")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Of several rows with that id, the one with the smallest text digest stays,
    and one of identical rows. All columns are kept.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    # A NULL id sorts after all others.
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "digest")
    key = free_name(docs, "row_key")
    kept = (
        groups.groupBy("root")
        .agg(F.min(order).alias("kept"))
        .select(F.struct(F.col("kept.id").alias("id"), F.col("kept.digest").alias("digest")).alias(key))
    )
    marked = docs.withColumn(key, F.struct(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")))
    # One shuffle serves both steps: they have the same key.
    return marked.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)
