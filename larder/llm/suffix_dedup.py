"""Removal of long byte strings that occur more than once in a corpus, by blockwise suffix sorting.

Sorting all suffixes compares long repeats again and again. The classic remedy
ranks a sample of positions that covers every pair of suffixes: two equal
strings always hold a sampled position at the same distance. Here the cover is
chosen by content (the lowest hash in every window), which keeps that promise
with one sampled position in some 70 bytes instead of one in 11.

All suffixes that lead to one sampled position form a run, and runs with the
same string at that position form a bucket. Buckets are settled on their own:

1. Buckets with one run hold no repeat and are dropped.
2. Long ties are resolved by rank: a run whose whole text occurs again repeats
   with all its suffixes.
3. The remaining runs, with one run for each text that step 2 found repeated,
   are sorted suffix by suffix, one bucket at a time.
4. Buckets with very many texts, as around a common line, are not gathered:
   their suffixes are dealt out one by one and counted by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import stored, text_digest
from larder.llm.rolling import RollingHash

#: Different texts of a bucket that are sorted together at most; the suffixes of larger buckets are counted one by one.
BUCKET_TEXTS = 20_000
#: Suffixes that a task passes on together.
SUFFIXES_AT_ONCE = 100_000
#: Bytes of small buckets that are sorted together.
SORTED_AT_ONCE = 1 << 21
#: Low bits of a sample's sort key that hold its position.
POSITION_BITS = 31


RESULT = pa.schema(
    [("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]
)


def covered(size: int, spans: list[tuple[int, int]] | np.ndarray) -> np.ndarray:
    """For each of ``size`` places whether one of ``spans`` holds it."""
    edges = np.array(spans, np.int64).reshape(-1, 2)
    depth = np.zeros(size + 1, np.int64)
    np.add.at(depth, edges[:, 0], 1)
    np.add.at(depth, edges[:, 1], -1)
    return np.cumsum(depth)[:-1] > 0


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def runs_of(data: bytes, length: int) -> dict[str, np.ndarray]:
    """Runs of suffixes with a common sample: its hash, the hash of the run's text, first and last start."""
    if len(data) < length:
        return {"anchor": np.empty(0, np.int64)}
    sample = max(1, length // 3)
    hashes = RollingHash(data)
    grams = hashes.all(sample)
    low = np.uint64((1 << POSITION_BITS) - 1)
    keys = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    position = (sliding_minimum(keys, length - sample + 1) & low).astype(np.int64)
    first = np.flatnonzero(np.diff(position, prepend=-1))
    last = np.append(first[1:], len(position)) - 1
    span = (hashes.sums[last + length] - hashes.sums[first]) * hashes.inverse[first] + (last - first).astype(np.uint64)
    return {
        "anchor": grams[position[first]].view(np.int64),
        "span": span.view(np.int64),
        "first": first.astype(np.int32),
        "last": last.astype(np.int32),
    }


def _runs(texts: DataFrame, length: int, columns: list[str]) -> DataFrame:
    """One row for every run of every text, with ``columns`` of (id, digest, anchor, span, first, last)."""
    kinds = {"id": "long", "digest": "long", "anchor": "long", "span": "long", "first": "int", "last": "int"}

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id_, digest, data in zip(*(batch.column(i) for i in range(3))):
                runs = runs_of(data.as_py(), length)
                n = len(runs["anchor"])
                if n:
                    runs |= {"id": pa.array([id_.as_py()], pa.int64()).take(pa.array(np.zeros(n, np.int32)))}
                    runs |= {"digest": np.full(n, digest.as_py())}
                    yield pa.record_batch({name: runs[name] for name in columns})

    return texts.mapInArrow(sample, ", ".join(f"{name} {kinds[name]}" for name in columns))


SINGLE = "anchor long, id long, digest long, first int, closed boolean, text binary"


def _run_texts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text of each run that is to be sorted."""
    names = ["anchor", "id", "digest", "first", "closed", "text"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary()]
    for batch in batches:
        for id_, digest, data, runs in zip(*(batch.column(i) for i in range(4))):
            id_, digest, data = id_.as_py(), digest.as_py(), data.as_py()
            rows = [
                (run["anchor"], id_, digest, run["first"], run["closed"], data[run["first"] : run["last"] + length])
                for run in runs.as_py()
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def _suffixes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Bucket, hash and place of every suffix of the runs."""
    owners, parts, held = [], [], 0

    def gathered() -> pa.RecordBatch:
        anchor, suffix, start = map(np.concatenate, zip(*parts))
        owner = pa.array(np.repeat(np.arange(len(parts)), [len(part[0]) for part in parts]))
        id_, digest = (pa.array(column, pa.int64()).take(owner) for column in zip(*owners))
        return pa.record_batch({"anchor": anchor, "suffix": suffix, "id": id_, "digest": digest, "first": start})

    for batch in batches:
        for id_, digest, data, runs in zip(*(batch.column(i) for i in range(4))):
            anchor, first, last = (runs.values.field(name).to_numpy() for name in ("anchor", "first", "last"))
            count = last - first + 1
            run = np.repeat(np.arange(len(count)), count)
            start = first[run] + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
            hashes = RollingHash(data.as_py()).at(start, length)
            owners.append((id_.as_py(), digest.as_py()))
            parts.append((anchor[run], hashes.view(np.int64), start.astype(np.int32)))
            held += len(run)
            if held >= SUFFIXES_AT_ONCE:
                yield gathered()
                owners, parts, held = [], [], 0
    if parts:
        yield gathered()


def _repeated_starts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Sorts the suffixes of whole buckets, which come one after another, and returns stretches of repeated ones."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        new = np.flatnonzero(np.diff(batch.column(0).to_numpy())) + 1
        same = held and held[-1].column(0)[-1] == batch.column(0)[0]
        starts = new if same else np.insert(new, 0, 0)
        at = 0
        for start in starts:
            if sum(part.nbytes for part in held) + (start - at) * 2 * length >= SORTED_AT_ONCE:
                yield from _sorted([*held, batch.slice(at, start - at)], length)
                held, at = [], start
        held.append(batch.slice(at))
    yield from _sorted(held, length)


def _sorted(parts: list[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    if not sum(part.num_rows for part in parts):
        return
    rows = pa.Table.from_batches(parts).combine_chunks()
    texts = rows["text"].to_pylist()
    sizes = np.array([len(text) for text in texts])
    count = sizes - length + 1
    run = np.repeat(np.arange(len(texts)), count)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    hashes = RollingHash(b"".join(texts)).at(np.repeat(np.cumsum(sizes) - sizes, count) + offset, length)
    # The bucket joins the key, so that only suffixes of one bucket can be equal.
    bucket = rows["anchor"].to_numpy()
    order = np.lexsort((hashes, bucket[run]))
    differs = (np.diff(hashes[order]) != 0) | (np.diff(bucket[run][order]) != 0)
    rank = np.empty(len(run), np.int64)
    rank[order] = np.concatenate([[0], np.cumsum(differs)])
    closed = rows["closed"].to_numpy()
    repeated = np.bincount(rank) > 1
    repeated[rank[closed[run]]] = True
    hit = np.flatnonzero(repeated[rank] & ~closed[run])
    if len(hit):
        new = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (np.diff(run[hit], prepend=-1) != 0))
        first, last = hit[new], hit[np.append(new[1:], len(hit)) - 1]
        owner = rows.take(pa.array(run[first]))
        start = owner["first"].to_numpy()
        yield pa.record_batch(
            {
                "id": owner["id"].combine_chunks(),
                "digest": owner["digest"].combine_chunks(),
                "first": (start + offset[first]).astype(np.int32),
                "last": (start + offset[last]).astype(np.int32),
            }
        )


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) of every row of ``docs``.

    A byte is removed if a string of ``length`` bytes that covers it also
    starts anywhere else, in the same text or another; ``kept`` holds the other
    bytes and ``n_spans`` counts the maximal removed stretches. Texts are
    judged as given, in UTF-8, and no string crosses texts. NULL texts are
    empty, texts shorter than ``length`` are kept whole, and repeated rows
    count as documents of their own.
    """
    content = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_digest(F.col(text_col)).alias("digest"), content.alias("text"))
    # Joins can split a key with very many rows only if both sides are stored, not summed up on the way.
    anchors = _runs(texts, length, ["anchor"]).groupBy("anchor").count()
    repeated = stored(anchors.where(F.col("count") > 1).select("anchor"), "repeated-anchors")
    columns = ["id", "digest", "anchor", "span", "first", "last"]
    runs = stored(_runs(texts, length, columns).join(repeated, "anchor"), "runs")

    place = F.struct("id", "digest", "first")
    ranked = stored(
        runs.groupBy("anchor", "span").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("place")), "run-texts"
    )
    buckets = stored(ranked.groupBy("anchor").agg(F.count(F.lit(1)).alias("texts")), "buckets")
    ranks = stored(ranked.join(buckets, "anchor"), "ranks")
    closed = F.col("copies") > 1
    judged = stored(
        runs.join(ranks, ["anchor", "span"])
        .withColumn("closed", closed)
        .withColumn("sorted", (F.col("texts") > 1) & (~closed | (F.col("place") == place)))
        .where(F.col("closed") | F.col("sorted"))
        .select("id", "digest", "anchor", "first", "last", "closed", "sorted", "texts"),
        "judged-runs",
    )
    key = F.struct("id", "digest").alias("key")

    def with_texts(runs: DataFrame) -> DataFrame:
        wanted = runs.groupBy(key).agg(F.collect_set(F.struct("anchor", "first", "last", "closed")).alias("runs"))
        return texts.select(key, "text").join(wanted, "key").select("key.id", "key.digest", "text", "runs")

    crowded = F.col("texts") > BUCKET_TEXTS
    starts = judged.where("closed").select("id", "digest", "first", "last").unionByName(
        with_texts(judged.where(F.col("sorted") & ~crowded))
        .mapInArrow(lambda batches: _run_texts(batches, length), SINGLE)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(lambda batches: _repeated_starts(batches, length), "id long, digest long, first int, last int")
    )
    many = judged.where(F.col("sorted") & crowded)
    if not many.isEmpty():
        suffixes = stored(
            with_texts(many).mapInArrow(
                lambda batches: _suffixes(batches, length), "anchor long, suffix long, id long, digest long, first int"
            ),
            "suffixes",
        )
        counts = suffixes.groupBy("anchor", "suffix").count()
        again = stored(counts.where(F.col("count") > 1).select("anchor", "suffix"), "repeated-suffixes")
        starts = starts.unionByName(
            suffixes.join(again, ["anchor", "suffix"]).select("id", "digest", "first", F.col("first").alias("last"))
        )
    removed = starts.groupBy(key).agg(F.collect_set(F.struct("first", "last")).alias("starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in range(batch.num_rows):
                id_, data = (batch.column(i)[row].as_py() for i in range(2))
                spans = batch.column(2)[row].values
                if spans is not None:
                    spans = np.stack([spans.field("first").to_numpy(), spans.field("last").to_numpy() + length], axis=1)
                removed = covered(len(data), [] if spans is None else spans)
                kept = np.frombuffer(data, np.uint8)[~removed].tobytes() if removed.any() else data
                n_spans = int(np.count_nonzero(np.diff(removed, prepend=False) & removed))
                rows.append((id_, len(data), int(removed.sum()), n_spans, kept))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), RESULT.types)], schema=RESULT
                )

    return (
        texts.select(key, "text")
        .join(removed, "key", "left")
        .select("key.id", "text", "starts")
        .mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )
