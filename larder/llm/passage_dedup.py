"""Removal of passages that an earlier document already holds, by prefix-partitioned suffix trees.

A suffix here is a document's text from one word on, cut off after ``length``
words: a suffix tree of that depth. Its deepest inner nodes are the sequences of
``length`` words that start in several places; below each hang its occurrences.

1. Suffixes that decide nothing are left out. Every sequence of ``length`` words
   is represented by one short word string in it, its seed, chosen by hash, so
   equal sequences have equal seeds. Neighbouring suffixes with one seed form a
   run. Runs whose seed occurs only once cannot repeat; runs whose whole text an
   earlier document holds repeat for certain. Only the others go on, and only
   from the first document with each run.
2. Range partitioning deals the other suffixes out by prefix. It takes the
   prefixes as long as they must be for groups of about equal size.
3. Each group is sorted, which puts the leaves of a node side by side, and read
   once from front to back. A node keeps only its smallest document id, so it
   may have any number of leaves, and a very large one may span several groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import exact_digest, stored
from larder.llm.rolling import RollingHash
from larder.llm.suffix_dedup import covered, sliding_minimum

#: Stands for a missing document id: later than all others.
NO_ID = (1 << 63) - 1
#: What a row of the walk through a group says.
REPEATED, OPEN, LAST = 0, 1, 2

RUNS = "rank long, version int, seed long, span long, first int, last int"
SUFFIXES = "suffix binary, rank long, version int, start int"
WALKED = "kind int, suffix binary, rank long, version int, start int"
RESULT = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


class WordText:
    """A text as its words joined by single blanks, with the place of each word."""

    def __init__(self, text: bytes) -> None:
        self.words = text.split()
        self.data = b" ".join(self.words)
        blanks = np.flatnonzero(np.frombuffer(self.data, np.uint8) == 32)
        self.starts = np.concatenate([[0], blanks + 1])[: len(self.words)]
        self.ends = np.concatenate([blanks, [len(self.data)]])[: len(self.words)]

    def seeds(self, length: int) -> np.ndarray:
        """For each sequence of ``length`` words the lowest hash of the short word strings in it."""
        if len(self.words) < length:
            return np.empty(0, np.int64)
        short = (length + 1) // 2
        starts = self.starts[: len(self.starts) - short + 1]
        hashes = RollingHash(self.data).at(starts, self.ends[short - 1 :] - starts)
        return sliding_minimum(hashes, length - short + 1).view(np.int64)

    def runs(self, length: int) -> dict[str, np.ndarray]:
        """Stretches of suffixes with one seed: its hash, that of the run's text, first and last word at which they start."""
        seeds = self.seeds(length)
        first = np.flatnonzero(np.concatenate([[True], np.diff(seeds) != 0])[: len(seeds)])
        last = np.append(first[1:], len(seeds))[: len(first)] - 1
        start, end = self.starts[first], self.ends[last + length - 1]
        span = RollingHash(self.data, seed=1).at(start, end - start)
        return {"seed": seeds[first], "span": span.view(np.int64), "first": first.astype("i4"), "last": last.astype("i4")}


def _seeds(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The different seeds of every text."""
    for batch in batches:
        found = [np.unique(WordText(text.as_py()).seeds(length)) for text in batch.column("text")]
        yield pa.record_batch({"seed": np.concatenate([np.empty(0, np.int64), *found])})


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The runs of every text."""
    names = ["seed", "span", "first", "last"]
    for batch in batches:
        found = [WordText(text.as_py()).runs(length) for text in batch.column("text")]
        owner = np.repeat(np.arange(len(found)), [len(runs["seed"]) for runs in found])
        if len(owner):
            owned = {name: batch.column(name).take(pa.array(owner)) for name in ("rank", "version")}
            yield pa.record_batch(owned | {name: np.concatenate([runs[name] for runs in found]) for name in names})


def _stretches(runs: pa.Scalar, version: pa.Scalar) -> np.ndarray:
    """First suffix, and the one after the last, of the runs that belong to this version of a document."""
    if not runs.is_valid:
        return np.empty((0, 2), np.int64)
    own = runs.values.field("version").to_numpy() == version.as_py()
    return np.stack([runs.values.field(name).to_numpy()[own] for name in ("first", "last")], axis=1) + [0, 1]


def _suffixes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The suffixes that start in the runs of every text."""
    for batch in batches:
        for rank, version, text, runs in zip(*(batch.column(name) for name in ("rank", "version", "text", "runs"))):
            words = WordText(text.as_py())
            starts = np.flatnonzero(covered(len(words.words), _stretches(runs, version)))
            bounds = zip(words.starts[starts].tolist(), words.ends[starts + length - 1].tolist())
            yield pa.record_batch(
                {
                    "suffix": pa.array([words.data[a:b] for a, b in bounds], pa.binary()),
                    "rank": np.full(len(starts), rank.as_py()),
                    "version": np.full(len(starts), version.as_py(), np.int32),
                    "start": starts.astype(np.int32),
                }
            )


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads the sorted suffixes of a group and returns those that start in an earlier document, too.

    The group's first node may have begun in the group before, its last may go
    on in the next one. So the last node is returned with its smallest id, and
    the leaves of the first node that hold its smallest id stay open.
    """

    def rows(kind: int, part: pa.RecordBatch, with_suffix: bool) -> pa.RecordBatch:
        suffix = part.column("suffix") if with_suffix else pa.nulls(part.num_rows, pa.binary())
        kinds = np.full(part.num_rows, kind, np.int32)
        return pa.record_batch([pa.array(kinds), suffix, *part.columns[1:]], ["kind", "suffix", "rank", "version", "start"])

    node, lowest, in_first = None, 0, True
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        suffix, rank = batch.column("suffix"), batch.column("rank").to_numpy()
        new = np.empty(batch.num_rows, bool)
        new[0] = suffix[0].as_py() != node
        new[1:] = pc.not_equal(suffix[1:], suffix[:-1]).to_numpy(zero_copy_only=False)
        if node is None:
            new[0], lowest = False, rank[0]
        at = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
        smallest = np.where(at < 0, lowest, rank[at])
        yield rows(REPEATED, batch.filter(pa.array(rank > smallest)), False)
        if in_first:
            yield rows(OPEN, batch.filter(pa.array((at < 0) & (rank == smallest))), True)
            in_first = not new.any()
        node, lowest = suffix[-1].as_py(), smallest[-1]
        last = batch.slice(batch.num_rows - 1).set_column(1, "rank", pa.array([lowest], pa.int64()))
    if last is not None:
        yield rows(LAST, last, True)


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Every text without its repeated passages."""
    names = ("rank", "version", "is_first", "text", "runs")
    for batch in batches:
        rows = []
        for rank, version, is_first, text, runs in zip(*(batch.column(name) for name in names)):
            words = text.as_py().split()
            if is_first.as_py():
                gone = covered(len(words), _stretches(runs, version) + [0, length - 1])
            else:
                gone = np.full(len(words), len(words) >= length)
            kept = b" ".join(compress(words, ~gone)).decode()
            rows.append((None if rank.as_py() == NO_ID else rank.as_py(), len(words), int(gone.sum()), kept))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), RESULT.types)], schema=RESULT)


def remove_known_passages(docs: DataFrame, length: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_removed, kept) of every row of ``docs``.

    Words stand between ASCII white space and are compared as they are. A word
    is removed if a sequence of ``length`` words that covers it also starts in
    a document with a smaller id; sequences are judged on the texts as given
    and never cross documents. ``kept`` joins the other words by single blanks.

    NULL texts have no words. Texts of fewer than ``length`` words stay whole.
    Rows without an id count as one document after all others, and so do rows
    that share an id: they never remove passages from one another.
    """
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("rank"),
        # Tells apart the texts of rows that share an id.
        F.hash(text_col).alias("version"),
        exact_digest(F.col(text_col)).alias("digest"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    # What is stored on the way lets Spark drop the shuffles behind it, and split keys with very many rows in the joins.
    seeds = texts.select("text").mapInArrow(lambda batches: _seeds(batches, length), "seed long")
    again = stored(seeds.groupBy("seed").count().where(F.col("count") > 1).select("seed"), "repeated-seeds")
    runs = texts.select("rank", "version", "text").mapInArrow(lambda batches: _runs(batches, length), RUNS)
    runs = stored(runs.join(again, "seed"), "repeated-runs")
    spans = stored(runs.groupBy("seed", "span").agg(F.min("rank").alias("smallest")), "run-texts")
    several = stored(spans.groupBy("seed").count().select("seed", (F.col("count") > 1).alias("open")), "seeds")
    place = ["rank", "version", "first", "last"]
    known = F.col("smallest") < F.col("rank")
    judged = runs.join(spans.join(several, "seed"), ["seed", "span"]).where(known | F.col("open"))
    judged = stored(judged.select(*place, known.alias("known")), "judged-runs")
    # A text that an earlier document holds as a whole needs no closer look.
    firsts = stored(texts.groupBy("digest").agg(F.min("rank").alias("rank")), "first-texts")
    firsts = firsts.groupBy("rank").agg(F.collect_list("digest").alias("digests"))

    def with_runs(runs: DataFrame) -> DataFrame:
        """Every text with its runs among these, and whether it is the first document with this text."""
        by_rank = runs.groupBy("rank").agg(F.collect_list(F.struct("version", "first", "last")).alias("runs"))
        joined = texts.join(firsts.join(by_rank, "rank", "left"), "rank", "left")
        is_first = F.coalesce(F.array_contains("digests", F.col("digest")), F.lit(False))
        return joined.select("rank", "version", is_first.alias("is_first"), "text", "runs")

    suffixes = (
        with_runs(judged.where(~F.col("known")))
        .where(F.col("is_first") & F.col("runs").isNotNull())
        .mapInArrow(lambda batches: _suffixes(batches, length), SUFFIXES)
    )
    groups = suffixes.repartitionByRange("suffix", "rank").sortWithinPartitions("suffix", "rank")
    walked = stored(groups.mapInArrow(_walk, WALKED), "repeated-passages")
    ends = walked.where(F.col("kind") == LAST).groupBy("suffix").agg(F.min("rank").alias("smallest"))
    opened = walked.where(F.col("kind") == OPEN).join(ends, "suffix").where(F.col("smallest") < F.col("rank"))
    single = ["rank", "version", F.col("start").alias("first"), F.col("start").alias("last")]
    repeated = judged.where("known").select(place).unionByName(
        walked.where(F.col("kind") == REPEATED).select(single).unionByName(opened.select(single))
    )
    return with_runs(repeated).mapInArrow(
        lambda batches: _cut(batches, length), "id long, n_words long, n_removed long, kept string"
    )
