"""Toxicity by nearest labelled examples.

Training reads a bounded sample of labelled documents. Words and word stems
that are clearly tied to one label become the terms; their
document frequencies are counted over the whole corpus. The labelled examples
form an inverted index of TF-IDF weights, cut into blocks that know the
highest weight of each term. A document is compared with blocks in the order
of the best cosine they could hold, until none can beat the k nearest found,
so the neighbours are exact. Their votes, weighted by cosine and joined with
the share of toxic documents as a prior, give the score; the neighbours
themselves are the evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.common import stored

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that serve as stems, so that inflected forms share a term.
STEM_CHARS = (4, 5, 6)
#: Labelled documents that training reads at most, taken by a hash of their id.
TRAINING_ROWS = 40_000
#: Terms kept at most, by strength.
MOST_TERMS = 20_000
#: Chi-square of a term's 2x2 table with the label from which chance is ruled out.
LEAST_CHI_SQUARE = 24.0
#: Chi-square grows with the sample, and would admit ever weaker terms. Those in more than this share of the examples
#: make scoring slow and tell little, so they are left out if both limits below call them weak. Rare terms stay.
COMMON_SHARE = 0.01
#: Squared correlation with the label (chi-square by sample size) below which a common term may be weak.
LEAST_CORRELATION = 0.006
#: Ratio of a term's shares in toxic and clean examples, the larger by the smaller, below which it may be weak.
LEAST_RATIO = 2.0
BLOCK_EXAMPLES = 64
#: Weight of the prior among the votes, in units of a neighbour with cosine 1.
PRIOR_WEIGHT = 0.25
#: Terms that a task counts before it passes the counts on; bounds its memory, not the result.
COUNTED_AT_ONCE = 100_000
#: Blocks that are scored first, to find a cosine that the others must reach.
FIRST_BLOCKS = 4


class Judgement(NamedTuple):
    score: float
    neighbours: list[int]
    cosines: list[float]


def terms_of(text: str) -> set[str]:
    """Different words of ``text`` and their stems (marked ``*``)."""
    words = set(WORD.findall(text.lower()))
    return words.union(*({word[:size] + "*" for word in words if len(word) > size} for size in STEM_CHARS))


def in_word(char: str) -> bool:
    """Whether ``char`` is one that :data:`WORD` takes."""
    return char.isalnum() and not char.isdecimal()


class KnownTerms:
    """Finds the terms among ``kept`` in texts, by one automaton over all of them."""

    def __init__(self, kept: frozenset[str]) -> None:
        self.kept = kept
        self.automaton = ahocorasick.Automaton()
        for letters in {term.removesuffix("*") for term in kept}:
            self.automaton.add_word(letters, (len(letters), letters, letters + "*"))
        self.automaton.make_automaton()

    def __reduce__(self):
        return KnownTerms, (self.kept,)

    def count(self, text: str) -> dict[str, int]:
        """Numbers of occurrences of the kept terms in ``text``."""
        counts: dict[str, int] = {}
        if not self.kept:
            return counts
        text = f" {text.lower()} "
        for end, (size, word, stem) in self.automaton.iter(text):
            before = text[end - size]
            if before.isalpha() or in_word(before):  # most hits lie inside a word, which the first test tells fast
                continue
            term = stem if in_word(text[end + 1]) else word
            if term in self.kept:
                counts[term] = counts.get(term, 0) + 1
        return counts


def ranges(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges, one range after the other, and the range that each comes from."""
    sizes = ends - begins
    source = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(source)) + (begins - (np.cumsum(sizes) - sizes))[source], source


class ExampleIndex:
    """Inverted index of labelled examples with block maxima."""

    def __init__(self, idf: dict[str, float], prior: float, examples: Iterable[tuple[int, int, dict[str, int]]], k: int) -> None:
        self.k, self.prior = k, prior
        self.term = {term: i for i, term in enumerate(sorted(idf))}
        self.idf = np.array([idf[term] for term in sorted(idf)])
        self.known = KnownTerms(frozenset(idf))
        # Arrays from the start: as Python numbers, the postings would take many times their memory.
        found = [(number, label, *self.weigh(counts)) for number, label, counts in examples if counts]
        # Examples with the same heaviest term share blocks, so that few blocks can hold a near one.
        found.sort(key=lambda example: (example[2][example[3].argmax()], example[0], example[1]))
        self.ids = np.array([example[0] for example in found], np.int64)
        self.labels = np.array([example[1] for example in found], float)
        self.blocks = -(-len(found) // BLOCK_EXAMPLES)
        terms = np.concatenate([np.empty(0, np.int64), *(example[2] for example in found)])
        weights = np.concatenate([np.empty(0), *(example[3] for example in found)])
        places = np.repeat(np.arange(len(found)), [len(example[2]) for example in found])
        order = np.lexsort((places, terms))
        terms, places, weights = terms[order], places[order], weights[order]
        self.places, self.weights = places, weights
        blocks = places // BLOCK_EXAMPLES
        first = np.flatnonzero((np.diff(terms, prepend=-1) != 0) | (np.diff(blocks, prepend=-1) != 0))
        #: A run is the entries of one term in one block: its block, its highest weight, and where it begins.
        self.run_blocks = blocks[first]
        self.run_highest = np.maximum.reduceat(weights, first) if len(first) else weights
        self.run_begins = np.append(first, len(terms))
        self.term_begins = np.searchsorted(terms[first], np.arange(len(self.term) + 1))

    def weigh(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """(terms, weights) of unit length."""
        terms = np.array([self.term[term] for term in counts], np.int64)
        weights = (1 + np.log(np.array(list(counts.values()), float))) * self.idf[terms]
        return terms, weights / np.linalg.norm(weights)

    def nearest(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(places, cosines, labels) of the k examples with the highest cosine above 0.

        Where more examples than fit are equally near, the places left go to
        the smaller ids, but vote with the mean label of all of them.
        """
        terms, weights = self.weigh(counts)
        runs, of_term = ranges(self.term_begins[terms], self.term_begins[terms + 1])
        factors, blocks = weights[of_term], self.run_blocks[runs]
        bounds = np.bincount(blocks, factors * self.run_highest[runs], self.blocks)
        chosen = np.zeros(self.blocks, bool)
        chosen[np.argsort(-bounds, kind="stable")[:FIRST_BLOCKS]] = True
        best = self._best(runs[chosen[blocks]], factors[chosen[blocks]])
        cosines = best[1]
        # A little slack, as the bound and the cosine are rounded differently.
        floor = cosines[-1] * (1 - 1e-9) if len(cosines) == self.k else 0.0
        needed = (bounds > 0) & (bounds >= floor)
        if not (needed & ~chosen).any():
            return best
        return self._best(runs[needed[blocks]], factors[needed[blocks]])

    def _best(self, runs: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(places, cosines, labels) of the k best examples in the ``runs``, whose weights count ``factors`` times."""
        entries, of_run = ranges(self.run_begins[runs], self.run_begins[runs + 1])
        # Only the blocks of the runs have a slot for each of their examples.
        present = np.flatnonzero(np.bincount(self.run_blocks[runs], minlength=self.blocks))
        slot = np.zeros(self.blocks, np.int64)
        slot[present] = np.arange(len(present)) * BLOCK_EXAMPLES
        slots = slot[self.run_blocks[runs]][of_run] + self.places[entries] % BLOCK_EXAMPLES
        scores = np.bincount(slots, factors[of_run] * self.weights[entries])
        filled = np.flatnonzero(scores)
        found = present[filled // BLOCK_EXAMPLES] * BLOCK_EXAMPLES + filled % BLOCK_EXAMPLES
        cosines = scores[filled]
        rounded, labels = cosines.round(12), self.labels[found]
        if len(found) > self.k:  # ties with the last rank stay in until the sort
            last = np.partition(rounded, -self.k)[-self.k]
            near = rounded >= last
            found, cosines, rounded, labels = found[near], cosines[near], rounded[near], labels[near]
            labels[rounded == last] = labels[rounded == last].mean()
        best = np.lexsort((self.labels[found], self.ids[found], -rounded))[: self.k]
        return found[best], cosines[best], labels[best]

    def judge(self, text: str) -> Judgement:
        """Score and evidence of one text; the prior alone if it shares no term with an example."""
        counts = self.known.count(text)
        if not counts or not len(self.ids):
            return Judgement(self.prior, [], [])
        places, cosines, labels = self.nearest(counts)
        votes = PRIOR_WEIGHT * self.prior + float(cosines @ labels)
        return Judgement(
            min(1.0, votes / (PRIOR_WEIGHT + float(cosines.sum()))), self.ids[places].tolist(), cosines.tolist()
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    k: int = 15,
    training_rows: int = TRAINING_ROWS,
) -> ExampleIndex:
    """An index of at most ``training_rows`` labelled documents.

    Labels other than 0 and 1, labels without a document, and NULL ids are
    ignored; of contradictory labels the higher counts. Without any usable
    label every text scores 0.
    """
    spark = docs.sparkSession
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .where(F.col("id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(training_rows)
    )
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    # The labels are few by their limit, so they are broadcast and the texts stay where they are.
    examples = stored(
        docs.select(F.col(id_col).alias("id"), text).join(F.broadcast(chosen), "id").select("id", "label", "text"),
        "labelled",
    )
    totals = dict(examples.groupBy("label").count().collect())
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    prior = toxic / (toxic + clean) if toxic else 0.0

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())

        def counted() -> pa.RecordBatch:
            terms = list(seen[0].keys() | seen[1].keys())
            return pa.record_batch(
                {
                    "term": pa.array(terms, pa.string()),
                    "clean": pa.array([seen[0][t] for t in terms], pa.int64()),
                    "toxic": pa.array([seen[1][t] for t in terms], pa.int64()),
                }
            )

        for batch in batches:
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text")):
                seen[label].update(terms_of(text.as_py()))
                if len(seen[0]) + len(seen[1]) > COUNTED_AT_ONCE:
                    yield counted()
                    seen = (Counter(), Counter())
        yield counted()

    a, b = F.col("toxic").cast("double"), F.col("clean").cast("double")
    missed, passed = F.lit(float(toxic)) - a, F.lit(float(clean)) - b
    chi_square = (
        (toxic + clean) * F.pow(a * passed - b * missed, F.lit(2.0))
        / F.greatest((a + b) * (missed + passed) * float(toxic) * float(clean), F.lit(1.0))
    )
    toxic_share, clean_share = a * float(clean), b * float(toxic)  # both times the same factor
    common_and_weak = (
        (a + b > COMMON_SHARE * (toxic + clean))
        & (F.col("strength") < LEAST_CORRELATION * (toxic + clean))
        & (F.greatest(toxic_share, clean_share) < LEAST_RATIO * F.least(toxic_share, clean_share))
    )
    strongest = (
        examples.select("label", "text")
        .mapInArrow(count_terms, "term string, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .withColumn("strength", chi_square)
        .where((F.col("strength") >= LEAST_CHI_SQUARE) & ~common_and_weak)
        .orderBy(F.desc("strength"), "term")
        .limit(MOST_TERMS)
    )
    kept = frozenset(row.term for row in strongest.collect())
    frequency = document_frequencies(docs.select(text), kept)
    n_docs = frequency.pop(None, 0)
    idf = {term: float(np.log((1 + n_docs) / (1 + frequency.get(term, 0))) + 1) for term in kept}

    def count_kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownTerms(kept)
        for batch in batches:
            counts = [known.count(x.as_py()) for x in batch.column("text")]
            yield pa.record_batch(
                {
                    "id": batch.column("id").cast(pa.int64()),
                    "label": batch.column("label"),
                    "terms": pa.array([list(c) for c in counts], pa.list_(pa.string())),
                    "counts": pa.array([list(c.values()) for c in counts], pa.list_(pa.int32())),
                }
            )

    rows = examples.mapInArrow(count_kept, "id long, label int, terms array<string>, counts array<int>")
    found = ((r.id, r.label, dict(zip(r.terms, r.counts))) for r in rows.where(F.size("terms") > 0).toLocalIterator())
    return ExampleIndex(idf, prior, found, k)


def document_frequencies(texts: DataFrame, terms: frozenset[str]) -> dict[str | None, int]:
    """Number of texts that hold each of ``terms``, and under None the number of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, known = Counter(), KnownTerms(terms)
        for batch in batches:
            seen[None] += batch.num_rows
            for text in batch.column(0):
                seen.update(known.count(text.as_py()).keys())
        yield pa.record_batch({"term": pa.array(list(seen), pa.string()), "n": pa.array(list(seen.values()), pa.int64())})

    # At most one row for each term.
    return dict(texts.mapInArrow(count, "term string, n long").groupBy("term").sum("n").collect())


def toxicity(text: Column, index: ExampleIndex) -> Column:
    """(score, neighbours, cosines) of ``text``; NULL and empty texts have the prior as their score."""
    @F.arrow_udf("struct<score: double, neighbours: array<long>, cosines: array<double>>")
    def judge(texts: pa.Array) -> pa.Array:
        judged = [index.judge(x.as_py()) for x in texts]
        return pa.StructArray.from_arrays(
            [
                pa.array([j.score for j in judged], pa.float64()),
                pa.array([j.neighbours for j in judged], pa.list_(pa.int64())),
                pa.array([j.cosines for j in judged], pa.list_(pa.float64())),
            ],
            ["score", "neighbours", "cosines"],
        )

    return judge(F.coalesce(text, F.lit("")))
