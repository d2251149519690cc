"""Passage dedup, the filter audit and vector clustering against brute force, with odd rows among the input.

All texts and vectors are made up for the test.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from larder.llm.centroid_clusters import cluster_vectors
from larder.llm.filter_audit import audit_filters, judge_documents, shapley_weights
from larder.llm.passage_dedup import remove_known_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = [a + b for a in ("ba", "ko", "mi", "tu", "sel", "ran") for b in ("den", "lo", "pik", "ster", "a", "é")]
SCHEMA = "doc_id long, text string, source string, start int, rank string"


def prose(seed: int, n: int, separator: str = " ") -> str:
    return separator.join(random.Random(seed).choices(VOCABULARY, k=n))


PASSAGE = prose(50, 20)
ROWS = [
    (3, f"{prose(1, 30)} {PASSAGE}", "a"),
    (1, f"{PASSAGE}\n{prose(2, 25)}\t{PASSAGE}", "a"),
    (7, f"{prose(3, 12)}  {prose(50, 20, chr(11))} {prose(4, 5)}", "b"),
    (8, prose(5, 40), "b"),
    (9, prose(5, 40), None),
    (9, prose(5, 40), None),
    (9, prose(6, 40), ""),
    (2, prose(6, 39), "a"),
    (10, None, "a"),
    (11, "", "b"),
    (12, " \n\t ", "b"),
    (13, "one TWO & three", "b"),
    (14, "one TWO & three", "b"),
    (None, f"x {PASSAGE}", "a"),
    (None, PASSAGE, "a"),
    (15, "la " * 400, "a"),
    (16, f"{'la ' * 30}{prose(7, 4000)} {PASSAGE}", "c"),
    (17, prose(7, 5000), "c"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns named like helper columns ride along."""
    return spark.createDataFrame([(*row, 1, "x") for row in ROWS], SCHEMA)


def expected_passages(rows: list[tuple], length: int) -> list[tuple]:
    smallest: dict[tuple, float] = {}
    texts = [(math.inf if row[0] is None else row[0], row[0], WORD.findall(row[1] or "")) for row in rows]
    for rank, _, words in texts:
        for i in range(len(words) - length + 1):
            key = tuple(words[i : i + length])
            smallest[key] = min(rank, smallest.get(key, math.inf))
    found = []
    for rank, name, words in texts:
        gone = set()
        for i in range(len(words) - length + 1):
            if smallest[tuple(words[i : i + length])] < rank:
                gone.update(range(i, i + length))
        found.append((name, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(found, key=str)


@pytest.mark.parametrize("length", [1, 2, 13])
def test_passages_match_brute_force(docs, length):
    found = sorted(map(tuple, remove_known_passages(docs, length=length).collect()), key=str)
    assert found == expected_passages(ROWS, length)


def test_a_passage_may_fill_several_groups(spark):
    """A line in most documents has far more occurrences than one group takes."""
    rows = [(i % 150, f"{prose(i, 15)} {PASSAGE} {prose(i + 9000, 3)}") for i in range(300)]
    coalescing = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalescing)
    spark.conf.set(coalescing, "false")
    try:
        found = remove_known_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        spark.conf.set(coalescing, before)
    assert sorted(map(tuple, found), key=str) == expected_passages(rows, 13)


def test_no_documents_no_passages(docs):
    assert remove_known_passages(docs.limit(0)).collect() == []


def test_shapley_factors_are_those_of_all_orders():
    players = 4
    expected = [[Fraction(0)] * 16 for _ in range(players)]
    for order in permutations(range(players)):
        mask = 0
        for player in order:
            expected[player][mask] -= Fraction(1, 24)
            mask |= 1 << player
            expected[player][mask] += Fraction(1, 24)
    assert [row[1:] for row in shapley_weights(players)] == [row[1:] for row in expected]


LABELS = [(3, 1, 0), (1, 0, 1), (8, 1, None), (9, 1, 1), (13, None, 1), (15, 1, 0), (99, 1, 1)]


def failed(row: tuple) -> set[str]:
    name, text = row[0], row[1] or ""
    words = WORD.findall(text)
    order = math.inf if name is None else name
    copies = [math.inf if r[0] is None else r[0] for r in ROWS if (r[1] or "") == text]
    rules = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": min(copies) < order,
    }
    return {letter for letter, fails in rules.items() if fails}


def test_filter_audit_matches_applying_every_order(spark, docs):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = audit_filters(judge_documents(docs, labels), "ABCDE").collect()
    judged = [(row[2] or "", failed(row), {(q, t) for i, q, t in LABELS if i == row[0]}) for row in ROWS]
    expected, removals = {}, {}
    for part in {p for p, _, _ in judged}:
        for order in permutations("ABCDE"):
            left = [(fails, label) for p, fails, label in judged if p == part]
            everything = left
            for step, own in enumerate(order, 1):
                gone = [x for x in left if own in x[0]]
                left = [x for x in left if own not in x[0]]
                removals[part, own] = removals.get((part, own), 0) + len(gone)
                expected[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    sum(own in fails for fails, _ in everything) - len(gone),
                    sum(fails == {own} for fails, _ in everything),
                    sum(any(q == 1 for q, _ in label) for _, label in gone),
                    sum(any(t == 1 for _, t in label) for _, label in gone),
                ]
    assert len(found) == len(expected) == 120 * 5 * 4
    for part, order, step, *counts in found:
        assert counts == [*expected[part, order, step], removals[part, order[step - 1]]]
    assert audit_filters(judge_documents(docs.limit(0), labels), "ABCDE").count() == 0


def expected_clusters(rows: list[tuple], k: int, rounds: int, dims: int) -> list[tuple]:
    usable = [
        (name, [math.floor(64 * x) for x in vector])
        for name, vector in rows
        if vector and len(vector) == dims and all(x is not None and math.isfinite(x) for x in vector)
    ]
    order = sorted((hashlib.sha256(f"1:{name}".encode()).hexdigest(), vector) for name, vector in usable)
    centroids = [vector for _, vector in order[:k]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, vector in usable:
            members.setdefault(nearest(vector)[1], []).append(vector)
        for i, vectors in members.items():
            centroids[i] = [sum(column) // len(vectors) for column in zip(*vectors)]
    found = [(name, *nearest(vector)) for name, vector in usable]
    return sorted(
        (name, cluster, distance, sum(d for _, d, c in found if c == cluster), sum(d for _, d, _ in found), centroids[cluster])
        for name, distance, cluster in found
    )


def test_clusters_match_plain_loops(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(i % 3, 0.7) for _ in range(4)]) for i in range(60)]
    rows += [(60, rows[0][1]), (61, None), (62, []), (63, [1.0] * 3), (64, [1.0, None, 1.0, 1.0])]
    rows += [(65, [1.0, math.nan, 0.0, 0.0]), (66, [math.inf, 0.0, 0.0, 0.0]), (5, rows[5][1]), (67, [0.0] * 4)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("cluster", F.lit("x"))
    as_stored = [(row.vec_id, row.embedding) for row in vectors.collect()]
    for k in (5, 100):
        found = sorted(map(tuple, cluster_vectors(vectors, k=k, rounds=3, dims=4).collect()))
        assert found == expected_clusters(as_stored, k, 3, 4)
    nothing = cluster_vectors(vectors.where("vec_id = 61"), dims=4)
    assert nothing.collect() == [] and nothing.columns == cluster_vectors(vectors, dims=4).columns
