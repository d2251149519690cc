"""Distributed ranks equal SQL rank() computed by brute force, ties and NULLs included."""

from __future__ import annotations

from decimal import Decimal

from larder.operators.ranking import min_rank, min_ranks


def brute_rank(values, descending=False):
    present = [v for v in values if v is not None]
    if descending:
        return [None if v is None else 1 + sum(1 for w in present if w > v) for v in values]
    return [None if v is None else 1 + sum(1 for w in present if w < v) for v in values]


ROWS = [
    (1, 5, Decimal("10.00")), (2, 3, Decimal("10.00")), (3, 5, None), (4, None, Decimal("-2.50")),
    (5, 1, Decimal("7.25")), (6, 5, Decimal("10.00")), (7, 9, Decimal("0.00")), (8, 3, Decimal("99.99")),
] + [(100 + i, i % 7, Decimal(i % 11)) for i in range(60)]


def test_min_rank_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, "id bigint, a int, b decimal(38,2)")
    for column, descending in (("a", False), ("a", True), ("b", False)):
        got = {r.id: r.r for r in min_rank(df, column, "r", descending=descending, ranges=4).collect()}
        index = {"a": 1, "b": 2}[column]
        expected = brute_rank([row[index] for row in ROWS], descending)
        assert [got[row[0]] for row in ROWS] == expected, (column, descending)


def test_min_ranks_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, "id bigint, a int, b decimal(38,2)")
    ranks = min_ranks(df, "id", {"ra": ("a", True), "rb": ("b", False)}, ranges=3)
    got = {r.id: (r.ra, r.rb) for r in ranks.collect()}
    expected_a = brute_rank([row[1] for row in ROWS], descending=True)
    expected_b = brute_rank([row[2] for row in ROWS])
    assert [got[row[0]] for row in ROWS] == list(zip(expected_a, expected_b))
