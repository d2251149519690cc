"""Stored facts and histories survive a stop at any write; results worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest

from larder.plans.batches import BatchStore
from larder.plans.incremental import OrderFactMerge
from larder.plans.snapshots import ExtractHistory
from larder.plans.warehouse import Warehouse, new_run_id
from tests.test_arrival_in_steps import changes, lines, orders, totals


class Stopped(Exception):
    pass


def stop_after(monkeypatch, writes: int) -> None:
    """Let so many writes through, and stop the run right after the last of them."""
    append, left = BatchStore._append, [writes]

    def counted(self, *args):
        append(self, *args)
        left[0] -= 1
        if not left[0]:
            raise Stopped

    monkeypatch.setattr(BatchStore, "_append", counted)


def test_a_merge_stopped_after_any_write_goes_on_right(spark, monkeypatch):
    first = [(1, 7, 2, "1.50", 1), (2, 7, 1, "1.00", 1)]
    later = lines(spark, *first, (3, 7, 4, "1.50", 5), (1, 8, 1, "2.00", 5))
    feed = changes(spark, (1, 3, "completed", "upsert", 4, 5), (2, 2, "placed", "delete", 4, 5))
    expected = {1: (2, D("5.00")), 3: (1, D("6.00"))}
    for writes in (1, 2, 3):  # line totals, order versions, commit
        merge = OrderFactMerge(Warehouse.open(spark), f"stops_{new_run_id()[-8:]}")
        merge.initialize(orders(spark, (1, "completed"), (2, "completed")), lines(spark, *first))
        before = totals(merge.current())
        with monkeypatch.context() as patched, pytest.raises(Stopped):
            stop_after(patched, writes)
            merge.refresh(feed, later)
        assert totals(merge.current()) == (expected if writes == 3 else before)
        merge.refresh(feed, later)
        assert totals(merge.current()) == expected
        merge.compact()
        assert totals(merge.current()) == expected and not merge.refresh(feed, later)


def day(n: int) -> dt.date:
    return dt.date(2025, 1, n)


def things(spark) -> ExtractHistory:
    return ExtractHistory(BatchStore(Warehouse.open(spark), f"extracts_{new_run_id()[-8:]}", "things"), "id", ("name", "size"))


def test_history_closes_what_changed_or_vanished(spark, monkeypatch):
    def extract(*rows):
        return spark.createDataFrame(list(rows), "id long, name string, size int")

    history = things(spark)
    history.apply(extract((1, "a", None), (2, "b", 5)), day(1))
    second = extract((1, "a", None), (2, "B", 5), (3, None, None))
    for writes in (1, 2):  # steps, commit
        with monkeypatch.context() as patched, pytest.raises(Stopped):
            stop_after(patched, writes)
            history.apply(second, day(2))
    history.apply(second, day(2))
    with pytest.raises(ValueError, match="different extract"):
        history.apply(extract((1, "a", None)), day(2))
    history.apply(extract((1, "a", None), (3, None, None)), day(3))
    history.apply(extract((1, "a", None), (2, "B", 5)), day(4))
    with pytest.raises(ValueError, match="already holds"):
        history.apply(second, day(2))
    assert sorted(map(tuple, history.history().collect()), key=lambda r: (r[0], r[3])) == [
        (1, "a", None, day(1), None, True),
        (2, "b", 5, day(1), day(2), False),
        (2, "B", 5, day(2), day(3), False),
        (2, "B", 5, day(4), None, True),
        (3, None, None, day(2), day(4), False),
    ]


def test_an_extract_is_compared_with_one_read_of_the_stored_steps(spark, monkeypatch):
    plans, write = [], BatchStore.write

    def noted(self, df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(self, df, *args)

    monkeypatch.setattr(BatchStore, "write", noted)
    history = things(spark)
    for n, name in enumerate("abc", 1):
        history.apply(spark.createDataFrame([(1, name, n)], "id long, name string, size int"), day(n))
    assert [plan.count("things_steps") for plan in plans] == [0, 1, 1]


def test_history_of_repeated_and_missing_keys(spark):
    def extract(*rows):
        return spark.createDataFrame(list(rows), "id long, name string, size int")

    history = things(spark)
    history.apply(extract((None, "x", 1), (5, "a", 1), (5, "b", 2), (6, None, None), (7, "", 0)), day(1))
    history.apply(extract((None, "x", 1), (5, "a", 1), (5, "b", 2), (6, None, None)), day(2))
    history.apply(extract(), day(3))
    history.apply(extract((5, "a", 1), (7, "", 0)), day(4))
    found = [(r.id, r.name, r.size, r.valid_from, r.valid_to) for r in history.history().collect()]
    assert Counter(found) == {
        (None, "x", 1, day(1), None): 1,
        (None, "x", 1, day(2), None): 1,
        (5, "a", 1, day(1), day(2)): 2,
        (5, "a", 1, day(2), day(3)): 2,
        (5, "a", 1, day(4), None): 1,
        (5, "b", 2, day(1), day(2)): 2,
        (5, "b", 2, day(2), day(3)): 2,
        (6, None, None, day(1), day(3)): 1,
        (7, "", 0, day(1), day(2)): 1,
        (7, "", 0, day(4), None): 1,
    }
