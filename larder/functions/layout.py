"""How rows are laid out over tasks, where the plan alone would leave a hot key or too many rows in one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows of one task where a step keeps most of them in memory.
ROWS_PER_TASK = 500_000


def own_shuffle(grouped: DataFrame) -> DataFrame:
    """Spread a grouped result, so that a join on the grouping key shuffles it anew.

    Adaptive execution splits a hot join key only where both sides come
    straight from a shuffle. A grouped side that is joined on its own key does
    not, and one task would get every row of the hot key.
    """
    return grouped.hint("rebalance")


def tasks_for(rows: int, parallelism: int, rows_per_task: int = ROWS_PER_TASK) -> int | None:
    """How many tasks ``rows`` need, or None where a share for each core is small enough.

    Adaptive execution sizes tasks by compressed bytes. Narrow rows compress to
    a few bytes each, so such a task can hold many millions of them, and the
    sorts and hash tables over them take gigabytes.
    """
    tasks = -(-rows // rows_per_task)
    return tasks if tasks > parallelism else None


def by_key(df: DataFrame, key: str, tasks: int | None) -> DataFrame:
    """Spread the rows over ``tasks`` by ``key``; None leaves the layout to adaptive execution."""
    return df if tasks is None else df.repartition(tasks, key)
