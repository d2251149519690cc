"""Stored tables that grow batch by batch, where each batch counts as a whole or not at all.

Every batch writes its rows into a partition of its own. They count only once
one last row in the commit table names the batch, together with how far the
sources had been read. Whatever a run leaves behind when it is stopped before
that row is never read, and the next run starts from the last commit again.
Stored files are never rewritten.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.plans.warehouse import Warehouse

BATCH = "_batch"
COMMITS = "batch string, marks map<string, string>, is_base boolean"


@dataclass
class BatchStore:
    """Tables ``<name>_<part>`` of a namespace under one list of commits. One run may write at a time."""

    warehouse: Warehouse
    namespace: str
    name: str

    def _commits(self) -> list:
        """The commits from the last base on, oldest first: one row for each batch since then."""
        if not self.warehouse.exists(self.namespace, f"{self.name}_commits"):
            return []
        commits = sorted(self.warehouse.table(self.namespace, f"{self.name}_commits").collect(), key=lambda row: row.batch)
        bases = [i for i, row in enumerate(commits) if row.is_base]
        return commits[bases[-1] :] if bases else commits

    def committed(self) -> tuple[list[str], dict[str, str]]:
        """The batches that count, oldest first, and how far the last of them read the sources."""
        commits = self._commits()
        return [row.batch for row in commits], dict(commits[-1].marks) if commits else {}

    def batches(self) -> list[str]:
        """The batches that count, oldest first."""
        return self.committed()[0]

    def marks(self) -> dict[str, str]:
        """How far the sources were read by the last batch."""
        return self.committed()[1]

    def begin(self, batches: list[str] | None = None) -> str:
        """The name of a new batch after these, by default after all that count; names sort in the order of their batches."""
        earlier = self.batches() if batches is None else batches
        number = int(earlier[-1].split("-")[0]) + 1 if earlier else 0
        return f"{number:08d}-{uuid.uuid4().hex[:12]}"

    def write(self, df: DataFrame, part: str, batch: str) -> DataFrame:
        """Store rows under a batch, and return them as stored."""
        self._append(df.withColumn(BATCH, F.lit(batch)), f"{self.name}_{part}", (BATCH,))
        return self.rows(part, [batch]).drop(BATCH)

    def commit(self, batch: str, marks: dict[str, str | None], is_base: bool = False) -> None:
        """Make a batch count. With ``is_base`` it replaces all earlier ones."""
        known = {name: mark for name, mark in marks.items() if mark is not None}
        row = self.warehouse.spark.createDataFrame([(batch, known, is_base)], COMMITS)
        self._append(row.coalesce(1), f"{self.name}_commits", ())

    def _append(self, df: DataFrame, table: str, partition_by: tuple[str, ...]) -> None:
        if self.warehouse.exists(self.namespace, table):
            stored = self.warehouse.table(self.namespace, table)
            df.select(*stored.columns).write.insertInto(f"`{self.namespace}`.`{table}`", overwrite=False)
        else:
            self.warehouse.write_table(df, self.namespace, table, partition_by=partition_by)

    def rows(self, part: str, batches: list[str] | None = None) -> DataFrame:
        """Rows of these batches, by default of all that count; the batch is in the last column."""
        chosen = self.batches() if batches is None else batches
        return self.warehouse.table(self.namespace, f"{self.name}_{part}").where(F.col(BATCH).isin(chosen))
