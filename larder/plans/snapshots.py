"""A type-2 history that is extended by one full extract at a time.

Only differences are stored: each extract adds the versions that it opens and,
for versions that changed or vanished, the date at which they closed. Closed
versions are never touched again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.plans.batches import BatchStore


@dataclass
class ExtractHistory:
    """The stored history of a table with the key column ``key`` and the columns ``tracked``."""

    store: BatchStore
    key: str
    tracked: tuple[str, ...]

    def apply(self, extract: DataFrame, date: dt.date) -> DataFrame:
        """Extend the history by the full extract of ``date`` and return it.

        Extracts come in order of their dates. Applying the last one again
        changes nothing; a different extract of the same date is refused.
        Values are compared exactly, and NULL equals NULL.
        """
        batches, marks = self.store.committed()
        last = marks.get("extract")
        if last and date.isoformat() < last:
            raise ValueError(f"the history already holds the extract of {last}, later than {date}")
        new = extract.select(self.key, F.struct(*self.tracked).alias("new"))
        if last:
            versions = self._current(batches)
            old = versions.select(self.key, F.struct(*self.tracked).alias("old"), F.col("extract_date").alias("closes"))
            both = old.join(new, self.key, "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
        else:
            both = new.withColumn("closes", F.lit(None).cast("date"))
        batch = self.store.begin(batches)
        steps = both.select(
            self.key, "closes", F.col("new").isNotNull().alias("opens"), F.lit(date).alias("extract_date"), "new.*"
        )
        written = self.store.write(steps, "steps", batch)
        if last == date.isoformat() and not written.isEmpty():
            raise ValueError(f"the history holds a different extract of {date}")
        self.store.commit(batch, {"extract": date.isoformat()})
        return self._versions([*batches, batch])

    def history(self) -> DataFrame:
        """Every version with its half-open validity."""
        return self._versions(self.store.batches())

    def _current(self, batches: list[str]) -> DataFrame:
        """The steps that opened the versions still valid after these batches.

        The newest step of a key opened its current version, or closed the last
        one. A NULL key equals no other, so the versions under it stay open.
        """
        newest = F.max("extract_date").over(Window.partitionBy(self.key))
        steps = self.store.rows("steps", batches).withColumn("_newest", newest)
        return steps.where(F.col("opens") & (F.col(self.key).isNull() | (F.col("extract_date") == F.col("_newest"))))

    def _versions(self, batches: list[str]) -> DataFrame:
        steps = self.store.rows("steps", batches)
        closed = steps.where(F.col("closes").isNotNull()).select(
            self.key, F.col("closes").alias("valid_from"), F.col("extract_date").alias("valid_to")
        )
        opened = steps.where("opens").select(self.key, *self.tracked, F.col("extract_date").alias("valid_from"))
        return opened.join(closed, [self.key, "valid_from"], "left").select(
            self.key, *self.tracked, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
        )
