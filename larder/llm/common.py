"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import shared_dir


#: Where the folders named inside a ``scratch_folders`` block are noted.
_noted: ContextVar[list[str] | None] = ContextVar("noted", default=None)


@contextmanager
def scratch_folders() -> Iterator[list[str]]:
    """The scratch folders named inside the block, in order, for :func:`remove_folders` once they have served."""
    made: list[str] = []
    before = _noted.set(made)
    try:
        yield made
    finally:
        _noted.reset(before)


def remove_folders(spark: SparkSession, made: list[str]) -> None:
    """Delete scratch folders that this run made."""
    for folder in made:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own on shared storage that does not exist yet."""
    folder = f"{shared_dir(spark)}/larder-{name}-{uuid.uuid4().hex}"
    noted = _noted.get()
    if noted is not None:
        noted.append(folder)
    return folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder on shared storage and read it back.

    This cuts the lineage: whatever builds on the result survives the loss of
    any executor without computing ``df`` again.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name in any case."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def text_digest(text: Column) -> Column:
    """64-bit digest that tells apart different texts under one repeated document id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def exact_digest(text: Column) -> Column:
    """256-bit digest that tells texts apart throughout a corpus; NULL counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept; NULL becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
