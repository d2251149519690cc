"""Stored relations: namespaces, views, tables and contract-checked marts.

A :class:`Warehouse` is a folder on shared storage plus catalog namespaces
(databases) located inside it. Tables are Parquet tables managed by Spark's
catalog, so replacing a table, dropping a partition or renaming is Spark DDL.
Each warehouse opened by :meth:`Warehouse.open` gets its own folder, so two
runs never write into each other's files.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from larder.session import shared_dir


class ContractViolation(ValueError):
    """A table's columns do not match its declared contract."""


def quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def qualified(namespace: str, name: str) -> str:
    return f"{quote(namespace)}.{quote(name)}"


def contract_mismatches(schema: T.StructType, contract: T.StructType) -> list[str]:
    """Differences in column names, order and types; nullability is not compared."""
    got = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in contract.fields]
    if got == want:
        return []
    problems = []
    got_names = [n for n, _ in got]
    want_names = [n for n, _ in want]
    missing = [n for n in want_names if n not in got_names]
    extra = [n for n in got_names if n not in want_names]
    if missing:
        problems.append(f"missing columns {missing}")
    if extra:
        problems.append(f"unexpected columns {extra}")
    types_got = dict(got)
    for name, wanted in want:
        if name in types_got and types_got[name] != wanted:
            problems.append(f"{name} is {types_got[name]}, declared {wanted}")
    if not problems:
        problems.append(f"column order {got_names} differs from {want_names}")
    return problems


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    _namespaces: set[str] = field(default_factory=set)

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """A warehouse in ``root``, or in a new run folder under the session's shared folder."""
        return cls(spark, (root or f"{shared_dir(spark)}/larder/{new_run_id()}").rstrip("/"))

    # -- namespaces -------------------------------------------------------------

    def ensure_namespace(self, namespace: str) -> str:
        """Create the namespace if missing, located inside this warehouse's folder."""
        if namespace not in self._namespaces:
            location = f"{self.root}/{namespace}.db"
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(namespace)} LOCATION '{location}'")
            self._namespaces.add(namespace)
        return namespace

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # -- sinks ------------------------------------------------------------------

    def create_view(self, namespace: str, name: str, select_sql: str) -> DataFrame:
        """Store a view: a name for a query, holding no rows."""
        self.ensure_namespace(namespace)
        self.spark.sql(f"CREATE OR REPLACE VIEW {qualified(namespace, name)} AS {select_sql}")
        return self.spark.table(qualified(namespace, name))

    def write_table(
        self,
        df: DataFrame,
        namespace: str,
        name: str,
        partition_by: tuple[str, ...] = (),
        properties: dict[str, str] | None = None,
        bucket_by: tuple[int, str] | None = None,
    ) -> DataFrame:
        """Store ``df`` as a Parquet table, replacing the previous version; return the stored table.

        ``bucket_by=(n, column)`` hash-buckets the table on ``column``, so
        later joins and groupings on it read co-located rows without a shuffle.
        The rows are first hash-partitioned the same way, so each bucket is
        written by one task as one file. Rows of a partitioned table are
        gathered by partition, so that each gets few files; adaptive execution
        splits partitions that are too large for one task.
        """
        self.ensure_namespace(namespace)
        target = qualified(namespace, name)
        if bucket_by:
            df = df.repartition(bucket_by[0], bucket_by[1])
        elif partition_by:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.format("parquet").mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucket_by:
            writer = writer.bucketBy(bucket_by[0], bucket_by[1]).sortBy(bucket_by[1])
        writer.saveAsTable(target)
        if properties:
            pairs = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
            self.spark.sql(f"ALTER TABLE {target} SET TBLPROPERTIES ({pairs})")
        return self.spark.table(target)

    def replace_table(
        self,
        df: DataFrame,
        namespace: str,
        name: str,
        partition_by: tuple[str, ...] = (),
        properties: dict[str, str] | None = None,
    ) -> DataFrame:
        """Write a new version under a temporary name, then swap it in.

        If computing or writing the rows fails (a value that does not parse,
        a lost job), the previous version of the table stays in place.
        """
        incoming = f"{name}__incoming"
        self.drop(namespace, incoming)
        self.write_table(df, namespace, incoming, partition_by=partition_by, properties=properties)
        self.drop(namespace, name)
        self.rename(namespace, incoming, name)
        return self.table(namespace, name)

    def write_mart(
        self,
        df: DataFrame,
        namespace: str,
        name: str,
        contract: T.StructType,
        properties: dict[str, str] | None = None,
    ) -> DataFrame:
        """Store a mart only when its columns match ``contract`` in name, order and type.

        The comparison happens before anything is written, so a refused mart
        leaves the previously stored table untouched.
        """
        problems = contract_mismatches(df.schema, contract)
        if problems:
            raise ContractViolation(f"{namespace}.{name}: " + "; ".join(problems))
        return self.replace_table(df, namespace, name, properties=properties)

    def offer_mart(self, df: DataFrame, namespace: str, name: str, contract: T.StructType) -> bool:
        """Store the mart if it matches its contract; report whether it was stored."""
        try:
            self.write_mart(df, namespace, name, contract)
        except ContractViolation:
            return False
        return True

    def table(self, namespace: str, name: str) -> DataFrame:
        return self.spark.table(qualified(namespace, name))

    def exists(self, namespace: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{namespace}.{name}")

    def drop(self, namespace: str, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified(namespace, name)}")

    def drop_view(self, namespace: str, name: str) -> None:
        self.spark.sql(f"DROP VIEW IF EXISTS {qualified(namespace, name)}")

    def rename(self, namespace: str, old: str, new: str) -> None:
        self.spark.sql(f"ALTER TABLE {qualified(namespace, old)} RENAME TO {qualified(namespace, new)}")

    def row_count(self, namespace: str, name: str) -> int:
        return self.table(namespace, name).count()


def namespace_for(environment: str, layer: str | None, default: str = "default") -> str:
    """The namespace of a layer: the trimmed layer name in 'prod', '<env>_<layer>' elsewhere.

    Without a layer name the default namespace is used in every environment.
    """
    if not layer or not layer.strip():
        return default
    if environment == "prod":
        return layer.strip()
    return f"{environment}_{layer.strip()}"
