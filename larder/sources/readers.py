"""Reading raw sources: Parquet tables in a folder, tables of a catalog namespace, or a CSV delivery.

The readers only declare the scan; column pruning and filters from later
steps reach the Parquet reader through Catalyst.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from larder.sources.schemas import RAW_SCHEMAS


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one raw source stored as ``<source_dir>/<name>.parquet``.

    Columns are selected by name in the declared order, so extra columns in
    the files are ignored and a missing one fails the read.
    """
    df = spark.read.parquet(source_path(source_dir, name))
    schema = RAW_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*schema.fieldNames())


class SourceTables:
    """The raw shop tables, scanned lazily; where they lie is up to the subclass."""

    spark: SparkSession

    def relation(self, name: str) -> str:
        """What a SQL statement reads the source from."""
        raise NotImplementedError

    def table(self, name: str) -> DataFrame:
        """One raw source with its declared columns."""
        raise NotImplementedError

    @property
    def customers(self) -> DataFrame:
        return self.table("shop_customers")

    @property
    def customer_updates(self) -> DataFrame:
        return self.table("customer_updates")

    @property
    def products(self) -> DataFrame:
        return self.table("shop_products")

    @property
    def product_versions(self) -> DataFrame:
        return self.table("product_versions")

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def order_updates(self) -> DataFrame:
        return self.table("order_updates")


@dataclass(frozen=True)
class Sources(SourceTables):
    """The raw shop tables of one folder."""

    spark: SparkSession
    source_dir: str

    def relation(self, name: str) -> str:
        return f"parquet.`{source_path(self.source_dir, name)}`"

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)


#: Names of the raw sources in a source namespace.
SOURCE_TABLES = {
    "shop_customers": "brz_customers",
    "shop_products": "brz_products",
    "shop_orders": "brz_orders",
    "order_lines": "brz_order_items",
}


@dataclass(frozen=True)
class NamedSources(SourceTables):
    """The raw shop tables of one catalog namespace, found by name alone."""

    spark: SparkSession
    namespace: str

    def relation(self, name: str) -> str:
        return f"`{self.namespace}`.`{SOURCE_TABLES.get(name, name)}`"

    def table(self, name: str) -> DataFrame:
        df = self.spark.table(self.relation(name))
        return df.select(*RAW_SCHEMAS[name].fieldNames()) if name in RAW_SCHEMAS else df


class HeaderMismatch(ValueError):
    """The CSV header does not name the declared columns."""


def read_csv_source(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV delivery with a header into ``schema``, strictly.

    Columns bind by header name (``enforceSchema=False`` makes Spark compare
    the header with the schema and fail on a mismatch), empty fields are NULL,
    and any value that does not parse fails the read (``FAILFAST``). Text keeps
    its surrounding spaces.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
        .csv(path)
    )


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """The column names in the first line of a CSV delivery, quoted or not."""
    first = spark.read.text(path).limit(1).collect()
    if not first:
        return []
    return [name.strip() for name in next(csv.reader([first[0][0]]))]
