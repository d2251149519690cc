"""Loading raw sources into typed source tables, from a CSV delivery or a folder of Parquet files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.plans.warehouse import Warehouse
from larder.sources.readers import (
    SOURCE_TABLES,
    HeaderMismatch,
    NamedSources,
    read_csv_header,
    read_csv_source,
    source_path,
)


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV delivery whose header names the declared columns, in any order.

    The header must name exactly the declared columns; the file is then read
    with the declared types in the header's order (so Spark checks every
    header name against its column) and returned in the declared order.
    """
    header = read_csv_header(spark, path)
    declared = schema.fieldNames()
    if len(header) != len(declared) or sorted(header) != sorted(declared):
        raise HeaderMismatch(f"header {header} does not name the declared columns {declared}")
    by_name = {f.name: f for f in schema.fields}
    in_file_order = T.StructType([by_name[name] for name in header])
    return read_csv_source(spark, path, in_file_order).select(*declared)


def load_csv_source(
    warehouse: Warehouse, path: str, schema: T.StructType, namespace: str, name: str
) -> DataFrame:
    """Load a CSV delivery into the source table ``namespace.name``, replacing the previous one.

    Every value must parse under the declared schema; any failure aborts the
    load before the previous table is replaced.
    """
    rows = read_csv_by_header(warehouse.spark, path, schema)
    return warehouse.replace_table(rows, namespace, name)


def load_named_sources(warehouse: Warehouse, source_dir: str, namespace: str = "bronze") -> NamedSources:
    """Store the raw tables of a folder in a source namespace, replacing earlier versions.

    Every row and column stays as it is. Builds then read the sources by
    namespace and name: ``MartBuild(load_named_sources(...), warehouse)``.
    """
    for source, name in SOURCE_TABLES.items():
        warehouse.replace_table(warehouse.spark.read.parquet(source_path(source_dir, source)), namespace, name)
    return NamedSources(warehouse.spark, namespace)


def column_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Type, rows, NULLs and exact number of different values of every column of every table.

    Each column is counted by value on its own: its scan reads no other column,
    and frequent values are summed up before they are shuffled.
    """
    counted = []
    for table, df in tables.items():
        for position, field in enumerate(df.schema.fields, 1):
            values = df.groupBy(F.col(f"`{field.name}`").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            zero = F.lit(0).cast("long")
            counted.append(
                values.agg(
                    F.coalesce(F.sum("rows"), zero).alias("row_count"),
                    F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), zero).alias("null_count"),
                    F.count("value").alias("distinct_count"),
                ).select(
                    F.lit(table).alias("table_name"),
                    F.lit(field.name).alias("column_name"),
                    F.lit(position).alias("position"),
                    F.lit(field.dataType.simpleString()).alias("data_type"),
                    "row_count",
                    "null_count",
                    "distinct_count",
                )
            )
    return reduce(DataFrame.unionByName, counted)


def _inventory_sql(source: str, name: str) -> str:
    """Reference SQL (DuckDB) for one stored source table."""
    columns = {
        "shop_customers": "customer_id bigint, first_name string, last_name string, email string, city string, "
        "created_at date, loaded_at timestamp",
        "shop_products": "product_id bigint, product_name string, category string, price decimal(6,2), is_active boolean",
        "shop_orders": "order_id bigint, customer_id bigint, order_date date, status string, total_amount decimal(8,2), "
        "loaded_at timestamp",
        "order_lines": "order_item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(6,2), "
        "loaded_at timestamp",
    }[source].split(", ")
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, '{column.split()[0]}' AS column_name, {position} AS position, "
        f"'{column.split()[1]}' AS data_type, count(*) AS row_count, count(*) - count({column.split()[0]}) AS null_count, "
        f"count(DISTINCT {column.split()[0]}) AS distinct_count FROM {source}"
        for position, column in enumerate(columns, 1)
    )


LOAD_NAMED_SOURCES_SQL = "\nUNION ALL\n".join(_inventory_sql(source, name) for source, name in SOURCE_TABLES.items())
