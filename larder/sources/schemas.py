"""Declared schemas: raw sources, staged relations and mart contracts.

Keys are 64-bit. Money keeps two decimal places everywhere: raw prices are
``decimal(6,2)`` and header totals ``decimal(8,2)``; staging widens all money
to ``decimal(18,2)``, a line total is ``decimal(29,2)`` and sums are
``decimal(38,2)``. Nothing is ever cast to a float or to an unscaled
``numeric``.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
LINE_MONEY = T.DecimalType(29, 2)
SUM_MONEY = T.DecimalType(38, 2)

# Accepted values of the two enumerated columns.
ACCEPTED_CATEGORIES = ("bread", "pastry", "cake", "drink")
ACCEPTED_STATUSES = ("placed", "processing", "completed", "cancelled")
# The one status that earns revenue, matched exactly.
COMPLETED = "completed"

# Columns holding personal data, tagged in stored tables' metadata.
PII_COLUMNS = ("first_name", "last_name", "email")


_SIMPLE_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "BOOLEAN": T.BooleanType(),
    "DOUBLE": T.DoubleType(),
}


def _schema(columns: str) -> T.StructType:
    """A nullable StructType from ``"name TYPE, name DECIMAL(p,s), ..."``."""
    fields = []
    for name, type_name, precision, scale in re.findall(r"(\w+) (\w+)(?:\((\d+),(\d+)\))?", columns):
        if type_name == "DECIMAL":
            data_type = T.DecimalType(int(precision), int(scale))
        else:
            data_type = _SIMPLE_TYPES[type_name]
        fields.append(T.StructField(name, data_type, True))
    return T.StructType(fields)


# Raw sources, as delivered. Every column is nullable so checks can see bad rows.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_customers": _schema(
        "customer_id BIGINT, first_name STRING, last_name STRING, email STRING, city STRING, "
        "created_at DATE, loaded_at TIMESTAMP"
    ),
    "customer_updates": _schema(
        "change_id BIGINT, customer_id BIGINT, first_name STRING, last_name STRING, email STRING, "
        "city STRING, updated_at TIMESTAMP, loaded_at TIMESTAMP"
    ),
    "shop_products": _schema(
        "product_id BIGINT, product_name STRING, category STRING, price DECIMAL(6,2), is_active BOOLEAN"
    ),
    "product_versions": _schema(
        "product_id BIGINT, product_name STRING, category STRING, price DECIMAL(6,2), is_active BOOLEAN, "
        "captured_at TIMESTAMP"
    ),
    "shop_orders": _schema(
        "order_id BIGINT, customer_id BIGINT, order_date DATE, status STRING, total_amount DECIMAL(8,2), "
        "loaded_at TIMESTAMP"
    ),
    "order_lines": _schema(
        "order_item_id BIGINT, order_id BIGINT, product_id BIGINT, quantity INT, unit_price DECIMAL(6,2), "
        "loaded_at TIMESTAMP"
    ),
    "order_updates": _schema(
        "change_id BIGINT, order_id BIGINT, customer_id BIGINT, order_date DATE, status STRING, "
        "total_amount DECIMAL(8,2), op STRING, updated_at TIMESTAMP, loaded_at TIMESTAMP"
    ),
}

# Staging: one SQL select expression per kept column. The same expressions
# build the DataFrame (``selectExpr``) and the text of a stored view.
STAGING_EXPRESSIONS: dict[str, tuple[str, tuple[str, ...]]] = {
    "stg_customers": (
        "shop_customers",
        (
            "customer_id",
            "first_name",
            "last_name",
            "email",
            "city",
            "CAST(created_at AS DATE) AS created_at",
        ),
    ),
    "stg_products": (
        "shop_products",
        (
            "product_id",
            "product_name",
            "category",
            "CAST(price AS DECIMAL(18,2)) AS price",
            "CAST(is_active AS BOOLEAN) AS is_active",
        ),
    ),
    "stg_orders": (
        "shop_orders",
        (
            "order_id",
            "customer_id",
            "CAST(order_date AS DATE) AS order_date",
            "status",
            "CAST(total_amount AS DECIMAL(18,2)) AS total_amount",
        ),
    ),
    "stg_order_items": (
        "order_lines",
        (
            "order_item_id",
            "order_id",
            "product_id",
            "quantity",
            "CAST(unit_price AS DECIMAL(18,2)) AS unit_price",
        ),
    ),
}

STAGED_SCHEMAS: dict[str, T.StructType] = {
    "stg_customers": _schema(
        "customer_id BIGINT, first_name STRING, last_name STRING, email STRING, city STRING, created_at DATE"
    ),
    "stg_products": _schema(
        "product_id BIGINT, product_name STRING, category STRING, price DECIMAL(18,2), is_active BOOLEAN"
    ),
    "stg_orders": _schema(
        "order_id BIGINT, customer_id BIGINT, order_date DATE, status STRING, total_amount DECIMAL(18,2)"
    ),
    "stg_order_items": _schema(
        "order_item_id BIGINT, order_id BIGINT, product_id BIGINT, quantity INT, unit_price DECIMAL(18,2)"
    ),
}

INTERMEDIATE_SCHEMAS: dict[str, T.StructType] = {
    "completed_lines": _schema(
        "order_item_id BIGINT, order_id BIGINT, customer_id BIGINT, product_id BIGINT, order_date DATE, "
        "status STRING, product_name STRING, category STRING, quantity INT, unit_price DECIMAL(18,2), "
        "line_total DECIMAL(29,2)"
    ),
    "customer_history": _schema(
        "customer_id BIGINT, first_name STRING, last_name STRING, email STRING, city STRING, created_at DATE, "
        "total_orders BIGINT, lifetime_revenue DECIMAL(38,2), first_order_date DATE, last_order_date DATE"
    ),
}

# Mart contracts: a mart is stored only when its columns match these exactly
# in name, order and type.
MART_CONTRACTS: dict[str, T.StructType] = {
    "fct_revenue": _schema(
        "order_id BIGINT, customer_id BIGINT, order_date DATE, total_items BIGINT, total_units BIGINT, "
        "order_revenue DECIMAL(38,2)"
    ),
    "fct_customer_orders": _schema(
        "customer_id BIGINT, total_orders BIGINT, lifetime_revenue DECIMAL(38,2), first_order_date DATE, "
        "last_order_date DATE"
    ),
    "dim_customer": _schema(
        "customer_id BIGINT, first_name STRING, last_name STRING, email STRING, city STRING, created_at DATE"
    ),
    "dim_product": _schema(
        "product_id BIGINT, product_name STRING, category STRING, price DECIMAL(18,2), is_active BOOLEAN"
    ),
}

# Contract of the customers merged by email.
CUSTOMER_MASTER_CONTRACT = _schema(
    "customer_id BIGINT, first_name STRING, last_name STRING, email STRING, city STRING, created_at DATE, "
    "accounts BIGINT, total_orders BIGINT, lifetime_revenue DECIMAL(38,2), first_order_date DATE, "
    "last_order_date DATE, customer_segment STRING"
)

# Schema of the order fact shared by the full build and the incremental refreshes.
FCT_ORDERS_SCHEMA = _schema(
    "order_id BIGINT, customer_id BIGINT, order_date DATE, status STRING, item_count BIGINT, "
    "total_revenue DECIMAL(38,2)"
)
