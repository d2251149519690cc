"""The full build: staging views, the two intermediate tables and the four marts.

Relations are built in dependency order. Staging relations are views over
the raw sources (no rows stored); the intermediates are stored once and read
back by everything downstream, so the line joins run a single time per build;
marts are stored only under their column contracts.

:meth:`MartBuild.build` writes every relation under a temporary name first
and swaps the new versions in only when all of them succeeded, so a failed
build leaves the previous tables in place.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from larder.functions.layout import ROWS_PER_TASK, tasks_for
from larder.operators import customers as cust
from larder.operators import orders as ords
from larder.operators import products as prods
from larder.operators.staging import stage, staging_view_sql
from larder.plans.warehouse import Warehouse, namespace_for, new_run_id
from larder.sources.readers import Sources, SourceTables
from larder.sources.schemas import MART_CONTRACTS, STAGING_EXPRESSIONS

LAYERS = ("staging", "intermediate", "marts")

# (relation, layer, materialization) in dependency order.
RELATIONS = (
    ("stg_customers", "staging", "view"),
    ("stg_products", "staging", "view"),
    ("stg_orders", "staging", "view"),
    ("stg_order_items", "staging", "view"),
    ("completed_lines", "intermediate", "table"),
    ("customer_history", "intermediate", "table"),
    ("fct_revenue", "marts", "table"),
    ("fct_customer_orders", "marts", "table"),
    ("dim_customer", "marts", "table"),
    ("dim_product", "marts", "table"),
)

LAYER_OF = {name: layer for name, layer, _ in RELATIONS}

# Table properties stored with each mart.
MART_PROPERTIES = {
    "fct_revenue": {"grain": "completed order", "data_owner": "analytics", "pii": "false"},
    "fct_customer_orders": {"grain": "customer", "data_owner": "analytics", "pii": "false"},
    "dim_customer": {"grain": "customer", "data_owner": "analytics", "pii": "true"},
    "dim_product": {"grain": "product", "data_owner": "analytics", "pii": "false"},
}


def scratch_environment() -> str:
    """A fresh environment name for a one-off run."""
    return "run_" + new_run_id().split("-")[-1]


@dataclass
class MartBuild:
    """The models of one build over one set of raw sources.

    Accessing a relation builds it (and what it depends on) once and stores
    it in the warehouse; later accesses read the stored relation.
    """

    sources: SourceTables
    warehouse: Warehouse
    environment: str = field(default_factory=scratch_environment)
    suffix: str = ""
    staging_views: bool = True
    stored: bool = True

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source_dir: str,
        environment: str | None = None,
        staging_views: bool = True,
        stored: bool = True,
    ) -> "MartBuild":
        """A build over ``source_dir``.

        Without ``staging_views`` staged relations stay unnamed DataFrames;
        without ``stored`` so do intermediates and marts, and a job reads only
        the columns it needs.
        """
        return cls(
            Sources(spark, source_dir),
            Warehouse.open(spark),
            environment or scratch_environment(),
            "",
            staging_views,
            stored,
        )

    @property
    def spark(self) -> SparkSession:
        return self.sources.spark

    def namespace(self, relation: str) -> str:
        return namespace_for(self.environment, LAYER_OF[relation])

    def stored_name(self, relation: str) -> str:
        return relation + self.suffix

    def relation(self, name: str) -> DataFrame:
        return getattr(self, name)

    # -- staging (views) --------------------------------------------------------

    def _staging_view(self, name: str) -> DataFrame:
        source, _ = STAGING_EXPRESSIONS[name]
        if not self.staging_views:
            return stage(name, self.sources.table(source))
        sql = staging_view_sql(name, self.sources.relation(source))
        return self.warehouse.create_view(self.namespace(name), self.stored_name(name), sql)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return self._staging_view("stg_customers")

    @cached_property
    def stg_products(self) -> DataFrame:
        return self._staging_view("stg_products")

    @cached_property
    def stg_orders(self) -> DataFrame:
        return self._staging_view("stg_orders")

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return self._staging_view("stg_order_items")

    # -- intermediate (tables) --------------------------------------------------

    def _table(self, name: str, df: DataFrame, bucket_by: tuple[int, str] | None = None) -> DataFrame:
        if not self.stored:
            return df
        return self.warehouse.write_table(df, self.namespace(name), self.stored_name(name), bucket_by=bucket_by)

    @cached_property
    def line_count(self) -> int:
        """Rows of the staged order lines."""
        return self.stg_order_items.count()

    @property
    def _lines_per_task(self) -> int:
        """Half as many where they are stored: the task then sorts its lines for the join and again for their bucket."""
        return ROWS_PER_TASK // 2 if self.stored else ROWS_PER_TASK

    def _order_buckets(self) -> int:
        """Buckets of tables keyed by order: as many as the join by order has tasks.

        That is the session's shuffle partition count, or more where that would
        leave too many lines to sort in one task.
        """
        tasks = tasks_for(self.line_count, self.spark.sparkContext.defaultParallelism, self._lines_per_task)
        return max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), tasks or 0)

    def _mart(self, name: str, df: DataFrame) -> DataFrame:
        if not self.stored:
            return df
        return self.warehouse.write_mart(
            df, self.namespace(name), self.stored_name(name), MART_CONTRACTS[name], MART_PROPERTIES[name]
        )

    @cached_property
    def completed_lines(self) -> DataFrame:
        # Bucketed by order, as the join leaves them, so the revenue fact groups co-located lines without a shuffle.
        return self._table(
            "completed_lines",
            ords.completed_lines(
                self.stg_orders, self.stg_order_items, self.stg_products, self._lines_per_task, self.line_count
            ),
            bucket_by=(self._order_buckets(), "order_id"),
        )

    @cached_property
    def customer_history(self) -> DataFrame:
        return self._table("customer_history", cust.customer_history(self.stg_customers, self.fct_revenue))

    # -- marts ------------------------------------------------------------------

    @cached_property
    def fct_revenue(self) -> DataFrame:
        return self._mart("fct_revenue", ords.fct_revenue(self.completed_lines))

    @cached_property
    def fct_customer_orders(self) -> DataFrame:
        return self._mart("fct_customer_orders", cust.fct_customer_orders(self.customer_history))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._mart("dim_customer", cust.dim_customer(self.stg_customers))

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._mart("dim_product", prods.dim_product(self.stg_products))

    # -- whole build ------------------------------------------------------------

    def build(self, layers: tuple[str, ...] = LAYERS) -> DataFrame:
        """Build every relation of the chosen layers, then swap them in; report row counts.

        Relations of unchosen layers that a chosen one needs are computed but
        not published.
        """
        staged = MartBuild(self.sources, self.warehouse, self.environment, suffix="__next")
        built = []
        for name, layer, materialization in RELATIONS:
            if layer in layers:
                staged.relation(name)
                built.append((name, layer, materialization))
        for name, layer, materialization in built:
            ns = self.namespace(name)
            if materialization == "view":
                self.warehouse.drop_view(ns, name)
                self.spark.sql(f"ALTER VIEW `{ns}`.`{name}__next` RENAME TO `{ns}`.`{name}`")
            else:
                self.warehouse.drop(ns, name)
                self.warehouse.rename(ns, name + "__next", name)
        for name, layer, materialization in RELATIONS:
            # What a chosen relation needed from other layers served this build alone.
            if layer not in layers and name in staged.__dict__:
                drop = self.warehouse.drop_view if materialization == "view" else self.warehouse.drop
                drop(self.namespace(name), name + "__next")
        # The join by order has counted the lines already.
        counts = {"stg_order_items": staged.line_count} if "line_count" in staged.__dict__ else {}
        for name, *_ in built:
            if name not in counts:
                counts[name] = self.warehouse.row_count(self.namespace(name), name)
        rows = [(name, layer, materialization, counts[name]) for name, layer, materialization in built]
        return self.spark.createDataFrame(
            rows, "relation_name string, layer string, materialization string, row_count bigint"
        )

    def published(self, name: str) -> DataFrame:
        return self.warehouse.table(self.namespace(name), name)



# --- Oracle SQL (DuckDB) ---


def _relation_counts_sql(namespaces: dict[str, str] | None) -> str:
    from larder.operators.customers import CUSTOMER_HISTORY_CTE
    from larder.operators.orders import COMPLETED_LINES_CTE, FCT_REVENUE_CTE

    sources = {
        "stg_customers": "shop_customers",
        "stg_products": "shop_products",
        "stg_orders": "shop_orders",
        "stg_order_items": "order_lines",
        "completed_lines": "completed_lines",
        "customer_history": "customer_history",
        "fct_revenue": "fct_revenue",
        "fct_customer_orders": "customer_history",
        "dim_customer": "shop_customers",
        "dim_product": "shop_products",
    }
    parts = []
    for name, layer, materialization in RELATIONS:
        middle = f"'{namespaces[layer]}' AS namespace" if namespaces else f"'{layer}' AS layer, '{materialization}' AS materialization"
        parts.append(
            f"SELECT '{name}' AS relation_name, {middle}, CAST(count(*) AS BIGINT) AS row_count FROM {sources[name]}"
        )
    return f"WITH {COMPLETED_LINES_CTE},{FCT_REVENUE_CTE},{CUSTOMER_HISTORY_CTE}\n" + "\nUNION ALL\n".join(parts)


BUILD_MARTS_SQL = _relation_counts_sql(None)
PUBLISH_LAYERS_SQL = _relation_counts_sql({layer: f"dev_{layer}" for layer in LAYERS})
