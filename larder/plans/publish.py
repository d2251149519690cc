"""Publishing chosen layers of the build into an environment's namespaces.

In environment ``prod`` a layer lands in the namespace named after it
(``marts``); elsewhere in ``<environment>_<layer>`` (``dev_marts``). Views and
tables are written in dependency order, then the declared checks run on the
published relations. Failing checks mark the run as failed; the published
relations stay, as they would after a build followed by a test run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.quality import DECLARED_CHECKS, suite_report
from larder.plans.build import LAYERS, RELATIONS, MartBuild
from larder.plans.warehouse import Warehouse
from larder.sources.readers import Sources


@dataclass
class PublishResult:
    relations: DataFrame
    report: DataFrame
    passed: bool


def publish_layers(
    spark: SparkSession,
    source_dir: str,
    environment: str = "dev",
    layers: tuple[str, ...] = LAYERS,
    warehouse: Warehouse | None = None,
) -> PublishResult:
    """Build and publish the chosen layers, then check what was published."""
    build = MartBuild(Sources(spark, source_dir), warehouse or Warehouse.open(spark), environment)
    counts = {r.relation_name: r.row_count for r in build.build(layers).collect()}
    published = [name for name, layer, _ in RELATIONS if layer in layers]
    relations = spark.createDataFrame(
        [(n, build.namespace(n), counts[n]) for n in published],
        "relation_name string, namespace string, row_count bigint",
    )
    checked = {name: build.published(name) for name, *_ in DECLARED_CHECKS if name in published}
    report = suite_report(spark, checked, counts) if checked else spark.createDataFrame(
        [], "table_name string, column_name string, check_name string, failures bigint, status string"
    )
    stored_report = build.warehouse.write_table(
        report, build.namespace(published[-1]) if published else "default", "check_suite_report"
    )
    passed = stored_report.where(F.col("status") == "fail").limit(1).count() == 0
    return PublishResult(relations, stored_report, passed)
