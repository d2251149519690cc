"""Publishing lands each layer in its environment's namespace and reports check failures."""

from __future__ import annotations

from larder.operators.quality import repeated_keys
from larder.plans import build
from larder.plans.publish import publish_layers
from tests.conftest import data_dir


def test_marts_in_prod_then_dev(spark):
    prod = publish_layers(spark, data_dir("sf0.001"), environment="prod", layers=("marts",))
    assert {r.namespace for r in prod.relations.collect()} == {"marts"}
    dev = publish_layers(spark, data_dir("sf0.001"), environment="dev", layers=("marts",))
    assert {r.namespace for r in dev.relations.collect()} == {"dev_marts"}
    for namespace in ("marts", "dev_marts"):
        assert spark.catalog.tableExists(f"{namespace}.fct_revenue")
        assert not spark.catalog.tableExists(f"{namespace}.completed_lines")
    assert {r.relation_name for r in dev.relations.collect()} == {
        "fct_revenue", "fct_customer_orders", "dim_customer", "dim_product"
    }


def test_failing_checks_fail_the_run_but_keep_the_tables(spark):
    result = publish_layers(spark, data_dir("odd"), environment="qa")
    assert result.passed is False
    assert result.report.count() == 67
    assert spark.catalog.tableExists("qa_marts.fct_revenue")
    assert spark.catalog.tableExists("qa_staging.stg_orders")


def test_keys_are_grouped_in_as_many_tasks_as_their_number_needs(spark):
    often = [(7, "a")] * 5 + [(None, None)] * 3
    one = spark.createDataFrame([*often, (8, ""), (8, ""), (9, "b")], "id long, name string")
    other = spark.createDataFrame([(7, "a"), (10, None)], "id long, name string")
    columns = [("one", one, "id"), ("one", one, "name"), ("other", other, "id")]
    found = repeated_keys(columns, {"one": 11, "other": 2}, rows_per_task=1)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [value" in plan and "], 13" in plan and "], 11" in plan
    expected = [("one", "id", "7", 5), ("one", "id", "8", 2), ("one", "name", "", 2), ("one", "name", "a", 5)]
    assert sorted(map(tuple, found.collect())) == expected
    assert sorted(map(tuple, repeated_keys(columns).collect())) == expected


def test_stored_lines_get_more_buckets_as_they_grow(spark, monkeypatch):
    def stored():
        made = build.MartBuild.open(spark, data_dir("sf0.001"), staging_views=False)
        revenue = sorted(map(tuple, made.fct_revenue.collect()), key=str)
        table = f"{made.namespace('completed_lines')}.completed_lines"
        described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}
        return made.line_count, int(described["Num Buckets"]), revenue

    lines, buckets, revenue = stored()
    assert buckets == 8
    monkeypatch.setattr(build, "ROWS_PER_TASK", 2 * (lines // 10))
    assert stored() == (lines, -(-lines // (lines // 10)), revenue)


def test_a_build_counts_its_lines_once(spark, monkeypatch):
    counted, row_count = [], build.Warehouse.row_count

    def noted(self, namespace, name):
        counted.append(name)
        return row_count(self, namespace, name)

    monkeypatch.setattr(build.Warehouse, "row_count", noted)
    made = build.MartBuild.open(spark, data_dir("sf0.001"))
    report = {r.relation_name: r.row_count for r in made.build().collect()}
    assert sorted([*counted, "stg_order_items"]) == sorted(report)
    assert report["stg_order_items"] == made.published("stg_order_items").count()
