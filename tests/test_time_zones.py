"""Results do not depend on the session time zone: UTC dates and hours are computed explicitly."""

from __future__ import annotations

import pytest

from larder import jobs
from larder.operators import history, quality
from tests.conftest import assert_same_rows, data_dir

TIME_SENSITIVE = [
    (jobs.late_arrivals_report, history.LATE_ARRIVALS_REPORT_SQL),
    (jobs.scd2_customer_details, history.SCD2_CUSTOMER_DETAILS_SQL),
    (jobs.price_realization, history.PRICE_REALIZATION_SQL),
    (jobs.order_lifecycle_times, history.ORDER_LIFECYCLE_TIMES_SQL),
    (jobs.fulfilment_funnel, history.FULFILMENT_FUNNEL_SQL),
    (jobs.check_source_freshness, quality.CHECK_SOURCE_FRESHNESS_SQL),
    (jobs.incremental_orders_merge, history.INCREMENTAL_ORDERS_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", TIME_SENSITIVE, ids=[job.__name__ for job, _ in TIME_SENSITIVE])
def test_same_result_in_another_session_time_zone(spark, job, sql):
    source = data_dir("odd")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        result = job(spark, source)
        assert_same_rows(result, sql, source)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
