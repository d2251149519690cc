"""Runnable jobs: each takes a session and the folder of raw Parquet sources.

Every job reads the raw shop tables from ``source_dir`` (``<name>.parquet``),
and returns its result as a DataFrame. Analyses are composed as one plan and
store nothing. Jobs whose relation is declared as stored (intermediates,
marts, history tables) write it to a fresh run folder under the session's
shared folder (``spark.checkpoint.dir``, else ``spark.sql.warehouse.dir``) and
return the stored table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from larder.operators import accounts as acc
from larder.operators import approx as approx_ops
from larder.operators import customer_master as master
from larder.operators import customers as cust
from larder.operators import feed_audit as audit
from larder.operators import history as hist
from larder.operators import identity as ident
from larder.operators import modeling as models
from larder.operators import orders as ords
from larder.operators import products as prods
from larder.operators import quality as qual
from larder.operators import recommendations as recs
from larder.operators import revenue_audit as money
from larder.operators import staging as stg
from larder.operators import timeseries as ts
from larder.plans import incremental as inc
from larder.plans.build import MartBuild
from larder.plans.publish import publish_layers as publish
from larder.plans.refresh import refresh_marts as refresh
from larder.sources.loading import column_inventory
from larder.sources.loading import load_named_sources as load_sources
from larder.sources.readers import SOURCE_TABLES, Sources
from larder.sources.schemas import CUSTOMER_MASTER_CONTRACT, MART_CONTRACTS
from larder.streaming import order_feed as feed


def _build(spark: SparkSession, source_dir: str) -> MartBuild:
    """The models a single job needs; staged relations are not published as views."""
    return MartBuild.open(spark, source_dir, staging_views=False)


def _plans(spark: SparkSession, source_dir: str) -> MartBuild:
    """The models an analysis is composed of, as plans: none of them is stored."""
    return MartBuild.open(spark, source_dir, staging_views=False, stored=False)


def _sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


# --- staging ------------------------------------------------------------------


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged accounts: six typed columns, nothing cleaned."""
    return stg.stg_customers(_sources(spark, source_dir).customers)


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged products: five typed columns, retired and dirty rows kept."""
    return stg.stg_products(_sources(spark, source_dir).products)


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order headers: five typed columns, status text kept exactly."""
    return stg.stg_orders(_sources(spark, source_dir).orders)


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order lines: five typed columns, repeated deliveries kept."""
    return stg.stg_order_items(_sources(spark, source_dir).lines)


def normalize_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's email trimmed and lower-cased for matching."""
    return stg.normalized_emails(_sources(spark, source_dir).customers)


def dedupe_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account mapped to the surviving account of its normalised email."""
    return stg.dedupe_customers(stg.stg_customers(_sources(spark, source_dir).customers))


# --- intermediates and marts ----------------------------------------------------


def completed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of completed orders with known products and line totals, stored bucketed by order."""
    return _build(spark, source_dir).completed_lines


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every account with lifetime completed orders, revenue and order dates, stored."""
    return _build(spark, source_dir).customer_history


def fct_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line count, units and revenue per completed order, stored under its contract."""
    return _build(spark, source_dir).fct_revenue


def fct_customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime completed-order measures per account, stored under its contract."""
    return _build(spark, source_dir).fct_customer_orders


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account attributes with personal data tagged, stored under its contract."""
    return _build(spark, source_dir).dim_customer


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product with list price and active flag, stored under its contract."""
    return _build(spark, source_dir).dim_product


def active_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current catalogue: products whose active flag is true."""
    return prods.active_products(_plans(spark, source_dir).dim_product)


def build_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build of views, intermediates and marts, swapped in after success; row counts per relation."""
    return MartBuild.open(spark, source_dir).build()


# --- order facts ----------------------------------------------------------------


def _staged(spark: SparkSession, source_dir: str):
    s = _sources(spark, source_dir)
    return (
        stg.stg_customers(s.customers),
        stg.stg_products(s.products),
        stg.stg_orders(s.orders),
        stg.stg_order_items(s.lines),
    )


def order_line_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line of any status with its order, product and customer city."""
    customers, products, orders, items = _staged(spark, source_dir)
    return ords.order_line_details(items, orders, products, customers)


def fct_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line-level fact of every line, stored partitioned by order month."""
    build = _plans(spark, source_dir)
    fact = ords.with_order_month(ords.fct_order_items(build.stg_order_items, build.stg_orders))
    stored = build.warehouse.write_table(fact, build.namespace("fct_revenue"), "fct_order_items", ("order_month",))
    return stored.select(*[c for c in fact.columns if c != "order_month"])


def fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order header with its line count and recognised revenue."""
    _, _, orders, items = _staged(spark, source_dir)
    return ords.fct_orders(orders, items)


def fct_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders placed, completed, revenue and mean order value per order date."""
    _, _, orders, items = _staged(spark, source_dir)
    return ords.fct_daily_sales(ords.fct_orders(orders, items))


def order_status_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and share of orders per status as stored."""
    return ords.order_status_mix(stg.stg_orders(_sources(spark, source_dir).orders))


# --- product analyses -------------------------------------------------------------


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plans(spark, source_dir).completed_lines


def fct_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed orders, units and revenue per product and day."""
    return prods.fct_product_sales(_lines(spark, source_dir))


def category_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed units and revenue by product, by category and overall."""
    return prods.category_rollup(_lines(spark, source_dir))


def product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products bought in the same completed order, counted once per order."""
    return prods.product_pairs(_lines(spark, source_dir))


def basket_affinity_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support, confidence and lift of product pairs seen in at least 20 orders."""
    return prods.basket_affinity_rules(_lines(spark, source_dir))


def basket_size_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean units of a category per completed order containing it."""
    return prods.basket_size_by_category(_lines(spark, source_dir))


def top_products_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the highest completed revenue per month."""
    return prods.top_products_by_month(_lines(spark, source_dir))


def approx_heavy_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on more than 1% of completed lines, with their line counts."""
    return prods.heavy_products(_lines(spark, source_dir))


# --- customer analyses ------------------------------------------------------------


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime value and a segment from each account's completed order count."""
    return cust.customer_segments(_plans(spark, source_dir).customer_history)


def customer_churn_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days since each account's last completed order and whether it lapsed."""
    return cust.customer_churn_flags(_plans(spark, source_dir).customer_history)


def order_gap_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps in days between each buyer's consecutive completed order dates."""
    return cust.order_gap_days(_plans(spark, source_dir).fct_revenue)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention of buyers by month of their first completed order."""
    return cust.cohort_retention(_plans(spark, source_dir).fct_revenue)


def monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, completed orders, buyers, mean order value and new buyers."""
    return cust.monthly_kpis(_plans(spark, source_dir).fct_revenue)


def new_vs_returning_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue of first-month buyers, returning buyers and unattributed orders."""
    return cust.new_vs_returning_revenue(_plans(spark, source_dir).fct_revenue)


def top_customers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred accounts with the highest lifetime completed revenue."""
    return cust.top_customers_by_revenue(_plans(spark, source_dir).customer_history)


def city_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers and revenue per city, names matched without case or surrounding spaces."""
    return cust.city_revenue(_plans(spark, source_dir).customer_history)


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 for every buyer."""
    return cust.rfm_scores(_plans(spark, source_dir).customer_history, as_of=dt.date(2026, 1, 1))


def mask_pii(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension with personal data replaced by salted SHA-256 digests."""
    return cust.mask_pii(_plans(spark, source_dir).dim_customer, salt="shop-salt")


# --- quality checks -----------------------------------------------------------------

def _staged_map(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    customers, products, orders, items = _staged(spark, source_dir)
    return {"stg_customers": customers, "stg_products": products, "stg_orders": orders, "stg_order_items": items}


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every column the staging layer declares not null."""
    return qual.check_not_null(_staged_map(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values repeated in columns the staging layer declares unique."""
    return qual.check_unique(_staged_map(spark, source_dir))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category and status values outside their accepted lists."""
    return qual.check_accepted_values(_staged_map(spark, source_dir))


def check_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """All declared checks over a fresh build; the report is stored with the build.

    Use :func:`larder.operators.quality.gate` (or the command line) to fail a
    run on any failing check.
    """
    build = _plans(spark, source_dir)
    relations = {name: build.relation(name) for name, *_ in qual.DECLARED_CHECKS}
    report = qual.suite_report(spark, relations)
    return build.warehouse.write_table(report, build.namespace("fct_revenue"), "check_suite_report")


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines without their order or product, and orders without their customer."""
    s = _sources(spark, source_dir)
    return qual.check_relationships(s.lines, s.orders, s.products, s.customers)


def check_positive_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-positive list prices, quantities and unit prices."""
    s = _sources(spark, source_dir)
    return qual.check_positive_values(s.products, s.lines)


def check_line_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored line totals more than 0.01 from quantity times unit price."""
    return qual.check_line_total(fct_order_items(spark, source_dir))


def check_cancelled_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled orders carrying positive revenue in the stored order fact."""
    build = _plans(spark, source_dir)
    stored = build.warehouse.write_table(
        ords.fct_orders(build.stg_orders, build.stg_order_items), build.namespace("fct_revenue"), "fct_orders"
    )
    return qual.check_cancelled_revenue(stored)


def check_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers whose total differs from the sum of their lines."""
    _, _, orders, items = _staged(spark, source_dir)
    return qual.check_order_totals(orders, items)


def check_order_after_signup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders dated before their customer's account was created."""
    customers, _, orders, _ = _staged(spark, source_dir)
    return qual.check_order_after_signup(orders, customers)


def check_retired_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines for retired products."""
    s = _sources(spark, source_dir)
    return qual.check_retired_products(s.lines, s.products)


def check_email_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts whose email is not shaped like an address."""
    return qual.check_email_format(_sources(spark, source_dir).customers)


def check_order_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders dated after 2026-01-01."""
    return qual.check_order_date_range(_sources(spark, source_dir).orders, as_of=dt.date(2026, 1, 1))


FRESHNESS_SOURCES = ("shop_customers", "customer_updates", "shop_orders", "order_lines", "order_updates")


def check_source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age of each raw source's newest loaded row, as ok, warn or error."""
    s = _sources(spark, source_dir)
    return qual.check_source_freshness({name: s.table(name) for name in FRESHNESS_SOURCES})


def check_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consecutive feed changes of an order that break its lifecycle."""
    return qual.check_status_transitions(_sources(spark, source_dir).order_updates)


RAW_TABLES = (
    "shop_customers",
    "customer_updates",
    "shop_products",
    "product_versions",
    "shop_orders",
    "order_lines",
    "order_updates",
)


def check_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows delivered more than once and keys held by several rows, per raw table."""
    s = _sources(spark, source_dir)
    return qual.check_duplicate_rows({name: s.table(name) for name in RAW_TABLES})


# --- history and change feeds ----------------------------------------------------------


def current_order_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extracted orders with the change feed merged in, stored."""
    build = _plans(spark, source_dir)
    s = build.sources
    state = hist.current_order_state(s.orders, s.order_updates)
    return build.warehouse.write_table(state, build.namespace("fct_revenue"), "current_orders")


def current_customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts with their newest profile edit applied, stored."""
    build = _plans(spark, source_dir)
    s = build.sources
    profile = hist.current_customer_profile(s.customers, s.customer_updates)
    return build.warehouse.write_table(profile, build.namespace("customer_history"), "current_customer_profile")


def scd2_product_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of list prices and active flags, stored."""
    build = _plans(spark, source_dir)
    history = hist.scd2_product_prices(build.sources.product_versions)
    return build.warehouse.write_table(history, build.namespace("dim_product"), "product_price_history")


def scd2_customer_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of names, email and city, stored."""
    build = _plans(spark, source_dir)
    s = build.sources
    history = hist.scd2_customer_details(s.customers, s.customer_updates)
    return build.warehouse.write_table(history, build.namespace("dim_customer"), "customer_detail_history")


def price_realization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid revenue against revenue at the list price of the order date, per product and month."""
    build = _plans(spark, source_dir)
    prices = build.warehouse.write_table(
        hist.scd2_product_prices(build.sources.product_versions), build.namespace("dim_product"), "product_price_history"
    )
    return hist.price_realization(build.completed_lines, prices)


def order_lifecycle_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from placement to completion or cancellation, from the feed."""
    return hist.order_lifecycle_times(_sources(spark, source_dir).order_updates)


def late_arrivals_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes arriving more than a day late, per feed and arrival day."""
    s = _sources(spark, source_dir)
    return hist.late_arrivals({"order_updates": s.order_updates, "customer_updates": s.customer_updates})


def clean_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated lines with a reason; passing lines and quarantined lines stored apart."""
    build = _plans(spark, source_dir)
    s = build.sources
    checked = hist.clean_order_lines(s.lines, s.orders, s.products)
    ns = build.namespace("completed_lines")
    staged = build.warehouse.write_table(checked, ns, "order_lines_checked")
    clean = build.warehouse.write_table(staged.where("reason IS NULL"), ns, "order_lines_clean")
    quarantine = build.warehouse.write_table(staged.where("reason IS NOT NULL"), ns, "order_lines_quarantine")
    return clean.unionByName(quarantine)


# --- time series -------------------------------------------------------------------------


def _daily(spark: SparkSession, source_dir: str):
    _, _, orders, items = _staged(spark, source_dir)
    return orders, ords.fct_daily_sales(ords.fct_orders(orders, items))


def daily_sales_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily totals with a zero row for every day without orders."""
    orders, daily = _daily(spark, source_dir)
    return ts.daily_sales_filled(orders, daily)


def revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with change, running total and three-month moving average."""
    orders, daily = _daily(spark, source_dir)
    return ts.revenue_trend(ts.daily_sales_filled(orders, daily))


def weekday_revenue_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed orders and revenue by ISO day of the week."""
    return ts.weekday_revenue_profile(_plans(spark, source_dir).fct_revenue)


# --- incremental refreshes of the order fact ----------------------------------------------


def incremental_orders_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start from the fact over the extract, then merge the feed in monthly batches of arrival."""
    build = _build(spark, source_dir)
    s = build.sources
    merge = inc.OrderFactMerge(build.warehouse, build.namespace("fct_revenue"))
    merge.initialize(stg.stg_orders(s.orders), s.lines)
    return inc.merge_in_arrival_batches(merge, s.order_updates, s.lines, period="month")


def incremental_orders_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append-only refresh of the order fact with new orders from the feed."""
    build = _build(spark, source_dir)
    s = build.sources
    items = stg.stg_order_items(s.lines)
    ns = build.namespace("fct_revenue")
    build.warehouse.write_table(ords.fct_orders(stg.stg_orders(s.orders), items), ns, "fct_orders_appended")
    return inc.append_new_orders(build.warehouse, ns, "fct_orders_appended", s.order_updates, items)


def incremental_orders_delete_insert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh of the month-partitioned order fact by replacing touched months."""
    build = _build(spark, source_dir)
    s = build.sources
    items = stg.stg_order_items(s.lines)
    orders = stg.stg_orders(s.orders)
    ns = build.namespace("fct_revenue")
    inc.store_by_month(build.warehouse, ns, "fct_orders_by_month", ords.fct_orders(orders, items))
    return inc.replace_touched_months(build.warehouse, ns, "fct_orders_by_month", orders, s.order_updates, items)


# --- streaming over the order change feed -------------------------------------------------


def _stream(spark: SparkSession, source_dir: str, sinks_for) -> None:
    build = _build(spark, source_dir)
    sinks = sinks_for(build)
    newest = feed.newest_changes(feed.read_feed_stream(spark, source_dir))
    feed.run_until_caught_up(newest, sinks, build.warehouse.path("stream-checkpoints", "order_feed"))
    return sinks


def stream_apply_order_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the feed, read as a stream, into a current-orders table started from the extract."""

    def sinks_for(build: MartBuild):
        sink = feed.CurrentOrdersSink(build.warehouse, build.namespace("fct_revenue"))
        sink.initialize(build.sources.orders)
        return [sink]

    (sink,) = _stream(spark, source_dir, sinks_for)
    return sink.current()


def stream_order_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per current status, maintained from the feed stream."""

    def sinks_for(build: MartBuild):
        sink = feed.VersionedTotalsSink(
            build.warehouse, build.namespace("fct_revenue"), "order_status_counts", ("status",),
            (("orders", "bigint"),), feed.status_deltas,
        )
        sink.initialize(spark)
        transitions = feed.FeedTransitions(build.warehouse, build.namespace("fct_revenue"))
        transitions.initialize(spark)
        return [feed.TransitionSink(transitions, sink)]

    (sink,) = _stream(spark, source_dir, sinks_for)
    return sink.totals.current()


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed orders and revenue per order date, maintained from the feed stream."""

    def sinks_for(build: MartBuild):
        s = build.sources
        revenue = build.warehouse.write_table(
            feed.order_revenue_from_lines(s.lines, s.products), build.namespace("fct_revenue"), "order_line_revenue"
        )
        sink = feed.VersionedTotalsSink(
            build.warehouse, build.namespace("fct_revenue"), "daily_completed_revenue", ("order_date",),
            (("completed_orders", "bigint"), ("revenue", "decimal(38,2)")), feed.daily_revenue_deltas(revenue),
        )
        sink.initialize(spark)
        transitions = feed.FeedTransitions(build.warehouse, build.namespace("fct_revenue"))
        transitions.initialize(spark)
        return [feed.TransitionSink(transitions, sink)]

    (sink,) = _stream(spark, source_dir, sinks_for)
    return sink.totals.current()


# --- identity and approximate aggregates ---------------------------------------------------


def customer_identity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts linked through shared emails into people."""
    s = _sources(spark, source_dir)
    return ident.customer_identity_resolution(s.customers, s.customer_updates)


def approx_buyers_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per month of completed orders."""
    return approx_ops.approx_buyers_per_month(stg.stg_orders(_sources(spark, source_dir).orders))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order revenue per month."""
    return approx_ops.approx_order_value_quantiles(_plans(spark, source_dir).fct_revenue)


# --- publishing ----------------------------------------------------------------------------


def publish_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish all three layers into the 'dev' namespaces and check them.

    Returns the published relations; the check verdicts are stored beside the
    marts, and :func:`larder.plans.publish.publish_layers` reports whether the
    run passed.
    """
    return publish(spark, source_dir, environment="dev").relations


# --- calendar and models --------------------------------------------------------------------


def dim_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar of the order date range."""
    return ts.dim_dates(stg.stg_orders(_sources(spark, source_dir).orders))


def rfm_cluster_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Behavioural segments of buyers from k-means on recency, frequency and value."""
    return models.rfm_cluster_segments(_plans(spark, source_dir).fct_revenue)


def repeat_purchase_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each buyer's chance of another completed order within 90 days."""
    return models.repeat_purchase_propensity(_plans(spark, source_dir).fct_revenue)


def customer_lifetime_value_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each buyer's predicted completed revenue over the next twelve months."""
    return models.customer_lifetime_value_forecast(_plans(spark, source_dir).fct_revenue)


def daily_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed revenue forecast for each of the next 28 days."""
    orders, daily = _daily(spark, source_dir)
    return models.daily_revenue_forecast(ts.daily_sales_filled(orders, daily))


def category_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly completed revenue of each category and its share of the month."""
    return prods.category_share_by_month(_lines(spark, source_dir))


def product_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each change of a product's list price in its type-2 history."""
    return hist.product_price_changes(hist.scd2_product_prices(_sources(spark, source_dir).product_versions))


def customer_reactivation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returns of buyers after more than 180 days without a completed order."""
    return cust.customer_reactivation(_plans(spark, source_dir).fct_revenue)


def fulfilment_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of first placement: orders placed, processed, completed and cancelled."""
    return hist.fulfilment_funnel(_sources(spark, source_dir).order_updates)


# --- building blocks of the intermediates --------------------------------------------------


def join_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed orders expanded into their lines, before products are matched."""
    _, _, orders, items = _staged(spark, source_dir)
    return ords.completed_order_lines(orders, items)


def _customer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.customer_order_totals(_plans(spark, source_dir).fct_revenue)


def customer_order_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct completed orders per known customer id."""
    return _customer_totals(spark, source_dir).select("customer_id", "total_orders")


def customer_lifetime_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of completed line totals per known customer id."""
    return _customer_totals(spark, source_dir).select("customer_id", "lifetime_revenue")


def customer_order_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last completed order date per known customer id."""
    return _customer_totals(spark, source_dir).select("customer_id", "first_order_date", "last_order_date")


# --- named sources, audits of the feed, accounts over time -----------------------------------


def load_named_sources(spark: SparkSession, source_dir: str, namespace: str = "bronze") -> DataFrame:
    """Store the raw tables in a source namespace, run the full build from there, and list every stored column."""
    build = MartBuild.open(spark, source_dir)
    named = load_sources(build.warehouse, source_dir, namespace)
    MartBuild(named, build.warehouse, build.environment).build()
    return column_inventory({name: build.warehouse.table(namespace, name) for name in SOURCE_TABLES.values()})


def order_feed_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders on which the full extract and the change feed disagree."""
    s = _sources(spark, source_dir)
    return audit.order_feed_reconciliation(s.orders, s.order_updates)


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late order changes moved each month's completed revenue, by day of arrival."""
    s = _sources(spark, source_dir)
    return audit.revenue_restatement(s.order_updates, s.lines, s.products)


def customer_monthly_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every account at the end of each month, stored as a mart."""
    build = _plans(spark, source_dir)
    s = build.sources
    details = hist.scd2_customer_details(s.customers, s.customer_updates)
    snapshot = acc.customer_monthly_snapshot(s.customers, details, build.fct_revenue)
    return build.warehouse.write_table(snapshot, build.namespace("dim_customer"), "customer_monthly_snapshot")


def personal_data_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts after the personal data of those inactive for 730 days was erased; profile edits are stored likewise."""
    build = _plans(spark, source_dir)
    s = build.sources
    accounts, edits = acc.erase_inactive_accounts(
        s.customers, s.customer_updates, s.orders, as_of=dt.date(2026, 1, 1), retention_days=730
    )
    namespace = build.namespace("stg_customers")
    build.warehouse.write_table(edits, namespace, "customer_updates_retained")
    return build.warehouse.write_table(accounts, namespace, "customers_retained").drop("loaded_at")


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to ten active products for every buyer that they have never bought."""
    build = _plans(spark, source_dir)
    return recs.product_recommendations(build.completed_lines, build.sources.customers, build.sources.products)


# --- merged customers, audits of revenue, the nightly run --------------------------------------


def customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One customer per email with all its accounts' orders, stored with the revenue fact under merged ids."""
    build = _plans(spark, source_dir)
    marts = build.namespace("fct_revenue")
    survivors = stg.dedupe_customers(build.stg_customers)
    merged = build.warehouse.write_mart(
        master.merged_revenue(build.fct_revenue, survivors), marts, "fct_revenue_merged", MART_CONTRACTS["fct_revenue"]
    )
    customers = master.customer_master(build.stg_customers, survivors, merged)
    return build.warehouse.write_mart(customers, marts, "customer_master", CUSTOMER_MASTER_CONTRACT)


def refund_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue sold and taken back per category and month."""
    return money.refund_rate_by_category(_lines(spark, source_dir))


def revenue_leakage(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of the money on every order line."""
    customers, products, orders, items = _staged(spark, source_dir)
    return money.revenue_leakage(items, orders, products, customers)


def revenue_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume, price and range effects behind each product's monthly change in revenue."""
    return money.revenue_change_drivers(_lines(spark, source_dir))


def refresh_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the marts, then refresh them from both change feeds and report what changed."""
    build = MartBuild.open(spark, source_dir)
    build.build()
    return refresh(build)
