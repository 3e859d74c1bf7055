"""Runnable jobs: each takes a session and the folder holding the input tables
(``order_lines.parquet``, ``line_updates.parquet``, ``filter_requests.parquet``,
``csv_text.parquet``) and returns its result as a DataFrame.

Jobs that produce warehouse tables store them in a new build folder under the
session's warehouse root (see ``salesmart.session.warehouse_root``) and return
the stored table read back, so the result is exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans import analysis, audit, explore, requests
from salesmart.plans.backlog import shipping_backlog_by_day
from salesmart.plans.build import (
    fact_view,
    incremental_refresh,
    refresh_warehouse,
    refresh_warehouse_from_files,
    run_quality_checks,
    store_marts,
    store_star,
    stored_build,
)
from salesmart.plans.compare import compare_builds
from salesmart.plans.history import order_line_history
from salesmart.plans.quarantine import publish_with_quarantine
from salesmart.plans.repair import publish_repaired
from salesmart.plans.reported import monthly_sales_as_reported
from salesmart.plans.retention import customer_return_probability
from salesmart.plans.staging import (
    diff_against_staging,
    latest_landed_copies,
    merge_landed,
    stage_csv_rows,
    stage_order_lines,
    type_landed,
)
from salesmart.plans.warehouse import (
    Star,
    dim_customer,
    dim_date,
    dim_location,
    dim_product,
    dim_ship_mode,
    lines_with_keys,
)
from salesmart.sources.csv_lines import parse_csv_lines
from salesmart.sources.landing import read_landed, read_table_file
from salesmart.sources.line_table import LineTable
from salesmart.sources.storage import BuildStore
from salesmart.streaming import landing as landing_streams

DEFAULT_FILTER = explore.DEFAULT_FILTER


def _landed(spark: SparkSession, data_dir: str, name: str = "order_lines") -> DataFrame:
    return read_landed(spark, f"{data_dir.rstrip('/')}/{name}.parquet")


def _star(spark: SparkSession, data_dir: str, label: str) -> tuple[BuildStore, str, Star]:
    """The star of the input's order lines, stored in a new build folder that also
    takes the job's own output."""
    store = BuildStore.for_session(spark)
    build_id = store.new_build(label)
    winners = latest_landed_copies(_landed(spark, data_dir))
    return store, build_id, store_star(store, build_id, winners, keep_landed=False)


def _own_table(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    """One table made from the staged lines and stored alone, in a new build folder."""
    store = BuildStore.for_session(spark)
    return store.write(store.new_build(name.replace("_", "-")), name, build(stage_order_lines(_landed(spark, data_dir))))


def _with_marts(spark: SparkSession, data_dir: str, label: str, names) -> tuple[BuildStore, str, Star, dict]:
    store, build_id, star = _star(spark, data_dir, label)
    return store, build_id, star, store_marts(store, build_id, star, names)


# Staging and star ---------------------------------------------------------------------------


def stage_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging: one typed, trimmed row per source line, its latest delivered copy."""
    return _own_table(spark, data_dir, "staging", lambda staging: staging)


def dim_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: one row per customer id, greatest name and segment, key in id order."""
    return _own_table(spark, data_dir, "dim_customer", dim_customer)


def dim_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: one row per product id, greatest name and categories, key in id order."""
    return _own_table(spark, data_dir, "dim_product", dim_product)


def dim_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location dimension: distinct ship-to places keyed in country, region, state, city, postal code order."""
    return _own_table(spark, data_dir, "dim_location", dim_location)


def dim_ship_mode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship-mode dimension: distinct ship modes keyed in name order."""
    return _own_table(spark, data_dir, "dim_ship_mode", dim_ship_mode)


def dim_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar: every day from the earliest to the latest order or ship date."""
    return _own_table(spark, data_dir, "dim_date", dim_date)


def fact_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact: staged lines with the surrogate keys of the five dimensions of the same build."""
    return fact_view(_star(spark, data_dir, "fact")[2])


# Marts ----------------------------------------------------------------------------------------


def _mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _with_marts(spark, data_dir, name.replace("_", "-"), [name])[3][name]


def mart_monthly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales, distinct orders, running total and growth over the previous month present."""
    return _mart(spark, data_dir, "mart_monthly_sales")


def mart_region_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, orders and customers per region and category, with rank and share in the region."""
    return _mart(spark, data_dir, "mart_region_category")


def mart_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling product ids of each category."""
    return _mart(spark, data_dir, "mart_top_products")


def mart_customer_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM per customer: recency, frequency, monetary value, quartile scores and a label."""
    return _mart(spark, data_dir, "mart_customer_summary")


def mart_shipping_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ship mode and region: line count, mean, min and max shipping delay, sales."""
    return _mart(spark, data_dir, "mart_shipping_performance")


# Build, checks, publication -------------------------------------------------------------------


def refresh_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, check and, if all checks pass, publish the whole warehouse."""
    return refresh_warehouse(BuildStore.for_session(spark), _landed(spark, data_dir))


def refresh_warehouse_from_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """The same build from a folder of raw CSV exports instead of landed lines."""
    return refresh_warehouse_from_files(BuildStore.for_session(spark), folder)


def publish_with_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that would fail the checks, with the reasons; the warehouse of all others is published."""
    return publish_with_quarantine(BuildStore.for_session(spark), stage_order_lines(_landed(spark, data_dir)))


def repair_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that lines lost on delivery, restored; the warehouse is built from the mended lines."""
    return publish_repaired(BuildStore.for_session(spark), stage_order_lines(_landed(spark, data_dir)))


def run_quality_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures of the 47 declared checks over the twelve tables of one build."""
    store, build_id, star, marts = _with_marts(spark, data_dir, "checks", None)
    tables = {**star.tables(), "fact_sales": fact_view(star), **marts}
    return store.write(build_id, "_check_report", run_quality_checks(tables))


def sales_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and sales totals of staging, fact and four marts, to check they agree."""
    _, _, star, marts = _with_marts(spark, data_dir, "reconcile", None)
    return audit.sales_reconciliation(star, marts)


def check_fact_relationships_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose surrogate key points at no dimension row (empty for a sound build)."""
    return audit.check_fact_relationships(_star(spark, data_dir, "relationships")[2])


# Dashboard queries ----------------------------------------------------------------------------


def _dashboard_star(spark: SparkSession, data_dir: str, label: str, build: str | None) -> Star:
    """The star of a stored build if one is named, else that of the input's order lines."""
    if build is not None:
        return stored_build(BuildStore.for_session(spark), build)[0]
    return _star(spark, data_dir, label)[2]


def _sliced(spark: SparkSession, data_dir: str, label: str, build: str | None, chosen: dict | None = None) -> DataFrame:
    wanted = DEFAULT_FILTER | (chosen or {})
    explore.check_lists(wanted["regions"] or [], wanted["categories"] or [])
    star = _dashboard_star(spark, data_dir, label, build)
    return explore.filter_sales(star.fact_sales, star.dim_location, star.dim_product, **wanted)


def open_dashboard_job(spark: SparkSession, build: str | None = None) -> DataFrame:
    """What the dashboard opens with, read from the last published build or from a named one."""
    store = BuildStore.for_session(spark)
    build = build or store.latest_published()
    if build is None:
        raise LookupError("no published build yet: run refresh_warehouse first")
    return explore.opening_view(*stored_build(store, build))


def dashboard_report_job(
    spark: SparkSession,
    data_dir: str,
    start_date=explore.DEFAULT_REPORT["start_date"],
    end_date=None,
    regions=explore.DEFAULT_REPORT["regions"],
    categories=None,
    build: str | None = None,
) -> DataFrame:
    """The dashboard's four panels for one filter. A date or list given as None does not
    restrict; without any arguments the report covers West and Central since 15 March 2022."""
    explore.check_lists(regions, categories)
    star = _dashboard_star(spark, data_dir, "report", build)
    return explore.dashboard_report(
        star.fact_sales, star.dim_location, star.dim_product, start_date, end_date, regions, categories
    )


def filter_sales_job(spark: SparkSession, data_dir: str, build: str | None = None, **chosen) -> DataFrame:
    """Fact lines of a date range, regions and categories; what is not given by name comes
    from the default filter. An empty list is rejected before any work."""
    return _sliced(spark, data_dir, "slice", build, chosen)


def sales_kpis_job(spark: SparkSession, data_dir: str, build: str | None = None) -> DataFrame:
    """Headline figures of the default slice: sales, orders, customers, average order value."""
    return explore.sales_kpis(_sliced(spark, data_dir, "kpis", build))


def monthly_trend_job(spark: SparkSession, data_dir: str, build: str | None = None) -> DataFrame:
    """Monthly sales of the default slice with a running total from its first month."""
    return explore.monthly_trend(_sliced(spark, data_dir, "trend", build))


def sales_by_region_category_job(spark: SparkSession, data_dir: str, build: str | None = None) -> DataFrame:
    """Sales of the default slice per region and category."""
    return explore.sales_by_region_category(_sliced(spark, data_dir, "region-category", build))


def top_products_by_name_job(spark: SparkSession, data_dir: str, build: str | None = None) -> DataFrame:
    """The ten best-selling product names of the default slice."""
    return explore.top_products_by_name(_sliced(spark, data_dir, "top-names", build))


def _table_or_lines(spark: SparkSession, data_dir: str, name: str, build: str | None) -> DataFrame:
    """A table of a named build, or else the staged lines that it would be made from."""
    if build is not None:
        return BuildStore.for_session(spark).read(build, name)
    return stage_order_lines(_landed(spark, data_dir))


def order_date_bounds_job(spark: SparkSession, data_dir: str, build: str | None = None) -> DataFrame:
    """First and last order date in the fact: the default range of the date filter."""
    lines = _table_or_lines(spark, data_dir, "fact_sales", build)
    return explore.order_date_bounds(lines if build is not None else lines_with_keys(lines))


def region_options_job(spark: SparkSession, data_dir: str, build: str | None = None) -> DataFrame:
    """Distinct regions of the location dimension, for the region filter."""
    # The dimension holds every place of the lines, so both have the same regions.
    return explore.region_options(_table_or_lines(spark, data_dir, "dim_location", build))


def category_options_job(spark: SparkSession, data_dir: str, build: str | None = None) -> DataFrame:
    """Distinct categories of the product dimension, for the category filter."""
    products = _table_or_lines(spark, data_dir, "dim_product", build)
    if build is None:  # the dimension keeps one category of each product
        products = products.groupBy("product_id").agg(F.max("category").alias("category"))
    return explore.category_options(products)


def segment_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per RFM label, largest first."""
    return explore.segment_counts(mart_customer_summary_job(spark, data_dir))


def shipping_by_speed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipping mart ordered fastest first."""
    return explore.shipping_by_speed(mart_shipping_performance_job(spark, data_dir))


def customer_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RFM mart ordered by monetary value, largest first."""
    return explore.customer_detail(mart_customer_summary_job(spark, data_dir))


# Stored filter requests -----------------------------------------------------------------------


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_file(spark, data_dir, "filter_requests")


def validate_filter_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored filter request: whether it can run, and why not."""
    return requests.validate_filter_requests(_requests(spark, data_dir))


def _per_request(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    star = _star(spark, data_dir, "requests")[2]
    return fn(_requests(spark, data_dir), star.fact_sales, star.dim_location, star.dim_product)


def sales_kpis_by_request_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact headline figures for every valid stored request, in one pass."""
    return _per_request(spark, data_dir, requests.sales_kpis_by_request)


def monthly_trend_by_request_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales and running totals for every valid stored request."""
    return _per_request(spark, data_dir, requests.monthly_trend_by_request)


def region_category_by_request_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per region and category for every valid stored request."""
    return _per_request(spark, data_dir, requests.region_category_by_request)


def top_products_by_request_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling product names for every valid stored request."""
    return _per_request(spark, data_dir, requests.top_products_by_request)


def approx_kpis_by_request_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures for every valid stored request; distinct counts may be estimates."""
    return _per_request(spark, data_dir, requests.approx_kpis_by_request)


# Later deliveries -----------------------------------------------------------------------------


def upsert_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the lines of order_lines, then update that table in place with line_updates."""
    store = BuildStore.for_session(spark)
    table = LineTable(spark, store.table_path(store.new_build("upsert"), "order_lines"))
    table.update(_landed(spark, data_dir))
    table.update(_landed(spark, data_dir, "line_updates"))
    return table.lines()


def order_line_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every order line over both deliveries, with the time it held."""
    store = BuildStore.for_session(spark)
    landed = _landed(spark, data_dir).unionByName(_landed(spark, data_dir, "line_updates"))
    return store.write(store.new_build("history"), "order_line_history", order_line_history(landed))


def monthly_sales_as_reported_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's sales as every monthly report over both deliveries showed them."""
    return monthly_sales_as_reported(_landed(spark, data_dir).unionByName(_landed(spark, data_dir, "line_updates")))


def diff_line_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line of a later delivery classified as insert, update or unchanged, with changed fields."""
    staged = stage_order_lines(_landed(spark, data_dir))
    delivery = stage_order_lines(_landed(spark, data_dir, "line_updates"))
    return diff_against_staging(staged, delivery)


def incremental_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a later delivery into staging and rebuild, check and publish the whole warehouse."""
    store = BuildStore.for_session(spark)
    return incremental_refresh(store, _landed(spark, data_dir), [_landed(spark, data_dir, "line_updates")])


def compare_builds_job(spark: SparkSession, data_dir: str, before: str | None = None, after: str | None = None) -> DataFrame:
    """What differs between two stored builds; one that is not named is built first, ``before``
    from order_lines and ``after`` with line_updates merged in."""
    store = BuildStore.for_session(spark)
    if before is None:
        before = store.new_build("before")
        refresh_warehouse(store, _landed(spark, data_dir), before)
    if after is None:
        after = store.new_build("after")
        incremental_refresh(store, _landed(spark, data_dir), [_landed(spark, data_dir, "line_updates")], after)
    return compare_builds(store, before, after)


def monthly_sales_after_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly sales mart after a later delivery has been merged."""
    store = BuildStore.for_session(spark)
    build_id = store.new_build("after-updates")
    winners = merge_landed(_landed(spark, data_dir), [_landed(spark, data_dir, "line_updates")])
    star = store_star(store, build_id, winners, keep_landed=False)
    return store_marts(store, build_id, star, ["mart_monthly_sales"])["mart_monthly_sales"]


# CSV exports ----------------------------------------------------------------------------------


def read_order_line_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18 text fields of every data line of the CSV exports."""
    return parse_csv_lines(read_table_file(spark, data_dir, "csv_text"))


def load_order_line_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging built from the CSV exports: the last copy of each line in file order wins."""
    store = BuildStore.for_session(spark)
    build_id = store.new_build("csv")
    rows = parse_csv_lines(read_table_file(spark, data_dir, "csv_text"))
    return store.write(build_id, "staging", stage_csv_rows(rows))


# Audits of the landed lines -------------------------------------------------------------------


def check_unique_row_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source line numbers landed more than once, with their row counts."""
    return audit.check_unique_row_ids(_landed(spark, data_dir))


def check_not_null_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every landed column."""
    return audit.check_not_null_columns(_landed(spark, data_dir))


def check_accepted_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship mode, region and segment values outside their domains, with row counts."""
    return audit.check_accepted_values(_landed(spark, data_dir))


def duplicate_line_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repeated line: copies, distinct versions and first and last arrival."""
    return audit.duplicate_line_report(_landed(spark, data_dir))


def customer_attribute_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose staged lines disagree on name or segment."""
    return audit.customer_attribute_conflicts(stage_order_lines(_landed(spark, data_dir)))


def product_attribute_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose staged lines disagree on name, category or sub-category."""
    return audit.product_attribute_conflicts(stage_order_lines(_landed(spark, data_dir)))


def ship_before_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines recorded as shipped before they were ordered."""
    return audit.ship_before_order_lines(stage_order_lines(_landed(spark, data_dir)))


def shipping_backlog_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines waiting to be shipped on each day, per ship mode."""
    return shipping_backlog_by_day(stage_order_lines(_landed(spark, data_dir)))


def late_arriving_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month: lines first landing more than 30 days after their order date."""
    landed = _landed(spark, data_dir)
    return audit.late_arriving_lines(landed, stage_order_lines(landed), days=30)


# Analyses of the star -------------------------------------------------------------------------


def _analysis(spark: SparkSession, data_dir: str, label: str) -> Star:
    return _star(spark, data_dir, label)[2]


def monthly_sales_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trend per region with growth over the region's previous month present."""
    star = _analysis(spark, data_dir, "by-region")
    return analysis.monthly_sales_by_region(star.fact_sales, star.dim_location)


def monthly_sales_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trend per category with growth over the category's previous month present."""
    star = _analysis(spark, data_dir, "by-category")
    return analysis.monthly_sales_by_category(star.fact_sales, star.dim_product)


def category_share_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's sales, rank and share within each order year."""
    star = _analysis(spark, data_dir, "share")
    return analysis.category_share_by_year(star.fact_sales, star.dim_product)


def top_customers_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the most sales in each region."""
    star = _analysis(spark, data_dir, "top-customers")
    return analysis.top_customers_by_region(star.fact_sales, star.dim_location, star.dim_customer)


def first_order_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, orders and sales by months since each customer's first order month."""
    return analysis.first_order_cohorts(_analysis(spark, data_dir, "cohorts").fact_sales)


def shipping_delay_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping delay per ship mode and order month, to see drift over time."""
    star = _analysis(spark, data_dir, "delay")
    return analysis.shipping_delay_by_month(star.fact_sales, star.dim_ship_mode)


def order_size_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and sales by number of lines per order."""
    return analysis.order_size_distribution(_analysis(spark, data_dir, "sizes").fact_sales)


def product_pairs_in_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products bought together in at least three orders."""
    star = _analysis(spark, data_dir, "pairs")
    return analysis.product_pairs_in_orders(star.fact_sales, star.dim_product, min_orders=3)


def frequent_product_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All product sets of two or more held together by enough orders."""
    star = _analysis(spark, data_dir, "itemsets")
    return analysis.frequent_product_sets(star.fact_sales, star.dim_product)


def daily_sales_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, orders and sales for every calendar day, zero on days without orders."""
    star = _analysis(spark, data_dir, "calendar")
    return analysis.daily_sales_calendar(star.fact_sales, star.dim_date)


def days_between_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per returning customer: order days, mean and longest gap between them."""
    star = _analysis(spark, data_dir, "gaps")
    return analysis.days_between_orders(star.fact_sales, star.dim_customer)


def rfm_segment_by_customer_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, value and mean frequency per customer segment and RFM label."""
    return analysis.rfm_segment_by_customer_segment(mart_customer_summary_job(spark, data_dir))


def rfm_cluster_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer clusters learned by k-means from recency, frequency and monetary value."""
    return analysis.rfm_cluster_segments(mart_customer_summary_job(spark, data_dir))


def monthly_sales_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six months of sales forecast per region from a trend and a monthly season."""
    star = _analysis(spark, data_dir, "forecast")
    return analysis.monthly_sales_forecast(star.fact_sales, star.dim_location)


def customer_return_probability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's probability to order again within 90 days, now and 90 days ago."""
    store, build_id, star = _star(spark, data_dir, "returns")
    return customer_return_probability(store, build_id, star.fact_sales, star.dim_customer)


def customer_lifetime_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median lifetime sales and active months of customers, per segment and first year."""
    star = _analysis(spark, data_dir, "lifetime")
    return analysis.customer_lifetime_by_segment(star.fact_sales, star.dim_customer)


def sub_category_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per sub-category with growth and share of the category."""
    star = _analysis(spark, data_dir, "sub-categories")
    return analysis.sub_category_trend(star.fact_sales, star.dim_product)


def segment_sales_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, orders and customers per customer segment and year, with yearly change."""
    star = _analysis(spark, data_dir, "segments")
    return analysis.segment_sales_by_year(star.fact_sales, star.dim_customer)


def ship_mode_mix_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ship mode's share of each region's lines and sales."""
    star = _analysis(spark, data_dir, "ship-mix")
    return analysis.ship_mode_mix_by_region(star.fact_sales, star.dim_location, star.dim_ship_mode)


def sales_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and orders per state, ranked within its region with its share of the region."""
    star = _analysis(spark, data_dir, "states")
    return analysis.sales_by_state(star.fact_sales, star.dim_location)


def repeat_purchase_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first-order cohort: customers ordering again within 30, 90 and 365 days."""
    return analysis.repeat_purchase_rate(_analysis(spark, data_dir, "repeat").fact_sales)


def approx_customers_by_region_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per region and month."""
    star = _analysis(spark, data_dir, "approx-customers")
    return analysis.approx_customers_by_region_month(star.fact_sales, star.dim_location)


def approx_ship_delay_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per ship mode."""
    star = _analysis(spark, data_dir, "approx-delay")
    return analysis.approx_ship_delay_quantiles(star.fact_sales, star.dim_ship_mode)


def approx_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least one percent of the fact's lines, with estimated counts."""
    star = _analysis(spark, data_dir, "approx-top")
    return analysis.approx_top_products(star.fact_sales, star.dim_product)


# Streams ----------------------------------------------------------------------------------------


def _source(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_stage_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging kept current from the order lines read as a stream of landed files."""
    source = _source(data_dir, "order_lines")
    return landing_streams.stage_stream(spark, source, landing_streams.stream_folder(spark, "staging", source))


def stream_apply_line_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later deliveries read as a stream and applied to the stored staging."""
    source = _source(data_dir, "line_updates")
    base = _landed(spark, data_dir)
    folder = landing_streams.stream_folder(spark, "line-updates", source)
    return landing_streams.stage_stream(spark, source, folder, base=base)


def stream_monthly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales, orders and lines maintained from the order-line stream."""
    source = _source(data_dir, "order_lines")
    folder = landing_streams.stream_folder(spark, "monthly", source)
    return landing_streams.stream_monthly_sales(spark, source, folder)


def stream_arrivals_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, lines, late rows and files per arrival day, maintained from the stream."""
    source = _source(data_dir, "order_lines")
    folder = landing_streams.stream_folder(spark, "arrivals", source)
    return landing_streams.stream_arrivals_by_day(spark, source, folder)
