"""Jobs do their own work on every run, and reports follow the caller's filter."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from salesmart import jobs
from salesmart.plans.analysis import customer_lifetime_by_segment, sub_category_trend
from salesmart.session import WAREHOUSE_CONF
from salesmart.sources.storage import BuildStore


def test_a_second_run_writes_a_table_of_its_own(spark, small_dir):
    pattern = f"{spark.conf.get(WAREHOUSE_CONF)}/builds/*/dim_customer"
    before = set(glob.glob(pattern))
    first, second = (jobs.dim_customer_job(spark, small_dir) for _ in range(2))
    assert len(set(glob.glob(pattern)) - before) == 2
    assert sorted(first.collect()) == sorted(second.collect())


def test_queries_answer_from_a_named_build(spark, small_dir):
    """With a build named, the input folder is not even looked at."""
    store = BuildStore.for_session(spark)
    jobs.refresh_warehouse_job(spark, small_dir)
    build = max(glob.glob(f"{store.root}/builds/*-full-*")).rsplit("/", 1)[-1]
    builds = set(glob.glob(f"{store.root}/builds/*"))
    named = (
        jobs.order_date_bounds_job, jobs.region_options_job, jobs.category_options_job, jobs.filter_sales_job,
        jobs.sales_kpis_job, jobs.monthly_trend_job, jobs.sales_by_region_category_job, jobs.top_products_by_name_job,
        jobs.dashboard_report_job,
    )
    stored = [sorted(map(str, job(spark, "/no/such/folder", build=build).collect())) for job in named]
    assert set(glob.glob(f"{store.root}/builds/*")) == builds
    assert stored == [sorted(map(str, job(spark, small_dir).collect())) for job in named]


def test_filter_choices_store_nothing(spark, small_dir):
    store = BuildStore.for_session(spark)
    before = set(glob.glob(f"{store.root}/builds/*"))
    for job in (jobs.order_date_bounds_job, jobs.region_options_job, jobs.category_options_job):
        assert job(spark, small_dir).count() > 0
    assert set(glob.glob(f"{store.root}/builds/*")) == before


def test_empty_lists_are_rejected_before_any_work(spark):
    for empty in ({"regions": []}, {"categories": []}, {"regions": None}):
        with pytest.raises(ValueError, match="at least one"):
            jobs.filter_sales_job(spark, "/no/such/folder", **empty)


def test_dashboard_opens_on_the_published_build(spark, small_dir):
    jobs.publish_with_quarantine_job(spark, small_dir)
    store = BuildStore.for_session(spark)
    published = store.latest_published()
    jobs.refresh_warehouse_job(spark, small_dir)  # fails its checks and is not published
    builds = set(glob.glob(f"{store.root}/builds/*"))
    rows = jobs.open_dashboard_job(spark).collect()
    assert set(glob.glob(f"{store.root}/builds/*")) == builds
    assert sorted(map(str, rows)) == sorted(map(str, jobs.open_dashboard_job(spark, published).collect()))
    total = {name: sum(r.total_sales for r in rows if r.panel == name) for name in ("kpis", "monthly_trend", "region_category", "shipping")}
    assert len({round(value, 2) for value in total.values()}) == 1
    assert {r.region for r in rows if r.panel == "regions"} == {"Central", "East", "South", "West"}
    assert sum(r.clients for r in rows if r.panel == "segments") == sum(r.total_customers for r in rows if r.panel == "kpis")
    assert len([r for r in rows if r.panel == "dates"]) == 1 and len([r for r in rows if r.panel == "top_products"]) == 10


def test_report_panels_agree_with_each_other(spark, small_dir):
    rows = jobs.dashboard_report_job(spark, small_dir).collect()
    total = {p: sum(r.total_sales for r in rows if r.panel == p) for p in ("kpis", "monthly_trend", "region_category")}
    assert total["monthly_trend"] == pytest.approx(total["kpis"]) == pytest.approx(total["region_category"])
    assert {r.region for r in rows if r.panel == "region_category"} == {"West", "Central"}
    assert min(r.month for r in rows if r.month) >= dt.date(2022, 3, 1)
    nothing = jobs.dashboard_report_job(spark, small_dir, regions=["Nowhere"]).collect()
    assert [(r.panel, r.total_sales, r.total_orders) for r in nothing] == [("kpis", None, 0)]
    with pytest.raises(ValueError, match="region"):
        jobs.dashboard_report_job(spark, "/no/such/folder", regions=[])


FACT = "customer_key long, product_key long, order_id string, order_date_key int, sales double"


def test_customer_lifetimes_by_hand(spark):
    fact = spark.createDataFrame(
        [(1, 1, "a", 20200105, 10.0), (1, 1, "b", 20200120, 5.0), (1, 1, "c", 20210301, 5.0)]
        + [(2, 1, "d", 20200601, 40.0), (3, 1, "e", 20210101, 1.5)],
        FACT,
    )
    customers = spark.createDataFrame([(1, "Consumer"), (2, "Consumer"), (3, None), (4, "Unused")], "customer_key long, segment string")
    assert {tuple(r) for r in customer_lifetime_by_segment(fact, customers).collect()} == {
        ("Consumer", 2020, 2, 30.0, 30.0, 1.5, 1.5),
        (None, 2021, 1, 1.5, 1.5, 1.0, 1.0),
    }


def test_sub_category_trend_by_hand(spark):
    fact = spark.createDataFrame(
        [(1, 1, "a", 20200105, 10.0), (1, 2, "a", 20200106, 30.0), (1, 1, "b", 20200301, 15.0), (1, 1, "b", 20200302, 0.0)],
        FACT,
    )
    products = spark.createDataFrame([(1, "Food", "Tea"), (2, "Food", None)], "product_key long, category string, sub_category string")
    january, march = dt.date(2020, 1, 1), dt.date(2020, 3, 1)
    assert {tuple(r) for r in sub_category_trend(fact, products).collect()} == {
        ("Food", "Tea", january, 10.0, 1, None, 25.0),
        ("Food", None, january, 30.0, 1, None, 75.0),
        ("Food", "Tea", march, 15.0, 1, 50.0, 100.0),
    }
