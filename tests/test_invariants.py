"""Laws that hold between tables and queries, on the sf0.01 sample."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.plans import analysis, audit, explore
from salesmart.plans.build import fact_view, store_marts, store_star
from salesmart.plans.marts import mart_monthly_sales
from salesmart.plans.staging import latest_landed_copies, stage_order_lines
from salesmart.sources.landing import read_landed
from salesmart.sources.storage import BuildStore


@pytest.fixture(scope="module")
def world(spark, samples):
    store = BuildStore.for_session(spark)
    build_id = store.new_build("laws")
    landed = read_landed(spark, f"{samples}/sf0.01/order_lines.parquet")
    star = store_star(store, build_id, latest_landed_copies(landed), keep_landed=False)
    return landed, star, store_marts(store, build_id, star)


def _money(df, column):
    return round(df.agg(F.sum(column)).first()[0], 4)


def test_keys_are_one_to_n(world):
    _, star, _ = world
    for dim, key in [
        (star.dim_customer, "customer_key"),
        (star.dim_product, "product_key"),
        (star.dim_location, "location_key"),
        (star.dim_ship_mode, "ship_mode_key"),
    ]:
        keys = sorted(r[0] for r in dim.select(key).collect())
        assert keys == list(range(1, len(keys) + 1))


def test_staging_has_one_row_per_distinct_line(world):
    landed, star, _ = world
    assert star.staging.count() == landed.select(F.col("row_id").cast("long")).distinct().count()


def test_totals_reconcile_across_layers(world):
    _, star, marts = world
    fact_total = _money(star.fact_sales, "sales")
    monthly = marts["mart_monthly_sales"].orderBy(F.col("month").desc()).first()
    assert round(monthly["cumulative_sales"], 4) == fact_total
    assert _money(marts["mart_customer_summary"], "monetary") == fact_total
    located = _money(star.fact_sales.where("location_key is not null"), "sales")
    assert _money(marts["mart_region_category"], "total_sales") == located
    assert _money(marts["mart_shipping_performance"], "total_sales") == located
    assert _money(star.staging, "sales") >= fact_total


def test_query_laws(world):
    landed, star, marts = world
    fact = star.fact_sales
    sizes = analysis.order_size_distribution(fact).collect()
    assert sum(r["lines_per_order"] * r["orders"] for r in sizes) == fact.count()
    summary = marts["mart_customer_summary"]
    assert sum(r["clients"] for r in explore.segment_counts(summary).collect()) == summary.count()
    calendar = analysis.daily_sales_calendar(fact, star.dim_date)
    assert calendar.count() == star.dim_date.count()
    assert _money(calendar, "total_sales") == _money(fact, "sales")
    cohorts = analysis.first_order_cohorts(fact)
    first = {r["cohort_month"]: r["customers"] for r in cohorts.where("months_since = 0").collect()}
    assert sum(first.values()) == star.dim_customer.join(fact.select("customer_key").distinct(), "customer_key").count()
    repeated = audit.check_unique_row_ids(landed)
    extra = repeated.agg(F.sum("occurrences") - F.count(F.lit(1))).first()[0]
    assert extra == landed.count() - landed.select("row_id").distinct().count()


def test_results_do_not_depend_on_partitioning(spark, world):
    _, star, _ = world
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in mart_monthly_sales(fact_view(star)).collect()))
            results.append(sorted(tuple(r) for r in stage_order_lines(star.staging.select(
                *[F.col(c).cast("string").alias(c) for c in star.staging.columns],
                F.lit("f").alias("source_file"),
                F.current_timestamp().alias("ingested_at"),
            )).select("row_id", "sales").collect()))
        assert results[0] == results[2] and results[1] == results[3]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
