"""Edge cases of the build, each a small change to the hand-worked fixture."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salesmart.plans.build import WAREHOUSE_CHECKS, fact_view, run_quality_checks, store_marts, store_star
from salesmart.plans.marts import mart_monthly_sales, mart_region_category
from salesmart.plans.staging import latest_landed_copies, stage_order_lines
from salesmart.sources.storage import BuildStore
from tests.golden import GOLDEN_ROWS, landed


def _changed(index, field, value, rows=GOLDEN_ROWS):
    out = [list(r) for r in rows]
    out[index][field] = value
    return [tuple(r) for r in out]


def _build(spark, rows):
    store = BuildStore.for_session(spark)
    build_id = store.new_build("edge")
    star = store_star(store, build_id, latest_landed_copies(landed(spark, rows)), keep_landed=False)
    marts = store_marts(store, build_id, star)
    return star, marts, {**star.tables(), "fact_sales": fact_view(star), **marts}


def _failures(tables):
    return {
        (r["table_name"], r["column_name"], r["check_name"]): r["failures"]
        for r in run_quality_checks(tables).collect()
        if r["failures"]
    }


def test_two_null_row_ids_collapse_into_one(spark):
    rows = _changed(3, 0, None, _changed(5, 0, None))
    staged = stage_order_lines(landed(spark, rows))
    assert staged.where("row_id is null").count() == 1
    assert staged.count() == 5


def test_null_customer_leaves_the_fact_and_fails_not_null(spark):
    star, _, tables = _build(spark, _changed(6, 5, None))
    assert fact_view(star).count() == 5
    assert _failures(tables) == {("dim_customer", "customer_id", "not_null"): 1}


def test_null_city_keeps_the_line_with_a_null_key(spark):
    star, _, tables = _build(spark, _changed(6, 9, None))
    assert fact_view(star).where("location_key is null").count() == 1
    failures = _failures(tables)
    assert failures == {("fact_sales", "location_key", "not_null"): 1}


def test_removed_or_repeated_dimension_rows_are_reported(spark):
    _, _, tables = _build(spark, GOLDEN_ROWS)
    removed = {**tables, "dim_product": tables["dim_product"].where("product_id <> 'P-2'")}
    assert _failures(removed) == {("fact_sales", "product_key", "relationships"): 2}
    repeated = {**tables, "dim_ship_mode": tables["dim_ship_mode"].unionByName(tables["dim_ship_mode"].limit(1))}
    assert _failures(repeated) == {("dim_ship_mode", "ship_mode_key", "unique"): 1}


def test_clean_fixture_passes_all_47_checks(spark):
    _, _, tables = _build(spark, GOLDEN_ROWS)
    report = run_quality_checks(tables).collect()
    assert len(report) == len(WAREHOUSE_CHECKS) == 47
    assert all(r["failures"] == 0 for r in report)


def test_zero_month_and_zero_region_give_null_growth_and_share(spark):
    star, _, _ = _build(spark, GOLDEN_ROWS)
    fact = fact_view(star)
    # February's lines sum to zero; West's lines sum to zero.
    feb = F.floor(F.col("order_date_key") / 100) == 201602
    west = F.col("location_key") == 3
    zeroed = fact.withColumn("sales", F.when(feb | west, F.lit(0.0)).otherwise(F.col("sales")))
    monthly = {r["month"]: r["mom_growth_pct"] for r in mart_monthly_sales(zeroed).collect()}
    assert monthly[dt.date(2016, 2, 1)] == -100.0
    assert monthly[dt.date(2016, 4, 1)] is None
    shares = {
        (r["region"], r["category"]): r["pct_of_region_sales"]
        for r in mart_region_category(zeroed, star.dim_location, star.dim_product).collect()
    }
    assert shares[("West", "Furniture")] is None and shares[("West", "Technology")] is None
