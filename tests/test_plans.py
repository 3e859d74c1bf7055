"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from salesmart.operators.dedup import ascending, keep_first, split_repeated
from salesmart.operators.numbering import dense_number, top_n_per_group
from salesmart.plans import explore, marts
from salesmart.plans.backlog import shipping_backlog_by_day
from salesmart.plans.build import fact_view, store_star
from salesmart.plans.staging import latest_landed_copies, stage_order_lines
from salesmart.sources.landing import read_landed
from salesmart.sources.storage import BuildStore

PYTHON_EVALUATION = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def star(spark, small_dir):
    store = BuildStore.for_session(spark)
    landed = read_landed(spark, f"{small_dir}/order_lines.parquet")
    return store_star(store, store.new_build("plans"), latest_landed_copies(landed), keep_landed=False)


def test_staging_cuts_copies_before_the_shuffle(spark, small_dir):
    plan = plan_of(stage_order_lines(read_landed(spark, f"{small_dir}/order_lines.parquet")))
    # A group limit on each side of the exchange: map tasks keep one row per line.
    assert plan.count("WindowGroupLimit") >= 2
    assert not any(name in plan for name in PYTHON_EVALUATION)


def test_top_n_is_limited_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("g"), F.col("id").alias("v"))
    plan = plan_of(top_n_per_group(df, ["g"], [F.col("v").desc()], 10, "rank"))
    assert plan.count("WindowGroupLimit") >= 2


def test_keep_first_plan(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    assert "WindowGroupLimit" in plan_of(keep_first(df, ["k"], ascending("v"), ["v"]))


def test_slice_prunes_years_and_pushes_the_day_range(star):
    sliced = explore.filter_sales(star.fact_sales, star.dim_location, star.dim_product, **explore.DEFAULT_FILTER)
    plan = plan_of(explore.sales_kpis(sliced))
    assert "PartitionFilters: [isnotnull(order_year" in plan
    assert "GreaterThanOrEqual(order_date_key,20210101)" in plan
    assert "LessThanOrEqual(order_date_key,20220630)" in plan
    assert "In(region, [East,West])" in plan


def test_marts_read_only_needed_columns(star):
    plan = plan_of(marts.mart_monthly_sales(fact_view(star)))
    assert "ReadSchema: struct<order_id:string,order_date_key:int,sales:double>" in plan
    assert not any(name in plan for name in PYTHON_EVALUATION)


def test_distributed_numbering_never_moves_the_rows(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        dense_number(df, [F.col("k").asc()], "n").explain()
    rows_side, offsets_side = out.getvalue().split("BroadcastExchange", 1)
    # The numbered rows go from the checkpoint straight into the join; only the
    # per-slice offsets (one row per partition) meet in a single partition.
    assert "Exchange" not in rows_side
    assert "Exchange SinglePartition" in offsets_side


def test_orders_are_counted_for_the_best_products_only(star):
    plan = plan_of(marts.mart_top_products(star.fact_sales, star.dim_product))
    counting = [line for line in plan.splitlines() if "count(" in line and "order_id" in line]
    assert counting and not any("sum(" in line for line in counting)


def test_backlog_goes_through_the_lines_once(star):
    # The lines are summed up and stored before; what is returned does not read them again.
    assert "order_date" not in plan_of(shipping_backlog_by_day(star.staging))


def test_repeated_keys_are_counted_once_for_both_parts(spark):
    df = spark.range(1000).select((F.col("id") % 900).alias("k"))
    for part in split_repeated(df, F.col("k")):
        assert "Aggregate" not in plan_of(part)
