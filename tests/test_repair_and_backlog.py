"""Repaired lines and the shipping backlog, by hand and against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import backlog, repair
from salesmart.plans.staging import stage_order_lines
from salesmart.session import warehouse_root
from salesmart.sources.landing import read_landed
from salesmart.sources.storage import BuildStore
from tests.compare import assert_same_rows, duckdb_over
from tests.golden import GOLDEN_ROWS, landed


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [(jobs.repair_order_lines_job, repair.REPAIRED_VALUES_SQL), (jobs.shipping_backlog_by_day_job, backlog.SHIPPING_BACKLOG_SQL)],
)
def test_results_match_their_sql(spark, samples, size, job, sql):
    assert_same_rows(job(spark, f"{samples}/{size}"), duckdb_over(f"{samples}/{size}"), sql)


def test_mended_lines_need_no_repair_and_keep_their_sales(spark, small_dir):
    staged = stage_order_lines(read_landed(spark, f"{small_dir}/order_lines.parquet"))
    mended = repair.with_repairs(staged)
    assert mended.where(F.size("repairs") > 0).count() > 0
    assert repair.with_repairs(mended.drop("repairs")).where(F.size("repairs") > 0).count() == 0
    total = (F.count(F.lit(1)), F.sum(F.col("sales").cast("decimal(38,18)")))
    assert mended.agg(*total).first() == staged.agg(*total).first()


def lines(spark, changes):
    """Made-up lines of a sample order with some fields replaced."""
    names = ["row_id", "order_id", "order_date", "ship_date", "ship_mode"]
    rows = []
    for i, change in enumerate(changes):
        row = dict(zip(names, GOLDEN_ROWS[0])) | {"row_id": str(i)} | change
        rows.append((*(row[name] for name in names), *GOLDEN_ROWS[0][5:]))
    return stage_order_lines(landed(spark, rows, "a.csv", dt.datetime(2016, 5, 1)))


def test_lost_values_come_from_the_order_if_it_agrees(spark, tmp_path):
    staged = lines(
        spark,
        [{"order_id": "A", "ship_mode": " first class\t"}, {"order_id": "A", "ship_mode": None}]
        + [{"order_id": "B", "ship_date": None}, {"order_id": "B", "ship_date": "2016-01-07"}, {"order_id": "B", "ship_date": "2016-01-08"}],
    )
    store = BuildStore(spark, str(tmp_path / "warehouse"))
    found = sorted(map(tuple, repair.publish_repaired(store, staged).collect()))
    assert found == [(0, "ship_mode", " first class\t", "First Class"), (1, "ship_mode", None, "First Class")]
    assert store.read(store.latest_published(), "staging").count() == 5
    assert warehouse_root(spark) not in store.root


def test_backlog_by_hand(spark):
    day = [dt.date(2016, 1, d) for d in range(1, 6)]
    staged = lines(
        spark,
        [
            {"order_date": "2016-01-01", "ship_date": "2016-01-03", "ship_mode": "First Class"},
            {"order_date": "2016-01-03", "ship_date": "2016-01-03", "ship_mode": "First Class"},
            {"order_date": "2016-01-04", "ship_date": "2016-01-01", "ship_mode": "First Class"},
            {"order_date": "2016-01-02", "ship_date": None, "ship_mode": None},
            {"order_date": None, "ship_date": "2016-01-09", "ship_mode": "Same Day"},
        ],
    )
    amount = float(GOLDEN_ROWS[0][17])
    found = {(r.day, r.ship_mode): (r.waiting_lines, r.waiting_sales, r.undated_lines) for r in backlog.shipping_backlog_by_day(staged).collect()}
    assert found == {(d, "First Class"): (1, amount, 0) if d < day[2] else (0, 0.0, 0) for d in day[:4]} | {
        (d, None): (0, 0.0, int(d >= day[1])) for d in day[:4]
    }
    assert backlog.shipping_backlog_by_day(staged.limit(0)).count() == 0
