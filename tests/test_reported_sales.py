"""Monthly sales as each report showed them. All order lines here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import functools

import pytest
from pyspark.sql import DataFrame

from salesmart import jobs
from salesmart.plans.reported import MONTHLY_SALES_AS_REPORTED_SQL, monthly_sales_as_reported
from salesmart.schemas import SOURCE_FIELDS
from tests.compare import assert_same_rows, duckdb_over, rows_of_spark
from tests.golden import GOLDEN_ROWS, landed


def line(row_id, order_id, order_date, sales, **values):
    values |= {"row_id": row_id, "order_id": order_id, "order_date": order_date, "sales": sales}
    return tuple(values.get(name, value) for name, value in zip(SOURCE_FIELDS, GOLDEN_ROWS[0]))


def test_reports_by_hand(spark):
    january, february = dt.date(2016, 1, 1), dt.date(2016, 2, 1)
    reports = [dt.date(2016, month, 1) for month in (2, 3, 4, 5)]
    deliveries = [
        (dt.datetime(2016, 2, 10), [line("1", "O-1", "2016-01-03", "100"), line("2", "O-1", "2016-01-03", "50")]),
        (dt.datetime(2016, 2, 20), [line("3", "O-2", "2016-02-03", "10"), line("1", "O-1", "2016-01-03", "150")]),
        # Nothing arrives in March. In April one line of O-1 gets dearer and O-2 moves to January.
        (dt.datetime(2016, 4, 30, 23, 59), [line("02", "O-1", "2016-01-03", "250"), line("3", "O-2", "2016-01-31", "10")]),
        # In May the other line of O-1 loses its ship date, so the fact leaves it out.
        (dt.datetime(2016, 5, 1), [line("1", "O-1", "2016-01-03", "150", ship_date=None)]),
    ]
    rows = functools.reduce(DataFrame.unionByName, (landed(spark, lines, at=at) for at, lines in deliveries))
    got = {(r.report_month, r.month): tuple(r)[2:] for r in monthly_sales_as_reported(rows).collect()}
    assert got == {
        (reports[0], january): (200.0, 1, 100 * 200 / 260),
        (reports[0], february): (10.0, 1, None),
        (reports[1], january): (200.0, 1, 100 * 200 / 260),
        (reports[1], february): (10.0, 1, None),
        (reports[2], january): (410.0, 2, 100 * 410 / 260),
        (reports[3], january): (260.0, 2, 100.0),
    }
    assert monthly_sales_as_reported(rows.limit(0)).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_matches_reports_built_one_by_one(spark, samples, size):
    data_dir = f"{samples}/{size}"
    found = jobs.monthly_sales_as_reported_job(spark, data_dir).cache()
    assert_same_rows(found, duckdb_over(data_dir), MONTHLY_SALES_AS_REPORTED_SQL)
    last = found.where(found.report_month == found.agg({"report_month": "max"}).first()[0])
    after = jobs.monthly_sales_after_updates_job(spark, data_dir)
    assert rows_of_spark(last.select("month", "total_sales", "total_orders")) == rows_of_spark(
        after.select("month", "total_sales", "total_orders")
    )
