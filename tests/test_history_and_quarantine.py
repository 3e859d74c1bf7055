"""Line versions, lines set aside before a build, and the probability of another order.
All order lines here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from salesmart.plans.history import ORDER_LINE_HISTORY_SQL, order_line_history
from salesmart.plans.quarantine import QUARANTINED_LINES_SQL, publish_with_quarantine
from salesmart.plans.retention import customer_return_probability
from salesmart.plans.staging import stage_order_lines
from salesmart.schemas import SOURCE_FIELDS
from salesmart.sources.landing import read_landed
from salesmart.sources.storage import BuildStore
from tests.compare import assert_same_rows, duckdb_over
from tests.golden import GOLDEN_ROWS, landed

DAYS = [dt.datetime(2020, 1, day) for day in range(1, 6)]


def changed(row, **values):
    return tuple(values.get(name, value) for name, value in zip(SOURCE_FIELDS, row))


def test_versions_of_a_restated_line(spark):
    line = changed(GOLDEN_ROWS[0], row_id="7")
    deliveries = [
        landed(spark, [line], at=DAYS[0]),
        landed(spark, [changed(line, row_id="07", customer_name="Ada")], at=DAYS[1]),  # the same once trimmed
        landed(spark, [changed(line, sales="5")], at=DAYS[2]),
        landed(spark, [changed(line, sales="9")], source_file="z.csv", at=DAYS[2]),  # loses to the file before it
        landed(spark, [line, line], at=DAYS[3]),  # back to the first values
        landed(spark, [changed(line, postal_code=None)], at=DAYS[4]),
        landed(spark, [changed(line, row_id="8")], at=DAYS[4]),
    ]
    rows = deliveries[0]
    for delivery in deliveries[1:]:
        rows = rows.unionByName(delivery)
    got = order_line_history(rows).select("row_id", "version", "valid_from", "valid_to", "sales", "postal_code")
    assert sorted(tuple(r) for r in got.collect()) == [
        (7, 1, DAYS[0], DAYS[2], 100.0, "05401"),
        (7, 2, DAYS[2], DAYS[3], 5.0, "05401"),
        (7, 3, DAYS[3], DAYS[4], 100.0, "05401"),
        (7, 4, DAYS[4], None, 100.0, None),
        (8, 1, DAYS[4], None, 100.0, "05401"),
    ]
    assert order_line_history(rows.limit(0)).count() == 0


def test_lines_set_aside_by_hand(spark, tmp_path):
    good = GOLDEN_ROWS[0]
    rows = [
        good,
        changed(good, row_id="2", region="east", city=None),
        changed(good, row_id="3", segment=None, category=None),  # its product has a category elsewhere
        changed(good, row_id="4", product_id="P-bare", category=None),
        changed(good, row_id="5", product_id="P-bare", category="Furniture", sales=None),
    ]
    store = BuildStore(spark, str(tmp_path / "warehouse"))
    got = publish_with_quarantine(store, stage_order_lines(landed(spark, rows)))
    assert {tuple(r) for r in got.collect()} == {
        (2, "region", "accepted_values", "east"),
        (2, "city", "not_null", None),
        (4, "category", "not_null", None),
        (5, "sales", "not_null", None),
    }
    published = store.read(store.latest_published(), "staging")
    assert {r.row_id for r in published.collect()} == {1, 3}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_history_and_quarantine_match_reference_sql(spark, samples, tmp_path, sample):
    folder = f"{samples}/{sample}"
    lines, updates = (read_landed(spark, f"{folder}/{name}.parquet") for name in ("order_lines", "line_updates"))
    duck = duckdb_over(folder)
    assert_same_rows(order_line_history(lines.unionByName(updates)), duck, ORDER_LINE_HISTORY_SQL)
    store = BuildStore(spark, str(tmp_path / "warehouse"))
    staged = stage_order_lines(lines)
    aside = publish_with_quarantine(store, staged)
    assert_same_rows(aside, duck, QUARANTINED_LINES_SQL)
    kept = store.read(store.latest_published(), "staging").count()
    assert kept + aside.select("row_id").distinct().count() == staged.count()


def test_customers_who_order_often_are_likelier_to_return(spark, tmp_path):
    start = dt.date(2020, 1, 1)
    visits = [(customer, day) for customer in range(40) for day in range(0, 800, 20 if customer < 20 else 190 + customer)]
    fact = spark.createDataFrame(
        [(c, f"{c}-{day}", int((start + dt.timedelta(days=day)).strftime("%Y%m%d"))) for c, day in visits],
        "customer_key long, order_id string, order_date_key int",
    )
    customers = spark.createDataFrame([(c, f"C{c}") for c in range(40)], "customer_key long, customer_id string")
    store = BuildStore(spark, str(tmp_path / "warehouse"))
    rows = customer_return_probability(store, "returns", fact, customers).collect()
    assert len(rows) == 80
    latest = max(r.as_of_date for r in rows)
    assert {r.ordered_again for r in rows if r.as_of_date == latest} == {None}
    for r in rows:
        often = int(r.customer_id[1:]) < 20
        assert (r.return_probability > 0.8) if often else (0 <= r.return_probability < 0.8)
        if r.as_of_date < latest and often:
            assert r.ordered_again
    # A first day of business has no outcome to learn from; no lines give no rows.
    first = customer_return_probability(store, "first", fact.where("order_date_key = 20200101"), customers).collect()
    assert {r.return_probability for r in first} == {0.5}
    assert customer_return_probability(store, "none", fact.limit(0), customers).count() == 0
