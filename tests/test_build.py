"""Publication: a build is visible only when all checks pass; checks catch planted defects."""

from __future__ import annotations

import datetime as dt

import pytest
from salesmart.operators.quality import (
    check_accepted_values,
    check_not_null,
    check_relationships,
    check_unique,
)
from salesmart.plans.build import published_star, refresh_warehouse
from salesmart.plans.staging import stage_order_lines
from salesmart.sources.storage import BuildStore
from tests.golden import GOLDEN_ROWS, landed


def test_clean_build_is_published_and_a_failing_one_is_not(spark, tmp_path):
    store = BuildStore(spark, str(tmp_path / "warehouse"))
    assert store.latest_published() is None
    report = refresh_warehouse(store, landed(spark))
    rows = {r["table_name"]: (r["row_count"], r["complete"]) for r in report.collect()}
    assert len(rows) == 12 and all(complete for _, complete in rows.values())
    assert rows["fact_sales"][0] == 6 and rows["dim_date"][0] == 90
    first = store.latest_published()
    assert first is not None

    # Two lines with a region outside the domain fail one check.
    bad = list(GOLDEN_ROWS[5])
    bad[12] = "North"
    failing = refresh_warehouse(store, landed(spark, GOLDEN_ROWS[:5] + [tuple(bad)]))
    assert {r["complete"] for r in failing.collect()} == {False}
    assert store.latest_published() == first
    build_id, star, marts = published_star(store)
    assert build_id == first and star.fact_sales.count() == 6


def test_header_only_input_gives_empty_tables(spark, tmp_path):
    store = BuildStore(spark, str(tmp_path / "empty"))
    report = refresh_warehouse(store, landed(spark, []))
    assert {r["row_count"] for r in report.collect()} == {0}


def test_checks_report_planted_defects(spark):
    df = spark.createDataFrame(
        [(1, "East"), (1, "East"), (2, None), (3, "North"), (4, "North"), (None, "west ")],
        "k int, region string",
    )
    assert check_unique(df, "k").count() == 1
    assert check_not_null(df, "k").count() == 1
    outside = {r["value"]: r["rows"] for r in check_accepted_values(df, "region", ["East", "West"]).collect()}
    assert outside == {"North": 2, "west ": 1}
    parent = spark.createDataFrame([(1,), (2,)], "k int")
    assert sorted(r["k"] for r in check_relationships(df, "k", parent, "k").collect()) == [3, 4]


def test_staging_rules_on_edge_cases(spark):
    early, late = dt.datetime(2016, 5, 1), dt.datetime(2016, 6, 1)
    row = list(GOLDEN_ROWS[2])
    newer = row[:17] + ["150.0"]
    same_time_other_file = row[:17] + ["90.0"]
    rows = landed(spark, [tuple(row)], "landing/a.csv", early)
    rows = rows.unionByName(landed(spark, [tuple(newer)], "landing/b.csv", late))
    rows = rows.unionByName(landed(spark, [tuple(same_time_other_file)], "landing/c.csv", late))
    # A no-break space around a name is trimmed.
    spaced = list(GOLDEN_ROWS[3])
    spaced[6] = " Cy "
    rows = rows.unionByName(landed(spark, [tuple(spaced)], "landing/a.csv", early))
    staged = {r["row_id"]: r for r in stage_order_lines(rows).collect()}
    assert staged[2]["sales"] == 150.0
    assert staged[3]["customer_name"] == "Cy"


def test_text_that_does_not_cast_fails_even_in_a_losing_copy(spark):
    good = landed(spark, [GOLDEN_ROWS[2]], "landing/b.csv", dt.datetime(2016, 6, 1))
    broken = list(GOLDEN_ROWS[2])
    broken[17] = "ten"
    rows = good.unionByName(landed(spark, [tuple(broken)], "landing/a.csv", dt.datetime(2016, 5, 1)))
    with pytest.raises(Exception, match="cannot parse"):
        stage_order_lines(rows).collect()


def test_null_ship_mode_leaves_the_fact(spark, tmp_path):
    store = BuildStore(spark, str(tmp_path / "nulls"))
    row = list(GOLDEN_ROWS[6])
    row[4] = None
    report = refresh_warehouse(store, landed(spark, GOLDEN_ROWS[:6] + [tuple(row)]))
    counts = {r["table_name"]: r["row_count"] for r in report.collect()}
    assert counts["staging"] == 6 and counts["fact_sales"] == 5


def test_applying_a_delivery_twice_or_in_pieces_changes_nothing(spark):
    from salesmart.plans.staging import latest_landed_copies, merge_landed, type_landed

    base = latest_landed_copies(landed(spark))
    restated = list(GOLDEN_ROWS[4])
    restated[17] = "333.0"
    new_line = list(GOLDEN_ROWS[6])
    new_line[0] = "9"
    delivery = landed(spark, [tuple(restated), tuple(new_line)], "landing/u.csv", dt.datetime(2016, 7, 1))
    once = merge_landed(base, [delivery])
    twice = merge_landed(once, [delivery])
    pieces = merge_landed(merge_landed(base, [delivery.where("row_id = '9'")]), [delivery.where("row_id = '4'")])

    def rows(df):
        return sorted(tuple(r) for r in type_landed(df).collect())

    assert rows(once) == rows(twice) == rows(pieces)
    assert len(rows(once)) == 7
