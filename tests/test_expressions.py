"""Column expressions: rounding, trimming, exact money sums and strict parsing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.functions.expressions import (
    key_to_date,
    money_sum,
    money_units,
    parse_double,
    parse_iso_date,
    parse_long,
    round2,
    trim_spaces,
)


def test_round2_halves_away_from_zero(spark):
    df = spark.createDataFrame([(x,) for x in [0.125, -0.125, 2.675, 55.555, -0.001, 0.0, 12.344999]], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    assert got == [0.13, -0.13, 2.68, 55.56, 0.0, 0.0, 12.34]
    # Negative zero is removed.
    assert str(got[4]) == "0.0"


def test_trim_spaces_keeps_tabs_and_inner_spaces(spark):
    df = spark.createDataFrame([("  Ada  Lovelace  ",), ("Bob\t",), (None,), (" x ",)], "s string")
    got = [r[0] for r in df.select(trim_spaces("s")).collect()]
    assert got == ["Ada  Lovelace", "Bob\t", None, "x"]


def test_money_sum_is_exact_and_order_independent(spark):
    values = [0.1] * 10 + [1234.5678, 0.0001, 99999.9999]
    df = spark.createDataFrame([(v,) for v in values], "sales double")
    one = df.repartition(1).agg(money_sum("sales")).first()[0]
    many = df.repartition(7).agg(money_sum("sales")).first()[0]
    assert one == many == 101235.5678
    empty = df.where("sales < 0").agg(money_sum("sales")).first()[0]
    assert empty is None


def test_strict_parsers_accept_valid_text(spark):
    df = spark.createDataFrame([("42", "2024-02-29", "10.50")], "a string, b string, c string")
    row = df.select(parse_long("a"), parse_iso_date("b"), parse_double("c"), key_to_date(F.lit(20240229))).first()
    assert row[0] == 42 and str(row[1]) == "2024-02-29" and row[2] == 10.5 and str(row[3]) == "2024-02-29"


@pytest.mark.parametrize(
    "column, text",
    [("a", "4x2"), ("b", "2023-02-30"), ("c", "ten"), ("c", "12d"), ("c", "0x1p3"), ("c", "NaN")],
)
def test_strict_parsers_fail_the_job(spark, column, text):
    values = {"a": "1", "b": "2024-01-01", "c": "1.0"}
    values[column] = text
    df = spark.createDataFrame([(values["a"], values["b"], values["c"])], "a string, b string, c string")
    with pytest.raises(Exception, match="cannot parse"):
        df.select(parse_long("a"), parse_iso_date("b"), parse_double("c")).collect()


def test_small_amounts_are_not_rounded_away(spark):
    assert spark.createDataFrame([(0.00004,)] * 3, "sales double").agg(money_sum("sales")).first()[0] == 0.00012


def test_large_amounts_sum_exactly(spark):
    """Made-up amounts far beyond ten billion."""
    df = spark.createDataFrame([(1e15,), (0.25,), (2e10,), (-0.125,), (1e12,)], "sales double")
    assert df.agg(money_sum("sales")).first()[0] == 1e15 + 2e10 + 1e12 + 0.125
    totals = df.groupBy("sales").agg(F.sum(money_units("sales")).alias("units"))
    assert totals.agg(F.sum("units").cast("double")).first()[0] == 1e15 + 2e10 + 1e12 + 0.125
