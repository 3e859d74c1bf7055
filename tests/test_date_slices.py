"""Slices of dated rows answered all at once match a plain count per slice."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.operators.date_slices import distinct_members, largest_members


@pytest.fixture(scope="module")
def made_up(spark):
    rng = random.Random(7)
    days = [20240101 + i for i in range(20)]
    rows = [(rng.randrange(25), rng.choice(days), rng.randrange(4), Decimal(rng.randrange(-50, 900)) / 7) for _ in range(900)]
    rows = [(m, d, c, round(a, 18)) for (m, d, c), a in {r[:3]: r[3] for r in rows}.items()]
    slices = [
        (i, rng.choice(days) - rng.randrange(3), rng.choice(days) + rng.randrange(3), sorted(rng.sample(range(6), rng.randint(1, 4))))
        for i in range(80)
    ]
    slices = [(i, *sorted((s, e)), cells) for i, s, e, cells in slices]
    frame = spark.createDataFrame(rows, "member long, day int, cell long, amount decimal(38,18)").repartition(5)
    asked = spark.createDataFrame([(i, s, e, ",".join(map(str, c))) for i, s, e, c in slices], "slice_id long, start_key int, end_key int, cells string")
    return rows, slices, frame, asked


def _held(rows, start, end, cells):
    return [row for row in rows if start <= row[1] <= end and row[2] in cells]


@pytest.mark.parametrize("parts", [1, 4])
def test_distinct_members(spark, made_up, parts):
    rows, slices, frame, asked = made_up
    twice = frame.unionByName(frame).unionByName(frame.withColumn("member", F.lit(None).cast("long")))
    got = {r.slice_id: r.n for r in distinct_members(twice, "member", asked, parts).collect()}
    for i, *wanted in slices:
        assert got.get(i, 0) == len({row[0] for row in _held(rows, *wanted)})


@pytest.mark.parametrize("parts", [1, 4])
def test_largest_members_with_exact_sums(spark, made_up, parts):
    rows, slices, frame, asked = made_up
    found = largest_members(frame.withColumn("group", F.lit("g")), asked.withColumn("group", F.lit("g")), 3, parts).collect()
    for i, *wanted in slices:
        sums = {}
        for member, _, _, amount in _held(rows, *wanted):
            sums[member] = sums.get(member, 0) + amount
        want = sorted((-amount, member) for member, amount in sums.items())[:3]
        assert sorted((-r.amount, r.member) for r in found if r.slice_id == i)[:3] == want


def test_many_requests_send_each_line_once(spark):
    """Rows that leave the operator are bounded by slices, not by lines times slices."""
    frame = spark.range(40_000).selectExpr("id % 2000 as member", "int(20240101 + id % 20) as day", "0L as cell", "cast(1 as decimal(38,18)) as amount", "'g' as group")
    frame = frame.groupBy("group", "member", "day", "cell").agg(F.sum("amount").alias("amount"))
    asked = spark.range(500).selectExpr("id as slice_id", "20240101 as start_key", "20240131 as end_key", "'0' as cells", "'g' as group")
    found = largest_members(frame, asked, 10, 2)
    assert found.count() <= 500 * 10 * 2
    assert {r.member for r in found.orderBy("slice_id", F.desc("amount"), "member").limit(10).collect()} == set(range(10))
