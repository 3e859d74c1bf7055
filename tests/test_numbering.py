"""Distributed numbering and top-N agree with the single-partition windows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.operators.dedup import ascending, keep_first
from salesmart.operators.numbering import add_quartiles, dense_number, ntile_of_position, top_n_per_group


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_dense_number_matches_row_number(spark, partitions):
    rng = random.Random(partitions)
    rows = [(rng.choice(["a", "b", "c", None]), rng.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v int, id int").repartition(partitions)
    order = [F.col("k").asc_nulls_last(), F.col("v").desc(), F.col("id").asc()]
    got = dense_number(df, order, "n", total_name="total").select("id", "n", "total")
    want = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("n"))
    assert sorted(got.select("id", "n").collect()) == sorted(want.collect())
    assert {r["total"] for r in got.collect()} == {500}


def test_dense_number_of_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert dense_number(df, [F.col("k").asc()], "n").count() == 0


def test_ntile_arithmetic_matches_window(spark):
    for n in range(1, 41):
        df = spark.range(1, n + 1).withColumn("total", F.lit(n))
        got = [r[0] for r in df.orderBy("id").select(ntile_of_position("id", "total", 4)).collect()]
        want = [r[0] for r in df.select(F.ntile(4).over(Window.orderBy("id"))).collect()]
        assert got == want, n
    six = spark.range(1, 7).withColumn("total", F.lit(6))
    assert [r[0] for r in six.orderBy("id").select(ntile_of_position("id", "total", 4)).collect()] == [1, 1, 2, 2, 3, 4]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 5, 7, 2000])
def test_quartiles_match_the_window(spark, size):
    """Unique values, a value that most rows hold, and one that all hold."""
    rng = random.Random(size)
    rows = [(f"c{i:05d}", rng.randrange(10**9) / 7, 1 if rng.random() < 0.6 else rng.randint(2, 9), 4) for i in range(size)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "id string, a double, b long, c int").repartition(3)
    measures = {"qa": -F.col("a").cast("decimal(38,18)"), "qb": F.col("b"), "qc": F.col("c")}
    got = add_quartiles(df, measures, "id").select("id", *measures).collect()
    windows = {name: F.ntile(4).over(Window.orderBy(measure, "id")) for name, measure in measures.items()}
    assert sorted(map(tuple, got)) == sorted(map(tuple, df.withColumns(windows).select("id", *measures).collect()))


def test_top_n_per_group_keeps_exactly_n_on_ties(spark):
    rows = [("g", f"p{i:02d}", 10.0 if i >= 9 else 20.0 - i) for i in range(11)] + [("h", "q", 1.0)]
    df = spark.createDataFrame(rows, "g string, p string, v double")
    top = top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("p").asc()], 10, "rank")
    per_group = {r["g"]: r["count"] for r in top.groupBy("g").count().collect()}
    assert per_group == {"g": 10, "h": 1}
    assert top.where("g = 'g' and rank = 10").first()["p"] == "p09"


def test_keep_first_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 30), rng.choice(["x", "y", None]), rng.randint(0, 5)) for _ in range(400)]
    df = spark.createDataFrame(rows, "k int, s string, v int").repartition(5)
    got = keep_first(df, ["k"], ascending("s") + [-F.col("v")], ["s", "v"]).collect()
    best = {}
    for k, s, v in rows:
        key = (s is None, s or "", -v)
        if k not in best or key < best[k][0]:
            best[k] = (key, (k, s, v))
    assert sorted(tuple(r) for r in got) == sorted(b[1] for b in best.values())


def test_hot_key_split_join_equals_plain_join(spark):
    from salesmart.operators.joins import hot_keys, join_dimension

    # One account owns a third of the lines; a few lines have no account.
    lines = [("hot", i) for i in range(300)] + [(f"c{i % 40}", i) for i in range(600)] + [(None, 1)]
    fact = spark.createDataFrame(lines, "customer_id string, v int").repartition(4)
    dim = spark.createDataFrame([("hot", 1)] + [(f"c{i}", i + 2) for i in range(35)], "customer_id string, k int")
    hot = hot_keys(fact, "customer_id")
    assert "hot" in hot
    for how in ("inner", "left"):
        split = join_dimension(fact, dim, "customer_id", how, max_rows=0, hot=hot)
        plain = fact.join(dim, "customer_id", how)
        assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
