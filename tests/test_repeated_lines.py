"""Only rows whose key occurs again are compared when one copy of each is chosen."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesmart.operators.dedup import near_keys, split_repeated


def test_split_repeated(spark):
    keys = [*range(3000), *range(0, 3000, 100), None, None]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, v long").repartition(4)
    single, repeated = split_repeated(df, F.col("k"))
    alone, again = [r.k for r in single.collect()], [r.k for r in repeated.collect()]
    assert sorted(alone + again, key=str) == sorted(keys, key=str)
    assert not set(alone) & {None, *range(0, 3000, 100)} and len(set(alone)) == len(alone)
    assert len(alone) > 2800
    nothing, none = split_repeated(df.limit(0), F.col("k"))
    assert nothing.count() == none.count() == 0


def test_near_keys(spark):
    df = spark.range(100_000).selectExpr("nullif(id, 5) as k")
    found = [r.k for r in near_keys(df, F.col("k"), spark.range(0, 100_000, 1000)).collect()]
    assert set(range(0, 100_000, 1000)) <= set(found) and len(found) < 20_000
    assert near_keys(df, F.col("k"), spark.range(0)).count() == 0
