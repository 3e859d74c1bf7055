"""Approximate summaries stay within their bounds; itemsets match brute force."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart.functions.expressions import day_delay, key_to_month
from salesmart.operators.itemsets import frequent_itemsets, frequent_pairs
from salesmart.operators.joins import frequent_values
from salesmart.plans import analysis
from salesmart.plans.build import store_star
from salesmart.plans.staging import latest_landed_copies
from salesmart.sources.landing import read_landed
from salesmart.sources.storage import BuildStore


@pytest.fixture(scope="module")
def star(spark, samples):
    store = BuildStore.for_session(spark)
    landed = read_landed(spark, f"{samples}/sf0.01/order_lines.parquet")
    return store_star(store, store.new_build("approx"), latest_landed_copies(landed))


def test_approx_customers_within_five_percent(star):
    got = analysis.approx_customers_by_region_month(star.fact_sales, star.dim_location)
    lines = star.fact_sales.where("location_key is not null").join(star.dim_location, "location_key")
    exact = lines.groupBy("region", key_to_month("order_date_key").alias("month")).agg(
        F.count_distinct("customer_key").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    rows = got.join(exact, ["region", "month"], "full").collect()
    assert rows
    for r in rows:
        assert r["customers"] is not None and r["exact"] is not None
        assert 1 <= r["customers"] <= r["lines"]
        allowed = max(0.05 * r["exact"], 1 if r["exact"] < 20 else 0)
        assert abs(r["customers"] - r["exact"]) <= allowed


def test_approx_delay_quantiles_meet_rank_bounds(star):
    got = {r["ship_mode"]: r for r in analysis.approx_ship_delay_quantiles(star.fact_sales, star.dim_ship_mode).collect()}
    lines = star.fact_sales.join(star.dim_ship_mode, "ship_mode_key").select(
        "ship_mode", day_delay("ship_date_key", "order_date_key").alias("d")
    )
    delays = {}
    for r in lines.collect():
        delays.setdefault(r["ship_mode"], []).append(r["d"])
    assert set(got) == set(delays)
    for mode, values in delays.items():
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[mode][col]
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - q - 0.01) * n


def test_approx_top_products_thresholds(star):
    got = {r["product_id"]: r["est_lines"] for r in analysis.approx_top_products(star.fact_sales, star.dim_product).collect()}
    lines = star.fact_sales.join(star.dim_product, "product_key")
    n = lines.count()
    exact = {r["product_id"]: r["count"] for r in lines.groupBy("product_id").count().collect()}
    for pid, count in exact.items():
        if count > 0.01 * n:
            assert pid in got
        if count < 0.009 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.001 * n


def test_frequent_values_of_skewed_input(spark):
    rng = random.Random(3)
    keys = ["hot"] * 3000 + [f"k{rng.randint(0, 500)}" for _ in range(7000)]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(6)
    got = {r["k"]: r["est_count"] for r in frequent_values(df, "k", 0.0015).collect()}
    exact = Counter(keys)
    assert {key for key, count in exact.items() if count > 0.0015 * len(keys)} <= set(got)
    for key, est in got.items():
        assert exact[key] <= est <= exact[key] + 0.00003 * len(keys)
    assert frequent_values(df.limit(0), "k", 0.01).count() == 0


def _brute_force(baskets, min_support):
    found = {}
    items_by_basket = {}
    for b, i in baskets:
        items_by_basket.setdefault(b, set()).add(i)
    all_items = sorted({i for _, i in baskets})
    for size in range(2, len(all_items) + 1):
        level = {}
        for combo in itertools.combinations(all_items, size):
            support = sum(1 for items in items_by_basket.values() if set(combo) <= items)
            if support >= min_support:
                level[combo] = support
        if not level:
            break
        found.update(level)
    return found


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(11)
    items = [f"p{i}" for i in range(8)]
    baskets = []
    for b in range(60):
        size = rng.randint(1, 5)
        for item in rng.sample(items, size):
            baskets.append((f"o{b}", item))
    baskets += [("o-big", item) for item in items]
    df = spark.createDataFrame(baskets, "basket string, item string")
    want = _brute_force(baskets, 4)
    got = {tuple(r["items"]): r["support"] for r in frequent_itemsets(df, 4).collect()}
    assert got == want
    pairs = {(r["item_a"], r["item_b"]): r["support"] for r in frequent_pairs(df, 4).collect()}
    assert pairs == {k: v for k, v in want.items() if len(k) == 2}


def test_frequent_product_sets_threshold(star):
    sets = analysis.frequent_product_sets(star.fact_sales, star.dim_product)
    orders = star.fact_sales.select("order_id").distinct().count()
    threshold = max(3, math.ceil(0.0001 * orders))
    rows = sets.collect()
    assert all(r["orders"] >= threshold and r["size"] == len(r["items"]) >= 2 for r in rows)
    assert all(list(r["items"]) == sorted(r["items"]) for r in rows)
    listed = {tuple(r["items"]) for r in rows}
    for items in listed:
        for sub in itertools.combinations(items, len(items) - 1):
            if len(sub) >= 2:
                assert sub in listed


def test_big_baskets_are_paired_on_a_grid(spark):
    rng = random.Random(5)
    items = [f"p{i:02d}" for i in range(30)]
    baskets = [("giant", item) for item in items]
    for b in range(40):
        for item in rng.sample(items, rng.randint(1, 4)):
            baskets.append((f"o{b}", item))
    df = spark.createDataFrame(baskets, "basket string, item string")
    # Chunks of 5 items split the giant basket.
    grid = {(r["item_a"], r["item_b"]): r["support"] for r in frequent_pairs(df, 2, chunk_items=5).collect()}
    plain = {(r["item_a"], r["item_b"]): r["support"] for r in frequent_pairs(df, 2).collect()}
    want = {k: v for k, v in _brute_force(baskets, 2).items() if len(k) == 2}
    assert grid == plain == want


def _repeated_lines(spark):
    """Made-up baskets in which every item but one comes several times."""
    baskets = [(f"o{b}", item) for b in range(3) for item in ("p1", "p2", "p3")] + [("o3", "p1"), ("o3", "p2")]
    return baskets, spark.createDataFrame(baskets * 4 + [("o4", "p3")], "basket string, item string")


def test_pairs_count_a_basket_once(spark):
    baskets, df = _repeated_lines(spark)
    got = {(r["item_a"], r["item_b"]): r["support"] for r in frequent_pairs(df, 3).collect()}
    assert got == {k: v for k, v in _brute_force(baskets, 3).items() if len(k) == 2}


def test_itemsets_count_a_basket_once(spark):
    baskets, df = _repeated_lines(spark)
    got = {tuple(r["items"]): r["support"] for r in frequent_itemsets(df, 3).collect()}
    assert got == _brute_force(baskets, 3)
