"""Customer clusters and the sales forecast: checked against brute force and held-out data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.functions.expressions import key_to_month
from salesmart.plans import analysis
from salesmart.plans.build import store_marts, store_star
from salesmart.plans.staging import latest_landed_copies
from salesmart.sources.landing import read_landed
from salesmart.sources.storage import BuildStore


@pytest.fixture(scope="module")
def built(spark, samples):
    store = BuildStore.for_session(spark)
    build_id = store.new_build("models")
    landed = read_landed(spark, f"{samples}/sf0.01/order_lines.parquet")
    star = store_star(store, build_id, latest_landed_copies(landed), keep_landed=False)
    return star, store_marts(store, build_id, star, ["mart_customer_summary"])["mart_customer_summary"]


def _monthly_by_region(star):
    lines = star.fact_sales.where("location_key is not null").join(star.dim_location, "location_key")
    rows = (
        lines.groupBy("region", key_to_month("order_date_key").alias("month"))
        .agg(F.sum("sales").alias("y"))
        .collect()
    )
    series = {}
    for r in rows:
        series.setdefault(r["region"], []).append((r["month"], r["y"]))
    return {k: sorted(v) for k, v in series.items()}


def test_forecast_trend_matches_least_squares(built):
    star, _ = built
    forecast = analysis.monthly_sales_forecast(star.fact_sales, star.dim_location, horizon=3).collect()
    series = _monthly_by_region(star)
    assert {r["region"] for r in forecast} == set(series)
    for region, points in series.items():
        t = np.array([(m.year - 2000) * 12 + m.month - 1 for m, _ in points], dtype=float)
        y = np.array([v for _, v in points])
        slope, intercept = np.polyfit(t, y, 1)
        rows = sorted((r for r in forecast if r["region"] == region), key=lambda r: r["months_ahead"])
        assert [r["months_ahead"] for r in rows] == [1, 2, 3]
        for r in rows:
            step = (r["month"].year - 2000) * 12 + r["month"].month - 1
            assert r["trend_sales"] == pytest.approx(intercept + slope * step, rel=1e-6)
            assert r["forecast_sales"] == pytest.approx(r["trend_sales"] * r["seasonal_factor"], rel=1e-9)


def test_forecast_held_out_accuracy(built):
    star, _ = built
    fact = star.fact_sales
    last = fact.agg(F.max("order_date_key")).first()[0]
    cutoff = (last // 10000 - 1) * 10000 + 1231
    history = fact.where(F.col("order_date_key") <= cutoff)
    held_out = _monthly_by_region(type(star)(**{**star.tables(), "fact_sales": fact.where(F.col("order_date_key") > cutoff)}))
    forecast = analysis.monthly_sales_forecast(history, star.dim_location, horizon=6).collect()
    errors, naive_errors = [], []
    past = _monthly_by_region(type(star)(**{**star.tables(), "fact_sales": history}))
    for r in forecast:
        actual = dict(held_out.get(r["region"], [])).get(r["month"])
        if actual:
            errors.append(abs(r["forecast_sales"] - actual) / actual)
            naive = np.mean([v for _, v in past[r["region"]][-12:]])
            naive_errors.append(abs(naive - actual) / actual)
    assert errors
    # The trend-and-season model should not be much worse than a twelve-month mean.
    assert np.mean(errors) <= 1.5 * np.mean(naive_errors) + 0.05


def test_clusters_partition_customers_and_beat_one_cluster(built):
    _, summary = built
    clusters = analysis.rfm_cluster_segments(summary, k=4).collect()
    assert len(clusters) == summary.count()
    assert len({r["customer_id"] for r in clusters}) == len(clusters)
    sizes = {}
    for r in clusters:
        sizes[r["cluster"]] = r["cluster_customers"]
    assert sorted(sizes) == list(range(1, len(sizes) + 1))
    assert sum(sizes.values()) == len(clusters)
    means = {c: next(r["cluster_avg_monetary"] for r in clusters if r["cluster"] == c) for c in sizes}
    assert means[1] == max(means.values())

    features = np.array(
        [[np.log1p(max(r["recency_days"], 0)), np.log1p(r["frequency"]), np.log1p(max(r["monetary"], 0.0))] for r in clusters]
    )
    scaled = (features - features.mean(axis=0)) / features.std(axis=0, ddof=1)
    labels = np.array([r["cluster"] for r in clusters])
    within = sum(((scaled[labels == c] - scaled[labels == c].mean(axis=0)) ** 2).sum() for c in sizes)
    single = ((scaled - scaled.mean(axis=0)) ** 2).sum()
    assert within < 0.6 * single
