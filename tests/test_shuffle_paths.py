"""With broadcasting switched off, the star and the marts take their shuffle-join
and hot-key paths; results must not change."""

from __future__ import annotations

import pytest

from salesmart.operators.joins import BROADCAST_CONF
from salesmart.plans import marts
from salesmart.plans.build import store_marts, store_star
from salesmart.plans.staging import latest_landed_copies
from salesmart.sources.landing import read_landed
from salesmart.sources.storage import BuildStore
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def unbroadcast(spark, small_dir):
    spark.conf.set(BROADCAST_CONF, "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        store = BuildStore.for_session(spark)
        build_id = store.new_build("shuffle")
        star = store_star(store, build_id, latest_landed_copies(read_landed(spark, f"{small_dir}/order_lines.parquet")))
        built = store_marts(store, build_id, star)
        yield star, built
    finally:
        spark.conf.unset(BROADCAST_CONF)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "name, sql",
    [
        ("mart_region_category", marts.MART_REGION_CATEGORY_SQL),
        ("mart_customer_summary", marts.MART_CUSTOMER_SUMMARY_SQL),
        ("mart_shipping_performance", marts.MART_SHIPPING_PERFORMANCE_SQL),
    ],
)
def test_marts_without_broadcast(unbroadcast, duck, name, sql):
    _, built = unbroadcast
    assert_same_rows(built[name], duck, sql)
