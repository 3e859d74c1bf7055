"""Analyses on the star of one build: trends per region and category, shares,
top customers, cohorts, shipping drift, basket analysis, gaps between orders,
approximate summaries, customer clusters and a sales forecast."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.expressions import (
    day_delay,
    growth_pct,
    key_to_date,
    key_to_month,
    key_year,
    money_sum,
    money_units,
    months_between_starts,
    round2,
    share_pct,
    units_to_money,
)
from salesmart.operators.itemsets import frequent_itemsets, frequent_pairs
from salesmart.operators.joins import frequent_values, join_dimension
from salesmart.operators.numbering import top_n_per_group
from salesmart.plans.marts import located_lines, with_trend

_UNITS = "_units"


def _monthly_trend_by(lines: DataFrame, group: str) -> DataFrame:
    monthly = lines.groupBy(group, key_to_month("order_date_key").alias("month")).agg(
        F.sum(money_units("sales")).alias(_UNITS),
        F.count_distinct("order_id").alias("total_orders"),
    )
    return with_trend(monthly, [group]).select(
        group, "month", "total_sales", "total_orders", "cumulative_sales", "mom_growth_pct"
    )


def monthly_sales_by_region(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Monthly trend per region; growth compares with the region's previous month present."""
    return _monthly_trend_by(located_lines(fact, locations), "region")


def monthly_sales_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly trend per category; growth compares with the category's previous month present."""
    lines = join_dimension(fact, products.select("product_key", "category"), "product_key")
    return _monthly_trend_by(lines, "category")


def category_share_by_year(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's sales, rank (ties share, next skipped) and share per order year."""
    lines = join_dimension(fact, products.select("product_key", "category"), "product_key")
    grouped = lines.groupBy(key_year("order_date_key").alias("year"), "category").agg(
        F.sum(money_units("sales")).alias(_UNITS),
        F.count_distinct("order_id").alias("total_orders"),
    )
    year = Window.partitionBy("year")
    return grouped.select(
        "year",
        "category",
        units_to_money(F.col(_UNITS)).alias("total_sales"),
        "total_orders",
        F.rank().over(year.orderBy(F.col(_UNITS).desc())).cast("long").alias("category_rank_in_year"),
        share_pct(units_to_money(F.col(_UNITS)), units_to_money(F.sum(_UNITS).over(year))).alias(
            "pct_of_year_sales"
        ),
    )


def top_customers_by_region(fact: DataFrame, locations: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the most sales in each region.

    Sales are summed per (region, customer) with map-side partial aggregation,
    and the distinct order count is planned on (region, customer, order) first,
    so a dominant account is spread over many tasks. The per-region ranking then
    keeps at most ``n`` rows per task and region before its shuffle.
    """
    lines = located_lines(fact, locations)
    per_customer = lines.groupBy("region", "customer_key").agg(
        F.sum(money_units("sales")).alias(_UNITS),
        F.count_distinct("order_id").alias("total_orders"),
    )
    named = join_dimension(per_customer, customers.select("customer_key", "customer_id", "customer_name"), "customer_key")
    top = top_n_per_group(
        named, ["region"], [F.col(_UNITS).desc(), F.col("customer_id").asc_nulls_last()], n, "rank"
    )
    return top.select(
        "region",
        "rank",
        "customer_id",
        "customer_name",
        units_to_money(F.col(_UNITS)).alias("total_sales"),
        "total_orders",
    )


def first_order_cohorts(fact: DataFrame) -> DataFrame:
    """Activity by months since each customer's first order month."""
    first = fact.groupBy("customer_key").agg(key_to_month(F.min("order_date_key")).alias("cohort_month"))
    lines = join_dimension(fact, first, "customer_key")
    since = months_between_starts(key_to_month("order_date_key"), F.col("cohort_month"))
    return (
        lines.groupBy("cohort_month", since.alias("months_since"))
        .agg(
            F.count_distinct("customer_key").alias("customers"),
            F.count_distinct("order_id").alias("orders"),
            money_sum("sales").alias("total_sales"),
        )
    )


def shipping_delay_by_month(fact: DataFrame, ship_modes: DataFrame) -> DataFrame:
    """Delay per ship mode and order month: lines, mean, max and early lines."""
    lines = join_dimension(fact, ship_modes, "ship_mode_key")
    delay = day_delay("ship_date_key", "order_date_key")
    return (
        lines.withColumn("_delay", delay)
        .groupBy("ship_mode", key_to_month("order_date_key").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            round2(F.avg("_delay")).alias("avg_ship_delay_days"),
            F.max("_delay").alias("max_ship_delay_days"),
            F.count_if(F.col("_delay") < 0).alias("early_lines"),
        )
    )


def order_size_distribution(fact: DataFrame) -> DataFrame:
    """Orders and sales by number of lines per order."""
    orders = fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines_per_order"), F.sum(money_units("sales")).alias(_UNITS)
    )
    return (
        orders.groupBy("lines_per_order")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum(_UNITS).alias(_UNITS))
        .select(
            "lines_per_order",
            "orders",
            units_to_money(F.col(_UNITS)).alias("total_sales"),
            (units_to_money(F.col(_UNITS)) / F.col("orders")).alias("avg_order_value"),
        )
    )


def _order_baskets(fact: DataFrame, products: DataFrame) -> DataFrame:
    lines = join_dimension(fact, products.select("product_key", "product_id"), "product_key")
    return lines.where(F.col("product_id").isNotNull()).select(
        F.col("order_id").alias("basket"), F.col("product_id").alias("item")
    )


def product_pairs_in_orders(fact: DataFrame, products: DataFrame, min_orders: int = 3) -> DataFrame:
    """Pairs of products bought together in at least ``min_orders`` orders."""
    pairs = frequent_pairs(_order_baskets(fact, products), min_orders)
    return pairs.select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("support").alias("orders")
    )


def frequent_product_sets(fact: DataFrame, products: DataFrame, min_share: float = 0.0001, floor: int = 3) -> DataFrame:
    """Every set of two or more products held together by enough orders.

    The threshold is max(floor, ceil(min_share * orders)).
    """
    baskets = _order_baskets(fact, products)
    orders = baskets.select("basket").distinct().count()
    threshold = max(floor, math.ceil(min_share * orders))
    sets = frequent_itemsets(baskets, threshold)
    return sets.select("items", "size", F.col("support").alias("orders"))


def daily_sales_calendar(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Lines, orders and sales for every calendar day, zero on days without orders.

    The fact is reduced to one row per day before it meets the calendar, whose
    size is bounded by the date span.
    """
    daily = fact.groupBy(F.col("order_date_key").alias("date_key")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(money_units("sales")).alias(_UNITS),
    )
    days = calendar.select("date_key", "date_day", "day_name").join(daily, "date_key", "left")
    return days.select(
        "date_day",
        "day_name",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce(units_to_money(F.col(_UNITS)), F.lit(0.0)).alias("total_sales"),
    )


def days_between_orders(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer with two or more order dates: count, mean and longest gap.

    The window runs over a customer's distinct order dates, whose number is
    bounded by the calendar span however many lines the customer has.
    """
    days = fact.select("customer_key", "order_date_key").distinct()
    w = Window.partitionBy("customer_key").orderBy("order_date_key")
    gaps = days.withColumn(
        "_gap", F.datediff(key_to_date("order_date_key"), key_to_date(F.lag("order_date_key").over(w)))
    )
    per_customer = gaps.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.min("order_date_key").alias("_first"),
        F.max("order_date_key").alias("_last"),
        F.max("_gap").cast("long").alias("max_gap_days"),
    )
    per_customer = per_customer.where(F.col("order_days") >= 2).withColumn(
        "avg_gap_days", day_delay("_last", "_first").cast("double") / (F.col("order_days") - 1)
    )
    named = join_dimension(per_customer, customers.select("customer_key", "customer_id"), "customer_key")
    return named.select("customer_id", "order_days", "avg_gap_days", "max_gap_days")


def rfm_segment_by_customer_segment(summary: DataFrame) -> DataFrame:
    """Customers, value and mean frequency per (customer segment, RFM label)."""
    return summary.groupBy("segment", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        money_sum("monetary").alias("monetary"),
        F.avg("frequency").alias("avg_frequency"),
    )


def approx_customers_by_region_month(fact: DataFrame, locations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per region and month (HyperLogLog++).

    Estimates are kept between 1 and the exact line count of the group.
    """
    lines = located_lines(fact, locations)
    grouped = lines.groupBy("region", key_to_month("order_date_key").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_key", rsd).alias("_estimate"),
    )
    return grouped.select(
        "region",
        "month",
        "lines",
        F.least(F.greatest(F.col("_estimate"), F.lit(1)), F.col("lines")).cast("long").alias("customers"),
    )


def approx_ship_delay_quantiles(fact: DataFrame, ship_modes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile delay per ship mode.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so the
    result needs one pass and no sort; with accuracy 10,000 the rank error is at
    most 1/10,000 of the lines.
    """
    lines = join_dimension(fact, ship_modes, "ship_mode_key")
    delay = day_delay("ship_date_key", "order_date_key")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    grouped = lines.groupBy("ship_mode").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return grouped.select(
        "ship_mode",
        "lines",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def approx_top_products(fact: DataFrame, products: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all fact lines, with counts estimated to
    within a fiftieth of that share."""
    lines = join_dimension(fact, products.select("product_key", "product_id"), "product_key")
    return frequent_values(lines, "product_id", share).withColumnRenamed("est_count", "est_lines")


def rfm_cluster_segments(summary: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Customer clusters learned by k-means on log-scaled, standardised RFM values.

    Each customer gets a cluster id; cluster ids are ordered by descending mean
    monetary value, so cluster 1 holds the most valuable customers. The cluster
    profile (size and mean recency, frequency and monetary) is attached to every
    row for reading the clusters.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    features = summary.select(
        "customer_id",
        "customer_segment",
        "recency_days",
        "frequency",
        "monetary",
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0))).alias("_r"),
        F.log1p("frequency").alias("_f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("_m"),
    )
    assembled = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(features)
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="_cluster").fit(scaled)
    clustered = model.transform(scaled).select(
        "customer_id", "customer_segment", "recency_days", "frequency", "monetary", "_cluster"
    )
    profile = clustered.groupBy("_cluster").agg(
        F.count(F.lit(1)).alias("cluster_customers"),
        F.avg("recency_days").alias("cluster_avg_recency_days"),
        F.avg("frequency").alias("cluster_avg_frequency"),
        F.avg("monetary").alias("cluster_avg_monetary"),
    )
    profile = profile.withColumn(
        "cluster",
        F.row_number().over(Window.orderBy(F.col("cluster_avg_monetary").desc(), "_cluster")).cast("long"),
    )
    return clustered.join(F.broadcast(profile), "_cluster").select(
        "customer_id",
        "cluster",
        "customer_segment",
        "recency_days",
        "frequency",
        "monetary",
        "cluster_customers",
        "cluster_avg_recency_days",
        "cluster_avg_frequency",
        "cluster_avg_monetary",
    )


def monthly_sales_forecast(fact: DataFrame, locations: DataFrame, horizon: int = 6) -> DataFrame:
    """Next ``horizon`` months of sales per region: a least-squares linear trend
    over the region's monthly history times a month-of-year seasonal factor.

    The fit is closed-form from per-region sums (n, Σt, Σy, Σty, Σt²), so it is
    one aggregate over the monthly series; seasonal factors are the mean ratio of
    actual to trend per calendar month (1.0 where a month was never seen).
    """
    lines = located_lines(fact, locations)
    monthly = lines.groupBy("region", key_to_month("order_date_key").alias("month")).agg(
        money_sum("sales").alias("y")
    )
    t = F.col("_t")
    series = monthly.withColumn("_t", months_between_starts(F.col("month"), F.lit("2000-01-01").cast("date")).cast("double"))
    fit = series.groupBy("region").agg(
        F.count(F.lit(1)).alias("history_months"),
        F.sum(t).alias("_st"),
        F.sum("y").alias("_sy"),
        F.sum(t * F.col("y")).alias("_sty"),
        F.sum(t * t).alias("_stt"),
        F.max("month").alias("_last_month"),
    )
    n = F.col("history_months")
    denominator = n * F.col("_stt") - F.col("_st") * F.col("_st")
    slope = F.when(denominator != 0, (n * F.col("_sty") - F.col("_st") * F.col("_sy")) / denominator).otherwise(0.0)
    fit = fit.withColumn("_slope", slope).withColumn(
        "_intercept", (F.col("_sy") - F.col("_slope") * F.col("_st")) / n
    )
    trend = F.col("_intercept") + F.col("_slope") * t
    seasonal = (
        series.join(fit.select("region", "_slope", "_intercept"), "region")
        .where(trend != 0)
        .groupBy("region", F.month("month").alias("_moy"))
        .agg(F.avg(F.col("y") / trend).alias("seasonal_factor"))
    )
    future = fit.select(
        "region",
        "history_months",
        "_slope",
        "_intercept",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_step"),
        "_last_month",
    ).withColumn("month", F.add_months("_last_month", F.col("_step")))
    future = future.withColumn(
        "_t", months_between_starts(F.col("month"), F.lit("2000-01-01").cast("date")).cast("double")
    ).withColumn("trend_sales", trend)
    out = future.join(seasonal, (future.region == seasonal.region) & (F.month(future.month) == seasonal._moy), "left")
    return out.select(
        future.region.alias("region"),
        future.month.alias("month"),
        F.col("_step").cast("long").alias("months_ahead"),
        F.col("history_months").cast("long"),
        F.col("trend_sales"),
        F.coalesce(F.col("seasonal_factor"), F.lit(1.0)).alias("seasonal_factor"),
        (F.col("trend_sales") * F.coalesce(F.col("seasonal_factor"), F.lit(1.0))).alias("forecast_sales"),
    )



def segment_sales_by_year(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales, orders and customers per customer segment and order year, with the
    change over the segment's previous year present (percent, rounded)."""
    lines = join_dimension(fact, customers.select("customer_key", "segment"), "customer_key")
    grouped = lines.groupBy(key_year("order_date_key").alias("year"), "segment").agg(
        F.sum(money_units("sales")).alias(_UNITS),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_key").alias("total_customers"),
    )
    w = Window.partitionBy("segment").orderBy("year")
    total = units_to_money(F.col(_UNITS))
    return grouped.select(
        "year",
        "segment",
        total.alias("total_sales"),
        "total_orders",
        "total_customers",
        growth_pct(total, F.lag(total).over(w)).alias("yoy_growth_pct"),
    )


def customer_lifetime_by_segment(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean and median lifetime sales and active months, per segment and first-order year.

    Lines are summed to one row per customer before any customer is compared.
    """
    lines = join_dimension(fact, customers.select("customer_key", "segment"), "customer_key")
    each = lines.groupBy("customer_key", "segment").agg(
        F.sum(money_units("sales")).alias(_UNITS),
        F.count_distinct(key_to_month("order_date_key")).alias("months"),
        key_year(F.min("order_date_key")).alias("first_order_year"),
    )
    return each.groupBy("segment", "first_order_year").agg(
        F.count(F.lit(1)).alias("customers"),
        (units_to_money(F.sum(_UNITS)) / F.count(F.lit(1))).alias("avg_lifetime_sales"),
        F.median(units_to_money(F.col(_UNITS))).alias("median_lifetime_sales"),
        F.avg("months").alias("avg_active_months"),
        F.median("months").alias("median_active_months"),
    )


def sub_category_trend(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly sales and orders per category and sub-category, with the growth over the
    sub-category's previous month present and the percent share of the category's month."""
    lines = join_dimension(fact, products.select("product_key", "category", "sub_category"), "product_key")
    monthly = lines.groupBy("category", "sub_category", key_to_month("order_date_key").alias("month")).agg(
        F.sum(money_units("sales")).alias(_UNITS),
        F.count_distinct("order_id").alias("total_orders"),
    )
    total = units_to_money(F.col(_UNITS))
    line = Window.partitionBy("category", "sub_category").orderBy("month")
    return monthly.select(
        "category",
        "sub_category",
        "month",
        total.alias("total_sales"),
        "total_orders",
        growth_pct(total, F.lag(total).over(line)).alias("mom_growth_pct"),
        share_pct(total, units_to_money(F.sum(_UNITS).over(Window.partitionBy("category", "month")))).alias(
            "pct_of_category_sales"
        ),
    )


def ship_mode_mix_by_region(fact: DataFrame, locations: DataFrame, ship_modes: DataFrame) -> DataFrame:
    """Each ship mode's lines and sales in each region, with its percent share of
    the region's lines and sales (rounded); lines without a location drop."""
    lines = join_dimension(located_lines(fact, locations), ship_modes, "ship_mode_key")
    grouped = lines.groupBy("region", "ship_mode").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(money_units("sales")).alias(_UNITS)
    )
    region = Window.partitionBy("region")
    return grouped.select(
        "region",
        "ship_mode",
        "lines",
        units_to_money(F.col(_UNITS)).alias("total_sales"),
        share_pct(F.col("lines").cast("double"), F.sum("lines").over(region).cast("double")).alias(
            "pct_of_region_lines"
        ),
        share_pct(units_to_money(F.col(_UNITS)), units_to_money(F.sum(_UNITS).over(region))).alias(
            "pct_of_region_sales"
        ),
    )


def sales_by_state(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Sales and orders of each state, ranked within its region (ties share a
    rank) with its percent share of the region's sales; lines without a
    location drop."""
    lines = located_lines(fact, locations, ("region", "state"))
    grouped = lines.groupBy("region", "state").agg(
        F.sum(money_units("sales")).alias(_UNITS),
        F.count_distinct("order_id").alias("total_orders"),
    )
    region = Window.partitionBy("region")
    return grouped.select(
        "region",
        "state",
        units_to_money(F.col(_UNITS)).alias("total_sales"),
        "total_orders",
        F.rank().over(region.orderBy(F.col(_UNITS).desc())).cast("long").alias("state_rank_in_region"),
        share_pct(units_to_money(F.col(_UNITS)), units_to_money(F.sum(_UNITS).over(region))).alias(
            "pct_of_region_sales"
        ),
    )


REPEAT_WINDOWS = (30, 90, 365)


def repeat_purchase_rate(fact: DataFrame) -> DataFrame:
    """Per first-order cohort month: customers, and how many (and what percent)
    ordered again on a later day within 30, 90 and 365 days of their first order.

    A customer's second order day is the smallest order day after the first;
    both come from grouped minimums, so a customer with many lines is reduced
    map-side and never sorted in one task.
    """
    days = fact.select("customer_key", "order_date_key").distinct()
    first = days.groupBy("customer_key").agg(F.min("order_date_key").alias("_first"))
    later = join_dimension(days, first, "customer_key").where(F.col("order_date_key") > F.col("_first"))
    second = later.groupBy("customer_key").agg(F.min("order_date_key").alias("_second"))
    customers = join_dimension(first, second, "customer_key", "left")
    gap = day_delay("_second", "_first")
    counts = [F.count_if(gap <= n).alias(f"repeat_{n}d") for n in REPEAT_WINDOWS]
    cohorts = customers.groupBy(key_to_month("_first").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("customers"), *counts
    )
    return cohorts.select(
        "cohort_month",
        "customers",
        *[F.col(f"repeat_{n}d") for n in REPEAT_WINDOWS],
        *[
            share_pct(F.col(f"repeat_{n}d").cast("double"), F.col("customers").cast("double")).alias(f"repeat_{n}d_pct")
            for n in REPEAT_WINDOWS
        ],
    )

# Reference SQL (DuckDB) of the exact analyses, over the star and mart CTEs.
_DEC = "CAST(f.sales AS DECIMAL(18,4))"
_ORDER_MONTH = "CAST(date_trunc('month', d.date_day) AS DATE)"


def _trend_sql(group: str, joins: str) -> str:
    return f"""
SELECT {group}, month, CAST(s AS DOUBLE) AS total_sales, total_orders,
       CAST(sum(s) OVER (PARTITION BY {group} ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_sales,
       round((CAST(s AS DOUBLE) - lag(CAST(s AS DOUBLE)) OVER (PARTITION BY {group} ORDER BY month))
             / nullif(lag(CAST(s AS DOUBLE)) OVER (PARTITION BY {group} ORDER BY month), 0) * 100, 2) AS mom_growth_pct
FROM (SELECT {group}, {_ORDER_MONTH} AS month, sum({_DEC}) AS s, count(DISTINCT f.order_id) AS total_orders
      FROM fact_sales f {joins} JOIN dim_date d ON f.order_date_key = d.date_key GROUP BY 1, 2)"""


def _analysis_sql(select: str) -> str:
    from salesmart.plans.marts import marts_sql

    return marts_sql(select)


MONTHLY_SALES_BY_REGION_SQL = _analysis_sql(
    _trend_sql("region", "JOIN dim_location l ON f.location_key = l.location_key")
)
MONTHLY_SALES_BY_CATEGORY_SQL = _analysis_sql(
    _trend_sql("category", "JOIN dim_product p ON f.product_key = p.product_key")
)
CATEGORY_SHARE_BY_YEAR_SQL = _analysis_sql(
    f"""SELECT year, category, CAST(s AS DOUBLE) AS total_sales, total_orders,
       rank() OVER (PARTITION BY year ORDER BY s DESC) AS category_rank_in_year,
       round(100 * CAST(s AS DOUBLE) / nullif(CAST(sum(s) OVER (PARTITION BY year) AS DOUBLE), 0), 2) AS pct_of_year_sales
FROM (SELECT d.year, p.category, sum({_DEC}) AS s, count(DISTINCT f.order_id) AS total_orders
      FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
      JOIN dim_date d ON f.order_date_key = d.date_key GROUP BY 1, 2)"""
)
TOP_CUSTOMERS_BY_REGION_SQL = _analysis_sql(
    f"""SELECT region, rank, customer_id, customer_name, CAST(s AS DOUBLE) AS total_sales, total_orders
FROM (SELECT l.region, c.customer_id, c.customer_name, sum({_DEC}) AS s, count(DISTINCT f.order_id) AS total_orders,
             row_number() OVER (PARTITION BY l.region ORDER BY sum({_DEC}) DESC, c.customer_id NULLS LAST) AS rank
      FROM fact_sales f JOIN dim_location l ON f.location_key = l.location_key
      JOIN dim_customer c ON f.customer_key = c.customer_key
      GROUP BY l.region, c.customer_key, c.customer_id, c.customer_name)
WHERE rank <= 10"""
)
FIRST_ORDER_COHORTS_SQL = _analysis_sql(
    f"""SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since,
       count(DISTINCT customer_key) AS customers, count(DISTINCT order_id) AS orders,
       CAST(sum(CAST(sales AS DECIMAL(18,4))) AS DOUBLE) AS total_sales
FROM (SELECT f.customer_key, f.order_id, f.sales, {_ORDER_MONTH} AS month,
             min({_ORDER_MONTH}) OVER (PARTITION BY f.customer_key) AS cohort_month
      FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key)
GROUP BY 1, 2"""
)
SHIPPING_DELAY_BY_MONTH_SQL = _analysis_sql(
    f"""SELECT m.ship_mode, {_ORDER_MONTH} AS month, count(*) AS lines,
       round(avg(date_diff('day', d.date_day, sd.date_day)), 2) AS avg_ship_delay_days,
       max(date_diff('day', d.date_day, sd.date_day)) AS max_ship_delay_days,
       count(*) FILTER (WHERE sd.date_day < d.date_day) AS early_lines
FROM fact_sales f JOIN dim_ship_mode m ON f.ship_mode_key = m.ship_mode_key
JOIN dim_date d ON f.order_date_key = d.date_key JOIN dim_date sd ON f.ship_date_key = sd.date_key
GROUP BY 1, 2"""
)
ORDER_SIZE_DISTRIBUTION_SQL = _analysis_sql(
    f"""SELECT lines_per_order, count(*) AS orders, CAST(sum(s) AS DOUBLE) AS total_sales,
       CAST(sum(s) AS DOUBLE) / count(*) AS avg_order_value
FROM (SELECT f.order_id, count(*) AS lines_per_order, sum({_DEC}) AS s FROM fact_sales f GROUP BY 1)
GROUP BY 1"""
)
PRODUCT_PAIRS_IN_ORDERS_SQL = _analysis_sql(
    """SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM (SELECT DISTINCT f.order_id, p.product_id FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key) a
JOIN (SELECT DISTINCT f.order_id, p.product_id FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key) b
  ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 3"""
)
DAILY_SALES_CALENDAR_SQL = _analysis_sql(
    f"""SELECT d.date_day, d.day_name, count(f.row_id) AS lines, count(DISTINCT f.order_id) AS orders,
       coalesce(CAST(sum({_DEC}) AS DOUBLE), 0.0) AS total_sales
FROM dim_date d LEFT JOIN fact_sales f ON f.order_date_key = d.date_key
GROUP BY 1, 2"""
)
DAYS_BETWEEN_ORDERS_SQL = _analysis_sql(
    """SELECT customer_id, count(*) AS order_days,
       date_diff('day', min(date_day), max(date_day)) / (count(*) - 1) AS avg_gap_days,
       max(gap) AS max_gap_days
FROM (SELECT customer_id, date_day,
             date_diff('day', lag(date_day) OVER (PARTITION BY customer_id ORDER BY date_day), date_day) AS gap
      FROM (SELECT DISTINCT c.customer_id, d.date_day FROM fact_sales f
            JOIN dim_customer c ON f.customer_key = c.customer_key
            JOIN dim_date d ON f.order_date_key = d.date_key))
GROUP BY 1 HAVING count(*) >= 2"""
)
RFM_SEGMENT_BY_CUSTOMER_SEGMENT_SQL = _analysis_sql(
    """SELECT segment, customer_segment, count(*) AS customers,
       CAST(sum(CAST(monetary AS DECIMAL(18,4))) AS DOUBLE) AS monetary, avg(frequency) AS avg_frequency
FROM mart_customer_summary GROUP BY 1, 2"""
)
SEGMENT_SALES_BY_YEAR_SQL = _analysis_sql(
    f"""SELECT year, segment, CAST(s AS DOUBLE) AS total_sales, total_orders, total_customers,
       round((CAST(s AS DOUBLE) - lag(CAST(s AS DOUBLE)) OVER (PARTITION BY segment ORDER BY year))
             / nullif(lag(CAST(s AS DOUBLE)) OVER (PARTITION BY segment ORDER BY year), 0) * 100, 2) AS yoy_growth_pct
FROM (SELECT d.year, c.segment, sum({_DEC}) AS s, count(DISTINCT f.order_id) AS total_orders,
             count(DISTINCT f.customer_key) AS total_customers
      FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key
      JOIN dim_date d ON f.order_date_key = d.date_key GROUP BY 1, 2)"""
)
SHIP_MODE_MIX_BY_REGION_SQL = _analysis_sql(
    f"""SELECT region, ship_mode, lines, CAST(s AS DOUBLE) AS total_sales,
       round(100 * CAST(lines AS DOUBLE) / nullif(CAST(sum(lines) OVER (PARTITION BY region) AS DOUBLE), 0), 2) AS pct_of_region_lines,
       round(100 * CAST(s AS DOUBLE) / nullif(CAST(sum(s) OVER (PARTITION BY region) AS DOUBLE), 0), 2) AS pct_of_region_sales
FROM (SELECT l.region, m.ship_mode, count(*) AS lines, sum({_DEC}) AS s
      FROM fact_sales f JOIN dim_location l ON f.location_key = l.location_key
      JOIN dim_ship_mode m ON f.ship_mode_key = m.ship_mode_key GROUP BY 1, 2)"""
)
SALES_BY_STATE_SQL = _analysis_sql(
    f"""SELECT region, state, CAST(s AS DOUBLE) AS total_sales, total_orders,
       rank() OVER (PARTITION BY region ORDER BY s DESC) AS state_rank_in_region,
       round(100 * CAST(s AS DOUBLE) / nullif(CAST(sum(s) OVER (PARTITION BY region) AS DOUBLE), 0), 2) AS pct_of_region_sales
FROM (SELECT l.region, l.state, sum({_DEC}) AS s, count(DISTINCT f.order_id) AS total_orders
      FROM fact_sales f JOIN dim_location l ON f.location_key = l.location_key GROUP BY 1, 2)"""
)
REPEAT_PURCHASE_RATE_SQL = _analysis_sql(
    """SELECT cohort_month, count(*) AS customers,
       count(*) FILTER (WHERE gap <= 30) AS repeat_30d,
       count(*) FILTER (WHERE gap <= 90) AS repeat_90d,
       count(*) FILTER (WHERE gap <= 365) AS repeat_365d,
       round(100.0 * count(*) FILTER (WHERE gap <= 30) / count(*), 2) AS repeat_30d_pct,
       round(100.0 * count(*) FILTER (WHERE gap <= 90) / count(*), 2) AS repeat_90d_pct,
       round(100.0 * count(*) FILTER (WHERE gap <= 365) / count(*), 2) AS repeat_365d_pct
FROM (SELECT customer_key, CAST(date_trunc('month', min(date_day)) AS DATE) AS cohort_month,
             date_diff('day', min(date_day),
                       min(date_day) FILTER (WHERE date_day > first_day)) AS gap
      FROM (SELECT f.customer_key, d.date_day, min(d.date_day) OVER (PARTITION BY f.customer_key) AS first_day
            FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key)
      GROUP BY customer_key)
GROUP BY 1"""
)
CUSTOMER_LIFETIME_BY_SEGMENT_SQL = _analysis_sql(
    f"""SELECT segment, first_order_year, count(*) AS customers, avg(s) AS avg_lifetime_sales,
       median(s) AS median_lifetime_sales, avg(months) AS avg_active_months, median(months) AS median_active_months
FROM (SELECT c.segment, f.customer_key, min(d.year) AS first_order_year, CAST(sum({_DEC}) AS DOUBLE) AS s,
             count(DISTINCT date_trunc('month', d.date_day)) AS months
      FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key
      JOIN dim_date d ON f.order_date_key = d.date_key GROUP BY 1, 2)
GROUP BY 1, 2"""
)
SUB_CATEGORY_TREND_SQL = _analysis_sql(
    f"""SELECT category, sub_category, month, CAST(s AS DOUBLE) AS total_sales, total_orders,
       round((CAST(s AS DOUBLE) - lag(CAST(s AS DOUBLE)) OVER w) / nullif(lag(CAST(s AS DOUBLE)) OVER w, 0) * 100, 2) AS mom_growth_pct,
       round(100 * CAST(s AS DOUBLE) / nullif(CAST(sum(s) OVER (PARTITION BY category, month) AS DOUBLE), 0), 2) AS pct_of_category_sales
FROM (SELECT p.category, p.sub_category, CAST(date_trunc('month', d.date_day) AS DATE) AS month, sum({_DEC}) AS s,
             count(DISTINCT f.order_id) AS total_orders
      FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
      JOIN dim_date d ON f.order_date_key = d.date_key GROUP BY 1, 2, 3)
WINDOW w AS (PARTITION BY category, sub_category ORDER BY month)"""
)
