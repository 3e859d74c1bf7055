"""The five marts built on the star of one build.

Dates are read from the fact's yyyymmdd keys: every key of a fact comes from the
calendar of the same build, so deriving the month or the delay from the key
gives what a join to the calendar would, without the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.expressions import (
    day_delay,
    growth_pct,
    key_to_date,
    key_to_month,
    money_units,
    round2,
    share_pct,
    units_to_money,
)
from salesmart.operators.joins import join_dimension
from salesmart.operators.numbering import add_quartiles, top_n_per_group
from salesmart.schemas import RFM_AT_RISK, RFM_CHAMPION, RFM_LOYAL, RFM_STANDARD

_UNITS = "_units"


def with_trend(monthly: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Add cumulative sales and growth over the previous month present.

    ``monthly`` holds one row per group and month with exact money units in
    ``_units``. Within a group, the running total covers this and all earlier
    months; growth compares with the previous row, not the previous calendar
    month. The window holds one row per month, so even the ungrouped form is a
    small single-partition step.
    """
    w = Window.partitionBy(*group).orderBy("month")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = units_to_money(F.col(_UNITS))
    return (
        monthly.withColumn("total_sales", total)
        .withColumn("cumulative_sales", units_to_money(F.sum(_UNITS).over(running)))
        .withColumn("mom_growth_pct", growth_pct(F.col("total_sales"), F.lag("total_sales").over(w)))
    )


def located_lines(fact: DataFrame, locations: DataFrame, columns: Sequence[str] = ("region",)) -> DataFrame:
    """Fact lines with their location attributes; lines without a location drop."""
    loc = locations.select("location_key", *columns)
    return join_dimension(fact.where(F.col("location_key").isNotNull()), loc, "location_key")


def mart_monthly_sales(fact: DataFrame) -> DataFrame:
    monthly = fact.groupBy(key_to_month("order_date_key").alias("month")).agg(
        F.sum(money_units("sales")).alias(_UNITS),
        F.count_distinct("order_id").alias("total_orders"),
    )
    return with_trend(monthly).select(
        "month", "total_sales", "total_orders", "cumulative_sales", "mom_growth_pct"
    )


def mart_region_category(fact: DataFrame, locations: DataFrame, products: DataFrame) -> DataFrame:
    lines = located_lines(fact, locations)
    lines = join_dimension(lines, products.select("product_key", "category"), "product_key")
    grouped = lines.groupBy("region", "category").agg(
        F.sum(money_units("sales")).alias(_UNITS),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_key").alias("total_customers"),
    )
    region = Window.partitionBy("region")
    return grouped.select(
        "region",
        "category",
        units_to_money(F.col(_UNITS)).alias("total_sales"),
        "total_orders",
        "total_customers",
        F.rank().over(region.orderBy(F.col(_UNITS).desc())).cast("long").alias("category_rank_in_region"),
        share_pct(units_to_money(F.col(_UNITS)), units_to_money(F.sum(_UNITS).over(region))).alias(
            "pct_of_region_sales"
        ),
    )


def mart_top_products(fact: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling product ids of each category (ties by product_id).

    Orders are counted for these alone: a distinct count shuffles nearly every line it covers.
    """
    per_product = fact.groupBy("product_key").agg(F.sum(money_units("sales")).alias(_UNITS))
    named = join_dimension(per_product, products, "product_key")
    best = top_n_per_group(
        named,
        ["category"],
        [F.col(_UNITS).desc(), F.col("product_id").asc_nulls_last()],
        n,
        "rank_in_category",
    )
    lines = join_dimension(fact.select("product_key", "order_id"), best.select("product_key"), "product_key", hot=None)
    orders = lines.groupBy("product_key").agg(F.count_distinct("order_id").alias("total_orders"))
    top = best.join(orders, "product_key")
    return top.select(
        "category",
        "sub_category",
        "product_id",
        "product_name",
        units_to_money(F.col(_UNITS)).alias("total_sales"),
        "total_orders",
        "rank_in_category",
    )


def rfm_label(recency: Column, frequency: Column, monetary: Column) -> Column:
    """Segment label from the three quartile scores (1 is best); first match wins."""
    return (
        F.when((recency == 1) & (frequency == 1) & (monetary == 1), F.lit(RFM_CHAMPION))
        .when((monetary <= 2) & (frequency <= 2), F.lit(RFM_LOYAL))
        .when(recency >= 3, F.lit(RFM_AT_RISK))
        .otherwise(F.lit(RFM_STANDARD))
    )


def mart_customer_summary(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """RFM per customer, scored by quartiles of three global orderings (see ``add_quartiles``)."""
    per_customer = fact.groupBy("customer_key").agg(
        F.count_distinct("order_id").alias("frequency"),
        F.sum(money_units("sales")).alias(_UNITS),
        F.max("order_date_key").alias("_last_key"),
    )
    latest = per_customer.agg(F.max("_last_key")).scalar()
    per_customer = per_customer.withColumn(
        "recency_days", F.datediff(key_to_date(latest), key_to_date(F.col("_last_key"))).cast("long")
    )
    named = join_dimension(per_customer, customers, "customer_key")
    measures = {
        "recency_score": F.col("recency_days"),
        "frequency_score": -F.col("frequency"),
        "monetary_score": -F.col(_UNITS),
    }
    scored = add_quartiles(named, measures, "customer_id")
    return scored.select(
        "customer_id",
        "customer_name",
        "segment",
        "frequency",
        units_to_money(F.col(_UNITS)).alias("monetary"),
        key_to_date("_last_key").alias("last_order_date"),
        "recency_days",
        "recency_score",
        "frequency_score",
        "monetary_score",
        rfm_label(F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")).alias(
            "customer_segment"
        ),
    )


def mart_shipping_performance(fact: DataFrame, locations: DataFrame, ship_modes: DataFrame) -> DataFrame:
    """Per ship mode and region: lines, mean/min/max delay in days, sales.

    total_orders counts lines; negative delays (shipped before ordered) are kept.
    """
    lines = located_lines(fact, locations)
    lines = join_dimension(lines, ship_modes, "ship_mode_key")
    delay = day_delay("ship_date_key", "order_date_key")
    return (
        lines.withColumn("_delay", delay)
        .groupBy("ship_mode", "region")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            round2(F.avg("_delay")).alias("avg_ship_delay_days"),
            F.min("_delay").alias("min_ship_delay_days"),
            F.max("_delay").alias("max_ship_delay_days"),
            units_to_money(F.sum(money_units("sales"))).alias("total_sales"),
        )
    )


MART_NAMES = (
    "mart_monthly_sales",
    "mart_region_category",
    "mart_top_products",
    "mart_customer_summary",
    "mart_shipping_performance",
)


def build_mart(star, name: str) -> DataFrame:
    """One mart of a star. Only the customer summary runs jobs while planning
    (its global numbering is checkpointed); the others are lazy."""
    f = star.fact_sales
    if name == "mart_monthly_sales":
        return mart_monthly_sales(f)
    if name == "mart_region_category":
        return mart_region_category(f, star.dim_location, star.dim_product)
    if name == "mart_top_products":
        return mart_top_products(f, star.dim_product)
    if name == "mart_customer_summary":
        return mart_customer_summary(f, star.dim_customer)
    if name == "mart_shipping_performance":
        return mart_shipping_performance(f, star.dim_location, star.dim_ship_mode)
    raise ValueError(f"unknown mart {name}")


# Reference SQL (DuckDB) for the marts, over the star CTEs. Money is summed as
# DECIMAL(18,4), which is exact for amounts of up to four decimals.
_MONEY = "CAST(sales AS DECIMAL(18,4))"

MART_MONTHLY_SALES_SELECT = f"""
SELECT month, CAST(s AS DOUBLE) AS total_sales, total_orders,
       CAST(sum(s) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_sales,
       round((CAST(s AS DOUBLE) - lag(CAST(s AS DOUBLE)) OVER (ORDER BY month))
             / nullif(lag(CAST(s AS DOUBLE)) OVER (ORDER BY month), 0) * 100, 2) AS mom_growth_pct
FROM (SELECT CAST(date_trunc('month', d.date_day) AS DATE) AS month, sum({_MONEY}) AS s,
             count(DISTINCT f.order_id) AS total_orders
      FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key GROUP BY 1)"""

MART_REGION_CATEGORY_SELECT = f"""
SELECT region, category, CAST(s AS DOUBLE) AS total_sales, total_orders, total_customers,
       rank() OVER (PARTITION BY region ORDER BY s DESC) AS category_rank_in_region,
       round(100 * CAST(s AS DOUBLE) / nullif(CAST(sum(s) OVER (PARTITION BY region) AS DOUBLE), 0), 2) AS pct_of_region_sales
FROM (SELECT l.region, p.category, sum({_MONEY}) AS s, count(DISTINCT f.order_id) AS total_orders,
             count(DISTINCT f.customer_key) AS total_customers
      FROM fact_sales f JOIN dim_location l ON f.location_key = l.location_key
      JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1, 2)"""

MART_TOP_PRODUCTS_SELECT = f"""
SELECT category, sub_category, product_id, product_name, CAST(s AS DOUBLE) AS total_sales, total_orders, rank_in_category
FROM (SELECT p.category, p.sub_category, p.product_id, p.product_name, sum({_MONEY}) AS s,
             count(DISTINCT f.order_id) AS total_orders,
             row_number() OVER (PARTITION BY p.category ORDER BY sum({_MONEY}) DESC, p.product_id NULLS LAST) AS rank_in_category
      FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
      GROUP BY p.product_key, p.category, p.sub_category, p.product_id, p.product_name)
WHERE rank_in_category <= 10"""

MART_CUSTOMER_SUMMARY_SELECT = f"""
SELECT customer_id, customer_name, segment, frequency, CAST(m AS DOUBLE) AS monetary, last_order_date,
       recency_days, recency_score, frequency_score, monetary_score,
       CASE WHEN recency_score = 1 AND frequency_score = 1 AND monetary_score = 1 THEN 'Champion'
            WHEN monetary_score <= 2 AND frequency_score <= 2 THEN 'Client fidèle'
            WHEN recency_score >= 3 THEN 'À risque'
            ELSE 'Standard' END AS customer_segment
FROM (SELECT *,
             ntile(4) OVER (ORDER BY recency_days, customer_id NULLS LAST) AS recency_score,
             ntile(4) OVER (ORDER BY frequency DESC, customer_id NULLS LAST) AS frequency_score,
             ntile(4) OVER (ORDER BY m DESC, customer_id NULLS LAST) AS monetary_score
      FROM (SELECT c.customer_id, c.customer_name, c.segment, count(DISTINCT f.order_id) AS frequency,
                   sum({_MONEY}) AS m, max(d.date_day) AS last_order_date,
                   date_diff('day', max(d.date_day), (SELECT max(d2.date_day) FROM fact_sales f2
                        JOIN dim_date d2 ON f2.order_date_key = d2.date_key)) AS recency_days
            FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key
            JOIN dim_date d ON f.order_date_key = d.date_key
            GROUP BY c.customer_key, c.customer_id, c.customer_name, c.segment))"""

MART_SHIPPING_PERFORMANCE_SELECT = f"""
SELECT m.ship_mode, l.region, count(*) AS total_orders,
       round(avg(date_diff('day', od.date_day, sd.date_day)), 2) AS avg_ship_delay_days,
       min(date_diff('day', od.date_day, sd.date_day)) AS min_ship_delay_days,
       max(date_diff('day', od.date_day, sd.date_day)) AS max_ship_delay_days,
       CAST(sum({_MONEY}) AS DOUBLE) AS total_sales
FROM fact_sales f JOIN dim_location l ON f.location_key = l.location_key
JOIN dim_ship_mode m ON f.ship_mode_key = m.ship_mode_key
JOIN dim_date od ON f.order_date_key = od.date_key
JOIN dim_date sd ON f.ship_date_key = sd.date_key
GROUP BY 1, 2"""


def _mart_sql(select: str) -> str:
    from salesmart.plans.warehouse import star_sql

    return star_sql(select)


MART_MONTHLY_SALES_SQL = _mart_sql(MART_MONTHLY_SALES_SELECT)
MART_REGION_CATEGORY_SQL = _mart_sql(MART_REGION_CATEGORY_SELECT)
MART_TOP_PRODUCTS_SQL = _mart_sql(MART_TOP_PRODUCTS_SELECT)
MART_CUSTOMER_SUMMARY_SQL = _mart_sql(MART_CUSTOMER_SUMMARY_SELECT)
MART_SHIPPING_PERFORMANCE_SQL = _mart_sql(MART_SHIPPING_PERFORMANCE_SELECT)

# The five marts as CTEs named after them, for queries built on the marts.
MART_CTES_SQL = "".join(
    f",\n{name} AS ({select})"
    for name, select in (
        ("mart_monthly_sales", MART_MONTHLY_SALES_SELECT),
        ("mart_region_category", MART_REGION_CATEGORY_SELECT),
        ("mart_top_products", MART_TOP_PRODUCTS_SELECT),
        ("mart_customer_summary", MART_CUSTOMER_SUMMARY_SELECT),
        ("mart_shipping_performance", MART_SHIPPING_PERFORMANCE_SELECT),
    )
)


def marts_sql(select: str, landed: str = "order_lines") -> str:
    """A full DuckDB query over the star and the five marts."""
    from salesmart.plans.warehouse import star_sql

    return star_sql(select, landed, MART_CTES_SQL)


MONTHLY_SALES_AFTER_UPDATES_SQL = marts_sql(
    "SELECT * FROM mart_monthly_sales", "(SELECT * FROM order_lines UNION ALL SELECT * FROM line_updates)"
)
