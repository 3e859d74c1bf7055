"""Dashboard queries: a filtered slice of the fact and the figures drawn from it.

Filter values reach Spark as literals inside Column expressions, never as SQL
text. The date filter also prunes the fact's order-year partitions when the fact
is read from storage.
"""

from __future__ import annotations

import datetime as _dt
import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.expressions import (
    key_to_date,
    money_sum,
    money_units,
    month_start,
    units_to_money,
)
from salesmart.operators.joins import join_dimension

def _as_date(value, what: str) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    if isinstance(value, str):
        return _dt.date.fromisoformat(value)
    raise ValueError(f"{what} must be a date, got {value!r}")


def _as_key(day: _dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def _non_empty(values: Sequence[str], what: str) -> list[str]:
    values = list(values) if values is not None else []
    if not values:
        raise ValueError(f"at least one {what} is required")
    return values


def filter_sales(
    fact: DataFrame,
    locations: DataFrame,
    products: DataFrame,
    start_date,
    end_date,
    regions: Sequence[str],
    categories: Sequence[str],
) -> DataFrame:
    """Fact lines ordered from start_date to end_date (inclusive) in the given
    regions and categories; matching is exact and a null never matches.

    Empty region or category lists are rejected before any work is planned.
    """
    regions = _non_empty(regions, "region")
    categories = _non_empty(categories, "category")
    start, end = _as_date(start_date, "start_date"), _as_date(end_date, "end_date")
    lines = fact
    if "order_year" in fact.columns:
        lines = lines.where(F.col("order_year").between(start.year, end.year))
    lines = lines.where(F.col("order_date_key").between(_as_key(start), _as_key(end)))
    loc = locations.where(F.col("region").isin(regions)).select("location_key", "region")
    prod = products.where(F.col("category").isin(categories)).select("product_key", "category", "product_name")
    lines = join_dimension(lines, loc, "location_key")
    lines = join_dimension(lines, prod, "product_key")
    return lines.select(
        "row_id",
        "order_id",
        "customer_key",
        key_to_date("order_date_key").alias("date_day"),
        "region",
        "category",
        "product_name",
        "sales",
    )


def sales_kpis(sliced: DataFrame) -> DataFrame:
    """One row: total_sales, total_orders, total_customers, avg_order_value.

    An empty slice gives (null, 0, 0, null).
    """
    totals = sliced.agg(
        money_sum("sales").alias("total_sales"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_key").alias("total_customers"),
    )
    return totals.withColumn(
        "avg_order_value", F.try_divide(F.col("total_sales"), F.col("total_orders").cast("double"))
    )


def monthly_trend(sliced: DataFrame) -> DataFrame:
    """Monthly sales of a slice with a running total restarting at the slice's start."""
    monthly = sliced.groupBy(month_start("date_day").alias("month")).agg(
        F.sum(money_units("sales")).alias("_units")
    )
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "month",
        units_to_money(F.col("_units")).alias("total_sales"),
        units_to_money(F.sum("_units").over(running)).alias("cumulative_sales"),
    ).orderBy("month")


def sales_by_region_category(sliced: DataFrame) -> DataFrame:
    return (
        sliced.groupBy("region", "category")
        .agg(money_sum("sales").alias("total_sales"))
        .orderBy(F.col("region").asc_nulls_last(), F.col("category").asc_nulls_last())
    )


def top_products_by_name(sliced: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling (product_name, category) groups of a slice.

    Product ids sharing a name and category merge. A global top-k: Spark keeps
    only ``n`` rows per task before the final merge.
    """
    grouped = sliced.groupBy("product_name", "category").agg(F.sum(money_units("sales")).alias("_units"))
    return (
        grouped.orderBy(
            F.col("_units").desc(), F.col("product_name").asc_nulls_last(), F.col("category").asc_nulls_last()
        )
        .limit(n)
        .select("product_name", "category", units_to_money(F.col("_units")).alias("total_sales"))
    )


# The report that is made when no filter is given.
DEFAULT_REPORT = {"start_date": "2022-03-15", "regions": ("West", "Central")}


def check_lists(regions: Sequence[str] | None, categories: Sequence[str] | None) -> None:
    """Reject an empty list, which could only give an empty report; None means all."""
    for values, what in ((regions, "region"), (categories, "category")):
        if values is not None:
            _non_empty(values, what)


def dashboard_report(
    fact: DataFrame,
    locations: DataFrame,
    products: DataFrame,
    start_date=None,
    end_date=None,
    regions: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """The rows of the dashboard's panels over one slice, told apart by ``panel``:
    ``kpis``, ``monthly_trend``, ``region_category`` and ``top_products``.

    A missing date is the first or last order date, a missing list all regions or
    categories there are. Columns that a panel lacks are null.
    """
    check_lists(regions, categories)
    if start_date is None or end_date is None:
        first, last = order_date_bounds(fact).first()
        start_date, end_date = start_date or first or end_date, end_date or last or start_date
        if start_date is None:  # no lines at all, so any day gives the empty slice
            start_date = end_date = _dt.date(1970, 1, 1)
    if regions is None:
        regions = [row.region for row in region_options(locations).collect()] or [""]
    if categories is None:
        categories = [row.category for row in category_options(products).collect()] or [""]
    named = [[value for value in values if value is not None] or [""] for values in (regions, categories)]
    sliced = filter_sales(fact, locations, products, start_date, end_date, *named)
    panels = {
        "kpis": sales_kpis(sliced),
        "monthly_trend": monthly_trend(sliced),
        "region_category": sales_by_region_category(sliced),
        "top_products": top_products_by_name(sliced),
    }
    columns = {
        "month": "date",
        "region": "string",
        "category": "string",
        "product_name": "string",
        "total_sales": "double",
        "cumulative_sales": "double",
        "total_orders": "long",
        "total_customers": "long",
        "avg_order_value": "double",
    }
    return _as_one_table(panels, columns)


def _as_one_table(panels: dict[str, DataFrame], columns: dict[str, str]) -> DataFrame:
    """The rows of all panels, told apart by ``panel``; columns that a panel lacks are null."""
    rows = [
        panel.select(
            F.lit(name).alias("panel"),
            *(
                (F.col(column) if column in panel.columns else F.lit(None)).cast(kind).alias(column)
                for column, kind in columns.items()
            ),
        )
        for name, panel in panels.items()
    ]
    return functools.reduce(DataFrame.unionByName, rows)


def opening_view(star, marts: dict[str, DataFrame]) -> DataFrame:
    """Everything the dashboard opens with, from the tables of one build: the filter choices
    (``dates``, ``regions``, ``categories``), the panels of ``dashboard_report`` over all
    lines, customers per RFM label (``segments``) and the shipping times (``shipping``)."""
    report = dashboard_report(star.fact_sales, star.dim_location, star.dim_product)
    panels = {
        "dates": order_date_bounds(star.fact_sales),
        "regions": region_options(star.dim_location),
        "categories": category_options(star.dim_product),
        "segments": segment_counts(marts["mart_customer_summary"]),
        "shipping": shipping_by_speed(marts["mart_shipping_performance"]),
    }
    columns = {
        "min_date": "date",
        "max_date": "date",
        "month": "date",
        "region": "string",
        "category": "string",
        "product_name": "string",
        "ship_mode": "string",
        "segment": "string",
        "total_sales": "double",
        "cumulative_sales": "double",
        "total_orders": "long",
        "total_customers": "long",
        "avg_order_value": "double",
        "clients": "long",
        "avg_ship_delay_days": "double",
        "min_ship_delay_days": "long",
        "max_ship_delay_days": "long",
    }
    return _as_one_table(panels, columns).unionByName(report, allowMissingColumns=True)


def order_date_bounds(fact: DataFrame) -> DataFrame:
    """First and last order date of the fact; both null when it is empty."""
    return fact.agg(
        key_to_date(F.min("order_date_key")).alias("min_date"),
        key_to_date(F.max("order_date_key")).alias("max_date"),
    )


def region_options(locations: DataFrame) -> DataFrame:
    return locations.select("region").distinct().orderBy(F.col("region").asc_nulls_last())


def category_options(products: DataFrame) -> DataFrame:
    return products.select("category").distinct().orderBy(F.col("category").asc_nulls_last())


def segment_counts(summary: DataFrame) -> DataFrame:
    """Customers per RFM label, largest first."""
    return (
        summary.groupBy(F.col("customer_segment").alias("segment"))
        .agg(F.count(F.lit(1)).alias("clients"))
        .orderBy(F.col("clients").desc(), F.col("segment").asc_nulls_last())
    )


def shipping_by_speed(shipping: DataFrame) -> DataFrame:
    return shipping.orderBy(F.col("avg_ship_delay_days").asc_nulls_last())


def customer_detail(summary: DataFrame) -> DataFrame:
    return summary.orderBy(F.col("monetary").desc_nulls_last())


# Filter the dashboard opens with, also used by the dashboard jobs.
DEFAULT_FILTER = {
    "start_date": "2021-01-01",
    "end_date": "2022-06-30",
    "regions": ["East", "West"],
    "categories": ["Furnishings", "Electronics"],
}


def _sql_list(values: Sequence[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


# Reference SQL (DuckDB) of the dashboard queries for the default filter, over
# the star and mart CTEs.
SLICE_CTE_SQL = f""",
sliced AS (
    SELECT f.row_id, f.order_id, f.customer_key, d.date_day, l.region, p.category, p.product_name, f.sales
    FROM fact_sales f JOIN dim_location l ON f.location_key = l.location_key
    JOIN dim_product p ON f.product_key = p.product_key
    JOIN dim_date d ON f.order_date_key = d.date_key
    WHERE d.date_day BETWEEN DATE '{DEFAULT_FILTER["start_date"]}' AND DATE '{DEFAULT_FILTER["end_date"]}'
      AND l.region IN ({_sql_list(DEFAULT_FILTER["regions"])})
      AND p.category IN ({_sql_list(DEFAULT_FILTER["categories"])})
)"""
_DEC = "CAST(sales AS DECIMAL(18,4))"


def _dashboard_sql(select: str) -> str:
    from salesmart.plans.marts import MART_CTES_SQL
    from salesmart.plans.warehouse import star_sql

    return star_sql(select, extra_ctes=MART_CTES_SQL + SLICE_CTE_SQL)


FILTER_SALES_SQL = _dashboard_sql("SELECT * FROM sliced")
SALES_KPIS_SQL = _dashboard_sql(
    f"""SELECT CAST(sum({_DEC}) AS DOUBLE) AS total_sales, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_key) AS total_customers,
       CAST(sum({_DEC}) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS avg_order_value
FROM sliced"""
)
MONTHLY_TREND_SQL = _dashboard_sql(
    f"""SELECT month, CAST(s AS DOUBLE) AS total_sales,
       CAST(sum(s) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_sales
FROM (SELECT CAST(date_trunc('month', date_day) AS DATE) AS month, sum({_DEC}) AS s FROM sliced GROUP BY 1)"""
)
SALES_BY_REGION_CATEGORY_SQL = _dashboard_sql(
    f"SELECT region, category, CAST(sum({_DEC}) AS DOUBLE) AS total_sales FROM sliced GROUP BY 1, 2"
)
TOP_PRODUCTS_BY_NAME_SQL = _dashboard_sql(
    f"""SELECT product_name, category, CAST(s AS DOUBLE) AS total_sales
FROM (SELECT product_name, category, sum({_DEC}) AS s FROM sliced GROUP BY 1, 2)
ORDER BY s DESC, product_name NULLS LAST, category NULLS LAST LIMIT 10"""
)
ORDER_DATE_BOUNDS_SQL = _dashboard_sql(
    """SELECT min(d.date_day) AS min_date, max(d.date_day) AS max_date
FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key"""
)
REGION_OPTIONS_SQL = _dashboard_sql("SELECT DISTINCT region FROM dim_location")
CATEGORY_OPTIONS_SQL = _dashboard_sql("SELECT DISTINCT category FROM dim_product")
SEGMENT_COUNTS_SQL = _dashboard_sql(
    "SELECT customer_segment AS segment, count(*) AS clients FROM mart_customer_summary GROUP BY 1"
)
SHIPPING_BY_SPEED_SQL = _dashboard_sql("SELECT * FROM mart_shipping_performance")
CUSTOMER_DETAIL_SQL = _dashboard_sql("SELECT * FROM mart_customer_summary")


class DashboardData:
    """The data side of a sales dashboard over one build of the warehouse.

    ``filter_bounds`` gives the filter defaults, ``query_filtered`` the four
    filtered views, and ``summaries`` the two mart views. Only the filter choices
    (a handful of dates, regions and categories) are collected; every other
    result stays a DataFrame for the caller to show or convert.
    """

    def __init__(self, star, marts: dict[str, DataFrame]):
        self.star = star
        self.marts = marts

    @classmethod
    def latest(cls, store) -> DashboardData:
        """The last published build of a build store."""
        from salesmart.plans.build import published_star

        found = published_star(store)
        if found is None:
            raise LookupError("no published build yet: run refresh_warehouse first")
        _, star, marts = found
        return cls(star, marts)

    def filter_bounds(self) -> tuple[_dt.date | None, _dt.date | None, list[str], list[str]]:
        """First and last order date, and the region and category choices."""
        bounds = order_date_bounds(self.star.fact_sales).first()
        regions = [r[0] for r in region_options(self.star.dim_location).collect()]
        categories = [r[0] for r in category_options(self.star.dim_product).collect()]
        return bounds["min_date"], bounds["max_date"], regions, categories

    def query_filtered(self, start_date, end_date, regions: Sequence[str], categories: Sequence[str]) -> dict[str, DataFrame]:
        """KPIs, monthly trend, region × category sales and top product names of a slice."""
        sliced = filter_sales(
            self.star.fact_sales, self.star.dim_location, self.star.dim_product, start_date, end_date, regions, categories
        )
        return {
            "kpis": sales_kpis(sliced),
            "monthly_trend": monthly_trend(sliced),
            "region_category": sales_by_region_category(sliced),
            "top_products": top_products_by_name(sliced),
        }

    def summaries(self) -> dict[str, DataFrame]:
        """RFM segment counts, the customer table by value and shipping by speed."""
        summary = self.marts["mart_customer_summary"]
        return {
            "segment_counts": segment_counts(summary),
            "customer_detail": customer_detail(summary),
            "shipping_by_speed": shipping_by_speed(self.marts["mart_shipping_performance"]),
        }
