"""Audits of landed and staged lines, and reconciliation across the layers of a build."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.expressions import money_sum, month_start
from salesmart.operators.joins import join_dimension
from salesmart.plans.warehouse import Star
from salesmart.schemas import LANDED_FIELDS, REGIONS, SEGMENTS, SHIP_MODES, SOURCE_FIELDS

DOMAINS = {"ship_mode": SHIP_MODES, "region": REGIONS, "segment": SEGMENTS}


def check_unique_row_ids(landed: DataFrame) -> DataFrame:
    """row_id texts occurring in two or more landed rows, with their row counts."""
    return (
        landed.where(F.col("row_id").isNotNull())
        .groupBy("row_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null_columns(landed: DataFrame) -> DataFrame:
    """Null count of every landed column, in one pass. Empty text is not null."""
    counts = landed.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in LANDED_FIELDS])
    pairs = ", ".join(f"'{c}', `{c}`" for c in LANDED_FIELDS)
    return counts.selectExpr(f"stack({len(LANDED_FIELDS)}, {pairs}) as (column_name, nulls)").select(
        "column_name", F.col("nulls").cast("long")
    )


def check_accepted_values(landed: DataFrame) -> DataFrame:
    """Values outside the ship mode, region and segment domains, compared exactly, in one pass."""
    outside = [
        F.when(~F.col(c).isin(list(values)), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, values in DOMAINS.items()
    ]
    found = landed.select(F.explode(F.array_compact(F.array(*outside))).alias("found"))
    return found.groupBy("found.column_name", "found.value").agg(F.count(F.lit(1)).alias("rows"))


def check_fact_relationships(star: Star) -> DataFrame:
    """Fact rows whose non-null surrogate key has no dimension row, in one pass over the fact."""
    links = [
        ("customer_key", star.dim_customer, "customer_key"),
        ("product_key", star.dim_product, "product_key"),
        ("location_key", star.dim_location, "location_key"),
        ("ship_mode_key", star.dim_ship_mode, "ship_mode_key"),
        ("order_date_key", star.dim_date, "date_key"),
        ("ship_date_key", star.dim_date, "date_key"),
    ]
    rows = star.fact_sales.select("row_id", *[key for key, _, _ in links])
    orphaned = []
    for key, dim, field in links:
        known = dim.select(F.col(field).alias(key)).distinct().withColumn(f"_{key}_known", F.lit(True))
        rows = join_dimension(rows, known, key, "left")
        orphaned.append(F.when(F.col(key).isNotNull() & F.col(f"_{key}_known").isNull(), F.lit(key)))
    return rows.select(F.explode(F.array_compact(F.array(*orphaned))).alias("key_name"), "row_id")


def duplicate_line_report(landed: DataFrame) -> DataFrame:
    """Per repeated row_id: copies, distinct versions of the 18 fields, arrival span.

    Versions compare the fields exactly, nulls equal to each other. Counting
    distinct versions is planned as a grouping on (row_id, version) first, so a
    line re-delivered many times is combined map-side.
    """
    version = F.struct(*[F.col(c) for c in SOURCE_FIELDS])
    return (
        landed.where(F.col("row_id").isNotNull())
        .groupBy("row_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(version).alias("versions"),
            F.min("ingested_at").alias("first_arrival"),
            F.max("ingested_at").alias("last_arrival"),
        )
        .where(F.col("copies") > 1)
    )


def customer_attribute_conflicts(staged: DataFrame) -> DataFrame:
    """Customers whose staged lines disagree on name or segment."""
    return (
        staged.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("customer_name").alias("names"),
            F.count_distinct("segment").alias("segments"),
            F.count(F.lit(1)).alias("lines"),
        )
        .where((F.col("names") > 1) | (F.col("segments") > 1))
    )


def product_attribute_conflicts(staged: DataFrame) -> DataFrame:
    """Products whose staged lines disagree on name, category or sub-category."""
    return (
        staged.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count_distinct("product_name").alias("names"),
            F.count_distinct("category").alias("categories"),
            F.count_distinct("sub_category").alias("sub_categories"),
            F.count(F.lit(1)).alias("lines"),
        )
        .where((F.col("names") > 1) | (F.col("categories") > 1) | (F.col("sub_categories") > 1))
    )


def ship_before_order_lines(staged: DataFrame) -> DataFrame:
    """Staged lines shipped before they were ordered, with the (negative) delay."""
    return staged.where(F.col("ship_date") < F.col("order_date")).select(
        "row_id",
        "order_id",
        "order_date",
        "ship_date",
        "ship_mode",
        F.datediff("ship_date", "order_date").cast("long").alias("delay_days"),
    )


def utc_day(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def late_arriving_lines(landed: DataFrame, staged: DataFrame, days: int = 30) -> DataFrame:
    """Per order month: lines, lines first arriving more than ``days`` after their
    order date (UTC arrival date), and the largest such lag."""
    first = landed.groupBy(F.col("row_id").try_cast("bigint").alias("row_id")).agg(
        F.min("ingested_at").alias("_first")
    )
    lines = staged.where(F.col("order_date").isNotNull()).select("row_id", "order_date").join(first, "row_id")
    lag = F.datediff(utc_day(F.col("_first")), F.col("order_date")).cast("long")
    return (
        lines.withColumn("_lag", lag)
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("_lag") > days).alias("late_lines"),
            F.max("_lag").alias("max_lag_days"),
        )
    )


def sales_reconciliation(star: Star, marts: dict[str, DataFrame]) -> DataFrame:
    """Row counts and sales totals of each layer of one build."""
    layers = [
        ("staging", star.staging, "sales"),
        ("fact_sales", star.fact_sales, "sales"),
        ("mart_monthly_sales", marts["mart_monthly_sales"], "total_sales"),
        ("mart_region_category", marts["mart_region_category"], "total_sales"),
        ("mart_customer_summary", marts["mart_customer_summary"], "monetary"),
        ("mart_shipping_performance", marts["mart_shipping_performance"], "total_sales"),
    ]
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows"), money_sum(column).alias("total_sales")).select(
            F.lit(layer).alias("layer"), "rows", "total_sales"
        )
        for layer, df, column in layers
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out



# Reference SQL (DuckDB) of the audits.
CHECK_UNIQUE_ROW_IDS_SQL = """
SELECT row_id, count(*) AS occurrences FROM order_lines WHERE row_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1"""

CHECK_NOT_NULL_COLUMNS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM order_lines"
    for c in LANDED_FIELDS
)

CHECK_ACCEPTED_VALUES_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM order_lines "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in values)}) GROUP BY {c}"
    for c, values in DOMAINS.items()
)

DUPLICATE_LINE_REPORT_SQL = f"""
SELECT a.row_id, a.copies, v.versions, a.first_arrival, a.last_arrival
FROM (SELECT row_id, count(*) AS copies, min(ingested_at) AS first_arrival, max(ingested_at) AS last_arrival
      FROM order_lines WHERE row_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) a
JOIN (SELECT row_id, count(*) AS versions
      FROM (SELECT DISTINCT {', '.join(SOURCE_FIELDS)} FROM order_lines) GROUP BY 1) v ON a.row_id = v.row_id"""


def _staged_sql(select: str) -> str:
    from salesmart.plans.staging import STAGING_CTE_SQL

    return "WITH " + STAGING_CTE_SQL.replace("{landed}", "order_lines") + "\n" + select


CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = _staged_sql(
    """SELECT customer_id, count(DISTINCT customer_name) AS names, count(DISTINCT segment) AS segments,
       count(*) AS lines
FROM staging WHERE customer_id IS NOT NULL GROUP BY 1
HAVING count(DISTINCT customer_name) > 1 OR count(DISTINCT segment) > 1"""
)
PRODUCT_ATTRIBUTE_CONFLICTS_SQL = _staged_sql(
    """SELECT product_id, count(DISTINCT product_name) AS names, count(DISTINCT category) AS categories,
       count(DISTINCT sub_category) AS sub_categories, count(*) AS lines
FROM staging WHERE product_id IS NOT NULL GROUP BY 1
HAVING count(DISTINCT product_name) > 1 OR count(DISTINCT category) > 1 OR count(DISTINCT sub_category) > 1"""
)
SHIP_BEFORE_ORDER_LINES_SQL = _staged_sql(
    """SELECT row_id, order_id, order_date, ship_date, ship_mode, date_diff('day', order_date, ship_date) AS delay_days
FROM staging WHERE ship_date < order_date"""
)
LATE_ARRIVING_LINES_SQL = _staged_sql(
    """SELECT CAST(date_trunc('month', s.order_date) AS DATE) AS month, count(*) AS lines,
       count(*) FILTER (WHERE date_diff('day', s.order_date, CAST(timezone('UTC', a.first_arrival) AS DATE)) > 30) AS late_lines,
       max(date_diff('day', s.order_date, CAST(timezone('UTC', a.first_arrival) AS DATE))) AS max_lag_days
FROM staging s JOIN (SELECT CAST(row_id AS BIGINT) AS row_id, min(ingested_at) AS first_arrival
                     FROM order_lines GROUP BY 1) a ON s.row_id = a.row_id
WHERE s.order_date IS NOT NULL GROUP BY 1"""
)


def _layers_sql() -> str:
    from salesmart.plans.marts import marts_sql

    layers = [
        ("staging", "staging", "sales"),
        ("fact_sales", "fact_sales", "sales"),
        ("mart_monthly_sales", "mart_monthly_sales", "total_sales"),
        ("mart_region_category", "mart_region_category", "total_sales"),
        ("mart_customer_summary", "mart_customer_summary", "monetary"),
        ("mart_shipping_performance", "mart_shipping_performance", "total_sales"),
    ]
    select = "\nUNION ALL ".join(
        f"SELECT '{name}' AS layer, count(*) AS rows, CAST(sum(CAST({col} AS DECIMAL(18,4))) AS DOUBLE) AS total_sales "
        f"FROM {table}"
        for name, table, col in layers
    )
    return marts_sql(select)


SALES_RECONCILIATION_SQL = _layers_sql()


def _relationships_sql() -> str:
    from salesmart.plans.warehouse import star_sql

    links = [
        ("customer_key", "dim_customer", "customer_key"),
        ("product_key", "dim_product", "product_key"),
        ("location_key", "dim_location", "location_key"),
        ("ship_mode_key", "dim_ship_mode", "ship_mode_key"),
        ("order_date_key", "dim_date", "date_key"),
        ("ship_date_key", "dim_date", "date_key"),
    ]
    select = "\nUNION ALL ".join(
        f"SELECT '{k}' AS key_name, f.row_id FROM fact_sales f WHERE f.{k} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {d} x WHERE x.{c} = f.{k})"
        for k, d, c in links
    )
    return star_sql(select)


CHECK_FACT_RELATIONSHIPS_SQL = _relationships_sql()
