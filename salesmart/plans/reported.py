"""Monthly sales as each monthly report showed them, before later deliveries changed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.expressions import money_units, month_start, parse_long, units_to_money
from salesmart.operators.dedup import keep_first, split_repeated
from salesmart.plans.audit import utc_day
from salesmart.plans.staging import STAGING_CTE_SQL, checked_landed, landed_sort_terms, typed_columns
from salesmart.plans.warehouse import lines_with_keys
from salesmart.schemas import LANDED_FIELDS


def monthly_sales_as_reported(landed: DataFrame) -> DataFrame:
    """One row per report and order month, over everything ever delivered.

    There is a report for each calendar month (UTC) from the first delivery to the last. It
    counts each line with the copy that staging would keep of the rows delivered by then.
    No report is built anew: a line adds its sales in the report that first has it and takes
    them back in the one that has another copy, so the work grows with the deliveries and
    not with the number of reports. Rows without an arrival time count from the first report
    on; without any arrival time there is no report.
    """
    arrival = month_start(utc_day(F.col("ingested_at")))
    first, last = landed.agg(F.min(arrival), F.max(arrival)).first()
    single, repeated = split_repeated(landed, parse_long("row_id", "row_id"))
    report_month = F.coalesce(arrival, F.lit(first).cast("date"))
    copies = keep_first(
        repeated,
        keys=[parse_long("row_id", "row_id"), report_month],
        key_names=["_row_key", "report_month"],
        sort_terms=landed_sort_terms(),
        payload=list(LANDED_FIELDS),
    ).select("report_month", *typed_columns())
    replaced = F.lead("report_month").over(Window.partitionBy("row_id").orderBy("report_month"))
    copies = copies.withColumn("_replaced", replaced)
    only = checked_landed(single).select(report_month.alias("report_month"), *typed_columns())
    copies = copies.unionByName(only.withColumn("_replaced", F.lit(None).cast("date")))
    lines = lines_with_keys(copies).select(
        "order_id",
        month_start("order_date").alias("month"),
        money_units("sales").alias("_units"),
        F.explode(
            F.array(
                F.struct(F.col("report_month"), F.lit(1).alias("sign")),
                F.struct(F.col("_replaced").alias("report_month"), F.lit(-1).alias("sign")),
            )
        ).alias("_change"),
    )
    sign = F.col("_change.sign")
    per_order = (
        lines.where("_change.report_month is not null")
        .groupBy("month", "order_id", F.col("_change.report_month").alias("report_month"))
        .agg(
            F.sum(sign).alias("_lines"),
            F.sum(F.when(F.col("_units").isNotNull(), sign)).alias("_priced"),
            F.sum(F.when(sign > 0, F.col("_units")).otherwise(-F.col("_units"))).alias("_units"),
        )
    )
    # An order counts from its first line in a month until its last one there is taken back.
    held = F.sum("_lines").over(Window.partitionBy("month", "order_id").orderBy("report_month"))
    orders = F.when(F.col("order_id").isNotNull(), (held > 0).cast("int") - (held > F.col("_lines")).cast("int"))
    changes = (
        per_order.withColumn("_orders", orders)
        .groupBy("month", "report_month")
        .agg(*(F.sum(name).alias(name) for name in ("_lines", "_priced", "_units", "_orders")))
    )
    by_report = Window.partitionBy("month").orderBy("report_month")
    until = F.coalesce(F.add_months(F.lead("report_month").over(by_report), -1), F.lit(last).cast("date"))
    reports = F.explode(F.sequence("report_month", "_until", F.expr("interval 1 month")))
    shown = (
        changes.select(
            "month",
            "report_month",
            until.alias("_until"),
            *(F.sum(name).over(by_report).alias(name) for name in ("_lines", "_priced", "_units", "_orders")),
        )
        .where("_lines > 0")
        .select(
            reports.alias("report_month"),
            "month",
            F.when(F.col("_priced") > 0, units_to_money("_units")).alias("total_sales"),
            F.coalesce("_orders", F.lit(0)).cast("long").alias("total_orders"),
        )
    )
    in_last = F.when(F.col("report_month") == F.lit(last).cast("date"), F.col("total_sales"))
    latest = F.max(in_last).over(Window.partitionBy("month"))
    return shown.withColumn("pct_of_latest_sales", F.when(latest != 0, 100 * F.col("total_sales") / latest))


# Reference SQL (DuckDB): every report staged and summed on its own.
_DELIVERED = """(SELECT report_month, d.* FROM (SELECT * FROM order_lines UNION ALL SELECT * FROM line_updates) d
    JOIN reports ON timezone('UTC', d.ingested_at) < report_month + INTERVAL 1 MONTH)"""

MONTHLY_SALES_AS_REPORTED_SQL = (
    """WITH arrivals AS (
    SELECT date_trunc('month', timezone('UTC', min(ingested_at))) AS low, date_trunc('month', timezone('UTC', max(ingested_at))) AS high
    FROM (SELECT ingested_at FROM order_lines UNION ALL SELECT ingested_at FROM line_updates)
),
reports AS (SELECT CAST(unnest(generate_series(low, high, INTERVAL 1 MONTH)) AS DATE) AS report_month FROM arrivals),
"""
    + STAGING_CTE_SQL.replace("{landed}", _DELIVERED)
    .replace("PARTITION BY CAST(row_id AS BIGINT)", "PARTITION BY CAST(row_id AS BIGINT), report_month")
    .replace("SELECT CAST(row_id AS BIGINT) AS row_id,", "SELECT report_month, CAST(row_id AS BIGINT) AS row_id,")
    + """,
sums AS (
    SELECT report_month, CAST(date_trunc('month', order_date) AS DATE) AS month,
           CAST(sum(CAST(sales AS DECIMAL(18,4))) AS DOUBLE) AS total_sales, count(DISTINCT order_id) AS total_orders
    FROM staging
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND ship_mode IS NOT NULL
      AND order_date IS NOT NULL AND ship_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT s.*, 100 * s.total_sales / nullif(l.total_sales, 0) AS pct_of_latest_sales
FROM sums s LEFT JOIN sums l ON l.month = s.month AND l.report_month = (SELECT max(report_month) FROM reports)"""
)
