"""Order lines waiting to be shipped, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.expressions import money_units, units_to_money
from salesmart.plans.staging import STAGING_CTE_SQL
from salesmart.session import require_checkpoint_dir


def shipping_backlog_by_day(staged: DataFrame) -> DataFrame:
    """Per calendar day and ship mode: lines ordered by that day and shipped after it.

    ``waiting_lines`` and ``waiting_sales`` count them; ``undated_lines`` counts the lines
    ordered by then that have no ship date. Every day from the first to the last order date
    and every ship mode (null is one) has a row. Lines without an order date are left out.

    Each line is counted on the day it joins and on the day it leaves, so what the running
    totals go over is one row per day and mode, however many lines there are. These rows are
    stored, and the lines are gone through once.
    """
    require_checkpoint_dir(staged.sparkSession)
    lines = staged.where(F.col("order_date").isNotNull())
    waits = F.col("ship_date") > F.col("order_date")
    undated = F.col("ship_date").isNull()
    sales = F.coalesce(money_units("sales"), F.lit(0))
    joins = F.struct(
        F.col("order_date").alias("day"),
        waits.cast("int").alias("lines"),
        F.when(waits, sales).alias("sales"),
        undated.cast("int").alias("undated"),
        F.lit(True).alias("ordered"),
    )
    leaves = F.struct(
        F.col("ship_date").alias("day"),
        F.lit(-1).alias("lines"),
        (-sales).alias("sales"),
        F.lit(0).alias("undated"),
        F.lit(False).alias("ordered"),
    )
    moves = lines.select("ship_mode", F.inline(F.array_compact(F.array(joins, F.when(waits, leaves)))))
    by_day = (
        moves.groupBy("ship_mode", "day")
        .agg(*(F.sum(c).alias(c) for c in ("lines", "sales", "undated")), F.max("ordered").alias("ordered"))
        .checkpoint(eager=True)
    )
    first, last = by_day.where("ordered").agg(F.min("day"), F.max("day")).first()
    by_day = by_day.drop("ordered")
    if first is None:
        days = by_day.select("ship_mode", "day")
    else:
        days = by_day.select("ship_mode").distinct().select("ship_mode", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    every = days.unionByName(by_day, allowMissingColumns=True).groupBy("ship_mode", "day").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("lines", "sales", "undated"))
    )
    so_far = Window.partitionBy("ship_mode").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return every.select(
        "day",
        "ship_mode",
        F.sum("lines").over(so_far).cast("long").alias("waiting_lines"),
        units_to_money(F.sum("sales").over(so_far)).alias("waiting_sales"),
        F.sum("undated").over(so_far).cast("long").alias("undated_lines"),
    ).where(F.col("day") <= F.lit(last))


# Reference SQL (DuckDB): every day looks at all lines.
SHIPPING_BACKLOG_SQL = (
    "WITH "
    + STAGING_CTE_SQL.replace("{landed}", "order_lines")
    + """,
lines AS (SELECT * FROM staging WHERE order_date IS NOT NULL),
days AS (
    SELECT CAST(d AS DATE) AS day
    FROM (SELECT min(order_date) AS lo, max(order_date) AS hi FROM lines),
         generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
)
SELECT day, ship_mode, count(*) FILTER (WHERE order_date <= day AND ship_date > day) AS waiting_lines,
       CAST(coalesce(sum(CAST(sales AS DECIMAL(18,4))) FILTER (WHERE order_date <= day AND ship_date > day), 0) AS DOUBLE) AS waiting_sales,
       count(*) FILTER (WHERE order_date <= day AND ship_date IS NULL) AS undated_lines
FROM days, lines GROUP BY 1, 2"""
)
