"""The history of every order line: which version of it held from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.expressions import parse_long
from salesmart.operators.dedup import keep_first, split_repeated
from salesmart.plans.staging import STAGING_CTE_SQL, landed_sort_terms, typed_columns
from salesmart.schemas import LANDED_FIELDS, STAGING_COLUMNS


def order_line_history(landed: DataFrame) -> DataFrame:
    """One row per version of each line, over everything ever delivered.

    Copies of a line that arrived at the same instant are one delivery, chosen by the
    staging rule. A delivery starts a new version when any staged value differs from the
    delivery before it, so a line that returns to earlier values gets another version.
    ``valid_to`` is null for the version that holds now; those rows are the staged lines.
    """
    single, repeated = split_repeated(landed, parse_long("row_id", "row_id"))
    deliveries = keep_first(
        repeated,
        keys=[parse_long("row_id", "row_id"), "ingested_at"],
        key_names=["_row_key", "ingested_at"],
        sort_terms=landed_sort_terms(),
        payload=list(LANDED_FIELDS),
    ).select("ingested_at", *typed_columns())
    in_time = Window.partitionBy("row_id").orderBy(F.col("ingested_at").asc_nulls_first())
    values = F.struct(*[F.col(c) for c in STAGING_COLUMNS if c != "row_id"])
    # The first delivery has none before it: its lag is null, a struct of values never is.
    changes = deliveries.withColumn("_changed", ~values.eqNullSafe(F.lag(values).over(in_time))).where("_changed")
    versions = changes.select(
        "row_id",
        F.row_number().over(in_time).cast("long").alias("version"),
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(in_time).alias("valid_to"),
        *[c for c in STAGING_COLUMNS if c != "row_id"],
    )
    # A line delivered once has one version, which holds since.
    only = single.select(F.lit(1).cast("long").alias("version"), F.col("ingested_at").alias("valid_from"), *typed_columns())
    return versions.unionByName(only.withColumn("valid_to", F.lit(None).cast("timestamp")))


_VALUES = ", ".join(c for c in STAGING_COLUMNS if c != "row_id")
# Reference SQL (DuckDB): the staging rule applied to each instant of arrival, then versions
# told apart by comparing neighbouring deliveries.
ORDER_LINE_HISTORY_SQL = (
    "WITH "
    + STAGING_CTE_SQL.replace("{landed}", "(SELECT * FROM order_lines UNION ALL SELECT * FROM line_updates)")
    .replace("PARTITION BY CAST(row_id AS BIGINT)", "PARTITION BY CAST(row_id AS BIGINT), ingested_at")
    .replace("SELECT CAST(row_id AS BIGINT) AS row_id,", "SELECT ingested_at, CAST(row_id AS BIGINT) AS row_id,")
    + f""",
compared AS (
    SELECT *, row({_VALUES}) IS DISTINCT FROM lag(row({_VALUES})) OVER w AS changed, row_number() OVER w AS place
    FROM staging WINDOW w AS (PARTITION BY row_id ORDER BY ingested_at)
)
SELECT row_id, row_number() OVER v AS version, ingested_at AS valid_from, lead(ingested_at) OVER v AS valid_to, {_VALUES}
FROM compared WHERE changed OR place = 1 WINDOW v AS (PARTITION BY row_id ORDER BY ingested_at)"""
)
