"""Order lines that would fail the warehouse's checks, set aside before the build."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import join_dimension
from salesmart.operators.quality import ACCEPTED_VALUES, NOT_NULL
from salesmart.plans.build import refresh_warehouse_from_staging
from salesmart.plans.staging import STAGING_CTE_SQL
from salesmart.schemas import REGIONS, SEGMENTS, SHIP_MODES, STAGING_COLUMNS
from salesmart.sources.storage import BuildStore

DOMAINS = {"ship_mode": SHIP_MODES, "region": REGIONS, "segment": SEGMENTS}
# A null in any of these leaves a null in a checked column of the dimensions, fact or marts.
REQUIRED = ("order_id", "customer_id", "product_id", "country", "state", "city", "region", "sales")


def _reason(column: str, check: str, value: Column) -> Column:
    return F.struct(
        F.lit(column).alias("column_name"), F.lit(check).alias("check_name"), value.cast("string").alias("value")
    )


def with_reasons(staged: DataFrame) -> DataFrame:
    """The staged lines with ``reasons``: what each would fail by its own values."""
    outside = [
        F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(values)), _reason(c, ACCEPTED_VALUES, F.col(c)))
        for c, values in DOMAINS.items()
    ]
    missing = [F.when(F.col(c).isNull(), _reason(c, NOT_NULL, F.lit(None))) for c in REQUIRED]
    return staged.withColumn("reasons", F.array_compact(F.array(*outside, *missing)))


def with_category_reasons(judged: DataFrame) -> DataFrame:
    """The same lines, where those left whose product has no category on any line left
    are set aside too: their product would enter the marts without one."""
    clean = F.size("reasons") == 0
    bare = (
        judged.where(clean)
        .groupBy("product_id")
        .agg(F.max("category").alias("_category"))
        .where(F.col("_category").isNull())
        .select("product_id", F.lit(True).alias("_bare"))
    )
    uncategorised = F.array(_reason("category", NOT_NULL, F.lit(None)))
    marked = join_dimension(judged, bare, "product_id", "left")
    return marked.select(*STAGING_COLUMNS, F.when(clean & F.col("_bare"), uncategorised).otherwise(F.col("reasons")).alias("reasons"))


def publish_with_quarantine(store: BuildStore, staged: DataFrame) -> DataFrame:
    """Store the failing lines apart and build, check and publish the warehouse of the rest.

    Returns one row per line set aside and reason. The lines are stored with all their
    fields as ``quarantined_lines``, so that they can be mended and delivered again.
    """
    build_id = store.new_build("quarantine")
    judged = store.write(build_id, "judged_lines", with_reasons(staged))
    judged = with_category_reasons(judged)
    aside = store.write(build_id, "quarantined_lines", judged.where(F.size("reasons") > 0))
    refresh_warehouse_from_staging(store, judged.where(F.size("reasons") == 0).drop("reasons"))
    return aside.select("row_id", F.explode("reasons").alias("reason")).select("row_id", "reason.*")


def _in_list(values: tuple[str, ...]) -> str:
    return ", ".join(f"'{value}'" for value in values)


# Reference SQL (DuckDB): every reason as a branch of its own.
QUARANTINED_LINES_SQL = (
    "WITH "
    + STAGING_CTE_SQL.replace("{landed}", "order_lines")
    + ",\nown AS (\n"
    + "\nUNION ALL ".join(
        [
            f"SELECT row_id, '{c}' AS column_name, 'accepted_values' AS check_name, {c} AS value FROM staging "
            f"WHERE {c} NOT IN ({_in_list(values)})"
            for c, values in DOMAINS.items()
        ]
        + [f"SELECT row_id, '{c}', 'not_null', NULL FROM staging WHERE {c} IS NULL" for c in REQUIRED]
    )
    + """
),
remaining AS (SELECT * FROM staging WHERE row_id NOT IN (SELECT row_id FROM own))
SELECT * FROM own
UNION ALL SELECT row_id, 'category', 'not_null', NULL FROM remaining
WHERE product_id IN (SELECT product_id FROM remaining GROUP BY 1 HAVING count(category) = 0)"""
)
