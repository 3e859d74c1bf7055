"""Order lines mended where their own text or their order says what a lost value was."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.dedup import near_keys
from salesmart.operators.joins import join_dimension
from salesmart.plans.build import refresh_warehouse_from_staging
from salesmart.plans.staging import STAGING_CTE_SQL
from salesmart.schemas import REGIONS, SEGMENTS, SHIP_MODES, STAGING_COLUMNS
from salesmart.sources.storage import BuildStore

DOMAINS = {"ship_mode": SHIP_MODES, "region": REGIONS, "segment": SEGMENTS}
#: What all lines of an order have in common, unless they say otherwise.
SHARED_BY_ORDER = (
    "order_date", "ship_date", "ship_mode", "customer_id", "segment", "country", "city", "state", "postal_code", "region"
)
_EDGES = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def _in_domain(column: str, values: Sequence[str]) -> Column:
    """The domain's value that differs only in case and white space around it, else the value as it is."""
    plain = F.lower(F.regexp_replace(column, _EDGES, ""))
    return F.coalesce(*(F.when(plain == value.lower(), F.lit(value)) for value in values), F.col(column))


def _five_digits(column: str) -> Column:
    return F.when(F.col(column).rlike(r"\A[0-9]{1,4}\z"), F.lpad(column, 5, "0")).otherwise(F.col(column))


def with_repairs(staged: DataFrame) -> DataFrame:
    """The staged lines, mended, with ``repairs``: the columns that changed, old and new values as text.

    Spellings are mended first: values of a domain in another case or with white space
    around them, and postal codes that lost leading zeros. Then a missing value is taken
    from the other lines of the order, if all that have one agree. Nothing else changes,
    and mending mended lines finds nothing.
    """
    spelled = {column: _in_domain(column, values) for column, values in DOMAINS.items()}
    spelled["postal_code"] = _five_digits("postal_code")
    lines = staged.select(*(F.col(c).alias(f"_old_{c}") for c in STAGING_COLUMNS), *(spelled.get(c, F.col(c)).alias(c) for c in STAGING_COLUMNS))
    lost = [F.count_if(F.col(c).isNull()) > 0 for c in SHARED_BY_ORDER]
    agreed = [
        F.when((F.min(c) == F.max(c)) & incomplete, F.min(c)).alias(f"_agreed_{c}") for c, incomplete in zip(SHARED_BY_ORDER, lost)
    ]
    # Only lines that lack a value, and the orders that can complete them, take part in the join.
    lacking = functools.reduce(Column.__or__, (F.col(c).isNull() for c in SHARED_BY_ORDER))
    incomplete = lines.where(lacking)
    named = lines.where(F.col("order_id").isNotNull())
    orders = near_keys(named, F.col("order_id"), incomplete.select("order_id").distinct()).groupBy("order_id").agg(*agreed)
    orders = orders.dropna("all", subset=[f"_agreed_{c}" for c in SHARED_BY_ORDER])
    completed = join_dimension(incomplete, orders, "order_id", "left").unionByName(lines.where(~lacking), allowMissingColumns=True)
    mended = {c: F.coalesce(F.col(c), F.col(f"_agreed_{c}")) if c in SHARED_BY_ORDER else F.col(c) for c in STAGING_COLUMNS}
    changes = [
        F.when(
            ~mended[c].eqNullSafe(F.col(f"_old_{c}")),
            F.struct(
                F.lit(c).alias("column_name"), F.col(f"_old_{c}").cast("string").alias("old_value"), mended[c].cast("string").alias("new_value")
            ),
        )
        for c in sorted({*SHARED_BY_ORDER, *DOMAINS})
    ]
    return completed.select(*(mended[c].alias(c) for c in STAGING_COLUMNS), F.array_compact(F.array(*changes)).alias("repairs"))


def publish_repaired(store: BuildStore, staged: DataFrame) -> DataFrame:
    """Mend the lines, store those that changed as ``repaired_lines``, and build, check and, if
    no check fails, publish the warehouse of all lines.

    Returns one row per line and column repaired: ``row_id``, ``column_name``,
    ``old_value`` (null where the value came from the order) and ``new_value``.
    """
    build_id = store.new_build("repair")
    staged = store.write(build_id, "lines_as_delivered", staged)
    lines = store.write(build_id, "all_lines", with_repairs(staged))
    repaired = store.write(build_id, "repaired_lines", lines.where(F.size("repairs") > 0))
    refresh_warehouse_from_staging(store, lines.drop("repairs"))
    return repaired.select("row_id", F.explode("repairs").alias("repair")).select("row_id", "repair.*")


def _spelling_sql(column: str, values: Sequence[str]) -> str:
    plain = rf"lower(regexp_replace({column}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'))"
    return f"CASE {plain} " + " ".join(f"WHEN '{value.lower()}' THEN '{value}'" for value in values) + f" ELSE {column} END AS {column}"


# Reference SQL (DuckDB): every repaired column as a branch of its own.
REPAIRED_VALUES_SQL = (
    "WITH "
    + STAGING_CTE_SQL.replace("{landed}", "order_lines")
    + ",\nspelled AS (SELECT * REPLACE ("
    + ",\n".join(_spelling_sql(column, values) for column, values in DOMAINS.items())
    + ",\nCASE WHEN regexp_full_match(postal_code, '[0-9]{1,4}') THEN lpad(postal_code, 5, '0') ELSE postal_code END AS postal_code"
    + ") FROM staging)\n"
    + "\nUNION ALL ".join(
        f"""SELECT s.row_id, '{c}' AS column_name, CAST(o.{c} AS VARCHAR) AS old_value,
    CAST(coalesce(s.{c}, other.value) AS VARCHAR) AS new_value
FROM spelled s JOIN staging o ON s.row_id IS NOT DISTINCT FROM o.row_id
LEFT JOIN (SELECT order_id, any_value({c}) AS value FROM spelled GROUP BY 1 HAVING count(DISTINCT {c}) = 1) other ON other.order_id = s.order_id
WHERE coalesce(s.{c}, other.value) IS DISTINCT FROM o.{c}"""
        for c in SHARED_BY_ORDER
    )
)
