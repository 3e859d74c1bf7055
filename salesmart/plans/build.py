"""Building, checking and publishing the warehouse.

A build stages the landed lines, stores the star and the five marts in a new
build folder, runs the 47 declared checks on the stored tables and publishes the
build only if every check passes. Each stored table is read back before the next
step uses it, so later steps start from Parquet (with pruning and footer
statistics) and not from a long lineage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.expressions import key_year
from salesmart.operators.joins import fits_broadcast, hot_keys
from salesmart.operators.quality import (
    ACCEPTED_VALUES,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    Check,
    run_checks,
)
from salesmart.plans.marts import MART_NAMES, build_mart
from salesmart.plans.staging import latest_landed_copies, merge_landed, stage_csv_rows, type_landed
from salesmart.plans.warehouse import (
    Star,
    dim_customer,
    dim_date,
    dim_location,
    dim_product,
    dim_ship_mode,
    fact_sales,
)
from salesmart.schemas import FACT_COLUMNS, REGIONS, RFM_LABELS, SEGMENTS, SHIP_MODES
from salesmart.sources.landing import read_order_line_csv
from salesmart.sources.storage import BuildStore

TABLE_ORDER = (
    "staging",
    "dim_customer",
    "dim_product",
    "dim_location",
    "dim_ship_mode",
    "dim_date",
    "fact_sales",
    "mart_monthly_sales",
    "mart_region_category",
    "mart_top_products",
    "mart_customer_summary",
    "mart_shipping_performance",
)


def _keys(table: str, *columns: str) -> list[Check]:
    return [Check(table, c, UNIQUE) for c in columns] + [Check(table, c, NOT_NULL) for c in columns]


def _fact_relationship(column: str, parent: str, parent_column: str) -> Check:
    return Check("fact_sales", column, RELATIONSHIPS, parent=parent, parent_column=parent_column)


# The warehouse's declared checks: 12 unique, 25 not-null, 4 accepted-values and
# 6 relationships, 47 in all.
WAREHOUSE_CHECKS: tuple[Check, ...] = tuple(
    [
        Check("staging", "row_id", UNIQUE),
        Check("staging", "row_id", NOT_NULL),
        Check("staging", "order_id", NOT_NULL),
        Check("staging", "sales", NOT_NULL),
        Check("staging", "ship_mode", ACCEPTED_VALUES, values=SHIP_MODES),
        Check("staging", "region", ACCEPTED_VALUES, values=REGIONS),
        Check("staging", "segment", ACCEPTED_VALUES, values=SEGMENTS),
    ]
    + _keys("dim_customer", "customer_key", "customer_id")
    + _keys("dim_product", "product_key", "product_id")
    + _keys("dim_location", "location_key")
    + _keys("dim_ship_mode", "ship_mode_key")
    + _keys("dim_date", "date_key", "date_day")
    + [
        Check("fact_sales", "row_id", UNIQUE),
        *[
            Check("fact_sales", c, NOT_NULL)
            for c in (
                "row_id",
                "customer_key",
                "product_key",
                "location_key",
                "ship_mode_key",
                "order_date_key",
                "ship_date_key",
                "sales",
            )
        ],
        _fact_relationship("customer_key", "dim_customer", "customer_key"),
        _fact_relationship("product_key", "dim_product", "product_key"),
        _fact_relationship("location_key", "dim_location", "location_key"),
        _fact_relationship("ship_mode_key", "dim_ship_mode", "ship_mode_key"),
        _fact_relationship("order_date_key", "dim_date", "date_key"),
        _fact_relationship("ship_date_key", "dim_date", "date_key"),
    ]
    + _keys("mart_monthly_sales", "month")
    + [
        Check("mart_region_category", "region", NOT_NULL),
        Check("mart_region_category", "category", NOT_NULL),
        Check("mart_top_products", "rank_in_category", NOT_NULL),
    ]
    + _keys("mart_customer_summary", "customer_id")
    + [
        Check("mart_customer_summary", "customer_segment", ACCEPTED_VALUES, values=RFM_LABELS),
        Check("mart_shipping_performance", "ship_mode", NOT_NULL),
    ]
)


def run_quality_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Failures of the 47 declared checks over the twelve tables of one build."""
    return run_checks(tables, WAREHOUSE_CHECKS)


def store_all(
    store: BuildStore, build_id: str, tables: dict[str, Callable[[], DataFrame]], partition_by: dict | None = None
) -> dict[str, DataFrame]:
    """Store independent tables of a build concurrently.

    Each table is its own Spark job; submitting them from a few threads lets the
    scheduler run their tasks side by side instead of leaving cores idle while a
    small job finishes. ``tables`` maps names to functions building the DataFrame,
    so any planning work also runs in parallel.
    """
    partition_by = partition_by or {}

    def write(name: str) -> DataFrame:
        return store.write(build_id, name, tables[name](), partition_by.get(name, ()))

    with ThreadPoolExecutor(max_workers=max(1, min(len(tables), 6))) as pool:
        stored = dict(zip(tables, pool.map(write, tables)))
    return stored


def store_star(store: BuildStore, build_id: str, winners: DataFrame, keep_landed: bool = True) -> Star:
    """Store the staging, the five dimensions and the fact of one build.

    ``winners`` are the winning landed rows (one per row_id, raw text). With
    ``keep_landed`` they are stored too, as ``staging_landed``, so a later
    delivery can be merged under the same rule without re-reading every earlier
    delivery; without it the typed staging is written straight from them.
    """
    if keep_landed:
        winners = store.write(build_id, "staging_landed", winners)
    return store_star_of_staging(store, build_id, type_landed(winners))


def store_star_of_staging(store: BuildStore, build_id: str, staged: DataFrame) -> Star:
    """Store the staging, the five dimensions and the fact of one build from typed lines."""
    staging = store.write(build_id, "staging", staged)
    builders = {
        "dim_customer": lambda: dim_customer(staging),
        "dim_product": lambda: dim_product(staging),
        "dim_location": lambda: dim_location(staging),
        "dim_ship_mode": lambda: dim_ship_mode(staging),
        "dim_date": lambda: dim_date(staging),
    }
    dims = store_all(store, build_id, builders)
    # Hot customers and products are looked for only when their dimension is too
    # large to broadcast; a broadcast join has no skew to split.
    hot = {
        key: hot_keys(staging, key)
        for key, dim in (("customer_id", dims["dim_customer"]), ("product_id", dims["dim_product"]))
        if not fits_broadcast(dim)
    }
    fact = fact_sales(
        staging,
        dims["dim_customer"],
        dims["dim_product"],
        dims["dim_location"],
        dims["dim_ship_mode"],
        dims["dim_date"],
        hot,
    )
    # The fact is stored by order year so date filters prune whole folders.
    fact = store.write(
        build_id,
        "fact_sales",
        fact.withColumn("order_year", key_year("order_date_key")),
        partition_by=["order_year"],
    )
    return Star(staging=staging, fact_sales=fact, **dims)


def store_marts(store: BuildStore, build_id: str, star: Star, names: Sequence[str] | None = None) -> dict[str, DataFrame]:
    wanted = MART_NAMES if names is None else names
    return store_all(store, build_id, {name: (lambda n=name: build_mart(star, n)) for name in wanted})


def fact_view(star: Star) -> DataFrame:
    """The fact in its published column layout (without the storage partition column)."""
    return star.fact_sales.select(*FACT_COLUMNS)


def _row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    counts = [
        tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in TABLE_ORDER
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def _publish_if_clean(store: BuildStore, build_id: str, tables: dict[str, DataFrame]) -> DataFrame:
    report = store.write(build_id, "_check_report", run_quality_checks(tables))
    failing = report.where(F.col("failures") > 0).limit(1).count()
    complete = failing == 0
    summary = _row_counts(tables).select(
        "table_name", F.col("row_count").cast("long"), F.lit(complete).alias("complete")
    )
    summary = store.write(build_id, "_build_summary", summary)
    if complete:
        store.publish(build_id)
    return summary


def _finish_build(store: BuildStore, build_id: str, star: Star) -> DataFrame:
    marts = store_marts(store, build_id, star)
    tables = {**star.tables(), "fact_sales": fact_view(star), **marts}
    return _publish_if_clean(store, build_id, tables)


def build_from_winners(store: BuildStore, winners: DataFrame, build_id: str) -> DataFrame:
    return _finish_build(store, build_id, store_star(store, build_id, winners))


def refresh_warehouse_from_staging(store: BuildStore, staging: DataFrame) -> DataFrame:
    """``refresh_warehouse`` for lines that are typed and deduplicated already, such as
    those of CSV exports."""
    build_id = store.new_build("files")
    return _finish_build(store, build_id, store_star_of_staging(store, build_id, staging))


def refresh_warehouse_from_files(store: BuildStore, folder: str) -> DataFrame:
    """``refresh_warehouse`` from a folder of raw CSV exports, with those in its subfolders.

    Of a line that occurs more than once, the last copy counts: that in the file whose
    path sorts last, and there the one furthest down.
    """
    return refresh_warehouse_from_staging(store, stage_csv_rows(read_order_line_csv(store.spark, folder)))


def refresh_warehouse(store: BuildStore, landed: DataFrame, build_id: str | None = None) -> DataFrame:
    """Build, store, check and (if clean) publish the warehouse from landed lines.

    Returns table_name, row_count and complete for the twelve tables; complete is
    true on every row exactly when all 47 checks report zero failures. A failed
    check does not stop the report; it only leaves the build unpublished, so the
    previously published build stays the one readers see.
    """
    return build_from_winners(store, latest_landed_copies(landed), build_id or store.new_build("full"))


def incremental_refresh(
    store: BuildStore, base: DataFrame, deliveries: Sequence[DataFrame], build_id: str | None = None
) -> DataFrame:
    """Merge later deliveries into the staging and republish the whole warehouse.

    ``base`` holds landed rows: all of them, or only the copy of each line that counts.

    Dimensions, fact and marts are rebuilt from the merged staging, because
    surrogate keys shift when new members sort in between old ones.
    """
    return build_from_winners(store, merge_landed(base, deliveries), build_id or store.new_build("incremental"))


def stored_build(store: BuildStore, build_id: str) -> tuple[Star, dict[str, DataFrame]]:
    """The star and the marts of one build, as stored; nothing is built."""
    star = Star(**{name: store.read(build_id, name) for name in TABLE_ORDER[:7]})
    return star, {name: store.read(build_id, name) for name in TABLE_ORDER[7:]}


def published_star(store: BuildStore) -> tuple[str, Star, dict[str, DataFrame]] | None:
    """The last published build, or None."""
    build_id = store.latest_published()
    return None if build_id is None else (build_id, *stored_build(store, build_id))


def _check_sql(check: Check) -> str:
    """DuckDB SQL counting the failures of one declared check."""
    t, c = check.table, check.column
    if check.kind == UNIQUE:
        failures = f"(SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))"
    elif check.kind == NOT_NULL:
        failures = f"(SELECT count(*) FROM {t} WHERE {c} IS NULL)"
    elif check.kind == ACCEPTED_VALUES:
        values = ", ".join("'" + v.replace("'", "''") + "'" for v in check.values)
        failures = f"(SELECT count(DISTINCT {c}) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({values}))"
    else:
        p, pc = check.parent, check.parent_column
        failures = (
            f"(SELECT count(*) FROM {t} x WHERE x.{c} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {p} y WHERE y.{pc} = x.{c}))"
        )
    return f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{check.kind}' AS check_name, {failures} AS failures"


# Reference SQL (DuckDB) of the 47 checks, and of the build report, over the star
# and mart CTEs.
CHECKS_SELECT_SQL = "\nUNION ALL ".join(_check_sql(c) for c in WAREHOUSE_CHECKS)
_REPORT_SELECT = (
    "SELECT table_name, row_count, (SELECT sum(failures) = 0 FROM ("
    + CHECKS_SELECT_SQL
    + ")) AS complete FROM ("
    + "\nUNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in TABLE_ORDER)
    + ")"
)


def _build_sql(select: str, landed: str = "order_lines") -> str:
    from salesmart.plans.marts import marts_sql

    return marts_sql(select, landed)


RUN_QUALITY_CHECKS_SQL = _build_sql(CHECKS_SELECT_SQL)
REFRESH_WAREHOUSE_SQL = _build_sql(_REPORT_SELECT)
INCREMENTAL_REFRESH_SQL = _build_sql(
    _REPORT_SELECT, "(SELECT * FROM order_lines UNION ALL SELECT * FROM line_updates)"
)
