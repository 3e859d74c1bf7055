"""Staging: typed, trimmed, one row per source line.

The rule for a line (row_id) delivered more than once: the copy with the latest
``ingested_at`` wins; among copies loaded at the same instant the smallest
``source_file``, then the smallest raw fields compared as text in source order
(nulls last). Exact copies therefore count once, and applying a delivery twice or
in pieces gives the same table, because the rule is a minimum over all copies.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.expressions import (
    ISO_DATE,
    parse_double,
    parse_iso_date,
    parse_long,
    trim_spaces,
)
from salesmart.operators.dedup import ascending, keep_first, near_keys, split_repeated
from salesmart.schemas import LANDED_FIELDS, SOURCE_FIELDS, STAGING_COLUMNS, TRIMMED_FIELDS

def _parser(name: str, date_format: str = ISO_DATE):
    """The strict parser of a castable field, or None for text fields."""
    if name == "row_id":
        return lambda c: parse_long(c, "row_id")
    if name in ("order_date", "ship_date"):
        return lambda c: parse_iso_date(c, name, date_format)
    if name == "sales":
        return lambda c: parse_double(c, "sales")
    return None


def _validated(name: str, date_format: str = ISO_DATE) -> Column:
    """The raw text of a field, failing the job if it does not cast to its type."""
    raw = F.col(name)
    parser = _parser(name, date_format)
    if parser is None:
        return raw
    # Evaluating the parser raises on text that does not cast; otherwise keep the text.
    return F.when(parser(name).isNotNull() | raw.isNull(), raw)


def typed_columns(prefix: str = "", date_format: str = ISO_DATE) -> list[Column]:
    """The 18 staged columns, cast and trimmed, from raw text columns."""
    out = []
    for name in STAGING_COLUMNS:
        source = f"{prefix}{name}"
        parser = _parser(name, date_format)
        if parser is not None:
            value = parser(source)
        elif name in TRIMMED_FIELDS:
            value = trim_spaces(source)
        else:
            value = F.col(source)
        out.append(value.alias(name))
    return out


def landed_sort_terms(date_format: str = ISO_DATE) -> list[Column]:
    """Order of copies of one line: latest arrival, smallest file, smallest raw text.

    The castable fields enter the order through ``_validated``, so every landed
    row is checked, not only the winners: the sort evaluates them on every row
    before the group limit keeps one.
    """
    terms: list[Column] = [F.col("ingested_at").desc_nulls_last()]
    terms += ascending("source_file")
    for name in SOURCE_FIELDS:
        terms += ascending(_validated(name, date_format))
    return terms


def checked_landed(landed: DataFrame, date_format: str = ISO_DATE) -> DataFrame:
    """The same rows; fails on any with text that does not cast, whatever columns are read."""
    castable = [name for name in SOURCE_FIELDS if _parser(name, date_format) is not None]
    casts = [_parser(name, date_format)(name).isNotNull() | F.col(name).isNull() for name in castable]
    return landed.where(functools.reduce(Column.__and__, casts))


def latest_landed_copies(landed: DataFrame, date_format: str = ISO_DATE) -> DataFrame:
    """One landed row (raw text plus delivery metadata) per distinct row_id.

    Most lines are delivered once, and only the others are compared.
    """
    single, repeated = split_repeated(landed, parse_long("row_id", "row_id"))
    chosen = keep_first(
        repeated,
        keys=[parse_long("row_id", "row_id")],
        key_names=["_row_key"],
        sort_terms=landed_sort_terms(date_format),
        payload=list(LANDED_FIELDS),
    ).drop("_row_key")
    return checked_landed(single, date_format).select(*chosen.columns).unionByName(chosen)


def type_landed(winners: DataFrame, date_format: str = ISO_DATE) -> DataFrame:
    """Cast and trim landed rows into the staged column layout."""
    return winners.select(*typed_columns(date_format=date_format))


def stage_order_lines(landed: DataFrame, date_format: str = ISO_DATE) -> DataFrame:
    """Typed, trimmed, deduplicated order lines: the staging table.

    ``date_format`` is the text format of the two dates, ISO by default.
    """
    return type_landed(latest_landed_copies(landed, date_format), date_format)


def merge_landed(current: DataFrame, deliveries: Sequence[DataFrame]) -> DataFrame:
    """Apply later deliveries to the current landed rows, in one pass over both.

    The result is the staging rule over the union of every copy ever delivered.
    ``current`` may hold all earlier copies or only those that counted so far, since
    these already dominate every copy they replaced.
    """
    merged = current.select(*LANDED_FIELDS)
    for delivery in deliveries:
        merged = merged.unionByName(delivery.select(*LANDED_FIELDS))
    return latest_landed_copies(merged)


def diff_against_staging(staged: DataFrame, delivery_staged: DataFrame) -> DataFrame:
    """Classify each line of a staged delivery as insert, update or unchanged.

    changed_columns lists, in staging order, the columns whose values differ
    (two nulls are equal); it is empty for inserts and unchanged lines.
    """
    compared = [c for c in STAGING_COLUMNS if c != "row_id"]
    cur = staged.select(F.col("row_id").alias("_cur_row_id"), *[F.col(c).alias(f"_cur_{c}") for c in compared])
    # Only lines that the delivery restates are compared.
    cur = near_keys(cur, F.col("_cur_row_id"), delivery_staged.select("row_id"))
    joined = delivery_staged.join(cur, F.col("row_id") == F.col("_cur_row_id"), "left")
    differs = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_cur_{c}")), F.lit(c)) for c in compared])
    )
    is_new = F.col("_cur_row_id").isNull()
    return joined.select(
        "row_id",
        F.when(is_new, F.lit("insert"))
        .when(F.size(differs) > 0, F.lit("update"))
        .otherwise(F.lit("unchanged"))
        .alias("change_type"),
        F.when(is_new, F.array().cast("array<string>")).otherwise(differs).alias("changed_columns"),
    )


def stage_csv_rows(rows: DataFrame) -> DataFrame:
    """Staging from parsed CSV rows (file_name, line_no and the 18 text fields).

    A line delivered more than once keeps its last copy in file order: the
    greatest file_name, then the greatest line_no. Casts and trimming are those of
    ``stage_order_lines``; every row is checked, not only the survivors. As in
    ``keep_first``, the choice is an aggregate, so copies combine map-side.
    """
    last = F.max(
        F.struct(
            F.col("file_name").alias("_file"),
            F.col("line_no").alias("_line"),
            *[_validated(name).alias(name) for name in SOURCE_FIELDS],
        )
    ).alias("_last")
    winners = rows.groupBy(parse_long("row_id", "row_id").alias("_row_key")).agg(last)
    return type_landed(winners.select(*[F.col(f"_last.{n}").alias(n) for n in SOURCE_FIELDS]))


# Reference SQL (DuckDB, over the landed table ``order_lines``): the staging rule
# written as a window, used by tests to check the aggregate-based version. It
# ends in a CTE named ``staging``.
_RAW_ORDER = ", ".join(f"{name} NULLS LAST" for name in SOURCE_FIELDS)
_TRIM_SQL = r"regexp_replace({0}, '^\p{{Zs}}+|\p{{Zs}}+$', '', 'g')"
STAGING_CTE_SQL = f"""
ranked_copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY CAST(row_id AS BIGINT)
        ORDER BY ingested_at DESC NULLS LAST, source_file NULLS LAST, {_RAW_ORDER}
    ) AS copy_rank
    FROM {{landed}}
),
staging AS (
    SELECT CAST(row_id AS BIGINT) AS row_id, order_id,
           CAST(order_date AS DATE) AS order_date, CAST(ship_date AS DATE) AS ship_date,
           ship_mode, customer_id, {_TRIM_SQL.format('customer_name')} AS customer_name,
           segment, country, city, state, postal_code, region, product_id, category,
           sub_category, {_TRIM_SQL.format('product_name')} AS product_name,
           CAST(sales AS DOUBLE) AS sales
    FROM ranked_copies WHERE copy_rank = 1
)"""

STAGE_ORDER_LINES_SQL = "WITH " + STAGING_CTE_SQL.replace("{landed}", "order_lines") + "\nSELECT * FROM staging"

# Every landed row of both deliveries, for the merged staging.
_BOTH_DELIVERIES = "(SELECT * FROM order_lines UNION ALL SELECT * FROM line_updates)"
MERGED_STAGING_SQL = "WITH " + STAGING_CTE_SQL.replace("{landed}", _BOTH_DELIVERIES) + "\nSELECT * FROM staging"

_COMPARED = [c for c in STAGING_COLUMNS if c != "row_id"]
DIFF_LINE_UPDATES_SQL = (
    "WITH "
    + STAGING_CTE_SQL.replace("{landed}", "order_lines")
    + ",\n"
    + STAGING_CTE_SQL.replace("{landed}", "line_updates").replace("ranked_copies", "update_copies").replace(
        "staging AS", "delivery AS"
    )
    + f"""
SELECT d.row_id,
       CASE WHEN s.row_id IS NULL THEN 'insert'
            WHEN {' OR '.join(f'd.{c} IS DISTINCT FROM s.{c}' for c in _COMPARED)} THEN 'update'
            ELSE 'unchanged' END AS change_type,
       CASE WHEN s.row_id IS NULL THEN []::VARCHAR[]
            ELSE list_filter([{', '.join(f"CASE WHEN d.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in _COMPARED)}], lambda x: x IS NOT NULL)
       END AS changed_columns
FROM delivery d LEFT JOIN staging s ON d.row_id = s.row_id"""
)
