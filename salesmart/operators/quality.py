"""Data-quality checks. Each check returns its violations; an empty result passes.

``run_checks`` evaluates a list of declared checks as one union of aggregates, so
the whole suite is a single distributed query: each table is read once for its
not-null, accepted-value and relationship checks, and one column at a time for its
uniqueness checks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIQUE = "unique"
NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"

def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-null value occurring more than once, with its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """The rows where the column is null."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """One row per distinct non-null value outside the list, with its row count.

    Values compare exactly: case and surrounding spaces matter.
    """
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null key has no parent row."""
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


@dataclass(frozen=True)
class Check:
    """A declared check on one column of one stored table."""

    table: str
    column: str
    kind: str
    values: tuple[str, ...] = ()
    parent: str | None = None
    parent_column: str | None = None


def _failure_row(table: str, column: str, kind: str, failures) -> list:
    return [
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(kind).alias("check_name"),
        F.coalesce(failures.cast("long"), F.lit(0).cast("long")).alias("failures"),
    ]


def _table_pass(df: DataFrame, table: str, checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> DataFrame:
    """One aggregate over a table for its not-null, accepted-value and
    relationship checks. Parent keys small enough to broadcast are joined in
    (left join, then count the children without a parent) so the child table is
    read once for all of them."""
    rows = df
    aggs = []
    for i, c in enumerate(checks):
        value = F.col(c.column)
        if c.kind == NOT_NULL:
            aggs.append(F.count_if(value.isNull()).alias(f"_c{i}"))
        elif c.kind == ACCEPTED_VALUES:
            outside = F.when(value.isNotNull() & ~value.isin(list(c.values)), value)
            aggs.append(F.count_distinct(outside).alias(f"_c{i}"))
        else:
            parent = tables[c.parent].select(F.col(c.parent_column).alias(f"_p{i}")).distinct()
            parent = parent.withColumn(f"_f{i}", F.lit(True))
            rows = rows.join(F.broadcast(parent), value == F.col(f"_p{i}"), "left")
            aggs.append(F.count_if(value.isNotNull() & F.col(f"_f{i}").isNull()).alias(f"_c{i}"))
    counted = rows.agg(*aggs)
    stack = ", ".join(f"'{c.column}', '{c.kind}', _c{i}" for i, c in enumerate(checks))
    return counted.selectExpr(f"stack({len(checks)}, {stack}) as (column_name, check_name, failures)").select(
        F.lit(table).alias("table_name"),
        "column_name",
        "check_name",
        F.col("failures").cast("long").alias("failures"),
    )


def _unique_pass(df: DataFrame, check: Check) -> DataFrame:
    """How many values of the column repeat, counted in the column's own type."""
    repeated = check_unique(df.select(check.column), check.column).agg(F.count(F.lit(1)).alias("n"))
    return repeated.select(*_failure_row(check.table, check.column, UNIQUE, F.col("n")))


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Failure count per check: table_name, column_name, check_name, failures.

    unique counts values occurring twice or more; not_null counts null rows;
    accepted_values counts distinct non-null values outside the list;
    relationships counts child rows whose non-null key lacks a parent.

    Each table is read once for its not-null, accepted-value and relationship
    checks (parents joined by broadcast when their size allows, else by an anti
    join); a uniqueness check reads and groups its own column only.
    """
    from salesmart.operators.joins import fits_broadcast

    if not checks:
        raise ValueError("no checks given")
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for check in checks:
        if check.kind != UNIQUE:
            by_table.setdefault(check.table, []).append(check)
    for table, table_checks in by_table.items():
        small = [
            c for c in table_checks if c.kind != RELATIONSHIPS or fits_broadcast(tables[c.parent])
        ]
        if small:
            parts.append(_table_pass(tables[table], table, small, tables))
        for c in table_checks:
            if c not in small:
                orphans = check_relationships(tables[table], c.column, tables[c.parent], c.parent_column)
                failures = orphans.agg(F.count(F.lit(1)).alias("n"))
                parts.append(failures.select(*_failure_row(table, c.column, RELATIONSHIPS, F.col("n"))))
    parts += [_unique_pass(tables[c.table], c) for c in checks if c.kind == UNIQUE]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.select(
        F.col("table_name").cast("string"),
        F.col("column_name").cast("string"),
        F.col("check_name").cast("string"),
        F.col("failures").cast("long"),
    )
