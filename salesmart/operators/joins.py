"""Fact-to-dimension joins with a checked broadcast and hot-key splitting.

A dimension is broadcast only after its row count has been measured against a
limit. Beyond it the join shuffles; if some keys are hot (one account may own a
third of the lines), the lines of those keys are joined separately to a
broadcast of just their dimension rows, so no shuffle partition receives a hot
key, and the remaining lines shuffle evenly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_CONF = "spark.salesmart.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BROADCAST_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_ROWS


# Size decisions already taken in this process, by plan. Stored builds never
# change once written, so a plan over them always has the same size; a stale
# entry could only change the join strategy, never a result.
_DECIDED: dict[tuple[int, int], bool] = {}


def fits_broadcast(dim: DataFrame, max_rows: int | None = None) -> bool:
    """Whether a dimension is small enough to ship to every task.

    Stored dimensions are read from Parquet, so the count is answered from file
    footers without scanning the rows; the answer is remembered per plan.
    """
    limit = broadcast_limit(dim) if max_rows is None else max_rows
    key = (dim.semanticHash(), limit)
    if key not in _DECIDED:
        _DECIDED[key] = dim.limit(limit + 1).count() <= limit
    return _DECIDED[key]


def frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """(``column``, est_count) for every value that more than ``share`` of the rows hold.

    One pass with Spark's frequent-items sketch, which tracks enough values to keep each
    estimate within a fiftieth of ``share`` of the rows; it never underestimates. Nulls
    count as rows but are not returned.
    """
    most = math.ceil(1 / share)
    tracked = min(1_000_000, 200 * most)
    summary = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.expr(f"approx_top_k(`{column}`, {min(100_000, 2 * most)}, {tracked}) FILTER (WHERE `{column}` IS NOT NULL)").alias("_top"),
    )
    each = summary.select("_rows", F.explode("_top").alias("_one"))
    return each.where(F.col("_one.count") >= share * F.col("_rows")).select(
        F.col("_one.item").alias(column), F.col("_one.count").alias("est_count")
    )


def hot_keys(df: DataFrame, column: str) -> list:
    """Values of ``column`` with more rows than half an average shuffle partition.

    Half of such a partition is the limit, so there are at most twice as many values as
    partitions. The list steers how a join is split and never changes its result.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return [row[0] for row in frequent_values(df, column, 1 / (2 * partitions)).collect()]


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    max_rows: int | None = None,
    hot: list | str | None = "auto",
) -> DataFrame:
    """Join a dimension to a fact: broadcast when its size allows; otherwise a
    shuffle join, with the lines of hot keys joined to a broadcast of their own
    dimension rows. For a join on one column, ``hot`` is the list of hot key
    values, ``"auto"`` to find them in the fact (one pass over that column, only
    when the dimension is too large to broadcast), or None for none."""
    if fits_broadcast(dim, max_rows):
        return fact.join(F.broadcast(dim), on, how)
    if not isinstance(on, str) or not hot:
        return fact.join(dim, on, how)
    if hot == "auto":
        hot = hot_keys(fact, on)
        if not hot:
            return fact.join(dim, on, how)
    key = F.col(on)
    is_hot = key.isin(hot)
    # At most len(hot) dimension rows per key value: a proven small broadcast.
    hot_part = fact.where(is_hot).join(F.broadcast(dim.where(is_hot)), on, how)
    cold_part = fact.where(key.isNull() | ~is_hot).join(dim.where(~is_hot), on, how)
    return hot_part.unionByName(cold_part)
