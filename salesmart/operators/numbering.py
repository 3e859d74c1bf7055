"""Global numbering and top-N per group without funnelling rows into one task.

A window with an ORDER BY but no PARTITION BY runs in a single partition. For
dimension keys and RFM quartiles the numbered set grows with the data, so the
numbering here is distributed instead:

1. sort globally (range-partitioned, so every task sorts one slice);
2. checkpoint the sorted rows to the reliable checkpoint folder, which fixes the
   slice boundaries (range bounds are sampled, and two evaluations could differ)
   and cuts the lineage;
3. number rows inside each slice with ``monotonically_increasing_id`` (its high
   bits are the slice number, its low bits the position in the slice);
4. count rows per slice, turn the counts into offsets (one row per slice: a tiny
   table whose size is bounded by the partition count, so broadcasting it is
   safe), and add the offset to the position.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import require_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in 33 bits


def dense_number(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    total_name: str | None = None,
) -> DataFrame:
    """Add ``name`` = 1..n in the given total order; optionally ``total_name`` = n."""
    require_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_row_tag", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_row_tag"), _POSITION_BITS)
    position = F.col("_row_tag").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))

    counts = tagged.groupBy(part.alias("_slice")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_slice",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"),
    )
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_slice")).withColumn(
        name, (F.col("_offset") + position + 1).cast("long")
    )
    if total_name is not None:
        numbered = numbered.withColumn(total_name, F.col("_total").cast("long"))
    return numbered.drop("_row_tag", "_slice", "_offset", "_total", "_rows")


def ntile_of_position(position: str | Column, total: str | Column, buckets: int) -> Column:
    """The ``ntile(buckets)`` of row ``position`` (1-based) among ``total`` rows.

    Buckets differ in size by at most one, the larger ones first, exactly as the
    window function assigns them.
    """
    i = F.col(position) if isinstance(position, str) else position
    n = F.col(total) if isinstance(total, str) else total
    q = F.floor(n / buckets)
    r = n % buckets
    big = r * (q + 1)
    return (
        F.when(i <= big, F.floor((i - 1) / (q + 1)) + 1)
        .otherwise(r + F.floor((i - big - 1) / q) + 1)
        .cast("long")
    )


def add_quartiles(df: DataFrame, measures: Mapping[str, Column], id_column: str) -> DataFrame:
    """Add ``ntile(4)`` over each measure, ascending, ties in the order of ``id_column``.

    Measures must not be null and ids must be unique. Rows are not sorted by each measure:
    values a little below and above the estimated quartiles cut each measure into seven
    ranges, and one pass counts the rows of all ranges. Most ranges lie within one quartile
    and settle the score of their rows. Only rows of the others are ranked, for all measures
    in one distributed sort. The estimates decide how many rows that are, never the result.
    """
    require_checkpoint_dir(df.sparkSession)
    rows = df.checkpoint(eager=True)
    shares = [quarter / 4 + side for quarter in (1, 2, 3) for side in (-0.001, 0.001)]
    cuts = rows.agg(*(F.percentile_approx(measure, shares, 10_000).alias(name) for name, measure in measures.items())).first()
    if cuts[0] is None:
        return rows.withColumns({name: F.lit(None).cast("long") for name in measures})
    ranges = {
        name: functools.reduce(Column.__add__, ((measure > F.lit(cut)).cast("int") for cut in cuts[name]))
        for name, measure in measures.items()
    }
    parts = range(len(shares) + 1)
    counts = rows.agg(*(F.count_if(ranges[name] == part) for name in measures for part in parts)).first()
    total = sum(counts[: len(parts)])
    settled, before, ranked = {}, {}, []
    for i, (name, measure) in enumerate(measures.items()):
        known, offsets, first = [], [], 0
        for part, count in zip(parts, counts[i * len(parts) :]):
            score = _ntile(first + 1, total, 4) if count else None
            known.append(score if count and score == _ntile(first + count, total, 4) else None)
            offsets.append(first)
            first += count
        settled[name] = F.element_at(F.array(*(F.lit(score).cast("long") for score in known)), ranges[name] + 1)
        open_parts = [part for part in parts if counts[i * len(parts) + part] and known[part] is None]
        for part in open_parts:
            before[i, part] = offsets[part]
            own = rows.where(ranges[name] == part)
            ranked.append(own.select(F.lit(i).alias("_measure"), F.lit(part).alias("_part"), measure.cast("decimal(38,18)").alias("_value"), id_column))
    if not ranked:
        return rows.withColumns(settled)
    order = [F.col("_measure"), F.col("_part"), F.col("_value"), F.col(id_column).asc_nulls_last()]
    numbered = dense_number(functools.reduce(DataFrame.unionByName, ranked), order, "_place")
    # Ranges were numbered one after the other; each goes back to its own offset.
    shift, place = F.lit(None), 0
    for (i, part), offset in before.items():
        shift = F.when((F.col("_measure") == i) & (F.col("_part") == part), F.lit(offset - place)).otherwise(shift)
        place += counts[i * len(parts) + part]
    score = ntile_of_position(F.col("_place") + shift, F.lit(total), 4)
    found = numbered.groupBy(F.col(id_column).alias("_id")).agg(
        *(F.max(F.when(F.col("_measure") == i, score)).alias(f"_{name}") for i, name in enumerate(measures))
    )
    joined = rows.join(found, F.col(id_column).eqNullSafe(F.col("_id")), "left")
    scores = {name: F.coalesce(F.col(f"_{name}"), settled[name]) for name in measures}
    return joined.withColumns(scores).drop("_id", *(f"_{name}" for name in measures))


def _ntile(position: int, total: int, buckets: int) -> int:
    """The ``ntile(buckets)`` of one row, as ``ntile_of_position`` has it for a column."""
    size, larger = divmod(total, buckets)
    if position <= larger * (size + 1):
        return (position - 1) // (size + 1) + 1
    return larger + (position - larger * (size + 1) - 1) // size + 1


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str | Column],
    order: Sequence[Column],
    n: int,
    rank_name: str,
) -> DataFrame:
    """The first ``n`` rows of each group, numbered 1..n in ``rank_name``.

    Filtering directly on ``row_number`` lets Spark insert a partial group limit
    before the shuffle, so each map task sends at most ``n`` rows per group and a
    group with millions of members does not land whole on one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    numbered = df.withColumn("_rn", F.row_number().over(w))
    return numbered.where(F.col("_rn") <= n).withColumn(rank_name, F.col("_rn").cast("long")).drop("_rn")
