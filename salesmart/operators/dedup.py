"""Keep one row per key under a total order.

The winner is the first row of its key under ``row_number``, filtered to 1.
Spark plans that filter as a group limit on both sides of the shuffle: each map
task first keeps its own best row per key, so a key repeated millions of times
(one re-delivered file, one hot line) reaches its reducer as at most one row per
map task instead of as a group that one task would have to sort.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import require_checkpoint_dir


def ascending(c: str | Column) -> list[Column]:
    """Sort terms for a value ascending, nulls last."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.asc_nulls_last()]


def descending(c: str | Column) -> list[Column]:
    """Sort terms for a value descending, nulls last."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.desc_nulls_last()]


def keep_first(
    df: DataFrame,
    keys: Sequence[str | Column],
    sort_terms: Sequence[Column],
    payload: Sequence[str],
    key_names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct key: the payload of the row that sorts first.

    ``sort_terms`` are sort orders (use ``ascending`` and ``descending``).
    Rows equal in every term are interchangeable only if they are equal in the
    payload too, so callers put every payload column into the terms when ties
    must be broken completely. A null key forms one group of its own.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    names = list(key_names) if key_names is not None else [
        k if isinstance(k, str) else f"_key{i}" for i, k in enumerate(keys)
    ]
    keyed = df.select(*[c.alias(n) for c, n in zip(key_cols, names) if n not in payload], *payload)
    w = Window.partitionBy(*[F.col(n) for n in names]).orderBy(*sort_terms)
    first = keyed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return first.select(*names, *[name for name in payload if name not in names])


#: Bits in a bitmap of Spark's.
_PER_MAP = 32_768


def _marking(keys: DataFrame, slots: int) -> tuple[DataFrame, Callable[[Column], Column]]:
    """Bitmaps with a bit for each value of ``_key`` in ``keys``, and the condition that joins
    them to rows whose key has its bit set."""
    slots = max(_PER_MAP, slots)

    def place(value: Column) -> tuple[Column, Column]:
        slot = F.pmod(F.xxhash64(value), F.lit(slots))
        return F.floor(slot / _PER_MAP), slot % _PER_MAP

    part, bit = place(F.col("_key"))
    marks = keys.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_bits"))

    def marked(key: Column) -> Column:
        part, bit = place(key)
        byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return (part == F.col("_part")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)

    return marks, marked


def split_repeated(df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
    """(single, repeated): together all rows of ``df``; only ``repeated`` may have rows that
    share a key, null being a key too.

    Where most keys occur once, this spares their rows the shuffle and the sort that
    choosing among copies takes: only the keys are counted. The repeated ones are marked
    in a bitmap of about one bit per row, small enough for every task. Other keys with the
    same bit come along in ``repeated``, which is why it may hold single rows as well.
    The bitmap is checkpointed: both parts, and every job on them, use the same count.
    """
    require_checkpoint_dir(df.sparkSession)
    counted = df.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    marks, marked = _marking(counted, 1 << (df.count() - 1).bit_length())
    marks = marks.checkpoint(eager=True)
    return df.join(F.broadcast(marks), marked(key), "left_anti"), df.join(F.broadcast(marks), marked(key), "left_semi")


def near_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose key is in the only column of ``keys``, and a few others.

    A join with few keys then exchanges few rows of a large table. The keys are marked in a
    bitmap of eight to sixteen bits each, small enough for every task; other keys with the
    same bit come along.
    """
    keys = keys.toDF("_key")
    marks, marked = _marking(keys, 8 << keys.count().bit_length())
    return df.join(F.broadcast(marks), marked(key), "left_semi")
