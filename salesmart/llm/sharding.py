"""Stable placement of documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose size is a
prime. The shards take turns, each claiming its most preferred free slot, until the
table is full. A document's id picks a slot, and the slot names the shard. Shards get
equal shares of the slots (to within one turn), and adding or removing a shard
leaves most documents where they were.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A prime far above usual shard counts: with 64 shards their shares differ by about 0.1%.
TABLE_SIZE = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The index of the shard that owns each slot.

    A shard's order of preference is ``offset, offset + skip, offset + 2 * skip, ...``
    modulo the prime size, which visits every slot once; both numbers come from a hash
    of its name, so the table depends on the names alone.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be given and differ")
    if not _is_prime(size) or size < len(shards):
        raise ValueError("the table size must be a prime of at least the number of shards")
    steps = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        steps.append((int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:16], "big") % (size - 1) + 1))
    # Turns follow the names, not the order in which the caller lists them.
    turns = sorted(range(len(shards)), key=lambda i: shards[i])
    owner, tried, free = [-1] * size, [0] * len(shards), size
    while free:
        for i in turns[:free]:
            offset, skip = steps[i]
            while owner[slot := (offset + tried[i] * skip) % size] >= 0:
                tried[i] += 1
            owner[slot] = i
        free -= len(turns[:free])
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """The filled table as rows of ``slot``, ``shard`` (its index) and ``shard_name``."""
    rows = [(slot, i, shards[i]) for slot, i in enumerate(fill_table(shards, size))]
    return spark.createDataFrame(rows, "slot int, shard int, shard_name string")


def assign_shards(
    documents: DataFrame, shards: Sequence[str], id_column: str = "doc_id", size: int = TABLE_SIZE
) -> DataFrame:
    """The input rows with the ``shard`` and ``shard_name`` that hold them.

    Placement depends only on the id, so repeated ids share a shard and a hot source or
    text spreads like any other; null ids share one slot. Input columns that are named
    like the two new ones are replaced. The lookup table is broadcast: it has ``size``
    rows, however many documents there are.
    """
    table = slot_table(documents.sparkSession, shards, size).select(
        F.col("slot").alias("__slot"), F.struct("shard", "shard_name").alias("__place")
    )
    taken = {"shard", "shard_name"}
    carried = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in taken]
    slot = F.pmod(F.xxhash64(F.col(id_column).cast("string")), F.lit(size)).cast("int")
    return (
        documents.select(*carried, slot.alias("__slot"))
        .join(F.broadcast(table), "__slot")
        .select(*carried, F.col("__place.shard").alias("shard"), F.col("__place.shard_name").alias("shard_name"))
    )
