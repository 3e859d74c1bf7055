"""Frequent itemsets grown level by level (Apriori).

Baskets are (basket, item) rows; an item that repeats in a basket counts once. The rows
are exchanged once, to gather each basket's items in ascending order. From then on every
occurrence of a set carries the larger items of its basket, so it is extended where it
lies, without meeting its basket again. Only frequent sets are extended: the work follows
their occurrences, not all combinations of a basket's items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.dedup import near_keys
from salesmart.session import require_checkpoint_dir

# Items of a basket whose pairs are made in one place.
CHUNK_ITEMS = 1000


def _prune(baskets: DataFrame, min_support: int) -> DataFrame:
    """The rows whose item may be in ``min_support`` baskets, and a few others: only such
    items can be part of a frequent set."""
    enough = baskets.groupBy("item").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= min_support)
    return near_keys(baskets, F.col("item"), enough.select("item"))


def _openings(baskets: DataFrame, min_support: int, chunk_items: int = CHUNK_ITEMS) -> DataFrame:
    """(first, rest): each item of a basket with the array of the larger ones, if there are any.

    A basket of more than ``chunk_items`` items is cut, and its parts are spread over the tasks.
    """
    kept = _prune(baskets.dropna(), min_support)
    whole = kept.groupBy("basket").agg(F.array_sort(F.collect_set("item")).alias("_items")).select("_items")
    size = F.size("_items")
    cuts = F.explode(F.sequence(F.lit(1), size, F.lit(chunk_items))).alias("_start")
    tasks = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = whole.where(size > chunk_items).select("_items", cuts).select(F.slice("_items", F.col("_start"), size).alias("_items"))
    spread = whole.where(size.between(2, chunk_items)).unionByName(parts.repartition(tasks))
    heads = spread.select("_items", F.posexplode(F.slice("_items", 1, chunk_items)).alias("_at", "first"))
    return heads.select("first", F.slice("_items", F.col("_at") + 2, size).alias("rest")).where(F.size("rest") > 0)


def frequent_pairs(baskets: DataFrame, min_support: int, chunk_items: int = CHUNK_ITEMS) -> DataFrame:
    """(item_a, item_b, support) with item_a < item_b, for pairs in at least
    ``min_support`` baskets."""
    return (
        _openings(baskets, min_support, chunk_items)
        .select(F.col("first").alias("item_a"), F.explode("rest").alias("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("support"))
        .where(F.col("support") >= min_support)
    )


def frequent_itemsets(baskets: DataFrame, min_support: int) -> DataFrame:
    """(items, size, support) for every itemset of two or more items in at least
    ``min_support`` baskets, items sorted ascending.

    All occurrences of a frequent set are extended by each larger item of their basket, so
    the counts of the next level are complete. Every level is checkpointed, which keeps the
    lineage short across iterations; the loop runs once per itemset size, never once per row.
    """
    require_checkpoint_dir(baskets.sparkSession)
    occurrences = _openings(baskets, min_support).select(F.array("first").alias("items"), "rest").checkpoint(eager=True)
    size = 2
    results = []
    while True:
        extended = occurrences.select("items", "rest", F.posexplode("rest").alias("_at", "_item")).select(
            F.concat("items", F.array("_item")).alias("items"),
            F.slice("rest", F.col("_at") + 2, F.size("rest")).alias("rest"),
        )
        level = (
            extended.groupBy("items")
            .agg(F.count(F.lit(1)).alias("support"))
            .where(F.col("support") >= min_support)
            .checkpoint(eager=True)
        )
        results.append(level.select("items", F.lit(size).cast("long").alias("size"), F.col("support").cast("long")))
        if level.isEmpty():
            break
        # Occurrences of a few other sets may come along; those never reach the support.
        open_ones = extended.where(F.size("rest") > 0)
        occurrences = near_keys(open_ones, F.col("items"), level.select("items")).checkpoint(eager=True)
        size += 1
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part)
    return out
