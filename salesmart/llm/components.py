"""Connected components of a link table, computed by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One star step over links (u, v) with u > v.

    Every node learns the smallest id among itself and its neighbours. The large star
    hangs each node's larger neighbours on that id; the small star hangs the node and
    its smaller neighbours on it. Neither step joins or splits components.
    """
    if large:
        pairs = links.select("u", "v").unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        pairs = links.select("u", "v")
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    hung = pairs.join(least, "u")
    if large:
        return hung.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    moved = hung.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component_id``, the smallest node that links reach from it.

    ``links`` has two columns of ids; only nodes with a link to another node are
    returned. Links are never gathered in one place: each round is a few shuffles of
    the links left, and a chain of n nodes takes about log(n) rounds.
    """
    a, b = links.columns
    current = stored(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    )
    summary = (F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    before = current.agg(*summary).first()
    while before[0]:
        current = stored(_star(_star(current, large=True), large=False))
        after = current.agg(*summary).first()
        if after == before:
            break
        before = after
    roots = current.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component_id"))
    return current.select(F.col("u").alias("node"), F.col("v").alias("component_id")).unionByName(roots)
