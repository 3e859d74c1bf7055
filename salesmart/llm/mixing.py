"""Mixing sources to target sizes by entropy balancing.

Each source has a target number of words. Among all document rates that meet it, the
mix takes those closest (in relative entropy) to taking every document once, with no
document above a cap. They are exponentials of the document's size, cut off at the cap,
with one multiplier per source: the solution of a convex dual problem in one unknown,
found by Newton steps over all documents. The rates then become whole copies.

Everything here is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesmart.llm.tables import stored

#: Documents whose rates are rounded together; a source of more has more such groups.
ROUNDING_GROUP = 1000
_TOLERANCE = 1e-6
_MOST_STEPS = 60


def word_count(text: str) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """``target`` words per source, from its ``source_size``.

    Sources in code point order (null last) take the ``weights`` in turn and divide
    ``share`` of all words by them. A target stops at ``most_repeats`` times its source's
    size; what is over goes to the others by weight, until no target is above.

    With sources ordered by the level size / weight at which they fill up, those below
    the final level are full and the rest divide what is left, so one ordered pass finds
    that level. There is one row per source here, not per document.
    """
    order = F.col("source").asc_nulls_last()
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filling = Window.orderBy("level", F.col("place"))
    return (
        sizes.withColumn("place", F.row_number().over(Window.orderBy(order)) - 1)
        .withColumn("weight", weight)
        .withColumn("most", most_repeats * F.col("source_size"))
        .withColumn("level", F.col("most") / F.col("weight"))
        .withColumn("total", share * F.sum("source_size").over(everything))
        .withColumn("full_before", F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("even", (F.col("total") - F.col("full_before")) / F.col("weight_left"))
        # The first source that an even division does not fill sets the level for all after it.
        .withColumn("final", F.max(F.when(F.col("even") <= F.col("level"), F.col("even"))).over(everything))
        .withColumn("target", F.least("most", F.coalesce(F.col("final") * F.col("weight"), F.col("most"))))
        .select("source", "source_size", F.col("target").cast("double").alias("target"))
    )


def _rate(cap: float) -> Column:
    return F.least(F.lit(float(cap)), F.exp(F.col("multiplier") * F.col("size") / F.col("mean_size")))


def balance(cells: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """``multiplier`` and ``mean_size`` per source such that its rates meet its target.

    ``cells`` has the number ``n`` of documents per source and size. Each step sums the
    words that the current rates take and their slope over all cells, and moves by
    Newton's rule, or to the middle of the interval known to hold the solution if the
    rule would leave it.
    """
    filled = cells.where("size > 0")
    spread = filled.groupBy("source").agg(
        F.min("size").alias("least_size"), (F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean_size")
    )
    scale = F.col("mean_size") / F.col("least_size")
    state = stored(
        targets.join(spread, targets["source"].eqNullSafe(spread["source"]))
        .select(targets["source"], "source_size", "target", "mean_size", scale.alias("scale"))
        # At these ends even the smallest document takes too little or the cap.
        .withColumn("low", F.least(F.lit(0.0), F.log(F.col("target") / F.col("source_size"))) * F.col("scale") - 1e-6)
        .withColumn("high", F.log(F.lit(float(cap))) * F.col("scale") + 1e-6)
        .withColumn("multiplier", F.when(F.col("target") >= cap * F.col("source_size"), F.col("high")).otherwise(0.0))
        .withColumn("missed", F.lit(1.0))
        .drop("scale")
    )
    for _ in range(_MOST_STEPS):
        words = F.col("size") * F.col("n") * _rate(cap)
        slope = F.when(_rate(cap) < cap, words * F.col("size") / F.col("mean_size")).otherwise(0.0)
        taken = (
            filled.alias("c")
            .join(state.alias("s"), F.col("c.source").eqNullSafe(F.col("s.source")))
            .groupBy(F.col("s.source").alias("source"))
            .agg(F.sum(words).alias("taken"), F.sum(slope).alias("slope"))
        )
        over = F.col("taken") - F.col("target")
        low = F.when(over < 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(over >= 0, F.col("multiplier")).otherwise(F.col("high"))
        newton = F.col("multiplier") - F.try_divide(over, F.col("slope"))
        done = F.abs(over) <= _TOLERANCE * F.col("target")
        state = stored(
            state.alias("s")
            .join(taken.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
            .select("s.*", "taken", "slope")
            .withColumns({"new_low": low, "new_high": high})
            .withColumn("middle", (F.col("new_low") + F.col("new_high")) / 2)
            .select(
                "source",
                "source_size",
                "target",
                "mean_size",
                F.col("new_low").alias("low"),
                F.col("new_high").alias("high"),
                F.when(done, F.col("multiplier"))
                .when((F.col("slope") > 0) & (newton > F.col("new_low")) & (newton < F.col("new_high")), newton)
                .otherwise(F.col("middle"))
                .alias("multiplier"),
                F.when(done | (F.col("new_high") - F.col("new_low") < 1e-12), 0.0).otherwise(1.0).alias("missed"),
            )
        )
        if not state.where("missed > 0").limit(1).count():
            break
    # The last digits depend on the order of sums; without them, equal tables give equal rates.
    return state.select("source", F.round("multiplier", 9).alias("multiplier"), "mean_size")


def _copies(group: str, cap: float) -> Column:
    """Whole copies for a group's documents, given as an array ordered by falling size.

    A document takes its rate rounded down or up, whichever brings the words taken so far
    closer to the words due so far. What a large document is over or short, the smaller
    ones after it make up.
    """

    def settle(state: Column, document: Column) -> Column:
        due = state["due"] + document["rate"] * document["size"]
        wanted = F.round(due / F.greatest(document["size"], F.lit(1)))
        copies = F.greatest(F.floor(document["rate"]), F.least(F.ceil(document["rate"]), wanted)).cast("int")
        return F.struct(
            (due - copies * document["size"]).cast("double").alias("due"),
            F.concat(state["copies"], F.array(copies)).alias("copies"),
        )

    start = F.struct(F.lit(0.0).alias("due"), F.array().cast("array<int>").alias("copies"))
    return F.aggregate(F.col(group), start, settle)["copies"]


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most_repeats: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How often each document goes into the mix.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, ``target`` and ``rate``, and ``copies``, 0 to ``most_repeats``. See
    ``source_targets`` for the targets. Null sources are one source; null and empty texts
    have no words and are taken once. Equal tables give equal mixes. Rows that repeat an
    id count as documents of their own.
    """
    rows = stored(
        documents.select(
            F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), word_count(text_column).alias("size")
        )
    )
    cells = stored(rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    sources = cells.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("documents")
    )
    targets = stored(source_targets(sources.select("source", "source_size"), weights, share, most_repeats))
    known = (
        sources.select("source", "documents")
        .alias("n")
        .join(targets.alias("t"), F.col("n.source").eqNullSafe(F.col("t.source")))
        .join(balance(cells, targets, most_repeats).alias("b"), F.col("n.source").eqNullSafe(F.col("b.source")), "left")
        .select(F.col("n.source").alias("of"), "documents", "source_size", "target", "multiplier", "mean_size")
    )
    # Groups of about equal size, whatever the size of a source or the number of equal texts.
    group = F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("documents") / ROUNDING_GROUP))
    rated = rows.join(known, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.when(F.col("size") > 0, _rate(most_repeats)).otherwise(1.0).alias("rate"),
        group.alias("group"),
    )
    # Sorted by falling size; ties follow the id.
    entry = F.struct((-F.col("size")).alias("smaller"), "doc_id", "size", "rate")
    grouped = (
        rated.groupBy("source", "source_size", "target", "group")
        .agg(F.sort_array(F.collect_list(entry)).alias("documents"))
        .withColumn("copies", _copies("documents", most_repeats))
    )
    return grouped.select(
        "source", "source_size", "target", F.explode(F.arrays_zip("documents", "copies")).alias("row")
    ).select(
        "row.documents.doc_id",
        "source",
        "row.documents.size",
        "source_size",
        "target",
        "row.documents.rate",
        "row.copies",
    )
