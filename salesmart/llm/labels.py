"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    per_class: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``text`` and ``label`` of at most ``per_class`` documents labelled 1 and as many labelled 0.

    Documents are taken in the order of a hash of their id, so the same tables always
    give the same sample. Null labels and labels without a document are left out, a
    repeated label counts once, and a null text is empty.
    """
    marked = labels.select(
        F.col(id_column).cast("string").alias("id"), F.col(label_column).cast("int").alias("label")
    ).distinct()
    classes = [marked.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(per_class) for k in (0, 1)]
    chosen = classes[0].unionByName(classes[1])
    texts = documents.select(
        F.col(id_column).cast("string").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    # The broadcast side has at most 2 * per_class rows of an id and a label.
    return texts.join(F.broadcast(chosen), "id").select("text", "label")
