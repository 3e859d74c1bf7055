"""Exact duplicates by progressive refinement.

Texts are compared by their length, then by a hash of their first characters, then by
a hash of the whole text. Each step looks only at rows that still share their group
with another row, so whole texts are read and hashed only where a copy is possible.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.tables import stored, utf8_values


@F.arrow_udf(T.StringType())
def folded_sha256(text: pa.Array) -> pa.Array:
    """SHA-256 (lowercase hex) of the UTF-8 text with A-Z lower-cased."""
    # bytes.lower() changes A-Z only, whatever the other characters are.
    return pa.array([hashlib.sha256(value.lower()).hexdigest() for value in utf8_values(text)], pa.string())


def exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    prefix_chars: int = 256,
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Groups of equal texts, one row per input row.

    Two texts are equal when they are identical after lower-casing A-Z; a null text
    counts as empty. Returns ``doc_id``, ``keep_id`` (the largest id of the group),
    ``group_size`` and ``kept``, true for exactly one row of each group: a row with the
    largest id (one of them, if an id occurs twice). Null ids come before all others.
    An empty input gives an empty result, and other columns of the input play no part.
    ``carry`` names further values of each row to return with it.
    """
    carried = carry or {}
    sized = documents.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        *[value.alias(f"carried_{name}") for name, value in carried.items()],
    ).withColumns(
        {
            "n_bytes": F.octet_length("text"),
            "prefix_hash": F.xxhash64(
                F.translate(F.left("text", F.lit(prefix_chars)), string.ascii_uppercase, string.ascii_lowercase)
            ),
        }
    )
    shared_lengths = sized.groupBy("n_bytes").count().where("count > 1").select("n_bytes")
    shared_prefixes = (
        sized.select("n_bytes", "prefix_hash")
        .join(shared_lengths, "n_bytes", "left_semi")
        .groupBy("n_bytes", "prefix_hash")
        .count()
        .where("count > 1")
        .select("n_bytes", "prefix_hash", F.lit(True).alias("shared"))
    )
    # Rows alone with their length and prefix pass a null, so their text is not hashed.
    rows = stored(
        sized.join(shared_prefixes, ["n_bytes", "prefix_hash"], "left").select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "shared",
            *[f"carried_{name}" for name in carried],
            F.when(F.col("shared"), folded_sha256(F.when(F.col("shared"), F.col("text")))).alias("full_hash"),
        )
    )
    # A row that no other row resembles has a key of its own, not one null key for all such rows.
    rows = rows.withColumn("full_hash", F.coalesce("full_hash", F.col("row").cast("string")))
    groups = (
        rows.where("shared")
        .groupBy("full_hash")
        .agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    )
    return rows.join(groups, "full_hash", "left").select(
        "doc_id",
        F.when(F.col("shared"), F.col("keep.doc_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        *[F.col(f"carried_{name}").alias(name) for name in carried],
    )
