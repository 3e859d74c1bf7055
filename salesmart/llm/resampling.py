"""Documents drawn so that their words look like those of a target corpus.

Words and short runs of words (features) fall into buckets by their CRC-32. A bucket that
is more frequent in the target than in the documents gains weight, and documents are drawn
without replacement by the sum of their gains plus Gumbel noise.

Each text is normalised to words with one separator in front of each and scanned once. The
scan stores the running CRC after every word. The CRC of any run of words follows from two
of them: CRCs are linear over GF(2), so the part before the run, shifted by the run's
length, cancels out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.decontamination import words_of
from salesmart.llm.tables import stored, text_parts, utf8_values
from salesmart.operators.numbering import dense_number

_POLYNOMIAL = 0xEDB88320
_SEPARATOR = b" "


def _tables(images: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit words, given the images of its single bits, as one table for each byte."""
    byte = np.arange(256)
    tables = np.zeros((4, 256), np.uint32)
    for bit in range(32):
        tables[bit // 8] ^= np.where(byte >> (bit % 8) & 1, images[bit], 0).astype(np.uint32)
    return tables


def _apply(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return (
        tables[0][crcs & 255] ^ tables[1][crcs >> 8 & 255] ^ tables[2][crcs >> 16 & 255] ^ tables[3][crcs >> 24]
    )


@cache
def _doubling(power: int) -> np.ndarray:
    """The shift of a CRC by 2^power zero bytes."""
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    if power:
        return _tables(_apply(_doubling(power - 1), _apply(_doubling(power - 1), bits)))
    for _ in range(8):
        bits = bits >> 1 ^ np.where(bits & 1, _POLYNOMIAL, 0).astype(np.uint32)
    return _tables(bits)


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What each CRC adds to the CRC of a text that goes on for ``length`` more bytes."""
    out = crcs.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        longer = np.nonzero(lengths >> power & 1)[0]
        out[longer] = _apply(_doubling(power), out[longer])
    return out


def run_crcs(texts: list[list[bytes]], most_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The CRC-32 of every run of 1 to ``most_words`` words of each text, its words joined by
    one separator, and the number of the text that each belongs to."""
    sizes = np.array([len(words) for words in texts], np.int64)
    pieces = ([_SEPARATOR + word for word in words] for words in texts)
    running = np.fromiter(
        (crc for words in pieces for crc in accumulate(words, lambda crc, piece: crc32(piece, crc), initial=0)), np.uint32
    )
    text = np.repeat(np.arange(len(texts)), sizes + 1)  # every text starts with the CRC of nothing
    lengths = np.fromiter((n for words in texts for n in (0, *(len(word) + 1 for word in words))), np.int64)
    ends = np.cumsum(lengths)
    before = shifted(running, np.ones_like(ends)) ^ np.uint32(crc32(_SEPARATOR))
    crcs, owners = [], []
    for words in range(1, most_words + 1):
        start = np.nonzero(text[: len(text) - words] == text[words:])[0]
        end = start + words
        crcs.append(running[end] ^ shifted(before[start], ends[end] - ends[start] - 1))
        owners.append(text[start])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(crcs)[order], owner[order]


def _features(most_words: int, buckets: int):
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, 1):
            texts = [words_of(value) for value in utf8_values(batch.column(1))]
            crcs, owner = run_crcs(texts, most_words)
            offsets = np.searchsorted(owner, np.arange(len(texts) + 1))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(words) for words in texts], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array((crcs % buckets).astype(np.int32))),
                ],
                names=["doc_id", "n_words", "buckets"],
            )

    return features


def word_run_buckets(texts: DataFrame, id_column: str, text_column: str, most_words: int, buckets: int) -> DataFrame:
    """``doc_id``, ``n_words`` and ``buckets``, one for each run of 1 to ``most_words`` words, repeats included."""
    rows = texts.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL("n_words long, buckets array<int>")])
    return rows.mapInArrow(_features(most_words, buckets), schema)


def _gains(source: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """By how much a feature of each bucket speaks for the target, in thousandths of a
    natural logarithm. What comes to the driver is one row for each bucket, however many texts there are."""

    def counts(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias(name))

    both = source.sparkSession.range(buckets).withColumnRenamed("id", "bucket")
    for rows, name in ((source, "s"), (target, "t")):
        both = both.join(counts(rows, name), "bucket", "left").fillna(0, [name])
    totals = both.agg(F.sum("s"), F.sum("t")).first()
    s, t = F.col("s").cast("double"), F.col("t").cast("double")
    ratio = ((t + 1) * (float(totals[0]) + buckets)) / ((s + 1) * (float(totals[1]) + buckets))
    gains = np.zeros(buckets, np.int64)
    for bucket, gain in both.select("bucket", F.floor(F.log(ratio) * 1000)).collect():
        gains[bucket] = gain
    return gains


def _weight(gains: np.ndarray):
    @F.arrow_udf(T.LongType())
    def weight(buckets: pa.Array) -> pa.Array:
        sums = np.concatenate(([0], np.cumsum(gains[buckets.flatten().to_numpy(zero_copy_only=False)])))
        ends = np.cumsum(buckets.value_lengths().to_numpy(zero_copy_only=False))
        return pa.array(np.diff(sums[np.concatenate(([0], ends))]))

    return weight


def _noise(seed: str, row_id: Column) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(row_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(F.log(-F.log(uniform)) * -1000)


def resample_to_target(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    most_words: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: str = "2024",
    id_column: str = "doc_id",
    text_column: str = "text",
    target_text_column: str = "text",
) -> DataFrame:
    """Draw ``percent`` percent of the documents, those most like ``target`` likelier.

    Words are runs of digits, ASCII letters (A-Z lower-cased) and all characters beyond
    ASCII; features are runs of 1 to ``most_words`` words. Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_features``, ``weight`` (the sum of its features' gains),
    ``score`` (weight plus noise) and ``rank``, 1 for the highest score, null where the
    document is not drawn. Only documents of at least ``least_words`` words can be drawn.

    A null text has no words, and a null id draws the noise of an empty one. Equal scores
    go to the smaller id; rows that share an id and a score are ranked by their number of
    words, and those equal in that too are interchangeable. An empty target has no
    features, so that all buckets count as equally frequent in it.
    """
    rows = stored(word_run_buckets(documents, id_column, text_column, most_words, buckets))
    wanted = word_run_buckets(target.withColumn("_target", F.lit(0)), "_target", target_text_column, most_words, buckets)
    weighed = rows.select(
        "doc_id", "n_words", F.size("buckets").cast("long").alias("n_features"), _weight(_gains(rows, wanted, buckets))("buckets").alias("weight")
    )
    scored = weighed.withColumn("score", F.col("weight") + _noise(seed, F.col("doc_id")))
    eligible = F.col("n_words") >= least_words
    drawn = rows.where(eligible).count() * percent // 100
    order = [eligible.desc(), F.desc("score"), F.asc_nulls_last("doc_id"), F.desc("n_words")]
    placed = dense_number(scored, order, "rank")
    return placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
